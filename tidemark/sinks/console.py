"""Console output of digest lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def console_sink(df: DataFrame, line: str = "line", emit: Callable[[str], None] = print) -> None:
    """Print every result line, each from the executor that holds it.

    No line passes through the driver, so the output has no overall order and on
    a cluster lies in the executors' logs.
    """
    def print_all(rows) -> None:
        for row in rows:
            emit(row[0])

    df.select(line).foreachPartition(print_all)
