"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Append ``columns``, each evaluated exactly once per row.

    Catalyst pushes a filter on a derived column below the projection that
    derives it, copying the expression into the filter; for a costly parser
    (a regular expression, JSON) that means parsing again per predicate.  The
    columns are therefore produced by an inline generator over a one-element
    array: later filters stay above it, and the parser runs once.
    """
    packed = F.struct(*[col.alias(name) for name, col in columns.items()])
    return df.select("*", F.inline(F.array(packed)))
