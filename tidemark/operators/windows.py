"""Tumbling windows on event time or arrival (processing) time, with optional keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData


def tumbling(ts: str | Column, size: str) -> Column:
    """Epoch-aligned tumbling window [start, start + size) on ``ts``."""
    return F.window(F.col(ts) if isinstance(ts, str) else ts, size)


def with_arrival_time(df: DataFrame, arrival: str = "arrival_ts") -> DataFrame:
    """Ensure an arrival-time column: kept when present, else the current time."""
    if arrival in df.columns:
        return df
    return df.withColumn(arrival, F.current_timestamp())


def windowed(df: DataFrame, ts: str, size: str, keys: Sequence[str] = ()) -> GroupedData:
    """Group by an epoch-aligned tumbling window on ``ts`` (as ``window``) and ``keys``."""
    return df.groupBy(tumbling(ts, size).alias("window"), *keys)


def event_window(df: DataFrame, size: str = "30 seconds", ts: str = "event_ts") -> GroupedData:
    """Un-keyed tumbling window on event time."""
    return windowed(df, ts, size)


def keyed_event_window(df: DataFrame, key: str, size: str = "5 seconds", ts: str = "event_ts") -> GroupedData:
    """Per-key tumbling window on event time."""
    return windowed(df, ts, size, [key])


def arrival_window(df: DataFrame, size: str = "5 seconds", arrival: str = "arrival_ts") -> GroupedData:
    """Un-keyed tumbling window on arrival (processing) time."""
    return windowed(with_arrival_time(df, arrival), arrival, size)


def keyed_arrival_window(df: DataFrame, key: str, size: str = "1 minute",
                         arrival: str = "arrival_ts") -> GroupedData:
    """Per-key tumbling window on arrival (processing) time."""
    return windowed(with_arrival_time(df, arrival), arrival, size, [key])


def window_bounds(window: str = "window") -> list[Column]:
    """``window_start`` and ``window_end`` columns of a grouped window struct."""
    return [F.col(f"{window}.start").alias("window_start"), F.col(f"{window}.end").alias("window_end")]
