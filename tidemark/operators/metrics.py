"""Windowed counters, running totals and named metric rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.defaults import SEVERITY_BOUNDS, SEVERITY_WINDOW
from tidemark.operators.filters import threshold_filter
from tidemark.session import materialize
from tidemark.operators.windows import tumbling


def starts_with(col: str, prefix: str) -> Column:
    return F.coalesce(F.col(col).startswith(prefix), F.lit(False))


def status_counts(logs: DataFrame, ts: str = "event_ts", size: str = "30 seconds",
                  keys: Sequence[str] = (), response: str = "response") -> DataFrame:
    """Per window (and ``keys``): client_errors (4xx), server_errors (5xx) and requests.

    A null status counts only in ``requests``.  Counting is partial-then-final,
    so a hot window or key is combined map-side before the shuffle.
    """
    return (logs.groupBy(tumbling(ts, size).alias("w"), *keys)
            .agg(F.count_if(starts_with(response, "4")).alias("client_errors"),
                 F.count_if(starts_with(response, "5")).alias("server_errors"),
                 F.count(F.lit(1)).alias("requests"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *keys, "client_errors", "server_errors", "requests"))


def running_total(counts: DataFrame, value: str = "requests", out: str = "total_requests",
                  order: str = "window_start", block: str = "day") -> DataFrame:
    """Append the sum of ``value`` over all rows whose ``order`` is at or before this row's.

    Two levels, so no task orders the whole history: rows are grouped into
    calendar blocks (``block`` of ``date_trunc``, a day by default); each
    block gets the total of all earlier blocks from a small per-block table,
    and the running sum inside a block is ordered per block.
    """
    # One row per window: stored so the block totals and the running sums
    # don't each compute the counts.
    blocked = materialize(counts.withColumn("_block", F.date_trunc(block, F.col(order))), "window-counts")
    sums = blocked.groupBy("_block").agg(F.sum(value).alias(value))
    return total_from_sums(blocked, sums, "_block", value, out, order).drop("_block")


def total_from_sums(counts: DataFrame, sums: DataFrame, block: str, value: str = "requests",
                    out: str = "total_requests", order: str = "window_start") -> DataFrame:
    """Running total of ``value`` for the blocks of time in ``counts``, given the ``sums`` of all blocks.

    ``sums`` has one row per block (a day, say), so it is small, and after a change
    in the past only the blocks from there on are needed to correct their totals.
    """
    earlier = Window.orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    carry = sums.select(block, F.coalesce(F.sum(value).over(earlier), F.lit(0)).alias("_carry"))
    upto = Window.partitionBy(block).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (counts.join(F.broadcast(carry), block, "left")
            .withColumn(out, (F.col("_carry") + F.sum(value).over(upto)).cast("bigint")).drop("_carry"))


def metric_rows(wide: DataFrame, names: Sequence[str], ids: Sequence[str] = ("window_start", "window_end"),
                prefix: Column | None = None, suffixes: Sequence[str] | None = None) -> DataFrame:
    """One row per (ids, counter): ``metric_name`` and ``metric_value``; zeros are kept.

    With ``prefix`` the metric name is ``prefix + suffix`` (suffixes default
    to the counter names).
    """
    if prefix is None:
        long = wide.unpivot(list(ids), list(names), "metric_name", "metric_value")
        return long.withColumn("metric_value", F.col("metric_value").cast("bigint"))
    staged = wide.withColumn("_prefix", prefix)
    long = staged.unpivot([*ids, "_prefix"], list(names), "_counter", "metric_value")
    mapping = dict(zip(names, suffixes or names))
    suffix = F.lit(None).cast("string")
    for name, sfx in mapping.items():
        suffix = F.when(F.col("_counter") == name, F.lit(sfx)).otherwise(suffix)
    return long.select(*ids, F.concat(F.col("_prefix"), suffix).alias("metric_name"),
                       F.col("metric_value").cast("bigint").alias("metric_value"))




def severity_counts(samples: DataFrame, ts: str = "received_at", size: str = SEVERITY_WINDOW,
                    bounds: tuple[int, int, int] = SEVERITY_BOUNDS, name: str = "metric_name",
                    value: str = "metric_value") -> DataFrame:
    """Per metric name and window: minor, major and critical sample counts.

    Samples with a null name or value, or below the first bound, are left out.
    """
    low, mid, high = bounds
    v = F.col(value)
    kept = threshold_filter(samples, low, value=value, name=name)
    return (kept.groupBy(tumbling(ts, size).alias("w"), F.col(name).alias("metric_name"))
            .agg(F.count_if(v < mid).alias("minor"),
                 F.count_if((v >= mid) & (v < high)).alias("major"),
                 F.count_if(v >= high).alias("critical"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "metric_name", "minor", "major", "critical"))


def stamp_metrics(df: DataFrame, clock: Column | None = None, out: str = "timestamp", zone: str = "UTC") -> DataFrame:
    """Add the emission time as ISO text with milliseconds and no offset, in ``zone``.

    ``clock`` defaults to the window end, which keeps re-runs identical; pass
    ``F.current_timestamp()`` for wall-clock stamps.  The session must be UTC.
    """
    stamp = F.col("window_end") if clock is None else clock
    return df.withColumn(out, F.date_format(F.from_utc_timestamp(stamp, zone), "yyyy-MM-dd'T'HH:mm:ss.SSS"))
