"""Trailing-window statistics over an ordered series, without ordering it in one task.

Rows are numbered in order (a count per day gives each day its offset, then
the rows of a day are numbered inside it) and cut into blocks of
``block_rows`` consecutive numbers.  Each block also receives copies of the
last ``history`` rows of the block before it, so a frame of the previous
``history`` rows is complete inside every block and the statistics are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.joins import join_small
from tidemark.session import materialize


def with_row_number(df: DataFrame, order: str, keys: Sequence[str] = (), out: str = "_rank") -> DataFrame:
    """Number rows 1, 2, ... per ``keys`` in ``order`` (unique), in two levels (days, then rows)."""
    days = materialize(df.withColumn("_day", F.date_trunc("day", F.col(order))), "numbered-rows")
    per_day = days.groupBy(*keys, "_day").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_day.select(*keys, "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_carry"))
    joined = join_small(days, carry, on=[*keys, "_day"], how="left")
    within = F.row_number().over(Window.partitionBy(*keys, "_day").orderBy(order))
    return joined.withColumn(out, (F.col("_carry") + within).cast("bigint")).drop("_day", "_carry")


def trailing_stats(df: DataFrame, order: str, columns: Sequence[str], history: int,
                   keys: Sequence[str] = (), block_rows: int = 10_000) -> DataFrame:
    """Append ``{c}_mean`` and ``{c}_std`` (sample) over the previous ``history`` rows, and ``_depth``.

    Equal to ``avg`` / ``stddev_samp`` over ``rowsBetween(-history, -1)`` of
    one window ordered by ``order`` per ``keys``.
    """
    if history > block_rows:
        raise ValueError("history must not exceed block_rows")
    ranked = with_row_number(df, order, keys)
    block = F.floor((F.col("_rank") - 1) / F.lit(block_rows)).cast("bigint")
    own = ranked.withColumn("_blk", block).withColumn("_ctx", F.lit(False))
    context = (ranked.filter(F.pmod(F.col("_rank") - 1, F.lit(block_rows)) >= block_rows - history)
               .withColumn("_blk", block + 1).withColumn("_ctx", F.lit(True)))
    frame = Window.partitionBy(*keys, "_blk").orderBy("_rank").rowsBetween(-history, -1)
    out = own.unionByName(context)
    for c in columns:
        out = (out.withColumn(f"{c}_mean", F.avg(c).over(frame))
               .withColumn(f"{c}_std", F.stddev_samp(c).over(frame)))
    out = out.withColumn("_depth", F.count(F.lit(1)).over(frame))
    return out.filter(~F.col("_ctx")).drop("_ctx", "_blk", "_rank")
