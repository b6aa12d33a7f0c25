"""Ordered string concatenation per group, in two phases.

Values are concatenated in a total order (for example timestamp, partition,
offset).  Phase one builds partial strings per group and *sub-range* of the
leading order column; phase two joins the few partial strings of a group in
sub-range order.  A hot group is thereby sorted and concatenated by many
tasks; only its (inherently whole) result string meets in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_concat(rows: DataFrame, groups: Sequence[str | Column], order: Sequence[str],
                   value: str | Column, out: str = "value", split_us: int | None = 100_000,
                   first: str | None = None, first_out: str = "first") -> DataFrame:
    """One row per group: ``out`` = the values concatenated in ``order`` with no separator.

    ``order[0]`` must be a timestamp; ``split_us`` is the width of the phase-one
    sub-ranges (``None`` for a single phase).  When ``first`` is given, the
    value of that column on the first row in order is returned as
    ``first_out`` (null if that row's value is null).  Null values add nothing.
    """
    gcols = [F.col(g) if isinstance(g, str) else g for g in groups]
    gnames = [g if isinstance(g, str) else f"_g{i}" for i, g in enumerate(groups)]
    val = F.col(value) if isinstance(value, str) else value
    key = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)])
    staged = rows.select(*[c.alias(n) for c, n in zip(gcols, gnames)], key.alias("_key"),
                         val.alias("_v"), *([F.col(first).alias("_first")] if first else []))
    if split_us:
        staged = staged.withColumn(
            "_sub", F.floor(F.unix_micros(F.col("_key._o0")) / F.lit(split_us)).cast("bigint"))
    else:
        staged = staged.withColumn("_sub", F.lit(0).cast("bigint"))

    def joined(items: Column, field: str) -> Column:
        return F.array_join(F.transform(F.array_sort(items), lambda x: x[field]), "")

    partial_aggs = [joined(F.collect_list(F.struct(F.col("_key").alias("k"), F.col("_v").alias("v"))), "v")
                    .alias("_part")]
    if first:
        partial_aggs.append(F.min_by(F.col("_first"), F.col("_key")).alias("_first"))
    partial = staged.groupBy(*gnames, "_sub").agg(*partial_aggs)
    final_aggs = [joined(F.collect_list(F.struct(F.col("_sub").alias("k"), F.col("_part").alias("v"))), "v")
                  .alias(out)]
    if first:
        final_aggs.append(F.min_by(F.col("_first"), F.col("_sub")).alias(first_out))
    return partial.groupBy(*gnames).agg(*final_aggs)
