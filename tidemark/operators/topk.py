"""Exact top-k per group without gathering a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(rows: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    spread: str, buckets: int = 64, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows per group under ``order`` (a total order), numbered 1..k in ``rank``.

    Phase one ranks inside (group, hash bucket of ``spread``) and keeps k rows
    per bucket; phase two ranks the at most ``buckets * k`` survivors of each
    group.  The overall top k is always among the bucket winners, so the
    result is exact while no task sorts a whole hot group.
    """
    bucketed = rows.withColumn("_bucket", F.pmod(F.hash(F.col(spread)), F.lit(buckets)))
    first = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    winners = bucketed.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= k).drop("_r", "_bucket")
    final = Window.partitionBy(*groups).orderBy(*order)
    return winners.withColumn(rank, F.row_number().over(final)).filter(F.col(rank) <= k)
