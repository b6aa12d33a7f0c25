"""Joins against a side that is expected to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import materialize


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left") -> DataFrame:
    """Join ``big`` to a side expected to be small, stored first.

    Spark then knows the side's size in bytes and broadcasts it if that is
    within ``spark.sql.autoBroadcastJoinThreshold``; a larger side is joined by
    a shuffle, which AQE splits at skewed keys.
    """
    return big.join(materialize(small, "join-side"), on, how)
