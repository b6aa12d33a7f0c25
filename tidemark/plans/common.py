"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import ensure_utc, scratch_path, table

SECOND_US = 1_000_000


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table in a UTC session."""
    ensure_utc(spark)
    return table(spark, data_dir, name)


def quarantine(df: DataFrame, label: str) -> str:
    """Write rejected rows to their own folder under the work root; returns the folder."""
    path = scratch_path(df.sparkSession, f"quarantine-{label}")
    df.write.parquet(path)
    return path
