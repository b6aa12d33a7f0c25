"""Running streaming queries and reading their per-batch outputs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.sinks.tables import read_if_exists


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:020d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the same batch id replaces them."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def stored_batch(df: DataFrame, root: str, batch_id: int) -> DataFrame:
    """:func:`write_batch`, and the rows as read back: for small results with several readers.

    Unlike a cached result, it isn't read in as many tasks as a shuffle has partitions.
    """
    write_batch(df, root, batch_id)
    return df.sparkSession.read.schema(df.schema).parquet(batch_path(root, batch_id))


def start(df: DataFrame, checkpoint: str, mode: str, handler: Callable[[DataFrame, int], None],
          available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start a ``foreachBatch`` query; ``available_now`` processes what is there, then stops."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()


def batches(spark: SparkSession, root: str) -> DataFrame | None:
    """All per-batch outputs under ``root`` with their ``batch`` number."""
    return read_if_exists(spark, root)


def latest_per_key(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame | None:
    """The row from the highest batch per key: the last revision each key received."""
    df = batches(spark, root)
    if df is None:
        return None
    cols = [c for c in df.columns if c not in keys and c != "batch"]
    last = F.max_by(F.struct(*cols), F.col("batch"))
    return df.groupBy(*keys).agg(last.alias("_last")).select(*keys, "_last.*")


def previous_state(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    """What the batch before ``batch_id`` stored under ``root``; empty for the first batch.

    Micro-batch ids are consecutive and every batch stores its state, so a
    missing folder is an error: going on without it would forget earlier records.
    """
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(root, batch_id - 1))


def whole_units(ts: str, size_us: int) -> Column:
    """Number of whole periods of ``size_us`` between the epoch and the timestamp ``ts``."""
    us = F.unix_micros(F.col(ts))
    return ((us - F.pmod(us, F.lit(size_us))) / F.lit(size_us)).cast("bigint")


def add_to_parts(df: DataFrame, root: str, part: str, batch_id: int) -> None:
    """Add one micro-batch's rows to the parts they belong to (folders by column ``part``).

    Each batch keeps files of its own, so nothing stored before is rewritten, and
    a replay of the batch replaces only what it wrote itself.
    """
    (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part, "batch").parquet(root))


def read_parts(spark: SparkSession, root: str, part: str, values: Sequence[int], batch_id: int) -> DataFrame:
    """The rows that batches up to ``batch_id`` added to the given parts; other parts aren't listed."""
    paths = [f"{root}/{part}={value}" for value in values]
    return spark.read.option("basePath", root).parquet(*paths).filter(F.col("batch") <= batch_id)
