"""Usage samples as a stream: severity counters per metric and minute, overwritten when revised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.usage import severity_documents, usage_severity_of
from tidemark.sinks.index import BulkFolderStore
from tidemark.streaming.common import latest_per_key, start, write_batch


def usage_severity_stream(samples: DataFrame, out_dir: str, checkpoint_dir: str, delay: str = "1 minute",
                          available_now: bool = True):
    """Update-mode counters on arrival time; each revision re-indexes the window's documents by id."""
    counters = usage_severity_of(samples.withWatermark("received_at", delay))
    store = BulkFolderStore(f"{out_dir}/index")

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch, f"{out_dir}/revisions", batch_id)
        store.write(severity_documents(batch), batch_id)
        batch.unpersist()

    return start(counters, f"{checkpoint_dir}/severity", "update", emit, available_now)


def usage_severity_stream_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest value of every counter document."""
    return latest_per_key(spark, f"{out_dir}/revisions", ["window_start", "metric_name"]).select(
        "window_start", "window_end", "metric_name", F.col("metric_value").cast("bigint").alias("metric_value"))
