"""Access-log files as a stream: each new file is parsed, enriched and published once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import accesslog
from tidemark.plans.accesslogs import enriched_events, published_events
from tidemark.sinks.topic import topic_json_sink
from tidemark.sources.logfiles import log_file_stream
from tidemark.streaming.common import start, write_batch


def log_ingest_stream(spark: SparkSession, root: str, geo_ranges: DataFrame, out_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = 1000, available_now: bool = True,
                      relative_paths: bool = True):
    """Watch ``root`` for access-log files; the checkpoint remembers which files were ingested.

    Each micro-batch publishes its parsed, enriched events as keyless JSON to
    ``out_dir/topic`` and quarantines lines that do not parse, with their
    path, to ``out_dir/quarantine``.  ``host`` is the folder the file sits
    in; with ``relative_paths`` the watched root is removed from ``path``.
    A micro-batch reads its files once for each of the two outputs and keeps no lines
    in memory, so it can take many files and use all cores.
    """
    lines = log_file_stream(spark, root, max_files_per_trigger=max_files_per_trigger)
    if relative_paths:
        prefix = root.rstrip("/")
        lines = lines.withColumn("path", F.when(F.col("path").startswith(prefix),
                                                F.substring(F.col("path"), len(prefix) + 1, 1 << 30))
                                 .otherwise(F.col("path")))
    # The web host is the name of the folder a log file sits in.
    lines = lines.withColumn("host", F.substring_index(F.substring_index("path", "/", -2), "/", 1))

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(accesslog.access_log_rejects(batch), f"{out_dir}/quarantine", batch_id)
        events = enriched_events(batch, geo_ranges)
        topic_json_sink(events, f"{out_dir}/topic/batch={batch_id:020d}", topic="weblogs", mode="overwrite")

    return start(lines, f"{checkpoint_dir}/ingest", "append", emit, available_now)


def log_ingest_stream_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return published_events(spark, f"{out_dir}/topic")
