"""The counter feed as a stream: digests, relays and revised length signatures.

Every micro-batch adds its records to the windows they belong to, as rows of their
own, stored by hour of the window.  A window's text is put together only when it is
published, from the rows of all batches and in the order that the jobs on tables
use.  So no state holds a whole window, and a topic partition that is far behind
still gets its records in the right place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import utf16_length
from tidemark.operators.concat import ordered_concat
from tidemark.operators.filters import non_empty_filter
from tidemark.operators.lateness import DROPPED, labels_after, marks_after
from tidemark.plans.feed import ARRIVAL_ORDER, DIGEST_WINDOW_US, LATENESS_US, RELAY_KEY, decoded, with_window
from tidemark.sinks.console import console_sink
from tidemark.sinks.topic import as_messages, window_message_id
from tidemark.streaming.common import (
    add_to_parts, latest_per_key, previous_state, read_parts, start, whole_units, write_batch,
)

HOUR_US = 3600 * 1_000_000
MARKS = "partition int, mark timestamp"


def _windows_of(rows: DataFrame, out_dir: str, batch_id: int, keys: list[str], changed: DataFrame | None = None,
                **concat) -> DataFrame | None:
    """Store the batch's ``rows`` and put together the text of every window in ``changed`` (default: theirs).

    Only the hours of those windows are read.  None if no window changed.
    """
    spark = rows.sparkSession
    add_to_parts(rows.withColumn("hour", whole_units("window_start", HOUR_US)), f"{out_dir}/records", "hour", batch_id)
    changed = (rows if changed is None else changed).select(*keys).distinct()
    hours = [row.hour for row in changed.select(whole_units("window_start", HOUR_US).alias("hour")).distinct().collect()]
    if not hours:
        return None
    stored = read_parts(spark, f"{out_dir}/records", "hour", hours, batch_id).join(changed, keys, "left_semi")
    return ordered_concat(stored, ["window_start", "window_end", *keys[1:]], ARRIVAL_ORDER, **concat)


def signature_relay_stream(topic: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Per key and 5 s window, the length signature, published again whenever a record arrives for it.

    Lateness is judged inside each topic partition, as in the job on tables.  Each
    micro-batch publishes the whole signature of the windows that changed to
    ``out_dir/topic`` and keeps these revisions in ``out_dir/revisions``.
    """
    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = decoded(batch).filter(F.col("key").isNotNull()).persist()
        marks = previous_state(spark, f"{out_dir}/marks", batch_id, MARKS)
        write_batch(marks_after(records, marks).coalesce(1), f"{out_dir}/marks", batch_id)
        kept = labels_after(records, marks, size_us=DIGEST_WINDOW_US, lateness_us=LATENESS_US) \
            .filter(F.col("label") != DROPPED)
        rows = non_empty_filter(kept).select("window_start", "window_end", "key", *ARRIVAL_ORDER,
                                             utf16_length(F.col("value")).cast("string").alias("length")).persist()
        signatures = _windows_of(rows, out_dir, batch_id, ["window_start", "key"], value="length", out="signature")
        if signatures is not None:
            signatures = signatures.select("window_start", "window_end", "key", "signature").persist()
            write_batch(signatures, f"{out_dir}/revisions", batch_id)
            write_batch(as_messages(signatures, F.col("signature"), key=F.lit(RELAY_KEY),
                                    message_id=window_message_id("key")), f"{out_dir}/topic", batch_id)
            signatures.unpersist()
        rows.unpersist()
        records.unpersist()

    return start(topic, f"{checkpoint_dir}/signatures", "append", emit, available_now)


def signature_relay_stream_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last signature published per key and window."""
    return latest_per_key(spark, f"{out_dir}/revisions", ["window_start", "key"]).select(
        "window_start", "window_end", "key", "signature")


def _clock(rows: DataFrame, us) -> int:
    """The latest of the given microsecond times; before all times if there are no rows."""
    latest = rows.agg(F.max(us)).first()[0]
    return -(1 << 62) if latest is None else latest


def value_relay_stream(topic: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """One message per 5 s window, published once, when a later record has closed the window.

    Records that arrive after their window was published are left out.
    """
    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = with_window(decoded(batch)).persist()
        before = _clock(previous_state(spark, f"{out_dir}/clock", batch_id, "clock bigint"), F.col("clock"))
        now = max(before, _clock(records, F.unix_micros("timestamp")))
        write_batch(spark.createDataFrame([(now,)], "clock bigint"), f"{out_dir}/clock", batch_id)
        end = F.unix_micros("window_end")
        rows = records.filter(F.col("value").isNotNull() & (end > before)) \
            .select("window_start", "window_end", "value", *ARRIVAL_ORDER)
        windows = previous_state(spark, f"{out_dir}/open", batch_id, "window_start timestamp, window_end timestamp") \
            .unionByName(rows.select("window_start", "window_end")).distinct().persist()
        write_batch(windows.filter(end > now), f"{out_dir}/open", batch_id)
        complete = windows.filter(end <= now)
        relay = _windows_of(rows, out_dir, batch_id, ["window_start"], complete, value="value")
        if relay is not None:
            relay = relay.select("window_start", "window_end", F.lit(RELAY_KEY).alias("key"), "value").persist()
            write_batch(relay, f"{out_dir}/windows", batch_id)
            write_batch(as_messages(relay, F.col("value"), key=F.lit(RELAY_KEY), message_id=window_message_id()),
                        f"{out_dir}/topic", batch_id)
            relay.unpersist()
        windows.unpersist()
        records.unpersist()

    return start(topic, f"{checkpoint_dir}/relay", "append", emit, available_now)


def value_relay_stream_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The windows published so far."""
    return spark.read.parquet(f"{out_dir}/windows").drop("batch")


def record_digest_stream(topic: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Print each window's ``key:value`` line, and print it again whenever a record arrives for it."""
    def emit(batch: DataFrame, batch_id: int) -> None:
        rows = with_window(decoded(batch)).filter(F.col("value").isNotNull()) \
            .select("window_start", "window_end", "key", "value", *ARRIVAL_ORDER).persist()
        digest = _windows_of(rows, out_dir, batch_id, ["window_start"], value="value", first="key", first_out="key")
        if digest is not None:
            line = F.concat(F.coalesce(F.col("key"), F.lit("null")), F.lit(":"), F.col("value"))
            digest = digest.select("window_start", "window_end", line.alias("line")).persist()
            console_sink(digest)
            write_batch(digest, f"{out_dir}/prints", batch_id)
            digest.unpersist()
        rows.unpersist()

    return start(topic, f"{checkpoint_dir}/digest", "append", emit, available_now)


def record_digest_stream_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last printed line per window."""
    return latest_per_key(spark, f"{out_dir}/prints", ["window_start"]).select("window_start", "window_end", "line")
