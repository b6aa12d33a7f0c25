"""The log-event topic as a stream: HTTP metrics that accept late partitions, and alerts.

Lateness is judged inside each topic partition, by the same rule as on tables.
Every micro-batch stores, under its own batch number, the largest event time of
each partition (``marks``), the counts it adds to 30 s windows (``counts``, by
day) and the requests per day (``days``).  The next batch goes on from there, so
neither the distance between partitions nor a restart changes a result, and a
replayed batch replaces only what it wrote itself.

A partition that arrives hours late changes windows of the past.  The metric rows
of those windows and the running totals of all later ones are then published
again, as documents with the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import events as ev
from tidemark.operators.lateness import ON_TIME, labels_after, marks_after, range_peaks
from tidemark.operators.metrics import metric_rows, status_counts, total_from_sums
from tidemark.plans.weblogs import (
    ALERT_FIELDS, METRIC_NAMES, METRIC_WINDOW, METRIC_WINDOW_US, alert_documents, bad_clients_of, document_sets,
    metric_documents,
)
from tidemark.sinks.index import BulkFolderStore
from tidemark.streaming.common import (
    add_to_parts, batches, latest_per_key, previous_state, read_parts, start, stored_batch, whole_units, write_batch,
)

DAY_US = 24 * 3600 * 1_000_000
MARKS = "partition int, mark timestamp"
DAYS = "day bigint, requests bigint"
METRIC_ROWS = "window_start timestamp, window_end timestamp, metric_name string, metric_value bigint"


def http_metrics_stream(topic: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> list:
    """Start the metrics query over a streaming topic frame that holds each partition in offset order.

    Each micro-batch is decoded once.  Writes ``out_dir/metrics`` (new and revised
    rows per batch), ``out_dir/index`` (metric documents) and ``out_dir/quarantine``
    (rejected messages and unreadable times).
    """
    fields = ("response", "timestamp")

    def emit(batch: DataFrame, batch_id: int) -> None:
        tagged = _tagged(batch, fields, geo=False).persist()
        write_batch(_quarantined(tagged), f"{out_dir}/quarantine", batch_id)
        revise_metrics(tagged.filter(F.col("status") == "ok"), out_dir, batch_id)
        tagged.unpersist()

    return [start(topic, f"{checkpoint_dir}/metrics", "append", emit, available_now)]


def _tagged(messages: DataFrame, fields, geo: bool) -> DataFrame:
    """Decoded messages with status and event time; the text is kept for rejects only."""
    tagged = ev.classify_messages(messages, fields=fields, geo=geo)
    return ev.with_event_time(tagged.withColumn("text", F.when(F.col("status") != "ok", F.col("text"))))


def _quarantined(tagged: DataFrame) -> DataFrame:
    """Messages that can't be decoded, and events without a readable time."""
    untimed = (F.col("status") == "ok") & F.col("event_ts").isNull()
    return (tagged.filter((F.col("status") != "ok") | untimed)
            .select("partition", "offset", F.when(untimed, F.col("timestamp")).otherwise(F.col("text")).alias("value"),
                    F.when(untimed, "bad_time").otherwise(F.col("status")).alias("reason")))


def revise_metrics(events: DataFrame, out_dir: str, batch_id: int) -> None:
    """Count one micro-batch's events (partition, offset, response, event_ts) and publish the rows that change."""
    spark = events.sparkSession
    timed = events.filter(F.col("event_ts").isNotNull()).select("partition", "offset", "response", "event_ts")
    marks = previous_state(spark, f"{out_dir}/marks", batch_id, MARKS)
    # A few rows, which spare the labels and the marks a scan of the events.
    peaks = stored_batch(range_peaks(timed, "partition", "offset", "event_ts"), f"{out_dir}/peaks", batch_id)
    kept = labels_after(timed, marks, ts="event_ts", size_us=METRIC_WINDOW_US, peaks=peaks) \
        .filter(F.col("label") == ON_TIME)
    added = stored_batch(status_counts(kept, "event_ts", METRIC_WINDOW)
                         .withColumn("day", whole_units("window_start", DAY_US)), f"{out_dir}/added", batch_id)
    write_batch(marks_after(peaks, marks, ts="event_ts").coalesce(1), f"{out_dir}/marks", batch_id)
    add_to_parts(added, f"{out_dir}/counts", "day", batch_id)
    days = (previous_state(spark, f"{out_dir}/days", batch_id, DAYS).unionByName(added.select("day", "requests"))
            .groupBy("day").agg(F.sum("requests").alias("requests")))
    write_batch(days.coalesce(1), f"{out_dir}/days", batch_id)
    first = added.agg(F.min(F.unix_micros("window_start"))).first()[0]
    rows = (spark.createDataFrame([], METRIC_ROWS) if first is None
            else _changed_rows(spark, out_dir, batch_id, first))
    rows = stored_batch(rows, f"{out_dir}/metrics", batch_id)
    BulkFolderStore(f"{out_dir}/index").write(metric_documents(rows), batch_id)


def _changed_rows(spark: SparkSession, out_dir: str, batch_id: int, first: int) -> DataFrame:
    """All rows of the windows that the batch added to, and the running totals of all windows after ``first``."""
    days = previous_state(spark, f"{out_dir}/days", batch_id + 1, DAYS)
    later = [row.day for row in days.filter(F.col("day") >= first // DAY_US).select("day").collect()]
    counts = (read_parts(spark, f"{out_dir}/counts", "day", later, batch_id)
              .groupBy("day", "window_start", "window_end")
              .agg(*[F.sum(c).alias(c) for c in ("client_errors", "server_errors", "requests")],
                   F.max(F.col("batch") == batch_id).alias("changed")))
    totals = total_from_sums(counts, days, "day").filter(F.unix_micros("window_start") >= first)
    rows = metric_rows(totals, METRIC_NAMES, ids=("window_start", "window_end", "changed"))
    return rows.filter(F.col("changed") | (F.col("metric_name") == "total_requests")).drop("changed")


def http_metrics_stream_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last revision of every metric row."""
    return latest_per_key(spark, f"{out_dir}/metrics", ["window_start", "metric_name"]).select(
        "window_start", "window_end", "metric_name", "metric_value")


# --------------------------------------------------------------- one decoding, several branches

DECODED = ("partition int, offset bigint, text string, status string, clientip string, response string, "
           "timestamp string, geoip struct<country_code2:string,continent_code:string,ip:string,latitude:double,"
           "country_code3:string,location:struct<lon:double,lat:double>,longitude:double,"
           "country_name:string,timezone:string>, event_ts timestamp")


def decode_stream(topic: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> list:
    """Decode the topic once into ``out_dir/decoded``, which the branches read as a stream.

    Spark's file sink lists each batch's files in one step, so a branch never sees
    part of a batch, and a replayed batch isn't added again.
    """
    writer = (_tagged(topic, ("clientip", "response", "timestamp"), geo=True).writeStream.format("parquet")
              .option("path", f"{out_dir}/decoded").option("checkpointLocation", f"{checkpoint_dir}/decode"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return [writer.start()]


def _branch(spark: SparkSession, name: str, out_dir: str, checkpoint_dir: str, emit, available_now: bool):
    decoded = spark.readStream.schema(DECODED).parquet(f"{out_dir}/decoded")
    return start(decoded, f"{checkpoint_dir}/{name}", "append", emit, available_now)


def metrics_branch(spark: SparkSession, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """The metrics of the decoded events, in ``out_dir/metrics-branch``."""
    return _branch(spark, "metrics", out_dir, checkpoint_dir, lambda batch, batch_id: revise_metrics(
        batch.filter(F.col("status") == "ok"), f"{out_dir}/metrics-branch", batch_id), available_now)


def alerts_branch(spark: SparkSession, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """The alerts of the decoded events, in ``out_dir/alerts-branch``."""
    return _branch(spark, "alerts", out_dir, checkpoint_dir, lambda batch, batch_id: _add_alerts(
        bad_clients_of(batch.filter(F.col("status") == "ok")), f"{out_dir}/alerts-branch", batch_id), available_now)


def rejects_branch(spark: SparkSession, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """The quarantine of the decoded topic, in ``out_dir/quarantine``."""
    return _branch(spark, "rejects", out_dir, checkpoint_dir, lambda batch, batch_id: write_batch(
        _quarantined(batch), f"{out_dir}/quarantine", batch_id), available_now)


BRANCHES = {"metrics": metrics_branch, "alerts": alerts_branch, "rejects": rejects_branch}


def branch_streams(spark: SparkSession, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> list:
    """Start every branch; each has a checkpoint of its own and can be stopped and started alone."""
    return [branch(spark, out_dir, checkpoint_dir, available_now) for branch in BRANCHES.values()]


def fan_out_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows that each branch holds: metric rows, alerts and undecodable messages."""
    rejects = batches(spark, f"{out_dir}/quarantine").filter(F.col("reason") != "bad_time")
    sides = {"metrics": http_metrics_stream_result(spark, f"{out_dir}/metrics-branch"),
             "alerts": bad_clients_stream_result(spark, f"{out_dir}/alerts-branch"), "rejects": rejects}
    counts = [side.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("branch"), "row_count")
              for name, side in sides.items()]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def log_analytics_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The documents of both branches: metric rows and alerts, told apart by ``index``."""
    return document_sets(http_metrics_stream_result(spark, f"{out_dir}/metrics-branch"),
                         bad_clients_stream_result(spark, f"{out_dir}/alerts-branch"))


# --------------------------------------------------------------- alerts

def _add_alerts(alerts: DataFrame, out_dir: str, batch_id: int) -> None:
    BulkFolderStore(f"{out_dir}/index").write(alert_documents(alerts), batch_id)


def bad_clients_stream(topic: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> list:
    """Start the alert query: alerts are merged into an index keyed by partition and offset."""
    alerts = bad_clients_of(ev.decode_log_events(topic, fields=ALERT_FIELDS, geo=True))
    return [start(alerts, f"{checkpoint_dir}/alerts", "append",
                  lambda batch, batch_id: _add_alerts(batch, out_dir, batch_id), available_now)]


def bad_clients_stream_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Alerts held by the index: one per (partition, offset), whatever was replayed."""
    docs = BulkFolderStore(f"{out_dir}/index").documents(spark)
    schema = "ip string, location struct<lon:double,lat:double>, timestamp string"
    parsed = docs.select("doc_id", F.from_json("source", schema).alias("s"))
    pos = F.split(F.col("doc_id"), "-")
    return parsed.select(pos[0].cast("int").alias("partition"), pos[1].cast("bigint").alias("offset"),
                         "s.ip", "s.location", "s.timestamp")
