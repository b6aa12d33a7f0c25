"""Jobs over the topic of JSON log events.

The core is two branches over one decoding of the topic:

* metrics: per 30 s event-time window, 4xx and 5xx counts and the running
  total of requests, after a zero-delay watermark judged per topic partition;
* alerts: one alert per 4xx request from a blacklisted client address.

Around them are the decoding, quarantine, lateness, reporting and index
jobs built from the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.defaults import ALERT_INDEX as DEFAULT_ALERT_INDEX
from tidemark.defaults import METRIC_INDEX as DEFAULT_METRIC_INDEX
from tidemark.defaults import METRIC_NAMES as DEFAULT_METRIC_NAMES
from tidemark.defaults import METRIC_WINDOW
from tidemark.functions import parse_log_time
from tidemark.operators import events as ev
from tidemark.operators.filters import alert_payload, blacklist_filter, status_class_filter
from tidemark.operators.lateness import ON_TIME, lateness_labels, prefix_max_before
from tidemark.operators.metrics import metric_rows, stamp_metrics
from tidemark.operators.metrics import running_total as add_running_total
from tidemark.operators.metrics import status_counts as window_status_counts
from tidemark.operators.trailing import trailing_stats
from tidemark.plans.common import SECOND_US, load, quarantine
from tidemark.session import materialize, scratch_path
from tidemark.sinks.index import BulkFolderStore, index_documents as to_index_requests
from tidemark.sinks.index import position_id, window_metric_id
from tidemark.sinks.tables import AppendOnlyKeyedTable
from tidemark.sources import topics

METRIC_WINDOW_US = 30 * SECOND_US
METRIC_NAMES = list(DEFAULT_METRIC_NAMES)
METRIC_INDEX, METRIC_TYPE = DEFAULT_METRIC_INDEX
ALERT_INDEX, ALERT_TYPE = DEFAULT_ALERT_INDEX
ALERT_FIELDS = ("clientip", "response", "timestamp")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "log_messages")


# --------------------------------------------------------------- DataFrame jobs

def http_metrics_of(timed: DataFrame, size_us: int = METRIC_WINDOW_US) -> DataFrame:
    """Timed events (partition, offset, response, event_ts) -> three metric rows per window.

    An event is dropped when an earlier event of its partition has a time at
    or after the end of the event's window (a zero-delay watermark per topic
    partition).  Kept events are counted per window; ``total_requests`` is the
    number of kept events in all windows starting no later.
    """
    kept = lateness_labels(timed, "partition", "offset", "event_ts", size_us, 0).filter(F.col("label") == ON_TIME)
    counts = window_status_counts(kept, "event_ts", f"{size_us // SECOND_US} seconds")
    totals = add_running_total(counts)
    return metric_rows(totals, METRIC_NAMES)


def bad_clients_of(events: DataFrame) -> DataFrame:
    """Decoded events -> one alert per 4xx request from a blacklisted address (no de-duplication)."""
    return alert_payload(blacklist_filter(status_class_filter(events)))


def metric_documents(metrics: DataFrame) -> DataFrame:
    """Metric rows -> index requests for index 'metric', type 'data', id from window and name."""
    stamped = stamp_metrics(metrics)
    return to_index_requests(stamped, METRIC_INDEX, METRIC_TYPE, window_metric_id(),
                             ["metric_name", "metric_value", "timestamp", "window_start", "window_end"])


def alert_documents(alerts: DataFrame) -> DataFrame:
    """Alerts -> index requests for index 'bad-client', id from partition and offset."""
    return to_index_requests(alerts, ALERT_INDEX, ALERT_TYPE, position_id(),
                             ["ip", "location", "timestamp"], keep=["partition", "offset"])


def document_sets(metrics: DataFrame, alerts: DataFrame) -> DataFrame:
    """Metric rows and alerts in one table, told apart by ``index``; the other kind's columns are null."""
    null = F.lit(None)
    metric_part = metrics.select(
        F.lit(METRIC_INDEX).alias("index"), "window_start", "window_end", "metric_name", "metric_value",
        null.cast("int").alias("partition"), null.cast("bigint").alias("offset"), null.cast("string").alias("ip"),
        null.cast("struct<lon:double,lat:double>").alias("location"), null.cast("string").alias("timestamp"))
    alert_part = alerts.select(
        F.lit(ALERT_INDEX).alias("index"), null.cast("timestamp").alias("window_start"),
        null.cast("timestamp").alias("window_end"), null.cast("string").alias("metric_name"),
        null.cast("bigint").alias("metric_value"), "partition", "offset", "ip", "location", "timestamp")
    return metric_part.unionByName(alert_part)


def _timed_events(spark: SparkSession, data_dir: str, fields=("response", "timestamp"), geo=False,
                  stored: bool = False) -> DataFrame:
    """Decoded events with a readable time.  ``stored`` writes the narrow result once for jobs that
    read it twice (the lateness rules derive a small table from the rows and join it back)."""
    events = ev.log_event_time(ev.decode_log_events(messages(spark, data_dir), fields=fields, geo=geo))
    return materialize(events, "timed-events") if stored else events


def _decoded_once(spark: SparkSession, data_dir: str, fields, geo: bool, label: str) -> DataFrame:
    """Decode the topic once into a stored table of status + needed fields (text kept for rejects only)."""
    tagged = ev.classify_messages(messages(spark, data_dir), fields=fields, geo=geo)
    narrow = tagged.withColumn("text", F.when(F.col("status") != "ok", F.col("text")))
    return materialize(narrow, label)


# --------------------------------------------------------------- registered jobs

def topic_value_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-event topic's values as text with partition and offset."""
    return topics.topic_value_scan(messages(spark, data_dir))


def topic_start_position(spark: SparkSession, data_dir: str, start: str = "latest",
                         as_of: str = "2025-03-03 03:00:00") -> DataFrame:
    """Records a consumer starting at the topic's end as of ``as_of`` reads (partition, offset, value)."""
    picked = topics.topic_start_position(messages(spark, data_dir), start, as_of)
    return topics.topic_value_scan(picked)


def decode_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, nested log rows for every decodable message."""
    return ev.decode_log_events(messages(spark, data_dir))


def log_event_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that are not valid UTF-8 holding one JSON object, with the reason."""
    return ev.log_event_rejects(messages(spark, data_dir))


def log_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with their parsed event time; events whose time does not parse are quarantined."""
    events = materialize(ev.decode_log_events(messages(spark, data_dir), fields=("timestamp",), geo=False),
                         "events-timestamp")
    quarantine(ev.untimed_events(events), "event-time")
    return ev.log_event_time(events).select("partition", "offset", "timestamp", "event_ts")


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 30 s window of event time: client errors, server errors and requests (no late drop)."""
    return status_counts_of(_timed_events(spark, data_dir))


def status_counts_of(timed: DataFrame) -> DataFrame:
    """Timed events (``response``, ``event_ts``; a landed events table works too) -> counts per 30 s window."""
    return window_status_counts(timed.filter(F.col("event_ts").isNotNull()), "event_ts", METRIC_WINDOW)


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-window request counts with the running total so far, the current window included."""
    return running_total_of(_timed_events(spark, data_dir))


def running_total_of(timed: DataFrame) -> DataFrame:
    return add_running_total(status_counts_of(timed)).select("window_start", "window_end", "requests",
                                                             "total_requests")


def http_metrics(spark: SparkSession, data_dir: str, on_error: str = "quarantine") -> DataFrame:
    """The metrics branch as a job.

    Decodes the topic, quarantines undecodable messages (with partition and
    offset) and events without a readable time, computes the metrics, and
    writes them as documents of index 'metric', type 'data', whose ids come
    from window and metric name, so a re-run replaces rather than duplicates.
    ``on_error`` decides what an unreadable event time does: 'quarantine'
    (left out), 'now' (stamped with the current time, then usually dropped
    as late) or 'fail'.
    """
    decoded = _decoded_once(spark, data_dir, ("response", "timestamp"), False, "decoded-metrics")
    events = ev.events_of(decoded, ("response", "timestamp"), geo=False)
    untimed = ev.untimed_events(events).select("partition", "offset", F.col("timestamp").alias("value"),
                                               F.lit("bad_time").alias("reason"))
    quarantine(ev.rejects_of(decoded).unionByName(untimed), "log-messages")
    metrics = materialize(http_metrics_of(ev.log_event_time(events, on_error=on_error)), "http-metrics")
    BulkFolderStore(scratch_path(spark, "index-metric")).write(metric_documents(metrics), batch_id=0)
    return metrics


def bad_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert branch as a job: alerts, written to index 'bad-client' with ids from partition and offset."""
    decoded = _decoded_once(spark, data_dir, ALERT_FIELDS, True, "decoded-alerts")
    quarantine(ev.rejects_of(decoded), "log-messages")
    alerts = materialize(bad_clients_of(ev.events_of(decoded, ALERT_FIELDS, geo=True)), "alerts")
    BulkFolderStore(scratch_path(spark, "index-bad-client")).write(alert_documents(alerts), batch_id=0)
    return alerts


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts computed without side effects."""
    events = ev.decode_log_events(messages(spark, data_dir), fields=ALERT_FIELDS, geo=True)
    return bad_clients_of(events)


def index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts as search-index requests with stable ids and a geo-point location."""
    return alert_documents(alerts(spark, data_dir))


def index_bulk_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the alert documents twice as bulk requests (at most 1,000 actions each); return the stored index."""
    docs = materialize(alert_documents(alerts(spark, data_dir)), "alert-documents")
    store = BulkFolderStore(scratch_path(spark, "index-store"), max_actions=1000)
    store.write(docs, batch_id=1)
    store.write(docs, batch_id=2)
    return store.documents(spark).select("index", "doc_id", "source")


def fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode once, feed the metrics and alert branches, and report each branch's output size.

    The decoded table is stored once and read by both branches; each branch
    writes its own output folder.
    """
    fields = ("clientip", "response", "timestamp")
    decoded = _decoded_once(spark, data_dir, fields, True, "decoded-shared")
    events = ev.events_of(decoded, fields, geo=True)
    metrics_dir = scratch_path(spark, "branch-metrics")
    alerts_dir = scratch_path(spark, "branch-alerts")
    http_metrics_of(ev.log_event_time(events)).write.parquet(metrics_dir)
    bad_clients_of(events).write.parquet(alerts_dir)
    counted = [
        spark.read.parquet(metrics_dir).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("metrics").alias("branch"), "row_count"),
        spark.read.parquet(alerts_dir).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("alerts").alias("branch"), "row_count"),
        ev.rejects_of(decoded).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("rejects").alias("branch"), "row_count"),
    ]
    return counted[0].unionByName(counted[1]).unionByName(counted[2])


def log_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both branches over one decoding, delivered as one document set per index.

    Metric rows carry the window columns, alert rows the alert columns; the
    other side's columns are null.  Both document sets are written to the
    index store with deterministic ids.
    """
    fields = ("clientip", "response", "timestamp")
    decoded = _decoded_once(spark, data_dir, fields, True, "decoded-shared")
    quarantine(ev.rejects_of(decoded), "log-messages")
    events = ev.events_of(decoded, fields, geo=True)
    metrics = materialize(http_metrics_of(ev.log_event_time(events)), "http-metrics")
    found = materialize(bad_clients_of(events), "alerts")
    store = BulkFolderStore(scratch_path(spark, "index-store"))
    store.write(metric_documents(metrics), batch_id=0)
    store.write(alert_documents(found).drop("partition", "offset"), batch_id=1)
    return document_sets(metrics, found)


def ascending_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each timed event on time or dropped under a zero-delay watermark per partition (30 s windows)."""
    return ascending_watermark_of(_timed_events(spark, data_dir, fields=("timestamp",), stored=True))


def ascending_watermark_of(timed: DataFrame) -> DataFrame:
    timed = timed.filter(F.col("event_ts").isNotNull())
    labelled = lateness_labels(timed, "partition", "offset", "event_ts", METRIC_WINDOW_US, 0)
    return labelled.select("partition", "offset", "event_ts", "window_end", "label")


def late_data_report(spark: SparkSession, data_dir: str, grace_us: int = 60 * SECOND_US) -> DataFrame:
    """Per topic partition: events on time, late within the grace period, too late, and the largest lag.

    Uses the exact running maximum of earlier event times per partition,
    computed in bounded position ranges so a hot partition spreads over tasks.
    """
    return late_data_report_of(_timed_events(spark, data_dir, fields=("timestamp",), stored=True), grace_us)


def late_data_report_of(timed: DataFrame, grace_us: int = 60 * SECOND_US) -> DataFrame:
    timed = timed.filter(F.col("event_ts").isNotNull())
    withmax = prefix_max_before(timed, "partition", "offset", "event_ts", out="_m")
    m = F.unix_micros(F.col("_m"))
    us = F.unix_micros(F.col("event_ts"))
    e = us - F.pmod(us, F.lit(METRIC_WINDOW_US)) + F.lit(METRIC_WINDOW_US)
    lag = F.greatest(F.max(m - us), F.lit(0)).cast("double") / F.lit(float(SECOND_US))
    return (withmax.groupBy("partition")
            .agg(F.count_if(F.col("_m").isNull() | (m < e)).alias("on_time"),
                 F.count_if((m >= e) & (m < e + F.lit(grace_us))).alias("late_60s"),
                 F.count_if(m >= e + F.lit(grace_us)).alias("dropped_60s"),
                 F.coalesce(lag, F.lit(0.0)).alias("max_lag_seconds")))


def client_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 30 s window and client address: requests, client errors and server errors."""
    return client_request_counts_of(_timed_events(spark, data_dir, fields=("clientip", "response", "timestamp")))


def client_request_counts_of(timed: DataFrame) -> DataFrame:
    timed = timed.filter(F.col("event_ts").isNotNull())
    counts = window_status_counts(timed, "event_ts", METRIC_WINDOW, keys=["clientip"])
    return counts.select("window_start", "clientip", "requests", "client_errors", "server_errors")


def alerts_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts and distinct alerting addresses per client country (null country is one group)."""
    events = ev.decode_log_events(messages(spark, data_dir), fields=ALERT_FIELDS, geo=True)
    found = blacklist_filter(status_class_filter(events))
    return (found.groupBy(F.col("geoip.country_code2").alias("country_code2"))
            .agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("clientip").alias("distinct_ips")))


def blacklisted_client_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per blacklisted address: number of alerts and the first and last readable event time."""
    found = alerts(spark, data_dir).withColumn("_ts", parse_log_time(F.col("timestamp")))
    return (found.groupBy("ip")
            .agg(F.count(F.lit(1)).alias("alerts"), F.min("_ts").alias("first_seen"),
                 F.max("_ts").alias("last_seen")))


def redelivery_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct message value: its first delivery (least partition, offset) and copy count."""
    first = F.min(F.struct("partition", "offset"))
    return (messages(spark, data_dir).groupBy("value")
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
            .select("_first.partition", "_first.offset", "value", "copies"))


def land_log_events(events: DataFrame, table_path: str) -> DataFrame:
    """Add decoded, timed events to an hour-partitioned table, skipping stored (partition, offset)."""
    store = AppendOnlyKeyedTable(table_path, ["partition", "offset"])
    rows = events.select("partition", "offset", "clientip", "response", "request", "timestamp",
                         parse_log_time(F.col("timestamp")).alias("event_ts"))
    rows = rows.withColumn("event_hour", F.date_trunc("hour", F.col("event_ts")))
    landed = store.add_new(rows, partition_by=["event_hour"], prune_on="event_hour")
    return landed.withColumn("event_hour", F.col("event_hour").cast("timestamp"))


def log_event_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the decodable events into an hour-partitioned table; a second run adds nothing."""
    fields = ("clientip", "response", "request", "timestamp")
    decoded = _decoded_once(spark, data_dir, fields, False, "decoded-landing")
    quarantine(ev.rejects_of(decoded), "log-messages")
    events = ev.events_of(decoded, fields, geo=False)
    path = scratch_path(spark, "landed-events")
    land_log_events(events, path)
    landed = land_log_events(events, path)
    return landed.select("partition", "offset", "clientip", "response", "request", "timestamp",
                         "event_ts", "event_hour")


def error_spikes_of(counts: DataFrame, history: int = 20, threshold: float = 4.0,
                    min_history: int = 10) -> DataFrame:
    """Per-window counts (window_start, client_errors, server_errors) -> baselines, scores and ``is_spike``.

    Normal behaviour is learned from the previous ``history`` windows that
    held events: their mean and standard deviation per counter.  A window's
    score per counter is its z-score against that baseline (null while fewer
    than ``min_history`` windows of history exist or the history does not vary); the
    window is a spike when either score reaches ``threshold``.  The trailing
    frame is evaluated in blocks of windows (see ``trailing_stats``), never
    over raw events and never in one task.
    """
    counters = ("client_errors", "server_errors")
    out = trailing_stats(counts, "window_start", counters, history)
    for c in counters:
        mean, std = F.col(f"{c}_mean"), F.col(f"{c}_std")
        out = (out.withColumn(f"{c}_baseline", mean)
               .withColumn(f"{c}_score", F.when((F.col("_depth") >= min_history) & (std > 0),
                                                (F.col(c) - mean) / std)))
    spike = (F.coalesce(F.col("client_errors_score") >= threshold, F.lit(False))
             | F.coalesce(F.col("server_errors_score") >= threshold, F.lit(False)))
    return (out.withColumn("is_spike", spike)
            .drop(*[f"{c}_{s}" for c in counters for s in ("mean", "std")], "_depth"))


def error_spike_detection(spark: SparkSession, data_dir: str, history: int = 20,
                          threshold: float = 4.0) -> DataFrame:
    """Flag 30 s windows whose 4xx or 5xx count is far above the recent normal of the log stream."""
    return error_spikes_of(status_counts_of(_timed_events(spark, data_dir)), history, threshold)


def http_metrics_from_messages(msgs: DataFrame) -> DataFrame:
    """Topic frame -> metric rows (decode, event time, watermark, counts, running total)."""
    events = ev.decode_log_events(msgs, fields=("response", "timestamp"), geo=False)
    return http_metrics_of(ev.log_event_time(events))


def alerts_from_messages(msgs: DataFrame) -> DataFrame:
    """Topic frame -> alerts."""
    return bad_clients_of(ev.decode_log_events(msgs, fields=ALERT_FIELDS, geo=True))


def metric_index_rows(metrics: DataFrame) -> DataFrame:
    """Metric rows in the stored index shape, keyed by (window_start, metric_name)."""
    return metrics.select("window_start", "window_end", "metric_name", "metric_value")


# --------------------------------------------------------------- reference SQL (DuckDB)
# The same jobs as plain SQL over the ``log_messages`` table; the tests compare
# each job with its statement.  Decodable events are valid UTF-8 texts whose
# JSON type is OBJECT; the per-partition watermark is a running maximum over
# earlier offsets.

def _log_time_sql(col: str) -> str:
    from tidemark.plans.accesslogs import log_time_sql
    return log_time_sql(col)


def _window_sql(ts: str, size_us: int) -> str:
    return f"make_timestamp((epoch_us({ts}) // {size_us}) * {size_us})"


EVENTS_SQL = """
SELECT partition, "offset", try(text ->> '$.response') AS response, try(text ->> '$.clientip') AS clientip,
       try(text ->> '$.timestamp') AS timestamp, try(text ->> '$.geoip.country_code2') AS country_code2
FROM (SELECT partition, "offset", try(decode(value)) AS text FROM log_messages)
WHERE text IS NOT NULL AND try(json_type(text)) = 'OBJECT'
"""

TIMED_EVENTS_SQL = f"""
SELECT *, {_window_sql('event_ts', METRIC_WINDOW_US)} AS window_start
FROM (SELECT *, {_log_time_sql('timestamp')} AS event_ts FROM ({EVENTS_SQL})) WHERE event_ts IS NOT NULL
"""

_WATERMARKED_SQL = f"""
SELECT *, window_start + INTERVAL 30 SECOND AS window_end,
       max(event_ts) OVER (PARTITION BY partition ORDER BY "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
FROM ({TIMED_EVENTS_SQL})
"""

LOG_EVENT_TIME_SQL = f'SELECT partition, "offset", timestamp, event_ts FROM ({TIMED_EVENTS_SQL})'

STATUS_COUNTS_SQL = f"""
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end,
       count(*) FILTER (WHERE starts_with(response, '4')) AS client_errors,
       count(*) FILTER (WHERE starts_with(response, '5')) AS server_errors, count(*) AS requests
FROM ({TIMED_EVENTS_SQL}) GROUP BY window_start
"""

RUNNING_TOTAL_SQL = f"""
SELECT window_start, window_end, requests, CAST(sum(requests) OVER (ORDER BY window_start) AS BIGINT) AS total_requests
FROM ({STATUS_COUNTS_SQL})
"""

CLIENT_REQUEST_COUNTS_SQL = f"""
SELECT window_start, clientip, count(*) AS requests,
       count(*) FILTER (WHERE starts_with(response, '4')) AS client_errors,
       count(*) FILTER (WHERE starts_with(response, '5')) AS server_errors
FROM ({TIMED_EVENTS_SQL}) GROUP BY window_start, clientip
"""

HTTP_METRICS_SQL = f"""
WITH kept AS (SELECT * FROM ({_WATERMARKED_SQL}) WHERE prior_max IS NULL OR prior_max < window_end),
counts AS (
  SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end,
         count(*) FILTER (WHERE starts_with(response, '4')) AS client_errors,
         count(*) FILTER (WHERE starts_with(response, '5')) AS server_errors, count(*) AS requests
  FROM kept GROUP BY window_start),
totals AS (SELECT *, CAST(sum(requests) OVER (ORDER BY window_start) AS BIGINT) AS total_requests FROM counts)
SELECT window_start, window_end, 'client_errors' AS metric_name, client_errors AS metric_value FROM totals
UNION ALL SELECT window_start, window_end, 'server_errors', server_errors FROM totals
UNION ALL SELECT window_start, window_end, 'total_requests', total_requests FROM totals
"""

ASCENDING_WATERMARK_SQL = f"""
SELECT partition, "offset", event_ts, window_end,
       CASE WHEN prior_max IS NULL OR prior_max < window_end THEN 'on_time' ELSE 'dropped' END AS label
FROM ({_WATERMARKED_SQL})
"""

LATE_DATA_REPORT_SQL = f"""
SELECT partition,
       count(*) FILTER (WHERE prior_max IS NULL OR prior_max < window_end) AS on_time,
       count(*) FILTER (WHERE prior_max >= window_end AND prior_max < window_end + INTERVAL 60 SECOND) AS late_60s,
       count(*) FILTER (WHERE prior_max >= window_end + INTERVAL 60 SECOND) AS dropped_60s,
       greatest(coalesce(max(epoch_us(prior_max) - epoch_us(event_ts)), 0), 0) / 1e6 AS max_lag_seconds
FROM ({_WATERMARKED_SQL}) GROUP BY partition
"""

_ALERT_EVENTS_SQL = f"""
SELECT * FROM ({EVENTS_SQL})
WHERE starts_with(response, '4') AND clientip IS NOT NULL AND regexp_full_match(clientip, '12.*')
"""

ALERTS_BY_COUNTRY_SQL = f"""
SELECT country_code2, count(*) AS alerts, count(DISTINCT clientip) AS distinct_ips
FROM ({_ALERT_EVENTS_SQL}) GROUP BY country_code2
"""

BLACKLISTED_CLIENT_ACTIVITY_SQL = f"""
SELECT clientip AS ip, count(*) AS alerts, min(ts) AS first_seen, max(ts) AS last_seen
FROM (SELECT *, {_log_time_sql('timestamp')} AS ts FROM ({_ALERT_EVENTS_SQL})) GROUP BY clientip
"""

REDELIVERY_DEDUPE_SQL = """
SELECT first.p AS partition, first.o AS "offset", value, copies
FROM (SELECT value, min({'p': partition, 'o': "offset"}) AS first, count(*) AS copies
      FROM log_messages GROUP BY value)
"""
