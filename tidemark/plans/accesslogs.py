"""Jobs over raw access-log lines (``message, path, host``) and the geo ranges.

Lines are split with the combined-format pattern; lines that do not match are
quarantined.  Reports group the parsed rows by event time (the line's own time
text, read as a UTC instant), client, country, path or file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import is_dotted_ipv4, parse_log_time
from tidemark.operators import accesslog
from tidemark.operators.geo import geo_enrich as attach_geo
from tidemark.operators.metrics import metric_rows, running_total, starts_with, status_counts
from tidemark.operators.topk import top_k_per_group
from tidemark.plans.common import load, quarantine
from tidemark.session import advised_partition_bytes, materialize, scratch_path
from tidemark.sinks.runs import FileRuns
from tidemark.sinks.topic import topic_json_sink as publish_json
from tidemark.sources.topics import read_topic
from tidemark.schemas import ACCESS_LOG_FIELDS

# Share of all parsed rows a client must reach to be reported as a heavy hitter.
HEAVY_HITTER_SHARE = 0.01
HEAVY_HITTER_LIMIT = 20


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "access_lines")


def ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "geo_ranges")


def parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return accesslog.parse_access_logs(lines(spark, data_dir))


def timed(rows: DataFrame) -> DataFrame:
    """Rows with a readable event time, with ``event_ts``; others are left out.

    Rows that already carry ``event_ts`` (a landed events table) are only filtered.
    """
    if "event_ts" not in rows.columns:
        rows = rows.withColumn("event_ts", parse_log_time(F.col("timestamp")))
    return rows.filter(F.col("event_ts").isNotNull())


def placed(rows: DataFrame, geo_ranges: DataFrame | None) -> DataFrame:
    """Rows with ``geoip``: kept when present (a landed events table), else looked up in ``geo_ranges``."""
    if "geoip" in rows.columns:
        return rows
    if geo_ranges is None:
        raise ValueError("rows carry no geoip column and no geo ranges were given")
    return attach_geo(rows, geo_ranges)


def _minute(rows: DataFrame):
    return F.window(F.col("event_ts"), "1 minute")


# --------------------------------------------------------------- parsing and enrichment

def parse_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven combined-format fields per line; non-matching lines go to the quarantine."""
    raw = lines(spark, data_dir)
    quarantine(accesslog.access_log_rejects(raw), "access-lines")
    return accesslog.parse_access_logs(raw)


def access_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are not in combined log format, unchanged."""
    return accesslog.access_log_rejects(lines(spark, data_dir))


def geo_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows with the geo record of their client address (null when it cannot be placed)."""
    rows = parsed(spark, data_dir).select("message", "path", "clientip")
    return attach_geo(rows, ranges(spark, data_dir))


def enriched_events(raw_lines: DataFrame, geo_ranges: DataFrame) -> DataFrame:
    """Lines -> parsed, geo-enriched log events (message, path, host, fields, geoip)."""
    rows = accesslog.parse_access_logs(raw_lines)
    cols = ["message", "path", "host", *ACCESS_LOG_FIELDS]
    return attach_geo(rows.select(*cols), geo_ranges)


def ingest(raw_lines: DataFrame, geo_ranges: DataFrame, topic_path: str, quarantine_path: str,
           manifest_path: str) -> None:
    """Publish each parsed, enriched line as one keyless JSON message.

    Files that an earlier run took on are skipped.  Every run writes to folders of
    its own, and one that broke off is done again in the same folders (see
    :class:`FileRuns`).  Lines that do not parse go to ``quarantine_path`` with their path.
    """
    for run, todo in FileRuns(manifest_path).pending(raw_lines):
        accesslog.access_log_rejects(todo).write.mode("overwrite").parquet(f"{quarantine_path}/run={run}")
        publish_json(enriched_events(todo, geo_ranges), f"{topic_path}/run={run}", mode="overwrite")


def published_events(spark: SparkSession, topic_path: str) -> DataFrame:
    """Read a topic of published log events back into typed rows."""
    schema = ("message string, path string, host string, clientip string, ident string, auth string, "
              "timestamp string, verb string, request string, httpversion string, response string, "
              "bytes string, referrer string, agent string, geoip struct<country_code2:string,"
              "continent_code:string,ip:string,latitude:double,country_code3:string,"
              "location:struct<lon:double,lat:double>,longitude:double,country_name:string,timezone:string>")
    topic = read_topic(spark, topic_path)
    return topic.select(F.from_json(F.col("value").cast("string"), schema).alias("e")).select("e.*")


def log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines -> field-split, geo-enriched JSON events on a topic; returns the published events.

    The job is started again at the end, as after a stop, and finds no file left to ingest.
    """
    topic_path = scratch_path(spark, "topic-weblogs")
    quarantine_path = scratch_path(spark, "quarantine-access-lines")
    manifest = scratch_path(spark, "ingested-files")
    for _ in range(2):
        ingest(lines(spark, data_dir), ranges(spark, data_dir), topic_path, quarantine_path, manifest)
    return published_events(spark, topic_path)


def topic_json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the parsed rows as keyless JSON messages to a topic folder and read the topic back."""
    path = scratch_path(spark, "topic-parsed")
    publish_json(parsed(spark, data_dir), path)
    return read_topic(spark, path).select("key", F.col("value").cast("string").alias("value"))


# --------------------------------------------------------------- reports

def status_code_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute of event time, requests by exact status code."""
    return status_code_histogram_of(parsed(spark, data_dir))


def status_code_histogram_of(rows: DataFrame) -> DataFrame:
    rows = timed(rows)
    return (rows.groupBy(_minute(rows).alias("w"), "response").agg(F.count(F.lit(1)).alias("requests"))
            .select(F.col("w.start").alias("window_start"), "response", "requests"))


def bytes_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute: requests, total response bytes and requests without a byte count."""
    return bytes_per_window_of(parsed(spark, data_dir))


def bytes_per_window_of(rows: DataFrame) -> DataFrame:
    rows = timed(rows)
    size = F.col("bytes").try_cast("bigint")
    return (rows.groupBy(_minute(rows).alias("w"))
            .agg(F.count(F.lit(1)).alias("requests"), F.sum(size).alias("bytes_total"),
                 F.count_if(F.col("bytes").isNull()).alias("bytes_missing"))
            .select(F.col("w.start").alias("window_start"), "requests", "bytes_total", "bytes_missing"))


def response_bytes_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per minute: count and approximate 50th, 95th and 99th percentile of response bytes.

    ``percentile_approx`` keeps a bounded summary per window and merges
    partial summaries, so a busy minute never gathers its values in one task;
    the rank error is at most n / accuracy.
    """
    return response_bytes_quantiles_of(parsed(spark, data_dir), accuracy)


def response_bytes_quantiles_of(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    rows = timed(rows).withColumn("_b", F.col("bytes").try_cast("bigint"))
    rows = rows.filter(F.col("_b").isNotNull())
    q = F.percentile_approx("_b", [0.5, 0.95, 0.99], accuracy)
    return (rows.groupBy(_minute(rows).alias("w"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select(F.col("w.start").alias("window_start"), "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")))


def approx_distinct_clients(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per minute: exact request count and a HyperLogLog++ estimate of distinct client addresses."""
    return approx_distinct_clients_of(parsed(spark, data_dir), rsd)


def approx_distinct_clients_of(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    rows = timed(rows)
    return (rows.groupBy(_minute(rows).alias("w"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.approx_count_distinct("clientip", rsd).cast("bigint").alias("distinct_clients"))
            .select(F.col("w.start").alias("window_start"), "requests", "distinct_clients"))


def heavy_hitter_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients with at least 1% of all parsed requests (at most 20), ranked by request count.

    Counts are exact: a partial count per task, then one row per client;
    the top rows are taken with a distributed top-k.
    """
    return heavy_hitter_clients_of(parsed(spark, data_dir))


def heavy_hitter_clients_of(rows: DataFrame) -> DataFrame:
    counts = rows.groupBy("clientip").agg(F.count(F.lit(1)).alias("requests"))
    total = counts.agg(F.sum("requests")).scalar()
    top = (counts.filter(F.col("requests") >= total * F.lit(HEAVY_HITTER_SHARE))
           .orderBy(F.col("requests").desc(), F.col("clientip").asc()).limit(HEAVY_HITTER_LIMIT))
    order = Window.orderBy(F.col("requests").desc(), F.col("clientip").asc())
    return top.select(F.row_number().over(order).alias("rank"), "clientip", "requests")


def sampled_access_lines(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A Bernoulli sample: each line kept independently with probability ``fraction``.

    The choice hashes the seed with the line's place in its file, so the same
    seed gives the same sample on any cluster.
    """
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return lines(spark, data_dir).where(F.pmod(place, F.lit(1 << 40)) < int(fraction * (1 << 40)))


def path_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested path (query string removed): requests, 4xx, 5xx and the error share."""
    return path_error_rates_of(parsed(spark, data_dir))


def path_error_rates_of(rows: DataFrame) -> DataFrame:
    rows = rows.filter(F.col("request").isNotNull())
    path = F.substring_index(F.col("request"), "?", 1)
    return (rows.groupBy(path.alias("path"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(starts_with("response", "4")).alias("client_errors"),
                 F.count_if(starts_with("response", "5")).alias("server_errors"))
            .withColumn("error_share",
                        (F.col("client_errors") + F.col("server_errors")).cast("double") / F.col("requests")))


def top_error_clients(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per hour of event time, the ``k`` addresses with the most 4xx responses."""
    return top_error_clients_of(parsed(spark, data_dir), k)


def top_error_clients_of(rows: DataFrame, k: int = 10) -> DataFrame:
    rows = timed(rows).filter(starts_with("response", "4"))
    counts = (rows.groupBy(F.window("event_ts", "1 hour").start.alias("window_start"), "clientip")
              .agg(F.count(F.lit(1)).alias("client_errors")))
    ranked = top_k_per_group(counts, ["window_start"],
                             [F.col("client_errors").desc(), F.col("clientip").asc()], k, spread="clientip")
    return ranked.select("window_start", F.col("rank").cast("int").alias("rank"), "clientip", "client_errors")


def status_counts_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and client country: requests, 4xx and 5xx."""
    return status_counts_by_country_of(parsed(spark, data_dir), ranges(spark, data_dir))


def status_counts_by_country_of(rows: DataFrame, geo_ranges: DataFrame | None = None) -> DataFrame:
    cols = ["clientip", "response", "event_ts"] + (["geoip"] if "geoip" in rows.columns else [])
    located = placed(timed(rows).select(*cols), geo_ranges)
    counts = status_counts(located.withColumn("country_code2", F.col("geoip.country_code2")),
                           "event_ts", "1 hour", keys=["country_code2"])
    return counts.select("window_start", "country_code2", "requests", "client_errors", "server_errors")


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines stored two or more times in the same file, with their number of copies."""
    return (lines(spark, data_dir).groupBy("path", "message").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, parsed, rejected, repeated lines, unreadable times and the event-time range."""
    raw = lines(spark, data_dir)
    ok = F.coalesce(F.col("message").rlike(accesslog.ACCESS_LOG_PATTERN), F.lit(False))
    stamp = F.when(ok, parse_log_time(F.regexp_extract("message", accesslog.ACCESS_LOG_PATTERN, 4)))
    staged = raw.select("path", "message", ok.alias("_ok"), stamp.alias("_ts"))
    return (staged.groupBy("path")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if("_ok").alias("parsed"),
                 F.count_if(~F.col("_ok")).alias("rejected"),
                 F.count_distinct("message").alias("_distinct"),
                 F.count_if(F.col("_ok") & F.col("_ts").isNull()).alias("bad_time"),
                 F.min("_ts").alias("first_event_ts"), F.max("_ts").alias("last_event_ts"))
            .select("path", "lines", "parsed", "rejected", (F.col("lines") - F.col("_distinct")).alias("repeated"),
                    "bad_time", "first_event_ts", "last_event_ts"))


def unmatched_client_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client addresses the geo ranges cannot place ('ipv4' or 'other'), with request counts."""
    return unmatched_client_report_of(geo_enrich(spark, data_dir))


def unmatched_client_report_of(rows: DataFrame, geo_ranges: DataFrame | None = None) -> DataFrame:
    unplaced = placed(rows, geo_ranges).filter(F.col("geoip").isNull())
    kind = F.when(is_dotted_ipv4(F.col("clientip")), F.lit("ipv4")).otherwise(F.lit("other"))
    return unplaced.groupBy("clientip").agg(F.count(F.lit(1)).alias("requests")).select(
        "clientip", kind.alias("kind"), "requests")


def http_metrics_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 s client-error, server-error and running-total metrics straight from the log lines."""
    return http_metrics_from_files_of(parsed(spark, data_dir))


def http_metrics_from_files_of(rows: DataFrame) -> DataFrame:
    counts = running_total(status_counts(timed(rows), "event_ts", "30 seconds"))
    return metric_rows(counts, ["client_errors", "server_errors", "total_requests"])


# --------------------------------------------------------------- reference SQL (DuckDB)
# The same reports written as plain SQL over the ``access_lines`` and
# ``geo_ranges`` tables.  The tests compare each job with its statement.

# The combined-format pattern in RE2 syntax: ASCII classes spelled out as in
# Java's defaults, and the quoted fields matched greedily (their alternatives
# never overlap, so greedy and possessive matching agree).
_NS = r"[^ \t\n\x0B\f\r]"
ACCESS_LOG_PATTERN_RE2 = (
    rf'^({_NS}+) ({_NS}+) ({_NS}+) \[([^\]]+)\] "(?:([A-Za-z0-9_]+) ({_NS}+)(?: HTTP/([0-9.]+))?|[^"]*)" '
    r'([0-9]+) (?:([0-9]+)|-) ("(?:[^"\\]|\\.)*") ("(?:[^"\\]|\\.)*")'
)


def log_time_sql(col: str) -> str:
    """SQL for the UTC instant of an access-log time text (null unless the whole text has the form)."""
    shape = r"[0-9]{1,2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}"
    return (f"CASE WHEN regexp_full_match({col}, '{shape}') "
            f"THEN timezone('UTC', try_strptime({col}, '%d/%b/%Y:%H:%M:%S %z')) END")


def window_start_sql(ts: str, size_us: int) -> str:
    return f"make_timestamp((epoch_us({ts}) // {size_us}) * {size_us})"


_FIELD_LIST = "[" + ", ".join(f"'{name}'" for name in ACCESS_LOG_FIELDS) + "]"
PARSED_LINES_SQL = (
    "SELECT message, path, host, "
    + ", ".join(f"nullif(g.{name}, '') AS {name}" for name in ACCESS_LOG_FIELDS)
    + f" FROM (SELECT *, regexp_extract(message, '{ACCESS_LOG_PATTERN_RE2}', {_FIELD_LIST}) AS g"
    + f" FROM access_lines WHERE regexp_matches(message, '{ACCESS_LOG_PATTERN_RE2}'))"
)

TIMED_LINES_SQL = (f"SELECT * FROM (SELECT *, {log_time_sql('timestamp')} AS event_ts FROM ({PARSED_LINES_SQL})) "
                   "WHERE event_ts IS NOT NULL")

IPV4_NUMBER_SQL = (
    "CASE WHEN regexp_full_match(clientip, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}') "
    "AND list_max(list_transform(string_split(clientip, '.'), lambda x: CAST(x AS BIGINT))) <= 255 "
    "THEN list_reduce(list_transform(string_split(clientip, '.'), lambda x: CAST(x AS BIGINT)), "
    "lambda a, b: a * 256 + b) END"
)

PARSE_ACCESS_LOGS_SQL = PARSED_LINES_SQL

ACCESS_LOG_REJECTS_SQL = (f"SELECT message, path, host FROM access_lines "
                          f"WHERE NOT coalesce(regexp_matches(message, '{ACCESS_LOG_PATTERN_RE2}'), false)")

STATUS_CODE_HISTOGRAM_SQL = f"""
SELECT {window_start_sql('event_ts', 60_000_000)} AS window_start, response, count(*) AS requests
FROM ({TIMED_LINES_SQL}) GROUP BY ALL
"""

BYTES_PER_WINDOW_SQL = f"""
SELECT {window_start_sql('event_ts', 60_000_000)} AS window_start, count(*) AS requests,
       sum(TRY_CAST(bytes AS BIGINT)) AS bytes_total, count(*) FILTER (WHERE bytes IS NULL) AS bytes_missing
FROM ({TIMED_LINES_SQL}) GROUP BY ALL
"""

PATH_ERROR_RATES_SQL = f"""
SELECT path, requests, client_errors, server_errors,
       CAST(client_errors + server_errors AS DOUBLE) / requests AS error_share
FROM (SELECT split_part(request, '?', 1) AS path, count(*) AS requests,
             count(*) FILTER (WHERE starts_with(response, '4')) AS client_errors,
             count(*) FILTER (WHERE starts_with(response, '5')) AS server_errors
      FROM ({PARSED_LINES_SQL}) WHERE request IS NOT NULL GROUP BY 1)
"""

DUPLICATE_LINE_REPORT_SQL = """
SELECT path, message, count(*) AS copies FROM access_lines GROUP BY path, message HAVING count(*) >= 2
"""

INGEST_AUDIT_SQL = f"""
SELECT path, count(*) AS lines, count(*) FILTER (WHERE ok) AS parsed, count(*) FILTER (WHERE NOT ok) AS rejected,
       count(*) - count(DISTINCT message) AS repeated,
       count(*) FILTER (WHERE ok AND ts IS NULL) AS bad_time, min(ts) AS first_event_ts, max(ts) AS last_event_ts
FROM (SELECT path, message, ok,
             CASE WHEN ok THEN {log_time_sql(f"regexp_extract(message, '{ACCESS_LOG_PATTERN_RE2}', 4)")} END AS ts
      FROM (SELECT *, coalesce(regexp_matches(message, '{ACCESS_LOG_PATTERN_RE2}'), false) AS ok
            FROM access_lines))
GROUP BY path
"""

TOP_ERROR_CLIENTS_SQL = f"""
SELECT window_start, CAST(rank AS INTEGER) AS rank, clientip, client_errors FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY client_errors DESC, clientip ASC) AS rank
  FROM (SELECT {window_start_sql('event_ts', 3_600_000_000)} AS window_start, clientip, count(*) AS client_errors
        FROM ({TIMED_LINES_SQL}) WHERE starts_with(response, '4') GROUP BY ALL))
WHERE rank <= 10
"""

HTTP_METRICS_FROM_FILES_SQL = f"""
WITH counts AS (
  SELECT {window_start_sql('event_ts', 30_000_000)} AS window_start,
         count(*) FILTER (WHERE starts_with(response, '4')) AS client_errors,
         count(*) FILTER (WHERE starts_with(response, '5')) AS server_errors,
         count(*) AS requests
  FROM ({TIMED_LINES_SQL}) GROUP BY 1),
totals AS (
  SELECT *, window_start + INTERVAL 30 SECOND AS window_end,
         sum(requests) OVER (ORDER BY window_start) AS total_requests FROM counts)
SELECT window_start, window_end, 'client_errors' AS metric_name, client_errors AS metric_value FROM totals
UNION ALL SELECT window_start, window_end, 'server_errors', server_errors FROM totals
UNION ALL SELECT window_start, window_end, 'total_requests', CAST(total_requests AS BIGINT) FROM totals
"""

_PLACED_SQL = f"""
SELECT p.*, g.country_code2, g.ip_lo AS matched FROM (SELECT *, {IPV4_NUMBER_SQL} AS ipnum FROM (%s)) p
LEFT JOIN geo_ranges g ON p.ipnum BETWEEN g.ip_lo AND g.ip_hi
"""

STATUS_COUNTS_BY_COUNTRY_SQL = f"""
SELECT {window_start_sql('event_ts', 3_600_000_000)} AS window_start, country_code2, count(*) AS requests,
       count(*) FILTER (WHERE starts_with(response, '4')) AS client_errors,
       count(*) FILTER (WHERE starts_with(response, '5')) AS server_errors
FROM ({_PLACED_SQL % TIMED_LINES_SQL}) GROUP BY ALL
"""

UNMATCHED_CLIENT_REPORT_SQL = f"""
SELECT clientip, CASE WHEN ipnum IS NULL THEN 'other' ELSE 'ipv4' END AS kind, count(*) AS requests
FROM ({_PLACED_SQL % PARSED_LINES_SQL}) WHERE matched IS NULL GROUP BY ALL
"""


# --------------------------------------------------------------- further reports

SESSION_GAP_US = 30 * 60 * 1_000_000


def client_sessions(spark: SparkSession, data_dir: str, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Per client address, request sessions split by gaps of more than 30 minutes between requests.

    Rows are first reduced to one row per client and minute (first and last
    time, counts), so even a client sending a third of all requests becomes at
    most one row per minute.  Because every gap inside a minute is under the
    session gap, session breaks fall between minute rows and are found
    exactly from consecutive minutes' last and first times.
    """
    return client_sessions_of(parsed(spark, data_dir), gap_us)


def client_sessions_of(rows: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    rows = timed(rows)
    bucket = f"{max(1, min(gap_us, 60_000_000))} microseconds"  # no gap may fall inside one
    per_minute = (rows.groupBy("clientip", F.window("event_ts", bucket).start.alias("_m"))
                  .agg(F.min("event_ts").alias("_first"), F.max("event_ts").alias("_last"),
                       F.count(F.lit(1)).alias("_n"), F.count_if(starts_with("response", "4")).alias("_c4"),
                       F.count_if(starts_with("response", "5")).alias("_c5")))
    by_time = Window.partitionBy("clientip").orderBy("_m")
    gap = F.unix_micros(F.col("_first")) - F.unix_micros(F.lag("_last").over(by_time))
    marked = per_minute.withColumn("_new", F.when(gap.isNull() | (gap > gap_us), 1).otherwise(0))
    numbered = marked.withColumn("session", F.sum("_new").over(
        by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    return (numbered.groupBy("clientip", "session")
            .agg(F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
                 F.sum("_n").alias("requests"), F.sum("_c4").alias("client_errors"),
                 F.sum("_c5").alias("server_errors"))
            .withColumn("duration_seconds",
                        (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1e6)))


def geo_traffic_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and client continent: requests, distinct clients and the 4xx and 5xx shares."""
    return geo_traffic_by_continent_of(parsed(spark, data_dir), ranges(spark, data_dir))


def geo_traffic_by_continent_of(rows: DataFrame, geo_ranges: DataFrame | None = None) -> DataFrame:
    cols = ["clientip", "response", "event_ts"] + (["geoip"] if "geoip" in rows.columns else [])
    located = placed(timed(rows).select(*cols), geo_ranges)
    located = located.withColumn("continent_code", F.col("geoip.continent_code"))
    return (located.groupBy(F.window("event_ts", "1 hour").start.alias("window_start"), "continent_code")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("clientip").alias("distinct_clients"),
                 F.count_if(starts_with("response", "4")).alias("_c4"),
                 F.count_if(starts_with("response", "5")).alias("_c5"))
            .select("window_start", "continent_code", "requests", "distinct_clients",
                    (F.col("_c4") / F.col("requests")).alias("client_error_share"),
                    (F.col("_c5") / F.col("requests")).alias("server_error_share")))


GEO_TRAFFIC_BY_CONTINENT_SQL = f"""
SELECT {window_start_sql('event_ts', 3_600_000_000)} AS window_start, continent_code, count(*) AS requests,
       count(DISTINCT clientip) AS distinct_clients,
       count(*) FILTER (WHERE starts_with(response, '4')) / count(*) AS client_error_share,
       count(*) FILTER (WHERE starts_with(response, '5')) / count(*) AS server_error_share
FROM (SELECT p.*, g.continent_code FROM (SELECT *, {IPV4_NUMBER_SQL} AS ipnum FROM ({TIMED_LINES_SQL})) p
      LEFT JOIN geo_ranges g ON p.ipnum BETWEEN g.ip_lo AND g.ip_hi)
GROUP BY ALL
"""


def host_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per web host and hour of event time: requests, 4xx, 5xx and response bytes served."""
    return host_status_counts_of(parsed(spark, data_dir))


def host_status_counts_of(rows: DataFrame) -> DataFrame:
    rows = timed(rows)
    return (rows.groupBy("host", F.window("event_ts", "1 hour").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(starts_with("response", "4")).alias("client_errors"),
                 F.count_if(starts_with("response", "5")).alias("server_errors"),
                 F.sum(F.col("bytes").try_cast("bigint")).alias("bytes_total")))


HOST_STATUS_COUNTS_SQL = f"""
SELECT host, {window_start_sql('event_ts', 3_600_000_000)} AS window_start, count(*) AS requests,
       count(*) FILTER (WHERE starts_with(response, '4')) AS client_errors,
       count(*) FILTER (WHERE starts_with(response, '5')) AS server_errors,
       sum(TRY_CAST(bytes AS BIGINT)) AS bytes_total
FROM ({TIMED_LINES_SQL}) GROUP BY ALL
"""



# --------------------------------------------------------------- landed events

EVENT_COLUMNS = ["message", "path", "host", *ACCESS_LOG_FIELDS, "event_ts", "geoip"]


def access_events(raw_lines: DataFrame, geo_ranges: DataFrame) -> DataFrame:
    """Lines -> parsed events with ``event_ts`` (null when the time does not read) and ``geoip``."""
    rows = accesslog.parse_access_logs(raw_lines).select("message", "path", "host", *ACCESS_LOG_FIELDS)
    rows = rows.withColumn("event_ts", parse_log_time(F.col("timestamp")))
    return attach_geo(rows, geo_ranges).select(*EVENT_COLUMNS)


def land_access_events(raw_lines: DataFrame, geo_ranges: DataFrame, table_path: str) -> DataFrame:
    """Add the events of files not landed yet to an hour-partitioned table; returns the table.

    Parsing, time reading and the geo lookup happen once here; the ``*_of``
    reports then read the table instead of the raw lines.  The runs are recorded
    in a hidden folder of the table; one that broke off is done again and replaces
    what it had written, so no event is stored twice.

    Each task sorts its events by hour.  So the lines are first dealt out in portions that
    hold as many bytes of text as Spark advises for a partition.  They are dealt by number,
    since dealing them in turn would sort all lines of an input split by their content.
    """
    numbered = raw_lines.withColumn("_line", F.monotonically_increasing_id())
    for run, todo in _landing_runs(table_path).pending(numbered):
        text_bytes = todo.agg(F.sum(F.octet_length("message"))).first()[0] or 0
        portions = todo.repartition(1 + text_bytes // advised_partition_bytes(todo.sparkSession), "_line")
        events = access_events(portions, geo_ranges).withColumn("event_hour", F.date_trunc("hour", F.col("event_ts")))
        (events.withColumn("run", F.lit(run)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_hour", "run").parquet(table_path))
    return landed_access_events(raw_lines.sparkSession, table_path)


def _landing_runs(table_path: str) -> FileRuns:
    return FileRuns(f"{table_path.rstrip('/')}/_runs")


def landed_access_events(spark: SparkSession, table_path: str) -> DataFrame:
    """The events that complete runs of :func:`land_access_events` have stored."""
    complete = _landing_runs(table_path).closed(spark)
    return spark.read.parquet(table_path).join(complete, "run", "left_semi").drop("run") \
        .withColumn("event_hour", F.col("event_hour").cast("timestamp"))


def access_event_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the access-log events once per file into an hour-partitioned table; a second run adds nothing."""
    path = scratch_path(spark, "access-events")
    raw, geo = lines(spark, data_dir), ranges(spark, data_dir)
    land_access_events(raw, geo, path)
    return land_access_events(raw, geo, path).select(*EVENT_COLUMNS, "event_hour")
