"""Jobs over the keyed counter feed (a topic of ``[n]`` text values).

Record time stands for arrival time; arrival order is (timestamp,
partition, offset).  Windows are epoch-aligned 5 s tumbling windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.defaults import ALLOWED_LATENESS_MS, RELAY_KEY
from tidemark.functions import utf16_length, utf8_text
from tidemark.operators.concat import ordered_concat
from tidemark.operators.filters import non_empty_filter
from tidemark.operators.lateness import DROPPED, lateness_labels
from tidemark.plans.common import SECOND_US, load
from tidemark.session import materialize, scratch_path
from tidemark.sinks.console import console_sink
from tidemark.sinks.topic import topic_string_sink as publish_strings
from tidemark.sinks.topic import window_message_id
from tidemark.sources import topics

DIGEST_WINDOW_US = 5 * SECOND_US
LATENESS_US = ALLOWED_LATENESS_MS * 1000
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "feed_records")


def decoded(records: DataFrame) -> DataFrame:
    """key and value as text; partition, offset and timestamp kept."""
    return records.select(utf8_text(F.col("key")).alias("key"), utf8_text(F.col("value")).alias("value"),
                          "partition", "offset", "timestamp")


def _window_bounds(ts: str = "timestamp"):
    us = F.unix_micros(F.col(ts))
    start = us - F.pmod(us, F.lit(DIGEST_WINDOW_US))
    return F.timestamp_micros(start), F.timestamp_micros(start + F.lit(DIGEST_WINDOW_US))


def with_window(rows: DataFrame) -> DataFrame:
    """Append ``window_start`` and ``window_end`` of each record's 5 s window."""
    start, end = _window_bounds()
    return rows.withColumn("window_start", start).withColumn("window_end", end)


# --------------------------------------------------------------- DataFrame jobs

def record_digest_of(records: DataFrame) -> DataFrame:
    """Per window: the first record's key and all non-null values concatenated in arrival order."""
    rows = with_window(decoded(records).filter(F.col("value").isNotNull()))
    out = ordered_concat(rows, ["window_start", "window_end"], ARRIVAL_ORDER, "value",
                         first="key", first_out="key")
    line = F.concat(F.coalesce(F.col("key"), F.lit("null")), F.lit(":"), F.col("value"))
    return out.select("window_start", "window_end", "key", "value", line.alias("line"))


def keyed_record_digest_of(records: DataFrame) -> DataFrame:
    """Per key and window: the key's values concatenated in arrival order."""
    rows = with_window(decoded(records).filter(F.col("value").isNotNull() & F.col("key").isNotNull()))
    out = ordered_concat(rows, ["window_start", "window_end", "key"], ARRIVAL_ORDER, "value")
    return out.select("window_start", "window_end", "key", "value",
                      F.concat(F.col("key"), F.lit(":"), F.col("value")).alias("line"))


def value_relay_of(records: DataFrame) -> DataFrame:
    """Per window: all non-null values concatenated in arrival order under the constant key."""
    rows = with_window(decoded(records).filter(F.col("value").isNotNull()))
    out = ordered_concat(rows, ["window_start", "window_end"], ARRIVAL_ORDER, "value")
    return out.select("window_start", "window_end", F.lit(RELAY_KEY).alias("key"), "value")


def length_signature_of(rows: DataFrame) -> DataFrame:
    """Per key and window: the UTF-16 lengths of the values, in decimal, concatenated in arrival order."""
    rows = with_window(non_empty_filter(rows.filter(F.col("key").isNotNull())))
    sig = utf16_length(F.col("value")).cast("string")
    out = ordered_concat(rows, ["window_start", "window_end", "key"], ARRIVAL_ORDER, sig, out="signature")
    return out.select("window_start", "window_end", "key", "signature")


def signature_relay_of(records: DataFrame) -> DataFrame:
    """Length signatures after the 500 ms allowed-lateness rule, judged per partition in offset order.

    Records with a null key are rejects; all other records (null and empty
    values included) advance the watermark before empty values are removed.
    """
    rows = decoded(records).filter(F.col("key").isNotNull())
    labelled = lateness_labels(rows, "partition", "offset", "timestamp", DIGEST_WINDOW_US, LATENESS_US)
    kept = labelled.filter(F.col("label") != DROPPED).drop("label", "window_start", "window_end")
    return length_signature_of(kept)


# --------------------------------------------------------------- registered jobs

def topic_record_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed as key, value, broker time in epoch milliseconds, partition and offset."""
    return topics.topic_record_scan(feed(spark, data_dir))


def record_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 5 s window, ``key:value`` digest lines, also printed to the console."""
    out = materialize(record_digest_of(feed(spark, data_dir)), "record-digest")
    console_sink(out)
    return out


def keyed_record_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device key and 5 s window, the values in arrival order, also printed to the console."""
    out = materialize(keyed_record_digest_of(feed(spark, data_dir)), "keyed-record-digest")
    console_sink(out)
    return out


def value_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """One message per 5 s window holding all values in arrival order, published under key myKey."""
    out = materialize(value_relay_of(feed(spark, data_dir)), "value-relay")
    publish_strings(out, scratch_path(spark, "topic-relay"), key=RELAY_KEY, message_id=window_message_id())
    return out


def topic_string_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the relay messages under a constant key and read the topic back as text."""
    path = scratch_path(spark, "topic-strings")
    publish_strings(value_relay_of(feed(spark, data_dir)), path, key=RELAY_KEY)
    back = topics.read_topic(spark, path)
    return back.select(utf8_text(F.col("key")).alias("key"), utf8_text(F.col("value")).alias("value"))


def length_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and 5 s window, concatenated UTF-16 lengths of non-empty values (no lateness rule)."""
    return length_signature_of(decoded(feed(spark, data_dir)))


def signature_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length signatures with 500 ms allowed lateness, published under key myKey."""
    out = materialize(signature_relay_of(feed(spark, data_dir)), "signature-relay")
    publish_strings(out, scratch_path(spark, "topic-signatures"), key=RELAY_KEY, value="signature",
                    message_id=window_message_id("key"))
    return out


def allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record labelled on time, late but counted, or dropped (5 s windows, 500 ms lateness)."""
    labelled = lateness_labels(feed(spark, data_dir), "partition", "offset", "timestamp",
                               DIGEST_WINDOW_US, LATENESS_US)
    return labelled.select("partition", "offset", "window_end", "label")


def partition_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record labelled on time or dropped when every partition keeps its own watermark."""
    labelled = lateness_labels(feed(spark, data_dir), "partition", "offset", "timestamp", DIGEST_WINDOW_US, 0)
    return labelled.select("partition", "offset", "window_end", "label")


def feed_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device key: counter records, distinct, repeated and missing numbers, and other values."""
    rows = decoded(feed(spark, data_dir)).filter(F.col("key").isNotNull())
    is_counter = F.coalesce(F.col("value").rlike(r"^\[[0-9]+\]\z"), F.lit(False))
    n = F.when(is_counter, F.regexp_extract("value", r"^\[([0-9]+)\]", 1).try_cast("bigint"))
    staged = rows.select("key", n.alias("n"), is_counter.alias("_counter"))
    agg = staged.groupBy("key").agg(
        F.count_if("_counter").alias("records"), F.count_distinct("n").alias("distinct_n"),
        F.min("n").alias("first_n"), F.max("n").alias("last_n"), F.count_if(~F.col("_counter")).alias("other_values"))
    # In decimals, as the span of two bigints can exceed a bigint; such a count is null.
    span = F.col("last_n").cast("decimal(20,0)") - F.col("first_n").cast("decimal(20,0)") + 1
    missing = (span - F.col("distinct_n")).try_cast("bigint")
    return agg.select(
        "key", "records", "distinct_n", (F.col("records") - F.col("distinct_n")).alias("repeated"),
        "first_n", "last_n", missing.alias("missing"),
        "other_values")


# --------------------------------------------------------------- reference SQL (DuckDB)
# The same jobs as plain SQL over ``feed_records`` (keys and values decoded as
# UTF-8); the tests compare each job with its statement.

_DECODED_SQL = """
SELECT try(decode(key)) AS key, try(decode(value)) AS value, partition, "offset",
       epoch_us(timestamp) AS us, epoch_us(timestamp) - epoch_us(timestamp) % 5000000 AS w
FROM feed_records
"""

_ORDER = 'us, partition, "offset"'
_BOUNDS = "make_timestamp(w) AS window_start, make_timestamp(w + 5000000) AS window_end"
_UTF16 = "length(value) + length(regexp_replace(value, '[^\\x{10000}-\\x{10FFFF}]', '', 'g'))"

RECORD_DIGEST_SQL = f"""
SELECT window_start, window_end, key, value, coalesce(key, 'null') || ':' || value AS line FROM (
  SELECT {_BOUNDS}, first(key ORDER BY {_ORDER}) AS key, string_agg(value, '' ORDER BY {_ORDER}) AS value
  FROM ({_DECODED_SQL}) WHERE value IS NOT NULL GROUP BY w)
"""

KEYED_RECORD_DIGEST_SQL = f"""
SELECT window_start, window_end, key, value, key || ':' || value AS line FROM (
  SELECT {_BOUNDS}, key, string_agg(value, '' ORDER BY {_ORDER}) AS value
  FROM ({_DECODED_SQL}) WHERE value IS NOT NULL AND key IS NOT NULL GROUP BY w, key)
"""

VALUE_RELAY_SQL = f"""
SELECT {_BOUNDS}, 'myKey' AS key, string_agg(value, '' ORDER BY {_ORDER}) AS value
FROM ({_DECODED_SQL}) WHERE value IS NOT NULL GROUP BY w
"""

LENGTH_SIGNATURE_SQL = f"""
SELECT {_BOUNDS}, key, string_agg(CAST({_UTF16} AS VARCHAR), '' ORDER BY {_ORDER}) AS signature
FROM ({_DECODED_SQL}) WHERE key IS NOT NULL AND value IS NOT NULL AND value <> '' GROUP BY w, key
"""

_PRIOR_SQL = """
SELECT *, w + 5000000 AS e,
       max(us) OVER (PARTITION BY partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
FROM ({rows})
"""

SIGNATURE_RELAY_SQL = f"""
SELECT {_BOUNDS}, key, string_agg(CAST({_UTF16} AS VARCHAR), '' ORDER BY {_ORDER}) AS signature
FROM ({_PRIOR_SQL.format(rows=f"SELECT * FROM ({_DECODED_SQL}) WHERE key IS NOT NULL")})
WHERE (m IS NULL OR m < e + 500000) AND value IS NOT NULL AND value <> ''
GROUP BY w, key
"""

ALLOWED_LATENESS_SQL = f"""
SELECT partition, "offset", make_timestamp(e) AS window_end,
       CASE WHEN m IS NULL OR m < e THEN 'on_time' WHEN m < e + 500000 THEN 'late' ELSE 'dropped' END AS label
FROM ({_PRIOR_SQL.format(rows=_DECODED_SQL)})
"""

PARTITION_WATERMARK_SQL = f"""
SELECT partition, "offset", make_timestamp(e) AS window_end,
       CASE WHEN m IS NULL OR m < e THEN 'on_time' ELSE 'dropped' END AS label
FROM ({_PRIOR_SQL.format(rows=_DECODED_SQL)})
"""

FEED_SEQUENCE_AUDIT_SQL = f"""
SELECT key, records, distinct_n, records - distinct_n AS repeated, first_n, last_n,
       last_n - first_n + 1 - distinct_n AS missing, other_values
FROM (SELECT key, count(*) FILTER (WHERE counter) AS records, count(DISTINCT n) AS distinct_n,
             min(n) AS first_n, max(n) AS last_n, count(*) FILTER (WHERE NOT counter) AS other_values
      FROM (SELECT key, coalesce(regexp_full_match(value, '\\[[0-9]+\\]'), false) AS counter,
                   CASE WHEN regexp_full_match(value, '\\[[0-9]+\\]')
                        THEN TRY_CAST(substr(value, 2, length(value) - 2) AS BIGINT) END AS n
            FROM ({_DECODED_SQL}) WHERE key IS NOT NULL)
      GROUP BY key)
"""


def feed_key_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device key: records, and how many the 500 ms allowed-lateness rule keeps on time, revises late or drops.

    Labels are judged per topic partition in offset order over all records;
    records with a null key form one group.
    """
    recs = feed(spark, data_dir)
    labelled = lateness_labels(recs, "partition", "offset", "timestamp", DIGEST_WINDOW_US, LATENESS_US)
    return (labelled.groupBy(utf8_text(F.col("key")).alias("key"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("label") == "on_time").alias("on_time"),
                 F.count_if(F.col("label") == "late").alias("late"),
                 F.count_if(F.col("label") == DROPPED).alias("dropped")))


FEED_KEY_LATENESS_SQL = f"""
SELECT key, count(*) AS records,
       count(*) FILTER (WHERE m IS NULL OR m < e) AS on_time,
       count(*) FILTER (WHERE m >= e AND m < e + 500000) AS late,
       count(*) FILTER (WHERE m >= e + 500000) AS dropped
FROM ({_PRIOR_SQL.format(rows=_DECODED_SQL)}) GROUP BY key
"""


# Values longer than this many characters count as long in the quality report.
LONG_VALUE_CHARS = 64


def feed_value_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device key: records with null, empty, blank, non-counter and long values.

    Null keys form one group; blank means white space only, non-counter means
    anything but ``[n]``, long means over 64 characters.
    """
    rows = decoded(feed(spark, data_dir))
    v = F.col("value")
    counter = F.coalesce(v.rlike(r"^\[[0-9]+\]\z"), F.lit(False))
    return (rows.groupBy("key")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(v.isNull()).alias("null_values"),
                 F.count_if(v == "").alias("empty_values"),
                 F.count_if((v != "") & (F.trim(v, F.lit(" \t\n\r")) == "")).alias("blank_values"),
                 F.count_if(v.isNotNull() & ~counter).alias("other_values"),
                 F.count_if(F.length(v) > LONG_VALUE_CHARS).alias("long_values")))


FEED_VALUE_QUALITY_SQL = f"""
SELECT key, count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE value = '') AS empty_values,
       count(*) FILTER (WHERE value <> '' AND trim(value, ' ' || chr(9) || chr(10) || chr(13)) = '') AS blank_values,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT regexp_full_match(value, '\\[[0-9]+\\]')) AS other_values,
       count(*) FILTER (WHERE length(value) > {LONG_VALUE_CHARS}) AS long_values
FROM ({_DECODED_SQL}) GROUP BY key
"""
