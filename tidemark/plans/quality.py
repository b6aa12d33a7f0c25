"""Input-quality report: what was quarantined, from which source, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import parse_log_time
from tidemark.operators import accesslog
from tidemark.operators import events as ev
from tidemark.plans.accesslogs import lines
from tidemark.plans.weblogs import messages


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and reason: quarantined rows and the files or partitions they came from.

    Sources are 'access_lines' (reasons 'not_combined_format', 'bad_time')
    and 'log_messages' ('null_value', 'bad_encoding', 'not_object',
    'bad_time').  Repeated rows count each time.
    """
    raw = lines(spark, data_dir)
    parsed = accesslog.parse_access_logs(raw)
    line_rejects = accesslog.access_log_rejects(raw).select(
        F.lit("not_combined_format").alias("reason"), F.col("path").alias("origin"))
    line_times = parsed.filter(parse_log_time(F.col("timestamp")).isNull()).select(
        F.lit("bad_time").alias("reason"), F.col("path").alias("origin"))
    tagged = ev.classify_messages(messages(spark, data_dir), fields=("timestamp",), geo=False)
    msg_rejects = ev.rejects_of(tagged).select("reason", F.col("partition").cast("string").alias("origin"))
    msg_times = ev.untimed_events(ev.events_of(tagged, ("timestamp",), geo=False)).select(
        F.lit("bad_time").alias("reason"), F.col("partition").cast("string").alias("origin"))
    both = (line_rejects.unionByName(line_times).withColumn("source", F.lit("access_lines"))
            .unionByName(msg_rejects.unionByName(msg_times).withColumn("source", F.lit("log_messages"))))
    return (both.groupBy("source", "reason")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("origin").alias("origins")))
