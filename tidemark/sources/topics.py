"""Topics in Kafka's row shape.

A topic is any frame with ``key, value, topic, partition, offset,
timestamp, timestampType``: a live Kafka source (when the Kafka connector is
on the classpath) or a folder of Parquet files in the same shape.  The scans
below work on either, batch or streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import epoch_millis, utf8_text
from tidemark.operators.joins import join_small
from tidemark.schemas import TOPIC


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A file-backed topic: a folder of Parquet files in Kafka's row shape."""
    return spark.read.schema(TOPIC).parquet(path)


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file-backed topic as a stream; each new file is read once, tracked by the checkpoint."""
    reader = spark.readStream.schema(TOPIC).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def read_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
               stream: bool = True) -> DataFrame:
    """A live Kafka topic (needs the spark-sql-kafka connector on the classpath)."""
    reader = spark.readStream if stream else spark.read
    return (reader.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting).load())


def topic_value_scan(topic: DataFrame) -> DataFrame:
    """partition, offset and the value as text (invalid UTF-8 as U+FFFD); keys are ignored."""
    return topic.select("partition", "offset", utf8_text(F.col("value")).alias("value"))


def topic_record_scan(topic: DataFrame) -> DataFrame:
    """key and value as text, broker time in epoch milliseconds, partition and offset."""
    return topic.select(utf8_text(F.col("key")).alias("key"), utf8_text(F.col("value")).alias("value"),
                        epoch_millis(F.col("timestamp")).alias("timestamp"), "partition", "offset")


def latest_positions(topic: DataFrame, as_of: str) -> DataFrame:
    """Per partition, the offset of the last record whose broker time is before ``as_of``."""
    return (topic.filter(F.col("timestamp") < F.lit(as_of).cast("timestamp"))
            .groupBy("topic", "partition").agg(F.max("offset").alias("_start_after")))


def topic_start_position(topic: DataFrame, start: str = "latest", as_of: str | None = None) -> DataFrame:
    """Records a consumer starting at ``start`` sees: all of them for 'earliest'.

    'latest' as of the cut time ``as_of`` means each partition's end at that
    time: only records after the last one created before the cut.  A partition
    with no record before the cut is read whole.  The per-partition position
    table has one row per partition.
    """
    if start == "earliest":
        return topic
    if start != "latest" or as_of is None:
        raise ValueError("start must be 'earliest', or 'latest' with an as_of time")
    ends = latest_positions(topic, as_of)
    joined = join_small(topic, ends, on=["topic", "partition"], how="left")
    return (joined.filter(F.col("_start_after").isNull() | (F.col("offset") > F.col("_start_after")))
            .drop("_start_after"))
