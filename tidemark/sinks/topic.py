"""Publishing rows as topic messages in Kafka's row shape."""

from __future__ import annotations

import time
from collections.abc import Callable

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize

# monotonically_increasing_id() puts the task number in the bits above 33.
_ROW_BITS = 33


def as_messages(df: DataFrame, value: Column, key: Column | None = None, topic: str = "out",
                message_id: Column | None = None) -> DataFrame:
    """Rows -> Kafka-shaped messages with UTF-8 ``key`` and ``value``.

    Each task becomes one partition of a file-backed topic and numbers its rows
    0, 1, 2, ... as offsets, so no shuffle is needed and the numbering is the
    same on every run over the same input splits.  With ``message_id`` each
    message carries an ``id`` header that is the same on every run, so a
    consumer can drop copies that an at-least-once producer sent twice.
    """
    rid = F.monotonically_increasing_id()
    k = F.lit(None).cast("binary") if key is None else F.encode(key, "UTF-8")
    cols = [
        k.alias("key"), F.encode(value, "UTF-8").alias("value"), F.lit(topic).alias("topic"),
        F.shiftright(rid, _ROW_BITS).cast("int").alias("partition"),
        rid.bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    ]
    if message_id is not None:
        header = F.struct(F.lit("id").alias("key"), F.encode(message_id, "UTF-8").alias("value"))
        cols.append(F.array(header).alias("headers"))
    return df.select(*cols)


def write_topic(messages: DataFrame, path: str, mode: str = "append") -> None:
    """Write Kafka-shaped messages to a file-backed topic folder."""
    messages.write.mode(mode).parquet(path)


def topic_json_sink(df: DataFrame, path: str, topic: str = "weblogs", mode: str = "append") -> None:
    """Publish each row as one keyless JSON message; null columns are omitted."""
    write_topic(as_messages(df, F.to_json(F.struct(*df.columns)), topic=topic), path, mode)


def topic_string_sink(df: DataFrame, path: str, key: str = "myKey", value: str = "value",
                      topic: str = "out", message_id: Column | None = None) -> None:
    """Publish result strings under a constant key (optionally with a deterministic id header)."""
    write_topic(as_messages(df, F.col(value), key=F.lit(key), topic=topic, message_id=message_id), path)


def window_message_id(*parts: str) -> Column:
    """A message id from a window start and further columns, e.g. '2025-03-03T00:00:05.000000Z/k1'."""
    stamp = F.date_format(F.col("window_start"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return F.concat_ws("/", stamp, *[F.col(p).cast("string") for p in parts])


def publish(messages: DataFrame, write: Callable[[DataFrame], None], attempts: int = 3, pause: float = 1.0) -> None:
    """Publish messages through ``write``, a live connection such as :func:`kafka_connection`.

    A write that fails midway is repeated as a whole, from stored messages: a broker may
    then hold some of them twice, under the same ``id`` header.
    """
    messages = materialize(messages, "messages")
    for attempt in range(1, attempts + 1):
        try:
            write(messages)
            return
        except (OSError, PySparkException, Py4JError):
            if attempt == attempts:
                raise
            time.sleep(pause * 2 ** (attempt - 1))


def kafka_connection(servers: str, **options: str) -> Callable[[DataFrame], None]:
    """Writes messages to the Kafka topics that they name (needs the Kafka connector on the classpath)."""
    def write(messages: DataFrame) -> None:
        columns = [c for c in ("topic", "key", "value", "headers") if c in messages.columns]
        messages.select(columns).write.format("kafka").option("kafka.bootstrap.servers", servers).options(**options).save()

    return write
