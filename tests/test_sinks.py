"""Index bulk writes, topic folders and merged tables."""

import io
import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tidemark.session import scratch_path
from tidemark.sinks.tables import AppendOnlyKeyedTable, VersionedTable, read_if_exists
from tidemark.sinks.topic import as_messages, publish, topic_json_sink, topic_string_sink
from tidemark.sources.topics import read_topic


def test_topic_round_trip_keeps_text(spark):
    # Made-up strings with white space, accents, CJK and an emoji.
    values = ["[1][2]", "  ", "héllo", "漢字", "😀x"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    path = scratch_path(spark, "t-topic")
    topic_string_sink(df, path, key="myKey")
    back = read_topic(spark, path).select(F.col("key").cast("string").alias("k"), F.col("value").cast("string").alias("v"))
    assert sorted((r.k, r.v) for r in back.collect()) == sorted(("myKey", v) for v in values)
    json_path = scratch_path(spark, "t-json")
    topic_json_sink(spark.createDataFrame([("a", None)], "x string, y string"), json_path)
    assert [r.value.decode() for r in read_topic(spark, json_path).collect()] == ['{"x":"a"}']


def test_versioned_merge_replaces_and_is_idempotent(spark):
    t = VersionedTable(scratch_path(spark, "t-table"), ["k"])
    t.merge(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"))
    new = spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string")
    once = sorted(t.merge(new).collect())
    assert once == sorted(t.merge(new).collect())
    assert [tuple(r) for r in once] == [(1, "a"), (2, "B"), (3, "c")]


def test_a_merge_rewrites_only_the_days_it_touches(spark):
    day = F.expr("k div 10")
    t = VersionedTable(scratch_path(spark, "t-days"), ["k"], day)
    t.merge(spark.range(40).select(F.col("id").alias("k"), F.lit("old").alias("v")))
    files = {f for f in t.current(spark).inputFiles() if "part=2" not in f}
    merged = t.merge(spark.createDataFrame([(25, "new"), (29, "new"), (51, "new")], "k long, v string"))
    assert files < set(merged.inputFiles())
    assert {r.k: r.v for r in merged.collect()} == \
        {k: "old" for k in range(40)} | {25: "new", 29: "new", 51: "new"}
    assert t.merge(merged.limit(0)).count() == 41


def test_only_a_missing_table_counts_as_one_not_written_yet(spark):
    assert read_if_exists(spark, scratch_path(spark, "never-written")) is None
    with pytest.raises(AnalysisException):
        read_if_exists(spark, scratch_path(spark, "never-written"), "v no-such-type")


def test_append_only_keeps_existing(spark):
    t = AppendOnlyKeyedTable(scratch_path(spark, "t-append"), ["k"])
    t.add_new(spark.createDataFrame([(1, "a")], "k int, v string"))
    rows = spark.createDataFrame([(1, "changed"), (2, "b")], "k int, v string")
    t.add_new(rows)
    assert sorted(tuple(r) for r in t.add_new(rows).collect()) == [(1, "a"), (2, "b")]


def raise_no_answer(actions):
    raise ConnectionError("no answer")


def test_a_write_that_fails_midway_is_repeated_with_the_same_ids(spark):
    path, failures = scratch_path(spark, "t-broker"), [ConnectionError("made to fail")]

    def write(messages):
        if failures:
            messages.limit(2).write.parquet(path)
            raise failures.pop()
        messages.write.mode("append").parquet(path)

    rows = spark.range(5).select(F.lit("same").alias("v"), F.col("id").cast("string").alias("i"))
    publish(as_messages(rows, F.col("v"), message_id=F.col("i")), write, pause=0)
    held = spark.read.parquet(path)
    assert held.count() == 7 and held.select("headers").distinct().count() == 5
    with pytest.raises(ConnectionError):
        publish(as_messages(rows, F.col("v")), raise_no_answer, pause=0)


def test_landing_skips_stored_positions(spark):
    import datetime as dt
    from tidemark.plans.weblogs import land_log_events
    # Made-up decoded events: one unreadable time lands in the null-hour partition.
    rows = [(0, i, "12.0.0.1", "200", "/", t) for i, t in enumerate(
        ["01/Jan/2024:00:00:05 +0000", "01/Jan/2024:01:00:05 +0000", "bad", "01/Jan/2024:01:30:00 +0000"])]
    events = spark.createDataFrame(rows, "partition int, offset bigint, clientip string, response string, "
                                         "request string, timestamp string")
    path = scratch_path(spark, "t-landing")
    land_log_events(events.filter("offset < 2"), path)
    land_log_events(events, path)
    landed = land_log_events(events, path)
    got = sorted((r.offset, r.event_hour) for r in landed.collect())
    assert got == [(0, dt.datetime(2024, 1, 1, 0)), (1, dt.datetime(2024, 1, 1, 1)), (2, None),
                   (3, dt.datetime(2024, 1, 1, 1))]


def test_message_id_header_is_stable(spark):
    import datetime as dt
    from tidemark.sinks.topic import as_messages, window_message_id
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 5), "k1", "[1]")],
                               "window_start timestamp, key string, value string")
    first = as_messages(df, F.col("value"), message_id=window_message_id("key")).first()
    again = as_messages(df, F.col("value"), message_id=window_message_id("key")).first()
    assert first.headers[0].key == "id"
    assert bytes(first.headers[0].value).decode() == "2024-01-01T00:00:05.000000Z/k1"
    assert first.headers == again.headers


def test_start_positions(spark):
    import datetime as dt
    from tidemark.schemas import TOPIC
    from tidemark.sources.topics import topic_start_position
    base = dt.datetime(2025, 3, 3, 2, 59, 58)
    # Made-up records: partition 0 straddles the cut, partition 1 starts after it.
    rows = [(None, bytearray(b"v"), "t", p, o, base + dt.timedelta(seconds=s), 0)
            for p, o, s in [(0, 1, 0), (0, 2, 1), (0, 3, 3), (1, 7, 5), (1, 8, 6)]]
    topic = spark.createDataFrame(rows, TOPIC)
    latest = sorted((r.partition, r.offset) for r in
                    topic_start_position(topic, "latest", "2025-03-03 03:00:00").collect())
    assert latest == [(0, 3), (1, 7), (1, 8)]
    assert topic_start_position(topic, "earliest").count() == 5
    with pytest.raises(ValueError):
        topic_start_position(topic, "latest")
