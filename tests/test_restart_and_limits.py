"""Restarts, strict parsing and edge values."""

import time

import pytest
from pyspark.sql import functions as F

from tidemark.operators.events import classify_messages
from tidemark.plans import accesslogs, feed
from tidemark.session import scratch_path
from tidemark.sinks.console import console_sink
from tidemark.sinks.tables import AppendOnlyKeyedTable, VersionedTable
from tidemark.sources.logfiles import log_file_scan


def test_only_one_whole_json_object_is_an_event(spark):
    texts = {'{"response":"404"}': "ok", ' {"a":1} \n': "ok", "{}": "ok", '{"a":{"b":[1]}}': "ok",
             "{'response':'404'}": "not_object", '{"a":1}{"b":2}': "not_object", '{"a":1} x}': "not_object",
             '{"a":NaN}': "not_object", '{"a":1},"b":{}': "not_object", '{"a":1},"event":{}': "not_object",
             "[]": "not_object", "null": "not_object", '"{}"': "not_object", "{oops": "not_object", "": "not_object"}
    df = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "offset int, value binary")
    for fields in ((), ("response",)):
        got = {r.text: r.status for r in classify_messages(df, fields, geo=False, keep=("offset",)).collect()}
        assert got == texts


@pytest.mark.parametrize("text", ["003/Mar/2025:00:00:00 +0000", "03/Mar/+12025:00:00:00 +0000"])
def test_times_with_longer_numbers_are_unreadable(spark, text):
    rows = spark.createDataFrame([(text,), ("3/Mar/2025:00:00:00 +0000",)], "timestamp string")
    assert accesslogs.timed(rows).count() == 1


def test_paths_come_back_unchanged(spark, tmp_path):
    path = tmp_path / "a b+c%20d" / "access_log_1.log"
    path.parent.mkdir()
    path.write_text("x\n")
    assert [r.path for r in log_file_scan(spark, str(tmp_path)).collect()] == [str(path)]


def test_console_prints_every_line(spark, tmp_path):
    out = str(tmp_path / "lines")

    def emit(line):
        with open(out, "a") as f:
            f.write(line + "\n")

    console_sink(spark.range(57).select(F.col("id").cast("string").alias("line")).coalesce(1), emit=emit)
    assert len(open(out).readlines()) == 57


def test_sample_does_not_depend_on_the_splits(spark, small_dir):
    first = sorted(accesslogs.sampled_access_lines(spark, small_dir, 0.2).collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        assert sorted(accesslogs.sampled_access_lines(spark, small_dir, 0.2).collect()) == first
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_a_run_that_broke_off_adds_no_event_twice(spark, small_dir):
    raw, geo = accesslogs.lines(spark, small_dir), accesslogs.ranges(spark, small_dir)
    topic, rejects, manifest = (scratch_path(spark, n) for n in ("topic", "rejects", "manifest"))
    accesslogs.ingest(raw, geo, topic, rejects, manifest)
    n = accesslogs.published_events(spark, topic).count()
    # Without its manifest the run counts as broken off, and is done again in the same place.
    accesslogs.ingest(raw, geo, topic, rejects, scratch_path(spark, "manifest"))
    accesslogs.ingest(raw, geo, topic, rejects, manifest)
    assert accesslogs.published_events(spark, topic).count() == n > 0


def test_a_failed_merge_does_not_block_the_table(spark):
    table = VersionedTable(scratch_path(spark, "merged"), ["k"])
    table.merge(spark.range(3).select(F.col("id").alias("k")))
    with pytest.raises(Exception):
        table.merge(spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("long").alias("k")))
    assert table.merge(spark.range(5).select(F.col("id").alias("k"))).count() == 5


def test_the_repeated_autumn_hour_is_stored_once(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        table = AppendOnlyKeyedTable(scratch_path(spark, "hours"), ["k"])
        rows = spark.range(3).select(F.col("id").alias("k"),
                                     F.expr("timestamp'2025-11-02 05:00:00Z' + make_interval(0,0,0,0,id)").alias("hour"))
        table.add_new(rows, ["hour"], prune_on="hour")
        assert table.add_new(rows, ["hour"], prune_on="hour").count() == 3
    finally:
        monkeypatch.undo()
        time.tzset()


def test_sessions_split_at_gaps_under_a_minute(spark):
    rows = spark.createDataFrame([("c", "200", s) for s in (0, 50)], "clientip string, response string, s int") \
        .withColumn("event_ts", F.timestamp_seconds("s"))
    assert accesslogs.client_sessions_of(rows, gap_us=10_000_000).count() == 2


def test_sequence_audit_survives_the_largest_numbers(spark):
    folder = scratch_path(spark, "feed")
    values = ["[0]", "[9223372036854775807]", "[9223372036854775808]"]
    spark.createDataFrame([(b"k", v.encode(), "t", 0, i) for i, v in enumerate(values)],
                          "key binary, value binary, topic string, partition int, offset long") \
        .withColumns({"timestamp": F.timestamp_seconds("offset"), "timestampType": F.lit(0)}) \
        .write.parquet(f"{folder}/feed_records.parquet")
    row = feed.feed_sequence_audit(spark, folder).first()
    assert row.records == 3 and row.missing == 9223372036854775806
