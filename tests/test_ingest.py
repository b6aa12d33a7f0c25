"""Ingest of access-log lines into a topic of enriched JSON events."""

import contextlib

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tidemark.operators.accesslog import access_log_rejects
from tidemark.plans import accesslogs
from tidemark.session import scratch_path
from tidemark.sources.topics import read_topic


def test_rerun_skips_ingested_files(spark, data_root):
    d = f"{data_root}/sf0.001"
    raw, geo = accesslogs.lines(spark, d), accesslogs.ranges(spark, d)
    topic, quarantine, manifest = (scratch_path(spark, n) for n in ("i-topic", "i-quarantine", "i-manifest"))
    accesslogs.ingest(raw, geo, topic, quarantine, manifest)
    first = read_topic(spark, topic).count()
    accesslogs.ingest(raw, geo, topic, quarantine, manifest)
    assert read_topic(spark, topic).count() == first == accesslogs.parsed(spark, d).count()
    assert spark.read.parquet(quarantine).count() == access_log_rejects(raw).count()
    half = raw.filter(F.col("path") < F.lit("/srv/logs/web00-3"))
    topic2, q2, m2 = (scratch_path(spark, n) for n in ("i-topic", "i-quarantine", "i-manifest"))
    accesslogs.ingest(half, geo, topic2, q2, m2)
    accesslogs.ingest(raw, geo, topic2, q2, m2)
    assert read_topic(spark, topic2).count() == first


def test_published_events_round_trip(spark, data_root):
    d = f"{data_root}/odd"
    published = accesslogs.log_ingest(spark, d)
    direct = accesslogs.enriched_events(accesslogs.lines(spark, d), accesslogs.ranges(spark, d))
    cols = published.columns
    assert cols == direct.columns
    assert published.exceptAll(direct.select(*cols)).count() == 0
    assert direct.select(*cols).exceptAll(published).count() == 0


class MadeToFail(Exception):
    pass


@pytest.mark.parametrize("write", range(8))
def test_a_crash_at_any_write_adds_no_event_twice(spark, monkeypatch, write):
    # Made-up access-log lines: two files, lines without a path, and one line that doesn't parse.
    line = '10.0.0.{} - - [01/Jan/2024:0{}:00:01 +0000] "GET /x HTTP/1.1" 200 5 "-" "agent"'
    rows = [(line.format(i, i % 3), path, "web") for i in range(9) for path in ("/a.log", "/b.log", None)]
    raw = spark.createDataFrame([*rows, ("junk", "/a.log", "web")], "message string, path string, host string")
    later = raw.union(spark.createDataFrame([(line.format(99, 5), "/c.log", "web")], raw.schema))
    geo = spark.createDataFrame([], "ip_lo bigint, ip_hi bigint, country_code2 string, country_code3 string, "
                                    "country_name string, continent_code string, timezone string, latitude double, "
                                    "longitude double")
    topic, rejects, runs, table = (scratch_path(spark, n) for n in ("topic", "rejects", "runs", "table"))
    parquet, calls = DataFrameWriter.parquet, []

    def failing(self, path, *args, **options):
        calls.append(path)
        if "join-side" not in path and sum("join-side" not in c for c in calls) == write % 4 + 1:
            if write >= 4:
                parquet(self, path, *args, **options)  # the write ends, but nothing after it happens
            raise MadeToFail
        return parquet(self, path, *args, **options)

    for job in (lambda lines: accesslogs.ingest(lines, geo, topic, rejects, runs),
                lambda lines: accesslogs.land_access_events(lines, geo, table)):
        calls.clear()
        with monkeypatch.context() as patch, contextlib.suppress(MadeToFail):
            patch.setattr(DataFrameWriter, "parquet", failing)
            job(raw)
        job(later)
        job(later)
    want = sorted(m for m, _, _ in [*rows, (line.format(99, 5), "", "")])
    assert sorted(r.message for r in accesslogs.published_events(spark, topic).collect()) == want
    assert sorted(r.message for r in accesslogs.landed_access_events(spark, table).collect()) == want
    assert spark.read.parquet(rejects).count() == 1


def test_landing_deals_out_the_lines_of_a_large_file(spark, data_root):
    # Made-up access-log lines of one hour, all in one partition.
    line = F.format_string('10.0.0.1 - - [01/Jan/2024:00:00:01 +0000] "GET /%d HTTP/1.1" 200 5 "-" "agent"', "id")
    raw = spark.range(0, 4000, 1, 1).select(line.alias("message"), F.lit("/a.log").alias("path"), F.lit("web").alias("host"))
    geo = accesslogs.ranges(spark, f"{data_root}/sf0.001")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "8k")
    try:
        landed = accesslogs.land_access_events(raw, geo, scratch_path(spark, "dealt-out"))
    finally:
        spark.conf.set(size, before)
    assert landed.count() == landed.select("message").distinct().count() == 4000
    assert len(landed.inputFiles()) > 1


def test_landing_deals_out_lines_that_compress_well(spark, data_root):
    # One made-up access-log line, many times: a few kilobytes in a shuffle, but a task sorts whole events.
    line = '10.0.0.1 - - [01/Jan/2024:00:00:01 +0000] "GET / HTTP/1.1" 200 5 "-" "agent"'
    raw = spark.range(0, 8000, 1, 1).select(F.lit(line).alias("message"), F.lit("/a.log").alias("path"), F.lit("web").alias("host"))
    geo = accesslogs.ranges(spark, f"{data_root}/sf0.001")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "100k")
    try:
        landed = accesslogs.land_access_events(raw, geo, scratch_path(spark, "dealt-out"))
    finally:
        spark.conf.set(size, before)
    assert landed.count() == 8000
    assert len(landed.inputFiles()) >= 6
