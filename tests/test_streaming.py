"""Streaming jobs: results after a stop and restart equal the batch jobs."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from tidemark.operators import events as ev
from tidemark.plans.weblogs import http_metrics_of
from tidemark.schemas import TOPIC
from tidemark.session import scratch_path
from tidemark.streaming import feed as sfeed
from tidemark.streaming import weblogs as sweb
from tidemark.streaming.common import run_to_end

BASE = dt.datetime(2024, 1, 1)


def write_file(spark, rows, path):
    spark.createDataFrame(rows, TOPIC).coalesce(1).write.parquet(path)


def log_rows(start, n, partition=0):
    # Made-up log events, three seconds apart, every fifth a 404 and every seventh a 503.
    out = []
    for i in range(start, start + n):
        t = BASE + dt.timedelta(seconds=3 * i)
        status = "404" if i % 5 == 0 else ("503" if i % 7 == 0 else "200")
        body = {"clientip": "12.0.0.1", "response": status, "timestamp": t.strftime("%d/%b/%Y:%H:%M:%S +0000")}
        out.append((None, bytearray(json.dumps(body).encode()), "weblogs", partition, i, t, 0))
    return out


def test_http_metrics_survive_restart(spark):
    src, out, cp = scratch_path(spark, "s-src"), scratch_path(spark, "s-out"), scratch_path(spark, "s-cp")
    first, second = log_rows(0, 60), log_rows(60, 60)
    reader = lambda: spark.readStream.schema(TOPIC).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    write_file(spark, first, f"{src}/a")
    for q in sweb.http_metrics_stream(reader(), out, cp):
        run_to_end(q)
    write_file(spark, second, f"{src}/b")
    for q in sweb.http_metrics_stream(reader(), out, cp):
        run_to_end(q)
    got = {(r.window_start, r.metric_name): r.metric_value
           for r in sweb.http_metrics_stream_result(spark, out).collect()}
    batch = spark.createDataFrame(first + second, TOPIC)
    want = {(r.window_start, r.metric_name): r.metric_value for r in http_metrics_of(
        ev.log_event_time(ev.decode_log_events(batch, fields=("response", "timestamp"), geo=False))).collect()}
    assert got == want
    assert max(v for (w, n), v in got.items() if n == "total_requests") == 120


def test_signature_revisions_follow_late_records(spark):
    # Made-up records of one key; each list is one micro-batch of (ms, value).
    batches = [[(1000, "a"), (4000, "bb")], [(5200, "ccc")], [(4500, "dddd")], [(5500, "eeeee")],
               [(4600, "ffffff")], [(4700, "ggggggg")], [(11000, "h")]]
    src, out, cp = scratch_path(spark, "g-src"), scratch_path(spark, "g-out"), scratch_path(spark, "g-cp")
    off = 0
    for i, batch in enumerate(batches):
        rows = []
        for ms, v in batch:
            rows.append((bytearray(b"k"), bytearray(v.encode()), "t", 0, off, BASE + dt.timedelta(milliseconds=ms), 0))
            off += 1
        write_file(spark, rows, f"{src}/b{i}")
    reader = spark.readStream.schema(TOPIC).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    run_to_end(sfeed.signature_relay_stream(reader, out, cp))
    revisions = spark.read.parquet(f"{out}/revisions").filter(F.col("window_start") == BASE)
    seen = [r.signature for r in revisions.orderBy("batch").collect()]
    assert seen == ["12", "124"]  # the last two records come after the lateness of 500 ms
    final = {r.window_start: r.signature for r in sfeed.signature_relay_stream_result(spark, out).collect()}
    assert final[BASE] == "124"


def metric_values(rows):
    return {(r.window_start, r.metric_name): r.metric_value for r in rows.collect()}


def expected_metrics(spark, rows):
    topic = spark.createDataFrame(rows, TOPIC)
    return metric_values(http_metrics_of(
        ev.log_event_time(ev.decode_log_events(topic, fields=("response", "timestamp"), geo=False))))


def test_a_replayed_batch_changes_nothing(spark):
    from tidemark.streaming.weblogs import revise_metrics
    out = scratch_path(spark, "again")
    batches = [log_rows(0, 30), log_rows(30, 30), log_rows(5, 10, partition=1)]

    def run(i):
        topic = spark.createDataFrame(batches[i], TOPIC)
        revise_metrics(ev.log_event_time(ev.decode_log_events(topic, fields=("response", "timestamp"), geo=False)),
                       out, i)

    for i in (0, 0, 1, 2, 2):
        run(i)
    assert metric_values(sweb.http_metrics_stream_result(spark, out)) == expected_metrics(spark, sum(batches, []))


def test_branches_of_one_decoding_stop_and_restart_alone(spark):
    from tidemark.plans.weblogs import alerts_from_messages
    src, out, cp = scratch_path(spark, "f-src"), scratch_path(spark, "f-out"), scratch_path(spark, "f-cp")
    reader = lambda: spark.readStream.schema(TOPIC).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    first, second = log_rows(0, 50), log_rows(50, 50)
    # Made-up broken messages: no JSON object, and an event whose time can't be read.
    bad = [(None, bytearray(b"{oops"), "weblogs", 0, 100_000, BASE, 0),
           (None, bytearray(b'{"response":"404","clientip":"12.0.0.9"}'), "weblogs", 0, 100_001, BASE, 0)]

    def run(*queries):
        for q in queries:
            run_to_end(q)

    write_file(spark, first, f"{src}/a")
    run(*sweb.decode_stream(reader(), out, cp))
    run(*sweb.branch_streams(spark, out, cp))
    write_file(spark, second, f"{src}/b")
    run(*sweb.decode_stream(reader(), out, cp))
    run(sweb.alerts_branch(spark, out, cp))  # the metrics branch is down for a while
    write_file(spark, bad, f"{src}/c")
    run(*sweb.decode_stream(reader(), out, cp))
    run(*sweb.branch_streams(spark, out, cp))
    alerts = alerts_from_messages(spark.createDataFrame(first + second + bad, TOPIC))
    want = expected_metrics(spark, first + second + bad)
    counts = {r.branch: r.row_count for r in sweb.fan_out_counts(spark, out).collect()}
    assert counts == {"metrics": len(want), "alerts": alerts.count(), "rejects": 1}
    documents = sweb.log_analytics_result(spark, out)
    assert metric_values(documents.filter("index = 'metric'")) == want
    columns = ["partition", "offset", "ip", "location", "timestamp"]
    assert sorted(documents.filter("index = 'bad-client'").select(columns).collect()) == \
        sorted(alerts.select(columns).collect())


def test_signatures_of_a_partition_far_behind_equal_the_table_job(spark):
    from tidemark.plans.feed import signature_relay_of
    rng = random.Random(3)
    # Made-up counter records of three partitions, some out of order by up to eight seconds.
    recs = []
    for p in range(3):
        for i in range(80):
            ms = 600 * i - (rng.randint(0, 8000) if rng.random() < 0.2 else 0)
            value = None if i % 11 == 0 else bytearray(b"x" * (i % 13))
            recs.append((bytearray(b"k%d" % (i % 2)) if i % 17 else None, value, "t", p, i,
                         BASE + dt.timedelta(milliseconds=ms), 0))
    src, out, cp = scratch_path(spark, "b-src"), scratch_path(spark, "b-out"), scratch_path(spark, "b-cp")
    reader = lambda: spark.readStream.schema(TOPIC).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    write_file(spark, [r for r in recs if r[3] == 1], f"{src}/a")
    run_to_end(sfeed.signature_relay_stream(reader(), out, cp))
    for i, part in enumerate((recs[:30], recs[30:80], recs[160:])):
        write_file(spark, part, f"{src}/b{i}")
    run_to_end(sfeed.signature_relay_stream(reader(), out, cp))
    want = signature_relay_of(spark.createDataFrame(recs, TOPIC))
    assert sorted(sfeed.signature_relay_stream_result(spark, out).collect()) == sorted(want.collect())


def test_log_ingest_stream_reads_each_file_once(spark):
    import os
    from tidemark.plans.accesslogs import published_events
    from tidemark.streaming.ingest import log_ingest_stream
    root = scratch_path(spark, "l-root").removeprefix("file:")
    out, cp = scratch_path(spark, "l-out"), scratch_path(spark, "l-cp")
    ranges = spark.createDataFrame([(167772160, 167837695, "AA", "AAA", "Alpha", "EU", "Etc/GMT", 1.0, 2.0)],
                                   "ip_lo bigint, ip_hi bigint, country_code2 string, country_code3 string, "
                                   "country_name string, continent_code string, timezone string, latitude double, "
                                   "longitude double")

    def write(host, name, lines):
        folder = f"{root}/srv/{host}"
        os.makedirs(folder, exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8") as handle:
            handle.write("".join(line + "\n" for line in lines))

    # Made-up access-log lines, one of them not in combined format.
    line = '10.0.0.{} - - [01/Jan/2024:00:00:0{} +0000] "GET /x HTTP/1.1" 200 5 "-" "agent"'
    write("web1", "access_log_1.log", [line.format(1, 1), "junk"])
    run_to_end(log_ingest_stream(spark, root, ranges, out, cp))
    write("web2", "access_log_2.log", [line.format(2, 2), line.format(3, 3)])
    run_to_end(log_ingest_stream(spark, root, ranges, out, cp))
    run_to_end(log_ingest_stream(spark, root, ranges, out, cp))
    events = published_events(spark, f"{out}/topic").collect()
    assert sorted((e.clientip, e.host, e.path) for e in events) == [
        ("10.0.0.1", "web1", "/srv/web1/access_log_1.log"), ("10.0.0.2", "web2", "/srv/web2/access_log_2.log"),
        ("10.0.0.3", "web2", "/srv/web2/access_log_2.log")]
    assert all(e.geoip.country_code2 == "AA" for e in events)
    assert [r.message for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["junk"]

    for i in range(9):  # many small files arrive together
        write("web3", f"access_log_{i}.log", [line.format(4, i)])
    run_to_end(log_ingest_stream(spark, root, ranges, out, cp))
    assert published_events(spark, f"{out}/topic").count() == 12
    assert len(os.listdir(f"{out}/topic".removeprefix("file:"))) == 3  # one micro-batch for each arrival


def test_alert_stream_replay_adds_no_documents(spark):
    from tidemark.plans.weblogs import alerts_from_messages
    src, out = scratch_path(spark, "r-src"), scratch_path(spark, "r-out")
    rows = log_rows(0, 40) + log_rows(40, 40, partition=1)
    write_file(spark, rows[:40], f"{src}/a")
    write_file(spark, rows[40:], f"{src}/b")
    reader = lambda: spark.readStream.schema(TOPIC).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    for q in sweb.bad_clients_stream(reader(), out, scratch_path(spark, "r-cp")):
        run_to_end(q)
    first = sorted(sweb.bad_clients_stream_result(spark, out).collect())
    # The same input replayed from a lost checkpoint writes the same document ids again.
    for q in sweb.bad_clients_stream(reader(), out, scratch_path(spark, "r-cp")):
        run_to_end(q)
    again = sorted(sweb.bad_clients_stream_result(spark, out).collect())
    assert again == first
    assert len(first) == alerts_from_messages(spark.createDataFrame(rows, TOPIC)).count() > 0
