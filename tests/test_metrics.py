"""Severity bands, named metric rows and running totals."""

import datetime as dt

from tidemark.operators.metrics import running_total

BASE = dt.datetime(2024, 1, 1)


def test_running_total_includes_current_window(spark):
    df = spark.createDataFrame([(BASE + dt.timedelta(seconds=30 * i), n) for i, n in enumerate([3, 0, 4, 5])],
                               "window_start timestamp, requests bigint")
    got = [r.total_requests for r in running_total(df).orderBy("window_start").collect()]
    assert got == [3, 3, 7, 12]


def test_running_total_across_blocks(spark):
    import random
    rng = random.Random(9)
    rows = [(BASE + dt.timedelta(hours=7 * i), rng.randint(0, 9)) for i in range(40)]
    df = spark.createDataFrame(rows, "window_start timestamp, requests bigint").repartition(5)
    got = [r.total_requests for r in running_total(df).orderBy("window_start").collect()]
    total, want = 0, []
    for _, n in rows:
        total += n
        want.append(total)
    assert got == want


def test_window_helpers(spark):
    from pyspark.sql import functions as F
    from tidemark.operators.windows import arrival_window, keyed_event_window, window_bounds
    df = spark.createDataFrame([(BASE + dt.timedelta(seconds=s), k) for s, k in [(0, "a"), (4, "a"), (5, "b")]],
                               "event_ts timestamp, k string")
    got = sorted((r.window_start, r.k, r.n) for r in
                 keyed_event_window(df, "k").agg(F.count("*").alias("n")).select(*window_bounds(), "k", "n").collect())
    assert got == [(BASE, "a", 2), (BASE + dt.timedelta(seconds=5), "b", 1)]
    assert arrival_window(df).count().count() == 1
