"""Blocked trailing statistics equal one ordered window."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.trailing import trailing_stats, with_row_number

BASE = dt.datetime(2024, 1, 1)


def test_blocks_equal_single_window(spark):
    rng = random.Random(12)
    rows = [(k, BASE + dt.timedelta(minutes=37 * i + j), rng.randint(0, 100)) for j, k in enumerate("ab") for i in range(90)]
    df = spark.createDataFrame(rows, "k string, t timestamp, v bigint").repartition(4)
    got = {(r.k, r.t): (r.v_mean, r.v_std, r._depth)
           for r in trailing_stats(df, "t", ["v"], history=5, keys=["k"], block_rows=7).collect()}
    frame = Window.partitionBy("k").orderBy("t").rowsBetween(-5, -1)
    want = {(r.k, r.t): (r.m, r.s, r.d) for r in df.select(
        "k", "t", F.avg("v").over(frame).alias("m"), F.stddev_samp("v").over(frame).alias("s"),
        F.count(F.lit(1)).over(frame).alias("d")).collect()}
    assert got.keys() == want.keys()
    for key, (m, s, d) in want.items():
        gm, gs, gd = got[key]
        assert gd == d and (m is None) == (gm is None) and (s is None) == (gs is None)
        assert m is None or abs(gm - m) < 1e-9
        assert s is None or abs(gs - s) < 1e-9


def test_row_numbers_are_dense(spark):
    rows = [(BASE + dt.timedelta(hours=5 * i),) for i in range(50)]
    ranks = [r._rank for r in with_row_number(spark.createDataFrame(rows, "t timestamp"), "t").orderBy("t").collect()]
    assert ranks == list(range(1, 51))
