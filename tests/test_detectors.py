"""Spike and anomaly detectors on planted anomalies; client clusters on known behaviour."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tidemark.plans import clients, weblogs

BASE = dt.datetime(2024, 1, 1)


def test_planted_error_spike_is_flagged(spark):
    # Made-up per-window counts with one planted burst.
    rng = random.Random(4)
    rows = [(BASE + dt.timedelta(seconds=30 * i), rng.randint(3, 6), rng.randint(0, 2)) for i in range(60)]
    rows[40] = (rows[40][0], 60, rows[40][2])      # planted 4xx burst
    df = spark.createDataFrame(rows, "window_start timestamp, client_errors bigint, server_errors bigint")
    flagged = [r.window_start for r in weblogs.error_spikes_of(df).filter("is_spike").collect()]
    assert flagged == [rows[40][0]]


def test_clusters_name_the_known_scanner(spark, data_root):
    d = f"{data_root}/sf0.01"
    out = clients.client_clusters(spark, d)
    names = {r.clientip: r.behaviour for r in out.collect()}
    assert set(names.values()) <= {"scanner", "crawler", "browser"}
    # The busiest client mostly probes paths and gets 4xx responses.
    top = out.orderBy(F.col("requests").desc()).first()
    assert top.client_error_share > 0.5 and names[top.clientip] == "scanner"
    feats = {r.clientip: r for r in clients.client_features(
        __import__("tidemark.plans.accesslogs", fromlist=["parsed"]).parsed(spark, d)).collect()}
    assert abs(feats[top.clientip].client_error_share - top.client_error_share) < 1e-12
