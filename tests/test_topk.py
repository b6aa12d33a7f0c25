"""Exact top-k per group."""

import random

from pyspark.sql import functions as F

from tidemark.operators.topk import top_k_per_group


def test_matches_full_sort(spark):
    rng = random.Random(2)
    rows = [(g, f"c{rng.randint(0, 300)}", rng.randint(1, 20)) for g in range(5) for _ in range(400)]
    df = spark.createDataFrame(rows, "g int, client string, n int").groupBy("g", "client").agg(F.sum("n").alias("n"))
    local = {}
    for r in df.collect():
        local.setdefault(r.g, []).append((-r.n, r.client))
    got = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("client").asc()], 10, spread="client", buckets=8)
    result = {}
    for r in got.collect():
        result.setdefault(r.g, {})[r.rank] = r.client
    for g, items in local.items():
        want = [c for _, c in sorted(items)[:10]]
        assert [result[g][i] for i in range(1, len(want) + 1)] == want
