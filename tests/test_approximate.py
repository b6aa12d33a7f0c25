"""Approximate reports stay within their stated error of the exact answer."""

import math
from collections import defaultdict

import pytest

from tidemark.plans import accesslogs


@pytest.fixture(scope="module")
def timed_rows(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = accesslogs.timed(accesslogs.parsed(spark, d)).select("event_ts", "clientip", "bytes").collect()
    return d, rows


def minute(ts):
    return ts.replace(second=0, microsecond=0)


def test_quantile_ranks_within_one_percent(spark, timed_rows):
    d, rows = timed_rows
    values = defaultdict(list)
    for r in rows:
        if r.bytes is not None:
            values[minute(r.event_ts)].append(int(r.bytes))
    got = {r.window_start: r for r in accesslogs.response_bytes_quantiles(spark, d).collect()}
    assert set(got) == set(values)
    for w, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[w].n == n
        for q, v in ((0.5, got[w].p50), (0.95, got[w].p95), (0.99, got[w].p99)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * n, (w, q, v)


def test_distinct_clients_within_error(spark, timed_rows):
    d, rows = timed_rows
    clients, counts = defaultdict(set), defaultdict(int)
    for r in rows:
        clients[minute(r.event_ts)].add(r.clientip)
        counts[minute(r.event_ts)] += 1
    got = {r.window_start: r for r in accesslogs.approx_distinct_clients(spark, d).collect()}
    assert set(got) == set(clients)
    errors = [abs(got[w].distinct_clients - len(c)) / len(c) for w, c in clients.items()]
    assert all(got[w].requests == counts[w] for w in counts)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_heavy_hitters_are_exact_and_ranked(spark, timed_rows, data_root):
    d = f"{data_root}/sf0.01"
    parsed = accesslogs.parsed(spark, d).select("clientip").collect()
    counts = defaultdict(int)
    for r in parsed:
        counts[r.clientip] += 1
    n = len(parsed)
    got = accesslogs.heavy_hitter_clients(spark, d).orderBy("rank").collect()
    must = {c for c, k in counts.items() if k >= 0.01 * n}
    assert must <= {r.clientip for r in got}
    assert all(r.requests == counts[r.clientip] and r.requests >= 0.005 * n for r in got)
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    assert [(-r.requests, r.clientip) for r in got] == sorted((-r.requests, r.clientip) for r in got)


def test_sample_is_seeded_and_sized(spark, data_root):
    d = f"{data_root}/sf0.01"
    a = accesslogs.sampled_access_lines(spark, d).collect()
    b = accesslogs.sampled_access_lines(spark, d).collect()
    assert sorted(a) == sorted(b)
    n = spark.read.parquet(f"{d}/access_lines.parquet").count()
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
