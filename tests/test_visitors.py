"""Visitor reports against their reference SQL and plain loops; the requests are made up for the tests."""

import math
import random
from datetime import datetime, timedelta, timezone

import pytest

from tests.compare import assert_same, duck
from tidemark.plans import visitors

START = datetime(2024, 5, 1, 10, 58, tzinfo=timezone.utc)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (visitors.client_burst_peaks, visitors.CLIENT_BURST_PEAKS_SQL),
    (visitors.account_location_jumps, visitors.ACCOUNT_LOCATION_JUMPS_SQL),
    (visitors.broken_link_report, visitors.BROKEN_LINK_REPORT_SQL)], ids=["bursts", "jumps", "links"])
def test_report_equals_reference_sql(spark, data_root, which, job, sql):
    result = duck(f"{data_root}/{which}").sql(sql)
    assert_same(job(spark, f"{data_root}/{which}"), result.fetchall(), result.columns)


def test_bursts_across_hours_equal_a_loop(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["busy", "busy", "b", None]), START + timedelta(seconds=rng.randint(0, 300))) for _ in range(600)]
    rows += [("edge", START), ("edge", START + timedelta(seconds=60)), ("edge", START + timedelta(seconds=119))]
    expected = {}
    for client in {c for c, _ in rows}:
        times = sorted(t for c, t in rows if c == client)
        peaks = [(sum(t <= u < t + timedelta(seconds=60) for u in times), t) for t in times]
        most = max(n for n, _ in peaks)
        expected[client] = (len(times), most, int(min(t for n, t in peaks if n == most).timestamp()))
    found = visitors.client_burst_peaks_of(spark.createDataFrame(rows, "clientip string, event_ts timestamp"))
    found = found.selectExpr("clientip", "requests", "peak_requests", "unix_seconds(peak_start) AS at").collect()
    assert {r.clientip: (r.requests, r.peak_requests, r.at) for r in found} == expected
    assert expected["edge"][1] == 2


def test_jumps_are_found_across_hours(spark):
    paris, rome = (2.35, 48.85), (12.5, 41.9)
    visits = [("ann", 0, "1", paris), ("ann", 1, "1", paris), ("ann", 190, "2", rome), ("ann", 190, "2", rome),
              ("ann", 600, "3", None), ("ann", 601, "1", paris), ("-", 0, "1", paris), ("-", 1, "2", rome),
              ("bob", 5, "1", paris), ("bob", 5, "2", rome), (None, 5, "1", paris)]
    rows = [(a, START + timedelta(minutes=m), ip, (place,)) for a, m, ip, place in visits]
    found = visitors.account_location_jumps_of(spark.createDataFrame(
        rows, "auth string, event_ts timestamp, clientip string, geoip struct<location: struct<lon: double, lat: double>>"))
    assert [(r.auth, r.from_ip, r.to_ip) for r in found.collect()] == [("bob", "1", "2")]
    slow = visitors.account_location_jumps_of(spark.createDataFrame(
        rows, "auth string, event_ts timestamp, clientip string, geoip struct<location: struct<lon: double, lat: double>>"),
        km_per_hour=100)
    found = sorted(slow.collect())
    assert [(r.auth, r.from_ip, r.to_ip) for r in found] == [("ann", "1", "2"), ("ann", "2", "1"), ("bob", "1", "2")]
    assert all(math.isclose(r.distance_km, 1107, abs_tol=10) for r in found)
