"""Properties over generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tidemark.operators.metrics import running_total, severity_counts

BASE = dt.datetime(2024, 1, 1)
FAST = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

records = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20_000_000)), min_size=1, max_size=40)


samples = st.lists(st.tuples(st.sampled_from(["cpu", "disk", "Cpu "]), st.one_of(st.none(), st.integers(-1, 250)),
                             st.integers(0, 300)), min_size=1, max_size=50)


@FAST
@given(samples)
def test_bands_sum_to_kept_samples(spark, rows):
    df = spark.createDataFrame([(n, v, BASE + dt.timedelta(seconds=s)) for n, v, s in rows],
                               "metric_name string, metric_value bigint, received_at timestamp")
    got = severity_counts(df).collect()
    kept = [r for r in rows if r[1] is not None and r[1] >= 70]
    assert sum(r.minor + r.major + r.critical for r in got) == len(kept)
    assert all(r.minor + r.major + r.critical > 0 for r in got)


@FAST
@given(st.lists(st.integers(0, 50), min_size=1, max_size=30), st.integers(1, 5))
def test_last_total_is_sum(spark, counts, parts):
    df = spark.createDataFrame([(BASE + dt.timedelta(hours=5 * i), n) for i, n in enumerate(counts)],
                               "window_start timestamp, requests bigint").repartition(parts)
    totals = [r.total_requests for r in running_total(df).orderBy("window_start").collect()]
    assert totals[-1] == sum(counts) and totals == sorted(totals)


@st.composite
def ranges_and_ips(draw):
    cuts = sorted(set(draw(st.lists(st.integers(0, 2**32 - 1), min_size=2, max_size=16))))
    ranges = []
    for lo, hi in zip(cuts[::2], cuts[1::2]):
        ranges.append((lo, hi, draw(st.sampled_from(["AA", "BB", None]))))
    near = [v + d for lo, hi, _ in ranges for v in (lo, hi) for d in (-1, 0, 1) if 0 <= v + d < 2**32]
    ips = draw(st.lists(st.one_of(st.sampled_from(near or [0]), st.integers(0, 2**32 - 1)), min_size=1,
                        max_size=30))
    return ranges, ips


@FAST
@given(ranges_and_ips())
def test_geo_join_matches_scan(spark, data):
    from tidemark.operators.geo import geo_enrich
    ranges, ips = data
    dotted = [".".join(str((n >> s) & 255) for s in (24, 16, 8, 0)) for n in ips]
    geo = spark.createDataFrame([(lo, hi, cc, 1.0, 2.0) for lo, hi, cc in ranges],
                                "ip_lo bigint, ip_hi bigint, country_code2 string, latitude double, longitude double")
    rows = spark.createDataFrame([(i, ip) for i, ip in enumerate(dotted)], "id int, clientip string")
    got = {r.id: r.geoip for r in geo_enrich(rows, geo).collect()}
    assert len(got) == len(ips)
    for i, n in enumerate(ips):
        hit = [r for r in ranges if r[0] <= n <= r[1]]
        if hit:
            assert got[i] is not None and got[i].country_code2 == hit[0][2] and got[i].ip == dotted[i]
        else:
            assert got[i] is None


concat_rows = st.lists(st.tuples(st.integers(0, 3_000_000), st.integers(0, 2), st.sampled_from("xy"),
                                 st.one_of(st.none(), st.text(max_size=3))), min_size=1, max_size=40)


@FAST
@given(concat_rows, st.sampled_from([None, 1, 50_000, 1_000_000]))
def test_ordered_concat_equals_sort(spark, rows, split):
    from tidemark.operators.concat import ordered_concat
    data = [(BASE + dt.timedelta(microseconds=us), p, i, g, v) for i, (us, p, g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "ts timestamp, partition int, offset int, g string, value string")
    got = {r.g: (r.value, r.first) for r in ordered_concat(
        df, ["g"], ["ts", "partition", "offset"], "value", split_us=split, first="value", first_out="first").collect()}
    for g in {d[3] for d in data}:
        ordered = sorted((d for d in data if d[3] == g), key=lambda d: (d[0], d[1], d[2]))
        assert got[g] == ("".join(d[4] for d in ordered if d[4] is not None), ordered[0][4])
