"""Geo lookup by IPv4 range against a direct scan of the ranges."""

from pyspark.sql import functions as F

from tidemark.functions import ipv4_number, is_dotted_ipv4
from tidemark.operators.geo import geo_enrich

# Made-up, non-overlapping ranges; one spans several /16 blocks, one has no coordinates.
RANGES = [
    (167772160, 167837695, "AA", "AAA", "Alpha", "EU", "Etc/GMT", 1.0, 2.0),      # 10.0.0.0 - 10.0.255.255
    (167837696, 168099839, "BB", "BBB", "Beta", "AS", "Etc/GMT-1", None, 5.0),    # 10.1.0.0 - 10.4.255.255
    (3232235777, 3232235777, None, None, None, None, None, 3.0, 4.0),             # 192.168.1.1 only
]
SCHEMA = ("ip_lo bigint, ip_hi bigint, country_code2 string, country_code3 string, country_name string, "
          "continent_code string, timezone string, latitude double, longitude double")
IPS = ["10.0.0.0", "10.0.255.255", "10.1.0.0", "10.3.7.9", "10.4.255.255", "10.5.0.0", "192.168.1.1",
       "192.168.1.2", "010.000.000.001", "256.1.1.1", "1.2.3", "::1", "host.example", None, "10.0.0.1 "]


def number(ip):
    if ip is None:
        return None
    parts = ip.split(".")
    if len(parts) != 4 or not all(p.isascii() and p.isdigit() and 1 <= len(p) <= 3 and int(p) <= 255 for p in parts):
        return None
    a, b, c, d = (int(p) for p in parts)
    return ((a * 256 + b) * 256 + c) * 256 + d


def test_numbers(spark):
    df = spark.createDataFrame([(ip,) for ip in IPS], "ip string")
    got = {r.ip: (r.n, r.ok) for r in df.select("ip", ipv4_number(F.col("ip")).alias("n"),
                                                is_dotted_ipv4(F.col("ip")).alias("ok")).collect()}
    for ip in IPS:
        assert got[ip] == (number(ip), number(ip) is not None), ip


def test_enrich_matches_scan(spark):
    rows = spark.createDataFrame([(i, ip) for i, ip in enumerate(IPS)], "id int, clientip string")
    out = {r.id: r.geoip for r in geo_enrich(rows, spark.createDataFrame(RANGES, SCHEMA)).collect()}
    assert len(out) == len(IPS)
    for i, ip in enumerate(IPS):
        n = number(ip)
        hit = [r for r in RANGES if n is not None and r[0] <= n <= r[1]]
        g = out[i]
        if not hit:
            assert g is None, ip
            continue
        r = hit[0]
        assert (g.country_code2, g.country_name, g.ip, g.latitude, g.longitude) == (r[2], r[4], ip, r[7], r[8])
        assert g.location == (None if r[7] is None or r[8] is None else (r[8], r[7]))
