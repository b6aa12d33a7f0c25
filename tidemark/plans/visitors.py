"""Reports on the visitors of a site from its access-log lines: request bursts, account jumps and broken links.

One client or account may send a large share of all requests, so its rows are
ordered in blocks of an hour.  A block also gets the few rows of its neighbour
that its results depend on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.accesslogs import IPV4_NUMBER_SQL, PARSED_LINES_SQL, TIMED_LINES_SQL, parsed, placed, ranges, timed
from tidemark.plans.common import SECOND_US
from tidemark.session import materialize

EARTH_RADIUS_KM = 6371.0
HOUR_US = 3600 * SECOND_US


def client_burst_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client address, its requests and the busiest 60 seconds, to set request rate limits."""
    return client_burst_peaks_of(parsed(spark, data_dir))


def client_burst_peaks_of(rows: DataFrame, span_us: int = 60 * SECOND_US) -> DataFrame:
    """``peak_requests`` in any span of ``span_us`` (its end excluded) and the earliest request that starts such a span.

    Requests are counted per client and instant first.  A block's first span is
    copied to the block before, where spans may reach into it.
    """
    block_us = max(HOUR_US, span_us)
    instants = timed(rows).groupBy("clientip", F.unix_micros("event_ts").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    block = F.floor(F.col("at") / block_us)
    copies = F.when(F.pmod("at", F.lit(block_us)) < span_us, F.array(block, block - 1)).otherwise(F.array(block))
    span = Window.partitionBy("clientip", "block").orderBy("at").rangeBetween(0, span_us - 1)
    counted = instants.withColumn("own", block).withColumn("block", F.explode(copies)) \
        .withColumn("in_span", F.sum("n").over(span)).where("block = own")
    best = F.max(F.struct("in_span", (-F.col("at")).alias("before")))
    return counted.groupBy("clientip").agg(F.sum("n").alias("requests"), best.alias("best")).select(
        "clientip", "requests", F.col("best.in_span").alias("peak_requests"),
        F.timestamp_micros(-F.col("best.before")).alias("peak_start"))


CLIENT_BURST_PEAKS_SQL = f"""
SELECT clientip, count(*) AS requests, max(n) AS peak_requests, first(event_ts ORDER BY n DESC, event_ts) AS peak_start
FROM (SELECT clientip, event_ts, count(*) OVER (PARTITION BY clientip ORDER BY event_ts
             RANGE BETWEEN CURRENT ROW AND INTERVAL 59999999 MICROSECONDS FOLLOWING) AS n FROM ({TIMED_LINES_SQL}))
GROUP BY clientip
"""


def great_circle_km(a: Column, b: Column) -> Column:
    """Distance between two locations (``lat`` and ``lon`` in degrees) on a sphere, by the haversine formula."""
    lat_a, lat_b = F.radians(a["lat"]), F.radians(b["lat"])
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) \
        + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(F.radians(b["lon"] - a["lon"]) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def account_location_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successive requests of an account from places too far apart to travel between: a sign of shared logins."""
    return account_location_jumps_of(parsed(spark, data_dir), ranges(spark, data_dir))


def account_location_jumps_of(rows: DataFrame, geo_ranges: DataFrame | None = None, km_per_hour: float = 1000.0) -> DataFrame:
    """One row per two successive located requests that would need a speed above ``km_per_hour``.

    Each hour of an account starts with a copy of the last request before it.
    """
    geo = ["geoip"] if "geoip" in rows.columns else []
    requests = timed(rows).where("auth <> '-'").select("auth", "event_ts", "clientip", *geo) \
        .dropDuplicates(["auth", "event_ts", "clientip"])
    located = materialize(placed(requests, geo_ranges).where("geoip.location IS NOT NULL").select(
        "auth", F.date_trunc("hour", "event_ts").alias("hour"),
        F.struct("event_ts", "clientip", F.col("geoip.location").alias("place")).alias("request")), "account-requests")
    following = F.lead("hour").over(Window.partitionBy("auth").orderBy("hour"))
    carried = located.groupBy("auth", "hour").agg(F.max("request").alias("request")) \
        .select("auth", following.alias("hour"), "request").where("hour IS NOT NULL")
    order = Window.partitionBy("auth", "hour").orderBy("request.event_ts", "request.clientip")
    # A carried request is the first of its hour and has none before it there, so it gives no row of its own.
    pairs = located.unionByName(carried).withColumn("earlier", F.lag("request").over(order)).where("earlier IS NOT NULL")
    hours = (F.unix_micros("request.event_ts") - F.unix_micros("earlier.event_ts")) / F.lit(float(HOUR_US))
    return pairs.withColumn("distance_km", great_circle_km(F.col("earlier.place"), F.col("request.place"))) \
        .where(F.col("distance_km") > km_per_hour * hours) \
        .select("auth", F.col("earlier.event_ts").alias("from_ts"), F.col("earlier.clientip").alias("from_ip"),
                F.col("request.event_ts").alias("to_ts"), F.col("request.clientip").alias("to_ip"), "distance_km")


ACCOUNT_LOCATION_JUMPS_SQL = f"""
WITH located AS (
  SELECT DISTINCT auth, event_ts, clientip, radians(latitude) AS lat, radians(longitude) AS lon
  FROM (SELECT *, {IPV4_NUMBER_SQL} AS ipnum FROM ({TIMED_LINES_SQL}) WHERE auth <> '-') p
  JOIN geo_ranges g ON p.ipnum BETWEEN g.ip_lo AND g.ip_hi WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (
  SELECT auth, lag(event_ts) OVER w AS from_ts, lag(clientip) OVER w AS from_ip, event_ts AS to_ts, clientip AS to_ip,
         2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1, sin((lat - lag(lat) OVER w) / 2) ** 2
           + cos(lat) * cos(lag(lat) OVER w) * sin((lon - lag(lon) OVER w) / 2) ** 2))) AS distance_km
  FROM located WINDOW w AS (PARTITION BY auth ORDER BY event_ts, clientip))
SELECT * FROM pairs WHERE distance_km > 1000 * (epoch_us(to_ts) - epoch_us(from_ts)) / 3.6e9
"""


def broken_link_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that link to missing addresses of the site, with how often and by how many clients each link was followed."""
    return broken_link_report_of(parsed(spark, data_dir))


def broken_link_report_of(rows: DataFrame) -> DataFrame:
    missing = rows.where("response = '404' AND request IS NOT NULL AND referrer NOT IN ('\"-\"', '\"\"')")
    # Counted per client first, so that a much-followed link is spread over its clients.
    per_client = missing.groupBy(F.expr("substring(referrer, 2, length(referrer) - 2)").alias("referrer"),
                                 F.substring_index("request", "?", 1).alias("path"), "clientip") \
        .agg(F.count(F.lit(1)).alias("n"))
    return per_client.groupBy("referrer", "path").agg(F.sum("n").alias("requests"), F.count("clientip").alias("clients"))


BROKEN_LINK_REPORT_SQL = f"""
SELECT referrer[2:-2] AS referrer, string_split(request, '?')[1] AS path, count(*) AS requests,
       count(DISTINCT clientip) AS clients
FROM ({PARSED_LINES_SQL}) WHERE response = '404' AND request IS NOT NULL AND referrer NOT IN ('"-"', '""')
GROUP BY ALL
"""
