"""Geo lookup of client addresses as a range join on IPv4 numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import ipv4_number
from tidemark.operators.joins import join_small

# Ranges are cut into /16 blocks so the range lookup becomes an equi-join on
# the block number plus a BETWEEN check.  Non-overlapping ranges touch at most
# (number of ranges + 65,536) blocks, so the block table has a fixed upper size.
BLOCK_BITS = 16

_GEO_COLUMNS = ["country_code2", "country_code3", "country_name", "continent_code",
                "timezone", "latitude", "longitude"]


def geo_blocks(ranges: DataFrame) -> DataFrame:
    """One row per (range, /16 block it touches), with the range's geo columns.

    Geo columns missing from ``ranges`` become null.
    """
    geo_cols = []
    for c in _GEO_COLUMNS:
        if c in ranges.columns:
            geo_cols.append(F.col(c).alias(f"_geo_{c}"))
        else:
            kind = "double" if c in ("latitude", "longitude") else "string"
            geo_cols.append(F.lit(None).cast(kind).alias(f"_geo_{c}"))
    blocks = F.sequence(F.shiftright(F.col("ip_lo"), BLOCK_BITS), F.shiftright(F.col("ip_hi"), BLOCK_BITS))
    return (ranges
            .filter(F.col("ip_lo").isNotNull() & F.col("ip_hi").isNotNull())
            .select(F.col("ip_lo").alias("_geo_lo"), F.col("ip_hi").alias("_geo_hi"), *geo_cols,
                    F.explode(blocks).alias("_geo_block")))


def geo_enrich(rows: DataFrame, ranges: DataFrame, ip: str = "clientip", out: str = "geoip") -> DataFrame:
    """Append ``out``: the geo record of the range holding the row's dotted IPv4 address.

    Every input row is kept.  IPv6, host names, null addresses and addresses
    in no range get a null record; a matched range with null fields gives a
    record with those fields null, and ``location`` is null unless both
    coordinates are known.
    """
    num = ipv4_number(F.col(ip))
    keyed = rows.withColumn("_geo_ip", num).withColumn("_geo_block", F.shiftright(F.col("_geo_ip"), BLOCK_BITS))
    blocks = geo_blocks(ranges).withColumnRenamed("_geo_block", "_geo_range_block")
    joined = join_small(
        keyed, blocks,
        on=(F.col("_geo_block") == F.col("_geo_range_block"))
        & F.col("_geo_ip").between(F.col("_geo_lo"), F.col("_geo_hi")),
        how="left")
    g = {c: F.col(f"_geo_{c}") for c in _GEO_COLUMNS}
    location = F.when(g["longitude"].isNotNull() & g["latitude"].isNotNull(),
                      F.struct(g["longitude"].alias("lon"), g["latitude"].alias("lat")))
    record = F.when(F.col("_geo_lo").isNotNull(), F.struct(
        g["country_code2"].alias("country_code2"),
        g["continent_code"].alias("continent_code"),
        keyed[ip].alias("ip"),
        g["latitude"].alias("latitude"),
        g["country_code3"].alias("country_code3"),
        location.alias("location"),
        g["longitude"].alias("longitude"),
        g["country_name"].alias("country_name"),
        g["timezone"].alias("timezone"),
    ))
    return joined.select(*[keyed[c] for c in rows.columns], record.alias(out))
