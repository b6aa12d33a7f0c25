"""Row filters and the alert projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.defaults import BLACKLIST_PATTERN

# The default blacklist's dot is a wildcard: it covers 12.x and also 120.x-129.x.


def status_class_filter(logs: DataFrame, prefix: str = "4", response: str = "response") -> DataFrame:
    """Rows whose status text starts with ``prefix``; a null status never matches."""
    return logs.filter(F.coalesce(F.col(response).startswith(prefix), F.lit(False)))


def whole_match(pattern: str) -> str:
    """Anchor a Java regular expression so it must match the whole text."""
    return rf"\A(?:{pattern})\z"


def blacklist_filter(logs: DataFrame, pattern: str = BLACKLIST_PATTERN, ip: str = "clientip") -> DataFrame:
    """Rows whose whole client address matches ``pattern``; a null address never matches."""
    return logs.filter(F.coalesce(F.col(ip).rlike(whole_match(pattern)), F.lit(False)))


def non_empty_filter(records: DataFrame, value: str = "value") -> DataFrame:
    """Drop null and empty values; white space is kept."""
    return records.filter(F.col(value).isNotNull() & (F.col(value) != ""))


def threshold_filter(samples: DataFrame, minimum: int = 70, value: str = "metric_value",
                     name: str = "metric_name") -> DataFrame:
    """Samples with a name and a value of at least ``minimum``."""
    return samples.filter(F.col(name).isNotNull() & (F.col(value) >= minimum))


def alert_payload(logs: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Alert shape: client address, geo location and the unparsed time text."""
    return logs.select(*keep, F.col("clientip").alias("ip"),
                       F.col("geoip.location").alias("location"), F.col("timestamp"))
