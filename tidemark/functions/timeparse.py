"""Event-time parsing and epoch arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.defaults import LOG_TIME_PATTERN

# The timestamp pattern alone also accepts longer numbers and signs.
_DATE_FORM = r"^[0-9]{1,2}/[A-Za-z]{3}/[0-9]{4}:"


def parse_log_time(text: Column) -> Column:
    """The UTC instant of an access-log time text, or null when it does not parse.

    The whole text must match: a one- or two-digit day, a four-digit year.
    Impossible dates such as 32/Mar never roll over.
    """
    return F.when(text.rlike(_DATE_FORM), F.try_to_timestamp(text, F.lit(LOG_TIME_PATTERN)))


def epoch_millis(ts: Column) -> Column:
    """Whole milliseconds since 1970-01-01 UTC, rounded down."""
    us = F.unix_micros(ts)
    return F.floor(us / F.lit(1000)).cast("bigint")


def window_end_micros(ts: Column, size_us: int) -> Column:
    """End (exclusive, in epoch microseconds) of the epoch-aligned tumbling window holding ``ts``."""
    us = F.unix_micros(ts)
    return (us - F.pmod(us, F.lit(size_us))) + F.lit(size_us)
