"""Combined-format access-log lines: split into fields, or quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.defaults import ACCESS_LOG_PATTERN
from tidemark.operators.common import with_columns_once
from tidemark.schemas import ACCESS_LOG_FIELDS

# Groups 1-11 of the combined-format pattern are the fields of ACCESS_LOG_FIELDS;
# text after the match is ignored.


def _matches(message: str = "message"):
    return F.coalesce(F.col(message).rlike(ACCESS_LOG_PATTERN), F.lit(False))


# Joins the eleven groups in one regexp_replace pass, each after a separator.  A field that
# itself contains the separator is detected by the part count and re-extracted.
_SEP = "\u0001"
_JOINED = "".join(f"{_SEP}${i + 1}" for i in range(len(ACCESS_LOG_FIELDS)))


def parse_access_logs(lines: DataFrame, message: str = "message") -> DataFrame:
    """Rows whose line is in combined format, with the eleven fields appended.

    An unmatched or empty group gives null: a '-' byte count is null, and a
    request of '-' or junk gives null verb, request and httpversion.  Referrer
    and agent keep their quotes and escapes.  Input columns are kept.

    The pattern runs once per line: one replacement joins all groups and leaves
    lines that don't match as they are.
    """
    msg = F.col(message)
    joined = with_columns_once(lines, {"_joined": F.regexp_replace(msg, ACCESS_LOG_PATTERN + "(?s:.*)", _JOINED)})
    matched = joined.filter(F.when(msg.startswith(_SEP), _matches(message)).otherwise(F.col("_joined").startswith(_SEP)))
    whole = F.size(F.col("_parts")) == len(ACCESS_LOG_FIELDS) + 1
    fields = {
        name: F.nullif(F.when(whole, F.col("_parts")[i])
                       .otherwise(F.regexp_extract(msg, ACCESS_LOG_PATTERN, i)), F.lit(""))
        for i, name in enumerate(ACCESS_LOG_FIELDS, start=1)
    }
    split = with_columns_once(matched, {"_parts": F.split("_joined", _SEP, -1)})
    return with_columns_once(split, fields).drop("_parts", "_joined")


def access_log_rejects(lines: DataFrame, message: str = "message") -> DataFrame:
    """Rows whose line is not in combined format (empty lines included), unchanged."""
    return lines.filter(~_matches(message))
