"""JSON log events from a topic: decode, quarantine, and attach event time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import parse_log_time, utf8_is_valid, utf8_text
from tidemark.operators.common import with_columns_once
from tidemark.schemas import LOG_EVENT_TEXT_FIELDS

_CORRUPT = "_corrupt"

# Every field is first read as text: a text field accepts any JSON value, so
# only malformed JSON or a non-object fills the corrupt-record column.  The
# geoip object and its location arrive as JSON text and are parsed on their
# own, so a wrongly typed nested value nulls just that value; numbers inside
# them may be quoted and are cast after parsing.
_GEO_TEXT = T.StructType([
    T.StructField("country_code2", T.StringType()),
    T.StructField("continent_code", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("country_code3", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField(_CORRUPT, T.StringType()),
])
_LOCATION_TEXT = T.StructType([
    T.StructField("lon", T.StringType()),
    T.StructField("lat", T.StringType()),
    T.StructField(_CORRUPT, T.StringType()),
])
_PERMISSIVE = {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE"}
_STRICT = {**_PERMISSIVE, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _raw_schema(fields: Sequence[str], geo: bool) -> T.StructType:
    cols = [T.StructField(f, T.StringType()) for f in fields]
    if geo:
        cols.append(T.StructField("geoip", T.StringType()))
    # The value sits in an outer object, so text after the value's end can't go unseen.
    return T.StructType([T.StructField("event", T.StructType(cols or [T.StructField("message", T.StringType())])),
                         T.StructField("end", T.StringType()), T.StructField(_CORRUPT, T.StringType())])


def _num(c: Column) -> Column:
    return c.try_cast("double")


def _object(parsed: Column) -> Column:
    """True when a nested text parsed as a JSON object."""
    return parsed.isNotNull() & parsed[_CORRUPT].isNull()


def with_typed_geo(df: DataFrame, text: str = "_geo_text", out: str = "geoip") -> DataFrame:
    """Parse a geoip JSON text column into the typed geo struct (null unless it is an object)."""
    staged = with_columns_once(df, {"_g": F.from_json(F.col(text), _GEO_TEXT, _PERMISSIVE)})
    staged = with_columns_once(staged, {"_l": F.from_json(F.col("_g.location"), _LOCATION_TEXT, _PERMISSIVE)})
    g, loc = F.col("_g"), F.col("_l")
    location = F.when(_object(loc), F.struct(_num(loc["lon"]).alias("lon"), _num(loc["lat"]).alias("lat")))
    typed = F.when(_object(g), F.struct(
        g["country_code2"].alias("country_code2"),
        g["continent_code"].alias("continent_code"),
        g["ip"].alias("ip"),
        _num(g["latitude"]).alias("latitude"),
        g["country_code3"].alias("country_code3"),
        location.alias("location"),
        _num(g["longitude"]).alias("longitude"),
        g["country_name"].alias("country_name"),
        g["timezone"].alias("timezone"),
    ))
    return staged.withColumn(out, typed).drop("_g", "_l", text)


def classify_messages(messages: DataFrame, fields: Sequence[str] = tuple(LOG_EVENT_TEXT_FIELDS),
                      geo: bool = True, value: str = "value",
                      keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Decode every message once and tag it with ``status``.

    ``status`` is 'ok' for valid UTF-8 holding one JSON object, else
    'null_value', 'bad_encoding' or 'not_object'.  Only ``fields`` (and geoip
    when ``geo``) are parsed, so a job that needs four fields parses four.
    Output: ``keep`` columns, ``text`` (decoded, invalid bytes as U+FFFD),
    ``status``, the requested fields and ``geoip``.
    """
    decoded = with_columns_once(messages.select(*keep, value), {
        "text": utf8_text(F.col(value)), "_valid": utf8_is_valid(F.col(value))})
    outer = F.concat(F.lit('{"event":'), F.col("text"), F.lit(',"end":"1"}'))
    staged = with_columns_once(decoded.drop(value), {
        "_o": F.from_json(outer, _raw_schema(fields, geo), _STRICT), "_keys": F.json_object_keys(outer)})
    is_object = F.coalesce(F.col("_o.event").isNotNull() & F.col(f"_o.{_CORRUPT}").isNull()
                           & (F.col("_keys") == F.array(F.lit("event"), F.lit("end"))), F.lit(False))
    status = (F.when(F.col("text").isNull(), F.lit("null_value"))
              .when(~F.col("_valid"), F.lit("bad_encoding"))
              .when(is_object, F.lit("ok"))
              .otherwise(F.lit("not_object")))
    out = [*keep, "text", status.alias("status")]
    out += [F.col("_o.event")[f].alias(f) for f in fields]
    if not geo:
        return staged.select(*out)
    return with_typed_geo(staged.select(*out, F.col("_o.event")["geoip"].alias("_geo_text")))


def decode_log_events(messages: DataFrame, fields: Sequence[str] = tuple(LOG_EVENT_TEXT_FIELDS),
                      geo: bool = True, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Typed log rows for the decodable messages; unknown JSON fields are ignored."""
    tagged = classify_messages(messages, fields, geo, keep=keep)
    return events_of(tagged, fields, geo, keep)


def events_of(tagged: DataFrame, fields: Sequence[str] = tuple(LOG_EVENT_TEXT_FIELDS),
              geo: bool = True, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """The decodable rows of a ``classify_messages`` result."""
    cols = [*keep, *fields] + (["geoip"] if geo else [])
    return tagged.filter(F.col("status") == "ok").select(*cols)


def rejects_of(tagged: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """The quarantined rows of a ``classify_messages`` result: ``keep``, value text and reason."""
    return (tagged.filter(F.col("status") != "ok")
            .select(*keep, F.col("text").alias("value"), F.col("status").alias("reason")))


def log_event_rejects(messages: DataFrame) -> DataFrame:
    """Messages that are not valid UTF-8 holding one JSON object, with the reason."""
    return rejects_of(classify_messages(messages, fields=(), geo=False))


def with_event_time(events: DataFrame, text: str = "timestamp", out: str = "event_ts") -> DataFrame:
    """Append the parsed event time (null when the text does not parse)."""
    return events.withColumn(out, parse_log_time(F.col(text)))


def log_event_time(events: DataFrame, text: str = "timestamp", out: str = "event_ts",
                   on_error: str = "quarantine") -> DataFrame:
    """Events whose time text parses, with ``event_ts``.

    ``on_error`` decides what happens to the others: 'quarantine' leaves them
    out (see :func:`untimed_events`), 'now' stamps them with the current time,
    'fail' raises an error at run time.
    """
    timed = with_event_time(events, text, out)
    if on_error == "quarantine":
        return timed.filter(F.col(out).isNotNull())
    if on_error == "now":
        return timed.withColumn(out, F.coalesce(F.col(out), F.current_timestamp()))
    if on_error == "fail":
        return timed.withColumn(out, F.coalesce(
            F.col(out), F.raise_error(F.concat(F.lit("unreadable event time: "),
                                               F.coalesce(F.col(text), F.lit("null"))))
            .cast("timestamp")))
    raise ValueError(f"unknown on_error policy {on_error!r}")


def untimed_events(events: DataFrame, text: str = "timestamp") -> DataFrame:
    """Events whose time text is null or does not parse (the time quarantine)."""
    return events.filter(parse_log_time(F.col(text)).isNull())
