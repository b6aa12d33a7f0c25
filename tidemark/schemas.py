"""Record shapes shared by the jobs (all fields nullable)."""

from pyspark.sql import types as T

LOCATION = T.StructType([
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])

# Geo record attached to a log event, in the field order of the event shape.
GEO = T.StructType([
    T.StructField("country_code2", T.StringType()),
    T.StructField("continent_code", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("country_code3", T.StringType()),
    T.StructField("location", LOCATION),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("timezone", T.StringType()),
])

GEO_TEXT_FIELDS = ["country_code2", "continent_code", "ip", "country_code3",
                   "country_name", "timezone"]

# Text fields of a log event, in output order after geoip's position.
LOG_EVENT_TEXT_FIELDS = [
    "ident", "request", "response", "clientip", "version", "host", "timestamp",
    "agent", "message", "bytes", "path", "referrer", "auth", "verb", "httpversion",
]

# The eleven fields of the combined access-log format, in pattern group order.
ACCESS_LOG_FIELDS = [
    "clientip", "ident", "auth", "timestamp", "verb", "request",
    "httpversion", "response", "bytes", "referrer", "agent",
]

# Kafka's row shape, used for file-backed topics.
TOPIC = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

METRIC = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("metric_value", T.LongType()),
])

ALERT = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("location", LOCATION),
    T.StructField("timestamp", T.StringType()),
])
