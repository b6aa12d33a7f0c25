"""Default parameters of the jobs, in one place.

Every job takes these as parameters; the values below are the defaults the
jobs use when called without them.
"""

# Tumbling window sizes: HTTP metrics, counter-feed digests/relays/signatures, usage severity.
METRIC_WINDOW = "30 seconds"
DIGEST_WINDOW = "5 seconds"
SEVERITY_WINDOW = "1 minute"

# Allowed lateness of the keyed length signatures, in milliseconds.
ALLOWED_LATENESS_MS = 500

# Blacklisted clients: a regular expression matched against the whole client address.
BLACKLIST_PATTERN = "12.*"

# HTTP metric names, in emission order.
METRIC_NAMES = ("client_errors", "server_errors", "total_requests")

# Usage severity: samples from 70 count, bands start at 70 (minor), 80 (major) and 90 (critical);
# counter names are the metric name followed by these suffixes.
SEVERITY_BOUNDS = (70, 80, 90)
SEVERITY_SUFFIXES = ("_usage_minor", "_usage_major", "_usage_critical")

# Constant message key of relayed values and signatures.
RELAY_KEY = "myKey"

# Search-index targets as (index, document type).
METRIC_INDEX = ("metric", "data")
ALERT_INDEX = ("bad-client", "_doc")
SAMPLE_INDEX = ("sample_message", "data")

# Access-log time text: day, English month abbreviation, year, time and numeric offset.
LOG_TIME_PATTERN = "d/MMM/yyyy:HH:mm:ss Z"

# Combined log format, matched from the start of the line (Java regular expression):
# ip ident auth [time] "verb request HTTP/version" status bytes "referrer" "agent".
# Quoted texts are taken in runs up to the next backslash, and no run gives characters back.
ACCESS_LOG_PATTERN = (
    r'^(\S++) (\S++) (\S++) \[([^\]]++)\] "(?:(\w++) (\S+)(?: HTTP/([\d.]+))?|[^"]*+)" '
    r'(\d++) (?:(\d++)|-) ("[^"\\]*+(?:\\.[^"\\]*+)*+") ("[^"\\]*+(?:\\.[^"\\]*+)*+")'
)

# Topics that the relayed values and the length signatures of the counter feed are published to.
RELAY_TOPIC = "Topic2-OUT"
SIGNATURE_TOPIC = "Topic3-OUT"
