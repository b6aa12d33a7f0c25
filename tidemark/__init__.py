"""tidemark: log and metric stream analytics on Apache Spark.

Web access logs, a topic of JSON log events, a keyed counter feed and
resource-usage samples are turned into windowed HTTP error metrics,
blacklisted-client alerts, ordered per-window digests with late-data
rules, and severity counters.  Every operator is a plain
``DataFrame -> DataFrame`` function that works on batch tables and, where
it makes sense, on Structured Streaming frames.

Layout:

* ``functions``  column expressions (time parsing, UTF-8, IPv4 numbers)
* ``sources``    tables, file-backed topics and access-log text files
* ``operators``  parsing, decoding, joins, windows, lateness, aggregates
* ``sinks``      topic folders, search-index bulk requests, console lines
* ``plans``      end-to-end batch jobs, each ``(spark, data_dir) -> DataFrame``
* ``streaming``  the same jobs as restartable streaming queries
* ``defaults``   default window sizes, thresholds, names and patterns
* ``python -m tidemark``  command line to list, run and stream jobs
"""

__version__ = "0.1.0"
