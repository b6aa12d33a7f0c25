"""Access-log text files: one row per line with the file it came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_LOG_GLOB = "access_log_*.log"


def _local_path(uri):
    """The plain path of a file URI; ``+`` stands for itself there, unlike in a query string.

    This is worked out for every line, so only names with escapes are decoded.
    """
    path = F.when(uri.startswith("file://"), F.substring(uri, 8, 1 << 30)) \
        .when(uri.startswith("file:"), F.substring(uri, 6, 1 << 30)).otherwise(uri)
    return F.when(path.contains("%"), F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))).otherwise(path)


def log_file_scan(spark: SparkSession, root: str, pattern: str = DEFAULT_LOG_GLOB) -> DataFrame:
    """``message, path`` for every line of the files under ``root`` whose name matches ``pattern``.

    Lines are split on '\\n' only and kept exactly (an empty line gives '').
    ``path`` is the file's full path.  Rotated, complete files are read once
    each; the read is split across tasks by file and block.
    """
    df = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
          .option("lineSep", "\n").text(root))
    return df.select(F.col("value").alias("message"), _local_path(F.col("_metadata.file_path")).alias("path"))


def log_file_stream(spark: SparkSession, root: str, pattern: str = DEFAULT_LOG_GLOB,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The same scan as a stream: new files in ``root`` are picked up once each."""
    reader = (spark.readStream.format("text").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", pattern).option("lineSep", "\n"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(root)
    return df.select(F.col("value").alias("message"), _local_path(F.col("_metadata.file_path")).alias("path"))
