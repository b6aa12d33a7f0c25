"""Which input files each run of a job took on, so that a run that broke off is done again and no other."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sinks.tables import read_if_exists


class FileRuns:
    """A record of runs in the folder ``path``.

    A run's files are written down before it writes any output, and the run is closed
    afterwards.  If it breaks off at any point in between, the next call does it again
    under the same number and with the same files.  A job that keeps each run's output
    apart and replaces it then stores every file once.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def closed(self, spark) -> DataFrame:
        """The numbers of the runs that were completed (``run``)."""
        done = read_if_exists(spark, f"{self.path}/closed", "run int")
        return spark.createDataFrame([], "run int") if done is None else done

    def pending(self, lines: DataFrame) -> Iterator[tuple[int, DataFrame]]:
        """Number and ``lines`` of the run that broke off, if any, and of one for all files not taken on yet.

        A run counts as complete when the caller comes back for the next one.  Files
        are told apart by ``path``; lines without one form a file of their own.
        """
        spark = lines.sparkSession
        while True:
            taken = read_if_exists(spark, f"{self.path}/taken", "run int, path string")
            run = None if taken is None else taken.join(self.closed(spark), "run", "left_anti").agg(F.min("run")).first()[0]
            broke_off = run is not None
            if not broke_off:
                run = 0 if taken is None else 1 + taken.agg(F.max("run")).first()[0]
                files = lines.select("path").distinct()
                if taken is not None:
                    files = files.join(taken.select(F.col("path").alias("_path")), F.expr("path <=> _path"), "left_anti")
                # One file, so that the record appears as a whole or not at all.
                files.select(F.lit(run).alias("run"), "path").coalesce(1).write.mode("append").parquet(f"{self.path}/taken")
                taken = spark.read.schema("run int, path string").parquet(f"{self.path}/taken")
            own = taken.filter(F.col("run") == run).select(F.col("path").alias("_path"))
            if own.isEmpty():
                return
            yield run, lines.join(own, F.expr("path <=> _path"), "left_semi")
            spark.range(1).select(F.lit(run).alias("run")).coalesce(1).write.mode("append").parquet(f"{self.path}/closed")
            if not broke_off:
                return
