"""Stored tables that later runs merge into."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sinks.index import upsert_by_key


_NOTHING_WRITTEN = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet.

    Any other failure is raised: a table that can't be read isn't an empty one.
    """
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        df = reader.parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as error:
        if error.getCondition() not in _NOTHING_WRITTEN:
            raise
        return None


class VersionedTable:
    """A keyed table in parts; a merge rewrites only the parts that it touches.

    ``part`` gives each row's part, a whole number that follows from the keys (the day
    of a window, say); without it, the table is one part.  A version is a short list
    of where each part's files lie.  It is written last and as one file, so readers see
    a merge as a whole or not at all, and what a failed merge left behind isn't
    visible and is replaced by the next one.
    """

    def __init__(self, path: str, keys: Sequence[str], part: Column | None = None):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.part = F.lit(0) if part is None else F.coalesce(part, F.lit(-1))

    def version(self, spark: SparkSession) -> int:
        listed = read_if_exists(spark, f"{self.path}/versions", "part bigint, written int, version int")
        return 0 if listed is None else int(listed.agg(F.max("version")).first()[0] or 0)

    def _parts(self, spark: SparkSession, version: int) -> dict[int, int]:
        """Each part's number and the version that last wrote it: one entry for a day, for example."""
        if version == 0:
            return {}
        rows = spark.read.parquet(f"{self.path}/versions/version={version}").collect()
        return {row.part: row.written for row in rows}

    def _read(self, spark: SparkSession, parts: dict[int, int]) -> DataFrame | None:
        if not parts:
            return None
        root = f"{self.path}/data"
        paths = [f"{root}/written={written}/part={part}" for part, written in parts.items()]
        return spark.read.option("basePath", root).parquet(*paths).drop("written", "part")

    def current(self, spark: SparkSession) -> DataFrame | None:
        return self._read(spark, self._parts(spark, self.version(spark)))

    def merge(self, incoming: DataFrame, replace: bool = True) -> DataFrame:
        """Upsert ``incoming`` by key (replacing, or only adding new keys) and return the new contents."""
        spark = incoming.sparkSession
        version = self.version(spark)
        parts = self._parts(spark, version)
        touched = [row.part for row in incoming.select(self.part.cast("bigint").alias("part")).distinct().collect()]
        if not touched:
            return incoming if not parts else self.current(spark)
        stored = self._read(spark, {part: parts[part] for part in touched if part in parts})
        merged = upsert_by_key(stored, incoming, self.keys, replace=replace).withColumn("part", self.part.cast("bigint"))
        merged.write.mode("overwrite").partitionBy("part").parquet(f"{self.path}/data/written={version + 1}")
        listed = spark.createDataFrame([*(parts | dict.fromkeys(touched, version + 1)).items()], "part bigint, written int")
        listed.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/versions/version={version + 1}")
        return self.current(spark)


class AppendOnlyKeyedTable:
    """A keyed table that only ever gains rows whose key it does not hold yet.

    Re-running with the same input appends nothing.
    """

    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def read(self, spark: SparkSession) -> DataFrame | None:
        return read_if_exists(spark, self.path)

    def add_new(self, incoming: DataFrame, partition_by: Sequence[str] = (), prune_on: str | None = None) -> DataFrame:
        """Append the rows whose key is not stored yet; returns the table afterwards.

        With ``prune_on`` (a timestamp partition column that a key always maps to the
        same value of), only the stored partitions within
        ``incoming``'s range, and those of null, are read for the key check.
        """
        spark = incoming.sparkSession
        existing = self.read(spark)
        if existing is not None and prune_on:
            # Instants travel as microseconds, since the driver's local time repeats an hour in autumn.
            hour = F.unix_micros(F.col(prune_on).cast("timestamp"))
            least, most = incoming.agg(F.min(hour), F.max(hour)).first()
            inside = F.lit(False) if least is None else F.col(prune_on).between(
                F.timestamp_micros(F.lit(least)), F.timestamp_micros(F.lit(most)))
            existing = existing.filter(inside | F.col(prune_on).isNull())
        new = incoming if existing is None else incoming.join(existing.select(*self.keys), self.keys, "left_anti")
        writer = new.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path)
        return self.read(spark)
