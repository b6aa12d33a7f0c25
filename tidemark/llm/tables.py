"""Reading inputs and storing intermediate tables."""

from __future__ import annotations

from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import scratch_path

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@contextmanager
def _released_shuffles(spark: SparkSession):
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The shuffle files of the job are released as soon as the table is written:
    nothing reads them again, and several large steps would otherwise hold the
    executors' disks at the same time.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    with _released_shuffles(spark):
        df.write.parquet(path)
    table = spark.read.parquet(path)
    _WRITTEN[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that :func:`stored` returned and that nothing will read again."""
    spark = table.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_WRITTEN.pop(table))
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def identity() -> dict[str, Column]:
    """``id`` and ``version``: tell rows apart where ``doc_id`` is null or repeated.

    A null id sorts before all others.  Rows with equal id and text count as
    one document and get the same result.
    """
    return {"id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))),
            "version": F.xxhash64("text")}
