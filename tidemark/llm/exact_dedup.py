"""Exact deduplication of texts with DataFrame operations only.

Texts are grouped by a 128-bit hash, so no task gathers a group: the counts and
smallest ids combine before the shuffle, and the join back to the rows is one
that Spark can split at a hot key.  The smallest and largest text of each group
come from the same aggregation.  If the two are the same bytes, so is the whole
group; otherwise the hash collided and the group is divided by the texts
themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import stored
from tidemark.session import table

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalized(text: Column) -> Column:
    """Each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def label_duplicates(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    ``keep_id`` is the smallest non-null ``doc_id`` among the equal texts and
    ``kept`` marks its row.  A row without an id is kept only if no equal text
    has one (``keep_id`` is then null).  Rows that repeat both id and text are
    one document: they count in ``group_size`` and share ``kept``.  An empty
    input gives an empty result; other columns are ignored.
    """
    text = normalized(F.col("text"))
    hashed = docs.select("doc_id", text.alias("body")).withColumn("hash", content_hash(F.col("body")))
    groups = stored(
        hashed.groupBy("hash").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"),
                                   F.min("body").alias("least"), F.max("body").alias("greatest"))
        .select("hash", "keep_id", "group_size", (F.col("least") != F.col("greatest")).alias("collided")),
        "text-groups")

    rows = hashed.select("doc_id", "hash", F.sha2("body", 256).alias("text_sha256"))
    labelled = rows.join(groups.where(~F.col("collided")).drop("collided"), "hash")
    result = _decided(labelled)
    collided = groups.where("collided").select("hash")
    if collided.isEmpty():
        return result
    apart = hashed.join(collided, "hash", "left_semi")
    by_text = apart.groupBy("hash", "body").agg(F.min("doc_id").alias("keep_id"),
                                                F.count(F.lit(1)).alias("group_size"))
    return result.unionByName(_decided(
        apart.join(by_text, ["hash", "body"]).withColumn("text_sha256", F.sha2("body", 256))))


def _decided(rows: DataFrame) -> DataFrame:
    return rows.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                       "text_sha256")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`label_duplicates` keeps, with all columns; repeated rows once."""
    hashed = docs.withColumn("text_sha256", F.sha2(normalized(F.col("text")), 256))
    kept = label_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"),
                                                       F.col("text_sha256").alias("kept_sha256"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_sha256") == F.col("kept_sha256"))
    return hashed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_sha256"]).select(*docs.columns)


def duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents repeat the text of another, and which one stays."""
    return label_duplicates(table(spark, sf_dir, "documents"))


DUPLICATE_REPORT_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(body) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents)
WINDOW same AS (PARTITION BY body)
"""
