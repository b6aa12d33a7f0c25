"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import exact_dedup, language, packing, repeats, similar
from tidemark.llm.tables import stored
from tidemark.session import table


def _apart(docs: DataFrame, decide: Callable[[DataFrame], DataFrame], **changed: Column) -> DataFrame:
    """What ``decide`` makes of ids and texts, with the other columns of ``docs``, of which some are ``changed``.

    These travel in one struct, so that none clashes with a column that an operator adds.
    """
    own = [c for c in docs.columns if c not in ("doc_id", "text")]
    result = decide(docs.select("doc_id", "text", F.struct(*own).alias("row")))
    return result.select(*[changed.get(c, F.col("row")[c] if c in own else F.col(c)).alias(c) for c in docs.columns])


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null or have no letter; the predicted language, if any, fills in for a missing one."""
    found = F.nullif("lang_pred", F.lit(language.UNKNOWN))
    return _apart(docs.where(F.col("text").rlike(r"\p{L}")),
                  lambda rows: language.predict_language(rows, language.train(docs)),
                  lang=F.coalesce(F.col("row.lang"), found))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of those with equal text."""
    return _apart(docs, exact_dedup.drop_duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 per cent of its word 5-grams, and all that have no id."""
    others = similar.similar_groups(docs, percent=80, size=5).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that occurred before; texts without any stay as they are."""
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return _apart(docs, repeats.remove_repeats, text=text, n_chars=F.length(text).cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's token ids in training sequences."""
    return packing.pack(docs, Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_language),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is stored before the next begins."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
