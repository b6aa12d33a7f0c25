"""Whole runs of the corpus pipeline over small made-up documents."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.session import scratch_path

# Columns that share their names with ones that the operators add.
CLASHING = ["score", "n_words", "text_sha256", "kept_id", "kept_text", "lang_pred", "id", "version", "row"]


def write_documents(spark, rows):
    folder = scratch_path(spark, "corpus")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.withColumns({c: F.concat(F.lit(f"{c} of "), "doc_id") for c in CLASHING}).write.parquet(f"{folder}/documents.parquet")
    return folder


def made_up_documents():
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefg", k=rng.randint(2, 8))) for _ in range(500)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, original = text(60), text(200)
    texts = [original, original.replace(" ", "\n", 3), original + " one more word", None, "", "123 456",
             f"{text(30)} {passage} {text(30)}", f"{text(20)} {passage}", text(3000), "short"]
    return [(i, t, "en" if i % 2 else None, "s", len(t or "")) for i, t in enumerate(texts)], passage


def test_packed_ids_are_the_tokens_of_what_was_kept(spark):
    rows, passage = made_up_documents()
    pieces = defaultdict(dict)
    for r in corpus_pipeline.run(spark, write_documents(spark, rows)).collect():
        pieces[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4")
    texts = {i: t for i, t, *_ in rows}
    texts[7] = texts[7].removesuffix(" " + passage)
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    assert sorted(pieces) == [0, 6, 7, 8, 9]
    for doc_id, parts in pieces.items():
        ids = np.concatenate([parts[start] for start in sorted(parts)])
        assert ids.tolist() == tokenizer.encode(texts[doc_id], add_special_tokens=False).ids + [1]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_return_the_columns_of_documents_unchanged(spark, name, stage):
    docs = spark.read.parquet(f"{write_documents(spark, made_up_documents()[0])}/documents.parquet")
    kept = stage(spark, docs, "")
    assert kept.schema.names == docs.schema.names
    rows = kept.collect()
    assert rows and all(r[c] == f"{c} of {r.doc_id}" for r in rows for c in CLASHING)
    assert stage(spark, docs.where("false"), "").count() == 0


def test_no_documents(spark):
    assert corpus_pipeline.run(spark, write_documents(spark, [])).count() == 0
