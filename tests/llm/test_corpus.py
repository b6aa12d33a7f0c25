"""Corpus operators against brute force, round trips and held-out accuracy, on small rows made up here."""

import hashlib
import os
import random
import re
from pathlib import Path
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import exact_dedup, language, licenses, nearest, packing, piece_bpe, quality, repeats, similar, token_files
from tidemark.session import scratch_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string"


def made_up_rows() -> list[tuple]:
    """Invented texts: copies, near copies, shared passages, one long text, nulls, blanks and repeated rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]
    base = rng.choices(words, k=120)
    passage = " ".join(rng.choices(words, k=30))
    texts = [" ".join(base), "\t".join(base), None, "", " \n ", "one", "One two three", "same " * 60]
    texts += ["one<|endoftext|>two <|endoftext|>", "<|endoftext|>"]
    for i in range(12):
        near = base[:]
        near[rng.randrange(120)] = f"changed{i}"
        texts += [" ".join(near), f"{' '.join(rng.choices(words, k=40))}\n{passage} {' '.join(rng.choices(words, k=9))}"]
    texts.append(" ".join(rng.choices(words, k=20_000)))
    rows = [(i, t) for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, "one")]


@pytest.fixture(scope="module")
def docs(spark):
    extra = [F.lit("x").alias(c) for c in ("score", "id", "n_words", "hash", "node")]
    return spark.createDataFrame(made_up_rows(), SCHEMA).select("*", *extra)


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("content_hash", [F.md5, F.length])
def test_equal_texts_share_the_smallest_id(docs, content_hash):
    rows = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in made_up_rows()]
    for r in exact_dedup.label_duplicates(docs, content_hash).collect():
        same = [i for i, t in rows if hashlib.sha256(t.encode()).hexdigest() == r.text_sha256]
        assert r.doc_id in same and r.group_size == len(same)
        assert r.keep_id == min(i for i in same if i is not None)
        assert r.kept == (r.doc_id == r.keep_id)
    assert exact_dedup.drop_duplicates(docs).count() == len({t for _, t in rows})


def test_repeated_passages_are_cut(docs):
    seen, expected = {}, {}
    for doc_id, text in sorted(made_up_rows(), key=lambda r: -1 if r[0] is None else r[0]):
        words = WORD.findall(text or "")
        stay = [True] * len(words)
        for i in range(len(words) - 19):
            if seen.setdefault(tuple(words[i:i + 20]), (doc_id, i)) != (doc_id, i):
                stay[i:i + 20] = [False] * 20
        expected[doc_id] = " ".join(w for w, s in zip(words, stay) if s)
    got = repeats.remove_repeats(docs).collect()
    assert len(got) == docs.count() and got[0].score == "x"
    assert all(r.kept_text == expected[r.doc_id] for r in got)


def test_similar_documents_are_connected(docs):
    sets = {}
    for doc_id, text in made_up_rows():
        words = WORD.findall((text or "").lower())
        sets[doc_id] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    component = {i: i for i in sets if i is not None}
    for _ in component:
        for a in component:
            for b in component:
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                    component[a] = component[b] = min(component[a], component[b])
    for r in similar.similar_groups(docs).collect():
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), component.get(r.doc_id)), r


def test_pipeline_drops_a_near_copy_with_a_fifth_added(spark):
    words = [f"w{i}" for i in range(485)]  # 396 of 481 word 5-grams in common: 0.823
    rows = [(1, " ".join(words[:400])), (2, " ".join(words)), (3, "other text"), (None, "no id")]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert {r.doc_id for r in kept} == {1, 3, None}


def test_token_files_and_packing_hold_every_id(spark, docs):
    from tokenizers import Tokenizer

    vocabulary = tokenizer_file("byte_bpe_50k.json").read_text("utf-8")
    tokenizer = Tokenizer.from_str(vocabulary)
    lengths = sorted((-1 if i is None else i, len(tokenizer.encode(t or "").ids) + 1) for i, t in made_up_rows())
    folder = scratch_path(spark, "tokens")
    ids = [[*tokenizer.encode(t or "").ids, 0] for _, t in made_up_rows()]
    for end_id, id_bytes in ((70_000, 4), (0, 2)):
        manifest = token_files.write_token_files(docs, folder, vocabulary, end_id)
        assert {r.id_bytes for r in manifest.collect()} == {id_bytes}
        rows = token_files.read_token_files(manifest, folder).collect()
        expected = sorted(crc32(np.array([*i[:-1], end_id], "<u4")) for i in ids)
        assert sorted(r.ids_crc32 for r in rows) == expected
    rows.sort(key=lambda r: r.start)
    assert [(-1 if r.doc_id is None else r.doc_id, r.n_tokens) for r in rows] == lengths
    assert [r.start for r in rows] == [sum(n for _, n in lengths[:i]) for i in range(len(rows))]

    pieces = packing.pack(docs, vocabulary, size=64).collect()
    assert sum(p.length for p in pieces) == sum(n for _, n in lengths)
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n <= 64 and n & (n - 1) == 0 for n in sequences.values())


def test_pieces_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    rng = random.Random(5)
    parts = [" ", "  ", "\n", "a", "the", " ing", "é", "▁", "你好", "12", "!!", "\x00", "<s>", ". ", "ed"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(2000)]
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    library = SentencePieceProcessor(model_proto=model)
    rows = piece_bpe.encode_and_decode(spark.createDataFrame(list(enumerate(texts)), SCHEMA), model).collect()
    for r in rows:
        ids = library.encode(texts[r.doc_id])
        assert (r.ids, r.decoded) == (",".join(map(str, ids)), library.decode(ids))


def test_tokens_stay_apart_if_merging_their_text_gives_just_them():
    codec = piece_bpe.PieceCodec(tokenizer_file("piece_bpe_32k.model").read_bytes())
    rng = random.Random(6)
    tokens = sorted(codec._rank)
    short = [t for t in tokens if len(t) < 4]
    pairs = [(rng.choice(tokens), rng.choice(short)) for _ in range(10_000)]
    pairs += [(rng.choice(short), rng.choice(short)) for _ in range(10_000)] + [(t, t) for t in short]
    merged = [codec._merge(a + b) == [a, b] for a, b in pairs]
    assert [codec._stay_apart(a, b) for a, b in pairs] == merged
    assert 0 < sum(merged) < len(merged)


def test_decoded_text_comes_from_the_ids(monkeypatch):
    codec = piece_bpe.PieceCodec(tokenizer_file("piece_bpe_32k.model").read_bytes())
    other = codec._ids("▁other") + codec._ids("\x01é")
    monkeypatch.setattr(codec, "_ids", lambda word: other)
    assert codec.encode_decode(["text"]) == [(",".join(map(str, other)), len(other), "other\x01é")]


def test_held_out_accuracy(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    wrong = language.language_report(spark, small_dir).join(documents, "doc_id").where("held_out AND lang <> lang_pred")
    assert wrong.count() == 0
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    right = quality.quality_report(spark, small_dir).where("held_out").join(labels, "doc_id") \
        .select(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0]
    assert right > 0.8


def test_languages_of_one_script_are_told_apart(spark):
    texts = {"ru": "все люди рождаются свободными и равными в своем достоинстве и правах", "el": "όλοι οι άνθρωποι γεννιούνται",
             "uk": "всі люди народжуються вільними і рівними у своїй гідності та правах", "zh": "人人生而自由在尊严和权利上一律平等",
             "ja": "すべての人間は生まれながらにして自由である"}
    model = language.train(spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(texts.items())],
                                                 f"{SCHEMA}, lang string"))
    parts = [(i, t[len(t) // 3:]) for i, t in enumerate(texts.values())]
    found = language.predict_language(spark.createDataFrame([*parts, (9, None), (8, "")], SCHEMA), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == dict(enumerate(texts)) | {9: "und", 8: "und"}


def test_code_lengths_are_those_of_the_bytes():
    numbers, _, gaps = language._contexts(pa.array(["\u0416\u0417\u0416"]))
    numbers, counts = np.unique(np.delete(numbers, gaps), return_counts=True)
    tree = language._ContextTree(numbers, counts)
    context = int.from_bytes("  \u0416".encode()[:3], "big") << 8
    every_byte = tree.bits((context + np.arange(256)).astype(np.uint32))
    assert len(set(every_byte)) > 2 and (2.0 ** -every_byte).sum() <= 1


def test_pipeline_keeps_texts_of_unlabelled_corpora(spark):
    rows = [(1, "some text", None), (2, None, None), (3, "12 !", None), (4, "текст", None)]
    kept = corpus_pipeline.identify_language(spark, spark.createDataFrame(rows, f"{SCHEMA}, lang string"), "").collect()
    assert sorted(map(tuple, kept)) == [rows[0], rows[3]]


def test_nearest_vectors_equal_sql(spark, odd_dir):
    db = duckdb.connect()
    db.sql(f"CREATE VIEW embeddings AS SELECT * FROM '{odd_dir}/embeddings.parquet'")
    expected = sorted(db.sql(nearest.NEAREST_VECTORS_SQL).fetchall())
    assert sorted(map(tuple, nearest.nearest_vectors(spark, odd_dir).collect())) == expected


def test_ties_go_to_the_smaller_id(spark):
    rows = spark.createDataFrame([(i, [1, 0] if i else [2, 5]) for i in range(30)], "vec_id long, vector array<long>")
    found = nearest.top_k(rows.where("vec_id = 3").withColumnRenamed("vec_id", "query_id"), rows, 4).collect()
    assert [(r.rank, r.vec_id, r.score) for r in sorted(found)] == [(1, 0, 2), (2, 1, 1), (3, 2, 1), (4, 4, 1)]


def test_licenses_come_from_the_nearest_directory(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/COPYING", licenses.NOTICES["GPL-3.0"]),
             ("a/x.py", "no notice"), ("a/b/c/y.py", None), ("a/b/z.py", "# Licensed under CC BY-NC 4.0."), ("q/w.py", "")]
    found = {r.path: (r.license, r.licensed_by) for r in
             licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/b/COPYING": ("GPL-3.0", "a/b/COPYING"), "a/x.py": ("MIT", "a"),
                     "a/b/c/y.py": ("GPL-3.0", "a/b"), "a/b/z.py": ("CC-BY-NC-4.0", "a/b/z.py"), "q/w.py": (None, None)}


def test_a_license_at_the_root_holds_for_all_below(spark):
    files = [("LICENSE", "Released under the MIT License."), ("x.py", ""), ("src/x.py", ""), ("src/a/y.py", None),
             ("/COPYING", licenses.NOTICES["GPL-3.0"]), ("/x.py", ""), ("/src/a/y.py", "")]
    found = {r.path: (r.license, r.licensed_by) for r in
             licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"LICENSE": ("MIT", "LICENSE"), "x.py": ("MIT", ""), "src/x.py": ("MIT", ""), "src/a/y.py": ("MIT", ""),
                     "/COPYING": ("GPL-3.0", "/COPYING"), "/x.py": ("GPL-3.0", "/"), "/src/a/y.py": ("GPL-3.0", "/")}


def test_licenses_are_found_by_text_header_and_tag(spark):
    texts = licenses.known_templates()
    gpl, mit, apache = (next(t for t in texts[name] if start in t) for name, start in
                        (("GPL-2.0", "GNU GENERAL PUBLIC"), ("MIT", "Permission is"), ("Apache-2.0", "you may not use")))
    header = "\n".join(f"# {line}" for line in ["Reads tables.", "Copyright 2020 A. Body", "", *apache.splitlines()])
    prose = "The house of the man in the street is one of the oldest, and it is not for sale to any person. " * 30
    files = [("m/LICENSE", f"Copyright (c) 2020 A. Body\n\n{mit}"), ("m/x.py", "x = 1"), ("g/COPYING", gpl),
             ("s/a.py", "# SPDX-License-Identifier: Apache-2.0\nx = 1"), ("s/b.c", "/* SPDX-License-Identifier: Other-1.0 */"),
             ("s/c.c", "// SPDX-License-Identifier: GPL-3.0-or-later"), ("s/d.py", f"#!/bin/python\n{header}\n\nx = 1"),
             ("s/e.c", f"/*\n{mit}*/\nint x;"), ("p/LICENSE", prose)]
    found = {r.path: r.license for r in
             licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"m/LICENSE": "MIT", "m/x.py": "MIT", "g/COPYING": "GPL-2.0", "s/a.py": "Apache-2.0", "s/b.c": None,
                     "s/c.c": "GPL-3.0", "s/d.py": "Apache-2.0", "s/e.c": "MIT", "p/LICENSE": None}


def test_quality_features_end_with_their_text():
    texts = ["one two", "two three", "three", None, "", "three three"]
    buckets, owners = quality._features(pa.array(texts))
    for i, text in enumerate(texts):
        assert sorted(buckets[owners == i]) == sorted(quality._features(pa.array([text], pa.string()))[0])


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("false")
    vocabulary = tokenizer_file("byte_bpe_50k.json").read_text("utf-8")
    folder = scratch_path(spark, "no-tokens")
    results = [exact_dedup.label_duplicates(none), repeats.remove_repeats(none), similar.similar_groups(none),
               packing.pack(none, vocabulary),
               token_files.read_token_files(token_files.write_token_files(none, folder, vocabulary), folder),
               language.predict_language(none, language.train(none.withColumn("lang", F.lit("en")))),
               quality.score_quality(none, quality.train(none.withColumn("label", F.lit(1))))]
    assert [r.count() for r in results] == [0] * len(results)
