"""Odd inputs of packing, token files, vector search, licence scan and sampling; all rows are made up for the tests."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import licenses, nearest, packing, sampling, token_files

END = 1


def packed(lengths: list[int], size: int) -> tuple[dict, dict]:
    """The ids of each document, put together from its pieces, and those of each sequence."""
    bins = packing._Bins(size, 0)
    for doc_id, n in enumerate(lengths):
        bins.add(doc_id, np.array([*range(2, n + 1), END], "<u4").tobytes())
    bins.finish()
    documents, sequences = defaultdict(list), defaultdict(list)
    for doc_id, start, length, ids, total, _, _ in sorted(bins.rows, key=lambda r: r[:2]):
        assert (start, length, total) == (len(documents[doc_id]), len(ids) // 4, lengths[doc_id])
        documents[doc_id] += np.frombuffer(ids, "<u4").tolist()
    for *_, length, ids, _, sequence, offset in sorted(bins.rows, key=lambda r: r[5:]):
        assert length and offset == len(sequences[sequence])
        sequences[sequence] += np.frombuffer(ids, "<u4").tolist()
    return documents, sequences


@pytest.mark.parametrize("lengths", [
    [], [2] * 200, [65] * 100, [66, 2, 63] * 40, [17] * 90, [64, 128], [1, 1, 1, 500],
    [random.Random(1).choice([2, 3, 9, 21, 33, 63, 65, 130, 1000]) for _ in range(2000)]])
def test_each_id_is_packed_once_and_no_sequence_holds_end_ids_alone(lengths):
    documents, sequences = packed(lengths, 64)
    assert documents == {i: [*range(2, n + 1), END] for i, n in enumerate(lengths)}
    short = [len(s) for s in sequences.values() if len(s) != 64]
    assert len(short) == len(set(short)) and all(n < 64 and n & (n - 1) == 0 for n in short)
    if 1 not in lengths:
        assert all(set(s) != {END} for s in sequences.values())


def test_most_short_texts_stay_whole():
    bins = packing._Bins(2048, 0)
    rng = random.Random(2)
    for doc_id in range(5000):
        bins.add(doc_id, bytes(4 * rng.randint(50, 600)))
    bins.finish()
    assert len(bins.rows) < 1.5 * 5000


def test_hadoop_names_of_stores_are_understood():
    assert [token_files._uri(f) for f in ("/a/b", "file:/a/b", "file:///a/b", "s3a://bucket/a", "hdfs://host/a")] == \
        ["file:///a/b", "file:///a/b", "file:///a/b", "s3://bucket/a", "hdfs://host/a"]


def test_token_files_are_read_by_one_task_each(spark):
    manifest = spark.createDataFrame([(i, "", 2, 0, 0, 0) for i in range(7)],
                                     "shard int, path string, id_bytes int, documents long, tokens long, base long")
    assert token_files.read_token_files(manifest, "/none").rdd.getNumPartitions() == 7


def neighbours(spark, vectors: list[tuple], k: int) -> list[tuple]:
    rows = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    whole = nearest.whole_vectors(rows)
    found = nearest.top_k(whole.where("vec_id % 2 = 0").withColumnRenamed("vec_id", "query_id"), whole, k)
    return sorted(tuple(r) for r in found.collect())


def test_search_with_repeated_ids_and_other_lengths(spark):
    vectors = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [1.0, 1.0]), (1, [2.0, 1.0]), (2, []), (3, [1.0]), (5, [0.5, 0.0]),
               (6, None), (7, [float("nan"), 1.0])]
    assert neighbours(spark, vectors, 3) == [(0, 1, 1, 1 << 20), (0, 2, 5, 1 << 19)]


def test_search_with_large_components(spark):
    large = 3_000_000.0
    vectors = [(0, [large, 1.0]), (1, [large, 0.0]), (2, [-large, 0.0]), (3, [1.0, 1 / 1024]), (5, [1000.0, 1.0])]
    side = int(large) * 1024
    assert neighbours(spark, vectors, 4) == [
        (0, 1, 1, nearest.LARGEST), (0, 2, 5, side * 1_024_000 + (1 << 20)), (0, 3, 3, side * 1024 + 1024),
        (0, 4, 2, -nearest.LARGEST),
        (2, 1, 3, -side * 1024), (2, 2, 5, -side * 1_024_000), (2, 3, 0, -nearest.LARGEST), (2, 4, 1, -nearest.LARGEST)]


def test_search_equals_brute_force_over_several_slices(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(4)
    matrix = rng.integers(-3, 4, (300, 6))
    found = neighbours(spark, [(i, (row / 1024).tolist()) for i, row in enumerate(matrix)], 5)
    expected = []
    for q in range(0, 300, 2):
        scores = sorted((-int(matrix[q] @ matrix[c]), c) for c in range(300) if c != q)[:5]
        expected += [(q, rank, c, -s) for rank, (s, c) in enumerate(scores, 1)]
    assert found == expected


def test_license_scan_keeps_columns_named_like_its_own(spark):
    files = spark.createDataFrame([("a/LICENSE", "Released under the MIT License.", "d", "o", "r", 1), ("a/x.py", None, "e", None, "s", 2)],
                                  "path string, text string, directory string, own_path string, row string, above int")
    found = licenses.scan_licenses(files)
    assert found.columns == ["path", "directory", "own_path", "row", "above", "license", "similarity", "licensed_by"]
    assert sorted((*r[:6], r.licensed_by) for r in found.collect()) == [
        ("a/LICENSE", "d", "o", "r", 1, "MIT", "a/LICENSE"), ("a/x.py", "e", None, "s", 2, "MIT", "a")]
    assert licenses.scan_licenses(files.where("false")).count() == 0


def test_samples_stay_bounded_without_ids(spark):
    rows = spark.range(30_000).select(F.lit(None).cast("long").alias("doc_id"), F.col("id").cast("string").alias("text"),
                                      F.lit("en").alias("lang"))
    assert 3_600 < sampling.sample_per_class(rows, "lang", 4_000).count() < 4_400
