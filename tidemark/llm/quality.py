"""Text quality scores from supervised subword embeddings.

Words and runs of three and four bytes are hashed to buckets, each with a learnt
vector.  A document is the average of the vectors of all its features, and a
softmax layer turns that average into class probabilities.  Training is
stochastic gradient descent in numpy over a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.sampling import held_out, sample_per_class
from tidemark.llm.text import slices, words_of
from tidemark.session import table

BUCKET_BITS = 18
VECTOR_SIZE = 8
SAMPLED_PER_CLASS = 3000
_RUNS = (3, 4)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of all features and the text that each belongs to."""
    words = words_of(texts)
    shift = np.uint64(64 - BUCKET_BITS)
    buckets = [(words.hashes * np.uint64(0x9E3779B97F4A7C15) >> shift).astype(np.int32)]
    owners = [np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(words.first))]
    # A word right after itself, in the same text, is a feature too.
    again = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (owners[0][1:] == owners[0][:-1]))
    buckets.append(np.zeros(len(again), np.int32))
    owners.append(owners[0][again])
    bounds = words.bounds
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(bounds))
    data = words.data.astype(np.uint32)
    for size in _RUNS:
        if len(data) >= size:
            run = np.zeros(len(data) - size + 1, np.uint32)
            for i in range(size):
                run = run * np.uint32(256) + data[i:len(data) - size + 1 + i]
            run = (run + np.uint32(size)) * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS)
            whole = owner[:len(run)] == owner[size - 1:]
            buckets.append(run[whole].astype(np.int32))
            owners.append(owner[:len(run)][whole])
    return np.concatenate(buckets), np.concatenate(owners)


def _descend(examples: list[tuple[int, np.ndarray, np.ndarray]], epochs: int, rate: float) -> tuple[np.ndarray, float]:
    """Train vectors and softmax layer; returns each bucket's pull towards class 1, and the bias."""
    random = np.random.default_rng(7)
    vectors = random.uniform(-1 / VECTOR_SIZE, 1 / VECTOR_SIZE, (1 << BUCKET_BITS, VECTOR_SIZE)).astype(np.float32)
    layer, bias = np.zeros((VECTOR_SIZE, 2), np.float32), np.zeros(2, np.float32)
    steps = epochs * len(examples)
    for step in range(steps):
        if step % len(examples) == 0:
            order = random.permutation(len(examples))
        label, buckets, weights = examples[order[step % len(examples)]]
        average = weights @ vectors[buckets]
        logits = average @ layer + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[label] -= 1
        error *= rate * (1 - step / steps)
        vectors[buckets] -= np.outer(weights, layer @ error) * (1 / weights.max())
        layer -= np.outer(average, error)
        bias -= error
    return vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0])


def train(labelled: DataFrame, per_class: int = SAMPLED_PER_CLASS, epochs: int = 5, rate: float = 0.5) -> tuple[bytes, float]:
    """Learn ``label`` (0 or 1) from ``text``, over at most about ``per_class`` rows of each class.

    One task trains on this bounded sample.  Rows with a null text or label are
    left out; without any row every text scores 0.5.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in slices(batches, "text"):
            buckets, owners = _features(batch["text"])
            labels, order = batch["label"].to_pylist(), np.argsort(owners, kind="stable")
            for i, own in enumerate(np.split(buckets[order], np.searchsorted(owners[order], range(1, len(batch))))):
                if len(own):
                    kinds, counts = np.unique(own, return_counts=True)
                    examples.append((labels[i], kinds, (counts / len(own)).astype(np.float32)))
        if examples:
            pulls, bias = _descend(examples, epochs, rate)
            yield pa.RecordBatch.from_pydict({"pulls": [pulls.astype("<f4").tobytes()], "bias": [bias]})

    rows = labelled.where("text IS NOT NULL AND label IS NOT NULL").select("doc_id", "text", "label")
    sample = sample_per_class(rows, "label", per_class).repartition(1).sortWithinPartitions("doc_id", "text")
    model = sample.select("text", F.col("label").cast("int")).mapInArrow(fit, "pulls binary, bias double").collect()
    return (bytes(model[0].pulls), model[0].bias) if model else (bytes(4 << BUCKET_BITS), 0.0)


def score_quality(docs: DataFrame, model: tuple[bytes, float]) -> DataFrame:
    """``doc_id`` and ``score``, the probability of class 1, for every whole text.

    A null or empty text has no features and scores by the bias alone.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pulls, bias = np.frombuffer(model[0], "<f4"), model[1]
        for batch in slices(batches, "text"):
            buckets, owners = _features(batch["text"])
            counts = np.bincount(owners, minlength=len(batch))
            pull = np.bincount(owners, pulls[buckets], minlength=len(batch)) / np.maximum(counts, 1)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-pull - bias))})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(score, "doc_id long, score double")


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score and decision for every document, learnt from three quarters of the labels."""
    docs = table(spark, sf_dir, "documents")
    labels = table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id"))) \
        .groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("most")) \
        .where("label = most").drop("most")
    # The sampled labels are few, so the texts stay where they are.
    sampled = sample_per_class(labels, "label", SAMPLED_PER_CLASS)
    model = train(docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id"))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))
