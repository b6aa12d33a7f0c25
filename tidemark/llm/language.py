"""Language identification by prediction by partial matching.

For each language, a context tree holds how often each byte followed the one to
three bytes before it, for those that occurred; all 256 byte values count, so
every script is told apart.  A byte that a context has not seen costs an escape
and is looked up in the next shorter context.  After training the statistics are
frozen, so the code length of every (context, byte) pair is a constant.  A text
belongs to the language under which all of its bytes take the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidemark.llm.sampling import held_out, sample_per_class
from tidemark.llm.text import slices
from tidemark.session import table

UNKNOWN = "und"
ORDER = 3
_GAP = b" " * ORDER


def _contexts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each byte and the three before it as one number, where each text begins, and the places before its first byte."""
    texts = [_GAP + (t or b"") for t in texts.cast(pa.binary()).to_pylist()]
    starts = np.cumsum([0, *map(len, texts)])[:-1]
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint32)
    numbers = data.copy()
    for back in range(1, ORDER + 1):
        numbers[back:] |= data[:-back] << np.uint32(8 * back)
    return numbers, starts, (starts[:, None] + np.arange(ORDER)).ravel()


def _find(sorted_numbers: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number is, and whether it is there at all."""
    at = np.minimum(np.searchsorted(sorted_numbers, wanted), len(sorted_numbers) - 1)
    return at, sorted_numbers[at] == wanted


class _ContextTree:
    """One language's code lengths, for the (context, byte) numbers that occurred."""

    def __init__(self, numbers: np.ndarray, counts: np.ndarray):
        self._levels = []
        for order in range(ORDER + 1):
            seen, same = np.unique(numbers & np.uint32(256 ** (order + 1) - 1), return_inverse=True)
            times = np.bincount(same, counts)
            contexts, context, kinds = np.unique(seen >> np.uint32(8), return_inverse=True, return_counts=True)
            total = np.bincount(context, times) + kinds
            self._levels.append((seen, np.log2(total[context] / times), contexts, np.log2(total / kinds)))

    def bits(self, numbers: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Bits for each number of ``order`` context bytes and a byte."""
        if order < 0:
            return np.full(len(numbers), 8.0)
        seen, lengths, contexts, escapes = self._levels[order]
        at, found = _find(seen, numbers)
        bits, others = lengths[at], numbers[~found]
        if len(others):
            at, known = _find(contexts, others >> np.uint32(8))
            bits[~found] = np.where(known, escapes[at], 0) + self.bits(others & np.uint32(256**order - 1), order - 1)
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """Each language's counts of (context, byte) numbers, as raw arrays."""

    languages: tuple[str, ...]
    numbers: tuple[bytes, ...]
    counts: tuple[bytes, ...]


@lru_cache(maxsize=1)
def context_trees(model: LanguageModel) -> list[_ContextTree]:
    """The context tree of each language."""
    return [_ContextTree(np.frombuffer(numbers, np.uint32), np.frombuffer(counts, np.int64))
            for numbers, counts in zip(model.numbers, model.counts, strict=True)]


def _text_bits(texts: pa.Array, trees: list[_ContextTree]) -> np.ndarray:
    """The bits of each text (row) under each language (column); each different number is looked up once."""
    numbers, starts, gaps = _contexts(texts)
    coded = pa.array(numbers).dictionary_encode()
    different, place = coded.dictionary.to_numpy(), coded.indices.to_numpy()
    columns = []
    for tree in trees:
        bits = tree.bits(different)[place]
        bits[gaps] = 0
        columns.append(np.add.reduceat(bits, starts))
    return np.stack(columns, 1)


def train(labelled: DataFrame, per_language: int = 4000) -> LanguageModel:
    """Count contexts over at most about ``per_language`` texts of each ``lang``.

    Rows with a null text or language are left out.  Without any row the model
    knows no language and labels every text ``und``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            for lang in pc.unique(batch["lang"]).to_pylist():
                numbers, _, gaps = _contexts(batch["text"].filter(pc.equal(batch["lang"], lang)))
                seen, counts = pa.array(np.delete(numbers, gaps), pa.int64()).value_counts().flatten()
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(seen), pa.string()),
                                                  "number": seen, "count": counts})

    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sample = sample_per_class(rows, "lang", per_language).select("text", "lang")
    # The driver gets the different numbers of a bounded sample, whatever the size of the corpus.
    counted = sample.mapInArrow(count, "lang string, number long, count long") \
        .groupBy("lang", "number").agg(F.sum("count").alias("count")).toArrow()
    languages = sorted(pc.unique(counted["lang"]).to_pylist())
    parts = [counted.filter(pc.equal(counted["lang"], lang)) for lang in languages]
    return LanguageModel(tuple(languages), tuple(p["number"].to_numpy().astype(np.uint32).tobytes() for p in parts),
                         tuple(p["count"].to_numpy().tobytes() for p in parts))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the chosen language's share of the probability.

    A null text or one without a letter gets ``und`` and score 0.  Equal code
    lengths go to the language that sorts first.  All columns are kept; ones
    named like the two new ones are replaced.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = context_trees(model)
        for batch in slices(batches, "text"):
            known = pc.fill_null(pc.match_substring_regex(batch["text"], r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if not trees:
                best, score = np.zeros(len(batch), int), np.zeros(len(batch))
                known = np.zeros(len(batch), bool)
            else:
                bits = _text_bits(batch["text"], trees)
                best = bits.argmin(1)
                score = 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1)
            names = np.array([*model.languages, UNKNOWN], object)
            columns = {n: batch[n] for n in batch.schema.names}
            columns["lang_pred"] = pa.array(names[np.where(known, best, -1)], pa.string())
            columns["score"] = pa.array(np.where(known, score, 0.0))
            yield pa.RecordBatch.from_pydict(columns)

    docs = docs.drop("lang_pred", "score")
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.mapInArrow(label, schema)


def language_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = table(spark, sf_dir, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return predict_language(docs.select("doc_id", "text"), model) \
        .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
