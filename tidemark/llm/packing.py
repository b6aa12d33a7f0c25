"""Packing of tokenized documents into training sequences by harmonic classes.

A document longer than a sequence fills whole sequences first.  What is left of
it stays in one piece and joins class m if between 1/(m+1) and 1/m of a sequence;
a sequence of class m takes m such pieces.  The gap that remains is filled with
the start of the documents that come next, so sequences need no padding.  Workers
fill their sequences independently of each other; what a worker has left in the
end it cuts into sequences of the full size and of smaller powers of two.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.byte_bpe import encoder
from tidemark.llm.text import slices
from tidemark.session import table

_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_ROWS_OUT = 4096


class _Bins:
    """Fills one worker's sequences; a row is a piece with its place."""

    def __init__(self, size: int, worker: int):
        self._size, self._next, self.rows = size, worker << 40, []
        self._classes: dict[int, list[tuple]] = {}
        self._gaps: list[tuple[int, list[tuple]]] = []

    def _close(self, pieces: list[tuple], free: int = 0) -> None:
        """Place the pieces of a full sequence, or keep them until its ``free`` ids are filled."""
        if free:
            self._gaps.append((free, pieces))
            return
        offset = 0
        for piece in pieces:
            self.rows.append((*piece, self._next, offset))
            offset += piece[2]
        self._next += 1

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, start = len(ids) // 4, 0

        def cut(most: int) -> tuple:
            """The next ids, ``most`` at most; the end id never stays behind alone."""
            nonlocal start
            left = total - start
            begin, length = start, most - 1 if left == most + 1 else min(most, left)
            start += length
            return doc_id, begin, length, ids[4 * begin:4 * start], total

        while self._gaps and start < total:
            free, pieces = self._gaps.pop()
            piece = cut(free)
            self._close([*pieces, piece] if piece[2] else pieces, free - piece[2])
            if piece[2] < free:
                break
        while total - start >= self._size:
            piece = cut(self._size)
            self._close([piece], self._size - piece[2])
        if start < total:
            count = self._size // (total - start)
            waiting = self._classes.setdefault(count, [])
            waiting.append(cut(self._size))
            if len(waiting) == count:
                self._close(self._classes.pop(count), self._size - sum(p[2] for p in waiting))

    def finish(self) -> None:
        """Cut what is left into sequences without padding, the shortest first: these hold starts of documents."""
        groups = [pieces for _, pieces in self._gaps] + list(self._classes.values())
        rest = [piece for pieces in groups for piece in pieces][::-1]
        left = sum(piece[2] for piece in rest)
        powers = [1 << i for i in range(self._size.bit_length() - 1) if left >> i & 1]
        for free in powers + [self._size] * (left // self._size):
            pieces = []
            while free:
                doc_id, start, length, ids, total = rest.pop()
                if length > free:
                    rest.append((doc_id, start + free, length - free, ids[4 * free:], total))
                    length = free
                pieces.append((doc_id, start, length, ids[:4 * length], total))
                free -= length
            self._close(pieces)


def pack(docs: DataFrame, tokenizer_json: str, end_id: int = 1, size: int = 2048) -> DataFrame:
    """Cut and place every document's ids, each ended by ``end_id``; ``size`` is a power of two.

    One row per piece: doc_id, start (ids of the document before it), length,
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset.
    A null or empty text has the end id alone; only such texts can make up a
    sequence of end ids.  Null and repeated ids are kept as they are; an empty
    input gives an empty result.
    """
    if size & (size - 1):
        raise ValueError("size must be a power of two")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_json).encode, end_id.to_bytes(4, "little")
        bins = _Bins(size, TaskContext.get().partitionId())

        def out(least: int) -> Iterator[pa.RecordBatch]:
            if len(bins.rows) >= least:
                columns = zip(*bins.rows, strict=True)
                names = [f.split()[0] for f in _PIECES.split(", ")]
                kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
                bins.rows = []

        for batch in slices(batches, "text"):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"]), strict=True):
                bins.add(doc_id, ids + end)
            yield from out(_ROWS_OUT)
        bins.finish()
        yield from out(1)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(place, _PIECES)


def packed_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of the ids."""
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")
    return pack(docs, tokenizer).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                                        "doc_tokens", "sequence_id", "offset")


def packing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packed_documents(spark, table(spark, sf_dir, "documents"))
