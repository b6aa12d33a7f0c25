"""SentencePiece encoding and decoding through a table of prefix-final tokens.

In merge-based encoding the tokens of a text's prefix end in one certain token.
It is the one dictionary match ending there that is compatible with the final
token of the prefix before it: merging the two tokens' text from scratch gives
just these two.  An automaton finds the matches, the table keeps each prefix's
final token, and the ids are recovered from the end backwards.  No vocabulary
entry runs over the start of a word, so texts are put together from cached words.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import slices
from tidemark.session import table

CACHE_WORDS = 300_000
_SPACE = "▁"


class PieceCodec:
    """Encodes and decodes like the sentencepiece library does with a merge-type model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self._library = SentencePieceProcessor(model_proto=model)
        pieces = range(self._library.get_piece_size())
        self._bytes = {i: int(self._library.id_to_piece(i)[1:-1], 16) for i in pieces if self._library.is_byte(i)}
        self._of_byte = {b: i for i, b in self._bytes.items()}
        self._text = {i: self._library.id_to_piece(i) for i in pieces
                      if not (self._library.is_byte(i) or self._library.is_control(i) or self._library.is_unknown(i))}
        self._rank = {text: (-self._library.get_score(i), i) for i, text in self._text.items()}
        if any(re.search(f"[^{_SPACE}]{_SPACE}", text) for text in self._text.values()):
            raise ValueError("a piece of this model runs over the start of a word")
        # Marks that no piece has after a letter or digit end a word, which leaves fewer different words.
        inside = {b for text in self._text.values() for a, b in zip(text, text[1:]) if a.isalnum()}
        ends = "".join(re.escape(c) for c in "\n\t.,;:!?|%&$#*)" if c not in inside)
        self._word = re.compile(f"{_SPACE}*[^\\W_]+(?=[{ends}{_SPACE}]|$)|{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
        self._decimal = [str(i) for i in pieces]
        self._encoded = [bytes([self._bytes[i]]) if i in self._bytes else self._text.get(i, "").encode() for i in pieces]
        # Each token knows which tokens it can follow; all can follow a character outside the vocabulary.
        self._follows: dict[int, dict[int, bool]] = {i: {-1: True} for i in self._text}
        self._judged = 0
        self._split: dict[str, tuple[str, str] | None] = {}
        self._matches = ahocorasick.Automaton()
        for i, text in self._text.items():
            self._matches.add_word(text, (i, len(text), self._follows[i]))
        self._matches.make_automaton()
        self._words: dict[str, tuple[str, int, str]] = {}

    def _merge(self, text: str, least: int = 1) -> list[str]:
        """Merge from single characters, best piece first and leftmost among equals, while over ``least`` parts are left."""
        parts = list(text)
        while len(parts) > least:
            found = [(self._rank[a + b][0], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self._rank]
            if not found:
                break
            i = min(found)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _halves(self, text: str) -> tuple[str, str] | None:
        """The two parts whose merge makes a token, or None for a single character."""
        if text not in self._split:
            parts = self._merge(text, least=2)
            self._split[text] = None if len(parts) == 1 else (parts[0], parts[-1])
        return self._split[text]

    def _stay_apart(self, a: str, b: str) -> bool:
        """Whether merging the text of two tokens from scratch gives just these two.

        Their last merges are undone one by one, latest first.  At each point, the parts that
        meet must not form a piece that would have been merged before.
        """
        best = self._rank.get
        limit = (math.inf, False)
        while True:
            across = best(a + b)
            if across and (across[0], False) < limit:
                return False
            left, right = self._halves(a), self._halves(b)
            if not (left or right):
                return True
            if left and (not right or best(a)[0] > best(b)[0]):
                limit, a = (best(a)[0], False), left[1]
            else:  # of equal pieces the leftmost is merged first
                limit, b = (best(b)[0], True), right[0]

    def _fits(self, left: int, right: int) -> bool:
        """Whether token ``right`` can follow token ``left``."""
        a, b = self._text[left], self._text[right]
        fits = self._follows[right][left] = self._stay_apart(a, b)
        self._judged += 1
        return fits

    def _ids(self, word: str) -> list[int]:
        # Each prefix's final token and its length; -1 is a character outside the vocabulary, which never merges.
        final, lengths = [-1] * (len(word) + 1), [1] * (len(word) + 1)
        for last, (token, length, follows) in self._matches.iter(word):
            end = last + 1
            if final[end] < 0:
                left = final[end - length]
                fits = follows.get(left)
                if fits or (fits is None and self._fits(left, token)):
                    final[end], lengths[end] = token, length
        ids: list[int] = []
        at = len(word)
        while at:
            token = final[at]
            ids += [token] if token >= 0 else [self._of_byte[b] for b in reversed(word[at - 1].encode())]
            at -= lengths[at]
        return ids[::-1]

    def _decode(self, ids: list[int]) -> str:
        """The text of a word's ids; bytes that form no character become U+FFFD."""
        encoded = self._encoded
        return b"".join([encoded[i] for i in ids]).decode("utf-8", "replace").replace(_SPACE, " ")

    def _learn(self, words: set[str]) -> None:
        if self._judged > 4 * CACHE_WORDS:
            for follows in self._follows.values():
                follows.clear()
                follows[-1] = True
            self._judged = 0
        decimal = self._decimal
        for word in words:
            ids = self._ids(word)
            self._words[word] = (",".join([decimal[i] for i in ids]), len(ids), self._decode(ids))

    def encode_decode(self, texts: list[str]) -> list[tuple[str, int, str]]:
        """Each text's ids as decimals joined by commas, their number, and the text they decode to."""
        if len(self._words) > CACHE_WORDS:
            self._words.clear()
        split = [self._word.findall(self._library.normalize(t)) if t else [] for t in texts]
        self._learn(set().union(*split).difference(self._words))
        known, results = self._words, []
        for words in split:
            coded = [known[w] for w in words]
            decoded = "".join([c[2] for c in coded])[1:]  # the space that encoding puts before a text goes
            results.append((",".join([c[0] for c in coded]), sum([c[1] for c in coded]), decoded))
        return results


@lru_cache(maxsize=1)
def codec(model: bytes) -> PieceCodec:
    """The codec of this Python worker; its cache outlives a task."""
    return PieceCodec(model)


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids (decimals joined by commas), n_tokens and decoded for every whole text.

    No begin or end ids are added.  A null or empty text has no ids and decodes
    to an empty text.  Null and repeated ``doc_id`` values are kept as they are.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert_all = codec(model).encode_decode
        for batch in slices(batches, "text"):
            ids, counts, decoded = zip(*convert_all(batch["text"].to_pylist()), strict=True)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "ids": pa.array(ids, pa.string()),
                                              "n_tokens": pa.array(counts, pa.int64()),
                                              "decoded": pa.array(decoded, pa.string())})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(convert, "doc_id long, ids string, n_tokens long, decoded string")


def piece_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and checksums of every document's ids and of the text they decode to."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return encode_and_decode(table(spark, sf_dir, "documents"), model).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
