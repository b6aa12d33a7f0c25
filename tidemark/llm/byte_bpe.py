"""Token ids of whole texts from a byte-level tokenizer file, put together from cached pieces.

The tokenizer splits a text into pieces and merges bytes only inside a piece.
Most pieces of a corpus repeat, so only new ones reach the tokenizer's model.
Texts that contain an added token, such as an end mark, are encoded by the
tokenizer itself, which finds these before it splits the rest.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

CACHE_PIECES = 500_000
# How byte-level tokenizers split a text.
_PIECE = regex.compile(r" ?\p{L}+| ?\p{N}+|'(?:s|t|re|ve|m|ll|d)| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same for texts of ASCII and Latin letters, where the faster standard module knows all that is needed.
_LETTER = "A-Za-zÀ-ÖØ-öø-ɏ"
_LATIN_PIECE = re.compile(rf" ?[{_LETTER}]+| ?[0-9]+|'(?:s|t|re|ve|m|ll|d)| ?[^\s0-9{_LETTER}]+|\s+(?!\S)|\s+")
_NOT_LATIN = re.compile(r"[^\t-\r -~À-ɏ]")


def _byte_letters() -> str:
    """The letter that stands for each byte: itself if printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as the tokenizer does without its post-processing."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        added = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile("|".join(added) or "(?!)")
        self.largest_id = max(self._tokenizer.get_vocab().values(), default=0)
        self._by_piece = self._tokenizer.normalizer is None and '"ByteLevel"' in tokenizer_json
        self._letters = _byte_letters()
        self._pieces: dict[str, bytes] = {}

    def _learn(self, pieces: set[str]) -> None:
        tokenize, letters = self._tokenizer.model.tokenize, self._letters
        for piece in pieces:
            tokens = tokenize(piece.encode().decode("latin-1").translate(letters))
            self._pieces[piece] = b"".join([t.id.to_bytes(4, "little") for t in tokens])

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; a null or empty text has none."""
        texts = [t or "" for t in texts.to_pylist()]
        if not self._by_piece:
            return self._encode_whole(texts)
        whole = [i for i, t in enumerate(texts) if self._added.search(t)]
        encoded = self._encode_whole([texts[i] for i in whole])
        for i in whole:
            texts[i] = ""
        if len(self._pieces) > CACHE_PIECES:
            self._pieces.clear()
        split = [(_PIECE if _NOT_LATIN.search(t) else _LATIN_PIECE).findall(t) for t in texts]
        self._learn(set().union(*split).difference(self._pieces))
        known = self._pieces.__getitem__
        ids = [b"".join(map(known, pieces)) for pieces in split]
        for i, own in zip(whole, encoded, strict=True):
            ids[i] = own
        return ids


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Encoder:
    """The encoder of this Python worker; its cache outlives a task."""
    return Encoder(tokenizer_json)
