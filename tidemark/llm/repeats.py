"""Removal of passages that occurred before, word by word.

A window is a fixed number of consecutive words of one document.  Every word
under a window that also starts earlier in the corpus is removed.

1. Each window is represented by the phrase of six words in it with the smallest
   hash, so equal windows have equal phrases.  Counting phrases, about one in
   seven words, confirms which recur.
2. Documents are dealt into shards.  The recurring phrases of a shard are
   compiled into an Aho-Corasick automaton, which locates every occurrence in
   the shard's texts.
3. The windows that a located phrase represents form one passage.  Equal
   passages are compared by hash, all but the first repeat as a whole; only the
   first ones are compared again window by window.
4. The repeated stretches are joined to their documents and cut out.

Counts and smallest positions combine before each shuffle, and a frequent phrase
or passage meets its occurrences in a join that Spark can split.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.llm.tables import discard, identity, stored
from tidemark.llm.text import Words, mix, slices, words_of
from tidemark.session import table

PHRASE = 6
SHARD_BYTES = 1 << 20  # a task holds the automaton of one shard, many times larger than its texts
PARTS = 3  # single windows are compared in turns, which need less disk than all at once
_KEYS = ["id", "version"]
_PASSAGES = "id long, version long, start int, phrase long, passage long, windows array<long>"


def _representatives(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The start of every window, the start of the phrase that represents it, and all phrase hashes."""
    phrases = words.sequences(PHRASE)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    starts = np.flatnonzero(text[:max(0, len(text) - window + 1)] == text[window - 1:])
    if not len(starts):
        return starts, starts, phrases
    inside = np.lib.stride_tricks.sliding_window_view(phrases, window - PHRASE + 1)
    return starts, starts + inside.argmin(1)[starts], phrases


def _recurring_phrases(docs: DataFrame, window: int) -> DataFrame:
    """One place in each shard of every representative phrase that occurs twice or more."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch["text"])
            _, chosen, phrases = _representatives(words, window)
            at = np.unique(chosen)
            owner = np.searchsorted(words.first, at, side="right") - 1
            shard = batch["shard"].to_numpy()[owner]
            # One row for equal phrases of a shard in this batch.
            order = np.lexsort((shard, phrases[at]))
            at, owner, shard = at[order], owner[order], shard[order]
            new = np.ones(len(at), bool)
            new[1:] = (phrases[at][1:] != phrases[at][:-1]) | (shard[1:] != shard[:-1])
            first = np.flatnonzero(new)
            yield pa.RecordBatch.from_pydict({
                "phrase": phrases[at][first].view(np.int64), "shard": shard[first],
                "copies": np.diff(np.append(first, len(at))).astype(np.int32),
                "id": batch["id"].take(pa.array(owner[first])), "version": batch["version"].take(pa.array(owner[first])),
                "word": (at - words.first[owner])[first].astype(np.int32)})

    places = docs.mapInArrow(pick, "phrase long, shard int, copies int, id long, version long, word int")
    recurring = places.groupBy("phrase").agg(F.sum("copies").alias("total")).where("total > 1").select("phrase")
    return places.join(recurring, "phrase").select("shard", *_KEYS, "word")


def _locate(docs: pa.Table, places: pa.Table, window: int) -> Iterator[dict]:
    """Find every occurrence of a shard's recurring phrases and describe the passages around them."""
    words = words_of(docs["text"].combine_chunks())
    if not len(places) or not len(words.hashes):
        return
    # All words after a space each and texts apart, as one character for each byte.
    lengths = words.ends - words.starts + 1
    ends_text = np.zeros(len(lengths), np.int64)
    ends_text[words.first[1:][np.diff(words.first) > 0] - 1] = 2
    begins = np.cumsum(lengths + ends_text) - lengths - ends_text
    body = np.full(int(begins[-1] + lengths[-1] + ends_text[-1]), 32, np.uint8)
    body[(begins + lengths + 1)[ends_text > 0]] = 10
    spread = np.repeat(begins + 1 - words.starts, lengths - 1)
    inside = np.repeat(words.starts - np.cumsum(lengths - 1) + lengths - 1, lengths - 1) + np.arange(len(spread))
    body[inside + spread] = words.data[inside]
    body = body.tobytes().decode("latin-1")

    rows = {key: i for i, key in enumerate(zip(docs["id"].to_pylist(), docs["version"].to_pylist(), strict=True))}
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for doc_id, version, word in zip(*(places[c].to_pylist() for c in (*_KEYS, "word")), strict=True):
        at = words.first[rows[doc_id, version]] + word
        phrase = body[begins[at]:begins[at + PHRASE - 1] + lengths[at + PHRASE - 1] + 1]
        automaton.add_word(phrase, len(phrase))
    automaton.make_automaton()
    found = np.fromiter((end + 1 - length for end, length in automaton.iter(body)), np.int64)
    del automaton
    located = np.zeros(len(begins), bool)
    located[np.searchsorted(begins, found)] = True

    starts, chosen, phrases = _representatives(words, window)
    starts, chosen = starts[located[chosen]], chosen[located[chosen]]
    if not len(starts):
        return
    windows = words.sequences(window, seed=1)[starts].view(np.int64)
    first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    owner = np.searchsorted(words.first, starts[first], side="right") - 1
    offsets = np.append(first, len(starts))
    # A passage is known by its windows, in order, with their phrase.
    mixed = np.concatenate(([0], np.cumsum(_in_order(windows.view(np.uint64), first)))).astype(np.uint64)
    passage = mixed[offsets[1:]] - mixed[offsets[:-1]]
    yield {"id": docs["id"].combine_chunks().take(pa.array(owner)),
           "version": docs["version"].combine_chunks().take(pa.array(owner)),
           "start": pa.array((starts[first] - words.first[owner]).astype(np.int32)),
           "phrase": pa.array(phrases[chosen[first]].view(np.int64)), "passage": pa.array(passage.view(np.int64)),
           "windows": pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(windows))}


def _in_order(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hashes changed by their place in their group, so that their sum depends on the order."""
    place = np.arange(len(hashes)) - np.repeat(first, np.diff(np.append(first, len(hashes))))
    return mix(hashes + (place.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


def _repeated(passages: DataFrame) -> DataFrame:
    """Stretches of windows that start earlier elsewhere: id, version, start and n (windows).

    The large stored tables, ``passages`` among them, go as soon as they are used up.
    """
    here = F.struct("id", "start")
    same = ["phrase", "passage"]
    firsts = stored(passages.groupBy(*same).agg(F.min(here).alias("first")), "first-passages")
    whole = passages.select(*_KEYS, *same, "start", F.size("windows").alias("n")).join(firsts, same) \
        .where(here != F.col("first")).select(*_KEYS, "start", "n")

    # Only a phrase with several different passages can have equal windows in two first passages.
    varied = firsts.groupBy("phrase").agg(F.min("passage").alias("a"), F.max("passage").alias("b")).where("a <> b")
    compared = firsts.join(varied.select("phrase"), "phrase").select(*same, "first.id", "first.start")
    repeated = stored(whole, "repeated-passages")
    for part in range(PARTS):
        own = F.pmod("phrase", F.lit(PARTS)) == part
        single = stored(passages.where(own).join(compared.where(own), [*same, "id", "start"])
                        .select(*_KEYS, "phrase", "start", F.posexplode("windows").alias("i", "window"))
                        .select(*_KEYS, "phrase", "window", (F.col("start") + F.col("i")).alias("start")), "single-windows")
        earliest = single.groupBy("phrase", "window").agg(F.min(here).alias("first"), F.max(here).alias("last")) \
            .where("first <> last").drop("last")
        again = single.join(earliest, ["phrase", "window"]).where(here != F.col("first")) \
            .select(*_KEYS, "start", F.lit(1).alias("n"))
        repeated = repeated.unionByName(stored(again, "repeated-windows"))
        discard(single)
    discard(passages)
    return repeated


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs`` with n_words, n_removed and kept_text, the words that stay joined by single spaces.

    Earlier means a smaller ``doc_id``, or an earlier word of the same document;
    windows are judged on the input.  A null text has no words, and a text
    shorter than the window loses none.  A null id comes before all others.  Rows
    that repeat both id and text are one document and keep the same words.  Other
    columns stay, but those named like the three new ones are replaced; an empty
    input gives an empty result.
    """
    if window < PHRASE:
        raise ValueError(f"a window has {PHRASE} words at least")
    docs = docs.drop("n_words", "n_removed", "kept_text")
    others = [F.col(c) for c in docs.columns if c != "text"]
    docs = docs.select(F.struct(*others).alias("row"), "doc_id", F.col("text").cast("string")).withColumns(identity())
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    docs = docs.withColumn("shard", F.pmod(F.xxhash64("id", "version"), F.lit(1 + total // SHARD_BYTES)).cast("int"))
    places = stored(_recurring_phrases(docs, window), "recurring-phrases")

    def locate(texts: pa.Table, phrases: pa.Table) -> pa.Table:
        schema = pa.schema([("id", pa.int64()), ("version", pa.int64()), ("start", pa.int32()), ("phrase", pa.int64()),
                            ("passage", pa.int64()), ("windows", pa.list_(pa.int64()))])
        parts = [pa.table(columns).cast(schema) for columns in _locate(texts, phrases, window)]
        return pa.concat_tables([schema.empty_table(), *parts])

    shards = docs.select("shard", *_KEYS, "text").groupBy("shard")
    passages = stored(shards.cogroup(places.groupBy("shard")).applyInArrow(locate, _PASSAGES), "located-passages")
    stretches = stored(_repeated(passages).groupBy(*_KEYS)
                       .agg(F.collect_set(F.struct("start", "n")).alias("repeats")), "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch["text"])
            edges = np.zeros(len(words.hashes) + 1, np.int64)
            owner = pc.list_parent_indices(batch["repeats"]).to_numpy()
            flat = pc.list_flatten(batch["repeats"])
            if len(flat):
                start = words.first[owner] + flat.field("start").to_numpy()
                np.add.at(edges, start, 1)
                np.add.at(edges, start + flat.field("n").to_numpy() + window - 1, -1)
            stay = np.cumsum(edges[:-1]) == 0
            n = np.diff(words.first)
            kept = np.diff(np.concatenate(([0], np.cumsum(stay)))[words.first])
            texts = [words.text_of(np.flatnonzero(stay[a:b]) + a)
                     for a, b in zip(words.first, words.first[1:], strict=False)]
            yield pa.RecordBatch.from_pydict({"row": batch["row"], "text": batch["text"],
                                              "n_words": pa.array(n, pa.int64()),
                                              "n_removed": pa.array(n - kept, pa.int64()),
                                              "kept_text": pa.array(texts, pa.string())})

    whole = docs.select("row", *_KEYS, "text").join(stretches, _KEYS, "left").select("row", "text", "repeats")
    schema = StructType([*whole.schema.fields[:2], StructField("n_words", LongType()),
                         StructField("n_removed", LongType()), StructField("kept_text", StringType())])
    return whole.mapInArrow(cut, schema).select("row.*", "text", "n_words", "n_removed", "kept_text")


def repeat_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document repeat earlier passages, and a checksum of the rest."""
    return remove_repeats(table(spark, sf_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
