"""Spelling variants: words one edit apart, found by walking a trie of the vocabulary as a table.

A state of the walk is a word, the position reached in it, a node of the trie and
the edits made so far.  Nodes are prefixes.  A word's own prefixes are its states
without an edit.  Joined with the letters that leave their nodes, they turn into
states with one edit; from there on the rest of the word must be found in the trie
as it is.  That is checked level by level, and a state that has reached the end of
a word is a neighbour.

An edit near the start of a word would meet the many branches of the trie's top.
So the words are also entered backwards, and each direction only makes edits in the
second half of a word, where few branches are left.  Levels double in depth, so the
longest word sets no more than a few rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import stored
from tidemark.llm.text import cut_out, slices, words_of
from tidemark.session import table

FIRST_LEVEL = 8
_LEAD = 0xC3  # the first of the two bytes of the letters U+00C0 to U+00FF
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), _LEAD]] = True
_CRC_STEPS = np.array([crc32(bytes([i])) ^ crc32(b"\0") for i in range(256)], np.uint32)


def _letters(data: np.ndarray) -> np.ndarray:
    """Bytes of A-Z, a-z and U+00C0 to U+00FF."""
    inside = _LETTER[data]
    inside[1:] |= data[:-1] == _LEAD
    return inside


def _checksums(before: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``crc32(data[start:end], before)`` for every range, one byte of all ranges at a time."""
    longest_first = np.argsort(starts - ends, kind="stable")
    lengths, at = (ends - starts)[longest_first], starts[longest_first]
    state = ~before[longest_first]
    for i in range(min(64, int(lengths[0]) if len(lengths) else 0)):
        n = int(np.searchsorted(-lengths, -i))
        state[:n] = _CRC_STEPS[(state[:n] ^ data[at[:n] + i]) & 0xFF] ^ (state[:n] >> np.uint32(8))
    sums = np.empty_like(state)
    sums[longest_first] = ~state
    for i in longest_first[:int(np.searchsorted(-lengths, -64))]:
        sums[i] = crc32(data[starts[i]:ends[i]].tobytes(), int(before[i]))
    return sums


def word_counts(docs: DataFrame, least_letters: int = 6, least_count: int = 5, slip_every: int = 199) -> DataFrame:
    """``word`` and ``n`` for the words of all texts that are long and frequent enough.

    A word is a run of letters (A-Z, a-z, U+00C0 to U+00FF) with A-Z in lower case.
    One in ``slip_every`` pairs of document and word, chosen by a checksum of both,
    is counted without one of its letters, which plants misspellings whose right
    form is known; 0 turns that off.  Null texts have no words; a null id counts as
    an empty one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch["text"], lower=True, part_of_word=_letters)
            leads = np.concatenate(([0], np.cumsum(words.data == _LEAD)))
            letters = words.ends - words.starts - (leads[words.ends] - leads[words.starts])
            owner = np.repeat(np.arange(len(batch)), np.diff(words.first))
            keep = np.flatnonzero(letters >= least_letters)
            order = keep[np.lexsort((words.hashes[keep], owner[keep]))]
            hashes, owner = words.hashes[order], owner[order]
            new = np.ones(len(order), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
            first = np.flatnonzero(new)
            n = np.diff(np.append(first, len(order)))
            at, hashes, owner = order[first], hashes[first], owner[first]
            slipped = np.zeros(len(at), bool)
            misspelt: list[str] = []
            if slip_every:
                ids = np.array([crc32(b"%s:" % (b"" if i is None else str(i).encode())) for i in
                                batch["doc_id"].to_pylist()], np.uint32)
                sums = _checksums(ids[owner], words.data, words.starts[at], words.ends[at])
                slipped = sums % np.uint32(slip_every) == 0
                for i in np.flatnonzero(slipped):
                    word = words.data[words.starts[at[i]]:words.ends[at[i]]].tobytes().decode()
                    gap = int(sums[i]) % len(word)
                    misspelt.append(word[:gap] + word[gap + 1:])
            _, one, group = np.unique(hashes[~slipped], return_index=True, return_inverse=True)
            total = np.bincount(group, n[~slipped], minlength=len(one)).astype(np.int64)
            one = at[~slipped][one]
            yield pa.RecordBatch.from_pydict({"word": cut_out(words.data, words.starts[one], words.ends[one]),
                                              "n": total})
            yield pa.RecordBatch.from_pydict({"word": pa.array(misspelt, pa.string()),
                                              "n": n[slipped].astype(np.int64)})

    counted = docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string")) \
        .mapInArrow(count, "word string, n long")
    return counted.where(F.length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n")) \
        .where(F.col("n") >= least_count)


def neighbours(words: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of distinct words that differ by one inserted, deleted or replaced letter, both ways round."""
    entered = words.select(F.explode(F.array(F.struct(F.lit(False).alias("back"), F.col("word")),
                                             F.struct(F.lit(True).alias("back"), F.reverse("word").alias("word"))))
                           .alias("e")).select("e.*").withColumn("length", F.length("word"))
    entered = stored(entered, "trie-words")
    # States without an edit: every prefix from half of the word on.  At the middle letter both directions meet.
    own = entered.select("back", "word", "length", F.explode(F.sequence(F.expr("length div 2"), F.col("length") - 1))
                         .alias("position"))
    own = own.select("*", F.expr("substring(word, 1, position)").alias("node"),
                     F.expr("substring(word, position + 1, 1)").alias("letter"))
    edges = own.groupBy("back", "node").agg(F.collect_set("letter").alias("letters")).where(F.size("letters") > 1)
    rest = F.expr("substring(word, position + 2)")
    # Each pair is found from one side: the word with the smaller letter, or the longer word.
    replaced = own.join(edges, ["back", "node"]).select("back", "word", "node", "position", rest.alias("rest"), F.explode(
        F.filter("letters", lambda c: c > F.col("letter"))).alias("letter"))
    replaced = replaced.select("back", "word", (F.col("position") + 1).alias("position"),
                               F.concat("node", "letter", "rest").alias("path"))
    dropped = own.where("letter <> substring(word, position + 2, 1)") \
        .select("back", "word", "position", F.concat("node", rest).alias("path"))
    frontier = stored(replaced.unionByName(dropped), "trie-frontier")

    found, level = None, FIRST_LEVEL
    while True:
        # A word that ends by this level is a node of its own; of longer ones, the prefix is.
        ends = entered.where(F.col("length") <= level).select("back", F.col("word").alias("node"))
        inner = entered.where(F.col("length") > level).select("back", F.expr(f"substring(word, 1, {level})").alias("node"))
        at_end = F.length("path") <= level
        arrived = frontier.where(at_end).join(ends.withColumnRenamed("node", "path"), ["back", "path"], "left_semi") \
            .select(*[F.when(F.col("back"), F.reverse(c)).otherwise(F.col(c)).alias(name)
                      for c, name in (("word", "a"), ("path", "b"))])
        found = arrived if found is None else found.unionByName(arrived)
        going_on = stored(frontier.where(~at_end).withColumn("node", F.expr(f"substring(path, 1, {level})"))
                          .join(inner.distinct(), ["back", "node"], "left_semi").drop("node"), "trie-frontier")
        if going_on.isEmpty():
            break
        frontier, level = going_on, 2 * level
    pairs = found.distinct()
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every row of ``words`` (distinct ``word``, ``n``).

    A word's ``form`` is its most frequent neighbour (of equals, the first in code
    point order) if that occurs at least ``ratio`` times as often, else null.
    ``root`` is where following forms ends: the word itself if it has none.
    """
    near = neighbours(words).join(words.select(F.col("word").alias("b"), F.col("n").alias("n_b")), "b")
    best = near.groupBy(F.col("a").alias("word")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("less"), "b")).alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    joined = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.b")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "spelling-forms")
    # Frequencies rise along forms, so there are no cycles; each round doubles the steps taken.
    roots = joined.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                                                     "n_near", "form_n")


def variant_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The frequent words of all documents, each with the word that it is probably a misspelling of."""
    return spelling_variants(stored(word_counts(table(spark, sf_dir, "documents")), "word-counts"))
