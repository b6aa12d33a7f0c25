"""How far the sources of a language lie apart in their choice of words.

The distance of two sources is a sum over all terms of the language, but a term's
share depends only on how often each source uses it.  So it is enough to know, for
any two sources, how many terms one uses i times and the other j times.  With one
indicator column for every source and count, holding a one for each term that the
source uses so often, the product of this matrix with its transpose holds all these
numbers at once.

Terms are dealt into blocks of similar frequency, which keeps the number of
different counts in a block small.  Products are exact: no entry exceeds the number
of terms in a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored
from tidemark.llm.text import cut_out, slices, words_of
from tidemark.session import table

SCALE = 1_000_000_000
MOST_TERMS = 4096  # in a block
COLUMNS = 1024  # of a block that are multiplied at once
_HELD = 1_000_000  # counts that a task gathers before it adds up equal ones
_TERM = np.zeros(256, bool)
_TERM[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` occurrences and ``docs`` with the term; null texts have none.

    A term is a run of ASCII letters, taken in lower case, and characters beyond ASCII.
    """

    def sums(held: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        total = pa.concat_tables(held).group_by(["lang", "source", "term"], use_threads=False) \
            .aggregate([("n", "sum"), ("docs", "sum")]).select(["lang", "source", "term", "n_sum", "docs_sum"])
        return iter(total.rename_columns(["lang", "source", "term", "n", "docs"]).to_batches())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in slices(batches, "text"):
            words = words_of(batch["text"], lower=True, part_of_word=lambda data: _TERM[data])
            owner = np.repeat(np.arange(len(batch)), np.diff(words.first))
            if not len(owner):
                continue
            group = pa.StructArray.from_arrays([batch["lang"], batch["source"]], ["lang", "source"])
            keys = {key: i for i, key in enumerate({(g["lang"], g["source"]) for g in group.to_pylist()})}
            of_doc = np.array([keys[g["lang"], g["source"]] for g in group.to_pylist()])
            order = np.lexsort((owner, of_doc[owner], words.hashes))
            hashes, owner = words.hashes[order], owner[order]
            new = np.append(True, (hashes[1:] != hashes[:-1]) | (of_doc[owner][1:] != of_doc[owner][:-1]))
            first = np.flatnonzero(new)
            new_doc = new | np.append(True, owner[1:] != owner[:-1])
            at = order[first]
            held.append(pa.table({
                "lang": batch["lang"].take(pa.array(owner[first])), "source": batch["source"].take(pa.array(owner[first])),
                "term": cut_out(words.data, words.starts[at], words.ends[at]),
                "n": np.diff(np.append(first, len(order))),
                "docs": np.add.reduceat(new_doc.astype(np.int64), first)}))
            if sum(map(len, held)) > _HELD:
                yield from sums(held)
                held.clear()
        if held:
            yield from sums(held)

    return docs.mapInArrow(count, "lang string, source string, term string, n long, docs long") \
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def joint_counts(group: pa.Table) -> pa.Table:
    """For any two sources ``a`` < ``b`` of one block: how many terms (``terms``) have counts ``i`` and ``j`` in them.

    ``group`` has ``source``, ``term`` and ``n``; a row without a term only names a source.
    """
    sources = sorted(group["source"].unique().to_pylist())
    number = {source: k for k, source in enumerate(sources)}
    used = group.filter(group["term"].is_valid())
    term = used["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    counts = np.zeros((int(term.max(initial=-1)) + 1, len(sources)), np.int64)
    counts[term, [number[s] for s in used["source"].to_pylist()]] = used["n"].to_numpy()

    column = np.empty_like(counts)
    levels, owner = [], []
    for k in range(len(sources)):
        level, inverse = np.unique(counts[:, k], return_inverse=True)
        column[:, k] = inverse + sum(map(len, levels))
        levels.append(level)
        owner.append(np.full(len(level), k))
    levels, owner = np.concatenate(levels), np.concatenate(owner)
    ones = np.zeros((len(counts), len(levels)), np.float32)
    ones[np.arange(len(counts))[:, None], column] = 1
    found = []
    for left in range(0, len(levels), COLUMNS):
        for right in range(left, len(levels), COLUMNS):
            product = ones[:, left:left + COLUMNS].T @ ones[:, right:right + COLUMNS]
            i, j = np.nonzero(product)
            terms, i, j = product[i, j], i + left, j + right
            keep = owner[i] < owner[j]
            found.append((i[keep], j[keep], terms[keep].astype(np.int64)))
    i, j, terms = (np.concatenate(part) for part in zip(*found))
    names = pa.array(sources, pa.string())
    return pa.table({"lang": pa.repeat(group["lang"][0], len(i)), "a": names.take(pa.array(owner[i])), "i": levels[i],
                     "b": names.take(pa.array(owner[j])), "j": levels[j], "terms": terms})


def _rate(n: str, total: str, terms: str) -> Column:
    """A term's smoothed share of a source's words, in parts of SCALE, as an exact integer."""
    return F.expr(f"1 + ((cast({n} AS decimal(20,0)) + 2) * {SCALE}) div (cast({total} AS decimal(20,0)) + 2 * {terms})")


def _apart(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source of every language.

    Part ``pair`` gives the distance to each other source of the language, part
    ``term`` the ``top`` terms that the source uses most in excess of its language.
    Terms count that occur in ``least_docs`` documents of the language.  A null text,
    language or source counts as an empty one; an empty table has no sources.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(term_counts(docs), "term-counts")
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")) \
        .where(F.col("docs") >= least_docs).drop("docs")
    kept = stored(counts.drop("docs").join(terms, ["lang", "term"]), "kept-terms")
    vocabulary = stored(terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total")),
                        "vocabulary")
    used = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = stored(docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left")
                     .join(vocabulary, "lang", "left").na.fill(0), "sources")

    excess = kept.join(sources, ["lang", "source"]) \
        .withColumn("p", _rate("n", "total", "terms")).withColumn("q", _rate("lang_n", "lang_total", "terms")) \
        .where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                               _apart("p", "q").alias("value"))

    def side(name: str, column: str) -> DataFrame:
        return sources.select("lang", F.col("source").alias(name), F.col("total").alias(f"total_{name}"),
                              *([column] if column else []))

    priced = _joint_tables(kept, sources).join(side("a", "terms").withColumnRenamed("terms", "v"), ["lang", "a"]) \
        .join(side("b", ""), ["lang", "b"]) \
        .withColumn("p", _rate("i", "total_a", "v")).withColumn("q", _rate("j", "total_b", "v")) \
        .groupBy("lang", "a", "b").agg(F.sum(F.col("terms") * _apart("p", "q")).alias("value"))
    both = stored(priced, "source-pairs")
    both = both.unionByName(both.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    others = sources.select("lang", F.col("source").alias("a")).join(
        sources.select("lang", F.col("source").alias("b")), "lang").where("a <> b")
    pairs = others.join(both, ["lang", "a", "b"], "left").select(
        "lang", F.col("a").alias("source"), F.lit("pair").alias("part"), F.col("b").alias("item"),
        F.coalesce("value", F.lit(0)).alias("value"))
    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return excess.withColumn("rank", order).where(F.col("rank") <= top).unionByName(pairs.withColumn("rank", order))


def _joint_tables(kept: DataFrame, sources: DataFrame) -> DataFrame:
    """:func:`joint_counts` of every block of terms."""
    # The more frequent its terms, the more different counts a block has, and the fewer terms it gets.
    band = F.floor(F.log2("lang_n")).cast("int")
    terms = kept.select("lang", "term", band.alias("band")).distinct()
    width = sources.groupBy("lang").agg(F.count(F.lit(1)).alias("width"))
    size = F.greatest(F.lit(64), F.least(F.lit(MOST_TERMS), F.pow(2, 18) / F.greatest(F.pow(2, "band"), "width")))
    blocks = stored(terms.groupBy("lang", "band").agg(F.count(F.lit(1)).alias("terms")).join(width, "lang")
                    .select("lang", "band", F.ceil(F.col("terms") / size).alias("blocks")), "term-blocks")
    rows = kept.withColumn("band", band).join(blocks, ["lang", "band"]) \
        .select("lang", "band", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "source", "term", "n")
    names = blocks.join(sources.select("lang", "source"), "lang").select(
        "lang", "band", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source",
        F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("n"))
    return rows.unionByName(names).groupBy("lang", "band", "block").applyInArrow(
        joint_counts, "lang string, a string, i long, b string, j long, terms long")


def divergence_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The distances between the sources of each language, and the terms that set each source apart."""
    return source_divergence(table(spark, sf_dir, "documents"))
