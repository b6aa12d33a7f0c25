"""Groups of documents that share most of their word n-grams, by adaptive prefixes.

Two sets can only be similar if the first elements of both, in one common order,
overlap.  The order puts rare n-grams first, so most documents share few prefix
elements with any other.  Each prefix is lengthened by l - 1 elements, and a
partner must then share l of them before the two sets are compared in full; l
grows where a prefix holds frequent n-grams, which would make many candidates.

Equal sets are one node.  Links are only needed to connect documents, so the
members of a prefix element's group are first compared with one hub.  Those still in
different components are compared with each other inside the task that holds their group.
Documents that share a passage share all its n-grams, which would make as many equal groups.
Each of these groups is kept once, with the number of n-grams it stands for.

No step lists all pairs of a group.  Each set has a sketch of a few bits, and two sketches
differ in no more bits than their sets do in elements.  So pairs that differ in too many bits
are dropped where they are found, and no link is lost.  Larger sets have longer sketches: with
too few bits for its elements, a sketch would differ from no other in enough of them.  The
remaining pairs are compared in full, in several turns if there are many, so that disk use
follows the input's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.tables import discard, stored
from tidemark.llm.text import mix, slices, words_of
from tidemark.session import table

FREQUENT = 100_000  # n-grams whose frequency the order knows; it affects cost, not results
LEAST_SHARED = 4
DENSE = 2048  # nodes with a prefix element in common, from which on they are compared once for all such elements
BLOCK = 4096  # about so many nodes are then compared with as many others in one task
SKETCH_BYTES = 64  # of sets of up to SKETCHED elements; the length doubles whenever the size does
SKETCHED = 256
_HELD = 500_000  # n-grams counted in memory before the repeated ones are passed on


def _sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word n-grams of each text, in ascending order, and where each text's begin."""
    words = words_of(texts, lower=True)
    counts = np.diff(words.first)
    text = np.repeat(np.arange(len(counts)), counts)
    grams = words.sequences(size)
    whole = text[:len(grams)] == text[size - 1:] if len(grams) else np.zeros(0, bool)
    grams, owner = grams[whole], text[:len(whole)][whole]
    for i in np.flatnonzero((counts > 0) & (counts < size)):  # fewer words: the whole sequence
        own = words.hashes[words.first[i]:words.first[i + 1]]
        one = mix(np.array([len(own)], np.uint64))
        for word in own:
            one = mix(one * np.uint64(31) + word)
        grams, owner = np.append(grams, one), np.append(owner, i)
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def _sketches(grams: np.ndarray, first: np.ndarray) -> list[bytes]:
    """For each set, the parity of its elements that fall on each bit of its sketch."""
    n = np.diff(first)
    bits = 8 * SKETCH_BYTES << np.ceil(np.log2(np.maximum(n / SKETCHED, 1))).astype(np.int64)
    begin = np.concatenate(([0], np.cumsum(bits)))
    at = np.repeat(begin[:-1], n) + (mix(grams) & np.repeat(bits - 1, n).astype(np.uint64)).astype(np.int64)
    data = np.packbits((np.bincount(at, minlength=begin[-1]) & 1).astype(np.uint8)).tobytes()
    return [data[i:j] for i, j in zip(begin // 8, begin[1:] // 8)]


def _summaries(docs: DataFrame, size: int) -> DataFrame:
    """Each document's set size, a 128-bit digest of its set and the set's sketch."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            grams, first = _sets(batch["text"], size)
            digests = []
            for seed in (1, 2):
                sums = np.concatenate(([0], np.cumsum(mix(grams ^ mix(np.uint64([seed])))))).astype(np.uint64)
                digests.append(pa.array((sums[first[1:]] - sums[first[:-1]]).view(np.int64)))
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n": pa.array(np.diff(first), pa.int64()),
                                              "digest_1": digests[0], "digest_2": digests[1],
                                              "sketch": pa.array(_sketches(grams, first), pa.binary())})

    return docs.mapInArrow(summarize, "doc_id long, n long, digest_1 long, digest_2 long, sketch binary")


def _frequent(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams of all documents, ascending, with their counts.

    Each task counts its own n-grams and passes on those it met twice.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def repeated() -> pa.RecordBatch:
            grams, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_pydict({"gram": pa.array(grams[n > 1].view(np.int64)), "n": n[n > 1]})

        for batch in slices(batches, "text"):
            held.append(_sets(batch["text"], size)[0])
            if sum(map(len, held)) > _HELD:
                yield repeated()
                held.clear()
        if held:
            yield repeated()

    counts = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "gram").limit(FREQUENT).toArrow()
    grams, n = top["gram"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(grams)
    return grams[order], n[order]


def _prefixes(docs: DataFrame, size: int, percent: int, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """gram, node, n, shared and rare for every element of every document's prefix.

    ``shared`` is how many prefix elements a partner must have in common;
    ``rare`` counts the elements that no other document is known to have.
    """

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = frequent
        for batch in slices(batches, "text"):
            grams, first = _sets(batch["text"], size)
            n = np.diff(first)
            owner = np.repeat(np.arange(len(n)), n)
            rate = np.zeros(len(grams), np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                rate = np.where(known[at] == grams, counts[at], 0)
            order = np.lexsort((grams, rate, owner))
            grams, rate = grams[order], rate[order]
            rank = np.arange(len(grams)) - first[owner]
            length = n - (percent * n + 99) // 100 + 1
            cost = np.bincount(owner, np.where(rank < length[owner], rate, 0), minlength=len(n))
            shared = np.maximum(LEAST_SHARED, 1 + np.log2(1 + cost / 16).astype(np.int64))
            shared = np.minimum(shared, np.maximum(n - length + 1, 1))
            inside = rank < (length + shared - 1)[owner]
            rare = np.bincount(owner, rate == 0, minlength=len(n)).astype(np.int64)
            own = owner[inside]
            yield pa.RecordBatch.from_pydict({
                "gram": pa.array(grams[inside].view(np.int64)), "node": batch["doc_id"].take(pa.array(own)),
                "n": n[own], "shared": shared[own], "rare": rare[own]})

    return docs.mapInArrow(select, "gram long, node long, n long, shared long, rare long")


class _Sets:
    """Sizes and sketches of some sets.  The longer of two sketches is folded to the length of the other."""

    def __init__(self, n: np.ndarray, sketches: list[bytes]):
        self._n = n
        self._length = np.array([len(s) for s in sketches], np.int64)
        self._folded: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # by length: each set's row, and the rows
        rows, table = np.zeros(0, np.int64), np.zeros((0, 0), np.uint64)
        length = int(self._length.max(initial=0))
        while length >= SKETCH_BYTES:
            own = np.flatnonzero(self._length == length)
            new = np.frombuffer(b"".join([sketches[i] for i in own]), np.uint64).reshape(-1, length // 8)
            rows, table = np.append(rows, own), np.concatenate((table, new)) if len(rows) else new
            row_of = np.zeros(len(n), np.int64)
            row_of[rows] = np.arange(len(rows))
            self._folded[length] = row_of, table
            length //= 2
            table = table[:, :length // 8] ^ table[:, length // 8:]

    def may_link(self, x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
        """Whether each set ``x`` can be similar to the set ``y``; always true for similar ones."""
        n_x, n_y = self._n[x], self._n[y]
        may = (n_x * 100 >= n_y * percent) & (n_y * 100 >= n_x * percent)
        most = n_x + n_y - 2 * -(-(n_x + n_y) * percent // (100 + percent))  # elements that only one of the two has
        common = np.minimum(self._length[x], self._length[y])
        for length in np.unique(common[may]).tolist():
            at = np.flatnonzero(may & (common == length))
            row_of, table = self._folded[length]
            differing = np.bitwise_count(table[row_of[x[at]]] ^ table[row_of[y[at]]]).sum(axis=1, dtype=np.int64)
            may[at] = differing <= most[at]
        return may


def _shared_groups(prefixes: DataFrame) -> DataFrame:
    """The groups of documents that share prefix elements, each group once.

    Elements that the same documents have in common make one group: ``gram`` is the least
    of them, and ``grams`` tells how many there are.  ``hub`` is the group's member with
    the fewest rare elements.
    """
    group = Window.partitionBy("gram")
    own = F.xxhash64("node", "n", "shared")
    # The sums tell the members apart, also repeated ones; halves of a hash can be added up without overflow.
    members = stored(prefixes.repartition("gram")  # so that only the columns themselves are shuffled
                     .select("*", F.min(F.struct("rare", "node")).over(group)["node"].alias("hub"),
                             F.min("node").over(group).alias("first"), F.max("node").over(group).alias("last"),
                             F.sum(F.shiftright(own, 32)).over(group).alias("high"),
                             F.sum(own.bitwiseAND(F.lit(0xFFFFFFFF))).over(group).alias("low"))
                     .where("first <> last")
                     .select("gram", "node", "n", "shared", "hub",
                             F.xxhash64("first", "last", "high", "low").alias("members")), "prefix-groups")
    groups = stored(members.groupBy("members", "hub", "node", "n", "shared")
                    .agg(F.min("gram").alias("gram"), F.count(F.lit(1)).alias("grams")).drop("members"), "shared-groups")
    discard(members)
    return groups


def _links(pairs: DataFrame, docs: DataFrame, size: int, percent: int, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) of documents whose sets are similar.

    One turn moves about as many texts as there are documents.
    """

    def plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _Sets(np.concatenate([batch[c].to_numpy() for c in ("n_a", "n_b")]),
                         batch["sketch_a"].to_pylist() + batch["sketch_b"].to_pylist())
            left = np.arange(len(batch))
            yield batch.select(["a", "b"]).filter(pa.array(sets.may_link(left, left + len(batch), percent)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(iter([batch]), "left"):
                (left, i), (right, j) = _sets(part["left"], size), _sets(part["right"], size)
                n_a, n_b = np.diff(i), np.diff(j)
                both = np.array([len(np.intersect1d(left[i[k]:i[k + 1]], right[j[k]:j[k + 1]], assume_unique=True))
                                 for k in range(len(part))], np.int64)
                yield part.select(["a", "b"]).filter(pa.array(100 * both >= percent * (n_a + n_b - both)))

    sides = [sketches.select(*[F.col(c).alias(f"{c}_{k}" if c != "node" else k) for c in ("node", "n", "sketch")])
             for k in ("a", "b")]
    pairs = stored(pairs.select("a", "b").join(sides[0], "a").join(sides[1], "b")
                   .select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b")
                   .mapInArrow(plausible, "a long, b long").distinct(), "candidate-pairs")
    compared = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = stored(docs.join(compared, "doc_id"), "compared-texts")
    left, right = (texts.select(F.col("doc_id").alias(k), F.col("text").alias(side)) for k, side in
                   (("a", "left"), ("b", "right")))
    turns = 1 + 2 * pairs.count() // max(1, sketches.count())
    links = []
    for turn in range(turns):
        chosen = pairs.where(F.pmod(F.xxhash64("a", "b"), F.lit(turns)) == turn)
        links.append(stored(chosen.join(left, "a").join(right, "b").select("a", "b", "left", "right")
                            .mapInArrow(compare, "a long, b long"), "links"))
    discard(texts)
    return reduce(DataFrame.unionByName, links)


def _needed(n_a: np.ndarray, n_b: np.ndarray, shared_a: np.ndarray, shared_b: np.ndarray, percent: int) -> np.ndarray:
    """How many prefix elements similar sets must share: the overlap less what can follow the prefixes."""
    overlap = -(-(n_a + n_b) * percent // (100 + percent))
    after_a = np.maximum(-(-n_a * percent // 100) - shared_a, 0)
    after_b = np.maximum(-(-n_b * percent // 100) - shared_b, 0)
    return np.maximum(overlap - np.maximum(after_a, after_b), np.minimum(shared_a, shared_b))


def _group_pairs(rows: pa.Table, percent: int) -> pa.Table:
    """The pairs that may link within each group of rows with the same gram; ``rows`` are in order of ``gram``.

    A column ``grams`` tells how many elements a group stands for; without it, each stands for one.
    """
    gram, node, n, shared, component = (rows[c].to_numpy() for c in ("gram", "node", "n", "shared", "component"))
    grams = rows["grams"].to_numpy() if "grams" in rows.column_names else np.ones(len(gram), np.int64)
    sets = _Sets(n, rows["sketch"].to_pylist())
    end = np.searchsorted(gram, gram, side="right")
    found = [np.zeros((2, 0), np.int64)]
    i, step = np.arange(len(gram)), 1
    while len(i := i[i + step < end[i]]):  # each row with the one that follows it by ``step``
        x = i[component[i] != component[i + step]]
        y = x + step
        keep = sets.may_link(x, y, percent)
        found.append(np.stack([x[keep], y[keep]]))
        step += 1
    x, y = np.concatenate(found, axis=1)
    a, b = np.where(node[x] < node[y], (x, y), (y, x))
    return pa.table({"a": node[a], "b": node[b], "n_a": n[a], "n_b": n[b],
                     "shared_a": shared[a], "shared_b": shared[b], "grams": grams[a]})


def _block_pairs(block: pa.Table, percent: int) -> pa.Table:
    """The pairs a < b that may link between the parts ``left`` and ``right`` of a cluster."""
    node, component, own = (block[c].to_numpy() for c in ("node", "component", "own"))
    sets = _Sets(block["n"].to_numpy(), block["sketch"].to_pylist())
    left, right = (np.flatnonzero(own == block[c][0].as_py()) for c in ("left", "right"))
    found = [np.zeros((2, 0), np.int64)]
    for x in left:
        y = right[component[right] != component[x]]
        y = y[sets.may_link(np.full(len(y), x), y, percent)]
        found.append(np.stack([np.full(len(y), node[x]), node[y]]))
    a, b = np.concatenate(found, axis=1)
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _open_pairs(rest: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs a < b in different components that share a prefix element and may link.

    Elements that DENSE nodes or more have in common tie these nodes into clusters.  Each
    node of a cluster is compared with all others once, in parts of about BLOCK nodes.
    All other groups are compared where they lie, in turns that each move about as much as the sets take.
    """
    groups = rest.groupBy("gram").agg(F.min("node").alias("b"), F.count(F.lit(1)).alias("size"))
    dense = stored(groups.where(F.col("size") >= DENSE).select("gram", "b"), "large-groups")
    tied = rest.join(dense, "gram").select(F.col("node").alias("a"), "b")
    clusters = components(tied).select("node", F.col("component").alias("cluster"))
    parts = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    placed = clusters.join(parts, "cluster").join(rest.select("node", "component").distinct(), "node") \
        .join(sketches, "node").withColumn("own", F.pmod(F.xxhash64("node"), "parts")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
        .withColumns({"left": F.least("own", "other"), "right": F.greatest("own", "other")}).drop("parts", "other")
    in_clusters = stored(placed.groupBy("cluster", "left", "right").applyInArrow(
        lambda block: _block_pairs(block, percent), "a long, b long").distinct(), "cluster-pairs")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            grams = batch["gram"].to_numpy()
            last = int(np.searchsorted(grams, grams[-1])) if len(grams) else 0
            if last or (held and len(grams) and held[-1]["gram"][-1].as_py() != grams[0]):
                yield from _group_pairs(pa.Table.from_batches([*held, batch.slice(0, last)]), percent).to_batches()
                held = []
            held.append(batch.slice(last))
        if held:
            yield from _group_pairs(pa.Table.from_batches(held), percent).to_batches()

    def enough(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [batch[c].to_numpy() for c in ("n_a", "n_b", "shared_a", "shared_b")]
            yield batch.select(["a", "b"]).filter(pa.array(batch["both"].to_numpy() >= _needed(*sides, percent)))

    small = rest.join(dense, "gram", "left_anti")
    row_bytes = F.greatest(F.lit(SKETCH_BYTES), F.col("n") * (2 * SKETCH_BYTES) / SKETCHED) + 8 * 7
    moved = int(small.agg(F.sum(row_bytes)).first()[0] or 0)
    turns = 1 + moved // (8 * (sketches.agg(F.sum("n")).first()[0] or 1))
    sizes = ["n_a", "n_b", "shared_a", "shared_b"]
    counts = []
    for turn in range(turns):
        rows = small.where(F.pmod(F.xxhash64("gram"), F.lit(turns)) == turn).join(sketches, ["node", "n"]) \
            .select("gram", "grams", "node", "n", "shared", "component", "sketch") \
            .repartition("gram").sortWithinPartitions("gram")
        near = rows.mapInArrow(compare, "a long, b long, n_a long, n_b long, shared_a long, shared_b long, grams long")
        counts.append(stored(near.groupBy("a", "b", *sizes).agg(F.sum("grams").alias("both")), "group-pairs"))
    in_groups = reduce(DataFrame.unionByName, counts).groupBy("a", "b", *sizes).agg(F.sum("both").alias("both")) \
        .mapInArrow(enough, "a long, b long")
    return in_clusters.unionByName(in_groups).distinct()


def similar_groups(docs: DataFrame, percent: int = 85, size: int = 4) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs``.

    A document's set holds its distinct sequences of ``size`` words, ASCII letters
    in lower case; with fewer words, the whole sequence.  Two documents link if
    their sets' intersection is at least ``percent`` per cent of the union, and
    ``component_id`` is the smallest id reachable over links.  A text that is null
    or has no words links with nothing, and so does a row without an id, which has
    no component.  Rows that repeat an id are one document that links if any of
    its texts does.  An empty input gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    summaries = stored(_summaries(docs, size), "set-sizes")
    digest = ["digest_1", "digest_2", "n"]
    usable = summaries.where("n > 0 AND doc_id IS NOT NULL")
    nodes = stored(usable.join(usable.groupBy(*digest).agg(F.min("doc_id").alias("node")), digest)
                   .select("doc_id", "node").distinct(), "equal-sets")
    different = docs.join(nodes.select(F.col("node").alias("doc_id")).distinct(), "doc_id")

    sketches = stored(summaries.join(nodes.select("node").distinct(), F.col("doc_id") == F.col("node"))
                      .where("n > 0").select("node", "n", "sketch").distinct(), "sketches")

    members = _shared_groups(_prefixes(different, size, percent, _frequent(docs, size)))

    # Most near copies share their rarest n-grams with the same hub.
    to_hubs = members.where("node <> hub").groupBy(F.col("node").alias("a"), F.col("hub").alias("b")) \
        .agg(F.sum("grams").alias("both"), F.min("shared").alias("needed")).where("both >= needed")
    equal = nodes.where("doc_id <> node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    links = _links(to_hubs, different, size, percent, sketches).unionByName(equal)
    found = stored(components(links), "components")

    # What is left: pairs that share enough prefix elements and aren't connected yet.
    placed = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_groups = placed.groupBy("gram").agg(F.min("component").alias("x"), F.max("component").alias("y")) \
        .where("x <> y").select("gram")
    rest = stored(placed.join(open_groups, "gram").select("gram", "grams", "node", "n", "shared", "component"),
                  "open-groups")
    discard(members)
    pairs = _open_pairs(rest, sketches, percent)
    more = _links(pairs, different, size, percent, sketches)
    discard(rest)
    if not more.isEmpty():
        found = components(links.unionByName(more))
    return summaries.join(found.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left") \
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def similarity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similar_groups(table(spark, sf_dir, "documents"))
