"""Exact top-k inner-product search by distributed histogram selection.

Queries and candidates are cut into blocks and every pair of blocks is scored as
one matrix product.  Instead of ranking scores, each round counts them in a few
ranges per query, sums the counts over all blocks and narrows the search to the
range that holds the k-th best score, until that score itself is known.  A last
pass keeps what reaches it; of the ties, each block passes on only the smallest
ids that could still be needed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored
from tidemark.session import table

BLOCK_ROWS = 4096
# So many queries of a block are scored at a time, which bounds a task's memory.
SCORED_ROWS = 256
RANGES = 4096
# Scores beyond this are held at it; vectors would need components of millions.
LARGEST = (1 << 62) - 1


def _matrix(vectors: pa.ChunkedArray, size: int) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), size)


def _products(left: np.ndarray, right: np.ndarray, bound: int) -> np.ndarray:
    """Exact inner products of whole numbers, none of which exceeds ``bound``."""
    near = left.astype(np.float64) @ right.astype(np.float64).T
    if bound < 1 << 53:  # whole numbers below 2**53 stay exact in double precision
        return near.astype(np.int64)
    return np.where(np.abs(near) < LARGEST, left @ right.T, np.where(near > 0, LARGEST, -LARGEST))


def _blocks(queries: DataFrame, candidates: DataFrame, counts: tuple[int, int]) -> tuple[DataFrame, DataFrame]:
    """Give each row its block and copy it to the blocks of the other side."""
    query_blocks, candidate_blocks = (1 + n // BLOCK_ROWS for n in counts)

    def block(column: str, n: int):
        return F.pmod(F.xxhash64(column), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    return (queries.withColumn("q", block("query_id", query_blocks)).withColumn("c", every(candidate_blocks)),
            candidates.withColumn("c", block("vec_id", candidate_blocks)).withColumn("q", every(query_blocks)))


def _per_pair(queries: DataFrame, candidates: DataFrame, counts: tuple[int, int], size: int, bound: int, schema: str,
              select: Callable[[dict, np.ndarray, np.ndarray, np.ndarray], dict]) -> DataFrame:
    """Run ``select`` on the scores of every query block against every candidate block."""

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        names = [f.split()[0] for f in schema.split(", ")]
        if not len(left) or not len(right):
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        right = right.sort_by("vec_id")
        ids, vectors = right["vec_id"].to_numpy(), _matrix(right["vector"], size)
        found = []
        for at in range(0, len(left), SCORED_ROWS):
            part = left.slice(at, SCORED_ROWS)
            state = {n: part[n].to_numpy() for n in part.column_names if n not in ("vector", "q", "c")}
            scores = _products(_matrix(part["vector"], size), vectors, bound)
            found.append(pa.table(select(state, scores, ids, state["query_id"][:, None] != ids[None, :])))
        return pa.concat_tables(found)

    left, right = _blocks(queries, candidates, counts)
    return left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInArrow(score, schema)


def _histogram(k: int) -> Callable:
    def select(state: dict, scores: np.ndarray, ids: np.ndarray, other: np.ndarray) -> dict:
        found = {"query_id": [], "range": [], "n": []}
        for i, query in enumerate(state["query_id"]):
            low, width = state["low"][i], state["width"][i]
            own = scores[i][other[i]]
            own = own[own >= low]
            own = own[(own - low) // width < RANGES]
            ranges, n = np.unique((own - low) // width, return_counts=True)
            # The k-th best of all is no lower than the k-th best here, so lower ranges can't hold it.
            above = np.cumsum(n[::-1])[::-1] - n
            found["query_id"].append(np.full(int((above < k).sum()), query))
            found["range"].append(ranges[above < k])
            found["n"].append(n[above < k])
        return {name: np.concatenate(parts).astype(np.int64) for name, parts in found.items()}
    return select


def _reaching(state: dict, scores: np.ndarray, ids: np.ndarray, other: np.ndarray) -> dict:
    found = {"query_id": [], "vec_id": [], "score": []}
    for i, query in enumerate(state["query_id"]):
        better = np.flatnonzero(other[i] & (scores[i] > state["low"][i]))
        ties = np.flatnonzero(other[i] & (scores[i] == state["low"][i]))[:state["wanted"][i]]
        at = np.concatenate([better, ties])
        found["query_id"].append(np.full(len(at), query))
        found["vec_id"].append(ids[at])
        found["score"].append(scores[i][at])
    return {name: np.concatenate(parts).astype(np.int64) for name, parts in found.items()}


def _one_row_per_id(rows: DataFrame, key: str, size: int) -> DataFrame:
    return rows.where(F.size("vector") == size).groupBy(key).agg(F.min("vector").alias("vector"))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    ``queries`` has query_id and ``candidates`` has vec_id, both with ``vector``,
    an array of whole numbers without nulls.  Vectors of another length than most
    candidates have take no part.  Of rows that repeat an id, one counts: that
    with the smallest vector.  A candidate with the query's own id doesn't count.
    Returns query_id, rank (from 1), vec_id and score, equal scores in order of
    vec_id; a query with fewer candidates gets them all, and an empty input gives
    no rows.  Scores from 2**62 on, either way, count as 2**62 - 1.
    """
    lengths = candidates.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 0
    queries = stored(_one_row_per_id(queries, "query_id", size), "queries")
    candidates = stored(_one_row_per_id(candidates, "vec_id", size), "candidates")
    counts = (queries.count(), candidates.count())
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    longest = candidates.select("vector").union(queries.select("vector")).agg(F.max(squares)).first()[0] or 0.0
    bound = min(LARGEST, int(longest * (1 + 1e-9)) + 1)  # no product exceeds the longest vector's square
    width = 1
    while width * RANGES < 2 * bound + 1:
        width *= RANGES
    # ``wanted``: how many scores are still to be found from the range [low, low + RANGES * width).
    state = queries.withColumns({"low": F.lit(-bound).cast("long"), "width": F.lit(width).cast("long"),
                                 "wanted": F.lit(k).cast("long")})
    while width:
        histogram = _per_pair(state, candidates, counts, size, bound, "query_id long, range long, n long", _histogram(k)) \
            .groupBy("query_id", "range").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("query_id").orderBy(F.desc("range"))
        running = histogram.withColumn("above", F.sum("n").over(down) - F.col("n")).join(
            state.select("query_id", "wanted"), "query_id").where("above < wanted")
        reached = running.groupBy("query_id").agg(F.min("range").alias("range"), F.max("above").alias("above"))
        state = stored(state.join(reached, "query_id").select(
            "query_id", "vector", (F.col("low") + F.col("range") * F.col("width")).alias("low"),
            F.greatest(F.floor(F.col("width") / RANGES), F.lit(1)).cast("long").alias("width"),
            (F.col("wanted") - F.col("above")).alias("wanted")), "search-ranges")
        width //= RANGES
    rows = _per_pair(state, candidates, counts, size, bound, "query_id long, vec_id long, score long", _reaching)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` with each component as floor(1024 x).

    Rows with a null id or vector, or a null or non-finite component, are left out.
    """
    x = F.col("embedding").cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & x.isNotNull() & usable) \
        .select("vec_id", F.transform(x, lambda v: F.floor(v * 1024)).alias("vector"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    vectors = whole_vectors(table(spark, sf_dir, "embeddings"))
    queries = vectors.where("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id")
    return top_k(queries, vectors)


NEAREST_VECTORS_SQL = """
WITH whole AS (SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS v FROM embeddings
               WHERE embedding IS NOT NULL
                 AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scored AS (SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
           FROM whole q JOIN whole c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""
