"""Exact search for the highest-scoring vectors by distributed histogram selection.

Every query is scored against every other vector, in blocks of both.  A first
round counts the scores of each query in equal ranges; the range in which its
k-th highest score lies is divided again, round by round, until that score is
known exactly.  A last round returns the vectors that reach it.  Scores are
worked out anew in each round instead of being stored, so that what is moved
and kept grows with the number of vectors, not of pairs.

A block counts only ranges down to its own k-th highest score, and returns at
most k vectors a query: more of them cannot be among the k best.  Equal scores
are ordered by vec_id, a null one last.

Defined results: see ``whole_vectors`` for vectors that take no part; a query
never meets its own row, but meets other rows with the same vec_id; with fewer
than k other vectors all are returned; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import keep, read_corpus, send_code
from tidemark.llm.vectors import whole_vectors

send_code(__name__)

NEIGHBOURS = 20
QUERY_EVERY = 20
RANGES = 1024
# Vectors in a block; the blocks of one pair are all that a task holds.
QUERY_BLOCK = 8192
OTHER_BLOCK = 16384
# Below that size there are still this many blocks, to keep all cores busy.
LEAST_BLOCKS = 12
SCORES_AT_ONCE = 2_000_000

_COUNTS = pa.schema([("query", pa.int64()), ("range", pa.int32()), ("n", pa.int64()), ("low", pa.int64()),
                     ("missing", pa.int64())])
_FOUND = pa.schema([("query", pa.int64()), ("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _matrix(column: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(kind)


def _scores(queries: pa.Table, others: pa.Table, largest: int):
    """(slice of the queries, its scores against ``others``), a few queries at a time.

    Scores never exceed ``largest``, nor do their partial sums, so floating
    point is exact wherever it holds all whole numbers up to twice that.
    """
    kind = np.dtype("f4" if largest < 2**22 else "f8" if largest < 2**51 else "i8")
    a, b = _matrix(queries["x"], kind), _matrix(others["x"], kind).T
    _, own, there = np.intersect1d(queries["row"], others["row"], return_indices=True)
    order = np.argsort(own)
    own, there = own[order], there[order]
    step = max(1, SCORES_AT_ONCE // max(1, len(others)))
    for at in range(0, len(queries), step):
        scores = a[at:at + step] @ b
        i, j = np.searchsorted(own, [at, at + step])
        scores[own[i:j] - at, there[i:j]] = -largest - 1  # below every range
        yield slice(at, at + step), scores


def _count(queries: pa.Table, others: pa.Table, largest: int, span: int) -> pa.Table:
    """How many scores lie in each part of the ``span`` from a query's ``low`` on, highest parts only."""
    width = span // RANGES
    out = []
    rows, lows, missing = (queries[c].to_numpy() for c in ("row", "low", "missing"))
    for part, scores in _scores(queries, others, largest):
        scores -= lows[part, None].astype(scores.dtype)
        q, c = np.nonzero((scores >= 0) & (scores < span))
        counts = np.bincount(q * RANGES + scores[q, c].astype(np.int64) // width, minlength=len(scores) * RANGES)
        counts = counts.reshape(-1, RANGES)[:, ::-1]
        above = counts.cumsum(axis=1) - counts
        q, r = np.nonzero((counts > 0) & (above < missing[part, None]))
        out.append((rows[part][q], RANGES - 1 - r, counts[q, r], lows[part][q], missing[part][q]))
    return pa.table([np.concatenate(c) for c in zip(*out)], schema=_COUNTS)


def _reach(queries: pa.Table, others: pa.Table, largest: int, k: int) -> pa.Table:
    """The vectors that reach a query's ``low``, at most its ``k`` best of this block."""
    out = []
    rows, query_ids, lows = (queries[c].to_numpy() for c in ("row", "vec_id", "low"))
    # Places in the order of ids, nulls last, stand for the ids when ties are broken.
    by_id = others.append_column("at", pa.array(np.arange(len(others)))).sort_by("vec_id")["at"].to_numpy()
    turn = np.empty(len(others), np.int64)
    turn[by_id] = np.arange(len(others))
    for part, scores in _scores(queries, others, largest):
        q, c = np.nonzero(scores >= lows[part, None])
        score = scores[q, c].astype(np.int64)
        order = np.lexsort((turn[c], -score, q))
        q, c, score = q[order], c[order], score[order]
        best = np.arange(len(q)) - np.searchsorted(q, q) < k
        out.append((rows[part][q[best]], query_ids[part][q[best]], c[best], score[best]))
    q, ids, c, score = (np.concatenate(x) for x in zip(*out))
    return pa.table([q, ids, others["vec_id"].take(pa.array(c)), score], schema=_FOUND)


def _in_blocks(queries: DataFrame, others: DataFrame, query_blocks: int, other_blocks: int, work, schema: str) -> DataFrame:
    """``work`` on every pair of a block of queries and a block of others."""
    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = queries.withColumn("qb", block(query_blocks)).withColumn("ob", every(other_blocks))
    right = others.select(*[F.col(c).alias(c) for c in others.columns], block(other_blocks).alias("ob"),
                          every(query_blocks).alias("qb"))
    return left.groupBy("qb", "ob").cogroup(right.groupBy("qb", "ob")).applyInArrow(work, schema)


def top_scores(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` highest inner products of each query with other vectors.

    ``vectors`` comes from ``whole_vectors``; ``is_query`` selects the queries.
    """
    count, wanted, largest = vectors.agg(
        F.count("*"), F.count_if(is_query),
        F.max(F.aggregate("x", F.lit(0).cast("long"), lambda s, v: s + v.cast("long") * v))).first()
    largest = largest or 0
    blocks = -(-wanted // QUERY_BLOCK) or 1, max(LEAST_BLOCKS, -(-count // OTHER_BLOCK))

    def counts(span: int):
        def work(queries: pa.Table, others: pa.Table) -> pa.Table:
            if not len(queries) or not len(others):
                return _COUNTS.empty_table()
            return _count(queries, others, largest, span)
        return work

    def reach(queries: pa.Table, others: pa.Table) -> pa.Table:
        if not len(queries) or not len(others):
            return _FOUND.empty_table()
        return _reach(queries, others, largest, k)

    queries = vectors.where(is_query)
    # low: the k-th highest score is at least this; missing: how many of the k lie below what is counted so far.
    state = queries.select(F.col("row").alias("query"), F.lit(-largest).cast("long").alias("low"),
                           F.lit(k).cast("long").alias("missing"))
    highest_first = Window.partitionBy("query").orderBy(F.desc("range"))
    span = 1  # a power of RANGES, so that ranges divide evenly down to single scores
    while span < 2 * largest + 1:
        span *= RANGES
    while span > 1:
        width = span // RANGES
        counted = _in_blocks(queries.join(state, F.col("row") == F.col("query")).drop("query"), vectors, *blocks,
                             counts(span), "query long, range int, n long, low long, missing long")
        within = (counted.groupBy("query", "range", "low", "missing").agg(F.sum("n").alias("n"))
                  .withColumn("above", F.sum("n").over(highest_first) - F.col("n"))
                  .where((F.col("above") < F.col("missing")) & (F.col("above") + F.col("n") >= F.col("missing")))
                  .select("query", (F.col("low") + F.col("range") * F.lit(width)).alias("new_low"),
                          (F.col("missing") - F.col("above")).alias("new_missing")))
        # A query with fewer than k scores has no k-th; it keeps the lowest bound.
        state = keep(state.join(within, "query", "left").select(
            "query", F.coalesce("new_low", "low").alias("low"), F.coalesce("new_missing", "missing").alias("missing")),
            "kth-scores")
        span = width
    found = _in_blocks(queries.join(state, F.col("row") == F.col("query")).drop("query", "missing"), vectors, *blocks,
                       reach, "query long, query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every vector whose id is divisible by 20."""
    vectors = whole_vectors(read_corpus(spark, tables_dir, "embeddings"))
    return top_scores(vectors, F.col("vec_id") % QUERY_EVERY == 0)
