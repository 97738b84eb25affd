"""Exact top-k search by inner product with the threshold algorithm.

Every dimension has a list of the vectors in order of their component.  The
search reads all lists from both ends, in steps, and scores each vector when it
first turns up.  What no list has reached yet lies, in every dimension, between
the components where its list stands, which bounds its score.  A query is done
once that bound is below its k-th best score so far.

Queries and vectors are dealt into blocks, and every pair of blocks is one task
with lists of its own; the best of each are then ranked together.  One matrix
product scores the newly found vectors for all queries that still go on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stancegrid.llm.frames import stored
from stancegrid.sources.tables import read_table

TOP = 5
SCALE = 256
QUERY_EVERY = 50
QUERY_BLOCK = 4096
VECTOR_BLOCK = 32768
# Scores computed at once.
CELLS = 4_000_000


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """The components times ``scale``, rounded down; null for vectors that are null, empty or not finite throughout."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(finite & (F.size(vector) > 0), scaled)


def best_in_block(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vector_ids: np.ndarray, top: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and score of each query's ``top`` best vectors with other ids; ties go to smaller ids."""
    n = len(vectors)
    largest = float(np.abs(queries).max()) * float(np.abs(vectors).max()) * queries.shape[1]
    exact = np.float64 if largest < 2**53 else np.int64
    queries, vectors = queries.astype(exact), vectors.astype(exact)
    lists = np.sort(vectors, axis=0)
    # The step at which a vector first turns up at either end of some list.
    found_at = np.full(n, n)
    places = np.empty(n, np.int64)
    for dimension in range(vectors.shape[1]):
        places[np.argsort(vectors[:, dimension], kind="stable")] = np.arange(n)
        np.minimum(found_at, np.minimum(places, n - 1 - places), out=found_at)
    order = np.argsort(found_at, kind="stable")
    found_at = found_at[order]

    best = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, exact)]  # query, vector, score
    kth = np.full(len(queries), -np.inf)
    going, done, depth = np.arange(len(queries)), 0, 1
    while done < n and going.size:
        reached = int(np.searchsorted(found_at, depth))
        while done < reached:
            new = order[done : done + max(1, min(reached - done, CELLS // going.size))]
            done += len(new)
            scores = queries[going] @ vectors[new].T
            scores_of_own = query_ids[going][:, None] == vector_ids[new][None, :]
            good = (scores >= kth[going][:, None]) & ~scores_of_own
            q, v = np.nonzero(good)
            best = [np.concatenate(pair) for pair in zip(best, (going[q], new[v], scores[q, v]))]
            ranked = np.lexsort((vector_ids[best[1]], -best[2], best[0]))
            best = [column[ranked] for column in best]
            starts = np.searchsorted(best[0], best[0])
            rank = np.arange(len(ranked)) - starts
            last = rank == top - 1
            kth[best[0][last]] = best[2][last]
            best = [column[rank < top] for column in best]
        low, high = lists[min(depth, n - 1)], lists[max(n - 1 - depth, 0)]
        bound = np.maximum(queries[going], 0) @ high + np.minimum(queries[going], 0) @ low
        going = going[bound >= kth[going]]
        depth *= 2
    return best[0], best[1], best[2].astype(np.int64)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    top: int = TOP,
    query_block: int = QUERY_BLOCK,
    vector_block: int = VECTOR_BLOCK,
) -> DataFrame:
    """Each query's ``top`` vectors by inner product: query_id, rank from 1, vec_id and score.

    Both tables have an integer ``vec_id`` and a ``vector`` of whole numbers.  A
    vector never answers a query with its own id; ties go to the smaller
    vec_id.  Null vectors take no part, nor do vectors of another length than
    the query's.  Repeated rows of ``queries`` count once, those of ``vectors``
    each for themselves.
    """
    kept = ["vec_id", "vector"]
    vectors = vectors.select(kept).where("vector is not null and vec_id is not null")
    queries = queries.select(kept).where("vector is not null and vec_id is not null").dropDuplicates(["vec_id"])
    n_vectors, n_queries = vectors.count(), queries.count()
    vector_blocks, query_blocks = -(-n_vectors // vector_block) or 1, -(-n_queries // query_block) or 1

    def blocks(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        # Dealt by position, as equal rows would all land in one block by value.
        dealt = df.withColumn(own, F.pmod(F.monotonically_increasing_id(), F.lit(n_own)))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))))

    left = blocks(stored(queries, "queries"), "query_block", query_blocks, "vector_block", vector_blocks)
    right = blocks(vectors, "vector_block", vector_blocks, "query_block", query_blocks)

    def matrix(table: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and components of the vectors with ``size`` components."""
        column = table["vector"].combine_chunks()
        ids, ends = table["vec_id"].to_numpy(), column.offsets.to_numpy()
        fits = np.flatnonzero(np.diff(ends) == size)
        return ids[fits], column.values.to_numpy()[ends[fits][:, None] + np.arange(size)]

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        for size in np.unique(np.diff(asked["vector"].combine_chunks().offsets.to_numpy())) if asked.num_rows else ():
            (query_ids, q), (vector_ids, v) = matrix(asked, size), matrix(held, size)
            if len(v):
                at, of, score = best_in_block(q, query_ids, v, vector_ids, top)
                found.append((query_ids[at], vector_ids[of], score))
        return pa.table([np.concatenate(c) for c in zip(*found)], ["query_id", "vec_id", "score"])

    pair = ["query_block", "vector_block"]
    found = left.groupBy(pair).cogroup(right.groupBy(pair))
    found = found.applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The highest-scoring vectors for every fiftieth id of the embeddings."""
    table = read_table(spark, base_dir, "embeddings")
    vectors = table.select(F.col("vec_id").cast("long").alias("vec_id"), whole_numbers(F.col("embedding")).alias("vector"))
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
