"""Exact k-means in which every task handles only some dimensions.

Vectors are cut into blocks of columns.  For each block, tasks add up the squared
distances of their columns to the same columns of every centroid; the parts of a vector
are then added, and the least total names its cluster.  For the next round each block
computes its own columns of the new centroids.  So no task ever holds whole centroids, however many
dimensions and clusters there are.

Many vectors share a row, cut alike in every block.  The rows are stored in buckets by
block and row, so only distances, clusters and sums move between tasks, never the vectors.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancegrid.llm.frames import SMALL_ROW_GROUPS, stored
from stancegrid.llm.hard_negatives import exact_types
from stancegrid.llm.vector_search import whole_numbers
from stancegrid.sources import files, tables

DIMENSIONS = 64
CLUSTERS = 16
ROUNDS = 3
SCALE = 64
BLOCK_WIDTH = 16
CHUNK_ROWS = 4096
# A chunk has at most this many distances.
CELLS = 4_000_000


def _list(values: np.ndarray | pa.Array) -> pa.Array:
    values = values if isinstance(values, pa.Array) else pa.array(np.ascontiguousarray(values).ravel())
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def in_column_blocks(vectors: DataFrame, dimensions: int, width: int, chunk_rows: int) -> DataFrame:
    """``vectors`` (vec_id, vector) stored as ``columns`` per block and chunk of rows; block 0 keeps the ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, chunk_rows):
                part, chunk = batch.slice(at, chunk_rows), uuid.uuid4().hex
                matrix = part.column(1).flatten().to_numpy().reshape(-1, dimensions)
                for block, start in enumerate(range(0, dimensions, width)):
                    ids = part.column(0) if not block else pa.array([], pa.int64())
                    cells = [pa.array([chunk]), pa.array([block], pa.int32()), _list(pa.concat_arrays([ids]))]
                    yield pa.record_batch([*cells, _list(matrix[:, start : start + width])], ["chunk", "block", "ids", "columns"])

    spark, schema = vectors.sparkSession, "chunk string, block int, ids array<bigint>, columns array<bigint>"
    cut_up = vectors.mapInArrow(cut, schema)
    path = files.join(tables.shared_dir(spark), "stancegrid-llm", f"column-blocks-{uuid.uuid4().hex}")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files.write_bucketed(cut_up, path, ["block", "chunk"], buckets, **SMALL_ROW_GROUPS)
    return files.read_bucketed(spark, path, cut_up.schema, ["block", "chunk"], buckets)


def assign(blocks: DataFrame, centroids: DataFrame) -> DataFrame:
    """The nearest centroid of every vector, as lists per chunk: chunk, cluster and squared distance; ties go to smaller numbers."""
    slices = centroids.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("cluster", "part"))).alias("slices"))

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                slices = batch.column("slices")[i].values
                centres = slices.field("part").flatten().to_numpy().reshape(len(slices), -1)
                rows = batch.column("columns")[i].values.to_numpy().reshape(-1, centres.shape[1])
                rows, centres = exact_types(rows, centres)
                found = (rows**2).sum(axis=1)[:, None] - 2 * (rows @ centres.T) + (centres**2).sum(axis=1)
                yield pa.record_batch([batch.column("chunk").slice(i, 1), _list(found.astype(np.int64))], ["chunk", "distances"])

    def nearest(parts: pa.Table) -> pa.Table:
        lists = parts["distances"].combine_chunks()
        total = lists.flatten().to_numpy().reshape(len(lists), -1, clusters).sum(axis=0)
        best = total.argmin(axis=1)
        cells = [parts["chunk"].combine_chunks().slice(0, 1), _list(best.astype(np.int32)), _list(total[np.arange(len(total)), best])]
        return pa.table(cells, ["chunk", "cluster", "distance"])

    clusters = centroids.where("block = 0").count()
    partial = blocks.select("chunk", "block", "columns").join(slices, "block").select("chunk", "columns", "slices")
    partial = partial.mapInArrow(distances, "chunk string, distances array<bigint>")
    found = partial.groupBy("chunk").applyInArrow(nearest, "chunk string, cluster array<int>, distance array<bigint>")
    return stored(found, "assigned", **SMALL_ROW_GROUPS)


def moved(blocks: DataFrame, assigned: DataFrame, centroids: DataFrame) -> DataFrame:
    """Every centroid at the mean of its vectors, rounded down; one without vectors stays."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                clusters = batch.column("cluster")[i].values.to_numpy()
                rows = batch.column("columns")[i].values.to_numpy().reshape(len(clusters), -1)
                order = np.argsort(clusters, kind="stable")
                found, first, counts = np.unique(clusters[order], return_index=True, return_counts=True)
                sums = np.add.reduceat(rows[order], first, axis=0)
                block = pa.array([batch.column("block")[i].as_py()] * len(found), pa.int32())
                edges = pa.array(np.arange(len(found) + 1, dtype=np.int32) * rows.shape[1])
                cells = [block, pa.array(found), pa.array(counts), pa.ListArray.from_arrays(edges, pa.array(sums.ravel()))]
                yield pa.record_batch(cells, ["block", "cluster", "n", "sums"])

    numbers = F.array([F.lit(b) for b in range(centroids.where("cluster = 0").count())])
    told = assigned.select("chunk", "cluster", F.explode(numbers).alias("block"))
    sums = blocks.select("block", "chunk", "columns").join(told, ["block", "chunk"]).select("block", "columns", "cluster")
    sums = sums.mapInArrow(add, "block int, cluster int, n bigint, sums array<bigint>")
    sums = sums.select("block", "cluster", "n", F.posexplode("sums").alias("place", "value"))
    sums = sums.groupBy("block", "cluster", "place").agg(F.sum("value").alias("value"), F.sum("n").alias("n"))
    mean = F.call_function("div", F.col("value") - F.pmod("value", "n"), F.col("n"))
    means = sums.groupBy("block", "cluster").agg(F.array_sort(F.collect_list(F.struct("place", mean.alias("mean")))).alias("means"))
    both = centroids.join(means, ["block", "cluster"], "left")
    return stored(both.select("block", "cluster", F.coalesce(F.col("means.mean"), "part").alias("part")), "centroids")


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    width: int = BLOCK_WIDTH,
    seed: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Clusters of whole-number vectors (vec_id, vector): vec_id, cluster and distance of each, and the final centroids.

    The first centroids are the vectors whose ids, after the seed and a colon, have the smallest SHA-256.  In each
    round every vector joins its nearest centroid (by squared distance; ties: the smaller number), and each
    centroid moves to the mean of its vectors, rounded down.  Vectors without an id, null ones and those
    of another length take no part; repeated rows count each for themselves.  With fewer vectors than ``clusters``
    there are as many clusters as vectors.
    The centroids have a row per ``cluster`` and ``block`` of columns, with its ``part`` of the vector.
    """
    vectors = vectors.select("vec_id", "vector").where((F.size("vector") == dimensions) & F.col("vec_id").isNotNull())
    blocks = in_column_blocks(vectors, dimensions, width, max(1, min(CHUNK_ROWS, CELLS // clusters)))
    order = F.struct(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "vector")
    first = vectors.select(order.alias("order"), "vector").orderBy("order").limit(clusters)
    first = first.agg(F.array_sort(F.collect_list("order")).alias("first")).select(F.posexplode("first.vector").alias("cluster", "vector"))
    parts = [F.slice("vector", 1 + start, width).alias("part") for start in range(0, dimensions, width)]
    parts = F.array([F.struct(F.lit(block).alias("block"), part) for block, part in enumerate(parts)])
    centroids = stored(first.select("cluster", F.inline(parts)).select("block", "cluster", "part"), "centroids")
    for _ in range(rounds):
        centroids = moved(blocks, assign(blocks, centroids), centroids)
    found = assign(blocks, centroids).join(blocks.where("block = 0").select("chunk", "ids"), "chunk")
    found = found.select(F.inline(F.arrays_zip("ids", "cluster", "distance"))).withColumnRenamed("ids", "vec_id")
    return found, centroids


def clustered_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster and squared distance of every vector, with the spread of its cluster and of all, and its centroid's digest."""
    table = tables.read_table(spark, base_dir, "embeddings")
    vectors = table.select(F.col("vec_id").cast("long").alias("vec_id"), whole_numbers(F.col("embedding"), SCALE).alias("vector"))
    found, centroids = cluster_vectors(vectors)
    found = stored(found, "clustered")
    parts = centroids.groupBy("cluster").agg(F.array_sort(F.collect_list(F.struct("block", "part"))).alias("parts"))
    digest = F.sha2(F.array_join(F.flatten("parts.part").cast("array<string>"), ","), 256)
    spread = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    spread = spread.join(parts.select("cluster", digest.alias("centroid_sha256")), "cluster")
    total = spread.groupBy().agg(F.sum("cluster_inertia").alias("inertia"), F.collect_list(F.struct(*spread.columns)).alias("spread"))
    spread = total.select("inertia", F.inline("spread"))
    return found.join(spread, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
