"""Hard negatives: vectors of another label that score nearly as high as an anchor's positives.

Candidates are ordered along a Hilbert curve, which keeps near vectors together, and
stored as Parquet rows of one block each.  A block's zone map, the least and
greatest value of every dimension, bounds the score of all its vectors: each
component of the anchor is multiplied by whichever end gives less, or more.  An anchor
reads only the blocks whose bounds reach into one of its score windows.  The bounds
drop nothing that counts, so results are exact; how many blocks they spare depends on
how well the vectors cluster.

Anchors are dealt into parts and compared with one block at a time, so memory is bounded,
and a label or vector that many rows share only fills more blocks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancegrid.llm.frames import SMALL_ROW_GROUPS, stored

POSITIVES = 5
NEGATIVES = 3
# A negative scores between these parts of its positive's score, in percent.
LEAST_PERCENT = 50
MOST_PERCENT = 95

BLOCK_ROWS = 4096
ANCHOR_ROWS = 512
# Zone maps compared with a part of the anchors at once.
ZONES = 1024
# Steps along each dimension of the curve, as a power of two.
CURVE_BITS = 4
ANY_SCORE = 2**62


def hilbert_keys(points: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """The place of every point on the Hilbert curve, as rows of bytes that sort in its order.

    Coordinates are whole numbers below ``2 ** bits``.  From the coarsest bit down, the
    cube that a point lies in tells how the curve is turned inside it; undoing these
    turns leaves the Gray code of the place.
    """
    axes = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for axis in axes:
            mirrored = (axis >> bit & 1).astype(bool)
            swap = np.where(mirrored, 0, (axes[0] ^ axis) & finer)
            axes[0] ^= np.where(mirrored, finer, swap)
            axis ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turn = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= turn
    digits = [axes >> bit & 1 for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(digits).astype(np.uint8), axis=0).T


def _matrix(values: pa.Array, rows: int) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False).reshape(rows, -1)


def exact_types(*matrices: np.ndarray) -> list[np.ndarray]:
    """The matrices in the faster type whose products are exact for them."""
    largest = np.prod([float(np.abs(m).max(initial=0)) for m in matrices]) * matrices[0].shape[1]
    return [m.astype(np.float64 if largest < 2**53 else np.int64) for m in matrices]


def _even(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The rows of the batches in tables of ``rows`` rows, the last one perhaps with fewer."""
    held = None
    for batch in batches:
        batch = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, batch]) if held else batch
        while held.num_rows >= rows:
            yield held.slice(0, rows)
            held = held.slice(rows)
    if held:
        yield held


def in_blocks(vectors: DataFrame, rows: int, extra: tuple[str, ...] = ()) -> DataFrame:
    """``vectors`` (vec_id, label, vector) as stored blocks of up to ``rows`` neighbours, each with its zone map.

    All vectors have the same length.  ``extra`` names further array columns, which are laid end to end like the vectors.
    """
    ends = vectors.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    low, high = (float(e or 0) for e in ends)

    def curve(column: pa.Array) -> pa.Array:
        points = (_matrix(column.flatten(), len(column)) - low) * (2**CURVE_BITS / (high - low + 1))
        return pa.array([key.tobytes() for key in hilbert_keys(points)], pa.binary())

    lists = ["vector", *extra]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _even(batches, rows):
            # By id, so that the first of several best scores has the smallest.
            part = part.sort_by("vec_id")
            columns = {name: pa.concat_arrays(part[name].chunks) for name in part.column_names}
            matrix, labels = _matrix(columns["vector"].flatten(), part.num_rows), columns["label"].to_numpy()
            cells = [columns["vec_id"], columns["label"], *(columns[name].flatten() for name in lists)]
            cells += [pa.array(matrix.min(axis=0)), pa.array(matrix.max(axis=0))]
            cells = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in cells]
            ends = [pa.array([labels.min()], pa.int32()), pa.array([labels.max()], pa.int32())]
            names = ["vec_id", "label", *lists, "low", "high", "first_label", "last_label", "block"]
            yield pa.record_batch([*cells, *ends, pa.array([uuid.uuid4().hex])], names)

    flat = "".join(f"{name} array<bigint>, " for name in lists)
    schema = (
        f"vec_id array<bigint>, label array<int>, {flat}low array<bigint>, high array<bigint>, "
        "first_label int, last_label int, block string"
    )
    whole = [F.col(name).cast("array<bigint>") for name in lists]
    placed = vectors.select("vec_id", "label", *whole, F.arrow_udf(curve, "binary")("vector").alias("curve"))
    # The id spreads copies of one vector, which would otherwise all go to one task.
    ordered = placed.orderBy("label", "curve", "vec_id").drop("curve")
    return stored(ordered.mapInArrow(pack, schema), "zoned-blocks", **SMALL_ROW_GROUPS)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Array | str]]:
    """The cells of every row by column name, lists as arrays."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            yield {name: c.values if isinstance(c, pa.ListScalar) else c.as_py() for name, c in row.items()}


def _anchors_of(row: dict[str, pa.Array]) -> tuple[np.ndarray, ...]:
    """Ids, labels, vectors and both ends of the windows."""
    ids = row["vec_id"].to_numpy()
    return ids, row["label"].to_numpy(), *(_matrix(row[name], len(ids)) for name in ("vector", "least", "most"))


def block_reads(anchors: DataFrame, blocks: DataFrame, same_label: bool) -> DataFrame:
    """The blocks that anchors must read, stored: ``part`` (a block of anchors), ``block`` and ``readers``, which anchors of the part.

    A block is read if its bounds reach into one of an anchor's windows and it may hold the anchor's own label, or another one.
    """
    columns = ["block", "low", "high", "first_label", "last_label"]
    groups = -(-blocks.count() // ZONES) or 1
    zones = blocks.select(*columns).groupBy(F.pmod(F.monotonically_increasing_id(), F.lit(groups)).alias("zone_group"))
    zones = stored(zones.agg(F.collect_list(F.struct(*columns)).alias("zones")), "zone-maps", **SMALL_ROW_GROUPS)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _cells(batches):
            _, labels, vectors, least, most = _anchors_of(row)
            known = row["zones"]
            ends = [_matrix(known.field(name).flatten(), len(known)) for name in ("low", "high")]
            vectors, ends = exact_types(vectors, np.concatenate(ends))
            low, high = np.split(ends, 2)
            up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
            lowest, highest = up @ low.T + down @ high.T, up @ high.T + down @ low.T
            reached = np.zeros(lowest.shape, bool)
            for window in range(least.shape[1]):
                wanted = least[:, window] <= most[:, window]
                reached |= wanted[:, None] & (highest >= least[:, window, None]) & (lowest <= most[:, window, None])
            first, last = (known.field(name).to_numpy() for name in ("first_label", "last_label"))
            own = labels[:, None]
            reached &= (first <= own) & (own <= last) if same_label else (first != own) | (own != last)
            needed = np.flatnonzero(reached.any(axis=0))
            readers = [np.flatnonzero(reached[:, block]).astype(np.int32) for block in needed]
            names = known.field("block").take(pa.array(needed))
            part = pa.array([row["part"]] * len(needed), pa.string())
            yield pa.record_batch([part, names, pa.array(readers, pa.list_(pa.int32()))], ["part", "block", "readers"])

    parts = anchors.select(F.col("block").alias("part"), "vec_id", "label", "vector", "least", "most")
    paired = parts.withColumn("zone_group", F.explode(F.expr(f"sequence(0L, {groups - 1}L)"))).join(zones, "zone_group")
    return stored(paired.drop("zone_group").mapInArrow(choose, "part string, block string, readers array<int>"), "block-reads")


def best_in_windows(anchors: DataFrame, blocks: DataFrame, same_label: bool, top: int) -> DataFrame:
    """Per anchor and score window the ``top`` vectors of its own label, or of all others: anchor_id, window, rank, vec_id and score.

    ``anchors`` come from ``in_blocks`` with the ends of their windows in ``least`` and ``most``.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _cells(batches):
            ids, labels, vectors, least, most = (x[row["readers"].to_numpy()] for x in _anchors_of(row))
            held_ids, held_labels = row["held_id"].to_numpy(), row["held_label"].to_numpy()
            mine, held = exact_types(vectors, _matrix(row["held"], len(held_ids)))
            scores = mine @ held.T
            allowed = ((labels[:, None] == held_labels) == same_label) & (ids[:, None] != held_ids)
            found, none = [(np.zeros(0, np.int64),) * 4], np.iinfo(np.int64).min
            for window in range(least.shape[1]):
                inside = allowed & (scores >= least[:, window, None]) & (scores <= most[:, window, None])
                open_ = np.flatnonzero(inside.any(axis=1))
                left = np.where(inside[open_], scores[open_], none)
                for _ in range(min(top, len(held_ids))):
                    best = left.argmax(axis=1)
                    good = left[np.arange(len(open_)), best] > none
                    open_, left, best = open_[good], left[good], best[good]
                    found.append((ids[open_], np.full(len(open_), window), held_ids[best], scores[open_, best].astype(np.int64)))
                    left[np.arange(len(open_)), best] = none
            columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
            yield pa.record_batch(columns, ["anchor_id", "window", "vec_id", "score"])

    parts = anchors.select(F.col("block").alias("part"), "vec_id", "label", "vector", "least", "most")
    held = blocks.select("block", F.col("vec_id").alias("held_id"), F.col("label").alias("held_label"), F.col("vector").alias("held"))
    found = block_reads(anchors, blocks, same_label).join(parts, "part").join(held, "block").drop("part", "block")
    found = found.mapInArrow(search, "anchor_id bigint, window bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    most_percent: int = MOST_PERCENT,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score, for tables of vec_id, label and vector.

    An anchor's positives are the ``positives`` vectors of its label with the highest
    inner product.  Each gets the ``negatives`` best vectors of other labels among those that
    score from ``least_percent`` to ``most_percent`` of the positive.  Ties go to
    smaller ids, and a vector never answers its own id.  Rows with a null take no part,
    repeated anchors count once and repeated vectors each for themselves.
    Missing components of shorter vectors count as 0.
    """
    kept = ["vec_id", F.col("label").cast("int").alias("label"), "vector"]
    vectors, anchors = (df.select(*kept).dropna() for df in (vectors, anchors))
    longest = [df.agg(F.max(F.size("vector"))).first()[0] or 1 for df in (vectors, anchors)]
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(max(longest)) - F.size("vector")))
    vectors, anchors = (df.withColumn("vector", filled) for df in (vectors, anchors))

    blocks = in_blocks(vectors, block_rows)
    anchors = anchors.dropDuplicates(["vec_id"])
    everything = {"least": F.array(F.lit(-ANY_SCORE)), "most": F.array(F.lit(ANY_SCORE))}
    asked = in_blocks(anchors.withColumns(everything), ANCHOR_ROWS, ("least", "most"))
    best = best_in_windows(asked, blocks, True, positives).select("anchor_id", "vec_id", "score", "rank")
    best = stored(best, "positives")

    def percent(score: Column, part: int) -> Column:
        """``part`` percent of a score, rounded down."""
        return F.call_function("div", score * part - F.pmod(score * part, F.lit(100)), F.lit(100))

    # Every anchor gets as many windows as positives were asked for; those it has no positive for are empty.
    scores = F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"])
    scores = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(scores.alias("scores"))
    lacking = F.lit(positives) - F.size("scores")
    least = F.concat(F.transform("scores", lambda s: -percent(-s, least_percent)), F.array_repeat(F.lit(1), lacking))
    most = F.concat(F.transform("scores", lambda s: percent(s, most_percent)), F.array_repeat(F.lit(0), lacking))
    asked = anchors.join(scores, "vec_id").withColumns({"least": least, "most": most})
    found = best_in_windows(in_blocks(asked, ANCHOR_ROWS, ("least", "most")), blocks, False, negatives)
    of = best.select(
        "anchor_id",
        (F.col("rank") - 1).cast("long").alias("window"),
        F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
    )
    return found.join(of, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
