"""Best-fit packing of tokenised documents into sequences of bounded length, by hierarchical residuals.

Every document becomes the ids of a byte-level BPE vocabulary and a closing id.
A document longer than a sequence is cut into full sequences, with what is left
over at its start; only these remainders and the short documents need packing.

Packing runs in rounds.  Each round deals the pieces into groups that fit a
task, packs every group by best fit in order of falling size, and sets the
nearly full sequences aside.  The underfull ones are the items of the next
round, in which neighbouring groups merge.  A last group packs what remains,
unless so much remains that merging no longer helps, when the rounds stop.
"""

from __future__ import annotations

import base64
import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancegrid.llm.frames import documents, stored

CAPACITY = 1024
END_ID = 2
# Items packed together by one task.
GROUP_ITEMS = 50_000
# A sequence with at most this much room left takes no further items.
SLACK = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.cache
def encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary of a rank file, with the added tokens that the tokenizer's JSON file beside it names."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(path)[0] + ".json") as tokenizer:
        added = {token["content"]: token["id"] for token in json.load(tokenizer)["added_tokens"]}
    # An added token may also be in the ranks, where it can't stay.
    ranks = {token: rank for token, rank in ranks.items() if rank not in added.values()}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)


def token_pieces(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    ranks_path: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length and ids (little-endian 32-bit integers).

    ``ranks_path`` names the vocabulary's rank file; without it the one in the
    folder TOKENIZER_DIR is used.  The text of an added token gives its single id.  A null text counts as empty, whose only piece is
    the closing id.  Repeated rows give repeated pieces.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = encoding(path)
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                rows, pieces, starts, lengths, ids = [], [], [], [], []
                for row, value in enumerate(part.column(1)):
                    tokens = np.array(vocabulary.encode(value.as_py() or "", allowed_special="all"), "<u4").tobytes() + end
                    n = len(tokens) // 4
                    edges = [0, *range(n % capacity or capacity, n + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(a)
                        lengths.append(b - a)
                        ids.append(tokens[4 * a : 4 * b])
                columns = [part.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32())]
                columns += [pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema[doc_id].dataType.simpleString()
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return source.mapInArrow(cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the place in it of every item, largest items first, each into the fullest bin that takes it."""
    bins, places = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, n_bins = 0, 0  # bit r of rooms is set while some bin has room r
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            bin_ = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, bin_, n_bins = capacity, n_bins, n_bins + 1
        bins[item], places[item] = bin_, capacity - room
        if room > size:
            by_room[room - size].append(bin_)
            rooms |= 1 << (room - size)
    return bins, places


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_items: int = GROUP_ITEMS, slack: int = SLACK) -> DataFrame:
    """``pieces`` with the sequence that each goes to (``sequence_id``) and its place there (``offset``).

    ``pieces`` has a column ``length`` of 1 to ``capacity`` and is stored once,
    so it should be narrow.  Places in a sequence leave no gaps.  Columns named
    ``sequence_id``, ``offset``, ``filled`` or ``group`` are replaced.
    """
    own = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset", "filled", "group")]
    items = pieces.select(
        *own,
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        F.col("length").cast("long").alias("filled"),
    )
    items = stored(items, "pieces")

    def fit(table: pa.Table) -> pa.Table:
        # A sequence so far is one item, whatever pieces it holds.
        ids, first, member = np.unique(table["sequence_id"].to_numpy(), return_index=True, return_inverse=True)
        bins, places = best_fit(table["filled"].to_numpy()[first], capacity)
        filled = np.bincount(bins, table["filled"].to_numpy()[first]).astype(np.int64)
        name = np.empty(len(filled), np.int64)
        name[bins] = ids  # any member's id names the merged sequence
        new = {
            "sequence_id": name[bins][member],
            "offset": table["offset"].to_numpy() + places[member],
            "filled": filled[bins][member],
        }
        for column, values in new.items():
            table = table.set_column(table.column_names.index(column), column, pa.array(values))
        return table

    is_full = F.col("filled") >= capacity - slack
    done, rest, groups, before = [items.where(is_full)], items.where(~is_full), None, None
    while True:
        pieces_left, left = rest.agg(F.count(F.lit(1)), F.count_distinct("sequence_id")).first()
        if not left or left == before or groups == 1:
            break
        before, merged = left, groups
        groups = -(-pieces_left // group_items)
        if merged is None:
            group = F.pmod(F.xxhash64("sequence_id"), F.lit(groups))
        else:
            groups = min(groups, merged)
            group = F.floor(F.col("group") * groups / merged).cast("long")
        dealt = rest.withColumn("group", group)
        packed = stored(dealt.groupBy("group").applyInArrow(fit, dealt.schema), "packed")
        done.append(packed.where(is_full).drop("group"))
        rest = packed.where(~is_full)
    return functools.reduce(DataFrame.unionByName, [*done, rest.drop("group")]).drop("filled")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    return pack_tokens(documents(spark, base_dir))


def pack_tokens(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    pieces = token_pieces(docs, ranks_path=ranks_path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces)
