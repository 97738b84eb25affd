"""Test items inside training texts, found by a positional inverted index.

The index is stored in segments.  A segment covers some megabytes of whole documents
and lists, for every term, the places where it stands; a place counts the words of the
segment from its start.  Building it moves no data between tasks, and one index serves any number
of test sets.

An item is cut into windows of consecutive words.  A window is looked up from its
rarest word: each place of that word, less its offset in the window, is a possible
start, and the lists of the other words, rarest first, must hold the places that
follow from it.  A near match needs the window's words only close together, in any order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stancegrid.llm.frames import SMALL_ROW_GROUPS, documents, stored
from stancegrid.sources.tables import read_table

WINDOW = 10
# A near match lies within this many consecutive words.
NEAR = 12
SEGMENT_BYTES = 4 * 1024 * 1024
# Test items are looked up in blocks of about this many bytes.
ITEMS_BYTES = 4 * 1024 * 1024
# Possible starts held at once.
CELLS = 1_000_000


def _folding() -> np.ndarray:
    """The byte that stands for each byte in a word, 0 for those between words: ASCII letters are folded to lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[[b for b in range(128) if not chr(b).isalnum()]] = 0
    table[ord("A") : ord("Z") + 1] += 32
    return table


FOLDED = _folding()


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in one array, and where in it each text starts, with the end of the last; null has none."""
    texts = texts.cast(pa.string()).fill_null("")
    lengths = np.diff(np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1])
    edges = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    if not edges[-1]:
        return pa.array([], pa.binary()), np.zeros(len(edges), np.int64)
    first = int(np.frombuffer(texts.buffers()[1], np.int32)[texts.offset])
    data = FOLDED[np.frombuffer(texts.buffers()[2], np.uint8)[first : first + edges[-1]]]
    inside = data != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = edges[:-1][lengths > 0]
    begins[at] = inside[at]
    starts = np.flatnonzero(begins)
    letters_before = np.concatenate([[0], np.cumsum(inside)])
    ends = np.append(letters_before[starts], letters_before[-1]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data[inside])])
    return words, np.searchsorted(starts, edges)


def positional_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """The stored index of all documents, one row per segment.

    ``doc_ids`` and ``doc_ends`` tell the documents and where their words end; ``terms``
    are the segment's different words, and ``places`` the ascending places of the
    first term, then of the next; ``list_ends`` tells where each list ends.  A null text has no words.
    """
    ids = T.ArrayType(docs.schema[doc_id].dataType)
    schema = T.StructType.fromDDL("segment string, doc_ends array<int>, terms array<binary>, list_ends array<int>, places array<int>")
    schema.add("doc_ids", ids)

    def one(column: np.ndarray | pa.Array) -> pa.Array:
        values = column if isinstance(column, pa.Array) else pa.array(column.astype(np.int32))
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch.column(1)).fill_null(0).to_numpy()
            part = (np.cumsum(sizes, dtype=np.int64) - 1) // segment_bytes
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                words, edges = words_of(batch.column(1).slice(a, b - a))
                coded = words.dictionary_encode()
                codes = coded.indices.to_numpy()
                counts = np.bincount(codes, minlength=len(coded.dictionary))
                yield pa.record_batch(
                    [
                        pa.array([uuid.uuid4().hex]),
                        one(edges[1:]),
                        one(coded.dictionary),
                        one(np.cumsum(counts)),
                        one(np.argsort(codes, kind="stable")),
                        one(pa.concat_arrays([batch.column(0).slice(a, b - a)])),
                    ],
                    schema.names,
                )

    return stored(docs.select(doc_id, text).mapInArrow(build, schema), "positions", **SMALL_ROW_GROUPS)


class Postings:
    """The lists of one segment, each place also as ``term * words + place``, which sorts them all."""

    def __init__(self, list_ends: np.ndarray, places: np.ndarray, doc_ends: np.ndarray):
        self.counts = np.diff(list_ends, prepend=0).astype(np.int64)
        self.begins = list_ends - self.counts
        self.places, self.size = places.astype(np.int64), len(places)
        self.keys = np.repeat(np.arange(len(list_ends)), self.counts) * self.size + self.places
        self.doc_ends = doc_ends

    def doc_of(self, place: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_ends, place, side="right")

    def following(self, term: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The first place of the term at or after ``place``; beyond all words if there is none."""
        at = np.searchsorted(self.keys, term * self.size + place)
        key = self.keys[np.minimum(at, self.size - 1)]
        found = (at < self.size) & (key // self.size == term) & (place < self.size)
        return np.where(found, key % self.size, self.size)

    def possible(self, windows: np.ndarray, order: np.ndarray, each: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Every window with every place of its rarest word, some at a time; ``each`` is how many starts a place will give."""
        rarest = windows[np.arange(len(windows)), order[:, 0]]
        ends = np.cumsum(self.counts[rarest]) * each
        done = 0
        while done < len(windows):
            before = ends[done - 1] if done else 0
            upto = max(done + 1, int(np.searchsorted(ends, before + CELLS, side="right")))
            counts = self.counts[rarest[done:upto]]
            which = np.repeat(np.arange(done, upto), counts)
            within = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
            yield which, self.places[self.begins[rarest[which]] + within]
            done = upto

    def rarest_first(self, windows: np.ndarray) -> np.ndarray:
        return np.argsort(self.counts[windows], axis=1, kind="stable")

    def exact(self, windows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Window, start and end of every place where the words of a window follow each other in one document."""
        length, order = windows.shape[1], self.rarest_first(windows)
        for which, place in self.possible(windows, order):
            start = place - order[which, 0]
            good = (start >= 0) & (start + length <= self.size)
            for nth in range(1, length):
                which, start = which[good], start[good]
                offset = order[which, nth]
                good = self.following(windows[which, offset], start + offset) == start + offset
            which, start = which[good], start[good]
            good = self.doc_of(start) == self.doc_of(start + length - 1)
            yield which[good], start[good], start[good] + length

    def near(self, windows: np.ndarray, span: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Window, start and end of every shortest run from a word of the window on that holds all its words.

        Runs of more than ``span`` words or across documents do not count.
        """
        order = self.rarest_first(windows)
        for which, place in self.possible(windows, order, span):
            start = np.repeat(place, span) - np.tile(np.arange(span), len(place))
            which, good = np.repeat(which, span), start >= 0
            first, end = np.full(len(start), self.size), np.zeros(len(start), np.int64)
            for nth in range(windows.shape[1]):
                which, start, first, end = which[good], start[good], first[good], end[good]
                found = self.following(windows[which, order[which, nth]], start)
                first, end = np.minimum(first, found), np.maximum(end, found + 1)
                good = end - start <= span
            good &= first == start
            which, start, end = which[good], start[good], end[good]
            good = self.doc_of(start) == self.doc_of(end - 1)
            yield which[good], start[good], end[good]


@lru_cache(maxsize=1)
def _cut_items(texts: tuple[str | None, ...], length: int) -> tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]:
    """The different words of the items, and per number of words the windows of that many: whose they are, and their words."""
    words, edges = words_of(pa.array(texts, pa.string()))
    coded = words.dictionary_encode()
    codes, sizes = coded.indices.to_numpy(), np.diff(edges)
    cut = []
    for size in np.unique(np.minimum(sizes, length)):
        if size:
            items = np.flatnonzero(sizes == size if size < length else sizes >= size)
            each = sizes[items] - size + 1
            owner = np.repeat(items, each)
            start = edges[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each)
            cut.append((owner, codes[start[:, None] + np.arange(size)]))
    return coded.dictionary, cut


def _joined(item: np.ndarray, start: np.ndarray, end: np.ndarray, doc: np.ndarray) -> list[np.ndarray]:
    """Matches of one item that overlap or touch in a document, as one."""
    order = np.lexsort((start, doc, item))
    item, start, end, doc = item[order], start[order], end[order], doc[order]
    # On one axis, with a gap between documents and between items, a match joins the last if it starts before that ends.
    shift = doc + item * (int(end.max(initial=0)) + int(doc.max(initial=0)) + 2)
    reach = np.maximum.accumulate(end + shift)
    new = np.ones(len(item), bool)
    new[1:] = (start + shift)[1:] > reach[:-1]
    last = np.append(new[1:], True)[: len(new)]
    return [item[new], start[new], (reach - shift)[last], doc[new]]


def benchmark_matches(
    index: DataFrame,
    items: DataFrame,
    item_id: str = "item_id",
    text: str = "text",
    window: int = WINDOW,
    near: int | None = NEAR,
    items_bytes: int = ITEMS_BYTES,
) -> DataFrame:
    """Every document of the index with its ``matches``: doc_id, n_words, and per match item, first, last and exact.

    ``first`` and ``last`` are word numbers in the document, from 0.  An exact match holds ``window``
    consecutive words of the item, or all of a shorter one; matches of an item
    that touch are one.  The others hold a window's words within ``near`` words in
    any order (None: these are not looked for).  Null or wordless items match
    nothing, repeated items each for themselves, and so do repeated documents.
    """
    items = items.select(F.col(item_id).alias("item"), F.col(text).alias("words"))
    total = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = int(total // items_bytes) + 1
    dealt = items.groupBy(F.pmod(F.monotonically_increasing_id(), F.lit(blocks)).alias("block"))
    # Stored, the items have a known size: usually they are one small block, which is broadcast to the segments.
    dealt = stored(dealt.agg(F.collect_list(F.struct("item", "words")).alias("items")), "test-items", **SMALL_ROW_GROUPS)
    paired = index.withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))
    paired = paired.join(dealt, "block", "left").select(*index.columns, "items")

    found = T.StructType.fromDDL("item int, first int, last int, exact boolean")
    found["item"].dataType = items.schema["item"].dataType
    schema = T.StructType([T.StructField("segment", T.StringType()), T.StructField("place", T.IntegerType())])
    schema.add("doc_id", index.schema["doc_ids"].dataType.elementType).add("n_words", T.LongType())
    schema.add("matches", T.ArrayType(found))

    def look_up(row: dict[str, pa.Array]) -> pa.RecordBatch:
        numbers = {name: row[name].to_numpy() for name in ("doc_ends", "list_ends", "places")}
        postings, hits = Postings(**numbers), []
        given = row["items"] if row["items"] is not None else pa.array([], pa.struct([("item", pa.int32()), ("words", pa.string())]))
        terms, cut = _cut_items(tuple(given.field("words").to_pylist()), window)
        codes = pc.index_in(terms, value_set=row["terms"]).fill_null(-1).to_numpy() if len(row["terms"]) else np.full(len(terms), -1)
        for owner, windows in cut:
            windows = codes[windows].astype(np.int64)
            whole = (windows >= 0).all(axis=1)
            owner, windows = owner[whole], windows[whole]
            if len(windows):
                hits += [(owner[w], a, b, True) for w, a, b in postings.exact(windows)]
                hits += [(owner[w], a, b, False) for w, a, b in postings.near(windows, near)] if near else []
        parts = []
        for exact in (True, False):
            of_kind = [h[:3] for h in hits if h[3] == exact] or [(np.zeros(0, np.int64),) * 3]
            item, start, end = map(np.concatenate, zip(*of_kind))
            item, start, end, doc = _joined(item, start, end, postings.doc_of(start))
            parts.append((doc, item, start, end, np.full(len(item), exact)))
        doc, item, start, end, exact = map(np.concatenate, zip(*parts))
        order = np.lexsort((~exact, item, start, doc))
        doc, item, start, end, exact = (column[order] for column in (doc, item, start, end, exact))
        begins = np.concatenate([[0], numbers["doc_ends"][:-1]]).astype(np.int64)
        n = len(begins)
        spans = [given.field("item").take(pa.array(item)), *(pa.array((x - begins[doc]).astype(np.int32)) for x in (start, end - 1)), pa.array(exact)]
        edges = pa.array(np.searchsorted(doc, np.arange(n + 1)).astype(np.int32))
        return pa.record_batch(
            [
                pa.array([row["segment"].as_py()] * n, pa.string()),
                pa.array(np.arange(n, dtype=np.int32)),
                row["doc_ids"],
                pa.array((numbers["doc_ends"] - begins).astype(np.int64)),
                pa.ListArray.from_arrays(edges, pa.StructArray.from_arrays(spans, found.names)),
            ],
            schema.names,
        )

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                cells = {name: batch.column(name)[i] for name in batch.schema.names}
                yield look_up({name: cell if name == "segment" else cell.values for name, cell in cells.items()})

    matched = paired.mapInArrow(match, schema)
    if blocks > 1:
        matched = matched.groupBy("segment", "place").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches")
        )
    return matched.select("doc_id", "n_words", "matches")


def words_covered(matches: Column) -> Column:
    """How many words lie in at least one of the matches."""
    start = F.struct(F.lit(-1).alias("upto"), F.lit(0).cast("long").alias("n"))

    def add(so_far: Column, match: Column) -> Column:
        new = F.greatest(F.lit(0), match["last"] - F.greatest(so_far["upto"], match["first"] - 1))
        return F.struct(F.greatest(so_far["upto"], match["last"]).alias("upto"), (so_far["n"] + new).alias("n"))

    ordered = F.array_sort(F.transform(matches, lambda m: F.struct(m["first"].alias("first"), m["last"].alias("last"))))
    return F.aggregate(ordered, start, add)["n"]


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with how many of its words are in benchmark passages, and from which items.

    ``n_near_items`` counts the items of which some ten words stand close together, in any order.
    """
    found = benchmark_matches(positional_index(documents(spark, base_dir)), read_table(spark, base_dir, "benchmark"))

    def items(exact: bool) -> Column:
        of_kind = F.filter("matches", lambda m: m["exact"] == F.lit(exact))
        return F.array_distinct(F.array_compact(F.transform(of_kind, lambda m: m["item"])))

    named = F.array_join(F.array_sort(F.transform(items(True), lambda i: i.cast("string"))), ",")
    n_hit = words_covered(F.filter("matches", lambda m: m["exact"]))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items(True)).cast("long").alias("n_items"),
        F.sha2(named, 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        F.size(items(False)).cast("long").alias("n_near_items"),
    )
