"""SentencePiece encoding that keeps every piece's place in the original text, and decoding.

A SentencePiece model first normalises a text: at every position the longest
prefix found in its compiled character map is replaced, spaces become U+2581,
and one is put in front.  ``Normaliser`` does the same and records for every
normalised byte where it came from, so each piece of the encoding is projected
back to a span of bytes in the original text.  The spans follow each other
without gaps from the first byte to the last.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from stancegrid.llm.frames import documents

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
# Documents encoded together.
AT_ONCE = 200


class Normaliser:
    """Longest-prefix normalisation through a model's compiled character map, with the source of every byte.

    The map starts with the byte size of a double-array trie, followed by the
    trie's 32-bit units and by the replacements, each ended by a zero byte.
    """

    def __init__(self, spec: sentencepiece_model_pb2.NormalizerSpec):
        compiled = spec.precompiled_charsmap
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size :]
        self.squeeze, self.prefix = spec.remove_extra_whitespaces, spec.add_dummy_prefix

    def replaced(self, source: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest prefix of ``source[at:]`` in the map."""
        if not self.units:
            return None
        found, node = None, self._child(self.units[0])
        for end in range(at, len(source)):
            node ^= source[end]
            unit = self.units[node] if node < len(self.units) else 0
            if unit & 0x800000FF != source[end]:
                break
            node ^= self._child(unit)
            if unit >> 8 & 1:
                found = end + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        length, start = found
        return length, self.replacements[start : self.replacements.index(b"\0", start)]

    @staticmethod
    def _child(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def __call__(self, text: str) -> tuple[bytes, list[int]]:
        """The normalised text and, for each of its bytes and its end, the byte of ``text`` it starts from."""
        source, at = text.encode(), 0
        out, origins = bytearray(), []
        spaced = self.squeeze  # a further space is dropped
        for_space = SPACE.encode()
        while at < len(source):
            found = self.replaced(source, at)
            if found:
                length, new = found
                starts = [at] * len(new)
            else:
                lead = source[at]
                length = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                new, starts = source[at : at + length], range(at, at + length)
            for byte, start in zip(new, starts):
                if byte != 0x20:
                    out.append(byte)
                    origins.append(start)
                elif not spaced:
                    out += for_space
                    origins += [start] * 3
                spaced = self.squeeze and byte == 0x20
            at += length
        if self.squeeze:
            while out.endswith(for_space):
                del out[-3:], origins[-3:]
        if self.prefix and out:
            out[:0] = for_space
            origins[:0] = [0] * 3
        return bytes(out), [*origins, len(source)]


class PieceEncoder:
    """Encodes texts with one model and projects the pieces to the original text."""

    def __init__(self, path: str):
        self.processor = SentencePieceProcessor(model_file=path)
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(self.processor.serialized_model_proto())
        spec = model.normalizer_spec
        self.normalise = Normaliser(spec)
        # Where normalisation changes nothing but spaces, a piece always stands for as many bytes.
        self.only_spaces = (
            not spec.precompiled_charsmap
            and spec.add_dummy_prefix
            and not spec.remove_extra_whitespaces
            and model.trainer_spec.byte_fallback
        )
        sizes = [len(piece.piece.replace(SPACE, " ").encode()) for piece in model.pieces]
        self.sizes = np.array([1 if self.processor.is_byte(i) else n for i, n in enumerate(sizes)], np.int32)

    def projected(self, text: str) -> np.ndarray:
        """The byte of the text at which each of its pieces ends, through the normalised text."""
        pieces = self.processor.encode(text, out_type=str)
        is_byte = (self.processor.is_byte(self.processor.piece_to_id(piece)) for piece in pieces)
        sizes = [1 if byte else len(piece.encode()) for byte, piece in zip(is_byte, pieces)]
        origins = np.array(self.normalise(text)[1], np.int32)
        ends = origins[np.cumsum(sizes, dtype=np.int64)] if pieces else np.zeros(0, np.int32)
        ends[-1:] = origins[-1]
        return ends

    def __call__(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ids of each text and the byte of the text at which each piece ends."""
        found = []
        for text, ids in zip(texts, self.processor.encode(texts, num_threads=1)):
            ids = np.array(ids, np.int32)
            if self.only_spaces and SPACE not in text:
                # The space in front is not part of the text.
                found.append((ids, np.cumsum(self.sizes[ids], dtype=np.int32) - 1))
            else:
                found.append((ids, self.projected(text)))
        return found


@functools.cache
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def model_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *arrays])))


def encode_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str | None = None) -> DataFrame:
    """Every document's doc_id, its piece ``ids``, and ``ends``, the byte of the text after each piece.

    Piece i covers the bytes from the end of the piece before it to its own.
    ``path`` names the model file; without it the one in TOKENIZER_DIR is used.  A
    null text counts as empty and has no pieces; repeated rows give repeated rows.
    """
    path = model_path(path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(path)
        for batch in batches:
            for begin in range(0, batch.num_rows, AT_ONCE):  # the ids of a whole batch would take much memory
                part = batch.slice(begin, AT_ONCE)
                found = encoder([text or "" for text in part.column(1).to_pylist()])
                columns = [part.column(0), _lists([f[0] for f in found]), _lists([f[1] for f in found])]
                yield pa.record_batch(columns, ["doc_id", "ids", "ends"])

    kind = docs.schema[doc_id].dataType.simpleString()
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return source.mapInArrow(encode, f"doc_id {kind}, ids array<int>, ends array<int>")


def decode_pieces(ids: Column, path: str | None = None) -> Column:
    """The text of each list of piece ids; a null list gives an empty text."""
    path = model_path(path)

    def decode(lists: pa.Array) -> pa.Array:
        processor = piece_encoder(path).processor
        return pa.array([processor.decode(i.as_py() or []) for i in lists], pa.string())

    return F.arrow_udf(decode, "string")(ids)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of every document's piece ids, the bytes its spans cover, and a digest of the decoded text."""
    return encode_documents(documents(spark, base_dir)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode_pieces(F.col("ids")), 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).cast("long").alias("n_bytes"),
    )
