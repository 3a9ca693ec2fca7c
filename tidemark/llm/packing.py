"""Packing of tokenized documents into sequences, similar documents together.

Every document becomes a point: its token counts, hashed to signs, are summed
in a few dimensions.  Documents are sorted by the place of their point on a
Hilbert curve, which keeps near points near, and cut into sequences in that
order.  Spark's range sort splits the curve over the cluster; ties on it, such
as thousands of copies, are split by document key.  Only the last sequence of
each range of the curve can need padding.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from os.path import splitext

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.batches import chunks, fields
from tidemark.session import materialize

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

DIMENSIONS, BITS = 4, 12


class TextEncoder:
    """Token ids of texts, and their points."""

    def __init__(self, path: str):
        self.path = path
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: len(ranks)})
        self.dtype = np.dtype("<u2" if len(ranks) < 1 << 16 else "<u4")
        signs = np.random.default_rng(7).integers(0, 2, (len(ranks) + 1, DIMENSIONS), np.int8)
        # Tokens with the same signs are counted together: each has the number of its row in ``corners``.
        self.corner = (signs @ (1 << np.arange(DIMENSIONS))).astype(np.uint8)
        self.corners = 2 * (np.arange(1 << DIMENSIONS)[:, None] >> np.arange(DIMENSIONS) & 1) - 1

    def __call__(self, text: str) -> bytes:
        try:
            ids = self.encoding.encode(text, allowed_special="all")
        except ValueError:  # its pattern engine gives up on about a million spaces in a row
            ids = _patient_encoder(self.path).encode(text, add_special_tokens=False).ids
        # An array takes a list of small numbers several times faster than NumPy does.
        return array("H" if self.dtype.itemsize == 2 else "I", ids).tobytes()

    def point(self, ids: bytes) -> np.ndarray:
        """Sums of hashed signs, scaled so that long and short texts compare."""
        tokens = np.frombuffer(ids, self.dtype)
        return np.bincount(self.corner[tokens], minlength=len(self.corners)) @ self.corners / max(1, len(tokens)) ** 0.5


@lru_cache(maxsize=2)
def _patient_encoder(path: str) -> Tokenizer:
    """A slower encoder with the same ids, which takes any text."""
    return Tokenizer.from_file(f"{splitext(path)[0]}.json")


@lru_cache(maxsize=2)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of integer cells (one row each, ``bits`` bits per column)."""
    x = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    bit = 1 << (bits - 1)
    while bit > 1:  # undo the rotations and reflections of each finer cube
        low = bit - 1
        for i in range(len(x)):
            swap = (x[0] ^ x[i]) & low
            inside = (x[i] & bit) == 0
            x[0] = np.where(inside, x[0] ^ swap, x[0] ^ low)
            if i:
                x[i] = np.where(inside, x[i] ^ swap, x[i])
        bit >>= 1
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    parity, bit = np.zeros_like(x[0]), 1 << (bits - 1)
    while bit > 1:
        parity = np.where(x[-1] & bit, parity ^ (bit - 1), parity)
        bit >>= 1
    place = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for column in x:
            place = place << 1 | (column ^ parity) >> b & 1
    return place


def tokenized(docs: DataFrame, path: str, end_id: int, key: str) -> DataFrame:
    """``key``, place on the curve, and token ids with ``end_id`` behind them."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(path)
        end = np.array([end_id], encode.dtype).tobytes()
        for batch in chunks(batches):
            ids = [encode(t) if t else b"" for t in batch.column("text").to_pylist()]
            points = np.array([encode.point(i) for i in ids])
            cells = ((np.tanh(points / 4) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(hilbert_index(cells)), pa.array([i + end for i in ids], pa.binary())],
                names=["key", "place", "tokens"])

    rows = docs.select(docs[key].alias("key"), "text")
    return rows.mapInArrow(encoded, fields(rows.schema["key"], "place bigint, tokens binary"))


def pack_documents(docs: DataFrame, path: str, length: int = 2048, end_id: int = 1,
                   key: str = "doc_id") -> DataFrame:
    """Pieces of all documents in sequences of at most ``length`` tokens.

    Returns ``key``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence.  ``path`` is a rank file that every worker
    can read, with the same vocabulary as a .json file beside it.  Null and empty texts are the single token ``end_id``; repeated
    rows are packed as often; other columns are ignored.
    """
    # Written once: the range sort reads its input twice, to sample it and to sort it.
    rows = materialize(tokenized(docs, path, end_id, key), "packing-tokens")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = _encoder(path).dtype
        sequence, used = TaskContext.get().partitionId() << 40, 0
        for batch in chunks(batches, "tokens"):
            pieces = []
            for row, tokens in enumerate(batch.column("tokens")):
                ids = np.frombuffer(tokens.as_buffer(), dtype).astype("<u4")
                start = 0
                while start < len(ids):
                    n = min(length - used, len(ids) - start)
                    pieces.append((row, start, n, ids[start:start + n].tobytes(), len(ids), sequence, used))
                    start, used = start + n, used + n
                    if used == length:
                        sequence, used = sequence + 1, 0
            row, *rest = zip(*pieces)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(row)), *map(pa.array, rest)],
                names=["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    order = ["place", "key", F.xxhash64("tokens")]
    return (rows.repartitionByRange(*order).sortWithinPartitions(*order).select("key", "tokens")
            .mapInArrow(packed, fields(rows.schema["key"], "start bigint, length bigint, "
                                "ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"))
            .withColumnRenamed("key", key))
