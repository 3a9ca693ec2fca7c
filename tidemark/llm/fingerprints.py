"""Document fingerprints by locally consistent parsing.

A text is cut into phrases by deterministic coin tossing: each symbol is
compared with its left neighbour until small labels remain, and phrases begin
at local maxima of the labels.  Whether a phrase begins somewhere depends only
on a few symbols around it, so equal passages are cut alike wherever they lie.
Phrases are named by their content and the names are parsed again, level by
level.  The fingerprint samples the set of names on the last level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tidemark.llm.batches import CHUNK_BYTES, chunks, fields

BINS = 128
#: An odd factor for each place in a phrase.
PLACES = np.random.default_rng(11).integers(0, 1 << 62, 4096, np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ (x >> np.uint64(33))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def _named(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A name for each phrase, by its symbols and their places in it."""
    place = np.arange(len(symbols)) - np.repeat(starts, np.diff(np.r_[starts, len(symbols)]))
    return _mix(np.add.reduceat(_mix(symbols + PLACES[place % len(PLACES)]) * PLACES[place % 1021], starts))


def _toss(labels: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The lowest bit in which each label differs from its left neighbour, and that bit's value."""
    left = np.r_[labels[:1], labels[:-1]]
    left[first] = ~labels[first]
    differ = labels ^ left
    lowest = np.bitwise_count((differ & (~differ + labels.dtype.type(1))) - labels.dtype.type(1))
    return (2 * lowest + ((labels >> lowest.astype(labels.dtype)) & labels.dtype.type(1)).astype(np.uint8)
            ).astype(np.uint8)


def parse_level(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of each text, and which of them begin a text."""
    # Runs of one symbol become a single symbol, so that neighbours differ.
    changes = np.r_[True, symbols[1:] != symbols[:-1]] | first
    at = np.flatnonzero(changes)
    length = np.diff(np.r_[at, len(symbols)]).astype(np.uint64)
    symbols, first = np.where(length > 1, _mix(symbols[at] + length * PLACES[1]), symbols[at]), first[at]
    labels = symbols
    for _ in range(4):  # 64 bits, then below 128, 14, 8 and 6
        labels = _toss(labels, first)
    higher = labels[1:] > labels[:-1]
    peak = np.r_[False, higher] & np.r_[~higher, True]
    starts = np.flatnonzero(peak | first)
    return _named(symbols, starts), first[starts]


def fingerprint_texts(texts: list[str | None], levels: int = 3) -> list[str]:
    """Fingerprints of texts, each from its own characters alone."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    filled = np.array([i for i, b in enumerate(raw) if b], np.int64)
    table = np.full((len(raw), BINS), np.iinfo(np.uint64).max, np.uint64)
    if len(filled):
        symbols = np.frombuffer(b"".join(raw), np.uint8).astype(np.uint64)
        first = np.zeros(len(symbols), bool)
        first[np.cumsum([0] + [len(raw[i]) for i in filled[:-1]])] = True
        for _ in range(levels):
            symbols, first = parse_level(symbols, first)
        owner = filled[np.cumsum(first) - 1]
        np.minimum.at(table, (owner, (symbols % np.uint64(BINS)).astype(np.int64)), symbols)
    # One byte for the least name of each bin; zero for an empty bin.
    sampled = np.where(table == np.iinfo(np.uint64).max, 0, 1 + (table >> np.uint64(7)) % np.uint64(255))
    return [row.tobytes().hex() for row in sampled.astype(np.uint8)]


def with_fingerprints(docs: DataFrame, columns: dict[str, str], levels: int = 3) -> DataFrame:
    """``docs`` with a fingerprint column for each text column, as ``{text: fingerprint}`` names them.

    A fingerprint is 256 hexadecimal digits and depends on the text alone.
    Null and empty texts have no phrases: all digits are zero.
    """
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, next(iter(columns)), CHUNK_BYTES // 2):
            for text, name in columns.items():
                batch = batch.append_column(name, pa.array(fingerprint_texts(batch.column(text).to_pylist(), levels)))
            yield batch

    docs = docs.drop(*columns.values())
    return docs.mapInArrow(added, fields(*docs.schema, *(StructField(name, StringType()) for name in columns.values())))


def likeness(a: Column, b: Column) -> Column:
    """Share of phrases that two texts have in common, 0 to 1, estimated from their fingerprints."""
    def counted(n: Column, pair: Column) -> Column:
        """Adds 1 for a filled bin and ``2 * BINS`` for one that agrees."""
        return n + F.when(pair["x"] == pair["y"], F.when(pair["x"] == 0, 0).otherwise(2 * BINS + 1)).otherwise(1)

    # Latin-1 reads each byte of a fingerprint as one character.
    codes = lambda c: F.transform(F.split(F.decode(F.unhex(c), "ISO-8859-1"), ""), F.ascii)
    total = F.aggregate(F.arrays_zip(codes(a).alias("x"), codes(b).alias("y")), F.lit(0), counted)
    equal, filled = F.floor(total / (2 * BINS)), total % (2 * BINS)
    # From the share of the union to the share of both texts' phrases.
    return F.when(a == b, 1.0).otherwise(2.0 * equal / (equal + filled))
