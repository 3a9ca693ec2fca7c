"""Removal of long passages that occur more than once in a corpus.

Every ``window`` consecutive words of a document are an edge of a De Bruijn
graph over word k-mers.  Edges are not shuffled one by one: each window belongs
to its *anchor*, the k-mer of least hash inside it, and neighbouring windows
with the same anchor form one unbranched path.  Joins on the anchor then tell

* anchors seen once: none of their windows can be repeated;
* repeated anchors with a single path: the whole path is repeated;
* branching anchors: the source coordinates of one copy of each path lead back
  to the text, whose windows are compared one by one.

The result is exact, and a passage copied a million times costs one row per
copy and path instead of one per copy and word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import chunks, fields, words
from tidemark.session import materialize

#: Odd multiplier of the rolling hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RollingHash:
    """Hashes of any run of words out of one pass over the words."""

    def __init__(self, tokens: list[bytes]):
        n = len(tokens)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, n)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * _powers(BASE, n), out=self.sums[1:])
        self.shift = _powers(INVERSE, n + 1)

    def runs(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return _mix((self.sums[start + length] - self.sums[start]) * self.shift[start])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the leftmost least value among each ``width`` consecutive ones."""
    at, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        span += step
    return at


def anchored_paths(texts: list[str | None], window: int, anchor: int) -> dict[str, np.ndarray]:
    """Paths of all texts: row, start word, number of windows, anchor hash, content hash."""
    per_text = [words(t) for t in texts]
    sizes = np.array([len(w) for w in per_text], np.int64)
    ends = np.cumsum(sizes)
    tokens = [w for ws in per_text for w in ws]
    if len(tokens) < window:
        return {k: np.zeros(0, np.int64) for k in ("row", "start", "n", "node", "path")}
    rolling = RollingHash(tokens)
    grams = rolling.runs(np.arange(len(tokens) - anchor + 1), anchor)
    least = _least(grams, window - anchor + 1)
    row = np.repeat(np.arange(len(texts)), sizes)[: len(least)]
    begins = np.arange(len(least))
    whole = begins + window <= ends[row]  # the window ends inside its own text
    begins, row = begins[whole], row[whole]
    least = least[begins]
    if not len(begins):
        return {k: np.zeros(0, np.int64) for k in ("row", "start", "n", "node", "path")}
    # An anchor lies inside its text, so windows of two texts never share one.
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    n = np.diff(np.r_[first, len(begins)])
    start, at = begins[first], least[first]
    content = rolling.runs(start, n + window - 1)
    path = _mix(content + (at - start).astype(np.uint64) * np.uint64(INVERSE))
    return {"row": row[first], "start": start - (ends - sizes)[row[first]], "n": n,
            "node": grams[at].view(np.int64), "path": path.view(np.int64)}


def _paths(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = anchored_paths(batch.column("text").to_pylist(), window, anchor)
            row = pa.array(found["row"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row1").take(row), batch.column("row2").take(row),
                 pa.array(found["start"], pa.int32()), pa.array(found["n"], pa.int32()),
                 pa.array(found["node"]), pa.array(found["path"])],
                names=["row1", "row2", "start", "n", "node", "path"])

    return docs.select("row1", "row2", "text").mapInArrow(
        extract, "row1 bigint, row2 bigint, start int, n int, node bigint, path bigint")


def _window_hashes(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """One row per window of the paths listed with each text."""
    for batch in chunks(batches):
        found = {k: [] for k in ("node", "path", "copies", "step", "content")}
        for text, paths in zip(batch.column("text").to_pylist(), batch.column("paths").to_pylist()):
            rolling = RollingHash(words(text))
            n = np.array([p["n"] for p in paths])
            which = np.repeat(np.arange(len(paths)), n)
            step = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
            start = np.array([p["start"] for p in paths])[which] + step
            for k in ("node", "path", "copies"):
                found[k].append(np.array([p[k] for p in paths], np.int64)[which])
            found["step"].append(step)
            found["content"].append(rolling.runs(start, window).view(np.int64))
        yield pa.RecordBatch.from_pydict({k: np.concatenate(v) for k, v in found.items()})


def _covered(n_words: int, paths: list[dict], window: int) -> np.ndarray:
    """Which words the repeated windows of a text cover."""
    edge = np.zeros(n_words + 1, np.int64)
    for p in paths:
        start, n, single = p["start"], p["n"], p["single"]
        if single == 0:
            edge[start] += 1
            edge[start + n + window - 1] -= 1
        else:
            for step in range(n):
                if not single >> step & 1:
                    edge[start + step] += 1
                    edge[start + step + window] -= 1
    return np.cumsum(edge[:-1]) > 0


def _without(text: bytes, tokens: list[bytes], covered: np.ndarray) -> str:
    """The text without its covered words and the white space after each of them."""
    out, at, since = [], 0, 0
    for token, drop in zip(tokens, covered.tolist()):
        begin = text.index(token, at)
        if drop and since is not None:
            out.append(text[since:begin])
            since = None
        elif not drop and since is None:
            since = begin
        at = begin + len(token)
    if since is not None:
        out.append(text[since:])
    return b"".join(out).decode("utf-8", "surrogatepass")


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        kept, n_words, n_removed = [], [], []
        for text, paths in zip(batch.column("text").to_pylist(), batch.column("paths").to_pylist()):
            tokens = words(text)
            covered = _covered(len(tokens), paths or [], window)
            gone = int(covered.sum())
            kept.append(_without(text.encode("utf-8", "surrogatepass"), tokens, covered) if gone else text)
            n_words.append(len(tokens))
            n_removed.append(gone)
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), batch.column("text"), pa.array(kept, pa.string()),
             pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
            names=["key", "text", "kept_text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame, window: int = 35, anchor: int = 10,
                             key: str = "doc_id") -> DataFrame:
    """The text of each document without its repeated passages.

    A passage is any ``window`` consecutive words whose sequence also starts
    anywhere else in ``docs``, the same text included; all its copies go.
    Returns one row per input row: ``key``, ``text``, ``kept_text`` (the other
    words with the white space after them), ``n_words``, ``n_removed``.  Null
    and empty texts have no words and come back as they are; rows that are
    repeated or share a key count as separate texts; other columns are ignored.
    ``window - anchor`` may be 61 at most.
    """
    if not 0 < anchor <= window or window - anchor > 61:
        raise ValueError("anchor must be positive, at most window and at least window - 61")
    # Two hashes of key and text name a row: keys may be null or repeated.
    base = docs.select(docs[key].alias("key"), docs["text"].alias("text"),
                       F.xxhash64(docs[key], docs["text"]).alias("row1"),
                       F.xxhash64(docs["text"], F.lit(1), docs[key]).alias("row2"))
    row = ["row1", "row2"]
    paths = materialize(_paths(base, window, anchor), "passage-paths")

    # Written first: Spark can split a hot key of a join only where both sides are plain shuffles.
    nodes = materialize(
        paths.groupBy("node")
        .agg(F.count("*").alias("copies"), (F.min("path") != F.max("path")).alias("branches"))
        .where("copies > 1").drop("copies"), "passage-nodes")
    live = materialize(paths.join(nodes, "node"), "passage-anchors")

    # At a branching anchor, the coordinates of one copy of each path lead back to its text.
    branches = (live.where("branches").groupBy("node", "path")
                .agg(F.count("*").alias("copies"), F.min(F.struct(*row, "start", "n")).alias("at"))
                .select("node", "path", "copies", "at.*"))
    sources = branches.groupBy(row).agg(
        F.collect_list(F.struct("node", "path", "copies", "start", "n")).alias("paths"))
    windows = base.join(sources, row).mapInArrow(
        lambda batches: _window_hashes(batches, window),
        "node bigint, path bigint, copies bigint, step bigint, content bigint")
    single = materialize(
        windows.groupBy("node", "content")
        .agg(F.sum("copies").alias("copies"), F.min("path").alias("path"), F.min("step").alias("step"))
        .where("copies = 1")
        .groupBy("node", "path").agg(F.expr("bit_or(shiftleft(1L, int(step)))").alias("single")),
        "passage-windows")

    spans = (live.join(single, ["node", "path"], "left")
             .groupBy(row)
             .agg(F.collect_list(F.struct("start", "n", F.coalesce("single", F.lit(0)).alias("single")))
                  .alias("paths")))
    return base.join(spans, row, "left").mapInArrow(
        lambda batches: _cut(batches, window),
        fields(base.schema["key"], "text string, kept_text string, "
        "n_words bigint, n_removed bigint")).withColumnRenamed("key", key)
