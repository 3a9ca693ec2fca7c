"""Varied subword segmentation with seeded merge dropout, and its decoding.

Pieces are merged best score first, as the model file orders them, but a keyed
hash skips some of the candidate merges, drawn anew for every occurrence of a
word.  Models that see a word often then see many segmentations of it, every
run repeats them exactly, and all of them decode to the same text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tidemark.llm.batches import CHUNK_BYTES, Memo, chunks, fields

SPACE_MARK = "▁"
#: Merges never join a word to a space behind it, so these units are independent.
UNIT = re.compile(r" *[^ ]+| +")
#: Units up to the last length are merged side by side, in classes of similar length and so many at once.
CLASSES, ROWS = (6, 8, 10, 12, 16, 32), 4096
#: Units that the library reads as one text, frequent units remembered, and occurrences in a batch that make one frequent.
TOGETHER, REMEMBERED, FREQUENT = 64, 60_000, 4
#: Odd factors that spread the ends of a span, and the draws, over 64 bits.
SPAN, MIX = (0x9E3779B1, 0x85EBCA77), 0x9E3779B97F4A7C15


class Runs:
    """Numbered runs of values, which may stand in any order.

    Each part has numbers of runs, their values one behind the other, and their lengths.
    """

    def __init__(self, n: int, *parts: tuple[np.ndarray, np.ndarray, np.ndarray], kind: type = np.int64):
        self.values = np.concatenate([np.empty(0, kind), *(values for _, values, _ in parts)]).astype(kind, copy=False)
        self.ends, self.counts, at = np.zeros(n, np.int64), np.zeros(n, np.int64), 0
        for number, values, counts in parts:
            self.ends[number], self.counts[number] = at + np.cumsum(counts), counts
            at += len(values)

    def take(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of these runs, one behind the other, and their lengths."""
        each = self.counts[number]
        return self.values[np.arange(each.sum()) + np.repeat(self.ends[number] - np.cumsum(each), each)], each

    def chosen(self, number: np.ndarray) -> Runs:
        return Runs(len(number), (np.arange(len(number)), *self.take(number)), kind=self.values.dtype)

    def text(self, i: int) -> str:
        """A run of characters."""
        run = self.values[self.ends[i] - self.counts[i]:self.ends[i]]
        return run.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


def _characters(units: list[str]) -> Runs:
    codes = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), "<u4")
    return Runs(len(units), (np.arange(len(units)), codes, np.array([len(u) for u in units], np.int64)))


class Pieces:
    """Pieces of a merge model with byte fallback."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        plain = [i for i in range(n) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {model.id_to_piece(i): -model.get_score(i) for i in plain}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in range(n) if model.is_byte(i)}
        self.byte_ids = np.array([self.bytes[b] for b in range(256)])
        # Every merge as ``left id * size + right id``, sorted, with its result; a last row stands for "none".
        # The id n stands for all characters that the model doesn't have; they are written in bytes.
        self.unknown, self.size = n, n + 1
        merges = sorted((self.ids[piece[:i]] * self.size + self.ids[piece[i:]], whole, self.scores[piece])
                        for piece, whole in self.ids.items() for i in range(1, len(piece))
                        if piece[:i] in self.ids and piece[i:] in self.ids)
        pairs, results, scores = zip(*merges, (self.size ** 2, 0, np.inf))
        self.pairs = np.array(pairs, np.int64)
        self.results, self.costs = np.array(results, np.int32), np.array(scores, np.float32)
        self.letters = np.full(0x110000, n, np.int32)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i
        # A mark in the text itself is written in bytes, or it would come back as a space.
        self.letters[ord(" ")], self.letters[ord(SPACE_MARK)] = self.letters[ord(SPACE_MARK)], n
        # The model's own library is faster without dropout.  The merges behind a piece are those of the piece alone.
        self.model = model
        self.opens = np.array([model.id_to_piece(i).startswith(SPACE_MARK) for i in range(n)])
        self._learn_steps()

    def _learn_steps(self) -> None:
        """The length of each piece and the spans of the merges that make it, as if it stood at the start of a unit."""
        pieces = [piece for piece in self.ids if len(piece) <= CLASSES[-1]]
        own = np.array([self.ids[piece] for piece in pieces])
        units = _characters([piece.replace(SPACE_MARK, " ") for piece in pieces])
        found, merged = self.merge_runs(units, 0.0, np.zeros(len(pieces), np.uint64))
        whole = np.flatnonzero((found.counts == 1) & (found.values[found.ends - 1] == own))
        self.lengths = np.zeros(self.unknown, np.int64)  # none if it never comes out of merges
        self.lengths[own[whole]] = units.counts[whole]
        self.steps = Runs(self.unknown, (own[whole], *merged.take(whole)), kind=np.uint64)

    def merge(self, unit: str, dropout: float, key: int) -> list[int]:
        """Ids of one unit.  ``key`` and the characters that a candidate merge spans decide whether it is skipped."""
        symbols = ["" if c == SPACE_MARK else SPACE_MARK if c == " " else c for c in unit]
        raw = {i: unit[i] for i, s in enumerate(symbols) if s not in self.ids}
        end = list(range(1, len(unit) + 1))  # of the symbol that starts here
        begin = list(range(len(unit)))  # of the symbol that ends just behind here
        limit = int(dropout * (1 << 32))
        scores = self.scores

        def candidate(left: int, right: int) -> tuple | None:
            piece = symbols[left] + symbols[right]
            score = scores.get(piece)
            if score is None or raw and (left in raw or right in raw):
                return None
            stop = end[right]
            drawn = (key ^ (left * SPAN[0] + stop * SPAN[1])) * MIX & 0xFFFFFFFFFFFFFFFF
            drawn = (drawn ^ drawn >> 32) * MIX & 0xFFFFFFFFFFFFFFFF
            return None if drawn >> 32 < limit else (score, left, right, stop, piece)

        agenda = [c for i in range(len(unit) - 1) if (c := candidate(i, i + 1))]
        heapify(agenda)
        while agenda:
            _, left, right, stop, piece = heappop(agenda)
            if not symbols[left] or end[left] != right or end[right] != stop or not symbols[right]:
                continue  # one of the two has been merged meanwhile
            symbols[left], symbols[right], end[left], begin[stop - 1] = piece, "", stop, left
            if left and (c := candidate(begin[left - 1], left)):
                heappush(agenda, c)
            if stop < len(unit) and (c := candidate(left, stop)):
                heappush(agenda, c)
        out, at = [], 0
        while at < len(unit):
            if at in raw:
                out += [self.bytes[b] for b in raw[at].encode("utf-8", "surrogatepass")]
            else:
                out.append(self.ids[symbols[at]])
            at = end[at]
        return out

    def merge_many(self, units: list[str], dropout: float, key: int | np.ndarray) -> Iterator[tuple[str, bytes]]:
        """Units with their ids as ``merge`` gives them, little-endian 32-bit; ``key`` is one for all or one for each."""
        keys = np.broadcast_to(np.asarray(key, np.uint64), len(units))
        ids, _ = self.merge_runs(_characters(units), dropout, keys)
        for i, unit in enumerate(units):
            yield unit, ids.values[ids.ends[i] - ids.counts[i]:ids.ends[i]].astype("<i4").tobytes()

    def merge_runs(self, units: Runs, dropout: float, keys: np.ndarray) -> tuple[Runs, Runs]:
        """Ids of all units as ``merge`` gives them and, without dropout, the spans of the merges.

        The agenda of each unit is one row of a table; every step takes the
        best candidate of all rows at once.  Long units are merged one by one.
        """
        found, made = [], []
        sizes = np.searchsorted(CLASSES, units.counts)
        for i in np.flatnonzero(sizes == len(CLASSES)).tolist():
            ids = np.array(self.merge(units.text(i), dropout, int(keys[i])), np.int64)
            found.append(([i], ids, [len(ids)]))
        for size, width in enumerate(CLASSES):
            members = np.flatnonzero(sizes == size)
            for at in range(0, len(members), ROWS):
                rows = members[at:at + ROWS]
                ids, spans = self._merge_table(*units.take(rows), width, keys[rows], int(dropout * (1 << 32)))
                found.append((rows, *ids))
                made.append((rows, *spans))
        return Runs(len(sizes), *found), Runs(len(sizes), *made, kind=np.uint64)

    def plain(self, units: Runs) -> tuple[Runs, Runs]:
        """Ids of each unit without dropout, and the spans of all merges made; none beyond the last length of CLASSES."""
        codes, short = units.values, units.counts <= CLASSES[-1]
        # A space, then characters that the library reads as they are.
        odd = ~((codes > 0x20) & (codes < 0x7F) | (codes > 0xA0) & (codes < 0x300))
        odd = np.add.reduceat(odd, units.ends - units.counts, dtype=int)
        simple = np.flatnonzero(short & (units.counts > 1) & (odd == 1))
        text = units.chosen(simple)
        # It reads many units as one text; only the first piece of a unit begins with a space.
        cuts = [0, *text.ends[TOGETHER - 1:-1:TOGETHER].tolist(), len(text.values)]
        whole = text.values.astype("<u4").tobytes().decode("utf-32-le")
        flat = self.model.encode([whole[a + 1:b] for a, b in zip(cuts, cuts[1:]) if a < b], num_threads=1)
        flat = np.fromiter(chain.from_iterable(flat), np.int64)
        first = np.flatnonzero(self.opens[flat])
        counts, lengths = np.diff(first, append=len(flat)), self.lengths[flat]
        starts = np.cumsum(lengths) - lengths  # of each piece in its unit
        starts -= np.repeat(starts[first], counts)
        spans, steps = self.steps.take(flat)
        # Moving a span moves both of its ends.
        spans += np.repeat(starts * sum(SPAN), steps).astype(np.uint64)
        made = np.diff(np.append(0, np.cumsum(steps))[np.append(first, len(flat))])
        strange = np.diff(np.append(0, np.cumsum(lengths == 0))[np.append(first, len(flat))]) > 0
        short[simple[~strange]] = False
        rest = np.flatnonzero(short)
        ids, merged = self.merge_runs(units.chosen(rest), 0.0, np.zeros(len(rest), np.uint64))
        every = np.arange(len(rest))
        return (Runs(len(short), (simple, flat, counts), (rest, *ids.take(every))),
                Runs(len(short), (simple, spans, made), (rest, *merged.take(every)), kind=np.uint64))

    def spans(self, unit: str) -> bytes:
        """The spans of all merges that could ever be candidates in a unit: those that give a piece."""
        text = unit.replace(" ", SPACE_MARK)
        ends = [(i, j) for i in range(len(text) - 1) for j in range(i + 2, len(text) + 1) if text[i:j] in self.scores]
        return _span(*np.array(ends, np.int64).reshape(-1, 2).T).tobytes()

    def _merge_table(self, codes: np.ndarray, length: np.ndarray, width: int, keys: np.ndarray,
                     limit: int) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Ids and merged spans of units given by their characters, each with the number in every unit."""
        # A symbol that joins nothing stands before and behind each unit, so that all others have two neighbours.
        inside = np.arange(width + 2) <= length[:, None]
        inside[:, 0] = False
        symbols, characters = np.full(inside.shape, self.unknown, np.int64), np.zeros(inside.shape, np.int64)
        symbols[inside], characters[inside] = self.letters[codes], codes
        spans = self._merge_rows(symbols, inside, keys, limit)
        ids, left = symbols[inside], inside.sum(axis=1)
        raw = ids == self.unknown
        if raw.any():  # these characters are written in bytes
            code = characters[inside]
            size = np.where(raw, 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF), 1)
            row = np.repeat(np.repeat(np.arange(len(left)), left), size)
            place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            ids, raw, code, size = (np.repeat(a, size) for a in (ids, raw, code, size))
            rest = code >> 6 * (size - 1 - place)
            lead = np.where(size > 1, 0xF00 >> size & 0xFF, 0)
            ids = np.where(raw, self.byte_ids[np.where(place > 0, 0x80 | rest & 0x3F, lead | rest) & 0xFF], ids)
            left = np.bincount(row, minlength=len(left))
        return (ids, left), spans

    def _merge_rows(self, symbols: np.ndarray, inside: np.ndarray, keys: np.ndarray,
                    limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Make all merges of every row in place; a merged symbol stays where its first character was.

        ``inside`` tells where symbols are left.  Without a limit the spans of
        the merges are returned, and how many each row has.
        """
        rows, wide = symbols.shape
        cells, left = symbols.reshape(-1), inside.reshape(-1)
        behind = np.arange(1, rows * wide + 1)  # the cell of the next symbol
        behind[-1] -= 1
        before = np.arange(-1, rows * wide - 1)
        costs, results = np.full((rows, wide), np.inf, np.float32), np.zeros(rows * wide, np.int64)
        flat_costs = costs.reshape(-1)
        spans = [(np.empty(0, np.int64), np.empty(0, np.uint64))]

        def span(row: np.ndarray, at: np.ndarray, end: np.ndarray) -> np.ndarray:
            first = row * wide + 1
            return _span(at - first, end - first)

        def look(row: np.ndarray, at: np.ndarray) -> None:
            """Note cost and result of joining the symbols ``at`` and the next one; infinite if they can't be."""
            after = behind[at]
            pair = cells[at] * self.size + cells[after]
            found = np.searchsorted(self.pairs, pair)
            cost = np.where(self.pairs[found] == pair, self.costs[found], np.float32(np.inf))
            if limit:
                can = np.flatnonzero(cost < np.inf)
                drawn = _skipped(keys[row[can]], span(row[can], at[can], behind[after[can]]), limit)
                cost[can[drawn]] = np.inf
            flat_costs[at], results[at] = cost, self.results[found]

        at = np.flatnonzero(left)
        look(at // wide, at)
        row = np.arange(rows)
        while len(row):
            at = row * wide + (costs if len(row) == rows else costs[row]).argmin(axis=1)
            go = flat_costs[at] < np.inf
            row, at = row[go], at[go]
            joined = behind[at]
            end = behind[joined]
            if not limit:
                spans.append((row, span(row, at, end)))
            cells[at], behind[at], before[end] = results[at], end, at
            left[joined], flat_costs[joined] = False, np.inf
            look(np.concatenate([row, row]), np.concatenate([before[at], at]))
        row, made = map(np.concatenate, zip(*spans))
        return made[np.argsort(row, kind="stable")], np.bincount(row, minlength=rows)


def _span(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    return (start * SPAN[0] + stop * SPAN[1]).astype(np.uint64)


def _skipped(keys: np.ndarray, spans: np.ndarray, limit: int) -> np.ndarray:
    drawn = (keys ^ spans) * np.uint64(MIX)
    return (drawn ^ drawn >> np.uint64(32)) * np.uint64(MIX) >> np.uint64(32) < np.uint64(limit)


@lru_cache(maxsize=2)
def _pieces(path: str) -> Pieces:
    return Pieces(path)


@lru_cache(maxsize=2)
def _spelling(path: str) -> pa.Array:
    """What each piece writes."""
    model = SentencePieceProcessor(model_file=path)
    return pa.array([bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace(SPACE_MARK, " ").encode("utf-8")
                     for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))], pa.large_binary())


def _spelled(ids: pa.Array | None, spelling: pa.Array) -> str:
    """The text behind its first space."""
    if not ids:
        return ""
    _, ends, written = spelling.take(ids).buffers()
    return written[1:np.frombuffer(ends, np.int64)[len(ids)]].to_pybytes().decode("utf-8", "surrogatepass")


@lru_cache(maxsize=2)
def _possible_spans(path: str) -> Memo:
    """The spans of all possible merges of the frequent units that this worker has met."""
    return Memo(_pieces(path).spans, REMEMBERED)


def _distinct_units(texts: list[str | None]) -> tuple[Runs, np.ndarray, np.ndarray]:
    """The different units of all texts, the number of the one at each place, and how many places each text has.

    They are the matches of UNIT: one begins at every space that doesn't follow another.
    """
    parts = [" " + text if text else "" for text in texts]
    ends = np.cumsum([0, *map(len, parts)])
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), "<u4")
    first = codes == ord(" ")
    first[1:] &= ~first[:-1]
    first[ends[ends < len(codes)]] = True
    starts = np.flatnonzero(first)
    buffers = [None, pa.py_buffer(4 * np.append(starts, len(codes))), pa.py_buffer(codes)]
    units = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode()
    number = units.indices.to_numpy().astype(np.int64)
    # The first place of each unit: numbers are given in order.
    place = np.flatnonzero(np.diff(np.maximum.accumulate(number), prepend=-1))
    size = np.diff(starts, append=len(codes))
    every = Runs(len(starts), (np.arange(len(starts)), codes, size))
    return every.chosen(place), number, np.diff(np.searchsorted(starts, ends))


def _occurrence_keys(texts: list[str | None], keys: list, seed: int, counts: np.ndarray) -> np.ndarray:
    """A key for each unit of each text, from the text, its own key and the place of the unit."""
    first = np.array([xxhash.xxh64_intdigest(f"{key}|{text}".encode("utf-8", "surrogatepass"), seed)
                      for key, text in zip(keys, texts)], np.uint64)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    mixed = (np.repeat(first, counts) + place.astype(np.uint64)) * np.uint64(MIX)
    return (mixed ^ mixed >> np.uint64(29)) * np.uint64(MIX)


def encode_texts(texts: list[str | None], path: str, dropout: float = 0.1, seed: int = 0,
                 keys: list | None = None) -> list[np.ndarray]:
    """Ids of each text; without dropout those that the model's own library gives.

    Equal texts with different ``keys`` are segmented differently.
    """
    pieces = _pieces(path)
    units, number, counts = _distinct_units(texts)
    if not len(number):
        return [np.empty(0, "<i4") for _ in texts]
    plain, merged = pieces.plain(units)
    # The plain segmentation holds wherever none of its merges is skipped; all other occurrences are merged anew.
    own, limit = _occurrence_keys(texts, keys or [None] * len(texts), seed, counts), int(dropout * (1 << 32))
    spans, each = merged.take(number)
    anew = (units.counts > CLASSES[-1])[number]
    anew[np.repeat(np.arange(len(number)), each)[_skipped(np.repeat(own, each), spans, limit)]] = True
    # But ids depend on nothing except which possible merges are skipped; frequent units are merged once for each choice.
    often = np.bincount(number[anew], minlength=len(units.counts)) >= FREQUENT
    frequent = np.flatnonzero(often & (units.counts <= CLASSES[-1]))
    possible = [_possible_spans(path)[units.text(i)] for i in frequent.tolist()]
    possible = Runs(len(units.counts), (frequent, np.frombuffer(b"".join(possible), np.uint64),
                                        np.array([len(s) // 8 for s in possible], np.int64)), kind=np.uint64)
    often = np.flatnonzero(anew & (possible.counts > 0)[number])
    spans, each = possible.take(number[often])
    drawn = np.where(_skipped(np.repeat(own[often], each), spans, limit), (spans + np.uint64(1)) * np.uint64(MIX), 0)
    sums = np.append(np.uint64(0), np.cumsum(drawn ^ drawn >> np.uint64(31), dtype=np.uint64))
    ends = np.cumsum(each)
    skipped = sums[ends] - sums[ends - each]
    order = np.lexsort((skipped, number[often]))
    often, skipped = often[order], skipped[order]
    new = np.append(True, (skipped[1:] != skipped[:-1]) | (np.diff(number[often]) != 0))[:len(often)]
    anew[often[~new]] = False
    anew = np.flatnonzero(anew)
    varied, _ = pieces.merge_runs(units.chosen(number[anew]), dropout, own[anew])
    # Each place takes the ids of its unit or of what was merged anew.
    n, source = len(units.counts), number.copy()
    source[anew] = n + np.arange(len(anew))
    source[often] = source[often[new]][np.cumsum(new) - 1]
    ids, each = Runs(n + len(anew), (np.arange(n), *plain.take(np.arange(n))),
                     (n + np.arange(len(anew)), *varied.take(np.arange(len(anew))))).take(source)
    ends = np.append(0, np.cumsum(each))[np.cumsum(np.append(0, counts))].tolist()
    ids = ids.astype("<i4")
    return [ids[start:end] for start, end in zip(ends, ends[1:])]


def encode_varied(docs: DataFrame, path: str, dropout: float = 0.1, seed: int = 0, key: str = "doc_id") -> DataFrame:
    """``key``, ``text`` and ``ids`` of every row of ``docs``.

    ``dropout`` is the share of candidate merges to skip, ``seed`` the pass
    over the corpus.  ``path`` is a model file that every worker can read.
    Null and empty texts have no ids; repeated rows come back as often; other
    columns are ignored.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=CHUNK_BYTES // 2):
            ids = encode_texts(batch.column("text").to_pylist(), path, dropout, seed, batch.column("key").to_pylist())
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=["key", "text", "ids"])

    rows = docs.select(docs[key].alias("key"), "text")
    return rows.mapInArrow(encoded, fields(rows.schema["key"], "text string, ids array<int>")
                           ).withColumnRenamed("key", key)


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with the text that its ``ids`` spell as ``decoded``; empty for no ids."""
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = _spelling(path)
        for batch in batches:
            decoded = [_spelled(row.values, spelling) for row in batch.column("ids")]
            yield batch.append_column("decoded", pa.array(decoded, pa.string()))

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(texts, fields(*encoded.schema, "decoded string"))
