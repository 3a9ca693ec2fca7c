"""Token counts, packing and varied segmentation against the tokenizer libraries."""

from __future__ import annotations

import os
import random
import time
from collections import defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemark.llm.packing import _encoder, hilbert_index, pack_documents
from tidemark.llm.segmentation import (CLASSES, UNIT, _occurrence_keys, _pieces, decode_ids, encode_texts,
                                       encode_varied)
from tidemark.llm.token_counts import count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", " ", "\n", "Hello world", "it's  don't we'LL", "a <|endoftext|> b<|endoftext|>c <|startoftext|>",
         " lead and trail ", "tab\tand\n\nlines \n x", "Ünïcode ßtraße İstanbul 中文 字 🙂🙂", "é ́x",
         "12345 3.14 $$$ ### !!", "x" * 3000, "word " * 3000, "a b   c", "\x1c a\x1cb \x85c", "ΑΣ Σ",
         "▁ mark ▁▁a", "a     b", "supercalifragilistic expialidocious", "\x00 nul"]
SCHEMA = "doc_id bigint, text string, tokens int"


def rows(spark):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def ids():
    """Ids of the library for the byte vocabulary, each text ended by id 1."""
    library = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    return [library.encode(t or "", add_special_tokens=False).ids + [1] for t in TEXTS]


def test_counts_equal_library(spark):
    library = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    got = {r.doc_id: r.n_tokens for r in count_tokens(rows(spark), f"{FOLDER}/word_bpe_49k.json").collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}


def test_ids_equal_library(ids):
    encode = _encoder(f"{FOLDER}/byte_bpe_50k.tiktoken")
    for text, want in zip(TEXTS, ids):
        assert np.frombuffer(encode(text) if text else b"", encode.dtype).tolist() == want[:-1], repr(text)


def test_endless_white_space():
    library, encode = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json"), _encoder(f"{FOLDER}/byte_bpe_50k.tiktoken")
    for space in " \n":
        text = f"a{space * 1_200_000}b <|endoftext|>"
        assert np.frombuffer(encode(text), encode.dtype).tolist() == library.encode(text, add_special_tokens=False).ids


def test_every_id_in_one_piece(spark, ids):
    pieces = pack_documents(rows(spark), f"{FOLDER}/byte_bpe_50k.tiktoken", length=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length and p.doc_tokens == len(ids[p.doc_id])
        by_doc[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for i, want in enumerate(ids):
        parts = sorted(by_doc[i])
        assert [x for _, part in parts for x in part] == want
        assert [s for s, _ in parts] == np.cumsum([0] + [len(p) for _, p in parts])[:-1].tolist()
    for parts in by_sequence.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0] + [n for _, n in parts])[:-1].tolist()
        assert sum(n for _, n in parts) <= 64


def test_hilbert_steps_are_neighbours():
    cells = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1).T
    place = hilbert_index(cells, 3)
    assert sorted(place) == list(range(512))
    assert (abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_segmentation_without_dropout_equals_library():
    model = SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    for text in TEXTS:
        if text and "▁" not in text and "\x00" not in text:
            [ids] = encode_texts([text], f"{FOLDER}/piece_bpe_32k.model", 0.0)
            assert ids.tolist() == model.encode(text), repr(text)


def test_side_by_side_merges_equal_single_ones():
    pieces, draw = _pieces(f"{FOLDER}/piece_bpe_32k.model"), random.Random(5)
    units = {u for t in TEXTS if t for u in UNIT.findall(" " + t)}
    units |= {" " + "".join(draw.choices("abcdeinrst'é中", k=draw.randint(1, CLASSES[-1] + 4))) for _ in range(2000)}
    for dropout in (0.0, 0.1, 0.5):
        got = dict(pieces.merge_many(sorted(units), dropout, 9))
        assert got.keys() == units
        for unit, ids in got.items():
            assert np.frombuffer(ids, "<i4").tolist() == pieces.merge(unit, dropout, 9), repr(unit)


@pytest.mark.parametrize("dropout", [0.1, 0.6])
def test_ids_are_those_of_merging_each_occurrence(dropout):
    path, texts = f"{FOLDER}/piece_bpe_32k.model", [*TEXTS, "frequent words are merged together " * 40, "é中 " * 9]
    units = [UNIT.findall(" " + t) if t else [] for t in texts]
    drawn = iter(_occurrence_keys(texts, list(range(len(texts))), 3, np.array(list(map(len, units)))).tolist())
    want = [[i for unit in part for i in _pieces(path).merge(unit, dropout, next(drawn))] for part in units]
    assert [ids.tolist() for ids in encode_texts(texts, path, dropout, 3, list(range(len(texts))))] == want


def test_rare_words_take_little_time():
    """Large corpora bring many words that no worker has met; the library's own time is the measure."""
    path, draw = f"{FOLDER}/piece_bpe_32k.model", random.Random(1)
    model = SentencePieceProcessor(model_file=path)

    def seconds(encode):
        # Made-up words, new ones each time.
        text = " ".join("".join(draw.choices(["th", "er", "on", "an", "re", "s", "t", "i"], k=7)) for _ in range(60_000))
        began = time.process_time()
        encode(text)
        return time.process_time() - began

    encode_texts(["warm"], path)
    own = min(seconds(lambda text: model.encode(text.split(" "), num_threads=1)) for _ in range(3))
    assert min(seconds(lambda text: encode_texts([text], path)) for _ in range(3)) < 4 * own


def test_every_occurrence_is_drawn_anew(spark):
    path = f"{FOLDER}/piece_bpe_32k.model"
    docs = spark.createDataFrame([(i, "segmentation " * 500) for i in range(4)], "doc_id int, text string")
    runs = [{r.doc_id: r.ids for r in encode_varied(docs.repartition(n), path).collect()} for n in (1, 3)]
    assert runs[0] == runs[1] and len(set(map(tuple, runs[0].values()))) == 4
    model = SentencePieceProcessor(model_file=path)
    words = "|".join(map(model.id_to_piece, runs[0][0])).split("|▁")
    assert len(set(words)) > 10


def test_varied_segmentations_are_lossless(spark):
    path = f"{FOLDER}/piece_bpe_32k.model"
    out = decode_ids(encode_varied(rows(spark), path, dropout=0.4, seed=3), path).collect()
    assert {r.doc_id: r.decoded for r in out} == {i: t or "" for i, t in enumerate(TEXTS)}
    text = "varied segmentation of ordinary words " * 3
    seen = {tuple(encode_texts([text], path, 0.3, seed)[0].tolist()) for seed in range(8)}
    assert len(seen) > 4


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    path = f"{FOLDER}/piece_bpe_32k.model"
    assert count_tokens(none, f"{FOLDER}/word_bpe_49k.json").collect() == []
    assert pack_documents(none, f"{FOLDER}/byte_bpe_50k.tiktoken").collect() == []
    assert decode_ids(encode_varied(none, path), path).collect() == []
