"""Token counts of whole documents, most of them without running a merge.

When a vocabulary is loaded, every string in it is encoded alone, which proves
which of them come out as a single token.  A pre-token among those counts as
one; only the rest is merged.  Words between white space are independent of
each other in a vocabulary that drops white space, so each distinct word is
counted once and remembered.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tidemark.llm.batches import Memo, chunks, fields, words


class WordCounter:
    """Counts the tokens of single words as the tokenizer file gives them."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        if self.tokenizer.encode("a b", add_special_tokens=False).ids != [
                i for w in "ab" for i in self.tokenizer.encode(w, add_special_tokens=False).ids]:
            raise ValueError(f"{path} does not drop white space, so words can't be counted one by one")
        suffix = self.tokenizer.model.end_of_word_suffix or ""
        merge = self.tokenizer.model.tokenize
        names = (t[: len(t) - len(suffix)] for t in self.tokenizer.get_vocab() if t.endswith(suffix))
        self.whole = frozenset(n for n in names if n and n not in self.special and len(merge(n)) == 1)

    def __call__(self, word: bytes) -> int:
        text = word.decode("utf-8", "surrogatepass")
        if any(s in text for s in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))
        return sum(1 if p in self.whole else len(self.tokenizer.model.tokenize(p)) for p, _ in parts)


@lru_cache(maxsize=2)
def _counts(path: str) -> Memo:
    return Memo(WordCounter(path))


def count_tokens(docs: DataFrame, path: str, key: str = "doc_id") -> DataFrame:
    """``key``, ``text`` and ``n_tokens`` of every row of ``docs``.

    Counts are those of the tokenizer file at ``path``, which every worker can
    read, without added special tokens; special strings inside texts count as
    the library counts them.  Null and empty texts have no tokens; repeated
    rows come back as often; other columns are ignored.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counts(path).__getitem__
        for batch in chunks(batches):
            n = [sum(map(count, words(t))) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(n, pa.int64())],
                                             names=["key", "text", "n_tokens"])

    rows = docs.select(docs[key].alias("key"), "text")
    return rows.mapInArrow(counted, fields(rows.schema["key"], "text string, n_tokens bigint")
                           ).withColumnRenamed("key", key)
