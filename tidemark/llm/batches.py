"""Small helpers for work on Arrow batches of documents inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import StructField, StructType

#: The white space that separates words, as a Java pattern; everything else is part of a word.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

#: Text handled at once, so that the arrays built for it stay small; a longer text is handled alone.
CHUNK_BYTES = 2_000_000


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose ``column`` holds about ``limit`` bytes."""
    for batch in batches:
        start = size = 0
        for i, n in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
            size += n or 0
            if size >= limit:
                yield batch.slice(start, i + 1 - start)
                start, size = i + 1, 0
        if start < batch.num_rows:
            yield batch.slice(start)


def fields(*parts: StructField | str) -> StructType:
    """A schema of given fields, whatever their names and types, and of others in DDL."""
    return StructType([f for part in parts for f in ([part] if isinstance(part, StructField) else StructType.fromDDL(part))])


def words(text: str | None) -> list[bytes]:
    """UTF-8 words of a text; ``bytes.split`` splits at exactly the characters of SPACE."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


class Memo(dict):
    """Remembers ``make(key)``; forgets everything when it holds ``limit`` keys."""

    def __init__(self, make: Callable, limit: int = 400_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value

