r"""Conversations as marked text for training, with typed content parts.

A turn holds parts: text, images, audio and documents.  A visitor turns each
part into text; what is not text becomes a placeholder, in order, and an
attachment that says what to load there and how many tokens it expands to.  A
turn reads ``<|turn|>role``, a line break, its parts, ``<|end|>``.  Strings in texts that look
like control strings get a backslash after their first character, and one more if
they have some, so the text can be read back exactly.

Turns are formatted row by row, so a conversation of any length needs no task
for itself; in order, its turns joined are the formatted conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import chunks, fields

PART_FIELDS = {"kind": "string", "text": "string", "ref": "string", "width": "int", "height": "int",
               "seconds": "double", "pages": "int"}
PARTS = f"array<struct<{','.join(map(':'.join, PART_FIELDS.items()))}>>"
TURN, END = "<|turn|>", "<|end|>"

# What may follow the first character of a control string: those of this format and those common elsewhere.
_CONTROL = r"(?=\|[A-Za-z0-9_]+\|>|/?s>|/?INST\])"
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)


def escape(text: Column) -> Column:
    """Text without control strings, from which ``unescape`` gives the original."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"\1\2", text)


@dataclass(frozen=True)
class PartVisitor:
    """Turns each kind of part into text and the number of tokens that its placeholder stands for.

    Subclass it to render a kind differently.  Unknown kinds are documents.
    """

    patch: int = 28  #: pixels a side that become one token of an image
    tokens_a_second: float = 25.0
    tokens_a_page: int = 1024

    def text(self, part: Column) -> tuple[Column, Column]:
        return escape(F.coalesce(part["text"], F.lit(""))), F.lit(0)

    def image(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|image|>"), F.ceil(part["width"] / self.patch) * F.ceil(part["height"] / self.patch)

    def audio(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|audio|>"), F.ceil(part["seconds"] * self.tokens_a_second)

    def document(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|document|>"), part["pages"] * self.tokens_a_page

    def visit(self, part: Column) -> Column:
        """``(kind, ref, shown, tokens)`` of a part; an unknown size counts as one token."""
        shown, tokens = self.document(part)
        for kind in ("audio", "image", "text"):
            here = part["kind"] == kind
            text, n = getattr(self, kind)(part)
            shown, tokens = F.when(here, text).otherwise(shown), F.when(here, n).otherwise(tokens)
        return F.struct(F.coalesce(part["kind"], F.lit("document")).alias("kind"), part["ref"].alias("ref"),
                        shown.alias("shown"), F.coalesce(tokens, F.lit(1)).cast("bigint").alias("tokens"))


def part(**fields: Column) -> Column:
    """One part with the given fields; the others are null."""
    return F.struct(*(fields.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in PART_FIELDS.items()))


def format_turns(turns: DataFrame, parts: str = "parts", learn: str = "assistant",
                 visitor: PartVisitor = PartVisitor()) -> DataFrame:
    """Add ``formatted``, ``loss`` and ``attachments`` to each turn (``role`` and an array of parts).

    ``loss`` lists the stretches ``(start, length)`` of ``formatted``, in code
    points, that the model is to learn: the texts of the role ``learn``.
    ``attachments`` lists ``(position, kind, ref, tokens)`` of each placeholder, at
    its code point in ``formatted``.  A null role is written as an empty one, null
    parts as none.
    """
    head = F.concat(F.lit(TURN), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    seen = F.transform(F.coalesce(F.col(parts), F.array().cast(PARTS)), visitor.visit)
    rows = turns.select("*", head.alias("_head"), F.explode(F.array(seen)).alias("_seen"))
    # Each part with the position behind it; a fold over the few parts of one turn.
    placed = F.aggregate("_seen", F.struct(F.length("_head").alias("end"), F.array().cast(
        "array<struct<kind:string,ref:string,tokens:bigint,start:int,length:int>>").alias("parts")),
        lambda at, p: F.struct((at["end"] + F.length(p["shown"])).alias("end"), F.concat(at["parts"], F.array(F.struct(
            p["kind"].alias("kind"), p["ref"].alias("ref"), p["tokens"].alias("tokens"), at["end"].alias("start"),
            F.length(p["shown"]).alias("length")))).alias("parts")), lambda at: at["parts"])
    rows = rows.withColumn("_placed", placed)
    learned = F.filter("_placed", lambda p: (p["kind"] == "text") & (F.col("role") == learn))
    return rows.select(
        *turns.columns,
        F.concat("_head", F.array_join(F.transform("_seen", lambda p: p["shown"]), ""), F.lit(END)).alias("formatted"),
        F.transform(learned, lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length"))).alias("loss"),
        F.transform(F.filter("_placed", lambda p: p["kind"] != "text"), lambda p: F.struct(
            p["start"].alias("position"), p["kind"].alias("kind"), p["ref"].alias("ref"), p["tokens"].alias("tokens")
        )).alias("attachments"))


def read_turn(formatted: str, loss: list[dict]) -> tuple[str, str, str]:
    """Role, text and learned text of a formatted turn; placeholders stay as they are."""
    if not (formatted.startswith(TURN) and formatted.endswith(END)):
        raise ValueError("not a formatted turn")
    role, text = formatted[len(TURN):-len(END)].split("\n", 1)
    learned = "".join(unescape(formatted[s["start"]:s["start"] + s["length"]]) for s in loss)
    return unquote_plus(role), unescape(text), learned


def read_conversations(formatted: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Digests of each conversation, read back from the output of ``format_turns``.

    Returns ``key``, ``n_turns``, ``turns_sha256`` (over role, line break, text and
    line break of each turn), ``loss_chars`` and ``loss_sha256`` (over all learned
    text) and ``formatted_chars``.  Turns go by the columns ``order``; one
    conversation is read in one task, turn by turn, however long it is.  Null keys
    form one conversation.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, counts, hashes = None, None, None
        schema = pa.schema([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                            ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

        def done(key_type):
            values = [open_key, counts[0], hashes[0].hexdigest(), counts[1], hashes[1].hexdigest(), counts[2]]
            types = [key_type, *schema.types]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)],
                                              names=["key", *schema.names])

        for batch in chunks(batches, "formatted"):
            for own_key, text, loss in zip(*(batch.column(c).to_pylist() for c in ("key", "formatted", "loss"))):
                if counts is None or own_key != open_key:
                    if counts:
                        yield done(batch.schema.field("key").type)
                    open_key, counts, hashes = own_key, [0, 0, 0], (sha256(), sha256())
                role, said, learned = read_turn(text, loss)
                hashes[0].update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                hashes[1].update(learned.encode("utf-8", "surrogatepass"))
                counts = [counts[0] + 1, counts[1] + len(learned), counts[2] + len(text)]
        if counts:
            yield done(batch.schema.field("key").type)

    rows = formatted.select(F.col(key).alias("key"), F.struct(*order).alias("at"), "formatted", "loss")
    rows = rows.repartition("key").sortWithinPartitions("key", "at", "formatted").drop("at")
    return rows.mapInArrow(digests, fields(
        rows.schema["key"], "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
                            "formatted_chars bigint")).withColumnRenamed("key", key)
