"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents that go
on, with the columns they came with; the last one returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.language_id import UNDETERMINED, identify_languages, learn_languages
from tidemark.llm.packing import pack_documents
from tidemark.llm.pseudonyms import replace_personal_data
from tidemark.llm.queries import pseudonym_key, tokenizer_file
from tidemark.llm.simhash import keep_one_per_group
from tidemark.llm.substring_dedup import remove_repeated_passages
from tidemark.session import materialize
from tidemark.sources.tables import read_table


def _others(docs: DataFrame) -> Column:
    """All columns but the text, as one."""
    return F.struct(*(docs[c] for c in docs.columns if c != "text"))


def _with_text(rows: DataFrame, text: str, like: DataFrame) -> DataFrame:
    """Rows of ``_others`` in ``rest`` and a text, as documents again."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("bigint")}
    return rows.select(*(new.get(c, F.col(f"rest.{c}")).alias(c) for c in like.columns))


def known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without any language; fill in missing language labels.

    If no document has a label to learn from, all texts with letters stay, without one.
    """
    languages = learn_languages(docs)
    if not languages:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    found = identify_languages(docs.select(_others(docs).alias("rest"), "text"), languages, "rest")
    named = found.where(F.col("lang_pred") != UNDETERMINED).withColumn(
        "rest", F.col("rest").withField("lang", F.coalesce("rest.lang", "lang_pred")))
    return _with_text(named, "text", docs)


def one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_group(docs)


def own_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that repeat across documents; documents of nothing else go."""
    cut = remove_repeated_passages(docs.select(_others(docs).alias("rest"), "text"), key="rest")
    return _with_text(cut.where("n_removed = 0 or n_removed < n_words"), "kept_text", docs)


def pseudonymous(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    replaced = replace_personal_data(docs, pseudonym_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast("bigint"))


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack similar documents into sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("languages", known_languages),
    ("near duplicates", one_of_each),
    ("repeated passages", own_passages),
    ("personal data", pseudonymous),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of a warehouse folder; each is written before the next one starts."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
