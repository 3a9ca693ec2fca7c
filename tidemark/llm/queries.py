"""The text operators applied to the tables of a warehouse folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import SPACE
from tidemark.llm.html_text import extract_main_text
from tidemark.llm.language_id import identify_languages, learn_languages
from tidemark.llm.lexical_search import search
from tidemark.llm.packing import pack_documents
from tidemark.llm.pseudonyms import replace_personal_data
from tidemark.llm.quality_rules import measure_quality
from tidemark.llm.segmentation import decode_ids, encode_varied
from tidemark.llm.simhash import fingerprint_text, near_duplicate_groups
from tidemark.llm.substring_dedup import remove_repeated_passages
from tidemark.llm.token_counts import count_tokens
from tidemark.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def substring_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document once passages of 35 repeated words are gone."""
    cleaned = remove_repeated_passages(read_table(spark, base_dir, "documents"))
    kept = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), SPACE, " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def simhash_near_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document: fingerprints of three-word runs within three bits."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents")).select(
        "doc_id", fingerprint_text(F.col("fingerprint")).alias("fingerprint"), "component_id")


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document in a lower-case word vocabulary, and whether they exceed 2,048."""
    counted = count_tokens(read_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def curve_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 2,048 tokens, similar documents side by side."""
    pieces = pack_documents(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def varied_segmentation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document in varied subword pieces, decoded again to prove that nothing is lost."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = encode_varied(read_table(spark, base_dir, "documents"), model)
    decoded = decode_ids(encoded, model)
    text = F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_pieces"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          (F.col("decoded") == text).alias("lossless"))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    return measure_quality(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken")


def pseudonym_key(spark: SparkSession) -> str:
    """The secret behind all pseudonyms; set spark.tidemark.pseudonymKey to one of your own."""
    return spark.conf.get("spark.tidemark.pseudonymKey", "tidemark")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data."""
    return replace_personal_data(read_table(spark, base_dir, "documents"), pseudonym_key(spark))


def language_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    languages = learn_languages(docs.where(~held_out))
    return identify_languages(docs, languages).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def html_extraction(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))


def ranked_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
