"""Search phrases, keyword tokens and the keyword summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import HAN_TOKEN, keyword_tokens
from tidemark.functions.times import window_labels, window_start
from tidemark.session import materialize
from tidemark.settings import KEYWORD_SOURCE, SUMMARY_WINDOW_MS


def is_search() -> F.Column:
    """A search-result page that names the phrase typed."""
    return (F.col("last_page_id") == "search") & (F.col("item_type") == "keyword") & F.col("item").isNotNull()


def search_phrases(page_recs: DataFrame) -> DataFrame:
    """Phrases typed on search-result pages, exactly as sent."""
    return (page_recs
            .filter(is_search())
            .select("record_id", "mid", "ts", F.col("item").alias("phrase")))


def split_keywords(phrases: DataFrame, text: str = "phrase") -> DataFrame:
    """One row per lower-case token of each phrase, with its 1-based position."""
    keep = [c for c in phrases.columns if c != text]
    return (phrases.select(*keep, F.posexplode(keyword_tokens(text)).alias("_p", "keyword"))
            .withColumn("token_pos", (F.col("_p") + 1).cast("int")).drop("_p"))


def phrase_dictionary(phrases: DataFrame, text: str = "phrase") -> DataFrame:
    """Words that users set apart: Han tokens of phrases that also hold a token of another script.

    It stands in for a dictionary of one's own: any table with a column ``entry`` does.
    """
    tokens = keyword_tokens(text)
    han = F.filter(tokens, lambda t: t.rlike(HAN_TOKEN))
    return phrases.filter(F.size(han) < F.size(tokens)).select(F.explode(han).alias("entry")).distinct()


def dictionary_words(phrases: DataFrame, dictionary: DataFrame, text: str = "phrase") -> DataFrame:
    """Phrases split into the words of ``dictionary(entry)``, with one fixed reading.

    A run of Han characters is cut into entries and single characters: with the
    fewest characters that are no entry, then the fewest words, then the longer
    word wherever two such cuts first differ.  Other tokens are words as they are.
    Each distinct token is read once.
    """
    keep = [c for c in phrases.columns if c != text]
    tokens = phrases.select(*keep, F.posexplode(keyword_tokens(text)).alias("_token_pos", "_token"))
    tokens = materialize(tokens, "phrase-tokens")
    cuts = best_cuts(tokens.filter(F.col("_token").rlike(HAN_TOKEN)).select(F.col("_token").alias("_cut")).distinct(),
                     dictionary, "_cut")
    plain = F.array(F.struct(F.col("_token").alias("keyword"), F.lit(False).alias("in_dictionary")))
    words = (tokens.join(cuts, tokens["_token"] == cuts["_cut"], "left")
             .withColumn("_words", F.coalesce("words", plain)))
    # Positions run on over the tokens of a phrase.
    together = words.groupBy(*keep).agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct(
        "_token_pos", "_words"))), lambda t: t["_words"])).alias("_all"))
    return together.select(*keep, F.posexplode("_all").alias("_pos", "_word")).select(
        *keep, (F.col("_pos") + 1).cast("int").alias("word_pos"), "_word.keyword", "_word.in_dictionary")


def best_cuts(tokens: DataFrame, dictionary: DataFrame, token: str) -> DataFrame:
    """Distinct tokens with ``words``, their best cut.

    Entries are found by the one or two characters they begin with, and the best
    cut is built from the end of the token: what follows a word is cut best by itself.
    """
    def begin(at) -> F.Column:
        return F.array_distinct(F.array(F.substring(token, at, 1), F.substring(token, at, 2)))

    places = (tokens.select(token, F.explode(F.sequence(F.lit(1), F.length(token))).alias("at"))
              .select(token, "at", F.explode(begin(F.col("at"))).alias("begin")))
    entries = dictionary.filter("entry != ''").select("entry", F.substring("entry", 1, 2).alias("begin")).distinct()
    size = F.length("entry")
    found = (places.join(entries, "begin").filter(F.substring(token, F.col("at"), size) == F.col("entry"))
             .groupBy(token).agg(F.collect_list(F.struct("at", size.alias("size"))).alias("found")))
    held = tokens.join(found, token, "left").withColumn(
        "found", F.coalesce("found", F.array().cast("array<struct<at:int,size:int>>")))

    def longer(rest, at):
        """``rest`` holds the cost of the best cut from each place behind ``at`` on; adds that from ``at``."""
        def word(length, entry):  # the least struct is best: unknown characters, words, longer first word
            after = F.get(rest, length - 1)
            return F.struct((after["unknown"] + F.when(entry, 0).otherwise(1)).alias("unknown"),
                            (after["words"] + 1).alias("words"), (-length).alias("size"), entry.alias("entry"))

        here = F.transform(F.filter("found", lambda m: m["at"] == at), lambda m: word(m["size"], F.lit(True)))
        return F.concat(F.array(F.array_min(F.concat(here, F.array(word(F.lit(1), F.lit(False)))))), rest)

    cost = "array<struct<unknown:int,words:int,size:int,entry:boolean>>"
    end = F.array(F.struct(F.lit(0).alias("unknown"), F.lit(0).alias("words"), F.lit(0).alias("size"),
                           F.lit(False).alias("entry"))).cast(cost)
    best = F.aggregate(F.sequence(F.length(token), F.lit(1), F.lit(-1)), end, lambda rest, at: longer(rest, at).cast(cost))
    # From the front, each word says where the next one begins.
    path = F.aggregate(
        F.sequence(F.lit(1), F.length(token)),
        F.struct(F.lit(1).alias("next"), F.array().cast("array<struct<keyword:string,in_dictionary:boolean>>").alias("words")),
        lambda s, at: F.when(s["next"] != at, s).otherwise(_step(s, at, F.get("_best", at - 1), token)),
        lambda s: s["words"])
    return (held.select(token, F.explode(F.array(best)).alias("_best")).select(token, path.alias("words")))


def _step(state, at, chosen, token: str) -> F.Column:
    word = F.struct(F.substring(token, at, -chosen["size"]).alias("keyword"), chosen["entry"].alias("in_dictionary"))
    return F.struct((at - chosen["size"]).alias("next"), F.concat(state["words"], F.array(word)).alias("words"))


def keyword_summary(tokens: DataFrame, size_ms: int = SUMMARY_WINDOW_MS) -> DataFrame:
    """Token occurrences per tumbling window and keyword."""
    agg = (tokens.withColumn("_w", window_start("ts", size_ms))
           .groupBy("_w", "keyword")
           .agg(F.count(F.lit(1)).alias("ct"), F.max("ts").alias("ts")))
    stt, edt = window_labels("_w", size_ms)
    return agg.select("keyword", "ct", F.lit(KEYWORD_SOURCE).alias("source"), stt, edt, "ts")
