"""Quality rules for documents, compiled from a table of thresholds into one projection."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import SPACE, WORD

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = """the of and to in is that for it with as was on are by this be at from or an a
der die das und den von zu mit sich des auf für ist im dem nicht ein eine als auch es
de la le les et un une du est que dans qui par pour au sur il plus pas elle
el los las del se con por para una su lo como más en y""".split()


class Rule(NamedTuple):
    """Keep a text only if ``count / per`` lies within ``least`` and ``most``."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("word_length", "word_chars", "n_words", least=3, most=10),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("stop_words", "n_stop_words", "n_words", least=0.06),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.4),
)


def _verdict(rules: tuple[Rule, ...]) -> Column:
    """Names of the rules that a text breaks."""
    broken = []
    for rule in rules:
        value = F.col(rule.count) / F.greatest(F.col(rule.per), F.lit(1)) if rule.per else F.col(rule.count)
        outside = F.lit(False)
        if rule.least is not None:
            outside |= value < rule.least
        if rule.most is not None:
            outside |= value > rule.most
        broken.append(F.when(outside, F.lit(rule.name)))
    return F.array_compact(F.array(*broken))


def _repeated_words(grams: Column) -> Column:
    """Words inside the three-word windows that occur again, out of sorted (hash, position) pairs."""
    same = lambda g, i: F.coalesce(F.get(grams, i)["hash"] == g["hash"], F.lit(False))
    places = F.sort_array(F.transform(F.filter(grams, lambda g, i: same(g, i - 1) | same(g, i + 1)),
                                      lambda g: g["at"]))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("total"))
    return F.aggregate(places, start, lambda s, at: F.struct(
        at.alias("last"), (s["total"] + F.least(F.lit(3), at - s["last"])).alias("total")), lambda s: s["total"])


def measure_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id") -> DataFrame:
    """Counts of every text and the verdict of ``rules``, row by row and without user functions.

    Returns ``key``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``,
    ``n_dup_lines`` (equal to an earlier line), ``n_repeat_words`` (in
    three-word windows that occur twice or more), ``n_stop_words``,
    ``base_failed`` (under 50 words, or more than half of them repeated),
    ``broken`` (names of the broken rules) and ``kept``.  Null texts count as
    empty; repeated rows come back as often; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    words, grams = F.col("words"), F.col("grams")
    return (
        docs.select(docs[key].alias("key"), text.alias("text"),
                    F.array_remove(F.split(text, SPACE), "").alias("words"),
                    F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"))
        .select("*", F.array_sort(F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
            lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"),
                                  i.alias("at")))).alias("grams"))
        .select("key", *(count.cast("bigint").alias(name) for name, count in {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
            "n_lines": F.size("lines"),
            "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
            "n_repeat_words": _repeated_words(grams),
            "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))),
        }.items()))
        .select("*", ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
                .alias("base_failed"), _verdict(rules).alias("broken"))
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))
        .withColumnRenamed("key", key))
