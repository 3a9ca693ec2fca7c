"""Whole-table column jobs: time rendering and parsing, day bounds, text filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import is_blank, mentions
from tidemark.functions.times import TEXT_PATTERN, format_local, parse_local
from tidemark.settings import DAY_MS, LOCAL_OFFSET_MS


def format_times(df: DataFrame, col: str, pattern: str = TEXT_PATTERN, offset_ms: int = LOCAL_OFFSET_MS,
                 out: str | None = None) -> DataFrame:
    """Render an epoch-ms column as text in a text pattern at a fixed offset."""
    return df.withColumn(out or f"{col}_text", format_local(col, pattern, offset_ms))


def parse_times(df: DataFrame, col: str, pattern: str = TEXT_PATTERN, offset_ms: int = LOCAL_OFFSET_MS,
                out: str | None = None) -> DataFrame:
    """Parse a text column to epoch ms (strict, whole text) and flag valid values."""
    name = out or f"{col}_ms"
    ms = parse_local(col, pattern, offset_ms)
    return df.withColumn(name, ms).withColumn(f"{name}_valid", F.col(name).isNotNull())


def day_bounds(df: DataFrame, col: str, days: int, offset_ms: int = LOCAL_OFFSET_MS) -> DataFrame:
    """Local start and end (23:59:59) of a text time's day and the time shifted by ``days``."""
    ms = parse_local(col, offset_ms=offset_ms)
    day0 = ms - F.pmod(ms + F.lit(offset_ms), F.lit(DAY_MS))
    fmt = TEXT_PATTERN
    return df.select("*", format_local(day0, fmt, offset_ms).alias("day_start"),
                     format_local(day0 + F.lit(DAY_MS - 1000), fmt, offset_ms).alias("day_end"),
                     format_local(ms + F.lit(days * DAY_MS), fmt, offset_ms).alias("shifted"))


def filter_text(df: DataFrame, col: str, blank: bool | None = None, contains: str | None = None,
                keep: bool = True) -> DataFrame:
    """Keep (or drop) rows whose text is blank and/or holds a substring."""
    cond = F.lit(True)
    if blank is not None:
        cond = cond & (is_blank(col) == F.lit(blank))
    if contains is not None:
        cond = cond & mentions(col, contains)
    return df.filter(cond if keep else ~cond)
