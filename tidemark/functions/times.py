"""Local-time helpers that do not depend on the session time zone.

Epoch milliseconds are turned into ``TIMESTAMP_NTZ`` wall-clock values by
plain arithmetic, so formatting and parsing give the same answer whatever
``spark.sql.session.timeZone`` the cluster runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.settings import LOCAL_OFFSET_MS, SUMMARY_WINDOW_MS

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

TEXT_PATTERN = "yyyy-MM-dd HH:mm:ss"
# The nine patterns that times are written in, each with the expression that a whole text must match.
# ``Z`` is the UTC offset as ``+0800``; a final ``.0`` is literal text.
PATTERNS = {
    "yyyy-MM-dd": r"^\d{4}-\d{2}-\d{2}\z",
    "yyyyMMdd": r"^\d{8}\z",
    "yyyyMMddHHmmss": r"^\d{14}\z",
    "yyyy-MM-dd HH:mm": r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}\z",
    "yyyy-MM-dd HH:mm:ss": r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z",
    "yyyy-MM-dd HH:mm:ss.0": r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.0\z",
    "yyyy-MM-dd HH:mm:ss.SSS": r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\z",
    "yyyy-MM-dd HH:mm:ss.SSSZ": r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4}\z",
    "yyyy/MM/dd HH:mm:ss": r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}\z",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_ntz(ms, offset_ms: int = LOCAL_OFFSET_MS) -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` of epoch milliseconds at a fixed UTC offset."""
    return F.timestamp_add("MILLISECOND", _col(ms) + F.lit(offset_ms), F.expr(_EPOCH_NTZ))


def ntz_to_epoch_ms(ntz, offset_ms: int = LOCAL_OFFSET_MS) -> Column:
    """Epoch milliseconds of a wall-clock ``TIMESTAMP_NTZ`` at a fixed UTC offset."""
    return F.timestamp_diff("MILLISECOND", F.expr(_EPOCH_NTZ), _col(ntz)) - F.lit(offset_ms)


def format_local(ms, pattern: str = TEXT_PATTERN, offset_ms: int = LOCAL_OFFSET_MS) -> Column:
    """Render epoch milliseconds as text at a fixed UTC offset."""
    shown = F.date_format(local_ntz(ms, offset_ms), pattern.removesuffix("Z").removesuffix(".0"))
    if pattern.endswith("Z"):
        hours, minutes = divmod(abs(offset_ms) // 60_000, 60)
        return F.concat(shown, F.lit(f"{'-' if offset_ms < 0 else '+'}{hours:02}{minutes:02}"))
    return F.concat(shown, F.lit(".0")) if pattern.endswith(".0") else shown


def local_date(ms, offset_ms: int = LOCAL_OFFSET_MS) -> Column:
    """Local calendar date (``yyyy-MM-dd``) of epoch milliseconds."""
    return format_local(ms, "yyyy-MM-dd", offset_ms)


def parse_local(text, pattern: str = TEXT_PATTERN, offset_ms: int = LOCAL_OFFSET_MS) -> Column:
    """Epoch ms of a local text time; null unless the whole text matches ``pattern``
    and names a real calendar date and time.  An offset in the text overrides ``offset_ms``."""
    value = parse_local_ntz(text, pattern)
    if pattern.endswith("Z"):
        t = _col(text)
        minutes = F.substring(t, -4, 2).try_cast("int") * 60 + F.substring(t, -2, 2).try_cast("int")
        return ntz_to_epoch_ms(value, 0) - F.when(F.substring(t, -5, 1) == "-", -minutes).otherwise(minutes) * 60_000
    return ntz_to_epoch_ms(value, offset_ms)


def parse_local_ntz(text, pattern: str = TEXT_PATTERN) -> Column:
    """Strictly parse text to a wall-clock ``TIMESTAMP_NTZ`` (null when invalid)."""
    t = _col(text)
    regex = PATTERNS.get(pattern)
    if regex is None:
        raise ValueError(f"unsupported parse pattern {pattern!r}")

    def part(letters: str) -> Column:
        # Every part has a fixed place, which is cheaper to cut out than to find by an expression.
        return F.substring(t, pattern.index(letters) + 1, len(letters)).cast("int") if letters in pattern else F.lit(0)

    value = F.try_make_timestamp_ntz(*(part(letters) for letters in ("yyyy", "MM", "dd", "HH", "mm", "ss")))
    if "SSS" in pattern:
        value = F.timestamp_add("MILLISECOND", part("SSS"), value)
    return F.when(t.rlike(regex), value)


def window_start(ms, size_ms: int = SUMMARY_WINDOW_MS) -> Column:
    """Start of the epoch-aligned tumbling window ``[start, start + size)`` holding ``ms``."""
    m = _col(ms)
    return m - F.pmod(m, F.lit(size_ms))


def window_labels(ms, size_ms: int = SUMMARY_WINDOW_MS, offset_ms: int = LOCAL_OFFSET_MS):
    """``(stt, edt)`` text labels of the tumbling window holding ``ms``."""
    start = window_start(ms, size_ms)
    return (format_local(start, TEXT_PATTERN, offset_ms).alias("stt"),
            format_local(start + F.lit(size_ms), TEXT_PATTERN, offset_ms).alias("edt"))


def timestamp_to_ms(ts) -> Column:
    """Epoch milliseconds of a ``TIMESTAMP`` (instant) column."""
    return F.unix_millis(_col(ts))
