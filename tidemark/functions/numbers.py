"""Lenient number reading for text fields of metrics and rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def decimal_text_to_double(text) -> Column:
    """Read text as a decimal number after trimming spaces.

    Missing, empty, non-numeric text and ``NaN`` or ``Infinity`` give null.
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))


def integral_text_to_long(text) -> Column:
    """Read text as a whole number (``-12``, ``7``); anything else gives null."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(r"^-?[0-9]+\z"), t.try_cast("bigint"))
