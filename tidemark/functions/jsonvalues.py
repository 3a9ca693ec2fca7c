"""Reading JSON text with Spark's variant type, JVM-side.

Lines are parsed once with ``try_parse_json`` (null when the text is not JSON)
and fields are pulled out with ``try_variant_get``.  A few helpers check the
JSON type of a value, because the variant cast alone is lenient: it would
truncate ``123.5`` to ``123`` when asked for a ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
# JSON whitespace before the opening brace of an object.
_OBJECT_START = r"^[ \t\n\r]*\{"
_STRING = r'"(?:[^"\\]++|\\.)*+"'


def _nested(depth: int) -> str:
    """Pattern of an object or array that holds others down to ``depth``."""
    inner = f"|{_nested(depth - 1)}" if depth else ""
    return rf'[{{\[](?:[^{{}}\[\]"]++|{_STRING}{inner})*+[}}\]]'


# Strings, which stay, or nested values, which go; row images are flat or nearly so.
_STRING_OR_NESTED = f"({_STRING})|{_nested(9)}"
# An unquoted JSON number following an object key, as raw text.
_KEYED_NUMBER = r'[{,][ \t\n\r]*"([^"\\]*)"[ \t\n\r]*:[ \t\n\r]*(-?[0-9][0-9.eE+-]*)'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json_object(text) -> Column:
    """Variant of ``text`` when all of it is one JSON object, else null.

    The parser stops at the end of the first value.  So the text is parsed as
    the first of two array elements: if anything follows the object, the
    second element, which states the length of the text, isn't in its place.
    """
    t = _col(text)
    mark = F.concat(F.lit("end of "), F.length(t).cast("string"))
    pair = F.try_parse_json(F.concat(F.lit("["), t, F.lit(',"'), mark, F.lit('"]')))
    # Inside the lambda the parsed value is at hand, so the text is parsed once.
    whole = F.transform(F.array(pair), lambda v: F.when(
        (F.try_variant_get(v, "$[1]", "string") == mark) & F.try_variant_get(v, "$[2]", "variant").isNull(),
        F.try_variant_get(v, "$[0]", "variant")))
    return F.when(t.rlike(_OBJECT_START), F.get(whole, F.lit(0)))


def parse_json_fields(text, fields: str) -> Column:
    """Struct of the named ``fields`` of ``text`` when all of it is one JSON object, else null.

    ``fields`` is a schema; what is missing or doesn't fit its type becomes
    null, and a ``variant`` keeps its JSON type.  All fields are read in one
    walk over the object: a look-up by path costs far more, most of all if nothing is there.
    """
    t = _col(text)
    mark = F.concat(F.lit("end of "), F.octet_length(t).cast("string"))
    pair = F.try_parse_json(F.concat(F.lit("["), t, F.lit(',"'), mark, F.lit('"]')))
    # As in parse_json_object: the object is followed by the mark, and that by nothing.
    read = F.transform(F.array(pair), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "string") == mark, F.try_variant_get(v, "$", f"array<struct<{fields}>>")))
    whole = F.filter(read, lambda elements: F.size(elements) == 2)
    return F.when(t.rlike(_OBJECT_START), F.get(F.get(whole, F.lit(0)), F.lit(0)))


def json_type(var, path: str = "$") -> Column:
    """JSON type name of the value at ``path`` (``STRING``, ``BIGINT``, ``OBJECT<...>``...)."""
    return F.schema_of_variant(_col(var) if path == "$" else F.try_variant_get(_col(var), path, "variant"))


def json_text(var, path: str) -> Column:
    """Value at ``path`` as text: strings unquoted, numbers as their digits."""
    return F.try_variant_get(_col(var), path, "string")


def json_string(var, path: str) -> Column:
    """Value at ``path`` only when it is a JSON string."""
    return F.when(json_type(var, path) == "STRING", json_text(var, path))


def json_integer(var, path: str) -> Column:
    """Value at ``path`` as bigint when it is a JSON integer or a quoted integer.

    Fractions, exponents, other text, JSON null and missing values give null.
    """
    sub = _col(var) if path == "$" else F.try_variant_get(_col(var), path, "variant")
    kind = F.schema_of_variant(sub)
    text = F.try_variant_get(sub, "$", "string")
    return (F.when(kind.isin(_INTEGER_TYPES), F.try_variant_get(sub, "$", "bigint"))
            .when((kind == "STRING") & text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint")))


def exact_text_map(text) -> Column:
    """A flat JSON object as ``map<string,string>`` keeping every value's exact text.

    Strings lose their quotes, JSON null becomes a null value, nested objects
    and arrays stay JSON text, and numbers keep exactly the digits written
    (``10000000.00`` stays ``10000000.00``).  A null, empty or malformed text
    gives an empty map.  ``from_json`` reformats decimals through a double, so
    the raw text of every unquoted number is recovered with one regular
    expression over the same line and overlaid on the values that a double may
    have changed.  Nested values are cut out first, since they can hold the same keys.
    """
    t = _col(text)
    parsed = F.from_json(t, "map<string,string>")
    own = F.when(t.rlike(r"^[^{]*\{[^{\[]*\z"), t).otherwise(
        F.concat(F.lit("{"), F.regexp_replace(F.regexp_replace(t, _OBJECT_START, ""), _STRING_OR_NESTED, "$1")))
    keys = F.regexp_extract_all(own, F.lit(_KEYED_NUMBER), 1)
    nums = F.regexp_extract_all(own, F.lit(_KEYED_NUMBER), 2)
    pairs = F.arrays_zip(keys.alias("k"), nums.alias("n"))

    def fix(k, v):
        same = F.filter(pairs, lambda p: (p["k"] == k) & (p["n"].try_cast("double") == v.try_cast("double")))
        return F.when(v.rlike(r"^-?[0-9]+[.eE]|^0\z"), F.coalesce(F.get(same, F.lit(0))["n"], v)).otherwise(v)

    exact = F.transform_values(parsed, fix)
    return F.coalesce(exact, F.create_map().cast("map<string,string>"))
