"""Pseudonyms for personal data that keep its format, in Spark expressions only.

Numbers and dates are permuted by a keyed Feistel network over all values of
their format, so a valid card number becomes another valid one, and equal
values get equal pseudonyms in every document.  Addresses and secrets, which
have no fixed range, get a keyed digest in the same form.  Numbers that fail
their check are no personal data and stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What to look for, tried in this order at each place of a text.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "phone": r"(?<![\d+])\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3}[ .-]?\d{3,4}(?!\d)",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "date": r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}([./])\d{2}\1\d{4})(?![./-]?\d)",
    "secret": r"(?<![0-9A-Za-z])(?=[A-Fa-f]*\d)[0-9A-Fa-f]{32,64}(?![0-9A-Za-z])",
    "card": r"(?<!\d)(?:\d{13,19}|\d{4}([ -])\d{4}\2\d{4}\2\d{4})(?!\d)",
}
ANY = "|".join(PATTERNS.values())
ROUNDS = 8
#: Days from 1900-01-01 to 2099-12-31 are 17 * 4297.
FIRST_DAY, DAY_PARTS = "1900-01-01", (17, 4297)


def _feistel(left: Column, right: Column, n_left: Column, n_right: Column, key: str) -> Column:
    """Keyed permutation of the pairs below ``(n_left, n_right)``; each round shifts one half by a digest of the other."""
    def digest(half: Column, i: Column) -> Column:
        text = F.concat_ws("|", F.lit(key), i, n_left, n_right, half)
        return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("bigint")

    def step(s: Column, i: Column) -> Column:
        odd = i % 2 == 1
        return F.struct(F.when(odd, (s["l"] + digest(s["r"], i)) % n_left).otherwise(s["l"]).alias("l"),
                        F.when(odd, s["r"]).otherwise((s["r"] + digest(s["l"], i)) % n_right).alias("r"))

    start = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def permute_digits(digits: Column, key: str) -> Column:
    """Another string of as many digits (2 to 36)."""
    size = F.length(digits)
    cut = (size / 2).cast("int")
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("bigint")
    return _let(_feistel(F.substring(digits, F.lit(1), cut), F.substring(digits, cut + 1, size), power(cut),
                         power(size - cut), key),
                lambda s: F.concat(F.lpad(s["l"].cast("string"), cut, "0"),
                                   F.lpad(s["r"].cast("string"), size - cut, "0")))


def _in_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by ``digits`` one after the other."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))
    return _let(digits, lambda new: F.aggregate(
        F.split(value, ""), start, lambda s, c: F.when(c.rlike("^[0-9]$"), F.struct(
            F.concat(s["out"], F.substring(new, s["at"], F.lit(1))).alias("out"), (s["at"] + 1).alias("at")))
        .otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["at"].alias("at"))), lambda s: s["out"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid_card(number: Column) -> Column:
    return F.call_function("luhn_check", number)


def _card(value: Column, key: str) -> Column:
    """A permuted number with the check digit that makes it valid."""
    def checked(body: Column) -> Column:
        last = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string"))),
                        _valid_card)
        return F.get(last, F.lit(0))

    number = _digits(value)
    body = permute_digits(F.substring(number, F.lit(1), F.length(number) - 1), key)
    return F.when(_valid_card(number), _in_format(value, _let(body, checked))).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """The first digit, which begins the country code, stays."""
    number = _digits(value)
    return _in_format(value, F.concat(F.substring(number, 1, 1),
                                      permute_digits(F.substring(number, F.lit(2), F.length(number)), key)))


def _address(value: Column, key: str) -> Column:
    octet = lambda i: F.get(F.split(value, r"\."), F.lit(i)).cast("int")
    valid = (F.greatest(*map(octet, range(4))) <= 255)
    half = F.lit(1 << 16)
    moved = _let(_feistel(octet(0) * 256 + octet(1), octet(2) * 256 + octet(3), half, half, key),
                 lambda s: F.concat_ws(".", *((s[part] / by % 256).cast("int")
                                              for part in "lr" for by in (256, 1))))
    return F.when(valid, moved).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """Another day of 1900 to 2099 in the same notation; impossible dates stay."""
    n_left, n_right = map(F.lit, DAY_PARTS)
    first = F.lit(FIRST_DAY).cast("date")
    sign = F.substring(value, 3, 1)
    day = F.try_to_timestamp(F.when(value.rlike("^.{4}-"), value).otherwise(F.concat_ws(
        "-", F.substring(value, 7, 4), F.substring(value, 4, 2), F.substring(value, 1, 2))), F.lit("yyyy-MM-dd"))
    number = F.datediff(day, first)
    moved = _let(_feistel((number / DAY_PARTS[1]).cast("int"), number % DAY_PARTS[1], n_left, n_right, key),
                 lambda s: F.date_add(first, (s["l"] * DAY_PARTS[1] + s["r"]).cast("int")))
    shown = _let(moved, lambda d: F.when(value.rlike("^.{4}-"), F.date_format(d, "yyyy-MM-dd")).otherwise(
        F.concat(F.date_format(d, "dd"), sign, F.date_format(d, "MM"), sign, F.date_format(d, "yyyy"))))
    return F.when(number.between(0, DAY_PARTS[0] * DAY_PARTS[1] - 1), shown).otherwise(value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of PATTERNS, or the value itself if it is not valid."""
    digest = F.sha2(F.concat(F.lit(f"{key}|"), F.lower(value)), 256)
    secret = F.substring(digest, F.lit(1), F.length(value))
    return (F.when(value.contains("@"), F.concat(F.lit("u"), F.substring(digest, 1, 15),
                                                 F.regexp_extract(value, "@.*$", 0)))
            .when(value.startswith("+"), _phone(value, key))
            .when(value.rlike(r"^\d+(\.\d+){3}$"), _address(value, key))
            .when(value.rlike(r"^(\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})$"), _date(value, key))
            .when(value.rlike(r"^[0-9]+([ -][0-9]+)*$") & (F.length(_digits(value)) < 20), _card(value, key))
            .when(value.rlike("[A-F]") & ~value.rlike("[a-f]"), F.upper(secret))
            .otherwise(secret))


def pseudonymize(text: Column, key: str) -> Column:
    """``text`` with pseudonyms for all personal data; null stays null."""
    new = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda value: pseudonym(value, key))
    between = F.split(text, ANY, -1)
    whole = _let(new, lambda found: F.array_join(F.flatten(F.transform(
        between, lambda part, i: F.array(part, F.coalesce(F.get(found, i), F.lit(""))))), ""))
    return F.when(text.rlike(ANY), whole).otherwise(text)


def replace_personal_data(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in ``column``; ``key`` is the secret that links and protects them.

    Null and empty texts stay as they are, and so do all other columns and rows.
    """
    return docs.withColumn(column, pseudonymize(docs[column], key))
