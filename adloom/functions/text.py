"""Log text cleaning: placeholders for missing values, number parsing and escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adloom.functions.evaluation import let

PLACEHOLDER = "_"
UNKNOWN_PRICE = -1.0
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
INTEGER_PATTERN = r"[+-]?[0-9]{1,18}"

_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}
_ESCAPED_NULL = r"\N"


def filled(text: Column) -> Column:
    """Replace null and empty strings with the placeholder."""
    return F.when(text != "", text).otherwise(PLACEHOLDER)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number with optional sign, exponent and surrounding spaces. Return null for other input.

    A plain cast is too lenient: it also accepts Java's ``1.0f``, ``2d`` and hexadecimal forms.
    """
    return F.when(text.rlike(rf"\A *{DECIMAL_PATTERN} *\z"), text.try_cast("double"))


def parse_number(text: Column) -> Column:
    """Parse like :func:`parse_decimal`, also accepting ``nan``, ``inf`` and ``infinity`` (case-insensitive)."""
    return F.coalesce(
        parse_decimal(text),
        F.when(text.rlike(r"(?i)\A *[+-]?nan *\z"), float("nan"))
        .when(text.rlike(r"(?i)\A *\+?inf(inity)? *\z"), float("inf"))
        .when(text.rlike(r"(?i)\A *-inf(inity)? *\z"), float("-inf")),
    )


def parse_price(text: Column) -> Column:
    """Parse a price as a float, returning -1 for missing or non-numeric input."""
    return F.coalesce(parse_number(text), F.lit(UNKNOWN_PRICE)).cast("float")


def plain_decimal(number: Column) -> Column:
    """Format a double as its shortest round-trip decimal without an exponent, or as ``nan``, ``inf`` or ``-inf``."""
    value = number.cast("double")
    magnitude = F.abs(value)
    # Fixed-precision formatting can add a redundant last digit, so try the lower precisions first.
    *candidates, fallback = (
        F.format_string(f"%.{precision}e", magnitude) for precision in (14, 15, 16)
    )
    shortest = F.coalesce(
        *(F.when(text.cast("double") == magnitude, text) for text in candidates),
        fallback,
    )

    def expand_scientific_notation(text: Column) -> Column:
        digits = F.regexp_replace(text, r"\.|0*e.*", "")
        point = F.substring_index(text, "e", -1).cast("int") + 1
        integer_part = F.when(point > 0, F.rpad(digits, point, F.lit("0"))).otherwise(
            "0"
        )
        fraction = F.concat(
            F.repeat(F.lit("0"), -point),
            F.substr(digits, F.greatest(point, F.lit(0)) + 1),
        )
        return F.concat(
            integer_part,
            F.lit("."),
            F.coalesce(F.nullif(fraction, F.lit("")), F.lit("0")),
        )

    sign = F.when(value.cast("string").startswith("-"), "-").otherwise("")
    non_finite = F.when(F.isnan(magnitude), "nan").when(
        magnitude == float("inf"), "inf"
    )
    return F.concat(
        sign, non_finite.when(magnitude >= 0, let(shortest, expand_scientific_notation))
    )


def breaks_line(text: Column) -> Column:
    """Check whether a string contains a tab or line break, which makes it invalid as a TSV field."""
    return F.coalesce(
        text.contains("\t") | text.contains("\n") | text.contains("\r"), F.lit(False)
    )


def escape(text: Column) -> Column:
    r"""Escape a string as a TSV field, using ``\t``, ``\n``, ``\r``, ``\\``, and ``\N`` for null."""
    for char, escaped in {"\\": r"\\", **_ESCAPES}.items():
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return F.coalesce(text, F.lit(_ESCAPED_NULL))


def unescape(field: Column) -> Column:
    """Decode a TSV field produced by :func:`escape`."""

    def unescape_part(part: Column) -> Column:
        for char, escaped in _ESCAPES.items():
            part = F.replace(part, F.lit(escaped), F.lit(char))
        return part

    unescaped = F.array_join(F.transform(F.split(field, r"\\\\"), unescape_part), "\\")
    return F.when(~field.contains("\\"), field).when(field != _ESCAPED_NULL, unescaped)
