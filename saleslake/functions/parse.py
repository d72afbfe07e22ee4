"""Parsing of landed text fields into typed values.

White space means the regular-expression class \\s: space, tab, line feed, vertical
tab, form feed and carriage return. A no-break space is not white space. Patterns
end in \\z (the very end of the text), not $, which in Java also matches before a
final line terminator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then digits with an optional fraction, or a fraction alone.
SIGNED_DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)"
QUANTITY_PATTERN = rf"^\s*{SIGNED_DECIMAL}\s*\z"
NUMBER_PATTERN = rf"^\s*{SIGNED_DECIMAL}([eE][+-]?\d+)?\s*\z"
NAN_PATTERN = r"(?i)^\s*[+-]?nan\s*\z"
INFINITY_PATTERN = r"(?i)^\s*[+-]?inf(inity)?\s*\z"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
# The same rules as capturing patterns: group 1 is the trimmed number.
QUANTITY_TOKEN = rf"^\s*({SIGNED_DECIMAL})\s*\z"
NUMBER_TOKEN = rf"^\s*({SIGNED_DECIMAL}(?:[eE][+-]?\d+)?)\s*\z"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(_c(c), r"^\s+|\s+$", "")


def trimmed_text(c: Column | str) -> Column:
    """Text without any Unicode white space at its ends, no-break spaces included; NULL
    when nothing is left."""
    return F.nullif(F.regexp_replace(_c(c), r"(?U)^\s+|\s+\z", ""), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True for empty or white-space-only text, NULL for NULL."""
    return _c(c).rlike(r"^\s*\z")


def parse_quantity(c: Column | str) -> Column:
    """Text to INT: a trimmed signed decimal truncated toward zero.

    Exponents, letters, empty text, comma decimals and values outside the 32-bit
    range give NULL: '10.0' -> 10, '2.7' -> 2, ' 5 ' -> 5, '1e2' -> NULL.

    The expression reads the regular-expression match once: a filter on the parsed
    value is pushed below the projection with this expression copied into it, and
    a single reference keeps that copy to one match per row. The integer part
    before the point gets a '0' appended ('-' -> '-0', '' -> '0') and is read as a
    double, exact across the 32-bit range, then divided back; the checked cast to
    INT turns an overflow into NULL.
    """
    match = F.nullif(F.regexp_extract(_c(c), QUANTITY_TOKEN, 1), F.lit(""))
    whole = F.substring_index(match, ".", 1)
    value = F.concat(whole, F.lit("0")).try_cast("double") / F.lit(10.0)
    return value.try_cast("int")


def parse_number(c: Column | str, allow_special: bool = True) -> Column:
    """Text to DOUBLE: a trimmed decimal with optional sign and exponent.

    With `allow_special`, NaN and Infinity (any case, optional sign, 'inf' too) are
    read as such; anything else, such as '12,50' or '$12.00', gives NULL.
    """
    c = _c(c)
    value = F.nullif(F.regexp_extract(c, NUMBER_TOKEN, 1), F.lit("")).try_cast("double")
    if allow_special:
        negative = trim_ws(c).startswith("-")
        special = (F.when(c.rlike(NAN_PATTERN), F.lit(float("nan")))
                   .when(c.rlike(INFINITY_PATTERN),
                         F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf")))))
        value = F.coalesce(value, special)
    return value


def parse_price(c: Column | str) -> Column:
    """Unit price text to DOUBLE (see parse_number)."""
    return parse_number(c, allow_special=True)


def parse_day(c: Column | str) -> Column:
    """Strict yyyy-MM-dd text to DATE; impossible days and other formats give NULL."""
    c = _c(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def calendar_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp without zone."""
    return F.to_date(_c(ts))
