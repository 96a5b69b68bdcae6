"""Column expressions that type raw feed strings.

Every function here builds a JVM-side expression, so parsing stays inside
whole-stage code generation; invalid input becomes null instead of raising,
which lets the conform step quarantine it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z anchors at the very end, where $ would also match before a last line feed.
# A timestamp is 'YYYY-MM-DD HH:MM:SS' or the same with 'T' for the space.
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A quantity is ASCII digits without a leading zero.
QUANTITY_SHAPE = r"^[1-9][0-9]*\z"
# A price is an optional sign, digits, an optional fraction and an optional exponent.
PRICE_SHAPE = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# An email has one '@', a dot after it and no whitespace.
EMAIL_SHAPE = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"

TRUE_WORDS = ("true", "1")
FALSE_WORDS = ("false", "0")


def trim_spaces(c: Column) -> Column:
    """Trim U+0020 only; tabs and other whitespace stay."""
    return F.trim(c)


def strict_timestamp(c: Column) -> Column:
    """Parse a UTC wall-clock time, or null when it is not a real calendar instant.

    The shape check rejects time-only strings and other layouts before the cast
    rejects impossible dates such as February 30. A cast takes a fraction of the time
    of a parser by pattern.
    """
    return F.when(c.rlike(TIMESTAMP_SHAPE), c.try_cast("timestamp"))


def parse_flag(c: Column) -> Column:
    """'true'/'1' and 'false'/'0' in any case; anything else is null."""
    low = F.lower(c)
    return F.when(low.isin(*TRUE_WORDS), F.lit(True)).when(low.isin(*FALSE_WORDS), F.lit(False))


def parse_quantity(c: Column) -> Column:
    """Positive 32-bit integer written without sign or leading zero, else null."""
    return F.when(c.rlike(QUANTITY_SHAPE), c.try_cast("int"))


def parse_price(c: Column) -> Column:
    """Decimal number rounded half up to decimal(18,2), null when malformed or too large."""
    return F.when(c.rlike(PRICE_SHAPE), c.try_cast("decimal(18,2)"))


def order_amount(quantity: Column, unit_price: Column) -> Column:
    """Quantity times the rounded unit price, null when it does not fit decimal(20,2)."""
    return (quantity.cast("decimal(10,0)") * unit_price).try_cast("decimal(20,2)")


def title_case(c: Column) -> Column:
    """First character of each space-separated word upper, the rest lower."""
    return F.initcap(c)


def is_blank(c: Column) -> Column:
    """Null or empty string."""
    return c.isNull() | (c == "")
