"""Column expressions that turn raw line text into typed values.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import GUEST_CUSTOMER, PRICE

# Unicode white space (the White_Space property), written as one character
# class that both Java regular expressions and RE2 accept.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
EDGE_WHITE_SPACE = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"
# The same characters as a plain set, for trimming without a regex.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Accepted raw date layouts, tried in order: the history export's ISO text
# and the daily export's month-first text without leading zeros.
DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "M/d/yyyy H:mm")
# The same layouts as anchored patterns; Spark's parser alone would also
# accept variants (for example a missing seconds field) that are not allowed.
DATE_SHAPES = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
    r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$",
)

_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]{0,4})?|\.[0-9]{1,4})\s*$"


def strip_edges(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner text stays."""
    return F.btrim(c, F.lit(WHITE_SPACE_CHARS))


def normalize_code(c: Column) -> Column:
    """Product code normal form: edge white space removed, then upper case.

    A null code stays null; a code of only white space becomes ''."""
    return F.upper(strip_edges(c))


def parse_int(c: Column) -> Column:
    """Integer value of text made of an optional sign and digits, with
    surrounding white space allowed; anything else (or overflow) is null."""
    return F.when(c.rlike(_INT_TEXT), F.trim(c).try_cast("int"))


def parse_price(c: Column) -> Column:
    """Decimal value of text with at most four decimal places, else null."""
    return F.when(c.rlike(_DECIMAL_TEXT), F.trim(c).try_cast(PRICE))


def parse_timestamp(c: Column, formats=DATE_FORMATS, shapes=DATE_SHAPES) -> Column:
    """Wall-clock text to a timestamp labelled UTC without shifting.

    The session time zone must be UTC.  Text that matches no accepted
    layout, or names an impossible date or time, gives null."""
    attempts = [
        F.when(c.rlike(shape), F.try_to_timestamp(c, F.lit(fmt)))
        for fmt, shape in zip(formats, shapes)
    ]
    return F.coalesce(*attempts) if len(attempts) > 1 else attempts[0]


def resolve_customer(c: Column) -> Column:
    """Customer text to its id: integer text for numbers ('40213.0' and
    '40213' both give '40213'), 'UNKNOWN' for a missing customer.

    Text that is not a number stops the job instead of becoming a guest."""
    parsed = F.trim(c).try_cast("decimal(38,6)")
    # Truncate toward zero.
    as_integer = F.when(parsed >= 0, F.floor(parsed)).otherwise(F.ceil(parsed))
    return (
        F.when(c.isNull(), F.lit(GUEST_CUSTOMER))
        .when(parsed.isNull(), F.raise_error(F.concat(F.lit("customer id is not a number: "), c)))
        .otherwise(as_integer.cast("string"))
    )


def is_guest(customer_id: Column) -> Column:
    return customer_id == F.lit(GUEST_CUSTOMER)
