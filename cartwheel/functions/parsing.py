"""Lenient parsing of raw text fields into typed columns.

Landing data is text exactly as delivered. These helpers turn it into typed
values without ever failing a query: anything that does not parse becomes
NULL. They are built from Spark's ``try_*`` functions so they stay inside
whole-stage code generation and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DecimalType

# A plain decimal number: optional sign, digits, optional fraction.
# No thousands separators, currency symbols, units or exponents.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Money and prices are summed as exact decimals and turned into doubles last,
# so totals do not depend on the order in which partitions are combined.
# Eighteen digits before the point and nine after it leave room for a quantity
# of ten digits within the 38 digits of a decimal.
MONEY = DecimalType(27, 9)
QUANTITY = DecimalType(10, 0)

# Event timestamps: ISO 8601 with Z or an offset (fraction optional), or
# "YYYY-MM-DD HH:MM:SS" meaning UTC.
ISO_WITH_ZONE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
                 r"(Z|[+-][0-9]{2}:?[0-9]{2})$")
SPACE_SEPARATED = "yyyy-MM-dd HH:mm:ssXXX"

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(text: Column | str, trim: bool = True) -> Column:
    """Exact decimal of a plain number written as text, else NULL.

    With ``trim`` the surrounding spaces are removed first, so ``" 12.50 "``
    is 12.5 while ``"n/a"``, ``""``, ``"1,299.00"`` and ``"12.34 USD"`` are NULL.
    """
    s = _col(text)
    if trim:
        s = F.trim(s)
    return F.when(s.rlike(PLAIN_DECIMAL_PATTERN), s.try_cast(MONEY))


def plain_double(text: Column | str, trim: bool = False) -> Column:
    """Double of a plain decimal text (``$1,234.50`` is NULL)."""
    s = _col(text)
    if trim:
        s = F.trim(s)
    return F.when(s.rlike(PLAIN_DECIMAL_PATTERN), s.try_cast("double"))


def truncated_int(text: Column | str) -> Column:
    """Numeric text truncated toward zero to a 32-bit integer, else NULL.

    ``"12.7"`` gives 12, ``"-3.9"`` gives -3; text beyond the 32-bit range,
    ``"n/a"`` and the empty string give NULL.
    """
    # Long fractions are cut first, since casts would round them up.
    short = F.regexp_replace(_col(text), r"(\.[0-9]{5})[0-9]+\s*$", "$1")
    return short.try_cast(DecimalType(38, 9)).try_cast("int")


def event_time(text: Column | str) -> Column:
    """UTC timestamp of an event time text, else NULL.

    Accepts ISO 8601 with ``Z`` or a numeric offset, and the space-separated
    ``YYYY-MM-DD HH:MM:SS`` form read as UTC. Impossible dates are NULL.
    """
    s = _col(text)
    return F.coalesce(
        F.when(s.rlike(ISO_WITH_ZONE), s.try_cast("timestamp")),
        F.try_to_timestamp(F.concat(s, F.lit("Z")), F.lit(SPACE_SEPARATED)),
    )


def iso_date(text: Column | str) -> Column:
    """Date of ``YYYY-MM-DD`` text, else NULL (other layouts are NULL)."""
    s = _col(text)
    return F.when(s.rlike(DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


def utf8_text(data: Column | str) -> Column:
    """Binary payload decoded as UTF-8 text; bytes that are not UTF-8 become replacement characters."""
    return F.make_valid_utf8(_col(data).cast("string"))


# Conversions for ``cast_columns``: a type name to the lenient parser of text.
LENIENT_CASTS = {
    "timestamp": event_time,
    "date": iso_date,
    "int": truncated_int,
    "double": lambda c: plain_double(c, trim=True),
    "decimal": plain_decimal,
}


def cast_columns(df, types: dict):
    """Conform text columns to types without failing: unparseable values become NULL.

    ``types`` maps column names to ``timestamp``, ``date``, ``int``, ``double``
    or ``decimal``; columns that are not text are cast with ``try_cast``.
    """
    from pyspark.sql.types import StringType

    out = {}
    for name, kind in types.items():
        if isinstance(df.schema[name].dataType, StringType):
            out[name] = LENIENT_CASTS[kind](F.col(name))
        else:
            out[name] = F.col(name).try_cast(kind)
    return df.withColumns(out)
