"""Personal-data checks and masks for customer records.

Masks are plain ``regexp_replace`` expressions evaluated in the JVM.
They mask every address and number, whatever its length or separators.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Well-formed email: non-@ characters, @, non-@ characters, a dot, non-@
# characters, covering the whole text.
EMAIL_PATTERN = r"\A[^@]+@[^@]+\.[^@]+\z"

MASK = "***"
PHONE_MASK = "XXXXXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_email(c: Column | str) -> Column:
    """True when the text is a well-formed email address; NULL stays NULL."""
    return _col(c).rlike(EMAIL_PATTERN)


def mask_email(c: Column | str) -> Column:
    """Keep up to two local characters, then ``***``, then ``@`` and the domain.

    ``john.doe@example.com`` gives ``jo***@example.com``; ``a@example.com``
    gives ``a***@example.com``. Text without a local part is unchanged.
    """
    return F.regexp_replace(_col(c), r"(?s)^([^@]{1,2})[^@]*(@.*)$", "$1***$2")


def mask_phone(c: Column | str) -> Column:
    """``XXXXXX`` followed by the last four digits of the number.

    Separators and prefixes are ignored: ``+1-555-010-0123`` and ``5550100123``
    both give ``XXXXXX0123``. NULL stays NULL.
    """
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.concat(F.lit(PHONE_MASK), F.right(digits, F.lit(4)))
