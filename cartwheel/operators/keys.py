"""Stable surrogate keys for dimension tables.

A key is the first 63 bits of the MD5 digest of the natural key's UTF-8
text, as a non-negative 64-bit integer. It needs no sequence, no
coordination between tasks and no lookup of earlier runs: the same natural
key gets the same surrogate key on every run and on every engine that
implements MD5.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

TWO_POW_63 = 9223372036854775808


def surrogate_key(natural: Column | str) -> Column:
    """Stable 63-bit key of a text value; NULL stays NULL."""
    c = F.col(natural) if isinstance(natural, str) else natural
    digits = F.conv(F.substring(F.md5(c.cast("string")), 1, 16), 16, 10).cast("decimal(20,0)")
    return F.when(c.isNotNull(), F.pmod(digits, F.lit(str(TWO_POW_63)).cast("decimal(20,0)")).cast("bigint"))
