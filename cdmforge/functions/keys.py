"""Natural keys and hashed surrogate keys.

A natural key joins a row's identifying fields with ``-``; NULL fields are skipped without a
marker, so ``(a, NULL, b)`` and ``(a, b, NULL)`` share the key ``a-b`` (the collision reports
find such keys). Surrogate ids are the first 15 hex digits of the key's MD5 read as an integer
and masked to 51 bits, which keeps ids positive and exact in 64-bit and double arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK_51 = (1 << 51) - 1
MASK_60 = (1 << 60) - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_key_text(c) -> Column:
    """A value as key text: integers in decimal, dates ``yyyy-MM-dd``, timestamps
    ``yyyy-MM-dd HH:mm:ss`` plus a trimmed fraction, doubles in shortest round-trip form."""
    return _col(c).cast("string")


def natural_key(*cols, sep: str = "-") -> Column:
    """Join the non-NULL fields as text with ``sep``; all NULL gives the empty string."""
    return F.concat_ws(sep, *[as_key_text(c) for c in cols])


def md5_hex(text) -> Column:
    """MD5 of the UTF-8 text as 32 lower-case hex digits."""
    return F.md5(_col(text))


def _hex15_to_long(hex_digest: Column) -> Column:
    return F.conv(F.substring(hex_digest, 1, 15), 16, 10).cast("bigint")


def surrogate_id(text) -> Column:
    """51-bit surrogate id of a key text (NULL text gives NULL)."""
    return _hex15_to_long(md5_hex(text)).bitwiseAND(F.lit(MASK_51))


def content_hash60(*cols) -> Column:
    """60-bit hash of a row's content.

    Fields are joined with a unit separator and NULL is written as a distinct marker, so
    different rows get different texts; the first 15 hex digits of the MD5 give the id.
    """
    parts = [F.coalesce(as_key_text(c), F.lit("\u0000")) for c in cols]
    return _hex15_to_long(F.md5(F.concat_ws("\u001f", *parts)))
