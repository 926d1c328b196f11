"""Text helpers: diagnosis code punctuation, provenance strings and count labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cdmforge.config import COUNT_LABEL_SUFFIXES


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dotted_code(c) -> Column:
    """Insert the ICD-10-CM dot after the third character: ``J189`` -> ``J18.9``.

    No trimming: ``I10`` becomes ``I10.`` and an already dotted ``J18.9`` becomes ``J18..9``.
    NULL stays NULL.
    """
    code = _col(c)
    return F.concat(F.substring(code, 1, 3), F.lit("."), F.substring(code, 4, 10))


def pipe_join(*cols) -> Column:
    """Provenance text ``a|b|...``; NULL if any part is NULL."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit("|"))
        parts.append(_col(c))
    return F.concat(*parts)


def is_blank(c) -> Column:
    """True when the text is NULL or only spaces."""
    return F.coalesce(F.length(F.trim(_col(c))) == 0, F.lit(True))


def count_label(c) -> Column:
    """Short label of a count: divide by 1000 while the value is at least 1000, print two
    decimals rounded half away from zero, and add ``k``, ``m``, ``b``, ``t`` or ``p``.

    0 -> ``0.00``, 999 -> ``999.00``, 1500 -> ``1.50k``, 2500000 -> ``2.50m``. Rounding is done
    in exact integer arithmetic on the count, so halves are never lost to binary fractions.
    """
    n = _col(c).cast("bigint")
    a = F.abs(n)
    # number of divisions: value stays >= 1000 after k divisions  <=>  a >= 1000**(k+1)
    divisions = F.lit(0)
    for k in range(1, len(COUNT_LABEL_SUFFIXES)):
        divisions = divisions + F.when(a >= F.lit(1000**k), 1).otherwise(0)
    # hundredths of the divided value, rounded half up on the magnitude
    branches = None
    for k in range(len(COUNT_LABEL_SUFFIXES)):
        if k == 0:
            hundredths = a * 100
        else:
            d = 10 ** (3 * k - 2)
            q = F.floor(a / F.lit(d)).cast("bigint")
            r = a - q * F.lit(d)
            hundredths = q + F.when(r * 2 >= F.lit(d), 1).otherwise(0)
        branches = (F.when(divisions == k, hundredths) if branches is None
                    else branches.when(divisions == k, hundredths))
    h = branches.cast("bigint")
    suffix = F.element_at(F.array(*[F.lit(s) for s in COUNT_LABEL_SUFFIXES]), divisions + 1)
    body = F.concat(
        F.floor(h / 100).cast("bigint").cast("string"), F.lit("."),
        F.lpad((h % 100).cast("string"), 2, "0"), suffix,
    )
    return F.when(n.isNull(), F.lit(None)).when(n < 0, F.concat(F.lit("-"), body)).otherwise(body)


def plain_number(name: str) -> Column:
    """Text holding only a decimal number, blanks around it ignored, as a float; else NULL.

    A bare cast would also take type suffixes (``5f``), ``NaN`` and ``Infinity``."""
    text = F.trim(F.col(name))
    return F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("float"))
