"""Date parsing for the raw feeds.

Feed dates are ``MM/dd/yyyy`` text. Parsing is strict: two-digit month and day, a four-digit
year and a real calendar day, nothing else; anything else (``1/5/2021``, ``02/30/2021``, ISO
text, junk, blanks) becomes NULL instead of failing the job, in ANSI mode or not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_us_date(c) -> Column:
    """``MM/dd/yyyy`` text to a date, else NULL."""
    text = _col(c)
    return F.when(text.rlike(_US_DATE), F.try_to_date(text, "MM/dd/yyyy"))


def iso_date(c) -> Column:
    """``yyyy-MM-dd`` text (surrounding blanks ignored) to a date, else NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def midnight(c) -> Column:
    """Midnight of a date as a timestamp (NULL stays NULL)."""
    return _col(c).cast("timestamp")


def time_of_day(c) -> Column:
    """Time of day of a timestamp as 24-hour ``HH:mm:ss`` text.

    It is cut from the timestamp's own text: formatting would move a time that the session's zone
    skips, as when clocks go forward."""
    return F.substring(_col(c).cast("string"), 12, 8)
