"""Calendar expressions on dates and zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_weekday(ts) -> Column:
    """ISO weekday, Monday 1 to Sunday 7 (``weekday`` is Monday 0)."""
    return (F.weekday(_col(ts)) + 1).cast("int")


def month_start(d) -> Column:
    """First day of the month, as a date (``trunc`` keeps the date type)."""
    return F.trunc(_col(d).cast("date"), "month")


def elapsed_days(ts, as_of: str) -> Column:
    """Days from ``ts`` to the instant ``as_of``, with fraction (microsecond exact)."""
    micros = F.timestamp_diff("MICROSECOND", _col(ts), F.lit(as_of).cast("timestamp_ntz"))
    return micros.cast("double") / F.lit(86_400_000_000.0)


def month_label_long(d) -> Column:
    """'June 2024'."""
    return F.date_format(_col(d), "MMMM yyyy")


def month_label_short(d) -> Column:
    """'Jun 2024'."""
    return F.date_format(_col(d), "MMM yyyy")


def month_label_iso(d) -> Column:
    """'2024-06'."""
    return F.date_format(_col(d), "yyyy-MM")


def days_between(start, as_of) -> Column:
    """Signed whole days from ``start`` to ``as_of``."""
    end = F.lit(as_of).cast("date") if isinstance(as_of, str) else as_of
    return F.datediff(end, _col(start))


def iso_text(ts) -> Column:
    """ISO-8601 text of a zone-less timestamp, to the microsecond."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
