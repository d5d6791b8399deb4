"""Exact decimal rounding and safe ratios.

Money is kept as decimals inside every model and turned into doubles only at
the output, so a rounded figure never depends on floating-point summation
order. Rounding is half away from zero, computed with integer division on
exact decimal values, so ties such as 12.345 always round to 12.35.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Scale used for the exact integer arithmetic; covers money (2 places) and
# stock values (4 places).
_EXACT_SCALE = 6
_EXACT = DecimalType(38, _EXACT_SCALE)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_ratio(num, den, factor: int = 100, digits: int = 2) -> Column:
    """``round(factor * num / den, digits)``, half away from zero, as a double.

    NULL when ``den`` is 0 or NULL, or ``num`` is NULL. ``num`` and ``den`` may
    be integers or decimals with at most six places.
    """
    n = _col(num).cast(_EXACT)
    d = _col(den).cast(_EXACT)
    scale = factor * 10 ** digits
    # q = floor((2 * |n| * scale + |d|) / (2 * |d|)) is |n| * scale / |d|
    # rounded half up. The remainder is taken off first, because Spark's
    # integer division returns 64 bits.
    top = F.abs(n) * F.lit(2 * scale) + F.abs(d)
    bottom = F.abs(d) * F.lit(2)
    q = (top - top % bottom) / bottom
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = signed.cast("double") / F.lit(float(10 ** digits))
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("double")).otherwise(value)


def round_half_away(value, digits: int = 0) -> Column:
    """Round an exact decimal half away from zero and return a double."""
    return exact_ratio(value, F.lit(1), factor=1, digits=digits)


def float_ratio(num, den, factor: float = 100.0) -> Column:
    """Unrounded ``factor * num / den`` in doubles; NULL on a zero or NULL divisor."""
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(n * F.lit(factor) / d)


def to_double(c) -> Column:
    return _col(c).cast("double")


def format_amount(c, prefix: str = "Rp ") -> Column:
    """Currency label with thousands separators and no decimals, e.g. 'Rp 1,234,568'."""
    return F.concat(F.lit(prefix), F.format_number(_col(c).cast("double"), 0))


def fill_default(c, value) -> Column:
    return F.coalesce(_col(c), F.lit(value))
