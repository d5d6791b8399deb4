"""Code-to-label decoding and banding, as ``CASE`` chains on the JVM side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Distribution channel codes and their labels; every other code, NULL included,
# is 'Unknown'.
CHANNEL_LABELS = {"10": "GT", "20": "MT", "30": "Ecommerce"}
# Plant codes and the cities they stand for; other codes are kept as they are.
PLANT_CITIES = {"TNG": "Tangerang", "SMG": "Semarang", "SBY": "Surabaya"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(c, mapping: dict, default=None) -> Column:
    """Map exact values through ``mapping``; others become ``default``.

    ``default=None`` keeps the input value itself.
    """
    src = _col(c)
    expr = None
    for code, label in mapping.items():
        expr = (F.when(src == F.lit(code), F.lit(label)) if expr is None
                else expr.when(src == F.lit(code), F.lit(label)))
    fallback = src if default is None else F.lit(default)
    return expr.otherwise(fallback)


def decode_channel(c) -> Column:
    return decode(c, CHANNEL_LABELS, "Unknown")


def plant_city(c) -> Column:
    return decode(c, PLANT_CITIES, None)


def price_segment(price) -> Column:
    """'premium' from 100,000, 'mid' from 40,000, otherwise (NULL too) 'mass'."""
    p = _col(price)
    return F.when(p >= 100000, "premium").when(p >= 40000, "mid").otherwise("mass")


def age_bucket(days) -> Column:
    """Upper-inclusive stock-age bands; negative ages fall in the first."""
    d = _col(days)
    return (F.when(d <= 30, "0-30 days").when(d <= 60, "31-60 days")
            .when(d <= 90, "61-90 days").otherwise("90+ days"))


def flag(cond: Column) -> Column:
    """A boolean that is false, never NULL, when its input is unknown."""
    return F.coalesce(cond, F.lit(False))
