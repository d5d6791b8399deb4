"""Scalar column expressions: exact rounding, calendar parts, code decoding."""

from tradelens.functions.numeric import (
    exact_ratio,
    float_ratio,
    round_half_away,
    to_double,
)
from tradelens.functions.calendar import (
    elapsed_days,
    iso_weekday,
    month_label_long,
    month_label_short,
    month_start,
)
from tradelens.functions.codes import (
    age_bucket,
    decode_channel,
    flag,
    plant_city,
    price_segment,
)
