"""Season definitions and cyclical encoding of calendar features."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import cos, element_at, lit, sin

SeasonScheme = Mapping[str, Sequence[int]]

# Months in each season. The schemes differ in September: the season feature and the accuracy
# reports use four equal seasons, while cloud statistics include September in the monsoon.
EQUAL_SEASONS: SeasonScheme = {
    "winter": (12, 1, 2),
    "pre_monsoon": (3, 4, 5),
    "monsoon": (6, 7, 8),
    "post_monsoon": (9, 10, 11),
}
RAIN_SEASONS: SeasonScheme = {
    "winter": (12, 1, 2),
    "pre_monsoon": (3, 4, 5),
    "monsoon": (6, 7, 8, 9),
    "post_monsoon": (10, 11),
}
MONSOON_MONTHS = RAIN_SEASONS["monsoon"]
COLD_MONTHS = (11, 12, 1, 2)


def _lookup_by_month(month: Column, scheme: SeasonScheme, values: Sequence) -> Column:
    value_by_month = {
        month_num: value
        for value, months in zip(values, scheme.values())
        for month_num in months
    }
    return element_at(
        lit([value_by_month[month_num] for month_num in range(1, 13)]), month
    )


def season_code(month: Column, scheme: SeasonScheme = EQUAL_SEASONS) -> Column:
    """Return the season index for a month, starting at 0 for winter."""
    return _lookup_by_month(month, scheme, range(len(scheme)))


def season_label(month: Column, scheme: SeasonScheme = EQUAL_SEASONS) -> Column:
    """Return the season name for a month."""
    return _lookup_by_month(month, scheme, list(scheme))


def cyclical_encode(value: Column, period: float) -> tuple[Column, Column]:
    """Encode a periodic value as sine and cosine so that, for example, December is adjacent to January."""
    angle = 2 * math.pi * value / period
    return sin(angle), cos(angle)
