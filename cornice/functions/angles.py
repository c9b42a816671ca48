"""Slope, aspect and air temperature of pit headers read as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import missing_to_null

# Compass words in 45-degree steps starting at north.
COMPASS_WORDS = ["north", "northeast", "east", "southeast", "south", "southwest", "west", "northwest"]
# The 16 compass points in 22.5-degree steps starting at north.
COMPASS_POINTS = ["N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE",
                  "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW"]


def _angle_text(raw) -> Column:
    """Degree signs and mojibake removed, 'flat' as 0, a range 'a-b' as b."""
    v = missing_to_null(raw)
    v = F.trim(F.regexp_replace(v, "[°Â]", ""))
    v = F.when(F.lower(v) == "flat", F.lit("0")).otherwise(v)
    in_range = F.substring(v, 2, 1_000_000).contains("-")
    upper_end = F.regexp_extract(v, r"^.[^-]*-(.*)$", 1)
    v = F.when(in_range, F.trim(upper_end)).otherwise(v)
    return F.when(v != "", v)


def angle_value(raw) -> Column:
    """Numeric reading of slope or air temperature text (null when not numeric)."""
    return _angle_text(raw).try_cast("double")


def aspect_value(raw) -> tuple[Column, Column]:
    """(aspect in degrees, error flag) of an aspect text: numbers, compass words or points."""
    v = _angle_text(raw)
    num = v.try_cast("double")
    words = F.array(*[F.lit(w) for w in COMPASS_WORDS])
    points = F.array(*[F.lit(p) for p in COMPASS_POINTS])
    word_pos = F.array_position(words, F.lower(v))
    point = F.upper(F.regexp_replace(v, "[/-]", ""))
    point_pos = F.array_position(points, point)
    deg = (
        F.when(num.isNotNull(), num)
        .when(word_pos > 0, (word_pos - 1) * 45.0)
        .when(point_pos > 0, (point_pos - 1) * 22.5)
    )
    return deg.cast("double"), (v.isNotNull() & deg.isNull())
