"""Column expressions used across stages.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.constants import PITCH_LENGTH_M, PITCH_WIDTH_M

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so that ordering and aggregates treat it as missing."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def element(arr: str | Column, index: int) -> Column:
    """Safe 0-based array element: null when the array is null or short."""
    return F.get(col(arr), index)


def number_element(arr: str | Column, index: int) -> Column:
    """Safe 0-based double element with NaN as null."""
    return nan_to_null(element(arr, index))


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round half to even after scaling, the way NumPy and pandas round."""
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def percent(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole in doubles, null when whole is 0 or null."""
    return F.try_divide(col(part).cast("double") * F.lit(100.0), col(whole).cast("double"))


def plain_number(text: str | Column) -> Column:
    """Text to double when, trimmed, it is a plain decimal number; else null."""
    trimmed = F.regexp_replace(col(text), r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(PLAIN_NUMBER), trimmed.try_cast("double"))


def clip_percent(value: str | Column, size: float) -> Column:
    """Scale metres to 0-100 of the pitch side and clip; null stays null."""
    v = col(value)
    scaled = v / F.lit(size) * F.lit(100.0)
    return F.when(v.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(100.0), scaled)))


def x_percent(value: str | Column) -> Column:
    return clip_percent(value, PITCH_LENGTH_M)


def y_percent(value: str | Column) -> Column:
    return clip_percent(value, PITCH_WIDTH_M)


def event_time(minute: str | Column = "min", second: str | Column = "sec",
               millis: str | Column = "milisec") -> Column:
    """Match-clock seconds of an event; a null millisecond counts as 0."""
    return (col(minute).cast("double") * F.lit(60.0) + col(second).cast("double")
            + F.coalesce(col(millis).cast("double"), F.lit(0.0)) / F.lit(1000.0))


def whole_second(clock: str | Column = "match_clock") -> Column:
    """Whole-second match clock from a [minute, second] array."""
    return element(clock, 0) * F.lit(60) + element(clock, 1)


def distance_2d(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    dx = x1 - x2
    dy = y1 - y2
    return F.sqrt(dx * dx + dy * dy)


def file_match_id(file_name: str | Column) -> Column:
    """Match id of a provider file: its name up to the first underscore."""
    return F.substring_index(col(file_name), "_", 1)


def base_name(path: str | Column) -> Column:
    return F.regexp_extract(col(path), r"([^/]*)$", 1)
