"""Column expressions: time parsing, durations, star flags, review costs,
great-circle distance.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

# The one accepted time layout, 'YYYY-MM-DD HH:MM:SS'. Anything else (empty or
# blank text, other layouts, impossible dates) counts as missing.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

SECONDS_PER_DAY = 86400.0
EARTH_RADIUS_KM = 6371.0

# Cost charged to the platform for a review, by score: 1, 2 and 3 stars cost
# 100, 50 and 40; 4 and 5 stars, and missing scores, cost nothing.
REVIEW_COSTS: dict[int, float] = {1: 100.0, 2: 50.0, 3: 40.0}


def parse_time(col: Column | str) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' text to ``timestamp_ntz``; other text -> NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz"))


def unparsable_time(col: Column | str) -> Column:
    """True for present text that is not a valid time."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & parse_time(c).isNull()


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """(end - start) in seconds as a double, signed; NULL if either is NULL.

    Zone-less timestamps are subtracted as wall-clock values, so the result
    does not depend on the session time zone (no daylight-saving shifts).
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    span = e - s
    whole = (F.extract(F.lit("DAY"), span) * 86400 + F.extract(F.lit("HOUR"), span) * 3600
             + F.extract(F.lit("MINUTE"), span) * 60)
    return whole.cast("double") + F.extract(F.lit("SECOND"), span).cast("double")


def days_between(start: Column | str, end: Column | str) -> Column:
    """(end - start) in fractional days, signed; NULL if either is NULL."""
    return seconds_between(start, end) / F.lit(SECONDS_PER_DAY)


def read_number(col: Column, dtype: DataType) -> Column:
    """A number of type ``dtype`` from text or another number; NULL if it can't be read as one.

    Whole numbers may be written as decimals (``40.0``), as exports do for columns with missing
    values. A fraction isn't rounded to a whole number, and NaN counts as missing.
    """
    number = col.try_cast("double")
    if isinstance(dtype, (DoubleType, FloatType)):
        return null_if_nan(number.cast(dtype))
    return F.coalesce(F.when(number == F.floor(number), col.try_cast(dtype)),
                      F.when(number == F.floor(number), number.try_cast(dtype)))


def unreadable_number(col: Column, dtype: DataType) -> Column:
    """True for a present value that ``read_number`` can't read; NaN is none."""
    return col.isNotNull() & ~F.coalesce(F.isnan(col.try_cast("double")), F.lit(False)) & read_number(col, dtype).isNull()


def positive_part(x: Column) -> Column:
    """x when positive, 0.0 when zero or negative, NULL when NULL.

    ``greatest(x, 0)`` would turn NULL into 0, so it is not used.
    """
    return F.when(x > 0, x).when(x.isNotNull(), F.lit(0.0))


def exact_sum(value: Column | str) -> Column:
    """Sum that does not depend on row order or partitioning, as a decimal.

    Doubles added in another order differ in their last digits; decimals with ten
    places do not. Convert the final figure to double once.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(v.cast("decimal(28,10)"))


def star_flag(score: Column | str, stars: int) -> Column:
    """1 if the score equals ``stars``, else 0 (also for a missing score)."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s == stars, 1).otherwise(0).cast("int")


def review_cost(score: Column | str, costs: dict[int, float] | None = None) -> Column:
    """Platform cost of one review row; 0.0 for other or missing scores."""
    s = F.col(score) if isinstance(score, str) else score
    out = None
    for stars, cost in sorted((costs or REVIEW_COSTS).items()):
        out = (F.when(s == stars, F.lit(float(cost))) if out is None
               else out.when(s == stars, F.lit(float(cost))))
    return out.otherwise(F.lit(0.0)) if out is not None else F.lit(0.0)


def haversine_km(lng1: Column, lat1: Column, lng2: Column, lat2: Column) -> Column:
    """Great-circle distance in km between two (longitude, latitude) points.

    NULL if any coordinate is NULL. Rounding can push the inner term just above
    1, where asin is undefined, so it is capped at 1 (``least`` would turn NULL
    into 1, so ``when`` is used).
    """
    rlat1, rlat2 = F.radians(lat1), F.radians(lat2)
    dlat = rlat2 - rlat1
    dlng = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(rlat1) * F.cos(rlat2) * F.pow(F.sin(dlng / 2), 2)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return 2 * F.lit(EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def null_if_nan(col: Column | str) -> Column:
    """NaN becomes NULL, so that missing numbers behave one way everywhere."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)
