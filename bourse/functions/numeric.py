"""Exact decimal arithmetic with rounding half away from zero.

Prices arrive as doubles.  Means of cent values often land exactly on half a
cent, where a double sum's order decides which way it rounds, and Spark's
decimal ``avg`` rounds to ten places before any later ``round``, which can
round twice on large groups.  These helpers take values as decimals, keep
sums exact and round once, with integer quotient and remainder, so a mean
is the same however the rows are partitioned.

Decimals hold 38 digits.  Numbers too large for them, which only bad input
holds, are worked out as doubles, so that one of them spoils neither the
other rows nor the query.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Decimal carrier for input values: 38 digits, the given number of places.
INPUT_PLACES = 6
OUTPUT_PLACES = 2


def exact(col: Column | str, places: int = INPUT_PLACES) -> Column:
    """Take a number as a decimal with ``places`` fraction digits."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(DecimalType(38, places))


def to_double(col: Column) -> Column:
    return col.cast("double")


def ratio_half_up(num: Column, den: Column, places: int = OUTPUT_PLACES) -> Column:
    """``num / den`` rounded to ``places`` with halves away from zero, exactly.

    Both sides are decimals (or integers).  NULL when either side is NULL or
    ``den`` is zero.
    """
    unit = F.lit(10**places).cast(DecimalType(20, 0))
    n = F.abs(num) * unit
    d = F.nullif(F.abs(den), F.lit(0))
    rem = n % d
    whole = (n - rem) / d
    units = whole + F.when(rem * 2 >= d, F.lit(1)).otherwise(F.lit(0))
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -units).otherwise(units)
    return (signed / unit).cast(DecimalType(38, places))


# Below this magnitude a double with at most six decimals splits exactly into
# a whole part and a fraction in millionths using double arithmetic alone.
_FAST_LIMIT = 1e9
# Means sum whole units as longs below this magnitude; doubles from here on hold no cents.
_LONG_LIMIT = 1e15
# Decimals hold prices below this magnitude, and their products with 10^4, at up to twelve places.
_DECIMAL_LIMIT = 1e20


def _below(x: Column, limit: float) -> Column:
    """The number, or NULL where it is NaN or reaches ``limit``."""
    return F.when(F.abs(x) < limit, x)


def _unit_parts(x: Column, places: int) -> tuple[Column, Column]:
    """``x`` as whole units and a fraction in ``10**-places`` units, both longs.

    ``whole * 10**places + fraction`` equals ``x`` taken as a decimal with
    ``places`` fraction digits, halves away from zero.  Small values use
    double arithmetic, which is exact there and keeps the per-row work in long
    and double registers; larger ones go through a decimal cast.
    """
    scale = 10**places
    size = F.abs(x)
    fast_whole = F.floor(size)
    fast_fraction = F.floor((size - fast_whole) * float(scale) + 0.5)
    d = exact(size, places)
    slow_whole = F.floor(d)
    slow_fraction = ((d - slow_whole) * scale).cast("long")
    small = size < _FAST_LIMIT
    whole = F.when(small, fast_whole).otherwise(slow_whole.cast("long"))
    fraction = F.when(small, fast_fraction).otherwise(slow_fraction)
    return F.when(x < 0, -whole).otherwise(whole), F.when(x < 0, -fraction).otherwise(fraction)


def _number(col: Column | str) -> Column:
    """The value, with NaN as NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def mean_parts(col: Column | str, input_places: int = INPUT_PLACES) -> list[Column]:
    """Partial aggregates of a mean: whole-unit sum, fraction sum, sum of very large values, count.

    Keeping them apart lets a streaming aggregation hold the same state the
    batch job computes and apply :func:`mean_from_parts` on output.
    """
    c = _number(col)
    whole, fraction = _unit_parts(_below(c, _LONG_LIMIT), input_places)
    return [F.sum(whole), F.sum(fraction), F.sum(F.when(F.abs(c) >= _LONG_LIMIT, c)), F.count(c)]


def _mean(total: Column, unit: int, large: Column, count: Column, places: int) -> Column:
    """Mean of ``total / unit`` and ``large`` as a double; exact where there are no large values."""
    n = count.cast(DecimalType(38, 0))
    rough = (F.coalesce(to_double(total) / unit, F.lit(0.0)) + large) / F.nullif(count, F.lit(0))
    return F.when(large.isNull(), to_double(ratio_half_up(total, n * unit, places))).otherwise(F.round(rough, places))


def mean_from_parts(
    whole: Column, fraction: Column, large: Column, count: Column,
    places: int = OUTPUT_PLACES, input_places: int = INPUT_PLACES,
) -> Column:
    """The rounded mean from :func:`mean_parts` (NULL when the count is 0)."""
    scale = 10**input_places
    total = whole.cast(DecimalType(38, 0)) * scale + fraction.cast(DecimalType(38, 0))
    return _mean(total, scale, large, count, places)


def mean_half_up(
    col: Column | str, places: int = OUTPUT_PLACES, input_places: int = INPUT_PLACES
) -> Column:
    """Aggregate: exact mean of the non-NULL values, rounded once, as a double.

    Values are taken as decimals with ``input_places`` fraction digits.  With
    six places or fewer the running sums are two longs (whole units and
    fractions), which aggregate as fast as a double sum; partial sums and
    counts combine map-side, so a hot key costs no more than any other key.
    A group with values of 10^15 or more (10^20 with more places) has a double's precision.
    """
    if input_places <= INPUT_PLACES:
        return mean_from_parts(*mean_parts(col, input_places), places, input_places)
    c = _number(col)
    large = F.sum(F.when(F.abs(c) >= _DECIMAL_LIMIT, c))
    return _mean(F.sum(exact(_below(c, _DECIMAL_LIMIT), input_places)), 1, large, F.count(c), places)


def percent_change(start: Column | str, end: Column | str, input_places: int = INPUT_PLACES) -> Column:
    """``(end - start) * 100 / start`` of two doubles, rounded once to two places; NULL for a zero start.

    Exact for numbers below 10^20 with at most ``input_places`` fraction
    digits (up to twelve).  Others are divided as doubles, which may round a
    near tie the other way.
    """
    a, b = (F.col(c) if isinstance(c, str) else c for c in (start, end))

    def units(x: Column) -> Column:
        taken = exact(_below(x, _DECIMAL_LIMIT), input_places)
        whole = (taken * F.lit(10**input_places).cast(DecimalType(input_places + 1, 0))).cast(DecimalType(38, 0))
        return F.when(to_double(taken) == x, whole)

    precise = ratio_half_up((units(b) - units(a)) * 100, units(a))
    rough = F.round((b - a) / F.nullif(a, F.lit(0.0)) * 100, OUTPUT_PLACES)
    return F.coalesce(to_double(precise), _number(rough))


def difference(start: Column | str, end: Column | str) -> Column:
    """``end - start`` of two doubles with at most two places, free of binary rounding below 10^20."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    precise = exact(_below(b, _DECIMAL_LIMIT), OUTPUT_PLACES) - exact(_below(a, _DECIMAL_LIMIT), OUTPUT_PLACES)
    return F.coalesce(to_double(precise), b - a)
