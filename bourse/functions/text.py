"""Text helpers for listing attributes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_location(col: Column | str) -> Column:
    """Text before the first ``;``, or all of it; commas do not split."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, ";", 1)


def headquarters_city(col: Column | str) -> Column:
    """City part of a ``City; Country`` value with surrounding spaces removed.

    Spark's ``trim`` strips only U+0020; case, other whitespace and Unicode form are kept.
    """
    return F.trim(first_location(col))
