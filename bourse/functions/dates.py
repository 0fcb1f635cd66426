"""Day-first trading dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One- or two-digit day and month, four-digit year, slashes, nothing else.
TRADING_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
TRADING_DATE_FORMAT = "d/M/yyyy"


def parse_trading_date(col: Column | str) -> Column:
    """``D/M/YYYY`` text to a date; NULL for anything else or an impossible day."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(
        c.rlike(TRADING_DATE_SHAPE), F.try_to_date(c, TRADING_DATE_FORMAT)
    )


def is_valid_trading_date(col: Column | str) -> Column:
    """True when the text names a real day as ``D/M/YYYY``; False for NULL."""
    return F.coalesce(parse_trading_date(col).isNotNull(), F.lit(False))
