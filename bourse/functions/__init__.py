"""Column expressions shared by batch and streaming jobs."""

from bourse.functions.dates import is_valid_trading_date, parse_trading_date
from bourse.functions.numeric import (
    difference,
    exact,
    mean_half_up,
    percent_change,
    ratio_half_up,
    to_double,
)
from bourse.functions.records import (
    decode_records,
    decode_with_schema,
    encode_record,
    is_json_object,
    parse_json_text,
)
from bourse.functions.text import first_location, headquarters_city

__all__ = [
    "decode_records",
    "decode_with_schema",
    "difference",
    "encode_record",
    "exact",
    "first_location",
    "headquarters_city",
    "is_json_object",
    "is_valid_trading_date",
    "mean_half_up",
    "parse_json_text",
    "parse_trading_date",
    "percent_change",
    "ratio_half_up",
    "to_double",
]
