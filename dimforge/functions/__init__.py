"""Column expressions shared by every model."""

from dimforge.functions.dates import EXTRACT_DATE_FORMATS, parse_date_text, period_columns
from dimforge.functions.keys import surrogate_key
from dimforge.functions.numeric import exact_money_sum, round_half_away, to_cents
from dimforge.functions.text import SPACE_SEPARATORS, blank_to_null, trim_spaces, upper_text

__all__ = [
    "EXTRACT_DATE_FORMATS",
    "SPACE_SEPARATORS",
    "blank_to_null",
    "exact_money_sum",
    "parse_date_text",
    "period_columns",
    "round_half_away",
    "surrogate_key",
    "to_cents",
    "trim_spaces",
    "upper_text",
]
