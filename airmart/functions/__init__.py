"""Column expressions that clean single values; all run inside the JVM."""

from airmart.functions.text import strip_ws, null_if_blank, clean_text, ci_ai, ci
from airmart.functions.numbers import parse_whole_number, parse_marked_year
from airmart.functions.money import parse_money
from airmart.functions.periods import PERIOD_FORMATS, parse_period
from airmart.functions.calendar import annual_date_key, calendar_columns

__all__ = [
    "strip_ws",
    "null_if_blank",
    "clean_text",
    "ci_ai",
    "ci",
    "parse_whole_number",
    "parse_marked_year",
    "parse_money",
    "PERIOD_FORMATS",
    "parse_period",
    "annual_date_key",
    "calendar_columns",
]
