"""Traffic period parsing.

Traffic workbooks type their periods by hand: full dates, timestamps, month
and year forms, month-first and day-first dates.  A period is read with the
first pattern of ``PERIOD_FORMATS`` that consumes the whole text, stripped of
outer white space, as a real calendar date.  Month names are English in any
case, and forms without a day mean the first of the month.

The stripped text is rewritten to a numeric ``year-month-day`` string by the first
anchored regular expression that matches its layout (one CASE; month names
become numbers inside the matching branch), and that string is read by a
single cast to a date, which gives NULL for no real date without raising an
error inside.  Only a month-first text that names no real date is tried again
day-first.  The cost per row is one layout match
and one cast, and the expression stays small enough for whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airmart.functions.text import strip_ws

# Accepted period patterns, tried in this order (month before day).
PERIOD_FORMATS = (
    "yyyy-M-d",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy/M/d",
    "yyyy-M",
    "yyyy/M",
    "M/d/yyyy",
    "d/M/yyyy",
    "M/yyyy",
    "MMM yyyy",
    "MMMM yyyy",
    "MMM-yyyy",
    "d-MMM-yyyy",
    "yyyyMMdd",
)

_Y = "([0-9]{4})"
_N = "([0-9]{1,2})"
_NN = "([0-9]{2})"
_NAME = "([A-Za-z]{3,9})"
_SHORT = "([A-Za-z]{3})"

# English month names as the MMM (short) and MMMM (full) patterns read them.
SHORT_MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
FULL_MONTHS = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)

# (layout, year group, month group, day group or None, month kind) in pattern
# order.  M/d/yyyy and d/M/yyyy share a layout: it is read month-first, and
# day-first only when month-first names no real date.  MMM yyyy and MMMM
# yyyy share one too ("any": a short or a full name).
_LAYOUTS = (
    (f"{_Y}-{_N}-{_N}", 1, 2, 3, "num"),
    (f"{_Y}-{_NN}-{_NN} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", 1, 2, 3, "num"),
    (f"{_Y}/{_N}/{_N}", 1, 2, 3, "num"),
    (f"{_Y}-{_N}", 1, 2, None, "num"),
    (f"{_Y}/{_N}", 1, 2, None, "num"),
    (f"{_N}/{_N}/{_Y}", 3, 1, 2, "num"),
    (f"{_N}/{_Y}", 2, 1, None, "num"),
    (f"{_NAME} {_Y}", 2, 1, None, "any"),
    (f"{_SHORT}-{_Y}", 2, 1, None, "short"),
    (f"{_N}-{_SHORT}-{_Y}", 3, 2, 1, "short"),
    (f"{_Y}{_NN}{_NN}", 1, 2, 3, "num"),
)
_DAY_FIRST = (f"{_N}/{_N}/{_Y}", 3, 2, 1, "num")


def _month_map(kind: str) -> Column:
    names = {n: i + 1 for i, n in enumerate(SHORT_MONTHS)}
    if kind == "any":
        names.update({n: i + 1 for i, n in enumerate(FULL_MONTHS)})
    pairs = []
    for name, number in names.items():
        pairs += [F.lit(name), F.lit(str(number))]
    return F.create_map(*pairs)


def _anchored(layout: str) -> str:
    return f"^{layout}$"


def _numeric(text: Column, layout: str, gy: int, gm: int, gd, kind: str) -> Column:
    """``year-month-day`` text of one layout's groups (month names mapped)."""
    regex = _anchored(layout)
    if kind == "num":
        return F.regexp_replace(text, regex, f"${gy}-${gm}-" + (f"${gd}" if gd else "1"))
    month = F.try_element_at(_month_map(kind), F.lower(F.regexp_extract(text, regex, gm)))
    day = F.regexp_extract(text, regex, gd) if gd else F.lit("1")
    return F.concat_ws("-", F.regexp_extract(text, regex, gy), month, day)


def canonical_period(c: Column | str) -> Column:
    """``year-month-day`` text by the first accepted layout, else NULL."""
    text = strip_ws(c)
    out = None
    for layout, gy, gm, gd, kind in _LAYOUTS:
        branch = _numeric(text, layout, gy, gm, gd, kind)
        if kind != "num":
            branch = F.when(F.try_element_at(_month_map(kind), F.lower(F.regexp_extract(text, _anchored(layout), gm))).isNotNull(), branch)
        out = (F.when if out is None else out.when)(text.rlike(_anchored(layout)), branch)
    return out


def _day_first(c: Column | str) -> Column:
    text = strip_ws(c)
    layout, gy, gm, gd, kind = _DAY_FIRST
    return F.when(text.rlike(_anchored(layout)), _numeric(text, layout, gy, gm, gd, kind))


def parse_period_date(c: Column | str) -> Column:
    """The date a period names, or NULL."""
    return F.coalesce(
        canonical_period(c).try_cast("date"),
        _day_first(c).try_cast("date"),
    )


def parse_period(c: Column | str) -> Column:
    """The ``yyyyMMdd`` integer date key of a period, or NULL."""
    return F.replace(parse_period_date(c).cast("string"), F.lit("-"), F.lit("")).try_cast("int")


def names_whole_month(c: Column | str) -> Column:
    """Whether a readable period names a month and no day (``2021-03`` against ``2021-03-01``)."""
    layouts = "|".join(layout for layout, _, _, day, _ in _LAYOUTS if day is None)
    return strip_ws(c).rlike(_anchored(f"(?:{layouts})"))


def with_period_key(df: DataFrame, period: str, out: str = "date_key") -> DataFrame:
    """``df`` plus ``out``, the date key of column ``period``."""
    return df.withColumn(out, parse_period(F.col(period)))


