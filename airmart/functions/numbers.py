"""Whole-number and year parsing.

A count is accepted when, after the junk characters are deleted and the outer
white space is stripped, it is an optionally signed run of ASCII digits with
at most a fraction of zeros (``'12.0'``).  Anything else - ``'12.5'``,
``'1e3'``, ``'n/a'``, an empty string - gives NULL, as does a value that does
not fit the target type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airmart.functions.text import strip_ws, _col

# Signed digits with an optional all-zero fraction.
WHOLE_NUMBER_PATTERN = r"^([+-]?[0-9]+)(\.0*)?$"

# Junk characters deleted before parsing airport passenger counts.
PASSENGER_JUNK = ",—N/A"
# Junk characters deleted before parsing movement and country passenger counts.
COUNT_JUNK = ",—"


def _delete_chars(c: Column, chars: str) -> Column:
    return F.translate(c, chars, "") if chars else c


def parse_whole_number(c: Column | str, junk: str = "", to: str = "bigint") -> Column:
    """Delete each character of ``junk`` (no digits), strip, and parse a whole number.

    The digits before the decimal point are cast to ``to`` with ``try_cast``,
    so an out-of-range value is NULL rather than an error.
    """
    raw = _col(c)
    text = strip_ws(_delete_chars(raw, junk))
    # Other texts give '', which is no number.  It becomes NULL before the cast, as one that fails raises inside.
    cleaned = F.nullif(F.regexp_extract(text, WHOLE_NUMBER_PATTERN, 1), F.lit(""))
    # Most counts are digits alone and need no cleaning.
    digits = _delete_chars(raw, "0123456789") == ""
    return F.when(digits & (raw != ""), raw).when(raw != "", cleaned).try_cast(to)


def parse_marked_year(c: Column | str, marker: str) -> Column:
    """Delete each occurrence of the footnote ``marker``, strip, parse an int.

    ``'2021x'`` with marker ``'x'`` gives 2021 and ``'202x'`` gives 202; the
    marker is matched case-sensitively, so ``'2021X'`` is NULL.  Unlike a
    count, a year has no fraction: ``'2021.0'`` is NULL.
    """
    text = strip_ws(F.replace(_col(c), F.lit(marker), F.lit("")))
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))
