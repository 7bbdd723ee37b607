"""Text normalisation.

Sources arrive padded with spaces, tabs and no-break spaces, and use ``''``
or ``'nan'`` for a missing value.  Without a character list ``trim`` only removes
ASCII spaces, so it is given the full set of Unicode white-space characters (the
same set Python's ``str.isspace`` accepts).  That takes a small part of the time
of a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
# The same as a Java regex class.
WHITE_SPACE_CLASS = f"[{WHITE_SPACE}]"

# Values that mean "missing" once a string has been stripped.
BLANK_MARKERS = ("", "nan")

# Case- and accent-insensitive comparison, as the warehouse's natural keys use.
CI_AI = "UNICODE_CI_AI"
# Case-insensitive (lower-case) comparison.
CI = "UTF8_LCASE"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def null_if_blank(c: Column | str) -> Column:
    """Turn ``''`` and ``'nan'`` into NULL."""
    c = _col(c)
    return F.when(~c.isin(*BLANK_MARKERS), c)


def clean_text(c: Column | str) -> Column:
    """Strip outer white space, then map blank markers to NULL; case is kept."""
    return null_if_blank(strip_ws(c))


def ci_ai(c: Column | str) -> Column:
    """The value under a case- and accent-insensitive collation.

    Joins, grouping, ``isin`` and sorts on the result compare the way the
    warehouse's unique keys do; the original spelling is kept elsewhere.
    """
    return F.collate(_col(c), CI_AI)


def ci(c: Column | str) -> Column:
    """The value under a case-insensitive collation (airport codes)."""
    return F.collate(_col(c), CI)
