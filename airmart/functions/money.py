"""Money parsing for annual-report amounts.

The rules, applied to the value stripped of outer white space:

* currency is ``'USD'`` when the text contains ``USD`` (case-sensitive) and
  does not contain ``Rs.``; otherwise ``'LKR'``;
* text that starts with ``(`` and ends with ``)`` loses both and is negated;
* ``Rs.`` in any case, the letters u, s, d, r, l and k in any case, commas,
  white space, the em dash and ``N/A`` are deleted;
* what remains must be a signed decimal number; it is rounded half up to
  DECIMAL(20,2).  Otherwise value and currency are both NULL.

``keep_decimal_point=False`` also deletes every ``.`` (``'USD 1,234.50'``
becomes 123450), the rule some older figures were loaded with; it is kept so
such figures can be reproduced and compared.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airmart.functions.text import WHITE_SPACE_CLASS, strip_ws, _col

DECIMAL_TYPE = "decimal(20,2)"

# A signed decimal number: digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

_DELETE_DEFAULT = "(?i)rs\\.|[dklrsu,]|" + WHITE_SPACE_CLASS
_DELETE_NO_POINT = "(?i)rs\\.|[dklrsu,.]|" + WHITE_SPACE_CLASS


def parse_money(c: Column | str, keep_decimal_point: bool = True) -> tuple[Column, Column]:
    """Return ``(value, currency)`` columns for a raw amount column."""
    text = strip_ws(_col(c))
    currency = F.when(text.contains("USD") & ~text.contains("Rs."), F.lit("USD")).otherwise(F.lit("LKR"))
    enclosed = text.startswith("(") & text.endswith(")")
    inner = F.when(enclosed, text.substr(F.lit(2), F.length(text) - 2)).otherwise(text)
    digits = F.regexp_replace(inner, _DELETE_DEFAULT if keep_decimal_point else _DELETE_NO_POINT, "")
    digits = F.replace(F.replace(digits, F.lit("—"), F.lit("")), F.lit("N/A"), F.lit(""))
    parsed = F.when(digits.rlike(DECIMAL_PATTERN), digits.try_cast(DECIMAL_TYPE))
    value = F.when(enclosed, -parsed).otherwise(parsed)
    return value, F.when(value.isNotNull(), currency)
