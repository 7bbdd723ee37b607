"""Calendar attributes of integer ``yyyyMMdd`` date keys.

Annual figures (financial years, country years) sit on the first of January
of their year, so their key is ``year * 10000 + 101``.  Years below 1000 are
legal (a footnoted ``202x`` becomes year 202, key 2020101, 0202-01-01).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airmart.functions.text import _col


def annual_date_key(year: Column | str) -> Column:
    """``year * 10000 + 101`` as an int; NULL when it does not fit an int."""
    key = _col(year).cast("bigint") * 10000 + 101
    return F.when(key.between(-(2**31), 2**31 - 1), key.cast("int"))


def date_of_key(key: Column | str) -> Column:
    """The calendar date of a ``yyyyMMdd`` key, or NULL when it names none.

    Keys of years 0 to 9999 are read, zero-padded to eight digits so that year
    202 reads as 0202.  A later year has no date: SQL dates end with 9999.
    """
    k = _col(key)
    return F.when(k.between(0, 99991231), F.try_to_date(F.lpad(k.cast("string"), 8, "0"), "yyyyMMdd"))


def calendar_columns(key: Column | str) -> list[Column]:
    """The date dimension's columns derived from a key column.

    ``day_of_week`` counts from Sunday = 1 to Saturday = 7 and
    ``is_weekend`` is 1 on Saturdays and Sundays.
    """
    k = _col(key)
    d = date_of_key(k)
    dow = F.dayofweek(d)
    return [
        k.cast("int").alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day"),
        dow.alias("day_of_week"),
        F.when(dow.isin(1, 7), 1).otherwise(0).alias("is_weekend"),
    ]
