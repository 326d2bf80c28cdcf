"""Date rules for integer ``yyyymmdd`` dates and ages."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.cleanse import ident


def _eight_characters_sql(raw: str) -> str:
    """SQL: the decimal text of an integer (sign included) is eight characters."""
    return (f"(({raw} BETWEEN 10000000 AND 99999999) "
            f"OR ({raw} BETWEEN -9999999 AND -1000000))")


def int_date(c: str, strict: bool = True) -> Column:
    """Parse a ``yyyymmdd`` integer column into a DATE.

    NULL, 0 and values whose decimal text (sign included) is not eight
    characters give NULL.  With ``strict`` an eight-character value that is
    not a calendar date (including a negative one) fails the job, since it
    means the extract is corrupt; otherwise it gives NULL.  The date is built
    arithmetically from the integer's digits, not by formatting and parsing
    text.
    """
    raw = ident(c)
    parts = f"CAST({raw} div 10000 AS INT), CAST(pmod({raw} div 100, 100) AS INT), " \
            f"CAST(pmod({raw}, 100) AS INT)"
    parsed = (f"make_date({parts})" if strict
              else f"CAST(try_make_timestamp_ntz({parts}, 0, 0, 0) AS DATE)")
    negative = (f"CAST(raise_error(concat('not a calendar date: ', {raw})) AS DATE)" if strict
                else "CAST(NULL AS DATE)")
    return F.expr(f"CASE WHEN {_eight_characters_sql(raw)} THEN "
                  f"CASE WHEN {raw} < 0 THEN {negative} ELSE {parsed} END END")


def int_date_fails(c: str, as_of: _dt.date) -> Column:
    """True for an implausible integer date: <= 0, not eight characters, or after ``as_of``."""
    raw = ident(c)
    limit = as_of.year * 10000 + as_of.month * 100 + as_of.day
    return F.expr(f"({raw} <= 0 OR NOT {_eight_characters_sql(raw)} OR {raw} > {limit})")


def years_between_whole(born: Column, on: Column) -> Column:
    """Whole years from ``born`` to ``on``; a birthday on ``on`` counts."""
    years = F.year(on) - F.year(born)
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born)))
    return years - F.when(before_birthday, 1).otherwise(0)


def month_start(c: Column) -> Column:
    return F.trunc(c, "month")
