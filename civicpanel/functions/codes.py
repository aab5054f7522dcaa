"""Codes and periods.

Codes are digit strings: county 5 digits, town 8, village 11 (town code plus
three). The two island counties' codes begin with ``0``, which some sources
drop. Years are ROC years (Gregorian − 1911), written ``108``, ``108Y``,
``108年`` or ``108Q4``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROC_OFFSET = 1911


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def roc_year_of(c: Column | str) -> Column:
    """Leading digits of a period label as an integer (``108Y`` -> 108)."""
    return F.regexp_extract(_col(c), r"^(\d+)", 1).try_cast("int")


def parse_quarter(c: Column | str) -> tuple[Column, Column]:
    """``108Q4`` -> (108, 4); anything else gives nulls."""
    pattern = r"^(\d+)Q([1-4])$"
    return (F.regexp_extract(_col(c), pattern, 1).try_cast("int"),
            F.regexp_extract(_col(c), pattern, 2).try_cast("int"))


def town_code(c: Column | str) -> Column:
    """Restore the dropped leading zero of a 7-character town code."""
    c = _col(c)
    return F.when(F.char_length(c) == 7, F.concat(F.lit("0"), c)).otherwise(c)


def village_code(c: Column | str) -> Column:
    """Village code without hyphen; a 10-character code regains its leading zero."""
    bare = F.regexp_replace(_col(c), "-", "")
    return F.when(F.char_length(bare) == 10, F.concat(F.lit("0"), bare)).otherwise(bare)


def postal_code_in(c: Column | str) -> Column:
    """The integer inside the first ``[digits]`` of an address, else null."""
    return F.regexp_extract(_col(c), r"\[(\d+)\]", 1).try_cast("int")


def roc_date(c: Column | str) -> Column:
    """ROC ``yyymmdd`` text to a date; malformed or impossible days give null."""
    c = _col(c)
    ok = c.rlike(r"^\d{7}$")
    iso = F.concat_ws("-", (F.substring(c, 1, 3).cast("int") + ROC_OFFSET).cast("string"),
                      F.substring(c, 4, 2), F.substring(c, 6, 2))
    return F.when(ok, F.try_to_timestamp(iso, F.lit("yyyy-MM-dd")).cast("date"))


def age_in_year(roc_year: Column | str, born: Column | str) -> Column:
    """Age in a ROC year, counted by calendar years only (the day is ignored)."""
    return (_col(roc_year) + ROC_OFFSET) - F.year(_col(born))
