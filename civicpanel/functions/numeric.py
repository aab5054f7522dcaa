"""Numeric helpers: parsing published numbers, rounding, ratios and recodes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str, dtype: str = "double",
                 missing: tuple[str, ...] = ("-",)) -> Column:
    """Published text to a number: thousands commas dropped, missing tokens null."""
    text = F.trim(_col(c))
    cleaned = F.regexp_replace(text, ",", "")
    return F.when(text.isin(*missing), F.lit(None)).otherwise(cleaned.try_cast(dtype))


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round half away from zero (decimal semantics, as SQL ROUND on decimals)."""
    return F.round(_col(c), digits)


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round half to even."""
    return F.bround(_col(c), digits)


def ratio(num: Column | str, den: Column | str, scale: float = 1.0,
          digits: int | None = None) -> Column:
    """``num / den · scale``; null when the denominator is 0 or null."""
    value = F.try_divide(_col(num).cast("double"), _col(den).cast("double")) * F.lit(scale)
    return value if digits is None else round_half_up(value, digits)


def recode(c: Column | str, mapping: Mapping[str, int], dtype: str = "int") -> Column:
    """Map codes through ``mapping``; unmapped values pass to a cast."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    c = _col(c)
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), c.try_cast(dtype)).cast(dtype)


def flag_above(c: Column | str, threshold: float) -> Column:
    """1 when strictly greater than ``threshold``, else 0 (null gives 0)."""
    return F.when(_col(c) > F.lit(threshold), 1).otherwise(0)


def sigmoid(c: Column | str) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(c)))
