"""Place-name cleaning.

Sources spell the same county or town in several ways: with spaces (including
the ideographic space U+3000) inside or around the name, with the common form
台 instead of the formal 臺, with 巿 (U+5DFF) typed for 市, or with the old
``…縣`` name of a county that has since become a ``…市``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Java's \s misses U+3000 unless Unicode character classes are switched on.
_WHITESPACE = r"(?U)\s+"

# Character repairs applied to names: common form -> formal form.
TAI_COMMON, TAI_FORMAL = "台", "臺"
SHI_LOOKALIKE, SHI = "巿", "市"


def strip_whitespace(c: Column | str) -> Column:
    """Remove every whitespace character, the ideographic space included."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, _WHITESPACE, "")


def clean_place(c: Column | str, fix_shi: bool = False) -> Column:
    """Whitespace removed and 台 written 臺; optionally 巿 written 市."""
    src, dst = TAI_COMMON, TAI_FORMAL
    if fix_shi:
        src, dst = src + SHI_LOOKALIKE, dst + SHI
    return F.translate(strip_whitespace(c), src, dst)


def renamed_county_map(postal: DataFrame) -> DataFrame:
    """Old ``…縣`` spellings of counties the zip directory lists as ``…市``.

    Returns ``(variant, canonical)``; a ``…縣`` that is itself a listed county
    is never remapped. The result is bounded by the number of counties.
    """
    counties = postal.select(F.col("countyname").alias("canonical")).distinct()
    variants = (counties.filter(F.col("canonical").endswith("市"))
                .select(F.concat(F.expr("substring(canonical, 1, char_length(canonical) - 1)"),
                                 F.lit("縣")).alias("variant"), "canonical"))
    return variants.join(counties.withColumnRenamed("canonical", "variant"), "variant", "left_anti")


def resolve_renamed_counties(df: DataFrame, column: str, postal: DataFrame) -> DataFrame:
    """Replace old ``…縣`` county names in ``column`` by their ``…市`` form.

    One left join against the county-level map, which is broadcast: it holds
    at most one row per county of the zip directory.
    """
    mapping = F.broadcast(renamed_county_map(postal)
                          .withColumnRenamed("variant", "_variant")
                          .withColumnRenamed("canonical", "_canonical"))
    out = df.join(mapping, F.col(column) == F.col("_variant"), "left")
    return (out.withColumn(column, F.coalesce(F.col("_canonical"), F.col(column)))
            .drop("_variant", "_canonical"))
