"""The yearly survey of women and children: thousands of files of many interview teams to one county table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpanel.functions.codes import roc_year_of
from civicpanel.functions.names import clean_place, resolve_renamed_counties
from civicpanel.functions.numeric import ratio
from civicpanel.sources.grids import indicator_values

CORNER = "項目"
# Indicator labels of the survey files and the columns they fill.
INDICATORS = {"受訪婦女數": "women", "有子女婦女數": "mothers", "現有子女數": "children", "理想子女數合計": "wanted_children",
              "就業婦女數": "employed"}


def survey_table(grids: DataFrame, postal: DataFrame) -> DataFrame:
    """Counts per year and county over all files that name the county.

    A team's workbook spreads a county's indicators over two sheets; they are
    put together per file first, so that ``children_per_woman`` uses only
    files that give both numbers. Text that is no number counts as missing.
    """
    values = indicator_values(grids, CORNER, list(INDICATORS)).withColumn("county", clean_place("region"))
    number = F.regexp_replace(F.trim("value"), ",", "").try_cast("decimal(20,2)").cast("bigint")
    per_file = (resolve_renamed_counties(values, "county", postal)
                .groupBy("file", "county").agg(*[F.max(F.when(F.col("label") == label, number)).alias(name)
                                                 for label, name in INDICATORS.items()]))
    both = F.col("children").isNotNull() & F.col("women").isNotNull()
    return (per_file.groupBy(roc_year_of("file").alias("year"), "county")
            .agg(F.count("*").alias("files"), *[F.sum(name).alias(name) for name in INDICATORS.values()],
                 F.sum(F.when(both, F.col("children"))).alias("_children"), F.sum(F.when(both, F.col("women"))).alias("_women"))
            .withColumn("children_per_woman", ratio("_children", "_women")).drop("_children", "_women"))
