"""Kindergarten directory from fetched listing pages, and supply per town."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpanel.functions.codes import postal_code_in
from civicpanel.functions.names import clean_place
from civicpanel.functions.numeric import ratio
from civicpanel.operators.joins import checked_broadcast
from civicpanel.plans.demographics import prepared, row_sum
from civicpanel.sources.pages import extract_records

DIRECTORY_COLUMNS = ["page_id", "row_idx", "name", "county", "types", "address", "tel", "web_url",
                     "quota", "free_5", "quasi_public", "after_school", "postal_code", "town"]
PUBLIC, PRIVATE = "公立", "私立"
MAX_ZIP_ROWS = 100_000


def school_directory(pages: DataFrame, postal: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(directory, quarantined pages)``.

    Each school's town comes from the zip code in its address; a zip code
    shared by two towns gives the school twice, once per town.
    """
    records, bad = extract_records(pages)
    records = (records.withColumn("quota", F.when(F.trim("quota") == "", None)
                                  .otherwise(F.col("quota").try_cast("int")))
               .withColumn("postal_code", postal_code_in("address")))
    zips = checked_broadcast(postal.select(F.col("zipcode").alias("postal_code"),
                                           F.col("townname").alias("town")), MAX_ZIP_ROWS)
    return records.join(zips, "postal_code", "left").select(*DIRECTORY_COLUMNS), bad


def town_kindergarten_supply(directory: DataFrame) -> DataFrame:
    """Schools, public and private counts and approved places per (county, town)."""
    return (directory.filter(F.col("town").isNotNull())
            .withColumn("county", clean_place("county"))
            .groupBy("county", "town")
            .agg(F.count(F.lit(1)).alias("schools"),
                 F.count(F.when(F.col("types") == PUBLIC, 1)).alias("public_schools"),
                 F.count(F.when(F.col("types") == PRIVATE, 1)).alias("private_schools"),
                 F.sum("quota").alias("quota_total")))


def kindergarten_place_gap(demographic: DataFrame, directory: DataFrame, year: int = 109) -> DataFrame:
    """Children aged 3 to 6 of every town of ``year`` against the approved places of its kindergartens.

    A town without kindergartens has 0 places; where one of them has no known
    quota at all, places and gap are null.
    """
    towns = (prepared(demographic).filter(F.col("year") == year).groupBy("county", "town")
             .agg(F.sum(row_sum("column111", "column112", "column113", "column114")).alias("children")))
    supply = town_kindergarten_supply(directory).select("county", "town", "schools", F.col("quota_total").alias("places"))
    none = F.col("schools").isNull()
    return (towns.join(supply, ["county", "town"], "left")
            .select("county", "town", "children", F.coalesce("schools", F.lit(0)).alias("schools"),
                    F.when(none, F.lit(0)).otherwise(F.col("places")).alias("places"))
            .withColumn("gap", F.col("children") - F.col("places")).withColumn("places_per_child", ratio("places", "children")))
