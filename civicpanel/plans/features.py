"""The town-year model table: demographic rollups joined to county sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpanel.functions.numeric import ratio
from civicpanel.operators.joins import checked_broadcast
from civicpanel.plans import demographics, ingest, marts
from civicpanel.plans.persons import MAX_COUNTY_ROWS
from civicpanel.storage import cut_lineage

TOWN_FEATURES = [
    "death_rate", "immigration_rate", "migration_rate", "married_rate", "divorce_rate",
    "child_dependency_ratio", "old_age_dependency_ratio", "density",
    "disposable_income_median", "unemployment_rate", "house_burden_ratio", "house_burden_yoy",
    "house_price_income_ratio", "house_price_income_yoy",
    "female_labor_ratio_20_24", "female_labor_ratio_25_29", "female_labor_ratio_30_34",
    "female_labor_ratio_35_39", "home_ownership_rate", "public_kindergarten_ratio",
    "public_children_ratio", "public_child_care_center_ratio", "child_care_cover_ratio",
]


def county_sources(demographic: DataFrame, postal: DataFrame, cells: DataFrame) -> DataFrame:
    """County-year indicators used as town features (one row per county and year)."""
    budget = ingest.family_budget_table(cells, postal).select("year", "county", "disposable_income_median")
    unemp = ingest.unemployment_table(cells, postal).select(
        "year", F.col("area").alias("county"), F.col("total").alias("unemployment_rate"))
    burden = (ingest.house_burden_table(cells).filter(F.col("season") == 4)
              .select("year", F.col("city").alias("county"),
                      F.col("mbr").alias("house_burden_ratio"), F.col("year_change_mbr").alias("house_burden_yoy"),
                      F.col("pir").alias("house_price_income_ratio"),
                      F.col("year_change_pir").alias("house_price_income_yoy")))
    labour = ingest.labour_table(cells, postal).select(
        "year", F.col("area").alias("county"),
        *[F.col(f"age_{lo}_{hi}_female").alias(f"female_labor_ratio_{lo}_{hi}")
          for lo, hi in ingest.AGE_BANDS[1:5]])
    home = ingest.home_ownership_table(cells, postal)
    kinder = ingest.kindergarten_table(cells, postal).select(
        "year", "county",
        ratio("public_school_nums", "total_school_nums", 1.0, 4).alias("public_kindergarten_ratio"),
        ratio("public_children", "total_children", 1.0, 4).alias("public_children_ratio"))
    care = ingest.childcare_table(cells, postal).select(
        (F.col("year") - 1911).alias("year"), F.col("city").alias("county"),
        ratio("public_to_private_childcare_center", "totla_childcare_center", 1.0, 4)
        .alias("public_child_care_center_ratio"))
    cover = marts.childcare_coverage(demographic, postal, cells).select("year", "county", "child_care_cover_ratio")
    out = budget
    for src in (unemp, burden, labour, home, kinder, care, cover):
        out = out.join(src, ["year", "county"], "full")
    return out


def town_features(demographic: DataFrame, postal: DataFrame, cells: DataFrame) -> DataFrame:
    """23 features per town and year with ``predictY`` (birth rate) and
    ``predictYClass`` (1 when it rose from the town's previous year).
    County figures and densities that are not known stay null."""
    rates = demographics.town_demographic_rates(demographic)
    dens = demographics.town_density(demographic)
    prev = rates.select("county_id", "town_id", (F.col("year") + 1).alias("year"),
                        F.col("birth_rate").alias("lag_birth_rate"))
    counties = county_sources(demographic, postal, cells)
    joined = (rates.join(dens, ["year", "county", "town"], "left")
              .join(prev, ["year", "county_id", "town_id"], "left")
              .join(counties, ["year", "county"], "left"))
    return (joined.select("year", "town_id", "county", "town", *TOWN_FEATURES, "lag_birth_rate",
                          F.col("birth_rate").alias("predictY"),
                          F.when(F.col("birth_rate") > F.col("lag_birth_rate"), 1).otherwise(0).alias("predictYClass")))


def complete_town_features(demographic: DataFrame, postal: DataFrame, cells: DataFrame,
                           years: tuple[int, int] = (105, 108)) -> DataFrame:
    """The town model table before incomplete rows are dropped.

    Island counties, whose codes start with 0, are left out. ``rise`` compares
    with the town's previous observed year. A figure that its source lacks is
    null, never 0. The last of ``years`` is the test year.
    """
    by_year = Window.partitionBy("county_id", "town_id").orderBy("year")
    rates = (demographics.town_demographic_rates(demographic).filter(~F.col("county_id").startswith("0"))
             .withColumn("rise", F.when(F.col("birth_rate") > F.lag("birth_rate").over(by_year), 1).otherwise(0))
             .filter(F.col("year").between(*years)))
    counties = checked_broadcast(cut_lineage(county_sources(demographic, postal, cells)), MAX_COUNTY_ROWS)
    changes = {c: F.round(c, 2) for c in ("house_burden_yoy", "house_price_income_yoy")}
    return (rates.join(demographics.town_density(demographic), ["year", "county", "town"], "left")
            .join(counties, ["year", "county"], "left").withColumns(changes)
            .withColumn("split", F.when(F.col("year") == years[1], "test").otherwise("train"))
            .select("year", "county_id", "town_id", "county", "town", "split", "birth_rate", "rise", *TOWN_FEATURES))
