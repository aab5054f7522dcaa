"""Village-year population counts rolled up to towns and counties.

The published ``demographic`` table has one row per village and year with
counts under the publisher's column numbers (``column2`` population,
``column52`` births, ...). Rates are always ratios of sums over villages,
never means of village rates, so a large village weighs by its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpanel.functions.codes import roc_year_of, town_code, village_code
from civicpanel.functions.numeric import ratio
from civicpanel.operators.aggregate import pooled_density, row_sum
from civicpanel.sources.tables import DEMOGRAPHIC_MEASURES, distinct_rows

TOWN_KEYS = ["year", "county_id", "county", "town_id", "town"]


def prepared(demographic: DataFrame) -> DataFrame:
    """Copies removed, ``year`` parsed from ``108Y`` and town codes repaired."""
    return (distinct_rows(demographic, "demographic")
            .withColumn("year", roc_year_of("info_time"))
            .withColumn("town_id", town_code("town_id")))


def _town_sums(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("column2").alias("population"),
        F.sum("column52").alias("births_nums"),
        F.sum("column59").alias("deaths_nums"),
        F.sum("column66").alias("immigration_nums"),
        F.sum("column67").alias("migration_nums"),
        F.sum("column60").alias("married_pairs"),
        F.sum("column62").alias("divorce_pairs"),
        F.sum(row_sum("column108", "column109", "column110")).alias("age_0_2_population"),
        F.sum(row_sum("column111", "column112", "column113", "column114")).alias("age_3_6_population"),
        F.sum("column33").alias("_c33"), F.sum("column34").alias("_c34"),
        F.sum("column35").alias("_c35"), F.sum("column68").alias("_c68"),
        F.sum("column69").alias("_c69"), F.sum("column82").alias("_c82"),
        F.sum(F.col("column52") - F.col("column59")).alias("_natural"),
        F.sum(F.col("column66") - F.col("column67")).alias("_social"),
    )


RATE_COLUMNS = [
    "birth_rate", "death_rate", "immigration_rate", "migration_rate",
    "nature_increase_rate", "social_increase_rate", "toddler_population",
    "worker_population", "elderly_population", "aboriginal_population_ratio",
    "child_dependency_ratio", "old_age_dependency_ratio", "married_rate", "divorce_rate",
]
COUNT_COLUMNS = [
    "population", "births_nums", "deaths_nums", "immigration_nums", "migration_nums",
    "married_pairs", "divorce_pairs", "age_0_2_population", "age_3_6_population",
]


def demographic_rates(df: DataFrame, keys: list[str]) -> DataFrame:
    """Population sums and fourteen rates per key, each a ratio of sums.

    Per-thousand rates use population; dependency ratios use working-age
    population; all are rounded half away from zero to 4 places except the
    marriage and divorce rates (2 places). Zero denominators give null.
    """
    sums = _town_sums(df, keys)
    p = F.col("population")
    return sums.select(
        *keys, *COUNT_COLUMNS,
        ratio("births_nums", p, 1000, 4).alias("birth_rate"),
        ratio("deaths_nums", p, 1000, 4).alias("death_rate"),
        ratio(F.col("immigration_nums") - F.col("_c68"), p, 1000, 4).alias("immigration_rate"),
        ratio(F.col("migration_nums") - F.col("_c69"), p, 1000, 4).alias("migration_rate"),
        ratio("_natural", p, 1000, 4).alias("nature_increase_rate"),
        ratio("_social", p, 1000, 4).alias("social_increase_rate"),
        ratio("_c33", p, 100, 4).alias("toddler_population"),
        ratio("_c34", p, 100, 4).alias("worker_population"),
        ratio("_c35", p, 100, 4).alias("elderly_population"),
        ratio("_c82", p, 100, 4).alias("aboriginal_population_ratio"),
        ratio("_c33", "_c34", 100, 4).alias("child_dependency_ratio"),
        ratio("_c35", "_c34", 100, 4).alias("old_age_dependency_ratio"),
        ratio("married_pairs", p, 1000, 2).alias("married_rate"),
        ratio("divorce_pairs", p, 1000, 2).alias("divorce_rate"),
    )


def town_demographic_rates(demographic: DataFrame) -> DataFrame:
    """Town-year counts and rates; missing measures become 0 at the end."""
    rates = demographic_rates(prepared(demographic), TOWN_KEYS)
    return rates.na.fill(0, subset=COUNT_COLUMNS).na.fill(0.0, subset=RATE_COLUMNS)


def county_demographic_rates(demographic: DataFrame) -> DataFrame:
    """County-year population, births, deaths and four crude rates."""
    df = prepared(demographic)
    keys = ["year", "county_id", "county"]
    sums = df.groupBy(*keys).agg(
        F.sum("column2").alias("population"),
        F.sum("column52").alias("births_nums"),
        F.sum("column59").alias("deaths_nums"),
        F.sum(row_sum("column108", "column109", "column110")).alias("age_0_2_population"),
        F.sum("column66").alias("_c66"), F.sum("column67").alias("_c67"),
        F.sum("column68").alias("_c68"), F.sum("column69").alias("_c69"),
    )
    p = F.col("population")
    return sums.select(
        *keys, "population", "births_nums", "deaths_nums", "age_0_2_population",
        ratio("births_nums", p, 1000, 4).alias("birth_rate"),
        ratio("deaths_nums", p, 1000, 4).alias("death_rate"),
        ratio(F.col("_c66") - F.col("_c68"), p, 1000, 4).alias("immigration_rate"),
        ratio(F.col("_c67") - F.col("_c69"), p, 1000, 4).alias("migration_rate"),
    )


def town_density(demographic: DataFrame) -> DataFrame:
    """Town-year density pooled from village populations and implied areas.

    Town names repeat across counties, so the key is (year, county, town).
    """
    return pooled_density(prepared(demographic), ["year", "county", "town"])


def age_0_2_by_county(demographic: DataFrame) -> DataFrame:
    """Children aged 0-2 per county and year (a row with a missing age adds nothing)."""
    return (prepared(demographic).groupBy("year", "county")
            .agg(F.sum(row_sum("column108", "column109", "column110")).alias("age_0_2_population")))


def null_row_audit(demographic: DataFrame) -> DataFrame:
    """Distinct village-year rows holding any null, naming the null columns."""
    df = demographic.distinct()
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in demographic.columns])
    missing = F.filter(names, lambda x: x.isNotNull())
    return (df.select("info_time", "v_id", missing.alias("missing"))
            .withColumn("n_missing", F.size("missing"))
            .filter(F.col("n_missing") > 0))


def partition_ready(demographic: DataFrame) -> DataFrame:
    """Rows for the year-partitioned village table: codes repaired, copies removed."""
    measures = [n for n, _ in DEMOGRAPHIC_MEASURES]
    return (prepared(demographic)
            .select("year", "county_id", "county", "town_id", "town", "village",
                    village_code("v_id").alias("village_cd"), *measures))


def next_year_target(rates: DataFrame) -> DataFrame:
    """Next observed year's birth rate per town and whether it rises."""
    w = Window.partitionBy("county_id", "town_id").orderBy("year")
    nxt = F.lead("birth_rate").over(w)
    return (rates.select("year", "county_id", "town_id", "county", "town", "birth_rate",
                         nxt.alias("next_birth_rate"))
            .withColumn("next_rise", F.when(F.col("next_birth_rate") > F.col("birth_rate"), 1).otherwise(0)))


PANEL_FEATURES = [
    "death_rate", "immigration_rate", "migration_rate", "married_rate", "divorce_rate",
    "child_dependency_ratio", "old_age_dependency_ratio", "density",
]


def town_panel(demographic: DataFrame, first_year: int = 105, last_year: int = 108,
               test_year: int = 108) -> DataFrame:
    """Town-year modelling panel with birth rate, its rise label and a year split.

    ``rise`` compares with the same town's rate in the calendar year before
    (a missing year gives 0), so the year before ``first_year`` is read too.
    """
    rates = (town_demographic_rates(demographic)
             .filter(F.col("year").between(first_year - 1, last_year)))
    dens = town_density(demographic).filter(F.col("year").between(first_year - 1, last_year))
    prev = rates.select("county_id", "town_id", (F.col("year") + 1).alias("year"),
                        F.col("birth_rate").alias("_prev"))
    panel = (rates.join(dens, ["year", "county", "town"], "left")
             .join(prev, ["year", "county_id", "town_id"], "left")
             .withColumn("rise", F.when(F.col("birth_rate") > F.col("_prev"), 1).otherwise(0))
             .filter(F.col("year").between(first_year, last_year))
             .na.drop(subset=PANEL_FEATURES)
             .withColumn("split", F.when(F.col("year") == test_year, "test").otherwise("train")))
    return panel.select("year", "county_id", "town_id", "county", "town", "split",
                        "birth_rate", "rise", *PANEL_FEATURES)
