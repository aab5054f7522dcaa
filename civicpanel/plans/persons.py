"""Person-year microdata: loading, profiling and the person model table.

``simulation`` has one row per resident and year. It is the largest input,
so every job filters and projects before its first shuffle, and joins it only
to lookups bounded by the number of villages or counties, which are broadcast
(the heavy village that holds a tenth of all rows then causes no skewed task).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpanel.functions.codes import age_in_year, roc_year_of, village_code
from civicpanel.functions.numeric import flag_above, ratio, recode
from civicpanel.operators.joins import checked_broadcast
from civicpanel.plans import ingest, marts
from civicpanel.sources.tables import SIMULATION
from civicpanel.storage import cut_lineage

# Codes recoded to 0/1 for modelling: low income L, M -> 1, N -> 0; housing
# B (no home) -> 0, A, C1, C2, D1, D2, E, F (a home) -> 1.
LOW_INCOME_CODES = {"L": 1, "M": 1, "N": 0}
HOUSING_CODES = {"B": 0, "A": 1, "C1": 1, "C2": 1, "D1": 1, "D2": 1, "E": 1, "F": 1}
UNKNOWN_EDUCATION = 6
UNKNOWN_HOUSING = "99"

# Villages and counties of one country: bounds for the broadcast lookups.
MAX_VILLAGES = 200_000
MAX_COUNTY_ROWS = 10_000

PERSON_FEATURES = [
    "age", "education_cd", "living_type_cd", "new_disability_category", "low_type_cd",
    "having_house_type_cd", "population_density", "aging_index", "social_increase_rate",
    "house_price_income_ratio", "unemployment_rate", "public_children_ratio",
    "child_care_cover_ratio", "female_labor_ratio",
]
PERSON_ID = ["person_sn", "addr_village_cd"]


def married_women(simulation: DataFrame, min_age: int = 18, max_age: int = 40,
                  year: int | None = None) -> DataFrame:
    """Distinct married women aged ``min_age..max_age`` with a known child count.

    Filters come first so Parquet skips what it can; copies are removed
    afterwards on the much smaller cohort.
    """
    df = simulation
    if year is not None:
        df = df.filter(F.col("year") == year)
    age = age_in_year("year", "birthday_date")
    return (df.filter((F.col("gender_cd") == 2) & (F.col("marriage_cd") == 2)
                      & age.between(min_age, max_age) & F.col("child_cnt").isNotNull())
            .distinct()
            .withColumn("age", age))


def village_cohort_child_share(simulation: DataFrame) -> DataFrame:
    """Married women aged 18-40 per village and year and the share with a child."""
    cohort = married_women(simulation).withColumn("addr_village_cd", village_code("addr_village_cd"))
    return (cohort.groupBy("year", "addr_village_cd")
            .agg(F.count(F.lit(1)).alias("women"),
                 F.count(F.when(F.col("child_cnt") > 0, 1)).alias("with_child"))
            .withColumn("share", ratio("with_child", "women", 1.0, 4)))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, non-null count, exact distinct count, minimum and maximum.

    Minima and maxima compare in the column's own type and are then written
    as text. Distinct counts de-duplicate ``(column, value)`` pairs, which
    spreads a frequent value of one column over the whole cluster.
    """
    cols = df.columns
    basic = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count(c).alias(f"n_{i}") for i, c in enumerate(cols)],
                   *[F.min(c).cast("string").alias(f"lo_{i}") for i, c in enumerate(cols)],
                   *[F.max(c).cast("string").alias(f"hi_{i}") for i, c in enumerate(cols)])
    per_col = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("non_null"),
                                 F.col(f"lo_{i}").alias("min_value"), F.col(f"hi_{i}").alias("max_value"))
                        for i, c in enumerate(cols)])
    summary = basic.select(F.col("_rows").alias("total_rows"), F.explode(per_col).alias("s")).select(
        "s.column_name", "total_rows", "s.non_null", "s.min_value", "s.max_value")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
                      for c in cols])
    distinct = (df.select(F.explode(pairs).alias("p")).select("p.column_name", "p.v")
                .filter(F.col("v").isNotNull()).distinct()
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values")))
    return (summary.join(distinct, "column_name", "left")
            .select("column_name", "total_rows", "non_null",
                    F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
                    "min_value", "max_value"))


def approx_distinct_persons(simulation: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct residents per county code and year.

    HyperLogLog sketches (relative error about 1% at ``lg_config_k`` 14,
    and exact in practice for small groups) are built per partition and
    merged, so no group's person ids are ever collected in one place.
    """
    return (simulation.groupBy("coun_cd", "year")
            .agg(F.hll_sketch_agg("person_sn", lg_config_k).alias("_sketch"))
            .select("coun_cd", "year", F.hll_sketch_estimate("_sketch").alias("persons")))


def person_panel_dedup(simulation: DataFrame) -> DataFrame:
    """Distinct person-year rows, flagging person-years recorded with different contents.

    Rows are hash-partitioned by (person_sn, year) once; both the
    de-duplication and the per-person-year count then run without another
    shuffle.
    """
    w = Window.partitionBy("person_sn", "year")
    return (simulation.repartition("person_sn", "year").distinct()
            .withColumn("conflict", F.count(F.lit(1)).over(w) > 1))


def known_villages(demographic: DataFrame) -> DataFrame:
    """Normalised village codes published in any year."""
    return demographic.select(village_code("v_id").alias("addr_village_cd")).distinct()


def unmatched_villages(simulation: DataFrame, demographic: DataFrame) -> DataFrame:
    """Village codes of the microdata that no published village carries."""
    sim = simulation.select("person_sn", "year", village_code("addr_village_cd").alias("addr_village_cd"))
    known = checked_broadcast(known_villages(demographic), MAX_VILLAGES)
    return (sim.join(known, "addr_village_cd", "left_anti")
            .groupBy("addr_village_cd")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("person_sn").alias("persons"),
                 F.sort_array(F.collect_set("year")).alias("years")))


def split_known_villages(simulation: DataFrame, demographic: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct rows with repaired village codes, split into known and quarantined.

    Rows are told apart before copies are removed, so each part shuffles only
    its own rows.
    """
    known = checked_broadcast(known_villages(demographic).select(F.col("addr_village_cd").alias("_known")), MAX_VILLAGES)
    tagged = simulation.join(known, village_code("addr_village_cd") == F.col("_known"), "left")

    def part(kept: Column) -> DataFrame:
        return (tagged.filter(kept).select(*simulation.columns).distinct()
                .withColumn("addr_village_cd", village_code("addr_village_cd")).select(*SIMULATION.fieldNames()))

    return part(F.col("_known").isNotNull()), part(F.col("_known").isNull()).withColumn("reason", F.lit("unknown village"))


def village_lookup(demographic: DataFrame, year: int = 108) -> DataFrame:
    """Per village of ``year``: density, ageing index, social increase and names."""
    tag = f"{year}Y"
    return (demographic.filter(F.col("info_time") == tag)
            .dropDuplicates(["info_time", "v_id"])
            .select(village_code("v_id").alias("addr_village_cd"),
                    F.col("column7").alias("population_density"),
                    F.col("column11").alias("aging_index"),
                    F.col("column73").alias("social_increase_rate"),
                    "county", "town", "village"))


def county_lookup(demographic: DataFrame, postal: DataFrame, cells: DataFrame,
                  year: int = 108) -> DataFrame:
    """County indicators of ``year`` used as person features."""
    pir = (ingest.house_burden_table(cells).filter((F.col("year") == year) & (F.col("season") == 4))
           .select(F.col("city").alias("county"), F.col("pir").alias("house_price_income_ratio")))
    unemp = (ingest.unemployment_table(cells, postal).filter(F.col("year") == year)
             .select(F.col("area").alias("county"), F.col("total").alias("unemployment_rate")))
    kinder = (ingest.kindergarten_table(cells, postal).filter(F.col("year") == year)
              .select("county", ratio("public_children", "total_children", 1.0, 4).alias("public_children_ratio")))
    cover = (marts.childcare_coverage(demographic, postal, cells).filter(F.col("year") == year)
             .select("county", "child_care_cover_ratio"))
    return pir.join(unemp, "county").join(kinder, "county").join(cover, "county")


def person_rows(simulation: DataFrame, demographic: DataFrame, postal: DataFrame,
                cells: DataFrame, year: int = 108) -> DataFrame:
    """The person model table before rows with missing values are dropped."""
    cohort = (married_women(simulation, year=year)
              .filter((F.col("education_cd") != UNKNOWN_EDUCATION)
                      & (F.col("having_house_type_cd") != UNKNOWN_HOUSING))
              .select("person_sn", village_code("addr_village_cd").alias("addr_village_cd"),
                      flag_above("child_cnt", 0).alias("have_child"), "age", "education_cd",
                      "living_type_cd", "new_disability_category",
                      recode("low_type_cd", LOW_INCOME_CODES).alias("low_type_cd"),
                      recode("having_house_type_cd", HOUSING_CODES).alias("having_house_type_cd")))
    # The lookups are small but carry long report-parsing lineages; they are
    # checkpointed once so the join plan stays short and each is proven
    # small before it is broadcast.
    villages = checked_broadcast(cut_lineage(village_lookup(demographic, year)), MAX_VILLAGES)
    counties = checked_broadcast(cut_lineage(county_lookup(demographic, postal, cells, year)), MAX_COUNTY_ROWS)
    labour = checked_broadcast(cut_lineage(marts.female_labor_by_age(cells, postal, year)), MAX_COUNTY_ROWS)
    return (cohort.join(villages, "addr_village_cd")
            .join(counties, "county")
            .join(labour, ["county", "age"])
            .select(*PERSON_ID, "county", "town", "village", "have_child", *PERSON_FEATURES))


def person_features(simulation: DataFrame, demographic: DataFrame, postal: DataFrame,
                    cells: DataFrame, year: int = 108) -> DataFrame:
    """Married women aged 18-40 with 14 features and whether they have a child."""
    return person_rows(simulation, demographic, postal, cells, year).na.drop()


def rows_with_nulls(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows holding a null in any of ``cols`` (all columns by default)."""
    cols = cols or df.columns
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.filter(cond)


def first_birth_table(simulation: DataFrame, ages: tuple[int, int] = (15, 49)) -> DataFrame:
    """Life table of first births: by year and age, how likely a childless woman has a child a year later.

    A person-year counts if all its rows agree on birthday and child count.
    ``at_risk`` are childless women who are also seen in the next year,
    ``ever_mother`` is the share of women who would have a child by the end of
    an age if the year's rates held all their life.
    """
    known = [F.count(c) == F.count("*") for c in ("child_cnt", "birthday_date")]
    agree = [F.min(c) == F.max(c) for c in ("child_cnt", "birthday_date")]
    women = (simulation.filter("gender_cd = 2").groupBy("person_sn", "year")
             .agg(F.min("child_cnt").alias("children"), F.min("birthday_date").alias("birthday_date"),
                  reduce(lambda a, b: a & b, known + agree).alias("_counts"))
             .filter("_counts").withColumn("age", age_in_year("year", "birthday_date")))
    by_year = Window.partitionBy("person_sn").orderBy("year")
    later = (women.withColumn("_next", F.lead("year").over(by_year)).withColumn("_later", F.lead("children").over(by_year))
             .filter((F.col("children") == 0) & (F.col("_next") == F.col("year") + 1) & F.col("age").between(*ages)))
    rates = (later.groupBy("year", "age")
             .agg(F.count("*").alias("at_risk"), F.count_if(F.col("_later") > 0).alias("first_births"))
             .withColumn("rate", F.col("first_births") / F.col("at_risk")))
    up_to = Window.partitionBy("year").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    return rates.withColumn("ever_mother", 1 - F.product(1 - F.col("rate")).over(up_to))
