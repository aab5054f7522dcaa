"""Dashboard marts and county-level lookups built from the stored sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpanel.functions.names import clean_place, resolve_renamed_counties
from civicpanel.functions.numeric import ratio, round_half_up
from civicpanel.operators.aggregate import row_sum
from civicpanel.plans import demographics, ingest
from civicpanel.sources.reports import region_file_names, region_labels

MART_YEAR_LIMIT = 108
def _town_mart_measures() -> dict:
    return {
    "population": F.col("column2"), "births_nums": F.col("column52"),
    "deaths_nums": F.col("column59"), "immigration_nums": F.col("column66"),
    "migration_nums": F.col("column67"), "toddler_nums": F.col("column33"),
    "worker_nums": F.col("column34"), "elderly_nums": F.col("column35"),
    "married_pairs": F.col("column60"),
    "age_0_2_population": row_sum("column108", "column109", "column110"),
    "age_3_6_population": row_sum("column111", "column112", "column113", "column114"),
    }


def town_mart(demographic: DataFrame, postal: DataFrame, last_year: int = MART_YEAR_LIMIT) -> DataFrame:
    """Town-year counts with each town's zip code, ordered by zip code then year.

    The year filter is applied before the rollup so it prunes village rows;
    a town listed twice in the zip directory gives two rows.
    """
    df = demographics.prepared(demographic).filter(F.col("year") <= last_year)
    measures = _town_mart_measures()
    sums = df.groupBy(*demographics.TOWN_KEYS).agg(*[F.sum(e).alias(n) for n, e in measures.items()])
    zips = postal.select(F.col("countyname").alias("county"), F.col("townname").alias("town"), "zipcode")
    return (sums.join(zips, ["county", "town"], "left")
            .select(*demographics.TOWN_KEYS, *measures, "zipcode")
            .orderBy(F.col("zipcode").asc_nulls_last(), F.col("year")))


def county_mart(demographic: DataFrame, postal: DataFrame, cells: DataFrame) -> DataFrame:
    """County-year spine from the town mart with eight county sources left-joined."""
    spine = town_mart(demographic, postal).select("year", "county").distinct()
    budget = ingest.family_budget_table(cells, postal).select("year", "county", "disposable_income_median")
    unemp = ingest.unemployment_table(cells, postal).select(
        "year", F.col("area").alias("county"), F.col("total").alias("unemployment_rate"))
    burden = (ingest.house_burden_table(cells).filter(F.col("season") == 4)
              .select("year", F.col("city").alias("county"), F.col("mbr").alias("mortgageBurdenRatio"),
                      F.col("pir").alias("priceIncomeRatio")))
    labour = ingest.labour_table(cells, postal).select(
        "year", F.col("area").alias("county"),
        *[F.col(f"age_{lo}_{hi}_female").alias(f"female_labor_ratio_{lo}_{hi}") for lo, hi in ingest.AGE_BANDS])
    fert = ingest.fertility_table(cells).select(
        "year", "county", round_half_up("mean_age_childbearing", 1).alias("mean_age_childbearing"),
        round_half_up("mean_age_first_childbearing", 1).alias("mean_age_first_childbearing"))
    home = ingest.home_ownership_table(cells, postal).select(
        "year", "county", round_half_up("home_ownership_rate", 2).alias("home_ownership_rate"))
    kinder = ingest.kindergarten_table(cells, postal)
    care = ingest.childcare_table(cells, postal).select(
        (F.col("year") - 1911).alias("year"), F.col("city").alias("county"),
        "private_childcare_center", "public_to_private_childcare_center")
    out = spine
    for src in (budget, unemp, burden, labour, fert, home, kinder, care):
        out = out.join(src, ["year", "county"], "left")
    return out


def childcare_coverage(demographic: DataFrame, postal: DataFrame, cells: DataFrame) -> DataFrame:
    """Share of each county's children aged 0-2 who are in childcare, per year."""
    care = ingest.childcare_table(cells, postal).select(
        (F.col("year") - 1911).alias("year"), F.col("city").alias("county"),
        F.col("total").alias("total_babies"))
    kids = demographics.age_0_2_by_county(demographic)
    return (care.join(kids, ["year", "county"], "left")
            .withColumn("child_care_cover_ratio", ratio("total_babies", "age_0_2_population", 1.0, 4)))


def female_labor_by_age(cells: DataFrame, postal: DataFrame, year: int = 108) -> DataFrame:
    """Female labour participation per county and single year of age 15-44.

    Each five-year band is expanded to its ages, so a lookup by exact age is
    an equi-join instead of a range join.
    """
    labour = ingest.labour_table(cells, postal).filter(F.col("year") == year)
    bands = F.array(*[F.struct(F.lit(lo).alias("lo"), F.lit(hi).alias("hi"),
                               F.col(f"age_{lo}_{hi}_female").alias("rate"))
                      for lo, hi in ingest.AGE_BANDS])
    return (labour.select(F.col("area").alias("county"), F.explode(bands).alias("b"))
            .select("county", F.explode(F.sequence("b.lo", "b.hi")).alias("age"),
                    F.col("b.rate").alias("female_labor_ratio")))


def place_name_reconcile(sales: DataFrame, postal: DataFrame, cells: DataFrame) -> DataFrame:
    """Map every raw county and town spelling to the zip directory's names.

    Raw names come from sale registrations (county and township) and from
    region report labels (county only). ``matched`` is true when the county
    resolves and the town, if given, resolves within it.
    """
    raw_sales = (sales.select(F.col("city").alias("raw_county"), F.col("township").alias("raw_town"))
                 .distinct().withColumn("source", F.lit("sales")))
    raw_reports = (region_labels(cells.join(region_file_names(cells), "file", "left_semi"))
                   .filter(~F.col("is_note"))
                   .select(F.col("label").alias("raw_county")).distinct()
                   .withColumn("raw_town", F.lit(None).cast("string"))
                   .withColumn("source", F.lit("reports")))
    raw = raw_sales.unionByName(raw_reports)
    cleaned = (raw.withColumn("_county", clean_place("raw_county", fix_shi=True))
               .withColumn("_town", clean_place("raw_town", fix_shi=True)))
    cleaned = resolve_renamed_counties(cleaned, "_county", postal)
    counties = F.broadcast(postal.select(F.col("countyname").alias("county")).distinct())
    towns = postal.select(F.col("countyname").alias("county"), F.col("townname").alias("town")).distinct()
    out = (cleaned.join(counties, cleaned["_county"] == counties["county"], "left")
           .join(towns.withColumnRenamed("county", "_tc"),
                 (F.col("_tc") == F.col("county")) & (F.col("_town") == F.col("town")), "left"))
    matched = F.col("county").isNotNull() & (F.col("raw_town").isNull() | F.col("town").isNotNull())
    return out.select("source", "raw_county", "raw_town", "county", "town", matched.alias("matched"))
