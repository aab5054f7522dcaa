"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads its inputs with declared schemas, runs one plan, stores what
it is meant to store under the session's warehouse folder, and returns the
resulting DataFrame (unevaluated where nothing had to be written).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.operators import sampling, stats
from civicpanel.plans import (birth_forecast, census_weights, demographics, fertility_change, ingest, marts, persons,
                              price_index, prices, schools, surveys)
from civicpanel.streaming import sales as sales_stream
from civicpanel.sources import sinks
from civicpanel.sources.grids import read_grids
from civicpanel.sources.reports import scan_reports, validate_region_reports
from civicpanel.sources.tables import Tables
from civicpanel.storage import cut_lineage, table_path


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# --- demographic rollups -------------------------------------------------------

def town_demographic_rates(spark: SparkSession, folder: str) -> DataFrame:
    return demographics.town_demographic_rates(_t(spark, folder).demographic)


def county_demographic_rates(spark: SparkSession, folder: str) -> DataFrame:
    return demographics.county_demographic_rates(_t(spark, folder).demographic)


def town_density(spark: SparkSession, folder: str) -> DataFrame:
    return demographics.town_density(_t(spark, folder).demographic)


def null_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    return demographics.null_row_audit(_t(spark, folder).demographic)


def next_year_birth_target(spark: SparkSession, folder: str) -> DataFrame:
    return demographics.next_year_target(town_demographic_rates(spark, folder))


def town_panel(spark: SparkSession, folder: str) -> DataFrame:
    return demographics.town_panel(_t(spark, folder).demographic)


def demographic_partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load village-year counts into the year-partitioned ``demographic`` table."""
    rows = demographics.partition_ready(_t(spark, folder).demographic)
    return sinks.replace_partitions(rows, table_path(spark, "demographic"), ["year"])


# --- reports -------------------------------------------------------------------

def report_file_scan(spark: SparkSession, folder: str) -> DataFrame:
    return scan_reports(_t(spark, folder).report_cells)


def report_layout_validation(spark: SparkSession, folder: str) -> DataFrame:
    return validate_region_reports(_t(spark, folder).report_cells)


def _ingest(spark, folder, build, table, violations=None) -> DataFrame:
    t = _t(spark, folder)
    if violations is not None:
        sinks.replace_table(violations(t.report_cells), table_path(spark, f"{table}_violations"))
    return sinks.replace_table(build(t), table_path(spark, table))


def unemployment_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, lambda t: ingest.unemployment_table(t.report_cells, t.postal_code),
                   "unemployment_rate")


def kindergarten_counts_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, lambda t: ingest.kindergarten_table(t.report_cells, t.postal_code),
                   "kindergarten_data", ingest.kindergarten_violations)


def childcare_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, lambda t: ingest.childcare_table(t.report_cells, t.postal_code),
                   "number_of_childcare_centers_and_recipients")


def labor_force_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, lambda t: ingest.labour_table(t.report_cells, t.postal_code),
                   "labor_force_participation_rate", ingest.labour_violations)


def family_budget_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, lambda t: ingest.family_budget_table(t.report_cells, t.postal_code),
                   "family_income_exp")


def home_ownership_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, lambda t: ingest.home_ownership_table(t.report_cells, t.postal_code),
                   "home_ownership_rate", ingest.home_ownership_violations)


def fertility_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, lambda t: ingest.fertility_table(t.report_cells), "fertility_rate")


def house_burden_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, lambda t: ingest.house_burden_table(t.report_cells), "house_burden_data")


def house_burden_calendar_change(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.house_burden_table(_t(spark, folder).report_cells, calendar=True)


def survey_files_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load all survey files into the stored survey table; unreadable ones are listed by name."""
    t = _t(spark, folder)
    grids = cut_lineage(read_grids(t.report_files, encoding="big5"))
    sinks.replace_table(grids.filter("problem is not null").select("file", "problem"),
                        table_path(spark, "survey_files_quarantine"))
    return sinks.replace_table(surveys.survey_table(grids.filter("problem is null"), t.postal_code),
                               table_path(spark, "women_and_children_survey"))


# --- marts and lookups -----------------------------------------------------------

def town_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Town mart, stored in zip code order for the dashboard."""
    t = _t(spark, folder)
    mart = marts.town_mart(t.demographic, t.postal_code)
    stored = sinks.replace_table(mart, table_path(spark, "town_mart"))
    return stored.orderBy(F.col("zipcode").asc_nulls_last(), F.col("year"))


def county_mart(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return marts.county_mart(t.demographic, t.postal_code, t.report_cells)


def bi_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the town and county marts as CSV files for the dashboard tool."""
    t = _t(spark, folder)
    root = table_path(spark, "bi_export")
    outputs = [("segisData.csv", marts.town_mart(t.demographic, t.postal_code)),
               ("countyData.csv", marts.county_mart(t.demographic, t.postal_code, t.report_cells))]
    rows = []
    for name, df in outputs:
        path = f"{root}/{name}"
        sinks.write_csv(df, path)
        n, c = sinks.count_written(spark, path)
        rows.append((name, n, c))
    return spark.createDataFrame(rows, "name string, rows bigint, columns int")


def childcare_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return marts.childcare_coverage(t.demographic, t.postal_code, t.report_cells)


def female_labor_by_age(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return marts.female_labor_by_age(t.report_cells, t.postal_code)


def place_name_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return marts.place_name_reconcile(t.real_price_immovables, t.postal_code, t.report_cells)


# --- person microdata ---------------------------------------------------------------

def village_cohort_child_share(spark: SparkSession, folder: str) -> DataFrame:
    return persons.village_cohort_child_share(_t(spark, folder).simulation)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return persons.column_profile(_t(spark, folder).simulation)


def approx_distinct_persons(spark: SparkSession, folder: str) -> DataFrame:
    return persons.approx_distinct_persons(_t(spark, folder).simulation)


def person_panel_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return persons.person_panel_dedup(_t(spark, folder).simulation)


def unmatched_village_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return persons.unmatched_villages(t.simulation, t.demographic)


def simulation_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load person-years partitioned by year; unknown villages go to quarantine."""
    t = _t(spark, folder)
    good, bad = persons.split_known_villages(t.simulation, t.demographic)
    sinks.replace_table(bad, table_path(spark, "simulation_quarantine"))
    return sinks.replace_partitions(good, table_path(spark, "simulation"), ["year"])


def person_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the person model table, auditing incomplete rows first."""
    t = _t(spark, folder)
    rows = persons.person_rows(t.simulation, t.demographic, t.postal_code, t.report_cells)
    rows = sinks.replace_table(rows, table_path(spark, "person_rows"))
    sinks.replace_table(persons.rows_with_nulls(rows), table_path(spark, "person_features_null_audit"))
    return sinks.replace_table(rows.na.drop(), table_path(spark, "person_features"))


def first_birth_table(spark: SparkSession, folder: str) -> DataFrame:
    """First-birth life table of the person panel, by year and age."""
    return persons.first_birth_table(_t(spark, folder).simulation)


def person_table(spark: SparkSession, folder: str) -> DataFrame:
    """The person model table, checkpointed so that the jobs reading it
    several times neither recompute it nor re-plan its lineage."""
    t = _t(spark, folder)
    return cut_lineage(persons.person_features(t.simulation, t.demographic, t.postal_code, t.report_cells))


# --- person table statistics -----------------------------------------------------------

def village_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded train/test split within each village of the person table."""
    rows = person_table(spark, folder)
    return (sampling.split_within_groups(rows, ["addr_village_cd"], persons.PERSON_ID)
            .select(*persons.PERSON_ID, "split"))


def feature_histograms(spark: SparkSession, folder: str) -> DataFrame:
    return stats.histograms(person_table(spark, folder), persons.PERSON_FEATURES)


def feature_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return stats.correlation_matrix(person_table(spark, folder), [*persons.PERSON_FEATURES, "have_child"])


def feature_vif(spark: SparkSession, folder: str) -> DataFrame:
    return stats.vif(person_table(spark, folder), persons.PERSON_FEATURES)


# --- sales, prices and schools ----------------------------------------------------------

def _source_tag(folder: str) -> str:
    """A short stable tag of an input folder, so that incremental tables fed
    from different sources never mix."""
    import hashlib
    return hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:10]


def sale_registration_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge pending daily report batches into the cleaned sales table."""
    t = _t(spark, folder)
    path = table_path(spark, f"sales_{_source_tag(folder)}")
    return prices.upsert_sales(spark, t.real_price_immovables, t.postal_code, path)


def sale_registration_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream registrations into the latest-report table; resumes from its checkpoint."""
    tag = _source_tag(folder)
    path = table_path(spark, f"registrations_{tag}")
    sales_stream.run_registrations(sales_stream.read_reports(spark, folder), path,
                                   table_path(spark, f"_checkpoints/registrations_{tag}"),
                                   table_path(spark, f"registrations_quarantine_{tag}"))
    return sales_stream.registrations(spark, path)


def stream_town_sale_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream registrations into monthly sales per county; resumes from its checkpoint."""
    tag = _source_tag(folder)
    t = _t(spark, folder)
    agg_path = table_path(spark, f"monthly_sales_{tag}")
    sales_stream.run_monthly_counts(sales_stream.read_reports(spark, folder), t.postal_code,
                                    table_path(spark, f"monthly_sales_latest_{tag}"), agg_path,
                                    table_path(spark, f"_checkpoints/monthly_sales_{tag}"))
    return sales_stream.monthly_table(spark, agg_path)


def town_price_median(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return prices.town_price_median(t.real_price_immovables, t.postal_code)


def approx_town_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return prices.approx_town_price_quantiles(t.real_price_immovables, t.postal_code)


def town_price_filled(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return prices.town_price_filled(t.real_price_immovables, t.postal_code, t.demographic)


def local_price_to_income(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    filled = prices.town_price_filled(t.real_price_immovables, t.postal_code, t.demographic)
    return prices.local_price_to_income(filled, ingest.family_budget_table(t.report_cells, t.postal_code))


def price_revision_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far county home prices known at a year's end differ from those after late and corrected reports."""
    t = _t(spark, folder)
    return prices.price_revisions(t.real_price_immovables, t.postal_code)


def school_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the kindergarten directory, quarantining malformed pages."""
    t = _t(spark, folder)
    directory, bad = schools.school_directory(t.school_pages, t.postal_code)
    sinks.replace_table(bad, table_path(spark, "kindergarten_info_quarantine"))
    return sinks.replace_table(directory, table_path(spark, "kindergarten_info"))


def town_kindergarten_supply(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    directory, _ = schools.school_directory(t.school_pages, t.postal_code)
    return schools.town_kindergarten_supply(directory)


def kindergarten_place_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Which towns lack kindergarten places for their children."""
    t = _t(spark, folder)
    directory, _ = schools.school_directory(t.school_pages, t.postal_code)
    return schools.kindergarten_place_gap(t.demographic, directory)


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bring every stored table up to date with this input; what is unchanged stays."""
    from civicpanel.plans import warehouse
    return warehouse.refresh(spark, folder, run_id="tables")


def town_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 23-feature town model table with its targets."""
    from civicpanel.plans import features
    t = _t(spark, folder)
    return features.town_features(t.demographic, t.postal_code, t.report_cells)


def town_features_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Store the complete rows of the town model table, and apart from them the incomplete ones."""
    from civicpanel.plans import features
    t = _t(spark, folder)
    rows = cut_lineage(features.complete_town_features(t.demographic, t.postal_code, t.report_cells))
    sinks.replace_table(persons.rows_with_nulls(rows, features.TOWN_FEATURES), table_path(spark, "town_features_incomplete"))
    return sinks.replace_table(rows.na.drop(subset=features.TOWN_FEATURES), table_path(spark, "town_features"))


# --- analyses --------------------------------------------------------------------------

def fertility_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each county's yearly change in fertility comes from ages and how much from rates."""
    t = _t(spark, folder)
    return fertility_change.fertility_change(t.simulation, t.demographic, t.report_cells)


def town_birth_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast every town's birth rate; the errors of past years are stored beside."""
    forecasts = cut_lineage(birth_forecast.birth_rate_forecast(_t(spark, folder).demographic))
    sinks.replace_table(birth_forecast.forecast_errors(forecasts), table_path(spark, "town_birth_forecast_errors"))
    return forecasts


def home_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Home prices per county and year with town, size and parking held constant."""
    t = _t(spark, folder)
    return price_index.home_price_index(t.real_price_immovables, t.postal_code)


def person_census_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weights that make simulated persons add up to the published population."""
    t = _t(spark, folder)
    return census_weights.person_weights(t.simulation, t.demographic)
