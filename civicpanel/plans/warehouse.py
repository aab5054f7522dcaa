"""Rebuild the stored tables from the raw inputs, in dependency order.

Report layouts are validated first. Each step replaces its table whole, then
records its row count and the state of the input files that it read. A step
runs again only if these files have changed since, so a run that stopped or
failed part-way goes on with what is missing and ends with the same tables as
an uninterrupted one. A failed step skips the steps that depend on it;
independent steps still run, and the failure is raised at the end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.plans import jobs
from civicpanel.sources import sinks
from civicpanel.sources.fingerprints import files_fingerprint
from civicpanel.storage import exists, table_path

# Name, job, the steps it depends on, and the names of the input tables that it reads.
Step = tuple[str, Callable[[SparkSession, str], DataFrame], tuple[str, ...], *tuple[str, ...]]
REPORTS = ("report_cells", "postal_code")


def _stored(name: str, build: Callable[[SparkSession, str], DataFrame]):
    """A step for a job that returns its table without storing it."""
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return sinks.replace_table(build(spark, folder), table_path(spark, name))
    return run


STEPS: list[Step] = [
    ("report_layout_validation", _stored("report_layout_violations", jobs.report_layout_validation), (), "report_cells"),
    ("fertility_ingest", jobs.fertility_ingest, ("report_layout_validation",), "report_cells"),
    ("family_budget_ingest", jobs.family_budget_ingest, ("report_layout_validation",), *REPORTS),
    ("home_ownership_ingest", jobs.home_ownership_ingest, ("report_layout_validation",), *REPORTS),
    ("labor_force_ingest", jobs.labor_force_ingest, ("report_layout_validation",), *REPORTS),
    ("kindergarten_counts_ingest", jobs.kindergarten_counts_ingest, ("report_layout_validation",), *REPORTS),
    ("house_burden_ingest", jobs.house_burden_ingest, ("report_layout_validation",), "report_cells"),
    ("unemployment_ingest", jobs.unemployment_ingest, ("report_layout_validation",), *REPORTS),
    ("childcare_ingest", jobs.childcare_ingest, ("report_layout_validation",), *REPORTS),
    ("school_directory", jobs.school_directory, (), "school_pages", "postal_code"),
    ("demographic_partition_load", jobs.demographic_partition_load, (), "demographic"),
    ("simulation_load", jobs.simulation_load, ("demographic_partition_load",), "simulation", "demographic"),
    ("sale_registration_upsert", jobs.sale_registration_upsert, (), "real_price_immovables", "postal_code"),
    ("town_mart", jobs.town_mart, ("demographic_partition_load",), "demographic", "postal_code"),
    ("county_mart", _stored("county_mart", jobs.county_mart),
     ("town_mart", "family_budget_ingest", "unemployment_ingest", "house_burden_ingest", "labor_force_ingest",
      "fertility_ingest", "home_ownership_ingest", "kindergarten_counts_ingest", "childcare_ingest"), "demographic", *REPORTS),
    ("town_demographic_rates", _stored("town_demographic_rates", jobs.town_demographic_rates),
     ("demographic_partition_load",), "demographic"),
    ("town_panel", _stored("town_panel", jobs.town_panel), ("town_demographic_rates",), "demographic"),
    ("person_features", jobs.person_features,
     ("simulation_load", "house_burden_ingest", "unemployment_ingest", "kindergarten_counts_ingest",
      "childcare_ingest", "labor_force_ingest"), "simulation", "demographic", *REPORTS),
]


def _manifest(spark: SparkSession, path: str) -> dict[str, tuple[str, int]]:
    """State of the inputs and row count of every finished step."""
    if not exists(spark, path):
        return {}
    return {r["name"]: (r["state"], r["rows"]) for r in spark.read.parquet(path).collect()}


def _states(spark: SparkSession, folder: str, steps: list[Step], done: dict[str, tuple[str, int]]) -> dict[str, str]:
    """What each step would read now. Steps without input tables are due once in every complete run."""
    runs = {name: int(done.get(name, ("0",))[0]) for name, _, _, *tables in steps if not tables}
    last = max(runs.values(), default=0)
    due = last + 1 if all(n == last for n in runs.values()) else last
    files = {t: files_fingerprint(spark, f"{folder.rstrip('/')}/{t}.parquet") for t in sorted({t for s in steps for t in s[3:]})}
    return {name: " ".join(files[t] for t in tables) or str(due) for name, _, _, *tables in steps}


def refresh(spark: SparkSession, folder: str, run_id: str, steps: list[Step] = STEPS,
            stop_after: str | None = None) -> DataFrame:
    """Bring the tables of ``steps`` up to date and return ``(name, rows)`` for each.

    ``run_id`` names the record of what is finished. ``stop_after`` ends the
    run early after that step (to rehearse a resume)."""
    path = table_path(spark, f"_refreshed/{run_id}")
    done = _manifest(spark, path)
    states = _states(spark, folder, steps, done)
    failed: dict[str, Exception] = {}
    counts: dict[str, int] = {}
    for name, run, needs, *_ in steps:
        if name in done and done[name][0] == states[name]:
            counts[name] = done[name][1]
            continue
        if any(n in failed for n in needs):
            failed[name] = RuntimeError("skipped: depends on a failed step")
            continue
        try:
            counts[name] = run(spark, folder).count()
        except Exception as err:
            failed[name] = err
            continue
        (spark.createDataFrame([(states[name], name, counts[name])], "state string, name string, rows bigint")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("name").parquet(path))
        if name == stop_after:
            break
    if failed:
        first = next(iter(failed))
        raise RuntimeError(f"refresh {run_id}: {len(failed)} step(s) failed, first {first}") from failed[first]
    return spark.createDataFrame(list(counts.items()), "name string, rows bigint")
