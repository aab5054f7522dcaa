"""Physical plans of the large-table jobs keep the shapes that scale."""

import contextlib
import io

import pytest

from civicpanel.plans import jobs

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", [
    "town_demographic_rates", "village_cohort_child_share", "person_panel_dedup", "approx_distinct_persons",
    "unmatched_village_report", "column_profile", "town_price_median", "village_split", "school_directory",
    "simulation_load"])
def test_no_unscalable_operators(spark, sf_small, name):
    text = plan_text(getattr(jobs, name)(spark, sf_small))
    for op in FORBIDDEN:
        assert op not in text, (name, op)


def test_cohort_filters_reach_the_scan(spark, sf_small):
    text = plan_text(jobs.village_cohort_child_share(spark, sf_small))
    assert "EqualTo(gender_cd,2)" in text and "EqualTo(marriage_cd,2)" in text


def test_projection_pruned_at_scan(spark, sf_small):
    text = plan_text(jobs.approx_distinct_persons(spark, sf_small))
    assert "ReadSchema: struct<person_sn:string,year:int,coun_cd:string>" in text
