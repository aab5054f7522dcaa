"""Life table, price revisions, place gap and the complete town table against plain versions in pandas."""

import datetime
from statistics import median

import duckdb
import pandas as pd
import pytest

from civicpanel.plans import jobs, persons
from civicpanel.sources.tables import SIMULATION
from civicpanel.storage import table_path


def table(folder, name):
    return duckdb.connect().sql(f"SELECT * FROM '{folder}/{name}.parquet'").df()


@pytest.fixture(params=["odd_dir", "sf_mid"])
def folder(request):
    return request.getfixturevalue(request.param)


def same(got, want, keys):
    got, want = (d.sort_values(keys, ignore_index=True) for d in (got.toPandas(), want))
    pd.testing.assert_frame_equal(got[want.columns], want, check_dtype=False)


def test_first_birth_table(spark, folder):
    df = table(folder, "simulation").query("gender_cd == 2")
    years = {}
    for (person, year), rows in df.groupby(["person_sn", "year"]):
        pairs = set(zip(rows["child_cnt"].astype(object), rows["birthday_date"]))
        (children, born), *others = pairs
        if not others and pd.notna(children) and pd.notna(born):
            years[person, year] = children, year + 1911 - pd.Timestamp(born).year
    cells = {}
    for (person, year), (children, age) in years.items():
        if children == 0 and 15 <= age <= 49 and (person, year + 1) in years:
            risk, births = cells.get((year, age), (0, 0))
            cells[year, age] = risk + 1, births + (years[person, year + 1][0] > 0)
    want, childless = [], {}
    for (year, age), (risk, births) in sorted(cells.items()):
        childless[year] = childless.get(year, 1.0) * (1 - births / risk)
        want.append((year, age, risk, births, births / risk, 1 - childless[year]))
    same(jobs.first_birth_table(spark, folder),
         pd.DataFrame(want, columns=["year", "age", "at_risk", "first_births", "rate", "ever_mother"]), ["year", "age"])


def test_certain_birth_and_disagreeing_rows(spark):
    born = datetime.date(1990, 5, 1)

    def row(person, year, children):  # made-up persons
        return (person, "h", year, "c", "t", "v", 2, born, 2, 1, 0, 0, 0, "N", "A", None, children)

    rows = [row("a", 105, 0), row("a", 106, 1), row("b", 105, 0), row("b", 105, 1), row("b", 106, 1), row("c", 105, 0)]
    got, = persons.first_birth_table(spark.createDataFrame(rows, SIMULATION)).collect()
    assert tuple(got) == (105, 26, 1, 1, 1.0, 1.0)


def test_kindergarten_place_gap(spark, folder):
    df = table(folder, "demographic").drop_duplicates(["info_time", "v_id"]).query("info_time == '109Y'")
    df["n"] = df[["column111", "column112", "column113", "column114"]].astype("Float64").sum(axis=1, min_count=4)
    children = df.groupby(["county", "town"])["n"].sum(min_count=1)
    supply = jobs.town_kindergarten_supply(spark, folder).toPandas().set_index(["county", "town"])
    got = jobs.kindergarten_place_gap(spark, folder).toPandas().set_index(["county", "town"])
    assert set(got.index) == set(children.index)
    for key, r in got.iterrows():
        places = supply["quota_total"].get(key, 0)
        assert r["schools"] == supply["schools"].get(key, 0)
        if pd.isna(children[key]) or pd.isna(places):
            assert pd.isna(r["gap"]) and pd.isna(r["places_per_child"])
        else:
            assert r["gap"] == children[key] - places
            assert pd.isna(r["places_per_child"]) if not children[key] else r["places_per_child"] == places / children[key]


def test_town_features_without_unknown_figures(spark, folder):
    got = jobs.town_features_fixed(spark, folder).toPandas()
    incomplete = spark.read.parquet(table_path(spark, "town_features_incomplete")).toPandas()
    assert got.notna().all().all() and incomplete.isna().any(axis=1).all()
    rates = jobs.town_demographic_rates(spark, folder).toPandas().sort_values("year")
    rates["rise"] = (rates.groupby(["county_id", "town_id"])["birth_rate"].diff() > 0).astype(int)
    mainland = rates[~rates["county_id"].str.startswith("0") & rates["year"].between(105, 108)]
    assert len(got) + len(incomplete) == len(mainland)
    both = got.merge(mainland, on=["year", "county_id", "town_id"], suffixes=("", "_rates"))
    assert len(both) == len(got) and (both["rise"] == both["rise_rates"]).all() and (both["death_rate"] == both["death_rate_rates"]).all()
    assert ((got["split"] == "test") == (got["year"] == 108)).all()
    unemployment = jobs.unemployment_ingest(spark, folder).toPandas().set_index(["year", "area"])["total"]
    homes = jobs.home_ownership_ingest(spark, folder).toPandas().set_index(["year", "county"])["home_ownership_rate"]
    for r in got.itertuples():
        assert r.unemployment_rate == unemployment[r.year, r.county] and r.home_ownership_rate == homes[r.year, r.county]
