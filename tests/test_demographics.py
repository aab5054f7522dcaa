from pathlib import Path

import pytest
from pyspark.sql import functions as F

from civicpanel.plans import demographics as demo
from civicpanel.sources.tables import Tables
from tests.oracle import assert_same

SQL = Path(demo.__file__).parent


def sql(name):
    return (SQL / f"{name}.sql").read_text()


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_town_rates_match_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    df = demo.town_demographic_rates(Tables(spark, folder).demographic)
    assert_same(df, sql("town_demographic_rates"), folder,
                keys=["year", "county_id", "county", "town_id", "town"])


@pytest.mark.parametrize("name,fn", [
    ("county_demographic_rates", demo.county_demographic_rates),
    ("town_density", demo.town_density),
    ("null_row_audit", demo.null_row_audit),
])
def test_rollups_match_sql(spark, odd_dir, name, fn):
    assert_same(fn(Tables(spark, odd_dir).demographic), sql(name), odd_dir)


def test_next_year_target_matches_sql(spark, odd_dir):
    rates = demo.town_demographic_rates(Tables(spark, odd_dir).demographic)
    assert_same(demo.next_year_target(rates), sql("next_year_birth_target"), odd_dir)


def test_rate_is_ratio_of_sums(spark):
    # Two villages of one town: (population, births) = (100, 1), (300, 9).
    rows = [("108Y", "1", "A", "1000001", "T", "v1", "1000001-001", 100, 1),
            ("108Y", "1", "A", "1000001", "T", "v2", "1000001-002", 300, 9)]
    df = spark.createDataFrame(rows, "info_time string, county_id string, county string, town_id string,"
                               " town string, village string, v_id string, column2 long, column52 long")
    for c in ["column7", "column11", "column73"]:
        df = df.withColumn(c, F.lit(None).cast("double"))
    for c in ["column33", "column34", "column35", "column59", "column60", "column62", "column66",
              "column67", "column68", "column69", "column82", "column108", "column109", "column110",
              "column111", "column112", "column113", "column114"]:
        df = df.withColumn(c, F.lit(None).cast("long"))
    out = demo.town_demographic_rates(df).collect()
    assert len(out) == 1
    assert out[0]["birth_rate"] == 25.0
    assert out[0]["town_id"] == "01000001"
    assert out[0]["death_rate"] == 0.0


def test_pooled_density(spark):
    rows = [("108Y", "A", "T", "1", 100, 50.0), ("108Y", "A", "T", "2", 300, 100.0),
            ("108Y", "A", "T", "3", 50, 0.0), ("108Y", "B", "T", "4", 10, None)]
    df = spark.createDataFrame(
        rows, "info_time string, county string, town string, v_id string, column2 long, column7 double")
    for c in ["county_id", "town_id", "village"]:
        df = df.withColumn(c, F.lit("x"))
    got = {r["county"]: r["density"] for r in demo.town_density(df).collect()}
    assert got["A"] == pytest.approx(450 / 5.0)
    assert got["B"] is None
