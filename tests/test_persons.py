import datetime

import pytest
from pyspark.sql import functions as F

from civicpanel.plans import persons
from civicpanel.sources.tables import SIMULATION, Tables


def person(sn, year, village, gender=2, born=datetime.date(1990, 5, 1), marriage=2, child=1, **kw):
    row = dict(person_sn=sn, household_sn="h", year=year, coun_cd="1", addr_city_cd="1",
               addr_village_cd=village, gender_cd=gender, birthday_date=born, marriage_cd=marriage,
               education_cd=3, living_type_cd=0, household_type_cd=1, new_disability_category=0,
               low_type_cd="N", having_house_type_cd="A", first_child_birthday=None, child_cnt=child)
    row.update(kw)
    return tuple(row[f] for f in SIMULATION.fieldNames())


def test_cohort_share_counts_copies_once(spark):
    rows = [person("a", 108, "1000001001"), person("a", 108, "1000001001"),
            person("b", 108, "01000001001", child=0), person("c", 108, "01000001001", gender=1),
            person("d", 108, "01000001001", born=datetime.date(1960, 1, 1)),
            person("e", 108, "01000001001", child=None)]
    df = spark.createDataFrame(rows, SIMULATION)
    out = persons.village_cohort_child_share(df).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["addr_village_cd"], r["women"], r["with_child"], r["share"]) == ("01000001001", 2, 1, 0.5)


def test_panel_dedup_flags_conflicts(spark):
    rows = [person("a", 108, "1"), person("a", 108, "1"), person("a", 108, "2"), person("b", 108, "1")]
    out = persons.person_panel_dedup(spark.createDataFrame(rows, SIMULATION)).collect()
    assert len(out) == 3
    assert {(r["person_sn"], r["addr_village_cd"]): r["conflict"] for r in out} == \
        {("a", "1"): True, ("a", "2"): True, ("b", "1"): False}


def test_column_profile_matches_pandas(spark, odd_dir):
    sim = Tables(spark, odd_dir).simulation
    got = {r["column_name"]: r for r in persons.column_profile(sim).collect()}
    pdf = sim.toPandas()
    for c in ["person_sn", "year", "child_cnt", "low_type_cd", "birthday_date"]:
        col = pdf[c].dropna()
        assert got[c]["total_rows"] == len(pdf)
        assert got[c]["non_null"] == len(col)
        assert got[c]["distinct_values"] == col.nunique()
    assert got["year"]["min_value"] == str(int(pdf["year"].min()))
    assert got["birthday_date"]["max_value"] == str(pdf["birthday_date"].dropna().max())[:10]


def test_approx_distinct_within_bounds(spark, sf_mid):
    sim = Tables(spark, sf_mid).simulation
    exact = {(r["coun_cd"], r["year"]): r["n"] for r in
             sim.groupBy("coun_cd", "year").agg(F.countDistinct("person_sn").alias("n")).collect()}
    for r in persons.approx_distinct_persons(sim).collect():
        e = exact[(r["coun_cd"], r["year"])]
        if e < 100:
            assert r["persons"] == e
        else:
            assert abs(r["persons"] - e) <= 0.05 * e


def test_unmatched_and_load_partition(spark, odd_dir):
    t = Tables(spark, odd_dir)
    unmatched = persons.unmatched_villages(t.simulation, t.demographic)
    good, bad = persons.split_known_villages(t.simulation, t.demographic)
    known = persons.known_villages(t.demographic)
    assert good.join(known, "addr_village_cd", "left_anti").count() == 0
    assert bad.select("addr_village_cd").distinct().count() == unmatched.count()
    assert good.count() + bad.count() == t.simulation.distinct().count()
    for part in (good, bad):  # rows of the other part are left out before copies are removed
        plan = part._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("Aggregate") < plan.index("Join")


def test_person_features_rules(spark, sf_mid):
    t = Tables(spark, sf_mid)
    rows = persons.person_features(t.simulation, t.demographic, t.postal_code, t.report_cells)
    assert rows.count() > 0
    assert rows.filter(~F.col("age").between(18, 40)).count() == 0
    assert rows.filter(~F.col("low_type_cd").isin(0, 1) | ~F.col("having_house_type_cd").isin(0, 1)).count() == 0
    assert rows.groupBy(*persons.PERSON_ID).count().filter("count > 1").count() == 0
    assert rows.filter(F.col("education_cd") == 6).count() == 0
    assert not any(v is None for r in rows.collect() for v in r)
