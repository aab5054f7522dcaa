"""Fertility change, birth forecasts, price index and census weights against plain versions or their laws."""

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from civicpanel.plans import birth_forecast, ingest, jobs
from civicpanel.sources.tables import Tables
from civicpanel.storage import table_path


@pytest.fixture(params=["odd_dir", "sf_mid"])
def folder(request):
    return request.getfixturevalue(request.param)


def table(folder, name):
    return duckdb.connect().sql(f"SELECT * FROM '{folder}/{name}.parquet'").df()


def test_fertility_change_drivers(spark, folder):
    women = table(folder, "simulation").query("gender_cd == 2").dropna(subset=["birthday_date"])
    women["band"] = (women["year"] + 1911 - pd.to_datetime(women["birthday_date"]).dt.year - 15) // 5
    women = women[women["band"].between(0, 6)].drop_duplicates(["coun_cd", "year", "band", "person_sn"])
    counts = women.groupby(["coun_cd", "year", "band"]).size().unstack(fill_value=0).reindex(columns=range(7), fill_value=0)
    names = dict(table(folder, "demographic")[["county_id", "county"]].drop_duplicates().to_numpy())
    rates = (ingest.fertility_table(Tables(spark, folder).report_cells, missing=None).toPandas()
             .set_index(["year", "county"])[ingest.FERTILITY_AGE_COLUMNS].astype(float))
    want = {}
    for (code, year), n in counts.iterrows():
        if (code, year - 1) in counts.index and code in names:
            s, s0 = n / n.sum(), counts.loc[code, year - 1] / counts.loc[code, year - 1].sum()
            r, r0 = (rates.loc[y, names[code]].to_numpy() if (y, names[code]) in rates.index else np.full(7, np.nan)
                     for y in (year, year - 1))
            want[year, names[code]] = ((s * r).sum(skipna=False), (s * r).sum(skipna=False) - (s0 * r0).sum(skipna=False),
                                       ((s - s0) * (r + r0) / 2).sum(skipna=False), ((r - r0) * (s + s0) / 2).sum(skipna=False))
    got = {(r.year, r.county): tuple(np.nan if v is None else v for v in r[2:])
           for r in jobs.fertility_change_drivers(spark, folder).collect()}
    assert set(got) == set(want)
    for key, values in want.items():
        assert got[key] == pytest.approx(values, nan_ok=True)


def test_forecasts_use_only_earlier_years_and_beat_repeating(spark, request):
    folder = request.getfixturevalue("sf_mid")
    demographic = Tables(spark, folder).demographic
    forecasts = {tuple(r[:3]): r for r in jobs.town_birth_forecast(spark, folder).collect()}
    assert {k[0] for k in forecasts} == {107, 108, 109, 110} and all(r.forecast is not None for r in forecasts.values())
    errors = spark.read.parquet(table_path(spark, "town_birth_forecast_errors")).toPandas()
    assert set(errors["year"]) == {107, 108, 109}
    changed = demographic.withColumn("column52", F.when(F.col("info_time") >= "108Y", F.col("column52") * 3).otherwise(F.col("column52")))
    again = birth_forecast.birth_rate_forecast(changed, (107, 108)).collect()
    assert len(again) == sum(k[0] < 109 for k in forecasts)
    assert all(r.forecast == pytest.approx(forecasts[tuple(r[:3])].forecast, abs=1e-6) for r in again)


def test_census_weights_add_up(spark, folder):
    got = jobs.person_census_weights(spark, folder).toPandas()
    assert len(got) and not got.duplicated(["year", "addr_village_cd", "person_sn", "age_group"]).any() and (got["weight"] > 0).all()
    assert (got.groupby(["year", "addr_village_cd", "age_group"])["weight"].nunique() == 1).all()
    df = table(folder, "demographic").drop_duplicates(["info_time", "v_id"])
    df["year"], df["addr_village_cd"] = df["info_time"].str[:-1].astype(int), df["v_id"].str.replace("-", "").str.zfill(11)
    df = df.merge(got[["year", "addr_village_cd"]].drop_duplicates())
    sums = got.groupby(["year", "addr_village_cd"])["weight"].sum()
    assert sums.to_numpy() == pytest.approx(df.set_index(["year", "addr_village_cd"])["column2"].astype(float)[sums.index], rel=1e-4)
    towns = df.assign(town=df["addr_village_cd"].str[:8]).groupby(["year", "town"])[["column2", "column33", "column34", "column35"]].sum().astype(float)
    parts = got.assign(town=got["addr_village_cd"].str[:8]).groupby(["year", "town", "age_group"])["weight"].sum().unstack()
    want = towns.iloc[:, 1:].mul(towns["column2"] / towns.iloc[:, 1:].sum(axis=1), axis=0)
    assert parts.to_numpy() == pytest.approx(want.loc[parts.index].to_numpy(), rel=1e-4)
