import datetime

import pytest
from pyspark.sql import functions as F
from civicpanel.plans import warehouse
from civicpanel.plans.warehouse import refresh
from civicpanel.sources import sinks


def test_refresh_resumes_after_stop(spark, sf_small):
    stopped = warehouse.refresh(spark, sf_small, run_id="resume-check", stop_after="house_burden_ingest")
    assert [r["name"] for r in stopped.collect()][-1] == "house_burden_ingest"
    resumed = {r["name"]: r["rows"] for r in warehouse.refresh(spark, sf_small, run_id="resume-check").collect()}
    straight = {r["name"]: r["rows"] for r in warehouse.refresh(spark, sf_small, run_id="straight").collect()}
    assert resumed == straight
    assert set(straight) == {name for name, *_ in warehouse.STEPS}


def test_refresh_rebuilds_after_a_complete_run_and_resumes_a_stopped_one(spark):
    size, calls = [3], []

    def step(name):
        def run(session, folder):
            calls.append(name)
            return session.range(size[0])
        return name, run, ()

    steps = [step("first"), step("second")]
    refresh(spark, "unused", "rebuild", steps, stop_after="first")
    refresh(spark, "unused", "rebuild", steps)
    assert calls == ["first", "second"]
    size[0] = 9
    assert {r["rows"] for r in refresh(spark, "unused", "rebuild", steps).collect()} == {9}


def test_only_steps_with_changed_inputs_run_again(spark, tmp_path):
    calls, broken = [], []

    def step(name, *tables, needs=()):
        def run(session, folder):
            calls.append(name)
            if name in broken:
                raise ValueError("made up for the test")
            return session.read.parquet(f"{folder}/{tables[0]}.parquet")
        return name, run, needs, *tables

    steps = [step("a", "x"), step("b", "y"), step("c", "y", "x", needs=("b",)), step("d", "x", needs=("a",))]
    for table in "xy":
        spark.range(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    refresh(spark, str(tmp_path), "changed", steps)
    refresh(spark, str(tmp_path), "changed", steps)
    assert calls == ["a", "b", "c", "d"]
    spark.range(5).write.mode("overwrite").parquet(str(tmp_path / "y.parquet"))
    broken.append("b")
    with pytest.raises(RuntimeError, match="2 step"):
        refresh(spark, str(tmp_path), "changed", steps)
    spark.range(7).write.mode("overwrite").parquet(str(tmp_path / "x.parquet"))  # b still fails, a and d go on
    with pytest.raises(RuntimeError, match="2 step"):
        refresh(spark, str(tmp_path), "changed", steps)
    assert calls[4:] == ["b", "a", "b", "d"]
    broken.clear()
    found = {r.name: r.rows for r in refresh(spark, str(tmp_path), "changed", steps).collect()}
    assert found == {"a": 7, "b": 5, "c": 5, "d": 7} and calls[8:] == ["b", "c"]


def test_partition_load_returns_its_own_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    sinks.replace_partitions(spark.createDataFrame([(1, 108), (2, 109)], "v int, year int"), path, ["year"])
    got = sinks.replace_partitions(spark.createDataFrame([(3, 109)], "v int, year int"), path, ["year"])
    assert [tuple(r) for r in got.collect()] == [(3, 109)]
    assert spark.read.parquet(path).count() == 2


def test_partition_load_works_out_its_rows_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counted(v):
        seen.add(1)
        return v

    rows = spark.createDataFrame([(1, 108), (2, 109), (3, None)], "v int, year int").withColumn("year", counted("year"))
    got = sinks.replace_partitions(rows, str(tmp_path / "t"), ["year"])
    assert seen.value == 3 and sorted(got.collect(), key=str) == sorted(rows.collect(), key=str)


def test_partition_load_of_no_rows_returns_none(spark, tmp_path):
    path = str(tmp_path / "t")
    sinks.replace_partitions(spark.createDataFrame([(1, 108)], "v int, year int"), path, ["year"])
    for none in (spark.createDataFrame([], "v int, year int"), spark.range(3).selectExpr("1 as v", "108 as year").filter("false")):
        assert sinks.replace_partitions(none, path, ["year"]).count() == 0
    assert spark.read.parquet(path).count() == 1
