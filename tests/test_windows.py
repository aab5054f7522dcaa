import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from civicpanel.operators import sampling
from civicpanel.operators.windows import rank_within_groups, running_totals, unit_hash


def test_running_totals_equal_plain_window(spark):
    rnd = random.Random(3)
    # one hot group holding most rows, several small ones
    rows = [("hot" if rnd.random() < 0.7 else f"g{rnd.randint(0, 5)}", i, rnd.randint(0, 9)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, k int, v int")
    got = running_totals(df, ["g"], [F.col("k")], F.floor(F.col("k") / 37), ["v"])
    want = df.withColumn("want", F.sum("v").over(Window.partitionBy("g").orderBy("k")))
    bad = got.join(want, ["g", "k", "v"]).filter(F.col("cum_v") != F.col("want")).count()
    assert got.count() == 2000 and bad == 0


def test_rank_within_groups_is_a_permutation(spark):
    rows = [("a" if i % 10 else "b", str(i)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, id string")
    ranked = rank_within_groups(df, ["g"], unit_hash("id", seed=1), ["id"], rows_per_bucket=100)
    stats = ranked.groupBy("g").agg(F.count("*").alias("n"), F.countDistinct("_rank").alias("d"),
                                    F.min("_rank").alias("lo"), F.max("_rank").alias("hi")).collect()
    for r in stats:
        assert r["n"] == r["d"] == r["hi"] and r["lo"] == 1


def test_split_within_groups_sizes(spark):
    sizes = {"v1": 1, "v2": 2, "v5": 5, "v6": 6}
    rows = [(v, f"{v}-{i}") for v, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "village string, pid string")
    out = sampling.split_within_groups(df, ["village"], ["pid"], 0.2, seed=9)
    tests = {r["village"]: r["n"] for r in out.filter("split = 'test'").groupBy("village").count()
             .withColumnRenamed("count", "n").collect()}
    assert tests == {"v2": 1, "v5": 1, "v6": 2}
    assert out.count() == 13
    again = sampling.split_within_groups(df, ["village"], ["pid"], 0.2, seed=9)
    assert sorted(out.collect()) == sorted(again.collect())


def test_split_large_group_exact(spark):
    df = spark.range(0, 5003).select(F.lit("x").alias("g"), F.col("id").cast("string").alias("pid"))
    out = sampling.split_within_groups(df, ["g"], ["pid"], 0.2, seed=1)
    assert out.filter("split = 'test'").count() == math.ceil(0.2 * 5003)


def test_class_weight_and_oversample(spark):
    rows = [(str(i), 0) for i in range(6)] + [("p1", 1), ("p2", 1)]
    df = spark.createDataFrame(rows, "id string, y int")
    w = sampling.class_weight(df, "y").first()
    assert (w["negatives"], w["positives"], w["scale_pos_weight"]) == (6, 2, 3.0)
    out = sampling.oversample(df, "y", ["id"], seed=4)
    assert out.count() == 12
    assert out.filter("copy = 0").count() == 8
    assert out.filter("y = 1").count() == 6 and out.filter("copy > 0 and y = 0").count() == 0
    assert sorted(r["copy"] for r in out.filter("copy > 0").collect()) == [1, 2, 3, 4]


def test_folds_are_disjoint_and_balanced(spark):
    df = spark.range(0, 103).select(F.col("id").cast("string").alias("id"), (F.col("id") % 3 == 0).cast("int").alias("y"))
    out = sampling.assign_folds(df, ["id"], 5, stratify="y")
    counts = [r["count"] for r in out.groupBy("fold").count().collect()]
    assert out.count() == 103 and max(counts) - min(counts) <= 2 and len(counts) == 5
