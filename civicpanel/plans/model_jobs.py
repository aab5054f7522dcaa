"""Model jobs over the town panel and the person table.

Each job takes a session and the input folder, builds its table with the
library, fits and returns predictions, parameters or scores as a
DataFrame.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.operators import boosting_search, learn, sampling
from civicpanel.operators.boosting import Settings
from civicpanel.operators.boosting_search import BoostedModel
from civicpanel.plans import boosted_models, demographics, jobs, persons, person_model as pm, town_models as tm
from civicpanel.plans.demographics import PANEL_FEATURES
from civicpanel.sources import sinks
from civicpanel.sources.fingerprints import fingerprint
from civicpanel.sources.tables import Tables
from civicpanel.storage import cut_lineage, exists, table_path


def _panel(spark: SparkSession, folder: str) -> DataFrame:
    return cut_lineage(demographics.town_panel(Tables(spark, folder).demographic))


def _split(spark: SparkSession, folder: str):
    train, test = tm.prepared_panel(_panel(spark, folder))
    return cut_lineage(train), cut_lineage(test)


def _row_id(cols) -> F.Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def fit_linear_birth_rate(spark: SparkSession, folder: str) -> DataFrame:
    train, _ = _split(spark, folder)
    return tm.linear_coefficients(spark, tm.fit_linear(train))


def oversample_minority(spark: SparkSession, folder: str) -> DataFrame:
    train = _panel(spark, folder).filter(F.col("split") == "train")
    return sampling.oversample(train, "rise", tm.ROW_ID).select("year", "county", "town", "rise", "copy")


def scale_features(spark: SparkSession, folder: str) -> DataFrame:
    """z-scores with training statistics, training z clipped to ±3, then
    min-max scaled by the clipped training range (test may leave [0, 1])."""
    panel = _panel(spark, folder)
    train = panel.filter(F.col("split") == "train")
    z = learn.standardize_exprs(train, PANEL_FEATURES)
    is_train = F.col("split") == "train"
    clipped = {f: F.when(is_train, F.when(z[f] > 3, 3.0).when(z[f] < -3, -3.0).otherwise(z[f])).otherwise(z[f])
               for f in PANEL_FEATURES}
    zs = panel.select("year", "county", "town", "split", *[clipped[f].alias(f) for f in PANEL_FEATURES])
    r = zs.filter(is_train).agg(*[F.min(f).alias(f"lo_{i}") for i, f in enumerate(PANEL_FEATURES)],
                                *[F.max(f).alias(f"hi_{i}") for i, f in enumerate(PANEL_FEATURES)]).first()
    items = []
    for i, f in enumerate(PANEL_FEATURES):
        lo, hi = r[f"lo_{i}"], r[f"hi_{i}"]
        scaled = F.lit(0.0) if lo is None or hi == lo else (F.col(f) - F.lit(lo)) / F.lit(hi - lo)
        items.append(F.struct(F.lit(f).alias("feature"), F.col(f).alias("z"), scaled.alias("scaled")))
    return (zs.select("year", "county", "town", "split", F.explode(F.array(*items)).alias("x"))
            .select("year", "county", "town", "x.feature", "split", "x.z", "x.scaled"))


def fit_logistic_direction(spark: SparkSession, folder: str) -> DataFrame:
    train, test = _split(spark, folder)
    model = tm.fit_logistic(tm.balanced(train))
    p = tm.probability_of_one(None)
    return (model.transform(test)
            .select("year", "county", "town", "rise", p.alias("probability"))
            .withColumn("prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0)))


def grid_search_cv(spark: SparkSession, folder: str) -> DataFrame:
    train, _ = _split(spark, folder)
    _, rows = tm.tune_tree(train, "value")
    best = max(rows, key=lambda r: r[1])
    out = [(int(p["minInstancesPerNode"]), int(p["maxDepth"]), m, p == best[0]) for p, m in rows]
    return spark.createDataFrame(out, "min_leaf int, max_depth int, mean_r2 double, chosen boolean")


def _truth_and_prediction(model, test: DataFrame, task: str) -> DataFrame:
    scored = model.transform(test)
    truth = F.col("birth_rate") if task == "value" else F.col("rise").cast("double")
    return scored.select(F.lit(task).alias("task"), "year", "county", "town", "county_id", "town_id",
                         truth.alias("truth"), F.col("prediction").cast("double").alias("prediction"))


def _chosen(rows, higher_is_better=True):
    return (max if higher_is_better else min)(rows, key=lambda r: r[1])[0]


def fit_tree_models(spark: SparkSession, folder: str) -> DataFrame:
    train, test = _split(spark, folder)
    parts = []
    for task in ("value", "rise"):
        model, rows = tm.tune_tree(train, task)
        p = _chosen(rows)
        parts.append(_truth_and_prediction(model, test, task)
                     .withColumn("min_leaf", F.lit(int(p["minInstancesPerNode"])))
                     .withColumn("max_depth", F.lit(int(p["maxDepth"]))))
    out = parts[0].unionByName(parts[1])
    return out.select("task", "year", "county", "town", "truth", "prediction", "min_leaf", "max_depth")


def _forests(train, test):
    parts, models = [], {}
    for task in ("value", "rise"):
        models[task], p = tm.stored_forest(train.sparkSession, train, task)
        parts.append(_truth_and_prediction(models[task], test, task)
                     .withColumn("trees", F.lit(p["numTrees"]))
                     .withColumn("min_leaf", F.lit(p["minInstancesPerNode"]))
                     .withColumn("max_depth", F.lit(p["maxDepth"])))
    return parts[0].unionByName(parts[1]), models


def fit_forest_models(spark: SparkSession, folder: str) -> DataFrame:
    train, test = _split(spark, folder)
    out, _ = _forests(train, test)
    return out.select("task", "year", "county", "town", "truth", "prediction", "trees", "min_leaf", "max_depth")


def _boosted_towns(train: DataFrame) -> dict[str, BoostedModel]:
    return {task: boosted_models.tuned_model(train.sparkSession, tm.BOOSTED[task], tm.boosted_rows(train, task))
            for task in ("value", "rise")}


def _svm(spark, folder, task):
    train, test = _split(spark, folder)
    _, scored, c, gamma = tm.tune_svm(train, test, task)
    c = 2.0 ** round(math.log2(c))
    truth = F.col("rise") if task == "rise" else F.col("birth_rate")
    pred = F.col("prediction").cast("int") if task == "rise" else F.col("prediction")
    return scored.select("year", "county", "town", truth.alias("truth"), pred.alias("prediction"),
                         F.lit(c).alias("c"), F.lit(float(gamma)).alias("gamma"))


def fit_svc_approx(spark: SparkSession, folder: str) -> DataFrame:
    return _svm(spark, folder, "rise")


def fit_svr_approx(spark: SparkSession, folder: str) -> DataFrame:
    return _svm(spark, folder, "value")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Forest impurity importances and boosted mean split gains per feature."""
    train, test = _split(spark, folder)
    found = {f"forest_{task}": m.featureImportances.toArray() for task, m in _forests(train, test)[1].items()}
    found |= {f"boosted_{task}": m.mean_gains() for task, m in _boosted_towns(train).items()}
    rows = [(name, f, float(v)) for name, values in found.items() for f, v in zip(PANEL_FEATURES, values)]
    return spark.createDataFrame(rows, "model string, feature string, importance double")


def town_birth_rate_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit all ten town models, store their test predictions side by side and
    report test RMSE (value) or accuracy (rise) per model."""
    train, test = _split(spark, folder)
    preds = []
    lin = tm.fit_linear(train)
    preds.append(lin.transform(test).select(*tm.ROW_ID, F.lit("linear").alias("model"),
                                            F.lit("value").alias("task"), "prediction"))
    logit = tm.fit_logistic(tm.balanced(train))
    preds.append(logit.transform(test).select(*tm.ROW_ID, F.lit("logistic").alias("model"),
                                              F.lit("rise").alias("task"), "prediction"))
    boosted = _boosted_towns(train)
    for task in ("value", "rise"):
        tree, _ = tm.tune_tree(train, task)
        preds.append(tree.transform(test).select(*tm.ROW_ID, F.lit("tree").alias("model"),
                                                 F.lit(task).alias("task"), "prediction"))
        forest, _ = tm.stored_forest(spark, train, task)
        preds.append(forest.transform(test).select(*tm.ROW_ID, F.lit("forest").alias("model"),
                                                   F.lit(task).alias("task"), "prediction"))
        preds.append(boosted[task].transform(test).select(*tm.ROW_ID, F.lit("boosted").alias("model"),
                                                    F.lit(task).alias("task"), "prediction"))
        _, scored, _, _ = tm.tune_svm(train, test, task)
        preds.append(scored.select(*tm.ROW_ID, F.lit("svm").alias("model"),
                                   F.lit(task).alias("task"), "prediction"))
    long = preds[0]
    for p in preds[1:]:
        long = long.unionByName(p)
    truth = test.select(*tm.ROW_ID, "county", "town", "birth_rate", "rise")
    long = cut_lineage(long.join(truth, tm.ROW_ID))
    wide = (long.withColumn("name", F.concat_ws("_", "model", "task"))
            .groupBy(*tm.ROW_ID, "county", "town", "birth_rate", "rise").pivot("name").agg(F.first("prediction")))
    wide.write.mode("overwrite").parquet(table_path(spark, "town_model_predictions"))
    is_value = F.col("task") == "value"
    err = F.when(is_value, F.pow(F.col("prediction") - F.col("birth_rate"), 2))
    hit = F.when(~is_value, (F.col("prediction") == F.col("rise").cast("double")).cast("double"))
    return (long.groupBy("model", "task")
            .agg(F.sqrt(F.avg(err)).alias("rmse"), F.avg(hit).alias("accuracy")))


# --- person model ---------------------------------------------------------------------

def _bundle_path(spark: SparkSession, rows: DataFrame) -> str:
    """Where the model of these rows is kept; changed rows have another place."""
    return table_path(spark, f"person_model/{fingerprint(rows)}")


def train_person_model(spark: SparkSession, rows: DataFrame) -> tuple[BoostedModel, DataFrame]:
    """Fit the person model and save its bundle; returns the model and the scored rows."""
    model, scored = pm.fit(rows)
    pm.save_bundle(spark, _bundle_path(spark, rows), model, scored, pm.village_lookup(rows))
    return model, scored


def person_model(spark: SparkSession, rows: DataFrame) -> tuple[BoostedModel, DataFrame]:
    """The saved person model of the person table ``rows`` and its scores, trained first when there is none."""
    path = _bundle_path(spark, rows)
    if not exists(spark, f"{path}/lookup/_SUCCESS"):
        train_person_model(spark, rows)
    model, scores, _ = pm.load_bundle(spark, path)
    return model, scores


def person_child_model(spark: SparkSession, folder: str) -> DataFrame:
    """End to end: features, split, tune, fit, evaluate, explain and save."""
    rows = cut_lineage(jobs.person_features(spark, folder))
    model, scored = train_person_model(spark, rows)
    model.attributions(rows, pm.ID).write.mode("overwrite").parquet(table_path(spark, "person_attributions"))
    reloaded, saved, _ = pm.load_bundle(spark.newSession(), _bundle_path(spark, rows))
    again = reloaded.transform(rows).select(*pm.ID, F.col("probability").alias("p2"))
    diff = saved.join(again, pm.ID).agg(F.max(F.abs(F.col("probability") - F.col("p2")))).first()[0]
    if diff is None or diff > 1e-12:
        raise RuntimeError(f"reloaded person model scores differ by {diff}")
    return pm.metrics(saved)


def tune_boosted_early_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Rounds and held-out log loss of each grid point of the person model."""
    train = pm.training_rows(pm.split_and_weight(jobs.person_table(spark, folder)))
    params = F.format_string("learning_rate=%s, max_depth=%d, row_share=%s, column_share=%s", "learning_rate",
                             "max_depth", "row_share", "column_share")
    return (boosted_models.searched_grid(spark, pm.CHILD, train)
            .select(params.alias("params"), "rounds", F.col("mean_loss").alias("mean_logloss"), "chosen"))


def full_boosting_search(spark: SparkSession, folder: str) -> DataFrame:
    """The boosting grids of the person model and both town models, each with its winner."""
    women = pm.training_rows(pm.split_and_weight(jobs.person_table(spark, folder)))
    towns, _ = _split(spark, folder)
    found = boosted_models.searched_grid(spark, pm.CHILD, women)
    for name, task in tm.BOOSTED.items():
        found = found.unionByName(boosted_models.searched_grid(spark, task, tm.boosted_rows(towns, name)))
    return found


def score_persons(spark: SparkSession, folder: str, scenarios: DataFrame) -> DataFrame:
    """Probability and class of having a child for each scenario row, with the saved model."""
    model, _ = person_model(spark, jobs.person_table(spark, folder))
    return _classified(model.transform(scenarios))


def _classified(scored: DataFrame) -> DataFrame:
    return scored.withColumn("predicted_class", F.col("prediction").cast("int")).drop("prediction")


def next_cohort_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score the cohort of the year after the model's with the saved person model.

    Stores the scores, and beside them how well they tell mothers apart among
    persons the model's year knew and among new ones.
    """
    t = Tables(spark, folder)
    known = jobs.person_table(spark, folder)
    model, _ = person_model(spark, known)
    cohort = persons.person_features(t.simulation, t.demographic, t.postal_code, t.report_cells, year=109)
    seen = known.select("person_sn").distinct().withColumn("seen", F.lit(True))
    scored = (_classified(model.transform(cohort)).join(seen, "person_sn", "left")
              .select(*pm.ID, "have_child", F.coalesce("seen", F.lit(False)).alias("seen"), "probability", "predicted_class"))
    scored = sinks.replace_table(scored, table_path(spark, "next_cohort_scores"))
    groups = scored.withColumn("split", F.when(F.col("seen"), "seen").otherwise("unseen"))
    sinks.replace_table(pm.metrics(groups).withColumnRenamed("split", "persons"), table_path(spark, "next_cohort_metrics"))
    return scored


def tree_shap_values(spark: SparkSession, folder: str) -> DataFrame:
    """Exact log-odds attributions of the saved boosted person model for every person row."""
    rows = jobs.person_table(spark, folder)
    model, _ = person_model(spark, rows)
    return sinks.replace_table(model.attributions(rows, pm.ID), table_path(spark, "person_tree_shap"))


def person_attribution_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute attribution of each feature of the saved person model, per town and, with no town, per county."""
    rows = jobs.person_table(spark, folder)
    model, _ = person_model(spark, rows)
    return attribution_by_area(model.attributions(rows, ["county", "town"]))


# Figures that a county can influence, and whether the best value is the highest.
LEVERS = {"house_price_income_ratio": False, "unemployment_rate": False, "public_children_ratio": True,
          "child_care_cover_ratio": True}


def county_policy_levers(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted share of mothers per county, now and if one of its figures were the best county's."""
    rows = jobs.person_table(spark, folder)
    model, _ = person_model(spark, rows)
    best = rows.agg(*[(F.max if high else F.min)(f).alias(f) for f, high in LEVERS.items()]).first()
    # Each person is scored as is and once per lever.
    changed = rows.withColumn("lever", F.explode(F.array(F.lit("none"), *map(F.lit, LEVERS)))).withColumns(
        {f"then_{f}": F.when(F.col("lever") == f, F.lit(best[f])).otherwise(F.col(f)) for f in LEVERS})
    current = F.coalesce(*[F.when(F.col("lever") == f, F.col(f)) for f in LEVERS])
    scored = model.transform(changed.withColumn("current", current).drop(*LEVERS).withColumnsRenamed(
        {f"then_{f}": f for f in LEVERS}))
    shares = cut_lineage(scored.groupBy("county", "lever").agg(
        F.count("*").alias("persons"), F.max("current").alias("current"), F.avg("probability").alias("share")))
    now = shares.filter("lever = 'none'").select("county", F.col("share").alias("share_now"))
    target = F.coalesce(*[F.when(F.col("lever") == f, F.lit(best[f])) for f in LEVERS])
    return (shares.filter("lever <> 'none'").join(now, "county")
            .select("county", "lever", "persons", "current", target.alias("target"), "share_now",
                    F.when(F.col("current") == target, F.col("share_now")).otherwise(F.col("share")).alias("share_then"))
            .withColumn("gain", F.col("share_then") - F.col("share_now")))


def attribution_by_area(phi: DataFrame) -> DataFrame:
    """``(county, town, feature, n, mean_abs_phi)`` from one row per person and feature."""
    towns = phi.groupBy("county", "town", "feature").agg(F.count("*").alias("n"), F.sum(F.abs("phi")).alias("total"))
    return (towns.groupingSets([["county", "town", "feature"], ["county", "feature"]], "county", "town", "feature")
            .agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean_abs_phi")))


def fit_boosted_models(spark: SparkSession, folder: str) -> DataFrame:
    """Test predictions of the town value and rise models and the person model."""
    train, test = _split(spark, folder)
    _, scores = person_model(spark, jobs.person_table(spark, folder))
    found = (scores.filter(F.col("split") == "test")
             .select(F.lit("person_have_child").alias("task"), _row_id(pm.ID).alias("row_id"),
                     F.col("have_child").cast("double").alias("truth"), F.col("probability").alias("prediction")))
    for task, model in _boosted_towns(train).items():
        output, truth = ("prediction", "birth_rate") if task == "value" else ("probability", "rise")
        found = found.unionByName(model.transform(test).select(
            F.lit(f"town_{task}").alias("task"), _row_id(tm.ROW_ID).alias("row_id"),
            F.col(truth).cast("double").alias("truth"), F.col(output).alias("prediction")))
    return found


def model_bundle_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a classifier, save it with feature names, scores and lookup, reload
    it in a new session and compare its probabilities on every person row."""
    rows = jobs.person_table(spark, folder)
    table = boosting_search.packed_table(rows, pm.FEATURES, pm.LABEL, pm.ID, logistic=True)
    model = boosting_search.fit(table, Settings(0.1, 3), 20)
    path = table_path(spark, "_models/person_bundle_check")
    pm.save_bundle(spark, path, model, model.transform(rows).select(*pm.ID, "probability"), pm.village_lookup(rows))
    again, saved_scores, _ = pm.load_bundle(spark.newSession(), path)
    scored = again.transform(rows).select(*pm.ID, F.col("probability").alias("p2"))
    diff = (saved_scores.join(scored, pm.ID)
            .agg(F.count(F.lit(1)).alias("rows"), F.max(F.abs(F.col("probability") - F.col("p2"))).alias("max_abs_diff")))
    return diff.withColumn("features", F.lit(len(again.features)))
