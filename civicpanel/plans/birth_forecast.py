"""Forecasts of town birth rates for the coming year.

Small towns have few births, so last year's rate is partly chance. The
forecast draws it towards the town's earlier rates and towards the county's,
by weights that a linear regression finds in the years before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpanel.plans.demographics import prepared
from civicpanel.storage import cut_lineage

TOWN = ["county_id", "town_id"]
INPUTS = ["last_rate", "earlier_rate", "county_rate"]


def observed_rates(demographic: DataFrame) -> DataFrame:
    """Births per thousand people by town and year, where both are known."""
    return (prepared(demographic).groupBy("year", *TOWN).agg(F.sum("column52").alias("births"), F.sum("column2").alias("people"))
            .withColumn("rate", F.try_divide("births", "people") * 1000).filter("rate is not null"))


def birth_rate_forecast(demographic: DataFrame, years: tuple[int, int] = (107, 110)) -> DataFrame:
    """``(year, county_id, town_id, last_rate, forecast, actual)`` for towns with a known rate the year before.

    The forecasts of a year learn only from rates of earlier years. Without
    any earlier pair of years the last rate is the forecast.
    """
    rates = cut_lineage(observed_rates(demographic))
    earlier = Window.partitionBy(*TOWN).orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    county = Window.partitionBy("county_id", "year")
    known = rates.select((F.col("year") + 1).alias("year"), *TOWN, F.col("rate").alias("last_rate"),
                         F.col("people").alias("weight"), (F.sum("births").over(earlier) / F.sum("people").over(earlier) * 1000).alias("earlier_rate"),
                         (F.sum("births").over(county) / F.sum("people").over(county) * 1000).alias("county_rate"))
    actual = rates.select("year", *TOWN, F.col("rate").alias("actual"))
    rows = cut_lineage(VectorAssembler(inputCols=INPUTS, outputCol="inputs")
                       .transform(known.join(actual, ["year", *TOWN], "left")))
    return reduce(DataFrame.unionByName, [_forecast(rows, year) for year in range(years[0], years[1] + 1)])


def _forecast(rows: DataFrame, year: int) -> DataFrame:
    train = rows.filter((F.col("year") < year) & F.col("actual").isNotNull())
    forecast = F.col("last_rate")
    if not train.isEmpty():
        model = LinearRegression(featuresCol="inputs", labelCol="actual", weightCol="weight", solver="normal",
                                 regParam=1e-4).fit(train)
        # Rounding hides the order in which tasks happen to finish.
        forecast = F.lit(round(model.intercept, 9)) + sum(
            F.col(c) * round(float(w), 9) for c, w in zip(INPUTS, model.coefficients))
    return rows.filter(F.col("year") == year).select("year", *TOWN, "last_rate", forecast.alias("forecast"), "actual")


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Root mean squared error per past year, of the forecasts and of repeating the last rate."""
    past = forecasts.filter("actual is not null")
    return past.groupBy("year").agg(F.count("*").alias("towns"), *[
        F.sqrt(F.avg(F.pow(F.col(c) - F.col("actual"), 2))).alias(f"{c}_rmse") for c in ("forecast", "last_rate")])
