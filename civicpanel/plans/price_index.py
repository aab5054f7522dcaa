"""A home price index that holds town, size and parking constant.

Sales are first added up per county, town and year. The sums are all that a
least-squares fit needs, so each county is solved from a few hundred cells,
whatever the number of its sales.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpanel.plans.prices import HOUSE_SIGNS, house_sales

INDEX = "county string, year int, sales long, price_index double"


def home_price_index(reports: DataFrame, postal: DataFrame) -> DataFrame:
    """``(county, year, sales, price_index)``; a county's first year has 100.

    The logarithm of the price is fitted to a constant per town and per year,
    the logarithm of the area, and parking. The index is null where the sales
    don't settle how a year compares with the first one, as when no town sold
    homes in both. Sales without a price or an area don't count.
    """
    sales = (house_sales(reports, postal, need_town=False, more=["building_area"])
             .filter((F.col("total_price") > 0) & (F.col("building_area") > 0) & (F.col("building_area") < float("inf")))
             .select("county", F.coalesce("town", F.lit("")).alias("town"), "year", F.log("building_area").alias("a"),
                     (F.col("transaction_sign") == HOUSE_SIGNS[1]).cast("double").alias("p"), F.log("total_price").alias("y")))
    pairs = ["a", "p", "y", "aa", "ap", "pp", "ay", "py"]
    cells = sales.groupBy("county", "town", "year").agg(
        F.count("*").alias("n"), *[F.sum(F.col(c) if len(c) == 1 else F.col(c[0]) * F.col(c[1])).alias(f"s_{c}") for c in pairs])
    return cells.groupBy("county").applyInPandas(_county_index, INDEX)


def _county_index(cells: pd.DataFrame) -> pd.DataFrame:
    town, years = pd.factorize(cells["town"])[0], np.sort(cells["year"].unique())
    year = np.searchsorted(years, cells["year"])
    n, towns = cells["n"].to_numpy(float), town.max() + 1
    area = cells["s_a"].sum() / n.sum()  # areas are taken from their mean, which the constants absorb
    a, p, y = cells["s_a"].to_numpy() - n * area, cells["s_p"].to_numpy(), cells["s_y"].to_numpy()
    dummies = np.zeros((len(cells), towns + len(years)))
    dummies[np.arange(len(cells)), town] = dummies[np.arange(len(cells)), towns + year] = 1
    total = cells.sum(numeric_only=True)
    aa = total["s_aa"] - 2 * area * total["s_a"] + n.sum() * area ** 2
    ap, ay = total["s_ap"] - area * total["s_p"], total["s_ay"] - area * total["s_y"]
    sides = dummies.T @ np.column_stack([a, p])
    gram = np.block([[dummies.T @ (dummies * n[:, None]), sides], [sides.T, np.array([[aa, ap], [ap, total["s_pp"]]])]])
    scale = 1 / np.sqrt(np.maximum(np.diag(gram), 1e-9))
    inverse = np.linalg.pinv(gram * np.outer(scale, scale), rcond=1e-9, hermitian=True) * np.outer(scale, scale)
    constants = inverse @ np.concatenate([dummies.T @ y, [ay, total["s_py"]]])
    contrast = np.zeros((len(years), len(gram)))
    contrast[np.arange(len(years)), towns + np.arange(len(years))] = 1
    contrast[:, towns] -= 1
    settled = np.abs((contrast @ inverse @ gram - contrast) * scale).max(1) * np.sqrt(n.sum()) < 1e-4
    index = 100 * np.exp(contrast @ constants)
    return pd.DataFrame({"county": cells["county"].iloc[0], "year": years, "sales": np.bincount(year, n).astype(int),
                         "price_index": np.where(settled, index, np.nan)}).astype({"price_index": object}).replace({np.nan: None})
