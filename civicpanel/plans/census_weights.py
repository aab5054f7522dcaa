"""Weights that make the simulated persons add up to the published population.

Persons of one year, village and age group weigh the same. Their weight is a
factor of the village times a factor of the town and group; both are found by
scaling to the two sets of published totals in turn, town by town, from counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpanel.functions.codes import age_in_year, village_code
from civicpanel.operators.joins import checked_broadcast
from civicpanel.plans.demographics import prepared
from civicpanel.plans.persons import MAX_VILLAGES

# Age groups and the columns that hold their published number of people.
GROUPS = {"0-14": "column33", "15-64": "column34", "65+": "column35"}
TOWN_DIGITS = 8
PRECISION, MOST_ROUNDS = 1e-6, 10_000


def person_weights(simulation: DataFrame, demographic: DataFrame) -> DataFrame:
    """``(year, addr_village_cd, person_sn, age_group, weight)``, one row per distinct person, village and group.

    A village takes part in a year if its published counts are all above 0
    and persons of all three groups live there; other persons get no row.
    """
    age = age_in_year("year", "birthday_date")
    group = F.when(age < 0, None).when(age < 15, "0-14").when(age < 65, "15-64").when(age >= 65, "65+")
    people = (simulation.select("year", village_code("addr_village_cd").alias("addr_village_cd"), "person_sn",
                                group.alias("age_group")).filter("age_group is not null").distinct())
    published = ["column2", *GROUPS.values()]
    villages = (prepared(demographic).select("year", village_code("v_id").alias("addr_village_cd"), *published)
                .filter(" and ".join(f"{c} > 0" for c in published)))
    counts = (people.groupBy("year", "addr_village_cd").agg(*[
        F.count_if(F.col("age_group") == g).alias(f"n{i}") for i, g in enumerate(GROUPS)])
        .filter("n0 > 0 and n1 > 0 and n2 > 0").join(villages, ["year", "addr_village_cd"])
        .withColumn("town", F.substring("addr_village_cd", 1, TOWN_DIGITS)))
    weights = counts.groupBy("year", "town").applyInPandas(
        _town_weights, "year int, addr_village_cd string, age_group string, weight double")
    return (people.join(checked_broadcast(weights, MAX_VILLAGES), ["year", "addr_village_cd", "age_group"])
            .select("year", "addr_village_cd", "person_sn", "age_group", "weight"))


def _town_weights(villages: pd.DataFrame) -> pd.DataFrame:
    count = villages[["n0", "n1", "n2"]].to_numpy(float)
    by_village = villages["column2"].to_numpy(float)
    by_group = villages[list(GROUPS.values())].sum().to_numpy(float)
    by_group *= by_village.sum() / by_group.sum()
    weight = np.ones_like(count)
    for _ in range(MOST_ROUNDS):
        weight *= by_group / (weight * count).sum(0)
        off = (weight * count).sum(1) / by_village
        weight /= off[:, None]
        if np.abs(off - 1).max() < PRECISION:
            break
    return pd.DataFrame({"year": np.repeat(villages["year"].to_numpy(), 3),
                         "addr_village_cd": np.repeat(villages["addr_village_cd"].to_numpy(), 3),
                         "age_group": np.tile(list(GROUPS), len(villages)), "weight": weight.ravel()})
