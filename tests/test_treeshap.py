from math import factorial

import numpy as np
import pytest


def test_attributions_by_area_keep_towns_of_one_name_apart(spark):
    from civicpanel.plans.model_jobs import attribution_by_area

    rows = [("A", "x", "age", 1.0), ("A", "x", "age", -3.0), ("A", "y", "age", 5.0), ("B", "x", "age", 0.0)]
    found = attribution_by_area(spark.createDataFrame(rows, "county string, town string, feature string, phi double"))
    assert {tuple(r) for r in found.collect()} == {
        ("A", "x", "age", 2, 2.0), ("A", "y", "age", 1, 5.0), ("A", None, "age", 3, 3.0),
        ("B", "x", "age", 1, 0.0), ("B", None, "age", 1, 0.0)}
