import datetime
import tempfile

import pandas as pd
import pytest

from civicpanel.operators.aggregate import exact_median


def test_exact_median_matches_pandas(spark):
    import random
    rnd = random.Random(8)
    rows = [("hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 4)}", rnd.randint(0, 50)) for _ in range(1500)]
    rows += [("k9", None)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r["k"]: (r["median"], r["n"]) for r in exact_median(df, ["k"], "v").collect()}
    pdf = pd.DataFrame(rows, columns=["k", "v"]).dropna()
    for k, g in pdf.groupby("k"):
        assert got[k] == (pytest.approx(g["v"].median()), len(g))
    assert "k9" not in got
