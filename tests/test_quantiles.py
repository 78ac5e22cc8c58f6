"""Exact order statistics against NumPy, including repeated values and uneven groups."""

import numpy as np
import pytest

from riskloom.operators.quantiles import exact_median, interpolated_quantiles


@pytest.mark.parametrize("n", [1, 2, 7, 1000])
def test_median_matches_numpy(spark, n):
    rng = np.random.default_rng(n)
    values = np.round(rng.exponential(5, n), 2).tolist()
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
    median, count = exact_median(df, "x")
    assert count == n
    assert median == pytest.approx(float(np.median(values)), abs=1e-12)


def test_grouped_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [("a", float(v)) for v in rng.integers(0, 5, 501)] + [("b", float(v)) for v in rng.normal(0, 1, 40)]
    rows += [("c", 3.0)] * 4
    df = spark.createDataFrame(rows, "g string, x double")
    out = {r["g"]: r for r in interpolated_quantiles(df, ["g"], "x", {"q1": 0.25, "m": 0.5, "q3": 0.75}).collect()}
    for g in "abc":
        vals = [v for k, v in rows if k == g]
        for name, p in (("q1", 0.25), ("m", 0.5), ("q3", 0.75)):
            assert out[g][name] == pytest.approx(float(np.quantile(vals, p)), abs=1e-12)
        assert out[g]["n"] == len(vals)
