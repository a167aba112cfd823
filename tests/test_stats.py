"""Distributed exact quantiles against NumPy, including heavy ties and NULLs."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerguard.functions import stats
from ledgerguard.functions.stats import exact_medians, exact_quantiles


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.default_rng(7)
    a = rng.lognormal(8, 2, 120_000)
    b = np.where(rng.random(120_000) < 0.6, 5.0, rng.normal(0, 1, 120_000))  # a run of ties holding the median
    c = np.where(rng.random(120_000) < 0.1, np.nan, rng.integers(0, 50, 120_000).astype(float))
    rows = [(float(x), float(y), None if np.isnan(z) else float(z)) for x, y, z in zip(a, b, c)]
    return spark.createDataFrame(rows, "a double, b double, c double"), a, b, c


def test_medians_match_numpy(frame):
    df, a, b, c = frame
    counts = {"a": len(a), "b": len(b), "c": int((~np.isnan(c)).sum())}
    got = exact_medians(df, ["a", "b", "c"], counts)
    assert got["a"] == np.median(a)
    assert got["b"] == np.median(b)
    assert got["c"] == np.nanmedian(c)


def test_quartiles_match_numpy(frame):
    df, a, b, c = frame
    got = exact_quantiles(df, ["a", "c"], [0.25, 0.5, 0.75])
    for q in (0.25, 0.5, 0.75):
        assert np.isclose(got[("a", q)], np.quantile(a, q), rtol=1e-12)
        assert np.isclose(got[("c", q)], np.nanquantile(c, q), rtol=1e-12)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=60))
def test_small_lists(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exact_medians(df, ["x"], {"x": len(values)})["x"]
    assert np.isclose(got, np.median(values), rtol=1e-12, atol=1e-12)


def test_middle_ranks_share_a_sketch(spark, monkeypatch):
    frame = spark.range(1, 1001).select(F.col("id").cast("double").alias("x"), (F.col("id") % 7).cast("double").alias("y"))
    sketches, sketch = [], F.percentile_approx
    monkeypatch.setattr(stats.F, "percentile_approx", lambda *a: sketches.append(a) or sketch(*a))
    assert stats.exact_medians(frame, ["x", "y"], {"x": 1000, "y": 1000}) == {"x": 500.5, "y": 3.0}
    assert len(sketches) == 2
