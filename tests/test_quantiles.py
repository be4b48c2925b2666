"""Exact distributed quantiles against NumPy's interpolated quantiles."""

from __future__ import annotations

import numpy as np
import pytest

from touchline.operators.quantiles import quantile_columns


@pytest.mark.parametrize("sizes", [[1, 2, 7, 100, 3001], [5, 5, 5]])
def test_quantiles_match_numpy(spark, sizes):
    rng = np.random.default_rng(len(sizes))
    rows = []
    for g, n in enumerate(sizes):
        vals = np.round(rng.normal(size=n) * 10, 1)
        rows += [(g, float(v)) for v in vals]
    rows += [(0, None), (len(sizes), None)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: (r.q25, r.q50, r.q95) for r in
           quantile_columns(df, ["g"], "v", {"q25": 0.25, "q50": 0.5, "q95": 0.95}).collect()}
    assert len(sizes) not in got
    for g in range(len(sizes)):
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        assert np.allclose(got[g], np.quantile(vals, [0.25, 0.5, 0.95]))


def test_one_hot_value_holding_most_rows(spark):
    # A third of all values sit on one value; ranks inside that value still resolve.
    values = [7.0] * 1000 + [float(i) for i in range(2000)]
    df = spark.createDataFrame([(1, v) for v in values], "g int, v double")
    got = quantile_columns(df, ["g"], "v", {"p10": 0.1, "p50": 0.5, "p90": 0.9}).first()
    assert np.allclose([got.p10, got.p50, got.p90], np.quantile(values, [0.1, 0.5, 0.9]))
