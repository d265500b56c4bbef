"""Approximate jobs within their stated error, checked against exact ranks."""

import math
import os

import numpy as np
import pytest

from ordkit.plans import series


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def exact_readings(spark, root):
    # Nulls are already left out, so every NaN here is a NaN reading.
    return series.readings(spark, root).select("series_id", "reading").toPandas()


def positions(sorted_vals, v):
    lo = int(np.searchsorted(sorted_vals, v, side="left")) + 1
    hi = int(np.searchsorted(sorted_vals, v, side="right"))
    return lo, hi


def test_series_quantiles_within_one_percent(spark, root):
    cur = exact_readings(spark, root)
    cur = cur[~np.isnan(cur["reading"])]
    got = series.series_quantiles_approx(spark, root).toPandas()
    for sid, grp in got.groupby("series_id"):
        vals = np.sort(cur.loc[cur["series_id"] == sid, "reading"].to_numpy())
        m = len(vals)
        assert len(grp) == 9
        for q, v in zip(grp["q"], grp["reading"]):
            lo, hi = positions(vals, v)
            target = math.ceil(q * m / 10)
            assert lo <= hi and (lo - 0.01 * m <= target <= hi + 0.01 * m)
        assert list(grp.sort_values("q")["reading"]) == sorted(grp["reading"])


def test_global_median_within_a_thousandth(spark, root):
    cur = exact_readings(spark, root)
    vals = np.sort(cur["reading"].to_numpy()[~np.isnan(cur["reading"].to_numpy())])
    row = series.global_median_approx(spark, root).first()
    assert row["n"] == len(vals)
    lo, hi = positions(vals, row["reading"])
    target = math.ceil(len(vals) / 2)
    assert lo - 0.001 * len(vals) <= target <= hi + 0.001 * len(vals)


def test_approx_distinct_within_five_percent(spark, root):
    cur = exact_readings(spark, root)
    key = cur["reading"].where(cur["reading"] != 0.0, 0.0).fillna(float("nan"))
    exact = cur.assign(k=key.map(lambda v: "nan" if v != v else v)).groupby("series_id")["k"].nunique()
    got = series.approx_distinct_readings(spark, root).toPandas().set_index("series_id")
    assert set(got.index) == set(exact.index)
    for sid, n in exact.items():
        d = got.loc[sid, "n_distinct"]
        assert abs(d - n) <= 0.05 * n and d <= got.loc[sid, "n_points"]
