"""Related series, daily loads with their ledger, and products that follow newly sent tiles."""

import datetime as dt
import os

import numpy as np
import pytest

import model
from ordkit.operators.correlation import closest_correlations
from ordkit.plans import jobs, matrices, tiles

TABLES = ["matrices", "matrix_cells", "matrix_requests", "tile_deliveries", "text_files", "text_lines"]


@pytest.fixture
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("block", [7, 1000])
def test_correlations_equal_brute_force(spark, block):
    rng = np.random.default_rng(4)
    common = rng.normal(size=60)
    levels = {g: common * rng.normal() + rng.normal(size=60) for g in range(30)}
    levels |= {30: np.full(60, 0.1), 31: 1e12 + common, 32: 1e12 + 1e6 * common, 33: 1e-200 * common, 34: levels[3].copy()}
    levels[35] = np.where(np.arange(60) < 30, 5.0, 1e9 * common)  # constant or nearly so over the days that some others have
    levels[36] = np.where(np.arange(60) < 30, 7.0 + 1e-6 * common, 1e9 * common)
    known = {g: rng.random(60) < 0.9 for g in levels}
    for g in (5, 6, 7, 8):
        known[g] = np.arange(60) < 30
    known[35][:], known[36][:] = True, True
    rows = [(g, d, float(v[d])) for g, v in levels.items() for d in range(60) if known[g][d]]
    table = spark.createDataFrame(rows, "g long, day int, level double").repartition(5)
    got = {}
    for g, rank, other, n, r in closest_correlations(table, "g", "day", "level", 5, 25, block).collect():
        got.setdefault(g, {})[rank] = (other, n, r)
    for g, own in levels.items():
        expected = {}
        for other, theirs in levels.items():
            both = known[g] & known[other]
            if other == g or both.sum() < 25 or any(np.ptp(v[both]) <= 1e-9 * np.abs(v[both]).max() for v in (own, theirs)):
                continue
            a, b = ((v[both] - v[both].mean()) / np.abs(v[both]).max() for v in (own, theirs))
            expected[other] = (both.sum(), (a / np.linalg.norm(a)) @ (b / np.linalg.norm(b)))
        best = sorted((-abs(r) for _, r in expected.values()))[:5]
        found = [got.get(g, {})[rank] for rank in range(1, len(got.get(g, {})) + 1)]
        assert [-abs(r) for _, _, r in found] == pytest.approx(best, abs=1e-9), g
        assert all(n == expected[o][0] and r == pytest.approx(expected[o][1], abs=1e-9) for o, n, r in found)
    assert 30 not in got and 31 not in got and (34, 1) in {(o[0], round(o[2], 9)) for o in got[3].values()}
    assert closest_correlations(table.limit(0), "g", "day", "level").count() == 0


def products(root, operands):
    """The products of all requests that conform, with dense matrices."""
    out = {}
    wanted = model.table(root, "matrix_requests")
    for r in wanted[wanted["op"].isin(["multiply", "strassen"])].itertuples():
        a, b = operands.get(r.left_id), operands.get(r.right_id)
        if a and b and a[2] and b[2] and a[1] == b[0]:
            c = model.dense(a) @ model.dense(b)
            out |= {(r.request_id, int(i), int(j)): c[i, j] for i, j in zip(*np.nonzero(c))}
    return out


def changes_by_model(spark, root):
    old, fresh = model.operands(root), tiles.tiled_matrix_refresh(spark, root).toPandas()
    catalog, new = model.table(root, "matrices").set_index("matrix_id"), dict(old)
    for m in catalog.index[catalog["layout"] == "tiled"]:
        cells = fresh[fresh["matrix_id"] == m]
        sizes = [int(n) if n == n and n is not None else int(cells[c].max() + 1 if len(cells) else 0) for n, c in ((catalog["n_rows"][m], "i"), (catalog["n_cols"][m], "j"))]
        new[m] = (*sizes, True, cells, "tiled")
    before, after = products(root, old), products(root, new)
    return {k: (before.get(k, 0.0), after.get(k, 0.0)) for k in before | after if abs(before.get(k, 0.0) - after.get(k, 0.0)) > 1e-9}


def same(rows, expected):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in rows if abs(r["old_value"] - r["new_value"]) > 1e-9}
    assert got.keys() == expected.keys() and all(got[k] == pytest.approx(expected[k], rel=1e-9, abs=1e-9) for k in got)


def test_changed_products_equal_dense_matrices(spark, odd, sf01):
    for root in (odd, sf01):
        expected = changes_by_model(spark, root)
        assert expected
        same(tiles.restated_matrix_products(spark, root).collect(), expected)


def test_products_that_exist_in_one_state_only(spark, odd, tmp_path):
    now = dt.datetime(2026, 1, 1)
    rows = {
        "matrices": [(1, "a", "tiled", None, None, None, None, None, now), (2, "a1", "tile", 32, 32, 1, 0, 0, now), (3, "b", "dense", 2, 2, None, None, None, now),
                     (4, "c", "dense", 3, 1, None, None, None, now)],
        "matrix_cells": [(2, 0, 0, 2.0), (2, 1, 1, 3.0), *[(3, i, j, 1.0) for i in (0, 1) for j in (0, 1)], (4, 0, 0, 1.0), (4, 2, 0, 5.0)],
        "matrix_requests": [(10, "multiply", 1, 3, None, now), (11, "strassen", 1, 4, 1, now), (12, "multiply", 3, 3, None, now), (13, "add", 1, 3, None, now)],
        "tile_deliveries": [(7, 1, 0, 0, [(0, 0, 2.0), (0, 2, 1.0)], now)], "text_files": [], "text_lines": [],
    }
    for name in TABLES:
        schema = spark.read.parquet(f"{odd}/{name}.parquet").schema
        spark.createDataFrame(rows[name], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    root = str(tmp_path)
    got = sorted(map(tuple, tiles.restated_matrix_products(spark, root).collect()))
    assert got == [(10, 0, 0, 2.0, 0.0), (10, 0, 1, 2.0, 0.0), (10, 1, 0, 3.0, 0.0), (10, 1, 1, 3.0, 0.0), (11, 0, 0, 0.0, 7.0)]
    stored = f"{tmp_path}/products"
    for _ in range(2):
        jobs.run_restated_matrix_products(spark, root, stored)
    assert sorted(map(tuple, jobs.read_products(spark, stored).collect())) == [(11, 0, 0, 7.0), *[(12, i, j, 2.0) for i in (0, 1) for j in (0, 1)]]
    assert not os.path.exists(f"{stored}/batch=3")
    assert sorted(map(tuple, jobs.read_products(spark, stored, until=1).collect())) == sorted(map(tuple, matrices.matrix_request_products(spark, root).collect()))
