"""Text loading and matrix jobs against the brute-force model in ``model.py``."""

import os

import numpy as np
import pandas as pd
import pytest

import model
from oracle import assert_same
from ordkit.plans import matrices, text

ROOTS = ["sf0.01", "odd"]


def root_of(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="module", params=ROOTS)
def root(request):
    return root_of(request.param)


@pytest.fixture(scope="module")
def ops(root):
    return model.operands(root)


def test_load_text_sequences(spark, root):
    exp = model.load_text_sequences(root)[["file_id", "idx", "line_no", "int_value", "float_value"]]
    assert_same(text.load_text_sequences(spark, root).toPandas(), exp, ["file_id", "idx"])


def test_rejected_text_lines(spark, root):
    seq = model.classify_sequences(root)
    seq = seq[seq["reason"].notna()][["file_id", "line_no", "kind", "reason", "text"]]
    mat, _ = model.classify_matrices(root)
    mat = mat[mat["reason"].notna()][["file_id", "line_no", "kind", "reason", "text"]]
    exp = pd.concat([seq, mat], ignore_index=True)
    assert_same(text.rejected_text_lines(spark, root).toPandas(), exp, ["file_id", "line_no"])


def test_load_text_matrices(spark, root):
    exp, _ = model.load_text_matrices(root)
    assert_same(text.load_text_matrices(spark, root).toPandas(), exp, ["matrix_id", "i", "j"])


def test_file_running_totals(spark, root):
    s = model.load_text_sequences(root)
    s = s[s["value_kind"] == "int"].copy()
    s["value"] = s["v"].astype("int64")
    s["total"] = s.groupby("file_id")["value"].cumsum().astype("int64")
    exp = s[["file_id", "idx", "line_no", "value", "total"]]
    got = text.file_running_totals(spark, root)
    assert text.check_running_totals(got) == 0
    assert_same(got.toPandas(), exp, ["file_id", "idx"])


def _concat_model(root, int_only):
    s = model.load_text_sequences(root)
    s = s[s["series_id"].notna()].copy()
    if int_only:
        s = s[s["value_kind"] == "int"].copy()
    s["_c"] = s["chunk_no"].astype("Float64").fillna(-1)
    s = s.sort_values(["series_id", "_c", "file_id", "line_no"], kind="mergesort")
    s["idx"] = s.groupby("series_id").cumcount().astype("int64")
    s["series_id"] = s["series_id"].astype("int64")
    return s


def test_concat_series_files(spark, root):
    s = _concat_model(root, False)
    exp = s[["series_id", "idx", "file_id", "line_no", "int_value", "float_value"]]
    assert_same(text.concat_series_files(spark, root).toPandas(), exp, ["series_id", "idx"])


def test_concat_file_running_totals(spark, root):
    s = _concat_model(root, True)
    s["value"] = s["v"].astype("int64")
    s["total"] = s.groupby("series_id")["value"].cumsum().astype("int64")
    exp = s[["series_id", "idx", "file_id", "line_no", "value", "total"]]
    assert_same(text.concat_file_running_totals(spark, root).toPandas(), exp, ["series_id", "idx"])


def test_matrix_shapes(spark, root, ops):
    rows = [(m, o[4], o[0], o[1], len(o[3]) if o[2] else 0, o[2]) for m, o in ops.items()]
    exp = pd.DataFrame(rows, columns=["matrix_id", "layout", "n_rows", "n_cols", "n_cells", "available"])
    exp["n_rows"] = exp["n_rows"].astype("Int64")
    exp["n_cols"] = exp["n_cols"].astype("Int64")
    assert_same(matrices.matrix_shapes(spark, root).toPandas(), exp, ["matrix_id"])


def _status(ops, op, l, r):
    if l not in ops or r not in ops:
        return "unknown"
    a, b = ops[l], ops[r]
    if not a[2] or not b[2]:
        return "unavailable"
    if op in ("multiply", "strassen"):
        return "ok" if a[1] == b[0] else "mismatch"
    return "ok" if (a[0], a[1]) == (b[0], b[1]) else "mismatch"


def test_matrix_request_checks(spark, root, ops):
    req = model.table(root, "matrix_requests")
    rows = []
    for q in req.itertuples(index=False):
        a, b = ops.get(q.left_id), ops.get(q.right_id)
        rows.append((q.request_id, q.op, a[0] if a else None, a[1] if a else None, b[0] if b else None,
                     b[1] if b else None, _status(ops, q.op, q.left_id, q.right_id)))
    exp = pd.DataFrame(rows, columns=["request_id", "op", "left_rows", "left_cols", "right_rows", "right_cols", "status"])
    for c in ["left_rows", "left_cols", "right_rows", "right_cols"]:
        exp[c] = exp[c].astype("Int64")
    assert_same(matrices.matrix_request_checks(spark, root).toPandas(), exp, ["request_id"])


def _answers(root, ops, kinds, fn, square_pow2=False):
    req = model.table(root, "matrix_requests")
    parts = []
    for q in req[req["op"].isin(kinds)].itertuples(index=False):
        if _status(ops, q.op, q.left_id, q.right_id) != "ok":
            continue
        a, b = model.dense(ops[q.left_id]), model.dense(ops[q.right_id])
        if square_pow2:
            n = a.shape[0]
            if not (a.shape == b.shape and a.shape[0] == a.shape[1] and n > 0 and (n & (n - 1)) == 0):
                continue
        parts.append(model.nonzero_cells("request_id", q.request_id, fn(a, b)))
    if not parts:
        return pd.DataFrame(columns=["request_id", "i", "j", "value"])
    return pd.concat(parts, ignore_index=True)


@pytest.mark.parametrize("name,kinds,fn", [
    ("matrix_sums", ["add"], lambda a, b: a + b),
    ("matrix_differences", ["subtract"], lambda a, b: a - b),
    ("matrix_hadamard_products", ["hadamard"], lambda a, b: a * b),
])
def test_cellwise(spark, root, ops, name, kinds, fn):
    exp = _answers(root, ops, kinds, fn)
    got = getattr(matrices, name)(spark, root).toPandas()
    assert_same(got, exp, ["request_id", "i", "j"], rel=1e-12, abs_=1e-9)


def _close_cells(got, exp, key, rel=1e-9, tiny=1e-9):
    """Equal up to cells below ``tiny`` in magnitude, which either side may omit."""
    m = got.merge(exp, on=key, how="outer", suffixes=("_g", "_e"))
    g, e = m["value_g"].fillna(0.0).to_numpy(), m["value_e"].fillna(0.0).to_numpy()
    missing = m["value_g"].isna() | m["value_e"].isna()
    assert (np.abs(np.where(missing, g + e, 0.0)) <= tiny).all(), m[missing & (np.abs(g + e) > tiny)].head()
    assert (np.abs(g - e) <= np.maximum(tiny, rel * np.maximum(np.abs(g), np.abs(e)))).all()


def test_matrix_request_products(spark, root, ops):
    exp = _answers(root, ops, ["multiply", "strassen"], lambda a, b: a @ b)
    got = matrices.matrix_request_products(spark, root).toPandas()
    _close_cells(got, exp, ["request_id", "i", "j"])


def test_strassen_square_products(spark, root, ops):
    req = model.table(root, "matrix_requests")
    exp = _answers(root, ops, ["strassen"], lambda a, b: a @ b, square_pow2=True)
    got = matrices.strassen_square_products(spark, root).toPandas()
    _close_cells(got, exp, ["request_id", "i", "j"])
    assert len(req) > 0


def _dense_ids(ops):
    return [m for m, o in ops.items() if o[2] and o[4] in ("dense", "text")]


def test_matrix_padded(spark, root, ops):
    parts = []
    for m in _dense_ids(ops):
        a = model.dense(ops[m])
        p = 1
        while p < max(a.shape):
            p *= 2
        full = np.zeros((p, p))
        full[: a.shape[0], : a.shape[1]] = a
        ii, jj = np.meshgrid(np.arange(p), np.arange(p), indexing="ij")
        parts.append(pd.DataFrame({"matrix_id": m, "i": ii.ravel(), "j": jj.ravel(), "value": full.ravel()}))
    exp = pd.concat(parts, ignore_index=True)
    assert_same(matrices.matrix_padded(spark, root).toPandas(), exp, ["matrix_id", "i", "j"])


def test_matrix_summed_area(spark, root, ops):
    parts = []
    for m in _dense_ids(ops):
        s = model.dense(ops[m]).cumsum(axis=0).cumsum(axis=1)
        ii, jj = np.meshgrid(np.arange(s.shape[0]), np.arange(s.shape[1]), indexing="ij")
        parts.append(pd.DataFrame({"matrix_id": m, "i": ii.ravel(), "j": jj.ravel(), "value": s.ravel()}))
    exp = pd.concat(parts, ignore_index=True)
    assert_same(matrices.matrix_summed_area(spark, root).toPandas(), exp, ["matrix_id", "i", "j"])


def test_matrix_power_chain(spark, root, ops):
    parts = []
    for m, o in ops.items():
        if not o[2] or o[0] != o[1] or not (o[3]["value"] == np.floor(o[3]["value"])).all():
            continue
        a = model.dense(o)
        a2 = a @ a
        parts.append(model.nonzero_cells("matrix_id", m, a2 @ a2))
    exp = pd.concat(parts, ignore_index=True)
    _close_cells(matrices.matrix_power_chain(spark, root).toPandas(), exp, ["matrix_id", "i", "j"])


def test_top_singular_values(spark, root, ops):
    rows = []
    for m, o in ops.items():
        if not o[2]:
            continue
        a = model.dense(o)
        rows.append((m, float(np.linalg.svd(a, compute_uv=False)[0]) if a.size and np.any(a) else 0.0))
    exp = pd.DataFrame(rows, columns=["matrix_id", "sigma1"])
    assert_same(matrices.top_singular_values(spark, root).toPandas(), exp, ["matrix_id"], rel=1e-6, abs_=1e-9)


def test_top_singular_values_of_extreme_cells(spark, tmp_path):
    """Made-up matrix files of two lines, of which some hold special, very large or very small numbers; and one far cell."""
    files = [("nan 1", "1 2"), ("1 inf", "nan 2"), ("1 -inf", "1 2"), ("3e200 0", "0 1"), ("3e-200 0", "0 1e-200"), ("0 0", "0 0"), ("1 2", "2 4")]
    catalog = [(m, "m", "text" if m < len(files) else "sparse", None, None, None, None, None) for m in range(len(files) + 1)]
    tables = {
        "matrices": (catalog, "matrix_id long, name string, layout string, n_rows long, n_cols long, parent_id long, block_row int, block_col int"),
        "matrix_cells": ([(len(files), 0, 10**7, 3.0), (len(files), 10**7, 0, -4.0)], "matrix_id long, i long, j long, value double"),
        "text_files": ([(m, "p", "matrix", "float", None, None, m) for m in range(len(files))],
                       "file_id long, path string, kind string, value_kind string, series_id long, chunk_no int, matrix_id long"),
        "text_lines": ([(m, n, line) for m, lines in enumerate(files) for n, line in enumerate(lines)], "file_id long, line_no long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = matrices.top_singular_values(spark, str(tmp_path)).orderBy("matrix_id").toPandas()["sigma1"]
    np.testing.assert_allclose(found, [np.nan, np.nan, np.inf, 3e200, 3e-200, 0, 5, 4], rtol=1e-9)


def test_matrix_quadrants_round_trip(spark, root):
    q = matrices.matrix_quadrants(spark, root).toPandas()
    shapes = matrices.matrix_shapes(spark, root).toPandas().set_index("matrix_id")
    cells = matrices.matrix_shift(spark, root, 0, 0).toPandas()
    half = {}
    for m, r in shapes.iterrows():
        if r["available"]:
            p = 2
            while p < max(r["n_rows"], r["n_cols"]):
                p *= 2
            half[m] = p // 2
    h = q["matrix_id"].map(half)
    q["i"] = q["qi"] + h * q["quadrant"].str[0].astype(int).sub(1)
    q["j"] = q["qj"] + h * q["quadrant"].str[1].astype(int).sub(1)
    assert_same(q[["matrix_id", "i", "j", "value"]], cells, ["matrix_id", "i", "j"])


def test_matrix_shift_round_trip(spark, root):
    shifted = matrices.matrix_shift(spark, root).toPandas()
    base = matrices.matrix_shift(spark, root, 0, 0).toPandas()
    shifted["i"] -= 3
    shifted["j"] -= 5
    assert_same(shifted, base, ["matrix_id", "i", "j"])
