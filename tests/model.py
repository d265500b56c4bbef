"""A small single-machine model of the text and matrix rules, used as a brute-force oracle.

Python's own ``int`` and ``float`` implement the number syntax the jobs accept, and
``str.strip``/``str.split`` the white-space rules, so the model is written with them.
"""

import math
import os
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

sys.set_int_max_str_digits(0)

I64_MIN, I64_MAX = -(2**63), 2**63 - 1


def table(root, name):
    """A table with nullable integers kept exact (64-bit ids do not survive float)."""
    t = pq.read_table(os.path.join(root, f"{name}.parquet"))
    types = {pa.int64(): pd.Int64Dtype(), pa.int32(): pd.Int32Dtype()}
    return t.to_pandas(types_mapper=types.get)


def token_problem(tok: str, kind: str):
    if kind == "int":
        try:
            v = int(tok)
        except ValueError:
            return "bad_token", None
        if not I64_MIN <= v <= I64_MAX:
            return "out_of_range", None
        return None, v
    try:
        return None, float(tok)
    except ValueError:
        return "bad_token", None


def sequence_lines(root):
    files = table(root, "text_files")
    lines = table(root, "text_lines").merge(files, on="file_id")
    return lines[lines["kind"] == "sequence"].sort_values(["file_id", "line_no"])


def classify_sequences(root):
    rows = []
    for r in sequence_lines(root).itertuples(index=False):
        tok = r.text.strip()
        if tok == "":
            reason, v = "blank", None
        else:
            reason, v = token_problem(tok, r.value_kind)
        rows.append((r.file_id, r.line_no, r.kind, r.value_kind, r.series_id, r.chunk_no, reason, v, r.text))
    return pd.DataFrame(rows, columns=["file_id", "line_no", "kind", "value_kind", "series_id", "chunk_no",
                                       "reason", "v", "text"])


def load_text_sequences(root):
    c = classify_sequences(root)
    good = c[c["reason"].isna()].sort_values(["file_id", "line_no"]).copy()
    good["idx"] = good.groupby("file_id").cumcount().astype("int64")
    is_int = good["value_kind"] == "int"
    good["int_value"] = pd.array([v if k else None for v, k in zip(good["v"], is_int)], dtype="Int64")
    good["float_value"] = [float(v) if not k else np.nan for v, k in zip(good["v"], is_int)]
    return good


def matrix_lines(root):
    files = table(root, "text_files")
    shapes = table(root, "matrices")[["matrix_id", "n_rows", "n_cols"]]
    lines = table(root, "text_lines").merge(files, on="file_id")
    lines = lines[lines["kind"] == "matrix"].merge(shapes, on="matrix_id", how="left")
    return lines.sort_values(["file_id", "line_no"])


def classify_matrices(root):
    """(line rows with reason, per-file accepted flag)."""
    out, status = [], {}
    for fid, grp in matrix_lines(root).groupby("file_id"):
        grp = grp.sort_values("line_no")
        stripped = [t.strip() for t in grp["text"]]
        nonblank = [ln for ln, s in zip(grp["line_no"], stripped) if s]
        if not nonblank:
            continue
        last = max(nonblank)
        n_cols = grp["n_cols"].iloc[0]
        n_rows = grp["n_rows"].iloc[0]
        line0 = [s for ln, s in zip(grp["line_no"], stripped) if ln == 0]
        width = int(n_cols) if not pd.isna(n_cols) else (len(line0[0].split()) if line0 else None)
        bad = 0
        kept = 0
        for r, s in zip(grp.itertuples(index=False), stripped):
            if r.line_no > last:
                continue
            kept += 1
            toks = s.split()
            if not s:
                reason = "blank"
            else:
                probs = [token_problem(t, r.value_kind)[0] for t in toks]
                if "bad_token" in probs:
                    reason = "bad_token"
                elif "out_of_range" in probs:
                    reason = "out_of_range"
                elif width is None or len(toks) != width:
                    reason = "ragged"
                else:
                    reason = None
            bad += reason is not None
            out.append((fid, r.matrix_id, r.line_no, r.kind, r.value_kind, reason, r.text, toks))
        status[fid] = bad == 0 and (pd.isna(n_rows) or kept == int(n_rows))
    lines = pd.DataFrame(out, columns=["file_id", "matrix_id", "line_no", "kind", "value_kind", "reason", "text", "toks"])
    return lines, status


def load_text_matrices(root):
    lines, status = classify_matrices(root)
    rows = []
    for r in lines.itertuples(index=False):
        if not status.get(r.file_id):
            continue
        for j, t in enumerate(r.toks):
            rows.append((r.matrix_id, r.line_no, j, float(token_problem(t, r.value_kind)[1])))
    return pd.DataFrame(rows, columns=["matrix_id", "i", "j", "value"]), status


def canonical_cells(root):
    cells = table(root, "matrix_cells")
    cat = table(root, "matrices")[["matrix_id", "n_rows", "n_cols"]]
    c = cells.merge(cat, on="matrix_id", how="left")
    ok = (c["i"] >= 0) & (c["j"] >= 0)
    ok &= c["n_rows"].isna() | (c["i"] < c["n_rows"])
    ok &= c["n_cols"].isna() | (c["j"] < c["n_cols"])
    ok &= c["value"].notna()
    g = c[ok].groupby(["matrix_id", "i", "j"], as_index=False).agg(value=("value", "sum"))
    return g


def operands(root):
    """{matrix_id: (n_rows, n_cols, available, cells DataFrame)}."""
    cat = table(root, "matrices")
    canon = canonical_cells(root)
    text_cells, status = load_text_matrices(root)
    files = table(root, "text_files")
    accepted_ids = set(files[files["file_id"].isin([f for f, ok in status.items() if ok])]["matrix_id"].dropna())
    out = {}
    for m in cat.itertuples(index=False):
        if m.layout in ("dense", "sparse", "tile"):
            cells, avail = canon[canon["matrix_id"] == m.matrix_id][["i", "j", "value"]], True
        elif m.layout == "text":
            avail = m.matrix_id in accepted_ids
            cells = text_cells[text_cells["matrix_id"] == m.matrix_id][["i", "j", "value"]] if avail else \
                pd.DataFrame(columns=["i", "j", "value"])
        else:
            tiles = cat[(cat["layout"] == "tile") & (cat["parent_id"] == m.matrix_id)]
            parts = []
            for t in tiles.itertuples(index=False):
                tc = canon[(canon["matrix_id"] == t.matrix_id) & (canon["i"] < 32) & (canon["j"] < 32)]
                parts.append(pd.DataFrame({"i": 32 * t.block_row + tc["i"], "j": 32 * t.block_col + tc["j"],
                                           "value": tc["value"]}))
            cells = pd.concat(parts) if parts else pd.DataFrame(columns=["i", "j", "value"])
            avail = True
        if avail:
            r = int(m.n_rows) if not pd.isna(m.n_rows) else (int(cells["i"].max()) + 1 if len(cells) else 0)
            c = int(m.n_cols) if not pd.isna(m.n_cols) else (int(cells["j"].max()) + 1 if len(cells) else 0)
        else:
            r = None if pd.isna(m.n_rows) else int(m.n_rows)
            c = None if pd.isna(m.n_cols) else int(m.n_cols)
        out[m.matrix_id] = (r, c, avail, cells, m.layout)
    return out


def dense(op):
    r, c, _, cells, _ = op
    a = np.zeros((r, c))
    inside = cells[(cells["i"] < r) & (cells["j"] < c)]
    a[inside["i"].astype(int).to_numpy(), inside["j"].astype(int).to_numpy()] = inside["value"].to_numpy(dtype=float)
    return a


def nonzero_cells(key_name, key, a):
    ii, jj = np.nonzero(a)
    return pd.DataFrame({key_name: key, "i": ii.astype("int64"), "j": jj.astype("int64"), "value": a[ii, jj]})


def finite(x):
    return x is not None and not (isinstance(x, float) and math.isnan(x))
