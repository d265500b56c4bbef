"""Operators on small inputs built here, against brute-force answers."""

import gzip
import itertools
import math
import os
import random
import tempfile
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordkit.operators import matrix as mx
from ordkit.operators.order import count_smaller, merge_sorted, select_kth, sort_distinct, sort_sequence
from ordkit.operators.scan import ordered_scan, prefix_sum, with_index
from ordkit.operators.sequence import (
    compact, concat_sequences, count_where, pair_sums, pivot_partition, sequence_length, slice_sequence, value_at,
)
from ordkit.operators.strassen import multiply, strassen_matmul, strassen_square
from ordkit.sources import textio


def seq(spark, values, dtype="long"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"idx long, value {dtype}")


def col(df, name, order="idx"):
    return [r[name] for r in df.orderBy(order).collect()]


@pytest.mark.parametrize("buckets", [None, 2])
def test_prefix_sum_one_row_per_input(spark, buckets):
    out = prefix_sum(seq(spark, [1] * 6), "value", ["idx"], buckets=buckets)
    assert col(out, "total") == [1, 2, 3, 4, 5, 6]
    out = prefix_sum(seq(spark, [4, -1, 0, 7, 2]), "value", ["idx"], buckets=buckets)
    assert col(out, "total") == [4, 3, 3, 10, 12]


def test_pair_sums_odd_tail(spark):
    assert col(pair_sums(seq(spark, [4, -1, 0, 7, 2])), "value") == [3, 7, 2]


def test_empty_sequence(spark):
    empty = seq(spark, [])
    assert prefix_sum(empty, "value", ["idx"]).count() == 0
    assert sort_sequence(empty).count() == 0
    assert sequence_length(empty).first()["n"] == 0


@pytest.mark.parametrize("band_rows", [100, 1])
def test_select_kth_counts_duplicates(spark, band_rows):
    s = seq(spark, [2.0, 2.0, 3.0], "double")
    got = [select_kth(s, k, band_rows=band_rows).first()["value"] for k in (1, 2, 3)]
    assert got == [2.0, 2.0, 3.0]
    for bad in (0, 4):
        with pytest.raises(ValueError):
            select_kth(s, bad)


def test_select_kth_narrows_to_every_rank(spark):
    values = [7.5] * 900 + [float("nan"), float("inf"), float("-inf"), -0.0, None] + [i / 3 for i in range(95)]
    ordered = sorted((v for v in values if v is not None), key=lambda v: (v != v, v))
    s = seq(spark, values, "double").repartition(3).cache()
    for k in (1, 2, 3, 20, 24, 25, 500, 923, 924, 925, 990, 997, 998, 999):
        got = select_kth(s, k, band_rows=5).first()["value"]
        assert got == ordered[k - 1] or (got != got and k == 999), k


def test_select_kth_of_longs_beyond_doubles(spark):
    big = 2**62
    s = seq(spark, [big + i for i in range(50)])
    assert [select_kth(s, k, band_rows=3).first()["value"] - big for k in (1, 26, 50)] == [0, 25, 49]


def test_sorts_keep_or_drop_duplicates(spark):
    s = seq(spark, [3.0, 2.0, 2.0], "double")
    out = sort_sequence(s)
    assert col(out, "value", "rank") == [2.0, 2.0, 3.0]
    assert col(out, "source_idx", "rank") == [1, 2, 0]
    d = sort_distinct(s)
    assert col(d, "value", "rank") == [2.0, 3.0] and col(d, "rank", "rank") == [0, 1]


def test_pivot_partition_keeps_equal_part(spark):
    out = pivot_partition(seq(spark, [5, 1, 3, 9, 3, 0]), F.lit(3), "value")
    parts = {s: [r["value"] for r in out.where(F.col("side") == s).orderBy("idx").collect()] for s in (-1, 0, 1)}
    assert parts == {-1: [1, 0], 0: [3, 3], 1: [5, 9]}
    assert sorted(r["idx"] for r in out.where(F.col("side") == 0).collect()) == [0, 1]


def test_merge_sorted_left_first_on_ties(spark):
    out = merge_sorted(seq(spark, [1, 5]), seq(spark, [5, 7]))
    rows = out.orderBy("rank").collect()
    assert [(r["value"], r["side"]) for r in rows] == [(1, 0), (5, 0), (5, 1), (7, 1)]
    assert [r["rank"] for r in rows] == [0, 1, 2, 3]


@pytest.mark.parametrize("buckets", [None, 2])
def test_count_smaller_lower_bound(spark, buckets):
    probes = spark.createDataFrame([(i, float(p)) for i, p in enumerate([0, 2, 3, 9])], "probe_id long, probe double")
    got = count_smaller(probes, seq(spark, [1.0, 2.0, 2.0, 5.0], "double"), buckets=buckets)
    assert col(got, "n_smaller", "probe_id") == [0, 1, 3, 4]


def test_count_smaller_scans_a_common_value_once(spark, monkeypatch):
    scanned = []

    def scan(df, *args, **kwargs):
        scanned.append(df.count())
        return ordered_scan(df, *args, **kwargs)

    monkeypatch.setattr("ordkit.operators.order.ordered_scan", scan)
    probes = spark.createDataFrame([(0, 3.0), (1, 4.0)], "probe_id long, probe double")
    got = count_smaller(probes, seq(spark, [3.0] * 900 + [1.0] * 50 + [5.0] * 50, "double"))
    assert col(got, "n_smaller", "probe_id") == [50, 950] and scanned == [5]


def test_sequence_helpers(spark):
    s = seq(spark, [10, 11, 12, 13, 14])
    assert col(slice_sequence(s, 1, 4), "value") == [11, 12, 13]
    assert col(slice_sequence(s, 1, 4), "idx") == [0, 1, 2]
    assert col(value_at(s, [0, 3]), "value") == [10, 13]
    assert col(compact(s, F.col("value") % 2 == 0), "idx") == [0, 1, 2]
    assert count_where(s, F.col("value") < 12).first()["n"] == 2
    both = concat_sequences(s, seq(spark, [1, 2]))
    assert col(both, "value") == [10, 11, 12, 13, 14, 1, 2]


def test_numbers_order_as_numbers(spark):
    vals = [float("nan"), float("inf"), -0.0, 0.0, -1.0, float("-inf"), float("nan")]
    out = sort_sequence(seq(spark, vals, "double"))
    got = col(out, "value", "rank")
    assert got[:2] == [float("-inf"), -1.0]
    assert sorted(col(out, "source_idx", "rank")[2:4]) == [2, 3]
    assert got[4] == float("inf") and all(math.isnan(v) for v in got[5:])
    d = sort_distinct(seq(spark, vals, "double"))
    assert d.count() == 5


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_bucketed_scan_matches_sequential(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for g in range(6):
        size = 300 if g == 0 else rnd.randint(0, 40)
        for p in rnd.sample(range(1000), size):
            rows.append((g, p, rnd.choice([None, rnd.randint(-5, 9)])))
    df = spark.createDataFrame(rows, "g long, p long, u long").repartition(7)
    out = ordered_scan(df, ["p"], ["g"], {"total": "u"}, index="idx", buckets=25).toPandas()
    exp = pd.DataFrame(rows, columns=["g", "p", "u"]).sort_values(["g", "p"])
    exp["idx"] = exp.groupby("g").cumcount()
    exp["total"] = exp["u"].fillna(0).astype(int).groupby(exp["g"]).cumsum()
    got = out.sort_values(["g", "p"]).reset_index(drop=True)
    assert got["idx"].tolist() == exp["idx"].tolist()
    assert got["total"].tolist() == exp["total"].tolist()
    glob = with_index(df, ["g", "p"], buckets=30).toPandas().sort_values(["g", "p"])
    assert glob["idx"].tolist() == list(range(len(rows)))


def test_bucketed_scan_splits_one_hot_value(spark):
    rows = [(i, 7.0 if i % 3 else float(i)) for i in range(600)]
    df = spark.createDataFrame(rows, "idx long, value double")
    out = sort_sequence(df, buckets=50).toPandas().sort_values("rank")
    assert out["rank"].tolist() == list(range(600))
    exp = sorted(rows, key=lambda r: (r[1], r[0]))
    assert out["source_idx"].tolist() == [r[0] for r in exp]


def cells(spark, rows):
    return spark.createDataFrame(
        [(i, j, float(v)) for i, r in enumerate(rows) for j, v in enumerate(r)], "i long, j long, value double"
    )


def dense(df, shape):
    a = np.zeros(shape)
    for r in df.collect():
        a[r["i"], r["j"]] = r["value"]
    return a


def test_products_small(spark):
    a, b = cells(spark, [[3, 4, 5], [7, 8, 9]]), cells(spark, [[2, 3], [3, 8], [8, 3]])
    assert dense(mx.matmul(a, b), (2, 2)).tolist() == [[58, 56], [110, 112]]
    wide = mx.matmul(cells(spark, [[1, 2]]), cells(spark, [[1, 2, 3], [4, 5, 6]]))
    assert dense(wide, (1, 3)).tolist() == [[9, 12, 15]]
    shapes = spark.createDataFrame([(2, 3, 2)], "n1 long, n2 long, n3 long")
    assert dense(strassen_matmul(a, b, shapes, 2), (2, 2)).tolist() == [[58, 56], [110, 112]]
    assert dense(multiply(a, b, levels=1), (2, 2)).tolist() == [[58, 56], [110, 112]]
    with pytest.raises(ValueError):
        multiply(a, a)
    kinds = dict((f.name, f.dataType.simpleString()) for f in mx.matmul(a, b).schema.fields)
    assert kinds["i"] == "bigint" and kinds["j"] == "bigint"


def test_small_matrices_take_fewer_levels(spark):
    a, b = cells(spark, [[1, 2], [3, 4]]), cells(spark, [[5, 6], [7, 8]])
    side = spark.createDataFrame([(2,)], "size long")
    assert dense(strassen_square(a, b, side, 5), (2, 2)).tolist() == [[19, 22], [43, 50]]
    assert dense(strassen_square(a, b, side.withColumn("levels", F.lit(2)), None), (2, 2)).tolist() == [[19, 22], [43, 50]]


def test_sparse_sum_keeps_one_sided_cells(spark):
    a = spark.createDataFrame([(0, 0, 1.0)], "i long, j long, value double")
    b = spark.createDataFrame([(1, 1, 2.0)], "i long, j long, value double")
    assert dense(mx.matrix_add(a, b), (2, 2)).tolist() == [[1, 0], [0, 2]]
    assert dense(mx.matrix_subtract(a, b), (2, 2)).tolist() == [[1, 0], [0, -2]]
    assert mx.matrix_hadamard(a, b).count() == 0


@pytest.mark.parametrize("levels", [0, 1, 2, 3, 4])
def test_strassen_equals_direct_product(spark, levels):
    rnd = np.random.default_rng(levels)
    n = 16
    x = rnd.integers(-9, 10, (n, n)) * (rnd.random((n, n)) < 0.6)
    y = rnd.integers(-9, 10, (n, n)) * (rnd.random((n, n)) < 0.6)
    a, b = cells(spark, x.tolist()), cells(spark, y.tolist())
    size = spark.createDataFrame([(n,)], "size long")
    got = dense(strassen_square(a, b, size, levels), (n, n))
    assert (got == x @ y).all()


def test_blocks_and_padding(spark):
    m = cells(spark, [[1, 2, 3], [4, 5, 6]])
    blk = mx.matrix_block(m, (0, 2), (1, 3))
    assert dense(blk, (2, 2)).tolist() == [[2, 3], [5, 6]]
    back = mx.matrix_assemble({(0, 0): blk, (1, 1): blk}, 2, 2)
    assert dense(back, (4, 4))[2:, 2:].tolist() == [[2, 3], [5, 6]]
    shapes = spark.createDataFrame([(2, 3)], "n_rows long, n_cols long")
    pad = mx.matrix_pad(m, shapes)
    assert pad.count() == 16 and dense(pad, (4, 4))[:2, :3].tolist() == [[1, 2, 3], [4, 5, 6]]
    assert mx.matrix_shape(m).first().asDict() == {"n_rows": 2, "n_cols": 3}
    shifted = mx.matrix_offset(m, -3, -5)
    assert shifted.agg(F.min("i"), F.min("j")).first()[:] == (3, 5)


def test_text_round_trip_and_bad_matrix(spark):
    # Made-up matrix files for the test: one with doubled separators, one with a short row.
    folder = tempfile.mkdtemp(prefix="ordkit-text-")
    with open(os.path.join(folder, "m.txt"), "w") as f:
        f.write("1  2\t3\n4 5 6 \n")
    m = textio.read_matrix(spark, folder)
    assert dense(m, (2, 3)).tolist() == [[1, 2, 3], [4, 5, 6]]
    ragged = tempfile.mkdtemp(prefix="ordkit-text-")
    with open(os.path.join(ragged, "m.txt"), "w") as f:
        f.write("1 2 3\n4 5\n")
    with pytest.raises(ValueError):
        textio.read_matrix(spark, ragged)
    out = tempfile.mkdtemp(prefix="ordkit-text-")
    s = seq(spark, list(range(-50, 50)))
    textio.write_sequence(s, os.path.join(out, "seq"))
    back = textio.read_sequence(spark, os.path.join(out, "seq"))
    assert col(back, "value") == list(range(-50, 50))


def test_scan_plan_stays_on_the_jvm(spark, capsys):
    df = spark.range(1000).select((F.col("id") % 7).alias("g"), F.col("id").alias("p"), F.lit(1).alias("u"))
    out = ordered_scan(df, ["p"], ["g"], {"t": "u"}, buckets=100)
    out.explain("formatted")
    plan = capsys.readouterr().out
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastExchange" in plan and "hashpartitioning(_scan_bucket" in plan
    assert list(itertools.islice(out.toLocalIterator(), 1))


def test_hot_group_spreads_over_buckets(spark):
    # One group holds a third of the rows; ranges of the composite key split it.
    rows = [(0, i) for i in range(3000)] + [(g, i) for g in range(1, 3001) for i in range(2)]
    df = spark.createDataFrame(rows, "g long, p long")
    from ordkit.operators.scan import BUCKET, in_buckets

    sizes = in_buckets(df, ["g", "p"], 30).groupBy(BUCKET).count().toPandas()
    assert len(sizes) >= 25
    assert sizes["count"].max() <= 3 * len(rows) / 30


def test_scan_of_a_null_group_and_of_decimals(spark):
    rows = [(None if i % 3 else 1, Decimal(i) / 4, Decimal("0.25")) for i in range(300)]
    df = spark.createDataFrame(rows, "g long, p decimal(10,2), u decimal(10,2)")
    out = ordered_scan(df, ["p"], ["g"], {"t": "u"}, buckets=12).toPandas().sort_values("p")
    for own in (out["g"].isna(), out["g"].notna()):
        assert out.loc[own, "idx"].tolist() == list(range(own.sum()))
        assert out.loc[own, "t"].tolist() == [Decimal("0.25") * (i + 1) for i in range(own.sum())]


def test_global_scan_never_sorts_all_rows_in_one_task(spark, capsys):
    df = spark.range(5000).select(F.col("id").alias("p"), F.lit(1).alias("u"))
    ordered_scan(df, ["p"], [], {"t": "u"}).explain()
    plan = capsys.readouterr().out
    for at in [i for i, line in enumerate(plan.splitlines()) if "SinglePartition" in line]:
        assert "HashAggregate" in plan.splitlines()[at + 1]  # one row per bucket


def test_large_longs_stay_exact(spark):
    big = 2**53
    probes = spark.createDataFrame([(0, big + 1)], "probe_id long, probe long")
    assert count_smaller(probes, seq(spark, [big])).first()["n_smaller"] == 1
    one = spark.createDataFrame([(0, 0, big + 1)], "i long, j long, value long")
    zero = spark.createDataFrame([(0, 0, 0)], "i long, j long, value long")
    size = spark.createDataFrame([(2, 2)], "n_rows long, n_cols long")
    assert mx.matrix_add(one, zero).first()["value"] == big + 1
    assert mx.matrix_subtract(zero, one).first()["value"] == -big - 1
    assert mx.matrix_pad(one, size).where("i = 0 and j = 0").first()["value"] == big + 1
    unit = spark.createDataFrame([(0, 0, 1), (1, 1, 1)], "i long, j long, value long")
    side = spark.createDataFrame([(2,)], "size long")
    assert strassen_square(one, unit, side, 1).where("i = 0 and j = 0").first()["value"] == big + 1


def test_strassen_refuses_shapes_that_do_not_conform(spark):
    m = spark.createDataFrame([(i, j, 1.0) for i in range(2) for j in range(3)], "i long, j long, value double")
    with pytest.raises(ValueError):
        strassen_matmul(m, m, spark.createDataFrame([(2, 3, 3)], "n1 long, n2 long, n3 long"), 1)


def test_compressed_text_keeps_its_first_line(spark):
    folder = tempfile.mkdtemp(prefix="ordkit-text-")
    with gzip.open(os.path.join(folder, "s.txt.gz"), "wt") as f:
        f.write("1\n2\n3\n")
    assert col(textio.read_sequence(spark, folder), "value") == [1, 2, 3]


def test_each_group_is_written_as_one_file(spark):
    df = spark.range(4000).select((F.col("id") % 7).alias("g"), F.col("id").alias("idx"), F.col("id").alias("value"))
    out = os.path.join(tempfile.mkdtemp(prefix="ordkit-text-"), "groups")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        textio.write_sequence(df, out, by="g")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for g in range(7):
        files = [f for f in os.listdir(f"{out}/g={g}") if f.endswith(".txt")]
        assert len(files) == 1
        with open(f"{out}/g={g}/{files[0]}") as f:
            assert [int(x) for x in f] == list(range(g, 4000, 7))
