"""Series text export: written files read back to the same lines; a rerun adds no files."""

import glob
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from ordkit.plans import matrices, text
from ordkit.sources.textio import file_number, read_lines, read_matrix, write_files


def test_export_round_trip(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    lines = text.export_series_text(spark, root)
    folder = os.path.join(tempfile.mkdtemp(prefix="ordkit-export-"), "series")
    text.write_series_text(lines, folder)
    first = sorted(glob.glob(os.path.join(folder, "*", "*.txt")))
    text.write_series_text(lines, folder, mode="overwrite")
    second = sorted(glob.glob(os.path.join(folder, "*", "*.txt")))
    assert len(first) == len(second)
    back = text.read_series_text(spark, folder).toPandas()
    assert_same(back, lines.toPandas(), ["series_id", "line_no"])
    assert lines.where("text rlike '^-?[0-9]+$'").count() == lines.count()


def test_matrices_come_back_from_their_files(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    lines = matrices.export_matrix_text(spark, root)
    folder = str(tmp_path / "matrices")
    assert write_files(lines, folder, "matrix_id") == write_files(lines, folder, "matrix_id") == len(os.listdir(folder))
    cells, shapes = matrices.operands(spark, root)
    shapes = {r["matrix_id"]: (r["n_rows"], r["n_cols"]) for r in shapes.where("available and n_rows > 0 and n_cols > 0").collect()}
    expected = {key: np.zeros(shape) for key, shape in shapes.items()}
    for r in cells.collect():
        if r["matrix_id"] in expected and r["i"] < shapes[r["matrix_id"]][0] and r["j"] < shapes[r["matrix_id"]][1]:
            expected[r["matrix_id"]][r["i"], r["j"]] = r["value"]
    read = read_matrix(spark, folder, per_file=True).withColumn("matrix_id", file_number(F.col("file"))).toPandas()
    assert set(read["matrix_id"]) == set(expected)
    for key, own in read.groupby("matrix_id"):
        got = np.full(shapes[key], -1.0)
        got[own["i"], own["j"]] = own["value"]
        assert len(own) == got.size and np.array_equal(got, expected[key], equal_nan=True)


def test_a_failed_attempt_leaves_no_file(spark, tmp_path):
    folder = str(tmp_path / "lines")
    lines = spark.createDataFrame([(7, 1, "b"), (7, 0, "a"), (8, 0, ""), (8, 1, None)], "id long, line_no long, text string")
    failing = F.when(F.col("id") == 8, F.raise_error(F.lit("lost")).cast("string")).otherwise(F.col("text"))
    with pytest.raises(Exception, match="lost"):
        write_files(lines.withColumn("text", failing), folder, "id")
    assert write_files(lines, folder, "id") == 2
    back = read_lines(spark, folder).select(file_number(F.col("file")), "line_no", "text")
    assert sorted(map(tuple, back.collect())) == [(7, 0, "a"), (7, 1, "b"), (8, 0, ""), (8, 1, "")]
