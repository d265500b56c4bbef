"""Batch jobs write their results, quarantines and checks."""

import os
import tempfile

import pytest

from oracle import assert_same
from ordkit.plans import jobs, matrices, text
from ordkit.plans.points import CURATE_SERIES_POINTS_SQL


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_text_and_cell_jobs_write_results(spark, root):
    out = tempfile.mkdtemp(prefix="ordkit-jobs-")
    seq = jobs.run_load_text_sequences(spark, root, os.path.join(out, "seq"))
    assert spark.read.parquet(seq["sequences"]).count() == text.load_text_sequences(spark, root).count()
    mat = jobs.run_load_text_matrices(spark, root, os.path.join(out, "mat"))
    assert spark.read.parquet(mat["cells"]).count() == text.load_text_matrices(spark, root).count()
    tot = jobs.run_file_running_totals(spark, root, os.path.join(out, "tot"))
    assert spark.read.parquet(tot["totals"]).count() == text.file_running_totals(spark, root).count()
    cells = jobs.run_validate_matrix_cells(spark, root, os.path.join(out, "cells"))
    assert spark.read.parquet(cells["cells"]).count() == matrices.validate_matrix_cells(spark, root).count()
    with pytest.raises(Exception):
        jobs.run_validate_matrix_cells(spark, root, os.path.join(out, "cells"))


def test_products_job_lists_rejected_requests(spark, root):
    out = tempfile.mkdtemp(prefix="ordkit-jobs-")
    paths = jobs.run_matrix_request_products(spark, root, out)
    rejected = spark.read.parquet(paths["rejected"]).toPandas()
    assert set(rejected["status"]) <= {"unknown", "unavailable", "mismatch"}
    assert spark.read.parquet(paths["products"]).count() == matrices.matrix_request_products(spark, root).count()


def test_as_of_after_last_load_equals_curated(spark, root):
    from ordkit.plans import points

    cols = ["series_id", "pos", "point_id", "units", "reading", "loaded_at"]
    late = points.series_points_as_of(spark, root, as_of="2099-01-01T00:00:00Z").toPandas()
    cur = points.curate_series_points(spark, root).select(*cols).toPandas()
    assert_same(late, cur, ["series_id", "pos"])
    early = points.series_points_as_of(spark, root, as_of="2025-03-01T00:00:00Z")
    assert early.where("loaded_at > timestamp'2025-03-01 00:00:00'").count() == 0
