"""Matrix jobs that SQL states directly, against DuckDB over the same tables."""

import os

import pytest

from oracle import assert_same, duck
from ordkit.plans import matrices

CASES = [
    ("validate_matrix_cells", matrices.validate_matrix_cells, matrices.VALIDATE_MATRIX_CELLS_SQL, ["matrix_id", "i", "j"]),
    ("assemble_tiled_matrices", matrices.assemble_tiled_matrices, matrices.ASSEMBLE_TILED_MATRICES_SQL,
     ["matrix_id", "i", "j"]),
    ("band_gram_matrix", matrices.band_gram_matrix, matrices.BAND_GRAM_MATRIX_SQL, ["a", "b"]),
    ("supplier_overlap_matrix", matrices.supplier_overlap_matrix, matrices.SUPPLIER_OVERLAP_MATRIX_SQL, ["s1", "s2"]),
    ("embedding_cross_products", matrices.embedding_cross_products, matrices.EMBEDDING_CROSS_PRODUCTS_SQL, ["a", "b"]),
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root_name, name, job, sql, key):
    root = os.path.join(os.environ["TEST_DATA_DIR"], root_name)
    assert_same(job(spark, root).toPandas(), duck(root, sql), key, rel=1e-9, abs_=1e-9)
