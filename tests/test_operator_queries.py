"""Each operator applied to the shared tables, against DuckDB SQL over the same tables."""

import os

import pytest

from oracle import assert_same, duck
from ordkit.plans import operator_queries as oq

JOBS = {
    "with_index": (oq.with_index, ["o_orderkey"]),
    "slice_sequence": (oq.slice_sequence_query, ["idx"]),
    "value_at": (oq.value_at_query, ["idx"]),
    "compact": (oq.compact_query, ["idx"]),
    "pivot_partition": (oq.pivot_partition_query, ["side", "idx"]),
    "sequence_length": (oq.sequence_length_query, []),
    "count_where": (oq.count_where_query, []),
    "pair_sums": (oq.pair_sums_query, ["idx"]),
    "prefix_sum": (oq.prefix_sum_query, ["idx"]),
    "sort_sequence": (oq.sort_sequence_query, ["idx"]),
    "sort_distinct": (oq.sort_distinct_query, ["idx"]),
    "select_kth": (oq.select_kth_query, []),
    "count_smaller": (oq.count_smaller_query, ["idx"]),
    "merge_sorted": (oq.merge_sorted_query, ["idx"]),
    "concat_sequences": (oq.concat_sequences_query, ["idx"]),
    "matrix_shape": (oq.matrix_shape_query, []),
    "matrix_offset": (oq.matrix_offset_query, ["i", "j"]),
    "matrix_add": (oq.matrix_add_query, ["i", "j"]),
    "matrix_subtract": (oq.matrix_subtract_query, ["i", "j"]),
    "matrix_hadamard": (oq.matrix_hadamard_query, ["i", "j"]),
    "matrix_block": (oq.matrix_block_query, ["i", "j"]),
    "matrix_assemble": (oq.matrix_assemble_query, ["i", "j"]),
    "matrix_pad": (oq.matrix_pad_query, ["i", "j"]),
    "matmul": (oq.matmul_query, ["i", "j"]),
    "strassen_square": (oq.strassen_square_query, ["i", "j"]),
    "strassen_matmul": (oq.strassen_matmul_query, ["i", "j"]),
}


@pytest.mark.parametrize("name", list(JOBS))
def test_operator_query(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    job, key = JOBS[name]
    assert_same(job(spark, root).toPandas(), duck(root, oq.SQL[name]), key)
