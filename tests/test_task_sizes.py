"""How much the jobs broadcast, shuffle and hold per task on tables with many groups."""

import pytest
from pyspark.sql import functions as F

from ordkit.operators import matrix
from ordkit.operators.groups import join_group_values
from ordkit.operators.matrix import gram, matmul
from ordkit.operators.scan import ordered_scan
from ordkit.plans import matrices, operator_queries, points, series, shared
from plan_rows import counted


@pytest.fixture
def spread(spark):
    """Spark deals and joins small tables as it does large ones."""
    large = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in large.items():
        spark.conf.set(name, value)
    yield spark
    for name in large:
        spark.conf.unset(name)


def dense(spark, n_rows, n_cols):
    cells = spark.range(n_rows * n_cols)
    return cells.select(F.expr(f"id div {n_cols}").alias("i"), (F.col("id") % n_cols).alias("j"), F.lit(1.0).alias("value"))


def test_product_cells_are_summed_before_the_shuffle(spread):
    requests = dense(spread, 48, 48).crossJoin(spread.range(3).withColumnRenamed("id", "request_id"))
    product = matmul(requests, requests, ["request_id"])
    assert max(counted(product, "Exchange", "shuffleRecordsWritten")) <= 2 * 3 * 48 * 48
    assert {tuple(r) for r in product.select("request_id", "value").distinct().collect()} == {(n, 48.0) for n in range(3)}


def points_table(spark, folder, n_series):
    """A feed of two made-up points for each series."""
    rows = spark.range(2 * n_series)
    at = F.timestamp_seconds(F.col("id")).alias
    rows.select(F.col("id").alias("point_id"), F.expr("id div 2").alias("series_id"), (F.col("id") % 2).alias("pos"), F.lit(1).cast("long").alias("units"),
                F.col("id").cast("double").alias("reading"), at("recorded_at"), at("loaded_at"), F.lit("device").alias("source"),
                ).write.parquet(f"{folder}/series_points.parquet")
    return str(folder)


def test_pyramid_broadcasts_no_repeated_counts(spark, tmp_path):
    pyramid = series.series_pair_sum_pyramid(spark, points_table(spark, tmp_path, 2000))
    assert max(counted(pyramid, "BroadcastExchange", "numOutputRows"), default=0) <= 2000
    assert pyramid.count() == 3 * 2000


def test_pivots_reach_their_points_without_a_broadcast_of_repeats(spark):
    points = spark.range(4000).select(F.expr("id div 2").alias("series_id"), (F.col("id") % 2).alias("pos"))
    joined = series._join_series_values(points, points.groupBy("series_id").agg(F.max("pos").alias("pivot")))
    assert max(counted(joined, "BroadcastExchange", "numOutputRows"), default=0) <= 2000
    assert joined.where("pivot = 1").count() == 4000


def test_group_values_are_not_broadcast_as_repeats(spark):
    rows = spark.range(4000).select(F.expr("id div 2").alias("g"), "id")
    joined = join_group_values(rows, rows.groupBy("g").agg(F.count(F.lit(1)).alias("n")), ["g"], "id")
    assert max(counted(joined, "BroadcastExchange", "numOutputRows"), default=0) <= 2000
    assert joined.where("n = 2").count() == 4000


def test_products_broadcast_no_copies_of_an_operand(spark):
    tall = dense(spark, 1000, 4)
    product = matmul(tall.select(F.col("j").alias("i"), F.col("i").alias("j"), "value"), tall)
    assert max(counted(product, "BroadcastExchange", "numOutputRows")) <= 8
    assert [r["value"] for r in product.collect()] == [1000.0] * 16


def test_cross_products_are_summed_before_the_shuffle(spread):
    square = gram(dense(spread, 200, 40), on="i", half=True)
    assert sum(counted(square, "Exchange", "shuffleRecordsWritten")) <= 200 * 40 + 40 * 41 // 2
    assert [r["value"] for r in square.collect()] == [200.0] * (40 * 41 // 2)


def test_sketches_of_short_series_are_small(spark, tmp_path):
    found = series.approx_distinct_readings(spark, points_table(spark, tmp_path, 2000))
    assert max(counted(found, "Exchange", "dataSize")) < 2000 * 1000
    assert found.where("n_distinct = 2").count() == 2000


def test_a_long_feed_is_dealt_into_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(points, "TASK_ROWS", 100)
    report = points.duplicate_point_report(spark, points_table(spark, tmp_path, 1000))
    assert len(counted(report, "Exchange", "numPartitions")) and max(counted(report, "Exchange", "numPartitions")) == 20
    assert report.where("n_deliveries = 2 and n_repeats = 0 and n_positions = 2").count() == 1000


def test_lengths_of_a_long_feed_take_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(points, "TASK_ROWS", 100)
    root = points_table(spark, tmp_path, 1000)
    spark.range(1000).select(F.col("id").alias("series_id"), F.lit(2).cast("long").alias("declared_len")).write.parquet(f"{root}/series.parquet")
    lengths = points.series_lengths(spark, root)
    assert max(counted(lengths, "Exchange", "numPartitions")) == 20
    assert lengths.where("matches").count() == 1000


def test_products_of_several_terms_shuffle_each_cell_once(spread):
    terms = dense(spread, 32, 32).crossJoin(spread.range(4).select(F.col("id").alias("request_id"), F.lit(0).alias("_term")))
    product = matmul(terms, terms, ["request_id", "_term"])
    assert max(counted(product, "Exchange", "shuffleRecordsWritten")) <= 2 * 4 * 32 * 32


def test_powers_shuffle_each_cell_once(spread):
    m = dense(spread, 32, 32).withColumn("matrix_id", F.lit(1))
    m2 = matmul(m, m, ["matrix_id"])
    m4 = matmul(m2, m2, ["matrix_id"])
    assert max(counted(m4, "Exchange", "shuffleRecordsWritten")) <= 2 * 32 * 32
    assert {r["value"] for r in m4.collect()} == {32.0 ** 3}


def test_pairs_of_parts_are_shuffled_once_for_both(spark, tmp_path):
    lines = spark.range(1200).select(F.expr("id div 6").alias("l_orderkey"), F.col("id").alias("l_partkey"))
    lines.write.parquet(f"{tmp_path}/lineitem.parquet")
    found = shared.parts_ordered_together(spark, str(tmp_path))
    *others, ranked = sorted(counted(found, "Exchange", "shuffleRecordsWritten"))
    assert ranked == 200 * 6 * 5 and max(others) == ranked // 2
    assert found.where("similarity = 1").count() == 200 * 6 * 5


def test_scan_offsets_take_little_memory(spark):
    rows = spark.range(4000).select(F.expr("id div 1000").alias("g"), "id")
    scanned = ordered_scan(rows, ["id"], ["g"], {"total": "id"}, buckets=7)
    assert 0 < max(counted(scanned, "BroadcastExchange", "dataSize")) < 1_500_000
    assert scanned.where("idx = id - 1000 * g").count() == 4000


def test_cooccurrence_is_counted_once_for_its_square(spark, tmp_path):
    spark.range(50).select(F.col("id").alias("vec_id"), F.array([F.lit(1.0).cast("float")] * 64).alias("embedding")).write.parquet(f"{tmp_path}/embeddings.parquet")
    square = operator_queries.strassen_square_query(spark, str(tmp_path))
    assert max(counted(square, "BroadcastExchange", "dataSize")) < 1_500_000
    assert not counted(square, "Scan parquet ", "numOutputRows")
    assert {r["value"] for r in square.collect()} == {64 * 50 * 50}


def test_more_order_lines_take_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(matrix, "TASK_CELLS", 100)
    lines = spark.range(2000).select((F.col("id") % 10).alias("l_suppkey"), F.expr("id div 10").alias("l_partkey"), F.lit(1.0).alias("l_quantity"))
    lines.write.parquet(f"{tmp_path}/lineitem.parquet")
    overlap = matrices.supplier_overlap_matrix(spark, str(tmp_path))
    assert counted(overlap, "Exchange", "numPartitions").count(20) == 2
    assert [r["value"] for r in overlap.collect()] == [200.0] * 100


def test_tasks_hold_few_deliveries(spark):
    rows = spark.range(4_000_000).select(F.col("id").alias("point_id"), F.lit(1).alias("series_id"), F.col("id").alias("pos"))
    stats = points._position_stats(rows)
    assert max(counted(stats.where("n_rows > 1"), "Exchange", "numPartitions")) == 16


def matrix_tables(spark, folder, n_matrices):
    """Matrices of 4 x 4 ones, each with a request for its square."""
    spark.range(n_matrices).selectExpr("id matrix_id", "'m' name", "'dense' layout", "4L n_rows", "4L n_cols", "cast(null as long) parent_id", "cast(null as int) block_row",
                                       "cast(null as int) block_col").write.parquet(f"{folder}/matrices.parquet")
    spark.range(16 * n_matrices).selectExpr("id div 16 matrix_id", "id div 4 % 4 i", "id % 4 j", "1D value").write.parquet(f"{folder}/matrix_cells.parquet")
    spark.createDataFrame([], "file_id long, path string, kind string, value_kind string, series_id long, chunk_no int, matrix_id long").write.parquet(f"{folder}/text_files.parquet")
    spark.createDataFrame([], "file_id long, line_no long, text string").write.parquet(f"{folder}/text_lines.parquet")
    spark.range(n_matrices).selectExpr("id request_id", "'multiply' op", "id left_id", "id right_id", "1 levels").write.parquet(f"{folder}/matrix_requests.parquet")
    return str(folder)


def test_more_matrices_take_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(matrix, "TASK_CELLS", 32)
    root = matrix_tables(spark, tmp_path, 20)
    largest = matrices.top_singular_values(spark, root)
    assert 10 in counted(largest, "Exchange", "numPartitions")
    assert {round(r["sigma1"], 9) for r in largest.collect()} == {4.0}
    for job, value in ((matrices.matrix_power_chain, 64.0), (matrices.matrix_request_products, 4.0)):
        product = job(spark, root)
        assert 20 in counted(product, "Exchange", "numPartitions")
        assert [r["value"] for r in product.collect()] == [value] * 320
