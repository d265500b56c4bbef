"""Series and shared-table jobs against independent DuckDB SQL over the same tables."""

import os

import pytest

from oracle import assert_same, duck
from ordkit.plans import points, series, shared

CASES = [
    ("cumulative_order_revenue", shared.cumulative_order_revenue, shared.CUMULATIVE_ORDER_REVENUE_SQL, ["o_orderkey"]),
    ("order_date_positions", shared.order_date_positions, shared.ORDER_DATE_POSITIONS_SQL, ["o_orderkey"]),
    ("order_price_median", shared.order_price_median, shared.ORDER_PRICE_MEDIAN_SQL, []),
    ("event_value_ranks", shared.event_value_ranks, shared.EVENT_VALUE_RANKS_SQL, ["rank"]),
    ("curate_series_points", points.curate_series_points, points.CURATE_SERIES_POINTS_SQL, ["series_id", "pos"]),
    ("series_points_as_of", points.series_points_as_of, points.SERIES_POINTS_AS_OF_SQL, ["series_id", "pos"]),
    ("point_correction_log", points.point_correction_log, points.POINT_CORRECTION_LOG_SQL,
     ["series_id", "pos", "version"]),
    ("duplicate_point_report", points.duplicate_point_report, points.DUPLICATE_POINT_REPORT_SQL, ["series_id"]),
    ("series_lengths", points.series_lengths, points.SERIES_LENGTHS_SQL, ["series_id"]),
    ("late_points_report", points.late_points_report, points.LATE_POINTS_REPORT_SQL, ["series_id", "day"]),
    ("series_dense_index", series.series_dense_index, series.SERIES_DENSE_INDEX_SQL, ["series_id", "pos"]),
    ("series_running_totals", series.series_running_totals, series.SERIES_RUNNING_TOTALS_SQL, ["series_id", "pos"]),
    ("global_running_total", series.global_running_total, series.GLOBAL_RUNNING_TOTAL_SQL, ["series_id", "pos"]),
    ("series_sorted_ranks", series.series_sorted_ranks, series.SERIES_SORTED_RANKS_SQL, ["series_id", "rank"]),
    ("series_distinct_sorted", series.series_distinct_sorted, series.SERIES_DISTINCT_SORTED_SQL, ["series_id", "rank"]),
    ("series_median", series.series_median, series.SERIES_MEDIAN_SQL, ["series_id"]),
    ("series_exact_deciles", series.series_exact_deciles, series.SERIES_EXACT_DECILES_SQL, ["series_id", "q"]),
    ("global_kth_reading", series.global_kth_reading, series.GLOBAL_KTH_READING_SQL, []),
    ("series_top_readings", series.series_top_readings, series.SERIES_TOP_READINGS_SQL, ["series_id", "rank"]),
    ("series_value_ranks", series.series_value_ranks, series.SERIES_VALUE_RANKS_SQL, ["series_id", "pos"]),
    ("series_moving_sums", series.series_moving_sums, series.SERIES_MOVING_SUMS_SQL, ["series_id", "pos"]),
    ("series_range_sums", series.series_range_sums, series.SERIES_RANGE_SUMS_SQL, ["request_id"]),
    ("series_slice", series.series_slice, series.SERIES_SLICE_SQL, ["request_id", "idx"]),
    ("series_value_at", series.series_value_at, series.SERIES_VALUE_AT_SQL, ["request_id"]),
    ("kth_smallest_answers", series.kth_smallest_answers, series.KTH_SMALLEST_ANSWERS_SQL, ["request_id"]),
    ("series_compact_valid", series.series_compact_valid, series.SERIES_COMPACT_VALID_SQL, ["series_id", "idx"]),
    ("series_pivot_partition", series.series_pivot_partition, series.SERIES_PIVOT_PARTITION_SQL,
     ["series_id", "side", "idx"]),
    ("series_count_below", series.series_count_below, series.SERIES_COUNT_BELOW_SQL, ["series_id"]),
    ("series_pair_sums", series.series_pair_sums, series.SERIES_PAIR_SUMS_SQL, ["series_id", "idx"]),
    ("series_pair_sum_pyramid", series.series_pair_sum_pyramid, series.SERIES_PAIR_SUM_PYRAMID_SQL,
     ["series_id", "level", "idx"]),
    ("probe_count_smaller", series.probe_count_smaller, series.PROBE_COUNT_SMALLER_SQL, ["request_id"]),
    ("merge_sorted_sources", series.merge_sorted_sources, series.MERGE_SORTED_SOURCES_SQL, ["series_id", "rank"]),
    ("series_gaps", series.series_gaps, series.SERIES_GAPS_SQL, ["series_id", "after_pos"]),
    ("series_trend_fit", series.series_trend_fit, series.SERIES_TREND_FIT_SQL, ["series_id"]),
    ("all_readings_sorted", series.all_readings_sorted, series.ALL_READINGS_SORTED_SQL, ["rank"]),
    ("all_readings_distinct", series.all_readings_distinct, series.ALL_READINGS_DISTINCT_SQL, ["rank"]),
]

ROOTS = ["sf0.01", "odd"]


@pytest.mark.parametrize("root_name", ROOTS)
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root_name, name, job, sql, key):
    root = os.path.join(os.environ["TEST_DATA_DIR"], root_name)
    actual = job(spark, root).toPandas()
    expected = duck(root, sql)
    rel = 1e-6 if name == "series_trend_fit" else 1e-9
    assert_same(actual, expected, key, rel=rel, abs_=1e-9)


GLOBAL = ["cumulative_order_revenue", "order_date_positions", "order_price_median", "event_value_ranks",
          "global_running_total", "global_kth_reading", "all_readings_sorted", "all_readings_distinct"]


@pytest.mark.parametrize("name,job,sql,key", [c for c in CASES if c[0] in GLOBAL], ids=GLOBAL)
def test_global_orders_at_larger_scale(spark, name, job, sql, key):
    """Global orders at sf0.1, with buckets that Spark doesn't merge."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = job(spark, root).toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_same(actual, duck(root, sql), key)
