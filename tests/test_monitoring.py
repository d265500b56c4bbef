"""Jobs that watch the feed, against hand-written answers, counts over all pairs, and SQL over the tables."""

import datetime as dt
import os
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from ordkit.operators.groups import lower_medians, ordered_pairs
from ordkit.operators.regression import label_weights, principal_scores
from ordkit.plans import intervals, jobs, matrices, monitoring, series, shared, tiles

CASES = [
    (monitoring.series_trend_test, monitoring.SERIES_TREND_TEST_SQL, ["series_id"]),
    (monitoring.source_drift_test, monitoring.SOURCE_DRIFT_TEST_SQL, ["series_id"]),
    (monitoring.series_level_shifts, monitoring.SERIES_LEVEL_SHIFTS_SQL, ["series_id"]),
    (monitoring.series_outlier_quarantine, monitoring.SERIES_OUTLIER_QUARANTINE_SQL, ["series_id", "pos"]),
    (monitoring.restated_totals_report, monitoring.RESTATED_TOTALS_REPORT_SQL, ["series_id", "pos"]),
    (monitoring.series_daily_correlations, monitoring.SERIES_DAILY_CORRELATIONS_SQL, ["series_id", "rank"]),
    (monitoring.daily_load_ledger, monitoring.DAILY_LOAD_LEDGER_SQL, ["load_day"]),
    (tiles.matrix_tile_checks, tiles.MATRIX_TILE_CHECKS_SQL, ["source", "tile_id"]),
    (tiles.tiled_matrix_refresh, tiles.TILED_MATRIX_REFRESH_SQL, ["matrix_id", "i", "j"]),
    (intervals.series_time_weighted_days, intervals.SERIES_TIME_WEIGHTED_DAYS_SQL, ["series_id", "day"]),
    (intervals.manual_reading_checks, intervals.MANUAL_READING_CHECKS_SQL, ["series_id", "pos"]),
    (intervals.series_fifo_matches, intervals.SERIES_FIFO_MATCHES_SQL, ["series_id", "out_pos", "in_pos"]),
    (series.series_rank_window_sums, series.SERIES_RANK_WINDOW_SUMS_SQL, ["request_id"]),
    (shared.customer_revenue_classes, shared.CUSTOMER_REVENUE_CLASSES_SQL, ["o_custkey"]),
    (shared.parts_ordered_together, shared.PARTS_ORDERED_TOGETHER_SQL, ["partkey", "rank"]),
]
POINTS = "point_id long, series_id long, pos long, units long, reading double, recorded_at timestamp, loaded_at timestamp, source string"


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root_name, job, sql, key):
    root = os.path.join(os.environ["TEST_DATA_DIR"], root_name)
    actual = job(spark, root).toPandas()
    assert len(actual)
    assert_same(actual, duck(root, sql)[list(actual.columns)], key)


@pytest.fixture
def feed(spark, tmp_path):
    """Write a made-up feed: (series_id, pos, units, reading, source, day loaded) per delivery."""

    def write(rows):
        day = dt.datetime(2025, 12, 1)
        full = [(i, s, pos, units, float(reading) if reading is not None else None, day, day + dt.timedelta(days=loaded), source)
                for i, (s, pos, units, reading, source, loaded) in enumerate(rows)]
        spark.createDataFrame(full, POINTS).write.parquet(str(tmp_path / "series_points.parquet"))
        return str(tmp_path)

    return write


def readings(series, values, source="device"):
    return [(series, 3 * i + 5, i, value, source, 0) for i, value in enumerate(values)]


def test_trends_of_known_series(spark, feed):
    root = feed(readings(1, [1, 3, 2, 3]) + readings(2, range(40)) + readings(3, [5]) + readings(4, [0.0, -0.0, float("nan"), None]) + readings(5, range(300, 0, -1)))
    got = {r[0]: tuple(r)[1:] for r in monitoring.series_trend_test(spark, root).collect()}
    assert got == {1: (4, 4, 1, 1, 0.5), 2: (40, 780, 0, 0, 1.0), 4: (2, 0, 0, 1, 0.0), 5: (300, 0, 44850, 0, -1.0)}


def test_pairs_equal_a_count_over_all_pairs(spark):
    rng = random.Random(3)
    rows = [(g, i * 7 - 50, rng.choice([None, float("inf"), -0.0, *range(12)])) for g, n in ((None, 20), (1, 700), (2, 1)) for i in range(n)]
    rows = [(g, i, None if v is None else float(v)) for g, i, v in rows]
    got = {r["g"]: tuple(r)[1:] for r in ordered_pairs(spark.createDataFrame(rows, "g int, idx long, value double").repartition(5).where("g is not null"), "value", ["g"]).collect()}
    for g in (1, 2):
        values = [v for own, _, v in rows if own == g and v is not None]
        pairs = [(a, b) for i, a in enumerate(values) for b in values[i + 1:]]
        if values:
            assert got[g] == (len(values), sum(a < b for a, b in pairs), sum(a > b for a, b in pairs), sum(a == b for a, b in pairs))


def test_one_value_in_most_rows_doesnt_hurt_medians(spark):
    rows = spark.range(1000).select((F.col("id") % 2).alias("g"), F.when(F.col("id") < 900, 7.0).otherwise(F.col("id") * 1.0).alias("v"))
    assert {tuple(r) for r in lower_medians(rows, "v", ["g"]).collect()} == {(0, 7.0), (1, 7.0)}


def test_drift_between_known_sources(spark, feed):
    rows = readings(1, [1, 2, 3]) + [(1, 100 + i, 0, v, s, 0) for i, (v, s) in enumerate(zip([2, 3, 4], [None, "manual", "Devices"]))]
    rows += readings(2, [1, 2], " \tDEVICE\n") + readings(3, [1], "manual")
    rows += readings(4, [1, 1, 2]) + [(4, 100 + i, 0, v, "import", 0) for i, v in enumerate([1, 1, 1, 1, 2, 2])]
    got = {r[0]: tuple(r)[1:] for r in monitoring.source_drift_test(spark, feed(rows)).collect()}
    assert got == {1: (3, 3, pytest.approx(1 / 3), 1.0), 4: (3, 6, 0.0, 1.0)}


def test_shifts_of_known_series(spark, feed):
    big = 3 * 10**18
    rows = [(s, 10 * i, u, 0, None, 0) for s, units in {1: [1, 1, 5, 5], 2: [4, 4, 4], 3: [7], 4: [big, None, -big, 0, 0], 5: [0, 1, 0, 1]}.items() for i, u in enumerate(units)]
    got = {r[0]: tuple(r)[1:] for r in monitoring.series_level_shifts(spark, feed(rows)).collect()}
    assert got == {
        1: (4, 2, 10, Decimal(16), 1.0, 5.0),
        2: (3, 1, 0, Decimal(0), 4.0, 4.0),
        4: (4, 1, 0, Decimal(4 * big), float(big), -big / 3),
        5: (4, 1, 0, Decimal(2), 0.0, pytest.approx(2 / 3)),
    }


def test_outliers_are_set_aside_and_the_rest_kept(spark, feed, tmp_path):
    root = feed(readings(1, [1, 2, 3, 4, 100]) + readings(2, [5, 5, 5, 6, float("inf"), None]) + readings(3, [9]))
    got = {tuple(r) for r in monitoring.series_outlier_quarantine(spark, root).collect()}
    assert got == {(1, 17, 100.0, 3.0, 1.0, 97.0), (2, 14, 6.0, 5.0, 0.0, 1.0)}
    paths = jobs.run_series_outlier_quarantine(spark, root, str(tmp_path / "out"))
    assert {tuple(r) for r in spark.read.parquet(paths["quarantine"]).collect()} == got
    assert sorted(r["reading"] for r in spark.read.parquet(paths["cleaned"]).collect()) == [1, 2, 3, 4, 5, 5, 5, 9]


def test_late_positions_count_in_later_totals(spark, feed):
    rows = [(1, 10, 5, 0, None, 0), (1, 20, 7, 0, None, 0), (1, 30, None, 0, None, 0), (1, 40, 1, 0, None, 0)]
    late = [(1, 15, 2, 0, None, 60), (1, 40, -1, 0, None, 60)]  # a new position, and a correction that cancels it
    root = feed(rows + late)
    got = sorted(map(tuple, monitoring.restated_totals_report(spark, root).collect()))
    assert got == [(1, 20, 12, 14, 2), (1, 30, 12, 14, 2)]
    assert monitoring.restated_totals_report(spark, root, "2026-12-01T00:00:00Z").count() == 0
    assert monitoring.restated_totals_report(spark, root, "2020-01-01T00:00:00Z").count() == 0


def test_label_weights_minimise_the_error(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(300, 5))
    rows = [(int(i % 3), v.tolist()) for i, v in enumerate(x)]
    odd = [(None, [1.0] * 5), (1, None), (1, [0.0] * 5), (1, [1.0, None, 0.0, 0.0, 0.0]), (2, [float("inf")] * 5), (2, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "label int, embedding array<double>")
    got = {(r["label"], r["dim"]): (r["weight"], r["n_rows"]) for r in label_weights(vectors.repartition(4), 5).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    for label in range(3):
        # The penalty as five more rows, which NumPy's least squares then solves without normal equations.
        expected = np.linalg.lstsq(np.vstack([unit, np.eye(5)]), np.append(np.arange(300) % 3 == label, np.zeros(5)), rcond=None)[0]
        assert [got[label, d][0] for d in range(5)] == pytest.approx(expected, rel=1e-9)
        assert got[label, 0][1] == 100
    assert len(got) == 15 and label_weights(vectors.limit(0), 5).count() == 0


def test_embedding_weights_over_the_table(spark, sf01):
    table = spark.read.parquet(f"{sf01}/embeddings.parquet").toPandas()
    x = np.stack(table["embedding"].to_numpy()).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    got = matrices.embedding_label_weights(spark, sf01).orderBy("label", "dim").toPandas()
    for label, own in got.groupby("label"):
        expected = np.linalg.lstsq(np.vstack([x, np.eye(64)]), np.append(table["label"] == label, np.zeros(64)), rcond=None)[0]
        assert np.allclose(own["weight"], expected, rtol=1e-6, atol=1e-9)


def test_principal_scores_follow_the_variance(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(500, 4)) * [5, 1, 3, 0.1] + [100, 0, 0, 7]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [1.0]), (902, [None] * 4)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = principal_scores(vectors.repartition(3), 4, 2).toPandas().pivot(index="vec_id", columns="component")
    centred = x - x.mean(0)
    _, size, directions = np.linalg.svd(centred, full_matrices=False)
    for c in (0, 1):
        direction = directions[c] * np.sign(directions[c][np.abs(directions[c]).argmax()])
        assert np.allclose(got["score"][c], centred @ direction) and np.allclose(got["variance"][c], size[c] ** 2 / 500)
    assert principal_scores(vectors.where("vec_id > 900"), 4, 2).count() == 0


def test_units_are_matched_first_in_first_out(spark, feed):
    rows = [(s, i, u, 0, None, 0) for s, units in {1: [5, -3, 4, -4], 2: [-2, 1, 0, None], 3: [-4], 4: [9]}.items() for i, u in enumerate(units)]
    got = sorted(map(tuple, intervals.series_fifo_matches(spark, feed(rows)).collect()), key=str)
    assert got == [(1, 1, 0, 3), (1, 3, 0, 2), (1, 3, 2, 2), (2, 0, 1, 1), (2, 0, None, 1), (3, 0, None, 4)]


def points_at(spark, path, rows):
    """A made-up feed of (pos, hour recorded, reading, source) in one series."""
    day = dt.datetime(2025, 12, 1)
    full = [(i, 1, pos, 0, float(reading), day + dt.timedelta(hours=hour), day, source) for i, (pos, hour, reading, source) in enumerate(rows)]
    spark.createDataFrame(full, POINTS).write.parquet(f"{path}/series_points.parquet")
    return str(path)


def test_readings_weigh_as_long_as_they_hold(spark, tmp_path):
    root = points_at(spark, tmp_path, [(0, 18, 10, None), (1, 30, 20, None), (2, 36, 0, None), (3, 36, float("nan"), None)])
    got = sorted(map(tuple, intervals.series_time_weighted_days(spark, root).collect()))
    assert got == [(1, dt.date(2025, 12, 1), 21600.0, 10.0), (1, dt.date(2025, 12, 2), 43200.0, 15.0)]


def test_manual_readings_meet_the_latest_device_reading(spark, tmp_path):
    rows = [(0, 1, 5, "manual"), (1, 2, 7, "device"), (2, 2, 8, " Device"), (3, 2, 9, "manual"), (4, 3, 1, "import"), (5, 5, 6, "MANUAL\t"), (6, 6, 0, "device")]
    got = sorted(map(tuple, intervals.manual_reading_checks(spark, points_at(spark, tmp_path, rows)).collect()))
    assert got == [(1, 0, 5.0, None, None, None, None), (1, 3, 9.0, 2, 8.0, 0, 1.0), (1, 5, 6.0, 2, 8.0, 10800, -2.0)]


def test_refreshing_tiles_again_changes_nothing(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    paths = jobs.run_tiled_matrix_refresh(spark, root, str(tmp_path))
    once = spark.read.parquet(paths["matrices"])
    again = tiles.refresh_tiles(once, tiles.judged_deliveries(spark, root))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, again.collect()))
    assert spark.read.parquet(paths["deliveries"]).select("reason").distinct().count() > 2
