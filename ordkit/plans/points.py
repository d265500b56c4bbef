"""The raw point feed and its curated form: one current row per series position.

A delivery is identified by ``point_id`` (redeliveries are exact copies). The current
row of a position ``(series_id, pos)`` is its delivery with the latest ``loaded_at``,
ties going to the larger ``point_id``. Every series job reads these current points.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

POINT_COLUMNS = ["point_id", "series_id", "pos", "units", "reading", "recorded_at", "loaded_at", "source"]
KEY = ["series_id", "pos"]
#: Deliveries that one task tells apart.
TASK_ROWS = 250_000


def clean_source(col="source"):
    """Source label trimmed of surrounding white space and lower-cased; null stays null."""
    return F.lower(F.trim(F.col(col)))


def current_points(points: DataFrame, with_versions: bool = False, columns=None) -> DataFrame:
    """One row per (series_id, pos): the latest delivery, ties to the larger point_id.

    Without versions this is one aggregation with map-side combining. With versions the
    feed is shuffled once by position, and both the distinct-delivery count and the
    latest row are computed on that one partitioning.
    """
    keep = [c for c in POINT_COLUMNS if c not in KEY and (columns is None or c in columns)]
    payload = F.struct(*[F.col(c) for c in keep])
    latest = F.max_by(payload, F.struct("loaded_at", "point_id")).alias("_cur")
    if with_versions:
        grouped = points.repartition(*KEY).groupBy(*KEY).agg(
            latest, F.count_distinct("point_id").cast("long").alias("n_versions")
        )
        extra = ["n_versions"]
    else:
        grouped = points.groupBy(*KEY).agg(latest)
        extra = []
    return grouped.select(*KEY, *[F.col(f"_cur.{c}").alias(c) for c in keep], *extra)


def distinct_deliveries(points: DataFrame, key=("series_id", "pos")) -> DataFrame:
    """Each point_id once. Copies share every column, so shuffling by ``key`` (a function
    of the delivery) and grouping by point_id within it costs one shuffle."""
    rest = [c for c in POINT_COLUMNS if c not in (*key, "point_id")]
    return (
        points.repartition(*key)
        .groupBy(*key, "point_id")
        .agg(*[F.any_value(c).alias(c) for c in rest])
    )


def load_current(spark: SparkSession, root: str, with_versions: bool = False, columns=None) -> DataFrame:
    """Current points of the feed under ``root``, optionally with only some payload columns."""
    return current_points(read_table(spark, root, "series_points"), with_versions, columns)


def curate(points: DataFrame) -> DataFrame:
    """The curated table: current row per position, cleaned source, count of versions."""
    cur = current_points(points, with_versions=True)
    return cur.select(
        "series_id", "pos", "point_id", "units", "reading", "recorded_at", "loaded_at",
        clean_source("source").alias("source"), "n_versions",
    )


def curate_series_points(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicate the raw feed into one current row per (series_id, pos)."""
    return curate(read_table(spark, root, "series_points"))


def series_points_as_of(spark: SparkSession, root: str, as_of: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """The curated table as it stood at ``as_of``: only deliveries loaded by then count."""
    points = read_table(spark, root, "series_points").where(F.col("loaded_at") <= F.to_timestamp(F.lit(as_of)))
    cur = current_points(points)
    return cur.select("series_id", "pos", "point_id", "units", "reading", "loaded_at")


def correction_log(points: DataFrame) -> DataFrame:
    """Every version of each corrected position in load order, with the value it replaced."""
    deliveries = distinct_deliveries(points)
    pos_w = Window.partitionBy(*KEY)
    ordered = pos_w.orderBy("loaded_at", "point_id")
    logged = (
        deliveries.withColumn("_n", F.count(F.lit(1)).over(pos_w))
        .where(F.col("_n") > 1)
        .withColumn("version", (F.row_number().over(ordered) - 1).cast("int"))
        .withColumn("prev_units", F.lag("units").over(ordered))
        .withColumn("prev_reading", F.lag("reading").over(ordered))
    )
    return logged.select(
        "series_id", "pos", "version", "point_id", "loaded_at", "units", "reading", "prev_units",
        "prev_reading", (F.col("version") == F.col("_n") - 1).alias("is_current"),
    )


def point_correction_log(spark: SparkSession, root: str) -> DataFrame:
    """The log of all corrected positions of the feed."""
    return correction_log(read_table(spark, root, "series_points"))


def _position_stats(points: DataFrame) -> DataFrame:
    """Per (series_id, pos): raw rows and distinct deliveries, on one shuffle by position.

    Repeats are found in each task's memory, so the feed is dealt into as many tasks as its length needs.
    """
    tasks = max(points.sparkSession.sparkContext.defaultParallelism, math.ceil(points.count() / TASK_ROWS))
    per_delivery = points.repartition(tasks, *KEY).groupBy(*KEY, "point_id").agg(F.count(F.lit(1)).alias("_rows"))
    return per_delivery.groupBy(*KEY).agg(
        F.sum("_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )


def duplicate_point_report(spark: SparkSession, root: str) -> DataFrame:
    """Per series: raw rows, distinct deliveries, repeats, positions and corrected positions."""
    stats = _position_stats(read_table(spark, root, "series_points"))
    per_series = stats.groupBy("series_id").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum("n_versions").cast("long").alias("n_deliveries"),
        F.count(F.lit(1)).cast("long").alias("n_positions"),
        F.count_if(F.col("n_versions") > 1).cast("long").alias("n_corrected"),
    )
    return per_series.select(
        "series_id", "n_rows", "n_deliveries", (F.col("n_rows") - F.col("n_deliveries")).alias("n_repeats"),
        "n_positions", "n_corrected",
    )


def series_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Points per series (current and raw) and position range, against the declared length."""
    stats = _position_stats(read_table(spark, root, "series_points"))
    per_series = stats.groupBy("series_id").agg(
        F.count(F.lit(1)).cast("long").alias("_points"),
        F.sum("n_rows").cast("long").alias("_rows"),
        F.min("pos").alias("first_pos"),
        F.max("pos").alias("last_pos"),
    )
    catalog = read_table(spark, root, "series").select("series_id", "declared_len")
    joined = catalog.join(per_series, on="series_id", how="full_outer")
    n_points = F.coalesce(F.col("_points"), F.lit(0)).cast("long")
    return joined.select(
        "series_id", n_points.alias("n_points"), F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("n_rows"),
        "first_pos", "last_pos", "declared_len", (F.col("declared_len") == n_points).alias("matches"),
    )


def late_points_report(spark: SparkSession, root: str) -> DataFrame:
    """Per series and UTC recording day: deliveries, those over a day late, worst delay."""
    points = read_table(spark, root, "series_points")
    day = F.date_from_unix_date(F.floor(F.unix_micros("recorded_at") / F.lit(86_400_000_000)).cast("int"))
    delay = F.unix_micros("loaded_at") - F.unix_micros("recorded_at")
    per_delivery = (
        points.select("series_id", day.alias("day"), "point_id", delay.alias("_delay"))
        .repartition("series_id", "day")
        .groupBy("series_id", "day", "point_id")
        .agg(F.any_value("_delay").alias("_delay"))
    )
    return per_delivery.groupBy("series_id", "day").agg(
        F.count(F.lit(1)).cast("long").alias("n_points"),
        F.count_if(F.col("_delay") > F.lit(86_400_000_000)).cast("long").alias("n_late"),
        F.floor(F.max("_delay") / F.lit(1_000_000)).cast("long").alias("max_delay_s"),
    )


CURRENT_POINTS_SQL = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, pos ORDER BY loaded_at DESC, point_id DESC) AS rn
    FROM series_points) WHERE rn = 1)
"""

CURATE_SERIES_POINTS_SQL = "WITH " + CURRENT_POINTS_SQL + """
SELECT c.series_id, c.pos, c.point_id, c.units, c.reading, c.recorded_at, c.loaded_at,
       lower(trim(c.source)) AS source, v.n_versions
FROM cur c JOIN (SELECT series_id, pos, count(DISTINCT point_id)::BIGINT AS n_versions
                 FROM series_points GROUP BY 1, 2) v USING (series_id, pos)
"""

SERIES_POINTS_AS_OF_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, pos ORDER BY loaded_at DESC, point_id DESC) AS rn
    FROM series_points WHERE loaded_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00') WHERE rn = 1)
SELECT series_id, pos, point_id, units, reading, loaded_at FROM cur
"""

POINT_CORRECTION_LOG_SQL = """
WITH d AS (SELECT DISTINCT * FROM series_points),
m AS (SELECT *, count(*) OVER (PARTITION BY series_id, pos) AS n FROM d)
SELECT series_id, pos, (row_number() OVER w - 1)::INT AS version, point_id, loaded_at, units, reading,
       lag(units) OVER w AS prev_units, lag(reading) OVER w AS prev_reading,
       (row_number() OVER w = n) AS is_current
FROM m WHERE n > 1
WINDOW w AS (PARTITION BY series_id, pos ORDER BY loaded_at, point_id)
"""

DUPLICATE_POINT_REPORT_SQL = """
WITH p AS (SELECT series_id, pos, count(DISTINCT point_id) AS v FROM series_points GROUP BY 1, 2),
s AS (SELECT series_id, count(*) AS n_rows, count(DISTINCT point_id) AS n_deliveries,
             count(DISTINCT pos) AS n_positions FROM series_points GROUP BY 1)
SELECT s.series_id, s.n_rows::BIGINT AS n_rows, s.n_deliveries::BIGINT AS n_deliveries,
       (s.n_rows - s.n_deliveries)::BIGINT AS n_repeats, s.n_positions::BIGINT AS n_positions,
       (SELECT count(*) FROM p WHERE p.series_id = s.series_id AND p.v > 1)::BIGINT AS n_corrected
FROM s
"""

SERIES_LENGTHS_SQL = "WITH " + CURRENT_POINTS_SQL + """,
c AS (SELECT series_id, count(*) AS n_points, min(pos) AS first_pos, max(pos) AS last_pos FROM cur GROUP BY 1),
r AS (SELECT series_id, count(*) AS n_rows FROM series_points GROUP BY 1),
ids AS (SELECT series_id FROM series UNION SELECT series_id FROM series_points)
SELECT ids.series_id, coalesce(c.n_points, 0)::BIGINT AS n_points, coalesce(r.n_rows, 0)::BIGINT AS n_rows,
       c.first_pos, c.last_pos, s.declared_len, (s.declared_len = coalesce(c.n_points, 0)) AS matches
FROM ids LEFT JOIN c USING (series_id) LEFT JOIN r USING (series_id) LEFT JOIN series s USING (series_id)
"""

LATE_POINTS_REPORT_SQL = """
WITH d AS (SELECT DISTINCT point_id, series_id, recorded_at, loaded_at FROM series_points)
SELECT series_id, (recorded_at AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS n_points,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(recorded_at) > 86400000000)::BIGINT AS n_late,
       floor(max(epoch_us(loaded_at) - epoch_us(recorded_at)) / 1000000)::BIGINT AS max_delay_s
FROM d GROUP BY 1, 2
"""
