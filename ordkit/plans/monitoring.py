"""Jobs that watch the point feed: trends, shifts, drifting sources, outliers, related series, daily loads, and totals that have changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ordering import number_key, utc_day
from ..operators.correlation import closest_correlations
from ..operators.groups import join_group_values, lower_medians, ordered_pairs
from ..operators.scan import ordered_scan
from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table
from .points import CURRENT_POINTS_SQL, KEY, load_current

S = "series_id"
WHITE_SPACE = " \t\n\r\f\v"


def _numbers(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Current points with a reading other than null and NaN."""
    return load_current(spark, root, columns=("reading", *columns)).where(F.col("reading").isNotNull() & ~F.isnan("reading"))


def series_trend_test(spark: SparkSession, root: str) -> DataFrame:
    """Kendall's rank correlation of readings with position: pairs of points that rise, fall or tie, for each series.

    ``tau`` is 1 for a series that only rises and -1 for one that only falls. It needs no straight line and
    isn't moved by single wild readings.
    """
    pairs = ordered_pairs(_numbers(spark, root), "reading", [S], idx="pos").where("n >= 2")
    tau = (F.col("n_rising") - F.col("n_falling")) / F.expr("n * (n - 1) div 2")
    return pairs.select(S, "n", "n_rising", "n_falling", "n_tied", tau.alias("tau"))


def source_drift_test(spark: SparkSession, root: str) -> DataFrame:
    """Largest gap between the cumulative shares of device readings and of all others, for each series with both.

    This is the two-sample Kolmogorov-Smirnov statistic. Shares are compared as fractions over a common
    denominator, so equal gaps are found equal, and the smallest reading with the largest gap is given.
    """
    device = F.coalesce(F.lower(F.btrim("source", F.lit(WHITE_SPACE))) == "device", F.lit(False))
    sides = [F.count_if(device).alias("n_device"), F.count_if(~device).alias("n_other")]
    points = _numbers(spark, root, "source").withColumn("at_reading", number_key("reading"))
    counts = points.groupBy(S, "at_reading").agg(*sides)
    upto = ordered_scan(counts, ["at_reading"], [S], {"_device": "n_device", "_other": "n_other"}, index=None)
    both = points.groupBy(S).agg(*sides).where("n_device > 0 and n_other > 0")
    shares = join_group_values(upto.drop("n_device", "n_other"), both, [S], "at_reading")
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("_device", "_other", "n_device", "n_other")}
    apart = F.abs(wide["_device"] * wide["n_other"] - wide["_other"] * wide["n_device"])
    best = shares.groupBy(S, "n_device", "n_other").agg(F.min(F.struct((-apart).alias("apart"), "at_reading")).alias("_best"))
    gap = -F.col("_best.apart").cast("double") / (F.col("n_device").cast("double") * F.col("n_other"))
    return best.select(S, "n_device", "n_other", gap.alias("gap"), "_best.at_reading")


def series_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Where the level of each series' units shifted most, and the mean before and after.

    With S(m) the sum of the first m of n values, the shift is largest where |n S(m) - m S(n)| is. These are whole
    numbers beyond 64 bits. The first such place counts.
    """
    points = load_current(spark, root, columns=("units",)).where(F.col("units").isNotNull())
    totals = points.groupBy(S).agg(F.count(F.lit(1)).alias("n"), F.sum("units").alias("_all")).where("n >= 2")
    upto = ordered_scan(points, ["pos"], [S], {"_sum": "units"}, index="_idx")
    rows = join_group_values(upto, totals, [S], "pos").withColumn("split", F.col("_idx") + 1).where("split < n")
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("n", "_sum", "split", "_all")}
    score = F.abs(wide["n"] * wide["_sum"] - wide["split"] * wide["_all"])
    best = rows.groupBy(S, "n", "_all").agg(F.min(F.struct((-score).alias("score"), "split", "pos", "_sum")).alias("b"))
    after = (F.col("_all") - F.col("b._sum")) / (F.col("n") - F.col("b.split"))
    return best.select(S, "n", "b.split", "b.pos", (-F.col("b.score")).cast("decimal(38,0)").alias("score"),
                       (F.col("b._sum") / F.col("b.split")).alias("mean_before"), after.alias("mean_after"))


def judged_readings(spark: SparkSession, root: str, limit: float = 5.0) -> DataFrame:
    """Every finite current reading with its series' median, the median distance from it (``mad``), and whether it is an outlier."""
    ensure_checkpoint_dir(spark)
    points = _numbers(spark, root).where(F.abs("reading") != float("inf")).select(*KEY, "reading")
    points = join_group_values(points, lower_medians(points, "reading", [S]), [S], "pos")
    points = points.withColumn("distance", F.abs(F.col("reading") - F.col("median"))).checkpoint()
    judged = join_group_values(points, lower_medians(points, "distance", [S], "mad"), [S], "pos")
    return judged.select(*KEY, "reading", "median", "mad", "distance", (F.col("distance") > limit * F.col("mad")).alias("outlier"))


def series_outlier_quarantine(spark: SparkSession, root: str, limit: float = 5.0) -> DataFrame:
    """Readings further from their series' median than ``limit`` times the median distance from it."""
    return judged_readings(spark, root, limit).where("outlier").drop("outlier")


def restated_totals_report(spark: SparkSession, root: str, as_of: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Running totals published at ``as_of`` that later deliveries have changed, with the old and the new value.

    Both states of a position come from one aggregation and both totals from one scan. Positions first delivered
    later have no published total, but count in the new totals after them.
    """
    points = read_table(spark, root, "series_points")
    version = F.struct("loaded_at", "point_id")
    known = F.col("loaded_at") <= F.to_timestamp(F.lit(as_of))
    states = points.groupBy(*KEY).agg(
        F.max_by(F.struct("units"), version)["units"].alias("_new"),
        F.max_by(F.struct("units"), F.when(known, version))["units"].alias("_old"),
        F.bool_or(known).alias("_published"),
    )
    totals = ordered_scan(states, ["pos"], [S], {"old_total": "_old", "new_total": "_new"}, index=None)
    changed = totals.where(F.col("_published") & (F.col("old_total") != F.col("new_total")))
    return changed.select(*KEY, "old_total", "new_total", (F.col("new_total") - F.col("old_total")).alias("change"))


def series_daily_correlations(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` series whose mean readings per day move most closely with those of each series, up or down.

    Two series are compared over the days that both have, if there are at least 30.
    """
    ensure_checkpoint_dir(spark)
    points = _numbers(spark, root, "recorded_at").where(F.abs("reading") != float("inf"))
    levels = points.groupBy(S, F.unix_date(utc_day("recorded_at")).alias("day")).agg(F.avg("reading").alias("level"))
    return closest_correlations(levels, S, "day", "level", k, least=30).withColumnRenamed("n_shared", "n_days")


def daily_load_ledger(spark: SparkSession, root: str) -> DataFrame:
    """What each day's deliveries added to the curated table and replaced in it, with the totals after that day.

    A position changes at most once a day in this view: its latest delivery of the day follows that of the last
    day on which it was delivered. Only one row for each day is left when the running totals are taken.
    """
    version = F.struct("loaded_at", "point_id")
    days = read_table(spark, root, "series_points").groupBy(*KEY, utc_day("loaded_at").alias("load_day")).agg(
        F.count_distinct("point_id").alias("_deliveries"), F.max_by("units", version).cast("decimal(20,0)").alias("_units"))
    earlier = Window.partitionBy(*KEY).orderBy("load_day")
    new, change = F.row_number().over(earlier) == 1, F.coalesce("_units", F.lit(0)) - F.coalesce(F.lag("_units").over(earlier), F.lit(0))
    ledger = days.withColumns({"_new": new, "_change": change}).groupBy("load_day").agg(
        F.sum("_deliveries").alias("n_deliveries"), F.count_if("_new").alias("n_new"), F.count_if(~F.col("_new")).alias("n_replaced"),
        F.sum("_change").cast("decimal(38,0)").alias("change_units"))
    upto = Window.orderBy("load_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ledger.select("load_day", "n_deliveries", "n_new", "n_replaced", F.sum("n_new").over(upto).alias("n_positions"),
                         F.sum("change_units").over(upto).cast("decimal(38,0)").alias("closing_units"), "change_units")


SERIES_TREND_TEST_SQL = "WITH " + CURRENT_POINTS_SQL + """,
r AS (SELECT series_id, pos, reading FROM cur WHERE reading IS NOT NULL AND NOT isnan(reading)),
c AS (SELECT series_id, count(*) AS n FROM r GROUP BY 1 HAVING count(*) > 1),
p AS (SELECT a.series_id, count(*) FILTER (b.reading > a.reading) AS up, count(*) FILTER (b.reading < a.reading) AS down,
             count(*) FILTER (b.reading = a.reading) AS same
      FROM r a JOIN r b ON a.series_id = b.series_id AND a.pos < b.pos GROUP BY 1)
SELECT series_id, n, up AS n_rising, down AS n_falling, same AS n_tied, (up - down) / (n * (n - 1) / 2) AS tau
FROM c JOIN p USING (series_id)
"""

SOURCE_DRIFT_TEST_SQL = "WITH " + CURRENT_POINTS_SQL + """,
r AS (SELECT series_id, reading + 0.0 AS v, coalesce(lower(trim(source, E' \\t\\n\\r\\f\\v')) = 'device', false) AS own
      FROM cur WHERE reading IS NOT NULL AND NOT isnan(reading)),
c AS (SELECT series_id, count(*) FILTER (own) AS nd, count(*) FILTER (NOT own) AS no FROM r GROUP BY 1),
u AS (SELECT DISTINCT series_id, v, count(*) FILTER (own) OVER w AS d, count(*) FILTER (NOT own) OVER w AS o
      FROM r WINDOW w AS (PARTITION BY series_id ORDER BY v)),
g AS (SELECT series_id, v, nd, no, abs(d::HUGEINT * no - o::HUGEINT * nd) AS apart FROM u JOIN c USING (series_id) WHERE nd > 0 AND no > 0)
SELECT series_id, nd AS n_device, no AS n_other, apart / (nd * no) AS gap, v AS at_reading
FROM g QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY apart DESC, v) = 1
"""

SERIES_LEVEL_SHIFTS_SQL = "WITH " + CURRENT_POINTS_SQL + """,
s AS (SELECT series_id, pos, row_number() OVER w AS m, sum(units) OVER w AS s, count(*) OVER g AS n, sum(units) OVER g AS t
      FROM cur WHERE units IS NOT NULL
      WINDOW g AS (PARTITION BY series_id), w AS (PARTITION BY series_id ORDER BY pos ROWS UNBOUNDED PRECEDING)),
k AS (SELECT *, abs(n::HUGEINT * s - m::HUGEINT * t) AS score FROM s WHERE m < n)
SELECT series_id, n, m AS split, pos, score::DECIMAL(38, 0) AS score, s / m AS mean_before, (t - s) / (n - m) AS mean_after
FROM k QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY score DESC, m) = 1
"""

SERIES_OUTLIER_QUARANTINE_SQL = "WITH " + CURRENT_POINTS_SQL + """,
r AS (SELECT series_id, pos, reading FROM cur WHERE isfinite(reading)),
m AS (SELECT series_id, quantile_disc(reading, 0.5) AS median FROM r GROUP BY 1),
d AS (SELECT *, abs(reading - median) AS distance FROM r JOIN m USING (series_id)),
a AS (SELECT series_id, quantile_disc(distance, 0.5) AS mad FROM d GROUP BY 1)
SELECT series_id, pos, reading, median, mad, distance FROM d JOIN a USING (series_id) WHERE distance > 5.0 * mad
"""

RESTATED_TOTALS_REPORT_SQL = """
WITH v AS (SELECT *, loaded_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00' AS known FROM series_points),
n AS (SELECT series_id, pos, units FROM v QUALIFY row_number() OVER (PARTITION BY series_id, pos ORDER BY loaded_at DESC, point_id DESC) = 1),
o AS (SELECT series_id, pos, units FROM v WHERE known
      QUALIFY row_number() OVER (PARTITION BY series_id, pos ORDER BY loaded_at DESC, point_id DESC) = 1),
nt AS (SELECT series_id, pos, coalesce(sum(units) OVER (PARTITION BY series_id ORDER BY pos), 0)::BIGINT AS new_total FROM n),
ot AS (SELECT series_id, pos, coalesce(sum(units) OVER (PARTITION BY series_id ORDER BY pos), 0)::BIGINT AS old_total FROM o)
SELECT series_id, pos, old_total, new_total, new_total - old_total AS change
FROM ot JOIN nt USING (series_id, pos) WHERE old_total <> new_total
"""

SERIES_DAILY_CORRELATIONS_SQL = "WITH " + CURRENT_POINTS_SQL + """,
l AS (SELECT series_id, (recorded_at AT TIME ZONE 'UTC')::DATE AS day, avg(reading) AS v FROM cur WHERE isfinite(reading) GROUP BY 1, 2),
p AS (SELECT a.series_id, b.series_id AS other_id, count(*) AS n_days, corr(a.v, b.v) AS r
      FROM l a JOIN l b ON a.day = b.day AND a.series_id <> b.series_id GROUP BY 1, 2
      HAVING count(*) >= 30 AND max(a.v) - min(a.v) > 1e-9 * max(abs(a.v)) AND max(b.v) - min(b.v) > 1e-9 * max(abs(b.v)))
SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY abs(r) DESC, other_id)::INT AS rank, other_id, n_days, r
FROM p QUALIFY rank <= 5
"""

DAILY_LOAD_LEDGER_SQL = """
WITH d AS (SELECT DISTINCT point_id, series_id, pos, units, loaded_at, (loaded_at AT TIME ZONE 'UTC')::DATE AS day FROM series_points),
days AS (SELECT day, count(*) AS n_deliveries, count(DISTINCT (series_id, pos)) AS n_touched FROM d GROUP BY 1),
firsts AS (SELECT day, count(*) AS n_new FROM (SELECT min(day) AS day FROM d GROUP BY series_id, pos) GROUP BY 1),
held AS (SELECT day, until, units FROM (
           SELECT *, lead(day) OVER (PARTITION BY series_id, pos ORDER BY loaded_at, point_id) AS until FROM d)
         WHERE until IS DISTINCT FROM day),
t AS (SELECT days.day, count(*) AS n_positions, coalesce(sum(units), 0) AS closing
      FROM days JOIN held ON held.day <= days.day AND (until IS NULL OR until > days.day) GROUP BY 1)
SELECT day AS load_day, n_deliveries, coalesce(n_new, 0) AS n_new, n_touched - coalesce(n_new, 0) AS n_replaced, n_positions,
       closing::DECIMAL(38, 0) AS closing_units, (closing - coalesce(lag(closing) OVER (ORDER BY day), 0))::DECIMAL(38, 0) AS change_units
FROM days JOIN t USING (day) LEFT JOIN firsts USING (day)
"""
