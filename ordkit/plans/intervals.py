"""Jobs on what lies between the points of a series: how long a reading held, which device reading came before, and which
received units a withdrawal used up.

Neighbours are found by their places in an ordered scan, so that a busy series isn't read by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.scan import ordered_scan, with_index
from .monitoring import WHITE_SPACE
from .points import CURRENT_POINTS_SQL, load_current

S = "series_id"
DAY = 86_400_000_000


def _finite(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Current points whose reading is a finite number."""
    return load_current(spark, root, columns=("reading", *columns)).where(F.coalesce(F.abs("reading") < float("inf"), F.lit(False)))


def series_time_weighted_days(spark: SparkSession, root: str) -> DataFrame:
    """Average reading of each series per UTC day, weighted by how long each reading held until the next one."""
    points = with_index(_finite(spark, root, "recorded_at").withColumn("start", F.unix_micros("recorded_at")), ["start", "pos"], [S])
    later = points.select(S, (F.col("idx") - 1).alias("idx"), F.col("start").alias("end"))
    held = points.join(later, [S, "idx"]).where("start < end").select(S, "reading", "start", "end")
    days = held.withColumn("day", F.explode(F.sequence(F.floor(F.col("start") / DAY), F.floor((F.col("end") - 1) / DAY))))
    inside = F.least("end", (F.col("day") + 1) * DAY) - F.greatest("start", F.col("day") * DAY)
    by_day = days.groupBy(S, "day").agg(F.sum(inside).alias("us"), F.sum(inside * F.col("reading")).alias("weighted"))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int"))
    return by_day.select(S, day.alias("day"), (F.col("us") / 1e6).alias("covered_s"), (F.col("weighted") / F.col("us")).alias("average"))


def manual_reading_checks(spark: SparkSession, root: str) -> DataFrame:
    """Every manual reading beside the device's latest reading up to that time.

    Device and manual points are scanned in one order of time. The number of device points so far is the place of the
    latest one.
    """
    source = F.lower(F.btrim("source", F.lit(WHITE_SPACE)))
    points = _finite(spark, root, "source", "recorded_at").withColumn("_manual", (source == "manual").cast("int")).where(source.isin("manual", "device"))
    seen = ordered_scan(points.withColumn("_device", 1 - F.col("_manual")), ["recorded_at", "_manual", "pos"], [S], {"_seen": "_device"}, index=None)
    device = seen.where("_manual = 0").select(
        S, "_seen", F.col("pos").alias("device_pos"), F.col("reading").alias("device_reading"), F.col("recorded_at").alias("_at"))
    found = seen.where("_manual = 1").select(S, "pos", "reading", "recorded_at", "_seen").join(device, [S, "_seen"], "left")
    age = F.floor((F.unix_micros("recorded_at") - F.unix_micros("_at")) / 1_000_000).cast("long")
    return found.select(S, "pos", "reading", "device_pos", "device_reading", age.alias("age_s"), (F.col("reading") - F.col("device_reading")).alias("difference"))


def series_fifo_matches(spark: SparkSession, root: str) -> DataFrame:
    """Match the units withdrawn from each series with those received, first in, first out.

    Running totals on either side make every point an interval of unit numbers. Between two neighbouring
    interval ends of a series there is one pair of points, found by counting the ends of either side below.
    Withdrawn units beyond all received ones have no ``in_pos``.
    """
    points = load_current(spark, root, columns=("units",)).where(F.coalesce(F.col("units") != 0, F.lit(False)))
    points = points.select(S, "pos", (F.col("units") > 0).alias("received"), F.abs("units").alias("units"))
    ends = ordered_scan(points, ["pos"], [S, "received"], {"end": "units"}, index="place")
    cuts = ends.groupBy(S, "end").agg(
        F.count_if("received").alias("_in"), F.count_if(~F.col("received")).alias("_out"), F.sum(F.when(F.col("received"), F.col("units"))).alias("_units"))
    upto = ordered_scan(cuts, ["end"], [S], {"_ins": "_in", "_outs": "_out", "_total": "_units"}, index=None)
    pairs = upto.select(S, (F.col("_ins") - F.col("_in")).alias("_in"), (F.col("_outs") - F.col("_out")).alias("_out"), "_total")

    def side(received: bool, name: str) -> DataFrame:
        start = (F.col("end") - F.col("units")).alias(f"{name}_start")
        return ends.where(F.col("received") == received).select(S, F.col("place").alias(f"_{name}"), F.col("pos").alias(f"{name}_pos"), start, F.col("end").alias(f"{name}_end"))

    matched = pairs.join(side(False, "out"), [S, "_out"]).join(side(True, "in"), [S, "_in"], "left")
    both = F.least("out_end", "in_end") - F.greatest("out_start", "in_start")
    n_units = F.when(F.col("in_pos").isNotNull(), both).otherwise(F.col("out_end") - F.greatest("out_start", "_total"))
    return matched.select(S, "out_pos", "in_pos", n_units.alias("n_units"))


SERIES_TIME_WEIGHTED_DAYS_SQL = "WITH " + CURRENT_POINTS_SQL + """,
h AS (SELECT series_id, reading, epoch_us(recorded_at) AS s,
             epoch_us(lead(recorded_at) OVER (PARTITION BY series_id ORDER BY recorded_at, pos)) AS e FROM cur WHERE isfinite(reading)),
d AS (SELECT *, unnest(range(s // 86400000000, (e - 1) // 86400000000 + 1)) AS day FROM h WHERE s < e),
w AS (SELECT *, least(e, (day + 1) * 86400000000) - greatest(s, day * 86400000000) AS us FROM d)
SELECT series_id, DATE '1970-01-01' + day::INT AS day, sum(us) / 1e6 AS covered_s, sum(us * reading) / sum(us) AS average FROM w GROUP BY 1, 2
"""

MANUAL_READING_CHECKS_SQL = "WITH " + CURRENT_POINTS_SQL + """,
r AS (SELECT series_id, pos, reading, recorded_at, lower(trim(source, E' \\t\\n\\r\\f\\v')) AS own FROM cur WHERE isfinite(reading))
SELECT m.series_id, m.pos, m.reading, d.pos AS device_pos, d.reading AS device_reading,
       (epoch_us(m.recorded_at) - epoch_us(d.recorded_at)) // 1000000 AS age_s, m.reading - d.reading AS difference
FROM (FROM r WHERE own = 'manual') m LEFT JOIN (FROM r WHERE own = 'device') d ON d.series_id = m.series_id AND d.recorded_at <= m.recorded_at
QUALIFY row_number() OVER (PARTITION BY m.series_id, m.pos ORDER BY d.recorded_at DESC NULLS LAST, d.pos DESC) = 1
"""

SERIES_FIFO_MATCHES_SQL = "WITH " + CURRENT_POINTS_SQL + """,
s AS (SELECT series_id, pos, units > 0 AS received, abs(units) AS n,
             sum(abs(units)) OVER (PARTITION BY series_id, units > 0 ORDER BY pos ROWS UNBOUNDED PRECEDING) AS e FROM cur WHERE units <> 0),
o AS (SELECT series_id, pos, e - n AS s, e FROM s WHERE NOT received),
i AS (SELECT series_id, pos, e - n AS s, e FROM s WHERE received),
t AS (SELECT series_id, max(e) AS total FROM i GROUP BY 1)
SELECT o.series_id, o.pos AS out_pos, i.pos AS in_pos, (least(o.e, i.e) - greatest(o.s, i.s))::BIGINT AS n_units
FROM o JOIN i ON o.series_id = i.series_id AND o.s < i.e AND i.s < o.e
UNION ALL
SELECT o.series_id, o.pos, NULL, (o.e - greatest(o.s, coalesce(total, 0)))::BIGINT FROM o LEFT JOIN t USING (series_id) WHERE o.e > coalesce(total, 0)
"""
