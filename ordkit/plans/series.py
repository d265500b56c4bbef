"""Jobs over the current points of every series: indices, running totals, ranks,
selections, lookups and summaries.

Each job takes ``(spark, root)`` where ``root`` is the folder of Parquet tables.
Per-series orders go through the bucketed scan, so the busiest series is split over
as many tasks as its size needs instead of landing in one window partition.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ordering import number_key
from ..operators.order import count_smaller, merge_sorted, select_kth, sort_distinct, sort_sequence
from ..operators.scan import ordered_scan
from ..operators.sequence import pair_sums, pivot_partition
from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table
from .points import clean_source, load_current

S = "series_id"

#: Keys over which a join deals the points of one series.
SHARES = 64


def dense_points(spark: SparkSession, root: str) -> DataFrame:
    """Current points with their dense 0-based index ``idx`` in position order."""
    cur = load_current(spark, root, columns=("point_id", "units", "reading"))
    return ordered_scan(cur, ["pos"], [S], index="idx")


def series_dense_index(spark: SparkSession, root: str) -> DataFrame:
    """Dense 0-based index of every current point of every series, following pos."""
    return dense_points(spark, root).select(S, "pos", "idx", "point_id")


def running_totals(spark: SparkSession, root: str) -> DataFrame:
    cur = load_current(spark, root, columns=("units",))
    return ordered_scan(cur, ["pos"], [S], {"total": "units"}, index="idx")


def series_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Inclusive running total of units along each series in position order."""
    return running_totals(spark, root).select(S, "pos", "idx", "units", F.col("total").cast("long").alias("total"))


def global_running_total(spark: SparkSession, root: str) -> DataFrame:
    """One running total of units over all current points ordered by (series_id, pos)."""
    cur = load_current(spark, root, columns=("units",))
    out = ordered_scan(cur, [S, "pos"], [], {"total": "units"}, index="gidx")
    return out.select(S, "pos", "gidx", "units", F.col("total").cast("long").alias("total"))


def readings(spark: SparkSession, root: str) -> DataFrame:
    """Current points with a non-null reading."""
    cur = load_current(spark, root, columns=("point_id", "reading", "source"))
    return cur.where(F.col("reading").isNotNull())


def sorted_readings(spark: SparkSession, root: str) -> DataFrame:
    """Each series sorted by reading, ties by pos: ``rank`` is the 0-based stable position."""
    return sort_sequence(readings(spark, root), "reading", [S], idx="pos", rank="rank", source_idx=None)


def series_sorted_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Stable 0-based rank of every point of its series by reading (duplicates kept)."""
    return sorted_readings(spark, root).select(S, "rank", "reading", "pos")


def series_distinct_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Distinct readings of each series ascending, dense ranks and copy counts."""
    out = sort_distinct(readings(spark, root), "reading", [S], rank="rank", copies="n_copies")
    return out.select(S, "rank", "reading", F.col("n_copies").cast("long").alias("n_copies"))


def _counts(df: DataFrame, name: str = "m") -> DataFrame:
    return df.groupBy(S).agg(F.count(F.lit(1)).cast("long").alias(name))


def _ranked_targets(spark: SparkSession, root: str, targets) -> DataFrame:
    """Readings at chosen 1-based ranks per series: ``targets(m)`` yields (label, rank) columns."""
    ranked = sorted_readings(spark, root)
    m = _counts(ranked)
    wanted = m.select(S, "m", F.explode(targets(F.col("m"))).alias("_t")).select(
        S, "m", F.col("_t.label").alias("label"), (F.col("_t.k") - 1).alias("rank")
    )
    return wanted.join(ranked.select(S, "rank", "reading"), on=[S, "rank"], how="inner")


def series_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact lower and upper median reading of every series with at least one reading."""
    def targets(m):
        return F.array(
            F.struct(F.lit(0).alias("label"), F.ceil(m / 2).cast("long").alias("k")),
            F.struct(F.lit(1).alias("label"), (F.floor(m / 2) + 1).cast("long").alias("k")),
        )
    picked = _ranked_targets(spark, root, targets)
    return picked.groupBy(S, "m").agg(
        F.max(F.when(F.col("label") == 0, F.col("reading"))).alias("lower_median"),
        F.max(F.when(F.col("label") == 1, F.col("reading"))).alias("upper_median"),
    )


def series_exact_deciles(spark: SparkSession, root: str) -> DataFrame:
    """Nearest-rank deciles: for q = 1..9 the ceil(q*m/10)-th smallest reading."""
    def targets(m):
        return F.array(*[
            F.struct(F.lit(q).alias("label"), F.floor((F.lit(q) * m + 9) / 10).cast("long").alias("k"))
            for q in range(1, 10)
        ])
    picked = _ranked_targets(spark, root, targets)
    return picked.select(S, F.col("label").cast("int").alias("q"), "reading")


def kth_smallest_answers(spark: SparkSession, root: str) -> DataFrame:
    """Answer k-th smallest requests exactly, duplicates counting; others are invalid."""
    req = read_table(spark, root, "rank_requests").where(F.col("kind") == "kth").select("request_id", S, "k")
    ranked = sorted_readings(spark, root).select(S, F.col("rank").alias("_r"), F.col("reading"), F.lit(True).alias("_hit"))
    joined = req.join(ranked, on=(req[S] == ranked[S]) & (req["k"] - 1 == ranked["_r"]), how="left")
    return joined.select(
        req["request_id"], req[S], req["k"], ranked["reading"],
        F.when(ranked["_hit"], F.lit("ok")).otherwise(F.lit("invalid")).alias("status"),
    )


def global_kth_reading(spark: SparkSession, root: str, k: int | None = None) -> DataFrame:
    """The exact k-th smallest current reading over all series (default: the lower median)."""
    ensure_checkpoint_dir(spark)
    vals = readings(spark, root).select("reading").checkpoint()  # read several times below
    n = vals.count()
    kk = math.ceil(n / 2) if k is None else int(k)
    picked = select_kth(vals, kk, "reading")
    return picked.select(F.lit(kk).cast("long").alias("k"), F.lit(n).cast("long").alias("n"), "reading")


def series_top_readings(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k largest readings of each series, ties by pos, ranked from 1.

    ``row_number() <= k`` is planned with a per-partition group limit before the
    shuffle, so a hot series ships only k rows from each map task.
    """
    cur = load_current(spark, root, columns=("reading",)).where(F.col("reading").isNotNull() & ~F.isnan("reading"))
    w = Window.partitionBy(S).orderBy(F.col("reading").desc(), F.col("pos").asc())
    top = cur.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select(S, F.col("rank").cast("int").alias("rank"), "reading", "pos")


def series_value_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Per point: how many readings of its series are strictly smaller, and its percent rank."""
    pts = readings(spark, root).withColumn("_key", number_key("reading"))
    distinct = pts.groupBy(S, "_key").agg(F.count(F.lit(1)).alias("_copies"))
    below = ordered_scan(distinct, ["_key"], [S], {"_upto": "_copies"}, index=None)
    # The series' count joins the distinct values, not the points, of which a busy series has many.
    below = below.select(S, "_key", (F.col("_upto") - F.col("_copies")).alias("n_smaller")).join(_counts(pts), on=S)
    out = pts.join(below, on=[S, "_key"], how="inner")
    pct = F.when(F.col("m") == 1, F.lit(0.0)).otherwise(F.col("n_smaller") / (F.col("m") - 1))
    return out.select(S, "pos", "reading", F.col("n_smaller").cast("long").alias("n_smaller"), pct.alias("pct_rank"))


def series_moving_sums(spark: SparkSession, root: str, w: int = 7) -> DataFrame:
    """Trailing sum of units over the last ``w`` points: total(idx) - total(idx - w).

    The earlier total comes from an equi-join on (series, idx), which spreads a hot
    series over all tasks instead of sliding one window through it.
    """
    tot = running_totals(spark, root)
    prev = tot.select(S, (F.col("idx") + w).alias("idx"), F.col("total").alias("_prev"))
    out = tot.join(prev, on=[S, "idx"], how="left")
    return out.select(S, "pos", "idx", (F.col("total") - F.coalesce("_prev", F.lit(0))).cast("long").alias("moving_sum"))


def _range_requests(spark: SparkSession, root: str) -> DataFrame:
    req = read_table(spark, root, "rank_requests").where(F.col("kind") == "range")
    ok = F.col("k").isNotNull() & F.col("k_end").isNotNull() & (F.col("k") >= 0) & (F.col("k_end") >= F.col("k"))
    return req.select("request_id", S, "k", "k_end", ok.alias("_ok"))


def _range_answers(req: DataFrame, tot: DataFrame) -> DataFrame:
    """Sum and number of points between two places of a series, from two lookups in its running totals."""
    n = _counts(tot, "n")
    r = req.join(n, on=S, how="left").withColumn("n", F.coalesce("n", F.lit(0)))
    end = F.least(F.col("k_end"), F.col("n"))
    r = r.withColumn("_cnt", F.greatest(end - F.col("k"), F.lit(0)))
    r = r.withColumn("_hi", F.col("k") + F.col("_cnt") - 1).withColumn("_lo", F.col("k") - 1)
    hi = tot.select(S, F.col("idx").alias("_hi"), F.col("total").alias("_thi"))
    lo = tot.select(S, F.col("idx").alias("_lo"), F.col("total").alias("_tlo"))
    r = r.join(hi, on=[S, "_hi"], how="left").join(lo, on=[S, "_lo"], how="left")
    units = F.when(F.col("_cnt") > 0, F.coalesce("_thi", F.lit(0)) - F.coalesce("_tlo", F.lit(0))).otherwise(F.lit(0))
    return r.select(
        "request_id", S,
        F.when(F.col("_ok"), F.col("_cnt")).cast("long").alias("n_points"),
        F.when(F.col("_ok"), units).cast("long").alias("units_sum"),
        F.when(F.col("_ok"), F.lit("ok")).otherwise(F.lit("invalid")).alias("status"),
    )


def series_range_sums(spark: SparkSession, root: str) -> DataFrame:
    """Units sum and point count between two dense indices, from two running-total lookups."""
    return _range_answers(_range_requests(spark, root), running_totals(spark, root)).drop(S)


def series_rank_window_sums(spark: SparkSession, root: str) -> DataFrame:
    """Units summed over the points of a series whose readings lie between two ranks."""
    points = load_current(spark, root, columns=("units", "reading")).where(F.col("reading").isNotNull())
    totals = ordered_scan(points.withColumn("_key", number_key("reading")), ["_key", "pos"], [S], {"total": "units"}, index="idx")
    return _range_answers(_range_requests(spark, root), totals)


SLICE_BLOCK = 256


def series_slice(spark: SparkSession, root: str, block: int = SLICE_BLOCK) -> DataFrame:
    """Points of a series between two dense indices, rebased to 0.

    A range join by binning: points carry ``idx div block``, each request lists the
    blocks it covers, the two meet on (series, block) and the exact bounds filter.
    """
    req = _range_requests(spark, root).where("_ok")
    pts = dense_points(spark, root)
    n = _counts(pts, "n")
    req = req.join(n, on=S, how="inner").withColumn("_end", F.least("k_end", "n")).where(F.col("_end") > F.col("k"))
    blocks = req.select(
        "request_id", S, "k", "_end",
        F.explode(F.sequence(F.floor(F.col("k") / block).cast("long"),
                             F.floor((F.col("_end") - 1) / block).cast("long"))).alias("_blk"),
    )
    binned = pts.select(S, "idx", "pos", "reading", F.floor(F.col("idx") / block).cast("long").alias("_blk"))
    hit = blocks.join(binned, on=[S, "_blk"], how="inner").where(
        (F.col("idx") >= F.col("k")) & (F.col("idx") < F.col("_end"))
    )
    return hit.select("request_id", (F.col("idx") - F.col("k")).alias("idx"), "pos", "reading")


def series_value_at(spark: SparkSession, root: str) -> DataFrame:
    """The reading at a dense index of a series; out-of-range lookups are invalid."""
    req = read_table(spark, root, "rank_requests").where(F.col("kind") == "at").select("request_id", S, "k")
    pts = dense_points(spark, root).select(S, F.col("idx").alias("k"), "pos", "reading")
    out = req.join(pts, on=[S, "k"], how="left")
    return out.select(
        "request_id", S, "k", "pos", "reading",
        F.when(F.col("pos").isNotNull(), F.lit("ok")).otherwise(F.lit("invalid")).alias("status"),
    )


def series_compact_valid(spark: SparkSession, root: str) -> DataFrame:
    """Stable filter to usable readings (not null, NaN or infinite), renumbered densely."""
    r = F.col("reading")
    usable = r.isNotNull() & ~F.isnan(r) & (F.abs(r) != F.lit(float("inf")))
    kept = load_current(spark, root, columns=("reading",)).where(usable)
    return ordered_scan(kept, ["pos"], [S], index="idx").select(S, "idx", "pos", "reading")


def _join_series_values(points: DataFrame, values: DataFrame) -> DataFrame:
    """Join one row of ``values`` per series to the points, with each series dealt over ``SHARES`` keys by position, and merged as in ``join_group_values``."""
    repeated = values.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return points.withColumn("_share", F.coalesce(F.pmod("pos", F.lit(SHARES)), F.lit(0)).cast("int")).join(repeated.hint("merge"), on=[S, "_share"]).drop("_share")


def series_pivot_partition(spark: SparkSession, root: str) -> DataFrame:
    """Three-way stable split of each series around its lower median, each side renumbered."""
    ranked = sorted_readings(spark, root)
    m = _counts(ranked)
    pivots = _join_series_values(ranked, m).where(F.col("rank") == F.ceil(F.col("m") / 2) - 1).select(
        S, F.col("reading").alias("pivot")
    )
    pts = _join_series_values(readings(spark, root), pivots)
    out = pivot_partition(pts, F.col("pivot"), "reading", [S], order_by=["pos"], idx="idx", side="side")
    return out.select(S, F.col("side").cast("int").alias("side"), "idx", "pos", "reading", "pivot")


def series_count_below(spark: SparkSession, root: str, threshold: float = 0.0) -> DataFrame:
    """Per series: readings present, and readings strictly below ``threshold``."""
    cur = load_current(spark, root, columns=("reading",))
    return cur.groupBy(S).agg(
        F.count("reading").cast("long").alias("n_valid"),
        F.count_if(F.col("reading") < F.lit(float(threshold))).cast("long").alias("n_below"),
    )


def series_pair_sums(spark: SparkSession, root: str) -> DataFrame:
    """Adjacent-pair sums of units: indices 2i and 2i+1 into i, an odd last value alone."""
    out = pair_sums(dense_points(spark, root), "units", [S], idx="idx", name="units_sum")
    return out.select(S, "idx", F.col("units_sum").cast("long").alias("units_sum"))


def series_pair_sum_pyramid(spark: SparkSession, root: str) -> DataFrame:
    """Every level of repeated pair sums up to each series' grand total (the scan's up-sweep).

    Level L at index i sums level 0 over indices i*2^L to (i+1)*2^L - 1, so every point
    contributes once per level its series reaches (ceil(log2 n) levels) and one
    aggregation, combined on the map side, builds all levels in a single shuffle.
    """
    pts = dense_points(spark, root)
    n = _counts(pts, "n")
    guess = F.ceil(F.log2(F.col("n").cast("double"))).cast("int")
    top = (
        F.when(F.col("n") <= 1, F.lit(0))
        .when(F.pow(F.lit(2.0), guess - 1) >= F.col("n"), guess - 1)
        .when(F.pow(F.lit(2.0), guess) < F.col("n"), guess + 1)
        .otherwise(guess)
    )
    value = F.coalesce("units", F.lit(0)).cast("long")
    base = _join_series_values(pts, n).select(S, "idx", value.alias("value"), top.alias("_top"))
    level0 = base.select(S, F.lit(0).alias("level"), "idx", "value")
    upper = (
        base.where(F.col("_top") >= 1)
        .select(S, "idx", "value", F.explode(F.sequence(F.lit(1), F.col("_top"))).alias("level"))
        .groupBy(S, "level", F.floor(F.col("idx") / F.pow(F.lit(2.0), F.col("level"))).cast("long").alias("idx"))
        .agg(F.sum("value").alias("value"))
    )
    out = level0.unionByName(upper.select(S, "level", "idx", "value"))
    return out.select(S, F.col("level").cast("int").alias("level"), "idx", F.col("value").cast("long").alias("value"))


def probe_count_smaller(spark: SparkSession, root: str) -> DataFrame:
    """Lower-bound rank of each probe among its series' readings; null probes are invalid."""
    req = read_table(spark, root, "rank_requests").where(F.col("kind") == "below").select("request_id", S, "probe")
    counted = count_smaller(req, readings(spark, root), probe="probe", value="reading", by=[S],
                            probe_id="request_id", name="n_smaller")
    out = req.join(counted.select("request_id", "n_smaller"), on="request_id", how="left")
    return out.select(
        "request_id", S, "probe", "n_smaller",
        F.when(F.col("probe").isNotNull(), F.lit("ok")).otherwise(F.lit("invalid")).alias("status"),
    )


def merge_sorted_sources(spark: SparkSession, root: str) -> DataFrame:
    """Merge each series' device readings (side 0) with all others (side 1) into one stable run."""
    pts = readings(spark, root)
    device = clean_source("source") == F.lit("device")
    left = pts.where(device.isNotNull() & device)
    right = pts.where(device.isNull() | ~device)
    out = merge_sorted(left, right, "reading", [S], idx="pos", rank="rank", side="side")
    return out.select(S, "rank", "reading", F.col("side").cast("int").alias("side"), "pos")


def series_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Holes in each series' recorded positions: consecutive positions more than one apart."""
    positions = read_table(spark, root, "series_points").select(S, "pos").distinct()
    indexed = ordered_scan(positions, ["pos"], [S], index="idx")
    nxt = indexed.select(S, (F.col("idx") - 1).alias("idx"), F.col("pos").alias("before_pos"))
    pairs = indexed.join(nxt, on=[S, "idx"], how="inner").where(F.col("before_pos") - F.col("pos") > 1)
    return pairs.select(
        S, F.col("pos").alias("after_pos"), "before_pos", (F.col("before_pos") - F.col("pos") - 1).alias("missing")
    )


def series_trend_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of reading against dense index, per series (finite readings only)."""
    r = F.col("reading")
    pts = dense_points(spark, root).where(r.isNotNull() & ~F.isnan(r) & (F.abs(r) != F.lit(float("inf"))))
    x = F.col("idx").cast("double")
    fit = pts.groupBy(S).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.regr_slope(r, x).alias("_slope"),
        F.regr_intercept(r, x).alias("_icpt"),
        F.avg(r).alias("_mean"),
    )
    single = F.col("n") == 1
    return fit.select(
        S, "n",
        F.when(single, F.lit(0.0)).otherwise(F.col("_slope")).alias("slope"),
        F.when(single, F.col("_mean")).otherwise(F.col("_icpt")).alias("intercept"),
    )


def series_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 500) -> DataFrame:
    """Approximate deciles per series with rank error at most m / accuracy.

    The default keeps the error at a fifth of the 1% allowed, with summaries small enough
    to hold one per series in every task."""
    r = F.col("reading")
    pts = load_current(spark, root, columns=("reading",)).where(r.isNotNull() & ~F.isnan(r))
    qs = [q / 10 for q in range(1, 10)]
    agg = pts.groupBy(S).agg(F.percentile_approx(number_key(r), qs, accuracy).alias("_q"))
    return agg.select(S, F.posexplode("_q").alias("_i", "reading")).select(
        S, (F.col("_i") + 1).cast("int").alias("q"), "reading"
    )


def global_median_approx(spark: SparkSession, root: str, accuracy: int = 5_000) -> DataFrame:
    """Approximate median of all current readings (rank error at most N / accuracy, a fifth of
    the one in a thousand allowed) and the exact N."""
    r = F.col("reading")
    pts = load_current(spark, root, columns=("reading",)).where(r.isNotNull() & ~F.isnan(r))
    return pts.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx(number_key(r), 0.5, accuracy).alias("reading"),
    )


def approx_distinct_readings(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct readings per series (HyperLogLog sketches), capped by the exact point count.

    A sketch grows with the values that it has seen, so the many short series take little memory. ``rsd`` is the
    relative standard error of a full one.
    """
    size = math.ceil(2 * math.log2(1.04 / rsd))
    pts = readings(spark, root)
    agg = pts.groupBy(S).agg(
        F.count(F.lit(1)).cast("long").alias("n_points"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(number_key("reading")), size)).alias("_d"),
    )
    return agg.select(S, "n_points", F.least(F.col("_d").cast("long"), F.col("n_points")).alias("n_distinct"))


def all_readings_sorted(spark: SparkSession, root: str) -> DataFrame:
    """One global stable sort of every current reading: dense rank by (reading, series_id, pos)."""
    pts = readings(spark, root).withColumn("_key", number_key("reading"))
    out = ordered_scan(pts, ["_key", S, "pos"], [], index="rank")
    return out.select(S, "pos", "rank", "reading")


def all_readings_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct reading over all series, ascending, with dense rank and copy count."""
    out = sort_distinct(readings(spark, root), "reading", [], rank="rank", copies="n_copies")
    return out.select("rank", "reading", F.col("n_copies").cast("long").alias("n_copies"))


_CUR = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, pos ORDER BY loaded_at DESC, point_id DESC) AS rn
    FROM series_points) WHERE rn = 1),
d AS (SELECT *, (row_number() OVER (PARTITION BY series_id ORDER BY pos) - 1)::BIGINT AS idx FROM cur),
r AS (SELECT *, (row_number() OVER (PARTITION BY series_id ORDER BY reading, pos) - 1)::BIGINT AS rank,
             count(*) OVER (PARTITION BY series_id) AS m
      FROM cur WHERE reading IS NOT NULL)
"""

SERIES_DENSE_INDEX_SQL = _CUR + "SELECT series_id, pos, idx, point_id FROM d"

SERIES_RUNNING_TOTALS_SQL = _CUR + """
SELECT series_id, pos, idx, units,
       (sum(coalesce(units, 0)) OVER (PARTITION BY series_id ORDER BY pos ROWS UNBOUNDED PRECEDING))::BIGINT AS total
FROM d
"""

GLOBAL_RUNNING_TOTAL_SQL = _CUR + """
SELECT series_id, pos, (row_number() OVER (ORDER BY series_id, pos) - 1)::BIGINT AS gidx, units,
       (sum(coalesce(units, 0)) OVER (ORDER BY series_id, pos ROWS UNBOUNDED PRECEDING))::BIGINT AS total
FROM cur
"""

SERIES_SORTED_RANKS_SQL = _CUR + "SELECT series_id, rank, reading, pos FROM r"

SERIES_DISTINCT_SORTED_SQL = _CUR + """
SELECT series_id, (row_number() OVER (PARTITION BY series_id ORDER BY v) - 1)::BIGINT AS rank, v AS reading,
       n_copies::BIGINT AS n_copies
FROM (SELECT series_id, CASE WHEN reading = 0 THEN 0.0 ELSE reading END AS v, count(*) AS n_copies
      FROM cur WHERE reading IS NOT NULL GROUP BY 1, 2)
"""

SERIES_MEDIAN_SQL = _CUR + """
SELECT series_id, m::BIGINT AS m,
       max(reading) FILTER (WHERE rank + 1 = (m + 1) // 2) AS lower_median,
       max(reading) FILTER (WHERE rank + 1 = m // 2 + 1) AS upper_median
FROM r GROUP BY series_id, m
"""

SERIES_EXACT_DECILES_SQL = _CUR + """
SELECT series_id, q::INT AS q, reading FROM r, range(1, 10) t(q) WHERE rank + 1 = (q * m + 9) // 10
"""

GLOBAL_KTH_READING_SQL = _CUR + """
SELECT k::BIGINT AS k, n::BIGINT AS n, reading FROM (
  SELECT reading, row_number() OVER (ORDER BY reading, series_id, pos) AS k, count(*) OVER () AS n
  FROM cur WHERE reading IS NOT NULL) WHERE k = (n + 1) // 2
"""

SERIES_TOP_READINGS_SQL = _CUR + """
SELECT series_id, rank::INT AS rank, reading, pos FROM (
  SELECT series_id, reading, pos, row_number() OVER (PARTITION BY series_id ORDER BY reading DESC, pos) AS rank
  FROM cur WHERE reading IS NOT NULL AND NOT isnan(reading)) WHERE rank <= 10
"""

SERIES_VALUE_RANKS_SQL = _CUR + """
SELECT series_id, pos, reading, n_smaller::BIGINT AS n_smaller,
       CASE WHEN m = 1 THEN 0.0 ELSE n_smaller / (m - 1) END AS pct_rank
FROM (SELECT series_id, pos, reading, rank() OVER (PARTITION BY series_id ORDER BY reading) - 1 AS n_smaller,
             count(*) OVER (PARTITION BY series_id) AS m FROM cur WHERE reading IS NOT NULL)
"""

SERIES_MOVING_SUMS_SQL = _CUR + """
SELECT series_id, pos, idx,
       (sum(coalesce(units, 0)) OVER (PARTITION BY series_id ORDER BY pos ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::BIGINT
         AS moving_sum
FROM d
"""

SERIES_RANGE_SUMS_SQL = _CUR + """,
q AS (SELECT *, (k IS NOT NULL AND k_end IS NOT NULL AND k >= 0 AND k_end >= k) AS ok
      FROM rank_requests WHERE kind = 'range')
SELECT q.request_id, CASE WHEN q.ok THEN count(d.idx) END::BIGINT AS n_points,
       CASE WHEN q.ok THEN coalesce(sum(d.units), 0) END::BIGINT AS units_sum,
       CASE WHEN q.ok THEN 'ok' ELSE 'invalid' END AS status
FROM q LEFT JOIN d ON d.series_id = q.series_id AND q.ok AND d.idx >= q.k AND d.idx < q.k_end
GROUP BY q.request_id, q.ok
"""

SERIES_SLICE_SQL = _CUR + """
SELECT q.request_id, d.idx - q.k AS idx, d.pos, d.reading
FROM rank_requests q JOIN d ON d.series_id = q.series_id AND d.idx >= q.k AND d.idx < q.k_end
WHERE q.kind = 'range' AND q.k IS NOT NULL AND q.k_end IS NOT NULL AND q.k >= 0 AND q.k_end >= q.k
"""

SERIES_VALUE_AT_SQL = _CUR + """
SELECT q.request_id, q.series_id, q.k, d.pos, d.reading,
       CASE WHEN d.pos IS NOT NULL THEN 'ok' ELSE 'invalid' END AS status
FROM rank_requests q LEFT JOIN d ON d.series_id = q.series_id AND d.idx = q.k
WHERE q.kind = 'at'
"""

KTH_SMALLEST_ANSWERS_SQL = _CUR + """
SELECT q.request_id, q.series_id, q.k, r.reading, CASE WHEN r.pos IS NOT NULL THEN 'ok' ELSE 'invalid' END AS status
FROM rank_requests q LEFT JOIN r ON r.series_id = q.series_id AND r.rank + 1 = q.k
WHERE q.kind = 'kth'
"""

SERIES_COMPACT_VALID_SQL = _CUR + """
SELECT series_id, (row_number() OVER (PARTITION BY series_id ORDER BY pos) - 1)::BIGINT AS idx, pos, reading
FROM cur WHERE reading IS NOT NULL AND isfinite(reading)
"""

SERIES_PIVOT_PARTITION_SQL = _CUR + """,
p AS (SELECT series_id, reading AS "pivot" FROM r WHERE rank + 1 = (m + 1) // 2),
s AS (SELECT c.series_id, c.pos, c.reading, p."pivot",
             CASE WHEN c.reading < p."pivot" THEN -1 WHEN c.reading = p."pivot" THEN 0 ELSE 1 END AS side
      FROM cur c JOIN p USING (series_id) WHERE c.reading IS NOT NULL)
SELECT series_id, side::INT AS side, (row_number() OVER (PARTITION BY series_id, side ORDER BY pos) - 1)::BIGINT AS idx,
       pos, reading, "pivot" FROM s
"""

SERIES_COUNT_BELOW_SQL = _CUR + """
SELECT series_id, count(reading)::BIGINT AS n_valid, count(*) FILTER (WHERE reading < 0.0)::BIGINT AS n_below
FROM cur GROUP BY 1
"""

SERIES_PAIR_SUMS_SQL = _CUR + """
SELECT series_id, idx // 2 AS idx, sum(units)::BIGINT AS units_sum FROM d GROUP BY 1, 2
"""

SERIES_PAIR_SUM_PYRAMID_SQL = _CUR + """,
n AS (SELECT series_id, count(*) AS n FROM d GROUP BY 1)
SELECT d.series_id, l.lv::INT AS level, d.idx // (2 ** l.lv)::BIGINT AS idx, sum(coalesce(d.units, 0))::BIGINT AS value
FROM d JOIN n USING (series_id), range(0, 63) l(lv)
WHERE l.lv = 0 OR n.n > 2 ** (l.lv - 1)
GROUP BY 1, 2, 3
"""

PROBE_COUNT_SMALLER_SQL = _CUR + """
SELECT q.request_id, q.series_id, q.probe,
       CASE WHEN q.probe IS NULL THEN NULL ELSE count(c.reading) END::BIGINT AS n_smaller,
       CASE WHEN q.probe IS NULL THEN 'invalid' ELSE 'ok' END AS status
FROM rank_requests q LEFT JOIN cur c ON c.series_id = q.series_id AND c.reading < q.probe
WHERE q.kind = 'below' GROUP BY q.request_id, q.series_id, q.probe
"""

MERGE_SORTED_SOURCES_SQL = _CUR + """
SELECT series_id, (row_number() OVER (PARTITION BY series_id ORDER BY reading, side, pos) - 1)::BIGINT AS rank,
       reading, side, pos
FROM (SELECT series_id, reading, pos, CASE WHEN lower(trim(source)) = 'device' THEN 0 ELSE 1 END AS side
      FROM cur WHERE reading IS NOT NULL)
"""

SERIES_GAPS_SQL = """
WITH p AS (SELECT DISTINCT series_id, pos FROM series_points),
q AS (SELECT series_id, pos, lead(pos) OVER (PARTITION BY series_id ORDER BY pos) AS nxt FROM p)
SELECT series_id, pos AS after_pos, nxt AS before_pos, nxt - pos - 1 AS missing FROM q WHERE nxt - pos > 1
"""

SERIES_TREND_FIT_SQL = _CUR + """
SELECT series_id, count(*)::BIGINT AS n,
       CASE WHEN count(*) = 1 THEN 0.0 ELSE regr_slope(reading, idx) END AS slope,
       CASE WHEN count(*) = 1 THEN avg(reading) ELSE regr_intercept(reading, idx) END AS intercept
FROM d WHERE reading IS NOT NULL AND isfinite(reading) GROUP BY 1
"""

ALL_READINGS_SORTED_SQL = _CUR + """
SELECT series_id, pos, (row_number() OVER (ORDER BY reading, series_id, pos) - 1)::BIGINT AS rank, reading
FROM cur WHERE reading IS NOT NULL
"""

ALL_READINGS_DISTINCT_SQL = _CUR + """
SELECT (row_number() OVER (ORDER BY v) - 1)::BIGINT AS rank, v AS reading, n_copies::BIGINT AS n_copies
FROM (SELECT CASE WHEN reading = 0 THEN 0.0 ELSE reading END AS v, count(*) AS n_copies
      FROM cur WHERE reading IS NOT NULL GROUP BY 1)
"""

SERIES_RANK_WINDOW_SUMS_SQL = _CUR + """,
q AS (SELECT *, k IS NOT NULL AND k_end IS NOT NULL AND k >= 0 AND k_end >= k AS ok FROM rank_requests WHERE kind = 'range')
SELECT request_id, q.series_id, CASE WHEN any_value(ok) THEN count(r.pos) END AS n_points,
       CASE WHEN any_value(ok) THEN coalesce(sum(r.units), 0)::BIGINT END AS units_sum, CASE WHEN any_value(ok) THEN 'ok' ELSE 'invalid' END AS status
FROM q LEFT JOIN r ON q.series_id = r.series_id AND ok AND r.rank >= k AND r.rank < k_end GROUP BY 1, 2
"""
