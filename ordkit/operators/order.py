"""Sorting, merging and exact selection on sequences, all on top of the ordered scan.

Values compare as numbers: -0.0 equals 0.0, NaN equals NaN and lies above +infinity.
Null values are left out of sorts, merges and selections.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import number_key
from .scan import ordered_scan

KEY = "_order_key"
#: Most values that a selection sorts at the end.
BAND_ROWS = 200_000


def _key(df: DataFrame, value: str):
    """Sort key of a value column: floats get -0.0 and NaN folded, other types stay as they are."""
    dt = df.schema[value].dataType.typeName()
    return number_key(value) if dt in ("double", "float") else F.col(value)


def sort_sequence(seq: DataFrame, value: str = "value", by: Sequence[str] = (), idx: str = "idx",
                  rank: str = "rank", source_idx: str | None = "source_idx",
                  buckets: int | None = None) -> DataFrame:
    """Stable ascending sort keeping duplicates: ``rank`` is the 0-based sorted position.

    Ties keep their original order (``idx``); the original index is kept as ``source_idx``.
    """
    keyed = seq.where(F.col(value).isNotNull()).withColumn(KEY, _key(seq, value))
    out = ordered_scan(keyed, [KEY, idx], by, index="_rank", buckets=buckets).drop(KEY)
    if source_idx and source_idx != idx:
        out = out.withColumnRenamed(idx, source_idx)
    return out.withColumnRenamed("_rank", rank)


def sort_distinct(seq: DataFrame, value: str = "value", by: Sequence[str] = (), rank: str = "rank",
                  copies: str | None = "n_copies", buckets: int | None = None) -> DataFrame:
    """Distinct values ascending with dense 0-based ranks and, optionally, their copy counts."""
    distinct = (
        seq.where(F.col(value).isNotNull())
        .groupBy(*by, _key(seq, value).alias(value))
        .agg(F.count(F.lit(1)).alias(copies or "_copies"))
    )
    out = ordered_scan(distinct, [value], by, index=rank, buckets=buckets)
    return out if copies else out.drop("_copies")


def merge_sorted(left: DataFrame, right: DataFrame, value: str = "value", by: Sequence[str] = (),
                 idx: str = "idx", rank: str = "rank", side: str = "side",
                 buckets: int | None = None) -> DataFrame:
    """Merge two sorted runs into one stable run.

    A row's rank is its own position in its run plus the number of rows of the other run
    that come before it: ties go to the left run first, then by original position.
    """
    both = left.withColumn(side, F.lit(0)).unionByName(right.withColumn(side, F.lit(1)))
    keyed = both.where(F.col(value).isNotNull()).withColumn(KEY, _key(both, value))
    return ordered_scan(keyed, [KEY, side, idx], by, index=rank, buckets=buckets).drop(KEY)


def count_smaller(probes: DataFrame, seq: DataFrame, probe: str = "probe", value: str = "value",
                  by: Sequence[str] = (), probe_id: str = "probe_id", name: str = "n_smaller",
                  buckets: int | None = None) -> DataFrame:
    """For each probe, the number of non-null values of ``seq`` strictly below it (its lower bound).

    Equal values are counted first, so that a common one is a single row. Probes and values are
    merged into one order, probes before equal values, and a running count of values is
    read at each probe: no theta join is needed.
    """
    counts = seq.where(F.col(value).isNotNull()).groupBy(*by, _key(seq, value).alias(KEY)).agg(F.count(F.lit(1)).alias("_one"))
    vals = counts.select(*by, KEY, F.lit(1).alias("_tag"), F.lit(None).cast("long").alias("_pid"), "_one")
    prb = probes.where(F.col(probe).isNotNull()).select(
        *by, _key(probes, probe).alias(KEY), F.lit(0).alias("_tag"), F.col(probe_id).cast("long").alias("_pid"),
        F.lit(0).cast("long").alias("_one"),
    )
    scanned = ordered_scan(vals.unionByName(prb), [KEY, "_tag", "_pid"], by, {"_seen": "_one"},
                           index=None, buckets=buckets)
    return scanned.where(F.col("_tag") == 0).select(
        *by, F.col("_pid").alias(probe_id), F.col("_seen").cast("long").alias(name)
    )


def select_kth(seq: DataFrame, k: int, value: str = "value", band_rows: int = BAND_ROWS) -> DataFrame:
    """Exact k-th smallest non-null value (1-based, duplicates counting) as a one-row DataFrame.

    ``value`` holds numbers, dates or times. Approximate quantiles give two pivots close to rank k, and exact
    counts tell on which side of them, or between them, that rank lies. This narrows the values by a factor of some hundreds,
    and is repeated until at most ``band_rows`` are left to be sorted. No rows are shuffled or written, but ``seq`` is
    read in each pass.
    """
    band, key = seq.where(F.col(value).isNotNull()).select(_key(seq, value).alias(KEY)), F.col(KEY)
    steps, before = 1000, None
    cuts = F.percentile_approx(key, [i / steps for i in range(steps + 1)], 10 * steps)
    n = band.count()
    if not 1 <= k <= n:
        raise ValueError(f"k must lie in 1..{n}, got {k}")
    while n > band_rows and n != before:  # longs that differ only beyond the precision of a double may not be narrowed
        found, at = band.agg(cuts).first()[0], int((k - 1) / n * steps)
        low, high = (F.lit(v).cast(band.schema[KEY].dataType) for v in (found[max(at - 1, 0)], found[min(at + 2, steps)]))
        ends = band.agg(*[F.count_if(c) for c in (key < low, key <= low, key < high, key <= high)]).first()
        part = next((i for i, end in enumerate(ends) if k <= end), 4)
        if part in (1, 3):
            return seq.sparkSession.range(1).select((low if part == 1 else high).alias(value))
        band = band.where({0: key < low, 2: (key > low) & (key < high), 4: key > high}[part])
        k, before, n = k - (ends[part - 1] if part else 0), n, (*ends, n)[part] - (ends[part - 1] if part else 0)
    return band.orderBy(KEY).offset(k - 1).limit(1).select(key.alias(value))
