"""Ordered scans without funnelling a table or a hot group through one task.

``ordered_scan`` gives every row its dense 0-based position and inclusive running
totals inside its group, in a stated order. It is the two-level scan of Blelloch
(*Prefix Sums and Their Applications*, 1990) expressed with DataFrame operators:

1. range-partition the rows on the full sort key (group columns, then order columns),
   keep each row's partition as its bucket, and write that once to the shared checkpoint
   folder, so that all later steps see the same buckets;
2. run a window inside each (bucket, group) and aggregate per (bucket, group);
3. add what each group held in earlier buckets. Only the first group of a bucket can
   continue from earlier ones, so that table has fewer rows than there are buckets
   and is broadcast safely.

One hot group, or one hot value of the order key, spans as many buckets as its size
needs. Spark merges small partitions, so a small table is one bucket on the same path.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

BUCKET = "_scan_bucket"


def in_buckets(df: DataFrame, keys: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Add ``_scan_bucket``: consecutive ranges of ``keys``, ascending with nulls first.

    ``buckets`` sets their number; by default it follows the session's shuffle partitions
    and the data's size. The result is written to the checkpoint folder.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(buckets, *keys) if buckets else df.repartitionByRange(*keys)
    return ranged.withColumn(BUCKET, F.spark_partition_id()).checkpoint()


def ordered_scan(
    df: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    sums: Mapping[str, str] | None = None,
    index: str | None = "idx",
    buckets: int | None = None,
) -> DataFrame:
    """Dense 0-based ``index`` and inclusive running ``sums`` per ``partition_by`` group.

    ``order_by`` must make rows unique within a group (append a tiebreaker); it is
    ascending with nulls first, so callers wanting nulls last pass a flag column first.
    Null group values form a group. ``sums`` maps output names to the columns summed;
    nulls add nothing and a total is never null.
    """
    sums = dict(sums or {})
    order_by, partition_by = list(order_by), list(partition_by)
    keyed = in_buckets(df, partition_by + order_by, buckets)
    group = [BUCKET, *partition_by]
    w = Window.partitionBy(*group).orderBy(*order_by)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = keyed
    if index:
        local = local.withColumn("_scan_local", (F.row_number().over(w) - 1).cast("long"))
    for name, col in sums.items():
        local = local.withColumn(f"_scan_{name}", F.coalesce(F.sum(col).over(run), F.lit(0)))

    stats = keyed.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_scan_n"),
        *[F.coalesce(F.sum(col), F.lit(0)).alias(f"_scan_s_{name}") for name, col in sums.items()],
    )
    before = Window.partitionBy(*partition_by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    renamed = [f"_scan_g{i}" for i in range(len(group))]
    offsets = stats.select(
        *[F.col(g).alias(r) for g, r in zip(group, renamed)],
        F.coalesce(F.sum("_scan_n").over(before), F.lit(0)).alias("_scan_off_n"),
        *[F.coalesce(F.sum(f"_scan_s_{name}").over(before), F.lit(0)).alias(f"_scan_off_{name}") for name in sums],
    ).where(F.col("_scan_off_n") > 0)
    # Joined by the bucket alone, a whole number, the broadcast table takes far less of the driver's and the tasks' memory.
    out = local.join(F.broadcast(offsets), F.col(BUCKET) == F.col(renamed[0]), "left")
    same = F.lit(True)
    for g, r in zip(partition_by, renamed[1:]):
        same = same & F.col(g).eqNullSafe(F.col(r))
    if index:
        out = out.withColumn(index, F.col("_scan_local") + F.coalesce(F.when(same, F.col("_scan_off_n")), F.lit(0)))
    for name in sums:
        out = out.withColumn(name, F.col(f"_scan_{name}") + F.coalesce(F.when(same, F.col(f"_scan_off_{name}")), F.lit(0)))
    return out.drop(*[c for c in out.columns if c.startswith("_scan_")])


def with_index(df: DataFrame, order_by: Sequence[str], partition_by: Sequence[str] = (), index: str = "idx",
               buckets: int | None = None) -> DataFrame:
    """Dense 0-based positions in ``order_by`` order (per group when ``partition_by`` is given)."""
    return ordered_scan(df, order_by, partition_by, None, index, buckets)


def prefix_sum(df: DataFrame, value: str, order_by: Sequence[str], partition_by: Sequence[str] = (),
               total: str = "total", index: str | None = None, buckets: int | None = None) -> DataFrame:
    """Inclusive running total of ``value``: ``total[i] = x[0] + ... + x[i]``, one row per input row."""
    return ordered_scan(df, order_by, partition_by, {total: value}, index, buckets)
