"""Operators over indexed sequences: tables of ``(group..., idx, value)`` with dense 0-based ``idx``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scan import ordered_scan


def sequence_length(seq: DataFrame, by: Sequence[str] = (), idx: str = "idx", name: str = "n") -> DataFrame:
    """Length of each sequence as largest index + 1; an empty sequence has length 0."""
    if by:
        return seq.groupBy(*by).agg((F.max(idx) + 1).cast("long").alias(name))
    return seq.agg(F.coalesce(F.max(idx) + 1, F.lit(0)).cast("long").alias(name))


def count_where(seq: DataFrame, predicate: Column, by: Sequence[str] = (), name: str = "n") -> DataFrame:
    """Number of rows matching ``predicate``; with ``value < x`` it is the rank of ``x``."""
    agg = F.count_if(predicate).cast("long").alias(name)
    return seq.groupBy(*by).agg(agg) if by else seq.agg(agg)


def slice_sequence(seq: DataFrame, start: int, stop: int, idx: str = "idx") -> DataFrame:
    """Rows with ``start <= idx < stop``, rebased so the first kept index is 0."""
    kept = seq.where((F.col(idx) >= start) & (F.col(idx) < stop))
    return kept.withColumn(idx, F.col(idx) - F.lit(start))


def value_at(seq: DataFrame, positions: Sequence[int] | DataFrame, by: Sequence[str] = (), idx: str = "idx") -> DataFrame:
    """Rows found at the given positions: a literal list, or a table of ``(by..., idx)`` lookups."""
    if isinstance(positions, DataFrame):
        return seq.join(positions.select(*by, idx).distinct(), on=[*by, idx], how="left_semi")
    return seq.where(F.col(idx).isin([int(p) for p in positions]))


def compact(seq: DataFrame, predicate: Column, by: Sequence[str] = (), idx: str = "idx",
            order_by: Sequence[str] | None = None) -> DataFrame:
    """Stable filter: survivors keep their order and are renumbered densely from 0."""
    order = list(order_by) if order_by else [idx]
    kept = seq.where(predicate)
    if not order_by:
        kept = kept.withColumnRenamed(idx, "_old_idx")
        order = ["_old_idx"]
    out = ordered_scan(kept, order, by, index=idx)
    return out.drop("_old_idx") if not order_by else out


def pivot_partition(seq: DataFrame, pivot: Column, value: str = "value", by: Sequence[str] = (),
                    order_by: Sequence[str] = ("idx",), idx: str = "idx", side: str = "side") -> DataFrame:
    """Stable three-way split by ``pivot``: ``side`` is -1, 0 or 1, each side renumbered in order.

    Comparisons follow Spark's numeric order: NaN equals NaN and lies above +infinity,
    and -0.0 equals 0.0. Rows with a null value are left out.
    """
    v = F.col(value)
    tagged = seq.where(v.isNotNull()).withColumn(
        side, F.when(v < pivot, F.lit(-1)).when(v == pivot, F.lit(0)).otherwise(F.lit(1))
    )
    order = list(order_by)
    renamed = tagged
    if idx in order:
        renamed = tagged.withColumnRenamed(idx, "_old_idx")
        order = ["_old_idx" if c == idx else c for c in order]
    out = ordered_scan(renamed, order, [*by, side], index=idx)
    return out.drop("_old_idx")


def pair_sums(seq: DataFrame, value: str = "value", by: Sequence[str] = (), idx: str = "idx",
              name: str | None = None) -> DataFrame:
    """Sum of positions 2i and 2i+1 into position i; an odd last value stands alone.

    Nulls add nothing; a pair whose values are all null sums to null.
    """
    return (
        seq.groupBy(*by, F.floor(F.col(idx) / 2).cast("long").alias(idx))
        .agg(F.sum(value).alias(name or value))
    )


def concat_sequences(*seqs: DataFrame, by: Sequence[str] = (), idx: str = "idx") -> DataFrame:
    """Append sequences in argument order, shifting each by the total length before it.

    The lengths table has one row per (group, part), so it is tiny next to the data.
    """
    if not seqs:
        raise ValueError("concat_sequences needs at least one sequence")
    tagged = None
    for part, seq in enumerate(seqs):
        t = seq.withColumn("_part", F.lit(part))
        tagged = t if tagged is None else tagged.unionByName(t)
    lengths = tagged.groupBy(*by, "_part").agg((F.max(idx) + 1).alias("_len"))
    from pyspark.sql import Window

    w = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = lengths.select(*by, "_part", F.coalesce(F.sum("_len").over(w), F.lit(0)).alias("_shift"))
    # Without groups there is one offset per argument.
    out = tagged.join(offsets if by else F.broadcast(offsets), on=[*by, "_part"], how="inner")
    return out.withColumn(idx, F.col(idx) + F.col("_shift")).drop("_part", "_shift")
