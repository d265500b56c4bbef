"""Mixing sources to target weights by capped water-filling.

Each source gets a share of the word budget in proportion to its weight, but at most
``max_epochs`` times its own size. What a capped source cannot take is shared among the
others by weight, until no source is above its cap. A source is then read a whole number of
times, and once more for a seeded random part of its documents.

Everything runs on DataFrame functions. Tables with one row per source are small by nature
(somebody sets their weights); documents are only scanned, never gathered by source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordkit.llm.common import broadcast_if_small, materialise, read_table

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Slices of a source's random order; only the slice in which its fractional repetition ends is sorted.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, max_epochs: float = 3.0, budget: Column | None = None) -> DataFrame:
    """Add ``target`` to a table with one row per source: ``source``, ``source_size``, ``weight``.

    ``budget`` is an aggregate over the sources and defaults to the sum of their sizes. Ordered by
    the level at which each source reaches its cap, the common level follows from running sums:
    it is the first at which the uncapped sources can take what the capped ones leave. If all
    sources are capped, the mix stays below the budget. Sources without size or weight get 0.
    """
    cap = F.lit(float(max_epochs)) * F.col("source_size")
    usable = sources.where((F.col("source_size") > 0) & (F.col("weight") > 0))
    by_level = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    level = (
        usable.select("source", "weight", cap.alias("_cap"), (cap / F.col("weight")).alias("_full_at"))
        .withColumn("_capped", F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        .withColumn("_open", F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .crossJoin(F.broadcast(sources.agg((F.sum("source_size") if budget is None else budget).alias("_budget"))))
        .withColumn("_level", (F.col("_budget") - F.col("_capped")) / F.col("_open"))
        .where(F.col("_level") <= F.col("_full_at"))
        .agg(F.max("_level").alias("_level"))  # the first; later ones are lower
    )
    share = F.least(cap, F.coalesce(F.col("_level") * F.col("weight"), cap))
    usable_here = (F.col("source_size") > 0) & (F.col("weight") > 0)
    return (
        sources.crossJoin(F.broadcast(level))
        .withColumn("target", F.when(usable_here, share).otherwise(F.lit(0.0)))
        .drop("_level")
    )


def cycling_weights(sources: DataFrame, period: int = 3) -> DataFrame:
    """Add ``weight`` 1, 2, .. ``period``, repeating, to sources in code point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.withColumn("weight", ((F.row_number().over(order) - 1) % period + 1).cast("double"))


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights=cycling_weights,
    max_epochs: float = 3.0,
    seed: int = 17,
    source: str = "source",
    key: tuple[str, ...] = ("doc_id", "text"),
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``repeats`` to every row of ``docs``.

    ``weights`` takes the table (``source``, ``source_size``) and adds ``weight``. ``repeats`` says how
    often the mix reads the row: the whole part of target / size, and one more for the rows that come
    first in the source's seeded random order. A source's words differ from its target by half of one
    document at most (rows with the same ``key`` are chosen together). The same rows, seed and weights
    give the same mix, however the rows are stored. Null sources are one source; empty texts have size 0.
    Columns of ``docs`` named like the added ones are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "repeats")
    draw = F.xxhash64(F.lit(seed), *key)
    sized = docs.withColumn("size", size).withColumn("_draw", draw)
    slice_of = F.shiftrightunsigned("_draw", 65 - SLICES.bit_length())
    small = materialise(sized.select(F.col(source).alias("source"), "size", "_draw", slice_of.alias("_slice")))

    slice_sizes = materialise(small.groupBy("source", "_slice").agg(F.sum("size").alias("_size")))
    sources = water_fill(weights(slice_sizes.groupBy("source").agg(F.sum("_size").alias("source_size"))), max_epochs)
    sources = sources.withColumn(
        "_whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).withColumn("_part", F.col("target") - F.col("_whole") * F.col("source_size"))
    sources = materialise(sources)
    named = broadcast_if_small(sources).withColumnRenamed("source", "_source")
    same_source = F.col("source").eqNullSafe(F.col("_source"))

    # The slice in which the running total of a source passes its fractional part, and the total before it.
    upto = Window.partitionBy("source").orderBy("_slice")
    last = (
        slice_sizes.withColumn("_before", F.sum("_size").over(upto) - F.col("_size"))
        .join(named.select("_source", "_part"), same_source)
        .where((F.col("_before") < F.col("_part")) & (F.col("_part") <= F.col("_before") + F.col("_size")))
        .select(F.col("source").alias("_source"), F.col("_slice").alias("_last"), F.col("_part") - F.col("_before"))
        .toDF("_source", "_last", "_left")
    )
    last = materialise(last)
    running = Window.partitionBy("source").orderBy("_draw")
    cut = (
        small.join(broadcast_if_small(last), same_source & (F.col("_slice") == F.col("_last")))
        .withColumn("_middle", F.sum("size").over(running) - F.col("size") / 2)
        .where(F.col("_middle") <= F.col("_left"))
        .groupBy("source").agg(F.max("_draw").alias("_cut"))
    )
    plan = materialise(
        named.join(last.withColumnRenamed("_source", "_in"), F.col("_source").eqNullSafe(F.col("_in")), "left")
        .join(cut, same_source, "left")
        .select("_source", "source_size", "target", "_whole", "_last", "_cut")
    )
    in_last = (slice_of == F.col("_last")) & (F.col("_draw") <= F.col("_cut"))
    extra = F.coalesce((slice_of < F.col("_last")) | in_last, F.lit(False))
    return (
        sized.join(broadcast_if_small(plan), F.col(source).eqNullSafe(F.col("_source")), "left")
        .withColumn("repeats", (F.col("_whole") + extra.cast("int")).cast("int"))
        .drop("_draw", "_source", "_whole", "_last", "_cut")
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How often a mix with source weights 1, 2, 3, repeating, reads each document, in words."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(docs, word_count(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "repeats")
