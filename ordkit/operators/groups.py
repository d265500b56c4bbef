"""Statistics of many ordered groups at once, however large one of them is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import number_key
from .scan import ordered_scan, with_index

#: Keys over which a join deals the rows of one group.
SHARES = 64
#: Positions are read in hexadecimal digits when pairs are counted.
DIGITS = range(16)


def join_group_values(rows: DataFrame, values: DataFrame, by: Sequence[str], spread: str) -> DataFrame:
    """Join ``values``, one row per group, to the rows, whose groups are dealt over ``SHARES`` keys by ``spread``.

    The repeated values are merged, not broadcast: with many groups they are far larger than ``values``, which Spark
    would judge them by.
    """
    repeated = values.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    share = F.pmod(F.xxhash64(spread), F.lit(SHARES)).cast("int")
    return rows.withColumn("_share", share).join(repeated.hint("merge"), on=[*by, "_share"]).drop("_share")


def lower_medians(rows: DataFrame, value: str, by: Sequence[str], name: str = "median") -> DataFrame:
    """The exact ``ceil(m / 2)``-th smallest of the ``m`` non-null values of each group, duplicates counting.

    Equal values are counted first, so that the scan has one row for each distinct value.
    """
    rows = rows.where(F.col(value).isNotNull())
    counts = rows.groupBy(*by, number_key(value).alias(name)).agg(F.count(F.lit(1)).alias("_copies"))
    upto = ordered_scan(counts, [name], by, {"_upto": "_copies"}, index=None)
    totals = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_m"))
    half = join_group_values(upto, totals, by, name).where(F.col("_upto") * 2 >= F.col("_m"))
    return half.groupBy(*by).agg(F.min(name).alias(name))


def ordered_pairs(seq: DataFrame, value: str, by: Sequence[str], idx: str = "idx") -> DataFrame:
    """For each group, over all pairs of its rows: how often ``value`` rises, falls or ties from the smaller ``idx`` to the larger.

    Gives the group columns, ``n``, ``n_rising``, ``n_falling`` and ``n_tied``. ``idx`` must be unique within a group; null values
    are left out. No pairs are formed: the dense positions of two rows differ first in one hexadecimal digit. For
    each digit, rows that agree in all higher ones are scanned in the order of their values, which tells how many
    smaller values stand at earlier and at later positions. That is one scan over n log n rows for all digits and groups.
    """
    rows = with_index(seq.where(F.col(value).isNotNull()).select(*by, idx, number_key(value).alias("_key")), [idx], by, "_at")
    sizes = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    levels = F.sequence(F.lit(0), F.length(F.hex(F.col("n") - 1)) - 1)
    dealt = join_group_values(rows, sizes, by, "_at").withColumn("_level", F.explode(levels))
    digit = F.expr("shiftright(_at, 4 * _level) & 15")
    block = [*by, "_level", F.expr("shiftright(_at, 4 * _level + 4)").alias("_block")]
    counts = dealt.groupBy(*block, "_key").agg(*[F.count_if(digit == d).alias(f"_n{d}") for d in DIGITS])
    upto = ordered_scan(counts, ["_key"], [*by, "_level", "_block"], {f"_upto{d}": f"_n{d}" for d in DIGITS}, index=None)
    smaller = [F.col(f"_upto{d}") - F.col(f"_n{d}") for d in DIGITS]
    rising = sum(F.col(f"_n{d}") * sum(smaller[:d]) for d in DIGITS[1:])
    falling = sum(F.col(f"_n{d}") * sum(smaller[d + 1:]) for d in DIGITS[:-1])
    found = upto.groupBy(*by).agg(F.sum(rising).alias("n_rising"), F.sum(falling).alias("n_falling"))
    return sizes.join(found, on=list(by)).withColumn("n_tied", F.expr("n * (n - 1) div 2") - F.col("n_rising") - F.col("n_falling"))
