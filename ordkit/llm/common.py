"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordkit.session import ensure_checkpoint_dir

#: Largest side, in rows, that a join broadcasts; rows are a few columns wide (under 100 bytes each).
BROADCAST_ROWS = 100_000
#: A key with more than one ``HOT``-th of all rows is joined by broadcast. Fewer than ``HOT`` keys can be.
HOT = 10_000


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder and read it back from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a materialised, narrow table for broadcast if it has at most ``rows`` rows; else leave the join to Spark."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def join_by_share(rows: DataFrame, values: DataFrame, on: list[str], count: str) -> DataFrame:
    """Inner join of ``rows`` with ``values``, which has one row per key and in ``count`` how many rows have that key.

    Rows with a very common key stay where they are; the others are shuffled, so that no task gets more than a small
    share. Both sides are read twice and should be materialised. Keys are not null.
    """
    share = (values.agg(F.sum(count)).first()[0] or 0) / HOT
    common = F.broadcast(values.where(F.col(count) > share))
    others = rows.join(common.select(*on), on, "left_anti").join(values.where(F.col(count) <= share), on)
    return rows.join(common, on).unionByName(others)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``, which may be any path that Spark reads."""
    return spark.read.parquet(f"{root}/{name}.parquet")
