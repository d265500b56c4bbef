"""Keyed Parquet tables kept current by numbered batches.

A batch appends only the rows that it changes, under ``<path>/batch=<number>``, and a reader takes each key's
row from its latest batch. A batch is computed from earlier batches alone, so one that runs again after a
failure appends equal rows and changes nothing. Nothing is overwritten or removed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Add the rows that the batch changes."""
    rows.write.mode("append").parquet(f"{path}/batch={batch}")


def _rows(spark: SparkSession, path: str, *schema: str) -> DataFrame:
    full = ", ".join([*schema, "batch bigint"])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def next_batch(spark: SparkSession, path: str) -> int:
    """The number after the latest batch; 1 for a new table."""
    return (_rows(spark, path).agg(F.max("batch")).first()[0] or 0) + 1


def read_latest(spark: SparkSession, path: str, schema: str, keys: Sequence[str], until: int | None = None,
                only: DataFrame | None = None) -> DataFrame:
    """The current row of each key, after batch ``until`` (default: all), for the key values in ``only`` (default: all)."""
    rows = _rows(spark, path, schema)
    columns = [c for c in rows.columns if c != "batch"]
    if until is not None:
        rows = rows.where(F.col("batch") <= until)
    if only is not None:
        wanted = only.select(*[F.col(c).alias(f"_only_{c}") for c in only.columns]).distinct()
        same = [F.col(c).eqNullSafe(F.col(f"_only_{c}")) for c in only.columns]
        rows = rows.join(wanted, same, "left_semi")
    rest = F.struct(*[c for c in columns if c not in keys])
    latest = rows.groupBy(*keys).agg(F.max_by(rest, "batch").alias("_row"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in columns])
