"""Batch jobs that write their results: the query plus its quarantine and checks.

Each ``run_*`` function takes the folder of input tables and an output folder, writes
one Parquet table per result under it (failing if a result folder already exists), and
returns the written paths.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import curate, matrices, monitoring, text, tiles
from ..sources.batches import append_batch, next_batch, read_latest
from ..sources.tables import read_table

PRODUCTS_SCHEMA = "request_id bigint, i bigint, j bigint, value double"


def _out(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}"


def run_validate_matrix_cells(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Canonical cells (one summed value per cell) and the quarantined entries with reasons."""
    paths = {"cells": _out(out, "canonical_cells"), "quarantine": _out(out, "rejected_entries")}
    matrices.validate_matrix_cells(spark, root).write.parquet(paths["cells"])
    matrices.rejected_cell_entries(spark, root).write.parquet(paths["quarantine"])
    return paths


def run_load_text_sequences(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Parsed sequences partitioned by file, and the quarantine of rejected lines."""
    paths = {"sequences": _out(out, "sequences"), "quarantine": _out(out, "rejected_lines")}
    text.load_text_sequences(spark, root).write.partitionBy("file_id").parquet(paths["sequences"])
    text.sequence_rejects(text.file_lines(spark, root, "sequence")).write.parquet(paths["quarantine"])
    return paths


def run_load_text_matrices(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Cells of accepted matrix files, and every bad line of the rejected ones."""
    paths = {"cells": _out(out, "matrix_cells"), "quarantine": _out(out, "rejected_lines")}
    text.load_text_matrices(spark, root).write.parquet(paths["cells"])
    shapes = read_table(spark, root, "matrices").select("matrix_id", "n_rows", "n_cols")
    bad = text.classify_matrix_lines(text.file_lines(spark, root, "matrix"), shapes).where(F.col("reason").isNotNull())
    bad.select("file_id", "line_no", "kind", "reason", "text").write.parquet(paths["quarantine"])
    return paths


def run_file_running_totals(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Running totals per integer file, checked against a recount before they are written,
    and the quarantine of rejected lines."""
    totals = text.file_running_totals(spark, root)
    broken = text.check_running_totals(totals)
    if broken:
        raise ValueError(f"{broken} running totals disagree with the recount")
    paths = {"totals": _out(out, "file_running_totals"), "quarantine": _out(out, "rejected_lines")}
    totals.write.partitionBy("file_id").parquet(paths["totals"])
    lines = text.file_lines(spark, root, "sequence").where(F.col("value_kind") == "int")
    text.sequence_rejects(lines).write.parquet(paths["quarantine"])
    return paths


def run_series_outlier_quarantine(spark: SparkSession, root: str, out: str, limit: float = 5.0) -> dict[str, str]:
    """The outliers of each series, and its other finite readings as the cleaned series."""
    judged = monitoring.judged_readings(spark, root, limit).checkpoint()
    paths = {"quarantine": _out(out, "outliers"), "cleaned": _out(out, "cleaned_series")}
    judged.where("outlier").drop("outlier").write.parquet(paths["quarantine"])
    judged.where("not outlier").select("series_id", "pos", "reading").write.parquet(paths["cleaned"])
    return paths


def run_tiled_matrix_refresh(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """The refreshed matrices, and the deliveries and entries that were left out."""
    deliveries = tiles.judged_deliveries(spark, root).checkpoint()
    paths = {"matrices": _out(out, "tiled_matrices"), "deliveries": _out(out, "unused_deliveries"), "entries": _out(out, "rejected_entries")}
    tiles.refresh_tiles(matrices.assemble_tiled_matrices(spark, root), deliveries).write.parquet(paths["matrices"])
    deliveries.where("reason is not null").write.parquet(paths["deliveries"])
    tiles.delivered_entries(deliveries).where("rejected").drop("rejected").write.parquet(paths["entries"])
    return paths


def run_matrix_request_products(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Product cells per request, and every request that could not run with its reason."""
    paths = {"products": _out(out, "products"), "rejected": _out(out, "rejected_requests")}
    checks = matrices.request_checks(spark, root)
    products = checks.where(F.col("op").isin("multiply", "strassen"))
    products.where(F.col("status") != "ok").select("request_id", "op", "status").write.parquet(paths["rejected"])
    matrices.matrix_request_products(spark, root).write.partitionBy("request_id").parquet(paths["products"])
    return paths


def run_curate_series_points(spark: SparkSession, root: str, table: str, batch: int | None = None) -> int:
    """Upsert the raw feed into the curated table at ``table``; a rerun leaves it unchanged."""
    return curate.upsert_points(spark, table, read_table(spark, root, "series_points"), batch)


def run_daily_load(spark: SparkSession, root: str, day: dt.date, table: str, ledger: str) -> None:
    """Load one day of the raw feed into the curated table and its ledger; see ``curate.load_day``."""
    curate.load_day(spark, read_table(spark, root, "series_points"), day, table, ledger)


def run_restated_matrix_products(spark: SparkSession, root: str, products: str) -> None:
    """Bring the products stored at ``products`` up to date with newly sent tiles.

    A new table starts with the products from before all deliveries as batch 1. Each run then adds only the cells
    whose stored value is no longer right (0 if a cell is gone), so products without a renewed operand stay as they are.
    """
    batch = next_batch(spark, products)
    if batch == 1:
        append_batch(matrices.matrix_request_products(spark, root), products, 1)
        batch = 2
    key = ["request_id", "i", "j"]
    first, stored = (read_latest(spark, products, PRODUCTS_SCHEMA, key, until) for until in (1, batch - 1))
    wanted = first.join(tiles.restated_matrix_products(spark, root), key, "full").select(*key, F.coalesce("new_value", "value").alias("_wanted"))
    differ = stored.join(wanted, key, "full").withColumn("_wanted", F.coalesce("_wanted", F.lit(0.0)))
    differ = differ.where(F.col("_wanted") != F.coalesce("value", F.lit(0.0))).select(*key, F.col("_wanted").alias("value")).checkpoint()
    if not differ.isEmpty():
        append_batch(differ, products, batch)


def read_products(spark: SparkSession, products: str, until: int | None = None) -> DataFrame:
    """The non-zero cells of the stored products, optionally as they were after batch ``until``."""
    return read_latest(spark, products, PRODUCTS_SCHEMA, ["request_id", "i", "j"], until).where("value != 0")
