"""Jobs over the 32 x 32 tiles of large matrices, those in the catalog and those newly delivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.matrix import matmul, matrix_shape, matrix_subtract, product_tasks
from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table
from .matrices import ASSEMBLE_TILED_MATRICES_SQL, TILE, assemble_tiled_matrices, operands, product_operands, request_checks


def _inside(i: Column, j: Column) -> Column:
    """Whether an entry lies within its tile; one without both indices doesn't."""
    return F.coalesce(i.between(0, TILE - 1) & j.between(0, TILE - 1), F.lit(False))


def matrix_tile_checks(spark: SparkSession, root: str) -> DataFrame:
    """One row per tile: how many entries it has, how many lie outside it, and whether its parent can take it.

    Delivered tiles hold their entries in a list, which is checked in place.
    """
    matrices = read_table(spark, root, "matrices")
    entries = read_table(spark, root, "matrix_cells").groupBy("matrix_id").agg(
        F.count(F.lit(1)).alias("n_entries"), F.count_if(~_inside(F.col("i"), F.col("j"))).alias("n_outside"))
    stored = matrices.where("layout = 'tile'").join(entries, "matrix_id", "left")
    found = F.filter("cells", lambda c: c.isNotNull())
    outside = F.filter(found, lambda c: ~_inside(c["i"], c["j"]))
    sent = read_table(spark, root, "tile_deliveries").select(
        F.lit("delivery").alias("source"), "tile_id", "parent_id", F.size(found).alias("n_entries"), F.size(outside).alias("n_outside"))
    tiles = stored.select(F.lit("catalog").alias("source"), F.col("matrix_id").alias("tile_id"), "parent_id", "n_entries", "n_outside").unionByName(sent)
    parents = matrices.select(F.col("matrix_id").alias("parent_id"), F.col("layout").alias("_layout"))
    status = F.when(F.col("_layout").isNull(), "missing").when(F.col("_layout") != "tiled", "not_tiled").otherwise("ok")
    count = {c: F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)).cast("long") for c in ("n_entries", "n_outside")}
    return tiles.join(parents, "parent_id", "left").withColumns(count).select(
        "source", "tile_id", "parent_id", "n_entries", "n_outside", status.alias("parent_status"))


def judged_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Delivered tiles with the ``reason`` why one doesn't count; null if it renews its block."""
    tiled = read_table(spark, root, "matrices").where("layout = 'tiled'").select(F.col("matrix_id").alias("parent_id"), F.lit(True).alias("_tiled"))
    sent = read_table(spark, root, "tile_deliveries").join(tiled, "parent_id", "left")
    wide = F.exists("cells", lambda c: F.coalesce((c["i"] >= TILE) | (c["j"] >= TILE), F.lit(False)))
    reason = (
        F.when(F.col("_tiled").isNull(), "parent is not a tiled matrix").when(F.col("cells").isNull(), "no cells")
        .when((F.col("block_row") < 0) | (F.col("block_col") < 0), "negative block").when(wide, "larger than a tile")
    )
    block = ["parent_id", "block_row", "block_col"]
    judged = sent.withColumn("reason", reason)
    latest = judged.where("reason is null").groupBy(*block).agg(F.max(F.struct("sent_at", "tile_id"))["tile_id"].alias("_latest"))
    older = F.when(F.col("reason").isNull() & (F.col("tile_id") != F.col("_latest")), "replaced by a later one").otherwise(F.col("reason"))
    return judged.join(latest, block, "left").withColumn("reason", older).drop("_tiled", "_latest")


def delivered_entries(deliveries: DataFrame) -> DataFrame:
    """The entries of counting deliveries at their place in the parent; ``rejected`` without a usable place in the tile."""
    entries = deliveries.where("reason is null").select("tile_id", "parent_id", "block_row", "block_col", F.explode("cells").alias("c")).where("c is not null")
    at = {x: (F.col(b).cast("long") * TILE + F.col(f"c.{x}")).alias(x) for x, b in (("i", "block_row"), ("j", "block_col"))}
    rejected = ~F.coalesce((F.col("c.i") >= 0) & (F.col("c.j") >= 0), F.lit(False))
    return entries.select("tile_id", F.col("parent_id").alias("matrix_id"), at["i"], at["j"], "c.value", rejected.alias("rejected"))


def refresh_tiles(cells: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``cells`` of the tiled matrices after the counting ``deliveries`` have replaced their blocks as a whole."""
    renewed = deliveries.where("reason is null").select(F.col("parent_id").alias("matrix_id"), F.col("block_row").cast("long").alias("_r"), F.col("block_col").cast("long").alias("_c"))
    kept = cells.withColumns({"_r": F.floor(F.col("i") / TILE), "_c": F.floor(F.col("j") / TILE)}).join(renewed, ["matrix_id", "_r", "_c"], "left_anti")
    new = delivered_entries(deliveries).where("not rejected and value is not null").groupBy("matrix_id", "i", "j").agg(F.sum("value").alias("value"))
    return kept.select("matrix_id", "i", "j", "value").unionByName(new)


def tiled_matrix_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The tiled matrices with newly sent tiles in place of the blocks that they renew."""
    return refresh_tiles(assemble_tiled_matrices(spark, root), judged_deliveries(spark, root))


def restated_matrix_products(spark: SparkSession, root: str) -> DataFrame:
    """The cells of requested products that newly sent tiles change, with the old and the new value.

    Only requests with a renewed operand are looked at. With A and B the old operands and A' and B' the new ones, the
    product changes by (A' - A) B' + A (B' - B), so only changed entries tell which of its cells to report; equal
    sums in another order don't count as changes. A product that doesn't exist before or after counts as all 0.
    """
    ensure_checkpoint_dir(spark)
    deliveries = judged_deliveries(spark, root).checkpoint()
    renewed = deliveries.where("reason is null").select(F.col("parent_id").alias("matrix_id")).distinct()
    wanted = read_table(spark, root, "matrix_requests").where(F.col("op").isin("multiply", "strassen"))
    either = wanted.select("request_id", F.explode(F.array("left_id", "right_id")).alias("matrix_id"))
    wanted = either.join(renewed, "matrix_id", "left_semi").select("request_id").distinct()

    cells, shapes = operands(spark, root)
    fresh = refresh_tiles(cells.join(renewed, "matrix_id", "left_semi"), deliveries).checkpoint()
    declared = read_table(spark, root, "matrices").select("matrix_id", F.col("n_rows").alias("_rows"), F.col("n_cols").alias("_cols"))
    found = renewed.join(matrix_shape(fresh, ["matrix_id"]).withColumnsRenamed({"n_rows": "_r", "n_cols": "_c"}), "matrix_id", "left").na.fill(0)
    new_shapes = shapes.join(declared, "matrix_id").join(found, "matrix_id", "left").withColumns({
        "n_rows": F.coalesce("_rows", "_r", "n_rows"), "n_cols": F.coalesce("_cols", "_c", "n_cols")})
    states = []
    for own_cells, own_shapes in ((cells, shapes), (cells.join(renewed, "matrix_id", "left_anti").unionByName(fresh), new_shapes)):
        conform = request_checks(spark, root, own_shapes).where("status = 'ok'").join(wanted, "request_id", "left_semi")
        states.append([side.checkpoint() for side in product_operands(own_cells, conform)])
    (old_a, old_b), (new_a, new_b) = states

    change_a, change_b = (matrix_subtract(new, old, ["request_id"]).where("value != 0") for new, old in ((new_a, old_a), (new_b, old_b)))
    products = [(old_a, old_b), (new_a, new_b), (change_a, new_b), (old_a, change_b)]
    left, right = (_stacked([p[side] for p in products]) for side in (0, 1))
    term = {name: F.coalesce(F.sum(F.when(F.col("_term").isin(*terms), F.col("value"))), F.lit(0.0)).alias(name)
            for name, terms in (("old_value", [0]), ("new_value", [1]), ("_change", [2, 3]))}
    changed = matmul(left, right, ["request_id", "_term"], tasks=product_tasks(left, right)).groupBy("request_id", "i", "j").agg(*term.values())
    return changed.where("_change != 0 and old_value != new_value").drop("_change")


def _stacked(parts: list[DataFrame]) -> DataFrame:
    """Cells of several matrices in one table, told apart by ``_term``."""
    out = None
    for n, part in enumerate(parts):
        own = part.select("request_id", F.lit(n).alias("_term"), "i", "j", "value")
        out = own if out is None else out.unionByName(own)
    return out


MATRIX_TILE_CHECKS_SQL = """
WITH e AS (
  SELECT 'catalog' AS source, m.matrix_id AS tile_id, c.matrix_id IS NOT NULL AS entry, c.i, c.j
  FROM matrices m LEFT JOIN matrix_cells c USING (matrix_id) WHERE m.layout = 'tile'
  UNION ALL
  SELECT 'delivery', tile_id, c IS NOT NULL, c.i, c.j
  FROM (SELECT tile_id, unnest(CASE WHEN len(cells) > 0 THEN cells ELSE [NULL] END) AS c FROM tile_deliveries)),
n AS (SELECT source, tile_id, count(*) FILTER (entry) AS n_entries,
             count(*) FILTER (entry AND NOT coalesce(i BETWEEN 0 AND 31 AND j BETWEEN 0 AND 31, false)) AS n_outside FROM e GROUP BY 1, 2),
t AS (SELECT 'catalog' AS source, matrix_id AS tile_id, parent_id FROM matrices WHERE layout = 'tile'
      UNION ALL SELECT 'delivery', tile_id, parent_id FROM tile_deliveries)
SELECT source, tile_id, t.parent_id, n_entries, n_outside,
       CASE WHEN p.layout IS NULL THEN 'missing' WHEN p.layout <> 'tiled' THEN 'not_tiled' ELSE 'ok' END AS parent_status
FROM t JOIN n USING (source, tile_id) LEFT JOIN matrices p ON p.matrix_id = t.parent_id
"""

TILED_MATRIX_REFRESH_SQL = "WITH start AS (" + ASSEMBLE_TILED_MATRICES_SQL + """),
good AS (SELECT t.* FROM tile_deliveries t JOIN matrices m ON m.matrix_id = t.parent_id AND m.layout = 'tiled'
         WHERE t.cells IS NOT NULL AND t.block_row >= 0 AND t.block_col >= 0
           AND NOT EXISTS (SELECT 1 FROM (SELECT unnest(t.cells) AS c) WHERE c.i > 31 OR c.j > 31)
         QUALIFY row_number() OVER (PARTITION BY t.parent_id, t.block_row, t.block_col ORDER BY sent_at DESC, tile_id DESC) = 1),
e AS (SELECT parent_id AS matrix_id, block_row, block_col, unnest(cells) AS c FROM good)
SELECT s.* FROM start s LEFT JOIN good g ON g.parent_id = s.matrix_id AND g.block_row = s.i // 32 AND g.block_col = s.j // 32 WHERE g.tile_id IS NULL
UNION ALL
SELECT matrix_id, block_row * 32 + c.i AS i, block_col * 32 + c.j AS j, sum(c.value) AS value FROM e
WHERE c.i >= 0 AND c.j >= 0 AND c.value IS NOT NULL GROUP BY 1, 2, 3
"""
