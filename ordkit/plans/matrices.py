"""Matrix jobs: canonical cells, operand resolution by layout, and request answers.

Operands come from three places: stored cells (layouts 'dense', 'sparse', 'tile'),
matrix text files ('text'), or the tiles of a 'tiled' matrix. ``operands`` resolves all
of them into one cell table and one shape table that every other job reads.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.matrix import (
    gram, matmul, matrix_add, matrix_hadamard, matrix_subtract, next_power_of_two, product_tasks,
)
from ..operators.regression import label_weights, principal_scores
from ..operators.scan import ordered_scan
from ..operators.strassen import strassen_square
from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table
from .text import file_lines, matrix_file_status, classify_matrix_lines, parse_matrices

M = "matrix_id"
TILE = 32


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "matrices")


def cell_entries(spark: SparkSession, root: str) -> DataFrame:
    """Raw entries with a rejection reason (null when accepted)."""
    cells = read_table(spark, root, "matrix_cells")
    shapes = _catalog(spark, root).select(M, "n_rows", "n_cols")
    joined = cells.join(shapes, on=M, how="left")
    reason = (
        F.when((F.col("i") < 0) | (F.col("j") < 0), F.lit("negative_index"))
        .when(F.col("n_rows").isNotNull() & (F.col("i") >= F.col("n_rows")), F.lit("outside_shape"))
        .when(F.col("n_cols").isNotNull() & (F.col("j") >= F.col("n_cols")), F.lit("outside_shape"))
    )
    return joined.select(M, "i", "j", "value", reason.alias("reason"))


def rejected_cell_entries(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined matrix entries with their reason."""
    return cell_entries(spark, root).where(F.col("reason").isNotNull())


def validate_matrix_cells(spark: SparkSession, root: str) -> DataFrame:
    """Canonical cells: accepted non-null entries summed per (matrix_id, i, j)."""
    good = cell_entries(spark, root).where(F.col("reason").isNull() & F.col("value").isNotNull())
    return good.groupBy(M, "i", "j").agg(
        F.sum("value").alias("value"), F.count(F.lit(1)).cast("long").alias("n_entries")
    )


def _text_cells(spark: SparkSession, root: str, materialize: bool) -> tuple[DataFrame, DataFrame]:
    lines = file_lines(spark, root, "matrix")
    shapes = _catalog(spark, root).select(M, "n_rows", "n_cols")
    classified = classify_matrix_lines(lines, shapes)
    if materialize:
        classified = classified.checkpoint(eager=True)
    cells = parse_matrices(lines, shapes, classified)
    accepted = matrix_file_status(classified).where("accepted").select(M).distinct()
    return cells, accepted


def operands(spark: SparkSession, root: str, materialize: bool = True) -> tuple[DataFrame, DataFrame]:
    """All matrices as (cells, shapes).

    cells: (matrix_id, i, j, value) of available matrices, stored zeros included.
    shapes: (matrix_id, layout, n_rows, n_cols, n_cells, available), one row per catalog row.
    """
    cat = _catalog(spark, root)
    canon = validate_matrix_cells(spark, root).select(M, "i", "j", "value")
    stored_ids = cat.where(F.col("layout").isin("dense", "sparse", "tile")).select(M)
    stored = canon.join(stored_ids, on=M, how="left_semi")
    tiles = cat.where(F.col("layout") == "tile").select(
        F.col(M).alias("_tile"), F.col("parent_id"), "block_row", "block_col"
    )
    parents = cat.where(F.col("layout") == "tiled").select(F.col(M).alias("parent_id"))
    tiled = (
        canon.where((F.col("i") < TILE) & (F.col("j") < TILE))
        .join(tiles, canon[M] == tiles["_tile"], how="inner")
        .join(parents, on="parent_id", how="left_semi")
        .select(
            F.col("parent_id").alias(M),
            (F.col("block_row") * TILE + F.col("i")).cast("long").alias("i"),
            (F.col("block_col") * TILE + F.col("j")).cast("long").alias("j"),
            "value",
        )
    )
    if materialize:
        ensure_checkpoint_dir(spark)
    text_cells, accepted = _text_cells(spark, root, materialize)
    text_ids = cat.where(F.col("layout") == "text").select(M)
    text = text_cells.join(text_ids, on=M, how="left_semi")
    cells = stored.unionByName(tiled).unionByName(text)
    if materialize:
        # Every matrix job reads the operands several times; resolve them once and cut
        # the lineage with a checkpoint in the session's shared checkpoint folder.
        ensure_checkpoint_dir(spark)
        cells = cells.checkpoint(eager=True)
        accepted = accepted.checkpoint(eager=True)

    stats = cells.groupBy(M).agg(
        F.count(F.lit(1)).cast("long").alias("_n"), (F.max("i") + 1).alias("_r"), (F.max("j") + 1).alias("_c")
    )
    avail = cat.select(M, "layout", "n_rows", "n_cols").join(
        accepted.withColumn("_ok", F.lit(True)), on=M, how="left"
    ).join(stats, on=M, how="left")
    available = (F.col("layout") != "text") | F.col("_ok").isNotNull()
    shapes = avail.select(
        M, "layout",
        F.when(F.col("n_rows").isNotNull(), F.col("n_rows"))
        .when(available, F.coalesce("_r", F.lit(0))).cast("long").alias("n_rows"),
        F.when(F.col("n_cols").isNotNull(), F.col("n_cols"))
        .when(available, F.coalesce("_c", F.lit(0))).cast("long").alias("n_cols"),
        F.when(available, F.coalesce("_n", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("n_cells"),
        available.alias("available"),
    )
    if materialize:
        shapes = shapes.checkpoint(eager=True)
    return cells, shapes


def matrix_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Every matrix's shape, cell count and availability, resolved by its layout."""
    return operands(spark, root)[1]


def matrix_shift(spark: SparkSession, root: str, row_offset: int = -3, col_offset: int = -5) -> DataFrame:
    """Every cell of every available matrix moved by subtracting the offsets."""
    cells, _ = operands(spark, root)
    return cells.select(
        M, (F.col("i") - F.lit(row_offset)).cast("long").alias("i"),
        (F.col("j") - F.lit(col_offset)).cast("long").alias("j"), "value",
    )


def request_checks(spark: SparkSession, root: str, shapes: DataFrame | None = None) -> DataFrame:
    """Each request with both operand shapes and a status: unknown, unavailable, mismatch or ok."""
    if shapes is None:
        shapes = operands(spark, root)[1]
    req = read_table(spark, root, "matrix_requests")
    left = shapes.select(F.col(M).alias("left_id"), F.col("n_rows").alias("left_rows"),
                         F.col("n_cols").alias("left_cols"), F.col("available").alias("_la"))
    right = shapes.select(F.col(M).alias("right_id"), F.col("n_rows").alias("right_rows"),
                          F.col("n_cols").alias("right_cols"), F.col("available").alias("_ra"))
    j = req.join(left, on="left_id", how="left").join(right, on="right_id", how="left")
    product = F.col("op").isin("multiply", "strassen")
    same = (F.col("left_rows") == F.col("right_rows")) & (F.col("left_cols") == F.col("right_cols"))
    status = (
        F.when(F.col("_la").isNull() | F.col("_ra").isNull(), F.lit("unknown"))
        .when(~F.col("_la") | ~F.col("_ra"), F.lit("unavailable"))
        .when(product & ~F.coalesce(F.col("left_cols") == F.col("right_rows"), F.lit(False)), F.lit("mismatch"))
        .when(~product & ~F.coalesce(same, F.lit(False)), F.lit("mismatch"))
        .otherwise(F.lit("ok"))
    )
    return j.select(
        "request_id", "op", "left_id", "right_id", "levels", "left_rows", "left_cols", "right_rows", "right_cols",
        status.alias("status"),
    )


def matrix_request_checks(spark: SparkSession, root: str) -> DataFrame:
    """Validate every matrix request before any work."""
    return request_checks(spark, root).select(
        "request_id", "op", "left_rows", "left_cols", "right_rows", "right_cols", "status"
    )


def _side(cells: DataFrame, req: DataFrame, id_col: str) -> DataFrame:
    """Cells of one operand of every request, keyed by request_id."""
    r = req.select("request_id", F.col(id_col).alias(M), "left_rows", "left_cols", "right_rows", "right_cols")
    return cells.join(r, on=M, how="inner")


def _cellwise(spark: SparkSession, root: str, op: str) -> DataFrame:
    cells, shapes = operands(spark, root)
    ok = request_checks(spark, root, shapes).where((F.col("op") == op) & (F.col("status") == "ok"))
    inside = (F.col("i") < F.col("left_rows")) & (F.col("j") < F.col("left_cols"))
    a = _side(cells, ok, "left_id").where(inside).select("request_id", "i", "j", "value")
    b = _side(cells, ok, "right_id").where(inside).select("request_id", "i", "j", "value")
    fn = {"add": matrix_add, "subtract": matrix_subtract, "hadamard": matrix_hadamard}[op]
    out = fn(a, b, ["request_id"])
    return out.where(F.col("value") != 0).select("request_id", "i", "j", "value")


def matrix_sums(spark: SparkSession, root: str) -> DataFrame:
    """Answer add requests: cell-wise sums of equal-shape matrices, zeros omitted."""
    return _cellwise(spark, root, "add")


def matrix_differences(spark: SparkSession, root: str) -> DataFrame:
    """Answer subtract requests: left minus right, zeros omitted."""
    return _cellwise(spark, root, "subtract")


def matrix_hadamard_products(spark: SparkSession, root: str) -> DataFrame:
    """Answer hadamard requests: cell-wise products, zeros omitted."""
    return _cellwise(spark, root, "hadamard")


def product_operands(cells: DataFrame, ok: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cells of the left and the right operand of every request in ``ok``, within their shapes."""
    a = _side(cells, ok, "left_id").where(
        (F.col("i") < F.col("left_rows")) & (F.col("j") < F.col("left_cols"))
    ).select("request_id", "i", "j", "value")
    b = _side(cells, ok, "right_id").where(
        (F.col("i") < F.col("right_rows")) & (F.col("j") < F.col("right_cols"))
    ).select("request_id", "i", "j", "value")
    return a, b


def _strassen_products(cells: DataFrame, ok: DataFrame) -> DataFrame:
    """Strassen answers for all requests in one plan; each request keeps its own level count
    (null means 1), capped at the depth its padded size allows."""
    n = F.greatest("left_rows", "left_cols", "right_cols")
    p = next_power_of_two(n)
    depth = F.when(p <= 1, F.lit(0)).otherwise(F.round(F.log2(p.cast("double"))).cast("int"))
    lv = F.least(F.coalesce(F.col("levels"), F.lit(1)), depth)
    a, b = product_operands(cells, ok)
    size = ok.select("request_id", F.col("left_rows").alias("size"), lv.alias("levels"))
    return strassen_square(a, b, size, None, ["request_id"])


def matrix_request_products(spark: SparkSession, root: str) -> DataFrame:
    """Answer multiply and strassen requests with the exact product; non-conforming pairs give no rows.

    ``levels`` never changes a product, so both are answered directly, which is faster at these sizes.
    """
    cells, shapes = operands(spark, root)
    checks = request_checks(spark, root, shapes).where(F.col("status") == "ok")
    a, b = product_operands(cells, checks.where(F.col("op").isin("multiply", "strassen")))
    out = matmul(a, b, ["request_id"], tasks=product_tasks(a, b))
    return out.where(F.col("value") != 0).select("request_id", "i", "j", "value")


def strassen_square_products(spark: SparkSession, root: str) -> DataFrame:
    """Seven-product multiplication of square power-of-two pairs of the same size."""
    cells, shapes = operands(spark, root)
    side = F.col("left_rows")
    pow2 = (side > 0) & (F.pow(F.lit(2.0), F.round(F.log2(side.cast("double")))).cast("long") == side)
    ok = request_checks(spark, root, shapes).where(
        (F.col("op") == "strassen") & (F.col("status") == "ok")
        & (F.col("left_rows") == F.col("left_cols")) & (F.col("right_rows") == F.col("right_cols"))
        & (F.col("left_rows") == F.col("right_rows")) & pow2
    )
    out = _strassen_products(cells, ok)
    return out.where(F.col("value") != 0).select("request_id", "i", "j", "value")


def _dense_inputs(spark: SparkSession, root: str):
    cells, shapes = operands(spark, root)
    dense = shapes.where(F.col("layout").isin("dense", "text") & F.col("available"))
    return cells.join(dense.select(M), on=M, how="left_semi"), dense


def matrix_padded(spark: SparkSession, root: str) -> DataFrame:
    """Dense and text matrices zero-filled to a power-of-two square, every cell stored."""
    cells, dense = _dense_inputs(spark, root)
    p = next_power_of_two(F.greatest("n_rows", "n_cols"))
    grid = dense.select(M, p.alias("_p")).select(
        M, "_p", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_p") - 1)).alias("i")
    ).select(M, "i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_p") - 1)).alias("j"))
    inside = cells.join(dense.select(M, "n_rows", "n_cols"), on=M).where(
        (F.col("i") < F.col("n_rows")) & (F.col("j") < F.col("n_cols"))
    ).select(M, "i", "j", "value")
    return grid.join(inside, on=[M, "i", "j"], how="left").select(
        M, "i", "j", F.coalesce("value", F.lit(0.0)).alias("value")
    )


def matrix_quadrants(spark: SparkSession, root: str) -> DataFrame:
    """Each cell labelled with its quadrant of the padded power-of-two square, rebased."""
    cells, shapes = operands(spark, root)
    p = next_power_of_two(F.greatest("n_rows", "n_cols"), at_least=2)
    half = shapes.where("available").select(M, F.shiftright(p, 1).alias("_h"))
    j = cells.join(half, on=M, how="inner")
    top, left = F.col("i") < F.col("_h"), F.col("j") < F.col("_h")
    quad = F.when(top & left, "11").when(top, "12").when(left, "21").otherwise("22")
    return j.select(M, quad.alias("quadrant"), (F.col("i") % F.col("_h")).alias("qi"),
                    (F.col("j") % F.col("_h")).alias("qj"), "value")


def assemble_tiled_matrices(spark: SparkSession, root: str) -> DataFrame:
    """Each tiled matrix assembled from its 32 x 32 tiles."""
    cat = _catalog(spark, root)
    canon = validate_matrix_cells(spark, root).where((F.col("i") < TILE) & (F.col("j") < TILE))
    tiles = cat.where(F.col("layout") == "tile").select(F.col(M).alias("_tile"), "parent_id", "block_row", "block_col")
    parents = cat.where(F.col("layout") == "tiled").select(F.col(M).alias("parent_id"))
    j = canon.join(tiles, canon[M] == tiles["_tile"]).join(parents, on="parent_id", how="left_semi")
    return j.select(
        F.col("parent_id").alias(M), (F.col("block_row") * TILE + F.col("i")).cast("long").alias("i"),
        (F.col("block_col") * TILE + F.col("j")).cast("long").alias("j"), "value",
    )


def matrix_summed_area(spark: SparkSession, root: str) -> DataFrame:
    """Two-dimensional inclusive running totals of every dense matrix: a row scan, then a column scan."""
    cells, dense = _dense_inputs(spark, root)
    grid = dense.select(M, "n_rows", "n_cols").select(
        M, "n_cols", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_rows") - 1)).alias("i")
    ).select(M, "i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_cols") - 1)).alias("j"))
    full = grid.join(cells.select(M, "i", "j", "value"), on=[M, "i", "j"], how="left").withColumn(
        "value", F.coalesce("value", F.lit(0.0))
    )
    rows = ordered_scan(full, ["j"], [M, "i"], {"_row": "value"}, index=None)
    cols = ordered_scan(rows, ["i"], [M, "j"], {"_area": "_row"}, index=None)
    return cols.select(M, "i", "j", F.col("_area").alias("value"))


def export_matrix_text(spark: SparkSession, root: str) -> DataFrame:
    """Every available matrix as lines of text, one per row, that the matrix readers accept; missing cells are zeros.

    ``write_files`` makes one file per matrix of them.
    """
    cells, shapes = operands(spark, root)
    sized = shapes.where("available and n_rows > 0 and n_cols > 0").select(M, "n_rows", "n_cols")
    rows = sized.select(M, "n_cols", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_rows") - 1)).alias("line_no"))
    held = cells.join(sized, M).where("i < n_rows and j < n_cols").groupBy(M, F.col("i").alias("line_no")).agg(
        F.map_from_entries(F.collect_list(F.struct("j", "value"))).alias("_row"))
    columns = F.sequence(F.lit(0).cast("long"), F.col("n_cols") - 1)
    numbers = F.transform(columns, lambda j: F.coalesce(F.col("_row")[j], F.lit(0.0)).cast("string"))
    return rows.join(held, [M, "line_no"], "left").select(M, "line_no", F.array_join(numbers, " ").alias("text"))


def _whole(values: DataFrame) -> DataFrame:
    return values.groupBy(M).agg(F.bool_and(F.col("value") == F.floor("value")).alias("_whole"))


def matrix_power_chain(spark: SparkSession, root: str) -> DataFrame:
    """Fourth power of each square whole-number matrix: square it, then square the square."""
    cells, shapes = operands(spark, root)
    square = shapes.where(F.col("available") & (F.col("n_rows") == F.col("n_cols"))).select(M, "n_rows")
    whole = _whole(cells).where("_whole").select(M)
    ids = square.join(whole, on=M, how="left_semi").select(M)
    m = cells.join(ids, on=M, how="left_semi").select(M, "i", "j", "value")
    m2 = matmul(m, m, [M], tasks=product_tasks(m, m)).where(F.col("value") != 0).checkpoint()
    m4 = matmul(m2, m2, [M], tasks=product_tasks(m2, m2))
    return m4.where(F.col("value") != 0).select(M, "i", "j", "value")


def band_gram_matrix(spark: SparkSession, root: str) -> DataFrame:
    """``B^T B`` of the shared band matrix over all its rows; the result is 256 x 256 at most."""
    band = _catalog(spark, root).where(F.col("name") == "central-band").select(M)
    cells = validate_matrix_cells(spark, root).join(band, on=M, how="left_semi").select("i", "j", "value")
    g = gram(cells, [], on="i")
    return g.where(F.col("value") != 0).select(F.col("a").cast("long"), F.col("b").cast("long"), "value")


def supplier_overlap_matrix(spark: SparkSession, root: str) -> DataFrame:
    """``Q Q^T`` for the supplier-by-part quantity matrix of lineitem."""
    li = read_table(spark, root, "lineitem").select(F.col("l_suppkey").alias("i"), F.col("l_partkey").alias("j"), F.col("l_quantity").alias("value")).dropna()
    # Few lines share a supplier and a part: summed as they are read, they would fill a task's memory for little gain.
    tasks = product_tasks(li)
    q = li.repartition(tasks, "i", "j").groupBy("i", "j").agg(F.sum("value").alias("value"))
    half = gram(q, [], on="j", half=True, tasks=tasks).where(F.col("value") != 0).select(F.col("a").alias("s1"), F.col("b").alias("s2"), "value")
    # The result is symmetric: each pair is computed once, and given both ways.
    sides = F.when(F.col("s1") == F.col("s2"), F.array(F.struct("s1", "s2"))).otherwise(
        F.array(F.struct("s1", "s2"), F.struct(F.col("s2").alias("s1"), F.col("s1").alias("s2"))))
    return half.select(F.explode(sides).alias("_p"), "value").select("_p.s1", "_p.s2", "value")


def embedding_cross_products(spark: SparkSession, root: str) -> DataFrame:
    """``X^T X`` of the integer embedding matrix, summed in 64-bit with overflow failing the job.

    Each vector emits its own outer product (no join or shuffle of vectors); the partial
    sums per dimension pair are combined map-side.
    """
    emb = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    x = F.transform(
        F.coalesce("embedding", F.array().cast("array<float>")),
        lambda e: F.when(e.isNull() | F.isnan(e) | (F.abs(e.cast("double")) == F.lit(float("inf"))), F.lit(0))
        .otherwise(F.floor(e.cast("double") * 1000)).cast("long"),
    )
    vec = emb.select(x.alias("x"))
    once = vec.select("x", F.posexplode("x").alias("a", "xa")).where(F.col("xa") != 0)
    pairs = once.select("a", "xa", F.posexplode("x").alias("b", "xb")).where(F.col("xb") != 0)
    g = pairs.groupBy(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")).agg(
        F.sum(F.col("xa") * F.col("xb")).alias("value")
    )
    return g.where(F.col("value") != 0)


def embedding_label_weights(spark: SparkSession, root: str) -> DataFrame:
    """A linear model that tells the labels of embeddings apart: one weight per label and dimension."""
    ensure_checkpoint_dir(spark)
    return label_weights(read_table(spark, root, "embeddings"), dim=64)


def embedding_principal_scores(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings reduced to their eight directions of largest variance."""
    return principal_scores(read_table(spark, root, "embeddings"), dim=64, n=8)


def _largest_singular(pdf: pd.DataFrame) -> pd.DataFrame:
    """The largest singular value from the cells of a Gram matrix; only its rows that hold cells take memory."""
    held, at = np.unique(pdf[["a", "b"]].to_numpy(), return_inverse=True)
    a, b = at.reshape(-1, 2).T
    g = np.zeros((len(held), len(held)))
    g[a, b] = pdf["value"].to_numpy()
    return pd.DataFrame({M: [pdf[M].iloc[0]], "_root": [math.sqrt(max(float(np.linalg.eigvalsh(g)[-1]), 0.0))]})


def top_singular_values(spark: SparkSession, root: str) -> DataFrame:
    """Largest singular value of every available matrix.

    The Gram matrix over the longer side (``M^T M`` or ``M M^T``, at most 256 x 256) is
    built with a distributed join and aggregation; its largest eigenvalue is found per
    matrix by LAPACK's iterative symmetric solver in a grouped pandas function.

    Text files may hold ``nan`` and ``inf``: a matrix with a NaN cell gives NaN, and one with an infinite cell infinity.
    """
    cells, shapes = operands(spark, root)
    # Spark orders NaN after infinity, so the largest size of a cell also tells whether all are finite.
    peaks = cells.groupBy(M).agg(F.max(F.abs("value")).alias("_peak"))
    avail = shapes.where("available").select(M, "n_rows", "n_cols").join(peaks, on=M, how="left")
    finite = F.col("_peak") < float("inf")
    # Squares of very large or small cells leave the range of doubles. Dividing by a power of two changes no digit.
    scale = F.pow(F.lit(2.0), F.least(F.floor(F.log2("_peak")), F.lit(1023)))
    nz = cells.where(F.col("value") != 0).join(avail.where(finite), on=M).withColumn("value", F.col("value") / scale)
    tall = nz.where(F.col("n_rows") >= F.col("n_cols")).select(M, "i", "j", "value")
    wide = nz.where(F.col("n_rows") < F.col("n_cols")).select(M, "i", "j", "value")
    tasks = product_tasks(nz)
    g = gram(tall, [M], on="i", tasks=tasks).unionByName(gram(wide, [M], on="j", tasks=tasks))
    roots = g.groupBy(M).applyInPandas(_largest_singular, schema=f"{M} long, _root double")
    sigma = F.when(~finite, F.col("_peak")).otherwise(F.coalesce(F.col("_root") * scale, F.lit(0.0)))
    return avail.join(roots, on=M, how="left").select(M, sigma.alias("sigma1"))


_CANONICAL = """
canon AS (
  SELECT c.matrix_id, c.i, c.j, sum(c.value) AS value, count(*)::BIGINT AS n_entries
  FROM matrix_cells c LEFT JOIN matrices m USING (matrix_id)
  WHERE c.value IS NOT NULL AND c.i >= 0 AND c.j >= 0
    AND (m.n_rows IS NULL OR c.i < m.n_rows) AND (m.n_cols IS NULL OR c.j < m.n_cols)
  GROUP BY 1, 2, 3)
"""

VALIDATE_MATRIX_CELLS_SQL = "WITH " + _CANONICAL + "SELECT matrix_id, i, j, value, n_entries FROM canon"

ASSEMBLE_TILED_MATRICES_SQL = "WITH " + _CANONICAL + """
SELECT t.parent_id AS matrix_id, (32 * t.block_row + c.i)::BIGINT AS i, (32 * t.block_col + c.j)::BIGINT AS j, c.value
FROM canon c JOIN matrices t ON t.matrix_id = c.matrix_id AND t.layout = 'tile'
JOIN matrices p ON p.matrix_id = t.parent_id AND p.layout = 'tiled'
WHERE c.i < 32 AND c.j < 32
"""

BAND_GRAM_MATRIX_SQL = "WITH " + _CANONICAL + """,
band AS (SELECT c.* FROM canon c JOIN matrices m USING (matrix_id) WHERE m.name = 'central-band')
SELECT x.j AS a, y.j AS b, sum(x.value * y.value) AS value
FROM band x JOIN band y USING (i) GROUP BY 1, 2 HAVING sum(x.value * y.value) != 0
"""

SUPPLIER_OVERLAP_MATRIX_SQL = """
WITH q AS (SELECT l_suppkey AS s, l_partkey AS p, sum(l_quantity) AS v FROM lineitem
           WHERE l_suppkey IS NOT NULL AND l_partkey IS NOT NULL AND l_quantity IS NOT NULL GROUP BY 1, 2)
SELECT x.s AS s1, y.s AS s2, sum(x.v * y.v) AS value FROM q x JOIN q y USING (p)
GROUP BY 1, 2 HAVING sum(x.v * y.v) != 0
"""

EMBEDDING_CROSS_PRODUCTS_SQL = """
WITH e AS (SELECT vec_id, generate_subscripts(embedding, 1) - 1 AS d, unnest(embedding)::DOUBLE AS x FROM embeddings),
v AS (SELECT vec_id, d, CASE WHEN x IS NULL OR isnan(x) OR isinf(x) THEN 0 ELSE floor(x * 1000)::BIGINT END AS x FROM e)
SELECT p.d::BIGINT AS a, q.d::BIGINT AS b, sum(p.x * q.x)::BIGINT AS value
FROM v p JOIN v q USING (vec_id) GROUP BY 1, 2 HAVING sum(p.x * q.x) != 0
"""
