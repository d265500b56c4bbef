"""Strassen multiplication (Strassen, *Gaussian Elimination is not Optimal*, 1969) as
DataFrame plans, without recursion on the driver.

Going down ``L`` levels, every cell's quadrant at each level is fixed by the bits of its
coordinates, so its whole quadrant path is known at once. A small broadcast table,
built from the seven-product rule below, lists for each quadrant path the leaf products
the cell feeds and the product of the signs on the way. One join with that table and
one aggregation give every leaf operand; all leaf products are one cell join keyed by
the leaf path; one more join and aggregation with the output table put the products
back together. Up to three levels are applied per step (the tables have 12^levels
rows). Each pair carries its own level count, so pairs with different counts share one
plan; every three levels cost one descent and one ascent step.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .matrix import matmul, matrix_shape, next_power_of_two

# Strassen's seven products. Quadrants are numbered 0 = (1,1), 1 = (1,2), 2 = (2,1), 3 = (2,2).
# Each row: product, quadrant, coefficient.
# M1 = (A11 + A22)(B11 + B22), M2 = (A21 + A22) B11, M3 = A11 (B12 - B22),
# M4 = A22 (B21 - B11), M5 = (A11 + A12) B22, M6 = (A21 - A11)(B11 + B12),
# M7 = (A12 - A22)(B21 + B22).
A_TERMS = [
    (1, 0, 1), (1, 3, 1),
    (2, 2, 1), (2, 3, 1),
    (3, 0, 1),
    (4, 3, 1),
    (5, 0, 1), (5, 1, 1),
    (6, 2, 1), (6, 0, -1),
    (7, 1, 1), (7, 3, -1),
]
B_TERMS = [
    (1, 0, 1), (1, 3, 1),
    (2, 0, 1),
    (3, 1, 1), (3, 3, -1),
    (4, 2, 1), (4, 0, -1),
    (5, 3, 1),
    (6, 0, 1), (6, 1, 1),
    (7, 2, 1), (7, 3, 1),
]
# C11 = M1 + M4 - M5 + M7, C12 = M3 + M5, C21 = M2 + M4, C22 = M1 - M2 + M3 + M6.
# Each row: product, output quadrant, coefficient.
C_TERMS = [
    (1, 0, 1), (4, 0, 1), (5, 0, -1), (7, 0, 1),
    (3, 1, 1), (5, 1, 1),
    (2, 2, 1), (4, 2, 1),
    (1, 3, 1), (2, 3, -1), (3, 3, 1), (6, 3, 1),
]
STEP = 3


def path_table(spark: SparkSession, terms, max_levels: int = STEP) -> DataFrame:
    """For 0 to ``max_levels`` levels: (levels, quadrant path in base 4, product path in base 7,
    sign product). Zero levels is the identity row.

    All are ints: Spark packs a join key of two ints into one number, which keeps the broadcast table small."""
    rows = []
    for levels in range(max_levels + 1):
        for combo in itertools.product(terms, repeat=levels):
            qpath = ppath = 0
            coef = 1
            for p, q, c in combo:
                qpath = qpath * 4 + q
                ppath = ppath * 7 + (p - 1)
                coef *= c
            rows.append((levels, qpath, ppath, int(coef)))
    return F.broadcast(spark.createDataFrame(rows, "_l int, _q int, _p int, _c int"))


def _pow(base: int, exp):
    return F.pow(F.lit(float(base)), exp).cast("long")


def _down(m: DataFrame, table: DataFrame, by: Sequence[str]) -> DataFrame:
    """Descend ``_l`` levels (0 to 3, per row) in one join and one aggregation."""
    q = F.lit(0).cast("long")
    for lv in range(1, STEP + 1):
        half = F.col("_size") / (2 ** lv)
        digit = (F.floor(F.col("i") / half) % 2).cast("long") * 2 + (F.floor(F.col("j") / half) % 2).cast("long")
        q = q + F.when(F.col("_l") >= lv, digit * _pow(4, F.col("_l") - lv)).otherwise(F.lit(0).cast("long"))
    leaf = (F.col("_size") / _pow(2, F.col("_l"))).cast("long")
    joined = m.withColumn("_q", q.cast("int")).join(table, on=["_l", "_q"], how="inner")
    out = joined.select(
        *by, "_levels", (F.col("_path") * _pow(7, F.col("_l")) + F.col("_p")).alias("_path"), leaf.alias("_size"),
        (F.col("i") % leaf).alias("i"), (F.col("j") % leaf).alias("j"), (F.col("value") * F.col("_c")).alias("value"),
    )
    return out.groupBy(*by, "_levels", "_path", "_size", "i", "j").agg(F.sum("value").alias("value"))


def _up(m: DataFrame, table: DataFrame, by: Sequence[str]) -> DataFrame:
    """Ascend ``_l`` levels (0 to 3, per row): each product adds into its output quadrants."""
    tagged = m.withColumn("_p", (F.col("_path") % _pow(7, F.col("_l"))).cast("int"))
    joined = tagged.join(table, on=["_l", "_p"], how="inner")
    size = F.col("_size")
    di = F.lit(0).cast("long")
    dj = F.lit(0).cast("long")
    for lv in range(STEP):
        shift = F.col("_l") - 1 - lv
        digit = (F.floor(F.col("_q") / _pow(4, shift)) % 4).cast("long")
        scale = size * _pow(2, shift)
        di = di + F.when(F.col("_l") > lv, F.floor(digit / 2).cast("long") * scale).otherwise(F.lit(0).cast("long"))
        dj = dj + F.when(F.col("_l") > lv, (digit % 2) * scale).otherwise(F.lit(0).cast("long"))
    out = joined.select(
        *by, "_levels", F.floor(F.col("_path") / _pow(7, F.col("_l"))).cast("long").alias("_path"),
        (size * _pow(2, F.col("_l"))).alias("_size"),
        (F.col("i") + di).cast("long").alias("i"), (F.col("j") + dj).cast("long").alias("j"),
        (F.col("value") * F.col("_c")).alias("value"),
    )
    return out.groupBy(*by, "_levels", "_path", "_size", "i", "j").agg(F.sum("value").alias("value"))


def _step_levels(step: int):
    """Levels a row descends in ``step``: its remaining levels, at most three."""
    return F.least(F.greatest(F.col("_levels") - STEP * step, F.lit(0)), F.lit(STEP)).cast("int")


def strassen_square(a: DataFrame, b: DataFrame, size: DataFrame, levels, by: Sequence[str] = (),
                    max_levels: int | None = None) -> DataFrame:
    """Product of square power-of-two matrices by levels of seven products.

    ``size`` holds ``(by..., size)``, the common side of each pair, and optionally a
    ``levels`` column; otherwise ``levels`` (an int) applies to all pairs. A pair that is halved
    down to single cells earlier takes as many levels as its size allows. Every pair shares
    one plan whatever its level count.
    """
    spark = a.sparkSession
    asked = F.col("levels").cast("int") if "levels" in size.columns else F.lit(int(levels))
    halvings = F.length(F.bin(F.col("size").cast("long"))) - 1
    sized = size.select(*by, F.col("size").cast("long").alias("_size"), F.least(asked, halvings).alias("_levels"))
    if "levels" in size.columns or int(levels) > STEP:
        top = max_levels if max_levels is not None else (sized.agg(F.max("_levels")).first()[0] or 0)
    else:
        top = int(levels)

    def start(m):
        base = m.select(*by, "i", "j", "value")
        joined = base.join(sized, on=list(by), how="inner") if by else base.crossJoin(sized)
        return joined.withColumn("_path", F.lit(0).cast("long"))

    ta, tb, tc = path_table(spark, A_TERMS), path_table(spark, B_TERMS), path_table(spark, C_TERMS)
    xa, xb = start(a), start(b)
    steps = max(1, -(-top // STEP)) if top else 0
    for step in range(steps):
        xa = _down(xa.withColumn("_l", _step_levels(step)), ta, by)
        xb = _down(xb.withColumn("_l", _step_levels(step)), tb, by)
    # The many small products already spread over their paths.
    prod = matmul(xa, xb, [*by, "_levels", "_path", "_size"], row_blocks=1)
    for step in reversed(range(steps)):
        prod = _up(prod.withColumn("_l", _step_levels(step)), tc, by)
    return prod.select(*by, "i", "j", "value")


def strassen_matmul(a: DataFrame, b: DataFrame, shapes: DataFrame, levels, by: Sequence[str] = (),
                    max_levels: int | None = None) -> DataFrame:
    """Product of any conformable n1 x n2 and n2 x n3 by padding the shape to a power of
    two (no zero cells are stored), multiplying with ``strassen_square`` and cropping.

    ``shapes`` holds ``(by..., n1, n2, n3)`` and optionally ``levels``. A single pair (no ``by``)
    is checked: ``ValueError`` when ``a``'s column count is not ``b``'s row count.
    """
    if not by:
        check_shapes(a, b)
    extra = ["levels"] if "levels" in shapes.columns else []
    size = shapes.select(*by, next_power_of_two(F.greatest("n1", "n2", "n3")).alias("size"), *extra)
    prod = strassen_square(a, b, size, levels, by, max_levels)
    crop = shapes.select(*by, "n1", "n3")
    inside = prod.join(crop, on=list(by), how="inner") if by else prod.crossJoin(crop)
    return inside.where((F.col("i") < F.col("n1")) & (F.col("j") < F.col("n3"))).select(*by, "i", "j", "value")


def check_shapes(a: DataFrame, b: DataFrame) -> tuple[int, int, int]:
    """The shape of ``a @ b`` and the shared side between, from the largest indices; ``ValueError`` if ``a`` and ``b`` don't conform."""
    sa, sb = matrix_shape(a).first(), matrix_shape(b).first()
    if sa["n_cols"] != sb["n_rows"]:
        raise ValueError(f"cannot multiply {sa['n_rows']}x{sa['n_cols']} by {sb['n_rows']}x{sb['n_cols']}")
    return sa["n_rows"], sa["n_cols"], sb["n_cols"]


def multiply(a: DataFrame, b: DataFrame, levels: int | None = None) -> DataFrame:
    """``a @ b`` for two single matrices, directly (``levels`` None) or by seven products.

    Shapes come from the largest indices; ``ValueError`` when ``a``'s column count is not
    ``b``'s row count.
    """
    sides = check_shapes(a, b)
    if levels is None:
        return matmul(a, b)
    shapes = a.sparkSession.createDataFrame([sides], "n1 long, n2 long, n3 long")
    return strassen_matmul(a, b, shapes, int(levels))
