"""Matrix operators over cell tables ``(by..., i, j, value)``.

``by`` names columns that identify independent matrices in one table (a matrix id, a
request id), so one plan handles a whole batch. A missing cell is 0; indices are
``long`` and never become fractional.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def next_power_of_two(n: Column, at_least: int = 1) -> Column:
    """Smallest power of two >= max(n, at_least), as a long column."""
    m = F.greatest(n.cast("long"), F.lit(at_least).cast("long"))
    bits = F.ceil(F.log2(m.cast("double")))
    p = F.pow(F.lit(2.0), bits).cast("long")
    return F.when(p < m, p * 2).otherwise(p)


def matrix_shape(m: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Dimensions from the largest indices: ``n_rows = max(i) + 1``, ``n_cols = max(j) + 1``."""
    aggs = [
        F.coalesce(F.max("i") + 1, F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.max("j") + 1, F.lit(0)).cast("long").alias("n_cols"),
    ]
    return m.groupBy(*by).agg(*aggs) if by else m.agg(*aggs)


def matrix_offset(m: DataFrame, rows, cols) -> DataFrame:
    """Subtract offsets from every coordinate (negative offsets move cells down and right)."""
    r = rows if isinstance(rows, Column) else F.lit(int(rows))
    c = cols if isinstance(cols, Column) else F.lit(int(cols))
    return m.withColumn("i", (F.col("i") - r).cast("long")).withColumn("j", (F.col("j") - c).cast("long"))


def _combine(a: DataFrame, b: DataFrame, by: Sequence[str], negate: bool, value: str) -> DataFrame:
    cols = [*by, "i", "j"]
    second = -F.col(value) if negate else F.col(value)
    both = a.select(*cols, F.col(value).alias("_v")).unionByName(b.select(*cols, second.alias("_v")))
    return both.groupBy(*cols).agg(F.sum("_v").alias(value))


def matrix_add(a: DataFrame, b: DataFrame, by: Sequence[str] = (), value: str = "value") -> DataFrame:
    """Cell-wise sum; a cell present on one side only keeps its value (missing means 0)."""
    return _combine(a, b, by, False, value)


def matrix_subtract(a: DataFrame, b: DataFrame, by: Sequence[str] = (), value: str = "value") -> DataFrame:
    """Cell-wise difference ``a - b``, a missing cell counting as 0."""
    return _combine(a, b, by, True, value)


def matrix_hadamard(a: DataFrame, b: DataFrame, by: Sequence[str] = (), value: str = "value") -> DataFrame:
    """Cell-wise product; only cells present on both sides can be non-zero."""
    cols = [*by, "i", "j"]
    left = a.select(*cols, F.col(value).alias("_a"))
    right = b.select(*cols, F.col(value).alias("_b"))
    return left.join(right, on=cols, how="inner").select(*cols, (F.col("_a") * F.col("_b")).alias(value))


def matrix_block(m: DataFrame, rows: tuple, cols: tuple) -> DataFrame:
    """The rectangle ``rows[0] <= i < rows[1]``, ``cols[0] <= j < cols[1]``, rebased to (0, 0)."""
    r0, r1 = rows
    c0, c1 = cols
    kept = m.where((F.col("i") >= r0) & (F.col("i") < r1) & (F.col("j") >= c0) & (F.col("j") < c1))
    return matrix_offset(kept, r0, c0)


def matrix_assemble(blocks: dict[tuple[int, int], DataFrame], block_rows: int, block_cols: int) -> DataFrame:
    """Place blocks keyed by (block row, block column) into one matrix."""
    out = None
    for (br, bc), blk in blocks.items():
        placed = matrix_offset(blk, -br * block_rows, -bc * block_cols)
        out = placed if out is None else out.unionByName(placed)
    if out is None:
        raise ValueError("no blocks to assemble")
    return out


def matrix_pad(m: DataFrame, shapes: DataFrame, by: Sequence[str] = (), size: Column | None = None) -> DataFrame:
    """Zero-fill to a ``size`` square, every cell stored; the default size is the next power
    of two of the larger dimension. ``shapes`` holds ``(by..., n_rows, n_cols)``."""
    p = size if size is not None else next_power_of_two(F.greatest("n_rows", "n_cols"))
    grid = shapes.select(*by, p.alias("_p")).select(
        *by, F.explode(F.sequence(F.lit(0).cast("long"), F.col("_p") - 1)).alias("i"), "_p"
    ).select(*by, "i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_p") - 1)).alias("j"))
    cells = m.select(*by, "i", "j", "value")
    return grid.join(cells, on=[*by, "i", "j"], how="left").select(
        *by, "i", "j", F.coalesce("value", F.lit(0).cast(m.schema["value"].dataType)).alias("value")
    )


#: Sides of the blocks that a product is dealt in.
BLOCK = 256
#: Most row blocks of the left operand of a product; each meets its own copy of the right one.
ROW_BLOCKS = 8
#: Cells that one task multiplies, on average. A task holds the sums of all their products, of which sparse cells give many.
TASK_CELLS = 100_000


def product_tasks(*operands: DataFrame) -> int:
    """Into how many tasks to deal a product, by the number of cells of its operands, which are counted here."""
    return max(1, math.ceil(sum(m.count() for m in operands) / TASK_CELLS))


def _dealt(cells: DataFrame, tasks: int | None, keys: Sequence[str]) -> DataFrame:
    return cells.repartition(tasks, *keys) if tasks else cells.repartition(*keys)


def _outer_sums(lists: DataFrame, by: Sequence[str], i: str, j: str, value: str, half: bool = False) -> DataFrame:
    """Sum ``x * y`` over all pairs of an entry ``(at, x)`` of ``_left`` and an entry ``(at, y)`` of ``_right`` in one row."""
    pairs = lists.select(*by, F.explode("_left").alias("_l"), "_right").select(*by, "_l", F.explode("_right").alias("_r"))
    pairs = pairs.where("_l.at <= _r.at") if half else pairs
    return pairs.groupBy(*by, F.col("_l.at").alias(i), F.col("_r.at").alias(j)).agg(F.sum(F.col("_l.x") * F.col("_r.x")).alias(value))


def matmul(a: DataFrame, b: DataFrame, by: Sequence[str] = (), value: str = "value",
           row_blocks: int = ROW_BLOCKS, tasks: int | None = None) -> DataFrame:
    """``C[i, k] = sum_j A[i, j] * B[j, k]``, multiplied where cells with the same shared index meet.

    Cells are dealt by blocks of the shared index, so one task sums all products of a block before
    anything is shuffled again. The rows of a tall left operand are dealt into up to ``row_blocks``
    blocks, and each of those that hold cells gets a copy of ``b``. ``tasks`` (see ``product_tasks``) sets
    how many tasks share the blocks; by default Spark merges them by the size of the operands alone.
    """
    rows = F.pmod(F.floor(F.col("i") / BLOCK), F.lit(row_blocks)).cast("int").alias("_rows")
    left = a.select(*by, rows, F.col("j").alias("_k"), F.struct(F.col("i").alias("at"), F.col(value).alias("x")).alias("_left"))
    held = left.select(*by, "_rows").distinct()
    right = b.select(*by, F.col("i").alias("_k"), F.struct(F.col("j").alias("at"), F.col(value).alias("x")).alias("_right"))
    right = right.join(held, on=list(by)) if by else right.crossJoin(F.broadcast(held))
    cells = left.unionByName(right, allowMissingColumns=True).where("_k is not null").withColumn("_block", F.floor(F.col("_k") / BLOCK))
    dealt = _dealt(cells, tasks, [*by, "_rows", "_block"]).groupBy(*by, "_rows", "_block", "_k")
    lists = dealt.agg(F.collect_list("_left").alias("_left"), F.collect_list("_right").alias("_right"))
    return _outer_sums(lists, by, "i", "j", value)


def gram(m: DataFrame, by: Sequence[str] = (), on: str = "i", value: str = "value", half: bool = False,
         tasks: int | None = None) -> DataFrame:
    """Cross-product of a matrix with itself over the index ``on``.

    With ``on='i'`` this is ``M^T M`` (cells ``a, b`` index columns); with ``on='j'`` it is
    ``M M^T``. Cells are dealt by blocks of the shared index over ``tasks``, as in ``matmul``. ``half``
    gives only ``a <= b`` of the symmetric result.
    """
    entry = F.struct(F.col("j" if on == "i" else "i").alias("at"), F.col(value).alias("x"))
    cells = m.dropna(subset=[*by, on]).select(*by, F.floor(F.col(on) / BLOCK).alias("_block"), F.col(on).alias("_k"), entry.alias("_left"))
    lists = _dealt(cells, tasks, [*by, "_block"]).groupBy(*by, "_block", "_k").agg(F.collect_list("_left").alias("_left"))
    return _outer_sums(lists.withColumn("_right", F.col("_left")), by, "a", "b", value, half)
