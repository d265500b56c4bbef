"""Every library operator applied to the shared tables, each over whole tables.

Inputs, all derived with Spark from the tables:

- ``prices``: order prices in cents indexed by order key (``orders``);
- ``events``: event values in cents indexed by event id (``events``);
- ``X``: the embedding vectors as an integer matrix, row = vector id, column =
  position, value = floor(element * 1000); ``R`` is ``X`` with its rows in reverse
  order, and ``B`` the 64 x 64 co-occurrence counts of positive elements (``P^T P``
  with ``P = [X > 0]``).

Positions, pivots and block bounds come from the data (lengths, medians), so each job
reads its tables in full and its work grows with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ordering import to_cents
from ..operators import matrix as mx
from ..operators.order import count_smaller, merge_sorted, select_kth, sort_distinct, sort_sequence
from ..operators.scan import prefix_sum as scan_prefix_sum
from ..operators.sequence import (
    compact, concat_sequences, count_where, pair_sums, pivot_partition, sequence_length, slice_sequence, value_at,
)
from ..operators.strassen import strassen_matmul as strassen_general
from ..operators.strassen import strassen_square as strassen_pow2
from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table
from .shared import order_date_positions

STRASSEN_LEVELS = 2


def prices(spark: SparkSession, root: str) -> DataFrame:
    orders = read_table(spark, root, "orders")
    return orders.select(F.col("o_orderkey").alias("idx"), to_cents("o_totalprice").alias("value"))


def events(spark: SparkSession, root: str) -> DataFrame:
    ev = read_table(spark, root, "events")
    return ev.select(F.col("event_id").alias("idx"), to_cents("value").alias("value"))


def embedding_cells(spark: SparkSession, root: str) -> DataFrame:
    emb = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return emb.select(F.col("vec_id").alias("i"), F.posexplode("embedding").alias("j", "_e")).select(
        "i", F.col("j").cast("long").alias("j"), F.floor(F.col("_e").cast("double") * 1000).cast("long").alias("value")
    )


def reversed_rows(x: DataFrame) -> DataFrame:
    top = x.agg(F.max("i").alias("_top"))
    return x.crossJoin(F.broadcast(top)).select((F.col("_top") - F.col("i")).alias("i"), "j", "value")


def transpose(x: DataFrame) -> DataFrame:
    return x.select(F.col("j").alias("i"), F.col("i").alias("j"), "value")


def cooccurrence(x: DataFrame) -> DataFrame:
    """64 x 64 counts of vectors with both positions positive."""
    p = x.select("i", "j", F.when(F.col("value") > 0, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("value"))
    return mx.matmul(transpose(p), p)


def _as_long(m: DataFrame) -> DataFrame:
    return m.select("i", "j", F.col("value").cast("long").alias("value"))


def _length(seq: DataFrame) -> int:
    return sequence_length(seq).first()["n"]


def with_index(spark: SparkSession, root: str) -> DataFrame:
    """Dense positions of orders by date, then key (the order-date index)."""
    return order_date_positions(spark, root)


def slice_sequence_query(spark: SparkSession, root: str) -> DataFrame:
    """The middle half of the price sequence, rebased to 0."""
    p = prices(spark, root)
    n = _length(p)
    return slice_sequence(p, n // 4, 3 * n // 4).select("idx", "value")


def value_at_query(spark: SparkSession, root: str) -> DataFrame:
    """Prices at every position that is also an event id (a lookup table of positions)."""
    positions = events(spark, root).select("idx")
    return value_at(prices(spark, root), positions).select("idx", "value")


def compact_query(spark: SparkSession, root: str) -> DataFrame:
    """Event values below 20.00, renumbered densely in event order."""
    return compact(events(spark, root), F.col("value") < 2000).select("idx", "value")


def _median(seq: DataFrame) -> DataFrame:
    n = seq.where(F.col("value").isNotNull()).count()
    return select_kth(seq, (n + 1) // 2, "value")


def pivot_partition_query(spark: SparkSession, root: str) -> DataFrame:
    """Event values split around their lower median, each side renumbered in event order."""
    ev = events(spark, root)
    pivot = _median(ev).select(F.col("value").alias("_pivot"))
    out = pivot_partition(ev.crossJoin(F.broadcast(pivot)), F.col("_pivot"), "value")
    return out.select(F.col("side").cast("int").alias("side"), "idx", "value")


def sequence_length_query(spark: SparkSession, root: str) -> DataFrame:
    """Length of the price sequence (largest index + 1)."""
    return sequence_length(prices(spark, root))


def count_where_query(spark: SparkSession, root: str) -> DataFrame:
    """Number of event values below 20.00."""
    return count_where(events(spark, root), F.col("value") < 2000)


def pair_sums_query(spark: SparkSession, root: str) -> DataFrame:
    """Adjacent-pair sums of prices."""
    out = pair_sums(prices(spark, root))
    return out.select("idx", F.col("value").cast("long").alias("value"))


def prefix_sum_query(spark: SparkSession, root: str) -> DataFrame:
    """Inclusive running total of prices in index order."""
    out = scan_prefix_sum(prices(spark, root), "value", ["idx"])
    return out.select("idx", "value", F.col("total").cast("long").alias("total"))


def sort_sequence_query(spark: SparkSession, root: str) -> DataFrame:
    """Event values sorted, duplicates kept, ties in event order."""
    out = sort_sequence(events(spark, root), "value", idx="idx", rank="_rank", source_idx="source_idx")
    return out.select(F.col("_rank").alias("idx"), "value", "source_idx")


def sort_distinct_query(spark: SparkSession, root: str) -> DataFrame:
    """Distinct event values ascending."""
    out = sort_distinct(events(spark, root), "value", rank="idx", copies=None)
    return out.select("idx", "value")


def select_kth_query(spark: SparkSession, root: str) -> DataFrame:
    """The lower median of the event values, exactly."""
    return _median(events(spark, root))


def count_smaller_query(spark: SparkSession, root: str) -> DataFrame:
    """For every event, how many prices lie strictly below its value."""
    probes = events(spark, root).select(F.col("idx").alias("probe_id"), F.col("value").alias("probe"))
    got = count_smaller(probes, prices(spark, root), "probe", "value", probe_id="probe_id")
    return got.select(F.col("probe_id").alias("idx"), "n_smaller")


def merge_sorted_query(spark: SparkSession, root: str) -> DataFrame:
    """Prices (left run) and event values (right run) merged into one stable sorted run."""
    out = merge_sorted(prices(spark, root), events(spark, root), "value", idx="idx", rank="_rank", side="side")
    return out.select(F.col("_rank").alias("idx"), "value", F.col("side").cast("int").alias("side"))


def concat_sequences_query(spark: SparkSession, root: str) -> DataFrame:
    """Prices followed by event values."""
    return concat_sequences(prices(spark, root), events(spark, root)).select("idx", "value")


def matrix_shape_query(spark: SparkSession, root: str) -> DataFrame:
    """Shape of the embedding matrix."""
    return mx.matrix_shape(embedding_cells(spark, root))


def matrix_offset_query(spark: SparkSession, root: str) -> DataFrame:
    """The embedding matrix moved by subtracting offsets (-3, -5)."""
    return mx.matrix_offset(embedding_cells(spark, root), -3, -5).select("i", "j", "value")


def matrix_add_query(spark: SparkSession, root: str) -> DataFrame:
    x = embedding_cells(spark, root)
    return _as_long(mx.matrix_add(x, reversed_rows(x)))


def matrix_subtract_query(spark: SparkSession, root: str) -> DataFrame:
    x = embedding_cells(spark, root)
    return _as_long(mx.matrix_subtract(x, reversed_rows(x)))


def matrix_hadamard_query(spark: SparkSession, root: str) -> DataFrame:
    x = embedding_cells(spark, root)
    return _as_long(mx.matrix_hadamard(x, reversed_rows(x)))


def matrix_block_query(spark: SparkSession, root: str) -> DataFrame:
    """The upper-right block of the embedding matrix: first half of the rows, columns 32-63."""
    x = embedding_cells(spark, root)
    n = mx.matrix_shape(x).first()["n_rows"]
    return mx.matrix_block(x, (0, n // 2), (32, 64)).select("i", "j", "value")


def matrix_assemble_query(spark: SparkSession, root: str) -> DataFrame:
    """``[[X, R], [R, X]]`` as one matrix."""
    x = embedding_cells(spark, root)
    r = reversed_rows(x)
    n = mx.matrix_shape(x).first()
    out = mx.matrix_assemble({(0, 0): x, (0, 1): r, (1, 0): r, (1, 1): x}, n["n_rows"], n["n_cols"])
    return out.select("i", "j", "value")


def matrix_pad_query(spark: SparkSession, root: str) -> DataFrame:
    """The sums of embedding elements by label, a few rows of 64 cells, zero-filled to a power-of-two square."""
    labels = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("i"), F.col("label").cast("long").alias("label"))
    cells = embedding_cells(spark, root).join(labels, "i").where("label >= 0")
    sums = cells.groupBy(F.col("label").alias("i"), "j").agg(F.sum("value").alias("value"))
    return _as_long(mx.matrix_pad(sums, mx.matrix_shape(sums)))


def matmul_query(spark: SparkSession, root: str) -> DataFrame:
    """``X^T X`` by the cell join."""
    x = embedding_cells(spark, root)
    return _as_long(mx.matmul(transpose(x), x))


def strassen_square_query(spark: SparkSession, root: str) -> DataFrame:
    """``B @ B`` for the 64 x 64 co-occurrence matrix, by two levels of seven products."""
    ensure_checkpoint_dir(spark)
    # Both operands, and each step down, would count all vectors again.
    b = cooccurrence(embedding_cells(spark, root)).withColumn("value", F.col("value").cast("double")).checkpoint()
    size = spark.range(1).select(F.lit(64).cast("long").alias("size"))
    return _as_long(strassen_pow2(b, b, size, STRASSEN_LEVELS))


def strassen_matmul_query(spark: SparkSession, root: str) -> DataFrame:
    """``X^T X`` by padding the shape to a power of two, seven products and cropping."""
    x = embedding_cells(spark, root).withColumn("value", F.col("value").cast("double"))
    shape = mx.matrix_shape(x)
    shapes = shape.select(F.col("n_cols").alias("n1"), F.col("n_rows").alias("n2"), F.col("n_cols").alias("n3"))
    return _as_long(strassen_general(transpose(x), x, shapes, STRASSEN_LEVELS))


_FIX = """
WITH seq AS (SELECT o_orderkey AS idx, round(o_totalprice * 100)::BIGINT AS value FROM orders),
dup AS (SELECT event_id AS idx, round(value * 100)::BIGINT AS value FROM events),
cells AS (SELECT vec_id AS i, generate_subscripts(embedding, 1) - 1 AS j,
                 floor(unnest(embedding)::DOUBLE * 1000)::BIGINT AS value FROM embeddings),
rev AS (SELECT (SELECT max(i) FROM cells) - i AS i, j, value FROM cells),
pos AS (SELECT i, j, CASE WHEN value > 0 THEN 1 ELSE 0 END AS value FROM cells),
co AS (SELECT x.j AS i, y.j AS j, sum(x.value * y.value) AS value FROM pos x JOIN pos y USING (i) GROUP BY 1, 2),
med AS (SELECT value FROM (SELECT value, row_number() OVER (ORDER BY value, idx) AS r, count(*) OVER () AS n FROM dup)
        WHERE r = (n + 1) // 2)
"""

SQL = {
    "with_index": "SELECT o_orderkey, (row_number() OVER (ORDER BY o_orderdate, o_orderkey) - 1)::BIGINT AS idx FROM orders",
    "slice_sequence": _FIX + """SELECT idx - n // 4 AS idx, value FROM seq, (SELECT max(idx) + 1 AS n FROM seq)
        WHERE idx >= n // 4 AND idx < 3 * n // 4""",
    "value_at": _FIX + "SELECT idx, value FROM seq WHERE idx IN (SELECT idx FROM dup)",
    "compact": _FIX + "SELECT (row_number() OVER (ORDER BY d.idx) - 1)::BIGINT AS idx, value FROM dup d WHERE value < 2000",
    "pivot_partition": _FIX + """SELECT side, (row_number() OVER (PARTITION BY side ORDER BY pos) - 1)::BIGINT AS idx, value
        FROM (SELECT sign(value - (SELECT value FROM med))::INT AS side, idx AS pos, value FROM dup)""",
    "sequence_length": _FIX + "SELECT (max(idx) + 1)::BIGINT AS n FROM seq",
    "count_where": _FIX + "SELECT count(*)::BIGINT AS n FROM dup WHERE value < 2000",
    "pair_sums": _FIX + "SELECT idx // 2 AS idx, sum(value)::BIGINT AS value FROM seq GROUP BY 1",
    "prefix_sum": _FIX + """SELECT idx, value, (sum(value) OVER (ORDER BY idx ROWS UNBOUNDED PRECEDING))::BIGINT AS total
        FROM seq""",
    "sort_sequence": _FIX + """SELECT (row_number() OVER (ORDER BY value, d.idx) - 1)::BIGINT AS idx, value, d.idx AS source_idx
        FROM dup d""",
    "sort_distinct": _FIX + """SELECT (row_number() OVER (ORDER BY value) - 1)::BIGINT AS idx, value
        FROM (SELECT DISTINCT value FROM dup)""",
    "select_kth": _FIX + "SELECT value FROM med",
    "count_smaller": _FIX + """SELECT d.idx, count(s.value)::BIGINT AS n_smaller
        FROM dup d LEFT JOIN seq s ON s.value < d.value GROUP BY 1""",
    "merge_sorted": _FIX + """SELECT (row_number() OVER (ORDER BY value, side, idx) - 1)::BIGINT AS idx, value, side
        FROM (SELECT idx, value, 0 AS side FROM seq UNION ALL SELECT idx, value, 1 AS side FROM dup)""",
    "concat_sequences": _FIX + """SELECT idx, value FROM seq
        UNION ALL SELECT idx + (SELECT count(*) FROM seq), value FROM dup""",
    "matrix_shape": _FIX + "SELECT (max(i) + 1)::BIGINT AS n_rows, (max(j) + 1)::BIGINT AS n_cols FROM cells",
    "matrix_offset": _FIX + "SELECT i + 3 AS i, j + 5 AS j, value FROM cells",
    "matrix_add": _FIX + "SELECT i, j, c.value + r.value AS value FROM cells c JOIN rev r USING (i, j)",
    "matrix_subtract": _FIX + "SELECT i, j, c.value - r.value AS value FROM cells c JOIN rev r USING (i, j)",
    "matrix_hadamard": _FIX + "SELECT i, j, c.value * r.value AS value FROM cells c JOIN rev r USING (i, j)",
    "matrix_block": _FIX + """SELECT i, j - 32 AS j, value FROM cells
        WHERE i < (SELECT (max(i) + 1) // 2 FROM cells) AND j >= 32""",
    "matrix_assemble": _FIX + """SELECT i, j, value FROM cells UNION ALL SELECT i, j + 64, value FROM rev
        UNION ALL SELECT i + (SELECT max(i) + 1 FROM cells), j, value FROM rev
        UNION ALL SELECT i + (SELECT max(i) + 1 FROM cells), j + 64, value FROM cells""",
    "matrix_pad": _FIX + """,
        sums AS (SELECT label AS i, j, sum(value) AS value FROM cells JOIN embeddings ON vec_id = i WHERE label >= 0 GROUP BY 1, 2),
        side AS (SELECT CAST(2 ** ceil(log2(greatest(max(i) + 1, max(j) + 1))) AS BIGINT) AS p FROM sums)
        SELECT r.i, c.j, coalesce(x.value, 0)::BIGINT AS value
        FROM side, range(side.p) r(i), range(side.p) c(j) LEFT JOIN sums x ON x.i = r.i AND x.j = c.j""",
    "matmul": _FIX + """SELECT a.j AS i, b.j AS j, sum(a.value * b.value)::BIGINT AS value
        FROM cells a JOIN cells b USING (i) GROUP BY 1, 2""",
    "strassen_square": _FIX + """SELECT a.i, b.j, sum(a.value * b.value)::BIGINT AS value
        FROM co a JOIN co b ON a.j = b.i GROUP BY 1, 2""",
    "strassen_matmul": _FIX + """SELECT a.j AS i, b.j AS j, sum(a.value * b.value)::BIGINT AS value
        FROM cells a JOIN cells b USING (i) GROUP BY 1, 2""",
}
