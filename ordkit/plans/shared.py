"""Jobs over the shared order and event tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ordering import number_key, to_cents
from ..operators.matrix import gram
from ..operators.order import select_kth
from ..operators.scan import ordered_scan
from ..sources.tables import read_table

CUMULATIVE_ORDER_REVENUE_SQL = """
SELECT o_orderkey,
       (row_number() OVER (ORDER BY o_orderkey) - 1)::BIGINT AS idx,
       round(o_totalprice * 100)::BIGINT AS cents,
       (sum(coalesce(round(o_totalprice * 100)::BIGINT, 0)) OVER (ORDER BY o_orderkey ROWS UNBOUNDED PRECEDING))::BIGINT AS total
FROM orders
"""

ORDER_DATE_POSITIONS_SQL = """
SELECT o_orderkey,
       (row_number() OVER (ORDER BY o_orderdate ASC NULLS LAST, o_orderkey) - 1)::BIGINT AS idx
FROM orders
"""

ORDER_PRICE_MEDIAN_SQL = """
WITH v AS (SELECT o_totalprice AS p, row_number() OVER (ORDER BY o_totalprice) AS r, count(*) OVER () AS n
           FROM orders WHERE o_totalprice IS NOT NULL)
SELECT (SELECT count(*) FROM orders WHERE o_totalprice IS NOT NULL)::BIGINT AS n,
       (SELECT p FROM v WHERE r = (n + 1) // 2) AS lower_median
"""

EVENT_VALUE_RANKS_SQL = """
SELECT (row_number() OVER (ORDER BY value, event_id) - 1)::BIGINT AS rank, event_id, value
FROM events WHERE value IS NOT NULL
"""


def cumulative_order_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Running total of order revenue in integer cents, ordered by order key."""
    orders = read_table(spark, root, "orders").select("o_orderkey", to_cents("o_totalprice").alias("cents"))
    out = ordered_scan(orders, ["o_orderkey"], [], {"total": "cents"}, index="idx")
    return out.select("o_orderkey", "idx", "cents", F.col("total").cast("long").alias("total"))


def order_date_positions(spark: SparkSession, root: str) -> DataFrame:
    """Dense positions of orders by order date (nulls last), then order key."""
    orders = read_table(spark, root, "orders").select(
        "o_orderkey", F.col("o_orderdate").isNull().cast("int").alias("_late"), "o_orderdate"
    )
    out = ordered_scan(orders, ["_late", "o_orderdate", "o_orderkey"], [], index="idx")
    return out.select("o_orderkey", "idx")


def order_price_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact lower median of o_totalprice: the ceil(N/2)-th smallest non-null price."""
    prices = read_table(spark, root, "orders").select("o_totalprice").where(F.col("o_totalprice").isNotNull())
    n = prices.count()
    if n == 0:
        return spark.range(1).select(F.lit(0).cast("long").alias("n"), F.lit(None).cast("double").alias("lower_median"))
    picked = select_kth(prices, (n + 1) // 2, "o_totalprice")
    return picked.select(F.lit(n).cast("long").alias("n"), F.col("o_totalprice").alias("lower_median"))


def event_value_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Stable ascending sort of event values (duplicates kept) with dense ranks."""
    events = read_table(spark, root, "events").where(F.col("value").isNotNull()).select(
        "event_id", "value", number_key("value").alias("_key")
    )
    out = ordered_scan(events, ["_key", "event_id"], [], index="rank")
    return out.select("rank", "event_id", "value")


def customer_revenue_classes(spark: SparkSession, root: str) -> DataFrame:
    """Customers ranked by revenue, classed A while those before them bring under 80 % of the total, B under 95 %, else C."""
    price = F.col("o_totalprice")
    orders = read_table(spark, root, "orders").where(F.col("o_custkey").isNotNull() & F.coalesce(F.abs(price) < float("inf"), F.lit(False)))
    cents = orders.groupBy("o_custkey").agg(F.sum(to_cents("o_totalprice")).alias("_cents"))
    ranked = ordered_scan(cents.withColumn("_down", -F.col("_cents")), ["_down", "o_custkey"], [], {"_total": "_cents"}, index="rank")
    whole = ranked.agg(F.sum("_cents")).first()[0] or 0
    before = (F.col("_total") - F.col("_cents")).cast("decimal(38,0)") * 100
    grade = F.when(before < 80 * whole, "A").when(before < 95 * whole, "B").otherwise("C")
    money = {c: (F.col(f"_{n}").cast("decimal(36,0)") * F.lit(Decimal("0.01"))).cast("decimal(38,2)").alias(c) for c, n in (("revenue", "cents"), ("total", "total"))}
    known = F.lit(whole > 0)
    return ranked.select("o_custkey", "rank", money["revenue"], money["total"],
                         F.when(known, F.col("_total") / F.lit(whole or 1)).alias("share"), F.when(known, grade).alias("class"))


def parts_ordered_together(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every part, the ``k`` parts that share most of its orders, by shared orders over orders with either part.

    Shares are compared as doubles, which tells fractions apart as long as no part is in over 60 million orders.
    """
    held = read_table(spark, root, "lineitem").where("l_partkey is not null").select(F.col("l_orderkey").alias("i"), F.col("l_partkey").alias("j")).distinct()
    sizes = held.groupBy(F.col("j").alias("partkey")).agg(F.count(F.lit(1)).alias("n_orders"))
    both = gram(held.withColumn("value", F.lit(1).cast("long")), [], on="i", half=True).where("a != b").withColumnRenamed("value", "n_both")
    both = both.join(sizes.toDF("a", "_n_a"), "a").join(sizes.toDF("b", "_n_b"), "b")
    # Each pair is counted and joined once, and given both ways.
    sides = [F.struct(F.col(x).alias("partkey"), F.col(y).alias("other_partkey"), F.col(f"_n_{x}").alias("n_orders"), F.col(f"_n_{y}").alias("_others"))
             for x, y in ("ab", "ba")]
    pairs = both.select(F.explode(F.array(*sides)).alias("_p"), "n_both").select("_p.*", "n_both")
    pairs = pairs.withColumn("similarity", F.col("n_both") / (F.col("n_orders") + F.col("_others") - F.col("n_both")))
    best = Window.partitionBy("partkey").orderBy(F.desc("similarity"), "other_partkey")
    top = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return top.select("partkey", "rank", "other_partkey", "n_orders", "n_both", "similarity")


CUSTOMER_REVENUE_CLASSES_SQL = """
WITH c AS (SELECT o_custkey, sum(round(o_totalprice * 100)::HUGEINT) AS cents FROM orders
           WHERE o_custkey IS NOT NULL AND isfinite(o_totalprice) GROUP BY 1),
r AS (SELECT *, row_number() OVER w - 1 AS rank, sum(cents) OVER w AS total, sum(cents) OVER () AS whole
      FROM c WINDOW w AS (ORDER BY cents DESC, o_custkey ROWS UNBOUNDED PRECEDING))
SELECT o_custkey, rank, (cents / 100)::DECIMAL(38, 2) AS revenue, (total / 100)::DECIMAL(38, 2) AS total,
       CASE WHEN whole > 0 THEN total / whole END AS share,
       CASE WHEN whole <= 0 THEN NULL WHEN (total - cents) * 100 < whole * 80 THEN 'A' WHEN (total - cents) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS class
FROM r
"""

PARTS_ORDERED_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM lineitem WHERE l_partkey IS NOT NULL),
n AS (SELECT p, count(*) AS n FROM h GROUP BY 1),
b AS (SELECT x.p, y.p AS q, count(*) AS both_in FROM h x JOIN h y ON x.o = y.o AND x.p <> y.p GROUP BY 1, 2),
s AS (SELECT b.p, b.q, a.n, both_in, both_in / (a.n + c.n - both_in) AS similarity FROM b JOIN n a ON a.p = b.p JOIN n c ON c.p = b.q)
SELECT p AS partkey, row_number() OVER w AS rank, q AS other_partkey, n AS n_orders, both_in AS n_both, similarity
FROM s WINDOW w AS (PARTITION BY p ORDER BY similarity DESC, q) QUALIFY rank <= 10
"""
