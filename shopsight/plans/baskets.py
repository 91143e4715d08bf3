"""Products that the same customers buy.

Every customer counts once per product, whatever they order again. A customer who has
bought very many products gives very many pairs. But a pair that n customers share is also
shared by someone outside any n - 1 of them, so the widest customers make no pairs of their
own: each product carries marks of which of them bought it, and pairs that others make are
completed by comparing marks.

Each other customer's products are ordered from the least to the most sold. Pairs are counted
at their less sold product, so a best seller gathers no large group, and a customer's
remaining products travel as one array instead of one row per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.operators.keys import assign_keys
from shopsight.session import scratch_path
from shopsight.sources.sheets import Sheets

PART = 500  # products of one customer that a task pairs with all others
MARKS = 8  # widest customers that are marked at their products, at most

# DuckDB statement of the pairs that at least five customers have bought.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT customer_id, product_id FROM shop_orders
                WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
     each_one AS (SELECT product_id, COUNT(*) AS customers FROM bought GROUP BY product_id)
SELECT p.*, a.customers AS customers_a, b.customers AS customers_b,
       CAST(p.customers * (SELECT COUNT(DISTINCT customer_id) FROM bought) AS DOUBLE) / (a.customers * b.customers) AS lift
FROM (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS customers
      FROM bought x JOIN bought y ON x.customer_id = y.customer_id AND x.product_id < y.product_id
      GROUP BY 1, 2 HAVING COUNT(*) >= 5) p
JOIN each_one a ON a.product_id = p.product_a JOIN each_one b ON b.product_id = p.product_b
"""


def products_bought_together(orders: DataFrame, min_customers: int = 5, part: int = PART) -> DataFrame:
    """Pairs of products that at least ``min_customers`` customers have both bought, with
    their lift: how much more often than if customers chose both independently.

    Products with fewer customers can't be part of a pair and are left out before pairing."""
    spark, stored = orders.sparkSession, scratch_path(orders.sparkSession, "bought")
    (orders.where("customer_id is not null and product_id is not null").select("customer_id", "product_id").distinct()
     .write.parquet(stored))
    bought = spark.read.parquet(stored)
    buyers = bought.select("customer_id").distinct().count()
    marks = max(0, min(min_customers - 1, MARKS))
    widest = [r.customer_id for r in bought.groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id").limit(marks).collect()]
    mark = F.lit(0)
    for i, customer in enumerate(widest):
        mark = F.when(F.col("customer_id") == customer, 1 << i).otherwise(mark)
    sold = (bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("customers"), F.bit_or(mark).alias("_marks"))
            .where(F.col("customers") >= min_customers))
    # A product's code holds its place among the least sold ones, then its marks.
    codes = assign_keys(sold, "_place", order_cols=["customers", "product_id"]).select(
        "product_id", "customers", (F.shiftleft("_place", marks) + F.col("_marks")).alias("code")).checkpoint()

    baskets = (bought.where(~F.col("customer_id").isin(widest)).join(codes.select("product_id", "code"), "product_id")
               .groupBy("customer_id").agg(F.sort_array(F.collect_list("code")).alias("codes")))
    dealt = baskets.select("codes", F.explode(F.sequence(F.lit(0), F.floor((F.size("codes") - 1) / part).cast("int"))).alias("_part"))
    first = F.col("_part") * part + 1
    rest = (dealt.repartition(F.xxhash64("codes"), "_part")
            .select("codes", F.explode(F.sequence(first, F.least(first + part - 1, F.size("codes")))).alias("_at"))
            .where(F.col("_at") < F.size("codes"))
            .select(F.element_at("codes", F.col("_at")).alias("code_a"),
                    F.slice("codes", F.col("_at") + 1, F.size("codes")).alias("codes")))
    both = F.bit_count(F.col("code_a").bitwiseAND(F.col("code_b")).bitwiseAND((1 << marks) - 1))
    pairs = (rest.repartition("code_a").select("code_a", F.explode("codes").alias("code_b"))
             .groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("_others"))
             .select("code_a", "code_b", (F.col("_others") + both).alias("customers")).where(F.col("customers") >= min_customers))
    for side in ("a", "b"):
        pairs = pairs.join(codes.select(F.col("code").alias(f"code_{side}"),
                                        F.struct("product_id", "customers").alias(side)), f"code_{side}")
    pairs = pairs.select("customers", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    lift = (F.col("customers") * buyers).cast("double") / (F.col("a.customers") * F.col("b.customers"))
    return pairs.select(F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b"), "customers",
                        F.col("a.customers").alias("customers_a"), F.col("b.customers").alias("customers_b"), lift.alias("lift"))


def run_products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return products_bought_together(Sheets(spark, root).shop_orders)
