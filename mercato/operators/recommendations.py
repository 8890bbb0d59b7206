"""What to recommend beside a product and what to offer customers, from what was bought."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.numeric import ratio_half_up
from mercato.operators.insights import named_products
from mercato.operators.reports import best_sellers
from mercato.operators.rfm import EXCLUDED_STATUSES, PERSON, person_orders, valid_orders
from mercato.operators.skew import lookup
from mercato.sources.tables import Tables


def companions(t: Tables, k: int = 5, excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Per product, the ``k`` products that most valid orders hold beside it, with
    the share (4 dp) of the product's own orders; ties go to the smaller id.

    Each order lists its distinct products once and every pair of them in one
    direction; pairs are counted per task before they are shuffled, and mirrored
    afterwards.  A best seller thus brings one row per companion and task, not one per order, and
    Spark drops what can't be among the first ``k`` before it ranks them.
    """
    orders = valid_orders(t.orders, excluded).select("order_id")
    baskets = (t.items.join(orders, "order_id", "left_semi")
               .groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products")))
    held = baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_orders"))
    pairs = (baskets.where(F.size("products") > 1)
             .select("products", F.posexplode("products").alias("_at", "product_id"))
             .select("product_id", F.explode(F.expr("slice(products, _at + 2, size(products))")).alias("companion_id"))
             .groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("orders_together")))
    both = pairs.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("_mirrored")).select(
        F.when(F.col("_mirrored"), F.col("companion_id")).otherwise(F.col("product_id")).alias("product_id"),
        F.when(F.col("_mirrored"), F.col("product_id")).otherwise(F.col("companion_id")).alias("companion_id"),
        "orders_together")
    best_first = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "companion_id")
    ranked = both.withColumn("position", F.row_number().over(best_first)).where(F.col("position") <= k)
    return ranked.join(held, "product_id").select(
        "product_id", "position", "companion_id", "orders_together",
        ratio_half_up("orders_together", "_orders", 4).alias("share"))


def category_preferences(t: Tables, grades: DataFrame, excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Per grade and category: the persons of the grade who bought it in a valid order, their
    share of the grade, and that share against the one of all graded persons.

    ``grades`` has ``customer_unique_id`` and ``grade``; the NULL person is left out.  A
    person counts once per category, however many accounts, orders and lines that takes.
    """
    grades = grades.where(F.col(PERSON).isNotNull()).select(PERSON, "grade")
    orders = person_orders(t, None, known_only=True, excluded=excluded).select("order_id", PERSON)
    bought = t.items.select("order_id", "product_id").join(orders, "order_id").select(PERSON, "product_id").distinct()
    buyers = lookup(bought, named_products(t), ["product_id"], best_sellers(t)).select(PERSON, "category").distinct()
    counts = buyers.join(grades, PERSON).groupBy("grade", "category").agg(F.count(F.lit(1)).alias("buyers"))
    # A few grades, and a row per grade and category: these windows hold no persons.
    everyone, in_category = Window.partitionBy(), Window.partitionBy("category")
    sizes = grades.groupBy("grade").agg(F.count(F.lit(1)).alias("_size")).withColumn("_all", F.sum("_size").over(everyone))
    share = F.col("buyers") / F.col("_size")
    return counts.withColumn("_buyers", F.sum("buyers").over(in_category)).join(F.broadcast(sizes), "grade").select(
        "grade", "category", "buyers", share.alias("share"), (share / (F.col("_buyers") / F.col("_all"))).alias("preference"))
