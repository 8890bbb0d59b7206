"""What orders charge against what was paid for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.sources.tables import Tables

BALANCED = "balanced"


def reconcile_orders(t: Tables) -> DataFrame:
    """One row per order id found among orders, order lines or payments: the amounts
    charged and paid, their difference and what it means.

    Order ids that only lines or payments know are ``unknown_order``; then come
    ``no_lines``, ``unpaid``, ``underpaid``, ``overpaid`` and ``balanced``.  Lines and payments are
    summed per order before the tables meet, so an order with many lines and many
    payments isn't multiplied.
    """
    charged = t.items.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("_charged"),
                                              F.lit(True).alias("_has_lines"))
    paid = t.payments.groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    orders = t.orders.select("order_id", F.lit(True).alias("_is_known"))
    amount = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(38,2)")
    matched = (orders.join(charged, "order_id", "full").join(paid, "order_id", "full")
               .select("order_id", amount("_charged").alias("charged"), amount("_paid").alias("paid"), "_is_known",
                       "_has_lines")
               .withColumn("difference", (F.col("paid") - F.col("charged")).cast("decimal(38,2)")))
    outcome = (F.when(F.col("_is_known").isNull(), "unknown_order").when(F.col("_has_lines").isNull(), "no_lines")
               .when(F.col("paid") == 0, "unpaid").when(F.col("difference") < 0, "underpaid")
               .when(F.col("difference") > 0, "overpaid").otherwise(BALANCED))
    return matched.select("order_id", "charged", "paid", "difference", outcome.alias("outcome"))
