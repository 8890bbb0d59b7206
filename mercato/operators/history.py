"""What was known of a person's earlier purchases at the moment of each order."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.timefns import elapsed_days, epoch_micros, from_epoch_micros
from mercato.operators.rfm import EXCLUDED_STATUSES, PERSON, valid_orders
from mercato.sources.tables import Tables


def purchase_history(t: Tables, excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Per valid order of a known account: the person's earlier orders and spend,
    whole days since the latest of them and until the next one.

    Only purchases strictly before (or after) the order's instant count, so
    orders placed at once don't know of each other and a later order never changes
    what an earlier one knew.  The days until the next purchase are the outcome to
    predict, not a feature.

    A reseller may own a large share of all orders.  Each person's days are rolled
    up first; running totals go over days, of which a person has a bounded number,
    and over the orders within one day.  No window holds all orders of a person.
    """
    paid = t.payments.groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    orders = (valid_orders(t.orders, excluded).select("order_id", "customer_id", "order_purchase_timestamp")
              .join(paid, "order_id", "left")
              .join(t.customers.select("customer_id", PERSON), "customer_id")
              .select("order_id", PERSON, "order_purchase_timestamp", F.coalesce("_paid", F.lit(0)).alias("_paid"),
                      F.to_date("order_purchase_timestamp").alias("_day"),
                      epoch_micros("order_purchase_timestamp").alias("_at")))

    days = orders.groupBy(PERSON, "_day").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("_paid").alias("_spend"), F.min("_at").alias("_first"),
        F.max("_at").alias("_last"))
    by_day = Window.partitionBy(PERSON).orderBy("_day")
    past, future = (by_day.rowsBetween(Window.unboundedPreceding, -1), by_day.rowsBetween(1, Window.unboundedFollowing))
    days = days.select(
        PERSON, "_day", F.sum("_orders").over(past).alias("_orders"), F.sum("_spend").over(past).alias("_spend"),
        F.max("_last").over(past).alias("_last"), F.min("_first").over(future).alias("_first"))

    within = Window.partitionBy(PERSON, "_day").orderBy("_at")
    before, after = (within.rangeBetween(Window.unboundedPreceding, -1), within.rangeBetween(1, Window.unboundedFollowing))
    known = orders.select(
        "order_id", PERSON, "_day", "order_purchase_timestamp", F.count(F.lit(1)).over(before).alias("_n"),
        F.sum("_paid").over(before).alias("_sum"), F.max("_at").over(before).alias("_previous"),
        F.min("_at").over(after).alias("_next"))
    total = lambda earlier, today: F.coalesce(earlier, F.lit(0)) + F.coalesce(today, F.lit(0))
    return known.join(days, [PERSON, "_day"]).select(
        "order_id", PERSON, "order_purchase_timestamp",
        total("_orders", "_n").cast("bigint").alias("previous_orders"),
        total("_spend", "_sum").cast("decimal(38,2)").alias("previous_spend"),
        elapsed_days(from_epoch_micros(F.coalesce("_previous", "_last")), "order_purchase_timestamp")
        .alias("days_since_previous"),
        elapsed_days("order_purchase_timestamp", from_epoch_micros(F.coalesce("_next", "_first"))).alias("days_to_next"))
