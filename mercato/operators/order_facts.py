"""One wide row per order: customer, lines, payments, reviews and delivery."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.cleaning import clean_state
from mercato.functions.timefns import calendar_days, month_label, ts_literal
from mercato.operators.rfm import PERSON
from mercato.sources.tables import Tables

SCHEMA = """order_id bigint, order_status string, customer_unique_id bigint, customer_state string, units bigint,
    sales decimal(38,2), freight decimal(38,2), paid decimal(38,2), avg_review_score double, delay_days int"""


def order_facts(t: Tables, month: str | None = None) -> DataFrame:
    """Every order, whatever its status, or only those purchased in ``month`` ('yyyy-MM').

    An order without lines, payments or an account keeps its row.  ``delay_days`` is NULL
    unless the order arrived, and after its purchase.
    """
    orders = t.orders
    if month:
        first = dt.date.fromisoformat(f"{month}-01")
        after = (first + dt.timedelta(days=31)).replace(day=1)
        bought = F.col("order_purchase_timestamp")
        orders = t.orders_where((bought >= ts_literal(first)) & (bought < ts_literal(after)))
    lines = t.items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("units"), F.sum("price").alias("sales"), F.sum("freight_value").alias("freight"))
    paid = t.payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    scores = t.reviews.groupBy("order_id").agg(F.avg("review_score").alias("avg_review_score"))
    accounts = t.customers.select("customer_id", PERSON, clean_state("customer_state").alias("customer_state"))
    delivered = F.col("order_delivered_customer_date")
    amount = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(38,2)").alias(c)
    return (orders.join(lines, "order_id", "left").join(paid, "order_id", "left").join(scores, "order_id", "left")
            .join(accounts, "customer_id", "left").select(
                "order_id", month_label("order_purchase_timestamp").alias("month"), "order_status", PERSON, "customer_state",
                F.coalesce("units", F.lit(0)).cast("bigint").alias("units"), *map(amount, ("sales", "freight", "paid")),
                "avg_review_score", F.when(delivered >= F.col("order_purchase_timestamp"), calendar_days(
                    "order_estimated_delivery_date", delivered)).cast("int").alias("delay_days")))
