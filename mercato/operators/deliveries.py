"""Which orders will arrive after the promised date, learned from past deliveries."""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.cleaning import clean_state
from mercato.functions.timefns import ts_literal
from mercato.operators.rfm import EXCLUDED_STATUSES, SCORING_AS_OF, valid_orders
from mercato.session import materialize
from mercato.sources.tables import Tables

FEATURES = ("promised_days", "lines", "sellers", "freight", "price", "days_to_ship", "same_state", "no_lines")


def delivery_features(t: Tables, excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Per valid order what was known when it was placed (``FEATURES``) and how it
    went: ``delivered_at`` and ``was_late``, both NULL until a plausible delivery.

    Approval, carrier and delivery times are no features: they come later.
    Orders without lines or without a known account keep their row.
    """
    delivered, bought = F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp")
    promised = F.col("order_estimated_delivery_date")
    orders = valid_orders(t.orders, excluded).select(
        "order_id", "customer_id", "order_purchase_timestamp", promised.alias("_promised"),
        F.when(delivered >= bought, delivered).alias("delivered_at"))
    sellers = t.sellers.select("seller_id", clean_state("seller_state").alias("_from"))
    per_seller = t.items.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("freight_value").alias("_freight"), F.sum("price").alias("_price"),
        F.max("shipping_limit_date").alias("_ship_by"))
    lines = per_seller.join(sellers, "seller_id", "left").groupBy("order_id").agg(
        F.sum("_lines").alias("lines"), F.count(F.lit(1)).alias("sellers"), F.sum("_freight").alias("freight"),
        F.sum("_price").alias("price"), F.max("_ship_by").alias("_ship_by"), F.collect_set("_from").alias("_from"))
    accounts = t.customers.select("customer_id", clean_state("customer_state").alias("_to"))

    days = lambda until: F.timestamp_diff("HOUR", "order_purchase_timestamp", until) / 24.0
    number = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
    return orders.join(lines, "order_id", "left").join(accounts, "customer_id", "left").select(
        "order_id", "order_purchase_timestamp", "delivered_at",
        (F.to_date("delivered_at") > F.to_date("_promised")).alias("was_late"),
        days("_promised").alias("promised_days"), number("lines"), number("sellers"),
        *(F.log1p(number(c)).alias(c) for c in ("freight", "price")),
        F.coalesce(days("_ship_by"), F.lit(0.0)).alias("days_to_ship"),
        F.coalesce(F.array_contains("_from", F.col("_to")), F.lit(False)).cast("double").alias("same_state"),
        F.col("lines").isNull().cast("double").alias("no_lines"))


def late_delivery_risk(features: DataFrame, as_of: dt.date = SCORING_AS_OF) -> DataFrame:
    """``late_risk`` (0 to 1) of every order placed from ``as_of`` on, with the outcome where known.

    A logistic regression is fitted on the orders delivered before ``as_of``.  If
    these were all late or all punctual, or there are none, every order gets the
    same risk: their late share, or one half.
    """
    instant = ts_literal(as_of)
    # Read once for each step of the fit, so the joins behind it run once.
    features = materialize(features)
    past = features.where(F.col("delivered_at") < instant).withColumn("_label", F.col("was_late").cast("double"))
    placed = features.where(F.col("order_purchase_timestamp") >= instant)
    outcomes = past.agg(F.min("_label"), F.max("_label")).first()
    if outcomes[0] == outcomes[1]:
        risk = F.lit(0.5 if outcomes[0] is None else outcomes[0])
        return placed.select("order_id", risk.alias("late_risk"), "was_late")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True),
        LogisticRegression(featuresCol="_scaled", labelCol="_label", regParam=0.001, probabilityCol="_risk"),
    ]).fit(past)
    return model.transform(placed).select("order_id", vector_to_array("_risk")[1].alias("late_risk"), "was_late")
