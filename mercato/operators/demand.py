"""How many units of each category will be bought in the coming weeks, learned from past sales."""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.cleaning import clean_code
from mercato.functions.timefns import date_literal
from mercato.operators.rfm import EXCLUDED_STATUSES, SCORING_AS_OF, valid_orders
from mercato.session import materialize
from mercato.sources.tables import Tables

TREND_WEEKS = 52  # a straight line through the shop's weekly units of so many weeks gives the level to come
SHARE_WEEKS = 26  # and each category keeps the share of them that it had in so many


def weekly_units(t: Tables, as_of: dt.date = SCORING_AS_OF, excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Units of valid orders per category and week: ``category, week, units``.

    Weeks are counted from ``as_of``, so those before it are negative.  Lines are counted per
    product before its category is looked up, so a best seller is a few rows by then.
    """
    orders = valid_orders(t.orders, excluded).select(
        "order_id", F.floor(F.datediff(F.to_date("order_purchase_timestamp"), date_literal(as_of)) / 7).cast("int").alias("week"))
    per_product = t.items.join(orders, "order_id").groupBy("product_id", "week").agg(F.count(F.lit(1)).alias("units"))
    products = t.products.select("product_id", clean_code("product_category_name").alias("category"))
    return per_product.join(products, "product_id").groupBy("category", "week").agg(F.sum("units").alias("units"))


def forecast_demand(units: DataFrame, as_of: dt.date = SCORING_AS_OF, weeks: int = 8) -> DataFrame:
    """Expected and actual units of each category in each of the ``weeks`` from ``as_of`` on.

    ``units`` comes from :func:`weekly_units`.  Single categories sell too little for a trend of
    their own, so all share that of the shop.  Only weeks before ``as_of`` are learned from; a
    category that sold nothing before has no row, one that stopped selling is expected to sell 0.
    """
    units = materialize(units)
    past = units.where("week < 0")
    calendar = units.sparkSession.range(-TREND_WEEKS, 0).select(F.col("id").cast("int").alias("week"))
    totals = calendar.join(past.groupBy("week").agg(F.sum("units").alias("_units")), "week", "left").select(
        "week", F.coalesce("_units", F.lit(0)).alias("_units"))
    trend = totals.agg(F.regr_slope("_units", "week").alias("_slope"), F.regr_intercept("_units", "week").alias("_level"))
    recent = F.when(F.col("week") >= -SHARE_WEEKS, F.col("units")).otherwise(0)
    shares = past.groupBy("category").agg(F.sum(recent).alias("_recent"))
    everything = shares.agg(F.sum("_recent")).scalar()
    ahead = shares.withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
    level = F.greatest(trend.select("_level").scalar() + trend.select("_slope").scalar() * F.col("week"), F.lit(0.0))
    actual = units.where(F.col("week").between(0, weeks - 1)).select(
        F.col("category").alias("_category"), F.col("week").alias("_week"), "units")
    same = F.col("category").eqNullSafe(F.col("_category")) & (F.col("week") == F.col("_week"))
    return ahead.join(actual, same, "left").select(
        "category", F.date_add(date_literal(as_of), F.col("week") * 7).alias("week_start"),
        F.coalesce(level * F.try_divide(F.col("_recent"), everything), F.lit(0.0)).alias("forecast_units"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("actual_units"))
