"""Approximate and learned analyses: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import deliveries, demand, segments, sketches
from mercato.operators.rfm import rfm_scores
from mercato.sources.tables import load_tables


def approx_monetary_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles 1..99 of the per-person spend of the scored persons."""
    return sketches.approx_percentiles(rfm_scores(load_tables(spark, root)), "monetary")


def approx_monthly_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buyers per purchase month."""
    return sketches.approx_monthly_buyers(load_tables(spark, root))


def approx_hot_products(spark: SparkSession, root: str) -> DataFrame:
    """Products in at least 1% of all order lines, from one pass of mergeable summaries."""
    return sketches.approx_hot_products(load_tables(spark, root))


def rfm_kmeans_segments(spark: SparkSession, root: str) -> DataFrame:
    """Persons clustered into four segments on their standardised RFM metrics."""
    return segments.kmeans_segments(rfm_scores(load_tables(spark, root)))


def rfm_kmeans_segments_quality(spark: SparkSession, root: str) -> DataFrame:
    """How well four segments learned from most persons fit the others."""
    return segments.segment_quality(rfm_scores(load_tables(spark, root)))


def late_delivery_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The risk of a late delivery of every order placed since the analysis date."""
    return deliveries.late_delivery_risk(deliveries.delivery_features(load_tables(spark, root)))


def category_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected and actual units of each category in the eight weeks from the analysis date on."""
    return demand.forecast_demand(demand.weekly_units(load_tables(spark, root)))
