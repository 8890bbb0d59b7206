"""Order, category and review reports: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import reports
from mercato.sources.tables import load_tables


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """The ten persons with the most valid orders, with payment count, total and mean."""
    return reports.top_customers(load_tables(spark, root))


def monthly_orders_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders per month for 2016-2018 side by side, 2018 as a percentage of 2017."""
    return reports.monthly_orders_by_year(load_tables(spark, root))


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten categories with the largest line x payment revenue of delivered valid orders."""
    return reports.category_revenue(load_tables(spark, root))


def category_sales_share(spark: SparkSession, root: str) -> DataFrame:
    """The ten categories with the most lines in valid orders, with their percentage."""
    return reports.category_sales_share(load_tables(spark, root))


def category_sales_share_as_written(spark: SparkSession, root: str) -> DataFrame:
    """``category_sales_share`` as the original report computed it: a misspelt
    status let cancelled orders count, so only 'unavailable' is excluded."""
    return reports.category_sales_share(load_tables(spark, root), excluded=("unavailable",))


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    """The ten named categories with the largest revenue, with distinct order counts."""
    return reports.top_categories(load_tables(spark, root))


def bottom_categories(spark: SparkSession, root: str) -> DataFrame:
    """The ten named categories with the smallest revenue, with distinct order counts."""
    return reports.bottom_categories(load_tables(spark, root))


def review_mix_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly ('yy-MM') review score mix of valid orders answered in 2018."""
    return reports.review_mix(load_tables(spark, root), "yy-MM", 2018, 12)


def review_mix_monthly_as_written(spark: SparkSession, root: str) -> DataFrame:
    """``review_mix_monthly`` with the original report's two three-star slips."""
    return reports.review_mix(load_tables(spark, root), "yy-MM", 2018, 12, as_written=True)


def review_mix_yearly(spark: SparkSession, root: str) -> DataFrame:
    """The review score mix of valid orders answered in 2018, in one row."""
    return reports.review_mix(load_tables(spark, root), "yyyy", 2018, None)


def category_growth(spark: SparkSession, root: str) -> DataFrame:
    """2017 and 2018 payment tuples per category with growth, the ten smallest totals."""
    return reports.category_growth(load_tables(spark, root))
