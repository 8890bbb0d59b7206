"""Customer, seller, delivery and cohort insights: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import history, insights, recommendations, retention, reviews, rfm, scoring
from mercato.session import materialize
from mercato.sources.tables import load_tables


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per person: accounts, orders, money, purchases, reviews, grade."""
    return insights.customer_360(load_tables(spark, root))


def cohort_retention_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cohorts by first valid order and their activity in later months."""
    return insights.cohort_retention_monthly(load_tables(spark, root))


def delivery_performance_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per customer state: delivered orders, mean delivery days and late share."""
    return insights.delivery_performance_by_state(load_tables(spark, root))


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: units, orders, sales, freight, late shipping and review score."""
    return insights.seller_scorecard(load_tables(spark, root))


def review_score_by_delay(spark: SparkSession, root: str) -> DataFrame:
    """Review scores of delivered orders by how early or late they arrived."""
    return insights.review_score_by_delay(load_tables(spark, root))


def payment_mix_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per purchase month and payment type: payments, value and mean instalments."""
    return insights.payment_mix_monthly(load_tables(spark, root))


def category_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per English category and month: units, orders and item sales."""
    return insights.category_monthly_sales(load_tables(spark, root))


def category_review_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per English category: review score counts and shares over valid orders, and the mean score."""
    return insights.category_review_mix(load_tables(spark, root))


def rfm_monthly_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Persons per RFM score cell as of the first day of each month, 2017-01 to 2018-09."""
    return insights.rfm_monthly_snapshots(load_tables(spark, root))


def grade_migration(spark: SparkSession, root: str) -> DataFrame:
    """Grade moves from the 2018-03-01 scoring to the 2018-09-03 scoring."""
    return insights.grade_migration(load_tables(spark, root))


def purchase_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Per valid order: the person's earlier orders and spend, and when they bought before and next."""
    return history.purchase_history(load_tables(spark, root))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Per product: the five products most often bought in the same order."""
    return recommendations.companions(load_tables(spark, root))


def review_words(spark: SparkSession, root: str) -> DataFrame:
    """Per word of the review comments: how often it is used and how those reviews score."""
    return reviews.review_words(load_tables(spark, root))


def seller_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: last sale, orders and item sales, scored and weighted like customers."""
    return scoring.weighted_scores(rfm.seller_scores(load_tables(spark, root)))


def repurchase_survival(spark: SparkSession, root: str) -> DataFrame:
    """Per number of days: how many customers returned after it and the share still away."""
    return retention.repurchase_survival(load_tables(spark, root))


def grade_category_preferences(spark: SparkSession, root: str) -> DataFrame:
    """Per customer grade and category: its buyers, and how much likelier than customers at large they are."""
    t = load_tables(spark, root)
    _, grades = scoring.grade_customers(materialize(rfm.rfm_scores(t)))
    return recommendations.category_preferences(t, grades)
