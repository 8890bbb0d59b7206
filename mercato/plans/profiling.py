"""Distribution profiles of the RFM base metrics: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import profiles
from mercato.operators.rfm import rfm_base
from mercato.session import materialize
from mercato.sources.tables import load_tables


def _base(spark: SparkSession, root: str) -> DataFrame:
    """The per-person metrics, materialised once: every profile reads them in several passes."""
    return materialize(rfm_base(load_tables(spark, root)))


def rfm_preview(spark: SparkSession, root: str) -> DataFrame:
    """The metrics of the five lowest-spending persons."""
    return profiles.rfm_preview(_base(spark, root))


def rfm_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width histograms of last purchase time, frequency and monetary value."""
    return profiles.rfm_histogram(_base(spark, root))


def rfm_density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel densities of the three metrics on a 200-point grid."""
    return profiles.rfm_density(_base(spark, root))


def describe_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of frequency and monetary value."""
    return profiles.describe_metrics(_base(spark, root))


def describe_last_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, extremes and quartiles of the last purchase time."""
    return profiles.describe_last_purchase(_base(spark, root))
