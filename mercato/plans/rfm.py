"""RFM analyses over the marketplace tables: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import rfm as rfm_ops
from mercato.operators import scoring
from mercato.sources.tables import load_tables


def rfm_base(spark: SparkSession, root: str) -> DataFrame:
    """Per person: latest purchase, valid orders with a typed payment, and their payment sum."""
    return rfm_ops.rfm_base(load_tables(spark, root))


def latest_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every order placed at its account's latest valid purchase instant."""
    return rfm_ops.latest_orders(load_tables(spark, root))


def rfm_recency(spark: SparkSession, root: str) -> DataFrame:
    """``rfm_base`` plus calendar days to 2018-09-05."""
    return rfm_ops.rfm_recency(load_tables(spark, root))


def rfm_percent_ranks(spark: SparkSession, root: str) -> DataFrame:
    """``rfm_recency`` plus exact percent ranks of the three metrics."""
    return rfm_ops.rfm_percent_ranks(load_tables(spark, root))


def frequency_cume_dist(spark: SparkSession, root: str) -> DataFrame:
    """Per known person, paid valid orders and the share of persons with at most that many."""
    return rfm_ops.frequency_cume_dist(load_tables(spark, root))


def frequency_groups(spark: SparkSession, root: str) -> DataFrame:
    """Known persons by number of valid orders: F1, F2, F3, F4 (four or more)."""
    return rfm_ops.frequency_groups(load_tables(spark, root))


def monetary_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, rank quartiles and maximum of the per-person monetary value."""
    return rfm_ops.monetary_quartiles(load_tables(spark, root))


def scores_of(spark: SparkSession, root: str) -> DataFrame:
    """The scored persons (as of 2018-09-03) used by the contribution and grade analyses."""
    return rfm_ops.rfm_scores(load_tables(spark, root))


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per person: elapsed-day recency, orders, spend and the three 1..4 scores."""
    return scores_of(spark, root)


def recency_contribution(spark: SparkSession, root: str) -> DataFrame:
    """Per recency score: persons, revenue, their shares and the contribution effect."""
    return scoring.contribution(scores_of(spark, root), "r_score")


def recency_contribution_total(spark: SparkSession, root: str) -> DataFrame:
    """Sum of the rounded recency contribution effects."""
    return scoring.contribution_total(recency_contribution(spark, root))


def frequency_contribution(spark: SparkSession, root: str) -> DataFrame:
    """Per frequency score: persons, revenue, their shares and the contribution effect."""
    return scoring.contribution(scores_of(spark, root), "f_score")


def frequency_contribution_total(spark: SparkSession, root: str) -> DataFrame:
    """Sum of the rounded frequency contribution effects."""
    return scoring.contribution_total(frequency_contribution(spark, root))


def monetary_contribution(spark: SparkSession, root: str) -> DataFrame:
    """Per monetary score: persons, revenue, their shares and the contribution effect."""
    return scoring.contribution(scores_of(spark, root), "m_score")


def monetary_contribution_total(spark: SparkSession, root: str) -> DataFrame:
    """Sum of the rounded monetary contribution effects."""
    return scoring.contribution_total(monetary_contribution(spark, root))


def score_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every occupied (r, f, m) cell with persons and share."""
    return scoring.score_grid(scores_of(spark, root))


def contribution_weights(spark: SparkSession, root: str) -> DataFrame:
    """One row of r, f and m weights derived from the contribution totals."""
    return scoring.contribution_weights(scores_of(spark, root))


def weighted_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scored persons with the fixed-weight total score."""
    return scoring.weighted_scores(scores_of(spark, root))


def score_rank_cutoffs(spark: SparkSession, root: str) -> DataFrame:
    """Per rounded percent rank of the weighted score, the highest score holding it."""
    return scoring.score_rank_cutoffs(weighted_scores(spark, root))


def grade_summary(spark: SparkSession, root: str) -> DataFrame:
    """Persons per grade from fixed weights and cuts, with share and mean score."""
    return scoring.grade_summary(weighted_scores(spark, root))


def grade_cut_selection(spark: SparkSession, root: str) -> DataFrame:
    """Grade every person with cuts chosen from the rank cutoffs so that WHITE,
    BLUE, RED and BLACK hold about a quarter of the persons each.

    The cutoff table (one row per distinct rounded rank, at most 101 rows) is
    the only thing read on the driver.  Columns: the weighted scores, the grade
    and the three cuts that produced it.
    """
    weighted = weighted_scores(spark, root)
    cuts = scoring.choose_grade_cuts(scoring.score_rank_cutoffs(weighted))
    labels = scoring.GRADE_LABELS[: len(cuts) + 1] if len(cuts) < 3 else scoring.GRADE_LABELS
    if not cuts:
        return weighted.withColumn("grade", F.lit(labels[0])).withColumn("grade_cuts", F.lit(""))
    return (scoring.graded(weighted, cuts, labels)
            .withColumn("grade_cuts", F.lit(",".join(str(c) for c in cuts))))
