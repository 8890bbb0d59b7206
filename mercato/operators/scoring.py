"""From RFM scores to contribution effects, weights, weighted scores and grades.

All inputs here are small after the first aggregate: at most four rows per
score dimension, 64 score cells, or a few hundred distinct weighted scores.
Totals over those tiny frames use an unpartitioned window on purpose.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.buckets import GRADE_LABELS, grade_of
from mercato.functions.cleaning import clean_state
from mercato.functions.numeric import cents, money, ratio_half_up
from mercato.operators import ranking
from mercato.operators.rfm import PERSON
from mercato.session import materialize

DIMENSIONS = ("r", "f", "m")
FIXED_WEIGHTS = (Decimal("0.22"), Decimal("0.55"), Decimal("0.23"))   # recency, frequency, monetary
GRADE_CUTS = (Decimal("1.67"), Decimal("1.90"), Decimal("2.13"))      # WHITE | BLUE | RED | BLACK


def _all():
    return Window.partitionBy()


def _effects(grouped: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Shares and effects from per-group ``customer_count`` and ``revenue_cents``.

    ``keys[:-1]`` are the dimension keys the totals are taken within.
    """
    within = Window.partitionBy(*keys[:-1]) if len(keys) > 1 else _all()
    persons = F.sum("customer_count").over(within)
    revenue = F.sum("revenue_cents").over(within)
    return grouped.select(
        *keys, "customer_count",
        ratio_half_up(F.col("customer_count"), persons, 4).alias("customer_share"),
        (F.col("revenue_cents") / 100).cast("decimal(38,2)").alias("revenue"),
        ratio_half_up(F.col("revenue_cents"), revenue, 2).alias("revenue_share"),
        # (revenue / all revenue) / (persons / all persons), from exact integers
        ratio_half_up(F.col("revenue_cents") * persons, revenue * F.col("customer_count"), 3)
        .alias("contribution_effect"),
    )


def contribution(scores: DataFrame, score: str) -> DataFrame:
    """Per value of ``score``: persons, their share (4 dp), revenue (2 dp), revenue
    share (2 dp) and contribution effect = revenue share / person share (3 dp),
    all rounded from exact quotients."""
    grouped = scores.groupBy(score).agg(F.count(F.lit(1)).alias("customer_count"),
                                        F.sum(cents("monetary")).alias("revenue_cents"))
    return _effects(grouped, [score])


def contribution_total(contributions: DataFrame) -> DataFrame:
    """One row: the sum of the rounded contribution effects (NULL without persons)."""
    return contributions.agg(
        F.sum(F.col("contribution_effect").cast("decimal(10,3)")).cast("double").alias("total_effect"))


def dimension_totals(scores: DataFrame) -> DataFrame:
    """Per dimension (r, f, m): the sum of its rounded contribution effects.

    One pass over the scores: the three score columns are unpivoted into
    (dimension, score) pairs before the single aggregate.
    """
    stacked = scores.select(
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(f"{d}_score").alias("score"))
                            for d in DIMENSIONS])).alias("cell"),
        cents("monetary").alias("monetary_cents"))
    grouped = (stacked.groupBy(F.col("cell.dimension").alias("dimension"), F.col("cell.score").alias("score"))
               .agg(F.count(F.lit(1)).alias("customer_count"),
                    F.sum("monetary_cents").alias("revenue_cents")))
    effects = _effects(grouped, ["dimension", "score"])
    return effects.groupBy("dimension").agg(
        F.sum(F.col("contribution_effect").cast("decimal(10,3)")).alias("total_effect"))


def contribution_weights(scores: DataFrame) -> DataFrame:
    """One row: each dimension's total effect divided by the sum of the three (2 dp)."""
    totals = dimension_totals(scores)
    row = totals.agg(*[F.max(F.when(F.col("dimension") == d, F.col("total_effect"))).alias(d) for d in DIMENSIONS])
    thousandths = {d: (F.col(d) * 1000).cast("decimal(38,0)") for d in DIMENSIONS}
    grand = thousandths["r"] + thousandths["f"] + thousandths["m"]
    return row.select(*[ratio_half_up(thousandths[d], grand, 2).alias(f"{d}_weight") for d in DIMENSIONS])


def weighted_total(r_weight: Column, f_weight: Column, m_weight: Column) -> Column:
    """0-dp score columns weighted exactly in decimal and rounded half up to 2 dp."""
    raw = F.col("r_score") * r_weight + F.col("f_score") * f_weight + F.col("m_score") * m_weight
    return F.round(raw, 2).cast("decimal(10,2)")


def _weight_columns(weights) -> tuple[Column, Column, Column]:
    """Weights as three literals, or as scalar subqueries over a one-row frame."""
    if isinstance(weights, DataFrame):
        return tuple(weights.select(F.col(f"{d}_weight").cast("decimal(10,2)")).scalar() for d in DIMENSIONS)
    r, f, m = (F.lit(Decimal(str(w))) for w in weights)
    return r, f, m


def weighted_scores(scores: DataFrame, weights=FIXED_WEIGHTS) -> DataFrame:
    """The scores plus ``total_score``, the weighted sum of the three scores (2 dp).

    ``weights`` is a (recency, frequency, monetary) triple or the one-row
    output of :func:`contribution_weights`.
    """
    return scores.withColumn("total_score", weighted_total(*_weight_columns(weights)))


def score_grid(scores: DataFrame) -> DataFrame:
    """Every occupied (r, f, m) cell: unweighted score sum, persons, share (4 dp)."""
    cells = scores.groupBy("r_score", "f_score", "m_score").agg(F.count(F.lit(1)).alias("customer_count"))
    return cells.select(
        (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int").alias("total_score"),
        "r_score", "f_score", "m_score", "customer_count",
        ratio_half_up(F.col("customer_count"), F.sum("customer_count").over(_all()), 4).alias("ratio"))


def score_rank_cutoffs(weighted: DataFrame) -> DataFrame:
    """Per distinct percent rank (2 dp) of ``total_score``, the highest score holding it."""
    ranks = ranking.value_ranks(weighted.select("total_score"), "total_score")
    return (ranks.where(F.col("total_score").isNotNull())
            .select(ranking.percent_rank_of(F.col(ranking.ROWS_BEFORE), 2).alias("total_rank"), "total_score")
            .groupBy("total_rank").agg(F.max("total_score").alias("total_score")))


def graded(weighted: DataFrame, grade_cuts: Sequence = GRADE_CUTS,
           labels: Sequence[str] = GRADE_LABELS) -> DataFrame:
    """The weighted scores plus ``grade``."""
    return weighted.withColumn("grade", grade_of("total_score", grade_cuts, labels))


def grade_summary(weighted: DataFrame, grade_cuts: Sequence = GRADE_CUTS,
                  labels: Sequence[str] = GRADE_LABELS) -> DataFrame:
    """Per grade: persons, their share (4 dp) and mean total score (2 dp)."""
    per_grade = (graded(weighted, grade_cuts, labels).groupBy("grade")
                 .agg(F.count(F.lit(1)).alias("customer_count"),
                      F.sum(cents("total_score")).alias("_score_cents")))
    return per_grade.select(
        "grade", "customer_count",
        ratio_half_up(F.col("customer_count"), F.sum("customer_count").over(_all()), 4).alias("portion"),
        ratio_half_up(F.col("_score_cents"), F.col("customer_count") * 100, 2).alias("avg_score"))


def grades_by_state(grades: DataFrame, customers: DataFrame) -> DataFrame:
    """Persons per state and grade, with their share (4 dp) of the state's persons.

    A person counts once in every state with one of their accounts.  States differ
    neither by letter case nor by outer spaces; an unknown state is one of its own.
    """
    states = customers.select(PERSON, clean_state("customer_state").alias("customer_state")).distinct()
    counts = (states.join(grades.select(PERSON, "grade"), PERSON)
              .groupBy("customer_state", "grade").agg(F.count(F.lit(1)).alias("customer_count")))
    # A handful of rows per state: the window runs over counts, not persons.
    in_state = F.sum("customer_count").over(Window.partitionBy("customer_state"))
    return counts.select("customer_state", "grade", "customer_count",
                         ratio_half_up(F.col("customer_count"), in_state, 4).alias("share"))


def choose_grade_cuts(cutoffs: DataFrame, shares: Sequence[float] = (0.25, 0.5, 0.75)) -> list[Decimal]:
    """Grade cuts from rank cutoffs: for each target share, the highest weighted
    score whose rank does not exceed it (so about that share of persons sits at
    or below the cut).  Returns strictly increasing cuts; a share whose cut
    would repeat the previous one is skipped by taking the next higher cutoff.

    Only the cutoff table is read (one row per distinct rank, at most 101 rows).
    """
    rows = sorted((r["total_rank"], r["total_score"]) for r in
                  cutoffs.select("total_rank", "total_score").collect())
    cuts: list[Decimal] = []
    for share in shares:
        eligible = [score for rank, score in rows if rank <= share and (not cuts or score > cuts[-1])]
        if eligible:
            cuts.append(max(eligible))
        else:
            higher = [score for _, score in rows if not cuts or score > cuts[-1]]
            if higher:
                cuts.append(min(higher))
    return cuts


__all__ = [
    "contribution", "contribution_total", "contribution_weights", "dimension_totals", "weighted_scores",
    "score_grid", "score_rank_cutoffs", "graded", "grade_summary", "choose_grade_cuts", "PERSON",
    "FIXED_WEIGHTS", "GRADE_CUTS", "money",
]


def grade_from_metrics(last_purchase: Column, frequency: Column, monetary: Column, as_of,
                       weights=FIXED_WEIGHTS, grade_cuts: Sequence = GRADE_CUTS) -> Column:
    """The grade of raw metrics scored as of ``as_of`` with fixed cuts and weights.

    Lets several scorings of the same persons be graded side by side in one
    row instead of joining separately scored frames.
    """
    from mercato.functions.buckets import falling_score, rising_score
    from mercato.functions.timefns import elapsed_days, ts_literal
    from mercato.operators.rfm import F_CUTS, M_CUTS, R_CUTS

    r = falling_score(elapsed_days(last_purchase, ts_literal(as_of)), R_CUTS)
    f = rising_score(frequency, F_CUTS)
    m = rising_score(monetary, M_CUTS)
    wr, wf, wm = (F.lit(Decimal(str(w))) for w in weights)
    total = F.round(r * wr + f * wf + m * wm, 2).cast("decimal(10,2)")
    return grade_of(total, grade_cuts)


def grade_customers(scores: DataFrame, grade_cuts: Sequence = GRADE_CUTS) -> tuple[DataFrame, DataFrame]:
    """Weights derived from the scores' own contribution effects, and every
    person graded with them: ``(weights, graded)``.

    ``weights`` is one row; the graded frame reads it through scalar
    subqueries, so no join is needed.
    """
    # Computed once; the graded rows read the single row through scalar subqueries.
    weights = materialize(contribution_weights(scores))
    weighted = weighted_scores(scores, weights)
    graded_rows = graded(weighted, grade_cuts).select(PERSON, "r_score", "f_score", "m_score", "total_score", "grade")
    return weights, graded_rows
