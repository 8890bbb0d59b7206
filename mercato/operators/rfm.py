"""RFM (recency, frequency, monetary value) metrics, ranks and scores per person.

A *person* is a ``customer_unique_id``; one person may own several accounts
(``customer_id``).  A *valid* order has a status that is neither NULL nor one
of the excluded statuses.

Payments are summed per order before any join, so an order with several
payments never multiplies its order row, and frequency is a plain count of
order rows instead of a distinct count over a fanned-out join.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.buckets import falling_score, rising_score, validate_cuts
from mercato.functions.numeric import money, ratio_half_up
from mercato.functions.timefns import calendar_days, date_literal, elapsed_days, ts_literal
from mercato.operators import ranking
from mercato.session import materialize
from mercato.sources.tables import Tables

EXCLUDED_STATUSES = ("canceled", "unavailable")
PERSON = "customer_unique_id"

# The analysis dates and cuts of the original study.
RECENCY_AS_OF = dt.date(2018, 9, 5)      # calendar-day recency of the exploration queries
SCORING_AS_OF = dt.date(2018, 9, 3)      # elapsed-day recency of the scored view
R_CUTS = (120, 240, 360)                 # days; fewer days score higher
F_CUTS = (2, 3, 4)                       # orders
M_CUTS = (65, 130, 195)                  # currency units


def valid_orders(orders: DataFrame, excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Orders whose status is known and not excluded."""
    status = F.col("order_status")
    return orders.where(status.isNotNull() & ~status.isin(list(excluded)))


def paid_per_order(payments: DataFrame, require: str) -> DataFrame:
    """One row per order that has a qualifying payment, with its payment sum.

    ``require="type"`` keeps payments with a payment type (their value may be
    NULL; an order whose values are all NULL sums to NULL but still counts);
    ``require="value"`` keeps payments with a value.
    """
    if require == "type":
        kept = payments.where(F.col("payment_type").isNotNull())
    elif require == "value":
        kept = payments.where(F.col("payment_value").isNotNull())
    else:
        raise ValueError(f"unknown payment requirement {require!r}")
    return kept.groupBy("order_id").agg(F.sum("payment_value").alias("order_paid"))


def person_orders(t: Tables, payment: str | None, known_only: bool,
                  excluded: Sequence[str] = EXCLUDED_STATUSES,
                  before: dt.date | dt.datetime | None = None) -> DataFrame:
    """Valid orders with their person (and payment sum when ``payment`` is given).

    ``known_only`` drops orders whose account is NULL or unknown; otherwise
    they belong to the NULL person.  ``before`` keeps orders purchased
    strictly before that instant.
    """
    orders = valid_orders(t.orders, excluded)
    if before is not None:
        orders = orders.where(F.col("order_purchase_timestamp") < ts_literal(before))
    orders = orders.select("order_id", "customer_id", "order_purchase_timestamp")
    if payment is not None:
        orders = orders.join(paid_per_order(t.payments, payment), "order_id", "inner")
    accounts = t.customers.select("customer_id", PERSON)
    return orders.join(accounts, "customer_id", "inner" if known_only else "left")


def person_metrics(orders: DataFrame) -> DataFrame:
    """Per person: latest purchase, number of orders and unrounded spend."""
    aggs = [F.max("order_purchase_timestamp").alias("last_purchase_ts"),
            F.count(F.lit(1)).alias("frequency")]
    if "order_paid" in orders.columns:
        aggs.append(F.sum("order_paid").cast("decimal(38,2)").alias("monetary"))
    return orders.groupBy(PERSON).agg(*aggs)


def rfm_base(t: Tables, excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Per person over valid orders that have a typed payment: latest purchase,
    distinct orders and payment sum (2 dp).  Orders without an account form the
    NULL person."""
    metrics = person_metrics(person_orders(t, "type", known_only=False, excluded=excluded))
    return metrics.select(PERSON, "last_purchase_ts", "frequency", money("monetary").alias("monetary"))


def latest_orders(t: Tables, excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Every order, of any status, placed at its account's latest valid purchase instant.

    The latest instant is taken over valid orders only, but all orders at that
    instant are returned, ties included.  A person with several accounts can
    appear several times.
    """
    latest = (valid_orders(t.orders, excluded).where(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.max("order_purchase_timestamp").alias("order_purchase_timestamp")))
    hits = t.orders.join(latest, ["customer_id", "order_purchase_timestamp"], "left_semi")
    return (hits.join(t.customers.select("customer_id", PERSON), "customer_id", "left")
            .select("order_id", PERSON, "order_status", "order_purchase_timestamp", "order_approved_at",
                    "order_delivered_carrier_date", "order_delivered_customer_date",
                    "order_estimated_delivery_date"))


def rfm_recency(t: Tables, as_of: dt.date = RECENCY_AS_OF,
                excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """``rfm_base`` plus calendar days from the last purchase to ``as_of``."""
    return rfm_base(t, excluded).withColumn(
        "recency_days", calendar_days("last_purchase_ts", date_literal(as_of)).cast("int"))


def rfm_percent_ranks(t: Tables, as_of: dt.date = RECENCY_AS_OF,
                      excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """``rfm_recency`` plus percent ranks (2 dp) oriented so that higher is better:
    fewer recency days, more orders, more money.  NULL money ranks lowest."""
    base = materialize(rfm_recency(t, as_of, excluded))
    ranked = ranking.with_percent_ranks(
        base, PERSON, [("recency_days", "r_rank", True), ("frequency", "f_rank", False),
                       ("monetary", "m_rank", False)], places=2)
    return ranked.select(PERSON, "last_purchase_ts", "frequency", "monetary", "recency_days",
                         "r_rank", "f_rank", "m_rank")


def frequency_cume_dist(t: Tables, excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Per known person, valid orders with a typed payment and the share of
    persons with at most that many (2 dp)."""
    metrics = materialize(person_metrics(person_orders(t, "type", known_only=True, excluded=excluded))
                          .select(PERSON, "frequency"))
    ranked = ranking.with_cume_dist(metrics, "frequency", "f_ratio", places=2)
    return ranked.select(PERSON, "frequency", "f_ratio")


def frequency_groups(t: Tables, f_cuts: Sequence[int] = F_CUTS,
                     excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Known persons counted by valid orders placed: F1 for fewer than the first
    cut, ..., the last group for the last cut or more; with each group's share (4 dp)."""
    f_cuts = validate_cuts(f_cuts, "f_cuts")
    metrics = person_metrics(person_orders(t, None, known_only=True, excluded=excluded))
    groups = (metrics.select(F.concat(F.lit("F"), rising_score("frequency", f_cuts).cast("string")).alias("f_group"))
              .groupBy("f_group").agg(F.count(F.lit(1)).alias("customer_count")))
    # At most len(f_cuts) + 1 rows: the total comes from a window over this tiny frame.
    total = F.sum("customer_count").over(Window.partitionBy())
    return groups.select("f_group", "customer_count", ratio_half_up(F.col("customer_count"), total, 4).alias("portion"))


def monetary_quartiles(t: Tables, probabilities: Sequence[str] = ("0.25", "0.5", "0.75"),
                       excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Minimum, quartiles by rank and maximum of ``rfm_base``'s monetary value.

    A quartile is the largest value whose unrounded percent rank is at most p,
    i.e. the sorted value at position floor(p * (n - 1)); NULL money sorts first.
    """
    ranks = ranking.value_ranks(rfm_base(t, excluded).select("monetary"), "monetary")
    n_minus_1 = F.col(ranking.TOTAL) - 1
    quartiles = [
        F.max(F.when(F.col("monetary").isNotNull()
                     & (F.col(ranking.ROWS_BEFORE) <= F.lit(Decimal(p)) * n_minus_1), F.col("monetary")))
        .alias(name)
        for name, p in zip(("q1", "q2", "q3"), probabilities)
    ]
    return ranks.agg(F.min("monetary").alias("min_value"), *quartiles,
                     F.max("monetary").alias("max_value"))


def score_metrics(metrics: DataFrame, as_of: dt.date | dt.datetime,
                  r_cuts: Sequence[int] = R_CUTS, f_cuts: Sequence[int] = F_CUTS,
                  m_cuts: Sequence = M_CUTS, key: str = PERSON) -> DataFrame:
    """Recency in whole elapsed days to ``as_of`` and the three 1..4 scores of each ``key``."""
    r_cuts = validate_cuts(r_cuts, "r_cuts")
    f_cuts = validate_cuts(f_cuts, "f_cuts")
    m_cuts = validate_cuts(m_cuts, "m_cuts")
    recency = elapsed_days("last_purchase_ts", ts_literal(as_of)).cast("bigint")
    return (metrics.withColumn("recency_days", recency)
            .select(key, "recency_days", "frequency", "monetary",
                    falling_score("recency_days", r_cuts).alias("r_score"),
                    rising_score("frequency", f_cuts).alias("f_score"),
                    rising_score("monetary", m_cuts).alias("m_score")))


def rfm_scores(t: Tables, as_of: dt.date | dt.datetime = SCORING_AS_OF,
               r_cuts: Sequence[int] = R_CUTS, f_cuts: Sequence[int] = F_CUTS,
               m_cuts: Sequence = M_CUTS, excluded: Sequence[str] = EXCLUDED_STATUSES,
               only_before_as_of: bool = False) -> DataFrame:
    """Per person over valid orders and their payments with a value: elapsed-day
    recency to ``as_of``, orders, unrounded spend and the r, f and m scores.

    ``only_before_as_of`` restricts the orders to those purchased before
    ``as_of`` (for scoring the past).
    """
    before = as_of if only_before_as_of else None
    metrics = person_metrics(person_orders(t, "value", known_only=False, excluded=excluded, before=before))
    return score_metrics(metrics, as_of, r_cuts, f_cuts, m_cuts)


def seller_scores(t: Tables, as_of: dt.date | dt.datetime = SCORING_AS_OF,
                  excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Per seller with a line in a valid order: elapsed days since the last sale, orders,
    item sales without freight, and the scores that persons get for such values.

    Lines are summed per order first, so a large shop's lines don't meet in one task.
    """
    per_order = t.items.groupBy("order_id", "seller_id").agg(F.sum("price").alias("_sales"))
    orders = valid_orders(t.orders, excluded).select("order_id", "order_purchase_timestamp")
    metrics = per_order.join(orders, "order_id").groupBy("seller_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase_ts"), F.count(F.lit(1)).alias("frequency"),
        F.sum("_sales").cast("decimal(38,2)").alias("monetary"))
    return score_metrics(metrics, as_of, key="seller_id")
