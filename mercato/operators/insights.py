"""Customer, seller, delivery and cohort insights over the cleaned tables."""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.buckets import falling_score, rising_score
from mercato.functions.cleaning import clean_code, clean_state
from mercato.functions.numeric import money, percent_half_up, ratio_half_up
from mercato.functions.timefns import (calendar_days, elapsed_days, epoch_micros, month_label,
                                       month_start, month_starts, ts_literal)
from mercato.operators import scoring
from mercato.operators.reports import best_sellers
from mercato.operators.rfm import (EXCLUDED_STATUSES, F_CUTS, M_CUTS, PERSON, R_CUTS, person_orders,
                                   rfm_scores, valid_orders)
from mercato.operators.skew import lookup
from mercato.session import broadcast_if_small
from mercato.sources.tables import Tables

_MICROS_PER_DAY = 86_400_000_000


def customer_360(t: Tables, excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """One profile row per person in ``customers``, including persons who never
    ordered: accounts, valid orders, total paid, first and last purchase,
    reviews given, mean review score (2 dp) and the grade of the grading job."""
    accounts = t.customers.select("customer_id", PERSON)
    people = accounts.groupBy(PERSON).agg(F.count(F.lit(1)).alias("account_count"))
    paid = t.payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    reviewed = t.reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("scored"))
    orders = (valid_orders(t.orders, excluded).select("order_id", "customer_id", "order_purchase_timestamp")
              .join(paid, "order_id", "left").join(reviewed, "order_id", "left")
              .join(accounts, "customer_id", "inner"))
    activity = orders.groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("paid").alias("paid"),
        F.min("order_purchase_timestamp").alias("first_purchase_ts"),
        F.max("order_purchase_timestamp").alias("last_purchase_ts"),
        F.sum("reviews").alias("review_count"), F.sum("score_sum").alias("score_sum"),
        F.sum("scored").alias("scored"))
    _, grades = scoring.grade_customers(rfm_scores(t, excluded=excluded))
    return (people.join(activity, PERSON, "left")
            .join(grades.select(PERSON, "grade"), PERSON, "left")
            .select(PERSON, "account_count",
                    F.coalesce(F.col("order_count"), F.lit(0)).alias("order_count"),
                    F.coalesce(money("paid"), F.lit(0).cast("decimal(38,2)")).alias("total_paid"),
                    "first_purchase_ts", "last_purchase_ts",
                    F.coalesce(F.col("review_count"), F.lit(0)).cast("bigint").alias("review_count"),
                    ratio_half_up(F.col("score_sum"), F.col("scored"), 2).alias("avg_review_score"),
                    "grade"))


def cohort_retention_monthly(t: Tables, excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Persons grouped by the month of their first valid order, and how many of
    them buy again k months later (retention at 4 dp)."""
    active = (person_orders(t, None, known_only=True, excluded=excluded)
              .select(PERSON, month_start("order_purchase_timestamp").alias("month"))
              .distinct())
    # One row per person and active month: a window per person stays small.
    with_cohort = active.withColumn("cohort", F.min("month").over(Window.partitionBy(PERSON)))
    cells = (with_cohort.groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("month_offset"))
             .agg(F.count(F.lit(1)).alias("active_persons")))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_persons"))).over(Window.partitionBy("cohort"))
    return (cells.withColumn("cohort_size", size)
            .select(F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "month_offset", "active_persons",
                    "cohort_size", ratio_half_up(F.col("active_persons"), F.col("cohort_size"), 4).alias("retention")))


def delivery_performance_by_state(t: Tables, excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Per customer state (trimmed, upper-cased, NULL kept): delivered valid
    orders, mean delivery time in days (2 dp) and the share delivered after
    the promised day (4 dp).  Deliveries dated before the purchase are left out."""
    delivered, bought = F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp")
    orders = (valid_orders(t.orders, excluded)
              .where(delivered.isNotNull() & (delivered >= bought))
              .join(t.customers.select("customer_id", "customer_state"), "customer_id", "inner"))
    per_state = orders.groupBy(clean_state("customer_state").alias("customer_state")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum(F.timestamp_diff("MICROSECOND", bought, delivered).cast("decimal(38,0)")).alias("_micros"),
        F.count_if(F.to_date(delivered) > F.to_date("order_estimated_delivery_date")).alias("_late"))
    return per_state.select(
        "customer_state", "delivered_orders",
        ratio_half_up(F.col("_micros"), F.col("delivered_orders") * _MICROS_PER_DAY, 2).alias("avg_delivery_days"),
        ratio_half_up(F.col("_late"), F.col("delivered_orders"), 4).alias("late_share"))


def seller_scorecard(t: Tables, excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Per seller with lines in valid orders: units, distinct orders, sales,
    freight, late-shipping share (4 dp) and mean review score of its orders (2 dp).

    Lines are first rolled up per (seller, order) on the order partitioning,
    so a large shop's lines are combined before the per-seller shuffle, and
    each review is counted once per seller however many lines the order has.
    """
    orders = valid_orders(t.orders, excluded).select("order_id", "order_delivered_carrier_date")
    carrier, limit = F.col("order_delivered_carrier_date"), F.col("shipping_limit_date")
    per_order = (t.items.join(orders, "order_id", "inner")
                 .groupBy("seller_id", "order_id").agg(
                     F.count(F.lit(1)).alias("units"), F.sum("price").alias("sales"),
                     F.sum("freight_value").alias("freight"),
                     F.count_if(carrier > limit).alias("late"), F.count(carrier).alias("shipped")))
    reviewed = t.reviews.groupBy("order_id").agg(F.sum("review_score").alias("score_sum"),
                                                 F.count("review_score").alias("scored"))
    per_seller = (per_order.join(reviewed, "order_id", "left")
                  .groupBy("seller_id").agg(
                      F.sum("units").cast("bigint").alias("units"), F.count(F.lit(1)).alias("order_count"),
                      money(F.sum("sales")).alias("sales"), money(F.sum("freight")).alias("freight"),
                      F.sum("late").alias("_late"), F.sum("shipped").alias("_shipped"),
                      F.sum("score_sum").alias("_score_sum"), F.sum("scored").alias("_scored")))
    return (per_seller.join(t.sellers.select("seller_id"), "seller_id", "left_semi")
            .select("seller_id", "units", "order_count", "sales", "freight",
                    ratio_half_up(F.col("_late"), F.col("_shipped"), 4).alias("late_ship_share"),
                    ratio_half_up(F.col("_score_sum"), F.col("_scored"), 2).alias("avg_review_score")))


# Delivery delay buckets in calendar days against the promised date, earliest first.
DELAY_BUCKETS = (("early_8_plus", None, -8), ("early_1_7", -7, -1), ("on_time", 0, 0),
                 ("late_1_7", 1, 7), ("late_8_plus", 8, None))


def review_score_by_delay(t: Tables, excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Reviews (with a score) of delivered valid orders by arrival against the
    promised day: review count, mean score (2 dp), share of 1-2 star reviews (4 dp)."""
    orders = (valid_orders(t.orders, excluded).where(F.col("order_delivered_customer_date").isNotNull())
              .select("order_id", calendar_days("order_estimated_delivery_date",
                                                "order_delivered_customer_date").alias("delay")))
    bucket = None
    for label, low, high in DELAY_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (F.col("delay") >= low)
        if high is not None:
            cond = cond & (F.col("delay") <= high)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    reviews = (t.reviews.where(F.col("review_score").isNotNull()).select("order_id", "review_score")
               .join(orders, "order_id", "inner"))
    per_bucket = reviews.groupBy(bucket.alias("delay_bucket")).agg(
        F.count(F.lit(1)).alias("review_count"), F.sum("review_score").alias("_sum"),
        F.count_if(F.col("review_score") <= 2).alias("_low"))
    return per_bucket.select("delay_bucket", "review_count",
                             ratio_half_up(F.col("_sum"), F.col("review_count"), 2).alias("avg_score"),
                             ratio_half_up(F.col("_low"), F.col("review_count"), 4).alias("low_score_share"))


def payment_mix_monthly(t: Tables, excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Per purchase month and payment type (NULL kept) over valid orders:
    payments, total value (NULL without values) and mean instalments (2 dp)."""
    orders = valid_orders(t.orders, excluded).select("order_id", month_label("order_purchase_timestamp").alias("month"))
    grouped = t.payments.join(orders, "order_id", "inner").groupBy("month", "payment_type").agg(
        F.count(F.lit(1)).alias("payment_count"), money(F.sum("payment_value")).alias("total_value"),
        F.sum("payment_installments").alias("_inst"), F.count("payment_installments").alias("_n_inst"))
    return grouped.select("month", "payment_type", "payment_count", "total_value",
                          ratio_half_up(F.col("_inst"), F.col("_n_inst"), 2).alias("avg_installments"))


def named_products(t: Tables) -> DataFrame:
    """Per product: its category as an English name, or as the cleaned code when
    the lookup has no name for it (NULL stays NULL)."""
    # The lookup lists a few dozen names; it is broadcast only after its size is checked.
    names = broadcast_if_small(t.category_names.select(F.col("product_category_name").alias("_clean"),
                                                       "product_category_name_english"))
    return (t.products.select("product_id", clean_code("product_category_name").alias("_clean"))
            .join(names, "_clean", "left")
            .select("product_id", F.coalesce("product_category_name_english", "_clean").alias("category")))


def category_monthly_sales(t: Tables, excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Per English category name and purchase month over lines of valid orders
    whose product exists: units, distinct orders and item sales.  Category
    names are trimmed and lower-cased before the lookup; a name missing from
    the lookup is kept as cleaned."""
    orders = valid_orders(t.orders, excluded).select("order_id", month_label("order_purchase_timestamp").alias("month"))
    per_order_product = (t.items.join(orders, "order_id", "inner")
                         .groupBy("order_id", "month", "product_id")
                         .agg(F.count(F.lit(1)).alias("units"), F.sum("price").alias("sales")))
    per_order = (lookup(per_order_product, named_products(t), ["product_id"], best_sellers(t))
                 .groupBy("category", "month", "order_id").agg(F.sum("units").alias("units"),
                                                               F.sum("sales").alias("sales")))
    return per_order.groupBy("category", "month").agg(
        F.sum("units").cast("bigint").alias("units"), F.count(F.lit(1)).alias("order_count"),
        money(F.sum("sales")).alias("sales"))


def rfm_monthly_snapshots(t: Tables, first: str = "2017-01", last: str = "2018-09",
                          r_cuts=R_CUTS, f_cuts=F_CUTS, m_cuts=M_CUTS,
                          excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """RFM scoring as of the first day of every month from ``first`` to ``last``
    over the orders purchased before that day; persons per score cell.

    Orders are rolled up per person and month once; running totals per person
    give each person's state after every active month, and each state is
    expanded only over the snapshots it covers (until the person's next active
    month), so the work grows with persons x snapshots, not orders x snapshots.
    """
    snapshots = month_starts(first, last)
    lo, hi = F.lit(snapshots[0]), F.lit(snapshots[-1])
    orders = person_orders(t, "value", known_only=False, excluded=excluded)
    per_month = (orders.withColumn("month", month_start("order_purchase_timestamp"))
                 .where(F.col("month") < hi)
                 .groupBy(PERSON, "month").agg(F.max("order_purchase_timestamp").alias("last_ts"),
                                               F.count(F.lit(1)).alias("orders"),
                                               F.sum("order_paid").alias("paid")))
    w = Window.partitionBy(PERSON).orderBy("month")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = per_month.select(
        PERSON, "month", "last_ts",
        F.sum("orders").over(running).alias("frequency"),
        F.sum("paid").over(running).cast("decimal(38,2)").alias("monetary"),
        F.lead("month").over(w).alias("next_month"))
    start = F.greatest(F.add_months("month", 1), lo)
    end = F.least(F.coalesce("next_month", hi), hi)
    expanded = (states.where(start <= end)
                .select("last_ts", "frequency", "monetary",
                        F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("snapshot_date")))
    recency = elapsed_days("last_ts", F.col("snapshot_date").cast("timestamp_ntz"))
    scored = expanded.select("snapshot_date",
                             falling_score(recency, r_cuts).alias("r_score"),
                             rising_score("frequency", f_cuts).alias("f_score"),
                             rising_score("monetary", m_cuts).alias("m_score"))
    return scored.groupBy("snapshot_date", "r_score", "f_score", "m_score").agg(
        F.count(F.lit(1)).alias("customer_count"))


def grade_migration(t: Tables, before: dt.date = dt.date(2018, 3, 1), after: dt.date = dt.date(2018, 9, 3),
                    excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """How persons moved between grades from a scoring as of ``before`` to one
    as of ``after`` (each over the orders purchased before its date).

    Both scorings come from a single aggregate per person; 'NONE' marks
    persons who had no scored order yet at the first date.
    """
    orders = person_orders(t, "value", known_only=False, excluded=excluded, before=after)
    ts = F.col("order_purchase_timestamp")
    early = ts < ts_literal(before)
    people = orders.groupBy(PERSON).agg(
        F.max(F.when(early, ts)).alias("last_1"), F.count_if(early).alias("freq_1"),
        F.sum(F.when(early, F.col("order_paid"))).alias("mon_1"),
        F.max(ts).alias("last_2"), F.count(F.lit(1)).alias("freq_2"), F.sum("order_paid").alias("mon_2"))
    graded = people.select(
        F.when(F.col("freq_1") > 0, scoring.grade_from_metrics(F.col("last_1"), F.col("freq_1"), F.col("mon_1"), before))
        .otherwise(F.lit("NONE")).alias("from_grade"),
        scoring.grade_from_metrics(F.col("last_2"), F.col("freq_2"), F.col("mon_2"), after).alias("to_grade"))
    return graded.groupBy("from_grade", "to_grade").agg(F.count(F.lit(1)).alias("customer_count"))


__all__ = ["customer_360", "cohort_retention_monthly", "delivery_performance_by_state", "seller_scorecard",
           "review_score_by_delay", "payment_mix_monthly", "category_monthly_sales", "category_review_mix",
           "named_products", "rfm_monthly_snapshots", "grade_migration", "epoch_micros"]


def category_review_mix(t: Tables, excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Per category (English name): the reviews of valid orders holding at least
    one line of that category, per score 1..5, each score's percentage of the
    distinct reviewed orders (2 dp), that order count and the mean score of the
    scores 1..5 (2 dp).

    An order with lines in several categories counts once in each of them.
    Reviews are counted per order and the categories gathered per order
    before the join: both sides are then grouped on ``order_id`` (the join
    needs no further shuffle), and a category holding most orders meets only
    partial aggregates.
    """
    valid = valid_orders(t.orders, excluded).select("order_id")
    per_order = (t.reviews.join(valid, "order_id", "left_semi").groupBy("order_id")
                 .agg(*[F.count_if(F.col("review_score") == n).alias(f"c{n}") for n in range(1, 6)]))
    # A struct keeps the NULL category in the set; an order has only a few lines.
    categories = (lookup(t.items.select("order_id", "product_id"), named_products(t), ["product_id"], best_sellers(t))
                  .groupBy("order_id").agg(F.collect_set(F.struct("category")).alias("_cats")))
    per_category = (per_order.join(categories, "order_id", "inner")
                    .select(*[f"c{n}" for n in range(1, 6)], F.explode("_cats").alias("_cat"))
                    .groupBy(F.col("_cat.category").alias("category"))
                    .agg(*[F.sum(f"c{n}").cast("bigint").alias(f"c{n}") for n in range(1, 6)],
                         F.count(F.lit(1)).alias("order_count")))
    cols = ["category"]
    for n in range(1, 6):
        cols += [F.col(f"c{n}").alias(f"score_{n}_count"),
                 percent_half_up(f"c{n}", "order_count", 2).alias(f"score_{n}_pct")]
    scored = sum((F.col(f"c{n}") for n in range(1, 6)), F.lit(0))
    points = sum((F.col(f"c{n}") * n for n in range(1, 6)), F.lit(0))
    return per_category.select(*cols, "order_count", ratio_half_up(points, scored, 2).alias("mean_score"))
