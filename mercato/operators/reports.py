"""Order, category and review reports.

Order lines are rolled up per order (or per order and product) on the
``order_id`` partitioning before they meet products, so a best-selling
product never travels as raw lines: only its partial sums do.  Category
revenue pairs every order line with every payment of its order, as the
original reports did; an order's payment therefore counts once per line and
categories can add up to more than was paid.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.numeric import cents, growth_pct_half_up, mean_money_half_up, money, percent_half_up
from mercato.functions.timefns import in_year, in_years
from mercato.operators.rfm import EXCLUDED_STATUSES, PERSON, valid_orders
from mercato.operators.skew import frequent_keys, lookup
from mercato.sources.tables import Tables


def _top(df: DataFrame, k: int | None, *order) -> DataFrame:
    ordered = df.orderBy(*order)
    return ordered.limit(k) if k is not None else ordered


def top_customers(t: Tables, k: int = 10, excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """The k persons with the most valid orders, with payment count, total paid
    and mean payment per valued payment row (2 dp).  Unpaid orders count;
    a person who paid nothing has NULL money and payment count 0."""
    per_order = t.payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.count("payment_value").alias("n_valued"),
        F.sum("payment_value").alias("paid"))
    orders = (valid_orders(t.orders, excluded).select("order_id", "customer_id")
              .join(t.customers.select("customer_id", PERSON), "customer_id", "inner")
              .join(per_order, "order_id", "left"))
    people = orders.groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("n_payments"), F.lit(0)).cast("bigint").alias("payment_count"),
        F.sum("paid").alias("_paid"),
        F.sum("n_valued").alias("_valued"))
    result = people.select(PERSON, "order_count", "payment_count", money("_paid").alias("total_payment"),
                           mean_money_half_up(F.col("_paid"), F.col("_valued")).alias("avg_payment_value"))
    return _top(result, k, F.col("order_count").desc(), F.col(PERSON).asc_nulls_first())


def monthly_orders_by_year(t: Tables, years: Sequence[int] = (2016, 2017, 2018), base_year: int = 2017,
                           compare_year: int = 2018, excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Valid orders per calendar month ('01'..'12'), one zero-filled column per
    year, and compare / base x 100 (2 dp).  A month appears when it has a valid
    order in any year."""
    orders = valid_orders(t.orders, excluded).select(
        F.date_format("order_purchase_timestamp", "MM").alias("month"),
        F.year("order_purchase_timestamp").alias("_year"))
    counts = orders.groupBy("month").agg(
        *[F.count_if(F.col("_year") == y).alias(f"orders_{y}") for y in years])
    return counts.withColumn(
        "ratio_pct", percent_half_up(F.col(f"orders_{compare_year}"), F.col(f"orders_{base_year}"), 2))


def _delivered_valid(t: Tables, excluded: Sequence[str]) -> DataFrame:
    return (valid_orders(t.orders, excluded)
            .where(F.col("order_delivered_customer_date").isNotNull())
            .select("order_id"))


def best_sellers(t: Tables) -> DataFrame:
    """The few products that hold a notable share of all order lines."""
    return frequent_keys(t.raw["order_items"].select("product_id"), ["product_id"])


def _lines_per_order_product(t: Tables, orders: DataFrame) -> DataFrame:
    """Order lines of ``orders`` counted per (order, product)."""
    return (t.items.join(orders, "order_id", "left_semi")
            .groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("lines")))


def category_revenue(t: Tables, k: int = 10, excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """The k categories (NULL kept) with the largest payment revenue over
    delivered valid orders that have a payment, pairing every line with every
    payment of its order (2 dp)."""
    paid = t.payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    orders = _delivered_valid(t, excluded).join(paid, "order_id", "inner")
    per_product = (t.items.join(orders, "order_id", "inner")
                   .groupBy("product_id").agg(F.sum("paid").alias("paid")))
    per_category = (per_product.join(t.products.select("product_id", "product_category_name"), "product_id")
                    .groupBy(F.col("product_category_name").alias("category"))
                    .agg(money(F.sum("paid")).alias("revenue")))
    return _top(per_category, k, F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_first())


def category_sales_share(t: Tables, k: int = 10, excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """The k categories (NULL kept) with the most lines in valid orders, with
    their percentage (3 dp) of all such lines, taken before the limit."""
    orders = valid_orders(t.orders, excluded).select("order_id")
    per_product = (t.items.join(orders, "order_id", "left_semi")
                   .groupBy("product_id").agg(F.count(F.lit(1)).alias("lines")))
    per_category = (per_product.join(t.products.select("product_id", "product_category_name"), "product_id")
                    .groupBy(F.col("product_category_name").alias("category"))
                    .agg(F.sum("lines").cast("bigint").alias("sales_count")))
    # One row per category: the grand total over this small aggregate is cheap.
    with_pct = per_category.withColumn(
        "sales_pct", percent_half_up(F.col("sales_count"), F.sum("sales_count").over(Window.partitionBy()), 3))
    return _top(with_pct, k, F.col("sales_count").desc(), F.col("category").asc_nulls_first())


def named_category_revenue(t: Tables, excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Per named category over delivered valid orders: distinct orders and
    line x payment revenue (NULL when no payment value).  Unpaid orders count."""
    paid = t.payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    lines = _lines_per_order_product(t, _delivered_valid(t, excluded))
    named = t.products.where(F.col("product_category_name").isNotNull()).select(
        "product_id", F.col("product_category_name").alias("category"))
    per_order = (lookup(lines, named, ["product_id"], best_sellers(t))
                 .groupBy("category", "order_id").agg(F.sum("lines").alias("lines"))
                 .join(paid, "order_id", "left"))
    return per_order.groupBy("category").agg(
        F.count(F.lit(1)).alias("order_count"),
        money(F.sum(F.col("lines") * F.col("paid"))).alias("revenue"))


def top_categories(t: Tables, k: int = 10, excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """The k named categories with the largest revenue (NULL revenue last)."""
    return _top(named_category_revenue(t, excluded), k,
                F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_first())


def bottom_categories(t: Tables, k: int = 10, excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """The k named categories with the smallest revenue (NULL revenue first)."""
    return _top(named_category_revenue(t, excluded), k,
                F.col("revenue").asc_nulls_first(), F.col("category").asc_nulls_first())


def review_mix(t: Tables, period_pattern: str, year: int | None = 2018, k: int | None = 12,
               as_written: bool = False, excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Reviews of existing valid orders answered in ``year``, per period of the
    answer time: reviews per score, each score's percentage of the distinct
    reviewed orders (2 dp) and that order count.  NULL scores count only
    toward the orders.  ``as_written`` reproduces the original monthly report's
    two slips (three-star reviews counted three times; the three-star
    percentage taken from four-star reviews)."""
    reviews = t.reviews if year is None else t.reviews_where(in_year("review_answer_timestamp", year))
    reviews = reviews.join(valid_orders(t.orders, excluded).select("order_id"), "order_id", "left_semi")
    reviews = reviews.select("order_id", "review_score",
                             F.date_format("review_answer_timestamp", period_pattern).alias("period"))
    per_order = reviews.groupBy("period", "order_id").agg(
        *[F.count_if(F.col("review_score") == n).alias(f"c{n}") for n in range(1, 6)])
    per_period = per_order.groupBy("period").agg(
        *[F.sum(f"c{n}").cast("bigint").alias(f"c{n}") for n in range(1, 6)],
        F.count(F.lit(1)).alias("order_count"))
    cols = ["period"]
    for n in range(1, 6):
        count = F.col(f"c{n}")
        pct_source = count
        if as_written and n == 3:
            count, pct_source = count * 3, F.col("c4")
        cols += [count.cast("bigint").alias(f"score_{n}_count"),
                 percent_half_up(pct_source, F.col("order_count"), 2).alias(f"score_{n}_pct")]
    result = per_period.select(*cols, "order_count")
    return _top(result, k, F.col("period").asc()) if k is not None else result


def category_growth(t: Tables, base_year: int = 2017, compare_year: int = 2018, k: int = 10,
                    excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Per category over distinct (category, order, year, payment value) tuples
    of valid orders of the two years that have a payment: tuple counts and
    payment sums per year, growth rates (2 dp), and the k smallest total counts.

    An order's distinct payment values are reduced to a count and a sum before
    they meet its categories (NULL for orders without lines or with unknown
    products), so the tuples are counted without ever being listed.
    """
    first, last = min(base_year, compare_year), max(base_year, compare_year)
    orders = (valid_orders(t.orders_where(in_years("order_purchase_timestamp", first, last)), excluded)
              .select("order_id", F.year("order_purchase_timestamp").alias("_year")))
    per_order = (t.payments.join(orders, "order_id")
                 .groupBy("order_id", "_year", "payment_value").agg(F.lit(1).alias("_one"))
                 .groupBy("order_id", "_year")
                 .agg(F.count(F.lit(1)).alias("n_values"), F.sum("payment_value").alias("value_sum")))
    # Lines are filtered by the orders alone: with per_order, Spark would work out the payments again.
    lines = t.items.select("order_id", "product_id").join(orders, "order_id", "left_semi")
    categories = (lookup(lines, t.products.select("product_id", "product_category_name"), ["product_id"],
                         best_sellers(t), "left")
                  .select("order_id", F.col("product_category_name").alias("category")))
    tuples = per_order.join(categories, "order_id", "left").dropDuplicates(["order_id", "category"])
    is_base, is_compare = F.col("_year") == base_year, F.col("_year") == compare_year
    grown = tuples.groupBy("category").agg(
        F.sum(F.when(is_base, F.col("n_values")).otherwise(0)).cast("bigint").alias("base_count"),
        F.sum(F.when(is_compare, F.col("n_values")).otherwise(0)).cast("bigint").alias("compare_count"),
        F.sum(F.when(is_base, F.col("value_sum"))).cast("decimal(38,2)").alias("base_payment"),
        F.sum(F.when(is_compare, F.col("value_sum"))).cast("decimal(38,2)").alias("compare_payment"))
    result = grown.select(
        "category", "base_count", "compare_count",
        (F.col("base_count") + F.col("compare_count")).alias("total_count"),
        "base_payment", "compare_payment",
        growth_pct_half_up(cents("compare_payment"), cents("base_payment")).alias("payment_growth_pct"),
        growth_pct_half_up(F.col("compare_count"), F.col("base_count")).alias("count_growth_pct"))
    return _top(result, k, F.col("total_count").asc(), F.col("category").asc_nulls_first())
