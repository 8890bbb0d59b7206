"""Reference SQL (DuckDB) for the order, category and review reports."""

from __future__ import annotations

from mercato.plans.sqlparts import VALID, clean, percent, with_clean

TOP_CUSTOMERS_SQL = with_clean() + """
SELECT c.customer_unique_id, CAST(count(DISTINCT o.order_id) AS BIGINT) AS order_count,
       CAST(count(p.order_id) AS BIGINT) AS payment_count,
       CAST(round(sum(p.payment_value), 2) AS DECIMAL(38,2)) AS total_payment,
       CAST(CASE WHEN count(p.payment_value) = 0 THEN NULL
            ELSE ((2 * sum(CAST(p.payment_value * 100 AS HUGEINT)) + count(p.payment_value))
                  // (2 * count(p.payment_value))) / 100 END AS DECIMAL(38,2)) AS avg_payment_value
FROM customers c
JOIN valid_orders o ON o.customer_id = c.customer_id
LEFT JOIN payments_c p ON p.order_id = o.order_id
GROUP BY c.customer_unique_id
ORDER BY order_count DESC, c.customer_unique_id ASC NULLS FIRST
LIMIT 10
"""

MONTHLY_ORDERS_BY_YEAR_SQL = with_clean("""
counts AS (
    SELECT strftime(order_purchase_timestamp, '%m') AS month,
           CAST(count(DISTINCT order_id) FILTER (WHERE year(order_purchase_timestamp) = 2016) AS BIGINT) AS orders_2016,
           CAST(count(DISTINCT order_id) FILTER (WHERE year(order_purchase_timestamp) = 2017) AS BIGINT) AS orders_2017,
           CAST(count(DISTINCT order_id) FILTER (WHERE year(order_purchase_timestamp) = 2018) AS BIGINT) AS orders_2018
    FROM valid_orders GROUP BY 1
)""") + f"""
SELECT month, orders_2016, orders_2017, orders_2018, {percent('orders_2018', 'orders_2017', 2)} AS ratio_pct
FROM counts
"""

CATEGORY_REVENUE_SQL = with_clean() + """
SELECT pr.product_category_name AS category, CAST(round(sum(p.payment_value), 2) AS DECIMAL(38,2)) AS revenue
FROM items_c i
JOIN products pr ON pr.product_id = i.product_id
JOIN valid_orders o ON o.order_id = i.order_id AND o.order_delivered_customer_date IS NOT NULL
JOIN payments_c p ON p.order_id = o.order_id
GROUP BY 1
ORDER BY revenue DESC NULLS LAST, category ASC NULLS FIRST
LIMIT 10
"""


def _sales_share(excluded: str) -> str:
    return with_clean(f"""
lines AS (
    SELECT pr.product_category_name AS category, CAST(count(*) AS BIGINT) AS sales_count
    FROM items_c i
    JOIN orders_c o ON o.order_id = i.order_id
    JOIN products pr ON pr.product_id = i.product_id
    WHERE o.order_status IS NOT NULL AND o.order_status NOT IN ({excluded})
    GROUP BY 1
)""") + f"""
SELECT category, sales_count, {percent('sales_count', 'sum(sales_count) OVER ()', 3)} AS sales_pct
FROM lines
ORDER BY sales_count DESC, category ASC NULLS FIRST
LIMIT 10
"""


CATEGORY_SALES_SHARE_SQL = _sales_share("'canceled', 'unavailable'")
CATEGORY_SALES_SHARE_AS_WRITTEN_SQL = _sales_share("'unavailable'")


def _named_categories(order: str) -> str:
    return with_clean() + f"""
SELECT pr.product_category_name AS category, CAST(count(DISTINCT o.order_id) AS BIGINT) AS order_count,
       CAST(round(sum(p.payment_value), 2) AS DECIMAL(38,2)) AS revenue
FROM products pr
JOIN items_c i ON i.product_id = pr.product_id
JOIN valid_orders o ON o.order_id = i.order_id AND o.order_delivered_customer_date IS NOT NULL
LEFT JOIN payments_c p ON p.order_id = o.order_id
WHERE pr.product_category_name IS NOT NULL
GROUP BY 1
ORDER BY {order}, category ASC NULLS FIRST
LIMIT 10
"""


TOP_CATEGORIES_SQL = _named_categories("revenue DESC NULLS LAST")
BOTTOM_CATEGORIES_SQL = _named_categories("revenue ASC NULLS FIRST")


def _review_mix(pattern: str, limit: str, as_written: bool = False, year_filter: bool = True) -> str:
    counts = {n: f"count(*) FILTER (WHERE r.review_score = {n})" for n in range(1, 6)}
    cols = []
    for n in range(1, 6):
        count, pct_src = counts[n], counts[n]
        if as_written and n == 3:
            count, pct_src = f"3 * {counts[3]}", counts[4]
        cols.append(f"CAST({count} AS BIGINT) AS score_{n}_count, "
                    f"{percent(pct_src, 'count(DISTINCT r.order_id)', 2)} AS score_{n}_pct")
    where = "WHERE year(r.review_answer_timestamp) = 2018" if year_filter else ""
    return with_clean() + f"""
SELECT strftime(r.review_answer_timestamp, '{pattern}') AS period, {', '.join(cols)},
       CAST(count(DISTINCT r.order_id) AS BIGINT) AS order_count
FROM reviews_c r
JOIN valid_orders o ON o.order_id = r.order_id
{where}
GROUP BY 1
ORDER BY period
{limit}
"""


REVIEW_MIX_MONTHLY_SQL = _review_mix("%y-%m", "LIMIT 12")
REVIEW_MIX_MONTHLY_AS_WRITTEN_SQL = _review_mix("%y-%m", "LIMIT 12", as_written=True)
REVIEW_MIX_YEARLY_SQL = _review_mix("%Y", "")
CATEGORY_GROWTH_SQL = with_clean("""
tuples AS (
    SELECT DISTINCT pr.product_category_name AS category, o.order_id, year(o.order_purchase_timestamp) AS yr,
           p.payment_value
    FROM payments_c p
    JOIN valid_orders o ON o.order_id = p.order_id
    LEFT JOIN items_c i ON i.order_id = o.order_id
    LEFT JOIN products pr ON pr.product_id = i.product_id
    WHERE o.order_purchase_timestamp >= TIMESTAMP '2017-01-01' AND o.order_purchase_timestamp < TIMESTAMP '2019-01-01'
),
grown AS (
    SELECT category,
           CAST(count(*) FILTER (WHERE yr = 2017) AS BIGINT) AS base_count,
           CAST(count(*) FILTER (WHERE yr = 2018) AS BIGINT) AS compare_count,
           CAST(sum(payment_value) FILTER (WHERE yr = 2017) AS DECIMAL(38,2)) AS base_payment,
           CAST(sum(payment_value) FILTER (WHERE yr = 2018) AS DECIMAL(38,2)) AS compare_payment
    FROM tuples GROUP BY category
)""") + f"""
SELECT category, base_count, compare_count, base_count + compare_count AS total_count, base_payment, compare_payment,
       {percent('CAST(compare_payment * 100 AS HUGEINT) - CAST(base_payment * 100 AS HUGEINT)',
                'CAST(base_payment * 100 AS HUGEINT)', 2)} AS payment_growth_pct,
       {percent('compare_count - base_count', 'base_count', 2)} AS count_growth_pct
FROM grown
ORDER BY total_count ASC, category ASC NULLS FIRST
LIMIT 10
"""

__all__ = [name for name in dir() if name.endswith("_SQL")] + ["VALID", "clean"]
