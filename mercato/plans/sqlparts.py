"""Pieces of DuckDB SQL shared by the reference SQL of the analyses.

The reference SQL states each analysis the plain way — join first, DISTINCT
counts, global window functions — over views named after the tables.  Tests
run it in DuckDB and compare with the Spark plans, which compute the same
numbers in a shuffle-friendly order.
"""

from __future__ import annotations

_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def clean(c: str) -> str:
    """SQL: a code trimmed of surrounding white space and lower-cased."""
    return f"lower({_TRIM.format(c=c)})"


def ratio(num: str, den: str, places: int) -> str:
    """SQL: num / den of whole numbers, rounded half away from zero, as DOUBLE."""
    s = 10 ** places
    n, d = f"CAST(({num}) AS HUGEINT)", f"CAST(({den}) AS HUGEINT)"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
            f"((2 * abs({n}) * {s} + abs({d})) // (2 * abs({d}))) / {s}.0 + 0.0 END)")


def percent(num: str, den: str, places: int) -> str:
    """SQL: num / den * 100 rounded half away from zero to ``places`` decimals."""
    s = 10 ** (places + 2)
    n, d = f"CAST(({num}) AS HUGEINT)", f"CAST(({den}) AS HUGEINT)"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
            f"((2 * abs({n}) * {s} + abs({d})) // (2 * abs({d}))) / {10 ** places}.0 + 0.0 END)")


def cents(c: str) -> str:
    """SQL: a 2-decimal amount as whole cents."""
    return f"CAST(({c}) * 100 AS HUGEINT)"


VALID = "order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')"

CLEAN_TABLES = f"""
orders_c AS (
    SELECT order_id, customer_id, {clean('order_status')} AS order_status,
           order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
           order_delivered_customer_date, order_estimated_delivery_date
    FROM (SELECT DISTINCT * FROM shop_orders)
),
valid_orders AS (SELECT * FROM orders_c WHERE {VALID}),
payments_c AS (
    SELECT order_id, payment_sequential, {clean('payment_type')} AS payment_type,
           payment_installments, payment_value
    FROM (SELECT DISTINCT * FROM order_payments)
),
items_c AS (SELECT DISTINCT * FROM order_items),
reviews_c AS (SELECT DISTINCT * FROM order_reviews)
"""


def with_clean(*ctes: str) -> str:
    """A WITH clause holding the cleaned tables and the given extra CTEs."""
    return "WITH " + ",\n".join([CLEAN_TABLES.strip()] + [c.strip() for c in ctes]) + "\n"


def scores_cte(as_of: str = "2018-09-03 00:00:00", before: bool = False, name: str = "scores") -> str:
    """CTE: the scored persons, joining payments row by row and counting distinct orders."""
    cut = f"AND o.order_purchase_timestamp < TIMESTAMP '{as_of}'" if before else ""
    return f"""
{name}_metrics AS (
    SELECT c.customer_unique_id, max(o.order_purchase_timestamp) AS last_ts,
           count(DISTINCT o.order_id) AS frequency, sum(p.payment_value) AS monetary
    FROM valid_orders o
    JOIN payments_c p ON p.order_id = o.order_id AND p.payment_value IS NOT NULL
    LEFT JOIN customers c ON c.customer_id = o.customer_id
    WHERE TRUE {cut}
    GROUP BY c.customer_unique_id
),
{name} AS (
    SELECT customer_unique_id,
           CAST(date_sub('day', last_ts, TIMESTAMP '{as_of}') AS BIGINT) AS recency_days,
           CAST(frequency AS BIGINT) AS frequency, CAST(monetary AS DECIMAL(38,2)) AS monetary,
           CAST(4 - (CAST(date_sub('day', last_ts, TIMESTAMP '{as_of}') >= 120 AS INTEGER)
                   + CAST(date_sub('day', last_ts, TIMESTAMP '{as_of}') >= 240 AS INTEGER)
                   + CAST(date_sub('day', last_ts, TIMESTAMP '{as_of}') >= 360 AS INTEGER)) AS INTEGER) AS r_score,
           CAST(1 + CAST(frequency >= 2 AS INTEGER) + CAST(frequency >= 3 AS INTEGER)
                  + CAST(frequency >= 4 AS INTEGER) AS INTEGER) AS f_score,
           CAST(1 + CAST(monetary >= 65 AS INTEGER) + CAST(monetary >= 130 AS INTEGER)
                  + CAST(monetary >= 195 AS INTEGER) AS INTEGER) AS m_score
    FROM {name}_metrics
)"""


def weighted_cte(source: str = "scores", name: str = "weighted") -> str:
    """CTE: the scores with the fixed-weight total score."""
    return f"""
{name} AS (
    SELECT *, CAST(round(0.22 * r_score + 0.55 * f_score + 0.23 * m_score, 2) AS DECIMAL(10,2)) AS total_score
    FROM {source}
)"""


def grade_expr(c: str = "total_score") -> str:
    """SQL: the customer grade of a weighted score."""
    return (f"CASE WHEN {c} <= 1.67 THEN 'WHITE' WHEN {c} <= 1.90 THEN 'BLUE' "
            f"WHEN {c} <= 2.13 THEN 'RED' WHEN {c} IS NOT NULL THEN 'BLACK' END")
