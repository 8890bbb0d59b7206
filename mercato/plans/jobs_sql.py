"""Reference SQL (DuckDB) for the table-writing jobs and the streaming results."""

from __future__ import annotations

from mercato.plans.insights_sql import _graded_with_derived_weights
from mercato.plans.rfm_sql import RFM_SCORES_SQL
from mercato.plans.sqlparts import ratio, with_clean

_ORDER_COLUMNS = ("order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, "
                  "order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date")

CONFORM_ORDERS_SQL = with_clean() + f"""
SELECT {_ORDER_COLUMNS} FROM orders_c
WHERE NOT coalesce(order_delivered_customer_date < order_purchase_timestamp, FALSE)
"""

CONFORM_PAYMENTS_SQL = with_clean() + """
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM payments_c WHERE order_id IN (SELECT order_id FROM shop_orders)
"""

CONFORM_ORDER_ITEMS_SQL = with_clean() + """
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
FROM items_c
WHERE order_id IN (SELECT order_id FROM shop_orders) AND product_id IN (SELECT product_id FROM products)
"""


def _collapse(c: str) -> str:
    return f"nullif(trim(regexp_replace({c}, '\\s+', ' ', 'g')), '')"


CONFORM_REVIEWS_SQL = with_clean() + f"""
SELECT review_id, order_id, review_score, {_collapse('review_comment_title')} AS review_comment_title,
       {_collapse('review_comment_message')} AS review_comment_message, review_creation_date, review_answer_timestamp
FROM reviews_c WHERE order_id IN (SELECT order_id FROM shop_orders)
"""

RFM_SCORING_JOB_SQL = RFM_SCORES_SQL
PUBLISH_SCORES_VIEW_SQL = RFM_SCORES_SQL

CUSTOMER_GRADING_JOB_SQL = with_clean(*_graded_with_derived_weights()) + """
SELECT customer_unique_id, r_score, f_score, m_score, total_score, grade FROM grades
"""

PERSON_METRICS_SQL = with_clean() + """
SELECT c.customer_unique_id, max(o.order_purchase_timestamp) AS last_purchase_ts,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS frequency, CAST(sum(p.payment_value) AS DECIMAL(38,2)) AS monetary
FROM valid_orders o
JOIN payments_c p ON p.order_id = o.order_id AND p.payment_value IS NOT NULL
LEFT JOIN customers c ON c.customer_id = o.customer_id
GROUP BY c.customer_unique_id
"""

RFM_INCREMENTAL_MERGE_SQL = PERSON_METRICS_SQL

ORDER_RECONCILIATION_SQL = with_clean("""
ids AS (SELECT order_id FROM orders_c UNION SELECT order_id FROM items_c UNION SELECT order_id FROM payments_c),
amounts AS (
    SELECT order_id,
           CAST(coalesce((SELECT sum(price + freight_value) FROM items_c i WHERE i.order_id = ids.order_id), 0)
                AS DECIMAL(38,2)) AS charged,
           CAST(coalesce((SELECT sum(payment_value) FROM payments_c p WHERE p.order_id = ids.order_id), 0)
                AS DECIMAL(38,2)) AS paid
    FROM ids
)""") + """
SELECT order_id, charged, paid, CAST(paid - charged AS DECIMAL(38,2)) AS difference,
       CASE WHEN order_id NOT IN (SELECT order_id FROM orders_c) THEN 'unknown_order'
            WHEN order_id NOT IN (SELECT order_id FROM items_c) THEN 'no_lines'
            WHEN paid = 0 THEN 'unpaid' WHEN paid < charged THEN 'underpaid' WHEN paid > charged THEN 'overpaid'
            ELSE 'balanced' END AS outcome
FROM amounts
"""

GRADES_PUBLICATION_JOB_SQL = with_clean(*_graded_with_derived_weights(), """
persons AS (
    SELECT DISTINCT upper(trim(c.customer_state)) AS customer_state, g.grade, g.customer_unique_id
    FROM grades g JOIN customers c USING (customer_unique_id)
)""") + f"""
SELECT customer_state, grade, count(*) AS customer_count,
       {ratio('count(*)', 'sum(count(*)) OVER (PARTITION BY customer_state)', 4)} AS share
FROM persons GROUP BY customer_state, grade
"""

ORDER_FACTS_JOB_SQL = with_clean("""
lines AS (SELECT order_id, count(*) AS units, sum(price) AS sales, sum(freight_value) AS freight FROM items_c GROUP BY 1),
paid AS (SELECT order_id, sum(payment_value) AS paid FROM payments_c GROUP BY 1),
scores AS (SELECT order_id, avg(review_score) AS score FROM reviews_c GROUP BY 1)""") + """
SELECT o.order_id, strftime(o.order_purchase_timestamp, '%Y-%m') AS month, o.order_status, c.customer_unique_id,
       upper(trim(c.customer_state)) AS customer_state, coalesce(units, 0) AS units, coalesce(sales, 0) AS sales,
       coalesce(freight, 0) AS freight, coalesce(paid, 0) AS paid, score AS avg_review_score,
       CASE WHEN o.order_delivered_customer_date >= o.order_purchase_timestamp
            THEN date_diff('day', o.order_estimated_delivery_date, o.order_delivered_customer_date) END AS delay_days
FROM orders_c o LEFT JOIN customers c USING (customer_id) LEFT JOIN lines USING (order_id)
LEFT JOIN paid USING (order_id) LEFT JOIN scores USING (order_id)
"""
