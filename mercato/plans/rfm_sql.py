"""Reference SQL (DuckDB) for the RFM analyses, one constant per analysis."""

from __future__ import annotations

from mercato.plans.sqlparts import grade_expr, percent, ratio, scores_cte, weighted_cte, with_clean

_BASE = """
base AS (
    SELECT c.customer_unique_id, max(o.order_purchase_timestamp) AS last_purchase_ts,
           CAST(count(DISTINCT o.order_id) AS BIGINT) AS frequency,
           CAST(round(sum(p.payment_value), 2) AS DECIMAL(38,2)) AS monetary
    FROM valid_orders o
    JOIN payments_c p ON p.order_id = o.order_id AND p.payment_type IS NOT NULL
    LEFT JOIN customers c ON c.customer_id = o.customer_id
    GROUP BY c.customer_unique_id
)"""

_RECENCY = """
recency AS (
    SELECT *, CAST(date_diff('day', CAST(last_purchase_ts AS DATE), DATE '2018-09-05') AS INTEGER) AS recency_days
    FROM base
)"""

RFM_BASE_SQL = with_clean(_BASE) + "SELECT * FROM base"

LATEST_ORDERS_SQL = with_clean("""
latest AS (
    SELECT customer_id, max(order_purchase_timestamp) AS ts
    FROM valid_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
)""") + """
SELECT o.order_id, c.customer_unique_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date
FROM orders_c o
JOIN latest l ON l.customer_id = o.customer_id AND l.ts = o.order_purchase_timestamp
LEFT JOIN customers c ON c.customer_id = o.customer_id
"""

RFM_RECENCY_SQL = with_clean(_BASE, _RECENCY) + "SELECT * FROM recency"

RFM_PERCENT_RANKS_SQL = with_clean(_BASE, _RECENCY, """
ranked AS (
    SELECT *, count(*) OVER () AS n,
           rank() OVER (ORDER BY recency_days DESC) - 1 AS r_before,
           rank() OVER (ORDER BY frequency ASC) - 1 AS f_before,
           rank() OVER (ORDER BY monetary ASC NULLS FIRST) - 1 AS m_before
    FROM recency
)""") + f"""
SELECT customer_unique_id, last_purchase_ts, frequency, monetary, recency_days,
       CASE WHEN n = 1 THEN 0.0 ELSE {ratio('r_before', 'n - 1', 2)} END AS r_rank,
       CASE WHEN n = 1 THEN 0.0 ELSE {ratio('f_before', 'n - 1', 2)} END AS f_rank,
       CASE WHEN n = 1 THEN 0.0 ELSE {ratio('m_before', 'n - 1', 2)} END AS m_rank
FROM ranked
"""

FREQUENCY_CUME_DIST_SQL = with_clean("""
known AS (
    SELECT c.customer_unique_id, CAST(count(DISTINCT o.order_id) AS BIGINT) AS frequency
    FROM valid_orders o
    JOIN payments_c p ON p.order_id = o.order_id AND p.payment_type IS NOT NULL
    JOIN customers c ON c.customer_id = o.customer_id
    GROUP BY c.customer_unique_id
)""") + f"""
SELECT customer_unique_id, frequency,
       {ratio('count(*) OVER (ORDER BY frequency)', 'count(*) OVER ()', 2)} AS f_ratio
FROM known
"""

FREQUENCY_GROUPS_SQL = with_clean("""
known AS (
    SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS frequency
    FROM valid_orders o JOIN customers c ON c.customer_id = o.customer_id
    GROUP BY c.customer_unique_id
),
grouped AS (
    SELECT 'F' || CAST(1 + CAST(frequency >= 2 AS INTEGER) + CAST(frequency >= 3 AS INTEGER)
                         + CAST(frequency >= 4 AS INTEGER) AS VARCHAR) AS f_group,
           CAST(count(*) AS BIGINT) AS customer_count
    FROM known GROUP BY 1
)""") + f"""
SELECT f_group, customer_count, {ratio('customer_count', 'sum(customer_count) OVER ()', 4)} AS portion
FROM grouped
"""

MONETARY_QUARTILES_SQL = with_clean(_BASE, """
ranked AS (
    SELECT monetary, rank() OVER (ORDER BY monetary ASC NULLS FIRST) - 1 AS before, count(*) OVER () AS n
    FROM base
)""") + """
SELECT CAST(min(monetary) AS DECIMAL(38,2)) AS min_value,
       CAST(max(monetary) FILTER (WHERE monetary IS NOT NULL AND before * 4 <= n - 1) AS DECIMAL(38,2)) AS q1,
       CAST(max(monetary) FILTER (WHERE monetary IS NOT NULL AND before * 2 <= n - 1) AS DECIMAL(38,2)) AS q2,
       CAST(max(monetary) FILTER (WHERE monetary IS NOT NULL AND before * 4 <= 3 * (n - 1)) AS DECIMAL(38,2)) AS q3,
       CAST(max(monetary) AS DECIMAL(38,2)) AS max_value
FROM ranked
"""

RFM_SCORES_SQL = with_clean(scores_cte()) + "SELECT * FROM scores"


def _contribution(score: str) -> str:
    return with_clean(scores_cte(), f"""
grouped AS (
    SELECT {score}, count(*) AS cnt, sum(monetary) AS revenue, sum(CAST(monetary * 100 AS HUGEINT)) AS rev_cents
    FROM scores GROUP BY {score}
),
totals AS (
    SELECT *, sum(cnt) OVER () AS all_cnt, sum(rev_cents) OVER () AS all_cents FROM grouped
)""") + f"""
SELECT {score}, CAST(cnt AS BIGINT) AS customer_count, {ratio('cnt', 'all_cnt', 4)} AS customer_share,
       CAST(revenue AS DECIMAL(38,2)) AS revenue, {ratio('rev_cents', 'all_cents', 2)} AS revenue_share,
       {ratio('rev_cents * all_cnt', 'all_cents * cnt', 3)} AS contribution_effect
FROM totals
"""


def _total(score: str) -> str:
    return (f"SELECT CAST(sum(CAST(contribution_effect AS DECIMAL(10,3))) AS DOUBLE) AS total_effect "
            f"FROM ({_contribution(score)}) AS contributions")


RECENCY_CONTRIBUTION_SQL = _contribution("r_score")
FREQUENCY_CONTRIBUTION_SQL = _contribution("f_score")
MONETARY_CONTRIBUTION_SQL = _contribution("m_score")
RECENCY_CONTRIBUTION_TOTAL_SQL = _total("r_score")
FREQUENCY_CONTRIBUTION_TOTAL_SQL = _total("f_score")
MONETARY_CONTRIBUTION_TOTAL_SQL = _total("m_score")

SCORE_GRID_SQL = with_clean(scores_cte(), """
cells AS (SELECT r_score, f_score, m_score, count(*) AS cnt FROM scores GROUP BY ALL)""") + f"""
SELECT CAST(r_score + f_score + m_score AS INTEGER) AS total_score, r_score, f_score, m_score,
       CAST(cnt AS BIGINT) AS customer_count, {ratio('cnt', 'sum(cnt) OVER ()', 4)} AS ratio
FROM cells
"""


def _dimension_total(score: str) -> str:
    return f"""(SELECT sum(CAST(contribution_effect AS DECIMAL(10,3))) FROM (
    SELECT {ratio('rev_cents * all_cnt', 'all_cents * cnt', 3)} AS contribution_effect
    FROM (SELECT *, sum(cnt) OVER () AS all_cnt, sum(rev_cents) OVER () AS all_cents FROM (
        SELECT {score}, count(*) AS cnt, sum(CAST(monetary * 100 AS HUGEINT)) AS rev_cents
        FROM scores GROUP BY {score}) AS g) AS t) AS e)"""


CONTRIBUTION_WEIGHTS_SQL = with_clean(scores_cte(), f"""
totals AS (
    SELECT CAST({_dimension_total('r_score')} * 1000 AS HUGEINT) AS tr,
           CAST({_dimension_total('f_score')} * 1000 AS HUGEINT) AS tf,
           CAST({_dimension_total('m_score')} * 1000 AS HUGEINT) AS tm
)""") + f"""
SELECT {ratio('tr', 'tr + tf + tm', 2)} AS r_weight, {ratio('tf', 'tr + tf + tm', 2)} AS f_weight,
       {ratio('tm', 'tr + tf + tm', 2)} AS m_weight
FROM totals
"""

WEIGHTED_SCORES_SQL = with_clean(scores_cte(), weighted_cte()) + "SELECT * FROM weighted"

SCORE_RANK_CUTOFFS_SQL = with_clean(scores_cte(), weighted_cte(), """
ranked AS (
    SELECT total_score, rank() OVER (ORDER BY total_score) - 1 AS before, count(*) OVER () AS n FROM weighted
)""") + f"""
SELECT CASE WHEN n = 1 THEN 0.0 ELSE {ratio('before', 'n - 1', 2)} END AS total_rank,
       max(total_score) AS total_score
FROM ranked GROUP BY 1
"""

GRADE_SUMMARY_SQL = with_clean(scores_cte(), weighted_cte(), f"""
graded AS (
    SELECT {grade_expr()} AS grade, count(*) AS cnt, sum(CAST(total_score * 100 AS HUGEINT)) AS score_cents
    FROM weighted GROUP BY 1
)""") + f"""
SELECT grade, CAST(cnt AS BIGINT) AS customer_count, {ratio('cnt', 'sum(cnt) OVER ()', 4)} AS portion,
       {ratio('score_cents', 'cnt * 100', 2)} AS avg_score
FROM graded
"""

__all__ = [name for name in dir() if name.endswith("_SQL")] + ["percent"]
