"""Reference SQL (DuckDB) for the customer, seller, delivery and cohort insights."""

from __future__ import annotations

from mercato.plans.sqlparts import clean, grade_expr, percent, ratio, scores_cte, weighted_cte, with_clean


def _graded_with_derived_weights() -> list[str]:
    """CTEs: scores, derived weights and every person's grade with them."""
    def total(score: str) -> str:
        return f"""(SELECT sum(CAST(e AS DECIMAL(10,3))) FROM (
            SELECT {ratio('rev * all_cnt', 'all_rev * cnt', 3)} AS e FROM (
                SELECT *, sum(cnt) OVER () AS all_cnt, sum(rev) OVER () AS all_rev FROM (
                    SELECT {score}, count(*) AS cnt, sum(CAST(monetary * 100 AS HUGEINT)) AS rev
                    FROM scores GROUP BY {score}) g) t) x)"""
    return [scores_cte(), f"""
totals AS (
    SELECT CAST({total('r_score')} * 1000 AS HUGEINT) AS tr, CAST({total('f_score')} * 1000 AS HUGEINT) AS tf,
           CAST({total('m_score')} * 1000 AS HUGEINT) AS tm
),
weights AS (
    SELECT CAST({ratio('tr', 'tr + tf + tm', 2)} AS DECIMAL(10,2)) AS wr,
           CAST({ratio('tf', 'tr + tf + tm', 2)} AS DECIMAL(10,2)) AS wf,
           CAST({ratio('tm', 'tr + tf + tm', 2)} AS DECIMAL(10,2)) AS wm
    FROM totals
),
graded AS (
    SELECT s.customer_unique_id, s.r_score, s.f_score, s.m_score,
           CAST(round(s.r_score * w.wr + s.f_score * w.wf + s.m_score * w.wm, 2) AS DECIMAL(10,2)) AS total_score
    FROM scores s CROSS JOIN weights w
),
grades AS (SELECT *, {grade_expr()} AS grade FROM graded)"""]


CUSTOMER_360_SQL = with_clean(*_graded_with_derived_weights(), """
person_orders AS (
    SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp
    FROM valid_orders o JOIN customers c ON c.customer_id = o.customer_id
),
activity AS (
    SELECT po.customer_unique_id, count(*) AS order_count,
           min(po.order_purchase_timestamp) AS first_ts, max(po.order_purchase_timestamp) AS last_ts
    FROM person_orders po GROUP BY 1
),
money AS (
    SELECT po.customer_unique_id, sum(p.payment_value) AS paid
    FROM person_orders po JOIN payments_c p ON p.order_id = po.order_id GROUP BY 1
),
revs AS (
    SELECT po.customer_unique_id, count(DISTINCT (r.review_id, r.order_id)) AS review_count,
           sum(r.review_score) AS score_sum, count(r.review_score) AS scored
    FROM person_orders po JOIN reviews_c r ON r.order_id = po.order_id GROUP BY 1
),
people AS (SELECT customer_unique_id, count(*) AS account_count FROM customers GROUP BY 1)""") + f"""
SELECT p.customer_unique_id, CAST(p.account_count AS BIGINT) AS account_count,
       CAST(coalesce(a.order_count, 0) AS BIGINT) AS order_count,
       CAST(coalesce(m.paid, 0) AS DECIMAL(38,2)) AS total_paid,
       a.first_ts AS first_purchase_ts, a.last_ts AS last_purchase_ts,
       CAST(coalesce(r.review_count, 0) AS BIGINT) AS review_count,
       {ratio('r.score_sum', 'r.scored', 2)} AS avg_review_score, g.grade
FROM people p
LEFT JOIN activity a ON a.customer_unique_id = p.customer_unique_id
LEFT JOIN money m ON m.customer_unique_id = p.customer_unique_id
LEFT JOIN revs r ON r.customer_unique_id = p.customer_unique_id
LEFT JOIN grades g ON g.customer_unique_id = p.customer_unique_id
"""

COHORT_RETENTION_MONTHLY_SQL = with_clean("""
active AS (
    SELECT DISTINCT c.customer_unique_id, date_trunc('month', o.order_purchase_timestamp) AS month
    FROM valid_orders o JOIN customers c ON c.customer_id = o.customer_id
),
cohorts AS (SELECT customer_unique_id, min(month) AS cohort FROM active GROUP BY 1),
cells AS (
    SELECT k.cohort, CAST(date_diff('month', k.cohort, a.month) AS INTEGER) AS month_offset,
           count(DISTINCT a.customer_unique_id) AS active_persons
    FROM active a JOIN cohorts k ON k.customer_unique_id = a.customer_unique_id GROUP BY 1, 2
),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY 1)""") + f"""
SELECT strftime(c.cohort, '%Y-%m') AS cohort_month, c.month_offset, CAST(c.active_persons AS BIGINT) AS active_persons,
       CAST(s.cohort_size AS BIGINT) AS cohort_size, {ratio('c.active_persons', 's.cohort_size', 4)} AS retention
FROM cells c JOIN sizes s ON s.cohort = c.cohort
"""

DELIVERY_PERFORMANCE_BY_STATE_SQL = with_clean("""
delivered AS (
    SELECT upper(regexp_replace(c.customer_state, '^\\s+|\\s+$', '', 'g')) AS customer_state,
           epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp) AS micros,
           CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE) AS late
    FROM valid_orders o JOIN customers c ON c.customer_id = o.customer_id
    WHERE o.order_delivered_customer_date IS NOT NULL
      AND o.order_delivered_customer_date >= o.order_purchase_timestamp
)""") + f"""
SELECT customer_state, CAST(count(*) AS BIGINT) AS delivered_orders,
       {ratio('sum(micros)', 'count(*) * 86400000000', 2)} AS avg_delivery_days,
       {ratio('count(*) FILTER (WHERE late)', 'count(*)', 4)} AS late_share
FROM delivered GROUP BY 1
"""

SELLER_SCORECARD_SQL = with_clean("""
lines AS (
    SELECT i.seller_id, i.order_id, i.price, i.freight_value, i.shipping_limit_date, o.order_delivered_carrier_date
    FROM items_c i JOIN valid_orders o ON o.order_id = i.order_id
    WHERE i.seller_id IN (SELECT seller_id FROM sellers)
),
seller_reviews AS (
    SELECT s.seller_id, sum(r.review_score) AS score_sum, count(r.review_score) AS scored
    FROM (SELECT DISTINCT seller_id, order_id FROM lines) s JOIN reviews_c r ON r.order_id = s.order_id
    GROUP BY 1
),
agg AS (
    SELECT seller_id, count(*) AS units, count(DISTINCT order_id) AS order_count, sum(price) AS sales,
           sum(freight_value) AS freight,
           count(*) FILTER (WHERE order_delivered_carrier_date > shipping_limit_date) AS late,
           count(order_delivered_carrier_date) AS shipped
    FROM lines GROUP BY 1
)""") + f"""
SELECT a.seller_id, CAST(a.units AS BIGINT) AS units, CAST(a.order_count AS BIGINT) AS order_count,
       CAST(a.sales AS DECIMAL(38,2)) AS sales, CAST(a.freight AS DECIMAL(38,2)) AS freight,
       {ratio('a.late', 'a.shipped', 4)} AS late_ship_share, {ratio('r.score_sum', 'r.scored', 2)} AS avg_review_score
FROM agg a LEFT JOIN seller_reviews r ON r.seller_id = a.seller_id
"""

REVIEW_SCORE_BY_DELAY_SQL = with_clean("""
delays AS (
    SELECT r.review_score,
           date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS d
    FROM reviews_c r JOIN valid_orders o ON o.order_id = r.order_id
    WHERE o.order_delivered_customer_date IS NOT NULL AND r.review_score IS NOT NULL
)""") + f"""
SELECT CASE WHEN d <= -8 THEN 'early_8_plus' WHEN d <= -1 THEN 'early_1_7' WHEN d = 0 THEN 'on_time'
            WHEN d <= 7 THEN 'late_1_7' ELSE 'late_8_plus' END AS delay_bucket,
       CAST(count(*) AS BIGINT) AS review_count, {ratio('sum(review_score)', 'count(*)', 2)} AS avg_score,
       {ratio('count(*) FILTER (WHERE review_score <= 2)', 'count(*)', 4)} AS low_score_share
FROM delays GROUP BY 1
"""

PAYMENT_MIX_MONTHLY_SQL = with_clean() + f"""
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, p.payment_type,
       CAST(count(*) AS BIGINT) AS payment_count, CAST(sum(p.payment_value) AS DECIMAL(38,2)) AS total_value,
       {ratio('sum(p.payment_installments)', 'count(p.payment_installments)', 2)} AS avg_installments
FROM payments_c p JOIN valid_orders o ON o.order_id = p.order_id
GROUP BY 1, 2
"""

CATEGORY_MONTHLY_SALES_SQL = with_clean(f"""
named AS (
    SELECT pr.product_id, coalesce(cn.product_category_name_english, {clean('pr.product_category_name')}) AS category
    FROM products pr
    LEFT JOIN category_names cn ON cn.product_category_name = {clean('pr.product_category_name')}
)""") + """
SELECT n.category, strftime(o.order_purchase_timestamp, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS units,
       CAST(count(DISTINCT i.order_id) AS BIGINT) AS order_count, CAST(sum(i.price) AS DECIMAL(38,2)) AS sales
FROM items_c i JOIN valid_orders o ON o.order_id = i.order_id JOIN named n ON n.product_id = i.product_id
GROUP BY 1, 2
"""


# Review score mix per English category over reviews of valid orders.
CATEGORY_REVIEW_MIX_SQL = with_clean(f"""
named AS (
    SELECT pr.product_id, coalesce(cn.product_category_name_english, {clean('pr.product_category_name')}) AS category
    FROM products pr
    LEFT JOIN category_names cn ON cn.product_category_name = {clean('pr.product_category_name')}
)""", """
order_categories AS (
    SELECT DISTINCT i.order_id, n.category FROM items_c i JOIN named n ON n.product_id = i.product_id
)""", """
valid_reviews AS (
    SELECT order_id, review_score FROM reviews_c WHERE order_id IN (SELECT order_id FROM valid_orders)
)""") + f"""
SELECT c.category,
       {", ".join(f"CAST(count(*) FILTER (WHERE r.review_score = {n}) AS BIGINT) AS score_{n}_count, "
                  f"{percent(f'count(*) FILTER (WHERE r.review_score = {n})', 'count(DISTINCT r.order_id)', 2)}"
                  f" AS score_{n}_pct" for n in range(1, 6))},
       CAST(count(DISTINCT r.order_id) AS BIGINT) AS order_count,
       {ratio('sum(r.review_score) FILTER (WHERE r.review_score BETWEEN 1 AND 5)',
              'count(*) FILTER (WHERE r.review_score BETWEEN 1 AND 5)', 2)} AS mean_score
FROM valid_reviews r JOIN order_categories c ON c.order_id = r.order_id
GROUP BY 1
"""

def _snapshot(as_of: str) -> str:
    return scores_cte(as_of, before=True, name="s_" + as_of[:10].replace("-", "_"))


_SNAPSHOT_DATES = [f"{y}-{m:02d}-01" for y in (2017, 2018) for m in range(1, 13) if (y, m) <= (2018, 9)]

RFM_MONTHLY_SNAPSHOTS_SQL = with_clean(*[_snapshot(d + " 00:00:00") for d in _SNAPSHOT_DATES]) + "\nUNION ALL\n".join(
    f"SELECT DATE '{d}' AS snapshot_date, r_score, f_score, m_score, CAST(count(*) AS BIGINT) AS customer_count "
    f"FROM s_{d.replace('-', '_')} GROUP BY ALL" for d in _SNAPSHOT_DATES)

GRADE_MIGRATION_SQL = with_clean(
    scores_cte("2018-03-01 00:00:00", before=True, name="first_scores"),
    scores_cte("2018-09-03 00:00:00", before=True, name="second_scores"),
    weighted_cte("first_scores", "first_w"), weighted_cte("second_scores", "second_w")) + f"""
SELECT coalesce({grade_expr('a.total_score')}, 'NONE') AS from_grade, {grade_expr('b.total_score')} AS to_grade,
       CAST(count(*) AS BIGINT) AS customer_count
FROM second_w b LEFT JOIN first_w a ON a.customer_unique_id IS NOT DISTINCT FROM b.customer_unique_id
GROUP BY 1, 2
"""

PURCHASE_HISTORY_FEATURES_SQL = with_clean("""
person_orders AS (
    SELECT o.order_id, c.customer_unique_id AS person, o.order_purchase_timestamp AS ts,
           (SELECT sum(payment_value) FROM payments_c p WHERE p.order_id = o.order_id) AS paid
    FROM valid_orders o JOIN customers c USING (customer_id)
)""") + """
SELECT o.order_id, o.person AS customer_unique_id, o.ts AS order_purchase_timestamp,
       CAST(count(*) FILTER (e.ts < o.ts) AS BIGINT) AS previous_orders,
       CAST(coalesce(sum(e.paid) FILTER (e.ts < o.ts), 0) AS DECIMAL(38,2)) AS previous_spend,
       date_sub('day', max(e.ts) FILTER (e.ts < o.ts), o.ts) AS days_since_previous,
       date_sub('day', o.ts, min(e.ts) FILTER (e.ts > o.ts)) AS days_to_next
FROM person_orders o JOIN person_orders e USING (person)
GROUP BY o.order_id, o.person, o.ts
"""

PRODUCT_RECOMMENDATIONS_SQL = with_clean("""
held AS (SELECT DISTINCT order_id, product_id FROM items_c WHERE order_id IN (SELECT order_id FROM valid_orders))""") + f"""
SELECT a.product_id, CAST(row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id) AS INTEGER)
           AS position,
       b.product_id AS companion_id, count(*) AS orders_together,
       {ratio('count(*)', 'SELECT count(*) FROM held h WHERE h.product_id = a.product_id', 4)} AS share
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id
QUALIFY position <= 5
"""

REVIEW_WORDS_SQL = with_clean("""
words AS (
    SELECT DISTINCT review_id, order_id, review_score, lower(unnest(regexp_extract_all(review_comment_message, '\\p{L}+'))) AS word
    FROM reviews_c WHERE review_score IS NOT NULL AND review_comment_message IS NOT NULL
)""") + f"""
SELECT word, count(*) AS review_count, {ratio('sum(review_score)', 'count(*)', 2)} AS avg_score,
       {ratio('count(*) FILTER (review_score <= 2)', 'count(*)', 4)} AS low_score_share
FROM words GROUP BY word
"""

SELLER_RFM_SQL = with_clean("""
metrics AS (
    SELECT i.seller_id, date_sub('day', max(o.order_purchase_timestamp), TIMESTAMP '2018-09-03') AS recency_days,
           count(DISTINCT o.order_id) AS frequency, sum(i.price) AS monetary
    FROM items_c i JOIN valid_orders o USING (order_id) GROUP BY i.seller_id
),
scored AS (
    SELECT *, 4 - (recency_days >= 120)::INT - (recency_days >= 240)::INT - (recency_days >= 360)::INT AS r_score,
           least(frequency, 4) AS f_score, 1 + (monetary >= 65)::INT + (monetary >= 130)::INT + (monetary >= 195)::INT AS m_score
    FROM metrics
)""") + """
SELECT *, CAST(0.22 * r_score + 0.55 * f_score + 0.23 * m_score AS DECIMAL(10,2)) AS total_score FROM scored
"""

REPURCHASE_SURVIVAL_SQL = with_clean("""
instants AS (
    SELECT DISTINCT c.customer_unique_id AS person, o.order_purchase_timestamp AS ts
    FROM valid_orders o JOIN customers c USING (customer_id) WHERE o.order_purchase_timestamp < TIMESTAMP '2018-09-03'
),
following AS (SELECT ts, lead(ts) OVER (PARTITION BY person ORDER BY ts) AS next FROM instants),
waits AS (SELECT date_sub('day', ts, coalesce(next, TIMESTAMP '2018-09-03')) AS days_away, next IS NOT NULL AS ended FROM following),
ends AS (SELECT days_away, count(*) AS returned FROM waits WHERE ended GROUP BY days_away),
risks AS (SELECT *, (SELECT count(*) FROM waits w WHERE w.days_away >= e.days_away) AS at_risk FROM ends e)""") + """
SELECT days_away, at_risk, returned, product(1 - returned / at_risk) OVER (ORDER BY days_away) AS still_away FROM risks
"""

GRADE_CATEGORY_PREFERENCES_SQL = with_clean(*_graded_with_derived_weights(), f"""
persons AS (SELECT customer_unique_id AS person, grade FROM grades WHERE customer_unique_id IS NOT NULL),
bought AS (
    SELECT DISTINCT p.person, p.grade, coalesce(n.product_category_name_english, {clean('d.product_category_name')}) AS category
    FROM valid_orders o JOIN customers c USING (customer_id) JOIN persons p ON p.person = c.customer_unique_id
    JOIN items_c i USING (order_id) JOIN products d USING (product_id)
    LEFT JOIN category_names n ON n.product_category_name = {clean('d.product_category_name')}
),
shares AS (
    SELECT grade, category, count(*) AS buyers, count(*) / (SELECT count(*) FROM persons p WHERE p.grade = b.grade) AS share
    FROM bought b GROUP BY grade, category
)""") + """
SELECT *, share / (sum(buyers) OVER (PARTITION BY category) / (SELECT count(*) FROM persons)) AS preference FROM shares
"""
