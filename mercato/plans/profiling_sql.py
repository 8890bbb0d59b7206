"""Reference SQL (DuckDB) for the distribution profiles.

Quantiles are written out as the sorted values at positions floor(h) and
floor(h) + 1 with h = p (n - 1), interpolated as lo + (hi - lo) * frac.
"""

from __future__ import annotations

from mercato.plans.rfm_sql import _BASE
from mercato.plans.sqlparts import with_clean

RFM_PREVIEW_SQL = with_clean(_BASE) + """
SELECT customer_unique_id, last_purchase_ts, frequency, monetary FROM base
ORDER BY monetary ASC NULLS FIRST, customer_unique_id ASC NULLS FIRST LIMIT 5
"""

_VALUES = """
vals AS (
    SELECT 'R' AS metric, epoch_us(last_purchase_ts) / 1000000.0 AS value FROM base
    UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE) FROM base
    UNION ALL SELECT 'monetary', CAST(monetary AS DOUBLE) FROM base WHERE monetary IS NOT NULL
),
ordered AS (
    SELECT metric, value, row_number() OVER (PARTITION BY metric ORDER BY value) - 1 AS pos,
           count(*) OVER (PARTITION BY metric) AS n
    FROM vals
)"""


def _quantile(p: float, source: str = "ordered") -> str:
    h = f"({p} * (o.n - 1))"
    return (f"(SELECT lo.value + (coalesce(hi.value, lo.value) - lo.value) * ({h} - floor({h})) FROM {source} lo "
            f"LEFT JOIN {source} hi ON hi.metric = lo.metric AND hi.pos = lo.pos + 1 "
            f"WHERE lo.metric = o.metric AND lo.pos = CAST(floor({h}) AS BIGINT))")


RFM_HISTOGRAM_SQL = with_clean(_BASE, _VALUES, f"""
stats AS (
    SELECT o.metric, o.n, min(o.value) AS mn, max(o.value) AS mx,
           {_quantile(0.25)} AS p25, {_quantile(0.75)} AS p75
    FROM ordered o GROUP BY o.metric, o.n
),
layout AS (
    SELECT metric, n, mn, mx - mn AS rng,
           CASE WHEN mx = mn THEN 1 ELSE CAST(least(greatest(
               CASE WHEN p75 - p25 > 0 THEN ceil((mx - mn) / (2.0 * (p75 - p25) * pow(CAST(n AS DOUBLE), -1.0 / 3)))
                    ELSE floor(sqrt(CAST(n AS DOUBLE))) END, 1), 50) AS INTEGER) END AS bins
    FROM stats
),
layout2 AS (
    SELECT *, CASE WHEN rng = 0 THEN mn - 0.5 ELSE mn END AS low,
           CASE WHEN rng = 0 THEN 1.0 ELSE rng / bins END AS width
    FROM layout
),
binned AS (
    SELECT v.metric, CASE WHEN l.rng = 0 THEN 1
                          ELSE least(CAST(floor((v.value - l.mn) / l.width) AS INTEGER) + 1, l.bins) END AS bin,
           count(*) AS cnt
    FROM vals v JOIN layout2 l ON l.metric = v.metric GROUP BY 1, 2
)""") + """
SELECT l.metric, CAST(b.bin AS INTEGER) AS bin, l.low + (b.bin - 1) * l.width AS bin_low,
       l.low + b.bin * l.width AS bin_high, CAST(coalesce(x.cnt, 0) AS BIGINT) AS row_count,
       coalesce(x.cnt, 0) / (l.n * l.width) AS density
FROM layout2 l
CROSS JOIN LATERAL (SELECT unnest(range(1, l.bins + 1)) AS bin) b
LEFT JOIN binned x ON x.metric = l.metric AND x.bin = b.bin
"""

DESCRIBE_METRICS_SQL = with_clean(_BASE, _VALUES, """
units AS (
    SELECT 'frequency' AS metric, CAST(frequency AS HUGEINT) AS u, 1 AS scale FROM base
    UNION ALL SELECT 'monetary', CAST(monetary * 100 AS HUGEINT), 100 FROM base WHERE monetary IS NOT NULL
),
moments AS (
    SELECT metric, count(*) AS n, sum(u) AS s1, sum(u * u) AS s2, max(scale) AS scale FROM units GROUP BY metric
)""") + f"""
SELECT m.metric, CAST(m.n AS BIGINT) AS row_count, CAST(m.s1 AS DOUBLE) / m.n / m.scale AS mean,
       CASE WHEN m.n >= 2 THEN sqrt(CAST(m.n * m.s2 - m.s1 * m.s1 AS DOUBLE) / CAST(m.n * (m.n - 1) AS DOUBLE))
            / m.scale END AS std,
       (SELECT min(value) FROM ordered WHERE metric = m.metric) AS min_value,
       (SELECT {_quantile(0.25)} FROM (SELECT DISTINCT metric, n FROM ordered) o WHERE o.metric = m.metric) AS p25,
       (SELECT {_quantile(0.5)} FROM (SELECT DISTINCT metric, n FROM ordered) o WHERE o.metric = m.metric) AS p50,
       (SELECT {_quantile(0.75)} FROM (SELECT DISTINCT metric, n FROM ordered) o WHERE o.metric = m.metric) AS p75,
       (SELECT max(value) FROM ordered WHERE metric = m.metric) AS max_value
FROM moments m
"""


def _ts_quantile(p: float) -> str:
    h = f"({p} * (s.n - 1))"
    return (f"(SELECT to_timestamp(0)::TIMESTAMP + to_microseconds(CAST(floor((lo.u + (coalesce(hi.u, lo.u) - lo.u) "
            f"* ({h} - floor({h}))) / 1000000) AS BIGINT) * 1000000) FROM micros lo "
            f"LEFT JOIN micros hi ON hi.pos = lo.pos + 1 WHERE lo.pos = CAST(floor({h}) AS BIGINT))")


DESCRIBE_LAST_PURCHASE_SQL = with_clean(_BASE, """
micros AS (
    SELECT epoch_us(last_purchase_ts) AS u, row_number() OVER (ORDER BY last_purchase_ts) - 1 AS pos FROM base
),
summary AS (SELECT count(*) AS n, sum(CAST(u AS HUGEINT)) AS s, min(u) AS mn, max(u) AS mx FROM micros)""") + f"""
SELECT CAST(s.n AS BIGINT) AS row_count,
       TIMESTAMP '1970-01-01' + to_microseconds(CAST((s.s // s.n) // 1000000 AS BIGINT) * 1000000) AS mean,
       TIMESTAMP '1970-01-01' + to_microseconds(CAST(s.mn // 1000000 AS BIGINT) * 1000000) AS min_value,
       {_ts_quantile(0.25).replace("to_timestamp(0)::TIMESTAMP", "TIMESTAMP '1970-01-01'")} AS p25,
       {_ts_quantile(0.5).replace("to_timestamp(0)::TIMESTAMP", "TIMESTAMP '1970-01-01'")} AS p50,
       {_ts_quantile(0.75).replace("to_timestamp(0)::TIMESTAMP", "TIMESTAMP '1970-01-01'")} AS p75,
       TIMESTAMP '1970-01-01' + to_microseconds(CAST(s.mx // 1000000 AS BIGINT) * 1000000) AS max_value
FROM summary s
"""
