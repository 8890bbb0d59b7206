"""Edge cases on the hand-made marketplace, with values worked out by hand."""

from decimal import Decimal

import pytest

from fixture_tables import c, fixture_tables, o, u
from mercato.operators import profiles, reports, rfm, scoring


@pytest.fixture(scope="module")
def t(spark):
    return fixture_tables(spark)


def by_person(rows, *cols):
    return {r["customer_unique_id"]: tuple(r[col] for col in cols) for r in rows}


def test_scores(t):
    rows = rfm.rfm_scores(t).collect()
    got = by_person(rows, "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")
    assert got == {
        u(1): (0, 4, Decimal("195.00"), 4, 4, 4),   # two accounts; purchase after as_of; on an M cut
        u(2): (119, 1, Decimal("65.00"), 4, 1, 2),  # 120 calendar days but 119 elapsed
        u(4): (360, 1, Decimal("64.99"), 1, 1, 1),  # on an R cut
        u(7): (120, 2, Decimal("130.00"), 3, 2, 3),
        u(8): (186, 1, Decimal("300.00"), 3, 1, 4),
        None: (240, 1, Decimal("30.00"), 2, 1, 1),  # an order without a known account
    }


def test_weighted_scores_and_grades(t):
    weighted = scoring.weighted_scores(rfm.rfm_scores(t))
    graded = {r["customer_unique_id"]: (r["total_score"], r["grade"]) for r in scoring.graded(weighted).collect()}
    assert graded == {
        u(1): (Decimal("4.00"), "BLACK"), u(2): (Decimal("1.89"), "BLUE"), u(4): (Decimal("1.00"), "WHITE"),
        u(7): (Decimal("2.45"), "BLACK"), u(8): (Decimal("2.13"), "RED"), None: (Decimal("1.22"), "WHITE"),
    }


def test_latest_orders_keep_invalid_ties(t):
    ids = sorted(r["order_id"] for r in rfm.latest_orders(t).collect())
    assert ids == [o(n) for n in (2, 3, 4, 6, 7, 8, 12, 14, 15)]


def test_rfm_base_uses_typed_payments(t):
    got = by_person(rfm.rfm_base(t).collect(), "frequency", "monetary")
    assert got[u(7)] == (1, Decimal("0.00"))
    assert got[u(1)] == (4, Decimal("195.00"))


def test_recency_and_ranks(t):
    got = by_person(rfm.rfm_percent_ranks(t).collect(), "recency_days", "r_rank", "f_rank", "m_rank")
    assert got == {
        u(1): (2, 1.0, 1.0, 0.8), u(2): (122, 0.8, 0.0, 0.6), u(8): (188, 0.6, 0.0, 1.0),
        None: (242, 0.4, 0.0, 0.2), u(4): (362, 0.2, 0.0, 0.4), u(7): (491, 0.0, 0.0, 0.0),
    }


def test_cume_dist_and_groups(t):
    got = by_person(rfm.frequency_cume_dist(t).collect(), "f_ratio")
    assert got == {u(1): (1.0,), u(2): (0.8,), u(4): (0.8,), u(7): (0.8,), u(8): (0.8,)}
    groups = {r["f_group"]: (r["customer_count"], r["portion"]) for r in rfm.frequency_groups(t).collect()}
    assert groups == {"F1": (4, 0.6667), "F2": (1, 0.1667), "F4": (1, 0.1667)}


def test_monetary_quartiles_by_rank(t):
    row = rfm.monetary_quartiles(t).collect()[0]
    assert [row[k] for k in ("min_value", "q1", "q2", "q3", "max_value")] == [
        Decimal("0.00"), Decimal("30.00"), Decimal("64.99"), Decimal("65.00"), Decimal("300.00")]


def test_contribution(t):
    scores = rfm.rfm_scores(t)
    effects = {r["r_score"]: r["contribution_effect"] for r in scoring.contribution(scores, "r_score").collect()}
    assert effects == {1: 0.497, 2: 0.229, 3: 1.643, 4: 0.994}
    totals = [scoring.contribution_total(scoring.contribution(scores, s)).collect()[0]["total_effect"]
              for s in ("r_score", "f_score", "m_score")]
    assert totals == [3.363, 3.363, 3.746]
    weights = scoring.contribution_weights(scores).collect()[0]
    assert (weights["r_weight"], weights["f_weight"], weights["m_weight"]) == (0.32, 0.32, 0.36)


def test_top_customers(t):
    rows = reports.top_customers(t).collect()
    assert len(rows) == 6
    assert tuple(rows[0]) == (u(1), 4, 6, Decimal("195.00"), Decimal("32.50"))
    assert tuple(rows[1]) == (u(7), 2, 3, Decimal("130.00"), Decimal("65.00"))
    assert by_person(rows, "order_count", "payment_count", "total_payment", "avg_payment_value")[u(5)] == (1, 0, None, None)


def test_monthly_orders(t):
    got = {r["month"]: tuple(r)[1:] for r in reports.monthly_orders_by_year(t).collect()}
    assert got["01"] == (0, 2, 2, 100.0)
    assert got["03"] == (0, 0, 1, None)
    assert got["05"] == (0, 1, 2, 200.0)
    assert got["09"] == (0, 1, 1, 100.0)
    assert got["10"] == (1, 0, 0, None)


def test_category_revenue_counts_payments_per_line(t):
    got = {r["category"]: r["revenue"] for r in reports.category_revenue(t).collect()}
    assert got == {"toys": Decimal("270.00"), "books": Decimal("264.99"), None: Decimal("65.00")}


def test_category_sales_share(t):
    got = {r["category"]: (r["sales_count"], r["sales_pct"]) for r in reports.category_sales_share(t).collect()}
    assert got == {"books": (5, 50.0), "toys": (4, 40.0), None: (1, 10.0)}
    as_written = reports.category_sales_share(t, excluded=("unavailable",)).collect()
    assert {r["category"]: (r["sales_count"], r["sales_pct"]) for r in as_written} == {
        "books": (5, 45.455), "toys": (5, 45.455), None: (1, 9.091)}


def test_named_categories(t):
    top = [tuple(r) for r in reports.top_categories(t).collect()]
    assert top == [("toys", 3, Decimal("270.00")), ("books", 4, Decimal("264.99"))]
    bottom = [tuple(r) for r in reports.bottom_categories(t).collect()]
    assert bottom == list(reversed(top))


def test_review_mix(t):
    monthly = {r["period"]: r for r in reports.review_mix(t, "yy-MM", 2018, 12).collect()}
    jan = monthly["18-01"]
    assert (jan["order_count"], jan["score_3_count"], jan["score_3_pct"], jan["score_4_count"], jan["score_4_pct"]) \
        == (2, 2, 100.0, 1, 50.0)
    slipped = {r["period"]: r for r in reports.review_mix(t, "yy-MM", 2018, 12, as_written=True).collect()}
    assert (slipped["18-01"]["score_3_count"], slipped["18-01"]["score_3_pct"]) == (6, 50.0)
    yearly = reports.review_mix(t, "yyyy", 2018, None).collect()
    assert len(yearly) == 1 and yearly[0]["order_count"] == 4
    assert [yearly[0][f"score_{n}_count"] for n in range(1, 6)] == [0, 1, 2, 1, 1]
    assert [yearly[0][f"score_{n}_pct"] for n in range(1, 6)] == [0.0, 25.0, 50.0, 25.0, 25.0]


def test_category_growth(t):
    got = {r["category"]: tuple(r)[1:] for r in reports.category_growth(t).collect()}
    assert got["toys"] == (2, 2, 4, Decimal("60.00"), Decimal("130.00"), 116.67, 0.0)
    assert got[None] == (3, 2, 5, Decimal("5.00"), Decimal("365.00"), 7200.0, -33.33)
    assert got["books"] == (3, 2, 5, Decimal("124.99"), Decimal("150.00"), 20.01, -33.33)


def test_describe_interpolates(t):
    rows = {r["metric"]: r for r in profiles.describe_metrics(rfm.rfm_base(t)).collect()}
    m = rows["monetary"]
    assert (m["p25"], m["p50"], m["p75"]) == pytest.approx((38.7475, 64.995, 162.5))
