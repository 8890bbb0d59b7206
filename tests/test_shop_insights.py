"""Recommendations, review words and reconciliation on small made-up shops."""

import glob
import os
from collections import Counter
from dataclasses import replace
from decimal import Decimal
from itertools import permutations

from pyspark.sql import functions as F

from fixture_tables import fixture_tables, o
from mercato.operators.recommendations import companions
from mercato.operators.reconciliation import reconcile_orders
from mercato.operators.reviews import review_words
from mercato.plans import jobs
from mercato.sources.tables import load_tables


def test_recommendations_equal_counting_all_pairs(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    valid = {r["order_id"] for r in t.orders.where("order_status NOT IN ('canceled', 'unavailable')").collect()}
    baskets, together = {}, Counter()
    for r in t.items.select("order_id", "product_id").collect():
        if r["order_id"] in valid:
            baskets.setdefault(r["order_id"], set()).add(r["product_id"])
    held = Counter(p for basket in baskets.values() for p in basket)
    together.update(pair for basket in baskets.values() for pair in permutations(basket, 2))
    ranked = {}
    for (product, other), n in sorted(together.items(), key=lambda x: (-x[1], x[0])):
        ranked.setdefault(product, []).append((other, n))
    rows = companions(t, k=3).collect()
    assert max(held.values()) > 0.05 * sum(held.values())  # a best seller
    assert len(rows) == sum(min(3, len(others)) for others in ranked.values())
    for r in rows:
        assert ranked[r["product_id"]][r["position"] - 1] == (r["companion_id"], r["orders_together"])
        assert abs(r["share"] - r["orders_together"] / held[r["product_id"]]) <= 0.00005001


def test_words_of_reviews(spark):
    rows = [(1, 1, "Ótimo!! ótimo\nATÉ 10x"), (2, 5, "ate até\r\n😀produto"), (3, 2, "日本 é"), (4, None, "ótimo"),
            (5, 3, None), (6, 4, "  123 "), (7, 4, "ÓTIMO")]
    reviews = spark.createDataFrame([(i, i, s, m) for i, s, m in rows],
                                    "review_id long, order_id long, review_score int, review_comment_message string")
    found = {r["word"]: tuple(r)[1:] for r in review_words(replace(fixture_tables(spark), reviews=reviews)).collect()}
    assert found == {"ótimo": (2, 2.5, 0.5), "até": (2, 3.0, 0.5), "x": (1, 1.0, 1.0), "ate": (1, 5.0, 0.0),
                     "produto": (1, 5.0, 0.0), "日本": (1, 2.0, 1.0), "e": (1, 2.0, 1.0)}


def test_outcomes_of_reconciliation(spark):
    t = fixture_tables(spark)
    lost = spark.createDataFrame([(99, Decimal("5.00"))], "order_id long, payment_value decimal(18,2)")
    exact = spark.createDataFrame([(o(3), Decimal("-9.00"))], "order_id long, payment_value decimal(18,2)")
    payments = t.payments.select("order_id", "payment_value").union(lost).union(exact)
    rows = {r["order_id"]: tuple(r)[1:] for r in reconcile_orders(replace(t, payments=payments)).collect()}
    assert rows[o(1)] == (Decimal("33.00"), Decimal("70.00"), Decimal("37.00"), "overpaid")
    assert rows[o(3)] == (Decimal("11.00"), Decimal("11.00"), Decimal("0.00"), "balanced")
    assert rows[o(7)] == (Decimal("11.00"), Decimal("0.00"), Decimal("-11.00"), "unpaid")
    assert rows[o(14)] == (Decimal("0.00"), Decimal("300.00"), Decimal("300.00"), "no_lines")
    assert rows[99] == (Decimal("0.00"), Decimal("5.00"), Decimal("5.00"), "unknown_order")
    assert len(rows) == 16


def test_orders_out_of_balance_get_a_table_and_no_money_is_lost(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    shared = spark.conf.get("spark.checkpoint.dir").removeprefix("file:")
    before = set(glob.glob(f"{shared}/mercato/order_reconciliation/*"))
    result = jobs.order_reconciliation(spark, root)
    (folder,) = set(glob.glob(f"{shared}/mercato/order_reconciliation/*")) - before
    exceptions = spark.read.parquet(f"{folder}/exceptions")
    assert 0 < exceptions.count() == result.where("outcome <> 'balanced'").count() < result.count()

    t = load_tables(spark, root)
    charged, paid = result.agg(F.sum("charged"), F.sum("paid")).first()
    assert charged == t.items.agg(F.sum(F.col("price") + F.col("freight_value"))).first()[0]
    assert paid == t.payments.agg(F.sum("payment_value")).first()[0]
