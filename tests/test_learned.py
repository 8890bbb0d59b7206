"""Learned analyses: late deliveries and how customer segments fit held-out persons."""

import os
from bisect import bisect_left, bisect_right
from dataclasses import replace

from pyspark.sql import functions as F

from mercato.operators.deliveries import FEATURES, delivery_features, late_delivery_risk
from mercato.plans import approximate
from mercato.sources.tables import load_tables


def share_ranked_rightly(rows):
    late = [r["late_risk"] for r in rows if r["was_late"]]
    punctual = sorted(r["late_risk"] for r in rows if r["was_late"] is False)
    wins = sum(bisect_left(punctual, x) + bisect_right(punctual, x) for x in late) / 2
    return wins / (len(late) * len(punctual))


def test_late_deliveries_are_foreseen(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = approximate.late_delivery_forecast(spark, root).collect()
    t = load_tables(spark, root)
    placed = t.orders.where("order_purchase_timestamp >= '2018-09-03' AND order_status NOT IN ('canceled', 'unavailable')")
    assert {r["order_id"] for r in rows} == {r["order_id"] for r in placed.collect()}
    assert len(rows) == placed.count()
    assert all(0 <= r["late_risk"] <= 1 for r in rows)
    assert share_ranked_rightly(rows) >= 0.8


def test_the_risk_depends_on_nothing_that_comes_later(spark, data_dir):
    """Later dates of the rated orders may change; what is known at the purchase may not."""
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    features = delivery_features(t).orderBy("order_id")
    later = [F.lit(None).cast("timestamp_ntz").alias(c) if c in (
        "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date") else F.col(c)
        for c in t.orders.columns]

    unknown = delivery_features(replace(t, orders=t.orders.select(*later))).orderBy("order_id")
    assert features.select("order_id", *FEATURES).collect() == unknown.select("order_id", *FEATURES).collect()
    # Without any known delivery there is nothing to learn from.
    assert {r["late_risk"] for r in late_delivery_risk(unknown).collect()} == {0.5}


def test_segments_fit_held_out_persons(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    parts = {r["part"]: r for r in approximate.rfm_kmeans_segments_quality(spark, root).collect()}
    assert set(parts) == {"training", "held_out"}
    persons = parts["training"]["persons"] + parts["held_out"]["persons"]
    assert 0.15 < parts["held_out"]["persons"] / persons < 0.25
    assert abs(parts["training"]["one_segment_cost"] - 3) < 0.03
    assert all(2 * p["mean_cost"] <= p["one_segment_cost"] for p in parts.values())

    segments = approximate.rfm_kmeans_segments(spark, root)
    sizes = [r["count"] for r in segments.groupBy("segment").count().collect()]
    assert sum(sizes) == persons and len(sizes) == 4
    assert min(sizes) > 0.01 * persons
