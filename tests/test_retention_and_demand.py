"""Repurchase waits, demand forecasts, order facts by month and category preferences."""

import datetime as dt
import os
from collections import defaultdict
from dataclasses import replace

from pyspark.sql import functions as F

from fixture_tables import fixture_tables
from mercato.functions.timefns import ts_literal
from mercato.operators.demand import forecast_demand, weekly_units
from mercato.operators.recommendations import category_preferences
from mercato.operators.retention import repurchase_survival
from mercato.plans import approximate, jobs
from mercato.sources.tables import load_tables


def test_waits_by_hand(spark):
    rows = [tuple(r) for r in repurchase_survival(fixture_tables(spark)).orderBy("days_away").collect()]
    # Person 1 waits 9 and 360 days, then 230 so far; person 7 waits 369 days, then 120 so far.
    # Persons 2, 8, 4 and 5 bought once: 119, 186, 360 and 698 days before the analysis date.
    assert [r[:3] for r in rows] == [(9, 9, 1), (360, 4, 1), (369, 2, 1)]
    assert [round(r[3], 12) for r in rows] == [round(x, 12) for x in (8 / 9, 2 / 3, 1 / 3)]


def test_demand_is_foreseen_from_the_past_alone(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    rows = approximate.category_demand_forecast(spark, root).collect()
    sums = defaultdict(lambda: [0.0, 0])
    for r in rows:
        assert r["forecast_units"] >= 0
        for key in (r["category"], "all categories"):
            sums[key][0] += r["forecast_units"]
            sums[key][1] += r["actual_units"]
    large = {k: v for k, v in sums.items() if v[1] >= 1000}
    assert len(large) >= 3
    assert all(abs(expected - actual) <= 0.2 * actual for expected, actual in large.values())
    assert len(rows) == 8 * (len(sums) - 1)

    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    until = replace(t, orders=t.orders.where(F.col("order_purchase_timestamp") < ts_literal(dt.date(2018, 9, 3))))
    now, then = (forecast_demand(weekly_units(x)).drop("actual_units") for x in (t, until))
    assert now.count() > 0 and now.exceptAll(then).count() == then.exceptAll(now).count() == 0


def test_demand_without_sales(spark):
    t = fixture_tables(spark)
    assert forecast_demand(weekly_units(replace(t, orders=t.orders.limit(0)))).collect() == []
    old = replace(t, orders=t.orders.where("order_id = 7"))  # sold long before the weeks that count
    assert [r["forecast_units"] for r in forecast_demand(weekly_units(old)).collect()] == [0.0] * 8


def test_a_month_is_rebuilt_alone(spark, data_dir, tmp_path):
    before, after, folder = os.path.join(data_dir, "sf0.001"), str(tmp_path / "shop"), str(tmp_path / "facts")
    jobs.build_order_facts(spark, before, folder)
    first = {r["order_id"]: r for r in jobs.read_order_facts(spark, folder).collect()}
    for name in ("customers", "order_items", "order_payments", "order_reviews", "products", "sellers", "category_names"):
        spark.read.parquet(f"{before}/{name}.parquet").write.parquet(f"{after}/{name}.parquet")
    spark.read.parquet(f"{before}/shop_orders.parquet").withColumn("order_status", F.lit("lost")).write.parquet(
        f"{after}/shop_orders.parquet")
    jobs.build_order_facts(spark, after, folder, "2018-03")
    second = {r["order_id"]: r for r in jobs.read_order_facts(spark, folder).collect()}
    assert second.keys() == first.keys()
    assert {r["month"] for r in second.values() if r["order_status"] == "lost"} == {"2018-03"}
    assert all(second[i] == r for i, r in first.items() if r["month"] != "2018-03")


def test_preferences_by_hand(spark):
    t = fixture_tables(spark)
    grades = spark.createDataFrame([(201, "RED"), (202, "RED"), (203, "BLUE"), (205, "BLUE"), (None, "BLUE")],
                                   "customer_unique_id long, grade string")
    found = {(r["grade"], r["category"]): tuple(r)[2:] for r in category_preferences(t, grades).collect()}
    # Person 1 bought toys and books, person 2 a product without category, person 5 books; person 3's order was cancelled.
    assert found.keys() == {("RED", "toys"), ("RED", "books"), ("RED", None), ("BLUE", "books")}
    assert found["RED", "toys"] == (1, 0.5, 2.0)
    assert found["BLUE", "books"] == (1, 0.5, 1.0)
