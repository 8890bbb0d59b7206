"""Purchase histories: hand-computed values, ties, a reseller and no view of the future."""

import datetime as dt
import os
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import functions as F

from fixture_tables import fixture_tables, o, u
from mercato.functions.timefns import ts_literal
from mercato.operators.history import purchase_history
from mercato.sources.tables import load_tables


def test_values_by_hand(spark):
    rows = {r["order_id"]: tuple(r)[3:] for r in purchase_history(fixture_tables(spark)).collect()}
    # Person 1 owns accounts 1 and 2: orders 1 (70 paid), 11 (5), 2 (100) and 3 (20), in this order of time.
    assert rows[o(1)] == (0, Decimal("0.00"), None, 9)
    assert rows[o(11)] == (1, Decimal("70.00"), 9, 360)
    assert rows[o(2)] == (2, Decimal("75.00"), 360, 231)
    assert rows[o(3)] == (3, Decimal("175.00"), 231, None)
    # Order 13's payments are NULL and 0; orders 5, 9, 10 and 15 aren't valid, and order 8 has no known account.
    assert rows[o(12)] == (1, Decimal("0.00"), 369, None)
    assert set(rows) == {o(n) for n in (1, 2, 3, 4, 6, 7, 11, 12, 13, 14)}


def test_orders_at_one_instant_do_not_know_of_each_other(spark):
    t = fixture_tables(spark)
    moved = F.when(F.col("order_id").isin(o(1), o(11)), ts_literal(dt.datetime(2017, 1, 20))).otherwise(
        F.col("order_purchase_timestamp"))
    tied = replace(t, orders=t.orders.withColumn("order_purchase_timestamp", moved))
    rows = {r["order_id"]: tuple(r)[3:] for r in purchase_history(tied).where(F.col("customer_unique_id") == u(1)).collect()}
    assert rows[o(1)] == rows[o(11)] == (0, Decimal("0.00"), None, 360)
    assert rows[o(2)] == (2, Decimal("75.00"), 360, 231)


def test_later_orders_change_no_earlier_value(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    known = ["order_id", "customer_unique_id", "previous_orders", "previous_spend", "days_since_previous"]
    until = F.col("order_purchase_timestamp") < ts_literal(dt.datetime(2018, 1, 1))
    then = purchase_history(replace(t, orders=t.orders.where(until))).select(known)
    now = purchase_history(t).where(until).select(known)
    assert then.count() > 100
    assert then.exceptAll(now).count() == now.exceptAll(then).count() == 0


def test_no_window_holds_all_orders_of_a_reseller(spark):
    """The running totals are taken within a day and over days, never over a person's orders."""
    plan = purchase_history(fixture_tables(spark))._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert len(windows) >= 2
    assert all("_day" in line for line in windows)
