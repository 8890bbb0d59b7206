"""Category growth on odd rows, and how often its plan reads the tables."""

import datetime as dt
import os
from decimal import Decimal

from mercato.operators import reports
from mercato.plans.reports import category_growth
from mercato.sources.schemas import SCHEMAS
from mercato.sources.tables import tables_from_frames


def test_payments_and_lines_are_joined_once(spark, data_dir):
    plan = category_growth(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan()
    reads = plan.collectLeaves().mkString("\n").split("\n")
    assert sum("payment_sequential" in r for r in reads) == 1
    assert sum("order_status" in r for r in reads) == 2


def test_null_keys_repeated_rows_and_orders_without_lines(spark):
    def frame(name, rows=()):
        names = SCHEMAS[name].names
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[name])

    order = lambda i, year: {"order_id": i, "order_status": "delivered", "order_purchase_timestamp": dt.datetime(year, 5, 1)}
    paid = lambda i, n, value: {"order_id": i, "payment_sequential": n, "payment_value": value and Decimal(value)}
    line = lambda i, n, product: {"order_id": i, "order_item_id": n, "product_id": product}
    t = tables_from_frames(
        customers=frame("customers"), reviews=frame("order_reviews"), sellers=frame("sellers"),
        category_names=frame("category_names"),
        orders=frame("shop_orders", [order(1, 2017), order(1, 2017), order(2, 2018), order(3, 2018), order(None, 2018)]),
        payments=frame("order_payments", [
            paid(1, 1, "10.00"), paid(1, 1, "10.00"), paid(1, 2, "10.00"), paid(1, 3, None), paid(2, 1, "5.00"),
            paid(None, 1, "7.00")]),
        items=frame("order_items", [
            line(1, 1, None), line(1, 2, 7), line(1, 3, 8), line(1, 3, 8), line(3, 1, 8), line(None, 1, 8)]),
        products=frame("products", [{"product_id": None, "product_category_name": "unnumbered"},
                                    {"product_id": 8, "product_category_name": "toys"}]))
    found = {r["category"]: (r["base_count"], r["compare_count"], r["base_payment"], r["compare_payment"])
             for r in reports.category_growth(t).collect()}
    ten, five = Decimal("10.00"), Decimal("5.00")
    assert found == {"unnumbered": (2, 0, ten, None), "toys": (2, 0, ten, None), None: (2, 1, ten, five)}
