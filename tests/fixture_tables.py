"""A hand-made marketplace: fifteen orders that exercise the edge cases.

Ids are small numbers: order o<n> is n, account c<n> is 100 + n, person u<n>
is 200 + n and product p<n> is 300 + n.  A delivered order arrives ten days
after purchase; the other timestamps are NULL.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from mercato.sources.schemas import SCHEMAS
from mercato.sources.tables import tables_from_frames


def o(n): return n
def c(n): return 100 + n
def u(n): return 200 + n
def p(n): return 300 + n


# (order, account, status, purchased, delivered?, payments "type:value", items, reviews "score@date")
ORDERS = [
    (1, 1, "delivered", "2017-01-10 10:00", True, ["card:50", "voucher:10", "voucher:10"], [1, 1, 2], ["1@2017-01-20"]),
    (2, 1, "delivered", "2018-01-15 09:00", True, ["card:100"], [1], ["3@2018-01-20", "4@2018-01-25"]),
    (3, 2, "shipped", "2018-09-03 09:00", False, ["card:20"], [2], []),
    (4, 3, "delivered", "2018-05-06 12:00", True, ["card:65"], [3], ["5@2018-05-20"]),
    (5, 4, "canceled", "2018-02-01 08:00", False, ["card:999"], [1], ["1@2018-02-10"]),
    (6, 5, "delivered", "2017-09-08 00:00", True, ["card:64.99"], [2], []),
    (7, 6, "delivered", "2016-10-04 11:00", True, [], [2], []),
    (8, 9, "delivered", "2018-01-06 00:00", True, ["card:30"], [1], ["3@2018-01-18"]),
    (9, 3, "unavailable", "2018-06-01 00:00", False, ["card:40"], [], []),
    (10, 3, None, "2018-07-01 00:00", False, ["card:40"], [], []),
    (11, 2, "delivered", "2017-01-20 00:00", True, ["card:5"], [], []),
    (12, 8, "delivered", "2018-05-06 00:00", True, ["NULL:130"], [2], ["2@2018-05-21"]),
    (13, 8, "delivered", "2017-05-02 00:00", True, ["card:NULL", "card:0"], [], []),
    (14, 10, "delivered", "2018-03-01 00:00", True, ["card:300"], [], []),
    (15, 10, "canceled", "2018-03-01 00:00", False, [], [], []),
]
ACCOUNTS = [(1, 1), (2, 1), (3, 2), (4, 3), (5, 4), (6, 5), (7, 6), (8, 7), (10, 8)]
PRODUCTS = [(1, "toys"), (2, "books"), (3, None), (4, "garden")]


def _ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


def fixture_tables(spark):
    orders, payments, items, reviews = [], [], [], []
    review_id = 900
    for oid, acc, status, bought, delivered, pays, lines, revs in ORDERS:
        t = _ts(bought)
        orders.append((o(oid), c(acc), status, t, None, None, t + dt.timedelta(days=10) if delivered else None,
                       t + dt.timedelta(days=20)))
        for seq, pay in enumerate(pays, 1):
            kind, value = pay.split(":")
            payments.append((o(oid), seq, None if kind == "NULL" else kind, 1,
                             None if value == "NULL" else Decimal(value).quantize(Decimal("0.01"))))
        for item_no, prod in enumerate(lines, 1):
            items.append((o(oid), item_no, p(prod), 1, t, Decimal("10.00"), Decimal("1.00")))
        for rev in revs:
            score, day = rev.split("@")
            review_id += 1
            reviews.append((review_id, o(oid), int(score), None, None, _ts(day + " 00:00"), _ts(day + " 00:00")))
    customers = [(c(a), u(pn), "00000", "city", "SP") for a, pn in ACCOUNTS]
    products = [(p(n), cat, None, None, None, None) for n, cat in PRODUCTS]

    def frame(rows, name):
        return spark.createDataFrame(rows, SCHEMAS[name])

    return tables_from_frames(
        frame(customers, "customers"), frame(orders, "shop_orders"), frame(items, "order_items"),
        frame(payments, "order_payments"), frame(reviews, "order_reviews"), frame(products, "products"),
        frame([], "sellers"), frame([], "category_names"))
