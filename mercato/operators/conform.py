"""Conforming raw extracts: clean codes, drop repeated rows, and split off the
rows that break a rule into a quarantine instead of silently dropping them.

Each function returns ``(accepted, quarantined)``; accepted and quarantined
rows together are exactly the distinct input rows.  Reference checks are
left joins against the distinct keys of the referenced table, so one join
decides both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.cleaning import clean_code, collapse_whitespace
from mercato.sources.schemas import SCHEMAS
from mercato.sources.tables import drop_repeats

_OK = "_accepted"


def _split(flagged: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    return (flagged.where(F.col(_OK)).select(*columns), flagged.where(~F.col(_OK)).select(*columns))


def _known(keys: DataFrame, column: str, flag: str) -> DataFrame:
    return keys.select(column).distinct().withColumn(flag, F.lit(True))


def conform_orders(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Orders once each with the status trimmed and lower-cased; orders
    delivered before they were bought go to the quarantine.  NULL customers,
    NULL statuses and unknown status words are accepted."""
    columns = [f.name for f in SCHEMAS["shop_orders"].fields]
    cleaned = drop_repeats(raw, "shop_orders").withColumn("order_status", clean_code("order_status"))
    delivered, bought = F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp")
    impossible = delivered.isNotNull() & bought.isNotNull() & (delivered < bought)
    return _split(cleaned.withColumn(_OK, ~impossible), columns)


def conform_payments(raw: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Payments once each with the type trimmed and lower-cased; payments of
    orders missing from ``orders`` go to the quarantine.  NULL or zero values
    and NULL types are kept as they are."""
    columns = [f.name for f in SCHEMAS["order_payments"].fields]
    cleaned = drop_repeats(raw, "order_payments").withColumn("payment_type", clean_code("payment_type"))
    flagged = cleaned.join(_known(orders, "order_id", "_order"), "order_id", "left")
    return _split(flagged.withColumn(_OK, F.col("_order").isNotNull()), columns)


def conform_order_items(raw: DataFrame, orders: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Order lines once each; lines of unknown orders or unknown products go to
    the quarantine.  Another line of the same product is another unit and stays."""
    columns = [f.name for f in SCHEMAS["order_items"].fields]
    flagged = (drop_repeats(raw, "order_items")
               .join(_known(orders, "order_id", "_order"), "order_id", "left")
               .join(_known(products, "product_id", "_product"), "product_id", "left"))
    return _split(flagged.withColumn(_OK, F.col("_order").isNotNull() & F.col("_product").isNotNull()), columns)


def conform_reviews(raw: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reviews once per (review, order) with comment white space collapsed;
    reviews of unknown orders go to the quarantine.  A review id filed for two
    orders stays as two rows."""
    columns = [f.name for f in SCHEMAS["order_reviews"].fields]
    cleaned = (drop_repeats(raw, "order_reviews")
               .withColumn("review_comment_title", collapse_whitespace("review_comment_title"))
               .withColumn("review_comment_message", collapse_whitespace("review_comment_message")))
    flagged = cleaned.join(_known(orders, "order_id", "_order"), "order_id", "left")
    return _split(flagged.withColumn(_OK, F.col("_order").isNotNull()), columns)
