"""Declared schemas of the marketplace extracts.

Reading with a declared schema (instead of inferring it) keeps every job's
types stable and lets a wrong file fail at the scan.  Ids are BIGINT, money is
DECIMAL(18,2) and timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

_ID = T.LongType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("customer_id", _ID),
        ("customer_unique_id", _ID),
        ("customer_zip_code_prefix", T.StringType()),
        ("customer_city", T.StringType()),
        ("customer_state", T.StringType()),
    ),
    "shop_orders": _schema(
        ("order_id", _ID),
        ("customer_id", _ID),
        ("order_status", T.StringType()),
        ("order_purchase_timestamp", _TS),
        ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS),
        ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS),
    ),
    "order_items": _schema(
        ("order_id", _ID),
        ("order_item_id", T.IntegerType()),
        ("product_id", _ID),
        ("seller_id", _ID),
        ("shipping_limit_date", _TS),
        ("price", _MONEY),
        ("freight_value", _MONEY),
    ),
    "order_payments": _schema(
        ("order_id", _ID),
        ("payment_sequential", T.IntegerType()),
        ("payment_type", T.StringType()),
        ("payment_installments", T.IntegerType()),
        ("payment_value", _MONEY),
    ),
    "order_reviews": _schema(
        ("review_id", _ID),
        ("order_id", _ID),
        ("review_score", T.IntegerType()),
        ("review_comment_title", T.StringType()),
        ("review_comment_message", T.StringType()),
        ("review_creation_date", _TS),
        ("review_answer_timestamp", _TS),
    ),
    "products": _schema(
        ("product_id", _ID),
        ("product_category_name", T.StringType()),
        ("product_name_length", T.IntegerType()),
        ("product_description_length", T.IntegerType()),
        ("product_photos_qty", T.IntegerType()),
        ("product_weight_g", T.IntegerType()),
    ),
    "sellers": _schema(
        ("seller_id", _ID),
        ("seller_zip_code_prefix", T.StringType()),
        ("seller_city", T.StringType()),
        ("seller_state", T.StringType()),
    ),
    "category_names": _schema(
        ("product_category_name", T.StringType()),
        ("product_category_name_english", T.StringType()),
    ),
}

# Columns that identify a row.  The extracts guarantee that rows equal on these
# columns are exact copies, so de-duplicating on them equals a full DISTINCT
# while shuffling only the key (and leaves the data hash-partitioned on it).
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("order_id", "review_id"),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "category_names": ("product_category_name",),
}
