"""Readers for the marketplace tables and the cleaned bundle the analyses share."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from mercato.functions.cleaning import clean_code
from mercato.session import path_join
from mercato.sources.schemas import SCHEMAS, TABLE_KEYS

PART_BYTES = 8 << 20  # of a stored table; some 400,000 order lines
UNKNOWN_BYTES = 1 << 50  # Spark takes rows that are not from files, such as a stream's batch, for larger than this


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` (``<root>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path_join(root, f"{name}.parquet"))


def _parts(df: DataFrame) -> int:
    """Into how many parts ``df`` goes by its size, or 0 if it is small or of unknown size."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if not PART_BYTES < size < UNKNOWN_BYTES:
        return 0
    return max(size // PART_BYTES, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def drop_repeats(df: DataFrame, name: str, parts: int | None = None) -> DataFrame:
    """Keep one row of each group of repeated rows of table ``name``.

    Orders, their lines, payments and reviews are first hash-partitioned on
    ``order_id`` alone: that one shuffle serves the de-duplication, the
    per-order roll-ups and the joins to orders, which are all keyed by it.
    A large table goes into parts by its size: ids compress so well that Spark, which
    merges parts by their compressed size, would give one task millions of rows.
    ``parts`` is their number where tables are to be joined: then it must be the same for all.
    """
    keys = list(TABLE_KEYS[name])
    if keys[0] == "order_id":
        parts = _parts(df) if parts is None else parts
        if parts:
            df = df.repartition(parts, "order_id")
        elif len(keys) > 1:
            df = df.repartition("order_id")
    return df.dropDuplicates(keys)


def clean_orders(raw: DataFrame, parts: int | None = None) -> DataFrame:
    """Orders once each, with the status trimmed and lower-cased."""
    return drop_repeats(raw, "shop_orders", parts).withColumn("order_status", clean_code("order_status"))


def clean_payments(raw: DataFrame, parts: int | None = None) -> DataFrame:
    """Payments once each, with the payment type trimmed and lower-cased."""
    return drop_repeats(raw, "order_payments", parts).withColumn("payment_type", clean_code("payment_type"))


@dataclass(frozen=True)
class Tables:
    """The cleaned marketplace tables.

    * repeated rows appear once (de-duplicated on each table's key),
    * ``order_status`` and ``payment_type`` are trimmed and lower-cased,
    * everything else is as stored.

    All frames are lazy; nothing is read until an action runs.
    """

    customers: DataFrame
    orders: DataFrame
    items: DataFrame
    payments: DataFrame
    reviews: DataFrame
    products: DataFrame
    sellers: DataFrame
    category_names: DataFrame
    raw: dict[str, DataFrame]
    parts: int  # of each table that is keyed by order, or 0 if these are small

    def orders_where(self, condition: Column) -> DataFrame:
        """The cleaned orders that meet a condition on stored columns.

        Copies of an order are equal, so they can be filtered before they are
        dropped; the condition then reaches the scan and the rest isn't shuffled.
        """
        return clean_orders(self.raw["shop_orders"].where(condition), self.parts)

    def reviews_where(self, condition: Column) -> DataFrame:
        """The reviews that meet ``condition``, filtered before repeats are dropped as orders are."""
        return drop_repeats(self.raw["order_reviews"].where(condition), "order_reviews", self.parts)


def load_tables(spark: SparkSession, root: str) -> Tables:
    """Read every table below ``root`` and apply the shared cleaning."""
    return _clean({name: read_table(spark, root, name) for name in SCHEMAS})


def tables_from_frames(customers: DataFrame, orders: DataFrame, items: DataFrame,
                       payments: DataFrame, reviews: DataFrame, products: DataFrame,
                       sellers: DataFrame, category_names: DataFrame) -> Tables:
    """Build the cleaned bundle from raw frames that follow the declared schemas."""
    return _clean({"customers": customers, "shop_orders": orders, "order_items": items, "order_payments": payments,
                   "order_reviews": reviews, "products": products, "sellers": sellers, "category_names": category_names})


def _clean(raw: dict[str, DataFrame]) -> Tables:
    # By the largest of them: with numbers of their own, joins would shuffle the others again.
    parts = max(_parts(raw[name]) for name in ("shop_orders", "order_items", "order_payments", "order_reviews"))
    return Tables(
        customers=raw["customers"],
        orders=clean_orders(raw["shop_orders"], parts),
        items=drop_repeats(raw["order_items"], "order_items", parts),
        payments=clean_payments(raw["order_payments"], parts),
        reviews=drop_repeats(raw["order_reviews"], "order_reviews", parts),
        products=raw["products"],
        sellers=raw["sellers"],
        category_names=raw["category_names"],
        raw=raw,
        parts=parts,
    )
