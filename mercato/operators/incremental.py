"""Per-person metrics kept current from the metrics of monthly batches.

The metrics (last purchase, orders, spend) add up: those of a person are the
maximum and the sums over the batches.  A batch holds whole orders (all copies of
an order share its purchase month), so order counts add up exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.rfm import PERSON, person_orders
from mercato.sources.tables import Tables

METRICS = ("last_purchase_ts", "frequency", "monetary")
BATCH = "batch"


def paid_orders(t: Tables) -> DataFrame:
    """Valid paid orders with their person and payment sum, and the purchase month as ``batch``."""
    month = F.date_format("order_purchase_timestamp", "yyyy-MM")
    return person_orders(t, "value", known_only=False).select(
        "order_id", PERSON, "order_purchase_timestamp", "order_paid", F.coalesce(month, F.lit("none")).alias(BATCH))


def fingerprints(orders: DataFrame) -> dict[str, str]:
    """A fingerprint of the orders of each batch, oldest batch first.

    It covers everything the metrics are made of, so late orders, late payments and
    late accounts all change it.
    """
    rows = F.xxhash64("order_id", PERSON, "order_purchase_timestamp", "order_paid").cast("decimal(38,0)")
    found = orders.groupBy(BATCH).agg(F.count(F.lit(1)).alias("n"), F.sum(rows).alias("total")).collect()
    return {r[BATCH]: f"{r['n']}:{r['total']}" for r in sorted(found, key=lambda r: r[BATCH])}


def batch_metrics(orders: DataFrame, batches: list[str]) -> DataFrame:
    """The metrics of each person in each of ``batches``."""
    return orders.where(F.col(BATCH).isin(batches)).groupBy(BATCH, PERSON).agg(
        F.max("order_purchase_timestamp").alias("last_purchase_ts"), F.count(F.lit(1)).alias("frequency"),
        F.sum("order_paid").cast("decimal(38,2)").alias("monetary"))


def combine_batches(metrics: DataFrame, persons: DataFrame) -> DataFrame:
    """The totals of ``persons`` (one row each, the NULL person included) over all batches.

    A person who is in no batch any more has NULL metrics.
    """
    wanted = persons.select(F.col(PERSON).alias("_person"))
    return (wanted.join(metrics, wanted["_person"].eqNullSafe(metrics[PERSON]), "left")
            .groupBy(F.col("_person").alias(PERSON)).agg(
                F.max("last_purchase_ts").alias("last_purchase_ts"), F.sum("frequency").cast("bigint").alias("frequency"),
                F.sum("monetary").cast("decimal(38,2)").alias("monetary")))
