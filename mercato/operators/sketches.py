"""Approximate aggregates for very large inputs.

* percentiles: Spark's ``percentile_approx`` (a mergeable quantile summary);
* distinct buyers: ``approx_count_distinct`` (HyperLogLog++);
* heavy hitters: a Misra-Gries summary per partition, merged by summing.

Misra-Gries with ``k`` counters under-counts an item by at most m / (k + 1)
for a partition of m rows and never over-counts; summing the partition
summaries keeps both properties with m replaced by the total N (Agarwal et
al., "Mergeable Summaries", 2012).  Each partition therefore emits at most
``k`` rows, whatever the skew, and the merge shuffles only those.
"""

from __future__ import annotations

from typing import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.timefns import month_label
from mercato.operators.rfm import PERSON, person_orders
from mercato.session import materialize
from mercato.sources.tables import Tables


def approx_percentiles(df: DataFrame, column: str, percents: Sequence[int] = range(1, 100),
                       accuracy: int = 10_000) -> DataFrame:
    """One row per percent: an input value whose rank is within n / accuracy of it."""
    probs = [p / 100 for p in percents]
    row = df.where(F.col(column).isNotNull()).agg(F.percentile_approx(column, probs, accuracy).alias("_v"))
    exploded = row.select(F.posexplode("_v").alias("_i", "value"))
    pct = F.element_at(F.array(*[F.lit(int(p)) for p in percents]), F.col("_i") + 1)
    return exploded.select(pct.alias("pct"), F.col("value").cast("decimal(38,2)").alias("value"))


def approx_monthly_buyers(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct known persons with a valid order per purchase month."""
    orders = person_orders(t, None, known_only=True)
    return orders.groupBy(month_label("order_purchase_timestamp").alias("month")).agg(
        F.approx_count_distinct(PERSON, rsd).alias("buyers"))


_SUMMARY = T.StructType([T.StructField("item", T.LongType(), True),
                         T.StructField("estimate", T.LongType(), False),
                         T.StructField("rows_seen", T.LongType(), False)])


def _misra_gries(counters: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            values = batch["item"]
            seen += len(values)
            kept = kept.add(values.value_counts(), fill_value=0).astype("int64")
            if len(kept) > counters:
                # Subtract the (k+1)-th largest count and keep what stays positive.
                cut = kept.nlargest(counters + 1).iloc[-1]
                kept = kept[kept > cut] - cut
        out = pd.DataFrame({"item": kept.index.astype("int64"), "estimate": kept.values.astype("int64"),
                            "rows_seen": 0})
        total = pd.DataFrame({"item": [None], "estimate": [0], "rows_seen": [seen]})
        yield pd.concat([out, total], ignore_index=True).astype({"estimate": "int64", "rows_seen": "int64"})
    return summarise


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Values of ``column`` (non-NULL ids) holding at least ``share`` of all rows,
    with counts that under-estimate by at most ``error`` x N.

    Every value at or above ``share`` is returned; none below
    ``share - error`` is.  One pass over the rows; only the merged summary is
    materialised and read twice (for the total and the candidates).
    """
    counters = int(1 / error)
    summary = (df.select(F.col(column).cast("long").alias("item"))
               .mapInPandas(_misra_gries(counters), _SUMMARY)
               .groupBy("item").agg(F.sum("estimate").alias("estimate"), F.sum("rows_seen").alias("rows_seen")))
    summary = materialize(summary)
    total = summary.agg(F.sum("rows_seen")).scalar()
    return (summary.where(F.col("item").isNotNull()
                          & (F.col("estimate") >= F.lit(share - error) * total))
            .select(F.col("item").alias(column), F.col("estimate").alias("line_count")))


def approx_hot_products(t: Tables, share: float = 0.01) -> DataFrame:
    """Products sold in at least ``share`` of all (de-duplicated) order lines."""
    return heavy_hitters(t.items.select("product_id"), "product_id", share)
