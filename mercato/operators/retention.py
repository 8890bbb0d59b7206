"""How long customers stay away before they buy again."""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.timefns import elapsed_days, ts_literal
from mercato.operators.rfm import EXCLUDED_STATUSES, PERSON, SCORING_AS_OF, person_orders
from mercato.sources.tables import Tables


def repurchase_survival(t: Tables, as_of: dt.date | dt.datetime = SCORING_AS_OF,
                        excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """The share of customers still away after so many days, by the Kaplan-Meier estimate.

    Every purchase instant of a known person before ``as_of`` starts a wait that ends at
    the next one, or is still open at ``as_of``.  There is a row for each length, in whole
    elapsed days, at which a wait ended with a purchase.

    A reseller may own a large share of all orders, so no window holds a person's
    orders: waits within a day are counted, as all take less than a day, and only the
    last of a day is measured, against the person's next day with a purchase.
    """
    instants = person_orders(t, None, known_only=True, excluded=excluded, before=as_of).select(
        PERSON, "order_purchase_timestamp").distinct()
    days = instants.groupBy(PERSON, F.to_date("order_purchase_timestamp").alias("_day")).agg(
        F.count(F.lit(1)).alias("_instants"), F.min("order_purchase_timestamp").alias("_first"),
        F.max("order_purchase_timestamp").alias("_last"))
    following = F.lead("_first").over(Window.partitionBy(PERSON).orderBy("_day"))
    days = days.withColumn("_next", following)
    wait = lambda days_away, ended, n: F.struct(
        days_away.cast("bigint").alias("days_away"), n.cast("bigint").alias("waits"), F.when(ended, n).otherwise(0).alias("ended"))
    waits = days.select(F.inline(F.array(
        wait(F.lit(0), F.lit(True), F.col("_instants") - 1),
        wait(elapsed_days("_last", F.coalesce("_next", ts_literal(as_of))), F.col("_next").isNotNull(), F.lit(1)))))
    lengths = waits.groupBy("days_away").agg(F.sum("waits").alias("_waits"), F.sum("ended").cast("bigint").alias("returned"))
    # At most one row per day of the shop's history from here on.
    longer = Window.orderBy(F.col("days_away").desc())
    shorter = Window.orderBy("days_away").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (lengths.withColumn("at_risk", F.sum("_waits").over(longer).cast("bigint")).where("returned > 0")
            .select("days_away", "at_risk", "returned",
                    F.product(1 - F.col("returned") / F.col("at_risk")).over(shorter).alias("still_away")))
