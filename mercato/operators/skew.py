"""Lookups whose keys are unevenly used.

A shuffle join sends all rows of one key to one task.  When one product is on
most order lines, or most persons share one value, that task does nearly all the
work.  The rows of the few keys that hold many are therefore dealt out to all tasks, each
of which gets a copy of what is looked up for these keys.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 500  # a key is frequent if it holds at least one in SHARE rows, so at most SHARE keys are


def frequent_keys(df: DataFrame, on: Sequence[str], share: int = SHARE) -> DataFrame:
    """The keys that each hold at least one in ``share`` rows of ``df``: at most ``share`` rows.

    Keys are counted per task before they are shuffled.  Give it a plain scan of
    the table: a few repeated or filtered rows more don't matter here.
    """
    counts = df.groupBy(*on).agg(F.count(F.lit(1)).alias("_rows"))
    total = df.agg(F.count(F.lit(1)).alias("_total")).scalar()
    return counts.where(F.col("_rows") * share >= total).select(*on)


def lookup(df: DataFrame, table: DataFrame, on: Sequence[str], frequent: DataFrame, how: str = "inner") -> DataFrame:
    """``df`` joined with ``table`` on the columns ``on``, which name at most one row of ``table``.

    ``frequent`` lists the keys whose rows are dealt out; it must be small (see
    :func:`frequent_keys`), and what it misses costs speed, not rows.  NULL keys
    match NULL keys.  ``how`` is ``inner`` or ``left``.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marks = F.broadcast(frequent.select(*(F.col(c).alias(f"_{c}") for c in on), F.lit(True).alias("_frequent")))

    def marked(side: DataFrame) -> DataFrame:
        return side.join(marks, [side[c].eqNullSafe(marks[f"_{c}"]) for c in on], "left").drop(*(f"_{c}" for c in on))

    dealt = marked(df).withColumn("_part", F.when(
        F.col("_frequent"), F.pmod(F.xxhash64(*df.columns), F.lit(parts)).cast("int")).otherwise(0)).drop("_frequent")
    copies = F.when(F.col("_frequent"), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    copied = marked(table).select(*(F.col(c).alias(f"_{c}") if c in on else F.col(c) for c in table.columns),
                                  F.explode(copies).alias("_copy"))
    same = [dealt[c].eqNullSafe(copied[f"_{c}"]) for c in on]
    return dealt.join(copied, [*same, dealt["_part"] == copied["_copy"]], how).drop("_part", "_copy", *(f"_{c}" for c in on))
