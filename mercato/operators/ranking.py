"""Exact global ranks without moving every row into one partition.

``percent_rank().over(Window.orderBy(x))`` has no partition key, so Spark sends
all rows to a single task.  Here the same numbers come from three small steps:

1. count the rows of each distinct value (a partial aggregate, so repeated
   values never travel more than once per task);
2. cut the distinct values into ordered ranges of about equal size with
   ``repartitionByRange`` (which samples the values, whatever their scale or
   spread) and take the running total of the range sizes; there is one row
   per range, so that window is tiny and is broadcast back;
3. take running totals of the value counts within each range (one window
   partition per range, processed in parallel) and add the range's offset.

A value that repeats a billion times is still one row of step 1, so a hot
value cannot overload a range.

The result has, per distinct value, the number of rows that sort strictly
before it (``rows_before``), its ties (``ties``) and the total row count
(``total_rows``).  NULL sorts first and ties with other NULLs.  Percent ranks,
cumulative distributions and order statistics follow from these three numbers.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.numeric import ratio_half_up
from mercato.operators import skew
from mercato.session import materialize

ROWS_BEFORE, TIES, TOTAL = "rows_before", "ties", "total_rows"


def value_ranks(df: DataFrame, column: str, ranges: int | None = None, within: str | None = None) -> DataFrame:
    """One row per distinct value of ``column`` (NULL included), ascending order.

    With ``within``, values are ranked separately inside each value of that
    column (for ranking several metrics in one pass).  ``ranges`` defaults to
    the session's shuffle partition count.

    Columns: [``within``], ``column``, ``ties``, ``rows_before``, ``total_rows``.
    """
    part = [within] if within else []
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_first() for c in [*part, column]]
    # The range number is the partition id after range partitioning; the
    # checkpoint fixes it, so a retried task sees the same ranges.
    counts = materialize(df.groupBy(*part, column).agg(F.count(F.lit(1)).alias(TIES))
                         .repartitionByRange(ranges, *order)
                         .withColumn("_bucket", F.spark_partition_id()))
    by_bucket = counts.groupBy(*part, "_bucket").agg(F.sum(TIES).alias("_bucket_rows"))
    # One row per range and metric: these windows are tiny.
    ordered = Window.partitionBy(*part).orderBy("_bucket")
    offsets = by_bucket.select(
        *part, "_bucket",
        F.coalesce(F.sum("_bucket_rows").over(ordered.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.sum("_bucket_rows").over(Window.partitionBy(*part)).alias(TOTAL),
    )
    in_bucket = Window.partitionBy(*part, "_bucket").orderBy(F.col(column).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    return (counts
            .withColumn("_within", F.coalesce(F.sum(TIES).over(in_bucket), F.lit(0)))
            .join(F.broadcast(offsets), [*part, "_bucket"])
            .select(*part, column, TIES, (F.col("_offset") + F.col("_within")).alias(ROWS_BEFORE), TOTAL))


def rows_after(ranks: DataFrame) -> Column:
    """Rows that sort strictly after the value (for descending ranks)."""
    return F.col(TOTAL) - F.col(ROWS_BEFORE) - F.col(TIES)


def percent_rank_of(before: Column, places: int | None = None) -> Column:
    """before / (n - 1), 0 when n = 1; rounded half up when ``places`` is given."""
    n_minus_1 = F.col(TOTAL) - 1
    if places is None:
        return F.when(n_minus_1 == 0, F.lit(0.0)).otherwise(before.cast("double") / n_minus_1)
    return F.when(n_minus_1 == 0, F.lit(0.0)).otherwise(ratio_half_up(before, n_minus_1, places))


def cume_dist_of(places: int | None = None) -> Column:
    """(rows before + ties) / n."""
    upto = F.col(ROWS_BEFORE) + F.col(TIES)
    if places is None:
        return upto.cast("double") / F.col(TOTAL)
    return ratio_half_up(upto, F.col(TOTAL), places)


def with_percent_ranks(df: DataFrame, key: str, specs: Sequence[tuple[str, str, bool]],
                       places: int | None = None, value_type: str = "decimal(38,2)") -> DataFrame:
    """Add several exact percent ranks at once.

    ``specs`` holds ``(column, output, descending)`` triples and ``key`` is a
    column unique per row (NULL allowed once).  The metrics are unpivoted into
    (metric, value) cells, ranked in one pass, joined back once and pivoted
    back per key, so the input plan runs once instead of once per metric.
    Values are compared as ``value_type``; a descending metric is negated, so
    its NULLs still count as lowest.
    """
    others = [c for c in df.columns if c != key]
    cells = F.explode(F.array(*[
        F.struct(F.lit(i).alias("_metric"), ((-F.col(c)) if desc else F.col(c)).cast(value_type).alias("_value"))
        for i, (c, _, desc) in enumerate(specs)]))
    stacked = df.select(*df.columns, cells.alias("_cell")).select(*df.columns, "_cell._metric", "_cell._value")
    ranks = (value_ranks(stacked.select("_metric", "_value"), "_value", within="_metric")
             .select("_metric", "_value", TIES, TOTAL, percent_rank_of(F.col(ROWS_BEFORE), places).alias("_rank")))
    joined = _with_ranks(stacked, ranks, ["_metric", "_value"])
    return joined.groupBy(key).agg(
        *[F.any_value(c).alias(c) for c in others],
        *[F.max(F.when(F.col("_metric") == i, F.col("_rank"))).alias(out) for i, (_, out, _) in enumerate(specs)])


def with_cume_dist(df: DataFrame, column: str, output: str, places: int | None = None) -> DataFrame:
    """Add the exact cumulative distribution of ``column`` (NULL lowest) as ``output``."""
    return _with_ranks(df, value_ranks(df, column).withColumn(output, cume_dist_of(places)).drop(ROWS_BEFORE), [column])


def _with_ranks(df: DataFrame, ranks: DataFrame, on: Sequence[str]) -> DataFrame:
    """``df`` with the other columns of ``ranks``, which has a row for every value of ``on``.

    Most persons may share one value, such as a single order.  The ranks tell how
    often each value occurs, so the rows of frequent ones are dealt out evenly.
    """
    ranks = materialize(ranks)
    frequent = ranks.where(F.col(TIES) * skew.SHARE >= F.col(TOTAL))
    return skew.lookup(df, ranks.drop(TIES, TOTAL), on, frequent)
