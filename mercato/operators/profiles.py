"""Distribution profiles of the RFM metrics: preview, histograms, kernel
densities and summary statistics, all computed as Spark aggregates.

The metrics of ``rfm_base`` are ``R`` (the last purchase as epoch seconds,
fractional), ``frequency`` and ``monetary``.  Order statistics come from the
exact rank table of :mod:`mercato.operators.ranking` rather than
``percentile``, which holds every distinct value in a single buffer.  Means
and deviations are formed from exact integer sums (cents, microseconds), so
they do not depend on the order in which partitions are added up.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.timefns import epoch_micros, from_epoch_micros
from mercato.operators import ranking
from mercato.operators.rfm import PERSON

METRICS = ("R", "frequency", "monetary")


def rfm_preview(base: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` persons by monetary value (NULL first), ties by person."""
    return (base.orderBy(F.col("monetary").asc_nulls_first(), F.col(PERSON).asc_nulls_first())
            .limit(n).select(PERSON, "last_purchase_ts", "frequency", "monetary"))


def metric_values(base: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Unpivot the metrics into (metric, value DOUBLE) rows, NULL values dropped."""
    exprs = {
        "R": epoch_micros("last_purchase_ts").cast("double") / F.lit(1e6),
        "frequency": F.col("frequency").cast("double"),
        "monetary": F.col("monetary").cast("double"),
    }
    cells = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), exprs[m].alias("value")) for m in metrics]))
    return (base.select(cells.alias("cell")).select("cell.metric", "cell.value")
            .where(F.col("value").isNotNull()))


def _position_value(position: Column) -> Column:
    return F.max(F.when(F.col(ranking.ROWS_BEFORE) <= position, F.col("value")))


def _interpolated(p: float) -> list[Column]:
    """Aggregates over a rank table giving the linear-interpolation quantile at p."""
    h = F.lit(p) * (F.col(ranking.TOTAL) - 1)
    lo_pos = F.floor(h)
    tag = _tag(p)
    return [_position_value(lo_pos).alias(f"_lo{tag}"), _position_value(lo_pos + 1).alias(f"_hi{tag}"),
            F.max(h - lo_pos).alias(f"_frac{tag}")]


def _tag(p: float) -> str:
    return str(p).replace(".", "_")


def _quantile(p: float) -> Column:
    tag = _tag(p)
    lo, hi, frac = F.col(f"_lo{tag}"), F.col(f"_hi{tag}"), F.col(f"_frac{tag}")
    return lo + (F.coalesce(hi, lo) - lo) * frac


def metric_stats(values: DataFrame, percentiles: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Per metric: n, min, max and interpolated quantiles of ``values``."""
    ranks = ranking.value_ranks(values, "value", within="metric")
    parts = [c for p in percentiles for c in _interpolated(p)]
    agg = ranks.groupBy("metric").agg(F.max(ranking.TOTAL).alias("n"), F.min("value").alias("min_value"),
                                      F.max("value").alias("max_value"), *parts)
    return agg.select("metric", "n", "min_value", "max_value",
                      *[_quantile(p).alias(f"p{round(p * 100)}") for p in percentiles])


def rfm_histogram(base: DataFrame, max_bins: int = 50) -> DataFrame:
    """Equal-width histograms of the metrics, empty bins included.

    Bins per metric follow Freedman and Diaconis: ceil(range / (2 IQR n^(-1/3))),
    or floor(sqrt(n)) when the IQR is 0, kept within 1..max_bins.  The last
    bin is closed.  A constant metric gets the single bin [v - 0.5, v + 0.5].
    """
    values = metric_values(base)
    stats = metric_stats(values, (0.25, 0.75))
    rng = F.col("max_value") - F.col("min_value")
    iqr = F.col("p75") - F.col("p25")
    raw_bins = F.when(iqr > 0, F.ceil(rng / (F.lit(2.0) * iqr * F.pow(F.col("n").cast("double"), F.lit(-1.0 / 3)))))\
        .otherwise(F.floor(F.sqrt(F.col("n").cast("double"))))
    bins = F.when(rng == 0, F.lit(1)).otherwise(F.least(F.greatest(raw_bins, F.lit(1)), F.lit(max_bins))).cast("int")
    layout = stats.select(
        "metric", "n", bins.alias("bins"),
        F.when(rng == 0, F.col("min_value") - 0.5).otherwise(F.col("min_value")).alias("low"),
        F.when(rng == 0, F.col("min_value")).otherwise(F.col("min_value")).alias("min_value"),
        rng.alias("range"))
    layout = layout.withColumn("width", F.when(F.col("range") == 0, F.lit(1.0))
                               .otherwise(F.col("range") / F.col("bins")))
    # At most len(METRICS) rows: broadcasting the layout is always safe.
    small = F.broadcast(layout)
    binned = (values.join(small.select("metric", "min_value", "width", "bins", "range"), "metric")
              .select("metric", F.when(F.col("range") == 0, F.lit(1)).otherwise(
                  F.least(F.floor((F.col("value") - F.col("min_value")) / F.col("width")).cast("int") + 1,
                          F.col("bins"))).alias("bin"))
              .groupBy("metric", "bin").agg(F.count(F.lit(1)).alias("row_count")))
    all_bins = layout.select("metric", "n", "low", "width", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    return (all_bins.join(binned, ["metric", "bin"], "left")
            .select("metric", "bin",
                    (F.col("low") + (F.col("bin") - 1) * F.col("width")).alias("bin_low"),
                    (F.col("low") + F.col("bin") * F.col("width")).alias("bin_high"),
                    F.coalesce(F.col("row_count"), F.lit(0)).alias("row_count"),
                    (F.coalesce(F.col("row_count"), F.lit(0)) / (F.col("n") * F.col("width"))).alias("density")))


def rfm_density(base: DataFrame, grid: int = 200) -> DataFrame:
    """Gaussian kernel density per metric on ``grid`` even points from
    min - 3h to max + 3h, with Scott's bandwidth h = sd * n^(-1/5).

    Distinct values are counted first; each is expanded once over the grid and
    the contributions are summed with a partial aggregate, so the shuffle
    carries only grid-sized partial sums.  Metrics with fewer than two values
    or h = 0 give no rows.
    """
    values = metric_values(base)
    counts = values.groupBy("metric", "value").agg(F.count(F.lit(1)).alias("c"))
    params = (values.groupBy("metric").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("sd"),
                                           F.min("value").alias("lo"), F.max("value").alias("hi"))
              .withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
              .where((F.col("n") >= 2) & (F.col("h") > 0))
              .withColumn("start", F.col("lo") - 3 * F.col("h"))
              .withColumn("step", (F.col("hi") + 3 * F.col("h") - F.col("start")) / F.lit(grid - 1)))
    # One row per metric: safe to broadcast.
    expanded = (counts.join(F.broadcast(params.select("metric", "n", "h", "start", "step")), "metric")
                .select("metric", "c", "value", "n", "h", "start", "step",
                        F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("point")))
    x = F.col("start") + F.col("point") * F.col("step")
    z = (x - F.col("value")) / F.col("h")
    contrib = F.col("c") * F.exp(-0.5 * z * z)
    norm = F.lit(1.0 / math.sqrt(2 * math.pi))
    return (expanded.groupBy("metric", "point")
            .agg(F.first(x).alias("x"), F.sum(contrib).alias("_s"), F.first("n").alias("n"), F.first("h").alias("h"))
            .select("metric", F.col("point").cast("int").alias("point"), "x",
                    (F.col("_s") * norm / (F.col("n") * F.col("h"))).alias("density")))


def describe_metrics(base: DataFrame, percentiles: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Per metric (frequency, monetary), over non-NULL values: count, mean,
    sample deviation (NULL below two values), extremes and interpolated quartiles.

    Mean and deviation use exact sums of whole units (orders, cents):
    var = (n * sum(x^2) - sum(x)^2) / (n (n - 1)).
    """
    units = base.select(
        F.explode(F.array(
            F.struct(F.lit("frequency").alias("metric"), F.col("frequency").cast("decimal(38,0)").alias("u"),
                     F.lit(1).alias("scale")),
            F.struct(F.lit("monetary").alias("metric"), (F.col("monetary") * 100).cast("decimal(38,0)").alias("u"),
                     F.lit(100).alias("scale")))).alias("cell")).select("cell.*").where(F.col("u").isNotNull())
    moments = units.groupBy("metric").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("u").alias("s1"), F.sum(F.col("u") * F.col("u")).alias("s2"),
        F.max("scale").alias("scale"))
    n = F.col("row_count")
    var_units = ((n * F.col("s2") - F.col("s1") * F.col("s1")).cast("double") / (n * (n - 1)).cast("double"))
    moments = moments.select(
        "metric", "row_count",
        (F.col("s1").cast("double") / n / F.col("scale")).alias("mean"),
        F.when(n >= 2, F.sqrt(var_units) / F.col("scale")).alias("std"))
    values = metric_values(base, ("frequency", "monetary"))
    stats = metric_stats(values, percentiles)
    return moments.join(stats, "metric").select(
        "metric", "row_count", "mean", "std", "min_value",
        *[F.col(f"p{round(p * 100)}") for p in percentiles], "max_value")


def describe_last_purchase(base: DataFrame, percentiles: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Count, mean, extremes and interpolated quartiles of the last purchase
    time, computed on exact microseconds and floored to the whole second."""
    micros = base.select(epoch_micros("last_purchase_ts").alias("value")).where(F.col("value").isNotNull())
    ranks = ranking.value_ranks(micros, "value")
    parts = []
    for p in percentiles:
        h = F.lit(p) * (F.col(ranking.TOTAL) - 1)
        parts += [_position_value(F.floor(h)).alias(f"_lo{_tag(p)}"),
                  _position_value(F.floor(h) + 1).alias(f"_hi{_tag(p)}")]
    agg = ranks.agg(F.coalesce(F.max(ranking.TOTAL), F.lit(0)).alias("row_count"),
                    F.sum(F.col("value").cast("decimal(38,0)") * F.col(ranking.TIES)).alias("_sum"),
                    F.min("value").alias("_min"), F.max("value").alias("_max"), *parts)

    def second(whole_micros: Column) -> Column:
        # Purchases lie after 1970, so integer division floors.
        return from_epoch_micros(F.call_function("div", whole_micros, F.lit(1_000_000)) * F.lit(1_000_000))

    cols = [F.col("row_count").cast("bigint").alias("row_count"),
            second(F.call_function("div", F.col("_sum"), F.col("row_count"))).alias("mean"),
            second(F.col("_min")).alias("min_value")]
    for p in percentiles:
        h = F.lit(p) * (F.col("row_count") - 1)
        frac = (h - F.floor(h)).cast("decimal(20,10)")
        lo, hi = F.col(f"_lo{_tag(p)}").cast("decimal(38,0)"), F.col(f"_hi{_tag(p)}").cast("decimal(38,0)")
        exact = lo + F.coalesce(hi - lo, F.lit(0)) * frac
        cols.append(second(F.floor(exact)).alias(f"p{round(p * 100)}"))
    cols.append(second(F.col("_max")).alias("max_value"))
    return agg.select(*cols)
