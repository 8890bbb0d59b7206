"""Customer segments learned by k-means on the RFM metrics.

An alternative to hand-chosen cuts.  Order counts and spend have long tails, which
would leave a handful of extreme persons a segment of their own, so their logarithms are
taken first.  Recency (elapsed days) and both logarithms are then standardised and clustered
with Spark ML's distributed k-means (k-means|| initialisation).  Segments are
numbered by their centre's standardised "goodness" (low recency, high frequency,
high money), so segment 0 holds the least valuable persons.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.operators.rfm import PERSON
from mercato.session import materialize

METRICS = ("recency_days", "frequency", "monetary")


def _features(scores: DataFrame) -> DataFrame:
    """The known persons' metrics as numbers to learn from, computed once for all passes."""
    metrics = [F.col(c).cast("double") for c in METRICS]
    return materialize(scores.where(F.col(PERSON).isNotNull()).select(
        PERSON, *METRICS, F.coalesce(metrics[0], F.lit(0.0)).alias("_r"),
        *(F.log1p(F.greatest(F.coalesce(m, F.lit(0.0)), F.lit(0.0))).alias(name) for m, name in zip(metrics[1:], ("_f", "_m")))))


def _fit(features: DataFrame, k: int, seed: int, max_iter: int) -> PipelineModel:
    return Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_z", withMean=True, withStd=True),
        KMeans(featuresCol="_z", predictionCol="_cluster", k=k, seed=seed, maxIter=max_iter),
    ]).fit(features)


def _squared_distance(model: PipelineModel) -> Column:
    """From a person to the centre of their segment, in standardised metrics."""
    centres = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in model.stages[-1].clusterCenters()])
    pairs = F.arrays_zip(vector_to_array("_z").alias("z"), F.element_at(centres, F.col("_cluster") + 1).alias("c"))
    return F.aggregate(pairs, F.lit(0.0), lambda total, p: total + F.pow(p["z"] - p["c"], 2))


def kmeans_segments(scores: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Per known person: the three metrics, the segment (0..k-1) and the distance to its centre."""
    features = _features(scores)
    model = _fit(features, k, seed, max_iter)
    centres = model.stages[-1].clusterCenters()
    order = sorted(range(len(centres)), key=lambda i: -centres[i][0] + centres[i][1] + centres[i][2])
    relabel = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
    return model.transform(features).select(
        PERSON, *METRICS, relabel[F.col("_cluster")].cast("int").alias("segment"),
        F.sqrt(_squared_distance(model)).alias("distance"))


def segment_quality(scores: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """How well segments fit persons they weren't learned from: a row for the ``training``
    persons and one for the ``held_out`` fifth.

    ``mean_cost`` is the mean squared distance to the nearest centre and
    ``one_segment_cost`` that to the mean of the training persons.  Who is held out
    follows from the person's id, before scaling or segments are learned.
    """
    held_out = F.pmod(F.xxhash64(F.lit(seed), PERSON), F.lit(5)) == 0
    parts = _features(scores).withColumn("part", F.when(held_out, "held_out").otherwise("training"))
    model = _fit(parts.where(F.col("part") == "training"), k, seed, max_iter)
    # The training persons' mean is the origin of the standardised metrics.
    to_mean = F.aggregate(vector_to_array("_z"), F.lit(0.0), lambda total, v: total + v * v)
    return model.transform(parts).groupBy("part").agg(
        F.count(F.lit(1)).alias("persons"), F.avg(_squared_distance(model)).alias("mean_cost"),
        F.avg(to_mean).alias("one_segment_cost"))
