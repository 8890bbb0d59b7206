"""What customers write in their reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.numeric import ratio_half_up
from mercato.sources.tables import Tables


def review_words(t: Tables) -> DataFrame:
    """Per word of the scored comments: reviews that use it, their mean score (2 dp)
    and the share with one or two stars (4 dp).

    Words are runs of letters of any script, in lower case; accents are kept and
    everything else separates words.  A review counts once for each of its words.
    """
    scored = t.reviews.where(F.col("review_score").isNotNull() & F.col("review_comment_message").isNotNull())
    found = F.regexp_extract_all("review_comment_message", F.lit(r"(\p{L}+)"), F.lit(1))
    words = scored.select("review_score", F.explode(F.array_distinct(F.transform(found, F.lower))).alias("word"))
    counted = words.groupBy("word").agg(
        F.count(F.lit(1)).alias("review_count"), F.sum("review_score").alias("_stars"),
        F.count_if(F.col("review_score") <= 2).alias("_low"))
    return counted.select("word", "review_count", ratio_half_up("_stars", "review_count", 2).alias("avg_score"),
                          ratio_half_up("_low", "review_count", 4).alias("low_score_share"))
