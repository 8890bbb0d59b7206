"""Lookups on keys that hold most rows: same result as a join, and no task gets all of them."""

import os

import pytest
from pyspark.sql import functions as F

from mercato.operators import ranking, skew
from mercato.operators.reports import best_sellers
from mercato.plans import reports
from mercato.sources.tables import load_tables
from support import diff_rows


@pytest.fixture()
def plain_joins(spark):
    """No adaptive splitting of skewed partitions, and every join by shuffle unless marked."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def rows_per_task(frame):
    counts = frame.groupBy(F.spark_partition_id().alias("task")).count().collect()
    return [r["count"] for r in counts]


def test_equals_a_join(spark):
    keys = [1] * 900 + [2] * 50 + [None] * 30 + list(range(3, 20))
    facts = spark.createDataFrame([(i, k, k) for i, k in enumerate(keys)], "id int, a int, b int")
    table = spark.createDataFrame([(k, k, f"name {k}") for k in [1, None, *range(3, 30)]], "a int, b int, name string")
    for frequent in (skew.frequent_keys(facts, ["a", "b"], share=25), facts.select("a", "b").limit(0)):
        for how in ("inner", "left"):
            got = skew.lookup(facts, table, ["a", "b"], frequent, how).select("id", "a", "b", "name").collect()
            known = lambda k: k != 2
            expected = [(i, k, k, f"name {k}" if known(k) else None) for i, k in enumerate(keys) if how == "left" or known(k)]
            assert not diff_rows(got, expected)
    found = {tuple(r) for r in skew.frequent_keys(facts, ["a", "b"], share=25).collect()}
    assert found == {(1, 1), (2, 2)}


def test_a_shared_value_is_dealt_out(spark, plain_joins):
    persons = spark.range(20_000).select("id", F.when(F.col("id") < 19_000, 1).otherwise(F.col("id")).alias("frequency"))
    ranked = ranking.with_cume_dist(persons, "frequency", "share")
    assert ranked.count() == 20_000
    assert max(rows_per_task(ranked)) < 10_000
    assert ranked.where("frequency = 1").select("share").distinct().collect()[0][0] == 0.95


def test_a_best_seller_is_dealt_out(spark, plain_joins):
    lines = spark.range(20_000).select("id", F.when(F.col("id") % 10 > 0, 7).otherwise(F.col("id")).alias("product_id"))
    products = spark.range(20_000).select(F.col("id").alias("product_id"), F.lit("toys").alias("category"))
    found = skew.lookup(lines, products, ["product_id"], skew.frequent_keys(lines, ["product_id"]))
    assert found.count() == 20_000
    assert max(rows_per_task(found)) < 10_000


def test_best_sellers(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    lines = [r["product_id"] for r in t.raw["order_items"].select("product_id").collect()]
    expected = {p for p in set(lines) if lines.count(p) * skew.SHARE >= len(lines)}
    assert {r["product_id"] for r in best_sellers(t).collect()} == expected


@pytest.mark.parametrize("report,column", [("review_mix_monthly", "review_answer_timestamp"),
                                           ("review_mix_yearly", "review_answer_timestamp"),
                                           ("category_growth", "order_purchase_timestamp")])
def test_the_years_are_filtered_in_the_scan(spark, data_dir, report, column):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = getattr(reports, report)(spark, os.path.join(data_dir, "sf0.001"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert f"GreaterThanOrEqual({column}" in text and f"LessThan({column}" in text
