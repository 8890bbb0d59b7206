"""Exact ranks from range-partitioned prefix sums, against a brute-force sort."""

import random

from mercato.operators import ranking


def test_value_ranks_exact(spark):
    rng = random.Random(9)
    base = 1_500_000_000_000_000          # epoch microseconds: values with a large, narrow spread
    values = [base + rng.randint(0, 60_000_000_000_000) for _ in range(4000)]
    values += [values[0]] * 1500 + [None] * 3   # one value holding a quarter of the rows, and NULLs
    df = spark.createDataFrame([(v,) for v in values], "value long")
    ranks = ranking.value_ranks(df, "value", ranges=8)
    got = {r["value"]: (r["rows_before"], r["ties"], r["total_rows"]) for r in ranks.collect()}
    key = sorted(set(values), key=lambda v: (v is not None, v if v is not None else 0))
    before = 0
    for v in key:
        ties = values.count(v)
        assert got[v] == (before, ties, len(values))
        before += ties
    assert len(got) == len(key)


def test_value_ranks_within_groups(spark):
    rows = [("a", 3), ("a", 1), ("a", 3), ("b", 10), ("b", None), ("a", None), ("b", 2)]
    df = spark.createDataFrame(rows, "metric string, value long")
    got = {(r["metric"], r["value"]): (r["rows_before"], r["ties"], r["total_rows"])
           for r in ranking.value_ranks(df, "value", ranges=3, within="metric").collect()}
    assert got == {("a", None): (0, 1, 4), ("a", 1): (1, 1, 4), ("a", 3): (2, 2, 4),
                   ("b", None): (0, 1, 3), ("b", 2): (1, 1, 3), ("b", 10): (2, 1, 3)}
