"""Checks of the analyses that have no exact SQL statement: heavy hitters,
approximate percentiles and distinct counts, kernel densities, k-means
segments and the data-driven grade cuts.  Each is compared with a brute-force
computation over small rows built here (including NULLs and one value that
holds a third of all rows)."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.operators import profiles, scoring, segments, sketches
from mercato.operators.rfm import PERSON, person_orders
from mercato.sources.tables import load_tables


def _skewed_items(n: int = 6000, seed: int = 3) -> list:
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        if i % 3 == 0:
            rows.append(7)                      # one product in a third of the rows
        elif i % 50 == 1:
            rows.append(None)                   # lines without a product
        elif i % 11 == 0:
            rows.append(rng.choice([101, 102]))  # two mid-sized products
        else:
            rows.append(rng.randint(1000, 4000))  # a long tail
    return rows


def test_heavy_hitters_bounds(spark):
    items = _skewed_items()
    df = spark.createDataFrame([(v,) for v in items], "product_id long").repartition(5)
    share, error = 0.02, 0.005
    got = {r["product_id"]: r["line_count"] for r in sketches.heavy_hitters(df, "product_id", share, error).collect()}
    total = len(items)
    exact: dict = {}
    for v in items:
        if v is not None:
            exact[v] = exact.get(v, 0) + 1
    # Everything at or above the share is found, nothing below share - error is.
    for v, c in exact.items():
        if c >= share * total:
            assert v in got
        if c < (share - error) * total:
            assert v not in got
    # Estimates never over-count and under-count by at most error x N.
    for v, est in got.items():
        assert exact[v] - error * total <= est <= exact[v]
    assert None not in got
    assert 7 in got and 101 in got and 102 in got


def test_approx_percentiles_rank_bounds(spark):
    rng = random.Random(5)
    values = [Decimal(rng.randint(0, 50_000)) / 100 for _ in range(3000)] + [None] * 20
    values += [Decimal("99.99")] * 1000          # a repeated value holding a quarter of the rows
    df = spark.createDataFrame([(v,) for v in values], "monetary decimal(12,2)")
    out = {r["pct"]: r["value"] for r in sketches.approx_percentiles(df, "monetary").collect()}
    assert sorted(out) == list(range(1, 100))
    known = sorted(v for v in values if v is not None)
    n = len(known)
    slack = n / 10_000 + 1
    for p, v in out.items():
        below = sum(1 for x in known if x < v)
        at_or_below = sum(1 for x in known if x <= v)
        assert below - slack <= p / 100 * n <= at_or_below + slack
    assert [out[p] for p in sorted(out)] == sorted(out.values())


def test_approx_monthly_buyers_close_to_exact(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.01"))
    approx = {r["month"]: r["buyers"] for r in sketches.approx_monthly_buyers(t).collect()}
    orders = person_orders(t, None, known_only=True)
    from mercato.functions.timefns import month_label
    exact = {r["month"]: r["buyers"] for r in
             orders.groupBy(month_label("order_purchase_timestamp").alias("month"))
             .agg(F.countDistinct(PERSON).alias("buyers")).collect()}
    assert set(approx) == set(exact)
    for month, count in exact.items():
        assert abs(approx[month] - count) <= max(2, 0.05 * count)


def test_density_matches_numpy(spark):
    rng = np.random.default_rng(11)
    monetary = [round(float(x), 2) for x in rng.gamma(2.0, 60.0, 400)] + [25.0] * 150
    frequency = [int(x) for x in rng.integers(1, 4, len(monetary))]
    start = dt.datetime(2017, 1, 1)
    rows = [(f"p{i}", start + dt.timedelta(hours=int(rng.integers(0, 8000))), frequency[i], Decimal(str(m)))
            for i, m in enumerate(monetary)]
    rows.append(("p_null", None, None, None))
    base = spark.createDataFrame(rows, f"{PERSON} string, last_purchase_ts timestamp, "
                                       "frequency long, monetary decimal(12,2)")
    grid = 50
    got = {(r["metric"], r["point"]): (r["x"], r["density"])
           for r in profiles.rfm_density(base, grid).collect()}
    for metric, vals in (("monetary", np.array(monetary)), ("frequency", np.array(frequency, dtype=float))):
        n, h = len(vals), float(np.std(vals, ddof=1)) * len(vals) ** -0.2
        xs = np.linspace(vals.min() - 3 * h, vals.max() + 3 * h, grid)
        dens = np.exp(-0.5 * ((xs[:, None] - vals[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
        for i in range(grid):
            x, d = got[(metric, i)]
            assert x == pytest.approx(xs[i], rel=1e-9, abs=1e-9)
            assert d == pytest.approx(dens[i], rel=1e-7, abs=1e-12)
    assert {m for m, _ in got} == {"R", "frequency", "monetary"}


def test_kmeans_recovers_planted_segments(spark):
    rng = random.Random(2)
    centres = [(400, 1, 20), (300, 2, 300), (60, 4, 900), (10, 9, 3000)]  # worst to best
    rows, truth = [], {}
    for label, (r, f, m) in enumerate(centres):
        for j in range(60):
            person = f"c{label}_{j}"
            rows.append((person, r + rng.randint(-5, 5), f, Decimal(m + rng.randint(-10, 10))))
            truth[person] = label
    scores = spark.createDataFrame(rows, f"{PERSON} string, recency_days int, frequency long, "
                                         "monetary decimal(12,2)")
    out = segments.kmeans_segments(scores).collect()
    assert len(out) == len(rows)
    assert {r[PERSON] for r in out} == set(truth)
    assert all(truth[r[PERSON]] == r["segment"] for r in out)
    assert all(r["distance"] >= 0 for r in out)


def test_choose_grade_cuts(spark):
    cutoffs = spark.createDataFrame(
        [(0.10, Decimal("1.20")), (0.22, Decimal("1.50")), (0.24, Decimal("1.60")), (0.49, Decimal("2.10")),
         (0.51, Decimal("2.40")), (0.80, Decimal("3.00")), (1.00, Decimal("4.00"))],
        "total_rank double, total_score decimal(6,2)")
    assert scoring.choose_grade_cuts(cutoffs) == [Decimal("1.60"), Decimal("2.10"), Decimal("2.40")]
    # A share whose cut would repeat the previous one takes the next higher cutoff.
    flat = spark.createDataFrame([(0.9, Decimal("2.00")), (1.0, Decimal("3.00"))],
                                 "total_rank double, total_score decimal(6,2)")
    assert scoring.choose_grade_cuts(flat) == [Decimal("2.00"), Decimal("3.00")]
