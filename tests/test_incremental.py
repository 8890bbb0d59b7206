"""Per-person metrics kept from monthly batches: late orders, payments and accounts, stops and repeated runs."""

import os

import pytest
from pyspark.sql import functions as F

from mercato.plans import jobs, jobs_sql
from support import diff_rows, duckdb_rows


def rows(frame):
    return [tuple(r) for r in frame.collect()]


def test_merge_resumes_and_is_idempotent(spark, data_dir, tmp_path):
    root, state = os.path.join(data_dir, "sf0.001"), str(tmp_path)
    assert jobs.merge_batches(spark, root, state, max_batches=3).count() > 0
    resumed = rows(jobs.merge_batches(spark, root, state))
    _, expected = duckdb_rows(jobs_sql.RFM_INCREMENTAL_MERGE_SQL, root)
    problems = diff_rows(resumed, expected)
    assert not problems, "\n".join(problems)
    n_batches = len(os.listdir(tmp_path / "batches"))
    assert not diff_rows(rows(jobs.merge_batches(spark, root, state)), resumed)
    assert len(os.listdir(tmp_path / "batches")) == n_batches


def state_of_the_shop(spark, root, folder, **filters):
    """The tables below ``root``, some of them only as far as known earlier."""
    folder.mkdir()
    for name in os.listdir(root):
        table = name.removesuffix(".parquet")
        if table in filters:
            spark.read.parquet(os.path.join(root, name)).where(filters[table]).write.parquet(str(folder / name))
        else:
            (folder / name).symlink_to(os.path.join(root, name))
    return str(folder)


def test_late_orders_and_a_stop_before_the_log_entry(spark, data_dir, tmp_path, monkeypatch):
    """Half of the orders, of all but the first months, come first; the merge stops between a write and its log entry."""
    root, state = os.path.join(data_dir, "sf0.001"), str(tmp_path / "state")
    early = state_of_the_shop(spark, root, tmp_path / "early",
                              shop_orders="order_id % 2 = 0 AND order_purchase_timestamp >= '2017-06-01'")
    partial = rows(jobs.merge_batches(spark, early, state))
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(jobs, "_log_merge", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        jobs.merge_batches(spark, root, state)
    assert not diff_rows(rows(jobs.merge_batches(spark, early, state)), partial)
    merged = rows(jobs.merge_batches(spark, root, state))
    _, expected = duckdb_rows(jobs_sql.RFM_INCREMENTAL_MERGE_SQL, root)
    assert len(partial) < len(merged)
    assert not diff_rows(merged, expected)


@pytest.mark.parametrize("late", [{"order_payments": "order_id % 2 = 0"}, {"customers": "customer_id % 2 = 0"}])
def test_late_payments_and_accounts_count(spark, data_dir, tmp_path, late):
    root, state = os.path.join(data_dir, "sf0.001"), str(tmp_path / "state")
    partial = rows(jobs.merge_batches(spark, state_of_the_shop(spark, root, tmp_path / "early", **late), state))
    _, expected = duckdb_rows(jobs_sql.RFM_INCREMENTAL_MERGE_SQL, root)
    assert diff_rows(partial, expected)
    assert not diff_rows(rows(jobs.merge_batches(spark, root, state)), expected)


def test_a_merge_writes_only_the_persons_it_touches(spark, data_dir, tmp_path):
    root, state = os.path.join(data_dir, "sf0.001"), str(tmp_path / "state")
    early = state_of_the_shop(spark, root, tmp_path / "early", shop_orders="order_purchase_timestamp < '2018-10-01'")
    jobs.merge_batches(spark, early, state)
    n_persons = jobs.merge_batches(spark, root, state).count()
    first, last = sorted(os.listdir(os.path.join(state, "persons")))
    assert 0 < spark.read.parquet(os.path.join(state, "persons", last)).count() < n_persons / 4
