"""Every analysis equals its reference SQL (run in DuckDB) on the same tables.

The reference SQL states each analysis the plain way; the Spark plans compute
the same numbers in a different, shuffle-friendly order (aggregating before
joining, ranking without one big partition), so agreement checks both.
"""

import importlib
import os

import pytest

from support import diff_rows, duckdb_rows

PAIRS = [("rfm", "rfm_sql"), ("reports", "reports_sql"), ("profiling", "profiling_sql"),
         ("insights", "insights_sql"), ("jobs", "jobs_sql")]


def _cases():
    cases = []
    for plan_name, sql_name in PAIRS:
        plans = importlib.import_module(f"mercato.plans.{plan_name}")
        sqls = importlib.import_module(f"mercato.plans.{sql_name}")
        for attr in dir(sqls):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(plans, attr[:-4].lower(), None)
                if fn is not None and fn.__module__ == plans.__name__:
                    cases.append(pytest.param(fn, getattr(sqls, attr), id=attr[:-4].lower()))
    return cases


CASES = _cases()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("plan,sql", CASES)
def test_matches_reference_sql(spark, data_dir, scale, plan, sql):
    root = os.path.join(data_dir, scale)
    df = plan(spark, root)
    rows = df.collect()
    cols, expected = duckdb_rows(sql, root)
    assert [f.name for f in df.schema.fields] == cols
    assert diff_rows(rows, expected) == []
