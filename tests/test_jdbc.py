"""The JDBC reader: the RFM base query a database runs equals the Spark RFM
base on the same tables (checked by running the query in DuckDB), and a
partitioned read refuses incomplete split settings before connecting."""

import os

import pytest

from mercato.plans import rfm
from mercato.sources import jdbc
from support import diff_rows, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rfm_base_query_matches_spark(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    cols, rows = duckdb_rows(jdbc.RFM_BASE_QUERY, root)
    df = rfm.rfm_base(spark, root)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    problems = diff_rows([tuple(r) for r in df.collect()], rows)
    assert not problems, "\n".join(problems)


def test_partitioned_read_needs_bounds(spark):
    with pytest.raises(ValueError):
        jdbc.read_jdbc_table(spark, "jdbc:none://nowhere", "t", partition_column="id", num_partitions=4)
