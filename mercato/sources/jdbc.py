"""Reading from a relational database over JDBC, in parallel.

``spark.read.format("jdbc")`` opens one connection per partition when it is
given a numeric ``partitionColumn`` with bounds; each task then reads one
stride of that column.  A ``query`` option cannot be combined with
``partitionColumn``, so a query is wrapped as a derived table in ``dbtable``.
Credentials come from the caller (for example from a secret store) and are
never logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The per-person RFM base, as a query the database runs: latest purchase,
# distinct valid orders and payment sum over payments with a type.  Exact
# repeated rows count once and the status is cleaned the same way as on files.
RFM_BASE_QUERY = """
SELECT c.customer_unique_id,
       MAX(o.order_purchase_timestamp) AS last_purchase_ts,
       COUNT(DISTINCT o.order_id) AS frequency,
       ROUND(SUM(p.payment_value), 2) AS monetary
FROM (SELECT DISTINCT * FROM shop_orders) o
JOIN (SELECT DISTINCT * FROM order_payments) p ON p.order_id = o.order_id
LEFT JOIN customers c ON c.customer_id = o.customer_id
WHERE LOWER(TRIM(o.order_status)) NOT IN ('canceled', 'unavailable')
  AND o.order_status IS NOT NULL
  AND p.payment_type IS NOT NULL
GROUP BY c.customer_unique_id
"""


def read_jdbc_table(spark: SparkSession, url: str, table: str, *, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None, properties: dict | None = None,
                    fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` (a table name or a parenthesised, aliased query) over JDBC.

    With ``partition_column`` and both bounds, the read is split into
    ``num_partitions`` parallel range scans of that column; rows outside the
    bounds still land in the first or last partition, so the bounds only
    shape the split and never filter rows.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def read_jdbc_query(spark: SparkSession, url: str, query: str, *, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None, properties: dict | None = None) -> DataFrame:
    """Read the result of ``query`` over JDBC, split on ``partition_column`` when given."""
    derived = f"({query.strip().rstrip(';')}) AS source_query"
    return read_jdbc_table(spark, url, derived, partition_column=partition_column, lower_bound=lower_bound,
                           upper_bound=upper_bound, num_partitions=num_partitions, properties=properties)


def jdbc_rfm_base(spark: SparkSession, url: str, *, num_partitions: int, lower_bound: int | None = None,
                  upper_bound: int | None = None, properties: dict | None = None) -> DataFrame:
    """The per-person RFM base computed by the database and read in parallel.

    The read is split into ``num_partitions`` range scans of the numeric
    ``customer_unique_id``.  Without bounds, they are taken from one
    MIN/MAX row the database returns.  Spark leaves the first and last
    ranges open and adds the NULL person to the first, so the bounds never
    drop rows.
    """
    if lower_bound is None or upper_bound is None:
        bounds = read_jdbc_table(
            spark, url, "(SELECT MIN(customer_unique_id) AS lo, MAX(customer_unique_id) AS hi FROM customers) AS b",
            properties=properties).first()
        lower_bound = int(bounds["lo"]) if bounds["lo"] is not None else 0
        upper_bound = int(bounds["hi"]) if bounds["hi"] is not None else 0
    upper_bound = max(upper_bound, lower_bound + 1)
    return read_jdbc_query(spark, url, RFM_BASE_QUERY, partition_column="customer_unique_id",
                           lower_bound=lower_bound, upper_bound=upper_bound, num_partitions=num_partitions,
                           properties=properties)
