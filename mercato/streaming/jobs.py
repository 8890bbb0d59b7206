"""Streaming jobs over files landing in a folder.

Every job takes ``source`` (a folder or glob of Parquet files of one table),
``state`` (a folder for its checkpoints and result logs, reused across
restarts) and, where static tables are joined, ``root`` (the folder of the
other tables).  Each call processes everything available and stops
(``availableNow``); call it again after new files land to resume.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.cleaning import clean_code
from mercato.functions.numeric import percent_half_up
from mercato.functions.timefns import month_label
from mercato.operators.rfm import EXCLUDED_STATUSES, PERSON, paid_per_order, valid_orders
from mercato.session import materialize, path_join
from mercato.sources.schemas import SCHEMAS, TABLE_KEYS
from mercato.sources.tables import clean_orders, clean_payments, drop_repeats, read_table
from mercato.streaming.changelog import BATCH, append_changes, read_latest

# Each batch opens the state of all keys and reads the static tables anew, however little it brings:
# many small files must not mean as many batches.
FILES_PER_BATCH = 1000


def read_stream(spark: SparkSession, source: str, table: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Parquet files of ``table`` arriving in ``source``, read with the declared schema in file order."""
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(source))


def _run(df: DataFrame, name: str, state: str, sink) -> None:
    query = (df.writeStream.outputMode("update").foreachBatch(sink)
             .option("checkpointLocation", path_join(state, "checkpoints", name))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _is_missing(error: AnalysisException) -> bool:
    """Whether a table has no rows yet; any other fault in reading it must not pass for that."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _read_or_empty(spark: SparkSession, path: str, keys, columns, schema: str) -> DataFrame:
    try:
        return read_latest(spark, path, keys, columns)
    except AnalysisException as error:
        if not _is_missing(error):
            raise
        return spark.createDataFrame([], schema)


def monthly_orders(spark: SparkSession, source: str, state: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Distinct valid orders per purchase month ('yyyy-MM'), kept current."""
    orders = read_stream(spark, source, "shop_orders", files_per_batch)
    counts = (valid_orders(orders.dropDuplicates(["order_id"]).withColumn("order_status", clean_code("order_status")))
              .groupBy(month_label("order_purchase_timestamp").alias("month"))
              .agg(F.count(F.lit(1)).alias("order_count")))
    log = path_join(state, "results", "monthly_orders")
    _run(counts, "monthly_orders", state, append_changes(log))
    return _read_or_empty(spark, log, ["month"], ["month", "order_count"], "month string, order_count bigint")


def person_metrics(spark: SparkSession, source: str, root: str, state: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Per person: last purchase, distinct valid orders with a valued payment and
    their unrounded payment sum, kept current as orders stream in.

    Payments (summed per order) and customers are static; the stream is
    de-duplicated on ``order_id`` before the joins.
    """
    orders = read_stream(spark, source, "shop_orders", files_per_batch)
    paid = materialize(paid_per_order(clean_payments(read_table(spark, root, "order_payments")), "value"))
    accounts = read_table(spark, root, "customers").select("customer_id", PERSON)
    rows = (valid_orders(orders.dropDuplicates(["order_id"]).withColumn("order_status", clean_code("order_status")))
            .join(paid, "order_id", "inner").join(accounts, "customer_id", "left"))
    metrics = rows.groupBy(PERSON).agg(F.max("order_purchase_timestamp").alias("last_purchase_ts"),
                                       F.count(F.lit(1)).alias("frequency"),
                                       F.sum("order_paid").cast("decimal(38,2)").alias("monetary"))
    log = path_join(state, "results", "person_metrics")
    _run(metrics, "person_metrics", state, append_changes(log))
    return _read_or_empty(spark, log, [PERSON], [PERSON, "last_purchase_ts", "frequency", "monetary"],
                          f"{PERSON} bigint, last_purchase_ts timestamp_ntz, frequency bigint, monetary decimal(38,2)")


def review_mix(spark: SparkSession, source: str, root: str, state: str, files_per_batch: int = FILES_PER_BATCH,
               excluded=EXCLUDED_STATUSES) -> DataFrame:
    """Monthly ('yy-MM' of the answer) review score mix of valid orders, kept current.

    Two stateful queries share the stream: one counts reviews per score
    (after dropping repeated reviews), the other counts distinct reviewed
    orders per period (after dropping repeated (period, order) pairs).  The
    percentages are formed when the two current tables are read together.
    """
    valid = materialize(valid_orders(clean_orders(read_table(spark, root, "shop_orders")), excluded).select("order_id"))
    reviews = (read_stream(spark, source, "order_reviews", files_per_batch)
               .dropDuplicates(list(TABLE_KEYS["order_reviews"]))
               .join(valid, "order_id", "left_semi")
               .withColumn("period", F.date_format("review_answer_timestamp", "yy-MM")))
    scores = reviews.groupBy("period").agg(
        *[F.count_if(F.col("review_score") == n).alias(f"score_{n}_count") for n in range(1, 6)])
    orders = (reviews.select("period", "order_id").dropDuplicates(["period", "order_id"])
              .groupBy("period").agg(F.count(F.lit(1)).alias("order_count")))
    score_log, order_log = path_join(state, "results", "review_scores"), path_join(state, "results", "review_orders")
    _run(scores, "review_scores", state, append_changes(score_log))
    _run(orders, "review_orders", state, append_changes(order_log))
    score_cols = ["period"] + [f"score_{n}_count" for n in range(1, 6)]
    current_scores = _read_or_empty(spark, score_log, ["period"], score_cols,
                                    "period string, " + ", ".join(f"score_{n}_count bigint" for n in range(1, 6)))
    current_orders = _read_or_empty(spark, order_log, ["period"], ["period", "order_count"],
                                    "period string, order_count bigint")
    joined = current_scores.join(current_orders, "period")
    cols = ["period"]
    for n in range(1, 6):
        cols += [f"score_{n}_count",
                 percent_half_up(F.col(f"score_{n}_count"), F.col("order_count"), 2).alias(f"score_{n}_pct")]
    return joined.select(*cols, "order_count")


def daily_category_sales(spark: SparkSession, source: str, root: str, state: str,
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Units and item sales per shipping-deadline day and category (as stored,
    NULL kept), kept current as order lines stream in; unknown products drop."""
    products = read_table(spark, root, "products").select("product_id", F.col("product_category_name").alias("category"))
    lines = (read_stream(spark, source, "order_items", files_per_batch)
             .dropDuplicates(list(TABLE_KEYS["order_items"]))
             .join(products, "product_id", "inner"))
    sales = lines.groupBy(F.to_date("shipping_limit_date").alias("day"), "category").agg(
        F.count(F.lit(1)).alias("units"), F.sum("price").cast("decimal(38,2)").alias("sales"))
    log = path_join(state, "results", "daily_category_sales")
    _run(sales, "daily_category_sales", state, append_changes(log))
    return _read_or_empty(spark, log, ["day", "category"], ["day", "category", "units", "sales"],
                          "day date, category string, units bigint, sales decimal(38,2)")


def orders_upsert(spark: SparkSession, source: str, state: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Raw orders merged, cleaned, into an orders table keyed by ``order_id``.

    Each micro-batch: clean the status, keep one row per order id, send rows
    delivered before purchase to the quarantine table, and insert only the
    ids the table does not hold yet (a known id is left as it is).  Ids
    written by earlier batches are looked up only for the ids of this batch.
    """
    target, quarantine = path_join(state, "tables", "orders"), path_join(state, "tables", "orders_quarantine")
    columns = [f.name for f in SCHEMAS["shop_orders"].fields]

    def merge(batch: DataFrame, batch_id: int) -> None:
        cleaned = drop_repeats(batch, "shop_orders").withColumn("order_status", clean_code("order_status"))
        delivered, bought = F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp")
        bad = delivered.isNotNull() & (delivered < bought)
        cleaned = cleaned.withColumn("_bad", bad).persist()
        try:
            cleaned.where("_bad").drop("_bad").withColumn(BATCH, F.lit(batch_id)).write.mode("append") \
                .partitionBy(BATCH).parquet(quarantine)
            fresh = cleaned.where(~F.col("_bad")).drop("_bad")
            try:
                known = (spark.read.parquet(target).where(F.col(BATCH) < batch_id).select("order_id")
                         .join(fresh.select("order_id"), "order_id", "left_semi"))
                fresh = fresh.join(known, "order_id", "left_anti")
            except AnalysisException as error:
                if not _is_missing(error):
                    raise
            fresh.select(*columns).withColumn(BATCH, F.lit(batch_id)).write.mode("append") \
                .partitionBy(BATCH).parquet(target)
        finally:
            cleaned.unpersist()

    stream = read_stream(spark, source, "shop_orders", files_per_batch)
    query = (stream.writeStream.foreachBatch(merge)
             .option("checkpointLocation", path_join(state, "checkpoints", "orders_upsert"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    try:
        table = spark.read.parquet(target)
    except AnalysisException as error:
        if not _is_missing(error):
            raise
        return spark.createDataFrame([], SCHEMAS["shop_orders"])
    # A batch re-run after a failure may have appended its rows twice; they are identical.
    return table.select(*columns).dropDuplicates(["order_id"])
