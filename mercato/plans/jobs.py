"""Jobs that write tables: conforming, scoring, grading, publishing and the
incremental person metrics.  ``(spark, root) -> DataFrame`` of the table written.

Every run writes below its own fresh folder inside the shared folder named by
``spark.checkpoint.dir`` (see :func:`mercato.session.new_run_folder`), so a run
never deletes or overwrites another run's output, and a re-run on the same
input writes the same rows.  Tables are Parquet.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import conform, incremental, order_facts, reconciliation, scoring
from mercato.operators.rfm import PERSON, rfm_scores
from mercato.session import materialize, new_run_folder, path_join, shared_folder
from mercato.sources.publications import publish, read_published
from mercato.sources.tables import load_tables, read_table

SCORES_VIEW = "scored_customers"


def _write_pair(accepted: DataFrame, quarantined: DataFrame, folder: str, name: str) -> DataFrame:
    """Write both sides of a split in one pass, each to its own part of the table; return the accepted rows."""
    spark, path = accepted.sparkSession, path_join(folder, name)
    accepted.withColumn("side", F.lit("accepted")).unionByName(quarantined.withColumn("side", F.lit("quarantined"))) \
        .write.partitionBy("side").parquet(path)
    return spark.read.schema(accepted.schema).parquet(path_join(path, "side=accepted"))


def conform_orders(spark: SparkSession, root: str) -> DataFrame:
    """Conformed orders (quarantine: delivered before purchase)."""
    accepted, quarantined = conform.conform_orders(read_table(spark, root, "shop_orders"))
    return _write_pair(accepted, quarantined, new_run_folder(spark, "conform_orders"), "orders")


def conform_payments(spark: SparkSession, root: str) -> DataFrame:
    """Conformed payments (quarantine: payments of unknown orders)."""
    accepted, quarantined = conform.conform_payments(read_table(spark, root, "order_payments"),
                                                     read_table(spark, root, "shop_orders"))
    return _write_pair(accepted, quarantined, new_run_folder(spark, "conform_payments"), "payments")


def conform_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Conformed order lines (quarantine: lines of unknown orders or products)."""
    accepted, quarantined = conform.conform_order_items(read_table(spark, root, "order_items"),
                                                        read_table(spark, root, "shop_orders"),
                                                        read_table(spark, root, "products"))
    return _write_pair(accepted, quarantined, new_run_folder(spark, "conform_order_items"), "order_items")


def conform_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Conformed reviews (quarantine: reviews of unknown orders)."""
    accepted, quarantined = conform.conform_reviews(read_table(spark, root, "order_reviews"),
                                                    read_table(spark, root, "shop_orders"))
    return _write_pair(accepted, quarantined, new_run_folder(spark, "conform_reviews"), "reviews")


def publish_scores(scores: DataFrame, name: str = SCORES_VIEW) -> DataFrame:
    """Register ``scores`` under ``name`` for later SQL, replacing an earlier
    registration; returns the frame read back through that name."""
    scores.createOrReplaceTempView(name)
    return scores.sparkSession.table(name)


def publish_scores_view(spark: SparkSession, root: str) -> DataFrame:
    """The scored persons registered as ``scored_customers`` and read back by SQL."""
    publish_scores(rfm_scores(load_tables(spark, root)))
    return spark.sql(f"SELECT * FROM {SCORES_VIEW.upper()}")


def run_scoring(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Score every person and write the scored customers table to ``folder``."""
    path = path_join(folder, "scored_customers")
    rfm_scores(load_tables(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def rfm_scoring_job(spark: SparkSession, root: str) -> DataFrame:
    """End to end: read with declared schemas, conform, score, write the scored
    customers table and register it for later SQL."""
    scored = run_scoring(spark, root, new_run_folder(spark, "rfm_scoring_job"))
    return publish_scores(scored)


def run_grading(scored: DataFrame, folder: str) -> DataFrame:
    """Derive weights from ``scored``, write them as a one-row table, grade
    every person with them and write the graded table."""
    spark = scored.sparkSession
    weights = scoring.contribution_weights(scored)
    weights_path, graded_path = path_join(folder, "weights"), path_join(folder, "graded_customers")
    weights.coalesce(1).write.parquet(weights_path)
    written = spark.read.parquet(weights_path)
    graded = scoring.graded(scoring.weighted_scores(scored, written))
    (graded.select("customer_unique_id", "r_score", "f_score", "m_score", "total_score", "grade")
     .write.parquet(graded_path))
    return spark.read.parquet(graded_path)


def customer_grading_job(spark: SparkSession, root: str) -> DataFrame:
    """End to end: score, derive contribution weights, grade everyone, write both tables."""
    folder = new_run_folder(spark, "customer_grading_job")
    return run_grading(run_scoring(spark, root, folder), folder)


def order_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Charges against payments of every order; those that don't balance also get a table of their own."""
    folder = new_run_folder(spark, "order_reconciliation")
    reconciled, exceptions = path_join(folder, "reconciled"), path_join(folder, "exceptions")
    reconciliation.reconcile_orders(load_tables(spark, root)).write.parquet(reconciled)
    orders = spark.read.parquet(reconciled)
    orders.where(F.col("outcome") != reconciliation.BALANCED).write.parquet(exceptions)
    return orders


def grades_publication_job(spark: SparkSession, root: str, publication: str | None = None) -> DataFrame:
    """Grade every person, publish the grades in the folder ``publication`` and report
    from there how they spread over the customers' states.

    Later sessions read the grades with :func:`mercato.sources.publications.read_published`.
    By default the publication is ``mercato/published/grades`` in the shared folder.
    """
    publication = publication or path_join(shared_folder(spark), "mercato", "published", "grades")
    publish(customer_grading_job(spark, root), publication)
    return scoring.grades_by_state(read_published(spark, publication), read_table(spark, root, "customers"))


def _applied_batches(spark: SparkSession, state: str) -> dict[str, tuple[str, str]]:
    """Fingerprint and merge of the last applied state of each monthly batch, oldest merge first."""
    try:
        log = spark.read.parquet(path_join(state, "progress"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {r["batch"]: (r["fingerprint"], r["merge"]) for r in sorted(log.collect(), key=lambda r: r["merge"])}


def _current_batches(spark: SparkSession, state: str, applied: dict[str, tuple[str, str]]) -> DataFrame:
    """The persons' metrics in each batch as last applied."""
    merges = sorted({merge for _, merge in applied.values()})
    current = [f"{merge}/{batch}" for batch, (_, merge) in applied.items()]
    return spark.read.parquet(*(path_join(state, "batches", merge) for merge in merges)).where(
        F.concat_ws("/", "merge", incremental.BATCH).isin(current))


def _current_persons(spark: SparkSession, state: str) -> DataFrame:
    """The person metrics table: each person's row of the last logged merge that touched them."""
    merges = {r["merge"] for r in spark.read.parquet(path_join(state, "progress")).select("merge").distinct().collect()}
    rows = spark.read.parquet(*(path_join(state, "persons", merge) for merge in sorted(merges)))
    latest = rows.groupBy(PERSON).agg(F.max_by(F.struct(*incremental.METRICS), "merge").alias("_row"))
    return latest.select(PERSON, "_row.*").where(F.col("frequency").isNotNull())


def merge_batches(spark: SparkSession, root: str, state: str, max_batches: int | None = None) -> DataFrame:
    """Merge new and changed monthly batches, in time order, into the person metrics
    kept in folder ``state``; return the current table.

    A batch changes when orders, payments or accounts arrive late; one that didn't is left
    alone.  A merge writes the metrics of all changed batches, then new
    totals for the persons in them, and logs both last.  What a stopped merge wrote
    but did not log is never read, so the next one takes up from the last logged
    state.  One merge runs at a time.
    """
    orders = materialize(incremental.paid_orders(load_tables(spark, root)))
    applied, found = _applied_batches(spark, state), incremental.fingerprints(orders)
    found |= {batch: "gone" for batch in applied if batch not in found}
    due = [b for b in sorted(found) if b not in applied or applied[b][0] != found[b]][:max_batches]
    if due:
        merge = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
        changed = path_join(state, "batches", merge)
        incremental.batch_metrics(orders, due).withColumn("merge", F.lit(merge)).write.parquet(changed)
        touched = spark.read.parquet(changed).select(PERSON)
        if replaced := {b: applied[b] for b in due if b in applied}:
            touched = touched.union(_current_batches(spark, state, replaced).select(PERSON))
        applied |= {b: (found[b], merge) for b in due}
        incremental.combine_batches(_current_batches(spark, state, applied), touched.distinct()).withColumn(
            "merge", F.lit(merge)).write.parquet(path_join(state, "persons", merge))
        _log_merge(spark, state, [(b, found[b], merge) for b in due])
    if not applied:
        return incremental.combine_batches(incremental.batch_metrics(orders, []), orders.select(PERSON))
    return _current_persons(spark, state)


def _log_merge(spark: SparkSession, state: str, batches: list[tuple[str, str, str]]) -> None:
    """Make a merge part of the state, with all its batches at once."""
    entry = spark.createDataFrame(batches, "batch string, fingerprint string, merge string")
    entry.coalesce(1).write.mode("append").parquet(path_join(state, "progress"))


def rfm_incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    """Person metrics built by merging monthly order batches into a fresh table."""
    return merge_batches(spark, root, new_run_folder(spark, "rfm_incremental_merge"))


def build_order_facts(spark: SparkSession, root: str, folder: str, month: str | None = None) -> None:
    """Write the order facts to the table in ``folder``: all months, or ``month`` ('yyyy-MM') alone.

    Every build has a folder of its own, stored by month, and is logged once it is
    complete.  Until then readers see the months as last built.
    """
    build = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    order_facts.order_facts(load_tables(spark, root), month).write.partitionBy("month").parquet(
        path_join(folder, "builds", f"build={build}"))
    entry = spark.createDataFrame([(build, month)], "build string, month string")
    entry.coalesce(1).write.mode("append").parquet(path_join(folder, "log"))


def read_order_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Every month of the order facts in ``folder`` as last built."""
    whole, alone = None, {}
    for entry in sorted(spark.read.parquet(path_join(folder, "log")).collect(), key=lambda r: r["build"]):
        if entry["month"] is None:
            whole, alone = entry["build"], {}
        else:
            alone[entry["month"]] = entry["build"]
    rows = spark.read.schema(f"{order_facts.SCHEMA}, build string, month string").parquet(path_join(folder, "builds"))
    current = (F.col("build") == F.lit(whole)) & ~F.col("month").isin(list(alone))
    for month, build in alone.items():
        current = F.coalesce(current, F.lit(False)) | ((F.col("build") == build) & (F.col("month") == month))
    return rows.where(current).select("order_id", "month", *(c for c in rows.columns if c not in ("order_id", "month", "build")))


def order_facts_job(spark: SparkSession, root: str, month: str = "2018-08") -> DataFrame:
    """The wide table of all orders, stored by purchase month, after ``month`` was rebuilt alone."""
    folder = new_run_folder(spark, "order_facts_job")
    build_order_facts(spark, root, folder)
    build_order_facts(spark, root, folder, month)
    return read_order_facts(spark, folder)
