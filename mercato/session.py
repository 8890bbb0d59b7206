"""Session settings and the shared work folder used by jobs that write tables."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Settings a production session should carry; the library never forces them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "mercato",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, quarantines, progress logs and stream checkpoints
    below it.  Only a local session that names none gets a private folder,
    registered as its checkpoint folder; on a cluster, where other machines could
    not see such a folder, the missing setting is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        folder = tempfile.mkdtemp(prefix="mercato-")
        spark.sparkContext.setCheckpointDir(folder)
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, never used folder for one run of ``job`` below the shared folder.

    Each run writes to its own folder, so no run ever deletes or overwrites
    what another run wrote.
    """
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_folder(spark)}/mercato/{job}/run-{stamp}-{uuid.uuid4().hex[:12]}"


def path_join(*parts: str) -> str:
    """Join path parts with '/', also for URIs such as ``hdfs://`` or ``s3a://``."""
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where one narrow intermediate (such as the per-person metrics) feeds
    several branches of a plan: each branch then reads the checkpointed rows
    from the shared folder instead of recomputing the joins over the raw
    tables, and a lost executor re-reads them instead of re-running the
    lineage.
    """
    from pyspark.sql import DataFrame  # local import keeps this module light

    assert isinstance(df, DataFrame)
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df, max_rows: int = 100_000):
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows, else
    ``df`` unchanged, so the join falls back to a shuffle join.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap for a
    lookup table and bounded for one that turned out to be large.
    """
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
