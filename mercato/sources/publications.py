"""Tables under a lasting name, replaced as a whole.

A publication is a folder.  Every version of its rows has a subfolder of its own,
and a log names the versions in turn.  A version is logged once it is written
completely, so readers see the old rows until then, also if publishing stops
halfway.  Older versions stay on disk; delete them when no reader needs them any more.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import path_join


def publish(table: DataFrame, folder: str) -> None:
    """Make ``table`` the content of the publication in ``folder``, whatever it held before."""
    version = uuid.uuid4().hex
    table.write.parquet(path_join(folder, "versions", version))
    entry = table.sparkSession.createDataFrame([(version, time.time_ns())], "version string, published_at bigint")
    entry.coalesce(1).write.mode("append").parquet(path_join(folder, "log"))


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """The rows last published in ``folder``, by this session or any other."""
    log = spark.read.parquet(path_join(folder, "log"))
    return spark.read.parquet(path_join(folder, "versions", log.agg(F.max_by("version", "published_at")).first()[0]))
