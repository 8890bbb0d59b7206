"""Small helpers on DataFrames shared by the corpus operators."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


PART_BYTES = 8 << 20  # rows handled at once, unless a single row is longer; bounds a worker's memory


def document_texts(documents: DataFrame) -> DataFrame:
    """Only the id and the text of ``documents``, whatever other columns it carries."""
    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` with about ``PART_BYTES`` each, cut alike whenever the batch is the same."""
    step = max(1, len(batch) * PART_BYTES // max(batch.nbytes, PART_BYTES))
    for start in range(0, len(batch), step):
        yield batch.slice(start, step)


def map_batches(frame: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``work`` to parts of every Arrow batch; it returns the columns of ``schema`` as lists or arrays."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                made = work(part)
                yield pa.RecordBatch.from_arrays([pa.array(made[f.name], type=f.type) for f in arrow], schema=arrow)
        pa.default_memory_pool().release_unused()  # the worker stays for the next task

    return frame.mapInArrow(run, schema)


def map_rows(frame: DataFrame, make: Callable[[pa.RecordBatch], Iterator[tuple]], schema: str) -> DataFrame:
    """Replace every Arrow batch by the rows of ``schema`` that ``make`` yields for it."""
    from pyspark.sql.types import StructType

    names = StructType.fromDDL(schema).names

    def work(batch: pa.RecordBatch) -> dict:
        made = list(make(batch))
        return {name: [row[i] for row in made] for i, name in enumerate(names)}

    return map_batches(frame, work, schema)


def release_unused(spark: SparkSession) -> None:
    """Let Spark delete shuffle files and checkpoints that nothing refers to any more.

    It does so when the driver collects garbage, which may be long after a step
    that wrote much.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
