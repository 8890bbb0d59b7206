"""Structured Streaming versions of the incremental metrics.

Each job reads a folder (or glob) of Parquet files as a stream with the
table's declared schema, keeps exact state in Spark's state store (repeated
rows are dropped with ``dropDuplicates`` on the table key, so a repeat that
arrives in a later micro-batch still counts once), and writes every
micro-batch's changed rows through ``foreachBatch`` into an append-only
change log partitioned by batch id.  The current result is the latest row per
key of that log.  Progress lives in the checkpoint folder, so stopping and
starting again resumes where the last committed batch ended; a batch that is
re-run after a failure writes the same rows again, which the latest-row read
absorbs.

Late rows always count: no watermark evicts state, because a late order must
still find its earlier copies.  On large inputs use the RocksDB state store
(see :data:`mercato.session.RECOMMENDED_CONF`).
"""
