"""mercato: customer and order analytics for an online marketplace, on Spark.

The library turns raw marketplace extracts (accounts, orders, order lines,
payments, reviews, products, sellers) into RFM (recency, frequency, monetary)
scores, customer grades, order and category trends, review mixes and metric
profiles.  Every analysis is a lazy DataFrame plan built from Spark's own
operators, so Catalyst prunes columns, pushes filters to the Parquet scan and
the adaptive planner picks join strategies at run time.

Layout:

* ``mercato.sources``    declared table schemas, readers, cleaned table bundle, JDBC
* ``mercato.functions``  column expressions: cleaning, exact rounding, buckets, time
* ``mercato.operators``  DataFrame -> DataFrame building blocks (ranks, RFM roll-ups,
                         contribution, grading, profiles, sketches, conforming)
* ``mercato.plans``      one function per analysis, ``(spark, root) -> DataFrame``
* ``mercato.streaming``  Structured Streaming versions of the incremental metrics
"""

__version__ = "0.1.0"
