"""One function per analysis: ``(spark, root) -> DataFrame``.

``root`` is the folder holding the marketplace tables as ``<name>.parquet``.
Each function reads the tables it needs with their declared schemas, applies
the shared cleaning and returns a lazy DataFrame.
"""
