"""Small document tables for the tests; all texts are made up."""

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, texts, ids=None):
    """One document per text, with columns whose names operators also use."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, None, "made up", None, "clash") for i, t in zip(ids, texts, strict=True)]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA + ", items string").repartition(3, "doc_id")


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}
