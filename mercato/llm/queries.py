"""One function per corpus analysis, ``(spark, root) -> DataFrame``, over the tables below ``root``.

Each applies its operator to a whole table and reduces the result to counts and
digests by which two runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import (
    alignment, contamination, infilling, language, licenses, lines, ngrams, privacy, quality, suffixes, tokens, vectors,
)
from mercato.session import path_join

RANKS = "byte_bpe_multi_50k.tiktoken"
ENGLISH_RANKS = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(path_join(root, f"{name}.parquet"))


def _digest(text):
    return F.sha2(text.cast("binary"), 256)


def _span_list(spans: str):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: matches of each kind, their digest and all spans."""
    found = privacy.personal_data(table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, privacy.KINDS), _digest(_span_list("pattern_spans")).alias("base_sha256"),
                        _span_list("spans").alias("spans"))


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language per document, learned from those not held out."""
    documents = table(spark, root, "documents")
    held_out = language.is_held_out(F.col("doc_id"))
    model = language.train_language_model(documents.where(~held_out))
    return language.identify_language(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or stated in each document, with the places of the naming phrases."""
    found = licenses.license_places(table(spark, root, "documents"))
    named = F.array_sort(F.array_distinct(F.col("phrases.label")))
    places = F.col("phrases.word")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        F.array_join(named, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, F.col("blocks.label"))), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("blocks.share"), F.lit(0.0))).alias("score"))


def find_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in each document: words hit, items found and the verdict."""
    found = contamination.contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    n_hit = F.size("hit_words").cast("bigint")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        _digest(F.array_join("items", ",")).alias("items_sha256"),
                        contamination.is_contaminated(n_hit, F.col("n_words")).alias("contaminated"))


def encode_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of each document with digests of its ids and of the text decoded from them.

    ``tokenizers`` is the folder of the rank file; by default that of ``TOKENIZER_DIR``.
    """
    ranks = tokens.read_ranks(spark, path_join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS))
    decoded = tokens.decode_ids(tokens.encode_texts(table(spark, root, "documents"), ranks), ranks)

    return decoded.select(
        "doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For each document its class of equal texts, number of near duplicates and group; one of a group is kept."""
    return ngrams.near_duplicates(table(spark, root, "documents")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def join_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For each embedding the number of vectors close to it and its group; one of a group is kept."""
    return vectors.near_vectors(table(spark, root, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def find_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """For each document its number of lines and those equal or similar to a line kept elsewhere."""
    found = lines.repeated_lines(table(spark, root, "documents"))
    return found.select("doc_id", "n_lines", F.size("removed").cast("bigint").alias("n_removed"),
                        F.array_join("removed", ",").alias("removed"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of each document that stand in an earlier one, and a digest of what is left."""
    size = lambda total, span: total + span["end"] - span["start"]
    return suffixes.remove_repeats(table(spark, root, "documents")).select(
        "doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("bigint"), size).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def infill_texts(spark: SparkSession, root: str) -> DataFrame:
    """Form and cut lengths of each document arranged for infilling, with digests of it and of the text rebuilt from it."""
    return infilling.infill(table(spark, root, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", _digest(F.col("output")).alias("output_sha256"),
        _digest(infilling.restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


def align_tokenizers(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Per document, how the tokens of two vocabularies share its bytes, with a digest of their common groups.

    ``tokenizers`` is the folder of both vocabularies; by default that of ``TOKENIZER_DIR``.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    vocabularies = alignment.read_vocabularies(spark, path_join(folder, ENGLISH_RANKS), path_join(folder, PIECES))
    aligned = alignment.align_tokens(table(spark, root, "documents"), vocabularies)
    return alignment.score_links(aligned.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.when(F.col("n_groups") > 0, _digest(F.col("groups"))).otherwise("").alias("groups_sha256"),
        "block", "pairs", "links"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measurements of each document, the rules it fails and whether the current policy keeps it."""
    return quality.rule_ledger(table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality.failed("base").alias("base_failed"), (~quality.failed("v1")).alias("kept"), "failures")
