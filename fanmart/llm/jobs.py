"""Runnable jobs over a folder of tables: `documents`, `pages`, `conversations`, `benchmark` and `labels`.

Each function takes `(spark, source_dir)`.  Tokenizer files are looked up in
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fanmart.llm import (
    decontamination,
    filter_interactions,
    language_id,
    main_text,
    near_duplicates,
    packing,
    personal_data,
    quality_rules,
    source_divergence,
    token_counts,
    toxicity,
    url_filter,
)
from fanmart.session import fresh_dir


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs, tokenizer_file("piece_bpe_32k.model")).drop("text")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, by a model that learns from three quarters of them."""
    docs = _table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit(docs.where(~held_out))
    predicted = docs.select("doc_id", held_out.alias("held_out"),
                            language_id.predicted_language(F.col("text"), model).alias("p"))
    return predicted.select("doc_id", "held_out", F.col("p.language").alias("lang_pred"), "p.score", "p.accepted")


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return url_filter.judge_urls(_table(spark, source_dir, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict")


def page_main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article of every page."""
    return _table(spark, source_dir, "pages").select(
        "page_id", "url", main_text.extracted_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def _listed(spans: Column) -> Column:
    """Spans as text, `kind:start:end` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: strict finds by kind, their digest, and all spans."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    found = personal_data.with_personal_data(docs, personal_data.fit_span_model(docs))
    counts = [F.size(F.filter("strict_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("strict_spans")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that hold a benchmark passage, and the passage most alike."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return decontamination.contaminated(docs, _table(spark, source_dir, "benchmark")).drop("text")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text counts of every document and whether it passes the quality rules."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    path = f"{fresh_dir(spark, 'quality')}/measured"
    quality_rules.measure_quality(docs).drop("text").write.parquet(path)
    measured = spark.read.parquet(path)
    judged = quality_rules.judge_quality(
        measured, quality_rules.choose_cutoffs(measured, _table(spark, source_dir, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "worst_fault")


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-duplicates of every document; the smallest id of each group is kept."""
    docs = _table(spark, source_dir, "documents")
    grouped = near_duplicates.near_duplicate_components(docs, fresh_dir(spark, "near-duplicates"))
    return grouped.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens, with a checksum of its tokens."""
    docs = _table(spark, source_dir, "documents")
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"))
    # only the checksum travels to the places of the pieces, not the tokens
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"), fresh_dir(spark, "packing"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document, by a lexicon learned from the labels of three quarters of them."""
    docs, labels = _table(spark, source_dir, "documents").select("doc_id", "text"), _table(spark, source_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    lexicon = toxicity.fit(docs, labels.where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         toxicity.toxicity("text", lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def source_divergences(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each source's word use is from the other sources of its language, and the terms that set it apart."""
    return source_divergence.divergence_audit(_table(spark, source_dir, "documents"), fresh_dir(spark, "source-divergence"))


def filter_order_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five text filters remove from each language, in every order of application."""
    return filter_interactions.filter_interactions(
        _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"), fresh_dir(spark, "filter-orders"))
