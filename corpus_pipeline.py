"""The corpus pipeline: raw documents in, packed training sequences out.

Each stage takes `(spark, docs, source_dir)` and returns a DataFrame that is
written as Parquet and read back as the next stage's documents.  All stages
but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanmart.llm import decontamination, near_duplicates, packing, personal_data, quality_rules
from fanmart.llm.jobs import tokenizer_file
from fanmart.session import fresh_dir


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return quality_rules.passing_documents(docs, labels, fresh_dir(spark, "quality"))


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One row of each group of documents alike in their five-word shingles: the one with the smallest id.

    Rows are compared one by one, so repeated deliveries and copies without an
    id leave one row too.  Texts without words are like no other; of those,
    one row is kept for each id, and every row without one.
    """
    work_dir = fresh_dir(spark, "near-duplicates")
    # written, since row numbers would change if the rows were read in another way
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{work_dir}/rows")
    rows = spark.read.parquet(f"{work_dir}/rows")
    grouped = near_duplicates.near_duplicate_components(rows, work_dir, key="_row", width=5).join(
        rows.select("_row", "doc_id"), "_row")
    by_id = (F.col("n_shingles") == 0) & F.col("doc_id").isNotNull()
    first = grouped.groupBy(F.when(by_id, F.col("doc_id")), F.when(~by_id, F.col("component_id"))).agg(
        F.min_by("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_row"))
    others = grouped.select("_row").join(first.select("_row"), "_row", "left_anti")
    return rows.join(others, "_row", "left_anti").select(docs.columns)


def unleaked_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def redacted_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    found = personal_data.with_personal_data(docs, personal_data.fit_span_model(docs))
    clean = found.withColumn("text", personal_data.redacted(F.col("text"), F.col("spans")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Training sequences of at most 4096 tokens, each with the documents in it."""
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"))
    return packing.sequences(packing.pack(pieces, fresh_dir(spark, "packing")))


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", unleaked_documents),
    ("personal data", redacted_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table; returns the packed sequences."""
    work_dir = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work_dir}/stage-{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
