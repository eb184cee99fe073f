"""What each of five text filters removes, alone and after the others, in every order of application.

Texts are read once, and only their pattern of failures is kept.  A recursive
query (`filter_orders.sql`) then extends orders of filters letter by letter over
all 32 patterns, carrying the filters already applied; each level says what its
step does to the documents of each pattern.  The recursion itself sees no
documents, so it has the same size for any data.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NOT_CAPITALS = bytes(c for c in range(256) if not 65 <= c <= 90)
_SIGNS = b"#$%&*|"
#: Filter E in a pattern of failures, which is a sum of 1 (A), 2 (B), 4 (C), 8 (D) and 16 (E).
COPY = 16


def text_failures(text: bytes) -> int:
    """The filters that a UTF-8 text fails by itself.

    A: under 100 words; B: fewer than 80 distinct words in 100; C: more than 10
    capitals (A-Z) in 100 characters; D: a sign of `#$%&*|`.
    """
    words = text.split()
    characters = len(text.decode("utf-8", "replace"))
    return ((len(words) < 100) + 2 * (100 * len(set(words)) < 80 * len(words))
            + 4 * (100 * len(text.translate(None, _NOT_CAPITALS)) > 10 * characters)
            + 8 * any(sign in text for sign in _SIGNS))


def _judged(docs: DataFrame) -> DataFrame:
    """The rows of `docs` (`doc_id`, `part`, `text`) with a digest in place of the text, and its failures."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(map(text_failures, texts), pa.int32()),
                 pa.array(map(xxhash.xxh3_128_digest, texts), pa.binary())], names=["doc_id", "part", "failures", "digest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(judge, f"doc_id {kind}, part string, failures int, digest binary")


def failure_patterns(docs: DataFrame, labels: DataFrame, work_dir: str, part: str = "lang", text: str = "text") -> DataFrame:
    """Number of documents, good ones and toxic ones for every `part` and pattern of `failures`.

    A document fails E if a row with a smaller `doc_id` has the same text.  Rows
    that repeat both do not fail for each other, and a row without an id never
    fails E.  It is good or toxic if any of its labels says so.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        *[F.coalesce(F.max((F.col(label) == 1).cast("int")), F.lit(0)).alias(mark)
          for label, mark in (("quality", "good"), ("toxic", "toxic"))])
    rows = _judged(docs.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), F.coalesce(text, F.lit("")).alias("text")))
    counted = rows.groupBy("doc_id", "digest", "failures", "part").agg(F.count("*").alias("documents")).join(marks, "doc_id", "left")
    counted.select("doc_id", "digest", "failures", "part", "documents",
                   *[(F.col("documents") * F.coalesce(mark, F.lit(0))).alias(mark) for mark in ("good", "toxic")]
                   ).write.parquet(f"{work_dir}/failures")
    counted = docs.sparkSession.read.parquet(f"{work_dir}/failures")

    # Every row with an id counts as a copy, and the first of each text is then moved back.  Only these are looked
    # for by text, as a minimum that is formed before texts are dealt out: one text may be on a third of all rows.
    cell = F.struct("part", "failures", "documents", "good", "toxic")
    first = (counted.where("doc_id IS NOT NULL").groupBy("doc_id", "digest").agg(F.collect_list(cell).alias("cells"))
             .groupBy("digest").agg(F.min_by("cells", "doc_id").alias("cells")).select(F.inline("cells")))
    counts = ["documents", "good", "toxic"]
    is_copy = F.when(F.col("doc_id").isNull(), 0).otherwise(COPY)
    moved = [counted.select("part", (F.col("failures") + is_copy).alias("failures"), *counts), first,
             first.select("part", (F.col("failures") + COPY).alias("failures"), *[(-F.col(c)).alias(c) for c in counts])]
    return (moved[0].unionByName(moved[1]).unionByName(moved[2]).groupBy("part", "failures")
            .agg(*[F.sum(c).alias(c) for c in counts]))


def filter_interactions(docs: DataFrame, labels: DataFrame, work_dir: str, part: str = "lang", text: str = "text") -> DataFrame:
    """Effects of the filters A to E on the documents of each `part`, for all 120 orders and each of their steps.

    Returns `part`, `filter_order`, `step` (1 to 5) and numbers of documents:
    `kept` after the step, `removed` by it, `redundant` (failing its filter, but
    removed before), `unique_fails` (failing no other filter), `good_lost` and
    `toxic_lost` among the removed, and `shapley`, what its filter removes over
    all orders together.  Null texts and parts count as empty ones, which are
    copies of each other; without documents there are no rows.
    """
    patterns = failure_patterns(docs, labels, work_dir, part, text)
    patterns.write.parquet(f"{work_dir}/patterns")
    with open(os.path.join(os.path.dirname(__file__), "filter_orders.sql")) as file:
        return docs.sparkSession.sql(file.read().replace("FROM patterns", "FROM {patterns}"),
                                     patterns=docs.sparkSession.read.parquet(f"{work_dir}/patterns"))
