"""How far the word use of each source of documents is from that of the other sources in its language.

Words are counted in one pass and shuffled once.  The comparison of sources
is cut into a cube: a cell holds two blocks of sources and one block of terms,
and is one task's work.  Every slice of counts is sent to the cells that need
it, each cell sums the differences over its own terms, and the sums are added
along the terms.  No task holds a whole language or a whole source, and all
arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Shares are in units of a thousand-millionth, after adding PRIOR to every count.
UNIT, PRIOR = 1_000_000_000, 5
#: Sources and terms in one block; a cell holds two blocks of sources.
SOURCES_PER_BLOCK, TERMS_PER_BLOCK = 16, 8192
#: Distinct words of a source that a task counts before it passes them on.
HELD_TERMS = 1_000_000
# ASCII letters in lower case and all bytes of other characters; everything else parts two terms.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def _partial_counts(docs: DataFrame) -> DataFrame:
    """Occurrences `n` and documents `docs` of each term, by `lang` and `source`, as far as one task sees them.

    Each source also has a row with the empty term, which no text holds.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences: dict[tuple[str, str], Counter] = defaultdict(Counter)
        documents: dict[tuple[str, str], Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in occurrences.items():
                terms = [b"", *counts]
                held = documents[lang, source]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms)), pa.array([source] * len(terms)), pa.array(terms, pa.binary()).cast(pa.string()),
                     pa.array([counts[term] for term in terms], pa.int64()), pa.array([held[term] for term in terms], pa.int64())],
                    names=["lang", "source", "term", "n", "docs"])
            occurrences.clear()
            documents.clear()

        for batch in batches:
            held = 0
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                          batch.column(2).cast(pa.binary()).to_pylist()):
                terms = text.translate(_TERM_BYTES).split()
                occurrences[lang, source].update(terms)
                documents[lang, source].update(set(terms))
            held = sum(map(len, occurrences.values()))
            if held > HELD_TERMS:
                yield from counted()
        yield from counted()

    return docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + UNIT x (count + PRIOR) / (total + PRIOR x terms), rounded down, without overflow; null if there are no terms."""
    above = (count + PRIOR).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    below = F.nullif(total + PRIOR * terms, F.lit(0)).cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", above, below)


def _cell(rows: pd.DataFrame) -> pd.DataFrame:
    """Differences between all pairs of sources of a cell, summed over its terms.

    Rows without a term stand for a source: its share of an absent term and
    the number of terms in the block.
    """
    sources = rows[rows["term"].isna()].sort_values("at")
    used = rows[rows["term"].notna()]
    place = pd.Series(np.arange(len(sources)), index=sources["at"].to_numpy())
    codes, terms = pd.factorize(used["term"])
    # one column more stands for all terms of the block that none of these sources uses
    shares = np.repeat(sources["share"].to_numpy(np.int64)[:, None], len(terms) + 1, axis=1)
    shares[place[used["at"].to_numpy()].to_numpy(), codes] = used["share"].to_numpy(np.int64)
    weight = np.ones(len(terms) + 1, np.int64)
    weight[-1] = sources["block_terms"].iloc[0] - len(terms)
    blocks, names = sources["block"].to_numpy(), sources["source"].to_numpy()
    first, last = int(rows["first"].iloc[0]), int(rows["last"].iloc[0])
    out = []
    for i in np.flatnonzero(blocks == first):
        others = np.flatnonzero(blocks == last)
        others = others[others > i]
        apart = np.abs(shares[others] - shares[i]) @ weight
        out += [(rows["lang"].iloc[0], names[i], names[j], int(value)) for j, value in zip(others, apart)]
    return pd.DataFrame(out, columns=["lang", "source", "item", "value"])


def divergence_audit(docs: DataFrame, work_dir: str, least_docs: int = 30, top: int = 50, language: str = "lang",
                     source: str = "source", text: str = "text") -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart.

    A term is a run of letters (every character outside ASCII counts as one),
    with A-Z lower-cased; a language keeps the terms found in at least
    `least_docs` of its documents.  A source's share of a term is its count
    plus 5 over the counts of all kept terms plus 5 each, in thousand-millionths.

    Returns `lang`, `source`, `part`, `item`, `value` and `rank` (from 1, by
    falling value, then item).  Part `pair` has every other source of the
    language with the sum of the differences between their shares, part `term`
    the `top` terms that the source uses more than its whole language.  Null
    texts, languages and sources count as empty ones.  A source without kept
    terms has distances too; all are 0 in a language that keeps no terms.
    Repeated rows count each.  Intermediate tables go to `work_dir`, which must
    be shared storage.
    """
    spark = docs.sparkSession

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    named = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name)
                          for c, name in ((language, "lang"), (source, "source"), (text, "text"))])
    # dealt by language and term, which serves both the sums and the number of documents
    counts = _partial_counts(named).repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    in_language = Window.partitionBy("lang", "term")
    kept = written(counts.withColumn("docs", F.sum("docs").over(in_language)).withColumn("lang_n", F.sum("n").over(in_language))
                   .where((F.col("docs") >= least_docs) | (F.col("term") == "")), "counts")
    terms = kept.where("term <> ''")

    by_source = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    by_language = kept.select("lang", "term", "lang_n").distinct().groupBy("lang").agg(
        F.count_if(F.col("term") != "").alias("terms"), F.sum("lang_n").alias("lang_total"))
    blocks = F.greatest(F.ceil(F.col("terms") / TERMS_PER_BLOCK), F.lit(1))
    numbered = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = written(by_source.join(by_language, "lang").withColumn("at", numbered)
                      .withColumn("block", F.floor(F.col("at") / SOURCES_PER_BLOCK)).withColumn("term_blocks", blocks), "sources")
    shares = written(terms.join(sources, ["lang", "source"]).select(
        "lang", "source", "at", "block", "term", F.pmod(F.xxhash64("term"), "term_blocks").alias("term_block"),
        _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_share")), "shares")

    block_terms = shares.select("lang", "term_block", "term").distinct().groupBy("lang", "term_block").agg(
        F.count("*").alias("block_terms"))
    heads = (sources.withColumn("term_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("term_blocks") - 1)))
             .join(block_terms, ["lang", "term_block"], "left")
             .select("lang", "source", "at", "block", F.lit(None).cast("string").alias("term"), "term_block",
                     F.coalesce(_share(F.lit(0), F.col("total"), F.col("terms")), F.lit(0)).alias("share"),
                     F.coalesce("block_terms", F.lit(0)).alias("block_terms")))
    slices = heads.unionByName(shares.drop("lang_share"), allowMissingColumns=True)
    last_block = sources.groupBy("lang").agg(F.max("block").alias("last_block"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("last_block")))
    cells = (slices.join(last_block, "lang").withColumn("other", other)
             .withColumn("first", F.least("block", "other")).withColumn("last", F.greatest("block", "other")))
    partial = cells.groupBy("lang", "first", "last", "term_block").applyInPandas(
        _cell, "lang string, source string, item string, value long")
    apart = partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = apart.unionByName(apart.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    typical = shares.where(F.col("share") > F.col("lang_share")).select(
        "lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    parts = [pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank")),
             typical.withColumn("rank", rank).where(F.col("rank") <= top).select(
                 "lang", "source", F.lit("term").alias("part"), "item", "value", "rank")]
    return parts[0].unionByName(parts[1])
