"""Quality rules whose cutoff is chosen with a bound on good documents lost.

Every rule measures one fault (symbols, shouting, repetition, ...) against a
usual limit; a document is as bad as its worst fault.  On labelled documents,
ever stricter cutoffs are tested per language with an exact binomial bound:
a cutoff counts only if the share of good documents that it rejects is below
`max_loss` with the wanted confidence, corrected for the number of languages.
Everything runs in DataFrame expressions on whole texts.  Measuring a text is
the costly part: callers write the measured table once, and both the choice of
cutoffs and the verdicts read it.
"""

from __future__ import annotations

from math import exp, lgamma, log, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = "#*$%&|<>"
WINDOW = 3
#: Worst fault at which documents are rejected, from lenient to strict; 1 is the usual limit of a rule.
CUTOFFS = (16.0, 12.0, 8.0, 6.0, 5.0, 4.0, 3.0, 2.5, 2.0, 1.75, 1.5, 1.25, 1.0)


def _occurrences(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def with_text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of every whole text that the rules need.

    `n_words`, `word_chars`, `n_symbols`, `n_lines` (lines with a word),
    `n_dup_lines` (those equal to an earlier one), `n_repeat_words`,
    `n_exclamations` and `n_capitals`.  Null texts have no words.  Columns of
    these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(WHITE_SPACE))
    staged = docs.withColumns({
        "_words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+")),
        "_lines": F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""),
        "_marks": F.regexp_replace(body, rf"[^{SYMBOLS}!A-Z]++", ""),  # few characters of a text are counted one by one
    })
    windows = F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0))
    staged = staged.withColumn("_grams", F.transform(
        F.arrays_zip(*[F.slice("_words", F.lit(first), windows).alias(f"w{first}") for first in range(1, WINDOW + 1)]),
        lambda window: F.xxhash64(window)))
    # a window that occurs again stands next to itself once windows are sorted by hash; texts without one skip all this
    staged = staged.withColumn("_ordered", F.when(F.size(F.array_distinct("_grams")) < F.size("_grams"), F.sort_array(
        F.transform("_grams", lambda gram, at: F.struct(gram.alias("gram"), at.alias("at"))))))
    following = lambda column: F.slice(column, F.lit(2), F.greatest(F.size(column), F.lit(0)))
    staged = staged.withColumn("_places", F.sort_array(F.array_distinct(F.flatten(F.filter(
        F.zip_with("_ordered", following("_ordered"), lambda one, other: F.when(
            one["gram"] == other["gram"], F.array(one["at"], other["at"]))), lambda pair: pair.isNotNull())))))
    # each repeated window covers its words up to the start of the next one
    covered = F.aggregate(F.zip_with("_places", following("_places"), lambda place, other: F.least(
        F.coalesce(other - place, F.lit(WINDOW)), F.lit(WINDOW))), F.lit(0).cast("long"), lambda total, n: total + n)
    return staged.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": _occurrences(F.col("_marks"), SYMBOLS),
        "n_exclamations": _occurrences(F.col("_marks"), "!"),
        "n_capitals": _occurrences(F.col("_marks"), CAPITALS),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
    }).drop("_words", "_lines", "_grams", "_ordered", "_places", "_marks")


def worst_fault() -> Column:
    """The largest ratio of a measured fault to its usual limit, from the columns of `with_text_counts`."""
    words = F.greatest("n_words", F.lit(1))
    return F.greatest(
        F.col("n_symbols") / words / 0.1,
        F.col("n_exclamations") / words / 0.2,
        F.col("n_capitals") / F.greatest("word_chars", F.lit(1)) / 0.3,
        F.col("n_repeat_words") / words / 0.3,
        F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)) / 0.3,
        F.col("word_chars") / words / 12,
    )


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def chance_of_at_most(losses: int, trials: int, share: float) -> float:
    """Probability of at most `losses` in `trials` if each has the chance `share`."""
    mean = trials * share
    reach = 12 * sqrt(mean * (1 - share)) + 40  # numbers of losses further from the mean add less than 10^-30
    return sum(exp(lgamma(trials + 1) - lgamma(k + 1) - lgamma(trials - k + 1) + k * log(share)
                   + (trials - k) * log(1 - share))
               for k in range(max(0, int(mean - reach)), min(losses, int(mean + reach)) + 1) if k <= trials)


def measure_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the text counts, `worst_fault` and `base_failed` to every row, in one pass without a shuffle."""
    return with_text_counts(docs, text).withColumns({"worst_fault": worst_fault(), "base_failed": base_failed()})


def choose_cutoffs(measured: DataFrame, labels: DataFrame, key: str = "doc_id", stratum: str = "lang",
                   max_loss: float = 0.05, error: float = 0.05) -> dict[str, float]:
    """The cutoff of each stratum that is certain enough to lose few good documents.

    `measured` comes from `measure_quality`; `labels` has the key and
    `quality` (1 good, 0 bad), and all of them count.  Within a stratum,
    cutoffs are tested from lenient to strict and testing ends at the first
    that fails, so only the number of strata needs a correction
    (`error` is divided by it).  Of the certified cutoffs, the one that best
    separates bad from good is taken, the most lenient on a tie.  Strata
    without a certified cutoff are missing: nothing is rejected there.
    """
    known = labels.where(F.col(key).isNotNull() & F.col("quality").isNotNull()).select(key, "quality").distinct()
    judged = measured.select(key, F.col(stratum).alias("stratum"), F.col("worst_fault").alias("fault")).join(known, key)
    good, bad = F.col("quality") == 1, F.col("quality") == 0
    counts = judged.where(F.col("stratum").isNotNull()).groupBy("stratum").agg(
        F.count_if(good).alias("good"), F.count_if(bad).alias("bad"),
        F.array(*[F.count_if(good & (F.col("fault") > cutoff)) for cutoff in CUTOFFS]).alias("lost"),
        F.array(*[F.count_if(bad & (F.col("fault") > cutoff)) for cutoff in CUTOFFS]).alias("caught")).collect()
    chosen = {}
    for row in counts:
        best = 0.0
        for cutoff, lost, caught in zip(CUTOFFS, row.lost, row.caught):
            if not row.good or chance_of_at_most(lost, row.good, max_loss) > error / len(counts):
                break
            gain = caught / max(row.bad, 1) - lost / row.good
            if gain > best:
                best, chosen[row.stratum] = gain, cutoff
    return chosen


def judge_quality(measured: DataFrame, cutoffs: dict[str, float], stratum: str = "lang") -> DataFrame:
    """Add `kept` to every row of a table from `measure_quality`.

    A row is kept unless it fails the base rules or its worst fault is above
    its stratum's cutoff.  Null texts have no words and fail.
    """
    limit = F.lit(None).cast("double")
    for value, cutoff in cutoffs.items():
        limit = F.when(F.col(stratum) == value, cutoff).otherwise(limit)
    return measured.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("worst_fault") <= limit, F.lit(True)))


def passing_documents(docs: DataFrame, labels: DataFrame, work_dir: str, key: str = "doc_id", text: str = "text",
                      stratum: str = "lang") -> DataFrame:
    """The rows that pass under cutoffs chosen from `labels`, with their columns as they are.

    The rows are written to `work_dir`, which must be shared storage, together
    with their measures.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.col(stratum).alias("stratum"))
    measure_quality(rows, f"row.{text}").select("row", "key", "stratum", "worst_fault", "base_failed").write.parquet(
        f"{work_dir}/measured")
    measured = docs.sparkSession.read.parquet(f"{work_dir}/measured")
    cutoffs = choose_cutoffs(measured, labels.withColumnRenamed(key, "key"), "key", "stratum")
    return judge_quality(measured, cutoffs, "stratum").where("kept").select("row.*")
