"""Toxicity of whole texts by a weighted lexicon, matched with an Aho-Corasick automaton.

Texts are folded first, so that look-alike letters and digits written for
letters do not hide a word.  The lexicon holds words and word beginnings that
labelled toxic texts use more densely than clean ones, each weighted by how
much more.  A phrase around such a word that only clean texts use is an
exception and takes the word's weight back.  The sum over a text, divided by
its number of words, gives the score through a logistic curve.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cyrillic and Greek letters that look like Latin ones, with the letters they stand for.
HOMOGLYPHS = dict(zip("авеёкмнорсухіїјѕԁɡαβεικνορτυχ", "abeekmhopcyxiijsdgabeikvoptyx"))
# Digits and signs written for letters.  l, i, 1, | and ! all become i, since each stands for any other.
SUBSTITUTES = dict(zip("0134578l|!$@", "oieastbiiisa"))
_LETTERS = str.maketrans(HOMOGLYPHS)
_DIGITS = str.maketrans(SUBSTITUTES)
# A sign counts as a letter only where a word goes on behind it.
_SIGNS = re.compile(r"[|!$@]+(?!\w)")
_BETWEEN = re.compile(r"[\W_]+")
#: Tasks that read the sample.
SAMPLE_PARTS = 32
#: Slope and offset of the score that few labels leave in place: even chances at a weight of 0.05 a word.
EXPECTED_CURVE = (4.0, 12.0)
#: Lengths of the word beginnings that can enter the lexicon.
STEMS = range(4, 8)


def folded(text: str | None) -> str:
    """A text's words in one spelling, with a space before, between and behind them."""
    text = text or ""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    text = _SIGNS.sub(" ", text.lower())
    if not text.isascii():
        text = text.translate(_LETTERS)
    return f" {_BETWEEN.sub(' ', text.translate(_DIGITS)).strip()} "


@dataclass(frozen=True)
class Lexicon:
    """Patterns over folded texts with their weights, and the logistic curve from weight per word to the score."""

    weights: dict[str, float]  # exceptions have negative ones
    slope: float = 1.0
    offset: float = 0.0
    least: float = 0.0  # score of a text that holds no pattern

    def densities(self, texts: Iterable[str | None]) -> Iterator[float]:
        """Weight found per word of each text."""
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for pattern, weight in self.weights.items():
            automaton.add_word(pattern, weight)
        if self.weights:
            automaton.make_automaton()
        for text in texts:
            words = folded(text)
            found = sum(weight for _, weight in automaton.iter(words)) if self.weights else 0.0
            yield found / (words.count(" ") - 1) if found > 1e-9 else 0.0

    def scores(self, densities: np.ndarray) -> np.ndarray:
        curve = self.slope * np.log(np.maximum(densities, 1e-9)) + self.offset
        return np.where(densities > 0, np.maximum(1 / (1 + np.exp(-curve)), self.least), self.least)


def _word_patterns(words: str) -> Iterator[tuple[str, float]]:
    """Each distinct word and word beginning of a folded text with the share of the words that have it."""
    own = words.split()
    counts: dict[str, int] = defaultdict(int)
    for word in own:
        counts[word] += 1
    patterns: dict[str, int] = defaultdict(int)
    for word, count in counts.items():
        patterns[f" {word} "] += count
        for size in STEMS:
            if size < len(word):
                patterns[f" {word[:size]}"] += count
    return ((pattern, count / len(own)) for pattern, count in patterns.items())


def _phrases(words: str, weights: dict[str, float]) -> Iterator[tuple[str, float]]:
    """Each word of the lexicon in a folded text together with the word before and the one behind it."""
    own = words.split()
    known = {word for word in set(own) if f" {word} " in weights or any(f" {word[:size]}" in weights for size in STEMS)}
    found = {f" {a} {b} " for a, b in zip(own, own[1:]) if a in known or b in known}
    return ((phrase, 1 / len(own)) for phrase in found)


def _usage(sample: DataFrame, patterns) -> DataFrame:
    """For every pattern of the sampled texts: how many toxic and clean ones have it, and the sums of their shares."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            usage: dict[str, list[float]] = defaultdict(lambda: [0, 0, 0.0, 0.0])
            for text, toxic in zip(batch["text"], batch["toxic"]):
                for pattern, share in patterns(folded(text)):
                    row = usage[pattern]
                    row[0 if toxic else 1] += 1
                    row[2 if toxic else 3] += share
            yield pd.DataFrame([(p, *row) for p, row in usage.items()],
                               columns=["pattern", "toxic_texts", "clean_texts", "toxic_share", "clean_share"])

    counted = sample.mapInPandas(
        count, "pattern string, toxic_texts long, clean_texts long, toxic_share double, clean_share double")
    return counted.groupBy("pattern").agg(*[F.sum(c).alias(c) for c in counted.columns[1:]])


def _without_overlaps(rows: list, gain) -> dict[str, float]:
    """The patterns with the greatest gain, none of which begins with another or is the beginning of one."""
    chosen: dict[str, float] = {}
    beginnings: set[str] = set()
    for row in sorted(rows, key=lambda r: (-round(gain(r), 9), -len(r.pattern), r.pattern)):
        pattern = row.pattern
        if pattern in beginnings or any(pattern[:size + 1] in chosen for size in STEMS):
            continue
        chosen[pattern] = row.weight
        beginnings.update(pattern[:size + 1] for size in STEMS)
    return chosen


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
        toxic_rows: int = 2000, clean_rows: int = 4000, least_evidence: float = 12.0, lexicon_size: int = 5000) -> Lexicon:
    """Learn a lexicon from labelled texts: `labels` has `toxic` 1 or 0 for some keys of `docs`.

    At most `toxic_rows` toxic and `clean_rows` clean labels are used, chosen
    by a hash of the key, so the same tables give the same lexicon and the
    work does not grow with them.  A pattern enters the lexicon if so many of
    the texts that use it are toxic that chance explains it with a probability
    below exp(-`least_evidence`), and toxic texts use it more densely; the
    `lexicon_size` strongest are weighed against each other.  Rows without a
    label teach nothing, and one toxic label of a key is enough.  Without toxic
    texts the lexicon is empty and every score is 0.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(toxic).isNotNull()).groupBy(key).agg(
        (F.max(toxic) == 1).alias("toxic"))
    totals = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    drawn = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64(F.lit("toxicity sample"), key), key).limit(limit)
             for kind, limit in ((True, toxic_rows), (False, clean_rows))]
    # the labels drawn are few enough to go to every task, so texts stay where they are
    sample = docs.select(key, F.col(text).alias("text")).join(F.broadcast(drawn[0].unionByName(drawn[1])), key).select(
        "text", "toxic").repartition(SAMPLE_PARTS).persist()
    try:
        read = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
        return _fit(sample, read, totals, least_evidence, lexicon_size) if read.get(True) else Lexicon({})
    finally:
        sample.unpersist()


def _fit(sample: DataFrame, read: dict[bool, int], totals: dict[bool, int], least_evidence: float, lexicon_size: int) -> Lexicon:
    n_toxic, n_clean = read[True], read.get(False, 0) or 1

    def strongest(patterns, *conditions: Column) -> list:
        """Patterns under the conditions; their weight is the logarithm of how much more densely toxic texts use them."""
        dense = [(F.col(f"{kind}_share") + 0.01) / n for kind, n in (("toxic", n_toxic), ("clean", n_clean))]
        weighed = _usage(sample, patterns).where(reduce(Column.__and__, conditions))
        return (weighed.withColumn("weight", F.log(dense[0] / dense[1]))
                .orderBy(F.desc(F.abs("weight") * (F.col("toxic_share") + F.col("clean_share"))), "pattern")
                .limit(lexicon_size).collect())

    def surprise(kind: str, n: int) -> Column:
        """What texts of one kind add to the Chernoff bound on the chance that this many of them use a pattern."""
        own, all_texts = F.col(f"{kind}_texts"), F.col("toxic_texts") + F.col("clean_texts")
        return F.when(own > 0, own * F.log(own / all_texts * (n_toxic + n_clean) / n)).otherwise(0.0)

    found = strongest(_word_patterns, surprise("toxic", n_toxic) + surprise("clean", n_clean) >= least_evidence,
                      F.col("toxic_share") / n_toxic > 4 * F.col("clean_share") / n_clean)
    weights = _without_overlaps(found, lambda r: r.weight * r.toxic_share)
    harmless = strongest(lambda words: _phrases(words, weights), F.col("toxic_texts") == 0, F.col("clean_texts") >= 3)
    weights = with_exceptions(weights, [row.pattern for row in harmless])
    return calibrated(weights, sample, totals[True] / n_toxic, totals.get(False, 0) / n_clean)


def with_exceptions(weights: dict[str, float], phrases: Iterable[str]) -> dict[str, float]:
    """The lexicon with phrases in which its words are harmless: each takes back the weight of what it holds."""
    plain = Lexicon(weights)
    harmless = {}
    for phrase in map(folded, phrases):
        held = next(plain.densities([phrase])) * len(phrase.split())
        if held:
            harmless[phrase] = -held
    return weights | harmless


def calibrated(weights: dict[str, float], sample: DataFrame, toxic_weight: float = 1.0, clean_weight: float = 1.0,
               steps: int = 50) -> Lexicon:
    """Fit the score to labelled texts (columns `text` and `toxic`), each standing for so many of its kind.

    Texts in which no pattern is found share one score, so mislabelled ones do not flatten the curve for the others.
    """
    density = F.pandas_udf(lambda texts: pd.Series(Lexicon(weights).densities(texts), dtype="float64"), "double")
    rows = np.array([tuple(r) for r in sample.select(density("text"), F.col("toxic").cast("double")).collect()])
    share = np.where(rows[:, 1] == 1, toxic_weight, clean_weight)
    found = rows[:, 0] > 0
    least = (share * rows[:, 1])[~found].sum() / max(share[~found].sum(), 1)
    if not found.any():
        return Lexicon(weights, least=least)
    x = np.stack([np.log(rows[found, 0]), np.ones(found.sum())], axis=1)
    y, share, expected = rows[found, 1], share[found], np.array(EXPECTED_CURVE)
    curve = expected
    for _ in range(steps):  # Newton's method
        p = 1 / (1 + np.exp(-x @ curve))
        slope = x.T @ (share * (y - p)) - (curve - expected)
        curve = curve + np.clip(np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + np.eye(2), slope), -2, 2)
    return Lexicon(weights, float(curve[0]), float(curve[1]), float(least))


def toxicity(text: Column | str, lexicon: Lexicon) -> Column:
    """Score from 0 to 1 of a text column, higher for texts more likely to be toxic.

    The whole text counts; null texts and texts without words get the
    lowest score.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(lexicon.scores(np.fromiter(lexicon.densities(texts), float, len(texts))))

    return score(text)
