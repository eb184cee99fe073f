"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its hashed runs of one to four
letters; a linear softmax names the language.  Both layers are trained
together by stochastic gradient descent on a balanced sample of labelled rows,
with a bounded number for each language.  Part of that sample is held back to calibrate the scores and
to choose the score below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanmart.llm.words import mix

UNDETERMINED = "und"
BUCKETS = 1 << 15
DIMENSIONS = 16
LONGEST_RUN = 4
BLOCK = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """`scores[b]` is what one letter run in bucket b adds for each language, before averaging."""

    languages: tuple[str, ...]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_runs(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of every run of one to four letters of a text, word edges marked by a space.

    A text without letters gives nothing.  Blocks of the text are hashed one
    at a time, so memory stays bounded on very long texts.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
    is_letter = _letters()[codes]
    if not is_letter.any():
        return
    is_letter = np.concatenate([[False], is_letter, [False]])
    codes = np.where(is_letter, np.concatenate([[32], codes, [32]]), 32).astype(np.uint64)
    codes = codes[is_letter | np.concatenate([[True], is_letter[:-1]])]  # one space between words
    for start in range(0, len(codes), BLOCK):
        rolled = np.zeros(min(BLOCK, len(codes) - start), np.uint64)
        for length in range(LONGEST_RUN):
            following = codes[start + length:start + length + len(rolled)]
            rolled = mix(rolled[:len(following)] + following + np.uint64(length + 1))
            yield (rolled & np.uint64(BUCKETS - 1)).astype(np.int32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(rows: list[tuple[str, np.ndarray, np.ndarray]], epochs: int = 6, rate: float = 0.5,
          precision: float = 0.99, seed: int = 7) -> LanguageModel:
    """Fit the model to (language, buckets, counts) rows.

    Every fifth row is held back for calibration, unless its language has no other.
    """
    rng = np.random.default_rng(seed)
    languages = tuple(sorted({language for language, _, _ in rows}))
    target = {language: i for i, language in enumerate(languages)}
    data = [(target[language], buckets, (counts / counts.sum())[:, None].astype(np.float32))
            for language, buckets, counts in rows]
    taught = {row[0] for i, row in enumerate(data) if i % 5}
    held_back = [row for row in data[::5] if row[0] in taught]
    learned = [row for i, row in enumerate(data) if i % 5 or row[0] not in taught]
    embeddings = rng.normal(0, 0.5, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    steps, done = epochs * len(learned), 0
    for _ in range(epochs):
        for i in rng.permutation(len(learned)):
            label, buckets, share = learned[i]
            average = (embeddings[buckets] * share).sum(axis=0)
            error = _softmax(average @ weights + bias)
            error[label] -= 1
            step = rate * (1 - done / steps)
            # a run's share of one text is small, so embeddings take steps larger by the text's variety
            embeddings[buckets] -= step * min(len(buckets), 100) * share * (weights @ error)
            weights -= step * np.outer(average, error)
            bias -= step * error
            done += 1
    scores = embeddings @ weights
    logits = np.array([(scores[buckets] * share).sum(axis=0) + bias for _, buckets, share in held_back or data])
    labels = np.array([label for label, _, _ in held_back or data])
    picked = np.arange(len(labels))
    temperature = min((2.0 ** power for power in range(-4, 5)),
                      key=lambda t: -np.log(_softmax(logits / t)[picked, labels] + 1e-9).sum())
    chances = _softmax(logits / temperature)
    best, right = chances.max(axis=1), chances.argmax(axis=1) == labels
    order = np.argsort(-best)
    precise = np.cumsum(right[order]) >= precision * np.arange(1, len(order) + 1)
    threshold = float(best[order][precise.nonzero()[0].max()]) if precise.any() else 1.0
    return LanguageModel(languages, scores, bias, float(temperature), threshold)


def _bucket_counts(text: Column | str) -> Column:
    """Struct of the distinct `buckets` of a text's letter runs and their `counts`."""

    @F.pandas_udf("struct<buckets: array<int>, counts: array<int>>")
    def count(texts: pd.Series) -> pd.DataFrame:
        counted = [np.unique(np.concatenate([*letter_runs(value), np.empty(0, np.int32)]), return_counts=True)
                   for value in texts]
        return pd.DataFrame({"buckets": [b for b, _ in counted], "counts": [c.astype(np.int32) for _, c in counted]})

    return count(text)


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
        sample_rows: int = 2000, least_rows: int = 30) -> LanguageModel | None:
    """Train on labelled rows of every language, spread evenly over them.

    There are about `sample_rows` in all, or `least_rows` for each language if
    that is more; a language with fewer gives all it has.  Rows are chosen by
    a hash of `key`, so the same table gives the same model, and their number
    does not grow with the table.  Rows without a language, or
    without a letter in their text, teach nothing; without any other row
    there is no model (None).
    """
    labelled = docs.where(F.col(language).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(language).count().orderBy(F.desc("count"), language).collect()}
    if not sizes:
        return None
    sample_rows = max(sample_rows, least_rows * len(sizes))
    rows_of = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])
    # a uniform number below 1 times its language's size: the smallest are an even draw from every language
    draw = F.pmod(F.xxhash64(F.lit("language sample"), key), F.lit(1 << 40)) / (1 << 40) * rows_of[F.col(language)]
    cut = (labelled.select(draw.alias("draw")).orderBy("draw").limit(sample_rows).agg(F.max("draw")).first()[0])
    sample = (labelled.where(draw <= cut)
              .select(F.col(language).alias("language"), F.xxhash64(key, text).alias("at"),
                      _bucket_counts(F.col(text)).alias("runs"))
              .where(F.size("runs.buckets") > 0).orderBy("at").limit(sample_rows).collect())
    rows = [(r.language, np.array(r.runs.buckets, np.int32), np.array(r.runs.counts, np.float32)) for r in sample]
    return train(rows) if rows else None


def predicted_language(text: Column | str, model: LanguageModel | None) -> Column:
    """Struct of `language`, `score` (0 to 1) and `accepted` for a text column, from the whole text alone.

    Null texts and texts without a letter are `und` with score 0, as is every
    text when there is no model.  `accepted` is false where the calibrated
    score is below the model's threshold.
    """

    @F.pandas_udf("struct<language: string, score: double, accepted: boolean>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            total, runs = 0.0, 0
            for buckets in letter_runs(text) if model else ():
                total = total + model.scores[buckets].sum(axis=0, dtype=np.float64)
                runs += len(buckets)
            if runs:
                chances = _softmax((total / runs + model.bias) / model.temperature)
                best = int(chances.argmax())
                out.append((model.languages[best], float(chances[best]), bool(chances[best] >= model.threshold)))
            else:
                out.append((UNDETERMINED, 0.0, False))
        return pd.DataFrame(out, columns=["language", "score", "accepted"])

    return predict(text)
