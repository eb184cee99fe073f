"""Token counts of whole texts under a SentencePiece model.

No piece of such a model holds a space after another character, so a text's
tokens are the tokens of its space-separated parts.  Each batch of texts is
cut there, every distinct part is encoded once, in calls of equal size, and
only lengths are kept.  Parts too long for one call are cut again between two
characters that no piece holds side by side.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanmart.llm.words import batches_by_bytes

BATCH_CHARS = 1 << 20
LONG_PART = 1 << 16
KNOWN_PARTS = 1_000_000
_FIRST_SPACE = re.compile(r"(?<=[^ ]) ")


class PieceCounter:
    """Counts tokens with one model, remembering the parts it has seen."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i).replace("▁", " ") for i in range(self.model.get_piece_size())]
        self.joined = {pair for piece in pieces for pair in zip(piece, piece[1:])}
        self.known: dict[str, int] = {}

    def segments(self, text: str) -> Iterator[tuple[str, int]]:
        """Cut a long text at safe boundaries; with each segment comes the number of tokens added by the cut."""
        start, added, prefix = 0, 0, ""
        while len(text) - start > LONG_PART:
            cut = start + LONG_PART
            while cut < len(text) and (text[cut - 1], text[cut]) in self.joined:
                cut += 1
            if cut == len(text):
                break
            yield prefix + text[start:cut], added
            # the model puts a space before every text: it stands for the space at the cut, or for
            # nothing when a line feed, which no piece holds, keeps it apart from what follows
            start, added, prefix = (cut + 1, 0, "") if text[cut] == " " else (cut, 2, "\n")
        yield prefix + text[start:], added

    def counts(self, texts: list[str]) -> list[int]:
        """Token counts of a batch of texts."""
        parts, owners = [], []
        totals = [0] * len(texts)
        for i, text in enumerate(texts):
            if not text:
                continue
            for segment, added in self.segments(text.replace("▁", " ")):
                totals[i] -= added
                owners.append(i)
                plain = "  " not in segment and segment[:1] != " "
                parts.append(segment.split(" ") if plain else _FIRST_SPACE.split(segment))
        if len(self.known) > KNOWN_PARTS:
            self.known = {}
        self.known[""] = 1  # what follows a closing space: the space itself
        unseen = {part for segment in parts for part in segment} - self.known.keys()
        for batch in batches_by_bytes(unseen, BATCH_CHARS):
            self.known.update(zip(batch, map(len, self.model.encode(batch, num_threads=1))))
        for i, segment in zip(owners, parts):
            totals[i] += sum(map(self.known.__getitem__, segment))
        return totals


@lru_cache(maxsize=2)
def piece_counter(model_file: str) -> PieceCounter:
    return PieceCounter(model_file)


def token_count(text: Column | str, model_file: str) -> Column:
    """Number of tokens of a text column; null and empty texts have 0.

    No begin, end or other special tokens are counted, and special strings
    inside a text are ordinary text.  `model_file` must be readable on every
    executor.
    """

    @F.pandas_udf("long")
    def count(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = piece_counter(model_file)
        for texts in series:
            totals: list[int] = []
            for batch in batches_by_bytes(texts.fillna(""), BATCH_CHARS):
                totals += counter.counts(batch)
            yield pd.Series(totals, dtype="int64")

    return count(text)


def with_token_counts(docs: DataFrame, model_file: str, text: str = "text", limit: int = 4096) -> DataFrame:
    """Add `n_bytes` (UTF-8), `n_tokens` and `over_limit` (more than `limit` tokens) to every row.

    A null text counts as empty.  Columns of these names are replaced; all
    others, repeated rows included, are kept as they are.
    """
    counted = docs.withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
    return counted.withColumn("n_tokens", token_count(F.col(text), model_file)).withColumn(
        "over_limit", F.col("n_tokens") > limit)
