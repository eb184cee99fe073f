"""URL filtering by host rules and by many wildcard patterns at once.

All patterns are packed side by side into the bits of a few 64-bit words, one
bit per matched prefix.  Reading one character of a URL moves every pattern
with a shift, a mask for the character, and a mask of the bits that a `*`
keeps alive.  Whole batches of URLs take each step together.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (host, path start) and verdict; a rule fits its host and all subdomains, and the longest fitting rule wins.
HOST_RULES = {
    ("net", "/"): "block",
    ("example.net", "/en/"): "allow",
    ("example.com", "/de/"): "block",
    ("org", "/fr/"): "allow",
}
#: Hosts that sell, bait or track, and advert folders; matched against `.host#path`, as neither part holds a `#`.
BLOCKED_PATTERNS = ("*casino*#*", "*cheap-pills*#*", "*free-bets*#*", "*spam-farm*#*", "*ads-track*#*", "*.xxx#*",
                    "*#*/ads/*")


class WildcardSet:
    """A set of patterns in which `*` is any run of characters and `?` any one character."""

    def __init__(self, patterns: Sequence[str]):
        literals = [pattern.replace("*", "") for pattern in patterns]
        self.size = sum(len(literal) + 1 for literal in literals)
        self.words = (self.size + 63) // 64
        self.alphabet = np.array(sorted({ord(c) for literal in literals for c in literal if c != "?"} | {0x110000}))
        starts, finals, loops = [], [], []
        steps: dict[int, list[int]] = {k: [] for k in range(len(self.alphabet) + 1)}
        bit = 0
        for pattern in patterns:
            starts.append(bit)
            for c in pattern:
                if c == "*":
                    loops.append(bit)
                    continue
                bit += 1
                for k in steps if c == "?" else (int(np.searchsorted(self.alphabet, ord(c))),):
                    steps[k].append(bit)
            finals.append(bit)
            bit += 1
        self.start, self.loop = self._mask(starts), self._mask(loops)
        self.step = np.array([self._mask(steps[k]) for k in range(len(steps))])
        self.finals = np.array(finals, np.int64)

    def _mask(self, bits: Sequence[int]) -> np.ndarray:
        mask = np.zeros(self.words, np.uint64)
        for bit in bits:
            mask[bit // 64] |= np.uint64(1 << (bit % 64))
        return mask

    def matches(self, texts: Sequence[str]) -> np.ndarray:
        """A row per text with one boolean per pattern: whether it matches the whole text."""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        lengths = np.array([len(texts[i]) for i in order], np.int64)
        codes = np.frombuffer("".join(texts[i] for i in order).encode("utf-32-le"), np.uint32)
        kinds = np.searchsorted(self.alphabet, codes)
        kinds = np.where(self.alphabet[kinds] == codes, kinds, len(self.alphabet))
        offsets = np.concatenate([[0], np.cumsum(lengths)])[:-1]
        state = np.tile(self.start, (len(texts), 1))
        for position in range(int(lengths[0]) if len(texts) else 0):
            live = int(np.searchsorted(-lengths, -position))  # texts longer than this position stand first
            now = state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.step[kinds[offsets[:live] + position]]) | (now & self.loop)
        found = np.zeros((len(texts), len(self.finals)), bool)
        ends = state[:, self.finals // 64] >> (self.finals % 64).astype(np.uint64) & np.uint64(1)
        found[order] = ends.astype(bool)
        return found


def url_host(url: Column) -> Column:
    """The part after the first `://` up to `/`, `?` or `#`, with A-Z lower-cased; empty without `://`."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The part after the host up to `?` or `#`, as written; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matched_patterns(texts: Column, patterns: Sequence[str]) -> Column:
    """Positions in `patterns` of all that match a text column, ascending; none for null."""
    automaton = WildcardSet(patterns)

    @F.pandas_udf("array<int>")
    def match(series: pd.Series) -> pd.Series:
        found = automaton.matches(series.fillna("").tolist())
        return pd.Series([row.nonzero()[0].astype(np.int32) for row in found])

    return F.when(texts.isNull(), F.array().cast("array<int>")).otherwise(match(F.coalesce(texts, F.lit(""))))


def judge_urls(pages: DataFrame, url: str = "url", rules: dict[tuple[str, str], str] | None = None,
               blocked: Sequence[str] = BLOCKED_PATTERNS) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` (allow or block) to every row.

    Host rules are matched as wildcard patterns too, in the same pass as the
    blocked patterns.  The longest fitting host rule decides; without one,
    `rule` is null and a URL is blocked if any blocked pattern matches.
    Null URLs and URLs without `://` have an empty host and path and are
    allowed.  Columns of these names are replaced, others kept.
    """
    rules = HOST_RULES if rules is None else rules
    # longest first, so that the first match is the rule that wins; rules hold no wildcards
    ordered = sorted(rules, key=lambda rule: (-len(rule[0] + rule[1]), rule))
    patterns = [f"*.{host}#{path}*" for host, path in ordered] + list(blocked)
    judged = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    canonical = F.concat(F.lit("."), F.col("host"), F.lit("#"), F.col("path"))
    names = F.array(*[F.lit(host + path) for host, path in ordered]).cast("array<string>")
    verdicts = F.array(*[F.lit(rules[rule]) for rule in ordered]).cast("array<string>")
    first = F.get(F.col("_matched"), F.lit(0))
    by_rule = first < len(ordered)
    return (judged.withColumn("_matched", matched_patterns(canonical, patterns))
            .withColumn("rule", F.when(by_rule, F.get(names, first)))
            .withColumn("verdict", F.when(by_rule, F.get(verdicts, first))
                        .otherwise(F.when(F.size("_matched") > 0, "block").otherwise("allow")))
            .drop("_matched"))
