"""Finding benchmark passages in training texts with spaced seeds.

A seed is a fixed mask over eight consecutive words that compares five of
them and ignores three, so a replaced word does not hide a copied passage.
Shorter items are compared whole.  The masks' hashes of the benchmark are
joined with those of every text, of which a bitmap of fixed size first drops
nearly all that no item has.  Each hit fixes how a text and an item line up,
and the words around it are then compared one by one.  In scripts without
spaces between words, every character counts as a word.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanmart.llm.words import WordCache, forget_words, mix
from fanmart.session import fresh_dir

#: Positions compared within eight consecutive words.
SEEDS = ((0, 1, 2, 4, 7), (0, 2, 3, 6, 7))
SPAN = 8
#: One more mask for items of up to so many words.  With it, no choice of a fifth of an item's words hides it; longer
#: items need no third mask for that.
SHORT_SEEDS = {14: (0, 3, 4, 5, 6), 17: (0, 2, 3, 4, 5)}
#: The seeds, and a mask over all words for each length of a shorter item.
MASKS = (*SEEDS, *SHORT_SEEDS.values(), *(tuple(range(size)) for size in range(1, SPAN)))
#: The bitmap of seed hashes has two to this power bits (16 MB).
BITMAP_POWER = 27
MATCHES = "array<struct<item_id: long, start: int, words: int, equal_words: int>>"
EDGES = string.punctuation + "«»“”„‘’…–—¿¡"
KNOWN_WORDS = 1_000_000
_SHIFTS = 1 << 36  # more than any text has words, twice
#: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese characters, and the punctuation among the last two.
_UNSPACED = ("\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30fa\u30fc-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
             "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff")
_MARKS = "\u3001-\u3004\u3008-\u303f\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65"
_HAS_UNSPACED = re.compile(f"[{_UNSPACED}{_MARKS}]")
_WORDS = re.compile(rf"[{_UNSPACED}]|[^\s{_UNSPACED}{_MARKS}]+")


def words_of(text: str | None) -> list[str]:
    """The lower-cased words of a text, each character of a script without spaces being one."""
    text = (text or "").lower()
    return text.split() if text.isascii() or not _HAS_UNSPACED.search(text) else _WORDS.findall(text)


# The hash of each word as written in a text, without its punctuation.
_codes = WordCache(lambda word: xxhash.xxh3_64_intdigest(word.strip(EDGES).encode("utf-8", "replace")))


class _Numbers(dict):
    """The number of each word as written in a text (0: in no item), remembered; forgets all when it holds too many."""

    def __init__(self, numbers: dict[str, int]):
        super().__init__()
        self.numbers = numbers

    def __missing__(self, word: str) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        number = self[word] = self.numbers.get(word.strip(EDGES), 0)
        return number


#: Odd multipliers, one for each compared position.
_FACTORS = mix(np.arange(1, SPAN, dtype=np.uint64)) | np.uint64(1)


def _seed_hashes(words: np.ndarray, seed: tuple[int, ...], places: np.ndarray) -> np.ndarray:
    """Hash of the words under the mask at some places."""
    return mix(sum(words[places + at] * factor for at, factor in zip(seed, _FACTORS)) + np.uint64(MASKS.index(seed)))


def item_masks(size: int) -> tuple[tuple[int, ...], ...]:
    """The masks that find an item of `size` words."""
    if size < SPAN:
        return (tuple(range(size)),) if size else ()
    return (*SEEDS, *[mask for most, mask in SHORT_SEEDS.items() if size <= most][:1])


def text_seeds(text: str | None, masks: tuple[tuple[int, ...], ...] | None = None) -> tuple[int, np.ndarray]:
    """Number of words of a text, and its hashes under the masks (by default those for an item of its size)."""
    _codes.begin()
    words = words_of(text)
    codes = np.fromiter(map(_codes.__getitem__, words), np.uint64, len(words))
    hashes = [_seed_hashes(codes, mask, np.arange(len(codes) - mask[-1]))
              for mask in (item_masks(len(codes)) if masks is None else masks) if len(codes) > mask[-1]]
    return len(codes), np.concatenate([*hashes, np.empty(0, np.uint64)])


@dataclass(frozen=True)
class SeedIndex:
    """The seeds of some benchmark items."""

    numbers: _Numbers  # of every word in the items
    words: np.ndarray  # of all items, one after the other
    item: np.ndarray  # for each word, the position of its item
    starts: np.ndarray
    item_ids: list[int]
    masks: list[tuple[int, ...]]
    hashes: np.ndarray  # sorted
    places: np.ndarray  # of each hash in `words`

    @classmethod
    def build(cls, items: list[tuple[int, str]]) -> SeedIndex:
        numbers: dict[str, int] = {"": 0}
        coded = [np.array([numbers.setdefault(word.strip(EDGES), len(numbers)) for word in words_of(text)],
                          np.uint64) for _, text in items]
        starts = np.concatenate([[0], np.cumsum([len(words) for words in coded], dtype=np.int64)])
        words = np.concatenate([*coded, np.empty(0, np.uint64)])
        inside = defaultdict(list)
        for own, start in zip(coded, starts):
            for mask in item_masks(len(own)):
                inside[mask].append(start + np.arange(len(own) - mask[-1]))
        by_mask = {mask: np.concatenate(places) for mask, places in inside.items()}
        hashes = np.concatenate([*(_seed_hashes(words, *pair) for pair in by_mask.items()), np.empty(0, np.uint64)])
        places = np.concatenate([*by_mask.values(), np.empty(0, np.int64)]).astype(np.int64)
        order = np.argsort(hashes, kind="stable")
        return cls(_Numbers(numbers), words, np.repeat(np.arange(len(coded)), np.diff(starts)), starts,
                   [item_id for item_id, _ in items], list(by_mask), hashes[order], places[order])

    def matches(self, text: str | None, window: int, similarity: float) -> list[tuple[int, int, int, int]]:
        """(item id, first word, words, equal words) of each item's best passage in the text."""
        found = words_of(text)
        own = np.fromiter(map(self.numbers.__getitem__, found), np.uint64, len(found))
        lines, known = [], own > 0
        for seed in self.masks:
            last = len(own) - seed[-1]
            if last <= 0:
                continue
            at = reduce(np.logical_and, [known[shift:shift + last] for shift in seed]).nonzero()[0]
            if len(at):
                hashes = _seed_hashes(own, seed, at)
                low = np.searchsorted(self.hashes, hashes, "left")
                count = np.searchsorted(self.hashes, hashes, "right") - low
                at, low, count = at[count > 0], low[count > 0], count[count > 0]
                nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                places = self.places[np.repeat(low, count) + nth]
                lines.append(self.item[places] * _SHIFTS + np.repeat(at, count) - places)
        best: dict[int, tuple[int, int, int, int]] = {}
        for line in np.unique(np.concatenate(lines)).tolist() if lines else ():
            item, shift = divmod(line + _SHIFTS // 2, _SHIFTS)
            shift -= _SHIFTS // 2
            start, end = int(self.starts[item]), int(self.starts[item + 1])
            size = min(end - start, window)
            first, last = max(start, -shift), min(end, len(own) - shift)
            if last - first < size:
                continue
            equal = np.concatenate([[0], np.cumsum(self.words[first:last] == own[first + shift:last + shift])])
            if (equal[size:] - equal[:-size]).max() >= similarity * size:
                match = (self.item_ids[item], first + shift, last - first, int(equal[-1]))
                best[item] = max(best.get(item, match), match, key=lambda m: (m[3], -m[1]))
        return list(best.values())


def passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = 20,
             similarity: float = 0.8) -> DataFrame:
    """One row for each distinct text that holds benchmark items: its MD5 as `_text`, and `_items`, their passages.

    An item is found if some `window` consecutive words of it (all of a
    shorter item) line up with the text with at least the share `similarity`
    of them equal; items of fewer than eight words need all of them equal.
    Case and punctuation do not count.  Null texts and items hold nothing; an
    item without an id is reported with id null.
    """
    spark, work_dir = docs.sparkSession, fresh_dir(docs.sparkSession, "decontamination")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    @F.pandas_udf("struct<size: int, seeds: array<long>>")
    def item_seeds(texts: pd.Series) -> pd.DataFrame:
        found = [text_seeds(value) for value in texts]
        return pd.DataFrame({"size": [size for size, _ in found], "seeds": [np.unique(own).view(np.int64) for _, own in found]})

    items = benchmark.select("item_id", F.col("text").alias("item")).where("item IS NOT NULL").distinct()
    items = written(items.select("item_id", "item", F.xxhash64("item_id", "item").alias("at"),
                                 item_seeds("item").alias("s")).select("item_id", "item", "at", "s.*"), "items")
    sizes = [row[0] for row in items.select(F.least("size", F.lit(max(SHORT_SEEDS) + 1))).distinct().collect()]
    masks = tuple(dict.fromkeys(mask for size in sorted(sizes) for mask in item_masks(size)))
    seeds = items.select("at", F.explode("seeds").alias("seed"))
    # every seed sets two bits
    bits = seeds.select(F.explode(F.array(*[F.shiftrightunsigned("seed", 64 - BITMAP_POWER * nth).bitwiseAND(
        F.lit((1 << BITMAP_POWER) - 1)) for nth in (1, 2)])).alias("bit"))
    filled = bits.groupBy(F.shiftright("bit", 3).alias("byte")).agg(
        F.expr("bit_or(shiftleft(1, CAST(bit & 7 AS INT)))").alias("bits")).toArrow()
    bitmap = np.zeros(1 << BITMAP_POWER - 3, np.uint8)
    bitmap[filled["byte"].to_numpy()] = filled["bits"].to_numpy()

    @F.pandas_udf("array<long>")
    def known_seeds(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def known(value: str | None) -> np.ndarray:
            own = text_seeds(value, masks)[1]
            for nth in (1, 2):
                bit = own >> np.uint64(64 - BITMAP_POWER * nth) & np.uint64((1 << BITMAP_POWER) - 1)
                own = own[(bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)]
            return np.unique(own).view(np.int64)

        for texts in batches:
            yield texts.map(known)
        forget_words()

    @F.udf(MATCHES)
    def best_passages(value: str, found: list[tuple[int, str]]) -> list[tuple[int, int, int, int]]:
        return SeedIndex.build(sorted(map(tuple, found), key=str)).matches(value, window, similarity)

    hits = written(docs.select(F.md5(F.col(text)).alias("_text"), F.col(text).alias("text"),
                               known_seeds(F.col(text)).alias("seeds")).where(F.size("seeds") > 0), "hits")
    pairs = hits.select("_text", F.explode("seeds").alias("seed")).join(seeds, "seed").select("_text", "at").distinct()
    candidates = pairs.join(items.select("at", F.struct("item_id", "item").alias("item")), "at").groupBy("_text").agg(
        F.collect_list("item").alias("found"))
    texts = hits.groupBy("_text").agg(F.first("text").alias("text"))
    return written(texts.join(candidates, "_text").select("_text", best_passages("text", "found").alias("_items"))
                   .where(F.size("_items") > 0), "passages")


def contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows that hold a benchmark passage, with `n_items` and the most alike item's id and likeness.

    Repeated rows are each judged and kept.
    """
    found = docs.withColumn("_text", F.md5(F.col(text))).join(passages(docs, benchmark, text), "_text")
    alike = F.array_max(F.transform("_items", lambda m: F.struct(m.equal_words.alias("equal"), m.alias("item"))))
    return (found.withColumn("n_items", F.size("_items")).withColumn("_best", alike.getField("item"))
            .withColumns({"item_id": F.col("_best.item_id"), "start_word": F.col("_best.start"),
                          "n_words": F.col("_best.words"), "n_equal": F.col("_best.equal_words")})
            .drop("_text", "_items", "_best"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows that hold no benchmark passage, with their columns as they are."""
    return docs.withColumn("_text", F.md5(F.col(text))).join(
        passages(docs, benchmark, text).select("_text"), "_text", "left_anti").select(docs.columns)
