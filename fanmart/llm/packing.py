"""Packing documents into sequences of fixed length, best two first.

A bin is filled greedily with the largest document that still fits.  Its
smallest document is then replaced if two unpacked ones fill the gap more
tightly.  Documents of one length are interchangeable, so the plan is made
from the number of documents of each length alone, and a bin that can be
filled in the same way many times is planned once.  The plan's size depends
on the sequence length, not on the data; Spark numbers the documents of every
length and joins them to their places.
"""

from __future__ import annotations

import re
import struct
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanmart.llm.words import WordCache, batches_by_bytes

END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096
#: Distinct parts of texts whose tokens a worker remembers.
KNOWN_PARTS = 400_000
BATCH_CHARS = 1 << 20
#: Pieces that one task numbers: a length shared by more of them is several tasks' work.
PIECES_PER_PART = 50_000


#: Lower-case letters that every normalisation leaves alone, and punctuation behind them.
WESTERN_WORD = re.compile(r"([a-zß-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Token ids of texts, for a tokenizer that ignores case and never joins characters across white space.

    It must also part letters from punctuation behind them.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known = WordCache()
        self.marks = WordCache(lambda marks: _packed(self.tokenizer.encode(marks, add_special_tokens=False).ids), 10_000)
        # the model knows letters beyond ASCII by other characters
        self.spelling = str.maketrans({letter: self.tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
                                       for letter in map(chr, range(0xDF, 0x100)) if letter.isalpha()})

    def _word_ids(self, word: str, marks: str) -> bytes:
        """Ids of a match of `WESTERN_WORD`: its letters are one word to the model, its punctuation another."""
        letters = self.tokenizer.model.tokenize(word.translate(self.spelling))
        return _packed([token.id for token in letters]) + self.marks[marks]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        self.known.begin()
        # special tokens such as <|endoftext|> are the only parts in which capitals count
        lowered = (text.encode() if "<|" in text else text.encode().lower() for text in texts)
        split = [text.replace(b"\n", b" ").split(b" ") for text in lowered]
        if len(self.known) > KNOWN_PARTS:
            self.known.clear()
        other = []
        for part in set().union(*split):
            if part not in self.known:
                word = part.decode()
                if western := WESTERN_WORD.fullmatch(word.lower()):
                    self.known[part] = self._word_ids(*western.groups())
                else:
                    other.append(word)
        for batch in batches_by_bytes(other, BATCH_CHARS):
            encoded = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            self.known.update((part.encode(), _packed(e.ids)) for part, e in zip(batch, encoded))
        return [b"".join(map(self.known.__getitem__, parts)) for parts in split]


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                 capacity: int = SEQUENCE_TOKENS, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokens of every document with id `end` behind them, cut into pieces of at most `capacity`.

    Returns the key, `piece` (from 0), `start` (tokens before it), `length`
    and `token_ids` (little-endian unsigned 32-bit).  Null texts count as
    empty and have the end token alone.
    """
    last = np.array([end], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            at = 0
            for texts in batches_by_bytes((value or "" for value in batch.column(1).to_pylist()), BATCH_CHARS):
                owners, numbers, pieces = [], [], []
                for i, ids in enumerate(encoder.encode(texts), at):
                    ids += last
                    for number, start in enumerate(range(0, len(ids), 4 * capacity)):
                        owners.append(i)
                        numbers.append(number)
                        pieces.append(ids[start:start + 4 * capacity])
                at += len(texts)
                number = pa.array(numbers, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pc.take(batch.column(0), pa.array(owners, pa.int64())), number,
                     pc.multiply(number.cast(pa.int64()), capacity),
                     pa.array([len(p) // 4 for p in pieces], pa.int64()), pa.array(pieces, pa.binary())],
                    names=[key, "piece", "start", "length", "token_ids"])
        encoder.known.clear()  # a worker idles between tasks, and the next task has mostly other words

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        encode, f"`{key}` {kind}, piece int, start long, length long, token_ids binary")


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """How to fill bins: (number of bins, documents of each length in such a bin), until nothing is left.

    Sets of lengths are the bits of one integer, which makes the largest
    length within a limit a matter of masking.
    """
    left = {length: count for length, count in counts.items() if count}
    plan = []

    def largest(free: int, limit: int) -> int:
        return (free & ((2 << limit) - 1)).bit_length() - 1 if limit > 0 else -1

    stock = sum(1 << length for length in left)
    while stock:
        free, room, used = stock, capacity, Counter()

        def take(length: int) -> None:
            nonlocal free, room
            used[length] += 1
            room -= length
            if used[length] == left[length]:
                free ^= 1 << length

        while (fitting := largest(free, room)) > 0:
            take(fitting)
        if room and sum(used.values()) > 1:
            smallest = min(used)
            gap, best = room + smallest, (smallest, 0, 0)
            first = largest(free, gap - 1)
            while first > 0 and 2 * first > best[0] and best[0] < gap:
                others = free ^ (1 << first) if left[first] - used[first] == 1 else free
                second = largest(others, min(first, gap - first))
                if second > 0:
                    best = max(best, (first + second, first, second))
                first = largest(free, first - 1)
            if best[1]:
                if used[smallest] == left[smallest]:
                    free |= 1 << smallest
                used[smallest] -= 1
                room = gap
                take(best[1])
                take(best[2])
        used = +used
        bins = min(left[length] // count for length, count in used.items())
        plan.append((bins, dict(used)))
        for length, count in used.items():
            left[length] -= bins * count
            if not left[length]:
                stock ^= 1 << length
    return plan


def _places(counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """The plan as rows (length, first, last, per bin, first sequence, offset) over documents numbered by length."""
    rows, numbered, sequence = [], Counter(), 0
    for bins, content in plan_bins(counts, capacity):
        offset = 0
        for length, count in content.items():
            first = numbered[length]
            numbered[length] += bins * count
            rows.append((length, first, numbered[length] - 1, count, sequence, offset))
            offset += length * count
        sequence += bins
    return rows


def pack(pieces: DataFrame, work_dir: str, key: str = "doc_id", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece a `sequence_id` and an `offset` in a sequence of at most `capacity` tokens.

    Pieces lie gapless from offset 0.  `pieces` comes from `token_pieces`, with
    or without the tokens themselves, or with further columns; it is written to
    `work_dir`, which must be shared storage, because it is read once to count
    lengths and once to place the pieces.  Rows that repeat a key or have none
    are packed like any other.
    """
    spark, columns = pieces.sparkSession, pieces.columns
    pieces.write.parquet(f"{work_dir}/pieces")
    pieces = spark.read.parquet(f"{work_dir}/pieces")
    parts = pieces.count() // PIECES_PER_PART + 1
    pieces = pieces.withColumn("_part", F.pmod(F.xxhash64(key, "piece"), F.lit(parts)))
    sizes = pieces.groupBy("length", "_part").count()
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = spark.createDataFrame(
        _places(counts, capacity), "length long, _first long, _last long, _per_bin long, _sequence long, _offset long")
    within = Window.partitionBy("length", "_part").orderBy(key, "piece", *[c for c in columns if c not in (key, "piece")])
    numbered = (pieces.withColumn("_number", F.row_number().over(within))
                .join(starts, ["length", "_part"]).withColumn("_number", F.expr("_number - 1 + _before")))
    placed = numbered.join(F.broadcast(places).withColumnRenamed("length", "_length"),
                           F.expr("length = _length AND _number BETWEEN _first AND _last"))
    return placed.select(
        *columns, F.expr("_sequence + (_number - _first) DIV _per_bin").alias("sequence_id"),
        F.expr("_offset + (_number - _first) % _per_bin * length").alias("offset"))


def sequences(packed: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per packed sequence: its tokens in order and the documents that they come from."""
    parts = F.array_sort(F.collect_list(F.struct("offset", F.col(key).alias("key"), "token_ids")))
    joined: Column = F.aggregate("parts", F.lit(b""), lambda tokens, part: F.concat(tokens, part.token_ids))
    return (packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
            .select("sequence_id", "n_tokens", F.col("parts.key").alias(f"{key}s"), joined.alias("token_ids")))
