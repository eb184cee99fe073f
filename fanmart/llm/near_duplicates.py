"""Near-duplicate documents by SuperMinHash signatures.

Every shingle of a document ranks the slots of its signature in an order of
its own and offers each slot its rank; a slot keeps the smallest offer.
Because the offers of one shingle are a permutation, signatures vary less than
with independent hashes, and ranks that can no longer win are never drawn.
Documents that agree on a band of slots are compared in full, and verified
links are grouped into components.

Documents with equal shingle sets form one class first, so copies cost one
comparison in all.  Within a band, classes are first compared with its centre
only, the member that shares most bands with others: what the centre links
needs no comparisons among itself.  Large bands are then compared in small
random parts for as long as that settles most of them, and what is still
apart is compared with everything else in its band.

Comparing means two sketches first, which Spark does by itself.  One holds the
low bits of the signature.  The other holds, for each of its bits, whether an
odd number of shingles falls there: two sets differ in at least as many
shingles as these sketches do in bits, so it never hides a link, and for texts
of up to a thousand words it leaves hardly any other pair.  Only what passes
both has its full sets compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanmart.llm.words import forget_words, mix, shingles
from fanmart.operators.graph import components_of_links

BANDS, ROWS = 28, 5
#: Members of a band that are compared with each other when the whole band would be too many.
PART_MEMBERS = 4
#: Low bits kept of every slot in a sketch, and the 64-bit words that one bit of all slots takes.
SKETCH_BITS, SKETCH_WORDS = 4, -(-BANDS * ROWS // 64)
#: Slots that may differ between the sketches of two documents worth comparing.  Documents at a similarity of 0.8
#: differ in 26 slots on average, and in more than this with a chance of 10^-5.
SKETCH_DIFFERENCES = 47
#: Bits of the sketch of odd counts, as a power of two.
PARITY_POWER = 10
_BLOCK = 4096
_STEP = 0x9E3779B97F4A7C15


def super_minhash(elements: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """Signature of a set of 64-bit hashes; the share of equal slots of two signatures estimates their similarity."""
    slots = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(elements), _BLOCK):
        block = elements[start:start + _BLOCK]
        rows = np.arange(len(block))
        order = np.tile(np.arange(size, dtype=np.int16), (len(block), 1))
        for rank in range(size):
            if int(slots.max()) < rank << 32:
                break
            draw = mix(block + np.uint64((rank + 1) * _STEP & 0xFFFFFFFFFFFFFFFF))
            # the next step of a random permutation: swap a later position into this rank's place
            pick = rank + ((draw >> np.uint64(32)) * np.uint64(size - rank) >> np.uint64(32)).astype(np.int64)
            slot = order[rows, pick]
            order[rows, pick] = order[:, rank]
            np.minimum.at(slots, slot, (draw & np.uint64(0xFFFFFFFF)) | np.uint64(rank << 32))
    return slots


def band_hashes(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of a signature, different between bands."""
    rolled = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in signature.reshape(BANDS, ROWS).T:
        rolled = mix(rolled * np.uint64(_STEP) + row)
    return rolled.view(np.int64)


def sketch(signature: np.ndarray) -> np.ndarray:
    """The low bits of all slots, bit by bit in 64-bit words, so that Spark can compare two sketches by itself."""
    planes = np.zeros((SKETCH_BITS, 64 * SKETCH_WORDS), np.uint8)
    planes[:, :len(signature)] = signature >> np.arange(SKETCH_BITS, dtype=np.uint64)[:, None] & np.uint64(1)
    return np.packbits(planes, axis=1).view(np.int64).ravel()


def sketch_differences(one: Column, other: Column) -> Column:
    """Number of slots in which two sketches differ."""
    words = [reduce(Column.bitwiseOR, [one[at].bitwiseXOR(other[at]) for at in range(word, SKETCH_BITS * SKETCH_WORDS, SKETCH_WORDS)])
             for word in range(SKETCH_WORDS)]
    return reduce(Column.__add__, map(F.bit_count, words))


def odd_counts(shingle_hashes: np.ndarray) -> np.ndarray:
    """For each group of hashes with the same first bits whether their number is odd, in 64-bit words."""
    counts = np.bincount((shingle_hashes >> np.uint64(64 - PARITY_POWER)).astype(np.int64), minlength=1 << PARITY_POWER)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def may_be_linked(one: Column, other: Column, percent: int) -> Column:
    """Whether two documents, structs of `n_shingles`, `sketch` and `odd`, can share `percent` of their shingles."""
    apart = reduce(Column.__add__, [F.bit_count(one["odd"][at].bitwiseXOR(other["odd"][at])) for at in range((1 << PARITY_POWER) // 64)])
    return ((sketch_differences(one["sketch"], other["sketch"]) <= SKETCH_DIFFERENCES)
            & ((100 + percent) * apart <= (100 - percent) * (one["n_shingles"] + other["n_shingles"])))


def signatures(text: Column, width: int) -> Column:
    """Struct of `n_shingles`, `set_hash` (equal for equal shingle sets), `bands`, `sketch` and `odd`.

    All but the first are null for texts without words.
    """

    @F.pandas_udf("struct<n_shingles: long, set_hash: binary, bands: array<long>, sketch: array<long>, odd: array<long>>")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for value in texts:
                own = shingles(value, width)
                signature = super_minhash(own)
                out.append((len(own), xxhash.xxh3_128_digest(own.tobytes()), band_hashes(signature), sketch(signature), odd_counts(own))
                           if len(own) else (0, None, None, None, None))
            yield pd.DataFrame(out, columns=["n_shingles", "set_hash", "bands", "sketch", "odd"])
        forget_words()

    return sign(text)


def shingle_set(text: Column, width: int) -> Column:
    """The distinct shingle hashes of a text, ascending."""

    @F.pandas_udf("array<long>")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda value: shingles(value, width).view(np.int64))
        forget_words()

    return hashed(text)


def near_duplicate_components(docs: DataFrame, work_dir: str, key: str = "doc_id", text: str = "text",
                              width: int = 4, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar texts.

    Two documents are linked if their sets of `width`-word shingles share at
    least `percent` of their union.  Returns one row per input row with the
    key, `n_shingles` and `component_id`, the smallest key of its group.
    Texts without words are linked with nothing; rows that repeat a key count
    as one document; a null key has no component.  Intermediate tables go to
    `work_dir`, which must be shared storage.

    Two documents at the threshold itself share no band with a chance of
    10^-5, have sketches too different to be compared with about the same
    chance, and more alike ones with less; no other link is missed.
    """
    spark = docs.sparkSession

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    signed = written(docs.select(F.col(key).alias("id"), signatures(F.col(text), width).alias("s")).select("id", "s.*"),
                     "signatures")
    named = signed.where(F.col("id").isNotNull() & F.col("set_hash").isNotNull())
    classes = written(named.groupBy("set_hash").agg(F.min_by(F.struct(
        F.col("id").alias("class"), "bands", F.struct("n_shingles", "sketch", "odd").alias("about")), "id").alias("c"))
        .select("set_hash", "c.*"), "classes")
    members = classes.select("class", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = written(members.join(sizes, "band"), "members")
    shared_with = members.groupBy("class").agg(F.sum("size").alias("weight"))
    # what is known about the classes that share a band
    known_about = written(classes.select("class", "about").join(shared_with, "class"), "sketches")
    centres = written(members.join(shared_with, "class").groupBy("band").agg(
        F.min_by("class", F.struct(-F.col("weight"), "class")).alias("centre")), "centres")
    members = members.join(centres, "band")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        """The links among (left, right) pairs of classes."""
        # written first, so that Spark knows how few texts are needed before it moves any
        pairs = written(pairs, f"pairs-{name}")
        ids = pairs.select(F.explode(F.array("left", "right")).alias("id"))
        # hashed once here, since a text can have many partners
        sets = written(docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(ids, "id", "left_semi")
                       .select("id", shingle_set(F.col("text"), width).alias("own")), f"sets-{name}")
        both = (pairs.join(sets.select(F.col("id").alias("right"), F.col("own").alias("right_set")), "right")
                .join(sets.select(F.col("id").alias("left"), F.col("own").alias("left_set")), "left")
                .withColumn("shared", F.size(F.array_intersect("left_set", "right_set"))))
        union = F.size("left_set") + F.size("right_set") - F.col("shared")
        return written(both.where(100 * F.col("shared") >= percent * union).select("left", "right"), f"links-{name}")

    to_centres = members.where("class <> centre").select(F.col("centre").alias("left"), F.col("class").alias("right")).distinct()
    links = verified(to_centres.join(known_about.select(F.col("class").alias("left"), F.col("about").alias("left_about")), "left")
                     .join(known_about.select(F.col("class").alias("right"), F.col("about").alias("right_about")), "right")
                     .where(may_be_linked(F.col("left_about"), F.col("right_about"), percent)).select("left", "right"), "0")
    groups = written(components_of_links(links, f"{work_dir}/components-0"), "groups-0")
    rounds, before, whole = 0, None, False
    while not whole:
        grouped = members.join(groups.withColumnRenamed("node", "class"), "class", "left").select(
            "band", "class", "centre", "size", F.coalesce("component", "class").alias("component"))
        leads = grouped.where("class = centre").select("band", F.col("component").alias("lead"))
        # only members outside the centre's group have comparisons left
        undecided = grouped.join(leads, "band").where("class <> centre")
        open_bands = undecided.groupBy("band").agg(F.count_if(F.expr("component <> lead")).alias("outside")).where("outside > 0")
        undecided = written(undecided.join(open_bands, "band").join(known_about.select("class", "about"), "class"),
                            f"undecided-{rounds}")
        held, comparisons = undecided.agg(F.count("*"), F.sum("outside")).first()
        if not held:
            break
        whole = comparisons <= 2 * held + 10_000 or (before is not None and 2 * comparisons > before)
        before = comparisons
        parts = F.lit(1) if whole else F.ceil(F.col("size") / PART_MEMBERS)
        part = F.pmod(F.xxhash64("class", "band", F.lit(rounds)), parts)
        parted = undecided.select("band", part.alias("part"), "class", "component", "lead", "about")
        others = parted.select("band", "part", F.col("class").alias("other"), F.col("component").alias("other_component"),
                               F.col("about").alias("other_about"))
        pairs = (parted.where("component <> lead").join(others, ["band", "part"]).where("component <> other_component")
                 .where(may_be_linked(F.col("about"), F.col("other_about"), percent))
                 .select(F.least("class", "other").alias("left"), F.greatest("class", "other").alias("right")).distinct())
        rounds += 1
        found = verified(pairs, str(rounds))
        if not found.isEmpty():
            known = groups.select(F.col("node").alias("left"), F.col("component").alias("right"))
            groups = written(components_of_links(known.union(found), f"{work_dir}/components-{rounds}"), f"groups-{rounds}")
    result = (signed.select("id", "n_shingles", "set_hash")
              .join(classes.select("set_hash", "class"), "set_hash", "left")
              .join(groups.withColumnRenamed("node", "class"), "class", "left"))
    return result.select(F.col("id").alias(key), "n_shingles",
                         F.when(F.col("id").isNotNull(), F.coalesce("component", "class", "id")).alias("component_id"))
