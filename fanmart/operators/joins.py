"""Join helpers that broadcast only behind a checked size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows up to which a lookup side is broadcast; larger sides are shuffled.
BROADCAST_ROWS = 1_000_000


def lookup_join(big: DataFrame, small: DataFrame, on: str | list[str] | Column, how: str = "left",
                max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join `big` to `small`, broadcasting `small` only if it has at most `max_rows` rows.

    The count is taken first (a cheap aggregate over the small side); beyond
    the limit the join is left to a shuffle, where adaptive execution splits
    skewed partitions.
    """
    n = small.count()
    right = F.broadcast(small) if n <= max_rows else small
    return big.join(right, on, how)


# A key holding more rows than this on the big side is treated as hot and salted.
HOT_KEY_ROWS = 5_000_000
SALT_BUCKETS = 64


def hot_keys(big: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> list:
    """Keys with more than `min_rows` rows, found with a partially aggregated count.

    At most (rows / min_rows) keys qualify, so the list is small by
    construction whatever the data size.
    """
    counts = big.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return [r[0] for r in counts.where(F.col("_n") > min_rows).select(key).collect()]


def skew_safe_join(big: DataFrame, small: DataFrame, key: str, extra=None, how: str = "inner",
                   salt_source: str | None = None, min_rows: int = HOT_KEY_ROWS,
                   buckets: int = SALT_BUCKETS) -> DataFrame:
    """Equi-join on `key` that splits hot keys; `extra(b, s)` adds a condition on the two sides.

    Rows of `big` whose key is hot are spread over `buckets` salt values
    (a hash of `salt_source`, default the whole row); the matching rows of
    `small` are copied once per salt value, for hot keys only.  Cold keys
    join as usual.  `how` is "inner" or "left" (big side kept).  The result
    has the columns of `big` followed by those of `small` except `key`.
    """
    hot = hot_keys(big, key, min_rows)
    is_hot = F.col(key).isin(*hot) if hot else F.lit(False)
    source = F.col(salt_source) if salt_source else F.struct(*[F.col(c) for c in big.columns])
    b = big.withColumn("_salt", F.when(is_hot, F.abs(F.xxhash64(source)) % buckets).otherwise(F.lit(0)).cast("long"))
    if hot:
        s = small.where(~is_hot | F.col(key).isNull()).withColumn("_salt", F.lit(0).cast("long")).unionByName(
            small.where(is_hot).withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"),
                                                                          F.lit(buckets - 1).cast("long")))))
    else:
        s = small.withColumn("_salt", F.lit(0).cast("long"))
    s = s.withColumnRenamed(key, "_k").withColumnRenamed("_salt", "_s")
    cond = (b[key] == s["_k"]) & (b["_salt"] == s["_s"])
    if extra is not None:
        cond = cond & extra(b, s)
    return b.join(s, cond, how).drop("_salt", "_k", "_s")
