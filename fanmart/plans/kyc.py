"""Identity-verification (KYC) history: current level, validity intervals,
downgrades and the level in force at each transaction.

Levels are stored as text.  The "current" level of the user dimension is
the greatest level compared as text, so '9' beats '10'; the history views
read levels as numbers instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanmart.functions.expressions import WITHDRAWAL, level_as_int
from fanmart.operators.joins import skew_safe_join
from fanmart.operators.relational import neighbour, top_per_group
from fanmart.sources.raw import normalize_missing


def current_kyc(kyc: DataFrame) -> DataFrame:
    """Each user's winning verification row and its level as an integer.

    The winner has the greatest level compared as text by code point, a
    null (or empty) level beating every text; among equal levels the latest
    `updated_at`, null counting as earliest.  A winning level that is not an
    integer raises an error.
    """
    k = normalize_missing(kyc, ["kyc_level"])
    lvl, ts = F.col("kyc_level"), F.col("updated_at")
    best = top_per_group(k, ["user_id"], [lvl.isNull(), lvl, ts.isNotNull(), ts],
                         ["kyc_level", "updated_at"], pick="max")
    return best.select("user_id", level_as_int(F.col("kyc_level")).alias("current_kyc"),
                       F.col("updated_at").alias("last_updated_at"))


def kept_levels(kyc: DataFrame) -> DataFrame:
    """All verification rows with the level read as a whole number (null when it is not one)."""
    return kyc.select("id", "user_id", F.trim(F.col("kyc_level")).try_cast("int").alias("kyc_level"), "updated_at")


def kept_history(kyc: DataFrame) -> DataFrame:
    """Verification rows with a user and a time, the level read as a whole number."""
    k = kyc.where(F.col("user_id").isNotNull() & F.col("updated_at").isNotNull())
    return k.select(F.col("id").alias("kyc_id"), "user_id",
                    F.trim(F.col("kyc_level")).try_cast("int").alias("kyc_level"), "updated_at")


# A user's history is ordered by time, then record id, and cut into calendar
# months so that one user's records never have to fit in a single task.
def _history_order():
    return [F.col("updated_at"), F.col("kyc_id")]


def _month(col: str = "updated_at"):
    return F.date_format(F.col(col), "yyyy-MM")


def kyc_level_intervals(kyc: DataFrame) -> DataFrame:
    """Each record's level holds from its time until the user's next record."""
    h = neighbour(kept_history(kyc), ["user_id"], _month(), _history_order(), ["updated_at"], "next", "next_")
    return h.select("kyc_id", "user_id", "kyc_level", F.col("updated_at").alias("valid_from"),
                    F.col("next_updated_at").alias("valid_to"))


def kyc_downgrades(kyc: DataFrame) -> DataFrame:
    """Records whose level is numerically lower than the user's previous record."""
    h = neighbour(kept_history(kyc), ["user_id"], _month(), _history_order(), ["kyc_level"], "previous", "prev_")
    return h.where(F.col("prev_kyc_level").isNotNull() & F.col("kyc_level").isNotNull()
                   & (F.col("kyc_level") < F.col("prev_kyc_level"))) \
        .select("kyc_id", "user_id", "updated_at", F.col("prev_kyc_level").alias("previous_level"),
                F.col("kyc_level").alias("new_level"))


def current_kyc_latest(kyc: DataFrame) -> DataFrame:
    """Each user's level from their most recent record, so downgrades take effect."""
    h = kept_history(kyc)
    best = top_per_group(h, ["user_id"], [F.col("updated_at"), F.col("kyc_id")],
                         ["kyc_id", "updated_at", "kyc_level"], pick="max")
    return best.select("user_id", "kyc_id", "updated_at", "kyc_level")


def _level_in_force(tx: DataFrame, kyc: DataFrame, extra: list[str]) -> DataFrame:
    t = (tx.where(F.col("user_id").isNotNull() & F.col("transaction_timestamp").isNotNull())
         .select("id", "user_id", "transaction_timestamp", *extra).distinct())
    iv = kyc_level_intervals(kyc).select("user_id", "kyc_id", "kyc_level", "valid_from", "valid_to")

    def in_force(b, s):
        ts = b["transaction_timestamp"]
        return (s["valid_from"] <= ts) & (s["valid_to"].isNull() | (ts < s["valid_to"]))

    j = skew_safe_join(t, iv, "user_id", in_force, how="left", salt_source="id")
    return j.select("id", "user_id", "transaction_timestamp", *extra, "kyc_id", "kyc_level")


def kyc_at_transaction(tx: DataFrame, kyc: DataFrame) -> DataFrame:
    """The verification record in force at each transaction's instant."""
    return _level_in_force(tx, kyc, [])


def unverified_withdrawals(tx: DataFrame, kyc: DataFrame) -> DataFrame:
    """Withdrawals made while the user held no verification above level 0."""
    w = tx.where(F.col("transaction_type") == WITHDRAWAL)
    at = _level_in_force(w, kyc, ["quantity"])
    return at.where(F.col("kyc_level").isNull() | (F.col("kyc_level") == 0)) \
        .select("id", "user_id", "transaction_timestamp", "quantity", "kyc_level")


def kyc_level_distribution(users: DataFrame, kyc: DataFrame) -> DataFrame:
    """Users per residence country code and current verification level."""
    u = normalize_missing(users, ["residence_country_code"]).select("user_id", "residence_country_code")
    joined = u.join(current_kyc(kyc), "user_id", "left")
    return joined.groupBy("residence_country_code", "current_kyc").agg(F.count(F.lit(1)).alias("users"))
