"""Data-quality checks over the raw tables: row counts, key violations,
orphaned and quarantined transactions, profile flags, shared handles and
addresses, and accounts linked through them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanmart.functions.expressions import LEDGER_TYPES
from fanmart.operators.graph import connected_components
from fanmart.operators.joins import lookup_join, skew_safe_join
from fanmart.sources.schemas import primary_key


def table_row_counts(sources: dict[str, DataFrame]) -> DataFrame:
    """Rows held by each raw table, every row counted."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in sources.items()]
    return reduce(DataFrame.unionByName, parts)


def key_violations(name: str, df: DataFrame) -> DataFrame:
    """Key values of one table that are null or held by two or more rows.

    `distinct_rows` counts different rows holding the key (null equals null,
    NaN equals NaN).  Rows are first collapsed per full row with a partial
    aggregate, then per key, so a hot key is reduced before each shuffle.
    """
    key = primary_key(name)
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(key).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    bad = per_key.where(F.col(key).isNull() | (F.col("rows") >= 2))
    return bad.select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"),
                      F.col("rows").cast("long").alias("rows"), F.col("distinct_rows").cast("long").alias("distinct_rows"))


def primary_key_violations(sources: dict[str, DataFrame]) -> DataFrame:
    """Every key value breaking a raw table's primary key, over all tables."""
    return reduce(DataFrame.unionByName, [key_violations(n, df) for n, df in sources.items()])


def _unknown_user_ids(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Non-null ledger user ids missing from the user table (reduced before the anti join)."""
    ids = tx.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return ids.join(users.select("user_id"), "user_id", "left_anti")


def orphan_transactions(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct transactions whose account is null or unknown to the user table."""
    t = tx.select("id", "user_id").distinct()
    unknown = _unknown_user_ids(tx, users).withColumn("_unknown", F.lit(True))
    j = lookup_join(t, unknown, "user_id", "left")
    reason = F.when(F.col("user_id").isNull(), F.lit("null_user")).when(F.col("_unknown"), F.lit("unknown_user"))
    return j.select("id", "user_id", reason.alias("reason")).where(F.col("reason").isNotNull())


QUARANTINE_RULES = ("null_timestamp", "bad_type", "bad_token", "bad_quantity", "bad_price", "unknown_user")


def validate_transactions(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct transactions with `reasons`, the rules each breaks, in rule order."""
    t = tx.distinct()
    unknown = _unknown_user_ids(tx, users).withColumn("_unknown", F.lit(True))
    j = lookup_join(t, unknown, "user_id", "left")
    price, qty = F.col("unit_price_chz"), F.col("quantity")
    checks = [
        F.col("transaction_timestamp").isNull(),
        ~F.coalesce(F.col("transaction_type").isin(*LEDGER_TYPES), F.lit(False)),
        ~F.coalesce(F.col("token_code").rlike(r"\A[A-Z]{2,10}\z"), F.lit(False)),
        qty.isNull() | (qty <= 0),
        price.isNull() | F.isnan(price) | (price <= 0),
        F.col("user_id").isNull() | F.coalesce(F.col("_unknown"), F.lit(False)),
    ]
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(r)) for c, r in zip(checks, QUARANTINE_RULES)]))
    return j.withColumn("reasons", reasons).drop("_unknown")


def quarantine_transactions(tx: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the ledger into (clean rows, quarantined rows with their `reasons`); each id lands in one."""
    v = validate_transactions(tx, users)
    clean = v.where(F.size("reasons") == 0).drop("reasons")
    bad = v.where(F.size("reasons") > 0)
    return clean, bad


def transactions_before_registration(tx: DataFrame, registrations: DataFrame) -> DataFrame:
    """Distinct transactions timestamped strictly before their user's registration."""
    t = tx.select("id", "user_id", "transaction_timestamp").distinct()
    r = registrations.where(F.col("registered_at").isNotNull()).select("user_id", "registered_at")
    j = skew_safe_join(t, r, "user_id", lambda b, s: b["transaction_timestamp"] < s["registered_at"],
                       salt_source="id")
    return j.select("id", "user_id", "transaction_timestamp", "registered_at")


def user_profile_quality(users: DataFrame, registrations: DataFrame, kyc: DataFrame,
                         countries: DataFrame, tx: DataFrame) -> DataFrame:
    """Per user: registration, verification, known country, traded favourite, blank name."""
    u = users.select("user_id", "username", "residence_country_code", "favorite_fan_token")
    regs = registrations.select("user_id").distinct().withColumn("has_registration", F.lit(True))
    kycs = kyc.select("user_id").distinct().withColumn("has_kyc", F.lit(True))
    codes = (countries.where(F.col("country_code").isNotNull() & (F.col("country_code") != ""))
             .select(F.col("country_code").alias("residence_country_code")).distinct()
             .withColumn("country_known", F.lit(True)))
    tokens = (tx.where(F.col("token_code").isNotNull() & (F.col("token_code") != ""))
              .select(F.col("token_code").alias("favorite_fan_token")).distinct()
              .withColumn("favorite_traded", F.lit(True)))
    j = (u.join(regs, "user_id", "left").join(kycs, "user_id", "left")
         .join(F.broadcast(codes) if codes.count() <= 1_000_000 else codes, "residence_country_code", "left")
         .join(F.broadcast(tokens) if tokens.count() <= 1_000_000 else tokens, "favorite_fan_token", "left"))
    blank = F.col("username").isNull() | F.col("username").rlike(r"(?U)^\s*$")

    def flag(c: str):
        return F.coalesce(F.col(c), F.lit(False)).alias(c)

    return j.select("user_id", flag("has_registration"), flag("has_kyc"), flag("country_known"),
                    flag("favorite_traded"), blank.alias("username_blank"))


def normalized_username(name):
    """Surrounding white space removed, then Unicode lower case; empty becomes null."""
    stripped = F.regexp_replace(name, r"(?U)^\s+|\s+$", "")
    low = F.lower(stripped)
    return F.when(low != "", low)


def duplicate_usernames(users: DataFrame) -> DataFrame:
    """Handles shared by several users once surrounding blanks and case are ignored."""
    n = users.select("user_id", normalized_username(F.col("username")).alias("normalized_username"))
    g = n.where(F.col("normalized_username").isNotNull()).groupBy("normalized_username").agg(
        F.count(F.lit(1)).alias("users"), F.sort_array(F.collect_list("user_id")).alias("user_ids"))
    return g.where(F.col("users") >= 2)


def shared_registration_ips(registrations: DataFrame) -> DataFrame:
    """Sign-up addresses held by two or more registration rows."""
    r = registrations.where(F.col("registration_ip").isNotNull() & (F.col("registration_ip") != ""))
    g = r.groupBy("registration_ip").agg(
        F.count(F.lit(1)).alias("accounts"), F.sort_array(F.collect_list("user_id")).alias("user_ids"))
    return g.where(F.col("accounts") >= 2)


def linked_account_components(users: DataFrame, registrations: DataFrame, work_dir: str) -> DataFrame:
    """Users linked, directly or through chains, by a shared address or normalised handle.

    Only components of two or more users are returned, identified by their
    smallest user id.
    """
    u = users.select("user_id", "username")
    by_ip = (registrations.where(F.col("registration_ip").isNotNull() & (F.col("registration_ip") != ""))
             .join(u.select("user_id"), "user_id", "left_semi")
             .select(F.col("user_id").alias("node"), F.concat(F.lit("ip:"), "registration_ip").alias("group")))
    by_name = (u.select(F.col("user_id").alias("node"),
                        F.concat(F.lit("name:"), normalized_username(F.col("username"))).alias("group"))
               .where(F.col("group").isNotNull()))
    comp = connected_components(by_ip.unionByName(by_name), work_dir)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").where(F.col("component_size") >= 2).select(
        F.col("node").alias("user_id"), F.col("component").alias("component_id"), "component_size")

