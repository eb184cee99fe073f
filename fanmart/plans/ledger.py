"""Per-user and per-token metrics over the transaction ledger.

The ledger may deliver a transaction twice; copies are identical, so
sums and counts deduplicate on `id` first, while first/last picks need not
(a copy cannot change a minimum).  Transaction types and token codes are
compared exactly as stored: 'd' and ' D' are not deposits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanmart.functions.expressions import (
    BUY,
    DEPOSIT,
    LEDGER_TYPES,
    SELL,
    TRADE_TYPES,
    WITHDRAWAL,
    elapsed_seconds,
    quantity_if_type,
    signed_quantity,
)
from fanmart.operators.joins import skew_safe_join
from fanmart.operators.relational import running_total, sequence_numbers, top_per_group
from fanmart.sources.raw import normalize_missing

TX_TEXT = ["id", "transaction_type", "token_code"]


def distinct_transactions(tx: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per transaction id, keeping `id` and `columns` (all columns by default).

    Rows repeated with one id are exact copies, so collapsing equal rows of
    the projection is the same as keeping one row per id.  It runs as a hash
    aggregate (an id-keyed `dropDuplicates` needs a sort-based one), and
    projecting first keeps the Parquet scan to the columns used.
    """
    if columns is not None:
        tx = tx.select("id", *[c for c in columns if c != "id"])
    return tx.distinct()


def conformed_transactions(tx: DataFrame) -> DataFrame:
    """The ledger as staging stores it: '' and NaN as null, one row per id."""
    return distinct_transactions(normalize_missing(tx))


def token_totals_by_type(tx: DataFrame) -> DataFrame:
    """Deposited, bought, sold and withdrawn quantity per (user_id, token_code).

    Every row creates its pair; other types add 0; a total is null only when
    all the pair's rows are of that type with a null quantity.
    """
    t = distinct_transactions(normalize_missing(tx, TX_TEXT), ["user_id", "token_code", "transaction_type", "quantity"])
    kind, qty = F.col("transaction_type"), F.col("quantity")
    return t.groupBy("user_id", "token_code").agg(
        F.sum(quantity_if_type(kind, DEPOSIT, qty)).cast("long").alias("total_deposits"),
        F.sum(quantity_if_type(kind, BUY, qty)).cast("long").alias("total_buys"),
        F.sum(quantity_if_type(kind, SELL, qty)).cast("long").alias("total_sells"),
        F.sum(quantity_if_type(kind, WITHDRAWAL, qty)).cast("long").alias("total_withdrawals"),
    )


def traded_volume(tx: DataFrame) -> DataFrame:
    """Bought plus sold quantity per (user_id, token_code); a volume, not a count."""
    t = distinct_transactions(tx.where(F.col("transaction_type").isin(*TRADE_TYPES)), ["user_id", "token_code", "transaction_type", "quantity"])
    kind, qty = F.col("transaction_type"), F.col("quantity")
    return t.groupBy("user_id", "token_code").agg(
        (F.sum(quantity_if_type(kind, BUY, qty)) + F.sum(quantity_if_type(kind, SELL, qty)))
        .cast("long").alias("traded_quantity"))


def most_traded_token(tx: DataFrame) -> DataFrame:
    """Each user's token with the largest traded volume; a null volume wins."""
    vol = traded_volume(tx)
    q = F.col("traded_quantity")
    best = top_per_group(vol, ["user_id"], [q.isNull(), q, F.col("token_code")],
                         ["token_code", "traded_quantity"], pick="max")
    return best.select("user_id", F.col("token_code").alias("most_traded_fan_token"), "traded_quantity")


def first_transaction(tx: DataFrame) -> DataFrame:
    """Each user's earliest transaction of any type; null timestamps come last."""
    t = normalize_missing(tx, TX_TEXT)
    ts = F.col("transaction_timestamp")
    payload = ["id", "transaction_timestamp", "transaction_type", "token_code", "quantity", "unit_price_chz"]
    return top_per_group(t, ["user_id"], [ts.isNull(), ts, F.col("id")], payload, pick="min") \
        .select("user_id", *payload)


def last_deposit(tx: DataFrame) -> DataFrame:
    """Each user's latest deposit; a null timestamp counts as the latest."""
    t = normalize_missing(tx.where(F.col("transaction_type") == DEPOSIT), ["unit_price_chz"])
    ts = F.col("transaction_timestamp")
    payload = ["id", "transaction_timestamp", "token_code", "quantity", "unit_price_chz"]
    best = top_per_group(t, ["user_id"], [ts.isNull(), ts, F.col("id")], payload, pick="max")
    return best.select("user_id", "id", F.col("transaction_timestamp").alias("last_deposit_timestamp"),
                       "token_code", "quantity", "unit_price_chz")


def favorite_club_balance(users: DataFrame, tx: DataFrame) -> DataFrame:
    """Net holding of each user's favourite-club token (D + B - S - W).

    The ledger is reduced to per-(user, token) totals before it meets the
    users, so the join sees one row per pair instead of one per transaction.
    """
    totals = token_totals_by_type(tx)
    fav = (normalize_missing(users, ["favorite_fan_token"])
           .select("user_id", F.col("favorite_fan_token").alias("favorite_club")))
    joined = totals.join(fav, (totals["user_id"] == fav["user_id"])
                         & (totals["token_code"] == fav["favorite_club"]))
    balance = (F.col("total_deposits") + F.col("total_buys")
               - F.col("total_sells") - F.col("total_withdrawals"))
    return joined.select(fav["user_id"], "favorite_club", balance.cast("long").alias("favorite_club_tokens"))


def counted_transactions(tx: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Rows that move a balance: known user and token, a standard type; `columns` are kept besides those that tell how."""
    return distinct_transactions(
        tx.where(F.col("user_id").isNotNull() & F.col("token_code").isNotNull()
                 & F.col("transaction_type").isin(*LEDGER_TYPES)),
        ["user_id", "token_code", "transaction_type", "quantity", *columns])


def net_token_balances(tx: DataFrame) -> DataFrame:
    """Net holding per (user_id, token_code): deposits + buys - sells - withdrawals."""
    t = counted_transactions(tx)
    return t.groupBy("user_id", "token_code").agg(
        F.sum(signed_quantity(F.col("transaction_type"), F.col("quantity"))).cast("long").alias("balance"))


def running_token_balance(tx: DataFrame) -> DataFrame:
    """The user's balance in the token right after each transaction, in time order."""
    t = counted_transactions(tx, ["transaction_timestamp"]).where(F.col("transaction_timestamp").isNotNull())
    ts = F.col("transaction_timestamp")
    hour = F.date_format(ts, "yyyy-MM-dd HH")
    out = running_total(t, ["user_id", "token_code"], hour, [ts, F.col("id")],
                        signed_quantity(F.col("transaction_type"), F.col("quantity")), "running_balance")
    return out.select("id", "user_id", "token_code", "transaction_timestamp", "running_balance")


def negative_balance_accounts(tx: DataFrame) -> DataFrame:
    """Holdings that end negative or ever dipped below zero, and when they first did."""
    rb = running_token_balance(tx)
    ts, run = F.col("transaction_timestamp"), F.col("running_balance")
    neg = run < 0
    agg = rb.groupBy("user_id", "token_code").agg(
        F.min(F.when(neg, F.struct(ts.alias("t"), F.col("id").alias("i")))).alias("_first_neg"),
        F.min(run).alias("lowest_balance"),
        F.max(F.struct(ts.alias("t"), F.col("id").alias("i"), run.alias("r"))).alias("_last"),
    )
    return agg.where(F.col("_first_neg").isNotNull()).select(
        "user_id", "token_code", F.col("_first_neg.t").alias("first_negative_at"),
        "lowest_balance", F.col("_last.r").cast("long").alias("final_balance"))


def token_holder_counts(tx: DataFrame) -> DataFrame:
    """Per token: accounts with positive and negative net balance, and the total held."""
    b = net_token_balances(tx)
    bal = F.col("balance")
    return b.groupBy("token_code").agg(
        F.count(F.when(bal > 0, 1)).alias("holders"),
        F.count(F.when(bal < 0, 1)).alias("negative_holders"),
        F.coalesce(F.sum(F.when(bal > 0, bal)), F.lit(0)).cast("long").alias("total_positive_balance"),
    )


def user_lifetime_summary(tx: DataFrame) -> DataFrame:
    """Per account: transactions, first and last activity, tokens touched, counts by type.

    Rows are first reduced per (user, token), so the distinct-token count
    needs no separate distinct aggregation.
    """
    t = distinct_transactions(tx.where(F.col("user_id").isNotNull()),
                              ["user_id", "token_code", "transaction_type", "transaction_timestamp"])
    ts, kind = F.col("transaction_timestamp"), F.col("transaction_type")

    def n(code: str):
        return F.sum(F.when(kind == code, 1).otherwise(0))

    per_token = t.groupBy("user_id", "token_code").agg(
        F.count(F.lit(1)).alias("n"), F.min(ts).alias("lo"), F.max(ts).alias("hi"),
        n(DEPOSIT).alias("d"), n(BUY).alias("b"), n(SELL).alias("s"), n(WITHDRAWAL).alias("w"))
    return per_token.groupBy("user_id").agg(
        F.sum("n").cast("long").alias("transactions"),
        F.min("lo").alias("first_at"), F.max("hi").alias("last_at"),
        F.count("token_code").alias("tokens"),
        F.sum("d").cast("long").alias("deposits"), F.sum("b").cast("long").alias("buys"),
        F.sum("s").cast("long").alias("sells"), F.sum("w").cast("long").alias("withdrawals"),
    )


def deposit_to_first_trade(tx: DataFrame) -> DataFrame:
    """Per depositor: first deposit, first buy or sell at or after it, hours between."""
    t = tx.where(F.col("user_id").isNotNull() & F.col("transaction_timestamp").isNotNull())
    ts = F.col("transaction_timestamp")
    deposits = (t.where(F.col("transaction_type") == DEPOSIT)
                .groupBy("user_id").agg(F.min(ts).alias("first_deposit_at")))
    trades = t.where(F.col("transaction_type").isin(*TRADE_TYPES)).select("user_id", "id", ts.alias("trade_at"))
    after = (skew_safe_join(trades, deposits, "user_id", lambda b, s: b["trade_at"] >= s["first_deposit_at"],
                            salt_source="id")
             .groupBy("user_id").agg(F.min("trade_at").alias("first_trade_at")))
    out = deposits.join(after, "user_id", "left")
    hours = (elapsed_seconds(F.col("first_deposit_at"), F.col("first_trade_at")) / 3600).cast("double")
    return out.select("user_id", "first_deposit_at", "first_trade_at", hours.alias("hours_to_first_trade"))


def daily_token_activity(tx: DataFrame) -> DataFrame:
    """Per calendar day, token and type: rows, distinct users and quantity moved."""
    t = distinct_transactions(normalize_missing(tx, TX_TEXT).where(F.col("transaction_timestamp").isNotNull()),
                              ["transaction_timestamp", "token_code", "transaction_type", "user_id", "quantity"])
    return t.groupBy(F.col("transaction_timestamp").cast("date").alias("activity_date"),
                     "token_code", "transaction_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.countDistinct("user_id").alias("users"),
        F.sum("quantity").cast("long").alias("quantity"))


def ledger_sequence_numbers(tx: DataFrame, work_dir: str | None = None) -> DataFrame:
    """A dense sequence number from 1 per distinct id, by time (nulls last), then id."""
    t = distinct_transactions(tx, ["transaction_timestamp"])
    order = [F.col("transaction_timestamp").asc_nulls_last(), F.col("id").asc()]
    return sequence_numbers(t, order, "seq", work_dir).select("id", "seq")
