"""Business reports over users, registrations and the ledger: fan
alignment, countries, affiliates, cohorts, activity by month and day,
dormancy, approximate counts and a reproducible stratified sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fanmart.functions.expressions import (
    DEPOSIT,
    LEDGER_TYPES,
    TRADE_TYPES,
    elapsed_days,
    elapsed_seconds,
    ntz_literal,
)
from fanmart.plans.kyc import current_kyc
from fanmart.plans.ledger import traded_volume
from fanmart.plans.marts import user_country_lookup
from fanmart.sources.raw import nan_as_null, normalize_missing


def favorite_token_alignment(users: DataFrame, tx: DataFrame) -> DataFrame:
    """Per favourite club: fans naming it, and fans whose traded volume in it is above 0."""
    fans = normalize_missing(users, ["favorite_fan_token"]).where(F.col("favorite_fan_token").isNotNull()) \
        .select("user_id", F.col("favorite_fan_token").alias("favorite_club"))
    vol = traded_volume(tx).where(F.col("traded_quantity") > 0).select(
        "user_id", F.col("token_code").alias("favorite_club"), F.lit(True).alias("_trades"))
    j = fans.join(vol, ["user_id", "favorite_club"], "left")
    return j.groupBy("favorite_club").agg(F.count(F.lit(1)).alias("fans"),
                                          F.count("_trades").alias("fans_trading_it"))


def country_summary(users: DataFrame, kyc: DataFrame, countries: DataFrame, tx: DataFrame) -> DataFrame:
    """Per residence country name: users, verified users (level 1 or more) and traders."""
    u = users.select("user_id")
    placed = u.join(user_country_lookup(users, countries), "user_id", "left").select("user_id", "country_name")
    verified = current_kyc(kyc).where(F.col("current_kyc") >= 1).select("user_id", F.lit(True).alias("_v"))
    traders = (tx.where(F.col("transaction_type").isin(*TRADE_TYPES) & F.col("user_id").isNotNull())
               .select("user_id").distinct().withColumn("_t", F.lit(True)))
    j = placed.join(verified, "user_id", "left").join(traders, "user_id", "left")
    return j.groupBy("country_name").agg(
        F.countDistinct("user_id").alias("users"),
        F.countDistinct(F.when(F.col("_v"), F.col("user_id"))).alias("verified_users"),
        F.countDistinct(F.when(F.col("_t"), F.col("user_id"))).alias("traders"))


def affiliate_performance(registrations: DataFrame, tx: DataFrame) -> DataFrame:
    """Per referring affiliate: sign-ups, converted users, depositors, deposited CHZ value."""
    r = normalize_missing(registrations, ["affiliate_key"]).select("user_id", "affiliate_key")
    active = tx.where(F.col("user_id").isNotNull()).select("user_id").distinct().withColumn("_c", F.lit(True))
    deposits = (tx.where(F.col("transaction_type") == DEPOSIT)
                .select("id", "user_id", "quantity", "unit_price_chz").distinct()
                .groupBy("user_id").agg(
                    F.sum(F.col("quantity").cast("double") * nan_as_null(F.col("unit_price_chz"))).alias("_v"))
                .withColumn("_d", F.lit(True)))
    j = r.join(active, "user_id", "left").join(deposits, "user_id", "left")
    return j.groupBy("affiliate_key").agg(
        F.count(F.lit(1)).alias("users"), F.count("_c").alias("converted"), F.count("_d").alias("depositors"),
        F.sum("_v").alias("deposit_value_chz"))


def registration_cohort_conversion(registrations: DataFrame, tx: DataFrame) -> DataFrame:
    """Per registration month: sign-ups, converted within 30 days (720 hours), converted at all."""
    r = registrations.where(F.col("registered_at").isNotNull()).select("user_id", "registered_at")
    first = (tx.where(F.col("transaction_timestamp").isNotNull() & F.col("user_id").isNotNull())
             .groupBy("user_id").agg(F.min("transaction_timestamp").alias("_first")))
    j = r.join(first, "user_id", "left")
    secs = elapsed_seconds(F.col("registered_at"), F.col("_first"))
    in_30 = F.col("_first").isNotNull() & (secs >= 0) & (secs <= 720 * 3600)
    return j.groupBy(F.trunc(F.col("registered_at").cast("date"), "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("registered"), F.count("_first").alias("converted"),
        F.count(F.when(in_30, 1)).alias("converted_30d"))


def _trade_rows(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("transaction_type").isin(*TRADE_TYPES)
                    & F.col("user_id").isNotNull() & F.col("transaction_timestamp").isNotNull())


def monthly_active_traders(tx: DataFrame) -> DataFrame:
    """Per calendar month: distinct traders, and those trading for the first time ever."""
    month = F.trunc(F.col("transaction_timestamp").cast("date"), "month")
    active = _trade_rows(tx).select("user_id", month.alias("month")).distinct()
    first = active.groupBy("user_id").agg(F.min("month").alias("_first"))
    j = active.join(first, "user_id")
    return j.groupBy("month").agg(F.count(F.lit(1)).alias("active_traders"),
                                  F.count(F.when(F.col("month") == F.col("_first"), 1)).alias("new_traders"))


def trader_retention(tx: DataFrame) -> DataFrame:
    """Of the users who first traded in a month, how many trade in each later month up to the latest trade's.

    Months without any returning trader are there with 0.
    """
    month = F.trunc(F.col("transaction_timestamp").cast("date"), "month")
    active = _trade_rows(tx).select("user_id", month.alias("month")).distinct()
    first = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    counts = active.join(first, "user_id").groupBy("cohort_month", "month").agg(F.count("*").alias("n"))
    # from here on a row is a cohort, of which there is one a month
    cohorts = counts.groupBy("cohort_month").agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("n"),
                                                 F.max("month").alias("last"))
    end = F.max("last").over(Window.partitionBy(F.lit(1)))
    grid = cohorts.withColumn("end", end).select("cohort_month", "n", F.posexplode(
        F.sequence("cohort_month", "end", F.expr("INTERVAL 1 MONTH"))).alias("months_since", "month"))
    return grid.select("cohort_month", "months_since", F.col("n")[F.col("cohort_month")].alias("cohort_size"),
                       F.coalesce(F.col("n")[F.col("month")], F.lit(0)).alias("active_traders"))


def daily_volume_restatements(tx: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Each day's trades and quantity as known when the day closed, against all that arrived since.

    A trade is known from the first time that the arrival log names it, and
    counts only in the final figures if no arrival is known.  A day closes at
    the midnight that ends it.
    """
    trades = (tx.where(F.col("transaction_type").isin(*TRADE_TYPES) & F.col("transaction_timestamp").isNotNull())
              .select("id", "transaction_timestamp", "quantity").distinct())
    arrived = arrivals.where("arrived_at IS NOT NULL").groupBy(F.col("transaction_id").alias("id")).agg(
        F.min("arrived_at").alias("arrived_at"))
    day = F.col("transaction_timestamp").cast("date")
    in_time = F.col("arrived_at") <= F.date_add(day, 1).cast("timestamp_ntz")
    quantity = F.coalesce(F.col("quantity").cast("long"), F.lit(0))
    return trades.join(arrived, "id", "left").groupBy(day.alias("trade_date")).agg(
        F.count("*").alias("trades"), F.sum(quantity).alias("traded_quantity"),
        F.count_if(in_time).alias("trades_at_close"),
        F.coalesce(F.sum(F.when(in_time, quantity)), F.lit(0)).alias("quantity_at_close"),
        F.max("arrived_at").alias("last_arrival_at"))


def top_tokens_per_month(tx: DataFrame, top: int = 3) -> DataFrame:
    """Each month's most traded tokens by bought plus sold quantity, ties kept."""
    t = tx.where(F.col("transaction_type").isin(*TRADE_TYPES) & F.col("transaction_timestamp").isNotNull()
                 & F.col("token_code").isNotNull() & F.col("quantity").isNotNull()) \
        .select("id", "transaction_timestamp", "token_code", "quantity").distinct()
    month = F.trunc(F.col("transaction_timestamp").cast("date"), "month")
    per = t.groupBy(month.alias("month"), "token_code").agg(F.sum("quantity").cast("long").alias("traded_quantity"))
    rank = F.rank().over(Window.partitionBy("month").orderBy(F.col("traded_quantity").desc()))
    return per.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)


def dormant_users(users: DataFrame, tx: DataFrame, min_days: int = 90) -> DataFrame:
    """Users whose last activity is at least `min_days` whole days before the ledger's end."""
    ts = F.col("transaction_timestamp")
    dated = tx.where(ts.isNotNull())
    end = dated.agg(F.max(ts)).collect()[0][0]
    if end is None:
        return users.select("user_id").limit(0).withColumn("last_activity", F.lit(None).cast("timestamp_ntz")) \
            .withColumn("days_inactive", F.lit(None).cast("long"))
    last = dated.groupBy("user_id").agg(F.max(ts).alias("last_activity"))
    j = last.join(users.select("user_id"), "user_id", "left_semi")
    days = elapsed_days(F.col("last_activity"), ntz_literal(end))
    return j.select("user_id", "last_activity", days.alias("days_inactive")).where(F.col("days_inactive") >= min_days)


def approx_distinct_traders_daily(tx: DataFrame, lg_k: int = 12) -> DataFrame:
    """Approximate distinct traders per calendar day and token, from mergeable sketches that are exact for small groups."""
    t = _trade_rows(tx).where(F.col("token_code").isNotNull())
    return t.groupBy(F.col("transaction_timestamp").cast("date").alias("trade_date"), "token_code").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("approx_traders"))


def transaction_sample_by_type(tx: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample: each distinct row of a standard type kept with probability `fraction`.

    The keep decision is a hash of the id and the seed, so it does not
    depend on how the data is split or ordered, and every stratum is
    sampled at the same rate independently.
    """
    t = tx.where(F.col("transaction_type").isin(*LEDGER_TYPES)).distinct()
    u = (F.xxhash64(F.col("id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
         / F.lit(float(1 << 53)))
    return t.where(u < F.lit(fraction))
