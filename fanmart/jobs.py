"""Runnable jobs: each reads the raw tables it needs from `source_dir`
(one Parquet file per table, named after the table) and returns the
result as a DataFrame.  Jobs that write tables put them in a fresh folder
under the session's shared output folder (`spark.checkpoint.dir`).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from fanmart.plans import kyc as kyc_plans
from fanmart.plans import ledger, marts, pricing, quality, reports, summaries
from fanmart.session import fresh_dir
from fanmart.sources import staging
from fanmart.sources.raw import read_raw, read_sources
from fanmart.sources.schemas import DIM_USER, RAW_TABLES, USER_METRICS
from fanmart.sources.store import TableStore


def _tx(spark: SparkSession, d: str) -> DataFrame:
    return read_raw(spark, d, "fact_transaction")


def _rates(spark: SparkSession, d: str) -> DataFrame:
    return read_raw(spark, d, "dim_conversion_rate")


def _users(spark: SparkSession, d: str) -> DataFrame:
    return read_raw(spark, d, "stg_user")


def _regs(spark: SparkSession, d: str) -> DataFrame:
    return read_raw(spark, d, "str_user_registration")


def _kyc(spark: SparkSession, d: str) -> DataFrame:
    return read_raw(spark, d, "stg_user_kyc")


def _countries(spark: SparkSession, d: str) -> DataFrame:
    return read_raw(spark, d, "dim_country")


# ledger metrics

def conformed_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger as staging stores it: '' and NaN as null, one row per id."""
    return ledger.conformed_transactions(_tx(spark, source_dir))


def token_totals_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deposited, bought, sold and withdrawn quantity per (user_id, token_code)."""
    return ledger.token_totals_by_type(_tx(spark, source_dir))


def traded_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bought plus sold quantity per (user_id, token_code); a volume, not a count."""
    return ledger.traded_volume(_tx(spark, source_dir))


def most_traded_token(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's token with the largest traded volume; a null volume wins."""
    return ledger.most_traded_token(_tx(spark, source_dir))


def first_transaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's earliest transaction of any type; null timestamps come last."""
    return ledger.first_transaction(_tx(spark, source_dir))


def last_deposit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's latest deposit; a null timestamp counts as the latest."""
    return ledger.last_deposit(_tx(spark, source_dir))


def favorite_club_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net holding of each user's favourite-club token (D + B - S - W)."""
    return ledger.favorite_club_balance(_users(spark, source_dir), _tx(spark, source_dir))


def net_token_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net holding per (user_id, token_code): deposits + buys - sells - withdrawals."""
    return ledger.net_token_balances(_tx(spark, source_dir))


def running_token_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The user's balance in the token right after each transaction, in time order."""
    return ledger.running_token_balance(_tx(spark, source_dir))


def negative_balance_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holdings that end negative or ever dipped below zero, and when they first did."""
    return ledger.negative_balance_accounts(_tx(spark, source_dir))


def token_holder_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per token: accounts with positive and negative net balance, and the total held."""
    return ledger.token_holder_counts(_tx(spark, source_dir))


def user_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account: transactions, first and last activity, tokens touched, counts by type."""
    return ledger.user_lifetime_summary(_tx(spark, source_dir))


def deposit_to_first_trade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per depositor: first deposit, first buy or sell at or after it, hours between."""
    return ledger.deposit_to_first_trade(_tx(spark, source_dir))


def daily_token_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per calendar day, token and type: rows, distinct users and quantity moved."""
    return ledger.daily_token_activity(_tx(spark, source_dir))


def ledger_sequence_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """A dense sequence number from 1 per distinct id, by time (nulls last), then id."""
    return ledger.ledger_sequence_numbers(_tx(spark, source_dir))


# verification history

def current_kyc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's winning verification row and its level as an integer."""
    return kyc_plans.current_kyc(_kyc(spark, source_dir))


def current_kyc_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's level from their most recent record, so downgrades take effect."""
    return kyc_plans.current_kyc_latest(_kyc(spark, source_dir))


def kyc_level_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each record's level holds from its time until the user's next record."""
    return kyc_plans.kyc_level_intervals(_kyc(spark, source_dir))


def kyc_downgrades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records whose level is numerically lower than the user's previous record."""
    return kyc_plans.kyc_downgrades(_kyc(spark, source_dir))


def kyc_at_transaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verification record in force at each transaction's instant."""
    return kyc_plans.kyc_at_transaction(_tx(spark, source_dir), _kyc(spark, source_dir))


def unverified_withdrawals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Withdrawals made while the user held no verification above level 0."""
    return kyc_plans.unverified_withdrawals(_tx(spark, source_dir), _kyc(spark, source_dir))


def kyc_level_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users per residence country code and current verification level."""
    return kyc_plans.kyc_level_distribution(_users(spark, source_dir), _kyc(spark, source_dir))


# pricing

def transactions_usd_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct transaction valued in USD at the CHZ rate in force at its instant."""
    return pricing.transaction_usd_values(_tx(spark, source_dir), _rates(spark, source_dir))


def first_transaction_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's first transaction priced at every rate interval containing it."""
    return pricing.first_transaction_usd(_tx(spark, source_dir), _rates(spark, source_dir))


def first_transaction_rate_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many rate intervals contain each user's first transaction (0 blanks the conversion)."""
    return pricing.first_transaction_rate_matches(_tx(spark, source_dir), _rates(spark, source_dir))


def daily_usd_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per calendar day: trades, trades with a USD value, and their USD total."""
    return pricing.daily_usd_volume(_tx(spark, source_dir), _rates(spark, source_dir))


def top_traders_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hundred users with the largest USD trading value, ties at the cut kept.

    Per-user USD volumes are written once; the cut and the ranking both read them.
    """
    tx, rates = _tx(spark, source_dir), _rates(spark, source_dir)
    volumes = _store(spark, "top-traders").write("trader_volumes", pricing.trader_volumes(tx, rates))
    return pricing.top_traders_usd(tx, rates, volumes=volumes)


def token_daily_vwap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per token and calendar day: trades, quantity and volume-weighted average price in CHZ and USD."""
    return pricing.token_daily_vwap(_tx(spark, source_dir), _rates(spark, source_dir))


def holdings_value_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value of every (user, token) holding at the end of the ledger, in CHZ and USD."""
    return pricing.holdings_value_usd(_tx(spark, source_dir), _rates(spark, source_dir))


def approx_trade_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of USD trade value per token."""
    return pricing.approx_trade_value_quantiles(_tx(spark, source_dir), _rates(spark, source_dir))


def rate_table_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing bounds, open or inverted intervals, missing rates, overlaps and coverage gaps."""
    return pricing.rate_table_anomalies(_rates(spark, source_dir))


def month_end_holdings(spark: SparkSession, source_dir: str) -> DataFrame:
    """What all accounts together hold of each token at each month's end, in USD."""
    return pricing.month_end_holdings(_tx(spark, source_dir), _rates(spark, source_dir))


def repaired_rate_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the rate table with exactly one rate per token and instant; returns the written rows."""
    return _store(spark, "rates").write("dim_conversion_rate_repaired", pricing.repaired_rate_intervals(_rates(spark, source_dir)))


# marts

def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, fresh_dir(spark, label))


def _dim_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.dim_user(_users(spark, source_dir), _regs(spark, source_dir), _kyc(spark, source_dir))


def dim_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the user dimension; returns the written rows."""
    store = _store(spark, "dim-user")
    return store.write("dim_user", _dim_user(spark, source_dir)).select(*DIM_USER.fieldNames())


def user_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the metrics mart, numbered 1..N in user order; returns the written rows."""
    store = _store(spark, "user-metrics")
    # the two inputs are independent, so their writes run as concurrent Spark jobs
    with ThreadPoolExecutor(max_workers=2) as pool:
        dim_job = pool.submit(store.write, "dim_user", _dim_user(spark, source_dir))
        pairs_job = pool.submit(staging.write_pair_summary, _tx(spark, source_dir), store)
        dim, pairs = dim_job.result(), pairs_job.result()
    rows = marts.metric_rows_from_summaries(dim, _countries(spark, source_dir), pairs,
                                            summaries.users_from_pairs(pairs), _rates(spark, source_dir))
    return staging.write_user_metrics(rows, store).select(*USER_METRICS.fieldNames())


def user_metrics_independent(spark: SparkSession, source_dir: str) -> DataFrame:
    """The metrics with every user kept and each metric on its own (written pair summary, then rows)."""
    store = _store(spark, "user-metrics-independent")
    pairs = staging.write_pair_summary(_tx(spark, source_dir), store)
    return marts.independent_rows_from_summary(_dim_user(spark, source_dir), _countries(spark, source_dir),
                                               pairs, _rates(spark, source_dir))


def user_country_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users paired with every country row whose code equals theirs exactly."""
    return marts.user_country_lookup(_users(spark, source_dir), _countries(spark, source_dir))


def conversion_timing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: conversion date, days from registration, last deposit date; each on its own."""
    return marts.conversion_timing(_users(spark, source_dir), _regs(spark, source_dir), _tx(spark, source_dir))


# data quality

def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows held by each raw table, every row counted."""
    return quality.table_row_counts(read_sources(spark, source_dir))


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every key value breaking a raw table's primary key, over all tables."""
    return quality.primary_key_violations(read_sources(spark, source_dir))


def orphan_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct transactions whose account is null or unknown to the user table."""
    return quality.orphan_transactions(_tx(spark, source_dir), _users(spark, source_dir))


def transactions_before_registration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct transactions timestamped strictly before their user's registration."""
    return quality.transactions_before_registration(_tx(spark, source_dir), _regs(spark, source_dir))


def user_profile_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: registration, verification, known country, traded favourite, blank name."""
    return quality.user_profile_quality(_users(spark, source_dir), _regs(spark, source_dir),
                                        _kyc(spark, source_dir), _countries(spark, source_dir),
                                        _tx(spark, source_dir))


def duplicate_usernames(spark: SparkSession, source_dir: str) -> DataFrame:
    """Handles shared by several users once surrounding blanks and case are ignored."""
    return quality.duplicate_usernames(_users(spark, source_dir))


def shared_registration_ips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sign-up addresses held by two or more registration rows."""
    return quality.shared_registration_ips(_regs(spark, source_dir))


def linked_account_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users linked, directly or through chains, by a shared address or normalised handle."""
    work = fresh_dir(spark, "linked-accounts")
    return quality.linked_account_components(_users(spark, source_dir), _regs(spark, source_dir), work)


# reports

def favorite_token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per favourite club: fans naming it, and fans whose traded volume in it is above 0."""
    return reports.favorite_token_alignment(_users(spark, source_dir), _tx(spark, source_dir))


def country_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per residence country name: users, verified users (level 1 or more) and traders."""
    return reports.country_summary(_users(spark, source_dir), _kyc(spark, source_dir),
                                   _countries(spark, source_dir), _tx(spark, source_dir))


def affiliate_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per referring affiliate: sign-ups, converted users, depositors, deposited CHZ value."""
    return reports.affiliate_performance(_regs(spark, source_dir), _tx(spark, source_dir))


def registration_cohort_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per registration month: sign-ups, converted within 30 days (720 hours), converted at all."""
    return reports.registration_cohort_conversion(_regs(spark, source_dir), _tx(spark, source_dir))


def monthly_active_traders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per calendar month: distinct traders, and those trading for the first time ever."""
    return reports.monthly_active_traders(_tx(spark, source_dir))


def trader_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Of the users who first traded in a month, how many trade in each later month."""
    return reports.trader_retention(_tx(spark, source_dir))


def daily_volume_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day's trading volume as known at its close, against the final figure."""
    return reports.daily_volume_restatements(_tx(spark, source_dir), read_raw(spark, source_dir, "ledger_arrival"))


def top_tokens_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's most traded tokens by bought plus sold quantity, ties kept."""
    return reports.top_tokens_per_month(_tx(spark, source_dir))


def dormant_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users whose last activity is at least `min_days` whole days before the ledger's end."""
    return reports.dormant_users(_users(spark, source_dir), _tx(spark, source_dir))


def approx_distinct_traders_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct traders per calendar day and token (HyperLogLog++)."""
    return reports.approx_distinct_traders_daily(_tx(spark, source_dir))


def transaction_sample_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """A reproducible sample: each distinct row of a standard type kept with probability `fraction`."""
    return reports.transaction_sample_by_type(_tx(spark, source_dir))


def quarantine_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the clean and the quarantined rows of the ledger; returns the quarantined ids with their reasons."""
    store = _store(spark, "quarantine")
    clean, bad = quality.quarantine_transactions(_tx(spark, source_dir), _users(spark, source_dir))
    store.write("fact_transaction_clean", clean)
    return store.write("fact_transaction_quarantine", bad).select("id", "reasons")


# staging and the whole job

def stage_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the six raw tables into a fresh store; one report row per table."""
    results = staging.stage_sources(read_sources(spark, source_dir), _store(spark, "staging"))
    return staging.stage_report(spark, results)


def build_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole job into a fresh store: staging, dim_user, then user_metrics."""
    return staging.build_marts(read_sources(spark, source_dir), _store(spark, "build-marts"))


def rerun_build_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole job twice into one fresh store and report each table's rows afterwards."""
    store = _store(spark, "rerun-build-marts")
    for _ in range(2):
        staging.build_marts(read_sources(spark, source_dir), store)
    tables = [*RAW_TABLES, "dim_user", "user_metrics"]
    counts = [(t, store.row_count(t)) for t in tables]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# analytics

def fifo_realized_pnl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Realised profit per user and token, sells matched against earlier buys first in, first out."""
    from fanmart.plans import analytics

    return analytics.fifo_realized_pnl(_tx(spark, source_dir), _rates(spark, source_dir),
                                       work_dir=fresh_dir(spark, "fifo"))


def user_activity_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster users into `k` activity segments with k-means over log-scaled, standardised features."""
    from fanmart.plans import analytics

    return analytics.user_activity_segments(_users(spark, source_dir), _tx(spark, source_dir),
                                            work_dir=fresh_dir(spark, "segments"))


def conversion_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of a first transaction within `horizon_days` of registration, per registered user."""
    from fanmart.plans import analytics

    return analytics.conversion_propensity(_users(spark, source_dir), _regs(spark, source_dir),
                                           _kyc(spark, source_dir), _tx(spark, source_dir))


def transaction_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each distinct transaction for unusual size, price or timing."""
    from fanmart.plans import analytics

    return analytics.transaction_anomaly_scores(_tx(spark, source_dir), _rates(spark, source_dir),
                                                work_dir=fresh_dir(spark, "anomalies"))
