"""Approximate and sampled queries stay within their stated error."""

import math

from pyspark.sql import functions as F

from fanmart import jobs
from fanmart.plans.pricing import transactions_usd_value


def test_sample_sizes_per_type_and_reproducible(spark, sf001):
    tx = jobs._tx(spark, sf001).distinct()
    n = {r[0]: r[1] for r in tx.where(F.col("transaction_type").isin("D", "B", "S", "W"))
         .groupBy("transaction_type").count().collect()}
    sample = jobs.transaction_sample_by_type(spark, sf001)
    k = {r[0]: r[1] for r in sample.groupBy("transaction_type").count().collect()}
    for kind, total in n.items():
        assert abs(k.get(kind, 0) - 0.01 * total) <= 4 * math.sqrt(0.0099 * total) + 1
    again = {r["id"] for r in jobs.transaction_sample_by_type(spark, sf001).collect()}
    assert again == {r["id"] for r in sample.collect()}
    assert sample.count() == len(again)


def test_distinct_traders_within_five_percent(spark, sf001):
    trades = jobs._tx(spark, sf001).where(
        F.col("transaction_type").isin("B", "S") & F.col("user_id").isNotNull()
        & F.col("transaction_timestamp").isNotNull() & F.col("token_code").isNotNull())
    exact = {(r[0], r[1]): r[2] for r in trades.groupBy(F.col("transaction_timestamp").cast("date"), "token_code")
             .agg(F.countDistinct("user_id")).collect()}
    approx = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_traders_daily(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[key] - exact[key]) <= 0.05 * exact[key] for key in exact)


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    tx, rates = jobs._tx(spark, sf001), jobs._rates(spark, sf001)
    values = (transactions_usd_value(tx.where(F.col("transaction_type").isin("B", "S")
                                              & F.col("token_code").isNotNull()), rates)
              .where(F.col("usd_value").isNotNull()).groupBy("token_code")
              .agg(F.sort_array(F.collect_list("usd_value")).alias("v")).collect())
    lists = {r["token_code"]: r["v"] for r in values}
    got = {r["token_code"]: r for r in jobs.approx_trade_value_quantiles(spark, sf001).collect()}
    assert got.keys() == lists.keys()
    for token, v in lists.items():
        row, n = got[token], len(v)
        assert row["trades"] == n
        slack = math.ceil(0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (token, col)
