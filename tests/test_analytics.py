"""Analytics jobs: FIFO matching against a brute-force ledger walk, the models on held-out data."""

import datetime as dt
import random
from collections import deque

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from fanmart import jobs
from fanmart.plans.analytics import (
    conversion_propensity,
    conversion_training_set,
    fifo_realized_pnl,
    fit_propensity_model,
    score_propensity,
    transaction_anomaly_scores,
)
from fanmart.sources.schemas import DIM_CONVERSION_RATE, FACT_TRANSACTION

T0 = dt.datetime(2024, 1, 1)


def _fifo_brute(rows):
    """Walk each (user, token) in time order, keeping a queue of open buy lots."""
    out = {}
    for key in sorted({(r[2], r[4]) for r in rows}):
        lots, sold, matched, cost, proceeds = deque(), 0, 0, 0.0, 0.0
        for r in sorted((r for r in rows if (r[2], r[4]) == key), key=lambda r: (r[1], r[0])):
            if r[3] == "B":
                lots.append([r[5], r[6]])
            else:
                sold += r[5]
                want = r[5]
                while want and lots:
                    take = min(want, lots[0][0])
                    matched += take
                    cost += take * lots[0][1]
                    proceeds += take * r[6]
                    lots[0][0] -= take
                    want -= take
                    if lots[0][0] == 0:
                        lots.popleft()
        if sold:
            out[key] = (sold, matched, round(proceeds - cost, 6) if matched else None)
    return out


def test_fifo_matches_lot_queue(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(250):
        rows.append((f"tx{i:05d}", T0 + dt.timedelta(minutes=rnd.randint(0, 2000)), rnd.choice([1, 2, 3]),
                     rnd.choice(["B", "B", "S"]), rnd.choice(["ARV", "BLZ"]), rnd.randint(1, 9),
                     round(rnd.uniform(0.5, 3.0), 3)))
    # a repeated delivery must not be matched twice
    rows_delivered = rows + rows[:10]
    tx = spark.createDataFrame(rows_delivered, FACT_TRANSACTION)
    rates = spark.createDataFrame([(1, "CHZ", T0, T0 + dt.timedelta(days=10), 0.1)], DIM_CONVERSION_RATE)
    # a tiny axis chunk forces every chunk boundary case
    result = fifo_realized_pnl(tx, rates, axis_chunk_units=7).collect()
    got = {(r["user_id"], r["token_code"]): (r["sold_quantity"], r["matched_quantity"],
                                             None if r["realized_pnl_chz"] is None else round(r["realized_pnl_chz"], 6))
           for r in result}
    assert got == _fifo_brute(rows)
    usd = {(r["user_id"], r["token_code"]): r["realized_pnl_usd"] for r in result}
    for key, (_, matched, pnl) in got.items():
        if matched:
            assert abs(usd[key] - pnl * 0.1) < 1e-6


def test_fifo_brings_trades_together_once(spark):
    rnd = random.Random(8)
    rows = [(f"tx{i:05d}", T0 + dt.timedelta(minutes=rnd.randint(0, 4000)), rnd.choice([1, 2, 3]), rnd.choice(["B", "S"]),
             rnd.choice(["ARV", "BLZ"]), rnd.randint(1, 9), round(rnd.uniform(0.5, 3.0), 3)) for i in range(300)]
    tx = spark.createDataFrame(rows + rows[:10], FACT_TRANSACTION)
    rates = spark.createDataFrame([(1, "CHZ", T0, T0 + dt.timedelta(days=2), 0.1)], DIM_CONVERSION_RATE)
    whole = fifo_realized_pnl(tx, rates)
    plan = whole._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(user_id") == 1
    # pairs counted as hot, or only some of them, give the same result
    rounded = lambda df: sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())
    most = max(r["count"] for r in tx.groupBy("user_id", "token_code").count().collect())
    for hot_rows in (0, most - 1):
        assert rounded(fifo_realized_pnl(tx, rates, axis_chunk_units=7, hot_pair_rows=hot_rows)) == rounded(whole)


def test_anomaly_score_flags_planted_outlier(spark):
    rows = [(f"tx{i:04d}", T0 + dt.timedelta(hours=i % 5, days=i), 1, "B", "ARV", 10 + i % 3, 1.0 + (i % 4) / 100)
            for i in range(200)]
    # made-up outlier: a huge quantity at an unusual hour
    rows.append(("tx9999", T0 + dt.timedelta(days=50, hours=23), 1, "B", "ARV", 100000, 1.01))
    tx = spark.createDataFrame(rows, FACT_TRANSACTION)
    rates = spark.createDataFrame([], DIM_CONVERSION_RATE)
    top = transaction_anomaly_scores(tx, rates).orderBy(F.col("anomaly_score").desc()).first()
    assert top["id"] == "tx9999"


def test_propensity_on_held_out_users(spark, sf001):
    data = conversion_training_set(jobs._users(spark, sf001), jobs._regs(spark, sf001),
                                   jobs._kyc(spark, sf001), jobs._tx(spark, sf001))
    held_out = F.abs(F.xxhash64("user_id")) % 5 == 0
    model = fit_propensity_model(data.where(~held_out))
    scored = score_propensity(model, data.where(held_out))
    rows = scored.where(F.col("label").isNotNull())
    auc = BinaryClassificationEvaluator(rawPredictionCol="propensity", labelCol="label").evaluate(rows)
    assert auc > 0.52
    assert scored.where((F.col("propensity") < 0) | (F.col("propensity") > 1)).count() == 0
    full = conversion_propensity(jobs._users(spark, sf001), jobs._regs(spark, sf001),
                                 jobs._kyc(spark, sf001), jobs._tx(spark, sf001))
    assert full.count() == data.count()


def test_later_verification_does_not_change_sign_up_features(spark, sf001):
    users, regs, kyc, tx = (jobs._users(spark, sf001), jobs._regs(spark, sf001), jobs._kyc(spark, sf001), jobs._tx(spark, sf001))

    def records(level, at):  # made-up records, long before or after every sign-up
        return kyc.withColumns({"kyc_level": F.lit(level), "updated_at": F.lit(at).cast("timestamp_ntz")})

    early = kyc.unionByName(records("1", "1999-01-01"))
    known = conversion_training_set(users, regs, early, tx)
    later = conversion_training_set(users, regs, early.unionByName(records("9", "2999-01-01")), tx)
    assert known.exceptAll(later).isEmpty() and known.where("kyc_level = 1").count() > 0


def test_segments_cover_every_user(spark, sf001):
    seg = jobs.user_activity_segments(spark, sf001)
    users = jobs._users(spark, sf001)
    assert seg.count() == users.count()
    assert {r["segment"] for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}


def test_linked_accounts_match_union_find(spark, sf001):
    users = [(r["user_id"], r["username"]) for r in jobs._users(spark, sf001).collect()]
    regs = [(r["user_id"], r["registration_ip"]) for r in jobs._regs(spark, sf001).collect()]
    known = {u for u, _ in users}
    parent = {u: u for u in known}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def link(groups):
        first = {}
        for u, g in groups:
            if g is None or u not in known:
                continue
            if g in first:
                a, b = find(u), find(first[g])
                parent[max(a, b)] = min(a, b)
            else:
                first[g] = u

    link((u, ip) for u, ip in regs if ip)
    link((u, name.strip().lower() if name and name.strip() else None) for u, name in users)
    comps = {}
    for u in known:
        comps.setdefault(find(u), []).append(u)
    expected = {u: (min(c), len(c)) for c in comps.values() if len(c) >= 2 for u in c}
    got = {r["user_id"]: (r["component_id"], r["component_size"])
           for r in jobs.linked_account_components(spark, sf001).collect()}
    assert got == expected


def test_segments_read_the_ledger_only_for_their_features(spark, sf001):
    read = jobs.user_activity_segments(spark, sf001).inputFiles()
    assert read and not [f for f in read if "fact_transaction" in f]
