"""Analytics over the ledger: FIFO realised profit, activity segments,
conversion propensity and transaction anomaly scores.

All of them run as DataFrame plans; the two models use `pyspark.ml`, which
trains on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanmart.functions.expressions import (
    BUY,
    DEPOSIT,
    LEDGER_TYPES,
    SELL,
    TRADE_TYPES,
    elapsed_days,
    elapsed_seconds,
    ntz_literal,
)
from fanmart.operators.joins import HOT_KEY_ROWS, skew_safe_join
from fanmart.operators.relational import fill_forward, neighbour, running_total, running_totals, top_per_group
from fanmart.plans.kyc import kept_history
from fanmart.plans.pricing import lookup_rate_in_force, rate_pieces
from fanmart.sources.raw import nan_as_null, normalize_missing


def _fifo_trades(tx: DataFrame) -> DataFrame:
    """Buys and sells, copies included, that can be matched: known user, token, time, positive quantity, price."""
    t = normalize_missing(tx).where(
        F.col("transaction_type").isin(*TRADE_TYPES) & F.col("user_id").isNotNull()
        & F.col("token_code").isNotNull() & F.col("transaction_timestamp").isNotNull()
        & (F.col("quantity") > 0) & F.col("unit_price_chz").isNotNull())
    return t.select("id", "user_id", "token_code", "transaction_timestamp", "transaction_type",
                    F.col("quantity").cast("long").alias("qty"), F.col("unit_price_chz").alias("price"))


# Units of quantity per chunk of the matching axis; bounds the rows one task orders.
AXIS_CHUNK_UNITS = 1_000_000


def _materialize(df: DataFrame, work_dir: str | None, name: str) -> DataFrame:
    """Write `df` under `work_dir` and read it back (cuts the lineage); checkpoint when no folder is given."""
    if work_dir is None:
        return df.checkpoint(eager=True)
    path = f"{work_dir}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


PAIR = ["user_id", "token_code"]


def fifo_realized_pnl(tx: DataFrame, rates: DataFrame, axis_chunk_units: int = AXIS_CHUNK_UNITS,
                      work_dir: str | None = None, hot_pair_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Realised profit per user and token, sells matched against earlier buys first in, first out.

    Quantities are laid on one axis per (user, token): buy lots occupy
    consecutive ranges of cumulative bought quantity.  A sell consumes the
    next unmatched units, but never more than was bought before it; the
    matched cumulative quantity after sell j is
    S_j + min(0, min over k <= j of (B_k - S_k)), with S cumulative sells and
    B cumulative buys at sell k.  Cutting the axis at every lot and match
    boundary pairs each matched unit with its buy lot, and each piece is
    valued at both legs' CHZ prices and the CHZ rates in force at their times.
    Sell quantity beyond earlier buys stays unmatched.

    The trades of a pair are brought together once and matched there.  Pairs
    with more than `hot_pair_rows` trades are spread over many tasks instead,
    which shuffles and writes them several times.
    """
    t = _fifo_trades(tx)
    pieces = rate_pieces(rates)
    # at most (rows / hot_pair_rows) pairs qualify
    hot = t.groupBy(*PAIR).count().where(F.col("count") > hot_pair_rows).select(*PAIR).collect()
    if not hot:
        return _fifo_by_pair(t, pieces)
    pairs = F.broadcast(tx.sparkSession.createDataFrame(hot, t.select(*PAIR).schema))
    return _fifo_by_pair(t.join(pairs, PAIR, "left_anti"), pieces).unionByName(
        _fifo_in_chunks(t.join(pairs, PAIR, "left_semi"), pieces, axis_chunk_units, work_dir))


def _fifo_by_pair(trades: DataFrame, pieces: DataFrame) -> DataFrame:
    """Match trades with one shuffle: every window and sum below works on the same partitions."""
    t = lookup_rate_in_force(trades, "transaction_timestamp", pieces, how="left").withColumnRenamed("usd_rate", "rate")
    t = t.drop("rate_primary_key").repartition(*PAIR).distinct()
    is_buy, is_sell = F.col("transaction_type") == BUY, F.col("transaction_type") == SELL
    in_time = Window.partitionBy(*PAIR).orderBy("transaction_timestamp", "id")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = t.withColumns({"cum_buy": F.sum(F.when(is_buy, F.col("qty")).otherwise(0)).over(so_far),
                       "cum_sell": F.sum(F.when(is_sell, F.col("qty")).otherwise(0)).over(so_far)})
    slack = F.min(F.when(is_sell, F.col("cum_buy") - F.col("cum_sell"))).over(so_far)
    t = t.withColumn("m_end", F.when(is_sell, F.col("cum_sell") + F.least(F.lit(0), slack)))
    t = t.withColumn("m_start", F.coalesce(F.last("m_end", ignorenulls=True).over(
        in_time.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))

    def point(pos: Column, kind: int, **values: Column) -> Column:
        types = {"b_price": "double", "b_rate": "double", "s_price": "double", "s_rate": "double", "s_end": "long", "sold": "long"}
        return F.struct(pos.cast("long").alias("pos"), F.lit(kind).alias("_kind"),
                        *[values.get(name, F.lit(None)).cast(of).alias(name) for name, of in types.items()])

    # a sell without a match only cuts the axis where it is cut already, and brings its quantity
    end = point(F.col("m_end"), 1, sold=F.col("qty"))
    start = point(F.col("m_start"), 2, s_price=F.col("price"), s_rate=F.col("rate"), s_end=F.col("m_end"))
    points = t.select(*PAIR, F.inline(
        F.when(is_buy, F.array(point(F.col("cum_buy") - F.col("qty"), 0, b_price=F.col("price"), b_rate=F.col("rate"))))
        .when(F.col("m_end") > F.col("m_start"), F.array(start, end)).otherwise(F.array(end))))
    on_axis = Window.partitionBy(*PAIR).orderBy("pos", "_kind", "s_end")
    up_to = on_axis.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seg = points.withColumns({"next_pos": F.lead("pos").over(on_axis)} | {
        f"f_{c}": F.last(c, ignorenulls=True).over(up_to) for c in ("b_price", "b_rate", "s_price", "s_rate", "s_end")})
    return _fifo_result(seg.groupBy(*PAIR).agg(F.sum("sold").alias("sold_quantity"), *_fifo_sums())
                        .where("sold_quantity IS NOT NULL"))


def _fifo_sums() -> list[Column]:
    """Sums over the pieces of the axis; only those inside a match count."""
    length = F.when((F.col("next_pos") > F.col("pos")) & (F.col("f_s_end") > F.col("pos")), F.col("next_pos") - F.col("pos"))
    bp, br, sp, sr = F.col("f_b_price"), F.col("f_b_rate"), F.col("f_s_price"), F.col("f_s_rate")
    usd_piece = length * (sp * sr - bp * br)
    return [F.sum(length).cast("long").alias("matched_quantity"),
            F.sum(length * bp).alias("cost_chz"),
            F.sum(length * sp).alias("proceeds_chz"),
            F.sum(usd_piece).alias("realized_pnl_usd"),
            F.sum(F.when(usd_piece.isNotNull(), length)).cast("long").alias("usd_priced_quantity")]


def _fifo_result(sums: DataFrame) -> DataFrame:
    matched = F.coalesce("matched_quantity", F.lit(0))
    return sums.select(*PAIR, "sold_quantity", matched.alias("matched_quantity"),
                       (F.col("sold_quantity") - matched).alias("unmatched_quantity"),
                       "cost_chz", "proceeds_chz", (F.col("proceeds_chz") - F.col("cost_chz")).alias("realized_pnl_chz"),
                       "realized_pnl_usd", F.coalesce("usd_priced_quantity", F.lit(0)).alias("usd_priced_quantity"))


def _fifo_in_chunks(trades: DataFrame, pieces: DataFrame, axis_chunk_units: int, work_dir: str | None) -> DataFrame:
    """Match the trades of pairs too large for one task.

    Every running sum, running minimum, neighbour and fill is chunked (by
    day in time, by `axis_chunk_units` on the quantity axis), so a hot
    (user, token) pair is spread over many tasks.  Intermediate tables are
    written to `work_dir` (or checkpointed) between stages, which keeps
    each stage's plan to one pass over its input.
    """
    t = lookup_rate_in_force(trades.distinct(), "transaction_timestamp", pieces, how="left").withColumnRenamed(
        "usd_rate", "rate")
    day = F.date_format("transaction_timestamp", "yyyy-MM-dd")
    order = [F.col("transaction_timestamp"), F.col("id")]
    is_buy, is_sell = F.col("transaction_type") == BUY, F.col("transaction_type") == SELL
    t = _materialize(t, work_dir, "trades")
    t = running_totals(t, PAIR, day, order, {"cum_buy": F.when(is_buy, F.col("qty")).otherwise(0),
                                            "cum_sell": F.when(is_sell, F.col("qty")).otherwise(0)})
    t = _materialize(t, work_dir, "cumulative")
    t = running_total(t, PAIR, day, order, F.when(is_sell, F.col("cum_buy") - F.col("cum_sell")), "slack", how="min")
    t = _materialize(t, work_dir, "slack")
    buys = t.where(is_buy).select(*PAIR, (F.col("cum_buy") - F.col("qty")).alias("pos"), F.lit(0).alias("_kind"),
                                  F.col("price").alias("b_price"), F.col("rate").alias("b_rate"),
                                  F.lit(None).cast("double").alias("s_price"), F.lit(None).cast("double").alias("s_rate"),
                                  F.lit(None).cast("long").alias("s_end"))
    sells = t.where(is_sell).withColumn("m_end", F.col("cum_sell") + F.least(F.lit(0), F.col("slack")))
    sells = neighbour(sells, PAIR, day, order, ["m_end"], "previous", "prev_") \
        .withColumn("m_start", F.coalesce(F.col("prev_m_end"), F.lit(0)))
    sells = sells.where(F.col("m_end") > F.col("m_start"))
    sell_starts = sells.select(*PAIR, F.col("m_start").alias("pos"), F.lit(2).alias("_kind"),
                               F.lit(None).cast("double").alias("b_price"), F.lit(None).cast("double").alias("b_rate"),
                               F.col("price").alias("s_price"), F.col("rate").alias("s_rate"),
                               F.col("m_end").alias("s_end"))
    sell_ends = sells.select(*PAIR, F.col("m_end").alias("pos"), F.lit(1).alias("_kind"),
                             *[F.lit(None).cast(ty).alias(c) for c, ty in
                               [("b_price", "double"), ("b_rate", "double"), ("s_price", "double"),
                                ("s_rate", "double"), ("s_end", "long")]])
    points = _materialize(buys.unionByName(sell_starts).unionByName(sell_ends), work_dir, "axis")
    axis_chunk = F.floor(F.col("pos") / F.lit(axis_chunk_units))
    axis_order = [F.col("pos"), F.col("_kind"), F.col("s_end")]
    points = neighbour(points, PAIR, axis_chunk, axis_order, ["pos"], "next", "next_")
    seg = fill_forward(points, PAIR, axis_chunk, axis_order, ["b_price", "b_rate", "s_price", "s_rate", "s_end"],
                       prefix="f_")
    sold = t.where(is_sell).groupBy(*PAIR).agg(F.sum("qty").cast("long").alias("sold_quantity"))
    return _fifo_result(sold.join(seg.groupBy(*PAIR).agg(*_fifo_sums()), PAIR, "left"))


def user_activity_features(users: DataFrame, tx: DataFrame) -> DataFrame:
    """Per stg_user user: deposits, deposited and traded quantity, token spread and days since last activity."""
    t = normalize_missing(tx).where(F.col("transaction_type").isin(*LEDGER_TYPES)) \
        .select("id", "user_id", "transaction_type", "token_code", "quantity", "transaction_timestamp").distinct()
    ts = F.col("transaction_timestamp")
    end = tx.where(F.col("transaction_type").isin(*LEDGER_TYPES)).agg(F.max(ts)).collect()[0][0]
    kind, qty = F.col("transaction_type"), F.coalesce(F.col("quantity"), F.lit(0)).cast("double")
    per_user = t.groupBy("user_id").agg(
        F.count(F.when(kind == DEPOSIT, 1)).alias("deposits"),
        F.sum(F.when(kind == DEPOSIT, qty).otherwise(0.0)).alias("deposited_quantity"),
        F.sum(F.when(kind.isin(*TRADE_TYPES), F.abs(qty)).otherwise(0.0)).alias("traded_quantity"),
        F.countDistinct("token_code").alias("tokens"),
        F.max(ts).alias("last_at"))
    days = elapsed_days(F.col("last_at"), ntz_literal(end)) if end is not None else F.lit(None)
    feats = users.select("user_id").join(per_user, "user_id", "left").select(
        "user_id", *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c)
                     for c in ("deposits", "deposited_quantity", "traded_quantity", "tokens")],
        F.coalesce(days.cast("double"), F.lit(-1.0)).alias("days_since_active"))
    return feats


def user_activity_segments(users: DataFrame, tx: DataFrame, k: int = 4, seed: int = 7,
                           work_dir: str | None = None) -> DataFrame:
    """Cluster users into `k` activity segments with k-means over log-scaled, standardised features.

    Users without activity get `days_since_active` -1; whether a user was ever
    active is a feature of its own, so they are not taken for users active
    today.  Segments are numbered by ascending mean traded quantity so that
    numbering is stable across runs.  With a `work_dir` on shared storage the
    features are written there once instead of being formed anew from the
    ledger for scaling, clustering, numbering and the result.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = user_activity_features(users, tx)
    if work_dir:
        feats = _materialize(feats, work_dir, "features")
    cols = ["deposits", "deposited_quantity", "traded_quantity", "tokens", "days_since_active"]
    logged = feats.select("user_id", *cols, (F.col("days_since_active") >= 0).cast("double").alias("ever_active"),
                          *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"l_{c}") for c in cols])
    pipe = Pipeline(stages=[VectorAssembler(inputCols=["ever_active", *[f"l_{c}" for c in cols]], outputCol="raw"),
                            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
                            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")])
    scored = pipe.fit(logged).transform(logged)
    rank = scored.groupBy("cluster").agg(F.avg("traded_quantity").alias("_m"))
    rank = rank.withColumn("segment", F.row_number().over(Window.orderBy("_m", "cluster")) - 1)
    return scored.join(F.broadcast(rank.select("cluster", "segment")), "cluster").select(
        "user_id", F.col("segment").cast("int").alias("segment"), *cols)


def conversion_training_set(users: DataFrame, registrations: DataFrame, kyc: DataFrame, tx: DataFrame,
                            horizon_days: int = 30) -> DataFrame:
    """One row per registered stg_user user: features known at sign-up and, where observable, the label.

    The label says whether the first ledger row falls within `horizon_days`
    of registration; it is null when the window ends after the ledger does.
    """
    reg = normalize_missing(registrations).where(F.col("registered_at").isNotNull())
    u = normalize_missing(users).select("user_id", "residence_country_code")
    base = u.join(reg.select("user_id", "registered_at", "affiliate_key"), "user_id")
    ts = F.col("transaction_timestamp")
    first = tx.where(ts.isNotNull() & F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min(ts).alias("_first"))
    end = tx.agg(F.max(ts)).collect()[0][0]
    # later verification records would tell the model what happened after sign-up
    known = kept_history(kyc).join(base.select("user_id", "registered_at"), "user_id").where("updated_at <= registered_at")
    lvl = top_per_group(known, ["user_id"], [F.col("updated_at"), F.col("kyc_id")], ["kyc_level"], pick="max")
    j = base.join(first, "user_id", "left").join(lvl, "user_id", "left")
    secs = elapsed_seconds(F.col("registered_at"), F.col("_first"))
    horizon = horizon_days * 86400
    window_closed = elapsed_seconds(F.col("registered_at"), ntz_literal(end)) >= horizon
    label = F.when(F.col("_first").isNotNull() & (secs >= 0) & (secs <= horizon), 1.0) \
        .when(window_closed, 0.0)
    return j.select(
        "user_id", "registered_at",
        F.col("affiliate_key").isNotNull().cast("double").alias("has_affiliate"),
        F.coalesce(F.col("residence_country_code"), F.lit("(none)")).alias("country"),
        F.coalesce(F.col("kyc_level"), F.lit(-1)).cast("double").alias("kyc_level"),
        F.hour("registered_at").cast("double").alias("signup_hour"),
        F.dayofweek("registered_at").cast("double").alias("signup_weekday"),
        label.alias("label"))


def fit_propensity_model(training: DataFrame):
    """Fit the propensity pipeline (country one-hot, logistic regression) on labelled rows."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    pipe = Pipeline(stages=[
        StringIndexer(inputCol="country", outputCol="country_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["country_ix"], outputCols=["country_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["has_affiliate", "kyc_level", "signup_hour", "signup_weekday", "country_vec"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)])
    return pipe.fit(training.where(F.col("label").isNotNull()))


def score_propensity(model, data: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    return model.transform(data).select("user_id", "registered_at",
                                        vector_to_array("probability")[1].alias("propensity"), "label")


def conversion_propensity(users: DataFrame, registrations: DataFrame, kyc: DataFrame, tx: DataFrame,
                          horizon_days: int = 30) -> DataFrame:
    """Probability of a first transaction within `horizon_days` of registration, per registered user.

    A logistic regression is trained on users whose window has closed and
    applied to every user; `label` is returned where it is known.
    """
    data = conversion_training_set(users, registrations, kyc, tx, horizon_days)
    return score_propensity(fit_propensity_model(data), data)


def transaction_anomaly_scores(tx: DataFrame, rates: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Score each distinct transaction for unusual size, price or timing.

    * quantity_z: log quantity against the account's own mean and spread;
    * price_z: log CHZ price against the token's mean and spread that month;
    * hour_rarity: -log of the share of the account's rows in that hour of day;
    * usd_value at the CHZ rate in force, for context.
    All statistics are grouped sums (partially aggregated before shuffles);
    `anomaly_score` is the largest absolute z-score plus the rarity.  With a
    `work_dir` on shared storage the distinct ledger is written there once
    instead of being formed anew for every statistic.
    """
    t = normalize_missing(tx).distinct()
    if work_dir:
        t.write.parquet(f"{work_dir}/ledger")
        t = tx.sparkSession.read.parquet(f"{work_dir}/ledger")
    t = t.withColumn("_lq", F.when(F.col("quantity") > 0, F.log(F.col("quantity").cast("double")))) \
        .withColumn("_lp", F.when(F.col("unit_price_chz") > 0, F.log(F.col("unit_price_chz")))) \
        .withColumn("_month", F.trunc(F.col("transaction_timestamp").cast("date"), "month")) \
        .withColumn("_hour", F.hour("transaction_timestamp"))
    per_user = t.groupBy("user_id").agg(F.avg("_lq").alias("_uq_mean"), F.stddev_pop("_lq").alias("_uq_sd"),
                                        F.count(F.lit(1)).alias("_u_rows"))
    per_token = t.groupBy("token_code", "_month").agg(F.avg("_lp").alias("_tp_mean"),
                                                      F.stddev_pop("_lp").alias("_tp_sd"))
    # one row per account and hour with the account's own statistics, so the ledger meets its accounts once
    habits = t.groupBy("user_id", F.col("_hour").alias("_h")).agg(F.count(F.lit(1)).alias("_h_rows")).join(per_user, "user_id")
    j = (skew_safe_join(t, habits, "user_id", lambda b, s: b["_hour"].eqNullSafe(s["_h"]), how="left", salt_source="id")
         .join(per_token, ["token_code", "_month"], "left"))

    def z(x, m, s):
        return F.when(F.col(s) > 0, (F.col(x) - F.col(m)) / F.col(s)).otherwise(F.when(F.col(x).isNotNull(), 0.0))

    rarity = F.when(F.col("_hour").isNotNull(), -F.log(F.col("_h_rows") / F.col("_u_rows")))
    scored = j.select("id", "user_id", "token_code", "transaction_timestamp", "quantity",
                      nan_as_null(F.col("unit_price_chz")).alias("unit_price_chz"),
                      z("_lq", "_uq_mean", "_uq_sd").alias("quantity_z"),
                      z("_lp", "_tp_mean", "_tp_sd").alias("price_z"), rarity.alias("hour_rarity"))
    scored = lookup_rate_in_force(scored, "transaction_timestamp", rate_pieces(rates), how="left")
    score = (F.greatest(F.abs(F.coalesce("quantity_z", F.lit(0.0))), F.abs(F.coalesce("price_z", F.lit(0.0))))
             + F.coalesce("hour_rarity", F.lit(0.0)))
    return scored.select("id", "user_id", "token_code", "transaction_timestamp", "quantity_z", "price_z",
                         "hour_rarity", (F.col("quantity") * F.col("unit_price_chz") * F.col("usd_rate"))
                         .alias("usd_value"), score.alias("anomaly_score"))
