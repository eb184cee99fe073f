"""USD pricing of ledger transactions and checks of the rate table.

Prices are quoted in CHZ, so a transaction's USD value uses the CHZ rate
whatever token moved.  Rate intervals are closed at both ends, may overlap
or leave gaps, and are joined by calendar-day bins (see
`fanmart.operators.intervals`) instead of a nested loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanmart.functions.expressions import DEPOSIT, TRADE_TYPES, round_money, signed_quantity, usd_amount
from fanmart.operators.intervals import Blocks, containment_join, well_formed
from fanmart.operators.relational import neighbour, top_per_group
from fanmart.plans.ledger import counted_transactions, first_transaction
from fanmart.sources.raw import nan_as_null, normalize_missing

# Stands for the end of an interval that has none.
NO_END = "9999-12-31 00:00:00"
TX_COLS = ["id", "transaction_timestamp", "user_id", "transaction_type", "token_code", "quantity", "unit_price_chz"]


def chz_rates(rates: DataFrame) -> DataFrame:
    """Rows of the CHZ rate with a usable rate (NaN counts as missing)."""
    return (rates.where((F.col("token_code") == "CHZ") & F.col("usd_rate").isNotNull() & ~F.isnan("usd_rate"))
            .select(F.col("primary_key").alias("rate_primary_key"), "valid_from", "valid_to", "usd_rate"))


def rate_pieces(rates: DataFrame) -> DataFrame:
    """The CHZ rate in force as disjoint pieces of time: `lo`, `hi` and `usd_rate`.

    Every start and end of a usable CHZ interval is a boundary.  Each
    boundary is a closed point piece [b, b]; each stretch between two
    consecutive boundaries is an open piece (b, next).  No interval ends
    inside an open piece, so an interval covers a piece entirely or not at
    all, and the piece takes the covering interval with the latest start,
    then the largest key.  An instant falls in at most one piece, so a
    lookup needs no ranking afterwards (which a stream-static join cannot
    do).  The boundary list is as long as the rate table, a fixed-size
    dimension; it is ordered per calendar day, and only one row per day is
    ordered across days.
    """
    chz = chz_rates(rates).where(well_formed(F.col("valid_from"), F.col("valid_to")))
    bounds = chz.select(F.col("valid_from").alias("b")).union(chz.select(F.col("valid_to").alias("b"))).distinct()
    nxt = neighbour(bounds, [], F.col("b").cast("date"), [F.col("b")], ["b"], "next", "next_") \
        .withColumnRenamed("next_b", "nb")
    points = nxt.select(F.col("b").alias("lo"), F.col("b").alias("hi"), F.lit(True).alias("closed"))
    opens = nxt.where(F.col("nb").isNotNull()).select(F.col("b").alias("lo"), F.col("nb").alias("hi"),
                                                     F.lit(False).alias("closed"))
    pieces = points.unionByName(opens).withColumn("_p", F.col("lo"))
    cover = containment_join(pieces, "_p", chz, "valid_from", "valid_to").where(F.col("hi") <= F.col("valid_to"))
    best = cover.groupBy("lo", "hi", "closed").agg(F.max(F.struct("valid_from", "rate_primary_key", "usd_rate")).alias("_r"))
    return best.select("lo", "hi", "closed", F.col("_r.rate_primary_key").alias("rate_primary_key"),
                       F.col("_r.usd_rate").alias("usd_rate"))


def repaired_rate_intervals(rates: DataFrame) -> DataFrame:
    """One rate for every instant from a token's first usable rate on.

    Of the usable rows whose interval [from, to) holds an instant, the one with
    the latest start, then the largest key, gives the rate; where there is none,
    the last one goes on.  A row without an end holds until the token's next
    start.  Rows without a token, start or rate and inverted ones are not usable.
    Returns the longest stretches with one source: they neither overlap nor
    leave gaps, the last has no end, and repairing them again changes nothing.

    The rates of one token are put in order in one task: even one a minute for
    ten years is a small table.
    """
    no_end = F.lit(NO_END).cast("timestamp_ntz")
    usable = normalize_missing(rates).where("token_code IS NOT NULL AND valid_from IS NOT NULL AND usd_rate IS NOT NULL").where(
        "valid_to IS NULL OR valid_to > valid_from")
    in_order = Window.partitionBy("_token").orderBy("_from")
    sources = (usable.groupBy(F.col("token_code").alias("_token"), F.col("valid_from").alias("_from"))
               .agg(F.collect_list(F.struct("valid_to", "primary_key", "usd_rate")).alias("rows"))
               .withColumn("next", F.lead("_from").over(in_order))
               .select("_token", "_from", "next", F.inline("rows"))
               .select("_token", "_from", F.coalesce("valid_to", "next", no_end).alias("_to"),
                       F.struct("_from", "primary_key", "usd_rate").alias("source")))
    # the source can change only where an interval starts or ends
    bounds = sources.select(F.col("_token").alias("token_code"), F.explode(F.array("_from", "_to")).alias("start")).where(
        F.col("start") < no_end).distinct()
    covered = containment_join(bounds, "start", sources, "_from", "_to", same=[("token_code", "_token")])
    chosen = covered.groupBy("token_code", "start").agg(F.max(F.when(F.col("start") < F.col("_to"), F.col("source"))).alias("source"))
    by_time = Window.partitionBy("token_code").orderBy("start")
    filled = chosen.withColumn("source", F.last("source", ignorenulls=True).over(by_time))
    changes = filled.withColumn("before", F.lag("source").over(by_time)).where("NOT source <=> before")
    return changes.select("token_code", F.col("start").alias("valid_from"), F.lead("start").over(by_time).alias("valid_to"),
                          F.col("source.primary_key").alias("rate_primary_key"), "source.usd_rate")


def lookup_rate_in_force(points: DataFrame, ts: str, pieces: DataFrame, how: str = "left") -> DataFrame:
    """Attach `rate_primary_key` and `usd_rate` in force at `ts` using disjoint rate pieces.

    Works on streaming `points` too (a stream-static join).  The pieces are
    broadcast only when their checked size allows it.  `how` is "left" or
    "inner" (only points with a rate).
    """
    def inside(p: DataFrame, i: DataFrame) -> Column:
        return F.when(i["_closed"], p[ts] == i["_lo"]).otherwise((i["_lo"] < p[ts]) & (p[ts] < i["_hi"]))

    named = pieces.select(F.col("lo").alias("_lo"), F.col("hi").alias("_hi"), F.col("closed").alias("_closed"),
                          F.struct("rate_primary_key", "usd_rate").alias("_rate"))
    found, rates = points, []
    # a point is in one piece at most, so each block size can add its match to the same row
    for size, table in Blocks.of(named, "_lo", "_hi").tables.items():
        rates.append(f"_rate{size}")
        found = Blocks({size: table}).join(found, ts, inside, "left")[0].withColumnRenamed("_rate", rates[-1]).drop("_lo", "_hi", "_closed")
    rate = F.coalesce(*rates)
    out = found.select(*points.columns, rate["rate_primary_key"].alias("rate_primary_key"), rate["usd_rate"].alias("usd_rate"))
    return out.where("rate_primary_key IS NOT NULL") if how == "inner" else out


def transactions_usd_value(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """Every distinct transaction with the CHZ rate in force at its instant and its USD value.

    The rate in force is the containing CHZ interval with the latest start,
    then the largest key; `rate_pieces` resolves that once on the rate
    table, so each transaction matches at most one piece and needs no
    ranking afterwards.
    """
    t = tx.select(*TX_COLS).withColumn("unit_price_chz", nan_as_null(F.col("unit_price_chz"))).distinct()
    j = lookup_rate_in_force(t, "transaction_timestamp", rate_pieces(rates), how="left")
    return j.withColumn("usd_value", usd_amount(F.col("quantity"), F.col("unit_price_chz"), F.col("usd_rate")))


def transaction_usd_values(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """The published columns of `transactions_usd_value`."""
    return transactions_usd_value(tx, rates).select(
        "id", "transaction_timestamp", "rate_primary_key", "usd_rate", "usd_value")


def _first_priced_inputs(tx: DataFrame) -> DataFrame:
    first = first_transaction(tx)
    return first.withColumn("unit_price_chz", nan_as_null(F.col("unit_price_chz")))


def first_transaction_usd(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """Each user's first transaction priced at every rate interval containing it.

    The first row is chosen before pricing, so an unpriced first row is not
    replaced by a later one.  Any token's interval counts, and a shared
    boundary or overlap yields one row per interval.
    """
    first = _first_priced_inputs(tx)
    r = rates.select(F.col("primary_key").alias("rate_primary_key"), "valid_from", "valid_to",
                     nan_as_null(F.col("usd_rate")).alias("usd_rate"))
    j = containment_join(first, "transaction_timestamp", r, "valid_from", "valid_to", how="inner")
    amount = round_money(usd_amount(F.col("quantity"), F.col("unit_price_chz"), F.col("usd_rate")))
    return j.select("user_id", F.col("transaction_timestamp").alias("first_transaction_timestamp"),
                    "rate_primary_key", "usd_rate", amount.alias("conversion_amount_usd"))


def first_transaction_rate_matches(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """How many rate intervals contain each user's first transaction (0 blanks the conversion)."""
    first = first_transaction(tx).select("user_id", "transaction_timestamp")
    r = rates.select(F.col("primary_key").alias("rate_primary_key"), "valid_from", "valid_to")
    j = containment_join(first, "transaction_timestamp", r, "valid_from", "valid_to", how="left")
    return j.groupBy("user_id", F.col("transaction_timestamp").alias("first_transaction_timestamp")) \
        .agg(F.count("rate_primary_key").alias("matching_rates"))


def _trades(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("transaction_type").isin(*TRADE_TYPES))


def daily_usd_volume(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """Per calendar day: trades, trades with a USD value, and their USD total."""
    t = _trades(tx).where(F.col("transaction_timestamp").isNotNull())
    v = transactions_usd_value(t, rates)
    return v.groupBy(F.col("transaction_timestamp").cast("date").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("trades"), F.count("usd_value").alias("priced_trades"),
        F.sum("usd_value").alias("usd_volume"))


def trader_volumes(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """USD trading value per user over buys and sells with a USD value."""
    t = _trades(tx).where(F.col("user_id").isNotNull())
    v = transactions_usd_value(t, rates).where(F.col("usd_value").isNotNull())
    return v.groupBy("user_id").agg(F.sum("usd_value").alias("usd_volume"))


def top_traders_usd(tx: DataFrame, rates: DataFrame, top: int = 100, volumes: DataFrame | None = None) -> DataFrame:
    """The `top` users by USD trading value, every user tied at the cut included.

    The cut value comes from a distributed top-k (`orderBy().limit()` keeps
    `top` rows per partition); only users at or above it are ranked.  Pass
    `volumes` (from `trader_volumes`, ideally written out) to avoid pricing
    the ledger twice.
    """
    vols = volumes if volumes is not None else trader_volumes(tx, rates)
    cut_rows = vols.orderBy(F.col("usd_volume").desc()).limit(top).agg(F.min("usd_volume")).collect()
    cut = cut_rows[0][0] if cut_rows else None
    if cut is None:
        return vols.limit(0).withColumn("rank", F.lit(None).cast("long"))
    candidates = vols.where(F.col("usd_volume") >= F.lit(cut))
    rank = F.rank().over(Window.orderBy(F.col("usd_volume").desc()))
    return candidates.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)


def approx_trade_value_quantiles(tx: DataFrame, rates: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of USD trade value per token."""
    t = _trades(tx).where(F.col("token_code").isNotNull())
    v = transactions_usd_value(t, rates).where(F.col("usd_value").isNotNull())
    q = F.percentile_approx("usd_value", [0.5, 0.9, 0.99], accuracy)
    return v.groupBy("token_code").agg(F.count(F.lit(1)).alias("trades"), q.alias("_q")).select(
        "token_code", "trades", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def large_deposits(tx: DataFrame, rates: DataFrame, threshold: float = 10_000.0) -> DataFrame:
    """Distinct deposits worth at least `threshold` USD at the CHZ rate in force."""
    d = tx.where(F.col("transaction_type") == DEPOSIT)
    v = transactions_usd_value(d, rates)
    return v.where(F.col("usd_value") >= F.lit(threshold)).select(
        "id", "user_id", "transaction_timestamp", "token_code", "usd_value")


def rate_table_anomalies(rates: DataFrame) -> DataFrame:
    """Missing bounds, open or inverted intervals, missing rates, overlaps and coverage gaps."""
    r = rates.select("primary_key", "token_code", "valid_from", "valid_to", "usd_rate")
    vf, vt = F.col("valid_from"), F.col("valid_to")
    simple = r.select("primary_key", "token_code", F.array_compact(F.array(
        F.when(vf.isNull(), F.lit("null_start")),
        F.when(vt.isNull(), F.lit("open_ended")),
        F.when(vt < vf, F.lit("inverted")),
        F.when(F.col("usd_rate").isNull() | F.isnan("usd_rate"), F.lit("null_rate")),
    )).alias("_a")).select("primary_key", F.explode("_a").alias("anomaly"), "token_code")

    good = r.where(well_formed(vf, vt)).select("primary_key", "token_code", "valid_from", "valid_to")
    other = good.select(F.col("primary_key").alias("o_pk"), F.col("token_code").alias("o_token"),
                        F.col("valid_from").alias("o_from"), F.col("valid_to").alias("o_to"))
    # overlap: two well-formed intervals of one token share more than one instant
    pairs = containment_join(good.withColumn("_p", F.col("valid_from")), "_p", other, "o_from", "o_to") \
        .where((F.col("token_code") == F.col("o_token")) & (F.col("o_pk") != F.col("primary_key")))
    starts_inside = pairs.where(F.greatest("valid_from", "o_from") < F.least("valid_to", "o_to"))
    # an overlap always contains the later of the two starts, so both rows are found from that side
    ov = starts_inside.select("primary_key", "o_pk")
    overlap_keys = ov.select("primary_key").union(ov.select(F.col("o_pk").alias("primary_key"))).distinct()
    overlap = good.join(overlap_keys, "primary_key", "left_semi") \
        .select("primary_key", F.lit("overlap").alias("anomaly"), "token_code")

    # gap_after: a later start exists, and the interval's end is not covered by another continuing past it
    last_start = good.groupBy("token_code").agg(F.max("valid_from").alias("_last_start"))
    ends = good.withColumn("_p", F.col("valid_to"))
    covered = containment_join(ends, "_p", other, "o_from", "o_to") \
        .where((F.col("token_code") == F.col("o_token")) & (F.col("_p") < F.col("o_to"))) \
        .select("primary_key").distinct()
    gap = (good.join(last_start, "token_code").where(F.col("_last_start") > F.col("valid_to"))
           .join(covered, "primary_key", "left_anti")
           .select("primary_key", F.lit("gap_after").alias("anomaly"), "token_code"))
    return simple.unionByName(overlap).unionByName(gap)


def token_daily_vwap(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """Per token and calendar day: trades, quantity and volume-weighted average price in CHZ and USD.

    Counted rows are distinct buys and sells with a time, a token, a
    positive quantity and a positive CHZ price (NaN as missing).  The USD
    price uses each trade's CHZ rate in force; trades without one are left
    out of `vwap_usd` and counted in `priced_quantity` only when priced.
    """
    t = _trades(tx).where(F.col("transaction_timestamp").isNotNull() & F.col("token_code").isNotNull()
                          & (F.col("quantity") > 0) & (nan_as_null(F.col("unit_price_chz")) > 0))
    v = transactions_usd_value(t, rates)
    qty = F.col("quantity").cast("long")
    notional = qty.cast("double") * F.col("unit_price_chz")
    priced = F.col("usd_value").isNotNull()
    g = v.groupBy(F.col("transaction_timestamp").cast("date").alias("trade_date"), "token_code").agg(
        F.count(F.lit(1)).alias("trades"), F.sum(qty).alias("quantity"), F.sum(notional).alias("_chz"),
        F.sum(F.when(priced, qty)).alias("priced_quantity"), F.sum("usd_value").alias("_usd"))
    return g.select("trade_date", "token_code", "trades", "quantity",
                    (F.col("_chz") / F.col("quantity")).alias("vwap_chz"),
                    F.coalesce(F.col("priced_quantity"), F.lit(0)).cast("long").alias("priced_quantity"),
                    (F.col("_usd") / F.col("priced_quantity")).alias("vwap_usd"))


def holdings_value_usd(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """Value of every (user, token) holding at the end of the ledger, in CHZ and USD.

    Balances are those of `net_token_balances`.  A token's price is the CHZ
    unit price of its latest buy or sell with a positive price (latest
    timestamp, then largest id); CHZ itself is worth 1 CHZ.  The USD value
    uses the CHZ rate in force at the ledger's latest timestamp.  Holdings
    of a token that never traded have a null value.
    """
    from fanmart.plans.ledger import net_token_balances

    ts = F.col("transaction_timestamp")
    priced = _trades(tx).where(ts.isNotNull() & F.col("token_code").isNotNull()
                               & (nan_as_null(F.col("unit_price_chz")) > 0))
    last_price = top_per_group(priced, ["token_code"], [ts, F.col("id")], ["unit_price_chz"], pick="max") \
        .withColumnRenamed("unit_price_chz", "price_chz")
    end = tx.where(ts.isNotNull()).agg(F.max(ts)).collect()[0][0]
    at_end = tx.sparkSession.createDataFrame([(end,)], "transaction_timestamp timestamp_ntz")
    rate = lookup_rate_in_force(at_end, "transaction_timestamp", rate_pieces(rates), how="left") \
        .select("usd_rate").collect()[0][0]
    balances = net_token_balances(tx)
    j = balances.join(F.broadcast(last_price) if last_price.count() <= 1_000_000 else last_price, "token_code", "left")
    price = F.when(F.col("token_code") == "CHZ", F.lit(1.0)).otherwise(F.col("price_chz"))
    value = F.col("balance").cast("double") * price
    return j.select("user_id", "token_code", "balance", price.alias("price_chz"), value.alias("value_chz"),
                    (value * F.lit(rate).cast("double")).alias("value_usd"))


def month_end_holdings(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """What all accounts together hold of each token at each month's end, valued in USD.

    An account's balance carries on through months in which it does nothing.
    Only changes are added up, by month: an account that comes to hold a token
    adds one holder, one that empties its balance takes it away.  So there is one
    row for each account, token and month with transactions, never one for each
    month that an account merely holds.  Negative balances count as nothing
    held.  The price is the token's latest one above 0, the rate the CHZ rate in
    force when the next month begins.
    """
    t = counted_transactions(tx, ["transaction_timestamp", "unit_price_chz"]).where("transaction_timestamp IS NOT NULL")
    month = F.trunc(F.col("transaction_timestamp").cast("date"), "month")
    last_month = t.agg(F.max(month)).first()[0]
    price = nan_as_null(F.col("unit_price_chz"))
    latest = F.max(F.when(price > 0, F.struct("transaction_timestamp", "id", price.alias("price")))).alias("latest")
    moved = t.groupBy("user_id", "token_code", month.alias("month")).agg(
        F.sum(signed_quantity(F.col("transaction_type"), F.col("quantity"))).alias("moved"), latest)
    account = Window.partitionBy("user_id", "token_code").orderBy("month")
    after = F.sum("moved").over(account)
    balances = moved.withColumn("after", after).withColumn("before", F.col("after") - F.col("moved"))
    changes = balances.groupBy("token_code", "month").agg(
        F.sum((F.col("after") > 0).cast("long") - (F.col("before") > 0).cast("long")).alias("holders"),
        F.sum(F.greatest("after", F.lit(0)) - F.greatest("before", F.lit(0))).alias("held"), F.max("latest").alias("latest"))
    token = Window.partitionBy("token_code").orderBy("month")
    # each state holds until the month before the token's next change
    until = F.coalesce(F.add_months(F.lead("month").over(token), -1), F.lit(last_month).cast("date"))
    states = changes.select("token_code", "month", until.alias("until"), F.sum("holders").over(token).alias("holders"),
                            F.sum("held").over(token).alias("held_quantity"), F.max("latest").over(token)["price"].alias("price_chz"))
    monthly = states.withColumn("month", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))))
    at_end = monthly.withColumn("_end", F.add_months("month", 1).cast("timestamp_ntz"))
    valued = lookup_rate_in_force(at_end, "_end", rate_pieces(rates))
    return valued.select("month", "token_code", "holders", "held_quantity", "price_chz",
                         usd_amount(F.col("held_quantity"), F.col("price_chz"), F.col("usd_rate")).alias("value_usd"))
