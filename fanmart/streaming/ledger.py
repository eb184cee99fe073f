"""Streaming versions of the ledger jobs.

The ledger arrives as Parquet files in a landing folder, in arrival order;
rows can be late by days and a transaction can be delivered again.  Every
job deduplicates ids with streaming state, so a re-sent id counts once
however late it comes, and every job checkpoints its progress so a
restarted query continues where the stopped one ended.

Two kinds of sinks are used:

* append-only results (deduplicated ledger, deposit alerts) go to Spark's
  Parquet file sink, which records committed files in its own log and is
  exactly-once across restarts;
* running aggregates (balances, hourly volume, first activity) emit the
  rows a micro-batch changed into a change log tagged with the batch id;
  the current value of a key is its row from the latest batch.  A replayed
  batch rewrites identical rows, so the log stays correct after restarts.

State holds every transaction id ever seen, so it is kept on disk (RocksDB)
and not on the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fanmart.functions.expressions import DEPOSIT, LEDGER_TYPES, TRADE_TYPES, signed_quantity, usd_amount
from fanmart.operators.relational import top_per_group
from fanmart.plans.pricing import lookup_rate_in_force, rate_pieces
from fanmart.sources.raw import nan_as_null
from fanmart.sources.schemas import FACT_TRANSACTION


def read_ledger_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The ledger as a stream of Parquet files under `landing_dir` (searched recursively)."""
    reader = spark.readStream.schema(FACT_TRANSACTION).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # counting the keys would cost one more lookup for every row written
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _run(spark: SparkSession, writer, available_now: bool) -> StreamingQuery:
    """Start a query whose state is on disk, in two partitions for each core.

    Every micro-batch opens and commits each partition of the state, however
    few rows it holds, so more partitions than cores can use only cost time.
    A checkpoint keeps the number and the kind of store of its first start.
    """
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    settings = STATE_STORE | {"spark.sql.shuffle.partitions": str(partitions)}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        # a query takes the session's settings along when it starts
        return (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def distinct_ledger(stream: DataFrame) -> DataFrame:
    """Each transaction id once, whenever its copies arrive (state keyed by id)."""
    return stream.dropDuplicates(["id"])


def land_distinct_ledger(stream: DataFrame, sink_dir: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append every new transaction id once to a Parquet table."""
    w = (distinct_ledger(stream).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint_dir).option("path", sink_dir))
    return _run(stream.sparkSession, w, available_now)


def deposit_alerts(stream: DataFrame, rates: DataFrame, threshold: float = 10_000.0,
                   pieces: DataFrame | None = None) -> DataFrame:
    """Distinct deposits worth at least `threshold` USD at the CHZ rate in force.

    Pass `pieces` (from `rate_pieces`, written out) to avoid forming them anew
    from the rates for every micro-batch.
    """
    deposits = distinct_ledger(stream.where(F.col("transaction_type") == DEPOSIT))
    priced = lookup_rate_in_force(deposits, "transaction_timestamp", pieces if pieces is not None else rate_pieces(rates),
                                  how="inner")
    value = usd_amount(F.col("quantity"), nan_as_null(F.col("unit_price_chz")), F.col("usd_rate"))
    return priced.select("id", "user_id", "transaction_timestamp", "token_code", value.alias("usd_value")) \
        .where(F.col("usd_value") >= F.lit(threshold))


def raise_deposit_alerts(stream: DataFrame, rates: DataFrame, sink_dir: str, checkpoint_dir: str,
                         threshold: float = 10_000.0, available_now: bool = True,
                         pieces: DataFrame | None = None) -> StreamingQuery:
    """Append one alert per large deposit to a Parquet table, exactly once; `pieces` as in `deposit_alerts`."""
    w = (deposit_alerts(stream, rates, threshold, pieces).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint_dir).option("path", sink_dir))
    return _run(stream.sparkSession, w, available_now)


def token_balance_updates(stream: DataFrame) -> DataFrame:
    """Running net balance per (user_id, token_code) of distinct counted rows."""
    counted = stream.where(F.col("user_id").isNotNull() & F.col("token_code").isNotNull()
                           & F.col("transaction_type").isin(*LEDGER_TYPES))
    return distinct_ledger(counted).groupBy("user_id", "token_code").agg(
        F.sum(signed_quantity(F.col("transaction_type"), F.col("quantity"))).cast("long").alias("balance"))


def hourly_volume_updates(stream: DataFrame) -> DataFrame:
    """Trades and traded quantity per hour window and token, late rows included."""
    trades = stream.where(F.col("transaction_type").isin(*TRADE_TYPES)
                          & F.col("transaction_timestamp").isNotNull() & F.col("token_code").isNotNull())
    w = F.window("transaction_timestamp", "1 hour")
    return distinct_ledger(trades).groupBy(w.alias("w"), "token_code").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("quantity").cast("long").alias("traded_quantity")) \
        .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "token_code", "trades",
                "traded_quantity")


def first_activity_updates(stream: DataFrame) -> DataFrame:
    """Earliest timestamp per user; a late earlier row replaces it."""
    rows = stream.where(F.col("user_id").isNotNull() & F.col("transaction_timestamp").isNotNull())
    return rows.groupBy("user_id").agg(F.min("transaction_timestamp").alias("first_transaction_timestamp"))


def write_changes(updates: DataFrame, changes_dir: str, checkpoint_dir: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append the rows each micro-batch changed, tagged with the batch id, to a change log."""
    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(changes_dir)

    w = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
         .foreachBatch(append))
    return _run(updates.sparkSession, w, available_now)


def current_values(spark: SparkSession, changes_dir: str, keys: list[str]) -> DataFrame:
    """The latest row of every key in a change log."""
    log = spark.read.parquet(changes_dir)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    return top_per_group(log, keys, [F.col("batch_id")], values, pick="max")
