"""Streaming jobs over landed files: restarts and re-sent ids give the batch result."""

import os

import pytest
from pyspark.sql import functions as F

from fanmart.plans.ledger import net_token_balances
from fanmart.plans.pricing import large_deposits
from fanmart.session import fresh_dir
from fanmart.sources.schemas import DIM_CONVERSION_RATE, FACT_TRANSACTION
from fanmart.streaming import ledger as streams
from tests import golden
from tests.support import assert_same_rows, spark_rows


def _land(spark, folder, rows, name):
    spark.createDataFrame(rows, FACT_TRANSACTION).coalesce(1).write.parquet(f"{folder}/{name}")


def test_balances_survive_restart_and_resends(spark):
    base = fresh_dir(spark, "stream-test")
    landing, changes, ckpt = f"{base}/landing", f"{base}/changes", f"{base}/ckpt"
    ledger = golden.LEDGER
    _land(spark, landing, ledger[:5], "a")
    _land(spark, landing, ledger[3:8], "b")          # re-sends t04 and t05
    streams.write_changes(streams.token_balance_updates(streams.read_ledger_stream(spark, landing, 1)),
                          changes, ckpt).awaitTermination()
    _land(spark, landing, ledger[7:] + ledger[:2], "c")   # late and re-sent rows after a restart
    streams.write_changes(streams.token_balance_updates(streams.read_ledger_stream(spark, landing, 1)),
                          changes, ckpt).awaitTermination()
    got = streams.current_values(spark, changes, ["user_id", "token_code"])
    expected = net_token_balances(spark.createDataFrame(ledger, FACT_TRANSACTION))
    assert_same_rows(spark_rows(got, ["user_id", "token_code", "balance"]), spark_rows(expected))


def test_dedupe_sink_and_alerts_are_exactly_once(spark):
    base = fresh_dir(spark, "stream-sink-test")
    landing = f"{base}/landing"
    rates = spark.createDataFrame(golden.RATES, DIM_CONVERSION_RATE)
    # made-up large deposit worth 0.5 * 30000 = 15000 USD
    big = ("t99", golden.ts("2024-01-15"), 1, "D", "CHZ", 30000, 1.0)
    _land(spark, landing, golden.LEDGER[:6] + [big], "a")
    for _ in range(2):
        streams.land_distinct_ledger(streams.read_ledger_stream(spark, landing), f"{base}/sink",
                                     f"{base}/ckpt").awaitTermination()
        streams.raise_deposit_alerts(streams.read_ledger_stream(spark, landing), rates, f"{base}/alerts",
                                     f"{base}/ackpt").awaitTermination()
        _land(spark, landing, golden.LEDGER + [big], f"again-{_}")
    sink = spark.read.parquet(f"{base}/sink")
    assert sink.count() == 13 and sink.select("id").distinct().count() == 13
    alerts = spark.read.parquet(f"{base}/alerts")
    assert [(r["id"], r["usd_value"]) for r in alerts.collect()] == [("t99", 15000.0)]
    batch = large_deposits(spark.createDataFrame(golden.LEDGER + [big], FACT_TRANSACTION), rates)
    assert_same_rows(spark_rows(alerts), spark_rows(batch, alerts.columns))


def test_first_activity_takes_late_earlier_rows(spark):
    base = fresh_dir(spark, "stream-first-test")
    landing = f"{base}/landing"
    _land(spark, landing, [r for r in golden.LEDGER if r[0] != "t01"], "a")
    streams.write_changes(streams.first_activity_updates(streams.read_ledger_stream(spark, landing)),
                          f"{base}/changes", f"{base}/ckpt").awaitTermination()
    _land(spark, landing, [golden.LEDGER[0]], "late")
    streams.write_changes(streams.first_activity_updates(streams.read_ledger_stream(spark, landing)),
                          f"{base}/changes", f"{base}/ckpt").awaitTermination()
    got = streams.current_values(spark, f"{base}/changes", ["user_id"]).where(F.col("user_id") == 1).first()
    assert got["first_transaction_timestamp"] == golden.ts("2024-01-02 01:00:00")


@pytest.mark.parametrize("job", [
    streams.hourly_volume_updates,
    streams.token_balance_updates,
    streams.distinct_ledger,
    streams.first_activity_updates,
])
def test_state_is_on_disk_in_as_many_partitions_as_cores_can_use(spark, tmp_path, job):
    _land(spark, f"{tmp_path}/landing", golden.LEDGER, "a")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        streams.write_changes(job(streams.read_ledger_stream(spark, f"{tmp_path}/landing")), f"{tmp_path}/changes",
                              f"{tmp_path}/ckpt").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    partitions = [p for p in os.listdir(tmp_path / "ckpt" / "state" / "0") if p.isdigit()]
    assert len(partitions) == 2 * spark.sparkContext.defaultParallelism < 60
    assert (tmp_path / "ckpt" / "state" / "0" / "0" / "1.zip").exists()
