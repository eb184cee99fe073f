"""Versions of the user dimension, repaired rates and month-end holdings on small tables made up for the tests."""

import datetime as dt

import pytest
from fanmart.plans.pricing import month_end_holdings, repaired_rate_intervals
from fanmart.plans.reports import daily_volume_restatements, trader_retention
from fanmart.sources.schemas import DIM_CONVERSION_RATE, FACT_TRANSACTION, LEDGER_ARRIVAL
from tests import golden
from tests.golden import ts

DAYS = [dt.date(2024, month, 1) for month in range(1, 7)]


def test_repaired_rates_have_one_rate_at_any_time(spark):
    h = lambda hours: ts("2024-01-01") + dt.timedelta(hours=hours)
    rates = [
        (1, "CHZ", h(0), h(10), 0.1), (2, "CHZ", h(2), h(4), 0.2),  # interrupts the first, which returns
        (3, "CHZ", h(12), h(14), 0.3), (4, "CHZ", h(12), h(13), 0.4),  # the greater key first; a gap before and after
        (5, "CHZ", h(20), None, 0.5), (6, "CHZ", h(24), h(30), 0.6), (7, "CHZ", h(5), h(5), 0.7), (8, "CHZ", h(7), h(6), 0.8),
        (9, "CHZ", None, h(9), 0.9), (10, "CHZ", h(8), h(9), None), (11, "CHZ", h(8), h(9), float("nan")), (12, None, h(1), h(2), 1.0),
        (13, "", h(1), h(2), 1.0), (14, "chz", h(1), None, 1.5), (15, "CHZ", h(24), h(30), 0.6)]
    table = spark.createDataFrame(rates, DIM_CONVERSION_RATE)
    repaired = repaired_rate_intervals(table)
    assert sorted(map(tuple, repaired.collect())) == [
        ("CHZ", h(0), h(2), 1, 0.1), ("CHZ", h(2), h(4), 2, 0.2), ("CHZ", h(4), h(12), 1, 0.1), ("CHZ", h(12), h(13), 4, 0.4),
        ("CHZ", h(13), h(20), 3, 0.3), ("CHZ", h(20), h(24), 5, 0.5), ("CHZ", h(24), None, 15, 0.6), ("chz", h(1), None, 14, 1.5)]
    again = repaired_rate_intervals(repaired.withColumnRenamed("rate_primary_key", "primary_key"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, repaired.collect()))
    assert repaired_rate_intervals(table.limit(0)).count() == 0


def test_holdings_carry_through_empty_months(spark):
    ledger = [("a", ts("2024-01-05"), 1, "D", "BAR", 10, 2.0), ("b", ts("2024-01-31 23:59:59"), 2, "B", "BAR", 5, float("nan")),
              ("c", ts("2024-04-01"), 1, "W", "BAR", 12, 0.0), ("d", ts("2024-04-02"), 3, "S", "PSG", 1, 3.0),
              ("e", ts("2024-05-02"), 3, "D", "PSG", None, 4.0), ("f", None, 1, "D", "BAR", 99, 1.0)]
    rates = [(1, "CHZ", ts("2024-02-01"), ts("2024-02-01"), 0.5), (2, "CHZ", ts("2024-05-01"), ts("2024-07-01"), 0.25)]
    got = month_end_holdings(spark.createDataFrame(ledger + ledger[:2], FACT_TRANSACTION), spark.createDataFrame(rates, DIM_CONVERSION_RATE))
    assert sorted(map(tuple, got.collect())) == [
        (DAYS[0], "BAR", 2, 15, 2.0, 15.0), (DAYS[1], "BAR", 2, 15, 2.0, None), (DAYS[2], "BAR", 2, 15, 2.0, None),
        (DAYS[3], "BAR", 1, 5, 2.0, 2.5), (DAYS[3], "PSG", 0, 0, 3.0, 0.0), (DAYS[4], "BAR", 1, 5, 2.0, 2.5), (DAYS[4], "PSG", 0, 0, 4.0, 0.0)]


def test_restated_days_follow_first_arrivals(spark):
    ledger = [("a", ts("2024-01-05 10:00:00"), 1, "B", "BAR", 10, 2.0), ("b", ts("2024-01-05 23:00:00"), 2, "S", "BAR", 5, 1.0),
              ("c", ts("2024-01-05 11:00:00"), 1, "B", "BAR", None, 1.0), ("d", ts("2024-01-06"), 1, "B", "BAR", 7, 1.0),
              ("e", ts("2024-01-07"), 1, "D", "CHZ", 7, 1.0)]
    arrivals = [(1, "a", ts("2024-01-08")), (2, "a", ts("2024-01-05 10:01:00")), (3, "b", ts("2024-01-06")), (4, "b", None),
                (5, "c", ts("2024-01-06 00:01:00")), (6, "zz", ts("2024-01-09")), (7, "d", None)]
    got = daily_volume_restatements(spark.createDataFrame(ledger + ledger[:1], FACT_TRANSACTION),
                                    spark.createDataFrame(arrivals, LEDGER_ARRIVAL))
    assert sorted(map(tuple, got.collect())) == [(dt.date(2024, 1, 5), 3, 15, 2, 15, ts("2024-01-06 00:01:00")),
                                                 (dt.date(2024, 1, 6), 1, 7, 0, 0, None)]


def test_retention_grid_is_full_and_adds_up(spark, sf001):
    from fanmart import jobs

    grid = trader_retention(spark.createDataFrame(golden.LEDGER, FACT_TRANSACTION)).collect()
    assert sorted(map(tuple, grid)) == [(DAYS[0], 0, 2, 2), (DAYS[0], 1, 2, 0), (DAYS[1], 0, 1, 1)]
    retention = jobs.trader_retention(spark, sf001)
    assert retention.where("months_since = 0 AND active_traders <> cohort_size").count() == 0
    per_month = retention.groupBy("cohort_month", "months_since").count().where("count > 1")
    assert per_month.count() == 0
    summed = retention.selectExpr("CAST(add_months(cohort_month, months_since) AS DATE) AS month", "active_traders").groupBy("month").sum()
    active = {r["month"]: r["active_traders"] for r in jobs.monthly_active_traders(spark, sf001).collect()}
    assert {r[0]: r[1] for r in summed.collect() if r[1]} == active
