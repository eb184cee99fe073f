"""Property tests: each example is a batch of generated values checked in one Spark job."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fanmart.functions.expressions import elapsed_days, round_money
from fanmart.operators.relational import sequence_numbers

FAST = settings(max_examples=8, deadline=None)


def _decimal_round(x: float) -> float:
    return float(Decimal(f"{x:.14e}").quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@FAST
@given(st.lists(st.one_of(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False),
                          st.integers(-10**6, 10**6).map(lambda n: n / 1000 + 0.005)), min_size=1, max_size=60))
def test_round_money_matches_decimal_rounding(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = [r[0] for r in df.select(round_money(F.col("x"))).collect()]
    assert got == [_decimal_round(float(v)) for v in values]


@FAST
@given(st.lists(st.tuples(st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 1, 1)),
                          st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 1, 1))),
                min_size=1, max_size=60))
def test_elapsed_days_truncate_toward_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(elapsed_days(F.col("a"), F.col("b"))).collect()]
    expected = []
    for a, b in pairs:
        micros = (b - a) // dt.timedelta(microseconds=1)
        expected.append(int(micros / 86_400_000_000) if abs(micros) < 2**52 else None)
    assert got == expected


@FAST
@given(st.lists(st.one_of(st.none(), st.integers(0, 40)), min_size=1, max_size=120), st.integers(1, 9))
def test_sequence_numbers_are_one_to_n_whatever_the_partitioning(spark, keys, parts):
    rows = [(f"r{i:04d}", k) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "id string, k long").repartition(parts)
    out = sequence_numbers(df, [F.col("k").asc_nulls_last(), F.col("id").asc()], "seq")
    got = {r["id"]: r["seq"] for r in out.collect()}
    order = sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(order)}
