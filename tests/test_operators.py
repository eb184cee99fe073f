"""Operators checked against brute-force Python versions on small, odd inputs."""

import datetime as dt
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fanmart.functions.expressions import elapsed_days, level_as_int, round_money, start_of_day
from fanmart.operators.graph import components_of_links, connected_components
from fanmart.operators.intervals import Blocks, containment_join
from fanmart.operators.relational import running_total, sequence_numbers, top_per_group
from fanmart.plans.pricing import lookup_rate_in_force, rate_pieces
from fanmart.session import fresh_dir

T0 = dt.datetime(2024, 1, 1)


def h(hours: float):
    return T0 + dt.timedelta(hours=hours)


def test_sequence_numbers_follow_the_whole_order(spark):
    rnd = random.Random(7)
    rows = [(f"id{i:04d}", None if i % 17 == 0 else h(rnd.randint(0, 50))) for i in range(400)]
    df = spark.createDataFrame(rows, "id string, ts timestamp_ntz")
    out = sequence_numbers(df.repartition(7), [F.col("ts").asc_nulls_last(), F.col("id").asc()], "seq")
    assert out.columns == ["id", "ts", "seq"]
    got = {r["id"]: r["seq"] for r in out.collect()}
    order = sorted(rows, key=lambda r: (r[1] is None, r[1] or T0, r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(order)}


def test_rows_without_a_leading_key_are_numbered_by_many_tasks(spark, tmp_path):
    df = spark.range(80_000).select(F.when(F.col("id") % 2 == 0, F.col("id")).alias("k"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = sequence_numbers(df, [F.col("k").asc_nulls_last(), F.col("id").asc()], "seq", str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sizes = [r["count"] for r in spark.read.parquet(f"{tmp_path}/ordered").groupBy(F.shiftright("_place", 33)).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 20_000
    assert out.where("seq <> CASE WHEN k IS NULL THEN 40000 + (id + 1) / 2 ELSE id / 2 + 1 END").count() == 0


def test_running_total_across_chunks(spark):
    rnd = random.Random(3)
    rows = [(f"id{i:04d}", rnd.choice([1, 2]), rnd.choice(["A", "B"]), h(rnd.randint(0, 100) / 4), rnd.randint(-5, 9))
            for i in range(300)]
    df = spark.createDataFrame(rows, "id string, u long, tok string, ts timestamp_ntz, v long")
    out = running_total(df, ["u", "tok"], F.date_format("ts", "yyyy-MM-dd HH"), [F.col("ts"), F.col("id")],
                        F.col("v"), "run")
    got = {r["id"]: r["run"] for r in out.collect()}
    expected, acc = {}, {}
    for r in sorted(rows, key=lambda r: (r[3], r[0])):
        acc[(r[1], r[2])] = acc.get((r[1], r[2]), 0) + r[4]
        expected[r[0]] = acc[(r[1], r[2])]
    assert got == expected


def test_containment_join_matches_nested_loop(spark):
    intervals = [(1, h(0), h(4)), (2, h(4), h(8)), (3, h(6), h(30)), (4, h(10), h(9)), (5, None, h(3)),
                 (6, h(40), None), (7, h(50), h(50))]
    points = [(i, None if i == 0 else h(i * 1.5)) for i in range(40)]
    iv = spark.createDataFrame(intervals, "k long, s timestamp_ntz, e timestamp_ntz")
    pt = spark.createDataFrame(points, "p long, t timestamp_ntz")
    # three more take longer blocks: months, years, and no practical end
    longer = intervals + [(8, h(-900), h(5)), (9, h(-90_000), h(20)), (10, h(9), dt.datetime(9999, 12, 31))]
    for forced, rows in ((True, intervals), (False, intervals), (None, longer)):
        iv = spark.createDataFrame(rows, "k long, s timestamp_ntz, e timestamp_ntz")
        expected = sorted((p, k) for p, t in points for k, s, e in rows
                          if t is not None and s is not None and e is not None and s <= t <= e)
        got = sorted((r["p"], r["k"]) for r in containment_join(pt, "t", iv, "s", "e", broadcast=forced).collect())
        assert got == expected
        kept = containment_join(pt, "t", iv, "s", "e", "left", forced).collect()
        alone = {p for p, _ in points} - {p for p, _ in expected}
        assert sorted((r["p"], r["k"]) for r in kept if r["k"]) == expected
        assert sorted(r["p"] for r in kept if r["k"] is None) == sorted(alone)


def test_an_interval_without_practical_end_takes_few_rows(spark):
    iv = spark.createDataFrame([(h(0), dt.datetime(9999, 12, 31)), (h(0), h(3)), (h(20), h(30))], "s timestamp_ntz, e timestamp_ntz")
    assert sum(t.count() for t in Blocks.of(iv, "s", "e").tables.values()) <= 17 + 1 + 2


def test_rate_in_force_pieces_match_definition(spark):
    rates = [(1, "CHZ", h(0), h(4), 0.1), (2, "CHZ", h(4), h(8), 0.2), (3, "CHZ", h(2), h(6), 0.3),
             (4, "CHZ", h(12), h(10), 0.4), (5, "CHZ", h(20), None, 0.5), (6, "ARV", h(0), h(30), 9.0),
             (7, "CHZ", h(9), h(11), None), (8, "CHZ", h(9), h(11), float("nan")), (9, "CHZ", h(14), h(16), 0.9),
             (10, "CHZ", h(22), h(2000), 1.0)]
    r = spark.createDataFrame(rates, "primary_key long, token_code string, valid_from timestamp_ntz, "
                                     "valid_to timestamp_ntz, usd_rate double")
    points = [(i, h(i / 2)) for i in range(-2, 50)] + [(999, None)]
    p = spark.createDataFrame(points, "p long, t timestamp_ntz")
    got = {row["p"]: row["rate_primary_key"] for row in lookup_rate_in_force(p, "t", rate_pieces(r)).collect()}
    usable = [x for x in rates if x[1] == "CHZ" and x[4] is not None and x[4] == x[4]
              and x[2] is not None and x[3] is not None and x[2] <= x[3]]
    for pid, t in points:
        best = max((x for x in usable if t is not None and x[2] <= t <= x[3]), key=lambda x: (x[2], x[0]), default=None)
        assert got[pid] == (best[0] if best else None), (pid, t)


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    members = [(n, f"g{rnd.randint(0, 40)}") for n in range(120)] + [(n, f"h{n % 7}") for n in range(0, 30, 3)]
    members += [(500, None)]
    df = spark.createDataFrame(members, "node long, group string")
    got = {r["node"]: r["component"] for r in connected_components(df, fresh_dir(spark, "cc-test")).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    first = {}
    for n, g in members:
        if g is None:
            continue
        find(n)
        if g in first:
            a, b = find(n), find(first[g])
            parent[max(a, b)] = min(a, b)
        else:
            first[g] = n
    nodes = {n for n, g in members if g is not None}
    assert got == {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_a_long_chain_is_one_component_in_few_rounds(spark, tmp_path):
    chain = list(range(1000))
    random.Random(3).shuffle(chain)
    links = spark.createDataFrame(list(zip(chain, chain[1:])) + [(2000, 2001), (2001, 2001), (7, None)],
                                  "left long, right long")
    got = {r["node"]: r["component"] for r in components_of_links(links, str(tmp_path)).collect()}
    assert got == {**dict.fromkeys(range(1000), 0), 2000: 2000, 2001: 2000}
    assert len(list(tmp_path.glob("links-*"))) <= 14


def test_top_per_group_ignores_copies(spark):
    rows = [(1, 5, "a"), (1, 7, "b"), (1, 7, "b"), (2, None, "c"), (2, 1, "d")]
    df = spark.createDataFrame(rows, "g long, v long, p string")
    out = top_per_group(df, ["g"], [F.col("v").isNull(), F.col("v")], ["p"], pick="max")
    assert sorted((r["g"], r["p"]) for r in out.collect()) == [(1, "b"), (2, "c")]


@pytest.mark.parametrize("value, expected", [
    (0.43499999999999994, 0.44), (1.005, 1.01), (2.675, 2.68), (-0.125, -0.13), (None, None), (float("nan"), None),
    (12345.674999999999, 12345.68),
])
def test_round_money(spark, value, expected):
    got = spark.createDataFrame([(value,)], "x double").select(round_money(F.col("x")).alias("r")).collect()[0]["r"]
    assert got == expected


def test_elapsed_days_and_midnight(spark):
    rows = [(dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1)),
            (dt.datetime(2024, 1, 3, 12), dt.datetime(2024, 1, 2, 0)),
            (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 3, 0, 0, 0, 1))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    out = df.select(elapsed_days(F.col("a"), F.col("b")).alias("d"), start_of_day(F.col("b")).alias("m")).collect()
    assert [r["d"] for r in out] == [0, -1, 2]
    assert out[0]["m"] == dt.datetime(2024, 1, 2)


def test_level_as_int(spark):
    df = spark.createDataFrame([(" 2",), ("2 ",), ("10",), (None,)], "l string")
    assert [r[0] for r in df.select(level_as_int(F.col("l"))).collect()] == [2, 2, 10, None]
    bad = spark.createDataFrame([("2.0",)], "l string").select(level_as_int(F.col("l")))
    with pytest.raises(PySparkException):
        bad.collect()


def test_neighbour_and_fill_forward_across_chunks(spark):
    from fanmart.operators.relational import fill_forward, neighbour

    rnd = random.Random(9)
    rows = [(f"r{i:04d}", rnd.choice([1, 2]), h(rnd.randint(0, 200) / 3), None if rnd.random() < 0.6 else rnd.randint(0, 9))
            for i in range(300)]
    df = spark.createDataFrame(rows, "id string, g long, ts timestamp_ntz, v long")
    chunk = F.date_format("ts", "yyyy-MM-dd HH")
    order = [F.col("ts"), F.col("id")]
    nxt = {r["id"]: r["next_id"] for r in neighbour(df, ["g"], chunk, order, ["id"]).collect()}
    prv = {r["id"]: r["prev_id"] for r in neighbour(df, ["g"], chunk, order, ["id"], "previous", "prev_").collect()}
    fil = {r["id"]: r["filled_v"] for r in fill_forward(df, ["g"], chunk, order, ["v"]).collect()}
    for g in (1, 2):
        seq = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0]))
        last = None
        for i, r in enumerate(seq):
            assert nxt[r[0]] == (seq[i + 1][0] if i + 1 < len(seq) else None)
            assert prv[r[0]] == (seq[i - 1][0] if i else None)
            last = r[3] if r[3] is not None else last
            assert fil[r[0]] == last


def test_running_minimum_across_chunks(spark):
    rnd = random.Random(4)
    rows = [(f"r{i:04d}", 1, h(rnd.randint(0, 100) / 2), rnd.randint(-50, 50)) for i in range(200)]
    df = spark.createDataFrame(rows, "id string, g long, ts timestamp_ntz, v long")
    out = running_total(df, ["g"], F.date_format("ts", "yyyy-MM-dd HH"), [F.col("ts"), F.col("id")],
                        F.col("v"), "m", how="min")
    got = {r["id"]: r["m"] for r in out.collect()}
    cur = None
    for r in sorted(rows, key=lambda r: (r[2], r[0])):
        cur = r[3] if cur is None else min(cur, r[3])
        assert got[r[0]] == cur


def test_skew_safe_join_matches_plain_join(spark):
    from fanmart.operators.joins import skew_safe_join

    rnd = random.Random(2)
    big = [(f"b{i:04d}", 1 if i % 3 else rnd.randint(2, 30), rnd.randint(0, 50)) for i in range(600)]
    small = [(k, lo, lo + rnd.randint(0, 20)) for k in range(1, 31) for lo in (0, 25)]
    b = spark.createDataFrame(big, "id string, k long, v long")
    s = spark.createDataFrame(small + [(None, 0, 100)], "k long, lo long, hi long")
    for how in ("inner", "left"):
        j = skew_safe_join(b, s, "k", lambda x, y: (y["lo"] <= x["v"]) & (x["v"] <= y["hi"]), how=how,
                           salt_source="id", min_rows=50, buckets=8)
        def order(x):
            return x[0], x[1] is not None, x[1] or 0

        got = sorted(((r["id"], r["lo"]) for r in j.collect()), key=order)
        expected = []
        for i, k, v in big:
            m = [lo for kk, lo, hi in small if kk == k and lo <= v <= hi]
            expected += [(i, lo) for lo in m] or ([(i, None)] if how == "left" else [])
        assert got == sorted(expected, key=order)


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    from fanmart import jobs

    rows = {}
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            rows[tz] = (sorted(map(tuple, jobs.dormant_users(spark, sf001).collect())),
                        sorted(map(tuple, jobs.holdings_value_usd(spark, sf001).collect()), key=repr),
                        sorted(map(tuple, jobs.conversion_timing(spark, sf001).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert rows["UTC"] == rows["America/Los_Angeles"]
