"""Operators on small hand-built rows, checked against brute-force Python."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F
from dimforge.operators.graph import chain_ends, connected_components
from dimforge.operators.pairing import open_close_periods
from dimforge.operators.quality import split_by_rules
from dimforge.operators.rows import latest_per_key, spread
from dimforge.operators.windows import rolling_extremes, trailing_sum
from dimforge.plans.audit import expected_totals
from dimforge.plans.facts import build_fact_watches, daily_cash
from dimforge.plans.marts import latest_trades
from dimforge.plans.reports import lower_median

D0 = dt.date(2020, 1, 1)


def day(n: int) -> dt.date:
    return D0 + dt.timedelta(days=n)


def test_latest_per_key_nulls_lowest(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, 5, "b"), (1, 3, "c"), (2, None, "d"), (2, None, "e")],
                               "k int, o int, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["o"]).collect()}
    assert got == {1: "b", 2: "e"}  # remaining ties go to the greatest row


def test_rolling_extremes_example(spark):
    df = spark.createDataFrame([("S", day(0), 9, 5), ("S", day(10), 9, 4), ("S", day(364), 1, 4),
                                ("S", day(365), 1, 6), ("T", day(1), 100, 0)],
                               "s string, d date, hi int, lo int")
    out = {r.d: (r.high, r.high_date, r.low, r.low_date)
           for r in rolling_extremes(df, ["s"], "d", "hi", "lo").where("s = 'S'").collect()}
    assert [out[day(n)][1] for n in (0, 10, 364, 365)] == [day(0), day(0), day(0), day(10)]
    assert out[day(365)] == (9, day(10), 4, day(10))


def test_rolling_extremes_of_wanted_rows_count_the_others(spark):
    df = spark.createDataFrame([("S", day(n), n % 97, n % 89) for n in range(0, 800, 3)], "s string, d date, hi int, lo int")
    late = F.col("d") >= F.lit(day(700))
    some = rolling_extremes(df, ["s"], "d", "hi", "lo", wanted=late)
    assert sorted(some.collect()) == sorted(rolling_extremes(df, ["s"], "d", "hi", "lo").where(late).collect())


def test_expected_totals_read_each_feed_once(spark):
    at = dt.datetime(2020, 1, 1, 9)
    feeds = {
        "trade_feed": spark.createDataFrame([(1, 1), (1, 2), (2, 2), (3, 3)], "t_id int, batch_id int"),
        "prospect": spark.createDataFrame([("A ", 1), ("A", 2), ("B", 3)], "agency_id string, batch_id int"),
        "cash_transaction": spark.createDataFrame(
            [(7, at, 5, 1), (7, at, 5, 1), (7, at, 5, 2), (8, at, None, 2), (8, at, 4, 3)],
            "ct_ca_id int, ct_dts timestamp_ntz, ct_amt int, batch_id int"),
        "hr_employee": spark.createDataFrame([(314,), (1,)], "employee_job_code int"),
        "customer_cdc": spark.createDataFrame([(1, 2), (1, 2), (1, 3)], "c_id int, batch_id int"),
        "account_cdc": spark.createDataFrame([(1, 3), (2, 3)], "ca_id int, batch_id int"),
    }
    read = []
    totals = expected_totals(lambda name: (read.append(name), feeds[name])[1], (1, 2, 3))
    got = {}
    for r in totals.collect():
        got.setdefault((r.dataset, r.attribute), {})[r.batch_id] = int(r.value)
    assert got == {
        ("DimTrade", "trades"): {1: 1, 2: 2, 3: 3}, ("Prospect", "agencies"): {1: 1, 2: 1, 3: 2},
        ("FactCashBalances", "account_days"): {1: 1, 2: 2, 3: 2}, ("FactCashBalances", "total_cash"): {1: 5, 2: 10, 3: 14},
        ("DimBroker", "brokers"): {1: 1}, ("DimCustomer", "versions_added"): {2: 1, 3: 1},
        ("DimAccount", "versions_added"): {2: 0, 3: 2}}
    assert sorted(read) == sorted(feeds)


def test_trailing_sum_example(spark):
    df = spark.createDataFrame([(1, i, float(i)) for i in range(1, 6)] + [(1, 6, None)], "k int, q int, v double")
    out = trailing_sum(df, ["k"], ["q"], "v", out="t", count_out="n").orderBy("q").collect()
    assert [r.t for r in out] == [1, 3, 6, 10, 14, 12]
    assert [r.n for r in out] == [1, 2, 3, 4, 4, 4]


def test_open_close_periods_odd_sequences(spark):
    def t(m):
        return dt.datetime(2020, 1, 1, 0, m)

    rows = [("c", t(1), "CNCL"),  # stray removal
            ("c", t(2), "ACTV"), ("c", t(3), "ACTV"),  # second placement ignored while open
            ("c", t(4), "CNCL"), ("c", t(5), "CNCL"),
            ("c", t(6), "ACTV"), ("c", t(6), "CNCL"),  # same time: placement first
            ("c", t(7), "ACTV")]
    df = spark.createDataFrame(rows, "k string, ts timestamp, a string")
    out = sorted((r.ts, r.close_ts) for r in open_close_periods(df, ["k"], "ts", "a", "ACTV", "CNCL").collect())
    assert out == [(t(2), t(4)), (t(6), t(6)), (t(7), None)]


def test_chain_ends_with_cycle_and_dangling_manager(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99),  # 99 is not an employee
            (6, 7), (7, 6), (8, 6)]                       # a cycle and a chain leading into it
    df = spark.createDataFrame(rows, "e bigint, m bigint")
    got = {r.e: (r.level, r.top, r.in_cycle) for r in chain_ends(df, "e", "m").collect()}
    assert got[1] == (0, 1, False) and got[4] == (3, 1, False) and got[5] == (0, 5, False)
    assert got[6] == (None, None, True) and got[8] == (None, None, True)


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    n = 60
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(45)]
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for v in range(n):
        comp.setdefault(find(v), []).append(v)
    expected = {v: min(members) for members in comp.values() for v in members}
    vs = spark.createDataFrame([(v,) for v in range(n)], "id bigint")
    es = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.id: r.component for r in connected_components(vs, es).collect()}
    assert got == expected


def test_lower_median(spark):
    df = spark.createDataFrame([("a", 4), ("a", 1), ("a", 3), ("a", 2), ("b", 5), ("b", 5), ("b", 1)],
                               "g string, v int")
    got = {r.g: r.m for r in lower_median(df, ["g"], "v", "m").collect()}
    assert got == {"a": 2, "b": 5}


def test_split_by_rules(spark):
    df = spark.createDataFrame([(1, 5), (2, -1), (None, -1)], "a int, b int")
    rules = [("a_missing", F.col("a").isNull()), ("b_negative", F.col("b") < 0)]
    ok, bad = split_by_rules(df, rules)
    assert [r.a for r in ok.collect()] == [1]
    assert sorted((r.a or 0, r.reasons) for r in bad.collect()) == [(0, "a_missing,b_negative"), (2, "b_negative")]


def test_rolling_extremes_match_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for key in ("A", "B"):
        for n in sorted(rng.sample(range(0, 1500), 400)):
            rows.append((key, day(n), rng.randrange(10), rng.randrange(10)))  # few values: many ties
    df = spark.createDataFrame(rows, "s string, d date, hi int, lo int")
    got = {(r.s, r.d): (r.high, r.high_date, r.low, r.low_date)
           for r in rolling_extremes(df, ["s"], "d", "hi", "lo").collect()}
    for s, d, _, _ in rows:
        win = [(dd, h, lo) for ss, dd, h, lo in rows if ss == s and d - dt.timedelta(days=364) <= dd <= d]
        hi = max(h for _, h, _ in win)
        lo = min(v for _, _, v in win)
        expected = (hi, min(dd for dd, h, _ in win if h == hi), lo, min(dd for dd, _, v in win if v == lo))
        assert got[(s, d)] == expected


def test_long_chain_is_one_component(spark):
    names = list(range(5000))
    random.Random(3).shuffle(names)
    edges = spark.createDataFrame(list(zip(names, names[1:])), "src long, dst long")
    vertices = spark.range(5001)
    got = {r.id: r.component for r in connected_components(vertices, edges).collect()}
    assert got == {k: 0 if k < 5000 else 5000 for k in range(5001)}


def _moves(df):
    """How often a query deals its rows anew over the partitions."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_rolling_extremes_moves_rows_of_dealt_keys_no_further(spark):
    prices = spark.createDataFrame([("A", day(0), 2.0, 1.0)], "s string, d date, hi double, lo double")
    assert _moves(rolling_extremes(spread(prices, "s"), ["s"], "d", "hi", "lo", days=364)) == 1


def test_daily_cash_moves_rows_once(spark):
    cash = spark.createDataFrame([(1, dt.datetime(2020, 1, 1, 10), 5, 1)],
                                 "ct_ca_id long, ct_dts timestamp, ct_amt long, batch_id int")
    days = daily_cash(cash.unionByName(cash))
    assert _moves(days) == 1
    assert [(r.account_id, r.net, r.transactions) for r in days.collect()] == [(1, 5, 1)]


def test_latest_per_key_carries_each_column_once(spark):
    rows = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 2, "c"), (None, 1, "d")], "k int, seq int, v string")
    latest = latest_per_key(rows, ["k"], ["seq"])
    line = next(x for x in latest._jdf.queryExecution().analyzed().toString().split("\n") if "Aggregate" in x)
    assert len(re.findall(r"\bseq#\d+", line)) == 1
    assert sorted(map(tuple, latest.collect()), key=str) == [(1, 2, "c"), (None, 1, "d")]


def _dealt(df):
    """How often a query deals rows over a fixed number of partitions, whatever their compressed size."""
    return df._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM")


def test_latest_trades_are_dealt_by_trade(spark):
    feed = spark.createDataFrame([(1, 1, 5, day(0), "TMB"), (1, 2, 1, day(1), "TMS"), (2, 1, 1, day(0), "TLB")],
                                 "t_id long, batch_id int, cdc_dsn long, t_dts date, t_tt_id string")
    created = spark.createDataFrame([(1, day(0))], "trade_id long, create_ts date")
    trades = latest_trades(feed, created)
    assert _dealt(trades) == 1
    assert sorted((r.t_id, r.t_tt_id, r.create_ts) for r in trades.collect()) == [(1, "TMS", day(0)), (2, "TLB", None)]


def test_watch_events_move_once(spark):
    events = spark.createDataFrame([(1, "A", dt.datetime(2020, 1, 1), "ACTV", 1, None), (1, "A", dt.datetime(2020, 1, 3), "CNCL", 1, None)],
                                   "w_c_id long, w_s_symb string, w_dts timestamp, w_action string, batch_id int, cdc_dsn long")
    watches = build_fact_watches(events.unionByName(events))
    assert _moves(watches) == 1
    assert [(r.customer_id, r.date_removed) for r in watches.collect()] == [(1, dt.date(2020, 1, 3))]
