"""Results without reference SQL, checked against brute force, error bounds or held-out data."""

from __future__ import annotations

import math
import os
import random
import re

from pyspark.sql import functions as F

from dimforge.plans import queries as q
from dimforge.sources.tables import read_source


def test_household_groups_match_union_find(spark, data_dir):
    new = q.new_customer_actions(spark, data_dir).collect()
    ids = sorted({r.c_id for r in new if r.c_id is not None})
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def link(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    groups = {}
    for r in new:
        if r.c_id is None:
            continue
        a1 = (r.c_adline1 or "").strip().upper()
        z = (r.c_zipcode or "").strip().upper()
        if a1 and z:
            groups.setdefault(("a", a1, z), []).append(r.c_id)
        digits = re.sub(r"[^0-9]", "", (r.phone1_ctry or "") + (r.phone1_area or "") + (r.phone1_local or ""))
        if len(digits) >= 7:
            groups.setdefault(("p", digits), []).append(r.c_id)
    for members in groups.values():
        for m in members[1:]:
            link(members[0], m)
    comp = {}
    for i in ids:
        comp.setdefault(find(i), []).append(i)
    expected = {i: (min(m), len(m)) for m in comp.values() for i in m}
    got = {r.c_id: (r.household_id, r.size) for r in q.customer_household_groups(spark, data_dir).collect()}
    assert got == expected


def test_hierarchy_levels_match_walk(spark, data_root_dir):
    for folder in ("sf0.01", "odd"):
        d = os.path.join(data_root_dir, folder)
        hr = {r.employee_id: r.manager_id for r in read_source(spark, d, "hr_employee").collect()}
        expected = {}
        for e in hr:
            seen, cur, steps = {e}, e, 0
            while hr.get(cur) is not None and hr[cur] in hr:
                cur = hr[cur]
                steps += 1
                if cur in seen:
                    break
                seen.add(cur)
            else:
                expected[e] = (steps, cur, False)
                continue
            expected[e] = (None, None, True)
        got = {r.employee_id: (r.level, r.top_id, r.in_cycle) for r in q.broker_hierarchy_levels(spark, d).collect()}
        assert got == expected


def test_distinct_estimates_within_bounds(spark, data_root_dir):
    d = os.path.join(data_root_dir, "sf0.1")
    exact = {r.t_s_symb: r.n for r in read_source(spark, d, "trade_feed").groupBy("t_s_symb")
             .agg(F.countDistinct("t_ca_id").alias("n")).collect()}
    est = {r.symbol: r.accounts_est for r in q.approx_distinct_accounts_per_symbol(spark, d).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[s] - n) / n for s, n in exact.items()]
    assert all(est[s] == n for s, n in exact.items() if n <= 100)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_within_rank_bounds(spark, data_root_dir):
    d = os.path.join(data_root_dir, "sf0.1")
    cash = read_source(spark, d, "cash_transaction").dropDuplicates()
    amounts = {}
    for r in cash.select("batch_id", "ct_amt").collect():
        if r.ct_amt is not None:
            amounts.setdefault(r.batch_id, []).append(r.ct_amt)
    for r in q.approx_cash_amount_quantiles(spark, d).collect():
        vals = sorted(amounts[r.batch_id])
        n = len(vals)
        lo = sum(v < r.amount for v in vals)
        hi = sum(v <= r.amount for v in vals)
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.batch_id, r.q)


def test_cancellation_model_beats_type_baseline(spark, data_root_dir):
    d = os.path.join(data_root_dir, "sf0.1")
    wh = q.warehouse(spark, d)
    scores = q.trade_cancellation_model(spark, d)
    final = wh.table("dim_trade", 3).where(F.col("status").isin("Completed", "Canceled"))
    rows = scores.join(final.select("trade_id", "status", "type"), "trade_id").collect()
    train = wh.table("dim_trade", 1).where(F.col("status").isin("Completed", "Canceled"))
    rate = {r.type: r.r for r in train.groupBy("type").agg(
        F.avg((F.col("status") == "Canceled").cast("double")).alias("r")).collect()}
    eps = 1e-12

    def logloss(pairs):
        return -sum(y * math.log(min(max(p, eps), 1 - eps)) + (1 - y) * math.log(min(max(1 - p, eps), 1 - eps))
                    for p, y in pairs) / len(pairs)
    ys = [1.0 if r.status == "Canceled" else 0.0 for r in rows]
    model = logloss([(r.p_cancel, y) for r, y in zip(rows, ys)])
    base = logloss([(rate.get(r.type, 0.0), y) for r, y in zip(rows, ys)])
    assert model <= base + 0.01
    pos = [r.p_cancel for r, y in zip(rows, ys) if y == 1.0]
    neg = [r.p_cancel for r, y in zip(rows, ys) if y == 0.0]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert auc >= 0.6
    assert all(0.0 <= r.p_cancel <= 1.0 for r in scores.collect())


def test_audit_reports_ok_and_scores_follow_the_formula(spark, data_dir):
    assert {r.result for r in q.audit_reconcile(spark, data_dir).collect()} == {"OK"}
    runs = q.run_metrics_collect(spark, data_dir).collect()
    assert {r.phase for r in runs} == {"historical", "incremental"}
    for s in q.load_throughput_score(spark, data_dir).collect():
        mine = [r for r in runs if r.run_id == s.run_id]
        hist = max(r.rows / r.seconds for r in mine if r.phase == "historical")
        inc = min(r.rows / max(r.seconds, 1800.0) for r in mine if r.phase == "incremental")
        assert s.score == math.floor(math.sqrt(hist * inc))


def test_completion_records_once_per_batch(spark, data_dir):
    from dimforge.plans import runner

    first = q.batch_completion_message(spark, data_dir).collect()
    assert sorted(r.batch_id for r in first) == [1, 2, 3]
    assert {(r.message_type, r.message_source, r.message_text) for r in first} == {
        ("PCR", "PCR", "Phase Complete Record")}
    runner.run_batches(q.warehouse(spark, data_dir), (1, 2, 3))  # a replay adds nothing
    assert q.batch_completion_message(spark, data_dir).count() == 3


def test_run_metrics_pivot_is_the_mean(spark, data_dir):
    runs = q.run_metrics_collect(spark, data_dir).collect()
    pivot = {r.scale: r for r in q.run_metrics_pivot(spark, data_dir).collect()}
    for scale, row in pivot.items():
        mine = [r for r in runs if r.scale == scale]
        assert abs(row["all"] - sum(r.seconds for r in mine) / len(mine)) < 1e-9
        inc = [r.seconds for r in mine if r.phase == "incremental"]
        assert abs(row["incremental"] - sum(inc) / len(inc)) < 1e-9


def test_prospect_model_ranks_all_who_are_not_customers(spark, data_root_dir):
    rows = q.prospect_conversion_model(spark, os.path.join(data_root_dir, "sf0.1")).collect()
    assert all((r["rank"] is None) == r.is_customer and 0 <= r.p_customer <= 1 for r in rows)
    ranked = sorted((r for r in rows if not r.is_customer), key=lambda r: (-r.p_customer, r.agency_id))
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))


def test_prospect_model_finds_a_pattern_in_prospects_it_has_not_seen(spark):
    """Prospects made up for the test, whose income tells most customers; a model never sees those it scores."""
    from dimforge.plans.models import PROSPECT_CATEGORICAL, PROSPECT_NUMERIC, prospect_conversion_scores

    rng = random.Random(6)
    rows = []
    for k in range(600):
        income = rng.randrange(10_000, 200_000)
        customer = rng.random() < (0.8 if income > 100_000 else 0.1)
        rows.append((f"A{k}", customer, *(rng.choice(["M", "F", None]) for _ in PROSPECT_CATEGORICAL), income,
                     *(rng.choice([None, rng.randrange(50)]) for _ in PROSPECT_NUMERIC[1:])))
    columns = [f"{c} string" for c in PROSPECT_CATEGORICAL] + [f"{c} long" for c in PROSPECT_NUMERIC]
    prospects = spark.createDataFrame(rows, "agency_id string, is_customer boolean, " + ", ".join(columns))
    scores = prospect_conversion_scores(prospects).collect()
    pos, neg = ([r.p_customer for r in scores if r.is_customer == c] for c in (True, False))
    assert sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg)) > 0.75
