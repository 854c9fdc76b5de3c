"""Laws of the incremental loads: batch by batch equals all batches at once; versions
stay consistent; replays change nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimforge.plans import facts as fx
from dimforge.plans import runner
from dimforge.plans.queries import warehouse


def same_rows(a, b):
    cols = a.columns
    left = sorted((tuple(r) for r in a.select(*cols).collect()), key=repr)
    right = sorted((tuple(r) for r in b.select(*cols).collect()), key=repr)
    assert left == right


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    w = warehouse(spark, data_dir)
    runner.run_batches(w, (1, 2, 3))
    return w


def test_cash_balances_one_by_one_equal_all_at_once(wh):
    all_cash = wh.source("cash_transaction")
    same_rows(wh.table("fact_cash_balances", 3), fx.build_fact_cash_balances(all_cash, wh.table("dim_account", 3)))


def test_watches_one_by_one_equal_all_at_once(wh):
    same_rows(wh.table("fact_watches", 3), fx.build_fact_watches(wh.source("watch_history")))


def test_late_watch_events_one_by_one_equal_all_at_once(spark, tmp_path):
    """Events made up for the test, all of which reach the warehouse after later ones of their watch."""
    from dimforge.plans.warehouse import Warehouse, register_tables

    def event(customer, day, action, batch):
        return (customer, "AAA", dt.datetime(2016, 5, day) if day else None, action, batch, None if batch == 1 else day)

    events = [
        event(1, 1, "ACTV", 1), event(1, 5, "CNCL", 1), event(1, 3, "CNCL", 2),  # removed earlier than known
        event(2, 4, "ACTV", 1), event(2, 2, "ACTV", 2), event(2, 6, "CNCL", 3),  # placed earlier than known
        event(3, 1, "ACTV", 1), event(3, 5, "ACTV", 1), event(3, 3, "CNCL", 2),  # removed between placements
        event(4, 1, "ACTV", 1), event(4, 2, "CNCL", 2), event(4, 2, "ACTV", 3),  # at the time of a removal
        event(5, 1, "ACTV", 1), event(5, 9, "CNCL", 1), event(5, 3, "CNCL", 2), event(5, 2, "CNCL", 3),  # twice
        event(6, 4, "ACTV", 1), event(6, 6, "CNCL", 1), event(6, None, "ACTV", 3),  # without a time
        event(7, 1, "ACTV", 1), event(7, 2, "CNCL", 1), event(7, 20, "ACTV", 2),  # in order
    ]
    feed = spark.createDataFrame(events, "w_c_id long, w_s_symb string, w_dts timestamp, w_action string, "
                                         "batch_id int, cdc_dsn long")
    feed.write.parquet(str(tmp_path / "watch_history.parquet"))
    wh = Warehouse(spark, str(tmp_path))
    for batch in (1, 2, 3):
        once = fx.build_fact_watches(feed.where(F.col("batch_id") <= batch))
        same_rows(wh.table("fact_watches", batch), once)
        register_tables(wh, "late_watches", batch, ["fact_watches"])
        same_rows(spark.table("late_watches.fact_watches"), once)
    assert {r.customer_id for r in wh.part("restated_watches", 2).collect()} == {1, 2, 3, 5}


def test_market_history_one_by_one_equal_all_at_once(wh):
    once = fx.build_fact_market_history(wh.source("daily_market"), wh.table("dim_security"), wh.table("financial"))
    same_rows(wh.table("fact_market_history", 3), once)


def test_market_batches_write_recent_months_only(wh):
    months = {b: wh.months_written("fact_market_history", b) for b in (1, 2, 3)}
    assert len(months[1]) > 30
    for b in (2, 3):
        first = wh.source("daily_market").where(F.col("batch_id") == b).agg(F.min("dm_date")).first()[0]
        assert months[b] and min(months[b]) == first.year * 100 + first.month


def test_calendar_filter_prunes_months_of_facts(wh):
    days = wh.table("dim_date", 3).where("calendar_qtr_id = 20153")
    for name, date in (("fact_cash_balances", "balance_date"), ("fact_market_history", "dm_date")):
        found = wh.with_days(name, date, 3, days)
        assert "dynamicpruning" in found._jdf.queryExecution().executedPlan().toString()
        expected = wh.table(name, 3).where(f"{date} >= '2015-07-01' and {date} < '2015-10-01'")
        assert found.count() == expected.count() > 0
    assert wh.with_days("fact_watches", "date_placed", 3).count() == wh.table("fact_watches", 3).count()


def test_cleanup_leaves_current_tables_and_readers_alone(spark, small_dir, monkeypatch):
    from dimforge.plans import storage
    from dimforge.plans.cleanup import remove_superseded
    from dimforge.plans.warehouse import Warehouse

    made = Warehouse(spark, small_dir)
    staged = set(storage._STAGED)
    runner.run_batches(made, (1, 2, 3))
    assert storage._STAGED <= staged  # nothing staged for a load is left behind
    names = runner.INCREMENTAL_ORDER
    before = {(n, b): made.table(n, b).collect() for n in names for b in (2, 3)}

    def unchanged(batch):
        again = Warehouse(spark, small_dir, root=made.root)
        return all(sorted(again.table(n, batch).collect(), key=repr) == sorted(before[n, batch], key=repr) for n in names)

    first = remove_superseded(made, names, 3, in_use=[2]).collect()
    assert first and {r.batch_id for r in first} == {1} and unchanged(2) and unchanged(3)
    second = remove_superseded(made, names, 3).collect()
    assert {r.batch_id for r in second} == {2} and unchanged(3)
    other = Warehouse(spark, small_dir, root=made.root)
    monkeypatch.setattr(storage, "_PUBLISHED", set())  # as in another process, which made none of the versions
    assert remove_superseded(other, names, 3).isEmpty()


def test_no_integrity_violations_after_each_batch(wh):
    for b in (1, 2, 3):
        bad = runner.batch_checks(wh, b).where(F.col("violations") > 0).collect()
        assert bad == [], bad


def test_counts_never_fall(wh):
    assert runner.table_counts(wh).where("count_fell").count() == 0


def test_replay_changes_nothing(spark, wh):
    from dimforge.plans.warehouse import Warehouse

    again = Warehouse(spark, wh.source_dir, root=wh.root)
    assert [runner.run_batch(again, b) for b in (1, 2, 3)] == ["skipped"] * 3
    same_rows(again.table("dim_customer", 3), wh.table("dim_customer", 3))


def test_out_of_order_batch_is_refused(spark, small_dir):
    from dimforge.plans.warehouse import Warehouse

    with pytest.raises(runner.BatchOrderError):
        runner.run_batch(Warehouse(spark, small_dir), 2)


def test_surrogate_keys_dense_and_stable(wh):
    keys = wh.table("dim_customer", 3).select("customer_id", "effective_date", "sk_customer_id", "batch_id")
    rows = keys.collect()
    assert sorted(r.sk_customer_id for r in rows) == list(range(1, len(rows) + 1))
    first = {(r.customer_id, r.effective_date): r.sk_customer_id for r in wh.table("dim_customer", 1).collect()}
    assert all(first[(r.customer_id, r.effective_date)] == r.sk_customer_id for r in rows
               if (r.customer_id, r.effective_date) in first)
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r.batch_id, []).append(r)
    assert max(r.sk_customer_id for r in by_batch[1]) < min(r.sk_customer_id for r in by_batch[2])


def test_quarantined_trades_stay_out_when_asked(spark, data_root_dir):
    import os

    from dimforge.plans.warehouse import Warehouse

    odd = os.path.join(data_root_dir, "odd")
    strict = Warehouse(spark, odd, quarantine_trades=True)
    bad = strict.table("trade_quarantine").where("batch_id = 1").select("t_id").distinct()
    assert bad.count() > 0
    loaded = strict.table("dim_trade").select(F.col("trade_id").alias("t_id"))
    assert loaded.join(bad, "t_id").count() == 0
    valid = strict.table("trade_valid", 3)
    assert valid.count() + strict.table("trade_quarantine", 3).count() == strict.source("trade_feed").count()
    lenient = Warehouse(spark, odd)
    assert lenient.table("dim_trade").count() == loaded.count() + bad.count()
