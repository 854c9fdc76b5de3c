"""Named results over a folder of source feeds: one ``(spark, source_dir)`` function each.

The functions share one :class:`Warehouse` per session and source folder, so a table
built for one result (say ``dim_account``) is published once and read by the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.plans import gains, marts
from dimforge.plans import reports as rp
from dimforge.plans.warehouse import Warehouse
from dimforge.sources import actions as act
from dimforge.sources import finwire as fw
from dimforge.sources.tables import SOURCE_TABLES, read_source

_WAREHOUSES: dict[tuple[str, str], Warehouse] = {}


def warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The session's warehouse built from ``source_dir`` (created on first use)."""
    key = (spark.sparkContext.applicationId, source_dir)
    if key not in _WAREHOUSES:
        _WAREHOUSES[key] = Warehouse(spark, source_dir)
    return _WAREHOUSES[key]


def _src(spark, d, name) -> DataFrame:
    return read_source(spark, d, name)


# Sources ----------------------------------------------------------------------------

def finwire_company_records(spark, d):
    return fw.company_records(_src(spark, d, "finwire"))


def finwire_security_records(spark, d):
    return fw.security_records(_src(spark, d, "finwire"))


def finwire_financial_records(spark, d):
    return fw.financial_records(_src(spark, d, "finwire"))


def new_customer_actions(spark, d):
    return act.new_customer_actions(_src(spark, d, "customer_mgmt"))


def account_actions(spark, d):
    return act.account_actions(_src(spark, d, "customer_mgmt"))


def deactivations(spark, d):
    return act.deactivations(_src(spark, d, "customer_mgmt"))


# Warehouse tables ---------------------------------------------------------------------

def dim_broker(spark, d):
    return warehouse(spark, d).table("dim_broker")


def dim_company(spark, d):
    return warehouse(spark, d).table("dim_company")


def dim_security(spark, d):
    return warehouse(spark, d).table("dim_security")


def financial_quarters(spark, d):
    return warehouse(spark, d).table("financial")


def dim_customer(spark, d):
    return warehouse(spark, d).table("dim_customer")


def dim_account(spark, d):
    return warehouse(spark, d).table("dim_account")


def dim_trade(spark, d):
    return warehouse(spark, d).table("dim_trade")


def fact_cash_balances(spark, d):
    return warehouse(spark, d).table("fact_cash_balances")


def fact_holdings(spark, d):
    return warehouse(spark, d).table("fact_holdings")


def fact_watches(spark, d):
    return warehouse(spark, d).table("fact_watches")


def fact_market_history(spark, d):
    return warehouse(spark, d).table("fact_market_history")


def prospect_load(spark, d):
    return warehouse(spark, d).table("prospect")


# Incremental tables (after the last batch) -----------------------------------------

LAST_BATCH = 3


def dim_customer_incremental(spark, d, batch_id: int = LAST_BATCH):
    t = warehouse(spark, d).table("dim_customer", batch_id)
    return t.select("customer_id", "effective_date", "end_date", "is_current", "batch_id", "status", "last_name",
                    "first_name", "gender", "tier", "dob", "address_line1", "city", "phone1", "email1",
                    "local_tax_id", "national_tax_id")


def dim_account_incremental(spark, d, batch_id: int = LAST_BATCH):
    t = warehouse(spark, d).table("dim_account", batch_id)
    return t.select("account_id", "effective_date", "end_date", "is_current", "batch_id", "broker_id",
                    "customer_id", "status", "account_desc", "tax_status")


def dim_trade_incremental(spark, d, batch_id: int = LAST_BATCH):
    t = warehouse(spark, d).table("dim_trade", batch_id)
    return t.select("trade_id", "account_id", "symbol", "create_ts", "close_ts", "status", "type", "trade_price",
                    "commission", "batch_id")


def fact_cash_balances_incremental(spark, d, batch_id: int = LAST_BATCH):
    return warehouse(spark, d).table("fact_cash_balances", batch_id)


def fact_holdings_incremental(spark, d, batch_id: int = LAST_BATCH):
    t = warehouse(spark, d).table("fact_holdings", batch_id)
    return t.select("trade_id", "current_trade_id", "account_id", "customer_id", "symbol", "close_ts",
                    "current_price", "current_holding", "batch_id")


def fact_watches_incremental(spark, d, batch_id: int = LAST_BATCH):
    return warehouse(spark, d).table("fact_watches", batch_id)


def fact_market_history_incremental(spark, d, batch_id: int = LAST_BATCH):
    t = warehouse(spark, d).table("fact_market_history", batch_id)
    return t.select("symbol", "dm_date", "close_price", "fifty_two_week_high", "fifty_two_week_high_date",
                    "fifty_two_week_low", "fifty_two_week_low_date", "pe_ratio", "yield", "volume", "batch_id")


def prospect_merge(spark, d, batch_id: int = LAST_BATCH):
    return rp.prospect_merge_view(warehouse(spark, d).table("prospect", batch_id))


def stable_surrogate_keys(spark, d, batch_id: int = LAST_BATCH):
    return warehouse(spark, d).table("dim_customer", batch_id).select("customer_id", "effective_date",
                                                                      "sk_customer_id")


def account_state_upsert(spark, d, batch_id: int = LAST_BATCH):
    """The current-account table after ``batch_id``, published per batch (type-1 upsert)."""
    return warehouse(spark, d).table("account_current", batch_id)


# Reports ------------------------------------------------------------------------------

def broker_trade_summary(spark, d):
    return rp.broker_trade_summary(warehouse(spark, d).table("dim_trade"))


def top_traded_symbols(spark, d):
    return rp.top_traded_symbols(_src(spark, d, "trade_feed"))


def trade_completion_latency(spark, d):
    return rp.trade_completion_latency(warehouse(spark, d).table("dim_trade"))


def trade_status_timeline(spark, d):
    return rp.trade_status_timeline(_src(spark, d, "trade_history"))


def customer_state_fill_forward(spark, d):
    return rp.customer_state_fill_forward(_src(spark, d, "customer_mgmt"))


def account_broker_periods(spark, d):
    return rp.account_broker_periods(_src(spark, d, "customer_mgmt"))


def latest_customer_action(spark, d):
    return rp.latest_customer_action(_src(spark, d, "customer_mgmt"))


def cash_on_inactive_accounts(spark, d):
    return rp.cash_on_inactive_accounts(_src(spark, d, "cash_transaction"), warehouse(spark, d).table("dim_account"))


def open_watches_current_customer(spark, d):
    wh = warehouse(spark, d)
    return rp.open_watches_current_customer(wh.table("fact_watches"), wh.table("dim_customer"))


def account_inactive_customer_flag(spark, d):
    wh = warehouse(spark, d)
    return rp.account_inactive_customer_flag(wh.table("dim_account"), wh.table("dim_customer"))


def customer_contact_cleanup(spark, d):
    return rp.customer_contact_cleanup(_src(spark, d, "customer_cdc"))


def cdc_inserts_only(spark, d, batch_id: int = 2):
    return rp.cdc_inserts_only(_src(spark, d, "customer_cdc"), batch_id)


def daily_net_cash(spark, d):
    return rp.daily_net_cash(_src(spark, d, "cash_transaction"))


def account_balance_asof(spark, d, as_of: str = "2016-06-30"):
    return rp.account_balance_asof(_src(spark, d, "cash_transaction"), as_of)


def fifty_two_week_extremes(spark, d):
    return rp.fifty_two_week_extremes(_src(spark, d, "daily_market"))


def security_price_jumps(spark, d):
    return rp.security_price_jumps(_src(spark, d, "daily_market"))


def holdings_valuation(spark, d):
    wh = warehouse(spark, d)
    return rp.holdings_valuation(wh.table("fact_holdings"), _src(spark, d, "daily_market"))


def trailing_four_quarter_eps(spark, d):
    return rp.trailing_four_quarter_eps(warehouse(spark, d).table("financial"))


def industry_quarter_earnings(spark, d):
    wh = warehouse(spark, d)
    return rp.industry_quarter_earnings(wh.table("financial"), wh.table("dim_company"))


def watch_to_trade_conversion(spark, d):
    wh = warehouse(spark, d)
    return rp.watch_to_trade_conversion(wh.table("fact_watches"), _src(spark, d, "trade_feed"),
                                        wh.table("dim_account"))


def customer_account_summary(spark, d):
    wh = warehouse(spark, d)
    return rp.customer_account_summary(wh.table("dim_customer"), wh.table("dim_account"),
                                       _src(spark, d, "cash_transaction"), holdings_valuation(spark, d))


def marketing_nameplate(spark, d):
    return rp.marketing_nameplate(_src(spark, d, "prospect"))


def first_nameplate_tag(spark, d):
    return rp.first_nameplate_tag(_src(spark, d, "prospect"))


def prospect_customer_match(spark, d):
    return rp.prospect_customer_match(_src(spark, d, "prospect"), warehouse(spark, d).table("dim_customer"))


def source_row_counts(spark, d):
    return rp.source_row_counts({name: _src(spark, d, name) for name in SOURCE_TABLES})


# Data quality, runs and audits ------------------------------------------------------

def _scale(source_dir: str) -> str:
    return source_dir.rstrip("/").split("/")[-1]


def _run_all(spark, d, batches=(1, 2, 3)):
    from dimforge.plans import runner

    wh = warehouse(spark, d)
    return wh, runner.run_batches(wh, batches, run_id=wh.run_id, scale=_scale(d))


def trade_feed_validation(spark, d):
    """Quarantined trade rows of every batch with the rules they break; passing rows go to ``trade_valid``."""
    wh = warehouse(spark, d)
    wh.table("trade_valid", LAST_BATCH)
    q = wh.table("trade_quarantine", LAST_BATCH)
    return q.select("t_id", "batch_id", "cdc_dsn", "reasons")


def data_quality_alerts(spark, d):
    from dimforge.plans import audit, runner

    wh, _ = _run_all(spark, d, (1,))
    msgs = runner.load_messages(wh).where((F.col("kind") == "alert") & (F.col("batch_id") == 1))
    return audit.data_quality_alerts(msgs)


def batch_validation(spark, d):
    from dimforge.plans import runner

    wh, _ = _run_all(spark, d)
    msgs = runner.load_messages(wh).where(F.col("kind") == "validation")
    return msgs.select(F.col("batch_id").cast("int").alias("batch_id"), F.col("message_text").alias("check_name"),
                       F.col("message_data").cast("bigint").alias("violations"))


def batch_completion_message(spark, d):
    from dimforge.plans import runner

    wh, _ = _run_all(spark, d)
    msgs = runner.load_messages(wh).where(F.col("kind") == "pcr")
    return msgs.select(F.col("batch_id").cast("int").alias("batch_id"), "message_ts", "message_source",
                       "message_text", "message_type", "message_data")


def visibility_counts(spark, d):
    from dimforge.plans import runner

    wh, _ = _run_all(spark, d)
    return runner.table_counts(wh).select("batch_id", "table_name", "row_count", "count_fell")


def historical_warehouse_load(spark, d):
    """Load batch 1 into a fresh warehouse; one row per table with its row count."""
    from dimforge.plans import runner

    wh = Warehouse(spark, d)
    runner.run_batch(wh, 1, run_id=wh.run_id, scale=_scale(d))
    names = runner.HISTORICAL_ORDER
    parts = [wh.table(n, 1).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(1).alias("batch_id"), F.lit(n).alias("table_name"), "row_count") for n in names]
    parts.append(runner.load_messages(wh).groupBy("batch_id").agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.col("batch_id").cast("int"), F.lit("load_messages").alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Tables that a load from extracts reports, with the column of their control total, if any.
EXTRACT_LOAD_TOTALS = {
    "trade_type": None, "status_type": None, "industry": None, "tax_rate": None, "dim_broker": None,
    "dim_company": None, "dim_security": None, "financial": "fi_revenue", "dim_customer": None, "dim_account": None,
    "dim_trade": "quantity", "fact_cash_balances": "cash", "fact_holdings": "current_holding", "fact_watches": None,
    "fact_market_history": "volume", "prospect": "net_worth"}

#: The date of each fact that must have a day in the calendar.
FACT_DATES = {"fact_cash_balances": "balance_date", "fact_holdings": "close_ts", "fact_watches": "date_placed",
              "fact_market_history": "dm_date"}


def warehouse_load_from_extracts(spark, d):
    """Deliver batch 1 as text, newswire and XML files, load a warehouse from these alone, and report
    each table's rows and control total."""
    from dimforge.plans import runner, storage
    from dimforge.sources.extracts import Extracts, write_extracts

    folder = storage.fresh_dir(spark, "extracts")
    write_extracts(lambda name: _src(spark, d, name), folder)
    wh = Warehouse(spark, d, feeds=Extracts(spark, folder))
    runner.load_tables(wh, 1)
    return load_totals(wh)


def load_totals(wh: Warehouse) -> DataFrame:
    """Rows and control total of each loaded table; a fact row whose date is not in the calendar is an error."""
    parts = []
    for name, column in EXTRACT_LOAD_TOTALS.items():
        table = wh.table(name)
        if name in FACT_DATES:
            days = wh.table("dim_date").select("date_value", "sk_date_id")
            day = F.to_date(FACT_DATES[name])
            missing = F.col("sk_date_id").isNull() & day.isNotNull()
            table = table.join(days, day == F.col("date_value"), "left").where(
                ~F.when(missing, F.raise_error(F.lit(f"{name}: a date is not in the calendar"))).otherwise(F.lit(False)))
        total = F.lit(None) if column is None else F.coalesce(F.sum(F.col(column).cast("decimal(20,2)")), F.lit(0))
        parts.append(table.agg(F.count(F.lit(1)).alias("row_count"), total.cast("decimal(30,2)").alias("total"))
                     .select(F.lit(name).alias("table_name"), "row_count", "total"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def incremental_batch_load(spark, d):
    """Apply batches 2 and 3 after the historical load; row counts per table after each."""
    from dimforge.plans import runner

    wh, _ = _run_all(spark, d)
    return runner.table_counts(wh, (2, 3)).select("batch_id", "table_name", "row_count")


def warehouse_cleanup(spark, d):
    """Load all batches into a fresh warehouse and remove what the last one replaced; one row per removed part."""
    from dimforge.plans import cleanup, runner

    wh = Warehouse(spark, d)
    runner.run_batches(wh)
    return cleanup.remove_superseded(wh, runner.INCREMENTAL_ORDER, LAST_BATCH)


def batch_restart(spark, d):
    """Resume after a stop in the middle of batch 2.

    A fresh warehouse loads batch 1, then publishes only part of batch 2 (as if the run
    stopped there).  Starting batch 3 first is refused; resuming skips batch 1, reuses the
    tables batch 2 already published and completes batches 2 and 3.  One row per step.
    """
    from dimforge.plans import runner

    wh = Warehouse(spark, d)
    steps = [("run", 1, runner.run_batch(wh, 1))]
    partial = runner.INCREMENTAL_ORDER[:3]
    for name in partial:
        wh.table(name, 2)
    try:
        runner.run_batch(wh, 3)
        steps.append(("run", 3, "loaded"))
    except runner.BatchOrderError:
        steps.append(("run", 3, "rejected"))
    resumed = Warehouse(spark, d, root=wh.root)
    for b in (1, 2, 3):
        reused = sum(resumed.has(n, b) for n in runner.order_for(b)) if b == 2 else 0
        outcome = runner.run_batch(resumed, b)
        steps.append(("resume", b, f"{outcome} reusing {reused} tables" if reused else outcome))
    return spark.createDataFrame(steps, "step string, batch_id int, outcome string")


def audit_reconcile(spark, d):
    from dimforge.plans import audit

    wh, _ = _run_all(spark, d)
    act = [audit.actual_totals(wh.table, b) for b in (1, 2, 3)]
    a = act[0]
    for x in act[1:]:
        a = a.unionByName(x)
    return audit.reconcile(audit.expected_totals(wh.source, (1, 2, 3)), a)


def run_metrics_collect(spark, d):
    from dimforge.plans import runner

    wh, _ = _run_all(spark, d)
    return runner.collect_runs(spark, runner.metrics_dir(wh))


def run_metrics_pivot(spark, d):
    from dimforge.plans import runner

    return runner.pivot_runs(run_metrics_collect(spark, d))


def load_throughput_score(spark, d):
    from dimforge.plans import runner

    return runner.throughput_score(run_metrics_collect(spark, d))


# Graphs and sketches ------------------------------------------------------------------

def broker_hierarchy_levels(spark, d):
    from dimforge.operators.graph import chain_ends

    hr = _src(spark, d, "hr_employee")
    out = chain_ends(hr, "employee_id", "manager_id")
    return out.select("employee_id", "level", F.col("top").alias("top_id"), "in_cycle")


def customer_household_groups(spark, d):
    from dimforge.plans.households import household_groups

    return household_groups(act.new_customer_actions(_src(spark, d, "customer_mgmt")))


def approx_distinct_accounts_per_symbol(spark, d):
    from dimforge.operators.sketches import distinct_estimate

    t = _src(spark, d, "trade_feed").select(F.col("t_s_symb").alias("symbol"), "t_ca_id")
    return distinct_estimate(t, ["symbol"], "t_ca_id", "accounts_est", rsd=0.01, exact_below=100)


def approx_cash_amount_quantiles(spark, d):
    from dimforge.operators.sketches import quantiles

    c = _src(spark, d, "cash_transaction").dropDuplicates()
    return quantiles(c, ["batch_id"], "ct_amt", [0.01, 0.25, 0.5, 0.75, 0.99], out="amount")


def heavy_hitter_accounts(spark, d):
    from dimforge.operators.sketches import heavy_hitters

    c = _src(spark, d, "cash_transaction")
    return heavy_hitters(c, "ct_ca_id", 0.01).withColumnRenamed("ct_ca_id", "account_id")


def delimited_round_trip(spark, d):
    """Write the trade feed as pipe-delimited text to a fresh folder and read it back."""
    from dimforge.plans.storage import fresh_dir
    from dimforge.sources.delimited import read_pipe, write_pipe

    feed = _src(spark, d, "trade_feed")
    folder = fresh_dir(spark, "trade_feed_text")
    write_pipe(feed, folder)
    back = read_pipe(spark, folder, feed.schema)
    return back.select("t_id", "t_dts", "t_st_id", "t_exec_name", "t_trade_price", "batch_id")


# Models -----------------------------------------------------------------------------------

def trade_cancellation_model(spark, d):
    """Cancellation probability of trades created in batches 2 and 3, learned from batch 1."""
    from dimforge.plans.models import trade_cancellation_scores

    wh = warehouse(spark, d)
    history = wh.table("dim_trade", 1)
    later = wh.table("dim_trade", LAST_BATCH).join(history.select("trade_id"), "trade_id", "left_anti")
    return trade_cancellation_scores(history, later, wh.table("dim_customer", LAST_BATCH))


def prospect_conversion_model(spark, d):
    from dimforge.plans.models import prospect_conversion_scores

    return prospect_conversion_scores(warehouse(spark, d).table("prospect", LAST_BATCH))


def dim_date(spark, d):
    """Calendar dimension over the span of dates the feeds cover, newswire postings included."""
    return warehouse(spark, d).table("dim_date")


# Reference SQL (DuckDB): the rows the delimited round trip must give back.
DELIMITED_ROUND_TRIP_SQL = """
SELECT t_id, t_dts, nullif(t_st_id, '') AS t_st_id, nullif(t_exec_name, '') AS t_exec_name, t_trade_price, batch_id
FROM trade_feed
"""

# Reference SQL (DuckDB): management chains walked one link at a time.
BROKER_HIERARCHY_LEVELS_SQL = """
WITH RECURSIVE e AS (
  SELECT employee_id AS id,
    CASE WHEN manager_id IN (SELECT employee_id FROM hr_employee) THEN manager_id END AS m FROM hr_employee),
walk AS (
  SELECT id AS start, id AS cur, 0 AS steps, [id] AS path, FALSE AS cyc FROM e
  UNION ALL
  SELECT w.start, e.m, w.steps + 1, list_append(w.path, e.m), list_contains(w.path, e.m)
  FROM walk w JOIN e ON e.id = w.cur WHERE e.m IS NOT NULL AND NOT w.cyc)
SELECT start AS employee_id,
  CAST(CASE WHEN bool_or(cyc) THEN NULL ELSE max(steps) END AS INTEGER) AS level,
  CASE WHEN bool_or(cyc) THEN NULL ELSE arg_max(cur, steps) END AS top_id,
  bool_or(cyc) AS in_cycle
FROM walk GROUP BY start
"""


# Book and lifecycle reports -----------------------------------------------------------

def broker_book_value(spark, d):
    return rp.broker_book_value(holdings_valuation(spark, d), warehouse(spark, d).table("dim_account"))


def customer_tier_changes(spark, d):
    return rp.customer_tier_changes(warehouse(spark, d).table("dim_customer"))


def account_closures_by_broker(spark, d):
    return rp.account_closures_by_broker(warehouse(spark, d).table("dim_account"))


# Marts, statements and code tables ------------------------------------------------------

def customer_tax_rates(spark, d):
    return marts.customer_tax_rates(warehouse(spark, d).table("dim_customer", LAST_BATCH), _src(spark, d, "tax_rate"))


def trade_type_breakdown(spark, d):
    return marts.trade_type_breakdown(_src(spark, d, "trade_feed"), warehouse(spark, d).table("dim_trade", LAST_BATCH),
                                      _src(spark, d, "trade_type"))


def industry_sector_earnings(spark, d):
    wh = warehouse(spark, d)
    return marts.industry_sector_earnings(wh.table("financial"), wh.table("dim_company"), _src(spark, d, "industry"))


def undefined_code_report(spark, d):
    return marts.undefined_codes(warehouse(spark, d).source)


def customer_prospect_profile(spark, d):
    wh = warehouse(spark, d)
    return marts.customer_prospect_profile(wh.table("dim_customer", LAST_BATCH), wh.table("prospect", LAST_BATCH))


def trade_mart(spark, d):
    return warehouse(spark, d).table("trade_mart", LAST_BATCH)


def account_monthly_statements(spark, d):
    wh = warehouse(spark, d)
    return marts.account_monthly_statements(wh.source("cash_transaction"), wh.table("fact_holdings", LAST_BATCH),
                                            wh.source("daily_market"), wh.batch_date(LAST_BATCH))


def realized_gains(spark, d):
    return gains.realized_gains(_src(spark, d, "trade_feed"))


def warehouse_completeness_audit(spark, d):
    from dimforge.plans import audit

    wh = warehouse(spark, d)
    return audit.completeness(wh.source, lambda name: wh.table(name, LAST_BATCH))
