"""Data-quality work around the loads: feed validation, alerts, integrity checks,
visibility counts and the audit of loaded totals against the feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.operators.quality import split_by_rules
from dimforge.operators.rows import spread
from dimforge.plans.dimensions import BROKER_JOB_CODE, with_resolved_company
from dimforge.sources import finwire as fw

# Codes the trade feed may carry.
TRADE_STATUSES = ("PNDG", "SBMT", "CMPT", "CNCL")
TRADE_TYPES = ("TMB", "TMS", "TLB", "TLS", "TSL")


def trade_feed_rules() -> list[tuple[str, Column]]:
    """Rules for trade change rows, as (name, failing condition), in reporting order."""
    c = F.col
    historical = c("batch_id") == 1
    return [
        ("cdc_prefix", F.when(historical, c("cdc_flag").isNotNull() | c("cdc_dsn").isNotNull())
                        .otherwise(~F.coalesce(c("cdc_flag").isin("I", "U"), F.lit(False)) | c("cdc_dsn").isNull())),
        ("status", ~F.coalesce(c("t_st_id").isin(*TRADE_STATUSES), F.lit(False))),
        ("type", ~F.coalesce(c("t_tt_id").isin(*TRADE_TYPES), F.lit(False))),
        ("quantity", c("t_qty").isNull() | (c("t_qty") <= 0)),
        ("price", c("t_bid_price").isNull() | (c("t_bid_price") < 0)),
        ("completed_price", (c("t_st_id") == "CMPT") & c("t_trade_price").isNull()),
    ]


def validate_trade_feed(trades: DataFrame):
    """``(passing, quarantined)`` trade rows; quarantined rows carry ``reasons``."""
    return split_by_rules(trades, trade_feed_rules())


def trade_feed_validation(trades: DataFrame) -> DataFrame:
    _, bad = validate_trade_feed(trades)
    return bad.select("t_id", "batch_id", "cdc_dsn", "reasons")


MESSAGE_COLUMNS = ["batch_id", "message_ts", "message_source", "message_text", "message_type", "message_data"]


def as_messages(df: DataFrame, source: Column, text: Column, mtype: str, data: Column, batch_id) -> DataFrame:
    return df.select(F.lit(batch_id).cast("int").alias("batch_id"), F.localtimestamp().alias("message_ts"),
                     source.alias("message_source"), text.alias("message_text"), F.lit(mtype).alias("message_type"),
                     data.alias("message_data"))


def quality_alerts(dim_customer: DataFrame, dim_trade: DataFrame, market_history: DataFrame, batch_id: int,
                   batch_date) -> DataFrame:
    """Alert messages for suspect values: customer tier and birth date, trade fee and
    commission above the traded value, and companies without earnings (no P/E)."""
    def s(v: str) -> Column:
        return F.coalesce(F.col(v).cast("string"), F.lit("NULL"))

    cust = dim_customer.where(F.col("batch_id") == batch_id)
    tier = cust.where(F.col("tier").isNull() | ~F.col("tier").between(1, 3)).select(
        F.lit("DimCustomer").alias("src"), F.lit("Invalid customer tier").alias("text"),
        F.concat(F.lit("C_ID = "), s("customer_id"), F.lit(", C_TIER = "), s("tier")).alias("data"))
    dob = cust.where((F.col("dob") < F.lit("1900-01-01").cast("date"))
                     | (F.col("dob") > F.lit(batch_date).cast("date"))).select(
        F.lit("DimCustomer").alias("src"), F.lit("DOB out of range").alias("text"),
        F.concat(F.lit("C_ID = "), s("customer_id"), F.lit(", C_DOB = "), s("dob")).alias("data"))
    done = dim_trade.where((F.col("status") == "Completed") & (F.col("batch_id") == batch_id))
    value = F.col("trade_price") * F.col("quantity")
    comm = done.where(F.col("commission") > value).select(
        F.lit("DimTrade").alias("src"), F.lit("Invalid trade commission").alias("text"),
        F.concat(F.lit("T_ID = "), s("trade_id")).alias("data"))
    fee = done.where(F.col("fee") > value).select(
        F.lit("DimTrade").alias("src"), F.lit("Invalid trade fee").alias("text"),
        F.concat(F.lit("T_ID = "), s("trade_id")).alias("data"))
    earn = market_history.where(F.col("pe_ratio").isNull() & (F.col("batch_id") == batch_id)).select(
        F.lit("FactMarketHistory").alias("src"), F.lit("No earnings for company").alias("text"),
        F.concat(F.lit("CO_ID = "), s("company_id")).alias("data"))
    alerts = tier.unionByName(dob).unionByName(comm).unionByName(fee).unionByName(earn).distinct()
    return as_messages(alerts, F.col("src"), F.col("text"), "Alert", F.col("data"), batch_id)


def data_quality_alerts(messages: DataFrame) -> DataFrame:
    return messages.select("batch_id", "message_text", "message_data", "message_type")


# Integrity checks ---------------------------------------------------------------------

def _current_violations(versions: DataFrame, key: str) -> DataFrame:
    per = versions.groupBy(key).agg(F.count(F.when(F.col("is_current"), 1)).alias("_c"))
    return per.where(F.col("_c") != 1).select(key)


def _gap_violations(versions: DataFrame, key: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy("effective_date")
    nxt = F.lead("effective_date").over(w)
    bad = versions.select(key, "end_date", nxt.alias("_next")).where(
        (F.col("_next").isNotNull() & (F.col("end_date") != F.col("_next")))
        | (F.col("_next").isNull() & (F.col("end_date") != F.lit("9999-12-31").cast("date"))))
    return bad.select(key).distinct()


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations")


def integrity_checks(dim_customer: DataFrame, dim_account: DataFrame, dim_trade: DataFrame,
                     cash_balances: DataFrame, holdings: DataFrame, watches: DataFrame, batch_id: int) -> DataFrame:
    """Number of offending keys per check: version rules per dimension, orphans per fact."""
    acct_ids = dim_account.select("account_id").distinct()
    checks = [
        _count(_current_violations(dim_customer, "customer_id"), "customer_current"),
        _count(_current_violations(dim_account, "account_id"), "account_current"),
        _count(_gap_violations(dim_customer, "customer_id"), "customer_gap"),
        _count(_gap_violations(dim_account, "account_id"), "account_gap"),
        _count(dim_trade.join(acct_ids, "account_id", "left_anti"), "trade_account_orphan"),
        _count(cash_balances.join(acct_ids, "account_id", "left_anti"), "cash_account_orphan"),
        _count(holdings.join(dim_trade.select(F.col("trade_id").alias("current_trade_id")), "current_trade_id",
                             "left_anti"), "holding_trade_orphan"),
        _count(watches.join(dim_customer.select("customer_id").distinct(), "customer_id", "left_anti"),
               "watch_customer_orphan"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.select(F.lit(batch_id).cast("int").alias("batch_id"), "check_name", "violations")


def validation_messages(checks: DataFrame) -> DataFrame:
    return checks.select(F.col("batch_id"), F.localtimestamp().alias("message_ts"),
                         F.lit("Validation").alias("message_source"), F.col("check_name").alias("message_text"),
                         F.lit("Validation").alias("message_type"),
                         F.col("violations").cast("string").alias("message_data"))


def counts_never_fall(counts: DataFrame) -> DataFrame:
    """Flag a table whose row count after a batch is lower than after the batch before."""
    w = Window.partitionBy("table_name").orderBy("batch_id")
    prev = F.lag("row_count").over(w)
    return counts.withColumn("count_fell", F.coalesce(F.col("row_count") < prev, F.lit(False)))


# Audit ---------------------------------------------------------------------------------

def named_keys(rows: DataFrame, *columns: str | Column) -> DataFrame:
    """Distinct keys of the rows; a key with a null or blank part doesn't count."""
    keys = rows.select(*columns).distinct()
    for c in keys.columns:
        keys = keys.where(F.trim(F.col(c).cast("string")) != "")
    return keys


def feed_keys(source, dim_company: DataFrame) -> dict[str, tuple[DataFrame, list[str]]]:
    """Per warehouse table: the keys its feeds of all batches name, and the table's columns they match."""
    actions, wire = source("customer_mgmt"), source("finwire")
    opened = actions.where(F.col("action_type").isin("NEW", "ADDACCT")).select("customer.account.ca_id")
    new = actions.where("action_type = 'NEW'").select("customer.c_id")
    brokers = source("hr_employee").where(F.col("employee_job_code") == BROKER_JOB_CODE)
    # A quarter is known by its company reference; it can arrive if any of its lines finds the company.
    lines = fw.financial_records(wire)
    found = with_resolved_company(lines, dim_company).groupBy("co_name_or_cik", "year", "quarter").agg(
        F.min("company_id").alias("company_id"))
    quarters = named_keys(lines, "co_name_or_cik", "year", "quarter").join(
        found, ["co_name_or_cik", "year", "quarter"], "left")
    return {
        "dim_broker": (named_keys(brokers, "employee_id"), ["broker_id"]),
        "dim_company": (named_keys(fw.company_records(wire), "cik"), ["company_id"]),
        "dim_security": (named_keys(fw.security_records(wire), "symbol"), ["symbol"]),
        "financial": (quarters.select("company_id", "year", "quarter"), ["company_id", "fi_year", "fi_qtr"]),
        "dim_customer": (named_keys(source("customer_cdc").select("c_id").union(new), "c_id"), ["customer_id"]),
        "dim_account": (named_keys(source("account_cdc").select("ca_id").union(opened), "ca_id"), ["account_id"]),
        "dim_trade": (named_keys(source("trade_feed"), "t_id"), ["trade_id"]),
        "fact_cash_balances": (named_keys(source("cash_transaction"), "ct_ca_id", F.to_date("ct_dts").alias("day")),
                               ["account_id", "balance_date"]),
        "fact_holdings": (named_keys(source("holding_history"), "hh_t_id"), ["current_trade_id"]),
        "fact_watches": (named_keys(source("watch_history").where("w_action = 'ACTV'"), "w_c_id", "w_s_symb"),
                         ["customer_id", "symbol"]),
        "fact_market_history": (named_keys(source("daily_market"), "dm_s_symb", "dm_date"), ["symbol", "dm_date"]),
        "prospect": (named_keys(source("prospect"), F.trim("agency_id").alias("agency_id")), ["agency_id"]),
    }


def completeness(source, table) -> DataFrame:
    """Per warehouse table: keys found in its feeds, and how many of them the table lacks.

    ``source`` and ``table`` give a feed and a loaded table by name; nothing is written.
    """
    out = None
    for name, (keys, columns) in feed_keys(source, table("dim_company")).items():
        loaded = table(name).select(*columns).distinct().withColumn("loaded", F.lit(True))
        part = keys.toDF(*columns).join(loaded, columns, "left").agg(
            F.count(F.lit(1)).alias("source_keys"), F.count_if(F.col("loaded").isNull()).alias("missing_keys"))
        part = part.select(F.lit(name).alias("table_name"), "source_keys", "missing_keys",
                           F.when(F.col("missing_keys") == 0, "OK").otherwise("Missing").alias("result"))
        out = part if out is None else out.unionByName(part)
    return out


def _total(df: DataFrame, dataset: str, batch_id: int, attribute: str, value: Column) -> DataFrame:
    return df.agg(value.cast("decimal(24,2)").alias("value")).select(
        F.lit(dataset).alias("dataset"), F.lit(batch_id).cast("int").alias("batch_id"),
        F.lit(attribute).alias("attribute"), "value")


def _totals(df: DataFrame, dataset: str, values: dict[tuple[str, int], Column]) -> DataFrame:
    """One row per attribute and batch, all from one pass over the rows."""
    found = F.array(*[F.struct(F.lit(b).cast("int").alias("batch_id"), F.lit(attribute).alias("attribute"),
                               value.cast("decimal(24,2)").alias("value")) for (attribute, b), value in values.items()])
    return df.agg(found.alias("found")).select(F.lit(dataset).alias("dataset"), F.explode("found").alias("t")).select(
        "dataset", "t.*")


def expected_totals(source, batches: Sequence[int]) -> DataFrame:
    """Audit totals after each of the ``batches``, computed straight from the feeds of all batches up to it.

    ``source(name)`` returns a feed as a DataFrame.  Each feed is read once for all batches: a key
    counts from the first batch that names it."""
    first = F.min("batch_id").alias("first")

    def named(b: int) -> Column:
        return F.count_if(F.col("first") <= b)

    trades = spread(source("trade_feed").select("t_id", "batch_id"), "t_id").groupBy("t_id").agg(first)
    prospects = source("prospect").groupBy(F.trim("agency_id")).agg(first)
    cash = spread(source("cash_transaction").withColumn("_day", F.to_date("ct_dts")), "ct_ca_id", "_day").dropDuplicates()
    days = cash.groupBy("ct_ca_id", "_day").agg(
        first, *[F.sum(F.when(F.col("batch_id") <= b, F.col("ct_amt"))).alias(f"cash_{b}") for b in batches])
    parts = [
        _totals(trades, "DimTrade", {("trades", b): named(b) for b in batches}),
        _totals(days, "FactCashBalances", {("account_days", b): named(b) for b in batches}
                | {("total_cash", b): F.coalesce(F.sum(f"cash_{b}"), F.lit(0)) for b in batches}),
        _totals(prospects, "Prospect", {("agencies", b): named(b) for b in batches}),
    ]
    if 1 in batches:
        hr = source("hr_employee").where(F.col("employee_job_code") == 314)
        parts.append(_totals(hr, "DimBroker", {("brokers", 1): F.count(F.lit(1))}))
    if later := [b for b in batches if b != 1]:
        for dataset, feed, key in (("DimCustomer", "customer_cdc", "c_id"), ("DimAccount", "account_cdc", "ca_id")):
            changed = source(feed).select("batch_id", key).distinct()
            parts.append(_totals(changed, dataset, {("versions_added", b): F.count_if(F.col("batch_id") == b) for b in later}))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def actual_totals(table, batch_id: int) -> DataFrame:
    """The same totals read from the loaded warehouse after ``batch_id``.

    ``table(name, batch_id)`` returns a warehouse table."""
    balances = table("fact_cash_balances", batch_id)
    last = balances.groupBy("account_id").agg(F.max(F.struct("balance_date", "cash")).alias("_m"))
    parts = [
        _total(table("dim_trade", batch_id), "DimTrade", batch_id, "trades", F.count(F.lit(1))),
        _total(balances, "FactCashBalances", batch_id, "account_days", F.count(F.lit(1))),
        _total(last, "FactCashBalances", batch_id, "total_cash", F.coalesce(F.sum("_m.cash"), F.lit(0))),
        _total(table("prospect", batch_id), "Prospect", batch_id, "agencies", F.count(F.lit(1))),
    ]
    if batch_id == 1:
        parts.append(_total(table("dim_broker", 1), "DimBroker", 1, "brokers", F.count(F.lit(1))))
    else:
        parts.append(_total(table("dim_customer", batch_id).where(F.col("batch_id") == batch_id), "DimCustomer",
                            batch_id, "versions_added", F.count(F.lit(1))))
        parts.append(_total(table("dim_account", batch_id).where(F.col("batch_id") == batch_id), "DimAccount",
                            batch_id, "versions_added", F.count(F.lit(1))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Full join of expected and actual totals; every test reports OK or Mismatch."""
    keys = ["dataset", "batch_id", "attribute"]
    j = expected.withColumnRenamed("value", "expected").join(actual.withColumnRenamed("value", "actual"), keys,
                                                             "full")
    ok = F.col("expected").eqNullSafe(F.col("actual"))
    return j.select(*keys, "expected", "actual", F.when(ok, F.lit("OK")).otherwise(F.lit("Mismatch")).alias("result"))


def _tables_after_sql(b: int) -> dict[str, str]:
    """Reference SQL (DuckDB) of the warehouse tables after batch ``b``."""
    from dimforge.plans import facts
    from dimforge.plans.dimensions import DIM_ACCOUNT_SQL, DIM_CUSTOMER_SQL
    from dimforge.plans.incremental import _incremental_sql
    from dimforge.plans.trades import DIM_TRADE_SQL

    if b == 1:
        customers, accounts, trades = DIM_CUSTOMER_SQL, DIM_ACCOUNT_SQL, DIM_TRADE_SQL
        holdings = facts.FACT_HOLDINGS_SQL
    else:
        inc = _incremental_sql(b)
        customers, accounts, trades = inc["_customer_versions"], inc["dim_account_incremental"], inc["_trades_after"]
        holdings = inc["fact_holdings_incremental"]
    cash, _, watches, market = facts._facts_sql(upto=b, account_sql=accounts)
    prospects = f"SELECT DISTINCT nullif(trim(agency_id), '') AS agency_id FROM prospect WHERE batch_id <= {b}"
    return {"dim_customer": customers, "dim_account": accounts, "dim_trade": trades, "fact_cash_balances": cash,
            "fact_holdings": holdings, "fact_watches": watches, "fact_market_history": market, "prospect": prospects}


def _visibility_sql() -> str:
    parts = []
    for b in (1, 2, 3):
        for name, sql in _tables_after_sql(b).items():
            parts.append(f"SELECT {b} AS batch_id, '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS row_count")
    counts = "\nUNION ALL\n".join(parts)
    return f"""
SELECT batch_id, table_name, row_count,
  coalesce(row_count < lag(row_count) OVER (PARTITION BY table_name ORDER BY batch_id), FALSE) AS count_fell
FROM ({counts})
"""


def _validation_sql() -> str:
    parts = []
    for b in (1, 2, 3):
        t = _tables_after_sql(b)
        checks = {
            "customer_current": f"SELECT customer_id FROM ({t['dim_customer']}) GROUP BY 1 "
                                f"HAVING count(*) FILTER (WHERE is_current) <> 1",
            "account_current": f"SELECT account_id FROM ({t['dim_account']}) GROUP BY 1 "
                               f"HAVING count(*) FILTER (WHERE is_current) <> 1",
            "customer_gap": f"SELECT DISTINCT customer_id FROM (SELECT customer_id, end_date, lead(effective_date) OVER "
                            f"(PARTITION BY customer_id ORDER BY effective_date) AS nxt FROM ({t['dim_customer']})) "
                            f"WHERE (nxt IS NOT NULL AND end_date <> nxt) OR (nxt IS NULL AND end_date <> DATE '9999-12-31')",
            "account_gap": f"SELECT DISTINCT account_id FROM (SELECT account_id, end_date, lead(effective_date) OVER "
                           f"(PARTITION BY account_id ORDER BY effective_date) AS nxt FROM ({t['dim_account']})) "
                           f"WHERE (nxt IS NOT NULL AND end_date <> nxt) OR (nxt IS NULL AND end_date <> DATE '9999-12-31')",
            "trade_account_orphan": f"SELECT * FROM ({t['dim_trade']}) x WHERE NOT EXISTS "
                                    f"(SELECT 1 FROM ({t['dim_account']}) a WHERE a.account_id = x.account_id)",
            "cash_account_orphan": f"SELECT * FROM ({t['fact_cash_balances']}) x WHERE NOT EXISTS "
                                   f"(SELECT 1 FROM ({t['dim_account']}) a WHERE a.account_id = x.account_id)",
            "holding_trade_orphan": f"SELECT * FROM ({t['fact_holdings']}) x WHERE NOT EXISTS "
                                    f"(SELECT 1 FROM ({t['dim_trade']}) d WHERE d.trade_id = x.current_trade_id)",
            "watch_customer_orphan": f"SELECT * FROM ({t['fact_watches']}) x WHERE NOT EXISTS "
                                     f"(SELECT 1 FROM ({t['dim_customer']}) c WHERE c.customer_id = x.customer_id)",
        }
        for name, sql in checks.items():
            parts.append(f"SELECT {b} AS batch_id, '{name}' AS check_name, (SELECT count(*) FROM ({sql})) AS violations")
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB) for the row counts per batch and the integrity checks per batch,
# over the reference definitions of the tables after each batch.
VISIBILITY_COUNTS_SQL = _visibility_sql()
BATCH_VALIDATION_SQL = _validation_sql()


def _load_summaries_sql() -> dict[str, str]:
    from dimforge.plans import dimensions as dims
    from dimforge.plans.reports import MORE_SQL, QUALITY_SQL, REPORT_SQL

    b1 = _tables_after_sql(1)
    historical = {
        "dim_broker": dims.DIM_BROKER_SQL, "dim_company": dims.DIM_COMPANY_SQL, "dim_customer": b1["dim_customer"],
        "dim_account": b1["dim_account"], "fact_watches": b1["fact_watches"],
        "trade_quarantine": f"SELECT * FROM ({REPORT_SQL['trade_feed_validation']}) WHERE batch_id = 1",
        "dim_security": dims.DIM_SECURITY_SQL, "financial": dims.FINANCIAL_SQL, "prospect": b1["prospect"],
        "fact_cash_balances": b1["fact_cash_balances"],
        "account_current": f"SELECT * FROM ({b1['dim_account']}) WHERE is_current",
        "fact_market_history": b1["fact_market_history"], "dim_trade": b1["dim_trade"],
        "fact_holdings": b1["fact_holdings"],
    }
    from dimforge.plans.calendar import DIM_DATE_SQL
    from dimforge.sources.tables import CODE_TABLES

    historical |= {"dim_date": DIM_DATE_SQL}
    historical |= {n: f"SELECT DISTINCT {c} FROM {n} WHERE {c} IS NOT NULL" for n, c in CODE_TABLES.items()}
    rows = [f"SELECT 1 AS batch_id, '{n}' AS table_name, (SELECT count(*) FROM ({sql})) AS row_count"
            for n, sql in historical.items()]
    # Completion, validation (eight checks) and alert records of batch 1.
    rows.append("SELECT 1, 'load_messages', 9 + (SELECT count(*) FROM ("
                + QUALITY_SQL["data_quality_alerts"] + "))")
    out = {"historical_warehouse_load": "\nUNION ALL\n".join(rows)}
    inc = []
    for b in (2, 3):
        for n, sql in _tables_after_sql(b).items():
            inc.append(f"SELECT {b} AS batch_id, '{n}' AS table_name, (SELECT count(*) FROM ({sql})) AS row_count")
    totals = {"financial": "fi_revenue", "dim_trade": "quantity", "fact_cash_balances": "cash",
              "fact_holdings": "current_holding", "fact_market_history": "volume", "prospect": "net_worth"}
    unreported = ("trade_quarantine", "account_current", "dim_date")
    historical["prospect"] = MORE_SQL["prospect_load"]
    out["warehouse_load_from_extracts"] = "\nUNION ALL\n".join(
        f"SELECT '{n}' AS table_name, count(*) AS row_count, "
        f"{f'coalesce(sum({totals[n]}), 0)' if n in totals else 'NULL'} AS total FROM ({sql})"
        for n, sql in historical.items() if n not in unreported)
    out["incremental_batch_load"] = "\nUNION ALL\n".join(inc)
    # Audit: totals from the feeds against the same totals over the reference tables.
    parts = []
    for b in (1, 2, 3):
        t = _tables_after_sql(b)
        cash = f"(SELECT DISTINCT * FROM cash_transaction WHERE batch_id <= {b})"
        exp = {
            ("DimTrade", "trades"): f"SELECT count(DISTINCT t_id) FROM trade_feed WHERE batch_id <= {b}",
            ("FactCashBalances", "account_days"): f"SELECT count(*) FROM (SELECT DISTINCT ct_ca_id, "
                                                   f"CAST(ct_dts AS DATE) FROM {cash})",
            ("FactCashBalances", "total_cash"): f"SELECT coalesce(sum(ct_amt), 0) FROM {cash}",
            ("Prospect", "agencies"): f"SELECT count(DISTINCT trim(agency_id)) FROM prospect WHERE batch_id <= {b}",
        }
        act = {
            ("DimTrade", "trades"): f"SELECT count(*) FROM ({t['dim_trade']})",
            ("FactCashBalances", "account_days"): f"SELECT count(*) FROM ({t['fact_cash_balances']})",
            ("FactCashBalances", "total_cash"): f"SELECT coalesce(sum(cash), 0) FROM (SELECT arg_max(cash, balance_date)"
                                                f" AS cash FROM ({t['fact_cash_balances']}) GROUP BY account_id)",
            ("Prospect", "agencies"): f"SELECT count(*) FROM ({t['prospect']})",
        }
        if b == 1:
            exp[("DimBroker", "brokers")] = "SELECT count(*) FROM hr_employee WHERE employee_job_code = 314"
            act[("DimBroker", "brokers")] = f"SELECT count(*) FROM ({dims.DIM_BROKER_SQL})"
        else:
            exp[("DimCustomer", "versions_added")] = (f"SELECT count(DISTINCT c_id) FROM customer_cdc "
                                                      f"WHERE batch_id = {b}")
            act[("DimCustomer", "versions_added")] = f"SELECT count(*) FROM ({t['dim_customer']}) WHERE batch_id = {b}"
            exp[("DimAccount", "versions_added")] = f"SELECT count(DISTINCT ca_id) FROM account_cdc WHERE batch_id = {b}"
            act[("DimAccount", "versions_added")] = f"SELECT count(*) FROM ({t['dim_account']}) WHERE batch_id = {b}"
        for (ds, attr), e in exp.items():
            a = act[(ds, attr)]
            parts.append(f"SELECT '{ds}' AS dataset, {b} AS batch_id, '{attr}' AS attribute, "
                         f"CAST(({e}) AS DECIMAL(24,2)) AS expected, CAST(({a}) AS DECIMAL(24,2)) AS actual")
    out["audit_reconcile"] = ("SELECT *, CASE WHEN expected IS NOT DISTINCT FROM actual THEN 'OK' ELSE 'Mismatch' END "
                              "AS result FROM (" + "\nUNION ALL\n".join(parts) + ")")
    return out


# Reference SQL (DuckDB) for the load summaries and the audit.
LOAD_SUMMARY_SQL = _load_summaries_sql()
