"""Incremental batches: change data applied to the warehouse one batch at a time.

Each load reads the table as it stood after the previous batch plus this batch's
feed rows, and produces the table after this batch.  Loading batches one by one gives
the same result as applying the historical rules to all batches at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions.codes import status_name
from dimforge.functions.contact import format_phone, gender_code
from dimforge.functions.text import clean
from dimforge.operators.keys import dense_keys
from dimforge.operators.pairing import open_close_periods
from dimforge.operators.rows import latest_per_key
from dimforge.operators.versions import apply_new_versions, join_as_of
from dimforge.plans import facts as fx
from dimforge.plans.dimensions import DIM_ACCOUNT_COLUMNS, DIM_CUSTOMER_COLUMNS
from dimforge.plans.storage import stage
from dimforge.plans.warehouse import Warehouse, historical, incremental


def next_key_start(versions: DataFrame, key: str) -> int:
    """Largest surrogate key given so far (0 for an empty table); a single scalar."""
    row = versions.agg(F.max(key).alias("m")).first()
    return int(row["m"] or 0)


def add_surrogate_keys(versions: DataFrame, key: str, order: list[str], batch_id: int) -> DataFrame:
    """Keep keys already given; number the versions added by this batch after the largest key.

    ``versions`` may be just the current versions: every expired version was expired by a
    newer one with a larger key, so the largest key is always on a current version."""
    old = versions.where(F.col(key).isNotNull())
    new = versions.where(F.col(key).isNull()).drop(key)
    start = next_key_start(old, key)
    return old.unionByName(dense_keys(new, order, key, start=start).select(*old.columns))


# Customers --------------------------------------------------------------------------

def customer_changes(cdc_rows: DataFrame, batch_id: int) -> DataFrame:
    """Winning change per customer (highest sequence), cleaned as in the historical load."""
    win = latest_per_key(cdc_rows, ["c_id"], ["cdc_dsn"])
    return win.select(
        F.col("c_id").alias("customer_id"), clean("c_tax_id").alias("tax_id"),
        status_name("c_st_id").alias("status"),
        clean("c_l_name").alias("last_name"), clean("c_f_name").alias("first_name"),
        clean("c_m_name").alias("middle_initial"), gender_code("c_gndr").alias("gender"),
        F.col("c_tier").cast("int").alias("tier"), F.col("c_dob").alias("dob"),
        clean("c_adline1").alias("address_line1"), clean("c_adline2").alias("address_line2"),
        clean("c_zipcode").alias("postal_code"), clean("c_city").alias("city"),
        clean("c_state_prov").alias("state_prov"), clean("c_ctry").alias("country"),
        *[format_phone(f"c_ctry_{n}", f"c_area_{n}", f"c_local_{n}", f"c_ext_{n}").alias(f"phone{n}")
          for n in (1, 2, 3)],
        clean("c_email_1").alias("email1"), clean("c_email_2").alias("email2"),
        clean("c_lcl_tx_id").alias("local_tax_id"), clean("c_nat_tx_id").alias("national_tax_id"),
        F.lit(batch_id).alias("batch_id"), F.lit(None).cast("bigint").alias("sk_customer_id"),
    )


def apply_customer_batch(dim_customer: DataFrame, cdc_rows: DataFrame, batch_id: int, batch_date) -> DataFrame:
    changes = customer_changes(cdc_rows, batch_id)
    versions = apply_new_versions(dim_customer, changes, ["customer_id"], batch_date)
    return add_surrogate_keys(versions, "sk_customer_id", ["customer_id", "effective_date"], batch_id) \
        .select(*DIM_CUSTOMER_COLUMNS)


@incremental("dim_customer")
def _dim_customer_batch(wh: Warehouse, batch_id: int) -> DataFrame:
    """Rewrites only the current versions; expired versions stay where they were written."""
    rows = wh.source("customer_cdc").where(F.col("batch_id") == batch_id)
    return apply_customer_batch(wh.unsettled("dim_customer", batch_id - 1), rows, batch_id, wh.batch_date(batch_id))


# Accounts ---------------------------------------------------------------------------

def account_changes(cdc_rows: DataFrame, batch_id: int | None = None) -> DataFrame:
    """Winning change per account (highest batch, then sequence) as a whole account row."""
    win = latest_per_key(cdc_rows, ["ca_id"], ["batch_id", "cdc_dsn"])
    return win.select(
        F.col("ca_id").alias("account_id"), F.col("ca_b_id").alias("broker_id"),
        F.col("ca_c_id").alias("customer_id"), status_name("ca_st_id").alias("status"),
        clean("ca_name").alias("account_desc"), F.col("ca_tax_st").cast("int").alias("tax_status"),
        (F.col("batch_id") if batch_id is None else F.lit(batch_id)).alias("batch_id"),
        F.lit(None).cast("bigint").alias("sk_account_id"),
    )


def apply_account_batch(dim_account: DataFrame, cdc_rows: DataFrame, batch_id: int, batch_date) -> DataFrame:
    changes = account_changes(cdc_rows, batch_id)
    versions = apply_new_versions(dim_account, changes, ["account_id"], batch_date)
    return add_surrogate_keys(versions, "sk_account_id", ["account_id", "effective_date"], batch_id) \
        .select(*DIM_ACCOUNT_COLUMNS)


@incremental("dim_account")
def _dim_account_batch(wh: Warehouse, batch_id: int) -> DataFrame:
    """Rewrites only the current versions; expired versions stay where they were written."""
    rows = wh.source("account_cdc").where(F.col("batch_id") == batch_id)
    return apply_account_batch(wh.unsettled("dim_account", batch_id - 1), rows, batch_id, wh.batch_date(batch_id))


# Current accounts (type 1) ------------------------------------------------------------

ACCOUNT_CURRENT_COLUMNS = ["account_id", "broker_id", "customer_id", "status", "account_desc", "tax_status",
                           "batch_id"]


def upsert_accounts(current: DataFrame, cdc_rows: DataFrame) -> DataFrame:
    """Type-1 upsert: the latest change per account replaces its whole row."""
    changes = account_changes(cdc_rows).select(*ACCOUNT_CURRENT_COLUMNS)
    kept = current.join(changes.select("account_id"), "account_id", "left_anti")
    return kept.select(*ACCOUNT_CURRENT_COLUMNS).unionByName(changes)


@historical("account_current")
def _account_current(wh: Warehouse) -> DataFrame:
    return wh.table("dim_account").where(F.col("is_current")).select(*ACCOUNT_CURRENT_COLUMNS)


@incremental("account_current")
def _account_current_batch(wh: Warehouse, batch_id: int) -> DataFrame:
    rows = wh.source("account_cdc").where(F.col("batch_id") == batch_id)
    return upsert_accounts(wh.table("account_current", batch_id - 1), rows)


# Cash balances ----------------------------------------------------------------------

def apply_cash_batch(recent: DataFrame, earlier: DataFrame, cash_rows: DataFrame, dim_account: DataFrame) -> DataFrame:
    """Balances from the batch's first month on, after one batch of cash rows (late rows
    included).

    ``recent`` holds the stored balances from that month on, ``earlier`` those before it.
    Only accounts with new rows change: their latest balance before the month is the
    carried-in prior balance, their stored balances from the month on are turned back into
    daily nets, the batch's nets are added and the running total is recomputed.  Other
    accounts' rows in those months pass through unchanged.
    """
    # Stored once: with its size known, the balances are searched without moving them all.
    new_daily, _ = stage(fx.daily_cash(cash_rows).select("account_id", "balance_date", "net", "batch_id"), "cash_days")
    touched = new_daily.select("account_id").distinct()
    prior = (earlier.join(touched, "account_id", "left_semi").groupBy("account_id")
                    .agg(F.max(F.struct("balance_date", "cash")).alias("_p"))
                    .select("account_id", F.col("_p.cash").alias("_prior")))
    w = Window.partitionBy("account_id").orderBy("balance_date")
    old_touched = recent.join(touched, "account_id", "left_semi").join(prior, "account_id", "left")
    old_daily = old_touched.select(
        "account_id", "balance_date",
        (F.col("cash") - F.coalesce(F.lag("cash").over(w), F.col("_prior"), F.lit(0))).alias("net"), "batch_id")
    combined = (old_daily.unionByName(new_daily).groupBy("account_id", "balance_date")
                .agg(F.sum("net").alias("net"), F.max("batch_id").alias("batch_id")))
    w_run = Window.partitionBy("account_id").orderBy("balance_date").rowsBetween(Window.unboundedPreceding, 0)
    restated = (combined.join(prior, "account_id", "left")
                .withColumn("cash", (F.coalesce(F.col("_prior"), F.lit(0)) + F.sum("net").over(w_run))
                            .cast("decimal(18,2)")))
    restated = join_as_of(restated, dim_account, {"account_id": "account_id"}, "balance_date",
                          {"customer_id": "customer_id"})
    untouched = recent.join(touched, "account_id", "left_anti")
    return untouched.select(*fx.FACT_CASH_COLUMNS).unionByName(restated.select(*fx.FACT_CASH_COLUMNS))


@incremental("fact_cash_balances")
def _fact_cash_batch(wh: Warehouse, batch_id: int) -> DataFrame:
    """Rewrites only the months from the batch's earliest cash date on."""
    rows = wh.source("cash_transaction").where(F.col("batch_id") == batch_id)
    first = rows.agg(F.min(F.to_date("ct_dts"))).first()[0]
    if first is None:
        return wh.monthly("fact_cash_balances", batch_id - 1).limit(0)
    since = first.year * 100 + first.month
    recent = wh.monthly("fact_cash_balances", batch_id - 1, since=since)
    earlier = wh.monthly("fact_cash_balances", batch_id - 1, before=since)
    return apply_cash_batch(recent, earlier, rows, wh.table("dim_account", batch_id))


# Holdings ---------------------------------------------------------------------------

@incremental("fact_holdings")
def _fact_holdings_batch(wh: Warehouse, batch_id: int) -> DataFrame:
    """Append-only: the batch's holding rows keyed through the trade dimension after the batch."""
    rows, _ = stage(wh.source("holding_history").where(F.col("batch_id") == batch_id), "holding_changes")
    return fx.build_fact_holdings(rows, wh.table("dim_trade", batch_id), batch_id=batch_id)


# Watches ----------------------------------------------------------------------------

def apply_watch_batch(open_watches: DataFrame, watch_rows: DataFrame) -> DataFrame:
    """Watch periods changed by one batch of events, given the watches still open before it.

    Open watches re-enter the event walk as their opening event, so a removal in this batch
    can close them.  Returns the open watches of untouched keys unchanged plus every period
    the walk produces for touched keys (closed ones included); closed watches of earlier
    batches are not part of the input or the output.  The batch's events must be later than
    all earlier events of their watch (see ``restated_watch_keys``).
    """
    ev = watch_rows.dropDuplicates().select(
        F.col("w_c_id").alias("customer_id"), F.col("w_s_symb").alias("symbol"), "w_dts", "w_action",
        "batch_id", F.coalesce(F.col("cdc_dsn"), F.lit(-1)).alias("_dsn"))
    keys = ["customer_id", "symbol"]
    touched = ev.select(*keys).distinct()
    open_touched = open_watches.join(touched, keys, "left_semi")
    reopened = open_touched.select(*keys, F.col("placed_ts").alias("w_dts"), F.lit("ACTV").alias("w_action"),
                                   "batch_id", F.lit(-1).cast("bigint").alias("_dsn"))
    periods = open_close_periods(ev.unionByName(reopened), keys, "w_dts", "w_action", "ACTV", "CNCL",
                                 order=["batch_id", "_dsn"])
    new_rows = periods.select(*keys, F.col("w_dts").alias("placed_ts"), F.to_date("w_dts").alias("date_placed"),
                              F.to_date("close_ts").alias("date_removed"), "batch_id")
    kept = open_watches.join(touched, keys, "left_anti")
    return kept.select(*fx.FACT_WATCHES_COLUMNS).unionByName(new_rows.select(*fx.FACT_WATCHES_COLUMNS))


def restated_watch_keys(watch_rows: DataFrame, batch_id: int) -> DataFrame:
    """Watches for which ``batch_id`` brings an event no later than one of an earlier batch.

    Earlier rows are read only from the batch's first event time on, so a batch without late
    events reads hardly any of a feed stored in time order.  Events without a time come first.
    """
    keys = ["w_c_id", "w_s_symb"]
    batch = watch_rows.where(F.col("batch_id") == batch_id)
    earlier = watch_rows.where(F.col("batch_id") < batch_id)
    first = batch.agg(F.min("w_dts").alias("at"), F.count_if(F.col("w_dts").isNull()).alias("undated")).first()
    if not first["undated"]:
        earlier = earlier.where(F.col("w_dts") >= F.lit(first["at"]))
    time = F.coalesce("w_dts", F.lit("0001-01-01").cast(watch_rows.schema["w_dts"].dataType))
    late = (batch.groupBy(*keys).agg(F.min(time).alias("_first"))
            .join(earlier.groupBy(*keys).agg(F.max(time).alias("_last")), keys)
            .where(F.col("_first") <= F.col("_last")))
    return late.select(F.col("w_c_id").alias("customer_id"), F.col("w_s_symb").alias("symbol"))


@incremental("restated_watches")
def _restated_watches(wh: Warehouse, batch_id: int) -> DataFrame:
    return restated_watch_keys(wh.source("watch_history"), batch_id)


@incremental("fact_watches")
def _fact_watches_batch(wh: Warehouse, batch_id: int) -> DataFrame:
    """Rewrites the open watches; closed ones stay with the batch that closed them.

    Only watches with late events are walked again from their first event on.
    """
    feed = wh.source("watch_history")
    rows, open_watches = feed.where(F.col("batch_id") == batch_id), wh.unsettled("fact_watches", batch_id - 1)
    late = wh.restated("fact_watches", batch_id)
    if late is None:
        return apply_watch_batch(open_watches, rows)
    late_rows = late.select(F.col("customer_id").alias("w_c_id"), F.col("symbol").alias("w_s_symb"))
    again = feed.where(F.col("batch_id") <= batch_id).join(late_rows, late_rows.columns, "left_semi")
    return apply_watch_batch(open_watches.join(late, late.columns, "left_anti"),
                             rows.join(late_rows, late_rows.columns, "left_anti")).unionByName(fx.build_fact_watches(again))


# Market history ---------------------------------------------------------------------

def apply_market_batch(history: DataFrame, all_rows: DataFrame, batch_id: int, dim_security: DataFrame,
                       financial: DataFrame) -> DataFrame:
    """Extend the recent part of market history with batch ``batch_id``.

    Per symbol, every date from the earliest date the batch touches is recomputed from the
    winning price rows of batches up to this one, reading the 364 days before it for the
    52-week values; earlier dates and untouched symbols keep their stored rows.
    """
    batch = all_rows.where(F.col("batch_id") == batch_id)
    first, _ = stage(batch.groupBy(F.col("dm_s_symb").alias("symbol")).agg(F.min("dm_date").alias("_from")), "price_changes")
    window_rows = (all_rows.where(F.col("batch_id") <= batch_id)
                   .join(first, all_rows["dm_s_symb"] == first["symbol"], "inner")
                   .where(F.col("dm_date") >= F.date_sub(F.col("_from"), 364))
                   .drop("symbol"))
    recomputed = fx.build_fact_market_history(window_rows, dim_security, financial, wanted=F.col("dm_date") >= F.col("_from"))
    kept = history.join(first, "symbol", "left").where(F.col("_from").isNull() | (F.col("dm_date") < F.col("_from")))
    return kept.select(*fx.FACT_MARKET_COLUMNS).unionByName(recomputed.select(*fx.FACT_MARKET_COLUMNS))


@incremental("fact_market_history")
def _fact_market_batch(wh: Warehouse, batch_id: int) -> DataFrame:
    """Rewrites only the months from the batch's earliest day on, reading prices of the 364 days before it."""
    prices = wh.source("daily_market")
    first = prices.where(F.col("batch_id") == batch_id).agg(F.min("dm_date")).first()[0]
    if first is None:
        return wh.monthly("fact_market_history", batch_id - 1).limit(0)
    recent = wh.monthly("fact_market_history", batch_id - 1, since=first.year * 100 + first.month)
    needed = prices.where(F.col("dm_date") >= F.date_sub(F.lit(first), 364))
    return apply_market_batch(recent, needed, batch_id, wh.table("dim_security"), wh.table("financial"))


def _incremental_sql(upto: int = 3):
    from dimforge.plans.dimensions import DIM_ACCOUNT_SQL, DIM_CUSTOMER_SQL, DIM_SECURITY_SQL
    from dimforge.plans.trades import DIM_TRADE_SQL

    batch_dates = "(VALUES (2, DATE '2017-01-03'), (3, DATE '2017-01-04')) AS bd(batch_id, batch_date)"
    status = "CASE {c} WHEN 'ACTV' THEN 'Active' WHEN 'INAC' THEN 'Inactive' ELSE {c} END"
    trade_status = ("CASE {c} WHEN 'PNDG' THEN 'Pending' WHEN 'SBMT' THEN 'Submitted' WHEN 'CMPT' THEN 'Completed' "
                    "WHEN 'CNCL' THEN 'Canceled' ELSE {c} END")
    out = {}
    out["dim_account_incremental"] = f"""
WITH b1 AS ({DIM_ACCOUNT_SQL}),
w AS (SELECT * FROM account_cdc WHERE batch_id BETWEEN 2 AND {upto}
      QUALIFY row_number() OVER (PARTITION BY ca_id, batch_id ORDER BY cdc_dsn DESC) = 1),
v AS (
  SELECT account_id, effective_date, batch_id, broker_id, customer_id, status, account_desc, tax_status FROM b1
  UNION ALL
  SELECT w.ca_id, bd.batch_date, w.batch_id, w.ca_b_id, w.ca_c_id, {status.format(c="w.ca_st_id")},
    nullif(trim(w.ca_name), ''), CAST(w.ca_tax_st AS INTEGER)
  FROM w JOIN {batch_dates} USING (batch_id))
SELECT account_id, effective_date, coalesce(lead(effective_date) OVER x, DATE '9999-12-31') AS end_date,
  lead(effective_date) OVER x IS NULL AS is_current, batch_id, broker_id, customer_id, status, account_desc, tax_status
FROM v WINDOW x AS (PARTITION BY account_id ORDER BY effective_date)
"""
    phones = ", ".join(
        f"CASE WHEN nullif(trim(c_local_{n}), '') IS NOT NULL THEN (CASE WHEN nullif(trim(c_ctry_{n}), '') IS NOT NULL "
        f"AND nullif(trim(c_area_{n}), '') IS NOT NULL THEN '+' || trim(c_ctry_{n}) || ' (' || trim(c_area_{n}) || ') ' "
        f"|| trim(c_local_{n}) WHEN nullif(trim(c_ctry_{n}), '') IS NULL AND nullif(trim(c_area_{n}), '') IS NOT NULL "
        f"THEN '(' || trim(c_area_{n}) || ') ' || trim(c_local_{n}) WHEN nullif(trim(c_ctry_{n}), '') IS NULL AND "
        f"nullif(trim(c_area_{n}), '') IS NULL THEN trim(c_local_{n}) END) || coalesce(nullif(trim(c_ext_{n}), ''), '') "
        f"END AS phone{n}" for n in (1,))
    out["_customer_versions"] = f"""
WITH b1 AS ({DIM_CUSTOMER_SQL}),
w AS (SELECT * FROM customer_cdc WHERE batch_id BETWEEN 2 AND {upto}
      QUALIFY row_number() OVER (PARTITION BY c_id, batch_id ORDER BY cdc_dsn DESC) = 1),
v AS (
  SELECT customer_id, effective_date, batch_id, status, last_name, first_name, gender, tier, dob, address_line1, city,
    phone1, email1, local_tax_id, national_tax_id, address_line2, postal_code, state_prov FROM b1
  UNION ALL
  SELECT c_id, bd.batch_date, batch_id, {status.format(c="c_st_id")}, nullif(trim(c_l_name), ''),
    nullif(trim(c_f_name), ''),
    CASE WHEN upper(trim(c_gndr)) IN ('F', 'M') THEN upper(trim(c_gndr)) ELSE 'U' END, CAST(c_tier AS INTEGER), c_dob,
    nullif(trim(c_adline1), ''), nullif(trim(c_city), ''), {phones}, nullif(trim(c_email_1), ''),
    nullif(trim(c_lcl_tx_id), ''), nullif(trim(c_nat_tx_id), ''), nullif(trim(c_adline2), ''),
    nullif(trim(c_zipcode), ''), nullif(trim(c_state_prov), '')
  FROM w JOIN {batch_dates} USING (batch_id))
SELECT *, coalesce(lead(effective_date) OVER x, DATE '9999-12-31') AS end_date,
  lead(effective_date) OVER x IS NULL AS is_current
FROM v WINDOW x AS (PARTITION BY customer_id ORDER BY effective_date)
"""
    out["dim_customer_incremental"] = f"""
SELECT customer_id, effective_date, end_date, is_current, batch_id, status, last_name, first_name, gender, tier, dob,
  address_line1, city, phone1, email1, local_tax_id, national_tax_id
FROM ({out["_customer_versions"]})
"""
    out["_trades_after"] = f"""
WITH old AS ({DIM_TRADE_SQL}),
acc AS ({out["dim_account_incremental"]}),
dim_security AS ({DIM_SECURITY_SQL}),
w AS (SELECT * FROM trade_feed WHERE batch_id BETWEEN 2 AND {upto}
      QUALIFY row_number() OVER (PARTITION BY t_id, batch_id ORDER BY cdc_dsn DESC) = 1),
ins AS (SELECT t_id, batch_id, min(t_dts) AS ts FROM trade_feed WHERE batch_id BETWEEN 2 AND {upto} AND cdc_flag = 'I'
        GROUP BY 1, 2),
last AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY t_id ORDER BY batch_id DESC) = 1),
firstb AS (SELECT t_id, min(batch_id) AS b FROM w GROUP BY 1),
closing AS (SELECT t_id, arg_max(t_dts, batch_id) AS ts FROM w WHERE t_st_id IN ('CMPT', 'CNCL') GROUP BY 1),
new AS (
  SELECT w.t_id, w.t_ca_id AS account_id, w.t_s_symb AS symbol, ins.ts AS create_ts
  FROM w JOIN firstb f ON f.t_id = w.t_id AND f.b = w.batch_id
  LEFT JOIN ins ON ins.t_id = w.t_id AND ins.batch_id = w.batch_id
  WHERE w.t_id NOT IN (SELECT trade_id FROM old)),
newk AS (
  SELECT n.*, a.customer_id, s.company_id FROM new n
  LEFT JOIN acc a ON a.account_id = n.account_id
    AND a.effective_date <= CAST(n.create_ts AS DATE) AND CAST(n.create_ts AS DATE) < a.end_date
  LEFT JOIN dim_security s ON s.symbol = n.symbol
    AND s.effective_date <= CAST(n.create_ts AS DATE) AND CAST(n.create_ts AS DATE) < s.end_date)
SELECT o.trade_id, o.account_id, o.customer_id, o.symbol, o.company_id, o.create_ts, o.close_ts, o.status, o.type,
  o.trade_price, o.commission, o.batch_id
FROM old o WHERE o.trade_id NOT IN (SELECT t_id FROM w)
UNION ALL
SELECT l.t_id, coalesce(o.account_id, n.account_id), CASE WHEN o.trade_id IS NOT NULL THEN o.customer_id
    ELSE n.customer_id END, coalesce(o.symbol, n.symbol),
  CASE WHEN o.trade_id IS NOT NULL THEN o.company_id ELSE n.company_id END,
  CASE WHEN o.trade_id IS NOT NULL THEN o.create_ts ELSE n.create_ts END,
  coalesce(c.ts, o.close_ts),
  {trade_status.format(c="l.t_st_id")},
  CASE l.t_tt_id WHEN 'TMB' THEN 'Market Buy' WHEN 'TMS' THEN 'Market Sell' WHEN 'TLB' THEN 'Limit Buy'
    WHEN 'TLS' THEN 'Limit Sell' WHEN 'TSL' THEN 'Stop Loss' ELSE l.t_tt_id END,
  l.t_trade_price, l.t_comm, l.batch_id
FROM last l LEFT JOIN old o ON o.trade_id = l.t_id LEFT JOIN newk n ON n.t_id = l.t_id
LEFT JOIN closing c ON c.t_id = l.t_id
"""
    out["dim_trade_incremental"] = f"""
SELECT trade_id, account_id, symbol, create_ts, close_ts, status, type, trade_price, commission, batch_id
FROM ({out["_trades_after"]})
"""
    out["fact_holdings_incremental"] = f"""
WITH t AS ({out["_trades_after"]}),
h AS (SELECT DISTINCT * FROM holding_history WHERE batch_id <= {upto})
SELECT h.hh_h_t_id AS trade_id, h.hh_t_id AS current_trade_id, t.account_id, t.customer_id, t.symbol, t.close_ts,
  t.trade_price AS current_price, h.hh_after_qty AS current_holding, h.batch_id
FROM h JOIN t ON t.trade_id = h.hh_t_id
"""
    return out


# Reference SQL (DuckDB) for the incremental dimensions after batch 3, used to test them:
# each batch's winning change becomes a version on its batch date.
INCREMENTAL_SQL = _incremental_sql()
CUSTOMER_VERSIONS_SQL = INCREMENTAL_SQL.pop("_customer_versions")
TRADES_AFTER_SQL = INCREMENTAL_SQL.pop("_trades_after")


def _fact_incremental_sql():
    cash, _, watches, market = fx._facts_sql(upto=3, account_sql=INCREMENTAL_SQL["dim_account_incremental"])
    market = ("SELECT symbol, dm_date, close_price, fifty_two_week_high, fifty_two_week_high_date, fifty_two_week_low, "
              f"fifty_two_week_low_date, pe_ratio, yield, volume, batch_id FROM ({market})")
    return {"fact_cash_balances_incremental": cash, "fact_watches_incremental": watches,
            "fact_market_history_incremental": market}


# Reference SQL (DuckDB) for the incremental facts after batch 3: the historical rules
# applied to batches 1-3 at once, which loading batch by batch must equal.
FACT_INCREMENTAL_SQL = _fact_incremental_sql()
