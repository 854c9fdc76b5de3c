"""The trade dimension: historical load and incremental merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.functions.codes import MARKET_TRADE_TYPES, trade_status_name, trade_type_name
from dimforge.functions.text import clean
from dimforge.operators.rows import latest_per_key, spread
from dimforge.operators.versions import join_as_of
from dimforge.plans.storage import stage
from dimforge.plans.warehouse import Warehouse, historical, incremental

DIM_TRADE_COLUMNS = ["trade_id", "account_id", "customer_id", "broker_id", "symbol", "company_id", "create_ts",
                     "close_ts", "status", "type", "cash_flag", "quantity", "bid_price", "executed_by",
                     "trade_price", "fee", "commission", "tax", "batch_id"]


def trade_milestones(history: DataFrame) -> DataFrame:
    """Per trade: earliest pending, submitted and closing (completed or canceled) time.

    A conditional aggregate over the status history; repeated history rows do not matter."""
    st = F.col("th_st_id")
    return history.groupBy(F.col("th_t_id").alias("trade_id")).agg(
        F.min(F.when(st == "PNDG", F.col("th_dts"))).alias("_pndg"),
        F.min(F.when(st == "SBMT", F.col("th_dts"))).alias("_sbmt"),
        F.min(F.when(st.isin("CMPT", "CNCL"), F.col("th_dts"))).alias("close_ts"),
    )


def creation_time(type_col: str = "t_tt_id") -> F.Column:
    """Created when pending; market orders (which skip pending) when submitted."""
    market = F.col(type_col).isin(*MARKET_TRADE_TYPES)
    return F.least(F.col("_pndg"), F.when(market, F.col("_sbmt")))


def trade_measures() -> list[F.Column]:
    """Decoded and cleaned trade attributes taken from a trade feed row."""
    return [
        trade_status_name("t_st_id").alias("status"),
        trade_type_name("t_tt_id").alias("type"),
        F.col("t_is_cash").alias("cash_flag"),
        F.col("t_qty").alias("quantity"),
        F.col("t_bid_price").alias("bid_price"),
        clean("t_exec_name").alias("executed_by"),
        F.col("t_trade_price").alias("trade_price"),
        F.col("t_chrg").alias("fee"),
        F.col("t_comm").alias("commission"),
        F.col("t_tax").alias("tax"),
    ]


def attach_trade_keys(trades: DataFrame, dim_account: DataFrame, dim_security: DataFrame) -> DataFrame:
    """Customer and broker from the account version, company from the security version,
    each valid on the trade's creation date; NULL when none is valid."""
    t = trades.withColumn("_create_date", F.to_date("create_ts"))
    t = join_as_of(t, dim_account, {"account_id": "account_id"}, "_create_date",
                   {"customer_id": "customer_id", "broker_id": "broker_id"})
    t = join_as_of(t, dim_security, {"symbol": "symbol"}, "_create_date", {"company_id": "company_id"})
    return t.drop("_create_date")


def build_dim_trade(trade_rows: DataFrame, history: DataFrame, dim_account: DataFrame,
                    dim_security: DataFrame) -> DataFrame:
    """One row per historical trade with lifecycle times and the dimension keys at creation.

    Should the extract carry a trade more than once, its latest row (by status time) wins."""
    # Rows move once, by trade: choosing the latest row and finding its times need no further move.  Summing up
    # times before they move would take memory for nearly every trade in every task that reads them.
    trade_rows = latest_per_key(spread(trade_rows, "t_id"), ["t_id"], ["t_dts"])
    t = trade_rows.join(trade_milestones(spread(history, "th_t_id")), trade_rows["t_id"] == F.col("trade_id"), "left")
    shaped = t.select(
        F.col("t_id").alias("trade_id"), F.col("t_ca_id").alias("account_id"), F.col("t_s_symb").alias("symbol"),
        creation_time().alias("create_ts"), "close_ts", *trade_measures(), F.col("batch_id"))
    return attach_trade_keys(shaped, dim_account, dim_security).select(*DIM_TRADE_COLUMNS)


def batch_trade_rows(wh: Warehouse, batch_id: int) -> DataFrame:
    """The batch's trade feed rows for the trade loads.  Failing rows are always written to
    the quarantine table; with ``wh.quarantine_trades`` they are also kept out of the loads."""
    from dimforge.plans.audit import validate_trade_feed

    rows = wh.source("trade_feed").where(F.col("batch_id") == batch_id)
    return validate_trade_feed(rows)[0] if wh.quarantine_trades else rows


@historical("trade_quarantine")
def _trade_quarantine(wh: Warehouse) -> DataFrame:
    from dimforge.plans.audit import validate_trade_feed

    return validate_trade_feed(wh.source("trade_feed").where(F.col("batch_id") == 1))[1]


@incremental("trade_quarantine")
def _trade_quarantine_batch(wh: Warehouse, batch_id: int) -> DataFrame:
    from dimforge.plans.audit import validate_trade_feed

    return validate_trade_feed(wh.source("trade_feed").where(F.col("batch_id") == batch_id))[1]


def _valid_trades(wh: Warehouse, batch_id: int = 1) -> DataFrame:
    """The batch's trade feed rows that break no rule, for users who want no others."""
    from dimforge.plans.audit import validate_trade_feed

    return validate_trade_feed(wh.source("trade_feed").where(F.col("batch_id") == batch_id))[0]


historical("trade_valid")(_valid_trades)
incremental("trade_valid")(_valid_trades)


@historical("dim_trade")
def _dim_trade(wh: Warehouse) -> DataFrame:
    rows = batch_trade_rows(wh, 1)
    return build_dim_trade(rows, wh.source("trade_history"), wh.table("dim_account"), wh.table("dim_security"))


def merge_trade_batch(dim_trade: DataFrame, batch_rows: DataFrame, batch_id: int, dim_account: DataFrame,
                      dim_security: DataFrame) -> DataFrame:
    """Merge one batch of trade change rows into the trade dimension.

    Per trade the row with the highest change sequence wins.  New trades are created at
    the time of their insert row in this batch and take dimension keys as of that date.
    Every touched trade takes the winning row's status and measures; its close time is
    the row's time when the status is completed or canceled, else the old close time.
    Existing trades keep their creation time and keys.  Untouched trades are unchanged.
    """
    inserts = (batch_rows.where(F.col("cdc_flag") == "I").groupBy("t_id")
                         .agg(F.min("t_dts").alias("_insert_ts")))
    winners = latest_per_key(batch_rows, ["t_id"], ["cdc_dsn"]).join(inserts, "t_id", "left")
    closing = F.col("t_st_id").isin("CMPT", "CNCL")
    changes = winners.select(
        F.col("t_id").alias("trade_id"), F.col("t_ca_id").alias("_account_id"), F.col("t_s_symb").alias("_symbol"),
        F.col("_insert_ts"), F.when(closing, F.col("t_dts")).alias("_close_ts"), *trade_measures())
    # Stored changes have a known size, so that Spark finds their trades without moving the whole dimension.
    changes, _ = stage(changes, "trade_changes")
    old = dim_trade.join(changes.select("trade_id"), "trade_id", "left_semi").alias("o")
    joined = changes.alias("c").join(old, "trade_id", "left")
    existing = F.col("o.batch_id").isNotNull()
    merged = joined.select(
        "trade_id",
        F.when(existing, F.col("o.account_id")).otherwise(F.col("c._account_id")).alias("account_id"),
        F.when(existing, F.col("o.symbol")).otherwise(F.col("c._symbol")).alias("symbol"),
        F.when(existing, F.col("o.create_ts")).otherwise(F.col("c._insert_ts")).alias("create_ts"),
        F.coalesce(F.col("c._close_ts"), F.col("o.close_ts")).alias("close_ts"),
        *[F.col(f"c.{m}").alias(m) for m in ("status", "type", "cash_flag", "quantity", "bid_price", "executed_by",
                                             "trade_price", "fee", "commission", "tax")],
        F.lit(batch_id).alias("batch_id"),
        existing.alias("_existing"),
        F.col("o.customer_id").alias("_o_customer"), F.col("o.broker_id").alias("_o_broker"),
        F.col("o.company_id").alias("_o_company"),
    )
    new_trades = attach_trade_keys(merged.where(~F.col("_existing")), dim_account, dim_security)
    kept_keys = (merged.where(F.col("_existing"))
                 .withColumn("customer_id", F.col("_o_customer")).withColumn("broker_id", F.col("_o_broker"))
                 .withColumn("company_id", F.col("_o_company")))
    touched = new_trades.select(*DIM_TRADE_COLUMNS).unionByName(kept_keys.select(*DIM_TRADE_COLUMNS))
    untouched = dim_trade.join(changes.select("trade_id"), "trade_id", "left_anti")
    return untouched.select(*DIM_TRADE_COLUMNS).unionByName(touched)


@incremental("dim_trade")
def _dim_trade_batch(wh: Warehouse, batch_id: int) -> DataFrame:
    rows = batch_trade_rows(wh, batch_id)
    return merge_trade_batch(wh.table("dim_trade", batch_id - 1), rows, batch_id,
                             wh.table("dim_account", batch_id), wh.table("dim_security"))


def _dim_trade_sql() -> str:
    from dimforge.plans.dimensions import DIM_ACCOUNT_SQL, DIM_SECURITY_SQL

    return f"""
WITH dim_account AS ({DIM_ACCOUNT_SQL}),
dim_security AS ({DIM_SECURITY_SQL}),
h AS (
  SELECT th_t_id, min(th_dts) FILTER (WHERE th_st_id = 'PNDG') AS pndg,
    min(th_dts) FILTER (WHERE th_st_id = 'SBMT') AS sbmt,
    min(th_dts) FILTER (WHERE th_st_id IN ('CMPT', 'CNCL')) AS close_ts
  FROM trade_history GROUP BY 1),
t AS (
  SELECT f.*, least(h.pndg, CASE WHEN f.t_tt_id IN ('TMB', 'TMS') THEN h.sbmt END) AS create_ts, h.close_ts
  FROM (SELECT * FROM trade_feed WHERE batch_id = 1
        QUALIFY row_number() OVER (PARTITION BY t_id ORDER BY t_dts DESC NULLS LAST, cdc_flag DESC NULLS LAST,
          cdc_dsn DESC NULLS LAST, t_dts DESC NULLS LAST, t_st_id DESC NULLS LAST, t_tt_id DESC NULLS LAST,
          t_is_cash DESC NULLS LAST, t_s_symb DESC NULLS LAST, t_qty DESC NULLS LAST, t_bid_price DESC NULLS LAST,
          t_ca_id DESC NULLS LAST, t_exec_name DESC NULLS LAST, t_trade_price DESC NULLS LAST, t_chrg DESC NULLS LAST,
          t_comm DESC NULLS LAST, t_tax DESC NULLS LAST) = 1) f
  LEFT JOIN h ON h.th_t_id = f.t_id)
SELECT t.t_id AS trade_id, t.t_ca_id AS account_id, a.customer_id, a.broker_id, t.t_s_symb AS symbol, s.company_id,
  t.create_ts, t.close_ts,
  CASE t.t_st_id WHEN 'PNDG' THEN 'Pending' WHEN 'SBMT' THEN 'Submitted' WHEN 'CMPT' THEN 'Completed'
    WHEN 'CNCL' THEN 'Canceled' ELSE t.t_st_id END AS status,
  CASE t.t_tt_id WHEN 'TMB' THEN 'Market Buy' WHEN 'TMS' THEN 'Market Sell' WHEN 'TLB' THEN 'Limit Buy'
    WHEN 'TLS' THEN 'Limit Sell' WHEN 'TSL' THEN 'Stop Loss' ELSE t.t_tt_id END AS type,
  t.t_is_cash AS cash_flag, t.t_qty AS quantity, t.t_bid_price AS bid_price,
  nullif(trim(t.t_exec_name), '') AS executed_by, t.t_trade_price AS trade_price, t.t_chrg AS fee,
  t.t_comm AS commission, t.t_tax AS tax, t.batch_id
FROM t
LEFT JOIN dim_account a ON a.account_id = t.t_ca_id
  AND a.effective_date <= CAST(t.create_ts AS DATE) AND CAST(t.create_ts AS DATE) < a.end_date
LEFT JOIN dim_security s ON s.symbol = t.t_s_symb
  AND s.effective_date <= CAST(t.create_ts AS DATE) AND CAST(t.create_ts AS DATE) < s.end_date
"""


# Reference SQL (DuckDB) for the historical trade dimension, used to test it.
DIM_TRADE_SQL = _dim_trade_sql()
