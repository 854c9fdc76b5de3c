"""Historical loads of the facts: cash balances, holdings, watches and market history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions.dates import quarter_start
from dimforge.operators.pairing import open_close_periods
from dimforge.operators.rows import latest_per_key, spread
from dimforge.operators.versions import join_as_of
from dimforge.operators.windows import rolling_extremes
from dimforge.plans.warehouse import Warehouse, historical

# Cash -------------------------------------------------------------------------------

FACT_CASH_COLUMNS = ["account_id", "customer_id", "balance_date", "cash", "batch_id"]


def daily_cash(cash: DataFrame) -> DataFrame:
    """Distinct cash rows summed per account and calendar day.  Rows move once, by account and day."""
    days = spread(cash.withColumn("balance_date", F.to_date("ct_dts")), "ct_ca_id", "balance_date")
    return (days.dropDuplicates()
                .groupBy(F.col("ct_ca_id").alias("account_id"), "balance_date")
                .agg(F.sum("ct_amt").alias("net"), F.max("batch_id").alias("batch_id"),
                     F.count(F.lit(1)).alias("transactions")))


def running_balances(daily: DataFrame) -> DataFrame:
    """Running total of the daily nets per account.  One row per account and day keeps each
    window partition bounded by the number of days, even for the busiest account."""
    w = Window.partitionBy("account_id").orderBy("balance_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cash", F.sum("net").over(w).cast("decimal(18,2)"))


def build_fact_cash_balances(cash: DataFrame, dim_account: DataFrame) -> DataFrame:
    balances = running_balances(daily_cash(cash))
    with_owner = join_as_of(balances, dim_account, {"account_id": "account_id"}, "balance_date",
                            {"customer_id": "customer_id"})
    return with_owner.select(*FACT_CASH_COLUMNS)


@historical("fact_cash_balances")
def _fact_cash_balances(wh: Warehouse) -> DataFrame:
    cash = wh.source("cash_transaction").where(F.col("batch_id") == 1)
    return build_fact_cash_balances(cash, wh.table("dim_account"))


# Holdings ---------------------------------------------------------------------------

FACT_HOLDINGS_COLUMNS = ["trade_id", "current_trade_id", "account_id", "customer_id", "symbol", "company_id",
                         "close_ts", "current_price", "current_holding", "batch_id"]


def build_fact_holdings(holdings: DataFrame, dim_trade: DataFrame, batch_id=None) -> DataFrame:
    """Holding changes keyed through the trade that made them; rows without that trade drop.  Rows move once, by that trade."""
    h = spread(holdings, "hh_t_id").dropDuplicates().select(
        F.col("hh_h_t_id").alias("trade_id"), F.col("hh_t_id").alias("current_trade_id"),
        F.col("hh_after_qty").alias("current_holding"),
        (F.col("batch_id") if batch_id is None else F.lit(batch_id)).alias("batch_id"))
    t = dim_trade.select(F.col("trade_id").alias("current_trade_id"), "account_id", "customer_id", "symbol",
                         "company_id", "close_ts", F.col("trade_price").alias("current_price"))
    return h.join(t, "current_trade_id", "inner").select(*FACT_HOLDINGS_COLUMNS)


@historical("fact_holdings")
def _fact_holdings(wh: Warehouse) -> DataFrame:
    holdings = wh.source("holding_history").where(F.col("batch_id") == 1)
    return build_fact_holdings(holdings, wh.table("dim_trade"), batch_id=1)


# Watches ----------------------------------------------------------------------------

FACT_WATCHES_COLUMNS = ["customer_id", "symbol", "placed_ts", "date_placed", "date_removed", "batch_id"]


def build_fact_watches(watch_rows: DataFrame) -> DataFrame:
    """Watch periods per customer and symbol: placement paired with the next removal.  Rows move once, by these two."""
    ev = spread(watch_rows, "w_c_id", "w_s_symb").dropDuplicates().select(
        F.col("w_c_id").alias("customer_id"), F.col("w_s_symb").alias("symbol"), "w_dts", "w_action",
        "batch_id", F.coalesce(F.col("cdc_dsn"), F.lit(-1)).alias("_dsn"))
    periods = open_close_periods(ev, ["customer_id", "symbol"], "w_dts", "w_action", "ACTV", "CNCL",
                                 order=["batch_id", "_dsn"])
    return periods.select(
        "customer_id", "symbol", F.col("w_dts").alias("placed_ts"), F.to_date("w_dts").alias("date_placed"),
        F.to_date("close_ts").alias("date_removed"), "batch_id")


@historical("fact_watches")
def _fact_watches(wh: Warehouse) -> DataFrame:
    return build_fact_watches(wh.source("watch_history").where(F.col("batch_id") == 1))


# Market history ---------------------------------------------------------------------

FACT_MARKET_COLUMNS = ["symbol", "company_id", "dm_date", "pe_ratio", "yield", "fifty_two_week_high",
                       "fifty_two_week_high_date", "fifty_two_week_low", "fifty_two_week_low_date", "close_price",
                       "day_high", "day_low", "volume", "batch_id"]


def winning_daily_prices(market: DataFrame) -> DataFrame:
    """One row per symbol and date: highest batch, then highest change sequence (NULLs lowest)."""
    return latest_per_key(market, ["dm_s_symb", "dm_date"], ["batch_id", "cdc_dsn"])


def fifty_two_week(daily: DataFrame, wanted: Column | None = None) -> DataFrame:
    """52-week extremes of a (symbol, date)-unique daily price table, for all rows or the ``wanted`` ones."""
    return rolling_extremes(daily, ["dm_s_symb"], "dm_date", "dm_high", "dm_low", days=364, prefix="_w_", wanted=wanted)


def trailing_eps(financial: DataFrame) -> DataFrame:
    """Per company and quarter: basic EPS summed over that quarter and the three before it
    (by quarter start date), with the number of quarters present in the sum."""
    w = Window.partitionBy("company_id").orderBy("fi_qtr_start_date", "fi_year", "fi_qtr").rowsBetween(-3, 0)
    w_next = Window.partitionBy("company_id").orderBy("fi_qtr_start_date", "fi_year", "fi_qtr")
    return (financial.where(F.col("fi_qtr_start_date").isNotNull())
            .select("company_id", "fi_qtr_start_date",
                    F.sum("fi_basic_eps").over(w).alias("eps4"),
                    F.count(F.lit(1)).over(w).alias("quarters"),
                    F.lead("fi_qtr_start_date").over(w_next).alias("_next_start")))


def eps_for_quarters(company_quarters: DataFrame, financial: DataFrame) -> DataFrame:
    """For each distinct (company_id, quarter start), the EPS of the four latest quarters
    starting before it.  The latest such quarter q satisfies ``q.start < Q <= next.start``
    (or has no successor), an equi-join on company with a range residual."""
    eps = trailing_eps(financial).alias("e")
    cq = company_quarters.alias("q")
    cond = ((F.col("q.company_id") == F.col("e.company_id"))
            & (F.col("e.fi_qtr_start_date") < F.col("q.q_start"))
            & (F.col("e._next_start").isNull() | (F.col("q.q_start") <= F.col("e._next_start"))))
    return cq.join(eps, cond, "left").select(
        F.col("q.company_id").alias("company_id"), F.col("q.q_start").alias("q_start"),
        F.when(F.col("e.quarters") >= 4, F.col("e.eps4")).alias("eps4"))


def build_fact_market_history(market: DataFrame, dim_security: DataFrame, financial: DataFrame,
                              batch_col=None, wanted: Column | None = None) -> DataFrame:
    """Daily market fact: prices, 52-week extremes with dates, yield and price/earnings.

    With ``wanted``, only the days that meet it are returned; prices of the others still count."""
    # All steps up to the 52-week values work per symbol, which has a row a day.
    daily = winning_daily_prices(spread(market, "dm_s_symb"))
    ext = fifty_two_week(daily, wanted)
    with_sec = join_as_of(ext, dim_security, {"dm_s_symb": "symbol"}, "dm_date",
                          {"company_id": "company_id", "dividend": "_dividend"}, how="inner")
    with_sec = with_sec.withColumn("q_start", quarter_start("dm_date"))
    quarters = with_sec.select("company_id", "q_start").distinct()
    eps = eps_for_quarters(quarters, financial)
    joined = with_sec.join(eps, ["company_id", "q_start"], "left")
    close = F.col("dm_close")
    return joined.select(
        F.col("dm_s_symb").alias("symbol"), "company_id", "dm_date",
        F.when(F.col("eps4") != 0, close.cast("double") / F.col("eps4").cast("double")).alias("pe_ratio"),
        F.when(close != 0, F.col("_dividend").cast("double") / close.cast("double") * 100).alias("yield"),
        F.col("_w_high").alias("fifty_two_week_high"), F.col("_w_high_date").alias("fifty_two_week_high_date"),
        F.col("_w_low").alias("fifty_two_week_low"), F.col("_w_low_date").alias("fifty_two_week_low_date"),
        F.col("dm_close").alias("close_price"), F.col("dm_high").alias("day_high"),
        F.col("dm_low").alias("day_low"), F.col("dm_vol").alias("volume"),
        (F.col("batch_id") if batch_col is None else F.lit(batch_col)).alias("batch_id"),
    )


@historical("fact_market_history")
def _fact_market_history(wh: Warehouse) -> DataFrame:
    market = wh.source("daily_market").where(F.col("batch_id") == 1)
    return build_fact_market_history(market, wh.table("dim_security"), wh.table("financial"))


def _facts_sql(upto: int = 1, account_sql: str | None = None):
    """Reference SQL of the facts over batches 1..``upto`` (the historical rules applied to
    all of those batches at once)."""
    from dimforge.plans.dimensions import DIM_ACCOUNT_SQL, DIM_SECURITY_SQL, FINANCIAL_SQL
    from dimforge.plans.trades import DIM_TRADE_SQL

    account_sql = account_sql or DIM_ACCOUNT_SQL
    cash = f"""
WITH dim_account AS ({account_sql}),
c AS (SELECT DISTINCT * FROM cash_transaction WHERE batch_id <= {upto}),
d AS (SELECT ct_ca_id AS account_id, CAST(ct_dts AS DATE) AS balance_date, sum(ct_amt) AS net,
        max(batch_id) AS batch_id FROM c GROUP BY 1, 2)
SELECT d.account_id, a.customer_id, d.balance_date,
  CAST((SELECT sum(e.net) FROM d e WHERE e.account_id = d.account_id AND e.balance_date <= d.balance_date)
       AS DECIMAL(18,2)) AS cash,
  d.batch_id
FROM d LEFT JOIN dim_account a ON a.account_id = d.account_id
  AND a.effective_date <= d.balance_date AND d.balance_date < a.end_date
"""
    holdings = f"""
WITH dim_trade AS ({DIM_TRADE_SQL}),
h AS (SELECT DISTINCT * FROM holding_history WHERE batch_id = 1)
SELECT h.hh_h_t_id AS trade_id, h.hh_t_id AS current_trade_id, t.account_id, t.customer_id, t.symbol, t.company_id,
  t.close_ts, t.trade_price AS current_price, h.hh_after_qty AS current_holding, 1 AS batch_id
FROM h JOIN dim_trade t ON t.trade_id = h.hh_t_id
"""
    # Watches by brute force: a placement opens a watch when the customer and symbol's
    # latest earlier event (in time, placements first) is a removal or there is none; the
    # watch ends at the first later removal.
    watches = f"""
WITH e AS (
  SELECT DISTINCT w_c_id, w_s_symb, w_dts, w_action, CASE WHEN w_action = 'ACTV' THEN 0 ELSE 1 END AS r,
    coalesce(cdc_dsn, -1) AS dsn, batch_id
  FROM watch_history WHERE batch_id <= {upto} AND w_action IN ('ACTV', 'CNCL')),
o AS (
  SELECT e.*, (SELECT p.w_action FROM e p WHERE p.w_c_id = e.w_c_id AND p.w_s_symb = e.w_s_symb
      AND (p.w_dts, p.r, p.batch_id, p.dsn) < (e.w_dts, e.r, e.batch_id, e.dsn)
      ORDER BY p.w_dts DESC, p.r DESC, p.batch_id DESC, p.dsn DESC LIMIT 1) AS prev
  FROM e)
SELECT o.w_c_id AS customer_id, o.w_s_symb AS symbol, o.w_dts AS placed_ts, CAST(o.w_dts AS DATE) AS date_placed,
  (SELECT CAST(min(x.w_dts) AS DATE) FROM e x WHERE x.w_c_id = o.w_c_id AND x.w_s_symb = o.w_s_symb
     AND x.w_action = 'CNCL' AND (x.w_dts, x.r) > (o.w_dts, o.r)) AS date_removed,
  o.batch_id
FROM o WHERE o.w_action = 'ACTV' AND (o.prev IS NULL OR o.prev = 'CNCL')
"""
    market = f"""
WITH dim_security AS ({DIM_SECURITY_SQL}),
financial AS ({FINANCIAL_SQL}),
m AS (
  SELECT * FROM (SELECT DISTINCT * FROM daily_market WHERE batch_id <= {upto})
  QUALIFY row_number() OVER (PARTITION BY dm_s_symb, dm_date ORDER BY batch_id DESC, cdc_dsn DESC NULLS LAST, dm_close DESC,
                                   dm_high DESC, dm_low DESC, dm_vol DESC) = 1),
w AS (
  SELECT a.dm_s_symb, a.dm_date, max(b.dm_high) AS hi, min(b.dm_low) AS lo
  FROM m a JOIN m b ON a.dm_s_symb = b.dm_s_symb AND b.dm_date BETWEEN a.dm_date - INTERVAL 364 DAY AND a.dm_date
  GROUP BY 1, 2),
x AS (
  SELECT m.*, w.hi, w.lo,
    (SELECT min(b.dm_date) FROM m b WHERE b.dm_s_symb = m.dm_s_symb AND b.dm_high = w.hi
       AND b.dm_date BETWEEN m.dm_date - INTERVAL 364 DAY AND m.dm_date) AS hi_date,
    (SELECT min(b.dm_date) FROM m b WHERE b.dm_s_symb = m.dm_s_symb AND b.dm_low = w.lo
       AND b.dm_date BETWEEN m.dm_date - INTERVAL 364 DAY AND m.dm_date) AS lo_date
  FROM m JOIN w USING (dm_s_symb, dm_date)),
s AS (
  SELECT x.*, s.company_id, s.dividend FROM x JOIN dim_security s ON s.symbol = x.dm_s_symb
    AND s.effective_date <= x.dm_date AND x.dm_date < s.end_date),
q AS (
  SELECT s.*, (SELECT CASE WHEN count(*) = 4 THEN sum(f.fi_basic_eps) END FROM (
      SELECT fi_basic_eps FROM financial f WHERE f.company_id = s.company_id
        AND f.fi_qtr_start_date < date_trunc('quarter', s.dm_date)
      ORDER BY f.fi_qtr_start_date DESC, f.fi_year DESC, f.fi_qtr DESC LIMIT 4) f) AS eps4
  FROM s)
SELECT dm_s_symb AS symbol, company_id, dm_date,
  CASE WHEN eps4 <> 0 THEN CAST(dm_close AS DOUBLE) / CAST(eps4 AS DOUBLE) END AS pe_ratio,
  CASE WHEN dm_close <> 0 THEN CAST(dividend AS DOUBLE) / CAST(dm_close AS DOUBLE) * 100 END AS yield,
  hi AS fifty_two_week_high, hi_date AS fifty_two_week_high_date, lo AS fifty_two_week_low,
  lo_date AS fifty_two_week_low_date, dm_close AS close_price, dm_high AS day_high, dm_low AS day_low,
  dm_vol AS volume, batch_id
FROM q
"""
    return cash, holdings, watches, market


# Reference SQL (DuckDB) for the historical facts, used to test them.
FACT_CASH_BALANCES_SQL, FACT_HOLDINGS_SQL, FACT_WATCHES_SQL, FACT_MARKET_HISTORY_SQL = _facts_sql()
