"""Wide tables and statements over the loaded warehouse, and the code tables that describe its codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions.codes import trade_status_name, trade_type_name
from dimforge.functions.marketing import first_matching_tag
from dimforge.functions.text import clean
from dimforge.operators.rows import latest_per_key, spread
from dimforge.operators.versions import join_as_of
from dimforge.plans.facts import winning_daily_prices
from dimforge.plans.prospects import identity_condition, identity_keys
from dimforge.plans.warehouse import Warehouse, historical, incremental
from dimforge.sources import finwire as fw


def customer_tax_rates(dim_customer: DataFrame, tax_rate: DataFrame) -> DataFrame:
    """National and local tax rate of every customer version: one code table joined in two roles."""
    rates = tax_rate.dropDuplicates(["tx_id"])
    out = dim_customer.select("customer_id", "effective_date", "national_tax_id", "local_tax_id")
    for role in ("national", "local"):
        side = rates.select(F.col("tx_id").alias(f"{role}_tax_id"), clean("tx_name").alias(f"{role}_tax_rate_desc"),
                            F.col("tx_rate").alias(f"{role}_tax_rate"))
        out = out.join(side, f"{role}_tax_id", "left")
    return out.select("customer_id", "effective_date", "national_tax_rate_desc", "national_tax_rate",
                      "local_tax_rate_desc", "local_tax_rate")


def latest_trades(trade_feed: DataFrame, dim_trade: DataFrame) -> DataFrame:
    """The latest feed row of every trade with the trade's creation time."""
    rows = latest_per_key(spread(trade_feed, "t_id"), ["t_id"], ["batch_id", "cdc_dsn", "t_dts"])
    return rows.join(dim_trade.select(F.col("trade_id").alias("t_id"), "create_ts"), "t_id", "left")


def trade_type_breakdown(trade_feed: DataFrame, dim_trade: DataFrame, trade_type: DataFrame) -> DataFrame:
    """Trades, volume and fees per creation month and type; types that the code table lacks stay unnamed."""
    totals = latest_trades(trade_feed, dim_trade).groupBy(
        F.trunc("create_ts", "month").alias("month"), F.col("t_tt_id").alias("type_id")).agg(
        F.count(F.lit(1)).alias("trades"), F.sum("t_qty").alias("volume"),
        F.sum("t_chrg").cast("decimal(20,2)").alias("fees"))
    types = trade_type.dropDuplicates(["tt_id"]).select(
        F.col("tt_id").alias("type_id"), F.col("tt_name").alias("type"), F.col("tt_is_sell").alias("is_sell"),
        F.col("tt_is_mrkt").alias("is_market"))
    return totals.join(types, "type_id", "left").select("month", "type_id", "type", "is_sell", "is_market", "trades",
                                                        "volume", "fees")


def industry_sector_earnings(financial: DataFrame, dim_company: DataFrame, industry: DataFrame) -> DataFrame:
    """Quarterly revenue and earnings per industry (the company's at the quarter's start) and per sector."""
    def amounts(companies: Column) -> list[Column]:
        return [companies.alias("companies"),
                *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(24,2)").alias(c) for c in ("revenue", "earnings")]]

    placed = join_as_of(financial, dim_company, {"company_id": "company_id"}, "fi_qtr_start_date",
                        {"industry_id": "industry_id"})
    placed = placed.withColumnsRenamed({"fi_revenue": "revenue", "fi_net_earn": "earnings"})
    names = industry.dropDuplicates(["in_id"]).select(
        F.col("in_id").alias("industry_id"), F.col("in_name").alias("industry_name"), F.col("in_sc_id").alias("sector_id"))
    industries = (placed.groupBy("industry_id", "fi_year", "fi_qtr").agg(*amounts(F.count(F.lit(1))))
                  .join(names, "industry_id", "left"))
    sectors = industries.groupBy("sector_id", "fi_year", "fi_qtr").agg(*amounts(F.sum("companies")))
    missing = F.lit(None).cast("string")
    columns = ["level", "sector_id", "industry_id", "fi_year", "fi_qtr", "industry_name", "companies", "revenue", "earnings"]
    return industries.withColumn("level", F.lit("industry")).select(columns).unionByName(
        sectors.withColumns({"level": F.lit("sector"), "industry_id": missing, "industry_name": missing}).select(columns))


def code_uses(source) -> list[tuple[str, str, DataFrame]]:
    """Where the feeds use codes: code table, feed, and the feed's rows with their codes as an array."""
    lines = source("finwire").where(~F.col("file_name").contains("_audit"))
    kind, tax = fw.record_type("line"), "customer.tax_info"
    status = F.when(kind == "CMP", F.substring("line", 89, 4)).when(kind == "SEC", F.substring("line", 40, 4))
    uses = [
        ("trade_type", "trade_feed", source("trade_feed"), ["t_tt_id"]),
        ("status_type", "trade_feed", source("trade_feed"), ["t_st_id"]),
        ("status_type", "trade_history", source("trade_history"), ["th_st_id"]),
        ("status_type", "customer_cdc", source("customer_cdc"), ["c_st_id"]),
        ("status_type", "account_cdc", source("account_cdc"), ["ca_st_id"]),
        ("status_type", "finwire", lines, [status]),
        ("industry", "finwire", lines.where(kind == "CMP"), [F.substring("line", 93, 2)]),
        ("tax_rate", "customer_mgmt", source("customer_mgmt"), [f"{tax}.c_lcl_tx_id", f"{tax}.c_nat_tx_id"]),
        ("tax_rate", "customer_cdc", source("customer_cdc"), ["c_lcl_tx_id", "c_nat_tx_id"]),
    ]
    return [(table, feed, rows.select(F.array(*[clean(c) for c in codes]).alias("codes"))) for table, feed, rows, codes in uses]


#: The key column of each code table.
CODE_KEYS = {"trade_type": "tt_id", "status_type": "st_id", "industry": "in_id", "tax_rate": "tx_id"}


def undefined_codes(source) -> DataFrame:
    """Codes that the feeds use and the code tables lack, with the number of rows that carry them.

    ``source`` gives a feed or code table by name. Codes are trimmed; blank ones don't count, and
    a row that carries a code twice counts once.
    """
    used = known = None
    for table, feed, rows in code_uses(source):
        counts = (rows.select(F.explode(F.array_distinct("codes")).alias("code")).where("code is not null")
                  .groupBy("code").agg(F.count(F.lit(1)).alias("row_count"))
                  .select(F.lit(table).alias("code_table"), F.lit(feed).alias("feed"), "code", "row_count"))
        used = counts if used is None else used.unionByName(counts)
    for table, key in CODE_KEYS.items():
        codes = source(table).select(F.lit(table).alias("code_table"), clean(key).alias("code"))
        known = codes if known is None else known.unionByName(codes)
    return used.join(known, ["code_table", "code"], "left_anti").select("code_table", "feed", "code", "row_count")


def customer_prospect_profile(dim_customer: DataFrame, prospect: DataFrame) -> DataFrame:
    """Each current customer with the smallest-numbered prospect that has the same name and address."""
    keyed = identity_keys(prospect.withColumn("tag", first_matching_tag()))
    keys = [c for c in keyed.columns if c.startswith("_k_")]
    per_key = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("matches"),
                                       F.min(F.struct("agency_id", "credit_rating", "net_worth", "tag")).alias("first"))
    people = identity_keys(dim_customer.where("is_current"))
    return people.join(per_key, identity_condition(people, per_key), "left").select(
        "customer_id", "first.agency_id", F.col("first.credit_rating").cast("bigint").alias("credit_rating"),
        F.col("first.net_worth").cast("bigint").alias("net_worth"), F.col("first.tag").alias("marketing_nameplate"),
        F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"))


def build_trade_mart(trades: DataFrame, dim_account: DataFrame, dim_customer: DataFrame, dim_broker: DataFrame,
                     dim_security: DataFrame, dim_company: DataFrame, industry: DataFrame) -> DataFrame:
    """One wide row per trade with the details that were valid on its creation date; unknown ones are NULL."""
    t = trades.select(
        F.col("t_id").alias("trade_id"), "create_ts", trade_status_name("t_st_id").alias("status"),
        trade_type_name("t_tt_id").alias("type"), F.col("t_s_symb").alias("symbol"), F.col("t_ca_id").alias("account_id"),
        F.col("t_qty").alias("quantity"), (F.col("t_trade_price") * F.col("t_qty")).cast("decimal(24,2)").alias("trade_value"),
        F.to_date("create_ts").alias("created"))
    t = join_as_of(t, dim_account, {"account_id": "account_id"}, "created",
                   {"customer_id": "customer_id", "broker_id": "broker_id"})
    t = join_as_of(t, dim_customer, {"customer_id": "customer_id"}, "created",
                   {"tier": "customer_tier", "state_prov": "customer_state"})
    t = join_as_of(t, dim_security, {"symbol": "symbol"}, "created",
                   {"name": "security_name", "exchange_id": "exchange_id", "company_id": "company_id"})
    t = join_as_of(t, dim_company, {"company_id": "company_id"}, "created",
                   {"name": "company_name", "sp_rating": "sp_rating", "industry_id": "industry_id"})
    t = t.join(dim_broker.select("broker_id", F.col("branch").alias("broker_branch")), "broker_id", "left")
    t = t.join(industry.dropDuplicates(["in_id"]).select(F.col("in_id").alias("industry_id"),
                                                         F.col("in_name").alias("industry_name")), "industry_id", "left")
    return t.select("trade_id", "create_ts", "status", "type", "symbol", "account_id", "customer_id",
                    F.col("customer_tier").cast("int").alias("customer_tier"), "customer_state", "broker_id",
                    "broker_branch", "security_name", "exchange_id", "company_id", "company_name", "sp_rating",
                    "industry_name", "quantity", "trade_value")


@historical("trade_mart")
def _trade_mart(wh: Warehouse) -> DataFrame:
    return _trade_mart_batch(wh, 1)


@incremental("trade_mart")
def _trade_mart_batch(wh: Warehouse, batch_id: int) -> DataFrame:
    feed = wh.source("trade_feed").where(F.col("batch_id") <= batch_id)
    tables = ("dim_account", "dim_customer", "dim_broker", "dim_security", "dim_company")
    return build_trade_mart(latest_trades(feed, wh.table("dim_trade", batch_id)),
                            *[wh.table(name, batch_id) for name in tables], wh.source("industry"))


def _months_until_next(df: DataFrame, keys: list[str], last: Column) -> DataFrame:
    """Repeat each row, one per key and ``month``, for every month until the key's next row or ``last``."""
    following = F.lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    until = F.coalesce(F.add_months(following, -1), last)
    return df.where(F.col("month") <= last).withColumn("until", until).withColumn(
        "month", F.explode(F.sequence("month", "until", F.expr("interval 1 month")))).drop("until")


def account_monthly_statements(cash: DataFrame, fact_holdings: DataFrame, market: DataFrame, last_day) -> DataFrame:
    """Cash and open positions of every account at each month's end, from its first activity to ``last_day``'s month.

    Cash and positions are first reduced to one row per account (and symbol) and month, so that
    the windows see months, not transactions. A position without any price so far adds nothing.
    """
    last = F.trunc(F.lit(last_day).cast("date"), "month")
    month = lambda c: F.trunc(c, "month").alias("month")
    flows = cash.dropDuplicates().groupBy(F.col("ct_ca_id").alias("account_id"), month("ct_dts")).agg(
        F.sum("ct_amt").alias("net"))
    changes = fact_holdings.where("close_ts is not null and account_id is not null").groupBy(
        "account_id", "symbol", month("close_ts")).agg(
        F.max(F.struct("close_ts", "current_trade_id", "current_holding")).alias("latest"))
    held = _months_until_next(changes.select("account_id", "symbol", "month", F.col("latest.current_holding").alias("held")),
                              ["account_id", "symbol"], last).where("held <> 0")
    closes = winning_daily_prices(market).groupBy(F.col("dm_s_symb").alias("symbol"), month("dm_date")).agg(
        F.max(F.struct("dm_date", "dm_close")).alias("latest"))
    prices = _months_until_next(closes.select("symbol", "month", F.col("latest.dm_close").alias("price")), ["symbol"], last)
    values = held.join(prices, ["symbol", "month"], "left").groupBy("account_id", "month").agg(
        F.count(F.lit(1)).alias("positions"), F.sum(F.col("held") * F.col("price")).alias("market_value"),
        F.count(F.when(F.col("price").isNull(), 1)).alias("unpriced"))
    active = flows.select("account_id", "month").unionByName(changes.select("account_id", "month"))
    spine = active.groupBy("account_id").agg(F.min("month").alias("first")).where(F.col("first") <= last).select(
        "account_id", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month"))
    rows = spine.join(flows, ["account_id", "month"], "left").join(values, ["account_id", "month"], "left")
    net, zero = F.coalesce("net", F.lit(0)), F.lit(0)
    closing = F.sum(net).over(Window.partitionBy("account_id").orderBy("month"))
    return rows.select(
        "account_id", "month", (closing - net).cast("decimal(20,2)").alias("opening_cash"),
        net.cast("decimal(20,2)").alias("net_cash"), closing.cast("decimal(20,2)").alias("closing_cash"),
        F.coalesce("positions", zero).cast("bigint").alias("positions"),
        F.coalesce("market_value", zero).cast("decimal(26,2)").alias("market_value"),
        F.coalesce("unpriced", zero).cast("bigint").alias("unpriced"))


def _marts_sql() -> dict[str, str]:
    from dimforge.plans.dimensions import DIM_BROKER_SQL, DIM_COMPANY_SQL, DIM_SECURITY_SQL, FINANCIAL_SQL
    from dimforge.plans.incremental import CUSTOMER_VERSIONS_SQL, INCREMENTAL_SQL, TRADES_AFTER_SQL

    latest = ("SELECT * FROM trade_feed QUALIFY row_number() OVER (PARTITION BY t_id "
              "ORDER BY batch_id DESC, cdc_dsn DESC NULLS LAST, t_dts DESC) = 1")
    valid = "{v}.effective_date <= CAST(t.create_ts AS DATE) AND CAST(t.create_ts AS DATE) < {v}.end_date"
    rate = "(SELECT min({c}) FROM tax_rate r WHERE r.tx_id = c.{role}_tax_id)"
    newswire = "FROM finwire WHERE NOT contains(file_name, '_audit') AND substr(line, 16, 3) = "
    out = {}
    out["customer_tax_rates"] = "SELECT customer_id, effective_date, " + ", ".join(
        rate.format(c="nullif(trim(tx_name), '')", role=r) + f" AS {r}_tax_rate_desc, "
        + rate.format(c="tx_rate", role=r) + f" AS {r}_tax_rate" for r in ("national", "local")) \
        + f" FROM ({INCREMENTAL_SQL['dim_customer_incremental']}) c"
    out["trade_type_breakdown"] = f"""
SELECT CAST(date_trunc('month', d.create_ts) AS DATE) AS month, t.t_tt_id AS type_id, any_value(y.tt_name) AS type,
  any_value(y.tt_is_sell) AS is_sell, any_value(y.tt_is_mrkt) AS is_market, count(*) AS trades,
  CAST(sum(t.t_qty) AS BIGINT) AS volume, CAST(sum(t.t_chrg) AS DECIMAL(20,2)) AS fees
FROM ({latest}) t LEFT JOIN ({TRADES_AFTER_SQL}) d ON d.trade_id = t.t_id
LEFT JOIN (SELECT DISTINCT * FROM trade_type) y ON y.tt_id = t.t_tt_id GROUP BY 1, 2
"""
    out["industry_sector_earnings"] = f"""
WITH f AS (
  SELECT i.in_sc_id AS sector_id, c.industry_id, f.fi_year, f.fi_qtr, i.in_name, f.fi_revenue, f.fi_net_earn
  FROM ({FINANCIAL_SQL}) f LEFT JOIN ({DIM_COMPANY_SQL}) c ON c.company_id = f.company_id
    AND c.effective_date <= f.fi_qtr_start_date AND f.fi_qtr_start_date < c.end_date
  LEFT JOIN (SELECT DISTINCT * FROM industry) i ON i.in_id = c.industry_id)
SELECT 'industry' AS level, sector_id, industry_id, fi_year, fi_qtr, any_value(in_name) AS industry_name,
  count(*) AS companies, CAST(coalesce(sum(fi_revenue), 0) AS DECIMAL(24,2)) AS revenue,
  CAST(coalesce(sum(fi_net_earn), 0) AS DECIMAL(24,2)) AS earnings FROM f GROUP BY 2, 3, 4, 5
UNION ALL
SELECT 'sector', sector_id, NULL, fi_year, fi_qtr, NULL, count(*), coalesce(sum(fi_revenue), 0),
  coalesce(sum(fi_net_earn), 0) FROM f GROUP BY 2, 4, 5
"""
    out["undefined_code_report"] = f"""
WITH u AS (
  SELECT 'trade_type' AS code_table, 'trade_feed' AS feed, t_tt_id AS code FROM trade_feed
  UNION ALL SELECT 'status_type', 'trade_feed', t_st_id FROM trade_feed
  UNION ALL SELECT 'status_type', 'trade_history', th_st_id FROM trade_history
  UNION ALL SELECT 'status_type', 'customer_cdc', c_st_id FROM customer_cdc
  UNION ALL SELECT 'status_type', 'account_cdc', ca_st_id FROM account_cdc
  UNION ALL SELECT 'status_type', 'finwire', substr(line, 89, 4) {newswire} 'CMP'
  UNION ALL SELECT 'status_type', 'finwire', substr(line, 40, 4) {newswire} 'SEC'
  UNION ALL SELECT 'industry', 'finwire', substr(line, 93, 2) {newswire} 'CMP'
  UNION ALL SELECT 'tax_rate', 'customer_mgmt', customer.tax_info.c_lcl_tx_id FROM customer_mgmt
  UNION ALL SELECT 'tax_rate', 'customer_mgmt', customer.tax_info.c_nat_tx_id FROM customer_mgmt
    WHERE trim(customer.tax_info.c_nat_tx_id) IS DISTINCT FROM trim(customer.tax_info.c_lcl_tx_id)
  UNION ALL SELECT 'tax_rate', 'customer_cdc', c_lcl_tx_id FROM customer_cdc
  UNION ALL SELECT 'tax_rate', 'customer_cdc', c_nat_tx_id FROM customer_cdc
    WHERE trim(c_nat_tx_id) IS DISTINCT FROM trim(c_lcl_tx_id)),
k AS (SELECT 'trade_type' AS code_table, trim(tt_id) AS code FROM trade_type
  UNION ALL SELECT 'status_type', trim(st_id) FROM status_type
  UNION ALL SELECT 'industry', trim(in_id) FROM industry UNION ALL SELECT 'tax_rate', trim(tx_id) FROM tax_rate)
SELECT code_table, feed, trim(code) AS code, count(*) AS row_count FROM u
WHERE trim(code) <> '' AND NOT EXISTS (SELECT 1 FROM k WHERE k.code_table = u.code_table AND k.code = trim(u.code))
GROUP BY 1, 2, 3
"""
    out["trade_mart"] = f"""
WITH t AS (SELECT l.*, d.create_ts FROM ({latest}) l LEFT JOIN ({TRADES_AFTER_SQL}) d ON d.trade_id = l.t_id)
SELECT t.t_id AS trade_id, t.create_ts,
  CASE t.t_st_id WHEN 'PNDG' THEN 'Pending' WHEN 'SBMT' THEN 'Submitted' WHEN 'CMPT' THEN 'Completed'
    WHEN 'CNCL' THEN 'Canceled' ELSE t.t_st_id END AS status,
  coalesce((SELECT min(tt_name) FROM trade_type WHERE tt_id = t.t_tt_id), t.t_tt_id) AS type, t.t_s_symb AS symbol,
  t.t_ca_id AS account_id, a.customer_id, CAST(c.tier AS INTEGER) AS customer_tier, c.state_prov AS customer_state,
  a.broker_id, b.branch AS broker_branch, s.name AS security_name, s.exchange_id, s.company_id, o.name AS company_name,
  o.sp_rating, (SELECT min(in_name) FROM industry WHERE in_id = o.industry_id) AS industry_name, t.t_qty AS quantity,
  CAST(t.t_trade_price * t.t_qty AS DECIMAL(24,2)) AS trade_value
FROM t
LEFT JOIN ({INCREMENTAL_SQL["dim_account_incremental"]}) a ON a.account_id = t.t_ca_id AND {valid.format(v="a")}
LEFT JOIN ({CUSTOMER_VERSIONS_SQL}) c ON c.customer_id = a.customer_id AND {valid.format(v="c")}
LEFT JOIN ({DIM_BROKER_SQL}) b ON b.broker_id = a.broker_id
LEFT JOIN ({DIM_SECURITY_SQL}) s ON s.symbol = t.t_s_symb AND {valid.format(v="s")}
LEFT JOIN ({DIM_COMPANY_SQL}) o ON o.company_id = s.company_id AND {valid.format(v="o")}
"""
    out["account_monthly_statements"] = f"""
WITH h AS (SELECT * FROM ({INCREMENTAL_SQL["fact_holdings_incremental"]}) WHERE close_ts IS NOT NULL AND account_id IS NOT NULL),
c AS (SELECT DISTINCT * FROM cash_transaction),
p AS (SELECT * FROM daily_market QUALIFY row_number() OVER (PARTITION BY dm_s_symb, dm_date
      ORDER BY batch_id DESC, cdc_dsn DESC NULLS LAST) = 1),
first AS (SELECT id, date_trunc('month', min(ts)) AS m FROM (SELECT ct_ca_id AS id, ct_dts AS ts FROM c
          UNION ALL SELECT account_id, close_ts FROM h) GROUP BY 1),
s AS (SELECT id, CAST(unnest(generate_series(m, TIMESTAMP '2017-01-01', INTERVAL 1 MONTH)) AS DATE) AS month FROM first),
cash AS (SELECT s.id, s.month, coalesce(sum(ct_amt) FILTER (WHERE ct_dts < s.month), 0) AS opening,
           coalesce(sum(ct_amt), 0) AS closing
         FROM s LEFT JOIN c ON c.ct_ca_id = s.id AND c.ct_dts < s.month + INTERVAL 1 MONTH GROUP BY 1, 2),
pos AS (SELECT s.id, s.month, h.symbol, arg_max(h.current_holding, (h.close_ts, h.current_trade_id)) AS held
        FROM s JOIN h ON h.account_id = s.id AND h.close_ts < s.month + INTERVAL 1 MONTH GROUP BY 1, 2, 3),
price AS (SELECT m.month, dm_s_symb AS symbol, arg_max(dm_close, dm_date) AS price
          FROM (SELECT DISTINCT month FROM s) m JOIN p ON p.dm_date < m.month + INTERVAL 1 MONTH GROUP BY 1, 2),
val AS (SELECT pos.id, pos.month, count(*) AS n, sum(held * price) AS v, count(*) FILTER (WHERE price IS NULL) AS u
        FROM pos LEFT JOIN price USING (month, symbol) WHERE held <> 0 GROUP BY 1, 2)
SELECT cash.id AS account_id, cash.month, CAST(opening AS DECIMAL(20,2)) AS opening_cash,
  CAST(closing - opening AS DECIMAL(20,2)) AS net_cash, CAST(closing AS DECIMAL(20,2)) AS closing_cash,
  coalesce(n, 0) AS positions, CAST(coalesce(v, 0) AS DECIMAL(26,2)) AS market_value, coalesce(u, 0) AS unpriced
FROM cash LEFT JOIN val USING (id, month)
"""
    return out


# Reference SQL (DuckDB) for the marts and statements, with a lookup or range join per row.
MARTS_SQL = _marts_sql()
