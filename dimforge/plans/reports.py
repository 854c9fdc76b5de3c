"""Analytical reports over the warehouse and the feeds.

Each function takes DataFrames and returns a DataFrame; ``plans.queries`` wires them to
the stored tables.  Exact money sums stay in decimal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions.contact import format_phone, gender_code, phone_parts
from dimforge.functions.dates import month_start, seconds_between
from dimforge.functions.marketing import all_matching_tags, first_matching_tag
from dimforge.functions.text import blank_to_null
from dimforge.operators.fill import patched_state_per_row
from dimforge.operators.rows import latest_per_key
from dimforge.operators.versions import close_intervals, join_as_of
from dimforge.plans.prospects import cleaned_prospects, customer_matches
from dimforge.sources.actions import action_rank, flat_actions


# Trades -----------------------------------------------------------------------------

def broker_trade_summary(dim_trade: DataFrame) -> DataFrame:
    """Per broker and month of creation: completed and canceled trades, traded value, commission."""
    t = dim_trade.where(F.col("broker_id").isNotNull() & F.col("create_ts").isNotNull())
    done = F.col("status") == "Completed"
    return t.groupBy("broker_id", month_start("create_ts").alias("month")).agg(
        F.count(F.when(done, 1)).alias("completed"),
        F.count(F.when(F.col("status") == "Canceled", 1)).alias("canceled"),
        F.coalesce(F.sum(F.when(done, F.col("trade_price") * F.col("quantity"))), F.lit(0))
         .cast("decimal(24,2)").alias("traded_value"),
        F.coalesce(F.sum(F.when(done, F.coalesce(F.col("commission"), F.lit(0)))), F.lit(0))
         .cast("decimal(20,2)").alias("commission"),
    )



def top_traded_symbols(trades: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` symbols with the highest completed trade value per month (ties by symbol)."""
    t = trades.where((F.col("batch_id") == 1) & (F.col("t_st_id") == "CMPT"))
    per = t.groupBy(month_start("t_dts").alias("month"), F.col("t_s_symb").alias("symbol")).agg(
        F.sum(F.col("t_trade_price") * F.col("t_qty")).cast("decimal(24,2)").alias("total_value"),
        F.count(F.lit(1)).alias("trades"))
    w = Window.partitionBy("month").orderBy(F.col("total_value").desc(), F.col("symbol").asc())
    return (per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
               .select("month", "rank", "symbol", "total_value", "trades"))


TOP_TRADED_SYMBOLS_SQL = """
WITH per AS (
  SELECT date_trunc('month', t_dts)::DATE AS month, t_s_symb AS symbol,
         CAST(sum(t_trade_price * t_qty) AS DECIMAL(24,2)) AS total_value, count(*) AS trades
  FROM trade_feed WHERE batch_id = 1 AND t_st_id = 'CMPT' GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY total_value DESC, symbol ASC) AS INT) AS rank
  FROM per)
SELECT month, rank, symbol, total_value, trades FROM ranked WHERE rank <= 10
"""


def lower_median(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Exact lower median of ``value`` per group, from a histogram of the values.

    Values are first counted per group (combined map-side), then a running count over the
    sorted distinct values finds the first value reaching half of the group; no group's
    raw values are ever gathered in one buffer."""
    hist = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("_n").over(Window.partitionBy(*keys))
    cum = hist.withColumn("_cum", F.sum("_n").over(w)).withColumn("_total", total)
    return (cum.where(F.col("_cum") >= F.floor((F.col("_total") + 1) / 2))
               .groupBy(*keys).agg(F.min(value).alias(out)))


def trade_completion_latency(dim_trade: DataFrame) -> DataFrame:
    """Seconds from creation to completion per trade type and month (median: lower middle)."""
    t = dim_trade.where((F.col("status") == "Completed") & F.col("create_ts").isNotNull()
                        & F.col("close_ts").isNotNull())
    secs = seconds_between("create_ts", "close_ts")
    t = t.select("type", month_start("create_ts").alias("month"), secs.cast("bigint").alias("seconds"))
    stats = t.groupBy("type", "month").agg(
        F.count(F.lit(1)).alias("trades"),
        F.avg("seconds").cast("double").alias("avg_seconds"),
        F.max("seconds").alias("max_seconds"))
    med = lower_median(t, ["type", "month"], "seconds", "median_seconds")
    return stats.join(med, ["type", "month"]).select("type", "month", "trades", "avg_seconds", "max_seconds",
                                                     "median_seconds")


def trade_status_timeline(history: DataFrame) -> DataFrame:
    """Per trade: sorted distinct status times, the first one, and statuses in time order.

    Arrays are built from the trade's own history rows (a handful per trade)."""
    h = history.dropDuplicates()
    return h.groupBy(F.col("th_t_id").alias("trade_id")).agg(
        F.array_sort(F.collect_set("th_dts")).alias("status_times"),
        F.min("th_dts").alias("first_ts"),
        F.transform(F.array_sort(F.collect_list(F.struct("th_dts", "th_st_id"))), lambda s: s["th_st_id"])
         .alias("statuses"),
    )


# Customers and accounts -------------------------------------------------------------

FILL_FORWARD_FIELDS = {
    "c_l_name": "c_l_name", "c_f_name": "c_f_name", "c_gndr": "c_gndr", "c_tier": "c_tier", "c_dob": "c_dob",
    "c_adline1": "c_adline1", "c_city": "c_city", "c_zipcode": "c_zipcode", "c_prim_email": "c_prim_email",
    "c_lcl_tx_id": "c_lcl_tx_id", "c_nat_tx_id": "c_nat_tx_id",
}


def customer_state_fill_forward(actions: DataFrame) -> DataFrame:
    """Customer state after each NEW or UPDCUST action, sparse updates patched cumulatively."""
    flat = flat_actions(actions.where(F.col("action_type").isin("NEW", "UPDCUST")))
    fields = {out: blank_to_null(src) if src not in ("c_tier", "c_dob") else F.col(src)
              for out, src in FILL_FORWARD_FIELDS.items()}
    prio = F.when(F.col("action_type") == "NEW", F.lit(0)).otherwise(F.lit(1))
    state = patched_state_per_row(flat, ["c_id"], "action_ts", fields, priority=prio, extra=["action_type"])
    return state.select("c_id", "action_type", "action_ts", *FILL_FORWARD_FIELDS.keys())


def account_broker_periods(actions: DataFrame) -> DataFrame:
    """Validity periods of each account's broker, consecutive equal brokers merged."""
    a = actions.where(F.col("action_type").isin("NEW", "ADDACCT", "UPDACCT")
                      & F.col("customer.account.ca_b_id").isNotNull()).select(
        F.col("customer.account.ca_id").alias("account_id"), F.to_date("action_ts").alias("day"),
        F.struct(F.col("action_ts").alias("t"), F.col("customer.account.ca_b_id").alias("b")).alias("s"))
    daily = a.groupBy("account_id", "day").agg(F.max("s")["b"].alias("broker_id"))
    w = Window.partitionBy("account_id").orderBy("day")
    starts = (daily.withColumn("_prev", F.lag("broker_id").over(w))
                   .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("broker_id")))
                   .select("account_id", "broker_id", F.col("day").alias("start_date")))
    return close_intervals(starts, ["account_id"], start="start_date", end="end_date", current="is_current") \
        .select("account_id", "broker_id", "start_date", "end_date", "is_current")


def latest_customer_action(actions: DataFrame) -> DataFrame:
    """Per customer: its latest action (ties: type later in the action order) and action count."""
    a = actions.select(F.col("customer.c_id").alias("c_id"), "action_type", "action_ts",
                       action_rank().alias("_rank"))
    return a.groupBy("c_id").agg(
        F.max(F.struct("action_ts", "_rank", "action_type")).alias("_m"), F.count(F.lit(1)).alias("action_count")
    ).select("c_id", F.col("_m.action_type").alias("action_type"), F.col("_m.action_ts").alias("action_ts"),
             "action_count")


LATEST_CUSTOMER_ACTION_SQL = """
WITH a AS (
  SELECT customer.c_id AS c_id, action_type, action_ts,
         CASE action_type WHEN 'NEW' THEN 0 WHEN 'ADDACCT' THEN 1 WHEN 'UPDCUST' THEN 2
              WHEN 'UPDACCT' THEN 3 WHEN 'CLOSEACCT' THEN 4 WHEN 'INACT' THEN 5 ELSE 6 END AS r
  FROM customer_mgmt)
SELECT c_id, arg_max(action_type, (action_ts, r)) AS action_type, max(action_ts) AS action_ts,
       count(*) AS action_count
FROM a GROUP BY c_id
"""


def cash_on_inactive_accounts(cash: DataFrame, dim_account: DataFrame) -> DataFrame:
    """Batch-1 cash rows posted while the account version was inactive, or with no version."""
    c = cash.where(F.col("batch_id") == 1).select("ct_ca_id", "ct_dts", "ct_amt", "ct_name").dropDuplicates()
    c = c.withColumn("_d", F.to_date("ct_dts"))
    j = join_as_of(c, dim_account, {"ct_ca_id": "account_id"}, "_d", {"status": "account_status"})
    return (j.where(F.col("account_status").isNull() | (F.col("account_status") == "Inactive"))
             .select("ct_ca_id", "ct_dts", "ct_amt", "ct_name", "account_status"))


def open_watches_current_customer(fact_watches: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Open watches with the watching customer's current status and tier."""
    cur = dim_customer.where(F.col("is_current")).select("customer_id", "status", "tier")
    return (fact_watches.where(F.col("date_removed").isNull())
            .join(cur, "customer_id", "left").select("customer_id", "symbol", "date_placed", "status", "tier"))


def account_inactive_customer_flag(dim_account: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per current account: is the owning customer's current version inactive?"""
    acc = dim_account.where(F.col("is_current")).select("account_id", "customer_id",
                                                        F.col("status").alias("account_status"))
    cur = dim_customer.where(F.col("is_current")).select("customer_id", F.col("status").alias("_cs"))
    return acc.join(cur, "customer_id", "left").select(
        "account_id", "customer_id", "account_status",
        F.when(F.col("_cs").isNull(), F.lit(None).cast("boolean")).otherwise(F.col("_cs") == "Inactive")
         .alias("customer_inactive"))


def account_state_upsert(dim_account: DataFrame, account_cdc: DataFrame, batch_id: int) -> DataFrame:
    """One current row per account: the latest change of batches 2..b replaces the whole row."""
    from dimforge.plans.incremental import account_changes

    base = dim_account.where(F.col("is_current")).select(
        "account_id", "broker_id", "customer_id", "status", "account_desc", "tax_status", "batch_id")
    changes = account_changes(account_cdc.where((F.col("batch_id") >= 2) & (F.col("batch_id") <= batch_id)))
    changes = changes.select(*base.columns)
    return base.join(changes.select("account_id"), "account_id", "left_anti").unionByName(changes)


def customer_contact_cleanup(cdc: DataFrame) -> DataFrame:
    """Gender codes and formatted phones of customer change rows."""
    return cdc.select(
        "cdc_dsn", "c_id", gender_code("c_gndr").alias("gender"),
        *[format_phone(f"c_ctry_{n}", f"c_area_{n}", f"c_local_{n}", f"c_ext_{n}").alias(f"phone{n}")
          for n in (1, 2, 3)],
        phone_parts("c_ctry_1", "c_area_1", "c_local_1", "c_ext_1").alias("phone1_parts"),
    )


def cdc_inserts_only(cdc: DataFrame, batch_id: int) -> DataFrame:
    """Insert rows of a batch whose customer has no update row in that batch."""
    b = cdc.where(F.col("batch_id") == batch_id)
    updated = b.where(F.col("cdc_flag") == "U").select("c_id")
    return (b.where(F.col("cdc_flag") == "I").join(updated, "c_id", "left_anti")
             .select("cdc_dsn", "c_id", "c_l_name", "c_f_name", "c_st_id", "batch_id"))


CDC_INSERTS_ONLY_SQL = """
SELECT cdc_dsn, c_id, c_l_name, c_f_name, c_st_id, batch_id FROM customer_cdc i
WHERE batch_id = 2 AND cdc_flag = 'I'
  AND NOT EXISTS (SELECT 1 FROM customer_cdc u WHERE u.batch_id = 2 AND u.cdc_flag = 'U' AND u.c_id = i.c_id)
"""


# Cash ---------------------------------------------------------------------------------

def daily_net_cash(cash: DataFrame) -> DataFrame:
    """Net flow, credits, debits and count per account and calendar day, all batches."""
    c = cash.dropDuplicates()
    amt = F.col("ct_amt")
    return c.groupBy(F.col("ct_ca_id").alias("account_id"), F.to_date("ct_dts").alias("activity_date")).agg(
        F.sum(amt).cast("decimal(18,2)").alias("net_amount"),
        F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0)).cast("decimal(18,2)").alias("credits"),
        F.coalesce(F.sum(F.when(amt < 0, amt)), F.lit(0)).cast("decimal(18,2)").alias("debits"),
        F.count(F.lit(1)).alias("transactions"))


DAILY_NET_CASH_SQL = """
SELECT ct_ca_id AS account_id, CAST(ct_dts AS DATE) AS activity_date,
       CAST(sum(ct_amt) AS DECIMAL(18,2)) AS net_amount,
       CAST(coalesce(sum(ct_amt) FILTER (WHERE ct_amt > 0), 0) AS DECIMAL(18,2)) AS credits,
       CAST(coalesce(sum(ct_amt) FILTER (WHERE ct_amt < 0), 0) AS DECIMAL(18,2)) AS debits,
       count(*) AS transactions
FROM (SELECT DISTINCT * FROM cash_transaction) GROUP BY 1, 2
"""


def account_balance_asof(cash: DataFrame, as_of="2016-06-30") -> DataFrame:
    """Balance, last activity date and count per account from distinct rows dated on or before ``as_of``."""
    c = cash.dropDuplicates().where(F.to_date("ct_dts") <= F.lit(as_of).cast("date"))
    return c.groupBy(F.col("ct_ca_id").alias("account_id")).agg(
        F.sum("ct_amt").cast("decimal(18,2)").alias("balance"),
        F.max(F.to_date("ct_dts")).alias("last_activity_date"),
        F.count(F.lit(1)).alias("transactions"))


ACCOUNT_BALANCE_ASOF_SQL = """
SELECT ct_ca_id AS account_id, CAST(sum(ct_amt) AS DECIMAL(18,2)) AS balance,
       max(CAST(ct_dts AS DATE)) AS last_activity_date, count(*) AS transactions
FROM (SELECT DISTINCT * FROM cash_transaction) WHERE CAST(ct_dts AS DATE) <= DATE '2016-06-30'
GROUP BY 1
"""


# Markets ------------------------------------------------------------------------------

def fifty_two_week_extremes(market: DataFrame) -> DataFrame:
    """52-week high and low per symbol and day of batch 1, with the earliest day each was reached."""
    from dimforge.plans.facts import fifty_two_week, winning_daily_prices

    daily = winning_daily_prices(market.where(F.col("batch_id") == 1).dropDuplicates())
    ext = fifty_two_week(daily)
    return ext.select(F.col("dm_s_symb").alias("symbol"), "dm_date",
                      F.col("_w_high").alias("high_52w"), F.col("_w_high_date").alias("high_52w_date"),
                      F.col("_w_low").alias("low_52w"), F.col("_w_low_date").alias("low_52w_date"))


FIFTY_TWO_WEEK_EXTREMES_SQL = """
WITH d AS (SELECT DISTINCT dm_s_symb, dm_date, dm_high, dm_low FROM daily_market WHERE batch_id = 1),
w AS (
  SELECT a.dm_s_symb, a.dm_date, max(b.dm_high) AS hi, min(b.dm_low) AS lo
  FROM d a JOIN d b ON a.dm_s_symb = b.dm_s_symb AND b.dm_date BETWEEN a.dm_date - INTERVAL 364 DAY AND a.dm_date
  GROUP BY 1, 2)
SELECT w.dm_s_symb AS symbol, w.dm_date, w.hi AS high_52w,
       (SELECT min(b.dm_date) FROM d b WHERE b.dm_s_symb = w.dm_s_symb AND b.dm_high = w.hi
          AND b.dm_date BETWEEN w.dm_date - INTERVAL 364 DAY AND w.dm_date) AS high_52w_date,
       w.lo AS low_52w,
       (SELECT min(b.dm_date) FROM d b WHERE b.dm_s_symb = w.dm_s_symb AND b.dm_low = w.lo
          AND b.dm_date BETWEEN w.dm_date - INTERVAL 364 DAY AND w.dm_date) AS low_52w_date
FROM w
"""


def security_price_jumps(market: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Days whose close moved more than ``threshold`` from the previous trading day's close."""
    from dimforge.plans.facts import winning_daily_prices

    d = winning_daily_prices(market.where(F.col("batch_id") == 1).dropDuplicates())
    w = Window.partitionBy("dm_s_symb").orderBy("dm_date")
    d = d.select(F.col("dm_s_symb").alias("symbol"), "dm_date", "dm_close",
                 F.lag("dm_date").over(w).alias("prev_date"), F.lag("dm_close").over(w).alias("prev_close"))
    change = F.col("dm_close").cast("double") / F.col("prev_close").cast("double") - 1
    return (d.where((F.col("prev_close") > 0)).withColumn("change", change)
             .where(F.abs(F.col("change")) > threshold)
             .select("symbol", "dm_date", "prev_date", "prev_close", "dm_close", "change"))


SECURITY_PRICE_JUMPS_SQL = """
WITH d AS (SELECT DISTINCT dm_s_symb, dm_date, dm_close FROM daily_market WHERE batch_id = 1),
l AS (SELECT dm_s_symb AS symbol, dm_date, dm_close,
             lag(dm_date) OVER (PARTITION BY dm_s_symb ORDER BY dm_date) AS prev_date,
             lag(dm_close) OVER (PARTITION BY dm_s_symb ORDER BY dm_date) AS prev_close FROM d)
SELECT symbol, dm_date, prev_date, prev_close, dm_close,
       CAST(dm_close AS DOUBLE) / CAST(prev_close AS DOUBLE) - 1 AS change
FROM l WHERE prev_close > 0 AND abs(CAST(dm_close AS DOUBLE) / CAST(prev_close AS DOUBLE) - 1) > 0.2
"""


def holdings_valuation(fact_holdings: DataFrame, market: DataFrame, as_of="2016-12-30") -> DataFrame:
    """Open positions at the end of the historical period valued at the latest close."""
    h = fact_holdings.where(F.col("batch_id") == 1)
    pos = latest_per_key(h, ["account_id", "symbol"], ["close_ts", "current_trade_id"])
    pos = pos.where(F.col("current_holding") != 0).select("account_id", "symbol",
                                                          F.col("current_holding").alias("position"))
    m = market.where((F.col("batch_id") == 1) & (F.col("dm_date") <= F.lit(as_of).cast("date")))
    last = (m.groupBy(F.col("dm_s_symb").alias("symbol"))
             .agg(F.max(F.struct("dm_date", "dm_close")).alias("_m"))
             .select("symbol", F.col("_m.dm_close").alias("close_price")))
    return pos.join(last, "symbol", "left").select(
        "account_id", "symbol", "position", "close_price",
        (F.col("position") * F.col("close_price")).cast("decimal(22,2)").alias("market_value"))


def trailing_four_quarter_eps(financial: DataFrame) -> DataFrame:
    """Basic EPS summed over each quarter and up to three preceding reported quarters."""
    w = Window.partitionBy("company_id").orderBy("fi_year", "fi_qtr").rowsBetween(-3, 0)
    return financial.select(
        "company_id", "fi_year", "fi_qtr",
        F.coalesce(F.sum("fi_basic_eps").over(w), F.lit(0)).cast("decimal(14,2)").alias("trailing_eps"),
        F.count(F.lit(1)).over(w).cast("int").alias("quarters_in_sum"))


def industry_quarter_earnings(financial: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Revenue and earnings per industry and quarter, industry as of the quarter start."""
    f = join_as_of(financial, dim_company, {"company_id": "company_id"}, "fi_qtr_start_date",
                   {"industry_id": "industry_id"})
    return f.groupBy("industry_id", "fi_year", "fi_qtr").agg(
        F.count(F.lit(1)).alias("companies"),
        F.sum("fi_revenue").cast("decimal(24,2)").alias("revenue"),
        F.sum("fi_net_earn").cast("decimal(24,2)").alias("earnings"),
        F.count(F.when(F.col("fi_net_earn") < 0, 1)).alias("loss_makers"))


def watch_to_trade_conversion(fact_watches: DataFrame, trades: DataFrame, dim_account: DataFrame,
                              days: int = 30) -> DataFrame:
    """Per symbol: watch placements followed within ``days`` by a trade in that symbol on an
    account the customer ever owned.

    Trades are reduced to one row per (customer, symbol, day) holding the day's first and
    last trade time.  Each watch probes the ``days + 1`` calendar days of its window with an
    equi-join: a middle day converts if it has any trade, the first day if its last trade is
    at or after the placement, the last day if its first trade is within the window.  The
    work per watch is bounded by the window length, however many trades a busy customer
    and symbol hold.
    """
    owners = dim_account.select("account_id", "customer_id").distinct()
    t = (trades.where(F.col("batch_id") == 1)
               .select(F.col("t_ca_id").alias("account_id"), F.col("t_s_symb").alias("symbol"), "t_dts")
               .join(owners, "account_id")
               .groupBy("customer_id", "symbol", F.to_date("t_dts").alias("day"))
               .agg(F.min("t_dts").alias("_first"), F.max("t_dts").alias("_last")))
    w = fact_watches.select("customer_id", "symbol", "placed_ts")
    until = F.col("placed_ts") + F.expr(f"INTERVAL {days} DAYS")
    probes = w.select("customer_id", "symbol", "placed_ts",
                      F.explode(F.sequence(F.to_date("placed_ts"), F.to_date(until))).alias("day"))
    hits = probes.join(t, ["customer_id", "symbol", "day"]).where(
        (F.col("_last") >= F.col("placed_ts")) & (F.col("_first") <= until))
    converted = hits.select("customer_id", "symbol", "placed_ts").distinct().withColumn("_conv", F.lit(1))
    allw = w.join(converted, ["customer_id", "symbol", "placed_ts"], "left")
    return allw.groupBy("symbol").agg(F.count(F.lit(1)).alias("watches"),
                                      F.count("_conv").alias("converted")) \
        .withColumn("rate", F.col("converted").cast("double") / F.col("watches").cast("double"))


def customer_account_summary(dim_customer: DataFrame, dim_account: DataFrame, cash: DataFrame,
                             valuation: DataFrame) -> DataFrame:
    """Per current customer: active accounts, cash across current accounts, open positions."""
    cust = dim_customer.where(F.col("is_current")).select("customer_id", "status")
    acc = dim_account.where(F.col("is_current")).select("account_id", "customer_id", F.col("status").alias("_as"))
    cash1 = (cash.where(F.col("batch_id") == 1).dropDuplicates()
                 .groupBy(F.col("ct_ca_id").alias("account_id")).agg(F.sum("ct_amt").alias("_cash")))
    pos = valuation.groupBy("account_id").agg(F.count(F.lit(1)).alias("_pos"))
    per_acc = acc.join(cash1, "account_id", "left").join(pos, "account_id", "left")
    per_cust = per_acc.groupBy("customer_id").agg(
        F.count(F.when(F.col("_as") == "Active", 1)).alias("active_accounts"),
        F.sum("_cash").alias("_cash"), F.sum("_pos").alias("_pos"))
    return cust.join(per_cust, "customer_id", "left").select(
        "customer_id", "status", F.coalesce("active_accounts", F.lit(0)).alias("active_accounts"),
        F.coalesce(F.col("_cash"), F.lit(0)).cast("decimal(20,2)").alias("cash"),
        F.coalesce(F.col("_pos"), F.lit(0)).cast("bigint").alias("open_positions"))


# Prospects ----------------------------------------------------------------------------

def marketing_nameplate(prospects: DataFrame) -> DataFrame:
    p = prospects.dropDuplicates(["agency_id", "batch_id"])
    return p.select("agency_id", "batch_id", all_matching_tags().alias("nameplate"))


MARKETING_NAMEPLATE_SQL = """
SELECT DISTINCT agency_id, batch_id,
  nullif(concat_ws('+',
    CASE WHEN net_worth > 1000000 OR income > 200000 THEN 'HighValue' END,
    CASE WHEN number_children > 3 OR number_credit_cards > 5 THEN 'Expenses' END,
    CASE WHEN age > 45 THEN 'Boomer' END,
    CASE WHEN income < 50000 OR credit_rating < 600 OR net_worth < 100000 THEN 'MoneyAlert' END,
    CASE WHEN number_cars > 3 OR number_credit_cards > 7 THEN 'Spender' END,
    CASE WHEN age < 25 AND net_worth > 1000000 THEN 'Inherited' END), '') AS nameplate
FROM prospect
"""


def first_nameplate_tag(prospects: DataFrame) -> DataFrame:
    p = prospects.dropDuplicates(["agency_id", "batch_id"])
    return p.select("agency_id", "batch_id", first_matching_tag().alias("tag"))


FIRST_NAMEPLATE_TAG_SQL = """
SELECT DISTINCT agency_id, batch_id,
  CASE WHEN net_worth > 1000000 THEN 'HighValue'
       WHEN number_children > 3 OR number_credit_cards > 5 THEN 'Expenses'
       WHEN age > 45 THEN 'Boomer'
       WHEN income < 50000 OR credit_rating < 600 OR net_worth < 100000 THEN 'MoneyAlert'
       WHEN number_cars > 3 OR number_credit_cards > 7 THEN 'Spender'
       WHEN age < 25 OR net_worth > 100000 THEN 'Inherited' END AS tag
FROM prospect
"""


def prospect_customer_match(prospects: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Batch-1 prospects matched to current customers (any status) by name and address."""
    p = cleaned_prospects(prospects.where(F.col("batch_id") == 1)).dropDuplicates(["agency_id"])
    cur = dim_customer.where(F.col("is_current"))
    m = customer_matches(p.select("agency_id", "last_name", "first_name", "address_line1", "address_line2",
                                  "postal_code"), cur)
    return m.select("agency_id", "customer_id", "match_count")


def prospect_merge_view(prospect_table: DataFrame) -> DataFrame:
    return prospect_table.select("agency_id", "batch_id", "record_date", "update_date", "is_customer", "last_name",
                                 "first_name", "address_line1", "postal_code", "income", "age", "net_worth",
                                 "marketing_nameplate")


# Feeds --------------------------------------------------------------------------------

def source_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct rows per source table and batch (tables without batches count as
    batch 1).  One pass per table: rows are grouped by their full value (combined
    map-side), then each group counts once for ``distinct_rows`` and ``n`` times for ``rows``."""
    out = None
    for name, df in tables.items():
        b = F.col("batch_id") if "batch_id" in df.columns else F.lit(1)
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        part = groups.groupBy(b.cast("int").alias("batch_id")).agg(
            F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        part = part.select(F.lit(name).alias("table_name"), "batch_id", "rows", "distinct_rows")
        out = part if out is None else out.unionByName(part)
    return out


def _report_sql():
    from dimforge.plans.dimensions import DIM_ACCOUNT_SQL, DIM_COMPANY_SQL, DIM_CUSTOMER_SQL, FINANCIAL_SQL
    from dimforge.plans.facts import FACT_HOLDINGS_SQL, FACT_WATCHES_SQL
    from dimforge.plans.trades import DIM_TRADE_SQL

    out = {}
    out["broker_trade_summary"] = f"""
WITH dim_trade AS ({DIM_TRADE_SQL})
SELECT broker_id, CAST(date_trunc('month', create_ts) AS DATE) AS month,
  count(*) FILTER (WHERE status = 'Completed') AS completed, count(*) FILTER (WHERE status = 'Canceled') AS canceled,
  CAST(coalesce(sum(trade_price * quantity) FILTER (WHERE status = 'Completed'), 0) AS DECIMAL(24,2)) AS traded_value,
  CAST(coalesce(sum(coalesce(commission, 0)) FILTER (WHERE status = 'Completed'), 0) AS DECIMAL(20,2)) AS commission
FROM dim_trade WHERE broker_id IS NOT NULL AND create_ts IS NOT NULL GROUP BY 1, 2
"""
    out["trade_completion_latency"] = f"""
WITH dim_trade AS ({DIM_TRADE_SQL}),
t AS (SELECT type, CAST(date_trunc('month', create_ts) AS DATE) AS month,
        CAST(epoch(close_ts) - epoch(create_ts) AS BIGINT) AS seconds
      FROM dim_trade WHERE status = 'Completed' AND create_ts IS NOT NULL AND close_ts IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY type, month ORDER BY seconds) AS rn,
        count(*) OVER (PARTITION BY type, month) AS n FROM t)
SELECT type, month, count(*) AS trades, avg(seconds) AS avg_seconds, max(seconds) AS max_seconds,
  min(seconds) FILTER (WHERE rn = (n + 1) // 2) AS median_seconds
FROM r GROUP BY 1, 2
"""
    out["trade_status_timeline"] = """
SELECT th_t_id AS trade_id, list(DISTINCT th_dts ORDER BY th_dts) AS status_times, min(th_dts) AS first_ts,
  list(th_st_id ORDER BY th_dts, th_st_id) AS statuses
FROM (SELECT DISTINCT * FROM trade_history) GROUP BY 1
"""
    out["cash_on_inactive_accounts"] = f"""
WITH dim_account AS ({DIM_ACCOUNT_SQL}),
c AS (SELECT DISTINCT ct_ca_id, ct_dts, ct_amt, ct_name FROM cash_transaction WHERE batch_id = 1)
SELECT c.ct_ca_id, c.ct_dts, c.ct_amt, c.ct_name, a.status AS account_status
FROM c LEFT JOIN dim_account a ON a.account_id = c.ct_ca_id
  AND a.effective_date <= CAST(c.ct_dts AS DATE) AND CAST(c.ct_dts AS DATE) < a.end_date
WHERE a.status IS NULL OR a.status = 'Inactive'
"""
    out["open_watches_current_customer"] = f"""
WITH fact_watches AS ({FACT_WATCHES_SQL}), dim_customer AS ({DIM_CUSTOMER_SQL})
SELECT w.customer_id, w.symbol, w.date_placed, c.status, c.tier
FROM fact_watches w LEFT JOIN dim_customer c ON c.customer_id = w.customer_id AND c.is_current
WHERE w.date_removed IS NULL
"""
    out["account_inactive_customer_flag"] = f"""
WITH dim_account AS ({DIM_ACCOUNT_SQL}), dim_customer AS ({DIM_CUSTOMER_SQL})
SELECT a.account_id, a.customer_id, a.status AS account_status,
  CASE WHEN c.status IS NULL THEN NULL ELSE c.status = 'Inactive' END AS customer_inactive
FROM dim_account a LEFT JOIN dim_customer c ON c.customer_id = a.customer_id AND c.is_current
WHERE a.is_current
"""
    out["holdings_valuation"] = f"""
WITH fact_holdings AS ({FACT_HOLDINGS_SQL}),
p AS (SELECT account_id, symbol, current_holding AS position FROM fact_holdings
      QUALIFY row_number() OVER (PARTITION BY account_id, symbol
                                 ORDER BY close_ts DESC NULLS LAST, current_trade_id DESC) = 1),
px AS (SELECT dm_s_symb AS symbol, arg_max(dm_close, (dm_date, dm_close)) AS close_price
       FROM daily_market WHERE batch_id = 1 AND dm_date <= DATE '2016-12-30' GROUP BY 1)
SELECT p.account_id, p.symbol, p.position, px.close_price,
  CAST(p.position * px.close_price AS DECIMAL(22,2)) AS market_value
FROM p LEFT JOIN px USING (symbol) WHERE p.position <> 0
"""
    out["trailing_four_quarter_eps"] = f"""
WITH financial AS ({FINANCIAL_SQL})
SELECT company_id, fi_year, fi_qtr,
  CAST(coalesce(sum(fi_basic_eps) OVER w, 0) AS DECIMAL(14,2)) AS trailing_eps,
  CAST(count(*) OVER w AS INTEGER) AS quarters_in_sum
FROM financial WINDOW w AS (PARTITION BY company_id ORDER BY fi_year, fi_qtr ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
"""
    out["industry_quarter_earnings"] = f"""
WITH financial AS ({FINANCIAL_SQL}), dim_company AS ({DIM_COMPANY_SQL})
SELECT c.industry_id, f.fi_year, f.fi_qtr, count(*) AS companies,
  CAST(sum(f.fi_revenue) AS DECIMAL(24,2)) AS revenue, CAST(sum(f.fi_net_earn) AS DECIMAL(24,2)) AS earnings,
  count(*) FILTER (WHERE f.fi_net_earn < 0) AS loss_makers
FROM financial f LEFT JOIN dim_company c ON c.company_id = f.company_id
  AND c.effective_date <= f.fi_qtr_start_date AND f.fi_qtr_start_date < c.end_date
GROUP BY 1, 2, 3
"""
    out["watch_to_trade_conversion"] = f"""
WITH fact_watches AS ({FACT_WATCHES_SQL}), dim_account AS ({DIM_ACCOUNT_SQL}),
own AS (SELECT DISTINCT account_id, customer_id FROM dim_account),
w AS (SELECT w.*, EXISTS (SELECT 1 FROM trade_feed t JOIN own o ON o.account_id = t.t_ca_id
        WHERE t.batch_id = 1 AND o.customer_id = w.customer_id AND t.t_s_symb = w.symbol
          AND t.t_dts BETWEEN w.placed_ts AND w.placed_ts + INTERVAL 30 DAY) AS conv
      FROM fact_watches w)
SELECT symbol, count(*) AS watches, count(*) FILTER (WHERE conv) AS converted,
  CAST(count(*) FILTER (WHERE conv) AS DOUBLE) / count(*) AS rate
FROM w GROUP BY 1
"""
    out["customer_account_summary"] = f"""
WITH dim_customer AS ({DIM_CUSTOMER_SQL}), dim_account AS ({DIM_ACCOUNT_SQL}),
hv AS ({out["holdings_valuation"]}),
acc AS (SELECT * FROM dim_account WHERE is_current),
cash AS (SELECT ct_ca_id, sum(ct_amt) AS amt FROM (SELECT DISTINCT * FROM cash_transaction WHERE batch_id = 1)
         GROUP BY 1)
SELECT c.customer_id, c.status,
  (SELECT count(*) FROM acc a WHERE a.customer_id = c.customer_id AND a.status = 'Active') AS active_accounts,
  CAST(coalesce((SELECT sum(x.amt) FROM acc a JOIN cash x ON x.ct_ca_id = a.account_id
                 WHERE a.customer_id = c.customer_id), 0) AS DECIMAL(20,2)) AS cash,
  (SELECT count(*) FROM acc a JOIN hv ON hv.account_id = a.account_id WHERE a.customer_id = c.customer_id)
    AS open_positions
FROM dim_customer c WHERE c.is_current
"""
    out["customer_contact_cleanup"] = "SELECT cdc_dsn, c_id, CASE WHEN upper(trim(c_gndr)) IN ('F', 'M') " \
        "THEN upper(trim(c_gndr)) ELSE 'U' END AS gender, " + ", ".join(
            "CASE WHEN nullif(trim(c_local_{n}), '') IS NOT NULL THEN (CASE WHEN nullif(trim(c_ctry_{n}), '') IS NOT NULL "
            "AND nullif(trim(c_area_{n}), '') IS NOT NULL THEN '+' || trim(c_ctry_{n}) || ' (' || trim(c_area_{n}) || ') ' "
            "|| trim(c_local_{n}) WHEN nullif(trim(c_ctry_{n}), '') IS NULL AND nullif(trim(c_area_{n}), '') IS NOT NULL "
            "THEN '(' || trim(c_area_{n}) || ') ' || trim(c_local_{n}) WHEN nullif(trim(c_ctry_{n}), '') IS NULL AND "
            "nullif(trim(c_area_{n}), '') IS NULL THEN trim(c_local_{n}) END) || coalesce(nullif(trim(c_ext_{n}), ''), '') "
            "END AS phone{n}".format(n=n) for n in (1, 2, 3)) + \
        ", nullif(concat_ws(' ', nullif(trim(c_ctry_1), ''), nullif(trim(c_area_1), ''), nullif(trim(c_local_1), ''), " \
        "nullif(trim(c_ext_1), '')), '') AS phone1_parts FROM customer_cdc"
    out["prospect_customer_match"] = f"""
WITH dim_customer AS ({DIM_CUSTOMER_SQL}),
p AS (SELECT DISTINCT ON (nullif(trim(agency_id), '')) nullif(trim(agency_id), '') AS agency_id,
        upper(nullif(trim(last_name), '')) AS ln, upper(nullif(trim(first_name), '')) AS fn,
        upper(nullif(trim(address_line1), '')) AS a1, upper(nullif(trim(address_line2), '')) AS a2,
        upper(nullif(trim(postal_code), '')) AS pc
      FROM prospect WHERE batch_id = 1),
c AS (SELECT customer_id, upper(last_name) AS ln, upper(first_name) AS fn, upper(address_line1) AS a1,
        upper(address_line2) AS a2, upper(postal_code) AS pc FROM dim_customer WHERE is_current)
SELECT p.agency_id, min(c.customer_id) AS customer_id, count(DISTINCT c.customer_id) AS match_count
FROM p LEFT JOIN c ON c.ln = p.ln AND c.fn = p.fn AND c.a1 = p.a1 AND c.pc = p.pc AND c.a2 IS NOT DISTINCT FROM p.a2
GROUP BY 1
"""
    out["trade_feed_validation"] = """
SELECT t_id, batch_id, cdc_dsn, reasons FROM (
  SELECT t_id, batch_id, cdc_dsn, nullif(concat_ws(',',
    CASE WHEN (batch_id = 1 AND (cdc_flag IS NOT NULL OR cdc_dsn IS NOT NULL))
           OR (batch_id <> 1 AND (coalesce(cdc_flag NOT IN ('I', 'U'), TRUE) OR cdc_dsn IS NULL)) THEN 'cdc_prefix' END,
    CASE WHEN coalesce(t_st_id NOT IN ('PNDG', 'SBMT', 'CMPT', 'CNCL'), TRUE) THEN 'status' END,
    CASE WHEN coalesce(t_tt_id NOT IN ('TMB', 'TMS', 'TLB', 'TLS', 'TSL'), TRUE) THEN 'type' END,
    CASE WHEN t_qty IS NULL OR t_qty <= 0 THEN 'quantity' END,
    CASE WHEN t_bid_price IS NULL OR t_bid_price < 0 THEN 'price' END,
    CASE WHEN t_st_id = 'CMPT' AND t_trade_price IS NULL THEN 'completed_price' END), '') AS reasons
  FROM trade_feed) WHERE reasons IS NOT NULL
"""
    out["heavy_hitter_accounts"] = """
SELECT ct_ca_id AS account_id, count(*) AS rows_est, count(*) / (SELECT count(*) FROM cash_transaction) AS share
FROM cash_transaction GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM cash_transaction)
"""
    tables = [("finwire", False), ("customer_mgmt", False), ("customer_cdc", True), ("account_cdc", True),
              ("hr_employee", False), ("trade_feed", True), ("trade_history", False), ("holding_history", True),
              ("cash_transaction", True), ("daily_market", True), ("watch_history", True), ("prospect", True)]
    out["source_row_counts"] = "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, {'CAST(batch_id AS INTEGER)' if b else 'CAST(1 AS INTEGER)'} AS batch_id, "
        f"CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows "
        f"FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY 2" for t, b in tables)
    return out


# Reference SQL (DuckDB) for the reports above, keyed by result name.
REPORT_SQL = _report_sql()


def _more_sql():
    from dimforge.plans.dimensions import DIM_ACCOUNT_SQL, DIM_CUSTOMER_SQL
    from dimforge.plans.incremental import INCREMENTAL_SQL

    out = {}
    fields = ["c_l_name", "c_f_name", "c_gndr", "c_tier", "c_dob", "c_adline1", "c_city", "c_zipcode",
              "c_prim_email", "c_lcl_tx_id", "c_nat_tx_id"]
    paths = {"c_l_name": "customer.name.c_l_name", "c_f_name": "customer.name.c_f_name",
             "c_gndr": "customer.c_gndr", "c_tier": "customer.c_tier", "c_dob": "customer.c_dob",
             "c_adline1": "customer.address.c_adline1", "c_city": "customer.address.c_city",
             "c_zipcode": "customer.address.c_zipcode", "c_prim_email": "customer.contact_info.c_prim_email",
             "c_lcl_tx_id": "customer.tax_info.c_lcl_tx_id", "c_nat_tx_id": "customer.tax_info.c_nat_tx_id"}
    typed = {"c_tier", "c_dob"}
    sel = ", ".join(f"{paths[f]} AS {f}" if f in typed else f"nullif({paths[f]}, '') AS {f}" for f in fields)
    agg = ", ".join(f"arg_max(a.{f}, (a.action_ts, a.p, a.{f})) FILTER (WHERE a.{f} IS NOT NULL) AS {f}"
                    for f in fields)
    # Brute force: each action looks back over all of its customer's actions up to its time
    # (at the same time, NEW actions come before updates).
    out["customer_state_fill_forward"] = f"""
WITH a AS (
  SELECT row_number() OVER () AS rid, customer.c_id AS c_id, action_type, action_ts,
    CASE WHEN action_type = 'NEW' THEN 0 ELSE 1 END AS p, {sel}
  FROM customer_mgmt WHERE action_type IN ('NEW', 'UPDCUST'))
SELECT r.c_id, r.action_type, r.action_ts, {agg}
FROM a r JOIN a ON a.c_id = r.c_id AND (a.action_ts, a.p) <= (r.action_ts, r.p)
GROUP BY r.rid, r.c_id, r.action_type, r.action_ts
"""
    out["account_broker_periods"] = """
WITH a AS (
  SELECT customer.account.ca_id AS account_id, CAST(action_ts AS DATE) AS d, action_ts,
    customer.account.ca_b_id AS b
  FROM customer_mgmt WHERE action_type IN ('NEW', 'ADDACCT', 'UPDACCT') AND customer.account.ca_b_id IS NOT NULL),
daily AS (SELECT account_id, d, arg_max(b, (action_ts, b)) AS broker_id FROM a GROUP BY 1, 2),
st AS (
  SELECT account_id, broker_id, d AS start_date FROM daily
  QUALIFY coalesce(lag(broker_id) OVER (PARTITION BY account_id ORDER BY d) <> broker_id, TRUE))
SELECT account_id, broker_id, start_date, coalesce(lead(start_date) OVER w, DATE '9999-12-31') AS end_date,
  lead(start_date) OVER w IS NULL AS is_current
FROM st WINDOW w AS (PARTITION BY account_id ORDER BY start_date)
"""
    strings = ["last_name", "first_name", "middle_initial", "gender", "address_line1", "address_line2",
               "postal_code", "city", "state", "country", "phone", "marital_status", "own_or_rent_flag", "employer"]
    numbers = ["income", "number_cars", "number_children", "age", "credit_rating", "number_credit_cards", "net_worth"]
    cleaned = ", ".join([f"nullif(trim({c}), '') AS {c}" for c in strings] + numbers)
    nameplate = """nullif(concat_ws('+',
    CASE WHEN net_worth > 1000000 OR income > 200000 THEN 'HighValue' END,
    CASE WHEN number_children > 3 OR number_credit_cards > 5 THEN 'Expenses' END,
    CASE WHEN age > 45 THEN 'Boomer' END,
    CASE WHEN income < 50000 OR credit_rating < 600 OR net_worth < 100000 THEN 'MoneyAlert' END,
    CASE WHEN number_cars > 3 OR number_credit_cards > 7 THEN 'Spender' END,
    CASE WHEN age < 25 AND net_worth > 1000000 THEN 'Inherited' END), '')"""
    out["prospect_load"] = f"""
WITH dim_customer AS ({DIM_CUSTOMER_SQL}),
p AS (SELECT DISTINCT ON (agency_id) * FROM (
        SELECT DISTINCT nullif(trim(agency_id), '') AS agency_id, {cleaned} FROM prospect WHERE batch_id = 1)),
c AS (SELECT DISTINCT upper(last_name) AS ln, upper(first_name) AS fn, upper(address_line1) AS a1,
        upper(address_line2) AS a2, upper(postal_code) AS pc
      FROM dim_customer WHERE is_current AND status = 'Active')
SELECT agency_id, DATE '2016-12-30' AS record_date, DATE '2016-12-30' AS update_date, 1 AS batch_id,
  EXISTS (SELECT 1 FROM c WHERE c.ln = upper(p.last_name) AND c.fn = upper(p.first_name)
          AND c.a1 = upper(p.address_line1) AND c.pc = upper(p.postal_code)
          AND c.a2 IS NOT DISTINCT FROM upper(p.address_line2)) AS is_customer,
  {", ".join(["last_name", "first_name", "middle_initial", "gender", "address_line1", "address_line2",
              "postal_code", "city", "state", "country", "phone", "income", "number_cars", "number_children",
              "marital_status", "age", "credit_rating", "own_or_rent_flag", "employer", "number_credit_cards",
              "net_worth"])},
  {nameplate} AS marketing_nameplate
FROM p
"""
    out["account_state_upsert"] = f"""
WITH b1 AS ({DIM_ACCOUNT_SQL}),
w AS (SELECT * FROM account_cdc WHERE batch_id BETWEEN 2 AND 3
      QUALIFY row_number() OVER (PARTITION BY ca_id ORDER BY batch_id DESC, cdc_dsn DESC) = 1)
SELECT account_id, broker_id, customer_id, status, account_desc, tax_status, batch_id
FROM b1 WHERE is_current AND account_id NOT IN (SELECT ca_id FROM w)
UNION ALL
SELECT ca_id, ca_b_id, ca_c_id,
  CASE ca_st_id WHEN 'ACTV' THEN 'Active' WHEN 'INAC' THEN 'Inactive' ELSE ca_st_id END,
  nullif(trim(ca_name), ''), CAST(ca_tax_st AS INTEGER), batch_id
FROM w
"""
    out["stable_surrogate_keys"] = f"""
WITH v AS ({INCREMENTAL_SQL["dim_customer_incremental"]})
SELECT customer_id, effective_date, row_number() OVER (ORDER BY batch_id, customer_id, effective_date) AS sk_customer_id
FROM v
"""
    return out


# Reference SQL (DuckDB) for the action-log reports, the prospect load, the account
# upsert and the surrogate keys.
MORE_SQL = _more_sql()


def _quality_sql():
    from dimforge.plans.dimensions import DIM_CUSTOMER_SQL
    from dimforge.plans.facts import FACT_MARKET_HISTORY_SQL
    from dimforge.plans.incremental import CUSTOMER_VERSIONS_SQL
    from dimforge.plans.trades import DIM_TRADE_SQL

    out = {}
    out["data_quality_alerts"] = f"""
WITH dim_customer AS ({DIM_CUSTOMER_SQL}), dim_trade AS ({DIM_TRADE_SQL}), fmh AS ({FACT_MARKET_HISTORY_SQL})
SELECT DISTINCT 1 AS batch_id, message_text, message_data, 'Alert' AS message_type FROM (
  SELECT 'Invalid customer tier' AS message_text,
    'C_ID = ' || customer_id || ', C_TIER = ' || coalesce(CAST(tier AS VARCHAR), 'NULL') AS message_data
  FROM dim_customer WHERE tier IS NULL OR tier NOT BETWEEN 1 AND 3
  UNION ALL
  SELECT 'DOB out of range', 'C_ID = ' || customer_id || ', C_DOB = ' || coalesce(CAST(dob AS VARCHAR), 'NULL')
  FROM dim_customer WHERE dob < DATE '1900-01-01' OR dob > DATE '2016-12-30'
  UNION ALL
  SELECT 'Invalid trade commission', 'T_ID = ' || trade_id FROM dim_trade
  WHERE status = 'Completed' AND commission > trade_price * quantity
  UNION ALL
  SELECT 'Invalid trade fee', 'T_ID = ' || trade_id FROM dim_trade
  WHERE status = 'Completed' AND fee > trade_price * quantity
  UNION ALL
  SELECT 'No earnings for company', 'CO_ID = ' || company_id FROM fmh WHERE pe_ratio IS NULL)
"""
    strings = ["last_name", "first_name", "address_line1", "address_line2", "postal_code"]
    numbers = ["income", "age", "net_worth", "number_children", "number_credit_cards", "credit_rating", "number_cars"]
    merged = ", ".join([f"arg_max({c}, batch_id) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in strings + numbers])
    cleaned = ", ".join([f"nullif(trim({c}), '') AS {c}" for c in strings] + numbers)
    out["prospect_merge"] = f"""
WITH cust AS ({CUSTOMER_VERSIONS_SQL}),
p AS (SELECT DISTINCT nullif(trim(agency_id), '') AS agency_id, batch_id, {cleaned} FROM prospect),
m AS (SELECT agency_id, min(batch_id) AS batch_id, {merged} FROM p GROUP BY agency_id),
c AS (SELECT DISTINCT upper(last_name) AS ln, upper(first_name) AS fn, upper(address_line1) AS a1,
        upper(address_line2) AS a2, upper(postal_code) AS pc FROM cust WHERE is_current AND status = 'Active')
SELECT agency_id, batch_id,
  CASE batch_id WHEN 1 THEN DATE '2016-12-30' WHEN 2 THEN DATE '2017-01-03' ELSE DATE '2017-01-04' END AS record_date,
  CASE batch_id WHEN 1 THEN DATE '2016-12-30' WHEN 2 THEN DATE '2017-01-03' ELSE DATE '2017-01-04' END AS update_date,
  EXISTS (SELECT 1 FROM c WHERE c.ln = upper(m.last_name) AND c.fn = upper(m.first_name)
          AND c.a1 = upper(m.address_line1) AND c.pc = upper(m.postal_code)
          AND c.a2 IS NOT DISTINCT FROM upper(m.address_line2)) AS is_customer,
  last_name, first_name, address_line1, postal_code, income, age, net_worth,
  nullif(concat_ws('+',
    CASE WHEN net_worth > 1000000 OR income > 200000 THEN 'HighValue' END,
    CASE WHEN number_children > 3 OR number_credit_cards > 5 THEN 'Expenses' END,
    CASE WHEN age > 45 THEN 'Boomer' END,
    CASE WHEN income < 50000 OR credit_rating < 600 OR net_worth < 100000 THEN 'MoneyAlert' END,
    CASE WHEN number_cars > 3 OR number_credit_cards > 7 THEN 'Spender' END,
    CASE WHEN age < 25 AND net_worth > 1000000 THEN 'Inherited' END), '') AS marketing_nameplate
FROM m
"""
    return out


# Reference SQL (DuckDB) for the quality alerts and the merged prospect list.
QUALITY_SQL = _quality_sql()


# Book and lifecycle reports -------------------------------------------------------------

def broker_book_value(valuation: DataFrame, dim_account: DataFrame) -> DataFrame:
    """Per broker: accounts holding open positions, positions, and their market value at the
    end of the historical period (positions without a price add no value)."""
    acc = dim_account.where(F.col("is_current")).select("account_id", "broker_id")
    v = valuation.join(acc, "account_id", "left")
    return v.groupBy("broker_id").agg(
        F.countDistinct("account_id").alias("accounts"), F.count(F.lit(1)).alias("positions"),
        F.coalesce(F.sum("market_value"), F.lit(0)).cast("decimal(24,2)").alias("market_value"))


def customer_tier_changes(dim_customer: DataFrame) -> DataFrame:
    """Per quarter: customers whose tier changed from one value to another between
    consecutive versions (the quarter of the new version's effective date)."""
    from dimforge.functions.dates import quarter_start

    w = Window.partitionBy("customer_id").orderBy("effective_date")
    v = dim_customer.select("customer_id", "effective_date", "tier", F.lag("tier").over(w).alias("from_tier"))
    ch = v.where(F.col("from_tier").isNotNull() & F.col("tier").isNotNull() & (F.col("from_tier") != F.col("tier")))
    return ch.groupBy(quarter_start("effective_date").alias("quarter"), "from_tier",
                      F.col("tier").alias("to_tier")).agg(F.countDistinct("customer_id").alias("customers"))


def account_closures_by_broker(dim_account: DataFrame) -> DataFrame:
    """Per broker and month: accounts whose status turned from Active to Inactive."""
    w = Window.partitionBy("account_id").orderBy("effective_date")
    v = dim_account.select("account_id", "broker_id", "effective_date", "status",
                           F.lag("status").over(w).alias("_prev"))
    closed = v.where((F.col("_prev") == "Active") & (F.col("status") == "Inactive"))
    return closed.groupBy("broker_id", month_start("effective_date").alias("month")).agg(
        F.count(F.lit(1)).alias("closures"))


def _book_sql():
    from dimforge.plans.dimensions import DIM_ACCOUNT_SQL, DIM_CUSTOMER_SQL

    return {
        "broker_book_value": f"""
WITH hv AS ({REPORT_SQL["holdings_valuation"]}), dim_account AS ({DIM_ACCOUNT_SQL})
SELECT a.broker_id, count(DISTINCT hv.account_id) AS accounts, count(*) AS positions,
  CAST(coalesce(sum(hv.market_value), 0) AS DECIMAL(24,2)) AS market_value
FROM hv LEFT JOIN dim_account a ON a.account_id = hv.account_id AND a.is_current
GROUP BY 1
""",
        "customer_tier_changes": f"""
WITH v AS (SELECT customer_id, effective_date, tier,
             lag(tier) OVER (PARTITION BY customer_id ORDER BY effective_date) AS from_tier
           FROM ({DIM_CUSTOMER_SQL}))
SELECT CAST(date_trunc('quarter', effective_date) AS DATE) AS quarter, from_tier, tier AS to_tier,
  count(DISTINCT customer_id) AS customers
FROM v WHERE from_tier IS NOT NULL AND tier IS NOT NULL AND from_tier <> tier GROUP BY 1, 2, 3
""",
        "account_closures_by_broker": f"""
WITH v AS (SELECT account_id, broker_id, effective_date, status,
             lag(status) OVER (PARTITION BY account_id ORDER BY effective_date) AS prev
           FROM ({DIM_ACCOUNT_SQL}))
SELECT broker_id, CAST(date_trunc('month', effective_date) AS DATE) AS month, count(*) AS closures
FROM v WHERE prev = 'Active' AND status = 'Inactive' GROUP BY 1, 2
""",
    }


# Reference SQL (DuckDB) for the book and lifecycle reports.
BOOK_SQL = _book_sql()
