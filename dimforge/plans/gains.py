"""Realised gains per account and symbol: the shares bought first are sold first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.operators.rows import latest_per_key

BUYS, SELLS = ("TMB", "TLB"), ("TMS", "TLS", "TSL")


def realized_gains(trade_feed: DataFrame) -> DataFrame:
    """Shares, proceeds, cost and gain per account, symbol and year in which both sides were traded.

    The n-th share sold belongs to the n-th share bought, whichever came first, so short sales are
    covered by later purchases. Shares are counted along each side in time order; a trade ends at the
    number of its last share. Between two neighbouring ends of either side lie shares of one purchase
    and one sale only, the next to end on each side, so one sorted pass matches them all.
    """
    side = F.when(F.col("t_tt_id").isin(*BUYS), "buy").when(F.col("t_tt_id").isin(*SELLS), "sell")
    trades = (latest_per_key(trade_feed.where("t_id is not null"), ["t_id"], ["batch_id", "cdc_dsn", "t_dts"])
              .where("t_st_id = 'CMPT' and t_qty > 0 and t_trade_price is not null")
              .withColumn("side", side).where("side is not null"))
    along = Window.partitionBy("t_ca_id", "t_s_symb", "side").orderBy("t_dts", "t_id")
    ends = trades.select("t_ca_id", "t_s_symb", "side", F.struct("t_dts", "t_trade_price").alias("trade"),
                         F.sum("t_qty").over(along.rowsBetween(Window.unboundedPreceding, 0)).alias("end"))
    order = Window.partitionBy("t_ca_id", "t_s_symb").orderBy("end", "side")
    following = order.rowsBetween(0, Window.unboundedFollowing)
    next_to_end = lambda s: F.first(F.when(F.col("side") == s, F.col("trade")), ignorenulls=True).over(following)
    matched = ends.select("t_ca_id", "t_s_symb", (F.col("end") - F.coalesce(F.lag("end").over(order), F.lit(0))).alias("shares"),
                          next_to_end("buy").alias("buy"), next_to_end("sell").alias("sell")).where(
        "shares > 0 and buy is not null and sell is not null")
    amount = lambda s: F.sum(F.col("shares").cast("decimal(18,0)") * F.col(f"{s}.t_trade_price")).cast("decimal(30,2)")
    sums = matched.groupBy(F.col("t_ca_id").alias("account_id"), F.col("t_s_symb").alias("symbol"),
                           F.year(F.greatest("buy.t_dts", "sell.t_dts")).alias("year")).agg(
        F.sum("shares").alias("shares"), amount("sell").alias("proceeds"), amount("buy").alias("cost"))
    return sums.withColumn("gain", (F.col("proceeds") - F.col("cost")).cast("decimal(30,2)"))


# Reference SQL (DuckDB): every purchase against every sale whose shares have numbers in common.
REALIZED_GAINS_SQL = """
WITH t AS (
  SELECT *, CASE WHEN t_tt_id IN ('TMB', 'TLB') THEN 1 WHEN t_tt_id IN ('TMS', 'TLS', 'TSL') THEN 2 END AS side FROM (
    SELECT * FROM trade_feed
    QUALIFY row_number() OVER (PARTITION BY t_id ORDER BY batch_id DESC, cdc_dsn DESC NULLS LAST, t_dts DESC) = 1)
  WHERE t_st_id = 'CMPT' AND t_qty > 0 AND t_trade_price IS NOT NULL),
e AS (SELECT *, sum(t_qty) OVER (PARTITION BY t_ca_id, t_s_symb, side ORDER BY t_dts, t_id) AS last FROM t WHERE side IS NOT NULL),
m AS (SELECT b.t_ca_id AS account_id, b.t_s_symb AS symbol, year(greatest(b.t_dts, s.t_dts)) AS year,
    least(b.last, s.last) - greatest(b.last - b.t_qty, s.last - s.t_qty) AS n, s.t_trade_price AS sold, b.t_trade_price AS bought
  FROM e b JOIN e s ON b.side = 1 AND s.side = 2 AND b.t_ca_id = s.t_ca_id AND b.t_s_symb = s.t_s_symb
    AND b.last > s.last - s.t_qty AND s.last > b.last - b.t_qty)
SELECT account_id, symbol, year, CAST(sum(n) AS BIGINT) AS shares, sum(n * sold) AS proceeds, sum(n * bought) AS cost,
  sum(n * sold) - sum(n * bought) AS gain
FROM m GROUP BY ALL
"""
