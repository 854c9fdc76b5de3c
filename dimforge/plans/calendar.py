"""The date dimension, derived from the span of dates the feeds cover, and the code tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.plans.warehouse import HISTORICAL, Warehouse, historical, incremental
from dimforge.sources.finwire import postings
from dimforge.sources.tables import CODE_TABLES


def feed_date_span(feeds: list[tuple[DataFrame, str]]) -> DataFrame:
    """One row ``(first, last)``: the earliest and latest date found in the given columns."""
    parts = [df.select(F.to_date(F.col(c)).alias("d")).agg(F.min("d").alias("first"), F.max("d").alias("last"))
             for df, c in feeds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.agg(F.min("first").alias("first"), F.max("last").alias("last"))


def date_dimension(span: DataFrame, partitions: int = 8) -> DataFrame:
    """One row per day of the span, with calendar descriptions.

    The calendar grows with the covered period, not with the data volume; the days are
    spread over ``partitions`` before the per-day columns are computed."""
    days = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("date_value"))
    d = F.col("date_value")
    year, qtr, month = F.year(d), F.quarter(d), F.month(d)
    week_year = F.year(F.date_add(F.date_trunc("week", d).cast("date"), 3))
    return days.repartition(partitions).select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("sk_date_id"),
        d.alias("date_value"),
        F.date_format(d, "MMMM d, yyyy").alias("date_desc"),
        year.alias("calendar_year_id"),
        year.cast("string").alias("calendar_year_desc"),
        (year * 10 + qtr).alias("calendar_qtr_id"),
        F.concat(year.cast("string"), F.lit(" Q"), qtr.cast("string")).alias("calendar_qtr_desc"),
        (year * 100 + month).alias("calendar_month_id"),
        F.concat(year.cast("string"), F.lit(" "), F.date_format(d, "MMMM")).alias("calendar_month_desc"),
        (week_year * 100 + F.weekofyear(d)).alias("calendar_week_id"),
        F.concat(week_year.cast("string"), F.lit("-W"), F.lpad(F.weekofyear(d).cast("string"), 2, "0"))
         .alias("calendar_week_desc"),
        (F.weekday(d) + 1).alias("day_of_week_num"),
        F.date_format(d, "EEEE").alias("day_of_week_desc"),
        year.alias("fiscal_year_id"),
        year.cast("string").alias("fiscal_year_desc"),
        (year * 10 + qtr).alias("fiscal_qtr_id"),
        F.concat(year.cast("string"), F.lit(" Q"), qtr.cast("string")).alias("fiscal_qtr_desc"),
        F.lit(False).alias("holiday_flag"),
    )


# Feeds with rows of several batches, and the column with their dates.
BATCH_DATES = {"trade_feed": "t_dts", "cash_transaction": "ct_dts", "daily_market": "dm_date", "watch_history": "w_dts"}


@historical("dim_date")
def _dim_date(wh: Warehouse) -> DataFrame:
    feeds = [(wh.source(name), column) for name, column in BATCH_DATES.items()]
    feeds += [(wh.source("customer_mgmt"), "action_ts"), (wh.source("trade_history"), "th_dts"),
              (postings(wh.source("finwire")), "posting_ts")]
    return date_dimension(feed_date_span(feeds))


@incremental("dim_date")
def _dim_date_batch(wh: Warehouse, batch_id: int) -> DataFrame:
    """The calendar so far, made longer if the batch brings days outside it."""
    feeds = [(wh.source(name).where(F.col("batch_id") == batch_id), column) for name, column in BATCH_DATES.items()]
    return date_dimension(feed_date_span([(wh.table("dim_date", batch_id - 1), "date_value"), *feeds]))


def _load_codes(name: str, code: str):
    return lambda wh: wh.source(name).where(F.col(code).isNotNull()).dropDuplicates([code])


HISTORICAL.update({name: _load_codes(name, code) for name, code in CODE_TABLES.items()})


# Reference SQL (DuckDB) for the date dimension over the feeds' span, used to test it.
DIM_DATE_SQL = """
WITH span AS (
  SELECT min(d) AS first, max(d) AS last FROM (
    SELECT CAST(t_dts AS DATE) AS d FROM trade_feed UNION ALL SELECT CAST(ct_dts AS DATE) FROM cash_transaction
    UNION ALL SELECT dm_date FROM daily_market UNION ALL SELECT CAST(action_ts AS DATE) FROM customer_mgmt
    UNION ALL SELECT CAST(w_dts AS DATE) FROM watch_history UNION ALL SELECT CAST(th_dts AS DATE) FROM trade_history
    UNION ALL SELECT CAST(try_strptime(substr(line, 1, 15), '%Y%m%d-%H%M%S') AS DATE) FROM finwire
              WHERE file_name NOT LIKE '%\\_audit%' ESCAPE '\\')),
days AS (SELECT CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS d FROM span)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS sk_date_id, d AS date_value,
  strftime(d, '%B ') || day(d) || strftime(d, ', %Y') AS date_desc,
  year(d) AS calendar_year_id, CAST(year(d) AS VARCHAR) AS calendar_year_desc,
  year(d) * 10 + quarter(d) AS calendar_qtr_id, year(d) || ' Q' || quarter(d) AS calendar_qtr_desc,
  year(d) * 100 + month(d) AS calendar_month_id, year(d) || ' ' || strftime(d, '%B') AS calendar_month_desc,
  isoyear(d) * 100 + weekofyear(d) AS calendar_week_id,
  isoyear(d) || '-W' || lpad(CAST(weekofyear(d) AS VARCHAR), 2, '0') AS calendar_week_desc,
  isodow(d) AS day_of_week_num, strftime(d, '%A') AS day_of_week_desc,
  year(d) AS fiscal_year_id, CAST(year(d) AS VARCHAR) AS fiscal_year_desc,
  year(d) * 10 + quarter(d) AS fiscal_qtr_id, year(d) || ' Q' || quarter(d) AS fiscal_qtr_desc,
  FALSE AS holiday_flag
FROM days
"""
