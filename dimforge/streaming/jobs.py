"""Streaming jobs: each reads a folder of arriving Parquet files and keeps a result table.

Jobs run with ``trigger(availableNow=True)``: every call processes the files that arrived
since the last call and stops, resuming from its checkpoint (stream offsets and state
store) the next time.  A continuous deployment would use a processing-time trigger
instead; the plans are the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

from dimforge.streaming.tables import VersionedTable


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def upsert_sink(table: VersionedTable, keys: list[str], prefer: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function replacing the rows of ``keys`` present in the micro-batch.

    The micro-batch must hold complete rows for its keys (as an update-mode aggregation
    emits).  ``prefer`` may reduce the union of old and new rows per key instead of
    letting the new row win outright.
    """
    def sink(batch: DataFrame, epoch_id: int) -> None:
        version = epoch_id + 1
        if version in table.versions():
            return
        prev = table.latest()
        if prev is None:
            merged = batch
        elif prefer is None:
            merged = prev.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
        else:
            merged = prefer(prev.unionByName(batch))
        table.commit(version, merged)
    return sink


def read_stream(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    return spark.readStream.schema(schema).parquet(folder)


# Trades ---------------------------------------------------------------------------------

def trade_state(spark: SparkSession, folder: str, schema: StructType, checkpoint: str, table_path: str) -> DataFrame:
    """Current state of every trade: the row with the highest (batch, sequence), and the
    number of rows seen.  Kept in the state store by a streaming aggregation; changed
    trades are upserted into the table each micro-batch."""
    rows = read_stream(spark, folder, schema)
    latest = F.max(F.struct(F.col("batch_id").alias("b"), F.coalesce("cdc_dsn", F.lit(-1)).alias("s"),
                            "t_st_id", "t_dts", "t_ca_id", "t_s_symb", "t_trade_price"))
    agg = rows.groupBy("t_id").agg(latest.alias("m"), F.count(F.lit(1)).alias("updates"))
    out = agg.select("t_id", F.col("m.t_st_id").alias("status"), F.col("m.t_dts").alias("last_ts"),
                     F.col("m.t_ca_id").alias("t_ca_id"), F.col("m.t_s_symb").alias("t_s_symb"),
                     F.col("m.t_trade_price").alias("t_trade_price"), F.col("m.b").alias("batch_id"), "updates")
    table = VersionedTable(spark, table_path)
    _run(out.writeStream.outputMode("update").foreachBatch(upsert_sink(table, ["t_id"])), checkpoint)
    return table.latest()


# Cash -----------------------------------------------------------------------------------

def cash_balances(spark: SparkSession, folder: str, schema: StructType, checkpoint: str, table_path: str) -> DataFrame:
    """Running balance per account; exact re-deliveries are dropped by streaming
    de-duplication (its state remembers every distinct row, so repeats are caught however
    far apart they arrive)."""
    rows = read_stream(spark, folder, schema).dropDuplicates()
    agg = rows.groupBy(F.col("ct_ca_id").alias("account_id")).agg(
        F.sum("ct_amt").cast("decimal(20,2)").alias("balance"), F.count(F.lit(1)).alias("transactions"),
        F.max("ct_dts").alias("last_ts"))
    table = VersionedTable(spark, table_path)
    _run(agg.writeStream.outputMode("update").foreachBatch(upsert_sink(table, ["account_id"])), checkpoint)
    return table.latest()


def daily_cash_by_event_time(spark: SparkSession, folder: str, schema: StructType, checkpoint: str,
                             table_path: str, lateness_days: int = 7) -> DataFrame:
    """Per-day cash totals by event time, accepting rows up to ``lateness_days`` late.

    An event-time watermark bounds the state (de-duplication and day totals): a day is
    final once the watermark passes its end; its state is evicted and later rows for it are
    dropped.  Each micro-batch upserts the changed running totals into ``<table>/running``
    and appends the days that became final (day end at or before the latest event time
    minus the lateness, the watermark's own rule) to ``<table>/finished``, once each.  The result is the finished
    days plus the running totals of the days still open.
    """
    # Watermarks need an instant; a zone-less stamp is taken as UTC wall-clock time, so
    # day windows (aligned to UTC midnight) are calendar days whatever the session zone.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    rows = (read_stream(spark, folder, schema)
            .withColumn("_event", F.timestamp_seconds(F.timestamp_diff("SECOND", epoch, F.col("ct_dts"))))
            .withWatermark("_event", f"{lateness_days} days").dropDuplicates())
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int"))
    agg = (rows.groupBy(F.window("_event", "1 day").alias("w"))
               .agg(F.sum("ct_amt").cast("decimal(20,2)").alias("total"), F.count(F.lit(1)).alias("transactions"),
                    F.max("ct_dts").alias("last_event"))
               .select(day.alias("day"), "total", "transactions", "last_event"))
    running = VersionedTable(spark, f"{table_path}/running")
    finished = VersionedTable(spark, f"{table_path}/finished")
    upsert = upsert_sink(running, ["day"])

    def sink(batch: DataFrame, epoch_id: int) -> None:
        upsert(batch, epoch_id)
        if epoch_id + 1 in finished.versions():
            return
        totals = running.latest()
        latest = totals.agg(F.max("last_event")).first()[0]
        # The same rule as the watermark: a day is final once its end plus the lateness is
        # at or before the latest event time seen.
        closed = totals.where(
            F.date_add(F.col("day"), 1 + lateness_days).cast("timestamp_ntz") <= F.lit(latest).cast("timestamp_ntz"))
        done = finished.union()
        if done is not None:
            closed = closed.join(done.select("day"), "day", "left_anti")
        finished.commit(epoch_id + 1, closed)

    _run(agg.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    done = finished.union()
    totals = running.latest()
    open_days = totals if done is None else totals.join(done.select("day"), "day", "left_anti")
    out = open_days if done is None else done.unionByName(open_days)
    return out.drop("last_event")


# Watches ----------------------------------------------------------------------------------

def open_watch_state(spark: SparkSession, folder: str, schema: StructType, checkpoint: str,
                     table_path: str) -> DataFrame:
    """Open/closed state per customer and symbol.  Placing opens and removing closes, so
    the state is the action of the latest event (removals after placements at equal
    times) - a plain streaming aggregation."""
    rows = read_stream(spark, folder, schema).where(F.col("w_action").isin("ACTV", "CNCL"))
    rank = F.when(F.col("w_action") == "ACTV", F.lit(0)).otherwise(F.lit(1))
    agg = rows.groupBy(F.col("w_c_id").alias("customer_id"), F.col("w_s_symb").alias("symbol")).agg(
        F.max(F.struct(F.col("w_dts").alias("t"), rank.alias("r"))).alias("m"),
        F.max(F.col("w_action") == "ACTV").alias("ever_placed"))
    out = agg.select("customer_id", "symbol", (F.col("m.r") == 0).alias("is_open"), "ever_placed")
    table = VersionedTable(spark, table_path)
    _run(out.writeStream.outputMode("update").foreachBatch(upsert_sink(table, ["customer_id", "symbol"])),
         checkpoint)
    return table.latest()


def open_watch_counts(state: DataFrame) -> DataFrame:
    placed = state.where(F.col("ever_placed"))
    return placed.groupBy("symbol").agg(F.count(F.when(F.col("is_open"), 1)).alias("open_watches"),
                                        F.countDistinct("customer_id").alias("customers"))


# Accounts ---------------------------------------------------------------------------------

def account_upserts(spark: SparkSession, folder: str, schema: StructType, checkpoint: str, table_path: str,
                    start: DataFrame) -> DataFrame:
    """Apply account change rows to a current-account table, one micro-batch at a time.

    Per account the change with the highest (batch, sequence) replaces the whole row;
    the table keeps the winning order key so a replayed or older change never overwrites
    a newer one.  ``start`` is the table before the first change (order key NULL)."""
    from dimforge.functions.codes import status_name
    from dimforge.functions.text import clean

    table = VersionedTable(spark, table_path)
    if not table.versions():
        table.commit(0, start.withColumn("_order", F.struct(F.lit(0).alias("b"), F.lit(-1).cast("bigint").alias("s"))))

    def prefer(rows: DataFrame) -> DataFrame:
        w = Window.partitionBy("account_id").orderBy(F.col("_order").desc())
        return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")

    def shape(batch: DataFrame) -> DataFrame:
        return batch.select(
            F.col("ca_id").alias("account_id"), F.col("ca_b_id").alias("broker_id"),
            F.col("ca_c_id").alias("customer_id"), status_name("ca_st_id").alias("status"),
            clean("ca_name").alias("account_desc"), F.col("ca_tax_st").cast("int").alias("tax_status"),
            F.col("batch_id"), F.struct(F.col("batch_id").alias("b"), F.col("cdc_dsn").alias("s")).alias("_order"))

    sink = upsert_sink(table, ["account_id"], prefer)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        sink(shape(batch), epoch_id)

    rows = read_stream(spark, folder, schema)
    _run(rows.writeStream.foreachBatch(apply), checkpoint)
    return table.latest().drop("_order")


# Market ---------------------------------------------------------------------------------

EXTREME_STATE = "days array<int>, highs array<bigint>, lows array<bigint>, orders array<bigint>"
EXTREME_OUT = ("symbol string, latest_date int, high_cents bigint, high_day int, low_cents bigint, low_day int")


def market_extremes(spark: SparkSession, folder: str, schema: StructType, checkpoint: str,
                    table_path: str) -> DataFrame:
    """Each symbol's current 52-week high and low as daily prices stream in.

    The only custom state in the package: a sliding 365-day window per symbol kept by
    ``applyInPandasWithState`` (bounded: one row per day), with corrections resolved by
    the highest (batch, sequence).  Prices travel as integer cents so the state is exact.
    """
    # Defined inside the job so that it is shipped to Python workers by value.
    def _extremes(key, frames: Iterator[pd.DataFrame], state):
        """Per symbol: merge new daily prices into the kept window, keep 365 days, emit extremes."""
        new = pd.concat(list(frames), ignore_index=True)[["day", "high", "low", "order"]]
        if state.exists:
            days, highs, lows, orders = state.get
            old = pd.DataFrame({"day": days, "high": highs, "low": lows, "order": orders})
            new = pd.concat([old, new], ignore_index=True)
        new = new.sort_values(["day", "order"]).drop_duplicates("day", keep="last")
        latest = int(new["day"].max())
        kept = new[new["day"] >= latest - 364]
        hi = kept["high"].max()
        lo = kept["low"].min()
        hi_day = int(kept.loc[kept["high"] == hi, "day"].min())
        lo_day = int(kept.loc[kept["low"] == lo, "day"].min())
        state.update((kept["day"].astype(int).tolist(), kept["high"].astype("int64").tolist(),
                      kept["low"].astype("int64").tolist(), kept["order"].astype("int64").tolist()))
        yield pd.DataFrame({"symbol": [key[0]], "latest_date": [latest], "high_cents": [int(hi)], "high_day": [hi_day],
                            "low_cents": [int(lo)], "low_day": [lo_day]})

    rows = read_stream(spark, folder, schema).select(
        F.col("dm_s_symb").alias("symbol"), F.unix_date("dm_date").alias("day"),
        (F.col("dm_high") * 100).cast("bigint").alias("high"), (F.col("dm_low") * 100).cast("bigint").alias("low"),
        (F.col("batch_id").cast("bigint") * F.lit(1 << 40) + F.coalesce("cdc_dsn", F.lit(0))).alias("order"))
    out = rows.groupBy("symbol").applyInPandasWithState(_extremes, EXTREME_OUT, EXTREME_STATE, "update",
                                                        GroupStateTimeout.NoTimeout)
    shaped = out.select(
        "symbol", F.date_from_unix_date("latest_date").alias("latest_date"),
        (F.col("high_cents") / 100).cast("decimal(10,2)").alias("high_52w"),
        F.date_from_unix_date("high_day").alias("high_52w_date"),
        (F.col("low_cents") / 100).cast("decimal(10,2)").alias("low_52w"),
        F.date_from_unix_date("low_day").alias("low_52w_date"))
    table = VersionedTable(spark, table_path)
    _run(shaped.writeStream.outputMode("update").foreachBatch(upsert_sink(table, ["symbol"])), checkpoint)
    return table.latest()


def late_rows_by_day(arrived: DataFrame, counted: DataFrame) -> DataFrame:
    """Add ``late_dropped``: distinct arrived rows of each day that the totals do not count."""
    per_day = (arrived.dropDuplicates().groupBy(F.to_date("ct_dts").alias("day"))
                      .agg(F.count(F.lit(1)).alias("_arrived")))
    j = per_day.join(counted, "day", "left")
    return j.select("day", F.col("total"), F.coalesce("transactions", F.lit(0)).alias("transactions"),
                    (F.col("_arrived") - F.coalesce("transactions", F.lit(0))).alias("late_dropped"))
