"""Running the warehouse batch by batch: load order, completion records, restarts and
run metrics.

A batch is complete when its completion record (``PCR``) is in ``load_messages``; the
record is written only after every table of the batch is published.  Re-running a
complete batch does nothing; running a batch whose predecessor is incomplete is refused.
An interrupted batch resumes by reusing the table versions it already published.
"""

from __future__ import annotations

import threading
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.plans import audit, storage
from dimforge.plans.warehouse import Warehouse

# Load waves of the historical batch.  Tables of one wave depend only on earlier waves,
# so each wave's loads are submitted together as concurrent Spark jobs: the calendar, codes,
# companies and the action-log dimensions first; then securities, financials, prospects (which need
# current customers) and cash balances (which need accounts); then market history and
# trades; then holdings (which need trades).
HISTORICAL_WAVES = [
    ["dim_date", "trade_type", "status_type", "industry", "tax_rate", "dim_broker", "dim_company", "dim_customer",
     "dim_account", "trade_quarantine"],
    ["dim_security", "financial", "prospect", "fact_cash_balances", "fact_watches", "account_current"],
    ["fact_market_history", "dim_trade"],
    ["fact_holdings"],
]

# Load waves of an incremental batch.
INCREMENTAL_WAVES = [
    ["dim_date", "dim_customer", "dim_account", "fact_watches", "fact_market_history", "trade_quarantine",
     "account_current"],
    ["dim_trade", "fact_cash_balances", "prospect"],
    ["fact_holdings"],
]

HISTORICAL_ORDER = [n for wave in HISTORICAL_WAVES for n in wave]
INCREMENTAL_ORDER = [n for wave in INCREMENTAL_WAVES for n in wave]

# Tables whose row counts are tracked across batches.
WAREHOUSE_TABLES = ["dim_customer", "dim_account", "dim_trade", "fact_cash_balances", "fact_holdings",
                    "fact_watches", "fact_market_history", "prospect"]

# Incremental phases are scored as if they took at least this long (seconds).
MIN_INCREMENTAL_SECONDS = 1800

# Feeds whose rows each batch delivers (for source-row accounting).
BATCH_FEEDS = ["customer_cdc", "account_cdc", "trade_feed", "holding_history", "cash_transaction", "daily_market",
               "watch_history", "prospect"]
HISTORICAL_FEEDS = ["finwire", "customer_mgmt", "hr_employee", "trade_history"]


class BatchOrderError(RuntimeError):
    """A batch was started before the batch it follows was complete."""


def messages_path(wh: Warehouse, batch_id: int, kind: str) -> str:
    return f"{wh.root}/load_messages/batch_id={batch_id}/kind={kind}"


def is_complete(wh: Warehouse, batch_id: int) -> bool:
    return storage.is_published(wh.spark, messages_path(wh, batch_id, "pcr"))


def load_messages(wh: Warehouse) -> DataFrame:
    """All messages written so far (completion, validation and alert records)."""
    return wh.spark.read.parquet(f"{wh.root}/load_messages").select(*audit.MESSAGE_COLUMNS, "kind")


def _publish_messages(wh: Warehouse, batch_id: int, kind: str, df: DataFrame) -> None:
    storage.publish(df.drop("batch_id"), messages_path(wh, batch_id, kind))


def order_for(batch_id: int) -> list[str]:
    return HISTORICAL_ORDER if batch_id == 1 else INCREMENTAL_ORDER


def load_tables(wh: Warehouse, batch_id: int, max_parallel: int = 6) -> None:
    """Publish every table of the batch, wave by wave, with a wave's loads running as
    concurrent Spark jobs (the tasks of all of them share the cluster's slots)."""
    waves = HISTORICAL_WAVES if batch_id == 1 else INCREMENTAL_WAVES
    with wh.parsed_once(), ThreadPoolExecutor(max_workers=max_parallel) as pool:
        for wave in waves:
            for f in [pool.submit(wh.table, name, batch_id) for name in wave]:
                f.result()


def run_batch(wh: Warehouse, batch_id: int, run_id: str | None = None, scale: str = "") -> str:
    """Load one batch; returns ``skipped`` (already complete) or ``loaded``."""
    if is_complete(wh, batch_id):
        return "skipped"
    if batch_id > 1 and not is_complete(wh, batch_id - 1):
        raise BatchOrderError(f"batch {batch_id} needs batch {batch_id - 1} to be complete first")
    started = time.time()
    counting = None
    if run_id is not None and getattr(wh, "_source_counts", None) is None:
        # Count the feeds for the run metrics while the first load wave runs.
        counting = ThreadPoolExecutor(max_workers=1)
        counting.submit(source_counts, wh)
    load_tables(wh, batch_id)
    checks = batch_checks(wh, batch_id)
    _publish_messages(wh, batch_id, "validation", audit.validation_messages(checks))
    if batch_id == 1:
        alerts = audit.quality_alerts(wh.table("dim_customer"), wh.table("dim_trade"),
                                      wh.table("fact_market_history"), 1, wh.batch_date(1))
        _publish_messages(wh, batch_id, "alert", alerts)
    seconds = time.time() - started
    if counting is not None:
        counting.shutdown(wait=True)
    if run_id is not None:
        record_metrics(wh, batch_id, run_id, scale, seconds)
    pcr = wh.spark.range(1).select(
        F.lit(batch_id).alias("batch_id"), F.localtimestamp().alias("message_ts"),
        F.lit("PCR").alias("message_source"), F.lit("Phase Complete Record").alias("message_text"),
        F.lit("PCR").alias("message_type"), F.lit(None).cast("string").alias("message_data"))
    _publish_messages(wh, batch_id, "pcr", pcr)
    return "loaded"


def run_batches(wh: Warehouse, batches=(1, 2, 3), run_id: str | None = None, scale: str = "") -> list[tuple[int, str]]:
    return [(b, run_batch(wh, b, run_id, scale)) for b in batches]


def batch_checks(wh: Warehouse, batch_id: int) -> DataFrame:
    return audit.integrity_checks(
        wh.table("dim_customer", batch_id), wh.table("dim_account", batch_id), wh.table("dim_trade", batch_id),
        wh.table("fact_cash_balances", batch_id), wh.table("fact_holdings", batch_id),
        wh.table("fact_watches", batch_id), batch_id)


def table_counts(wh: Warehouse, batches=(1, 2, 3)) -> DataFrame:
    """Row count of every warehouse table after each batch, with ``count_fell``."""
    parts = []
    for b in batches:
        for name in WAREHOUSE_TABLES:
            parts.append(wh.table(name, b).agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(b).alias("batch_id"), F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return audit.counts_never_fall(out)


# Run metrics ------------------------------------------------------------------------

METRIC_COLUMNS = ["run_id", "scale", "phase", "batch_id", "seconds", "rows", "source_rows"]


def batch_output_rows(wh: Warehouse, batch_id: int) -> int:
    """Rows the batch wrote, summed over its tables (rows stamped with the batch), counted
    in one job over the published versions."""
    parts = []
    for n in order_for(batch_id):
        if n == "dim_date" and batch_id > 1:  # the calendar as a whole, not new rows
            continue
        t = wh.part(n, batch_id)
        if "batch_id" in t.columns:
            t = t.where(F.col("batch_id") == batch_id)
        parts.append(t.agg(F.count(F.lit(1)).alias("n")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return int(out.agg(F.sum("n")).first()[0] or 0)


def source_counts(wh: Warehouse) -> dict[tuple[str, int], int]:
    """Rows per feed and batch, counted once per warehouse in a single job (feeds without
    batches count as batch 1)."""
    with _COUNT_LOCK:
        return _source_counts(wh)


_COUNT_LOCK = threading.Lock()


def _source_counts(wh: Warehouse) -> dict[tuple[str, int], int]:
    if getattr(wh, "_source_counts", None) is None:
        parts = [wh.source(n).groupBy(F.col("batch_id").cast("int").alias("b")).agg(F.count(F.lit(1)).alias("n"))
                 .select(F.lit(n).alias("feed"), "b", "n") for n in BATCH_FEEDS]
        parts += [wh.source(n).agg(F.count(F.lit(1)).alias("n")).select(F.lit(n).alias("feed"), F.lit(1).alias("b"),
                                                                          "n") for n in HISTORICAL_FEEDS]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        wh._source_counts = {(r.feed, r.b): r.n for r in out.collect()}
    return wh._source_counts


def batch_source_rows(wh: Warehouse, batch_id: int) -> int:
    return sum(n for (_, b), n in source_counts(wh).items() if b == batch_id)


def metrics_dir(wh: Warehouse) -> str:
    return f"{wh.root}/run_metrics"


def record_metrics(wh: Warehouse, batch_id: int, run_id: str, scale: str, seconds: float) -> None:
    """Append one result file (CSV with header) for the batch's phase of this run."""
    phase = "historical" if batch_id == 1 else "incremental"
    rows = batch_output_rows(wh, batch_id)
    source_rows = batch_source_rows(wh, batch_id)
    row = wh.spark.createDataFrame([(batch_id, round(seconds, 3), int(rows or 0), int(source_rows or 0))],
                                   "batch_id int, seconds double, rows bigint, source_rows bigint")
    path = f"{metrics_dir(wh)}/run={run_id}/scale={scale}/phase={phase}/batch={batch_id}"
    if not storage.is_published(wh.spark, path):
        row.coalesce(1).write.mode("overwrite").option("header", "true").csv(path)


def collect_runs(spark, folder: str) -> DataFrame:
    """Read every run's result files under ``folder``; the run, scale and phase come from
    the file's path; duplicate rows (the same file read twice) are removed."""
    raw = (spark.read.option("header", "true").option("recursiveFileLookup", "true")
           .schema("batch_id int, seconds double, rows bigint, source_rows bigint").csv(folder)
           .withColumn("_path", F.col("_metadata.file_path")))

    def part(key: str):
        return F.regexp_extract("_path", f"/{key}=([^/]+)/", 1)
    return raw.select(part("run").alias("run_id"), part("scale").alias("scale"), part("phase").alias("phase"),
                      "batch_id", "seconds", "rows", "source_rows").distinct()


def phase_throughput(runs: DataFrame) -> DataFrame:
    """Rows per second per run and phase; incremental phases count at least 1800 s."""
    secs = F.when(F.col("phase") == "incremental", F.greatest(F.col("seconds"), F.lit(float(MIN_INCREMENTAL_SECONDS))))
    secs = secs.otherwise(F.col("seconds"))
    return runs.withColumn("throughput", F.try_divide(F.col("rows").cast("double"), secs))


def throughput_score(runs: DataFrame) -> DataFrame:
    """Per run: historical throughput, slowest incremental throughput and their truncated
    geometric mean."""
    tp = phase_throughput(runs)
    per = tp.groupBy("run_id", "scale").agg(
        F.max(F.when(F.col("phase") == "historical", F.col("throughput"))).alias("historical_throughput"),
        F.min(F.when(F.col("phase") == "incremental", F.col("throughput"))).alias("incremental_throughput"))
    score = F.floor(F.sqrt(F.col("historical_throughput") * F.col("incremental_throughput")))
    return per.withColumn("score", score.cast("bigint"))


def pivot_runs(runs: DataFrame, value: str = "seconds") -> DataFrame:
    """Mean ``value`` per scale (``all``) and per scale and phase, one column per phase."""
    by_phase = runs.groupBy("scale").pivot("phase", ["historical", "incremental"]).agg(F.avg(value))
    overall = runs.groupBy("scale").agg(F.avg(value).alias("all"))
    return overall.join(by_phase, "scale")
