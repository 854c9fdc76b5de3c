"""The warehouse: source access, batch calendar and versioned table storage.

Every table is stored once per batch under ``<root>/<table>/batch=<b>``.  A load reads the
previous batch's version and the batch's source rows and publishes the next version, so
replaying a batch reproduces the same folder and a stopped run can resume where it left
off.  Tables that do not change after the historical load are read from batch 1.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.plans import storage
from dimforge.sources.extracts import Extracts
from dimforge.sources.tables import read_source

# Extract calendar: the date each batch describes.  Batch 1 is the historical extract,
# ending on its last business day; batches 2 and 3 are one-day incremental extracts.
DEFAULT_BATCH_DATES = {1: dt.date(2016, 12, 30), 2: dt.date(2017, 1, 3), 3: dt.date(2017, 1, 4)}

# First day of the date dimension; brokers are effective from it.
DEFAULT_FIRST_DATE = dt.date(2014, 1, 1)

# Builders: name -> function(warehouse) for the historical batch, and
# name -> function(warehouse, batch_id) for incremental batches.
HISTORICAL: dict[str, Callable[["Warehouse"], DataFrame]] = {}
INCREMENTAL: dict[str, Callable[["Warehouse", int], DataFrame]] = {}

# Append-only tables: each batch stores only its own rows; the table after batch b is the
# union of the parts of batches 1..b (earlier parts are never rewritten).
APPEND_ONLY = {"fact_holdings", "trade_quarantine", "trade_valid"}

# Tables stored by month of a date column.  A batch writes only the months it changes;
# the table after batch b holds, for every month, the copy of the latest batch that wrote
# it.  Used where changes are confined to recent dates (late rows restate only balances
# from their own date on), so a batch never rewrites the whole history.
MONTHLY = {"fact_cash_balances": "balance_date", "fact_market_history": "dm_date"}
MONTH_COLUMN = "part_month"

# Tables whose rows settle: once settled (a watch is closed) a row stays as it is, unless
# RESTATED names the table and a late event changes it.
# Each batch stores the rows it settled plus every unsettled row; the table after batch b
# is the settled rows of batches 1..b and the unsettled rows of batch b, so a batch
# rewrites only the open rows, never the settled history.
# Maps each such table to its settled-row condition: a closed watch, or a dimension
# version that is no longer current.
SETTLING = {
    "fact_watches": lambda: F.col("date_removed").isNotNull(),
    "dim_customer": lambda: ~F.col("is_current"),
    "dim_account": lambda: ~F.col("is_current"),
}
SETTLED_COLUMN = "settled"

# Settling tables whose settled rows a late event can still change: the table that lists,
# per batch, the keys whose rows that batch wrote anew, and its key columns.  Rows settled
# for these keys in earlier batches no longer count.
RESTATED = {"fact_watches": ("restated_watches", ["customer_id", "symbol"])}


def month_number(c: str) -> F.Column:
    """``yyyyMM`` of a date column, the month partition value."""
    return (F.year(F.col(c)) * 100 + F.month(F.col(c))).cast("int")


def historical(name: str):
    def register(fn):
        HISTORICAL[name] = fn
        return fn
    return register


def incremental(name: str):
    def register(fn):
        INCREMENTAL[name] = fn
        return fn
    return register


class Warehouse:
    """One brokerage warehouse built from the feeds in ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str | None = None,
                 batch_dates: dict[int, dt.date] | None = None, first_date: dt.date = DEFAULT_FIRST_DATE,
                 quarantine_trades: bool = False, feeds: Extracts | None = None):
        self.spark = spark
        self.source_dir = source_dir
        # Extract files to load from, in place of the tables in source_dir.
        self.feeds = feeds
        self.root = root or storage.fresh_dir(spark, "warehouse")
        self.batch_dates = dict(batch_dates or DEFAULT_BATCH_DATES)
        self.first_date = first_date
        # Keep trade rows that fail validation out of the trade loads (they are written to
        # the quarantine table either way).
        self.quarantine_trades = quarantine_trades
        self._tables: dict[tuple[str, int], DataFrame] = {}
        self._guard = threading.Lock()
        self._locks: dict[tuple[str, int], threading.Lock] = {}
        self._months: dict[tuple[str, int], list[int]] = {}
        self._any_restated: dict[tuple[str, int], bool] = {}
        # Rows of extract files parsed inside ``parsed_once``, and their folders.
        self._parsed: dict[str, tuple[DataFrame, str]] | None = None
        # Identifies this warehouse's run in the run-metrics files.
        self.run_id = uuid.uuid4().hex[:6]

    # Sources -----------------------------------------------------------------------
    def source(self, name: str) -> DataFrame:
        if not self.feeds:
            return read_source(self.spark, self.source_dir, name)
        parsed = self._parsed
        if parsed is None or name == "finwire":  # plain lines, of which loads leave out whole files
            return self.feeds.read(name)
        with self._guard:
            lock = self._locks.setdefault((f"feed {name}", 0), threading.Lock())
        with lock:
            if name not in parsed:
                path = storage.fresh_dir(self.spark, f"feed-{name}")
                parsed[name] = storage.publish(self.feeds.read(name), path), path
        return parsed[name][0]

    @contextmanager
    def parsed_once(self) -> Iterator[None]:
        """Inside the block, each extract is parsed once, however many loads read it; its stored rows go when the
        block ends."""
        self._parsed = parsed = {}
        try:
            yield
        finally:
            self._parsed = None
            for _, path in parsed.values():
                storage.withdraw(self.spark, path)

    def batch_date(self, batch_id: int) -> dt.date:
        return self.batch_dates[batch_id]

    # Tables ------------------------------------------------------------------------
    def path(self, name: str, batch_id: int = 1) -> str:
        return f"{self.root}/{name}/batch={batch_id}"

    def has(self, name: str, batch_id: int = 1) -> bool:
        return storage.is_published(self.spark, self.path(name, batch_id))

    def table(self, name: str, batch_id: int = 1) -> DataFrame:
        """The table as it stands after ``batch_id``, building (and publishing) it if needed."""
        from dimforge.plans import loads  # registers the builders

        loads.ensure_registered()
        if batch_id > 1 and name not in INCREMENTAL:
            batch_id = 1
        if name in APPEND_ONLY:
            parts = [self.part(name, b) for b in range(1, batch_id + 1)]
            out = parts[0]
            for p in parts[1:]:
                out = out.unionByName(p)
            return out
        if name in MONTHLY:
            return self.monthly(name, batch_id)
        if name in SETTLING:
            return self.settled(name, batch_id).unionByName(self.unsettled(name, batch_id))
        return self.part(name, batch_id)

    def _settling_part(self, name: str, batch_id: int, settled: bool) -> DataFrame:
        self.part(name, batch_id)
        base = self.path(name, batch_id)
        leaf = f"{base}/{SETTLED_COLUMN}={'true' if settled else 'false'}"
        if not storage.path_exists(self.spark, leaf):
            return self.part(name, batch_id).limit(0).drop(SETTLED_COLUMN)
        return self.spark.read.option("basePath", base).parquet(leaf).drop(SETTLED_COLUMN)

    def settled(self, name: str, batch_id: int) -> DataFrame:
        """Settled rows of a settling table after ``batch_id`` (kept by the batch that settled them)."""
        parts = []
        for b in range(1, batch_id + 1):
            part = self._settling_part(name, b, True)
            for later in range(b + 1, batch_id + 1):
                keys = self.restated(name, later)
                if keys is not None:
                    part = part.join(keys, keys.columns, "left_anti")
            parts.append(part)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def restated(self, name: str, batch_id: int) -> DataFrame | None:
        """Keys of a settling table whose rows ``batch_id`` wrote anew; None if there are none."""
        if name not in RESTATED or batch_id == 1:
            return None
        table, columns = RESTATED[name]
        keys = self.part(table, batch_id).select(*columns)
        if (table, batch_id) not in self._any_restated:
            self._any_restated[table, batch_id] = not keys.isEmpty()
        return keys if self._any_restated[table, batch_id] else None

    def unsettled(self, name: str, batch_id: int) -> DataFrame:
        """Rows of a settling table that may still change, as of ``batch_id``."""
        return self._settling_part(name, batch_id, False)

    def months_written(self, name: str, batch_id: int) -> list[int]:
        """Month partitions stored by one batch's version of a monthly table (published
        versions never change, so the listing is kept)."""
        key = (name, batch_id)
        if key not in self._months:
            self._months[key] = self._list_months(name, batch_id)
        return self._months[key]

    def _list_months(self, name: str, batch_id: int) -> list[int]:
        if not self.has(name, batch_id):
            self.part(name, batch_id)
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(name, batch_id))
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        prefix = f"{MONTH_COLUMN}="
        return sorted(int(st.getPath().getName()[len(prefix):]) for st in fs.listStatus(p)
                      if st.isDirectory() and st.getPath().getName().startswith(prefix))

    def month_sources(self, name: str, batch_id: int, since: int | None = None,
                      before: int | None = None) -> dict[int, list[int]]:
        """For a monthly table after ``batch_id``: the batch whose copy holds each month,
        as {batch: [months]}, limited to ``since <= month < before``."""
        latest: dict[int, int] = {}
        for b in range(1, batch_id + 1):
            for m in self.months_written(name, b):
                latest[m] = b
        out: dict[int, list[int]] = {}
        for m, b in latest.items():
            if (since is None or m >= since) and (before is None or m < before):
                out.setdefault(b, []).append(m)
        return out

    def monthly(self, name: str, batch_id: int, since: int | None = None, before: int | None = None,
                keep_month: bool = False) -> DataFrame:
        """A monthly table after ``batch_id``, reading only the month partitions asked for."""
        parts = []
        for b, months in sorted(self.month_sources(name, batch_id, since, before).items()):
            base = self.path(name, b)
            parts.append(self.spark.read.option("basePath", base)
                         .parquet(*[f"{base}/{MONTH_COLUMN}={m}" for m in sorted(months)]))
        if not parts:
            out = self.part(name, 1).limit(0)
        else:
            out = parts[0]
            for p in parts[1:]:
                out = out.unionByName(p)
        return out if keep_month else out.drop(MONTH_COLUMN)

    def with_days(self, name: str, date_column: str, batch_id: int = 1, days: DataFrame | None = None) -> DataFrame:
        """A fact with the calendar day of each row's date: all columns of ``days`` (``dim_date``, or some of its rows).

        Of a monthly table, only the months that ``days`` covers are read, whatever the filter on
        the calendar was: Spark finds them while the query runs."""
        days = self.table("dim_date", batch_id) if days is None else days
        if name not in MONTHLY:
            return self.table(name, batch_id).join(days, F.to_date(date_column) == F.col("date_value"))
        fact = self.monthly(name, batch_id, keep_month=True)
        same_day = (F.col(MONTH_COLUMN) == F.col("calendar_month_id")) & (F.col(date_column) == F.col("date_value"))
        return fact.join(days, same_day).drop(MONTH_COLUMN)

    def part(self, name: str, batch_id: int) -> DataFrame:
        """The stored version (or, for append-only tables, the rows) written by one batch."""
        key = (name, batch_id)
        with self._guard:
            lock = self._locks.setdefault(key, threading.Lock())
        # One builder per table version; other threads needing it wait for the result.
        with lock:
            if key not in self._tables:
                path = self.path(name, batch_id)
                if storage.is_published(self.spark, path):
                    df = self.spark.read.parquet(path)
                else:
                    with storage.scratch(self.spark):
                        df = self._build(name, batch_id, path)
                self._tables[key] = df
        return self._tables[key]

    def _build(self, name: str, batch_id: int, path: str) -> DataFrame:
        built = HISTORICAL[name](self) if batch_id == 1 else INCREMENTAL[name](self, batch_id)
        if name in MONTHLY:
            built = built.withColumn(MONTH_COLUMN, month_number(MONTHLY[name]))
            return storage.publish(built, path, partition_by=[MONTH_COLUMN])
        if name in SETTLING:
            built = built.withColumn(SETTLED_COLUMN, SETTLING[name]())
            return storage.publish(built, path, partition_by=[SETTLED_COLUMN])
        return storage.publish(built, path)


def _without_restated(wh: Warehouse, name: str, written: int, upto: int, settled: bool) -> str:
    """SQL joins that leave out the settled rows of one batch which later batches wrote anew."""
    later = range(written + 1, upto + 1) if settled else ()
    return "".join(f" LEFT ANTI JOIN parquet.`{wh.path(RESTATED[name][0], b)}` USING ({', '.join(RESTATED[name][1])})"
                   for b in later if wh.restated(name, b) is not None)


def register_tables(wh: Warehouse, database: str, batch_id: int, names: list[str]) -> list[str]:
    """Expose the tables as they stand after ``batch_id`` in a catalog database, as external
    Parquet tables over the published versions, so that they can be queried with SQL.

    An append-only table is registered over all its batch parts, partitioned by ``batch``,
    so a filter on ``batch`` prunes whole parts."""
    spark = wh.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    done = []
    for name in names:
        wh.table(name, batch_id)
        kind = "VIEW" if name in SETTLING or name in MONTHLY else "TABLE"
        spark.sql(f"DROP {kind} IF EXISTS {database}.{name}")
        if name in APPEND_ONLY:
            spark.catalog.createTable(f"{database}.{name}", path=f"{wh.root}/{name}", source="parquet")
            spark.sql(f"MSCK REPAIR TABLE {database}.{name}")
        elif name in SETTLING:
            cols = ", ".join(f"`{c}`" for c in wh.table(name, batch_id).columns)
            picks = [(b, True) for b in range(1, batch_id + 1)] + [(batch_id, False)]
            selects = [f"SELECT {cols} FROM parquet.`{wh.path(name, b)}`{_without_restated(wh, name, b, batch_id, flag)} "
                       f"WHERE {SETTLED_COLUMN} = {str(flag).lower()}"
                       for b, flag in picks
                       if storage.path_exists(spark, f"{wh.path(name, b)}/{SETTLED_COLUMN}={str(flag).lower()}")]
            spark.sql(f"CREATE VIEW {database}.{name} AS " + " UNION ALL ".join(selects))
        elif name in MONTHLY:
            cols = ", ".join(f"`{c}`" for c in wh.table(name, batch_id).columns)
            selects = [f"SELECT {cols} FROM parquet.`{wh.path(name, b)}` WHERE {MONTH_COLUMN} IN "
                       f"({', '.join(str(m) for m in months)})"
                       for b, months in sorted(wh.month_sources(name, batch_id).items())]
            spark.sql(f"CREATE VIEW {database}.{name} AS " + " UNION ALL ".join(selects))
        else:
            spark.catalog.createTable(f"{database}.{name}", path=wh.path(name, batch_id), source="parquet")
        done.append(f"{database}.{name}")
    return done
