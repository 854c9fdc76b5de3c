"""Access to source tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The twelve raw feeds of the brokerage.
SOURCE_TABLES = (
    "finwire",
    "customer_mgmt",
    "customer_cdc",
    "account_cdc",
    "hr_employee",
    "trade_feed",
    "trade_history",
    "holding_history",
    "cash_transaction",
    "daily_market",
    "watch_history",
    "prospect",
)

# Tables that name the codes of the feeds, and the column that holds the code.
CODE_TABLES = {"trade_type": "tt_id", "status_type": "st_id", "industry": "in_id", "tax_rate": "tx_id"}

# Feeds without a batch_id column; all their rows belong to the historical batch.
HISTORICAL_ONLY = ("finwire", "customer_mgmt", "hr_employee", "trade_history")


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(source_path(source_dir, name))
