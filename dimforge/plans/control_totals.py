"""Control totals: figures that a sender attaches to an extract, checked before it is loaded."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Per feed: the code column whose rows are counted per code, if any, and the columns that are summed.
CONTROLLED = {
    "customer_mgmt": ("action_type", []),
    "customer_cdc": ("cdc_flag", []),
    "account_cdc": ("cdc_flag", []),
    "trade_feed": ("t_st_id", ["t_chrg", "t_comm"]),
    "trade_history": ("th_st_id", []),
    "holding_history": (None, ["hh_before_qty"]),
    "cash_transaction": (None, ["ct_amt"]),
    "daily_market": (None, ["dm_close"]),
    "watch_history": ("w_action", []),
    "prospect": (None, ["income"]),
}


def extract_totals(read: Callable[[str], DataFrame]) -> DataFrame:
    """Figures of each feed and batch: data_set, batch_id, attribute and value.

    An attribute is COLUMN=CODE for a number of rows and COLUMN for a sum, in which NULL adds nothing.
    A feed without batches counts as batch 1.
    """
    parts = []
    for name, (code, summed) in CONTROLLED.items():
        feed = read(name)
        batch = F.col("batch_id") if "batch_id" in feed.columns else F.lit(1)
        keys = [batch.cast("int").alias("batch_id"), (F.col(code) if code else F.lit(None)).cast("string").alias("code")]
        sums = [F.coalesce(F.sum(F.col(c).cast("decimal(20,2)")), F.lit(0)).cast("decimal(30,2)").alias(c) for c in summed]
        groups = feed.groupBy(*keys).agg(F.count(F.lit(1)).cast("decimal(30,2)").alias("rows"), *sums)
        # Each group gives its number of rows and its share of the sums; the shares are added up below.
        figures = [F.struct(F.concat(F.lit(f"{code}="), "code").alias("attribute"), F.col("rows").alias("value"))] if code else []
        figures += [F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in summed]
        parts.append(groups.select(F.lit(name).alias("data_set"), "batch_id", F.inline(F.array(*figures))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.where("attribute is not null").groupBy("data_set", "batch_id", "attribute")
            .agg(F.sum("value").cast("decimal(30,2)").alias("value")))


def check_extracts(read: Callable[[str], DataFrame], audit: DataFrame) -> DataFrame:
    """Compare delivered feeds with the totals in ``audit`` (columns as of ``extract_totals``)."""
    keys = ["data_set", "batch_id", "attribute"]
    both = audit.withColumnRenamed("value", "expected").join(extract_totals(read).withColumnRenamed("value", "actual"), keys, "full")
    value = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(30,2)")
    both = both.select(*keys, value("expected").alias("expected"), value("actual").alias("actual"))
    difference = (F.col("actual") - F.col("expected")).cast("decimal(30,2)")
    return both.withColumn("difference", difference).withColumn("result", F.when(difference == 0, "OK").otherwise("Mismatch"))
