"""Rolling-window statistics over daily series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rolling_extremes(df: DataFrame, keys: Sequence[str], date: str, high: str, low: str,
                     days: int = 364, prefix: str = "", wanted: Column | None = None) -> DataFrame:
    """Highest ``high`` and lowest ``low`` per key over ``[date - days, date]``, each with the
    earliest date on which it was reached.

    With ``wanted``, only rows that meet it are returned; the others still count in the windows.

    Input must hold one row per key and date.  The extreme and its earliest date come from
    ``max``/``min`` over a struct: ``max((high, -day))`` picks the highest value and, among
    equal values, the smallest day number.

    The windows are computed by block decomposition rather than a sliding frame (which
    would re-aggregate the whole frame for every row).  Days are cut into blocks of
    ``days + 1``; a window then is a suffix of the previous block plus a prefix of its own
    block.  Prefix extremes come from a running window over the row's own block; suffix
    extremes from a running window, in reverse day order, over the previous block, read
    at the window's start by a probe copy of the row placed in that block.  Both are
    running aggregates over partitions of at most one block per key, so the cost is
    linear in the rows whatever the window length, and a busy key is spread over blocks.
    """
    size = days + 1
    rows = df.withColumn("_dn", F.unix_date(F.col(date))).dropna(subset=[*keys, "_dn"])
    copies, kept = F.array(F.lit(False), F.lit(True)), []
    if wanted is not None:
        rows, kept = rows.withColumn("_wanted", F.coalesce(wanted, F.lit(False))), ["_wanted"]
        copies = F.when(F.col("_wanted"), copies).otherwise(F.array(F.lit(False)))
    # Data rows in their own block, and probe rows (without values) at the window start.
    data = ~F.col("_probe")
    both = rows.withColumn("_probe", F.explode(copies)).select(
        *keys, *kept, "_dn", "_probe", (F.col("_dn") - F.when(data, 0).otherwise(days)).alias("_at"),
        F.when(data, F.struct(F.col(high).alias("v"), (-F.col("_dn")).alias("d"))).alias("_h"),
        F.when(data, F.struct(F.col(low).alias("v"), F.col("_dn").alias("d"))).alias("_l"),
        F.when(F.col("_wanted") & data if kept else data, F.struct(*[c for c in df.columns if c not in keys])).alias("_row"))
    both = both.withColumn("_blk", F.floor(F.col("_at") / size))
    # Prefix within the block (data rows up to this day) and suffix within the block (data
    # rows from this day on; at equal days data rows come first).
    part = Window.partitionBy(*keys, "_blk")
    w_pre = part.orderBy("_at", "_probe").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_suf = part.orderBy(F.col("_at").desc(), "_probe").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A data row contributes its block prefix; a probe row contributes the suffix of the
    # start block when the window reaches back into an earlier block.
    back = F.col("_blk") < F.floor(F.col("_dn") / size)
    scored = both.select(
        *keys, *kept, "_dn", "_row",
        F.when(data, F.max("_h").over(w_pre)).when(back, F.max("_h").over(w_suf)).alias("_h"),
        F.when(data, F.min("_l").over(w_pre)).when(back, F.min("_l").over(w_suf)).alias("_l"))
    if kept:
        scored = scored.where("_wanted")
    day = Window.partitionBy(*keys, "_dn")
    out = scored.select(*keys, "_row", F.max("_h").over(day).alias("_hi"), F.min("_l").over(day).alias("_lo"))
    return out.where(F.col("_row").isNotNull()).select(*keys, "_row.*", "_hi", "_lo").select(
        *df.columns, F.col("_hi.v").alias(f"{prefix}high"), F.date_from_unix_date(-F.col("_hi.d")).alias(f"{prefix}high_date"),
        F.col("_lo.v").alias(f"{prefix}low"), F.date_from_unix_date(F.col("_lo.d")).alias(f"{prefix}low_date"))


def trailing_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                 rows: int = 4, out: str = "trailing", count_out: str | None = None) -> DataFrame:
    """Sum of ``value`` over the current row and up to ``rows - 1`` preceding rows per key.

    NULL values add nothing; ``count_out`` (optional) receives the number of rows in the frame.
    """
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(-(rows - 1), 0)
    df = df.withColumn(out, F.sum(F.col(value)).over(w))
    if count_out:
        df = df.withColumn(count_out, F.count(F.lit(1)).over(w).cast("int"))
    return df
