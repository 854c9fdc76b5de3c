"""Approximate aggregates: distinct counts, quantiles and frequent keys.

All are single aggregations whose partial states combine map-side, so one hot key or one
large group never gathers its raw rows in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_estimate(df: DataFrame, keys: Sequence[str], value: str, out: str, rsd: float = 0.01,
                      exact_below: int = 100) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per group, exact for small groups.

    Groups whose estimate is within a safety margin of ``exact_below`` are recounted
    exactly from their distinct (group, value) pairs; those pairs are few by construction.
    """
    est = df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd=rsd).alias("_est"))
    margin = int(exact_below * 1.5) + 10
    small = est.where(F.col("_est") <= margin).select(*keys)
    exact = (df.join(small, list(keys), "left_semi").select(*keys, value).where(F.col(value).isNotNull())
               .distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("_exact")))
    return (est.join(exact, list(keys), "left")
               .select(*keys, F.coalesce("_exact", "_est").cast("bigint").alias(out)))


def quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], out: str = "amount",
              accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group (rank error at most 1/``accuracy`` of the group)."""
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.percentile_approx(value, list(probs), accuracy).alias("_qs"))
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    return agg.select(*keys, F.explode(F.arrays_zip(probs_arr.alias("q"), F.col("_qs").alias("v"))).alias("_z")) \
              .select(*keys, F.col("_z.q").alias("q"), F.col("_z.v").alias(out))


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys carrying at least ``min_share`` of all rows, with their row counts and shares.

    Counts are exact: a grouped count combines map-side, so the cost is one shuffle of
    partial counts, and the share threshold needs only the single total row count.
    """
    total = df.count()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows_est"))
    return (counts.where(F.col("rows_est") >= F.lit(min_share * total))
                  .select(key, "rows_est", (F.col("rows_est") / F.lit(float(max(total, 1)))).alias("share")))
