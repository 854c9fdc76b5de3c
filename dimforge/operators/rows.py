"""Row selection: latest row per key, exact de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` (NULLs lowest); remaining ties go
    to the greatest row.

    Written as a ``max`` over a struct rather than a ranking window: the aggregate is
    combined map-side, so a key holding a large share of the rows is reduced before the
    shuffle instead of landing whole in one task.
    """
    cols = df.columns
    # Every column travels once: among rows with equal keys and order, the other columns decide.
    first = [c if isinstance(c, str) else c.alias(f"_o{i}") for i, c in enumerate(order)]
    named = {c for c in order if isinstance(c, str)}
    packed = F.struct(*first, *[c for c in cols if c not in named and c not in keys])
    return df.groupBy(*keys).agg(F.max(packed).alias("_m")).select(*keys, "_m.*").select(*cols)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows by ``keys`` over ``spark.sql.shuffle.partitions`` partitions.

    Sorts and groupings on these keys then need no further shuffle.  Partitions that Spark sizes
    itself go by compressed bytes and can need many times that in memory, where they spill.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats count once (all columns equal, NULLs equal to each other)."""
    return df.dropDuplicates()
