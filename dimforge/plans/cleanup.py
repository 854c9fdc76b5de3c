"""Removal of table versions that later batches replaced."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from dimforge.plans import storage
from dimforge.plans.warehouse import (APPEND_ONLY, INCREMENTAL, MONTH_COLUMN, MONTHLY, SETTLED_COLUMN, SETTLING, Warehouse)


def stored_parts(wh: Warehouse, name: str, batch_id: int) -> set[str]:
    """The folders that one batch wrote for a table: its version, or the version's partitions."""
    path = wh.path(name, batch_id)
    if not wh.has(name, batch_id):
        return set()
    if name in MONTHLY:
        return {f"{path}/{MONTH_COLUMN}={month}" for month in wh.months_written(name, batch_id)}
    if name in SETTLING:
        parts = [f"{path}/{SETTLED_COLUMN}={flag}" for flag in ("true", "false")]
        # A version needs one partition at least, from which its columns are read.
        return set(parts) if all(storage.path_exists(wh.spark, part) for part in parts) else set()
    return {path}


def parts_read(wh: Warehouse, name: str, batch_id: int) -> set[str]:
    """The folders that make up a table as it stands after a batch."""
    if name not in INCREMENTAL:
        return stored_parts(wh, name, 1)
    if name in MONTHLY:
        return {f"{wh.path(name, b)}/{MONTH_COLUMN}={month}"
                for b, months in wh.month_sources(name, batch_id).items() for month in months}
    if name in SETTLING:
        settled = {f"{wh.path(name, b)}/{SETTLED_COLUMN}=true" for b in range(1, batch_id + 1)}
        return settled | {f"{wh.path(name, batch_id)}/{SETTLED_COLUMN}=false"}
    return set().union(*(stored_parts(wh, name, b) for b in (range(1, batch_id + 1) if name in APPEND_ONLY else [batch_id])))


def remove_superseded(wh: Warehouse, names: Iterable[str], batch_id: int, in_use: Iterable[int] = ()) -> DataFrame:
    """Remove what no table needs as it stands after ``batch_id`` or after a batch that is ``in_use``.

    Name the batches that running queries still read in ``in_use``; other earlier states can't be read
    afterwards. Only versions that this process wrote are removed. Returns table_name, batch_id and
    part (the partition, or an empty text for a whole version) of everything removed.
    """
    removed = []
    for name in names:
        needed = set().union(*(parts_read(wh, name, b) for b in {batch_id, *in_use}))
        for b in range(1, batch_id):
            removed += [(name, b, part[len(wh.path(name, b)) + 1 :]) for part in sorted(stored_parts(wh, name, b) - needed)
                        if storage.withdraw(wh.spark, part)]
    return wh.spark.createDataFrame(removed, "table_name string, batch_id int, part string")
