"""Pairing of open and close events into periods (watch placements and removals)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def open_close_periods(events: DataFrame, keys: Sequence[str], ts: str, action: str, open_value: str,
                       close_value: str, order: Sequence[str] = ()) -> DataFrame:
    """Turn a stream of open/close events per key into periods.

    Events are walked in ``ts`` order (opens before closes at equal times, then ``order``).
    An open starts a period when none is open, a close ends the open period; other events
    are ignored.  Since every open leaves the key open and every close leaves it closed,
    an event changes the state exactly when it differs from the previous event - so one
    ``lag`` finds the opening events and one ``lead`` over those finds each closing event.
    Returns every opening event's columns plus ``close_ts`` (NULL while open).
    """
    rank = F.when(F.col(action) == open_value, F.lit(0)).otherwise(F.lit(1))
    ev = events.where(F.col(action).isin(open_value, close_value)).withColumn("_rank", rank)
    w = Window.partitionBy(*keys).orderBy(F.col(ts), F.col("_rank"), *[F.col(c) for c in order])
    prev = F.lag(F.col(action)).over(w)
    changes = ev.withColumn("_prev", prev).where(
        ((F.col(action) == open_value) & (F.col("_prev").isNull() | (F.col("_prev") == close_value)))
        | ((F.col(action) == close_value) & (F.col("_prev") == open_value)))
    w2 = Window.partitionBy(*keys).orderBy(F.col(ts), F.col("_rank"), *[F.col(c) for c in order])
    paired = changes.withColumn("close_ts", F.lead(F.col(ts)).over(w2))
    return paired.where(F.col(action) == open_value).drop("_rank", "_prev")
