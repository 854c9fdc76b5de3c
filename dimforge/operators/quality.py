"""Rule-based row validation: split rows into passing rows and a quarantine with reasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def failed_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Names of the rules a row fails, in rule order, joined by commas; NULL when it passes.

    A rule is ``(name, failing_condition)``; a condition that evaluates to NULL counts as
    passing, so write NULL checks into the condition explicitly.
    """
    return F.nullif(F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in rules]), F.lit(""))


def split_by_rules(df: DataFrame, rules: Sequence[tuple[str, Column]], reasons: str = "reasons"):
    """Return ``(passing, quarantined)``: rows failing no rule, and failing rows with their reasons."""
    tagged = df.withColumn(reasons, failed_rules(rules))
    return tagged.where(F.col(reasons).isNull()).drop(reasons), tagged.where(F.col(reasons).isNotNull())
