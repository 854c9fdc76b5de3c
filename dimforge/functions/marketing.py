"""Marketing nameplate rules for prospects.

Two rule sets exist.  The *all-matching* set tags a prospect with every segment whose
rule holds (joined by ``+``); the *first-matching* set gives only the first tag.  A NULL
input fails its comparison and 0 is an ordinary value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(name: str) -> Column:
    return F.col(name)


def nameplate_rules() -> list[tuple[str, Column]]:
    """Segment rules of the all-matching set, in output order."""
    return [
        ("HighValue", (_c("net_worth") > 1000000) | (_c("income") > 200000)),
        ("Expenses", (_c("number_children") > 3) | (_c("number_credit_cards") > 5)),
        ("Boomer", _c("age") > 45),
        ("MoneyAlert", (_c("income") < 50000) | (_c("credit_rating") < 600) | (_c("net_worth") < 100000)),
        ("Spender", (_c("number_cars") > 3) | (_c("number_credit_cards") > 7)),
        ("Inherited", (_c("age") < 25) & (_c("net_worth") > 1000000)),
    ]


def first_tag_rules() -> list[tuple[str, Column]]:
    """Segment rules of the first-matching set, in priority order."""
    return [
        ("HighValue", _c("net_worth") > 1000000),
        ("Expenses", (_c("number_children") > 3) | (_c("number_credit_cards") > 5)),
        ("Boomer", _c("age") > 45),
        ("MoneyAlert", (_c("income") < 50000) | (_c("credit_rating") < 600) | (_c("net_worth") < 100000)),
        ("Spender", (_c("number_cars") > 3) | (_c("number_credit_cards") > 7)),
        ("Inherited", (_c("age") < 25) | (_c("net_worth") > 100000)),
    ]


def all_matching_tags(rules: list[tuple[str, Column]] | None = None, sep: str = "+") -> Column:
    """Every tag whose rule holds, joined by ``sep``; NULL when none holds.

    A rule evaluating to NULL counts as not holding (``concat_ws`` skips NULLs).
    """
    rules = nameplate_rules() if rules is None else rules
    parts = [F.when(rule, F.lit(tag)) for tag, rule in rules]
    return F.nullif(F.concat_ws(sep, *parts), F.lit(""))


def first_matching_tag(rules: list[tuple[str, Column]] | None = None) -> Column:
    """The first tag whose rule holds; NULL when none holds."""
    rules = first_tag_rules() if rules is None else rules
    return F.coalesce(*[F.when(rule, F.lit(tag)) for tag, rule in rules])
