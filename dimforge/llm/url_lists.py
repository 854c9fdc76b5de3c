"""Allow and block lists for addresses, applied as they stood when a page was fetched.

List entries are dated: an entry starts to hold when it is added and stops when it is
removed. Each becomes intervals of validity, and every capture is compared with the entries
that were active at its fetch time. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity(events: DataFrame) -> DataFrame:
    """Intervals [valid_from, valid_to) of entries, from their dated additions and removals.

    `events` has pattern (a host, covering its subdomains, or a host with the beginning of a
    path), action ("allow" or "block"), change ("add" or "remove") and changed_at. Of several
    changes to a pattern at one time, an addition wins over a removal and a block over an
    allowance. Rows with a null are left out.
    """
    at_once = (events.dropna(subset=["pattern", "action", "change", "changed_at"])
               .select(F.lower(F.regexp_replace("pattern", r"^\.|/$", "")).alias("pattern"), "changed_at",
                       F.when(F.col("change") == "add", F.when(F.col("action") == "block", 2).otherwise(1)).otherwise(0).alias("state"))
               .groupBy("pattern", "changed_at").agg(F.max("state").alias("state")))
    order = Window.partitionBy("pattern").orderBy("changed_at")
    spans = at_once.withColumn("valid_to", F.lead("changed_at").over(order)).where("state > 0")
    return spans.select("pattern", F.when(F.col("state") == 2, "block").otherwise("allow").alias("action"),
                        F.col("changed_at").alias("valid_from"), "valid_to")


def patterns_of(url: Column) -> Column:
    """Every pattern that would cover an address: its host, the domains above it, and its path's beginnings."""
    plain = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?|[?#].*$", "")
    host = F.lower(F.regexp_replace(F.substring_index(plain, "/", 1), r":\d+$", ""))
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    folders = F.filter(F.slice(F.split(F.lower(plain), "/"), 2, F.length(plain) + 1), lambda part: part != "")
    paths = F.transform(F.when(F.size(folders) > 0, F.sequence(F.lit(1), F.size(folders))).otherwise(F.array().cast("array<int>")),
                        lambda k: F.concat(host, F.lit("/"), F.array_join(F.slice(folders, 1, k), "/")))
    return F.array_distinct(F.concat(hosts, paths))


def check_captures(captures: DataFrame, events: DataFrame, key: str = "page_id", url: str = "url",
                   fetched_at: str = "fetched_at") -> DataFrame:
    """Decide for every capture whether the lists allowed it when it was fetched.

    The longest active pattern that covers the address decides; without one the capture is
    allowed. Returns `key`, `url`, `fetched_at`, `blocked` and the deciding `pattern` (null if
    none). Captures equal in all three columns give one row. A null address or time is
    covered by no entry.
    """
    rows = captures.select(F.col(key).alias("_key"), F.col(url).alias("_url"), F.col(fetched_at).alias("_at")).distinct()
    spread = rows.select("*", F.explode(patterns_of(F.col("_url"))).alias("pattern"))
    spans = validity(events).withColumnRenamed("pattern", "_pattern")
    active = ((F.col("pattern") == F.col("_pattern")) & (F.col("_at") >= F.col("valid_from"))
              & (F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to"))))
    hit = spread.join(spans, active, "left").select("_key", "_url", "_at", F.when(F.col("action").isNotNull(), F.struct(
        F.length("pattern").alias("size"), (F.col("action") == "block").alias("blocked"), F.col("pattern"))).alias("hit"))
    return hit.groupBy("_key", "_url", "_at").agg(F.max("hit").alias("hit")).select(
        F.col("_key").alias(key), F.col("_url").alias(url), F.col("_at").alias(fetched_at),
        F.coalesce("hit.blocked", F.lit(False)).alias("blocked"), F.col("hit.pattern").alias("pattern"))
