"""Households: customers linked by a shared address or phone number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.functions.contact import phone_digits
from dimforge.functions.text import match_key
from dimforge.operators.graph import connected_components


def household_groups(new_customers: DataFrame) -> DataFrame:
    """Connected components of customers sharing a normalised address or phone-1 digits.

    Each shared key links its customers to the key's smallest customer id (a star), so a
    key held by many customers adds one edge per customer rather than one per pair.
    """
    addr, zipc = match_key("c_adline1"), match_key("c_zipcode")
    c = new_customers.select(
        "c_id",
        F.when(addr.isNotNull() & zipc.isNotNull(), F.struct(addr, zipc)).alias("_addr"),
        phone_digits("phone1_ctry", "phone1_area", "phone1_local").alias("_phone"))
    c = c.where(F.col("c_id").isNotNull())
    edges = None
    for key in ("_addr", "_phone"):
        k = c.where(F.col(key).isNotNull()).select("c_id", key)
        hub = k.groupBy(key).agg(F.min("c_id").alias("_hub"))
        e = k.join(hub, key).select(F.col("c_id").alias("src"), F.col("_hub").alias("dst"))
        edges = e if edges is None else edges.unionByName(e)
    comp = connected_components(c.select(F.col("c_id").alias("id")), edges, "id", "src", "dst")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("id").alias("c_id"), F.col("component").alias("household_id"),
                                                "size")


# Reference SQL (DuckDB): households as reachability over address and phone links.
CUSTOMER_HOUSEHOLD_GROUPS_SQL = """
WITH RECURSIVE n AS (
  SELECT customer.c_id AS c_id,
    upper(nullif(trim(customer.address.c_adline1), '')) AS a1, upper(nullif(trim(customer.address.c_zipcode), '')) AS z,
    regexp_replace(concat_ws('', customer.contact_info.c_phone_1.c_ctry_code, customer.contact_info.c_phone_1.c_area_code,
                             customer.contact_info.c_phone_1.c_local), '[^0-9]', '', 'g') AS ph
  FROM customer_mgmt WHERE action_type = 'NEW' AND customer.c_id IS NOT NULL),
links AS (
  SELECT x.c_id AS a, y.c_id AS b FROM n x JOIN n y
    ON (x.a1 = y.a1 AND x.z = y.z) OR (length(x.ph) >= 7 AND x.ph = y.ph)),
reach(a, b) AS (
  SELECT c_id, c_id FROM n
  UNION
  SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b)
SELECT a AS c_id, min(b) AS household_id, count(DISTINCT b) AS size FROM reach GROUP BY a
"""
