"""The nested customer action log.

Each row is one action (NEW, ADDACCT, UPDCUST, UPDACCT, CLOSEACCT, INACT) with a nested
``customer`` struct; absent structs and fields mean "unchanged".  The log is parsed once
into flat projections by selecting nested fields by name - no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Order of action types used to break ties between actions at the same instant.
ACTION_ORDER = ("NEW", "ADDACCT", "UPDCUST", "UPDACCT", "CLOSEACCT", "INACT")

CUSTOMER_FIELDS = [
    ("c_tax_id", "customer.c_tax_id"),
    ("c_gndr", "customer.c_gndr"),
    ("c_tier", "customer.c_tier"),
    ("c_dob", "customer.c_dob"),
    ("c_l_name", "customer.name.c_l_name"),
    ("c_f_name", "customer.name.c_f_name"),
    ("c_m_name", "customer.name.c_m_name"),
    ("c_adline1", "customer.address.c_adline1"),
    ("c_adline2", "customer.address.c_adline2"),
    ("c_zipcode", "customer.address.c_zipcode"),
    ("c_city", "customer.address.c_city"),
    ("c_state_prov", "customer.address.c_state_prov"),
    ("c_ctry", "customer.address.c_ctry"),
    ("c_prim_email", "customer.contact_info.c_prim_email"),
    ("c_alt_email", "customer.contact_info.c_alt_email"),
]

PHONE_PARTS = ("ctry", "area", "local", "ext")
_PHONE_SOURCE = {"ctry": "c_ctry_code", "area": "c_area_code", "local": "c_local", "ext": "c_ext"}

TAX_FIELDS = [
    ("c_lcl_tx_id", "customer.tax_info.c_lcl_tx_id"),
    ("c_nat_tx_id", "customer.tax_info.c_nat_tx_id"),
]

ACCOUNT_FIELDS = [
    ("ca_id", "customer.account.ca_id"),
    ("ca_b_id", "customer.account.ca_b_id"),
    ("ca_name", "customer.account.ca_name"),
    ("ca_tax_st", "customer.account.ca_tax_st"),
]


def action_rank(col: str = "action_type"):
    """Position of the action type in ``ACTION_ORDER`` (0-based); unknown types rank last."""
    expr = F.when(F.col(col) == ACTION_ORDER[0], F.lit(0))
    for i, name in enumerate(ACTION_ORDER[1:], start=1):
        expr = expr.when(F.col(col) == name, F.lit(i))
    return expr.otherwise(F.lit(len(ACTION_ORDER)))


def phone_columns(n: int) -> list:
    base = f"customer.contact_info.c_phone_{n}"
    return [F.col(f"{base}.{_PHONE_SOURCE[p]}").alias(f"phone{n}_{p}") for p in PHONE_PARTS]


def flat_actions(actions: DataFrame) -> DataFrame:
    """Every action as one wide row of customer, phone, tax and account fields (values as given)."""
    cols = [F.col("action_type"), F.col("action_ts"), F.col("customer.c_id").alias("c_id")]
    cols += [F.col(path).alias(name) for name, path in CUSTOMER_FIELDS[:3]]
    cols += [F.col(path).alias(name) for name, path in CUSTOMER_FIELDS[3:]]
    for n in (1, 2, 3):
        cols += phone_columns(n)
    cols += [F.col(path).alias(name) for name, path in TAX_FIELDS]
    cols += [F.col(path).alias(name) for name, path in ACCOUNT_FIELDS]
    return actions.select(*cols)


NEW_CUSTOMER_COLUMNS = (
    ["action_ts", "c_id", "c_tax_id", "c_gndr", "c_tier", "c_dob", "c_l_name", "c_f_name", "c_m_name",
     "c_adline1", "c_adline2", "c_zipcode", "c_city", "c_state_prov", "c_ctry", "c_prim_email", "c_alt_email"]
    + [f"phone{n}_{p}" for n in (1, 2, 3) for p in PHONE_PARTS]
    + ["c_lcl_tx_id", "c_nat_tx_id", "ca_id", "ca_b_id", "ca_name", "ca_tax_st"]
)


def new_customer_actions(actions: DataFrame) -> DataFrame:
    """NEW actions flattened into customer and first-account fields, values unchanged."""
    return flat_actions(actions.where(F.col("action_type") == "NEW")).select(*NEW_CUSTOMER_COLUMNS)


def account_actions(actions: DataFrame) -> DataFrame:
    """Every action carrying an account struct, with its sparse account fields as given."""
    return actions.where(F.col("customer.account").isNotNull()).select(
        "action_type",
        "action_ts",
        F.col("customer.c_id").alias("c_id"),
        *[F.col(path).alias(name) for name, path in ACCOUNT_FIELDS],
    )


def deactivations(actions: DataFrame) -> DataFrame:
    """INACT (whole customer) and CLOSEACCT (one account) actions."""
    return actions.where(F.col("action_type").isin("INACT", "CLOSEACCT")).select(
        "action_type",
        "action_ts",
        F.col("customer.c_id").alias("c_id"),
        F.when(F.col("action_type") == "CLOSEACCT", F.col("customer.account.ca_id")).alias("ca_id"),
    )


# Reference SQL (DuckDB) for the flattened projections, used to test them.
NEW_CUSTOMER_ACTIONS_SQL = """
SELECT action_ts, customer.c_id AS c_id, customer.c_tax_id AS c_tax_id, customer.c_gndr AS c_gndr,
  customer.c_tier AS c_tier, customer.c_dob AS c_dob, customer.name.c_l_name AS c_l_name,
  customer.name.c_f_name AS c_f_name, customer.name.c_m_name AS c_m_name,
  customer.address.c_adline1 AS c_adline1, customer.address.c_adline2 AS c_adline2,
  customer.address.c_zipcode AS c_zipcode, customer.address.c_city AS c_city,
  customer.address.c_state_prov AS c_state_prov, customer.address.c_ctry AS c_ctry,
  customer.contact_info.c_prim_email AS c_prim_email, customer.contact_info.c_alt_email AS c_alt_email,
  customer.contact_info.c_phone_1.c_ctry_code AS phone1_ctry, customer.contact_info.c_phone_1.c_area_code AS phone1_area,
  customer.contact_info.c_phone_1.c_local AS phone1_local, customer.contact_info.c_phone_1.c_ext AS phone1_ext,
  customer.contact_info.c_phone_2.c_ctry_code AS phone2_ctry, customer.contact_info.c_phone_2.c_area_code AS phone2_area,
  customer.contact_info.c_phone_2.c_local AS phone2_local, customer.contact_info.c_phone_2.c_ext AS phone2_ext,
  customer.contact_info.c_phone_3.c_ctry_code AS phone3_ctry, customer.contact_info.c_phone_3.c_area_code AS phone3_area,
  customer.contact_info.c_phone_3.c_local AS phone3_local, customer.contact_info.c_phone_3.c_ext AS phone3_ext,
  customer.tax_info.c_lcl_tx_id AS c_lcl_tx_id, customer.tax_info.c_nat_tx_id AS c_nat_tx_id,
  customer.account.ca_id AS ca_id, customer.account.ca_b_id AS ca_b_id, customer.account.ca_name AS ca_name,
  customer.account.ca_tax_st AS ca_tax_st
FROM customer_mgmt WHERE action_type = 'NEW'
"""

ACCOUNT_ACTIONS_SQL = """
SELECT action_type, action_ts, customer.c_id AS c_id, customer.account.ca_id AS ca_id,
  customer.account.ca_b_id AS ca_b_id, customer.account.ca_name AS ca_name, customer.account.ca_tax_st AS ca_tax_st
FROM customer_mgmt WHERE customer.account IS NOT NULL
"""

DEACTIVATIONS_SQL = """
SELECT action_type, action_ts, customer.c_id AS c_id,
  CASE WHEN action_type = 'CLOSEACCT' THEN customer.account.ca_id END AS ca_id
FROM customer_mgmt WHERE action_type IN ('INACT', 'CLOSEACCT')
"""


# Element name of one action in the customer action document.
ACTION_ROW_TAG = "Action"


def write_actions_xml(actions: DataFrame, path: str, row_tag: str = ACTION_ROW_TAG) -> None:
    """Write the action log as XML documents, one element per action (Spark's XML source;
    each task writes its own file, so the write is parallel)."""
    actions.write.format("xml").option("rowTag", row_tag).option("rootTag", "Actions").save(path)


def read_actions_xml(spark, path: str, schema, row_tag: str = ACTION_ROW_TAG) -> DataFrame:
    """Read action XML with a declared schema (no inference).  An absent element reads as
    NULL and an empty one as an empty string; the loads treat both as "unchanged"."""
    return spark.read.format("xml").option("rowTag", row_tag).option("mode", "FAILFAST").schema(schema).load(path)
