"""The feeds as delivered: headerless text, newswire and XML files, one folder per feed."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimforge.sources.actions import ACTION_ROW_TAG, write_actions_xml
from dimforge.sources.records import read_delimited, read_xml_rows, write_delimited
from dimforge.sources.tables import CODE_TABLES, HISTORICAL_ONLY, SOURCE_TABLES

#: Feeds separated by commas; the other delimited ones use vertical bars.
COMMA_SEPARATED = ("hr_employee", "prospect")

#: Columns of each feed in the order of its files.
LAYOUTS = {
    "customer_mgmt":
        "action_type string, action_ts timestamp_ntz, customer struct<c_id: bigint, c_tax_id: string, c_gndr: "
        "string, c_tier: bigint, c_dob: date, name: struct<c_l_name: string, c_f_name: string, c_m_name: string>, "
        "address: struct<c_adline1: string, c_adline2: string, c_zipcode: string, c_city: string, c_state_prov: "
        "string, c_ctry: string>, contact_info: struct<c_prim_email: string, c_alt_email: string, c_phone_1: "
        "struct<c_ctry_code: string, c_area_code: string, c_local: string, c_ext: string>, c_phone_2: "
        "struct<c_ctry_code: string, c_area_code: string, c_local: string, c_ext: string>, c_phone_3: "
        "struct<c_ctry_code: string, c_area_code: string, c_local: string, c_ext: string>>, tax_info: "
        "struct<c_lcl_tx_id: string, c_nat_tx_id: string>, account: struct<ca_id: bigint, ca_tax_st: bigint, "
        "ca_b_id: bigint, ca_name: string>>",
    "customer_cdc":
        "cdc_flag string, cdc_dsn bigint, c_id bigint, c_tax_id string, c_st_id string, c_l_name string, c_f_name "
        "string, c_m_name string, c_gndr string, c_tier bigint, c_dob date, c_adline1 string, c_adline2 string, "
        "c_zipcode string, c_city string, c_state_prov string, c_ctry string, c_ctry_1 string, c_area_1 string, "
        "c_local_1 string, c_ext_1 string, c_ctry_2 string, c_area_2 string, c_local_2 string, c_ext_2 string, "
        "c_ctry_3 string, c_area_3 string, c_local_3 string, c_ext_3 string, c_email_1 string, c_email_2 string, "
        "c_lcl_tx_id string, c_nat_tx_id string, batch_id int",
    "account_cdc":
        "cdc_flag string, cdc_dsn bigint, ca_id bigint, ca_b_id bigint, ca_c_id bigint, ca_name string, ca_tax_st "
        "bigint, ca_st_id string, batch_id int",
    "hr_employee":
        "employee_id bigint, manager_id bigint, employee_first_name string, employee_last_name string, "
        "employee_mi string, employee_job_code bigint, employee_branch string, employee_office string, "
        "employee_phone string",
    "trade_feed":
        "cdc_flag string, cdc_dsn bigint, t_id bigint, t_dts timestamp_ntz, t_st_id string, t_tt_id string, "
        "t_is_cash boolean, t_s_symb string, t_qty bigint, t_bid_price decimal(10,2), t_ca_id bigint, t_exec_name "
        "string, t_trade_price decimal(10,2), t_chrg decimal(10,2), t_comm decimal(10,2), t_tax decimal(10,2), "
        "batch_id int",
    "trade_history":
        "th_t_id bigint, th_dts timestamp_ntz, th_st_id string",
    "holding_history":
        "cdc_flag string, cdc_dsn bigint, hh_h_t_id bigint, hh_t_id bigint, hh_before_qty bigint, hh_after_qty "
        "bigint, batch_id int",
    "cash_transaction":
        "cdc_flag string, cdc_dsn bigint, ct_ca_id bigint, ct_dts timestamp_ntz, ct_amt decimal(14,2), ct_name "
        "string, batch_id int",
    "daily_market":
        "cdc_flag string, cdc_dsn bigint, dm_date date, dm_s_symb string, dm_close decimal(10,2), dm_high "
        "decimal(10,2), dm_low decimal(10,2), dm_vol bigint, batch_id int",
    "watch_history":
        "cdc_flag string, cdc_dsn bigint, w_c_id bigint, w_s_symb string, w_dts timestamp_ntz, w_action string, "
        "batch_id int",
    "prospect":
        "agency_id string, last_name string, first_name string, middle_initial string, gender string, "
        "address_line1 string, address_line2 string, postal_code string, city string, state string, country "
        "string, phone string, income bigint, number_cars bigint, number_children bigint, marital_status string, "
        "age bigint, credit_rating bigint, own_or_rent_flag string, employer string, number_credit_cards bigint, "
        "net_worth bigint, batch_id int",
    "trade_type":
        "tt_id string, tt_name string, tt_is_sell int, tt_is_mrkt int",
    "status_type":
        "st_id string, st_name string",
    "industry":
        "in_id string, in_name string, in_sc_id string",
    "tax_rate":
        "tx_id string, tx_name string, tx_rate decimal(6,5)",
}


def write_extracts(read: Callable[[str], DataFrame], folder: str, batches: Iterable[int] = (1,)) -> None:
    """Write the feeds that ``read`` gives as the files their senders deliver.

    The newswire becomes one text file per ``file_name``, the customer actions nested XML, and
    all else delimited text. Feeds with a ``batch_id`` keep the rows of ``batches`` only.
    """
    batches = list(batches)
    for name in (*SOURCE_TABLES, *CODE_TABLES):
        path, feed = f"{folder}/{name}", read(name)
        if name == "finwire":
            feed.select("line", "file_name").repartition("file_name").write.partitionBy("file_name").option(
                "lineSep", "\n").text(path)
        elif name == "customer_mgmt":
            write_actions_xml(feed, path)
        elif name in HISTORICAL_ONLY or name in CODE_TABLES:
            write_delimited(feed, path, _separator(name))
        else:
            write_delimited(feed.where(F.col("batch_id").isin(batches)), path, _separator(name))


def _separator(name: str) -> str:
    return "," if name in COMMA_SEPARATED else "|"


class Extracts:
    """Reads feeds from a folder of extract files, in place of stored tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def read(self, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        if name == "finwire":  # files that a load skips by name are never opened
            return (self.spark.read.schema("line string, file_name string").option("lineSep", "\n").text(path)
                    .select("file_name", "line"))
        schema = StructType.fromDDL(LAYOUTS[name])
        if name == "customer_mgmt":
            return read_xml_rows(self.spark, path, schema, ACTION_ROW_TAG)
        return read_delimited(self.spark, path, schema, _separator(name))
