"""Account changes delivered as raw text: typed rows for good lines, reasons for broken ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.plans.storage import discard, publish, stage

#: Fields of an account change line, in order; those named as numbers are 64-bit whole numbers.
ACCOUNT_FIELDS = ["cdc_flag", "cdc_dsn", "ca_id", "ca_b_id", "ca_c_id", "ca_name", "ca_tax_st", "ca_st_id"]
ACCOUNT_NUMBERS = ["cdc_dsn", "ca_id", "ca_b_id", "ca_c_id", "ca_tax_st"]


def _is_number(value: Column) -> Column:
    return value.rlike("^-?[0-9]+$") & value.try_cast("bigint").isNotNull()


def _holds(rule: Column) -> Column:
    return F.coalesce(rule, F.lit(False))


def parse_account_changes(lines: DataFrame) -> DataFrame:
    """Type the fields of ``line`` and list the rules that it breaks.

    ``reasons`` names the broken rules, joined by commas: ``fields`` (the number of fields; no other
    rule is tested then), ``cdc_flag``, ``number`` and ``status``. It is NULL for good lines, and the
    typed columns are NULL for broken ones. Spaces around fields are dropped, empty fields are NULL.
    """
    parts = F.split("line", r"\|", -1)
    fields = {name: F.nullif(F.trim(F.get(parts, F.lit(k))), F.lit("")) for k, name in enumerate(ACCOUNT_FIELDS)}
    raw = lines.select("line", (F.size(parts) == len(ACCOUNT_FIELDS)).alias("whole"), *[v.alias(k) for k, v in fields.items()])
    numbers = F.lit(True)
    for name in ACCOUNT_NUMBERS:
        numbers &= _holds(_is_number(F.col(name)))
    broken = F.concat_ws(",", F.when(~_holds(F.col("cdc_flag").isin("I", "U")), "cdc_flag"), F.when(~numbers, "number"),
                         F.when(~_holds(F.col("ca_st_id").isin("ACTV", "INAC")), "status"))
    checked = raw.withColumn("reasons", F.when(~F.col("whole"), "fields").otherwise(F.nullif(broken, F.lit(""))))
    value = lambda name: F.col(name).try_cast("bigint") if name in ACCOUNT_NUMBERS else F.col(name)
    return checked.select("line", *[F.when(F.col("reasons").isNull(), value(name)).alias(name) for name in ACCOUNT_FIELDS],
                          "reasons")


def load_account_changes(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load the text files in ``folder`` into two tables below ``target`` and return the rows of both.

    ``account_changes`` holds the typed rows of good lines, ``account_change_errors`` every broken
    line with its reasons.
    """
    parsed, path = stage(parse_account_changes(spark.read.text(folder).withColumnRenamed("value", "line")), "changes")
    good = publish(parsed.where("reasons is null").drop("reasons"), f"{target}/account_changes")
    bad = publish(parsed.where("reasons is not null").select("line", "reasons"), f"{target}/account_change_errors")
    discard(spark, path)
    return good.unionByName(bad, allowMissingColumns=True)
