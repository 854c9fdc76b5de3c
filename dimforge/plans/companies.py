"""Company references of newswire records: a CIK or an exact company name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.functions.text import is_all_digits
from dimforge.operators.versions import join_as_of


def resolve_company_refs(refs: DataFrame, dim_company: DataFrame, ref: str = "reference",
                         date: str = "posting_date") -> DataFrame:
    """Resolve distinct ``(ref, date)`` pairs to a company id.

    An all-digit reference is a CIK; anything else is a case-sensitive company name.  The
    match must be a company version valid on ``date``.  A name held by several companies
    on that date resolves to the smallest company id.  Returns ``ref, date, company_id``
    for resolved pairs only.  Distinct pairs are resolved first, so the joins see each
    reference once per day however many records carry it.
    """
    pairs = refs.select(F.col(ref).alias("_ref"), F.col(date).alias("_date")).where(F.col("_ref").isNotNull()).distinct()
    by_cik = pairs.where(is_all_digits("_ref")).withColumn("_cik", F.col("_ref").try_cast("bigint"))
    by_name = pairs.where(~is_all_digits("_ref"))
    cik_hits = join_as_of(by_cik, dim_company, {"_cik": "company_id"}, "_date", {"company_id": "company_id"}, how="inner")
    name_hits = join_as_of(by_name, dim_company, {"_ref": "name"}, "_date", {"company_id": "company_id"}, how="inner")
    hits = cik_hits.select("_ref", "_date", "company_id").unionByName(name_hits.select("_ref", "_date", "company_id"))
    return (hits.groupBy("_ref", "_date").agg(F.min("company_id").alias("company_id"))
                .withColumnRenamed("_ref", ref).withColumnRenamed("_date", date))
