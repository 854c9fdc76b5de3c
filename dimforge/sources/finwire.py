"""Fixed-width newswire records (company, security and quarterly financial lines).

Each line starts with a 15-character posting stamp and a 3-character record type.  The
remaining fields sit at fixed 1-based offsets per record type; the last field of each
type runs to the end of the line.  Parsing is a single projection of ``substring``
expressions, so it stays inside whole-stage codegen and splits with the input files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions.dates import parse_stamp, parse_ymd
from dimforge.functions.text import clean, is_all_digits

# Field layouts: (name, 1-based start, length); length None runs to the end of the line.
CMP_LAYOUT = [
    ("company_name", 19, 60),
    ("cik", 79, 10),
    ("status", 89, 4),
    ("industry_id", 93, 2),
    ("sp_rating", 95, 4),
    ("founding_date", 99, 8),
    ("address_line1", 107, 80),
    ("address_line2", 187, 80),
    ("postal_code", 267, 12),
    ("city", 279, 25),
    ("state_prov", 304, 20),
    ("country", 324, 24),
    ("ceo", 348, 46),
    ("description", 394, None),
]

SEC_LAYOUT = [
    ("symbol", 19, 15),
    ("issue_type", 34, 6),
    ("status", 40, 4),
    ("name", 44, 70),
    ("ex_id", 114, 6),
    ("sh_out", 120, 13),
    ("first_trade_date", 133, 8),
    ("first_trade_exchg", 141, 8),
    ("dividend", 149, 12),
    ("co_name_or_cik", 161, None),
]

FIN_LAYOUT = [
    ("year", 19, 4),
    ("quarter", 23, 1),
    ("qtr_start_date", 24, 8),
    ("posting_date", 32, 8),
    ("revenue", 40, 17),
    ("earnings", 57, 17),
    ("eps", 74, 12),
    ("diluted_eps", 86, 12),
    ("margin", 98, 12),
    ("inventory", 110, 17),
    ("assets", 127, 17),
    ("liabilities", 144, 17),
    ("sh_out", 161, 13),
    ("diluted_sh_out", 174, 13),
    ("co_name_or_cik", 187, None),
]

# Target types of the non-string fields.
CMP_TYPES = {"cik": "bigint", "founding_date": "date"}
SEC_TYPES = {
    "sh_out": "bigint",
    "first_trade_date": "date",
    "first_trade_exchg": "date",
    "dividend": "decimal(10,2)",
}
FIN_TYPES = {
    "year": "int",
    "quarter": "int",
    "qtr_start_date": "date",
    "posting_date": "date",
    "revenue": "decimal(17,2)",
    "earnings": "decimal(17,2)",
    "eps": "decimal(12,2)",
    "diluted_eps": "decimal(12,2)",
    "margin": "decimal(12,2)",
    "inventory": "decimal(17,2)",
    "assets": "decimal(17,2)",
    "liabilities": "decimal(17,2)",
    "sh_out": "bigint",
    "diluted_sh_out": "bigint",
}


def record_type(line: Column | str = "line") -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return F.substring(line, 16, 3)


def _field(line: Column, start: int, length: int | None) -> Column:
    if length is None:
        return F.substring(line, start, 1 << 30)
    return F.substring(line, start, length)


def _typed(raw: Column, target: str | None) -> Column:
    value = clean(raw)
    if target is None:
        return value
    if target == "date":
        return parse_ymd(value)
    return value.try_cast(target)


def records(finwire: DataFrame, rec_type: str, layout, types, keep_line: bool = False) -> DataFrame:
    """Parse the lines of one record type into typed columns.

    Lines of audit files (``_audit`` in the file name) are skipped; repeated lines are kept.
    Fields are trimmed, blank fields become NULL and values that do not parse become NULL.
    """
    line = F.col("line")
    lines = finwire.where(~F.col("file_name").contains("_audit") & (record_type(line) == rec_type))
    cols = [F.col("file_name"), parse_stamp(F.substring(line, 1, 15)).alias("posting_ts")]
    for name, start, length in layout:
        cols.append(_typed(_field(line, start, length), types.get(name)).alias(name))
    if keep_line:
        cols.append(line)
    return lines.select(*cols)


def company_records(finwire: DataFrame, keep_line: bool = False) -> DataFrame:
    """CMP lines as typed company records."""
    return records(finwire, "CMP", CMP_LAYOUT, CMP_TYPES, keep_line)


def security_records(finwire: DataFrame, keep_line: bool = False) -> DataFrame:
    """SEC lines as typed security records; ``ref_is_cik`` tells how the company is named."""
    df = records(finwire, "SEC", SEC_LAYOUT, SEC_TYPES, keep_line)
    return df.withColumn("ref_is_cik", is_all_digits("co_name_or_cik"))


def financial_records(finwire: DataFrame, keep_line: bool = False) -> DataFrame:
    """FIN lines as typed quarterly financial records."""
    return records(finwire, "FIN", FIN_LAYOUT, FIN_TYPES, keep_line)


def postings(finwire: DataFrame) -> DataFrame:
    """When each line was posted (audit files skipped)."""
    lines = finwire.where(~F.col("file_name").contains("_audit"))
    return lines.select(parse_stamp(F.substring("line", 1, 15)).alias("posting_ts"))


def company_references(finwire: DataFrame) -> DataFrame:
    """SEC and FIN lines (audit files skipped, repeats kept) with the trimmed company reference."""
    line = F.col("line")
    rtype = record_type(line)
    lines = finwire.where(~F.col("file_name").contains("_audit") & rtype.isin("SEC", "FIN"))
    tail = F.when(rtype == "SEC", _field(line, 161, None)).otherwise(_field(line, 187, None))
    return lines.select("file_name", rtype.alias("rec_type"), parse_stamp(F.substring(line, 1, 15)).alias("posting_ts"),
                        clean(tail).alias("co_name_or_cik"))


# Reference SQL (DuckDB) for the three record parsers, used to test them.
_CLEAN = "nullif(trim(substr(line, {s}, {n})), '')"
_DATE = ("CASE WHEN regexp_full_match(trim(substr(line, {s}, {n})), '[0-9]{{8}}') "
         "THEN CAST(try_strptime(trim(substr(line, {s}, {n})), '%Y%m%d') AS DATE) END")
_STAMP = ("CASE WHEN regexp_full_match(substr(line, 1, 15), '[0-9]{8}-[0-9]{6}') "
          "THEN try_strptime(substr(line, 1, 15), '%Y%m%d-%H%M%S') END")


def _sql_field(name, start, length, target):
    n = 1 << 30 if length is None else length
    if target == "date":
        return _DATE.format(s=start, n=n) + f" AS {name}"
    if target is None:
        return _CLEAN.format(s=start, n=n) + f" AS {name}"
    t = {"bigint": "BIGINT", "int": "INTEGER"}.get(target, target.upper())
    return f"TRY_CAST({_CLEAN.format(s=start, n=n)} AS {t}) AS {name}"


def _records_sql(rec_type, layout, types, extra=""):
    fields = ",\n  ".join(_sql_field(n, s, ln, types.get(n)) for n, s, ln in layout)
    return (f"SELECT file_name, {_STAMP} AS posting_ts,\n  {fields}{extra}\nFROM finwire\n"
            f"WHERE NOT contains(file_name, '_audit') AND substr(line, 16, 3) = '{rec_type}'")


COMPANY_RECORDS_SQL = _records_sql("CMP", CMP_LAYOUT, CMP_TYPES)
SECURITY_RECORDS_SQL = _records_sql(
    "SEC", SEC_LAYOUT, SEC_TYPES,
    extra=",\n  regexp_full_match(nullif(trim(substr(line, 161, 1073741824)), ''), '[0-9]+') AS ref_is_cik")
FINANCIAL_RECORDS_SQL = _records_sql("FIN", FIN_LAYOUT, FIN_TYPES)


def to_lines(records: DataFrame, rec_type: str, layout, stamp: str = "posting_ts") -> DataFrame:
    """Render typed records back into fixed-width lines of ``rec_type`` (the inverse of
    ``records``): each field is written in its layout slot, left-aligned and space-padded;
    dates as ``yyyyMMdd``, the stamp as ``yyyyMMdd-HHmmss``.  Returns one ``line`` column."""
    parts = [F.date_format(F.col(stamp), "yyyyMMdd-HHmmss"), F.lit(rec_type)]
    for name, _, length in layout:
        dtype = dict(records.dtypes)[name]
        value = F.date_format(F.col(name), "yyyyMMdd") if dtype == "date" else F.col(name).cast("string")
        value = F.coalesce(value, F.lit(""))
        parts.append(value if length is None else F.rpad(value, length, " "))
    return records.select(F.concat(*parts).alias("line"))


def read_lines(spark, path: str, file_name: bool = True) -> DataFrame:
    """Read newswire text files as ``(file_name, line)`` rows, one per line."""
    df = spark.read.text(path).withColumnRenamed("value", "line")
    if file_name:
        df = df.withColumn("file_name", F.regexp_extract(F.col("_metadata.file_name"), r"^([^.]+)", 1))
    return df.select("file_name", "line") if file_name else df
