"""Headerless pipe-delimited text: the layout of the brokerage's flat extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Text options shared by writer and reader so that a written feed reads back unchanged.
PIPE_OPTIONS = {
    "sep": "|",
    "header": "false",
    "nullValue": "",
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def write_pipe(df: DataFrame, path: str, mode: str = "errorifexists", sep: str = "|") -> None:
    """Write ``df`` as headerless ``sep``-separated text; NULL becomes an empty field.

    Values holding the separator, a quote or a line break are quoted (quotes doubled).
    ``sep=","`` gives the comma-separated layout of the HR and prospect extracts.
    """
    df.write.mode(mode).options(**{**PIPE_OPTIONS, "sep": sep}).csv(path)


def read_pipe(spark: SparkSession, path: str, schema: StructType | str, sep: str = "|") -> DataFrame:
    """Read headerless ``sep``-separated text with a declared schema (no inference).

    ``multiLine`` lets quoted values span line breaks; an empty field reads as NULL.
    """
    return (
        spark.read.schema(schema)
        .options(**{**PIPE_OPTIONS, "sep": sep})
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
