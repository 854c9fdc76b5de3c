"""Delimited and XML records of any file size, each file read by many tasks.

Spark splits text files at line breaks, which cuts quoted values that contain some. Here each
piece of a file counts its quotes first. The sum over the pieces before it tells whether a piece
begins inside a quoted value, so every piece finds its own records; only the few records that run
from one piece into the next are put together afterwards. XML documents are split at the closing
tags of their rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimforge.sources.delimited import PIPE_OPTIONS

#: Text options that keep NULL (nothing between separators) apart from an empty value ("").
WRITE_OPTIONS = {**PIPE_OPTIONS, "emptyValue": '""'}
READ_OPTIONS = {**PIPE_OPTIONS, "nullValue": "\0", "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}

_RECORDS = "record string, file string, piece long, place int"


def write_delimited(df: DataFrame, path: str, sep: str = "|") -> None:
    """Write headerless ``sep``-separated text; values with separators, quotes or line breaks are quoted."""
    df.write.options(**{**WRITE_OPTIONS, "sep": sep}).csv(path)


def _split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole records (place NULL), and what a piece holds of records it shares: its first (0) or last (1) lines."""
    unfinished: list[str] = []
    at: tuple[str, int] | None = None
    begun_here = inside = False

    def rows(records, place):
        n = len(records)
        return pa.RecordBatch.from_arrays(
            [pa.array(records, pa.string()), pa.array([at[0]] * n, pa.string()), pa.array([at[1]] * n, pa.int64()),
             pa.array([place] * n, pa.int32())], ["record", "file", "piece", "place"])

    for batch in batches:
        files, pieces = batch.column("file"), batch.column("piece")
        changes = np.flatnonzero(pc.or_(pc.not_equal(files[1:], files[:-1]), pc.not_equal(pieces[1:], pieces[:-1]))) + 1
        for first, end in zip([0, *changes.tolist()], [*changes.tolist(), len(batch)]):
            if first == end:
                continue
            here = (files[first].as_py(), pieces[first].as_py())
            if here != at:
                if unfinished:
                    yield rows(["\n".join(unfinished)], 1 if begun_here else 0)
                unfinished, at, begun_here = [], here, False
                inside = batch.column("inside")[first].as_py()
            lines = batch.column("value").slice(first, end - first)
            quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)
            after = (np.cumsum(quotes) + inside) % 2 == 1
            before = np.concatenate([[inside], after[:-1]])
            yield rows(lines.filter(pa.array(~before & ~after)), None)
            for k in np.flatnonzero(before | after).tolist():
                begun_here |= not before[k]
                unfinished.append(lines[k].as_py())
                if not after[k]:
                    yield rows(["\n".join(unfinished)], None if begun_here else 0)
                    unfinished, begun_here = [], False
            inside = bool(after[-1])
    if unfinished:
        yield rows(["\n".join(unfinished)], 1 if begun_here else 0)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of delimited text files, one ``record`` each; quoted line breaks don't end a record."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("piece"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    earlier = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (lines.groupBy("file", "piece").agg(F.sum(quotes).alias("quotes"))  # one row per piece of a file
              .select("file", "piece", (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1).alias("inside")))
    found = lines.join(F.broadcast(pieces), ["file", "piece"]).mapInArrow(_split_records, _RECORDS)
    # A record shared by pieces begins with the last lines of one and ends with the first lines of a later one.
    order = Window.partitionBy("file").orderBy("piece", "place")
    shared = (found.where("place is not null").withColumn("number", F.sum("place").over(order))
              .groupBy("file", "number").agg(F.sort_array(F.collect_list(F.struct("piece", "place", "record"))).alias("parts"))
              .select(F.array_join("parts.record", "\n").alias("record")))
    return found.where("place is null").select("record").unionByName(shared)


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = "|") -> DataFrame:
    """Read headerless ``sep``-separated text with a declared schema; a value that doesn't parse is an error.

    Nothing between two separators is NULL, and ``""`` is an empty value.
    """
    nullable = StructType([field.__class__(field.name, field.dataType) for field in schema])
    row = F.from_csv("record", F.lit(nullable.toDDL()), {**READ_OPTIONS, "sep": sep})
    return read_records(spark, path).select(row.alias("row")).select("row.*")


def read_xml_rows(spark: SparkSession, path: str, schema: StructType, row_tag: str) -> DataFrame:
    """Read the ``row_tag`` elements of XML documents, however large; rows must not hold rows of that name."""
    pieces = spark.read.option("lineSep", f"</{row_tag}>").text(path)
    start = F.regexp_instr("value", F.lit(f"<{row_tag}[\\s>]"))
    text = F.concat(F.expr("substring(value, start)"), F.lit(f"</{row_tag}>"))
    options = {"mode": "FAILFAST", "ignoreSurroundingSpaces": "false", "nullValue": "\0"}
    rows = pieces.withColumn("start", start).where("start > 0").select(F.from_xml(text, schema, options).alias("row"))
    return rows.select("row.*")
