"""Large delimited and XML files read in pieces."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from dimforge.sources import actions as act
from dimforge.sources.delimited import read_pipe
from dimforge.sources.records import read_delimited, read_records, read_xml_rows, write_delimited
from dimforge.sources.tables import read_source

SCHEMA = "id long, name string, note string, amount decimal(10,2)"


@pytest.fixture()
def small_pieces(spark):
    """Files are cut into pieces of 2000 bytes, as large files are into larger ones."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
    spark.conf.set("spark.sql.files.openCostInBytes", before[1])


def odd_rows(n: int) -> list[tuple]:
    rng = random.Random(4)
    values = [None, "", " ", " padded ", "a|b", 'say "no"', '"', "two\nlines", "\n\n", "a\r\nb", '"\n|"', "plain", "é\t日"]
    rows = [(k, rng.choice(values), rng.choice(values), None) for k in range(n)]
    rows.insert(n // 2, (-1, "line\n" * 1500, 'quote "\n' * 900, None))  # longer than several pieces
    return rows


def test_quoted_line_breaks_in_a_file_read_by_many_tasks(spark, small_pieces):
    rows = spark.createDataFrame(odd_rows(800), SCHEMA)
    folder = os.path.join(tempfile.mkdtemp(), "rows")
    write_delimited(rows.coalesce(1), folder)
    assert read_records(spark, folder).rdd.getNumPartitions() > 5
    back = read_delimited(spark, folder, rows.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)
    whole = read_pipe(spark, folder, rows.schema).fillna("")
    assert sorted(map(tuple, back.fillna("").collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)


def test_one_xml_document_read_by_many_tasks(spark, small_pieces, data_root_dir):
    actions = read_source(spark, os.path.join(data_root_dir, "odd"), "customer_mgmt")
    folder = os.path.join(tempfile.mkdtemp(), "actions")
    act.write_actions_xml(actions.coalesce(1), folder)
    back = read_xml_rows(spark, folder, actions.schema, act.ACTION_ROW_TAG)
    assert back.rdd.getNumPartitions() > 5
    assert back.exceptAll(actions).count() == 0 and actions.exceptAll(back).count() == 0


def test_xml_values_keep_spaces_breaks_and_markup(spark):
    schema = "k long, s struct<a: string, b: string>"
    rows = spark.createDataFrame([(1, (" two  spaces ", "line\nbreak")), (2, ("<b> & \"x\"", "a|b, 'c'")), (3, ("</Row>", None)), (4, None)], schema)
    folder = os.path.join(tempfile.mkdtemp(), "rows")
    rows.write.format("xml").option("rowTag", "Row").option("rootTag", "Rows").save(folder)
    back = read_xml_rows(spark, folder, rows.schema, "Row")
    assert sorted(back.collect()) == sorted(rows.collect())
