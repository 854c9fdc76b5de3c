"""Column expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt
from dimforge.functions.dates import parse_stamp, parse_ymd
from dimforge.functions.marketing import all_matching_tags, first_matching_tag
from dimforge.functions.text import clean


def test_clean_trims_and_blanks(spark):
    df = spark.createDataFrame([("  a b ",), ("   ",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(clean("s")).collect()] == ["a b", None, None, None]


def test_stamps_and_dates(spark):
    df = spark.createDataFrame([("20140101-000000",), ("20140230-101010",), ("2014-01-01",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_stamp("s")).collect()]
    assert got == [dt.datetime(2014, 1, 1, 0, 0, 0), None, None, None]
    df = spark.createDataFrame([("20140101",), (" 19991231 ",), ("2014010",), ("        ",), ("20141301",)], "s string")
    got = [r[0] for r in df.select(parse_ymd("s")).collect()]
    assert got == [dt.date(2014, 1, 1), dt.date(1999, 12, 31), None, None, None]


PROSPECT_COLS = ("net_worth bigint, income bigint, number_children bigint, number_credit_cards bigint, "
                 "age bigint, credit_rating bigint, number_cars bigint")


def test_nameplate_examples(spark):
    rows = [
        (2000000, None, None, None, 22, None, None),   # rich and young
        (None, 0, None, None, None, None, None),       # zero income is a value
        (None, None, None, None, None, None, None),    # nothing known: no tag
        (150000, 60000, 4, 8, 50, 700, 4),             # many segments at once
    ]
    df = spark.createDataFrame(rows, PROSPECT_COLS)
    got = [r[0] for r in df.select(all_matching_tags()).collect()]
    assert got == ["HighValue+Inherited", "MoneyAlert", None, "Expenses+Boomer+Spender"]
    first = [r[0] for r in df.select(first_matching_tag()).collect()]
    assert first == ["HighValue", "MoneyAlert", None, "Expenses"]
