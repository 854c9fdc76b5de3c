"""Round trips and parsers of the feed formats."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile
import uuid

from dimforge.sources.delimited import read_pipe, write_pipe

SCHEMA = "t_id bigint, t_dts timestamp_ntz, t_exec_name string, t_trade_price decimal(10,2), batch_id int"


def test_pipe_round_trip_keeps_odd_values(spark):
    # Made-up rows for the test: separators, quotes, line breaks, padding, empties and NULLs.
    rows = [
        (1, dt.datetime(2016, 1, 2, 3, 4, 5, 123456), "  padded  ", decimal.Decimal("1.50"), 1),
        (2, dt.datetime(2016, 1, 2, 0, 0, 0), "a|b", None, 2),
        (3, None, 'say "hi"', decimal.Decimal("-0.01"), None),
        (4, dt.datetime(2017, 1, 4, 23, 59, 59, 1), "line\nbreak", decimal.Decimal("99999999.99"), 3),
        (5, dt.datetime(2017, 1, 4), "", decimal.Decimal("0.00"), 3),
        (6, dt.datetime(2017, 1, 4), None, None, 3),
        (6, dt.datetime(2017, 1, 4), None, None, 3),
        (7, dt.datetime(2017, 1, 4), "back\\slash", decimal.Decimal("2.00"), 3),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    folder = os.path.join(tempfile.mkdtemp(prefix="pipe-"), uuid.uuid4().hex)
    write_pipe(df.repartition(3), folder)
    back = read_pipe(spark, folder, df.schema).collect()
    expected = sorted([tuple(None if v == "" else v for v in r) for r in rows], key=repr)
    assert sorted([tuple(r) for r in back], key=repr) == expected


def test_trade_feed_round_trip(spark, small_dir):
    from dimforge.plans.queries import delimited_round_trip
    from dimforge.sources.tables import read_source

    feed = read_source(spark, small_dir, "trade_feed").select(
        "t_id", "t_dts", "t_st_id", "t_exec_name", "t_trade_price", "batch_id")
    back = delimited_round_trip(spark, small_dir)
    def norm(rs):
        return sorted((tuple(None if v == "" else v for v in r) for r in rs), key=repr)

    assert norm(back.collect()) == norm(feed.collect())
