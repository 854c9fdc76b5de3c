"""Round trips of the newswire, action-log and catalog formats."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import functions as F

from dimforge.sources import actions as act
from dimforge.sources import finwire as fw
from dimforge.sources.tables import read_source


def fresh(label: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix=f"{label}-"), uuid.uuid4().hex)


def same(a, b):
    def norm(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)
    assert norm(a) == norm(b)


def test_fixed_width_round_trip(spark, data_dir):
    feed = read_source(spark, data_dir, "finwire")
    for parse, rec, layout in [(fw.company_records, "CMP", fw.CMP_LAYOUT),
                               (fw.security_records, "SEC", fw.SEC_LAYOUT),
                               (fw.financial_records, "FIN", fw.FIN_LAYOUT)]:
        parsed = parse(feed).drop("file_name")
        folder = fresh("finwire")
        fw.to_lines(parsed, rec, layout).write.text(folder)
        lines = fw.read_lines(spark, folder).withColumn("file_name", F.lit("FINWIRE"))
        same(parse(lines).drop("file_name"), parsed)


def test_action_xml_round_trip(spark, data_root_dir):
    # The odd-rows folder has empty strings, NULL structs and repeated actions.
    actions = read_source(spark, os.path.join(data_root_dir, "odd"), "customer_mgmt")
    folder = fresh("actions-xml")
    act.write_actions_xml(actions, folder)
    back = act.read_actions_xml(spark, folder, actions.schema)
    assert back.exceptAll(actions).count() == 0 and actions.exceptAll(back).count() == 0


def test_comma_delimited_round_trip(spark, small_dir):
    from dimforge.sources.delimited import read_pipe, write_pipe

    hr = read_source(spark, small_dir, "hr_employee")
    folder = fresh("hr-csv")
    write_pipe(hr, folder, sep=",")
    back = read_pipe(spark, folder, hr.schema, sep=",")
    def fix(df):
        return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
                           for c, t in df.dtypes])
    same(back, fix(hr))


def test_catalog_registration(spark, small_dir):
    from dimforge.plans.queries import warehouse
    from dimforge.plans.warehouse import register_tables

    wh = warehouse(spark, small_dir)
    names = register_tables(wh, "brokerage_test", 1, ["dim_broker", "fact_holdings"])
    assert names == ["brokerage_test.dim_broker", "brokerage_test.fact_holdings"]
    n = spark.sql("SELECT count(*) AS n FROM brokerage_test.dim_broker").first()["n"]
    assert n == wh.table("dim_broker").count()
    h = spark.sql("SELECT count(*) AS n FROM brokerage_test.fact_holdings WHERE batch = 1").first()["n"]
    assert h == wh.table("fact_holdings").count()
    from dimforge.plans import runner

    runner.run_batches(wh, (1, 2, 3))
    register_tables(wh, "brokerage_test", 3, ["fact_watches", "fact_cash_balances"])
    for name in ("fact_watches", "fact_cash_balances"):
        got = spark.sql(f"SELECT * FROM brokerage_test.{name}")
        want = wh.table(name, 3)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
