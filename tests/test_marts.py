"""Marts, statements and code reports against reference SQL, and small hand-made cases."""

from __future__ import annotations

import os

import pytest

from dimforge.plans import marts
from dimforge.plans import queries as q
from tests.compare import assert_same
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", list(marts.MARTS_SQL))
def test_matches_reference_sql(spark, name, folder):
    source = os.path.join(data_root(), folder)
    assert_same(getattr(q, name)(spark, source), source, marts.MARTS_SQL[name])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_complete_load_misses_nothing(spark, folder):
    rows = q.warehouse_completeness_audit(spark, os.path.join(data_root(), folder)).collect()
    assert len(rows) == 12
    assert [r for r in rows if r.result != "OK" or not r.source_keys] == []


def test_audit_finds_keys_that_never_arrived(spark, small_dir):
    from dimforge.plans import audit

    wh = q.warehouse(spark, small_dir)
    lost = wh.table("dim_trade").agg({"trade_id": "min"}).first()[0]

    def table(name):
        loaded = wh.table(name, 3)
        return loaded.where(f"trade_id <> {lost}") if name == "dim_trade" else loaded

    found = {r.table_name: (r.missing_keys, r.result) for r in audit.completeness(wh.source, table).collect()}
    assert found.pop("dim_trade") == (1, "Missing")
    assert set(found.values()) == {(0, "OK")}


def test_profile_takes_smallest_agency_and_counts_all(spark):
    """The people and prospects here are made up for the test."""
    person = "last_name string, first_name string, address_line1 string, address_line2 string, postal_code string"
    customers = spark.createDataFrame([(1, True, "Lee", "Ann", "1 Elm", None, "A1"), (2, True, "Ray", "Bo", "2 Oak", "x", None),
                                       (3, False, "Lee", "Ann", "1 Elm", None, "A1")],
                                      f"customer_id long, is_current boolean, {person}")
    numbers = ["net_worth", "number_children", "number_credit_cards", "age", "income", "credit_rating", "number_cars"]
    prospects = spark.createDataFrame(
        [("P2", " LEE", "ann", "1 elm", None, "a1", 2000000, *[0] * 6), ("P1", "lee", "Ann ", "1 Elm", None, "A1", 500000, 4, *[0] * 5),
         ("P0", "Lee", "Ann", "1 Elm", "b", "A1", *[0] * 7), ("P3", "Ray", "Bo", "2 Oak", "x", None, *[0] * 7)],
        f"agency_id string, {person}, " + ", ".join(f"{n} int" for n in numbers))
    rows = sorted(map(tuple, marts.customer_prospect_profile(customers, prospects).collect()))
    assert rows == [(1, "P1", 0, 500000, "Expenses", 2), (2, None, None, None, None, 0)]
