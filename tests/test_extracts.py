"""Loading from extract files gives the same warehouse as loading from tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from dimforge.plans import queries as q
from dimforge.plans import runner
from dimforge.plans.warehouse import Warehouse
from dimforge.sources.extracts import Extracts, write_extracts
from dimforge.sources.tables import CODE_TABLES, SOURCE_TABLES, read_source


@pytest.fixture(scope="module")
def odd_dir(data_root_dir) -> str:
    return os.path.join(data_root_dir, "odd")


@pytest.fixture(scope="module")
def extracts(spark, odd_dir) -> Extracts:
    folder = os.path.join(tempfile.mkdtemp(), "extracts")
    write_extracts(lambda name: read_source(spark, odd_dir, name), folder, batches=(1, 2, 3))
    return Extracts(spark, folder)


@pytest.mark.parametrize("name", [*SOURCE_TABLES, *CODE_TABLES])
def test_extract_files_hold_the_feeds(spark, odd_dir, extracts, name):
    feed, back = read_source(spark, odd_dir, name), extracts.read(name)
    assert back.dtypes == feed.dtypes
    assert back.exceptAll(feed).isEmpty() and feed.exceptAll(back).isEmpty()


def test_all_batches_load_from_extracts(spark, odd_dir, extracts):
    from_files, from_tables = Warehouse(spark, odd_dir, feeds=extracts), q.warehouse(spark, odd_dir)
    runner.run_batches(from_files, (1, 2))
    for name in runner.INCREMENTAL_ORDER:
        got, expected = (wh.table(name, 2) for wh in (from_files, from_tables))
        assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty(), name


def test_extracts_are_parsed_once_while_a_batch_loads(spark, odd_dir, extracts):
    class Counted(Extracts):
        read_names = []

        def read(self, name):
            self.read_names.append(name)
            return super().read(name)

    wh = Warehouse(spark, odd_dir, feeds=Counted(spark, extracts.folder))
    with wh.parsed_once():
        first, again = (wh.source("trade_feed") for _ in range(2))
        assert sorted(map(str, first.collect())) == sorted(map(str, again.collect())) != []
        files = first.inputFiles()
    assert Counted.read_names == ["trade_feed"]
    assert files and not any(os.path.exists(f.removeprefix("file://")) for f in files)
