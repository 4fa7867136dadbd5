"""The loader against a file-at-a-time plain-Python statement of its rules."""

from __future__ import annotations

import pytest

import loader_reference
from support import assert_rows_equal, rows_of, sorted_rows
from feedloom import jobs


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def case(request, data_root, spark):
    folder = f"{data_root}/{request.param}"
    run = jobs._run(spark, folder)
    tables, ledger = loader_reference.load(folder)
    return run, tables, ledger


@pytest.mark.parametrize("table", ["artist", "genre", "genre_artist", "album"])
def test_tables_after_load(case, table):
    run, tables, _ = case
    got = run.table_after(table)
    want = tables[table]
    assert got.columns == want["columns"]
    assert_rows_equal(rows_of(got), sorted_rows([tuple(r[c] for c in want["columns"]) for r in want["rows"]]))


def test_ledger(case):
    run, _, ledger = case
    cols = ["path", "length", "modification_time", "table_name", "export_mode", "status", "reason",
            "staged", "inserted", "matched"]
    got = [tuple(r[c] for c in cols) for r in run.ledger().collect()]
    want = [tuple(r[c] for c in cols) for r in ledger]
    # The ledger is in apply order.
    assert [g[0] for g in got] == [w[0] for w in want]
    assert_rows_equal(sorted_rows(got), sorted_rows(want))
