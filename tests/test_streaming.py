"""The streaming jobs give the same final results as their batch counterparts."""

from __future__ import annotations

import feeds
from support import assert_rows_equal, sorted_rows
from feedloom import jobs, tables


def test_streaming_loader_equals_batch_loader(spark, data_root):
    folder = f"{data_root}/sf0.001"
    cols = ["path", "length", "modification_time", "table_name", "export_mode", "status", "reason",
            "staged", "inserted", "matched"]
    streamed = [tuple(r[c] for c in cols) for r in jobs.load_inbox_stream(spark, folder).collect()]
    batch = [tuple(r[c] for c in cols) for r in jobs._run(spark, folder).ledger().collect()]
    assert_rows_equal(sorted_rows(streamed), sorted_rows(batch))
