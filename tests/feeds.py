"""Builders for small inbox listings made up for the tests (all names and values are invented)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

D1, D2 = "\x01", "\x02"

# Reading rules per inbox prefix; the legacy inbox nulls common null words and cuts inline comments.
SETTINGS = [
    ("/inbox/ready/", D1, D2, "#", [""], False, "update"),
    ("/inbox/ready/pipe/", "|", D2, "#", [""], False, "update"),
    ("/inbox/ready/legacy/", D1, D2, "#",
     ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
      "NA", "NULL", "NaN", "None", "n/a", "nan", "null"], True, "ignore"),
]

HEADER = ["#id\x01name\x01n", "#primaryKey:id", "#dbTypes:BIGINT\x01VARCHAR(20)\x01INTEGER", "#exportMode:FULL"]


def settings(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(SETTINGS, "inbox string, field_delimiter string, record_delimiter string, "
                                           "comment_char string, null_tokens array<string>, "
                                           "inline_comments boolean, on_match string")


def feed(lines: list[str], end: str = D2 + "\n", last: bool = True) -> bytes:
    text = end.join(lines) + (end if last else "")
    return text.encode("utf-8")


def listing(spark: SparkSession, files: list[tuple[str, bytes]], start: dt.datetime | None = None) -> DataFrame:
    """Files in the given order, one minute apart."""
    start = start or dt.datetime(2026, 1, 10, 0, 0)
    rows = [(p, start + dt.timedelta(minutes=i), len(c), bytearray(c)) for i, (p, c) in enumerate(files)]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")
