"""Writing tables: versioned Parquet folders in the warehouse and the append-only ledger.

A table is never overwritten in place: each write goes to a new folder under
``<warehouse>/<table>/v=<run id>`` and readers take the folder they are given. A failed job
leaves the previous version untouched, and a lost executor only repeats its own task's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom import session as fl_session


def table_location(spark: SparkSession, name: str, run_id: str) -> str:
    return f"{fl_session.warehouse_dir(spark)}/{name}/v={run_id}"


def write_version(df: DataFrame, name: str, run_id: str | None = None) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and return the written table."""
    spark = df.sparkSession
    location = table_location(spark, name, run_id or fl_session.new_run_id())
    df.write.mode("errorifexists").parquet(location)
    return spark.read.parquet(location)


def append_rows(df: DataFrame, name: str) -> DataFrame:
    """Append ``df`` to the append-only table ``name`` (earlier rows are never rewritten)."""
    spark = df.sparkSession
    location = f"{fl_session.warehouse_dir(spark)}/{name}"
    df.write.mode("append").parquet(location)
    return spark.read.parquet(location)

