"""Writing feed files: one real file per feed, in the layout that the loader reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.session import checkpoint_dir, new_run_id

FIELD, RECORD = "\x01", "\x02"


def header_lines(columns: list[str], keys: list[str], types: list[str], mode: str) -> list[str]:
    """The four records that every feed begins with."""
    return ["#" + FIELD.join(columns), "#primaryKey:" + FIELD.join(keys), "#dbTypes:" + FIELD.join(types), "#exportMode:" + mode]


def declared_type(spark_type: str) -> str:
    """The type that a feed declares for a column of a table."""
    known = {"string": "TEXT", "timestamp": "DATETIME", "int": "INTEGER", "binary": "BLOB", "float": "FLOAT"}
    return known.get(spark_type, spark_type.upper())


def field_text(df: DataFrame, column: str) -> Column:
    """A column's values as feeds write them: null as nothing, flags as 1 and 0, times in UTC without an empty fraction."""
    kind, value = df.schema[column].dataType.simpleString(), df[column]
    if kind == "boolean":
        value = value.cast("int")
    if kind == "timestamp":
        micros = F.unix_micros(value)
        seconds = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(secs=F.floor(micros / 1_000_000).cast("decimal(18,6)"))
        fraction = F.pmod(micros, F.lit(1_000_000))
        return F.coalesce(F.concat(F.date_format(seconds, "yyyy-MM-dd HH:mm:ss"), F.when(fraction == 0, "").otherwise(
            F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0")))), F.lit(""))
    return F.coalesce(value.cast("string"), F.lit(""))


def record_text(df: DataFrame) -> Column:
    """A row of ``df`` as a feed record."""
    return F.concat_ws(FIELD, *[field_text(df, column) for column in df.columns])


def write_feeds(records: DataFrame, folder: str) -> None:
    """Write ``records`` (``file, place, text``) as one feed per ``file``, a path under the new folder ``folder``.

    Records follow each other by ``place``; each ends in the record delimiter and a line feed. A feed is one file and so
    written by one task, which streams it.
    """
    spark = records.sparkSession
    names = sorted(row["file"] for row in records.select("file").distinct().collect())
    if not names:
        return
    made = f"{checkpoint_dir(spark).rstrip('/')}/feeds-{new_run_id()}"
    numbers = spark.createDataFrame(list(enumerate(names)), "feed int, file string")
    (records.join(numbers, "file").repartition("feed").sortWithinPartitions("feed", "place").select("feed", "text")
     .write.partitionBy("feed").option("lineSep", RECORD + "\n").text(made))
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(made).getFileSystem(spark._jsc.hadoopConfiguration())
    for feed, name in enumerate(names):
        part, = (status.getPath() for status in files.listStatus(path(f"{made}/feed={feed}")) if status.getPath().getName().startswith("part-"))
        target = path(f"{folder.rstrip('/')}/{name.lstrip('/')}")
        files.mkdirs(target.getParent())
        if not files.rename(part, target):
            raise OSError(f"can't write {target}")
    files.delete(path(made), True)
