"""Primary-key checks on staged feed records: null key parts and repeated typed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions import types as T


def plain_number(value: Column) -> Column:
    """A number's text without plus sign, leading zeros and trailing fraction zeros, of any length."""
    whole = F.regexp_replace(F.regexp_extract(value, T.DECIMAL_TEXT, 1), r"\A0+(?=[0-9])", "")
    fraction = F.regexp_replace(F.regexp_extract(value, T.DECIMAL_TEXT, 2), r"0+\z", "")
    number = F.concat(F.when(whole == "", "0").otherwise(whole), F.when(fraction == "", "").otherwise(F.concat(F.lit("."), fraction)))
    # Nearly all numbers are written plainly already.
    return (F.when(value.rlike(T.PLAIN_INTEGER_TEXT), value).when(~value.rlike(T.DECIMAL_TEXT), None)
            .when(value.startswith("-") & (number != "0"), F.concat(F.lit("-"), number)).otherwise(number))


def canonical_text(value: Column, parsed: Column) -> Column:
    """Text of a value after typing it by its parsed declared type, so equal typed values give
    equal texts ('007' and '7' as BIGINT both give '7'). Null stays null."""
    b = parsed["base"]
    return (F.when(b.isin([*T.INTEGER_TYPES, *T.DECIMAL_TYPES]), plain_number(value))
            .when(b.isin(list(T.FLOAT_TYPES)), value.try_cast("double").cast("string"))
            .when(b == "BOOLEAN", F.lower(value).try_cast("boolean").cast("string"))
            .when(b == "DATE", T.calendar_date(value).cast("string"))
            .when(b.isin(T.TIMESTAMP_TYPES), F.unix_micros(T.utc_timestamp(value)).cast("string"))
            .otherwise(value))


def column_text(table: DataFrame, column: str) -> Column:
    """``canonical_text`` of a table's column, from its type."""
    kind, value = table.schema[column].dataType.simpleString(), F.col(column)
    if kind == "timestamp":
        return F.unix_micros(value).cast("string")
    text = value.cast("string")
    return plain_number(text) if kind.startswith("decimal") else text


def with_keys(staged: DataFrame) -> DataFrame:
    """Staged records with ``key_vals`` (texts of the key columns, in key order) and ``key_canon``."""
    positions = F.transform("primary_keys", lambda k: F.array_position(F.col("columns"), k) - 1)
    return (staged.withColumn("_kpos", positions)
            .withColumn("key_vals", F.transform("_kpos", lambda i: F.get(F.col("vals"), i.cast("int"))))
            .withColumn("key_canon", F.transform("_kpos", lambda i: canonical_text(
                F.get(F.col("vals"), i.cast("int")), F.get(F.col("parsed_types"), i.cast("int")))))
            .drop("_kpos"))


def key_violations(staged: DataFrame) -> DataFrame:
    """One row per file and offending key among staged records: a key with a null part
    (``null_key``) or typed key values shared by several records (``duplicate_key``).

    ``staged`` needs path, columns, vals, parsed_types and primary_keys. Records are grouped by
    (path, typed key); a single file's key groups are spread over tasks by the key hash.
    """
    keyed = with_keys(staged).select(
        "path", "key_canon",
        F.array_join(F.transform("key_vals", lambda v: F.coalesce(v, F.lit(""))), "|").alias("key_text"),
        F.exists("key_vals", lambda v: v.isNull()).alias("has_null"))
    groups = keyed.groupBy("path", "key_canon").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("key_text").alias("key_text"),
        F.max("has_null").alias("has_null"))
    reason = F.when(F.col("has_null"), F.lit("null_key")).when(F.col("occurrences") > 1, F.lit("duplicate_key"))
    return (groups.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("path", "key_text", "reason", "occurrences"))
