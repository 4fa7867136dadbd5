"""Declared feed column types: parsing, the engine type they load as, violations and typed casts.

A feed header declares one type per column, such as ``BIGINT``, ``VARCHAR(1000)`` or
``DECIMAL(9,2)``. All helpers are Column expressions, so checks and casts run in whole-stage
codegen over the record text with no Python in the scan. They accept per-row type columns, which
lets one plan validate files with different headers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type names a feed header may declare (compared ignoring case).
KNOWN_TYPES = [
    "SMALLINT", "INT", "INTEGER", "BIGINT", "TINYINT", "DECIMAL", "NUMERIC", "FLOAT", "REAL", "DOUBLE",
    "BOOLEAN", "CHAR", "VARCHAR", "NCHAR", "NVARCHAR", "TEXT", "CLOB", "LONGTEXT", "MEDIUMTEXT", "STRING",
    "DATE", "DATETIME", "TIMESTAMP", "TIME", "BINARY", "VARBINARY", "BLOB", "JSON",
]

INTEGER_TYPES = {"TINYINT": "tinyint", "SMALLINT": "smallint", "INT": "int", "INTEGER": "int", "BIGINT": "bigint"}
LENGTH_TYPES = ["CHAR", "VARCHAR", "NCHAR", "NVARCHAR", "VARBINARY"]
CHAR_TYPES = ["CHAR", "VARCHAR", "NCHAR", "NVARCHAR"]
DECIMAL_TYPES = ["DECIMAL", "NUMERIC"]
FLOAT_TYPES = {"FLOAT": "float", "REAL": "double", "DOUBLE": "double"}
TIMESTAMP_TYPES = ["DATETIME", "TIMESTAMP"]
BINARY_TYPES = ["BINARY", "VARBINARY", "BLOB"]
FREE_TYPES = ["TEXT", "CLOB", "LONGTEXT", "MEDIUMTEXT", "STRING"]

# Anchored with \A and \z, as $ also matches before a final line feed.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
PLAIN_INTEGER_TEXT = r"\A(?:0|-?[1-9][0-9]*)\z"
DECIMAL_TEXT = r"\A[+-]?([0-9]*)(?:\.([0-9]*))?\z"
FLOAT_TEXT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_TEXT = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
TIMESTAMP_TEXT = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9](?:\.[0-9]+)?)\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def base_type(declared: Column | str) -> Column:
    """Upper-cased type name before any parenthesis."""
    return F.upper(F.regexp_extract(_c(declared), r"^([^(]*)", 1))


def type_argument(declared: Column | str) -> Column:
    """Text inside the parentheses, or null."""
    arg = F.regexp_extract(_c(declared), r"\((.*)\)", 1)
    return F.when(arg != "", arg)


def type_length(declared: Column | str) -> Column:
    """The integer length argument of CHAR, VARCHAR, NCHAR, NVARCHAR and VARBINARY."""
    arg = F.trim(type_argument(declared))
    return F.when(base_type(declared).isin(LENGTH_TYPES) & arg.rlike(r"^[0-9]+$"), arg.try_cast("int"))


def decimal_precision(declared: Column | str) -> Column:
    """Precision of DECIMAL(p,s) or NUMERIC(p,s); 10 when bare."""
    arg = type_argument(declared)
    p = F.regexp_extract(arg, r"^\s*([0-9]+)", 1)
    return F.when(base_type(declared).isin(DECIMAL_TYPES),
                  F.when(arg.isNull(), F.lit(10)).otherwise(F.when(p != "", p.try_cast("int"))))


def decimal_scale(declared: Column | str) -> Column:
    """Scale of DECIMAL(p,s) or NUMERIC(p,s); 0 when bare or given only a precision."""
    arg = type_argument(declared)
    s = F.regexp_extract(arg, r",\s*([0-9]+)\s*$", 1)
    return F.when(base_type(declared).isin(DECIMAL_TYPES),
                  F.when(s != "", s.try_cast("int")).otherwise(F.lit(0)))


def spark_type_name(declared: Column | str) -> Column:
    """The Spark SQL type a declared type loads as (``decimal(p,s)`` with its arguments)."""
    b = base_type(declared)
    # No Spark number has more than 38 digits; longer ones are kept whole as text.
    expr = F.when(b.isin(DECIMAL_TYPES) & (decimal_precision(declared) > 38), F.lit("string"))
    expr = expr.when(b.isin(DECIMAL_TYPES), F.format_string("decimal(%d,%d)", decimal_precision(declared),
                                                         decimal_scale(declared)))
    for name, spark_type in {**INTEGER_TYPES, **FLOAT_TYPES}.items():
        expr = expr.when(b == name, F.lit(spark_type))
    expr = (expr.when(b == "BOOLEAN", F.lit("boolean"))
            .when(b == "DATE", F.lit("date"))
            .when(b.isin(TIMESTAMP_TYPES), F.lit("timestamp"))
            .when(b.isin(BINARY_TYPES), F.lit("binary")))
    return expr.otherwise(F.lit("string"))


def is_known_type(declared: Column | str) -> Column:
    return base_type(declared).isin(KNOWN_TYPES)


def utc_timestamp(text: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS[.fraction]' read as UTC; null when malformed or not a real time."""
    def part(start: int, length: int = 2) -> Column:
        return F.substring(text, start, length).cast("int")

    # Every part but the fraction has a fixed place; six digits of the fraction count.
    seconds = F.substring(text, 18, 9).cast("decimal(16,6)")
    return F.when(text.rlike(TIMESTAMP_TEXT), F.try_make_timestamp(
        part(1, 4), part(6), part(9), part(12), part(15), seconds, F.lit("UTC")))


def calendar_date(text: Column) -> Column:
    """'YYYY-MM-DD' as a date; null when malformed or not a real date."""
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def parsed_type(declared: Column) -> Column:
    """A struct of the parts of a declared type the checks need: base, length, precision, scale."""
    return F.struct(base_type(declared).alias("base"), type_length(declared).alias("length"),
                    decimal_precision(declared).alias("precision"), decimal_scale(declared).alias("scale"))


def violates_parsed(value: Column, parsed: Column) -> Column:
    """True when a non-null text does not fit the type described by ``parsed_type``.

    Integer types need an optionally signed digit run within range; DECIMAL(p,s) plain notation
    with at most p-s integer and s fraction digits; FLOAT/REAL/DOUBLE a decimal or exponent
    number; BOOLEAN 1, 0, true or false in any case; DATE a real YYYY-MM-DD; DATETIME/TIMESTAMP a
    real 'YYYY-MM-DD HH:MM:SS[.fraction]'; CHAR types at most n characters. Texts are not trimmed.
    """
    b = parsed["base"]
    int_ok = value.rlike(INTEGER_TEXT)
    # Most values are texts of any length, which always fit.
    expr = F.when(b.isin(FREE_TYPES), F.lit(False))
    for name, spark_type in INTEGER_TYPES.items():
        expr = expr.when(b == name, ~(int_ok & value.try_cast(spark_type).isNotNull()))
    before_point = F.length(F.substring_index(value, ".", 1))
    int_digits = before_point - F.when(value.startswith("-") | value.startswith("+"), 1).otherwise(0)
    frac_digits = F.greatest(F.length(value) - before_point - 1, F.lit(0))
    decimal_ok = (value.rlike(DECIMAL_TEXT) & ((int_digits + frac_digits) > 0)
                  & (int_digits <= parsed["precision"] - parsed["scale"]) & (frac_digits <= parsed["scale"]))
    return (expr
            .when(b.isin(DECIMAL_TYPES), ~F.coalesce(decimal_ok, F.lit(False)))
            .when(b.isin(list(FLOAT_TYPES)), ~value.rlike(FLOAT_TEXT))
            .when(b == "BOOLEAN", ~F.lower(value).isin("1", "0", "true", "false"))
            .when(b == "DATE", calendar_date(value).isNull())
            .when(b.isin(TIMESTAMP_TYPES), utc_timestamp(value).isNull())
            .when(b.isin(CHAR_TYPES), F.coalesce(F.char_length(value) > parsed["length"], F.lit(False)))
            .otherwise(F.lit(False)))


def violates(value: Column, declared: Column) -> Column:
    """True when a non-null text does not fit its declared type text."""
    return violates_parsed(value, parsed_type(declared))


def typed_value(value: Column, spark_type: str) -> Column:
    """Cast validated feed text to a Spark type (timestamps as UTC, binary as UTF-8 bytes)."""
    t = spark_type.lower()
    if t == "timestamp":
        return F.coalesce(utc_timestamp(value), F.to_timestamp(calendar_date(value)))
    if t == "date":
        return F.coalesce(calendar_date(value), utc_timestamp(value).cast("date"))
    if t == "binary":
        return F.encode(value, "UTF-8")
    if t == "boolean":
        return F.lower(value).try_cast("boolean")
    if t == "string":
        return value
    # A feed may declare another type than the table has: flags and fractions still become numbers.
    flag = F.when(F.lower(value) == "true", 1).when(F.lower(value) == "false", 0)
    return F.coalesce(value.try_cast(t), flag.cast(t), value.try_cast("decimal(38,9)").try_cast(t))
