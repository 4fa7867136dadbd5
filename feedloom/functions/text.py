"""Text helpers: collation-style name keys and literal delimiter patterns."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def fold_name(text: str | None) -> str | None:
    """Trim outer white space, NFKD-decompose, drop combining marks, then case-fold."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text.strip())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).casefold()


# Ship this module's functions with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(StringType())
def _fold_names(names: pd.Series) -> pd.Series:
    return names.map(fold_name, na_action="ignore")


def name_key(col: Column | str) -> Column:
    """Name key that ignores case, accents and outer white space, as an accent- and case-insensitive
    database collation compares names. Spark has no NFKD function, so the decomposition runs in an
    Arrow-batched pandas UDF; null stays null."""
    return _fold_names(F.col(col) if isinstance(col, str) else col)


def split_pattern(delimiter: str) -> str:
    """A regex matching ``delimiter`` literally, in the form Java's String.split handles without
    compiling a pattern (one character, or a backslash and one non-alphanumeric character)."""
    if len(delimiter) == 1:
        return delimiter if delimiter.isalnum() else "\\" + delimiter
    return re.sub(r"(\W)", r"\\\1", delimiter) if delimiter.isascii() else "\\Q" + delimiter + "\\E"


def split_pattern_col(delimiter: Column) -> Column:
    """``split_pattern`` for a per-row delimiter column."""
    return F.when(F.length(delimiter) == 1,
                  F.when(delimiter.rlike("^[A-Za-z0-9]$"), delimiter).otherwise(F.concat(F.lit("\\"), delimiter))
                  ).otherwise(F.concat(F.lit("\\Q"), delimiter, F.lit("\\E")))


# White space as Python's str.isspace() sees it: Java's Unicode white space plus \x1c-\x1f.
BLANK_TEXT = r"(?U)^[\s\x1c-\x1f]*$"
OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (all Unicode white space, not only blanks)."""
    return F.regexp_replace(col, OUTER_SPACE, "")
