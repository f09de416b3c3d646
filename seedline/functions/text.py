"""String helpers for parsing numbers and normalizing team names."""

from __future__ import annotations

import string
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A-?[0-9]+\z"


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def parse_strict_integer(text_col: str, data_type: str) -> Column:
    """Parse digits with an optional minus sign. Unlike a plain cast, return null for whitespace or a plus sign."""
    return F.expr(
        f"if({quoted(text_col)} RLIKE r'{INTEGER_PATTERN}', try_cast({quoted(text_col)} AS {data_type}), NULL)"
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_name(name: str) -> Column:
    """Trim leading and trailing spaces from a name and lowercase its ASCII letters."""
    return ascii_lower(F.trim(name))


def fold_case_and_accents(name: str) -> Column:
    """Normalize a name for matching: fold case, strip accents, and collapse and trim whitespace.

    Spark has no built-in Unicode normalization, so that step runs in a pandas UDF. Deduplicate the names
    first to limit its cost.
    """

    @F.pandas_udf("string")
    def decompose(names: pd.Series) -> pd.Series:
        return names.astype("string").str.normalize("NFKD").str.casefold()

    unaccented = F.regexp_replace(decompose(name), r"[\p{Mn}\p{Cf}]", "")
    return F.trim(F.regexp_replace(unaccented, r"[\s\p{Z}]+", " "))


def matching_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return an array of the names whose SQL condition is true. A null condition counts as false.

    Concatenating and splitting a string keeps the expression eligible for codegen, unlike ``array_compact``.
    """
    joined_names = F.concat_ws(
        ",",
        *[F.when(F.expr(condition), name) for name, condition in conditions.items()],
    )
    return F.when(joined_names == "", F.array()).otherwise(F.split(joined_names, ","))
