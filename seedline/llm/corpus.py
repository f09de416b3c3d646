"""Helpers to read corpus tables, derive row keys, and filter rows by an operator's keep flags.

Operators read only the columns they are given, so other columns may have any name. Ids may be
null or duplicated: a row is identified by the combination of its id and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seedline.functions.text import quoted
from seedline.llm.skew import lookup_with_minimal_shuffle
from seedline.session import scratch_table
from seedline.sources.tables import get_table_path

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\v\f\r"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all the columns in its Parquet files."""
    return spark.read.parquet(get_table_path(data_dir, name))


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 25% test split that is excluded from training; false for a null id."""
    return (F.crc32(F.col(quoted(id_col)).cast("string")) % 4).eqNullSafe(2)


def text_or_empty(text_col: str) -> Column:
    """Cast the column to string, replacing null with the empty string."""
    return F.coalesce(F.col(quoted(text_col)).cast("string"), F.lit(""))


def split_on_whitespace(text: Column | str) -> Column:
    """Split the text into non-empty tokens separated by ``WHITESPACE``."""
    return F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE}]+"), 0)


def _row_key(id_col: str, text_col: str) -> Column:
    return F.concat_ws(
        ":", F.hex(F.xxhash64(text_or_empty(text_col))), F.col(quoted(id_col))
    ).alias("row_key")


def select_texts(
    docs_df: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any extra columns."""
    return docs_df.select(
        F.col(quoted(id_col)).alias("doc_id"),
        text_or_empty(text_col).alias("text"),
        *extra_cols,
    )


def select_keyed_texts(docs_df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return ``select_texts`` plus a ``row_key`` that is shared only by rows with the same id and text."""
    return select_texts(docs_df, id_col, text_col, _row_key(id_col, text_col))


def materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``row_id`` and write ``df`` to shared storage so that the ids stay stable."""
    return scratch_table(df.withColumn("row_id", F.monotonically_increasing_id()))


def filter_by_keep_flags(
    docs_df: DataFrame, flags_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Drop the documents whose ``row_key`` has ``kept`` false in ``flags_df``, preserving all columns.

    A key flagged as both kept and dropped belongs to duplicate rows, which are deduplicated to one.
    """
    key_flags_df = flags_df.groupBy("row_key").agg(
        F.bool_and("kept").alias("all_kept"), F.bool_or("kept").alias("one_kept")
    )
    dropped_keys_df = scratch_table(key_flags_df.filter(~F.col("all_kept")))
    keyed_df = docs_df.select(F.struct("*").alias("row"), _row_key(id_col, text_col))
    retained_df = lookup_with_minimal_shuffle(
        keyed_df, dropped_keys_df.select("row_key"), "row_key", "left_anti"
    )
    duplicate_keys_df = dropped_keys_df.filter("one_kept").select("row_key")
    if not duplicate_keys_df.isEmpty():
        duplicates_df = lookup_with_minimal_shuffle(
            keyed_df, duplicate_keys_df, "row_key", "left_semi"
        )
        first_row = F.min_by("row", F.col("row").cast("string")).alias("row")
        retained_df = retained_df.unionByName(
            duplicates_df.groupBy("row_key").agg(first_row)
        )
    return retained_df.select("row.*")
