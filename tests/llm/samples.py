"""Synthetic texts and tables for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedline.sources.tables import create_local_df
from tests.helpers import get_shared_data_dir

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row row_key row_id digest hit content kept keep_id label node buckets score predicted values read findings "
    "terms ids n_hit prints owner lang_pred features _salt _group"
).split()


def make_random_text(seed: int, num_words: int) -> str:
    """Generate text from random nonsense words. Texts with different seeds share no long n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["ka", "lo", "mi", "ne", "ru", "ta", "vé", "zo"], k=3))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the word at each of the given positions with ``mark`` followed by the position."""
    return " ".join(
        f"{mark}{position}" if position in positions else word
        for position, word in enumerate(text.split())
    )


LONG_TEXT = make_random_text(99, 120_000)

# Null, empty, punctuation-only and very long texts, plus a duplicate row, a duplicate id and null ids.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \n…?! "),
    (904, LONG_TEXT),
    (905, make_random_text(95, 30)),
    (905, make_random_text(95, 30)),
    (905, make_random_text(96, 30)),
    (None, make_random_text(97, 30)),
    (None, make_random_text(97, 30)),
    (None, None),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition (doc_id, text, ...) DataFrame, with extra columns to test for name collisions."""
    docs = create_local_df(spark, rows, f"doc_id bigint, text string{extra_schema}")
    return docs.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "odd.name"], F.lit("extra"))
    ).coalesce(3)


def load_shared_table(name: str, scale: str = "sf0.01") -> pa.Table:
    """Load a corpus table from the shared test data."""
    return pq.read_table(Path(get_shared_data_dir(scale)) / f"{name}.parquet")


def run_sql(query: str, **tables: pa.Table) -> pa.Table:
    """Run a DuckDB query over the given tables."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(query))
