"""Categorical index encoding for seed and string columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedline.functions.seeds import seed_index
from seedline.operators.joins import lookup
from seedline.operators.ranking import with_running_totals
from seedline.session import scratch_table

SEED_COLUMNS = ("winning_seed", "losing_seed", "high_seed", "low_seed")


def build_vocabularies(
    df: DataFrame, source_cols: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Assign a zero-based index to each vocabulary's distinct values, in code point order.

    ``source_cols`` maps each vocabulary to its string columns. The number of team names grows with the data,
    so values are indexed across the cluster instead of being collected to the driver for an indexer.
    """
    entries = [
        F.struct(F.lit(vocabulary).alias("vocabulary"), F.col(column).alias("value"))
        for vocabulary, columns in source_cols.items()
        for column in columns
    ]
    values_df = df.select(F.inline(F.array(*entries))).dropna().distinct()
    ranked_df = with_running_totals(
        values_df, ["vocabulary"], ["value"], {"position": F.lit(1)}
    )
    return ranked_df.select(
        "vocabulary", "value", (F.col("position") - 1).alias("index")
    )


def encode_history(features_df: DataFrame) -> DataFrame:
    """Encode each game's seeds, round, region and teams as category indexes. Teams share one vocabulary."""
    source_cols = {
        "team": ["winner", "loser"],
        "round": ["round"],
        "region": ["region"],
    }
    vocabularies_df = scratch_table(build_vocabularies(features_df, source_cols))
    vocabulary_by_col = {
        "favorite": "team",
        "underdog": "team",
        "round": "round",
        "region": "region",
    }
    for column, vocabulary in vocabulary_by_col.items():
        index_df = vocabularies_df.filter(F.col("vocabulary") == vocabulary).select(
            "value", "index"
        )
        features_df = lookup(
            features_df, index_df, {column: "value"}, prefix=f"{column}_"
        )
    return features_df.select(
        "history_id",
        *[seed_index(name).alias(f"{name}_index") for name in SEED_COLUMNS],
        *[f"{name}_index" for name in ("round", "region", "favorite", "underdog")],
    )
