"""A five-stage pipeline that turns raw documents into training tokens.

Each stage takes the session, the previous stage's output and the input table directory. All stages but
the last preserve the input schema. Every stage treats null text as an empty string, processes texts of
any length without truncation, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seedline.cli import main
from seedline.llm import bpe, decontamination, exact_dedup, near_dedup, toxicity
from seedline.llm.corpus import read_table
from seedline.llm.jobs import load_default_vocabulary
from seedline.session import scratch_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on ``docs`` and ``labels`` and drop toxic rows; duplicate rows get the same prediction."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, including fully duplicate rows, keeping the row with the largest id (nulls rank lowest)."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster: the one with the largest id (nulls rank lowest)."""
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows, including duplicates, that contain a word 10-gram or an entire shorter item from ``benchmark``."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and token ``ids`` for each row, including duplicates; empty text has no tokens."""
    return bpe.encode(docs, load_default_vocabulary()).selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(jobs={"pipeline": run})
