"""Deterministic train/test splits that are independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"
TRAIN_FRACTION = 0.7
SPLIT_SEED = 42


def is_train() -> Column:
    """Return whether a row's ``split`` column assigns it to the training set."""
    return F.col("split") == TRAIN


def _with_split(df: DataFrame, train_condition: Column) -> DataFrame:
    return df.withColumn("split", F.when(train_condition, TRAIN).otherwise(TEST))


def _hash_key(key: str, seed: int) -> Column:
    """Return a seeded MD5 hash of ``key`` (32 hex digits), a pseudorandom sort key that any system can reproduce."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def split_by_season(df: DataFrame, cutoff: int) -> DataFrame:
    """Add ``split``, assigning seasons before ``cutoff`` to train and the rest to test."""
    return _with_split(df, F.col("season") < cutoff)


def split_by_hash(
    df: DataFrame, key: str, fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``split``, assigning about ``fraction`` of the rows to train. Adding rows never reassigns existing ones."""
    _validate_fraction(fraction)
    train_condition = (
        _hash_key(key, seed) < f"{int(fraction * 16**8):08x}"
        if fraction < 1
        else F.lit(True)
    )
    return _with_split(df, train_condition)


def assign_fold(key: str, num_folds: int, seed: int = SPLIT_SEED) -> Column:
    """Return a row's cross-validation fold, from 0 to ``num_folds - 1``."""
    return (
        F.conv(F.substring(_hash_key(key, seed), 1, 8), 16, 10).cast("bigint")
        % num_folds
    ).cast("int")


def split_by_exact_fraction(
    df: DataFrame, key: str, fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``split``, assigning exactly ``fraction`` of the rows to train, rounded half to even.

    The rows with the smallest hashes go to train; ``key`` must be unique. The boundary hash is found three hex
    digits at a time, counting 4,096 prefix buckets per pass, so the rows are never sorted or shuffled.
    """
    _validate_fraction(fraction)
    hashes = df.select(_hash_key(key, seed).alias("draw"))

    def count_buckets(prefix: str) -> list[tuple[str, int]]:
        matching_hashes = hashes.filter(F.col("draw").startswith(prefix))
        return sorted(
            matching_hashes.groupBy(F.substring("draw", 1, len(prefix) + 3))
            .count()
            .collect()
        )

    bucket_counts = count_buckets("")
    remaining = round(
        Fraction(str(fraction)) * sum(count for _, count in bucket_counts)
    )
    while True:
        for boundary, count in bucket_counts:
            if count > remaining:
                break
            remaining -= count
        else:
            return _with_split(df, F.lit(True))
        if remaining == 0:
            return _with_split(df, _hash_key(key, seed) < boundary)
        if len(boundary) == 32:
            raise ValueError(f"{key} repeats, so the rows cannot be split exactly.")
        bucket_counts = count_buckets(boundary)


def distinct_holdout(df: DataFrame, key: str, content_cols: Sequence[str]) -> DataFrame:
    """Deduplicate on ``content_cols``, keeping the smallest ``key``, and drop values seen in the training set."""
    groups = df.groupBy(*content_cols).agg(
        F.min(key).alias(key), F.bool_or(is_train()).alias("seen")
    )
    return groups.filter(~F.col("seen")).select(key, *content_cols)


def _validate_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
