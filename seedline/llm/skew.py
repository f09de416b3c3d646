"""Skew-aware joins that choose a strategy from measured sizes. The strategy never affects the result."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedline.operators.joins import HotKeys, lookup, stack
from seedline.session import scratch_table
from seedline.sources.tables import create_local_df

# Maximum row count for broadcasting a table of keys, equivalent to a few tens of megabytes.
BROADCAST_ROWS = 500_000

# Size in 64-bit words of the Bloom filter that is broadcast in place of a larger table. With five million keys,
# it rejects about 95% of the unmatched rows.
SIEVE_WORDS = 500_000

# Larger groups are salted into slices of about this many rows.
SLICE_ROWS = 2_000

# Maximum number of salted groups, so any group beyond this limit holds under 0.01% of the rows.
SLICED_GROUPS = 10_000


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of narrow rows if it has at most ``BROADCAST_ROWS`` rows."""
    return F.broadcast(keys_df) if keys_df.count() <= BROADCAST_ROWS else keys_df


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
    prefix: str = "",
) -> DataFrame:
    """Run ``lookup``, salting the hot keys detected in ``rows``, which should be read from storage."""
    join_keys = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    return HotKeys(rows, list(join_keys)).lookup(rows, table, join_keys, how, prefix)


def _split_by_possible_match(
    rows: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Use a Bloom filter to split ``rows`` into those whose ``key`` may be in ``table`` and definite non-matches."""
    word_index = F.pmod(F.xxhash64(key), F.lit(SIEVE_WORDS))
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(xxhash64({key}) >> {shift} & 63))"
            for shift in (46, 52, 58)
        )
    )
    bloom_filter = scratch_table(
        table.groupBy(word_index.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    probed_df = rows.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed_df.filter(might_match).drop(*bloom_filter.columns), probed_df.filter(
        ~might_match
    ).drop(*bloom_filter.columns)


def lookup_with_minimal_shuffle(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Look up wide rows, such as texts, in a materialized narrow table, shuffling as few of them as possible.

    A small table is broadcast. For a larger one, a fixed-size Bloom filter is broadcast instead, and only
    the rows that pass it are shuffled, with their hot keys salted.
    """
    if table.count() <= BROADCAST_ROWS:
        return lookup(rows, F.broadcast(table), [key], how)
    candidates_df, unmatched_df = _split_by_possible_match(rows, table, key)
    joined_df = salted_lookup(candidates_df, table, [key], how)
    return (
        stack([joined_df, unmatched_df]) if how in ("left", "left_anti") else joined_df
    )


def join_group_columns(
    rows: DataFrame, groups: DataFrame, on: Sequence[str], size: str, salt_by: str
) -> DataFrame:
    """Inner join each row to its group's columns, dropping rows whose group is not in ``groups``.

    ``groups`` has one row per key, with its member count in the column ``size``. Rows of a large group are
    salted by a hash of their ``salt_by`` column, and the group's row is replicated once per salt.
    """
    groups, group_hash = scratch_table(groups), F.xxhash64(*on).alias("_group")
    large_groups = groups.filter(F.col(size) > SLICE_ROWS).select(
        group_hash, F.ceil(F.col(size) / SLICE_ROWS).alias("_salts")
    )
    salt_counts = dict(
        large_groups.orderBy(F.desc("_salts")).limit(SLICED_GROUPS).collect()
    )
    if not salt_counts:
        return lookup(rows, groups, on, "inner")
    salt_counts_df = F.broadcast(
        create_local_df(
            rows.sparkSession, salt_counts.items(), "_group bigint, _salts bigint"
        )
    )
    rows, groups = (
        df.select("*", group_hash).join(salt_counts_df, "_group", "left")
        for df in (rows, groups)
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    rows = rows.withColumn("_salt", F.pmod(F.xxhash64(salt_by), num_salts)).drop(
        "_group", "_salts"
    )
    groups = groups.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("_group", "_salts")
    return lookup(rows, groups, [*on, "_salt"], "inner").drop("_salt")
