"""Skew-aware joins and aggregations for data with hot keys."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedline.functions.text import quoted
from seedline.session import materialize, task_count

# Hot key detection: approximate row count threshold, sampling fraction, and maximum number of hot keys.
HOT_ROWS = 50_000
_HOT_KEY_SAMPLE = 0.01
_MAX_HOT_KEYS = 1000

# Target number of rows per task in ``summarize``.
GROUPED_ROWS = 500_000


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
    prefix: str = "",
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a ``lookup_df`` with one or a few rows per key.

    ``on`` lists the shared join keys, or maps key columns of ``rows`` to those of ``lookup_df``. The
    non-key columns of ``lookup_df`` are added with ``prefix`` prepended. Null keys never match.

    Spark broadcasts the lookup table if it is estimated to be small, and otherwise splits the skewed
    partitions of ``rows``. However, it skips skew handling when the join shares its partitioning with
    an upstream or downstream aggregation, which is common here: games are joined to totals grouped by
    the same key. Adding a hash of the key to the join condition forces a separate shuffle that Spark
    can split, and gives the sort a selective leading column.
    """
    key_map = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    _validate_key_types(rows, lookup_df, key_map)
    key_aliases = {name: f"_key_{name}" for name in key_map.values()}
    renamed = lookup_df.toDF(
        *[key_aliases.get(name, prefix + name) for name in lookup_df.columns]
    )
    left_keys = [quoted(name) for name in key_map]
    right_keys = [quoted(key_aliases[name]) for name in key_map.values()]
    conditions = [
        f"xxhash64({', '.join(left_keys)}) = xxhash64({', '.join(right_keys)})",
        *map("{} = {}".format, left_keys, right_keys),
    ]
    return rows.join(renamed, F.expr(" AND ".join(conditions)), how).drop(
        *key_aliases.values()
    )


def _validate_key_types(
    rows: DataFrame, lookup_df: DataFrame, key_map: Mapping[str, str]
) -> None:
    """Raise TypeError if the join key types differ.

    Equal numbers of different widths hash differently and would silently fail to match.
    """
    left_types = dict(rows.dtypes)
    right_types = dict(lookup_df.dtypes)
    for left_key, right_key in key_map.items():
        if left_types[left_key] != right_types[right_key]:
            raise TypeError(
                f"Cannot look up {left_key} ({left_types[left_key]}) in {right_key} ({right_types[right_key]})."
            )


class HotKeys:
    """Hashes of the keys with more than roughly ``hot_rows`` rows in a DataFrame read from storage.

    Spark detects skew by compressed size, and a hot key's rows can compress well enough to go undetected,
    so hot keys are found by sampling. The sample only affects how rows are routed; results remain exact.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str], hot_rows: int | None = None):
        counts = (
            rows.select(*on)
            .sample(_HOT_KEY_SAMPLE, seed=0)
            .groupBy(*on)
            .agg(F.count("*").alias("_rows"))
        )
        hot_counts = counts.filter(
            F.col("_rows") > (hot_rows or HOT_ROWS) * _HOT_KEY_SAMPLE
        ).orderBy(F.desc("_rows"))
        self.hashes = [
            key_hash
            for (key_hash,) in hot_counts.limit(_MAX_HOT_KEYS)
            .select(F.xxhash64(*on))
            .collect()
        ]

    def lookup(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        on: Mapping[str, str],
        how: str = "left",
        prefix: str = "",
    ) -> DataFrame:
        """Run ``lookup`` with hot keys (null included) salted, so their rows stay spread across partitions."""
        if not self.hashes:
            return lookup(rows, lookup_df, on, how, prefix)

        def get_salt_count(keys: Iterable[str]) -> Column:
            return F.when(
                F.xxhash64(*keys).isin(self.hashes), task_count(rows.sparkSession)
            ).otherwise(1)

        salted = rows.withColumn("_salt", F.spark_partition_id() % get_salt_count(on))
        replicated = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), get_salt_count(on.values()) - 1))
        )
        return lookup(salted, replicated, {**on, "_salt": "_salt"}, how, prefix).drop(
            "_salt"
        )


def skew_aware_anti_join(
    rows: DataFrame,
    excluded_keys: DataFrame,
    on: Sequence[str],
    hot_rows: int | None = None,
) -> DataFrame:
    """Return the ``rows``, read from storage, whose key is not among the distinct keys in ``excluded_keys``.

    Hot keys are handled with a broadcast join to avoid shuffling their rows.
    """
    hot_hashes = HotKeys(rows, on, hot_rows).hashes
    excluded_keys = excluded_keys.select(*on)
    if not hot_hashes:
        return lookup(rows, excluded_keys, on, "left_anti")
    is_hot = F.xxhash64(*on).isin(hot_hashes)
    unmatched_hot_rows = lookup(
        rows.filter(is_hot), F.broadcast(excluded_keys.filter(is_hot)), on, "left_anti"
    )
    return lookup(rows.filter(~is_hot), excluded_keys, on, "left_anti").union(
        unmatched_hot_rows
    )


def summarize(rows: DataFrame, by: Sequence[str], *aggregates: Column) -> DataFrame:
    """Aggregate ``rows``, read from storage, by high-cardinality keys that rarely repeat within a scan task.

    Map-side aggregation would allocate a buffer per row, spill to disk, and shuffle more data than the input
    itself. Rows are therefore repartitioned by key first, and only hot keys are aggregated before the shuffle.
    """
    num_partitions = math.ceil(rows.count() / GROUPED_ROWS)
    if num_partitions <= 1:
        return rows.groupBy(*by).agg(*aggregates)
    hot_hashes = HotKeys(rows, by).hashes
    num_partitions = max(
        num_partitions, rows.sparkSession.sparkContext.defaultParallelism
    )
    is_hot = F.xxhash64(*by).isin(hot_hashes)
    aggregated = (
        rows.filter(~is_hot)
        .repartition(num_partitions, *by)
        .groupBy(*by)
        .agg(*aggregates)
    )
    return (
        aggregated.union(rows.filter(is_hot).groupBy(*by).agg(*aggregates))
        if hot_hashes
        else aggregated
    )


def stack(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def generate_pairs(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    block_size: int = 256,
) -> DataFrame:
    """Generate every unordered pair of rows within each group, for pairwise reports.

    Returns the group columns and two structs, ``first`` and ``second``, holding each row's remaining
    columns. ``order_cols`` must be unique within a group; ``first`` sorts before ``second``.

    Each group is split into blocks of about ``block_size`` rows, and each pair of blocks forms a tile. Tiles
    are shuffled independently, so a large group is distributed across the cluster and never collected whole.
    """
    df = materialize(df)
    value_cols = [name for name in df.columns if name not in group_cols]
    block_counts = df.groupBy(*group_cols).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    block_assignments = lookup(
        df, block_counts.filter(F.col("blocks") > 1), group_cols
    ).select(
        *group_cols,
        F.struct(*value_cols).alias("member"),
        F.pmod(F.xxhash64(*order_cols), num_blocks).alias("block"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("other_block"),
    )
    tiles = (
        block_assignments.withColumn(
            "tile", F.sort_array(F.array("block", "other_block"))
        )
        .repartition(task_count(df.sparkSession), *group_cols, "tile")
        .groupBy(*group_cols, "tile")
        .agg(F.collect_list(F.struct("block", "member")).alias("members"))
    )
    pairs = tiles.withColumn("a", F.explode("members")).withColumn(
        "b", F.explode("members")
    )
    sort_key_a, sort_key_b = (
        F.struct(*[f"{side}.member.{name}" for name in order_cols]) for side in "ab"
    )
    belongs_to_tile = (F.col("tile")[0] == F.col("tile")[1]) | (
        F.col("a.block") != F.col("b.block")
    )
    return pairs.filter(belongs_to_tile & (sort_key_a < sort_key_b)).select(
        *group_cols, F.col("a.member").alias("first"), F.col("b.member").alias("second")
    )
