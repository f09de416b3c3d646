"""Running totals and ranks over groups that are too large for one window partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seedline.operators.joins import lookup
from seedline.session import materialize


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_cols: Sequence[Column | str],
    totals: Mapping[str, Column | str],
) -> DataFrame:
    """Add running sums, including the current row, within each ``by`` group.

    ``totals`` maps each output column to the expression to sum, and ``order_cols`` must be unique within a group.
    Rows are range-partitioned into similarly sized ranges. Each range is summed independently and then offset
    by the totals of the preceding ranges, so the only window over a whole group has one row per range.
    """
    # Range boundaries are resampled on every action, so materialize the partitioning before using it twice.
    partitioned = materialize(
        df.repartitionByRange(*by, *order_cols).withColumn(
            "_range", F.struct(*by, F.spark_partition_id().alias("_number"))
        )
    )
    range_totals = partitioned.groupBy("_range").agg(
        *[F.sum(expr).alias(name) for name, expr in totals.items()]
    )
    offset_window = (
        Window.partitionBy(*[f"_range.{name}" for name in by])
        .orderBy("_range._number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = range_totals.select(
        "_range", *[F.sum(name).over(offset_window).alias(name) for name in totals]
    )
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return lookup(partitioned, offsets, ["_range"], prefix="_before_").select(
        *df.columns,
        *[
            (
                F.sum(expr).over(cumulative_window)
                + F.coalesce(f"_before_{name}", F.lit(0))
            ).alias(name)
            for name, expr in totals.items()
        ],
    )


def with_rank(df: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Add ``place``, the descending rank by ``score_cols`` in the given order. Ties share a rank and leave gaps."""
    df = materialize(df)
    score_counts = df.groupBy(*score_cols).agg(F.count("*").alias("tied"))
    cumulative_counts = with_running_totals(
        score_counts,
        [],
        [F.desc(name) for name in score_cols],
        {"at_least_as_good": "tied"},
    )
    ranks = cumulative_counts.select(
        *score_cols, (F.col("at_least_as_good") - F.col("tied") + 1).alias("place")
    )
    return lookup(df, ranks, score_cols)


def with_single_partition_rank(df: DataFrame, score_col: str) -> DataFrame:
    """Add ``place`` using an unpartitioned window. Only for small reports, such as one row per model or feature."""
    return df.withColumn("place", F.rank().over(Window.orderBy(F.desc(score_col))))
