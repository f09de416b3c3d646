"""Data profiling: table shapes, column statistics, percentiles and cardinalities."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from seedline.functions.rates import sum_if
from seedline.functions.text import quoted
from seedline.operators.joins import stack
from seedline.operators.seasons import filter_valid_team_pairs, with_team_pair
from seedline.sources.schemas import BOX_SCORE_STATS
from seedline.sources.tables import create_local_df

PERCENTILES = (1, 25, 50, 75, 99)

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8%.
SKETCH_BITS = 14


def compute_table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each named table."""
    return stack(
        df.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables.items()
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts for every column, plus min and max for integer columns.

    Each table is scanned once, and only its distinct (column, value) pairs are shuffled.
    """
    table_names = []
    column_names = []
    unpivoted_dfs = []
    for table_name, df in tables.items():
        stack_args = []
        for field in df.schema:
            name = quoted(field.name)
            number_expr, text_expr = (
                (name, "NULL")
                if isinstance(field.dataType, IntegralType)
                else ("NULL", name)
            )
            stack_args.append(
                f"{len(column_names)}, bigint({number_expr}), string({text_expr})"
            )
            table_names.append(table_name)
            column_names.append(field.name)
        unpivoted_dfs.append(
            df.selectExpr(
                f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_no, number, text)"
            )
        )

    value_counts = (
        stack(unpivoted_dfs)
        .groupBy("column_no", "number", "text")
        .agg(F.count("*").alias("copies"))
    )
    # Placeholder rows ensure that the columns of empty tables still appear in the result.
    placeholders = create_local_df(
        value_counts.sparkSession, zip(range(len(column_names))), "column_no int"
    )
    is_null = F.col("number").isNull() & F.col("text").isNull()
    return (
        stack([value_counts, placeholders])
        .groupBy("column_no")
        .agg(
            F.lit(table_names)[F.col("column_no")].alias("table_name"),
            F.lit(column_names)[F.col("column_no")].alias("column_name"),
            F.coalesce(F.sum("copies"), F.lit(0)).alias("row_count"),
            sum_if(is_null, "copies").alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
        .drop("column_no")
    )


def compute_box_percentiles(
    box_scores: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute per-season percentiles of the score and each box-score statistic, pooling winners and losers.

    The statistics have low cardinality, so a histogram is both exact and smaller than a quantile sketch.
    """
    statistics = ["score", *BOX_SCORE_STATS]
    values = F.array(*[f"{side}_{name}" for name in statistics for side in "wl"])
    histogram = (
        box_scores.select("season", F.posexplode(values).alias("position", "value"))
        .dropna(subset="value")
        .groupBy("season", F.expr("int(position div 2)").alias("statistic_no"), "value")
        .agg(F.count("*").alias("copies"))
    )
    statistic_window = Window.partitionBy("season", "statistic_no")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("copies").over(statistic_window.orderBy("value")),
            "total": F.sum("copies").over(statistic_window),
        }
    )
    percentile_exprs = {
        f"p{percent:02d}": F.min(
            F.when(100 * F.col("so_far") >= percent * F.col("total"), F.col("value"))
        )
        for percent in percentiles
    }
    return (
        cumulative.groupBy("season", "statistic_no")
        .agg(
            F.sum("copies").alias("value_count"),
            *[expr.alias(name) for name, expr in percentile_exprs.items()],
        )
        .select(
            "season",
            F.lit(statistics)[F.col("statistic_no")].alias("statistic"),
            "value_count",
            *percentile_exprs,
        )
    )


def estimate_season_cardinalities(games: DataFrame) -> DataFrame:
    """Estimate distinct team and pairing counts, per season and cumulatively.

    A single scan builds mergeable HLL sketches; cumulative counts use a window over one row per season.
    """
    sketches = with_team_pair(filter_valid_team_pairs(games)).groupBy("season")
    sketches = sketches.agg(
        F.count("*").alias("games"),
        F.hll_union(
            *[F.hll_sketch_agg(team, SKETCH_BITS) for team in ("team_a", "team_b")]
        ).alias("teams"),
        F.hll_sketch_agg(F.xxhash64("team_a", "team_b"), SKETCH_BITS).alias("pairings"),
    )
    cumulative_window = Window.orderBy("season").rowsBetween(
        Window.unboundedPreceding, 0
    )
    sketch_cols = ("teams", "pairings")
    return sketches.select(
        "season",
        "games",
        *[F.hll_sketch_estimate(name).alias(name) for name in sketch_cols],
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_so_far"
            )
            for name in sketch_cols
        ],
    )
