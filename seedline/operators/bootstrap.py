"""Bootstrap confidence intervals for the mean of a column."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedline.operators.joins import lookup
from seedline.session import materialize, task_count


def bootstrap_mean(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    num_resamples: int = 500,
    confidence: float = 0.95,
    seed: int = 0,
    slice_size: int = 2000,
) -> DataFrame:
    """Return ``cases``, the exact ``mean`` of ``value_col`` and its percentile interval (``low``, ``high``) per group.

    Uses the Poisson bootstrap, so slices can be resampled independently. Each group's distinct values are
    hashed into slices of about ``slice_size``; each slice produces a vector of its sum and size per resample,
    and Spark sums those vectors. Sampling is seeded by group and slice, so results are reproducible.
    """

    @F.pandas_udf("array<double>")
    def resample_udf(
        slice_seeds: pd.Series, values: pd.Series, frequencies: pd.Series
    ) -> pd.Series:
        def resample(
            slice_seed: int, distinct_values: np.ndarray, counts: np.ndarray
        ) -> np.ndarray:
            rng = np.random.default_rng(slice_seed % 2**64)
            sizes = np.maximum(rng.poisson(counts.sum(), num_resamples), 1)
            return np.concatenate(
                [rng.multinomial(sizes, counts / counts.sum()) @ distinct_values, sizes]
            )

        return pd.Series(
            list(map(resample, slice_seeds, values, frequencies)), dtype=object
        )

    value_counts = df.dropna(subset=value_col).groupBy(
        *group_cols, F.col(value_col).cast("double").alias("value")
    )
    value_counts = materialize(value_counts.agg(F.count("*").alias("copies")))
    large_groups_df = (
        value_counts.groupBy(*group_cols)
        .agg(F.ceil(F.count("*") / slice_size).alias("slices"))
        .where("slices > 1")
    )
    slices_df = (
        lookup(value_counts, large_groups_df, group_cols)
        .withColumn(
            "slice", F.pmod(F.xxhash64("value"), F.coalesce("slices", F.lit(1)))
        )
        .repartition(task_count(df.sparkSession), *group_cols, "slice")
        .groupBy(*group_cols, "slice")
        .agg(
            F.sort_array(F.collect_list(F.struct("value", "copies"))).alias("tally"),
            F.sum("copies").alias("cases"),
            F.sum(F.col("value") * F.col("copies")).alias("total"),
        )
        .withColumn(
            "draws",
            resample_udf(
                F.xxhash64(F.lit(seed), *group_cols, "slice"),
                "tally.value",
                "tally.copies",
            ),
        )
    )
    stats_df = slices_df.groupBy(*group_cols).agg(
        F.sum("cases").alias("cases"),
        (F.sum("total") / F.sum("cases")).alias("mean"),
        F.min(F.array_min("tally.value")).alias("smallest"),
        F.max(F.array_max("tally.value")).alias("largest"),
        vector_to_array(Summarizer.sum(array_to_vector(F.col("draws")))).alias("draws"),
    )
    sums = F.slice("draws", 1, num_resamples)
    sizes = F.slice("draws", num_resamples + 1, num_resamples)
    stats_df = stats_df.withColumn(
        "means", F.sort_array(F.zip_with(sums, sizes, lambda total, size: total / size))
    )

    def quantile(q: float) -> Column:
        # Round away floating-point noise caused by the nondeterministic order in which slices are summed.
        estimate = F.round(F.col("means")[round(q * (num_resamples - 1))], 12)
        return F.least(F.greatest(estimate, "smallest"), "largest")

    tail = (1 - confidence) / 2
    return stats_df.select(
        *group_cols,
        "cases",
        "mean",
        quantile(tail).alias("low"),
        quantile(1 - tail).alias("high"),
    )
