"""Feature scaling, assembly and diagnostics for numeric model inputs."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedline.functions.text import quoted
from seedline.operators.joins import stack
from seedline.operators.splits import is_train
from seedline.sources.tables import create_local_df

# Added to every variance so that a constant feature scales to 0 instead of causing division by zero.
VARIANCE_EPSILON = 0.001

# Standard deviations below this threshold are treated as zero.
MIN_STDDEV = 1e-9


@dataclass(frozen=True)
class FeatureScaler:
    """Per-feature mean and standard deviation over ``rows`` training rows; None for all-null features."""

    features: Sequence[str]
    centers: Sequence[float | None]
    spreads: Sequence[float | None]
    rows: int

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> FeatureScaler:
        """Compute the mean and standard deviation of ``features`` in a single pass, ignoring nulls."""
        agg_exprs = [
            ", ".join(f"{func}({quoted(name)})" for name in features)
            for func in ("avg", "var_pop")
        ]
        means, variances, row_count = train_df.selectExpr(
            *[f"array({expr})" for expr in agg_exprs], "count(*)"
        ).first()
        stddevs = [
            None if variance is None else math.sqrt(variance + VARIANCE_EPSILON)
            for variance in variances
        ]
        return cls(list(features), means, stddevs, row_count)

    def columns(self) -> dict[str, Column]:
        """Return a standardized column for each feature, preserving nulls."""
        return dict(zip(self.features, map(F.expr, self._formulas()), strict=True))

    def inputs(self) -> Column:
        """Return the standardized features as an array, imputing nulls with 0 (the training mean)."""
        return F.expr(
            f"array({', '.join(f'coalesce({formula}, 0)' for formula in self._formulas())})"
        )

    def _formulas(self) -> list[str]:
        return [
            (
                "double(NULL)"
                if mean is None
                else f"({quoted(name)} - ({mean!r}D)) / {stddev!r}D"
            )
            for name, mean, stddev in zip(
                self.features, self.centers, self.spreads, strict=True
            )
        ]


def assemble_features(
    df: DataFrame, features: Sequence[str], label_col: str, key_col: str
) -> DataFrame:
    """Select the key, a struct of ``features`` in the given order, and the label."""
    return df.select(key_col, F.struct(*features).alias("features"), label_col)


def compute_correlation_and_drift(
    df: DataFrame, features: Sequence[str], label_col: str
) -> DataFrame:
    """Compute each feature's correlation with the label on the training split, and its train-to-test drift.

    ``shift`` is the test mean minus the training mean, measured in training standard deviations.
    """
    exploded_values = F.posexplode(F.array(*features).cast("array<double>")).alias(
        "position", "value"
    )
    placeholders = create_local_df(
        df.sparkSession, zip(range(len(features))), "position int"
    )
    long_df = stack(
        [
            df.select("split", label_col, exploded_values).dropna(subset="value"),
            placeholders,
        ]
    )
    train_value = F.when(is_train(), F.col("value"))
    test_value = F.when(~is_train(), F.col("value"))
    train_label = F.when(is_train(), F.col(label_col))
    moments = long_df.groupBy("position").agg(
        F.count(train_value).alias("train_values"),
        F.count(test_value).alias("test_values"),
        F.avg(train_value).alias("train_mean"),
        F.avg(test_value).alias("test_mean"),
        F.stddev_pop(train_value).alias("train_sd"),
        F.stddev_pop(train_label).alias("label_sd"),
        F.covar_pop(train_value, train_label).alias("covariance"),
    )
    train_sd, label_sd = (
        F.when(F.col(sd) >= MIN_STDDEV, F.col(sd)) for sd in ("train_sd", "label_sd")
    )
    return moments.select(
        F.lit(list(features))[F.col("position")].alias("feature"),
        "train_values",
        "test_values",
        "train_mean",
        "test_mean",
        "train_sd",
        ((F.col("test_mean") - F.col("train_mean")) / train_sd).alias("shift"),
        (F.col("covariance") / (train_sd * label_sd)).alias("label_correlation"),
    )
