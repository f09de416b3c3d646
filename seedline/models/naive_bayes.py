"""Categorical naive Bayes, trained with aggregations and scored with joins.

The model is a table of counts, one row per feature, value and class. Team names make it grow with
the data, so it is never collected to the driver. Counts are also additive, so a single scan can serve
every fold of a cross-validation, every year of a backtest, or a stream.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedline.functions.text import quoted
from seedline.operators.joins import lookup
from seedline.session import scratch_table

# Class totals are stored as a pseudo-feature with this name, whose only value is the empty string.
PRIOR = "prior"

# Probability used for a value never observed with a class, so that a zero count does not rule the class out.
PROBABILITY_FLOOR = 0.001

# Classes within this relative tolerance of the best score are tied, and the first of them is predicted.
TIE_TOLERANCE = 1e-9

# Likelihoods of a feature with more distinct values than this are never broadcast, regardless of file size.
BROADCAST_VALUES = 50_000

# Training counts for each split: from all other splits (cross-validation) or from preceding splits (backtest).
LEAVE_ONE_OUT_COUNT_SQL = "sum({count}) OVER (PARTITION BY feature, value) - {count}"
PRECEDING_COUNT_SQL = (
    "sum({count}) OVER (PARTITION BY feature, value ORDER BY {part}) - {count}"
)


def count_feature_values(
    df: DataFrame, label: str, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute training counts: ``games`` per feature, non-null value and class. Supports streaming DataFrames."""
    string_cols = {
        PRIOR: F.lit(""),
        **{name: F.expr(f"string({quoted(name)})") for name in features},
    }
    long_df = df.withColumns(string_cols).unpivot(
        [*by, label], list(string_cols), "feature", "value"
    )
    return (
        long_df.dropna(subset=["value", label])
        .groupBy(*by, "feature", "value", label)
        .agg(F.expr("count(*) AS games"))
    )


def with_probabilities(counts: DataFrame, label: str) -> DataFrame:
    """Add each value's class-conditional ``probability``. For the prior, this is each class's share of all rows."""
    counts = scratch_table(counts).withColumn(
        "within", F.expr(f"if(feature = '{PRIOR}', '', string({quoted(label)}))")
    )
    totals = counts.groupBy("feature", "within").agg(F.expr("sum(games) AS total"))
    joined_df = lookup(counts, totals, ["feature", "within"])
    return joined_df.select(
        "feature", "value", label, "games", F.expr("games / total AS probability")
    )


class NaiveBayes:
    """A model ready for scoring, with one log-probability per feature, value and class.

    If ``part`` is set, ``counts`` must be grouped by that column. Each of its values is a split with its own model,
    trained on the splits that ``train_count_sql`` selects. ``train_rows`` holds each model's training row count.
    """

    def __init__(
        self,
        counts: DataFrame,
        label: str,
        classes: Sequence,
        part: str | None = None,
        train_count_sql: str = LEAVE_ONE_OUT_COUNT_SQL,
        floor: float = PROBABILITY_FLOOR,
    ):
        self._classes = F.lit(list(classes))
        self._slots = [f"class_{index}" for index in range(len(classes))]
        self._by = [part] if part else []
        group_cols = [*self._by, "feature"]

        # Pivot to one column per class. The second grouping set adds each feature's totals as a row with a null value.
        wide_df = (
            counts.withColumn("slot", F.array_position(self._classes, F.col(label)) - 1)
            .groupingSets([[*group_cols, "value"], group_cols], *group_cols, "value")
            .agg(
                *[
                    F.expr(f"sum(if(slot = {index}, games, 0)) AS {col}")
                    for index, col in enumerate(self._slots)
                ]
            )
        )
        if part:
            count_exprs = [
                f"{train_count_sql.format(count=col, part=quoted(part))} AS {col}"
                for col in self._slots
            ]
            wide_df = wide_df.selectExpr(
                *map(quoted, group_cols), "value", *count_exprs
            )
        wide_df = scratch_table(
            wide_df.withColumn("train_rows", F.expr(" + ".join(self._slots))).filter(
                "train_rows > 0"
            )
        )

        priors_df = wide_df.filter(f"feature = '{PRIOR}' AND value IS NULL")
        self.train_rows = priors_df.select(*self._by, "train_rows")
        # A class with no training rows gets a log prior of -inf, so it is never predicted.
        log_priors = self._per_class(
            f"coalesce(ln({col} / train_rows), double('-inf'))" for col in self._slots
        )
        self._priors = priors_df.select(*self._by, log_priors.alias("_prior"))

        # Join the totals (one row per feature and split) once here rather than once per lookup.
        joined_df = lookup(
            wide_df.filter("value IS NOT NULL"),
            wide_df.filter("value IS NULL"),
            group_cols,
            "inner",
            "all_",
        )
        log_likelihoods = self._per_class(
            f"ln(if({col} > 0, {col} / all_{col}, {floor!r}D))" for col in self._slots
        )
        self._shares = scratch_table(
            joined_df.select(*group_cols, "value", log_likelihoods.alias("logs"))
        )
        self._sizes = dict(self._shares.groupBy("feature").count().collect())

    def predict(
        self, df: DataFrame, feature_sets: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        """Add a struct per feature set with the ``predicted`` class, its ``posterior`` and all ``posteriors``.

        Each feature is joined once for all sets, starting with the features of the largest set. Null and unseen
        values are skipped, and rows whose model had no training data are dropped.
        """
        largest_first = sorted(feature_sets.values(), key=len, reverse=True)
        features = list(
            dict.fromkeys(name for names in largest_first for name in names)
        )
        scored_df = df
        join_keys = {**{column: column for column in self._by}, "_value": "value"}
        for index, name in enumerate(features):
            likelihoods_df = self._shares.filter(F.col("feature") == name).drop(
                "feature"
            )
            if self._sizes.get(name, 0) > BROADCAST_VALUES:
                likelihoods_df = likelihoods_df.hint("merge")
            scored_df = scored_df.withColumn(
                "_value", F.expr(f"string({quoted(name)})")
            )
            scored_df = lookup(
                scored_df, likelihoods_df, join_keys, prefix=f"_{index}_"
            )
        if self._by:
            scored_df = lookup(scored_df, self._priors, self._by, "inner")
        else:
            scored_df = scored_df.withColumn("_prior", self._priors.scalar()).filter(
                "_prior IS NOT NULL"
            )

        def log_scores(names: Sequence[str]) -> Column:
            terms = [
                "_prior.{0}",
                *(f"coalesce(_{features.index(name)}_logs.{{0}}, 0)" for name in names),
            ]
            return F.expr(
                f"array({', '.join(' + '.join(terms).format(col) for col in self._slots)})"
            )

        scored_df = scored_df.select(
            *df.columns,
            *[log_scores(names).alias(name) for name, names in feature_sets.items()],
        )
        return scored_df.withColumns(
            {name: self._decide(quoted(name)) for name in feature_sets}
        )

    def _decide(self, scores_col: str) -> Column:
        """Convert an array of log scores to a struct of the predicted class and posterior probabilities."""
        # Pass the array's max and sum through array_repeat, because a lambda would recompute them for each class.
        zip_args = f"{scores_col}, array_repeat(array_max({scores_col}), {len(self._slots)}), (score, best) ->"
        is_tied = (
            f"zip_with({zip_args} score - best >= {math.log1p(-TIE_TOLERANCE)!r}D)"
        )
        odds = f"zip_with({zip_args} exp(score - best))"
        totals = f"array_repeat(aggregate({odds}, 0D, (total, odds) -> total + odds), {len(self._slots)})"
        posteriors = F.expr(
            f"zip_with({odds}, {totals}, (odds, total) -> odds / total)"
        )
        argmax = F.expr(f"array_position({is_tied}, true) - 1")
        return F.struct(
            self._classes[argmax].alias("predicted"),
            posteriors[argmax].alias("posterior"),
            posteriors.alias("posteriors"),
        )

    def _per_class(self, exprs: Iterable[str]) -> Column:
        """Build a struct with one field per class from SQL expressions given in class order."""
        fields = [
            f"{expr} AS {col}" for expr, col in zip(exprs, self._slots, strict=True)
        ]
        return F.expr(f"struct({', '.join(fields)})")
