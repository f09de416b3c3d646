"""Exact tail probabilities and confidence intervals, using the Commons Math functions bundled with Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Enough bisection steps to narrow the unit interval below double precision.
_BISECTION_ITERATIONS = 54


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    java_class = F.lit(f"org.apache.commons.math3.special.{class_name}")
    return F.reflect(
        java_class, F.lit(method), *[arg.cast("double") for arg in args]
    ).cast("double")


def binomial_tail(successes: Column, trials: Column, probability: Column) -> Column:
    """Return P(X >= ``successes``) for X ~ Binomial(``trials``, ``probability``)."""
    tail = _call_special_function(
        "Beta", "regularizedBeta", probability, successes, trials - successes + 1
    )
    return (
        F.when((successes <= 0) | (probability >= 1), 1.0)
        .when(probability <= 0, 0.0)
        .otherwise(tail)
    )


def chi_square_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the chi-square upper tail probability, or null if the degrees of freedom are not positive."""
    tail = _call_special_function(
        "Gamma", "regularizedGammaQ", degrees_of_freedom / 2, statistic / 2
    )
    return F.when((degrees_of_freedom > 0) & statistic.isNotNull(), tail)


def clopper_pearson_interval(
    successes: Column, trials: Column, confidence: float = 0.95
) -> tuple[Column, Column]:
    """Return the lower and upper bounds of the exact two-sided confidence interval for a binomial proportion."""

    def lower_bound(count: Column) -> Column:
        def bisection_step(acc: Column, bit: Column) -> Column:
            candidate = acc + F.pow(0.5, bit)
            return F.when(
                binomial_tail(count, trials, candidate) <= (1 - confidence) / 2,
                candidate,
            ).otherwise(acc)

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_BISECTION_ITERATIONS)),
            F.lit(0.0),
            bisection_step,
        )

    return lower_bound(successes), 1 - lower_bound(trials - successes)
