"""Ridge logistic regression: the repeatable baseline for a 0/1 label.

With a few dozen features at most, Newton's method reaches the exact optimum in about six passes,
each a single aggregation. MLlib's L-BFGS needs several times as many and stops short of it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedline.operators.features import FeatureScaler

# The objective is the mean log loss plus this much of the sum of squared weights.
L2_PENALTY = 0.005

# After a Newton step this small, the remaining error is about its square.
_CONVERGENCE_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100


def _compute_logit(
    inputs: Column, weights: Sequence[float], intercept: float
) -> Column:
    terms = F.zip_with(
        inputs, F.lit(np.array(weights, float)), lambda value, weight: value * weight
    )
    return F.aggregate(terms, F.lit(float(intercept)), lambda total, term: total + term)


def _compute_loss_and_derivatives(
    examples: DataFrame, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """The mean log loss with its gradient and Hessian; the intercept is the last coefficient."""
    inputs = [*(f"x[{index}]" for index in range(len(coefficients) - 1)), "1"]
    upper = np.triu_indices(len(inputs))
    slopes = [f"sum((p - y) * {value})" for value in inputs]
    bends = [
        f"sum(p * (1 - p) * {inputs[row]} * {inputs[column]})"
        for row, column in zip(*upper, strict=True)
    ]
    rows, loss, gradient, curvature = (
        examples.withColumn(
            "logit", _compute_logit(F.col("x"), coefficients[:-1], coefficients[-1])
        )
        .selectExpr("*", "1 / (1 + exp(-logit)) AS p")
        .selectExpr(
            "count(*)",
            "sum(greatest(logit, 0) - y * logit + log1p(exp(-abs(logit))))",
            f"array({', '.join(slopes)})",
            f"array({', '.join(bends)})",
        )
        .first()
    )
    hessian = np.zeros((len(inputs), len(inputs)))
    hessian[upper] = hessian.T[upper] = curvature
    return loss / rows, np.array(gradient) / rows, hessian / rows


@dataclass(frozen=True)
class Logistic:
    """Weights over standardized features. If only one label trained, the intercept is infinite."""

    scaling: FeatureScaler
    weights: Sequence[float]
    intercept: float

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        features: Sequence[str],
        label: str,
        penalty: float = L2_PENALTY,
    ) -> Logistic:
        """Fit to convergence, reading ``train`` once per pass. Without training rows all weights are 0."""
        scaling = FeatureScaler.fit(train, features)
        no_weights = [0.0] * len(features)
        share = train.agg(F.avg(label)).first()[0]
        if share in (None, 0, 1):
            return cls(
                scaling, no_weights, {None: 0.0, 0: -math.inf, 1: math.inf}[share]
            )

        examples = train.select(scaling.inputs().alias("x"), F.col(label).alias("y"))
        ridge = np.diag([2 * penalty] * len(features) + [0.0])
        coefficients = np.array([*no_weights, math.log(share / (1 - share))])
        best, step = math.inf, np.zeros_like(coefficients)
        for _ in range(_MAX_ITERATIONS):
            loss, gradient, hessian = _compute_loss_and_derivatives(
                examples, coefficients
            )
            objective = loss + coefficients @ ridge @ coefficients / 2
            if objective > best and not math.isclose(objective, best):
                # The last step overshot, so half of it is taken back.
                step /= 2
                coefficients += step
                continue
            best = objective
            step = np.linalg.solve(hessian + ridge, gradient + ridge @ coefficients)
            coefficients -= step
            if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
                return cls(scaling, coefficients[:-1].tolist(), float(coefficients[-1]))
        raise RuntimeError(
            f"Logistic regression did not converge in {_MAX_ITERATIONS} passes."
        )

    def probability(self) -> Column:
        """The chance of label 1, as a plain expression over the feature columns."""
        return 1 / (
            1
            + F.exp(
                -_compute_logit(self.scaling.inputs(), self.weights, self.intercept)
            )
        )
