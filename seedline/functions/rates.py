"""Column expressions for rates, means and prediction metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clip probabilities this far from 0 and 1 so that a confident wrong prediction has a finite log loss.
PROBABILITY_CLIP = 1e-7


def win_share(wins_col: str = "wins", losses_col: str = "losses") -> Column:
    """Return the fraction of games won, from 0 to 1, or null if there are no games."""
    return F.expr(f"try_divide({wins_col}, {wins_col} + {losses_col})")


def outcome_weighted_mean(
    wins_col: str, win_mean_col: str, losses_col: str, loss_mean_col: str
) -> Column:
    """Combine the means for wins and for losses into a weighted per-game mean.

    Unlike a plain mean, each outcome is weighted by its total game count, including games with a missing
    value. An outcome with no games contributes nothing; one with games but a null mean makes the result null.
    """
    total = f"if({wins_col} = 0, 0, {wins_col} * {win_mean_col}) + if({losses_col} = 0, 0, {losses_col} * {loss_mean_col})"
    return F.expr(f"try_divide({total}, double({wins_col}) + {losses_col})")


def margin(score_col: str, opponent_score_col: str) -> Column:
    """Return the difference between two scores, as a bigint to avoid 32-bit overflow."""
    return F.expr(f"bigint({score_col}) - {opponent_score_col}")


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over the rows that match ``condition``, returning 0 if none match."""
    value = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def threshold_prediction(probability_col: str, threshold: float = 0.5) -> Column:
    """Return 1 if the probability is strictly above ``threshold``, else 0."""
    return (F.col(probability_col) > threshold).cast("int")


def log_loss(label_col: str, probability_col: str) -> Column:
    """Return the per-row binary cross-entropy, in nats, given a 0/1 label and the predicted probability of 1."""
    clipped = F.least(
        F.greatest(F.col(probability_col), F.lit(PROBABILITY_CLIP)),
        F.lit(1 - PROBABILITY_CLIP),
    )
    label_probability = F.when(F.col(label_col) == 1, clipped).when(
        F.col(label_col) == 0, 1 - clipped
    )
    return F.when(F.col(probability_col).isNotNull(), -F.log(label_probability))
