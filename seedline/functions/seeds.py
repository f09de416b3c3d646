"""Column expressions for seeds and seed codes. Seed 1 is the best, so the favorite (high seed) has the smaller number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEEDS = tuple(range(1, 17))

# A win is an upset when the winner was seeded at least this many places below the loser.
UPSET_GAP = 3

# A seed code is a region letter, a two-digit seed and, for play-in teams, a suffix: W01, Y16a.
REGION_LETTERS = ("W", "X", "Y", "Z")
PLAY_IN_LETTERS = ("a", "b")
SEED_CODE_PATTERN = r"\A[WXYZ](0[1-9]|1[0-6])[ab]?\z"


def seed_number(code_col: str) -> Column:
    """Extract the seed number from a seed code, or null unless its second and third characters are digits."""
    digits = F.substring(code_col, 2, 2)
    return F.when(digits.rlike("[0-9]{2}"), digits.try_cast("int"))


def region_letter(code_col: str) -> Column:
    """Extract the leading region letter from a seed code, or null if it is not a valid region."""
    letter = F.substring(code_col, 1, 1)
    return F.when(letter.isin(*REGION_LETTERS), letter)


def play_in_letter(code_col: str) -> Column:
    """Extract the suffix that distinguishes two play-in teams, or null if there is no valid suffix."""
    letter = F.substring(code_col, 4, 1)
    return F.when(letter.isin(*PLAY_IN_LETTERS), letter)


def is_valid_seed_code(code_col: str) -> Column:
    """Return whether a seed code fully matches ``SEED_CODE_PATTERN``."""
    return F.col(code_col).rlike(SEED_CODE_PATTERN)


def is_bracket_seed(seed_col: str) -> Column:
    """Return whether a seed number is within the valid range for a bracket."""
    return F.col(seed_col).between(SEEDS[0], SEEDS[-1])


def seed_gap(winning_seed_col: str, losing_seed_col: str) -> Column:
    """Return the winner's seed minus the loser's seed, which is negative when the favorite won."""
    return F.col(winning_seed_col).cast("bigint") - F.col(losing_seed_col)


def is_upset(
    winning_seed_col: str, losing_seed_col: str, min_gap: int = UPSET_GAP
) -> Column:
    """Return whether the winner was seeded ``min_gap`` or more places below the loser."""
    return seed_gap(winning_seed_col, losing_seed_col) >= min_gap


def seed_index(seed_col: str) -> Column:
    """Return a seed's zero-based category index. The categories are fixed, regardless of which seeds are in the data."""
    return F.when(is_bracket_seed(seed_col), F.col(seed_col) - SEEDS[0])
