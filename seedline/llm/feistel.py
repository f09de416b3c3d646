"""A keyed, format-preserving permutation of mixed-radix numbers, implemented as a Spark expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside a lambda.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def permute(
    digits: Column, radices: Column, key: Column, backwards: bool = False
) -> Column:
    """Map ``digits`` bijectively to digits with the same ``radices``; set ``backwards`` for the inverse.

    This is a Feistel network whose two halves are the even and odd positions. Each round hashes one half
    with the key and adds the result to the other half, element-wise and modulo each position's radix. The
    output therefore always stays within the input format, and no cycle walking is needed.
    """
    sign, rounds = (
        (-1, F.sequence(F.lit(ROUNDS), F.lit(1)))
        if backwards
        else (1, F.sequence(F.lit(1), F.lit(ROUNDS)))
    )

    def apply_round(state: Column, round_num: Column) -> Column:
        def is_active(pos: Column) -> Column:
            return pos % 2 == round_num % 2

        def shift_digit(seed: Column, digit: Column, pos: Column) -> Column:
            offset = F.when(
                is_active(pos), F.xxhash64(seed, pos) % radices[pos]
            ).otherwise(0)
            return F.pmod(digit + sign * offset, radices[pos])

        fixed_half = F.filter(state, lambda _, pos: ~is_active(pos))
        seed = F.sha2(
            F.concat_ws(
                "|", key, round_num, radices.cast("string"), fixed_half.cast("string")
            ),
            384,
        )
        return bind_once(
            seed,
            lambda bound: F.transform(
                state, lambda digit, pos: shift_digit(bound, digit, pos)
            ),
        )

    return F.aggregate(rounds, digits, apply_round)
