"""Size-weighted pivotal rounding (Deville and Tillé, 1998) of expected counts, using only Spark expressions.

Each step pairs two fractional items and transfers mass between them until one is integral, with probabilities
that preserve both expectations. The other item, the survivor, carries the remainder into the next step. The
size-weighted sum is invariant, so a group's only error comes from rounding its final survivor.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedline.operators.joins import stack
from seedline.session import scratch_table

# Approximate number of items per node of the reduction tree. Each node passes one survivor to the next level.
FAN_IN = 128


def _pivotal_step(state: Column, rival: Column) -> Column:
    """Pair the current survivor with ``rival``. Both have an index (``place``), a ``size`` and a ``mass`` below it."""
    survivor = state.survivor
    total_mass = survivor.mass + rival.mass
    min_mass = F.greatest(total_mass - rival.size, F.lit(0.0))
    max_mass = F.least(total_mass, survivor.size)

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        recipient_rounded_up = F.struct(
            donor.withField("mass", total_mass - recipient.size).alias("survivor"),
            F.array_append(state.winners, recipient.place).alias("winners"),
        )
        donor_rounded_down = F.struct(
            recipient.withField("mass", total_mass).alias("survivor"),
            state.winners.alias("winners"),
        )
        return F.when(total_mass >= recipient.size, recipient_rounded_up).otherwise(
            donor_rounded_down
        )

    survivor_is_recipient = (
        rival.luck * (max_mass - min_mass) < survivor.mass - min_mass
    )
    return F.when(survivor_is_recipient, transfer_mass(survivor, rival)).otherwise(
        transfer_mass(rival, survivor)
    )


def _run_pivotal_round(fractional_df: DataFrame, level: int) -> DataFrame:
    """Run the pivotal steps within each node, largest item first, so that the survivor tends to be small.

    Each item ends with a ``mass`` of 0 or its full size, except for one survivor per node, flagged as ``open``.
    """

    def to_candidate(member: Column, index: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(member.item.draw, F.lit(level)), 11)
            / 2.0**53
        )
        return F.struct(
            index.alias("place"),
            member.size.alias("size"),
            member.mass.alias("mass"),
            uniform.alias("luck"),
        )

    def apply_result(member: Column, index: Column) -> Column:
        is_open = index == F.col("result.survivor.place")
        rounded_mass = F.when(
            F.array_contains("result.winners", index), member.size
        ).otherwise(0)
        mass = F.when(is_open, F.col("result.survivor.mass")).otherwise(rounded_mass)
        return F.struct(
            member.item.alias("item"), mass.alias("mass"), is_open.alias("open")
        )

    members = F.sort_array(
        F.collect_list(F.struct("item.size", "item.draw", "item", "mass")), asc=False
    )
    initial_state = F.expr(
        "struct(entrants[0] AS survivor, cast(array() AS array<int>) AS winners)"
    )
    return (
        fractional_df.groupBy("item.group", "node")
        .agg(members.alias("members"))
        .withColumn("entrants", F.transform("members", to_candidate))
        .withColumn(
            "result",
            F.aggregate(
                F.slice("entrants", 2, F.size("entrants")), initial_state, _pivotal_step
            ),
        )
        .select("node", F.inline(F.transform("members", apply_result)))
    )


def apply_dependent_rounding(
    items: DataFrame, max_group_size: int, fan_in: int = FAN_IN
) -> DataFrame:
    """Add a ``rounded`` column: each item's ``expected`` count, randomly rounded up or down without bias.

    Items need a ``size``, a random 64-bit ``draw``, a ``group``, and ``members``, an upper bound on the group's
    item count that must not exceed ``max_group_size``. The final survivor of each group is rounded to the nearest
    integer instead, so the group's sum of count times size is off by at most half that item's size. Items of
    size 0 are rounded down. The result does not depend on partitioning or row order.
    """
    if fan_in < 2:
        raise ValueError("A node must hold at least two items.")
    num_nodes = F.ceil(F.col("members") / fan_in)
    mass_df = items.select(
        F.struct("*").alias("item"),
        F.expr("(expected - floor(expected)) * size AS mass"),
        F.pmod("draw", num_nodes).alias("node"),
    )
    resolved_dfs = [mass_df.filter("mass = 0")]
    fractional_df = mass_df.filter("mass > 0")
    level, max_nodes = 0, math.inf
    while max_nodes > 1:
        round_df = scratch_table(_run_pivotal_round(fractional_df, level))
        resolved_dfs.append(round_df.filter("NOT open"))
        fractional_df = round_df.filter("open").withColumn(
            "node", F.expr(f"node div {fan_in}")
        )
        level += 1
        max_nodes = math.ceil(max_group_size / fan_in**level)
    rounded_expr = "floor(item.expected) + int(2 * mass > item.size) AS rounded"
    return stack([*resolved_dfs, fractional_df]).selectExpr("item.*", rounded_expr)
