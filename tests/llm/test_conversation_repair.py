"""Tests for conversation repair against an exhaustive search of edit sequences. All chat turns are synthetic."""

import hashlib
import random
import re
from functools import cache
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from seedline.llm import auction, jobs
from seedline.llm.conversation_repair import repair_conversations, build_repair_report
from seedline.llm.edit_lattice import NOBODY, EditCosts, build_lattice
from seedline.sources.tables import create_local_df
from tests.helpers import get_shared_data_dir, to_sorted_tuples
from tests.llm.samples import LONG_TEXT, load_shared_table

VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")
LOW_INSERT_COSTS = EditCosts(rerole=3, delete=4, insert=1, truncated=1)
COST_CONFIGS = [
    EditCosts(),
    LOW_INSERT_COSTS,
    EditCosts(1, 1, 1, 0),
    EditCosts(0, 0, 2, 0),
]


def conversations(spark, rows):
    conflicting_columns = dict.fromkeys(
        ["key", "size", "position", "piece", "rows", "arc", "serial"], F.lit("extra")
    )
    return create_local_df(
        spark, rows, "conv_id bigint, turn int, role string, text string"
    ).withColumns(conflicting_columns)


def enumerate_repairs(role_initials, faults, costs):
    """Yield the cost and edits of each repair that inserts at most one turn or one full exchange per gap."""
    gap_options = [
        ("", "", 0),
        ("I", "u", costs.insert),
        ("I", "a", costs.insert),
        ("II", "ua", 2 * costs.insert),
    ]
    choices = [gap_options]
    for initial, fault in zip(role_initials, faults):
        penalty = costs.truncated * (fault == "t")
        retain_options = [
            ("K", initial, penalty),
            ("R", "u", costs.rerole + penalty),
            ("R", "a", costs.rerole + penalty),
        ]
        choices += [
            [("D", "", costs.delete), *(retain_options if fault in "-t" else [])],
            gap_options,
        ]
    for edits, roles, step_costs in (zip(*steps) for steps in product(*choices)):
        if VALID_ROLE_PATTERN.fullmatch("".join(roles)):
            yield sum(step_costs), "".join(edits)


def find_min_cost_repair(turns, faults, costs):
    """Return the cost, edits and lines of the minimum-cost repair, recursing on the last role initial."""

    @cache
    def search(position, last_initial, insert_count):
        next_role = "assistant" if last_initial == "u" else "user"
        candidates = (
            [(0, "", ())]
            if position == len(turns) and last_initial in ("", "a")
            else []
        )

        def add_candidate(edit, cost, role, text, consumed=1):
            suffix = search(
                position + consumed,
                role[0] if role else last_initial,
                0 if consumed else insert_count + 1,
            )
            if suffix:
                candidates.append(
                    (
                        cost + suffix[0],
                        edit + suffix[1],
                        (f"{role}:{text}",) * bool(role) + suffix[2],
                    )
                )

        if insert_count < 2:
            add_candidate("I", costs.insert, next_role, "", consumed=0)
        if position < len(turns):
            (role, text), penalty = turns[position], costs.truncated * (
                faults[position] == "t"
            )
            add_candidate("D", costs.delete, None, None)
            if faults[position] in "-t":
                add_candidate("R", costs.rerole + penalty, next_role, text)
                if role[:1] == next_role[0] or (last_initial, role[:1]) == ("", "s"):
                    add_candidate("K", penalty, role, text)
        return min(candidates, default=None)

    return search(0, "", 0)


def compute_expected_report(rows, costs=EditCosts()):
    for conv_id in {row[0] for row in rows}:
        conv_rows = sorted(
            (row[1] is not None, row[1] or 0, row[2] or "", row[3] or "")
            for row in rows
            if row[0] == conv_id
        )
        turns, turn_numbers = [row[2:] for row in conv_rows], {
            row[1] for row in conv_rows if row[0]
        }
        last_chars = [text.strip(" \t\n\v\f\r")[-1:] for _, text in turns]
        faults = [
            (
                "b"
                if not last_char
                else (
                    "d" if turns[n] in turns[:n] else "-" if last_char in ".!?" else "t"
                )
            )
            for n, last_char in enumerate(last_chars)
        ]
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        invalid_transitions = sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in pairwise(turns)
        )
        cost, edits, lines = find_min_cost_repair(turns, faults, costs)
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        yield conv_id, gaps, *map(
            faults.count, "bdt"
        ), invalid_transitions, cost, edits, digest


def make_random_rows(seed, count, max_turns):
    rng = random.Random(seed)
    edge_case_roles = [
        "system",
        "system",
        "user",
        "assistant",
        "tool",
        "User",
        "usr",
        "",
        None,
    ]
    edge_case_texts = [
        "Again.",
        "Again.",
        "cut sho",
        "Why? \n",
        "",
        " \t",
        None,
        " ",
        "a:b\nc!",
    ]
    return [
        (
            conv_id,
            rng.choice([turn] * 12 + [turn + 3, None]),
            rng.choice(
                edge_case_roles
                if rng.random() < 0.3
                else [["user", "assistant"][turn % 2]]
            ),
            rng.choice(edge_case_texts if rng.random() < 0.3 else [f"Line {turn}."]),
        )
        for conv_id in [None, *range(count)]
        for turn in range(rng.randint(1, max_turns))
    ]


@pytest.mark.parametrize("costs", COST_CONFIGS)
def test_auction_finds_lexicographically_first_min_cost_edits(costs):
    rng = random.Random(1)
    for size in [0, 1, 1, 2, 2, 2, *[3] * 20]:
        role_initials, faults = "".join(rng.choices("suuaax", k=size)), "".join(
            rng.choices("----bdt", k=size)
        )
        [actual] = [
            arc
            for arc in auction.shortest_path_arcs(
                build_lattice(role_initials, faults, True, costs)
            )
            if arc.source == NOBODY
        ]
        assert (actual.cost, actual.label) == min(
            enumerate_repairs(role_initials, faults, costs)
        ), (role_initials, faults)


def test_auction_prices_are_dual_feasible():
    rng = random.Random(2)
    layers = build_lattice(
        "".join(rng.choices("sua", k=200)),
        "".join(rng.choices("---bt", k=200)),
        True,
        EditCosts(),
    )
    prices = auction.compute_prices(layers, NOBODY)
    for depth, arcs in enumerate(layers):
        assert all(
            prices[depth, arc.source]
            <= arc.cost + prices[depth + arc.advances, arc.target]
            for arc in arcs
        )


def test_repairs_example_conversation(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (1, "user", "Hello?"),
        (2, "user", "Hi."),
        (5, "user", " "),
        (6, "user", "And th"),
    ]
    [repair] = repair_conversations(
        conversations(spark, [(7, *turn) for turn in turns])
    ).collect()
    assert (repair.faults, repair.edits, repair.cost) == ("--d-bt", "KKDRDD", 7)
    assert repair.repaired == [
        ("system", "Be brief."),
        ("user", "Hello?"),
        ("assistant", "Hi."),
    ]


@pytest.mark.parametrize(
    ("costs", "piece_rows"),
    [
        (EditCosts(), 1000),
        (EditCosts(), 3),
        (LOW_INSERT_COSTS, 4),
        (COST_CONFIGS[2], 7),
    ],
)
def test_report_matches_reference_search_for_any_chunk_size(spark, costs, piece_rows):
    rows = [
        *make_random_rows(piece_rows, 60, 26),
        (99, 0, "user", f"{LONG_TEXT}."),
        (99, 1, "user", f"{LONG_TEXT}!"),
    ]
    report_df = build_repair_report(
        repair_conversations(
            conversations(spark, rows), costs=costs, piece_rows=piece_rows
        )
    )
    assert sorted(to_sorted_tuples(report_df), key=str) == sorted(
        compute_expected_report(rows, costs), key=str
    )


def test_skewed_conversation_with_many_duplicates_is_repaired_in_bounded_chunks(spark):
    turn = F.expr("if(id < 3000, id, 3000)")
    role = F.when(turn % 2 == 0, "user").otherwise("assistant")
    turns_df = spark.range(0, 9000, 1, 4).select(
        F.lit("hot"), turn, role, F.format_string("Line %d.", turn)
    )
    repairs_df = repair_conversations(
        turns_df.toDF("chat", "n", "who", "said"),
        "chat",
        "n",
        "who",
        "said",
        piece_rows=500,
    )
    chunks = to_sorted_tuples(repairs_df.select("piece", "edits"))
    assert (
        len(chunks) == 18
        and "".join(edits for _, edits in chunks) == "K" * 3000 + "D" * 6000
    )


def test_handles_empty_input_and_rejects_zero_insert_cost(spark):
    assert (
        build_repair_report(repair_conversations(conversations(spark, []))).collect()
        == []
    )
    with pytest.raises(ValueError, match="insertion"):
        repair_conversations(conversations(spark, []), costs=EditCosts(insert=0))


def test_jobs_repair_shared_conversations(spark):
    rows = to_sorted_tuples(
        load_shared_table("conversations").select(["conv_id", "turn", "role", "text"])
    )
    assert to_sorted_tuples(
        jobs.conversation_faults(spark, get_shared_data_dir("sf0.01"))
    ) == sorted(compute_expected_report(rows))
    repairs = jobs.repaired_conversations(
        spark, get_shared_data_dir("sf0.01")
    ).collect()
    assert all(
        VALID_ROLE_PATTERN.fullmatch("".join(turn.role[0] for turn in row.repaired))
        for row in repairs
    )
