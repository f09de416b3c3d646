"""Model the edits that make a conversation well formed as a layered graph with one layer per row.

A well-formed conversation is either empty, or an optional system turn followed by one or more user-assistant exchanges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from seedline.llm.auction import Arc, shortest_path_arcs

# Single-character row fault codes.
SOUND = "-"
BLANK = "b"
DUPLICATE = "d"
TRUNCATED = "t"

# Single-character edit operation codes.
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"

# States: the role of the last turn in the repaired conversation so far.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
_STATE_BY_ROLE_INITIAL = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_NEXT_SPEAKER = {NOBODY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

# In a coarsened graph, the arc at index n of a layer is labelled chr(FIRST_LABEL + n).
FIRST_LABEL = ord("A")

_ARC_TYPES = pa.int32(), pa.int32(), pa.int64(), pa.string(), pa.bool_()
_ARC_LIST_TYPE = pa.list_(pa.struct(zip(Arc._fields, _ARC_TYPES, strict=True)))


class EditCosts(NamedTuple):
    """Integer cost of each edit, plus the penalty for retaining a ``truncated`` row. Keeping a row is otherwise free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def _build_insertion_arcs(costs: EditCosts) -> list[Arc]:
    return [
        Arc(state, next_state, costs.insert, INSERT, advances=False)
        for state, next_state in _NEXT_SPEAKER.items()
    ]


def _build_row_layer(role_initial: str, fault: str, costs: EditCosts) -> list[Arc]:
    """Build the arcs for insertions before a row and for each valid edit of the row itself."""
    arcs = _build_insertion_arcs(costs)
    penalty = costs.truncated * (fault == TRUNCATED)
    row_state = _STATE_BY_ROLE_INITIAL.get(role_initial)
    for state, next_state in _NEXT_SPEAKER.items():
        arcs.append(Arc(state, state, costs.delete, DELETE))
        if fault not in (BLANK, DUPLICATE):
            arcs.append(Arc(state, next_state, costs.rerole + penalty, REROLE))
            if row_state == next_state or (state, row_state) == (NOBODY, SYSTEM):
                arcs.append(Arc(state, row_state, penalty, KEEP))
    return arcs


def build_lattice(
    initials: str, faults: str, is_last_segment: bool, costs: EditCosts
) -> list[list[Arc]]:
    """Build one layer per row from its role initial and fault code, plus a terminal layer if ``is_last_segment``."""
    layers = [
        _build_row_layer(initial, fault, costs)
        for initial, fault in zip(initials, faults, strict=True)
    ]
    terminal_layer = [
        *_build_insertion_arcs(costs),
        Arc(NOBODY, NOBODY, 0, ""),
        Arc(ASSISTANT, NOBODY, 0, ""),
    ]
    return [*layers, terminal_layer] if is_last_segment else layers


def make_shortest_paths_udf(costs: EditCosts) -> Callable[..., Column]:
    """Return a UDF mapping ``initials``, ``faults`` and ``is_last_segment`` to the lattice's ``shortest_path_arcs``."""
    if min(costs) < 0 or costs.insert < 1:
        raise ValueError(
            "No cost may be negative, and an insertion must cost at least 1."
        )

    @F.arrow_udf(from_arrow_type(_ARC_LIST_TYPE))
    def solve(
        initials: pa.Array, faults: pa.Array, is_last_segment: pa.Array
    ) -> pa.Array:
        # Most conversations share their role and fault pattern with many others, so solve each distinct pattern once.
        index_by_pattern: dict[tuple, int] = {}
        patterns = zip(
            initials.to_pylist(),
            faults.to_pylist(),
            is_last_segment.to_pylist(),
            strict=True,
        )
        indices = pa.array(
            [
                index_by_pattern.setdefault(pattern, len(index_by_pattern))
                for pattern in patterns
            ],
            pa.int32(),
        )
        return pa.array(
            [
                shortest_path_arcs(build_lattice(*pattern, costs))
                for pattern in index_by_pattern
            ],
            _ARC_LIST_TYPE,
        ).take(indices)

    return solve


def _build_coarse_layer(arcs: Sequence[dict]) -> list[Arc]:
    return [
        Arc(**arc, label=chr(FIRST_LABEL + index)) for index, arc in enumerate(arcs)
    ]


def merge_shortest_paths(layers: Column) -> Column:
    """Compute ``shortest_path_arcs`` across consecutive segments from the source, target and cost of their arcs."""

    @F.arrow_udf(from_arrow_type(_ARC_LIST_TYPE))
    def solve(graphs: pa.Array) -> pa.Array:
        return pa.array(
            [
                shortest_path_arcs(
                    [_build_coarse_layer(arcs) for arcs in graph.as_py()]
                )
                for graph in graphs
            ],
            _ARC_LIST_TYPE,
        )

    return solve(layers)
