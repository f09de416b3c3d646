"""Settle a stream of picks against a stream of results, evicting picks from state as they settle.

A stream-stream join would retain every pick indefinitely, as neither side has a watermark. Instead, each state
key covers a block of consecutive game ids. It stores one byte per game for the winning seed, plus counts of
pending picks, which are evicted when their game arrives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from seedline.functions.seeds import is_bracket_seed
from seedline.operators.joins import stack

# Each block covers 1,024 game ids.
_BLOCK_BITS = 10

_STATE_KEY_COLUMNS = ["block", "salt"]

# An event is a count of identical picks, or a game result if ``picks`` is 0. Nulls are avoided to keep integers exact.
_EVENT_COLUMNS = ["place", "seed", "forecaster_id", "anonymous", "picks"]

_STATE_SCHEMA = "winners binary, waiting binary"
_OUTPUT_SCHEMA = (
    "forecaster_id bigint, anonymous bigint, settled bigint, correct bigint"
)

# Sentinel for a game without a valid winning seed. Its picks can never settle, so they are not buffered.
_UNDECIDED = -1


def _build_salted_events(
    picks: DataFrame, games: DataFrame, num_salts: int
) -> DataFrame:
    """Salt and pre-aggregate the picks, then union them with the results, replicated to every salt."""
    block_exprs = [
        f"shiftright(history_id, {_BLOCK_BITS}) AS block",
        f"pmod(history_id, {1 << _BLOCK_BITS}) AS place",
    ]
    picks = picks.dropna(subset="history_id").selectExpr(
        *block_exprs,
        f"int(pmod(xxhash64(forecaster_id), {num_salts})) AS salt",
        "picked_seed AS seed",
        "forecaster_id",
        "int(forecaster_id IS NULL) AS anonymous",
        "1L AS picks",
    )
    columns = picks.columns

    def pre_aggregate_picks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                pa.table(batch).group_by(columns[:-1]).aggregate([("picks", "sum")])
            )
            yield from counts.select([*columns[:-1], "picks_sum"]).rename_columns(
                columns
            ).to_batches()

    results = games.dropna(subset="history_id").withColumn(
        "decided", is_bracket_seed("winning_seed")
    )
    results = results.selectExpr(
        *block_exprs,
        f"explode(sequence(0, {num_salts - 1})) AS salt",
        f"if(decided, winning_seed, {_UNDECIDED}) AS seed",
    )
    return stack([picks.mapInArrow(pre_aggregate_picks, picks.schema), results]).fillna(
        0
    )


def settle_picks(picks: DataFrame, games: DataFrame, num_salts: int) -> DataFrame:
    """Return a stream of incremental ``settled`` and ``correct`` pick counts by ``forecaster_id``.

    Each pick is settled once, in the first micro-batch by which both it and its game have arrived. A pick without
    a game id, or whose game has no winning seed from 1 to 16, is never settled and is not retained in state.
    """

    def settle_block(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        winners_bytes, pending_bytes = (
            state.get if state.exists else (bytes(1 << _BLOCK_BITS), b"")
        )
        winners = np.frombuffer(winners_bytes, np.int8).copy()
        pending = np.frombuffer(pending_bytes, "<i8").reshape(-1, len(_EVENT_COLUMNS))
        for batch in batches:
            events = np.vstack(
                [pending, np.column_stack([batch[name] for name in _EVENT_COLUMNS])]
            )
            offset, seed, forecaster_id, anonymous, pick_count = events.T
            is_new_result = (pick_count == 0) & (winners[offset] == 0)
            winners[offset[is_new_result]] = seed[is_new_result]
            can_settle = (pick_count > 0) & (winners[offset] > 0)
            if can_settle.any():
                scores = np.column_stack(
                    [
                        forecaster_id,
                        anonymous,
                        pick_count,
                        pick_count * (seed == winners[offset]),
                    ]
                )
                yield pd.DataFrame(
                    scores[can_settle],
                    columns=["forecaster_id", "anonymous", "settled", "correct"],
                )
            unmatched = events[winners[offset] == 0]
            unique_picks, inverse = np.unique(
                unmatched[:, :-1], axis=0, return_inverse=True
            )
            pending = np.column_stack(
                [unique_picks, np.bincount(inverse, unmatched[:, -1]).astype(np.int64)]
            )
        state.update((winners.tobytes(), pending.astype("<i8").tobytes()))

    by_block = _build_salted_events(picks, games, num_salts).groupBy(
        *_STATE_KEY_COLUMNS
    )
    settled = by_block.applyInPandasWithState(
        settle_block,
        _OUTPUT_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return settled.selectExpr(
        "if(anonymous = 0, forecaster_id, NULL) AS forecaster_id", "settled", "correct"
    )
