"""Repair conversation structure with a minimum-cost sequence of deletions, role changes and insertions.

A short conversation is shuffled once and solved as a single segment. A long one is split into segments, each
solved for every pair of entry and exit states. The results form a coarser graph of the same kind, which is
reduced recursively until one segment remains, so the repair is exact and no task holds more than one segment.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seedline.functions.text import quoted
from seedline.llm.arrays import limit_arrow_batch_size
from seedline.llm.corpus import WHITESPACE, text_or_empty
from seedline.llm.edit_lattice import (
    BLANK,
    DELETE,
    DUPLICATE,
    FIRST_LABEL,
    INSERT,
    KEEP,
    NOBODY,
    SOUND,
    TRUNCATED,
    USER,
    EditCosts,
    merge_shortest_paths,
    make_shortest_paths_udf,
)
from seedline.llm.skew import lookup_with_minimal_shuffle, salted_lookup
from seedline.operators.ranking import with_running_totals
from seedline.session import scratch_table, task_count

# Maximum number of conversation rows, or segment summaries, that a task processes at a time.
ROWS_PER_SEGMENT = 1000

# Allowed pairs of consecutive role initials.
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_SORT_COLUMNS = ("turn", "role", "text")
_REPORT_SCHEMA = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)


def _pack_segments(indexed_df: DataFrame, piece_rows: int) -> DataFrame:
    """Group rows into segments. Requires the ``position``, ``first_seen`` and conversation ``size`` columns."""
    last_char = F.right(F.btrim("text", F.lit(WHITESPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", BLANK)
        .when(F.col("first_seen") < F.col("position"), DUPLICATE)
        .when(~last_char.isin(*".!?"), TRUNCATED)
        .otherwise(SOUND)
    )
    segments_df = indexed_df.groupBy(
        "key", F.expr(f"(position - 1) div {piece_rows} AS piece")
    ).agg(
        F.sort_array(
            F.collect_list(F.struct("position", *_SORT_COLUMNS, fault.alias("fault")))
        ).alias("rows"),
        F.expr("bool_or(position = size) AS closes"),
    )
    return segments_df.selectExpr(
        "*",
        "concat_ws('', transform(rows.role, role -> rpad(role, 1))) AS initials",
        "concat_ws('', rows.fault) AS faults",
    )


def _index_short_conversations(turns_df: DataFrame) -> DataFrame:
    conv_window = Window.partitionBy("key")
    indexed_df = turns_df.withColumn(
        "position",
        F.row_number().over(conv_window.orderBy(*_SORT_COLUMNS)).cast("bigint"),
    )
    indexed_df = indexed_df.withColumn("size", F.count("*").over(conv_window))
    return indexed_df.withColumn(
        "first_seen", F.min("position").over(Window.partitionBy("key", "role", "text"))
    )


def _index_long_conversations(turns_df: DataFrame) -> DataFrame:
    """Number rows by range partition. A unique tiebreaker lets identical rows spread across partitions too."""
    with_serial_df = turns_df.withColumn("serial", F.monotonically_increasing_id())
    indexed_df = with_running_totals(
        with_serial_df, ["key"], [*_SORT_COLUMNS, "serial"], {"position": F.lit(1)}
    )
    indexed_df = scratch_table(indexed_df.withColumn("digest", F.sha2("text", 256)))
    join_keys = ["key", "role", "digest"]
    return salted_lookup(
        indexed_df,
        indexed_df.groupBy(*join_keys).agg(F.min("position").alias("first_seen")),
        join_keys,
    )


def _select_optimal_arcs(
    segments_df: DataFrame, max_segments: int, fan_in: int
) -> DataFrame:
    """Add ``arc``: the element of each segment's ``arcs`` that lies on its conversation's shortest path."""
    if max_segments == 1:
        return segments_df.withColumn(
            "arc", F.filter("arcs", lambda arc: arc.source == NOBODY)[0]
        )
    segments_df = scratch_table(segments_df)
    layer = F.expr(
        "struct(piece, transform(arcs, arc -> struct(arc.source, arc.target, arc.cost)) AS arcs)"
    )
    layers_df = segments_df.select(
        "key", layer.alias("layer"), F.expr(f"piece div {fan_in} AS piece")
    )
    coarse_df = layers_df.groupBy("key", "piece").agg(
        F.sort_array(F.collect_list("layer")).alias("layers")
    )
    coarse_df = coarse_df.select(
        "key", "piece", merge_shortest_paths(F.col("layers.arcs")).alias("arcs")
    )
    arc_indices_df = (
        _select_optimal_arcs(coarse_df, math.ceil(max_segments / fan_in), fan_in)
        .selectExpr(
            "key", "piece", "posexplode(split(arc.label, '')) AS (place, label)"
        )
        .selectExpr(
            "key",
            f"piece * {fan_in} + place AS piece",
            f"ascii(label) - {FIRST_LABEL} AS pick",
        )
    )
    return segments_df.join(scratch_table(arc_indices_df), ["key", "piece"]).withColumn(
        "arc", F.expr("arcs[pick]")
    )


def _apply_edits(segments_df: DataFrame, in_pieces: bool) -> DataFrame:
    """Apply the edits in each segment's ``arc``. Roles alternate, so a turn's position determines its role."""
    # Each step pairs an edit that emits a turn with the number of input rows consumed before it.
    steps_sql = f"""filter(
        transform(split(arc.label, ''), (edit, place) -> struct(
            edit, length(replace(left(arc.label, place), '{INSERT}')) AS row)),
        step -> step.edit != '{DELETE}')"""
    starts_with_system_sql = f"arc.source = {NOBODY} AND steps[0].edit = '{KEEP}' AND rows[steps[0].row].role LIKE 's%'"
    role_sql = f"if((place % 2 = 0) = (arc.source = {USER} OR {starts_with_system_sql}), 'assistant', 'user')"
    repaired_sql = f"""transform(steps, (step, place) -> struct(
        if(step.edit = '{KEEP}', rows[step.row].role, {role_sql}) AS role,
        if(step.edit = '{INSERT}', '', rows[step.row].text) AS text))"""
    return segments_df.withColumn("steps", F.expr(steps_sql)).selectExpr(
        *(
            "key.conv_id",
            "piece",
            f"{in_pieces} AS in_pieces",
            "rows.turn AS turns",
            "initials",
            "faults",
        ),
        *("arc.label AS edits", "arc.cost", f"{repaired_sql} AS repaired"),
    )


def repair_conversations(
    conversations_df: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    costs: EditCosts = EditCosts(),
    piece_rows: int = ROWS_PER_SEGMENT,
) -> DataFrame:
    """Return the ``repaired`` turns, applied ``edits`` and their ``cost`` per ``conv_id`` and segment (``piece``).

    ``turns``, role ``initials`` and ``faults`` describe the input rows. A row's fault is the first match of: blank
    (only whitespace), duplicate (role and text seen earlier) and truncated (not ending in '.', '!' or '?').
    Blank and duplicate rows are always deleted. Cost ties are broken by the sort order of the edits.
    A conversation with more than ``piece_rows`` rows is split into segments and flagged ``in_pieces``;
    concatenating them gives the same repair as solving it unsplit.

    Rows are ordered by turn (nulls first), then role and text, so a repeated row counts as a duplicate. A null
    role or text is treated as empty, an empty role's initial is a space, and texts are never truncated. Rows with
    a null id form one conversation. Empty input gives empty output, and other columns are ignored.
    """
    if piece_rows < 2:
        raise ValueError("A piece must hold at least two rows.")
    spark = conversations_df.sparkSession
    limit_arrow_batch_size(spark)
    turns_df = conversations_df.select(
        F.struct(F.col(quoted(id_col)).alias("conv_id")).alias("key"),
        F.col(quoted(turn_col)).cast("bigint").alias("turn"),
        text_or_empty(role_col).alias("role"),
        text_or_empty(text_col).alias("text"),
    )
    arcs = make_shortest_paths_udf(costs)("initials", "faults", "closes")
    long_keys_df = scratch_table(
        turns_df.groupBy("key")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > piece_rows)
    )
    max_long_size = long_keys_df.agg(F.max("size")).first()[0]

    short_df = _pack_segments(
        _index_short_conversations(
            lookup_with_minimal_shuffle(turns_df, long_keys_df, "key", "left_anti")
            if max_long_size
            else turns_df
        ),
        piece_rows,
    )
    repaired_df = _apply_edits(
        _select_optimal_arcs(short_df.withColumn("arcs", arcs), 1, piece_rows),
        in_pieces=False,
    )
    if not max_long_size:
        return repaired_df
    segments_df = _pack_segments(
        _index_long_conversations(
            lookup_with_minimal_shuffle(turns_df, long_keys_df, "key", "inner")
        ),
        piece_rows,
    )
    segments_df = segments_df.repartition(task_count(spark), "key", "piece").withColumn(
        "arcs", arcs
    )
    return repaired_df.union(
        _apply_edits(
            _select_optimal_arcs(
                segments_df, math.ceil(max_long_size / piece_rows), piece_rows
            ),
            in_pieces=True,
        )
    )


def _compute_report_stats(segments: Iterable[dict]) -> tuple:
    """Compute the ``_REPORT_SCHEMA`` fields for one conversation from its ordered segments."""
    totals = Counter()
    edits = []
    digest = hashlib.sha256()
    turns, initials, separator = [], "", ""
    for segment in segments:
        turns = turns[-1:] + [turn for turn in segment["turns"] if turn is not None]
        initials = initials[-1:] + segment["initials"]
        totals.update(segment["faults"], cost=segment["cost"])
        totals["gaps"] += sum(max(curr - prev - 1, 0) for prev, curr in pairwise(turns))
        totals["illegal"] += sum(
            prev + curr not in VALID_ROLE_TRANSITIONS
            for prev, curr in pairwise(initials)
        )
        edits.append(segment["edits"])
        if segment["lines"]:
            digest.update((separator + segment["lines"]).encode())
            separator = "\n"
    counts = [
        totals[name]
        for name in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
    ]
    return *counts, "".join(edits), digest.hexdigest()


def _lines(turns_col: str) -> Column:
    return F.concat_ws(
        "\n",
        F.transform(turns_col, lambda turn: F.concat_ws(":", turn.role, turn.text)),
    )


def build_repair_report(repairs_df: DataFrame) -> DataFrame:
    """Summarize the faults, repair cost and result of each conversation in the output of ``repair_conversations``.

    ``gaps`` counts missing turn numbers between the first and the last, and ``illegal`` counts invalid role
    transitions. ``audit`` concatenates the edits, and ``repaired_sha256`` hashes one 'role:text' line per turn.
    Hashing is order-dependent, so a long conversation is streamed through a single task, segment by segment.
    """
    schema = StructType(
        [repairs_df.schema["conv_id"], *StructType.fromDDL(_REPORT_SCHEMA)]
    )
    report_type = pa.struct(to_arrow_schema(schema))

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segments = (segment for batch in batches for segment in batch.to_pylist())
        rows = (
            (conv_id, *_compute_report_stats(group))
            for conv_id, group in groupby(segments, itemgetter("conv_id"))
        )
        for chunk in batched(rows, 1000):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, report_type))

    segments_df = repairs_df.withColumn("lines", _lines("repaired")).drop("repaired")
    sorted_long_df = (
        segments_df.where("in_pieces")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece")
    )
    return (
        segments_df.where("NOT in_pieces")
        .mapInArrow(summarize_batches, schema)
        .union(sorted_long_df.mapInArrow(summarize_batches, schema))
    )
