"""A chat template that prevents control token injection, with a loss mask over the assistant's messages.

A turn consists of ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. Roles and texts
are escaped by inserting a backslash into every ``<|``, including pairs already separated by backslashes,
so they cannot contain control tokens and the escaping is reversible.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"

# Longer conversations are split across rows so that no task has to hold a whole one in memory.
TURNS_PER_PART = 1000

_AUDIT_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def _escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(?=\\*\|)", r"<\\")


def _unescape(text: str) -> str:
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def _format_role_header(role: Column) -> Column:
    """Build a turn's header. A newline terminates the role, so newlines within it are percent-encoded."""
    encoded_role = F.regexp_replace(F.regexp_replace(role, "%", "%25"), "\n", "%0A")
    return F.concat(F.lit(TURN_START), _escape(encoded_role), F.lit("\n"))


def format_conversations(
    turns_df: DataFrame, key_cols: Sequence[str], turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return each conversation's ``formatted`` text and ``loss_spans``, with one row per ``part``.

    ``turns_df`` must have ``key_cols``, a zero-based ``turn`` index per key, ``role`` and ``text``. A null
    role or text is treated as empty. Conversations longer than ``turns_per_part`` are split into parts,
    numbered from 0, that concatenate to the full text. Each span gives the code point offsets (end
    exclusive) of an assistant message within its part, including empty messages.
    """
    key_cols = [*key_cols, "part"]
    rendered_df = (
        turns_df.withColumn("part", F.expr(f"turn div {turns_per_part}"))
        .select(
            *key_cols,
            "turn",
            (F.col("role") == TRAINED_ROLE).alias("trained"),
            _format_role_header(F.col("role")).alias("header"),
            _escape(F.col("text")).alias("body"),
        )
        .withColumn("piece", F.concat("header", "body", F.lit(TURN_END)))
    )
    running_window = (
        Window.partitionBy(*key_cols)
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets_df = rendered_df.withColumn(
        "end", F.sum(F.length("piece")).over(running_window) - len(TURN_END)
    )
    sorted_turns = F.expr(
        "sort_array(collect_list(struct(end, end - length(body) AS start, trained, piece))) AS turns"
    )
    return (
        offsets_df.groupBy(*key_cols)
        .agg(sorted_turns)
        .selectExpr(
            *key_cols,
            "concat_ws('', turns.piece) AS formatted",
            "transform(filter(turns, t -> t.trained), t -> named_struct('start', t.start, 'end', t.end)) AS loss_spans",
        )
    )


def _parse_conversation(
    formatted: str, loss_spans: Sequence
) -> tuple[list[tuple[str, str]], str]:
    raw_turns = (
        segment.removesuffix(TURN_END).partition("\n")
        for segment in formatted.split(TURN_START)[1:]
    )
    turns = [(unquote(_unescape(role)), _unescape(text)) for role, _, text in raw_turns]
    return turns, "".join(
        _unescape(formatted[span["start"] : span["end"]]) for span in loss_spans
    )


def parse_conversation(
    formatted: Column | str = "formatted", loss_spans: Column | str = "loss_spans"
) -> Column:
    """Parse a formatted conversation into its original ``turns`` (role, text) and the ``loss_text`` in its loss spans."""
    return_type = "turns array<struct<role: string, text: string>>, loss_text string"
    return F.udf(_parse_conversation, return_type, useArrow=True)(formatted, loss_spans)


def _compute_audit_stats(parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns, loss_text = _parse_conversation(part["formatted"], part["loss_spans"])
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(part["formatted"])
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def audit_round_trip(
    conversations_df: DataFrame, key_cols: Sequence[str], is_multipart: Column
) -> DataFrame:
    """Parse each formatted conversation and return its sizes and SHA-256 digests for comparison with the source.

    Hashing is order-dependent, so conversations matching ``is_multipart`` are repartitioned by key and
    streamed through a single task, one part at a time. The rest are processed without a shuffle.
    """
    schema = StructType(
        conversations_df.select(*key_cols).schema.fields
        + StructType.fromDDL(_AUDIT_SCHEMA).fields
    )
    arrow_row_type = pa.struct(to_arrow_schema(schema))

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        rows = (
            (*key, *_compute_audit_stats(group))
            for key, group in groupby(
                parts, lambda part: [part[name] for name in key_cols]
            )
        )
        for row_batch in batched(rows, 1000):
            yield pa.RecordBatch.from_struct_array(pa.array(row_batch, arrow_row_type))

    columns = [*key_cols, "formatted", "loss_spans"]
    multipart_df = (
        conversations_df.where(is_multipart)
        .repartition(*key_cols)
        .sortWithinPartitions(*key_cols, "part")
    )
    single_part_audit_df = (
        conversations_df.where(~is_multipart)
        .select(*columns)
        .mapInArrow(audit_partition, schema)
    )
    return single_part_audit_df.union(
        multipart_df.select(*columns).mapInArrow(audit_partition, schema)
    )
