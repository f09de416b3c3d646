"""NumPy and Arrow helpers for processing batches of text on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Approximate amount of text a task processes at a time. A longer text is still processed whole.
CHUNK_BYTES = 1 << 19

# Target size of the Arrow batches sent to Python. Spark's default is 64 MB, and several copies are held in memory.
BATCH_BYTES = 2 << 20
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Per-row overhead added to the text size, which also caps the number of rows in a chunk.
ROW_BYTES = 1 << 10

# SplitMix64 constants: the increment and the two finalizer multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values, so that any bit range is a well-distributed hash."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.cumulative_sum(counts, dtype=np.int64, include_initial=True)


def expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - counts_to_offsets(counts)[run_indices],
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_string_buffers(
    texts: pa.StringArray | pa.BinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``texts``, and their offsets. The input must have no nulls."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_chunk_slices(
    sizes: np.ndarray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive rows whose ``sizes`` add up to about ``chunk_bytes``."""
    chunk_ids = (
        counts_to_offsets(sizes.astype(np.int64) + ROW_BYTES)[:-1] // chunk_bytes
    )
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def _iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.StringArray]]:
    for row_slice in iter_chunk_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes
    ):
        yield row_slice, texts[row_slice].cast(pa.string()).fill_null("")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``BATCH_BYTES``, unless a limit is already configured."""
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def _release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks, and Arrow's and NumPy's allocators retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    kernel: Callable[..., Sequence[pa.Array]],
    result_schema: str | StructType,
    chunk_bytes: int = CHUNK_BYTES,
    beside: Sequence[str] = (),
) -> DataFrame:
    """Replace the ``text`` column with the ``result_schema`` columns, computed by ``kernel`` one chunk at a time.

    The kernel receives the texts, with nulls as empty strings, followed by the columns named in ``beside``,
    which are also dropped from the output. Results are streamed out chunk by chunk, so they may be large.
    """
    passthrough_schema = df.drop("text", *beside).schema
    result_struct = (
        StructType.fromDDL(result_schema)
        if isinstance(result_schema, str)
        else result_schema
    )
    output_cols = passthrough_schema.names + result_struct.names

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in _iter_text_chunks(batch["text"], chunk_bytes):
                results = kernel(texts, *(batch[name][row_slice] for name in beside))
                yield pa.record_batch(
                    [
                        *batch[row_slice].drop_columns(["text", *beside]).columns,
                        *results,
                    ],
                    output_cols,
                )
        _release_memory()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(
        apply_kernel, StructType(passthrough_schema.fields + result_struct.fields)
    )


def make_text_udf(
    kernel: Callable[[pa.StringArray], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a kernel that returns one small value per text. Nulls are passed as empty strings."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(chunk) for _, chunk in _iter_text_chunks(texts)]
        )

    return F.arrow_udf(apply, return_type)
