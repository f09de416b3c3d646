"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each window of words is fingerprinted by the minimum hash of its n-grams. Identical windows select the same
n-gram, so joining documents and benchmark items on fingerprints finds every shared window. Each fingerprint
carries its surrounding words; a hit is expanded to the full windows in that context, and counts only if an
item has the same window. Hashes only generate candidates: matches are verified on the words themselves.

Documents are joined to distinct fingerprints and windows rather than to items, so a passage shared by many items
is joined once. Item ids are resolved last, once for all documents that match the same item sets.

The benchmark may be arbitrarily large. Only a fixed-size bitmap is broadcast, which filters out nearly all
fingerprints of clean text before the join.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedline.llm.arrays import to_list_array, map_texts, counts_to_offsets
from seedline.llm.corpus import filter_by_keep_flags, select_keyed_texts, select_texts
from seedline.llm.skew import salted_lookup
from seedline.llm.words import Words
from seedline.session import scratch_table

WINDOW_SIZE = 10
NGRAM_SIZE = 7

# The bitmap takes 8 MB. With a million benchmark fingerprints, its false positive rate is 1.5%.
BITMAP_BITS = 1 << 26

_FINGERPRINTS_SCHEMA = (
    "n_words bigint, "
    "prints array<struct<fingerprint: bigint, width: bigint, position: bigint, context: array<string>>>"
)


def winnow(
    ngram_hashes: np.ndarray, window_starts: np.ndarray, ngrams_per_window: int
) -> np.ndarray:
    """Return the distinct indices of each window's minimum n-gram hash, taking the rightmost on ties."""
    padded = np.pad(ngram_hashes, (0, ngrams_per_window))
    min_hashes = ngram_hashes.copy()
    min_offsets = np.zeros(len(ngram_hashes), np.int32)
    for offset in range(1, ngrams_per_window):
        shifted = padded[offset : offset + len(ngram_hashes)]
        np.maximum(
            min_offsets, (shifted <= min_hashes) * np.int32(offset), out=min_offsets
        )
        np.minimum(min_hashes, shifted, out=min_hashes)
    indices = window_starts + min_offsets[window_starts]
    return indices[np.diff(indices, prepend=-1) != 0]


def _build_fingerprint_arrays(
    words: Words,
    selections: Sequence[tuple[int, np.ndarray, np.ndarray]],
    window: int,
    gram: int,
) -> list:
    """Build each text's word count and fingerprints from ``selections`` of (window width, word indices, hashes)."""
    widths = np.concatenate(
        [np.full(len(indices), width) for width, indices, _ in selections]
    )
    indices, hashes = (
        np.concatenate([selection[field] for selection in selections])
        for field in (1, 2)
    )
    order = np.argsort(indices, kind="stable")
    widths, indices, hashes = widths[order], indices[order], hashes[order]
    # Limit the context to words of the same text that can fall in a window containing the n-gram.
    left_extent = np.minimum(words.position[indices], np.maximum(widths - gram, 0))
    offsets = np.arange(gram - window, window)
    right_extent = np.minimum(words.remaining[indices], widths)
    out_of_bounds = (offsets < -left_extent[:, None]) | (
        offsets >= right_extent[:, None]
    )
    context_words = words.spell(
        (indices[:, None] + offsets).ravel(), out_of_bounds.ravel()
    )
    contexts = to_list_array(np.arange(len(indices) + 1) * len(offsets), context_words)
    fingerprints = pa.StructArray.from_arrays(
        [hashes.view(np.int64), widths, words.position[indices], contexts],
        ["fingerprint", "width", "position", "context"],
    )
    counts_per_text = np.bincount(words.text[indices], minlength=len(words.counts))
    return [
        pa.array(words.counts),
        to_list_array(counts_to_offsets(counts_per_text), fingerprints),
    ]


def _fingerprint_items(items_df: DataFrame, window: int, gram: int) -> DataFrame:
    """Fingerprint the benchmark items. An item shorter than ``window`` is a single window of its own length."""

    def fingerprint_chunk(texts: pa.StringArray) -> list[pa.Array]:
        words, selections = Words(texts), []
        item_widths = np.minimum(words.counts, window)[words.text]
        for width in {window, *np.unique(item_widths).tolist()}:
            ngram_hashes = words.grams(min(gram, width))
            is_start = (item_widths == width) & (words.remaining >= width)
            indices = winnow(
                ngram_hashes, np.flatnonzero(is_start), max(width - gram, 0) + 1
            )
            selections.append((width, indices, ngram_hashes[indices]))
        return _build_fingerprint_arrays(words, selections, window, gram)

    fingerprints_df = map_texts(
        items_df, fingerprint_chunk, _FINGERPRINTS_SCHEMA
    ).select(F.col("doc_id").alias("item_id"), F.inline("prints"))
    return scratch_table(fingerprints_df.drop("position").distinct())


def _broadcast_fingerprint_bitmap(item_fingerprints_df: DataFrame) -> Broadcast:
    bit_index_sql = f"pmod(fingerprint, {BITMAP_BITS})"
    grouped_by_cell = item_fingerprints_df.groupBy(
        F.expr(f"{bit_index_sql} div 64 AS cell")
    )
    nonzero_cells = grouped_by_cell.agg(
        F.expr(f"bit_or(shiftleft(1L, int({bit_index_sql} % 64))) AS bits")
    ).toArrow()
    bitmap = np.zeros(BITMAP_BITS // 64, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return item_fingerprints_df.sparkSession.sparkContext.broadcast(
        bitmap.view(np.uint64)
    )


def _fingerprint_documents(
    texts_df: DataFrame, item_fingerprints_df: DataFrame, window: int, gram: int
) -> DataFrame:
    """Fingerprint each document at every item window width, keeping the fingerprints that pass the bitmap filter."""
    widths = {
        window,
        *(
            row.width
            for row in item_fingerprints_df.select("width").distinct().collect()
        ),
    }
    bitmap = _broadcast_fingerprint_bitmap(item_fingerprints_df)

    def fingerprint_chunk(texts: pa.StringArray) -> list[pa.Array]:
        words, selections = Words(texts), []
        hashes_by_size = {
            size: words.grams(size) for size in {min(gram, width) for width in widths}
        }
        for width in widths:
            ngram_hashes = hashes_by_size[min(gram, width)]
            indices = winnow(
                ngram_hashes,
                np.flatnonzero(words.remaining >= width),
                max(width - gram, 0) + 1,
            )
            bit_indices = ngram_hashes[indices] & (BITMAP_BITS - 1)
            indices = indices[
                (bitmap.value[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
            ]
            selections.append((width, indices, ngram_hashes[indices]))
        return _build_fingerprint_arrays(words, selections, window, gram)

    return scratch_table(map_texts(texts_df, fingerprint_chunk, _FINGERPRINTS_SCHEMA))


def _expand_to_windows(fingerprints_df: DataFrame, window: int, gram: int) -> DataFrame:
    """Explode each fingerprint into the ``words`` of every full window around it, with its offset in ``before``."""
    start_sql = f"{window - gram} - before"
    exploded_df = fingerprints_df.withColumn(
        "before", F.expr(f"explode(sequence(0, int(greatest(width - {gram}, 0))))")
    )
    full_windows_df = exploded_df.filter(
        f"context[{start_sql}] IS NOT NULL AND context[{start_sql} + int(width) - 1] IS NOT NULL"
    )
    return full_windows_df.withColumn(
        "words", F.expr(f"array_join(slice(context, {start_sql} + 1, int(width)), ' ')")
    ).drop("context")


def _build_item_windows(
    item_fingerprints_df: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return the distinct item windows per fingerprint, with their ``item_ids`` and a hash of the ids, ``item_set``."""
    windows = _expand_to_windows(item_fingerprints_df, window, gram).groupBy(
        "fingerprint", "words"
    )
    windows = windows.agg(F.expr("sort_array(collect_set(item_id)) AS item_ids"))
    return scratch_table(
        windows.withColumn("item_set", F.expr("unhex(sha2(to_json(item_ids), 256))"))
    )


def _find_matching_spans(
    doc_fingerprints_df: DataFrame, item_windows_df: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return the word spans [``start``, ``end``) that match a window of the items in ``item_set``."""
    fingerprints_df = doc_fingerprints_df.select("row_key", F.inline("prints"))
    candidates_df = salted_lookup(
        fingerprints_df,
        item_windows_df.select("fingerprint").distinct(),
        ["fingerprint"],
        "left_semi",
    )
    matches_df = salted_lookup(
        _expand_to_windows(candidates_df, window, gram),
        item_windows_df.drop("item_ids"),
        ["fingerprint", "words"],
        "inner",
    )
    return matches_df.selectExpr(
        "row_key",
        "item_set",
        "position - before AS start",
        "position - before + width AS end",
    )


def _aggregate_overlaps(spans_df: DataFrame) -> DataFrame:
    """Aggregate matching spans per document into a covered word count, merged ``spans`` and ``item_sets``."""
    preceding_rows_sql = "PARTITION BY row_key ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    running_max_df = spans_df.distinct().withColumn(
        "reach", F.expr(f"max(end) OVER ({preceding_rows_sql})")
    )
    return running_max_df.groupBy("row_key").agg(
        F.expr("sum(greatest(end - greatest(start, reach), 0)) AS n_hit"),
        F.expr(
            """zip_with(sort_array(collect_list(if(start <= reach, NULL, start))),
                           array_append(sort_array(collect_list(if(start > reach, reach, NULL))), max(end)),
                           (head, tail) -> named_struct('start', head, 'end', tail)) AS spans"""
        ),
        F.expr("sort_array(collect_set(hex(item_set))) AS item_sets"),
    )


def _resolve_item_ids(overlaps_df: DataFrame, item_windows_df: DataFrame) -> DataFrame:
    """Replace the ``item_sets`` of the materialized overlaps with the sorted union of their ``item_ids``."""
    set_members_df = item_windows_df.selectExpr(
        "hex(item_set) AS item_set", "item_ids"
    ).distinct()
    matched_sets_df = scratch_table(
        overlaps_df.select("item_sets").distinct()
    ).withColumn("item_set", F.explode("item_sets"))
    items_df = salted_lookup(
        matched_sets_df, set_members_df, ["item_set"], "inner"
    ).selectExpr("item_sets", "explode(item_ids) AS id")
    item_ids_df = items_df.groupBy("item_sets").agg(
        F.expr("sort_array(collect_set(id)) AS item_ids")
    )
    return salted_lookup(overlaps_df, item_ids_df, ["item_sets"], "inner").drop(
        "item_sets"
    )


def benchmark_overlap(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_SIZE,
    gram: int = NGRAM_SIZE,
) -> DataFrame:
    """Compute the overlap of each row of ``docs_df`` with the items (``item_id``, ``text``) of ``benchmark_df``.

    Texts are tokenized by ``Words``. A window is ``window`` consecutive words of an item, or the whole of a
    shorter item. Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by a matching
    window), their ``spans`` as end-exclusive word positions, the sorted ``item_ids`` as strings, and
    ``row_key``. The n-gram size ``gram`` affects only performance: longer n-grams give more but rarer fingerprints.

    Texts are never truncated; null and empty ones have no words and match nothing. Every row, including
    duplicates and rows with a null id, gets the result for its own text. Items that share an id count as one, and
    a null item id becomes the empty string. An empty benchmark matches nothing. Other columns are ignored.
    """
    if window < 1 or gram < 1:
        raise ValueError("window and gram must be at least 1.")
    gram = min(gram, window)
    items_df = select_texts(benchmark_df, "item_id", "text").withColumn(
        "doc_id", F.expr("coalesce(string(doc_id), '')")
    )
    item_fingerprints_df = _fingerprint_items(items_df, window, gram)
    doc_fingerprints_df = _fingerprint_documents(
        select_keyed_texts(docs_df, id_col, text_col),
        item_fingerprints_df,
        window,
        gram,
    )
    item_windows_df = _build_item_windows(item_fingerprints_df, window, gram)
    overlaps_df = scratch_table(
        _aggregate_overlaps(
            _find_matching_spans(doc_fingerprints_df, item_windows_df, window, gram)
        )
    )
    resolved_df = scratch_table(_resolve_item_ids(overlaps_df, item_windows_df))
    return salted_lookup(
        doc_fingerprints_df.drop("prints"), resolved_df, ["row_key"]
    ).selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
        "row_key",
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_SIZE,
) -> DataFrame:
    """Drop the rows in which ``benchmark_overlap`` finds a match, preserving all columns."""
    contaminated_df = benchmark_overlap(
        docs_df, benchmark_df, id_col, text_col, window
    ).filter("n_hit > 0")
    return filter_by_keep_flags(
        docs_df,
        contaminated_df.select("row_key", F.lit(False).alias("kept")),
        id_col,
        text_col,
    )
