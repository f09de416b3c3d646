"""Exact deduplication using a cuckoo-filter index of text digests.

The index only processes 64-bit digests. A document whose digest has no filter hit is unique, so its
text is never shuffled. Documents with a hit are grouped by digest and compared on their full text, so
neither a filter false positive nor a hash collision can cause a document to be dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedline.llm.corpus import (
    filter_by_keep_flags,
    select_keyed_texts,
    materialize_with_row_ids,
    text_or_empty,
)
from seedline.llm.digest_index import DigestIndex
from seedline.llm.skew import (
    join_group_columns,
    lookup_with_minimal_shuffle,
    salted_lookup,
)
from seedline.session import scratch_table

DigestFunction = Callable[[Column], Column]


def digests(
    docs: DataFrame, text_col: str = "text", digest: DigestFunction = F.xxhash64
) -> DataFrame:
    """Return each document's ``digest`` and ``text`` in the schema that ``DigestIndex`` expects."""
    return docs.select(
        digest(text_or_empty(text_col)).alias("digest"),
        text_or_empty(text_col).alias("text"),
    )


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: DigestFunction = F.xxhash64,
) -> DataFrame:
    """Group documents with identical text and flag the row to keep in each group.

    Returns ``doc_id``, the group's ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key``
    for each input row.

    Full texts are compared without normalization, and null is treated as an empty string. Exactly one row
    per group is kept: the one with the largest id, with null ids sorting lowest. Duplicate rows each count
    toward ``group_size``, but at most one is kept. Empty input returns no rows; other columns are ignored.
    """
    texts = select_keyed_texts(docs, id_col, text_col).withColumn(
        "digest", digest(F.col("text"))
    )
    hits = DigestIndex.empty(docs.sparkSession).insert(texts).hits()
    rows = materialize_with_row_ids(
        lookup_with_minimal_shuffle(
            texts, hits.withColumn("hit", F.lit(True)), "digest"
        ).selectExpr(
            "doc_id",
            "row_key",
            "digest",
            "sha2(text, 256) AS text_sha256",
            "if(hit, text, NULL) AS content",
        )
    )
    row_identity = F.struct("doc_id", "row_id")
    group_keys = ["digest", "content"]
    unique = rows.filter("content IS NULL").withColumns(
        {"keeper": row_identity, "group_size": F.lit(1).cast("long")}
    )
    candidates = rows.filter("content IS NOT NULL")
    groups = candidates.groupBy(*group_keys).agg(
        F.max(row_identity).alias("keeper"), F.count("*").alias("group_size")
    )
    verified = join_group_columns(
        candidates, groups, group_keys, "group_size", "row_id"
    )
    return unique.unionByName(verified).selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "row_id = keeper.row_id AS kept",
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows that ``exact_duplicates`` flags as kept, preserving all input columns."""
    return filter_by_keep_flags(
        docs, exact_duplicates(docs, id_col, text_col), id_col, text_col
    )


def drop_indexed_duplicates(
    docs: DataFrame,
    corpus: DataFrame,
    index: DigestIndex,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: DigestFunction = F.xxhash64,
) -> DataFrame:
    """Return the rows of ``docs`` whose text is not already in ``corpus``.

    ``index`` must hold the corpus digests as live entries. It is probed for candidate digests, and only
    corpus texts with those digests are compared. Null is treated as an empty string. Duplicates within
    ``docs`` are not removed; use ``drop_exact_duplicates`` for those.
    """
    new_texts = select_keyed_texts(docs, id_col, text_col).withColumn(
        "digest", digest(F.col("text"))
    )
    hits = scratch_table(index.probe(new_texts))
    existing = lookup_with_minimal_shuffle(
        digests(corpus, text_col, digest), hits, "digest", "left_semi"
    ).distinct()
    candidates = scratch_table(
        lookup_with_minimal_shuffle(new_texts, hits, "digest", "left_semi")
    )
    duplicates = salted_lookup(candidates, existing, ["digest", "text"], "left_semi")
    return filter_by_keep_flags(
        docs, duplicates.select("row_key", F.lit(False).alias("kept")), id_col, text_col
    )
