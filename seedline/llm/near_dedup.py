"""Near-duplicate clustering using LSH banding of DartMinHash signatures.

Distinct texts that match in a band share a bucket. Two texts in a bucket are joined by an edge if their
exact similarity meets the threshold, and a cluster is a connected component of the resulting graph.

Buckets are neither expanded into pairs nor capped. Each task processes one tile, which is a small bucket or
a random slice of a large one, and emits at most one edge per text. Each band slices a large group of
near-duplicates differently, which connects the slices into one cluster. Any text left outside the main cluster
of a sliced bucket either has too many unique shingles to be a near-duplicate, or is compared with every
slice in a second pass. As a result, no edge within a bucket that would merge two clusters is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedline.llm.arrays import map_texts
from seedline.llm.components import connected_components
from seedline.llm.corpus import (
    filter_by_keep_flags,
    select_keyed_texts,
    materialize_with_row_ids,
)
from seedline.llm.similarity import SimilarityConfig
from seedline.llm.skew import join_group_columns, lookup_with_minimal_shuffle
from seedline.operators.joins import lookup
from seedline.session import scratch_table

# Approximate number of texts per slice. A long text counts once per ``_BYTES_PER_TEXT`` bytes.
TEXTS_PER_SLICE = 256
_BYTES_PER_TEXT = 8192


def _build_distinct_text_nodes(rows: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct text, with a representative row key, its buckets, copy count and best row."""
    return rows.groupBy("digest").agg(
        F.expr("min(row_id) AS node"),
        F.expr("min(row_key) AS row_key"),
        F.expr("first(load) AS load"),
        F.expr("first(buckets) AS buckets"),
        F.expr("count(*) AS copies"),
        F.expr("max(struct(doc_id, digest, row_id)) AS best"),
    )


def _get_bucket_members(nodes: DataFrame, slice_texts: int) -> DataFrame:
    """Return the members of multi-node buckets, with the bucket's number of ``slices`` and each member's ``slice``."""
    members = nodes.select("node", "load", F.explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").agg(
        F.expr("count(*) AS size"),
        F.expr(f"least(ceil(sum(load) / {slice_texts}), count(*) div 2) AS slices"),
    )
    colliding_members = join_group_columns(
        members, bucket_sizes.filter("size > 1"), ["bucket"], "size", "node"
    )
    return scratch_table(
        colliding_members.withColumn(
            "slice", F.expr("pmod(xxhash64(node, bucket), slices)")
        ).drop("size")
    )


def _lookup_member_texts(
    members: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Look up the ``text`` of each distinct ``node`` in ``members``."""
    member_keys = lookup(
        nodes.select("row_key", "node"),
        members.select("node").distinct(),
        ["node"],
        "left_semi",
    )
    member_texts = lookup_with_minimal_shuffle(
        texts, scratch_table(member_keys), "row_key", "inner"
    )
    return scratch_table(member_texts.select("node", "text").dropDuplicates(["node"]))


def _merges(
    tile_members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the texts within each ``tile`` and return the ``root`` label for every label merged into another."""

    def find_edges(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        clusters = similarity.classes(tile["text"].cast(pa.string()).combine_chunks())
        # Edges point to the smallest label in each cluster, so a retried task emits identical edges.
        min_labels = labels.copy()
        np.minimum.at(min_labels, clusters, labels)
        src, dst = np.unique(
            np.stack([labels, min_labels[clusters]])[:, labels != min_labels[clusters]],
            axis=1,
        )
        return pa.table({"a": src, "b": dst})

    # Near-duplicates collide in many bands, so deduplicate identical tiles to process each only once.
    tiles = tile_members.groupBy("tile").agg(
        F.expr("sort_array(collect_set(struct(node, label))) AS seats")
    )
    tiles = tiles.filter("size(seats) > 1").select("seats").distinct()
    tile_texts = lookup(
        tiles.selectExpr("xxhash64(seats) AS tile", "inline(seats)"),
        candidates,
        ["node"],
        "inner",
    )
    return connected_components(
        tile_texts.groupBy("tile").applyInArrow(find_edges, "a bigint, b bigint")
    )


def _apply_label_merges(rows: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each merged cluster's ``label`` with its root label."""
    return (
        lookup(rows, merges, {"label": "node"})
        .withColumn("label", F.coalesce("root", "label"))
        .drop("root")
    )


def _find_unresolved_members(members: DataFrame, slice_texts: int) -> DataFrame:
    """Return the members of multi-cluster buckets, with the ``main`` cluster and the number of ``blocks`` for the rest."""
    cluster_stats = members.groupBy("bucket", "label").agg(
        F.expr("count(*) AS size"), F.expr("sum(load) AS load")
    )
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        F.expr("sum(size) AS size"),
        F.expr("max_by(label, struct(load, label)) AS main"),
        F.expr(f"ceil((sum(load) - max(load)) / {slice_texts}) AS blocks"),
    )
    return scratch_table(
        join_group_columns(
            members, bucket_stats.filter("blocks > 0"), ["bucket"], "size", "node"
        )
    )


def _find_isolated_members(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members with too many unique shingles to be near-duplicates of any other member."""
    texts = lookup(candidates, members.select("node").distinct(), ["node"], "left_semi")

    def compute_shingle_weights(chunk: pa.StringArray) -> list[pa.Array]:
        shingle_sets = similarity.shingles(chunk)
        return [*shingle_sets.to_lists(), pa.array(shingle_sets.totals())]

    shingle_sets = map_texts(
        texts,
        compute_shingle_weights,
        "shingle array<bigint>, weight array<double>, total double",
    )
    shingle_stats = shingle_sets.select(
        "node", "total", F.inline(F.arrays_zip("shingle", "weight"))
    ).groupBy("shingle")
    shingle_stats = shingle_stats.agg(
        F.count("*").alias("users"),
        *[F.min(name).alias(name) for name in ("node", "total", "weight")],
    )
    shared_weights = (
        shingle_stats.filter("users = 1")
        .groupBy("node", "total")
        .agg(F.expr("total - sum(weight) AS shared"))
    )
    is_isolated = ~similarity.reached(F.col("shared"), F.col("total") + F.col("shared"))
    return scratch_table(shared_weights.filter(is_isolated).select("node"))


def _build_second_pass_tiles(
    sliced_members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    slice_texts: int,
) -> DataFrame | None:
    """Pair each block of members outside a bucket's main cluster with each slice; return None if there are none."""
    if (
        sliced_members.isEmpty()
        or (members := _find_unresolved_members(sliced_members, slice_texts)).isEmpty()
    ):
        return None
    non_isolated = lookup(
        members.select(*sliced_members.columns),
        _find_isolated_members(members, candidates, similarity),
        ["node"],
        "left_anti",
    )
    if (members := _find_unresolved_members(non_isolated, slice_texts)).isEmpty():
        return None
    replicated_members = members.withColumn(
        "block", F.expr("explode(sequence(0, blocks - 1))")
    )
    non_main_members = members.filter("label != main").withColumn(
        "block", F.expr("pmod(xxhash64(bucket, node), blocks)")
    )
    tile_members = replicated_members.unionByName(
        non_main_members.withColumn("slice", F.expr("explode(sequence(0, slices - 1))"))
    )
    return tile_members.selectExpr(
        "struct(bucket, slice, block) AS tile", "node", "label"
    )


def _assign_cluster_labels(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig, slice_texts: int
) -> DataFrame:
    """Add the cluster ``label`` to each node."""
    members = _get_bucket_members(nodes, slice_texts).withColumn("label", F.col("node"))
    candidates = _lookup_member_texts(members, nodes, texts)
    merges = _merges(
        members.withColumn("tile", F.struct("bucket", "slice")), candidates, similarity
    )
    labelled = _apply_label_merges(nodes.withColumn("label", F.col("node")), merges)
    tile_members = _build_second_pass_tiles(
        _apply_label_merges(members.filter("slices > 1"), merges),
        candidates,
        similarity,
        slice_texts,
    )
    return (
        labelled
        if tile_members is None
        else _apply_label_merges(
            labelled, _merges(tile_members, candidates, similarity)
        )
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
    slice_texts: int = TEXTS_PER_SLICE,
) -> DataFrame:
    """Cluster near-duplicates and return each row's ``doc_id``, ``class_id``, ``class_size``, ``kept`` and ``row_key``.

    Exactly one row per cluster is kept: the one with the largest id, which becomes the ``class_id``. Null
    ids sort lowest. Texts are compared in full, regardless of length, ignoring case and punctuation. In
    scripts without spaces, such as Chinese, each character is a word. A text shorter than one shingle
    matches only texts with the same words, and a text without words matches only exact duplicates; null is
    treated as the empty string. Duplicate rows each count toward ``class_size``, and at most one is kept.
    Empty input gives empty output, and other columns are ignored. ``slice_texts`` controls the tile size and
    does not affect the result.
    """
    texts = select_keyed_texts(docs, id_col, text_col)
    hashed_texts = texts.selectExpr(
        "*",
        "unhex(sha2(text, 256)) AS digest",
        f"int(ceil(octet_length(text) / {_BYTES_PER_TEXT})) AS load",
    )
    rows = materialize_with_row_ids(
        map_texts(
            hashed_texts,
            lambda chunk: [similarity.buckets(chunk)],
            "buckets array<bigint>",
        )
    )
    nodes = _assign_cluster_labels(
        scratch_table(_build_distinct_text_nodes(rows)), texts, similarity, slice_texts
    )
    clusters = nodes.groupBy("label").agg(
        F.expr("max(best) AS keeper"),
        F.expr("sum(copies) AS class_size"),
        F.expr("count(*) AS texts"),
    )
    clusters_by_digest = join_group_columns(
        nodes.select("digest", "copies", "label"),
        clusters,
        ["label"],
        "texts",
        "digest",
    )
    return join_group_columns(
        rows, clusters_by_digest, ["digest"], "copies", "row_id"
    ).selectExpr(
        "doc_id",
        "keeper.doc_id AS class_id",
        "class_size",
        "row_id = keeper.row_id AS kept",
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return the rows that ``near_duplicates`` marks as kept, with all original columns."""
    return filter_by_keep_flags(
        docs, near_duplicates(docs, id_col, text_col, similarity), id_col, text_col
    )
