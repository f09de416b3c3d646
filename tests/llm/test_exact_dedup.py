"""Tests for the cuckoo filter, the digest index built on it, and exact deduplication."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from seedline.llm import jobs, jobs_sql
from seedline.llm.cuckoo import CuckooFilter, DigestShard
from seedline.llm.digest_index import DigestIndex
from seedline.llm.exact_dedup import (
    digests,
    drop_exact_duplicates,
    drop_indexed_duplicates,
    exact_duplicates,
)
from tests.helpers import assert_same_rows, get_shared_data_dir, to_sorted_tuples
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    run_sql,
    load_shared_table,
)

ROWS = [
    (1, "same"),
    (3, "same"),
    (None, "same"),
    (2, "Same"),
    (4, "same "),
    (5, LONG_TEXT[:-1] + "!"),
    *EDGE_CASE_ROWS,
]
HOT_ROWS = [
    (1000 + n, "a third of everything" if n % 3 == 0 else f"text {n}")
    for n in range(7500)
]


def make_random_digests(seed, count):
    return np.random.default_rng(seed).integers(-(2**63), 2**63, count)


def test_filter_has_no_false_negatives_and_few_false_positives():
    inserted_digests = make_random_digests(0, 30_000)
    cuckoo = CuckooFilter.holding(inserted_digests)
    assert cuckoo.slots.size == 32_768 and cuckoo.contains(inserted_digests).all()
    assert cuckoo.contains(make_random_digests(1, 100_000)).mean() < 3e-4
    cuckoo.remove(inserted_digests[:20_000])
    assert (
        np.count_nonzero(cuckoo.slots) == 10_000
        and cuckoo.contains(inserted_digests[20_000:]).all()
    )


def test_shard_resizes_on_overflow_and_matches_reference_counts():
    rng = np.random.default_rng(0)
    pool = make_random_digests(2, 40_000)
    shard = DigestShard(pool[:0], pool[:0])
    expected = Counter()
    for step in range(9):
        batch = rng.choice(pool, 12_000, replace=False)
        counts = rng.integers(1, 3, 12_000)
        delta = Counter(dict(zip(batch.tolist(), counts.tolist(), strict=True)))
        if step % 3 == 2:
            shard.delete(batch, counts)
            expected -= delta
        else:
            assert shard.insert(batch, counts)[np.isin(batch, list(expected))].all()
            expected += delta
        assert (
            dict(zip(shard.digests.tolist(), shard.copies.tolist(), strict=True))
            == expected
        )
        assert (
            np.count_nonzero(shard.cuckoo.slots) == len(expected)
            and shard.cuckoo.contains(shard.digests).all()
        )


def test_index_preserves_digests_across_reload_resharding_and_deletion(spark, tmp_path):
    def make_digest_range(start, end):
        return spark.range(start, end, numPartitions=2).toDF("digest")

    initial_index = DigestIndex.empty(spark, digests_per_shard=5).insert(
        make_digest_range(0, 100)
    )
    initial_index.save(tmp_path)
    after_insert = DigestIndex.load(spark, tmp_path).insert(make_digest_range(90, 500))
    assert after_insert.shard_count > initial_index.shard_count
    assert to_sorted_tuples(after_insert.hits()) == [
        (digest,) for digest in range(90, 100)
    ]
    after_delete = after_insert.delete(make_digest_range(-5, 95))
    assert to_sorted_tuples(after_delete.live()) == [
        (digest, 2 if 95 <= digest < 100 else 1) for digest in range(90, 500)
    ]
    assert to_sorted_tuples(after_delete.probe(make_digest_range(80, 93))) == [
        (90,),
        (91,),
        (92,),
    ]


@pytest.mark.parametrize(
    ("rows", "digest"),
    [
        (ROWS + HOT_ROWS, F.xxhash64),
        (ROWS, lambda text: F.length(text).cast("long")),
        ([], F.xxhash64),
    ],
    ids=["odd and hot rows", "colliding digests", "no rows"],
)
def test_duplicate_groups_match_reference_sql(spark, rows, digest):
    docs_df = documents(spark, rows)
    expected = run_sql(
        jobs_sql.EXACT_DUPLICATES_SQL,
        documents=docs_df.select("doc_id", "text").toArrow(),
    )
    assert_same_rows(exact_duplicates(docs_df, digest=digest).drop("row_key"), expected)


def test_job_matches_reference_sql(spark):
    expected = run_sql(
        jobs_sql.EXACT_DUPLICATES_SQL, documents=load_shared_table("documents")
    )
    assert_same_rows(
        jobs.exact_duplicates(spark, get_shared_data_dir("sf0.01")), expected
    )


def test_dedup_keeps_one_full_row_per_text_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr("seedline.llm.skew.BROADCAST_ROWS", -1)
    docs_df = documents(spark, ROWS).withColumnsRenamed(
        {"doc_id": "url.id", "text": "body"}
    )
    deduplicated = drop_exact_duplicates(docs_df, "url.id", "body").toArrow()
    assert deduplicated.column_names == docs_df.columns and set(
        deduplicated["row_key"].to_pylist()
    ) == {"extra"}
    assert sorted(deduplicated["body"].to_pylist()) == sorted(
        {text or "" for _, text in ROWS}
    )
    assert Counter(deduplicated["url.id"].to_pylist()) == Counter(
        [3, 2, 4, 5, 902, 903, 904, 905, 905, None]
    )


def test_incremental_dedup_verifies_index_hits_against_text(spark):
    def hash_by_length(text):
        return F.length(text).cast("long")

    corpus_df = documents(spark, [(1, "old"), (2, None)])
    incoming_df = documents(spark, [(3, "old"), (4, "new"), (5, "")])
    index = DigestIndex.empty(spark).insert(digests(corpus_df, digest=hash_by_length))
    assert to_sorted_tuples(
        drop_indexed_duplicates(
            incoming_df, corpus_df, index, digest=hash_by_length
        ).select("doc_id")
    ) == [(4,)]
