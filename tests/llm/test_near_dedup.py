"""Tests for DartMinHash, connected components and near-duplicate classes against an all-pairs reference."""

import math
import random
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from seedline.llm import jobs
from seedline.llm.components import connected_components
from seedline.llm.dart_minhash import ShingleSets, compute_signatures
from seedline.llm.near_dedup import near_duplicates
from seedline.llm.similarity import SimilarityConfig
from seedline.sources.tables import create_local_df
from tests.helpers import get_shared_data_dir, to_sorted_tuples
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    make_random_text,
    load_shared_table,
)

BASE = make_random_text(1, 100)
BOILERPLATE = make_random_text(2, 80)


def weights(text):
    text = text.translate(
        {ord(char): " " for char in set(text) if unicodedata.category(char)[0] in "PZ"}
    )
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    shingles = Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )
    return {shingle: 1 + math.log(count) for shingle, count in shingles.items()}


def jaccard(a, b):
    overlap = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return overlap and overlap / (sum(a.values()) + sum(b.values()) - overlap)


def compute_expected_rows(rows):
    """Compute each row's (doc_id, class_id, class_size) by comparing all pairs of texts that share a shingle."""
    weights_by_text = {text or "": weights(text or "") for _, text in rows}
    texts_by_shingle = defaultdict(list)
    class_by_text = {text: {text} for text in weights_by_text}
    for text, shingles in weights_by_text.items():
        for shingle in shingles:
            texts_by_shingle[shingle].append(text)
    for a, b in {
        pair for texts in texts_by_shingle.values() for pair in combinations(texts, 2)
    }:
        if (
            b not in class_by_text[a]
            and jaccard(weights_by_text[a], weights_by_text[b]) >= 0.8 - 1e-9
        ):
            class_by_text.update(
                dict.fromkeys(merged := class_by_text[a] | class_by_text[b], merged)
            )
    member_ids = {
        text: [doc_id for doc_id, other in rows if (other or "") in class_by_text[text]]
        for text in weights_by_text
    }
    class_ids = {
        text: max(ids, key=lambda doc_id: (doc_id is not None, doc_id or 0))
        for text, ids in member_ids.items()
    }
    return Counter(
        (doc_id, class_ids[text or ""], len(member_ids[text or ""]))
        for doc_id, text in rows
    )


def assert_duplicate_classes(result_df, rows):
    actual = result_df.collect()
    assert Counter(
        (row.doc_id, row.class_id, row.class_size) for row in actual
    ) == compute_expected_rows(rows)
    assert sum(row.class_size for row in actual if row.kept) == len(rows)
    assert all(row.doc_id == row.class_id for row in actual if row.kept)


@pytest.mark.parametrize(
    "other",
    [
        replace_words(BASE, 10, 40, 70),
        BASE[:200],
        f"{BASE} {BASE} {BASE}",
        f"{BASE} {make_random_text(3, 400)}",
        make_random_text(4, 3),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(other):
    a, b = compute_signatures(ShingleSets.of_texts(pa.array([BASE, other]), 5), 4096)
    assert (a == b).mean() == pytest.approx(
        jaccard(weights(BASE), weights(other)), abs=0.025
    )


def test_signature_is_independent_of_other_texts_in_chunk():
    single, batched = (
        ShingleSets.of_texts(pa.array(texts), 5)
        for texts in ([BASE], ["", "word", BASE, make_random_text(5, 3000)])
    )
    assert np.array_equal(
        compute_signatures(single, 192)[0], compute_signatures(batched, 192)[2]
    )


def test_connected_components_merges_path_and_hub_across_partitions(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *pairwise(path),
        *[(200, leaf) for leaf in range(100, 150)],
        (300, 300),
        (100, 200),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    actual = to_sorted_tuples(
        connected_components(create_local_df(session, edges, "a bigint, b bigint"))
    )
    assert actual == [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in [*range(101, 150), 200]
    ]


def test_near_duplicates_handles_edge_cases_chains_and_skew(spark):
    rng = random.Random(0)
    chain = [
        replace_words(make_random_text(6, 100), *range(10, 10 * steps, 10))
        for steps in range(1, 9)
    ]
    hot_group = [
        replace_words(BASE, *rng.sample(range(100), rng.randint(0, 4)), mark=f"v{n}x")
        for n in range(150)
    ]
    boilerplate_texts = [
        f"{BOILERPLATE} {make_random_text(200 + n, 5 + n)}" for n in range(40)
    ]
    boundary_cases = [
        make_random_text(7, 24),
        make_random_text(7, 20),
        make_random_text(8, 24),
        make_random_text(8, 19),
        "Two words",
        "two, WORDS!",
        "?",
        "!",
    ]
    rows = [
        *enumerate(
            [
                *chain,
                *hot_group,
                *boilerplate_texts,
                *boundary_cases,
                replace_words(LONG_TEXT, 7),
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    assert_duplicate_classes(
        near_duplicates(documents(spark, rows), slice_texts=8), rows
    )


def test_finds_duplicates_across_bucket_slices(spark):
    paired_texts = [
        f"{BOILERPLATE} {make_random_text(300 + n // 2, 30)} twin{n}" for n in range(80)
    ]
    similarity = SimilarityConfig(bands=1, rows_per_band=1)
    buckets = similarity.buckets(pa.array(paired_texts)).flatten().to_pylist()
    rows = [
        (n, text)
        for n, text in enumerate(paired_texts)
        if buckets[n] == Counter(buckets).most_common(1)[0][0]
    ]
    assert len(rows) >= 20
    assert_duplicate_classes(
        near_duplicates(documents(spark, rows), similarity=similarity, slice_texts=4),
        rows,
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_job_finds_duplicate_classes_in_shared_dataset(spark):
    rows = to_sorted_tuples(load_shared_table("documents").select(["doc_id", "text"]))
    assert_duplicate_classes(
        jobs.near_duplicates(spark, get_shared_data_dir("sf0.01")), rows
    )


def test_matches_single_character_edits_in_unspaced_scripts(spark):
    # Synthetic Chinese, Japanese and Thai built from random characters; each copy uses a different comma.
    alphabets = [
        range(0x4E00, 0x5600),
        [*range(0x3042, 0x3094), *range(0x30A2, 0x30F4)],
        range(0xE01, 0xE2F),
    ]
    rows = []
    for n in range(60):
        rng = random.Random(n)
        text = "，".join(
            "".join(map(chr, rng.choices(alphabets[n % 3], k=19))) for _ in range(20)
        )
        rows += [
            (2 * n, text),
            (2 * n + 1, f"{text[:205]}字{text[206:]}".replace("，", "、")),
        ]
    rows += [(200, BASE), (201, "«" + BASE.replace(" ", "\N{NO-BREAK SPACE}—") + "»")]
    actual = near_duplicates(documents(spark, rows)).collect()
    assert {row.doc_id: row.class_id for row in actual} == {
        doc_id: doc_id | 1 for doc_id, _ in rows
    }
