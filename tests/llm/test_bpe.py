"""Tests for byte-level BPE: parity with tiktoken and the encode/decode round trip."""

import base64
import hashlib
import os
import random
import sys
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from seedline.llm import bpe, jobs
from seedline.llm.pre_tokens import (
    BLANK,
    LETTER,
    NUMBER,
    SPLIT_PATTERN,
    build_character_class_table,
)
from seedline.llm.rank_queue import RankQueue
from seedline.sources.tables import create_local_df
from tests.helpers import get_shared_data_dir, to_sorted_tuples
from tests.llm.samples import EDGE_CASE_ROWS, documents, load_shared_table


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_default_vocabulary()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / jobs.VOCABULARY_FILE)
        .read_bytes()
        .splitlines()
    )
    return make_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def test_queue_pops_buckets_in_rank_order():
    ranks = np.array([70_000, 5, 64, 5, 4096, 0, 300_000])
    queue = RankQueue(300_000)
    queue.push(ranks, np.arange(len(ranks)))
    popped = []
    while queue:
        rank, positions = queue.pop()
        popped.append((rank, positions.tolist()))
    assert popped == [(0, [5]), (5, [1, 3]), (64, [2]), (4096, [4]), (70_000, [0])]


def test_token_ids_match_tiktoken_on_edge_case_and_long_pre_tokens(
    vocabulary, expected_ids
):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(" '\n\tsretvmldS1é²中.\xa0　\x1c\x85😀", k=rng.randrange(12))
        )
        for _ in range(5000)
    ]
    texts += [
        "a" * 5001,
        " " * 3000,
        "".join(rng.choices("etaoin", k=20_000)),
        "<|endoftext|>",
    ]
    assert vocabulary.encode_chunk(pa.array(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]


@pytest.mark.parametrize(
    ("kind", "pattern"), [(LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (BLANK, r"\s")]
)
def test_character_classes_match_tiktoken_for_all_code_points(kind, pattern):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    matched = bytes(matcher.encode_ordinary(all_chars)).decode()
    assert set(np.flatnonzero(build_character_class_table() == kind).tolist()) == set(
        map(ord, matched)
    )


@pytest.mark.parametrize("seed", range(5))
def test_token_ids_match_tiktoken_with_random_merge_ranks(seed):
    rng = random.Random(seed)
    tokens = rng.sample(
        [bytes(token) for size in range(2, 6) for token in product(b"ab", repeat=size)],
        40,
    )
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    texts = ["".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(100)]
    assert bpe.Vocabulary(ranks).encode_chunk(pa.array(texts)).to_pylist() == list(
        map(make_tiktoken_encoder(ranks), texts)
    )


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (1, "z" * 1_000_000)], []], ids=["odd", "none"]
)
def test_encode_decode_round_trip(spark, vocabulary, rows):
    decoded = bpe.encode(documents(spark, rows), vocabulary).select(
        "doc_id", bpe.decode(F.col("ids"), vocabulary)
    )
    assert decoded.collect() == [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ]


def test_unknown_ids_decode_to_null(spark, vocabulary):
    ids_df = create_local_df(
        spark, zip([None, [], [-1], [10**6], [1, None]]), "ids array<int>"
    )
    assert ids_df.select(bpe.decode(F.col("ids"), vocabulary)).collect() == [
        (b"",),
        (b"",),
        (None,),
        (None,),
        (None,),
    ]


def test_round_trip_job_matches_tiktoken(spark, expected_ids):
    def expected_row(doc_id, text):
        ids = expected_ids(text)
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(value.encode()).hexdigest()
                for value in (",".join(map(str, ids)), text)
            ),
        )

    rows = to_sorted_tuples(load_shared_table("documents").select(["doc_id", "text"]))
    assert to_sorted_tuples(
        jobs.token_round_trip(spark, get_shared_data_dir("sf0.01"))
    ) == [expected_row(*row) for row in rows]
