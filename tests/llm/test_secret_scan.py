"""Tests for secret scanning. All credentials are fake and grant no access."""

import hashlib
import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

from seedline.llm import jobs
from tests.helpers import to_sorted_tuples
from tests.llm.samples import documents, load_shared_table

SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)


def make_random_string(seed, length=24, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def find_base_spans(text):
    rules = [
        ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (secret_type, *match.span())
        for secret_type, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_regex_reference(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "Token",
        "secret",
        "API_KEY",
        "paſſword",
        "=",
        " : ",
        '"',
        " ",
        "😀",
        "AKIA",
        "QRSTUVW",
        "0123abcd",
        "ef",
    ]
    texts = [
        "".join(rng.choices(parts, k=30)) for _ in range(1500)
    ] + load_shared_table("documents")["text"].to_pylist()
    pq.write_table(
        pa.table(
            {"doc_id": range(len(texts)), "text": texts, "source": ["one"] * len(texts)}
        ),
        tmp_path / "documents.parquet",
    )
    actual = to_sorted_tuples(jobs.secret_findings(spark, tmp_path))
    for text, (_, *counts, digest, spans, _, _) in zip(texts, actual, strict=True):
        expected = find_base_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in expected]
        assert counts == [
            sum(span[0] == secret_type for span in expected)
            for secret_type in ("assign", "access", "hex")
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(spans.split(","))
