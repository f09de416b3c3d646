"""Tests for the byte-level CNN's numerical correctness and for language identification on held-out texts."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seedline.llm import byte_cnn, jobs
from seedline.llm.byte_cnn import PADDING, CnnConfig, Weights
from seedline.llm.language_id import fit_language_id_model, identify_languages
from tests.helpers import get_shared_data_dir
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_random_text,
    load_shared_table,
)

FAST_TRAINING_CONFIG = CnnConfig(steps=60)


def make_greek_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("αβγδεζηθ", k=5)) for _ in range(num_words))


def make_labelled_docs(spark):
    rows = [
        (
            n,
            *(
                (make_greek_text(n, 40), "el")
                if n % 2
                else (make_random_text(n, 40), "ka")
            ),
        )
        for n in range(40)
    ]
    invalid_rows = [(50, None, "xx"), (51, "12 !", "yy"), (52, "no label", None)]
    return documents(
        spark,
        [*rows, *invalid_rows, *[(*row, "ka") for row in EDGE_CASE_ROWS]],
        ", lang string",
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_id_model(make_labelled_docs(spark), shape=FAST_TRAINING_CONFIG)


def test_windows_cover_each_text_without_crossing_boundaries():
    windows, text_indices, new_bytes = byte_cnn.split_into_windows(
        pa.array(["abcdefghij", "", "xy"]), CnnConfig(window=4, widths=(2,))
    )
    assert [bytes(window).rstrip(bytes([PADDING])) for window in windows] == [
        b"abcde",
        b"efghi",
        b"ghij",
        b"xy",
    ]
    assert (text_indices.tolist(), new_bytes.tolist()) == ([0, 0, 0, 2], [4, 4, 2, 2])


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights(
        *(rng.normal(size=size) / 2 for size in [(256, 2), (6, 4), 4, (4, 3), 3])
    )
    windows = rng.integers(0, 256, (5, 9)).astype(np.uint8)
    labels = rng.integers(0, 3, 5)

    def compute_loss(name, delta):
        perturbed_weights = weights._replace(**{name: getattr(weights, name) + delta})
        return -np.log(
            byte_cnn.predict_proba(perturbed_weights, windows)[np.arange(5), labels]
        ).mean()

    for name, gradient in (
        byte_cnn.compute_gradient(weights, windows, labels)._asdict().items()
    ):
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_predicts_from_full_text_and_marks_unusable_text_undetermined(spark, model):
    rows = [
        (1, make_greek_text(77, 3)),
        (2, f"{make_greek_text(78, 2000)} {LONG_TEXT}"),
        (3, "2024 ½ 😀"),
        *EDGE_CASE_ROWS,
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert model.languages == ["el", "ka"]
    assert [row.lang_pred for row in predictions] == [
        "el",
        "ka",
        *["und"] * 4,
        *["ka"] * 6,
        "und",
    ]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in predictions
    )


def test_training_is_independent_of_ids_and_partitioning(spark, model):
    repartitioned_df = (
        make_labelled_docs(spark)
        .selectExpr("text", "lang", "7 AS doc_id")
        .repartition(2)
    )
    retrained_model = fit_language_id_model(
        repartitioned_df, shape=FAST_TRAINING_CONFIG
    )
    assert all(map(np.array_equal, model.weights, retrained_model.weights))


def test_training_ignores_duplicate_and_null_texts(spark, model):
    duplicates_and_nulls_df = spark.range(2_000_000).select(
        F.when(F.col("id") % 2 == 0, make_greek_text(1, 40)), F.lit("el")
    )
    retrained_model = fit_language_id_model(
        make_labelled_docs(spark).select("text", "lang").union(duplicates_and_nulls_df),
        shape=FAST_TRAINING_CONFIG,
    )
    assert retrained_model.languages == ["el", "ka"] and all(
        map(np.array_equal, model.weights, retrained_model.weights)
    )


def test_minimum_sample_size_covers_every_language(spark):
    rows = [(n, make_random_text(n, 200), f"l{min(n, 29):02d}") for n in range(400)]
    min_sample_model = fit_language_id_model(
        documents(spark, rows, ", lang string"),
        shape=CnnConfig(steps=1),
        sample_windows=30,
    )
    assert min_sample_model.languages == [f"l{n:02d}" for n in range(30)]


def test_scores_match_reference_forward_pass(model):
    weights = model.weights
    config = model.shape
    max_width = max(model.shape.widths)
    texts = [
        make_greek_text(5, 2),
        f"{make_greek_text(6, 12)} {make_random_text(6, 20)}",
        make_random_text(7, 19),
    ]
    languages, scores = model.predict_chunk(pa.array(texts))
    for text_bytes, language, score in zip(
        map(str.encode, texts), languages.to_pylist(), scores.to_pylist(), strict=True
    ):
        mean_probs = 0
        for offset in range(0, len(text_bytes), config.window):
            start = min(offset, max(len(text_bytes) - config.window, 0))
            window = text_bytes[start : start + config.window_bytes].ljust(
                config.window_bytes, bytes([PADDING])
            )
            patches = [
                weights.embedding[list(window[i : i + max_width])].ravel()
                for i in range(config.window)
            ]
            max_pooled = [
                max(patch @ kernel for patch in patches) for kernel in weights.filters.T
            ]
            exp_logits = np.exp(
                np.maximum(max_pooled + weights.filter_bias, 0) @ weights.head
                + weights.head_bias
            )
            mean_probs += (
                exp_logits
                / exp_logits.sum()
                * min(len(text_bytes) - offset, config.window)
                / len(text_bytes)
            )
        assert (language, score) == (
            model.languages[mean_probs.argmax()],
            pytest.approx(mean_probs.max(), abs=1e-4),
        )


def test_prediction_ties_are_broken_alphabetically(model):
    zero_head_weights = model.weights._replace(
        head=0 * model.weights.head, head_bias=0 * model.weights.head_bias
    )
    predictions = replace(model, weights=zero_head_weights).predict_chunk(
        pa.array([make_random_text(1, 9)])
    )
    assert [column.to_pylist() for column in predictions] == [["el"], [0.5]]


def test_handles_empty_training_set(spark):
    empty_df = documents(spark, [], ", lang string")
    untrained_model = fit_language_id_model(empty_df)
    assert identify_languages(empty_df, untrained_model).collect() == []
    assert identify_languages(
        documents(spark, [(1, "word")]), untrained_model
    ).collect() == [(1, "und", 0.0)]


def test_job_is_accurate_on_held_out_documents(spark):
    predictions = jobs.language_predictions(
        spark, get_shared_data_dir("sf0.01")
    ).toPandas()
    predictions = (
        load_shared_table("documents")
        .to_pandas()
        .merge(predictions, on="doc_id", how="outer", validate="1:1")
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98
