"""Tests for the label model on simulated voters and for toxicity scoring. The toxic texts are synthetic."""

import math
import random
from collections import Counter
from dataclasses import replace
from itertools import product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seedline.llm import jobs
from seedline.llm.label_model import LabelModel
from seedline.llm.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
    build_voter_report,
)
from seedline.llm.toxicity_voters import (
    LEXICONS,
    SHARED_HASH_SLOTS,
    VOTERS,
    VoterEnsemble,
    terms,
)
from seedline.llm.words import Words
from seedline.sources.tables import create_local_df
from tests.helpers import roc_area, get_shared_data_dir
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    make_random_text,
    load_shared_table,
)

TOXIC_TEXTS = [
    "you are an idiot, a pathetic loser",
    "shut up, stupid moron",
    "worthless trash, I will hurt you, scum",
]


def make_rare_words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(count)]


def fit_on_labelled_texts(spark, toxic_texts, clean_texts):
    rows = list(enumerate([*toxic_texts, *clean_texts]))
    labels_df = create_local_df(
        spark,
        [(n, int(n < len(toxic_texts))) for n, _ in rows],
        "doc_id int, toxic int",
    )
    return fit_toxicity_model(documents(spark, rows), labels_df)


def test_label_model_recovers_accuracies_and_voter_correlation_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(200_000) < 0.2
    votes = rng.random((len(y_true), 6)) < np.where(
        y_true[:, None], 0.7, [0.01, 0.02, 0.05, 0.1, 0.02, 0.15]
    )
    votes = np.column_stack(
        [votes, votes[:, 5] ^ (rng.random(len(y_true)) < 0.02)]
    ).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), np.nan), np.ones(7, int)
    )
    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.accuracies() == pytest.approx(
        [y_true[column == 1].mean() for column in votes.T], abs=0.02
    )
    assert (
        model.correlations()[5:].max() > 0.85
        and abs(model.correlations()[1:5]).max() < 0.05
    )
    correlated, independent = model.posterior(
        np.array([[0, 0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0, 0]])
    )
    assert correlated < 0.05 and independent > 0.7


def test_posteriors_match_count_based_bayes_rule_for_chained_voters():
    rng, samples = random.Random(0), []
    for _ in range(4000):
        label = int(rng.random() < 0.3)
        votes = [int(rng.random() < 0.2 + 0.5 * label)]
        for _ in range(3):
            votes.append(int(rng.random() < 0.1 + 0.2 * label + 0.5 * votes[-1]))
        samples.append((label, tuple(votes)))
    counts = Counter(samples)
    patterns = list(product((0, 1), repeat=4))

    def count_matches(label, pattern, voters):
        return sum(
            n
            for (sample_label, sample_votes), n in counts.items()
            if sample_label == label
            and all(sample_votes[v] == pattern[v] for v in voters)
        )

    def estimate_joint_count(label, pattern):
        transition_probs = [
            count_matches(label, pattern, [voter, voter + 1])
            / count_matches(label, pattern, [voter])
            for voter in range(3)
        ]
        return count_matches(label, pattern, [0]) * math.prod(transition_probs)

    labels, votes = map(np.array, zip(*counts, strict=True))
    model = LabelModel.fit(
        votes, np.array(list(counts.values())), labels.astype(float), np.ones(4, int)
    )
    expected = [
        estimate_joint_count(1, pattern)
        / (estimate_joint_count(0, pattern) + estimate_joint_count(1, pattern))
        for pattern in patterns
    ]
    assert list(model.parents) == [0, 0, 1, 2]
    assert model.posterior(np.array(patterns)) == pytest.approx(expected, abs=1e-3)


def test_each_voter_fires_only_on_its_own_patterns():
    expected = {
        "Thank you kindly": {"courtesy"},
        "You're such a moron": {"insults", "name_calling", "dense_abuse"},
        f"{make_random_text(1, 900)} vile crap": {
            "contempt",
            "profanity",
            "repeated_abuse",
        },
        "I'll destroy you. Get lost, f**k. GET OUT NOW!!": {
            "threat",
            "dismissal",
            "masked_profanity",
            "shouting",
        },
        "scumble foolproof": set(),
    }
    votes = (
        VoterEnsemble(np.empty(0, int), np.empty(0, int))
        .read(pa.array(list(expected)))
        .votes
    )
    assert [set(np.array(VOTERS)[row == 1]) for row in votes] == list(expected.values())


def test_classifier_trained_without_labels_scores_full_text(spark):
    rows = [
        (
            n,
            f"{make_random_text(n, 40)} {TOXIC_TEXTS[n % 3] if n % 5 == 0 else 'thanks'}",
        )
        for n in range(300)
    ]
    model = fit_toxicity_model(documents(spark, rows + EDGE_CASE_ROWS))
    highly_toxic, mildly_toxic = (
        f"{LONG_TEXT} {' '.join(suffix)}"
        for suffix in (TOXIC_TEXTS * 10, TOXIC_TEXTS[:1])
    )
    unseen_df = documents(
        spark,
        [(1, highly_toxic), (2, "vile cretin"), *EDGE_CASE_ROWS, (3, mildly_toxic)],
    )
    *scored_rows, mildly_toxic_row = score_toxicity(unseen_df, model).collect()
    assert [row.predicted for row in scored_rows] == [1, 1] + [0] * len(EDGE_CASE_ROWS)
    [baseline_score] = [row.score for row in scored_rows if row.doc_id == 904]
    assert mildly_toxic_row.score > 5 * baseline_score
    report = build_voter_report(spark, model).toPandas().set_index("voter")
    assert (
        report.coverage["insults"] == pytest.approx(60 / 310, abs=0.01)
        and report.accuracy["insults"] > 0.95
    )


def test_learns_out_of_lexicon_stems_from_labels(spark):
    rows = [
        (n, make_random_text(n, 40) + (f" grzub{n}a grzub{n}o" if n % 6 == 0 else ""))
        for n in range(240)
    ]
    labels = [(n, int(n % 6 == 0)) for n in range(120)] + [
        (1, None),
        (None, 1),
        (0, 1),
        (905, 0),
        (905, 1),
        (777, 1),
    ]
    model = fit_toxicity_model(
        documents(spark, rows + EDGE_CASE_ROWS),
        create_local_df(spark, labels, "doc_id int, toxic int"),
    )
    unseen_rows = [
        (1, f"{make_random_text(500, 40)} grzubek grzubami"),
        (2, make_random_text(501, 40)),
        (3, make_random_text(502, 20_000)),
        (4, None),
    ]
    assert [
        row.predicted
        for row in score_toxicity(documents(spark, unseen_rows), model).collect()
    ] == [1, 0, 0, 0]


def test_all_predictive_terms_get_votes_and_weights_in_large_vocabulary(spark):
    # Including stems, these words produce about 12,500 terms.
    words = make_rare_words(0, 2500)
    toxic_texts = [
        " ".join(random.Random(n).sample(words, len(words))) for n in range(12)
    ]
    model = fit_on_labelled_texts(
        spark, toxic_texts, [make_random_text(n, 600) for n in range(200)]
    )
    output = model.panel.read(pa.array(words))
    assert output.votes[
        :, [VOTERS.index("learned_words"), VOTERS.index("learned_stems")]
    ].all()
    positive_term_mask = (output.feature >= len(VOTERS) + len(LEXICONS)) & (
        model.coefficients[output.feature] > 0
    )
    assert len(set(output.text[positive_term_mask])) == len(words)


def test_joined_and_in_memory_terms_score_equally_and_threshold_is_inclusive(
    spark, monkeypatch
):
    words = [*make_rare_words(4, 30), "idiot"]
    toxic_texts = [
        f"{make_random_text(n, 20)} {' '.join(random.Random(n).sample(words, 20))}"
        for n in range(20)
    ]
    docs_df = documents(
        spark,
        [
            *enumerate(
                [*toxic_texts, *(make_random_text(n, 60) for n in range(20, 120))]
            ),
            *EDGE_CASE_ROWS,
        ],
    )
    labels_df = create_local_df(
        spark, [(n, int(n < 20)) for n in range(120)], "doc_id int, toxic int"
    )
    in_memory_model = fit_toxicity_model(docs_df, labels_df, vocabulary_terms=10)
    monkeypatch.setattr("seedline.llm.toxicity_terms.CARRIED_TERMS", 0)
    join_model = fit_toxicity_model(docs_df, labels_df, vocabulary_terms=10)
    assert (
        in_memory_model.further_terms is None and join_model.further_terms.count() > 100
    )
    assert in_memory_model.converged and join_model.coefficients == pytest.approx(
        in_memory_model.coefficients, abs=1e-3
    )

    join_model = replace(
        join_model,
        coefficients=in_memory_model.coefficients,
        intercept=in_memory_model.intercept,
    )
    scores = score_toxicity(docs_df, in_memory_model).collect()
    assert Counter(score_toxicity(docs_df, join_model).collect()) == Counter(scores)
    min_toxic_score = min(row.score for row in scores if row.predicted)
    for model in (in_memory_model, join_model):
        retained_df = drop_toxic(docs_df, model, threshold=min_toxic_score)
        assert (
            retained_df.columns == docs_df.columns
            and retained_df.count() == 100 + len(EDGE_CASE_ROWS)
        )


def test_ensemble_extended_with_shared_slot_terms_matches_full_ensemble():
    texts = pa.array([" ".join(make_rare_words(5, 3000))])
    _, term_hashes = next(terms(Words(texts)))
    _, first_index_per_slot = np.unique(
        term_hashes[10:] % SHARED_HASH_SLOTS, return_index=True
    )
    partial_ensemble = VoterEnsemble(
        np.append(term_hashes[:10], term_hashes[10:][first_index_per_slot]),
        term_hashes[:0],
        10,
    )
    assert len(first_index_per_slot) < len(term_hashes) - 10
    assert all(
        map(
            np.array_equal,
            partial_ensemble.extended(term_hashes, term_hashes).read(texts),
            VoterEnsemble(term_hashes, term_hashes, 10).read(texts),
        )
    )


def test_feature_hashing_bounds_feature_count_and_preserves_votes_and_counts():
    words = make_rare_words(1, 60_000)
    texts = pa.array(
        [" ".join(words), "", f"idiot {words[-1]}", " ".join(make_rare_words(2, 1000))]
    )
    _, term_hashes = next(terms(Words(pa.array(words))))
    full_ensemble = VoterEnsemble(term_hashes, term_hashes)
    hashed_ensemble = VoterEnsemble(term_hashes, term_hashes, 100)
    assert hashed_ensemble.feature_count < 66_000 < full_ensemble.feature_count
    expected = full_ensemble.read(texts)
    actual = hashed_ensemble.read(texts)
    assert np.array_equal(actual.votes, expected.votes)
    assert np.bincount(actual.text, actual.value) == pytest.approx(
        np.bincount(expected.text, expected.value)
    )
    assert (
        np.diff(actual.feature[actual.text == 0]) > 0
    ).all() and actual.feature.max() < hashed_ensemble.feature_count


def test_each_term_counts_once_per_near_duplicate_class(spark):
    neutral_words = make_rare_words(3, 300)
    reposts = [replace_words(" ".join([*neutral_words, "grzub"]), n) for n in range(40)]
    # Only one text in each of these near-duplicate classes contains the toxic word.
    toxic_variants = [f"{make_random_text(n, 200)} plonx" for n in range(12)]
    clean_variants = [
        replace_words(make_random_text(n, 200), position)
        for n in range(12)
        for position in range(9)
    ]
    toxic_texts = [
        *reposts,
        *toxic_variants,
        *(f"{make_random_text(n, 40)} grzub" for n in range(20, 40)),
    ]
    model = fit_on_labelled_texts(
        spark,
        toxic_texts,
        [*clean_variants, *(make_random_text(n, 100) for n in range(100, 400))],
    )
    unseen_texts = pa.array(
        [
            " ".join(reversed(neutral_words)),
            f"{make_random_text(500, 40)} grzub",
            f"{make_random_text(501, 200)} plonx",
        ]
    )
    assert list(
        model.panel.read(unseen_texts).votes[:, VOTERS.index("learned_words")]
    ) == [0, 1, 1]
    scores_df = score_toxicity(
        documents(spark, list(enumerate(unseen_texts.to_pylist()))), model
    )
    assert [row.predicted for row in scores_df.collect()] == [0, 1, 1]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["only clean", "none"])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, rows):
    docs_df = documents(spark, rows)
    model = fit_toxicity_model(
        docs_df, create_local_df(spark, [(904, 0)], "doc_id bigint, toxic int")
    )
    assert [row.predicted for row in score_toxicity(docs_df, model).collect()] == [
        0
    ] * len(rows)


def test_job_detects_held_out_toxic_documents_without_label_leakage(spark, tmp_path):
    scores = jobs.toxicity_scores(spark, get_shared_data_dir("sf0.01")).toPandas()
    labelled = scores.merge(load_shared_table("labels").to_pandas(), on="doc_id")
    held_out = labelled[labelled.held_out]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    assert (
        roc_area(held_out.toxic, held_out.score) > 0.97
        and (held_out.toxic == held_out.predicted).mean() > 0.95
    )

    flipped = labelled.assign(toxic=labelled.toxic ^ labelled.held_out.astype(int))
    pq.write_table(pa.table(flipped[["doc_id", "toxic"]]), tmp_path / "labels.parquet")
    pq.write_table(load_shared_table("documents"), tmp_path / "documents.parquet")
    assert list(
        jobs.toxicity_scores(spark, tmp_path).toPandas().score
    ) == pytest.approx(list(scores.score))
