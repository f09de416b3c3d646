"""Toxicity scoring with weak supervision.

1. Labelled texts, if any, extend the hand-written lexicons with learned words and stems.
2. Lexicon and regex voters (labelling functions) are applied to every training text, labelled or not.
3. Spark counts the vote patterns, from which a generative label model estimates the voters' accuracies
   and dependencies.
4. Logistic regression is trained on that model's posterior labels for all training texts and produces the scores.

No sampling is used, and the data collected to the driver is bounded: the vote pattern counts, the classifier's
weights, and the learned term hashes if there are few enough. Larger vocabularies stay in a table and are joined.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seedline.functions.text import quoted
from seedline.llm.arrays import (
    to_list_array,
    limit_arrow_batch_size,
    iter_chunk_slices,
    counts_to_offsets,
    make_text_udf,
)
from seedline.llm.corpus import select_texts, text_or_empty
from seedline.llm.label_model import LabelModel
from seedline.llm.near_dedup import near_duplicates
from seedline.llm.skew import lookup_with_minimal_shuffle
from seedline.llm.toxicity_terms import map_text_features, build_voter_ensemble
from seedline.llm.toxicity_voters import (
    VOTER_POLARITIES,
    TERM_BITS,
    VOTERS,
    VoterEnsemble,
    TextFeatures,
    terms,
)
from seedline.llm.words import Words
from seedline.session import scratch_table
from seedline.sources.tables import create_local_df

logger = logging.getLogger(__name__)

THRESHOLD = 0.3

# The classifier converges when the relative change in its loss falls below TOLERANCE. Otherwise, it stops
# with a warning after ITERATIONS iterations.
TOLERANCE = 1e-4
ITERATIONS = 200

# Number of learned terms, ranked by evidence of toxicity, that get dedicated features. The rest use feature hashing.
VOCABULARY_SIZE = 8192

# Minimum fraction of a term's occurrences that must be in toxic texts for it to enter a learned lexicon.
LEXICON_PRECISION = 0.9

# Cap on the occurrences of a term counted from a single text.
_MAX_OCCURRENCES = 3

_COUNT_COLUMNS = ("seen", "toxic", "toxic_texts")
_COUNTING_CHUNK_BYTES = 2 << 20

# L2 regularization strength, relative to the loss summed over all texts.
_L2_PENALTY = 0.2


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A fitted voter ensemble, label model and linear classifier.

    ``further_terms`` is the table of learned terms, set only if there are too many to embed in the ensemble.
    """

    panel: VoterEnsemble
    label_model: LabelModel
    coefficients: np.ndarray
    intercept: float
    converged: bool = True
    further_terms: DataFrame | None = None

    def score_reading(self, features: TextFeatures) -> pa.Array:
        """Return the probability that each text is toxic."""
        margin = np.bincount(
            features.text,
            features.value * self.coefficients[features.feature],
            len(features.votes),
        )
        return pa.array(0.5 + 0.5 * np.tanh((margin + self.intercept) / 2))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_chunk_slices(
            pc.binary_length(batch["text"]).to_numpy(), _COUNTING_CHUNK_BYTES
        ):
            words = Words.of_any_script(batch["text"][row_slice].cast(pa.string()))
            pair_keys = np.concatenate(
                [(term << 63 - TERM_BITS) | text_idx for text_idx, term in terms(words)]
            )
            pair_keys, occurrences = np.unique(pair_keys, return_counts=True)
            term, text_idx = np.divmod(pair_keys, 1 << 63 - TERM_BITS)
            capped, label = (
                np.minimum(occurrences, _MAX_OCCURRENCES),
                batch["label"][row_slice].to_numpy()[text_idx],
            )
            class_id = batch["class_id"][row_slice].to_numpy()[text_idx]
            starts = np.flatnonzero(
                np.diff(term, prepend=-1) | np.diff(class_id, prepend=0)
            )
            sums = [
                np.add.reduceat(values, starts)
                for values in (np.ones_like(capped), capped, capped * label, label)
            ]
            yield pa.record_batch(
                [class_id[starts], term[starts], *sums],
                ["class_id", "term", "texts", *_COUNT_COLUMNS],
            )


def _aggregate_term_counts(labelled_df: DataFrame) -> DataFrame:
    """Aggregate counts by ``term``. A near-duplicate cluster adds the mean over its distinct texts with that term."""
    limit_arrow_batch_size(labelled_df.sparkSession)
    # Unrelated texts may share an id, so clusters are keyed by content digest.
    texts = labelled_df.select(F.sha2("text", 256).alias("digest"), "text", "label")
    clusters = near_duplicates(texts, "digest").filter("class_size > 1")
    clusters = scratch_table(
        clusters.selectExpr(
            "doc_id AS digest", "xxhash64(class_id) AS class_id"
        ).distinct()
    )
    singletons = lookup_with_minimal_shuffle(
        texts, clusters, "digest", "left_anti"
    ).selectExpr("0L AS class_id", "text", "label")
    duplicates = lookup_with_minimal_shuffle(texts, clusters, "digest", "inner")
    duplicates = duplicates.groupBy("class_id", "text").agg(
        F.avg("label").alias("label")
    )

    schema = "class_id bigint, term bigint, texts bigint, seen bigint, toxic double, toxic_texts double"
    means = [(F.sum(name) / F.sum("texts")).alias(name) for name in _COUNT_COLUMNS]
    counts = (
        duplicates.mapInArrow(_count_terms, schema)
        .groupBy("class_id", "term")
        .agg(*means)
    )
    counts = counts.unionByName(
        singletons.mapInArrow(_count_terms, schema).drop("texts")
    )
    return scratch_table(
        counts.groupBy("term").agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        )
    )


def _fit_voter_ensemble(
    labelled_df: DataFrame, vocabulary_terms: int
) -> tuple[VoterEnsemble, DataFrame | None]:
    """Build an ensemble from the terms overrepresented in toxic texts, correcting for multiple comparisons."""
    counts = _aggregate_term_counts(labelled_df)
    term_count, base_rate = counts.selectExpr(
        "count_if(seen > 2)", "try_divide(sum(toxic), sum(seen))"
    ).first()
    if not term_count or not 0 < base_rate < 1:
        return VoterEnsemble(np.empty(0, np.int64), np.empty(0, np.int64)), None

    rate = F.least(F.col("toxic") / F.col("seen"), F.lit(1 - 1e-9))
    evidence = F.col("seen") * (
        rate * F.log(rate / base_rate)
        + (1 - rate) * F.log((1 - rate) / (1 - base_rate))
    )
    # About one unrelated term reaches this threshold by chance. Half of it qualifies a term as a classifier feature.
    evidence_threshold = math.log(term_count)
    in_lexicon = (rate >= LEXICON_PRECISION) & (evidence >= evidence_threshold)
    learned_terms = counts.filter(
        (rate > base_rate)
        & (F.col("toxic_texts") >= 2)
        & (evidence >= evidence_threshold / 2)
    )
    return build_voter_ensemble(
        learned_terms.select(
            "term", in_lexicon.alias("listed"), evidence.alias("evidence")
        ),
        vocabulary_terms,
    )


def _compute_votes(
    texts: DataFrame, ensemble: VoterEnsemble, terms_df: DataFrame | None
) -> DataFrame:
    """Compute each text's votes as a ``pattern`` bitmask, along with its sparse ``features`` vector."""

    def encode_votes_and_features(features: TextFeatures) -> list[pa.Array]:
        text_count = len(features.votes)
        offsets = counts_to_offsets(np.bincount(features.text, minlength=text_count))
        sparse_vector = {
            "type": np.zeros(text_count, np.int8),
            "size": np.full(text_count, ensemble.feature_count, np.int32),
            "indices": to_list_array(offsets, features.feature.astype(np.int32)),
            "values": to_list_array(offsets, features.value),
        }
        pattern = features.votes @ (1 << np.arange(len(VOTERS)))
        return [
            pa.array(pattern),
            pa.StructArray.from_arrays(sparse_vector.values(), list(sparse_vector)),
        ]

    added_schema = StructType().add("pattern", "long").add("features", VectorUDT())
    return map_text_features(
        texts, ensemble, terms_df, encode_votes_and_features, added_schema
    )


def _fit_label_model(votes_df: DataFrame) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and return it with the ``posterior`` for each observed ``pattern``."""
    counts = (
        votes_df.groupBy("pattern", F.round("label").alias("label")).count().toArrow()
    )
    counts = counts.sort_by([("pattern", "ascending"), ("label", "ascending")])
    patterns, known_labels, row_counts = (
        column.to_numpy() for column in counts.columns
    )
    votes = (patterns[:, None] >> np.arange(len(VOTERS))) & 1
    model = LabelModel.fit(votes, row_counts, known_labels, VOTER_POLARITIES)
    posteriors = dict(
        zip(patterns.tolist(), model.posterior(votes).tolist(), strict=True)
    )
    return model, create_local_df(
        votes_df.sparkSession, posteriors.items(), "pattern bigint, posterior double"
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    vocabulary_terms: int = VOCABULARY_SIZE,
    max_iterations: int = ITERATIONS,
) -> ToxicityModel:
    """Fit a model on all ``docs``. Optional 0/1 ``labels`` for some of their ids also override the posterior.

    Null labels and labels for unknown ids are ignored, and multiple labels for an id are averaged. A cluster of
    exact or near duplicates counts once for each term that any member contains. Every term with enough evidence
    is kept: the top ``vocabulary_terms`` get dedicated features, and the rest are hashed into shared ones.
    The classifier runs for up to ``max_iterations``, and the model records whether it ``converged``.
    If ``docs`` is empty, the model scores every text 0.
    """
    texts = select_texts(docs, id_col, text_col).selectExpr(
        "string(doc_id) AS id", "text"
    )
    known_labels = create_local_df(docs.sparkSession, [], "id string, label double")
    if labels is not None:
        mean_label = F.avg(
            (F.col(quoted(label_col)).cast("double") > 0).cast("int")
        ).alias("label")
        known_labels = labels.groupBy(
            F.col(quoted(id_col)).cast("string").alias("id")
        ).agg(mean_label)
        known_labels = scratch_table(known_labels.dropna())

    ensemble, terms_df = _fit_voter_ensemble(
        lookup_with_minimal_shuffle(texts, known_labels, "id", "inner"),
        vocabulary_terms,
    )
    votes_df = scratch_table(
        lookup_with_minimal_shuffle(
            scratch_table(_compute_votes(texts, ensemble, terms_df)), known_labels, "id"
        ).drop("id")
    )
    label_model, posteriors = _fit_label_model(votes_df)
    if not (row_count := votes_df.count()):
        return ToxicityModel(
            ensemble, label_model, np.zeros(ensemble.feature_count), -math.inf
        )

    # A text with posterior p counts as a toxic example of weight p and a clean one of weight 1 - p.
    soft_labels = votes_df.join(F.broadcast(posteriors), "pattern").selectExpr(
        "features", "coalesce(label, posterior) AS p"
    )
    examples = soft_labels.selectExpr(
        "features", "stack(2, 1D, p, 0D, 1 - p) AS (label, weight)"
    ).filter("weight > 0")
    classifier = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=_L2_PENALTY / row_count,
        standardization=False,
        maxIter=max_iterations,
        tol=TOLERANCE,
    ).fit(examples)
    if not (converged := classifier.summary.totalIterations < max_iterations):
        logger.warning(
            "The toxicity classifier was still improving after %d iterations.",
            max_iterations,
        )
    weights = classifier.coefficients.toArray()
    return ToxicityModel(
        ensemble, label_model, weights, classifier.intercept, converged, terms_df
    )


def build_voter_report(spark: SparkSession, model: ToxicityModel) -> DataFrame:
    """Report each voter's estimated coverage and accuracy, and the voter it depends on (``echoes``), if any."""
    label_model = model.label_model
    metrics = zip(
        label_model.coverages().sum(axis=0),
        label_model.accuracies(),
        label_model.parents,
        label_model.correlations(),
        strict=True,
    )
    rows = [
        (
            name,
            coverage,
            accuracy,
            *(
                (None, None)
                if VOTERS[parent] == name
                else (VOTERS[parent], correlation)
            ),
        )
        for name, (coverage, accuracy, parent, correlation) in zip(
            VOTERS, metrics, strict=True
        )
    ]
    return create_local_df(
        spark,
        rows,
        "voter string, coverage double, accuracy double, echoes string, correlation double",
    )


def _score(docs: DataFrame, model: ToxicityModel, text_col: str) -> Column:
    limit_arrow_batch_size(docs.sparkSession)
    return make_text_udf(
        lambda chunk: model.score_reading(model.panel.read(chunk)), "double"
    )(text_or_empty(text_col))


def _score_by_join(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    score_fn = replace(model, further_terms=None).score_reading
    return map_text_features(
        texts,
        model.panel,
        model.further_terms,
        lambda features: [score_fn(features)],
        "score double",
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id``, full-text ``score`` and ``predicted`` label (1 if ``score >= threshold``).

    A score depends only on the text; null and empty texts score like any text that receives no votes. Rows
    are scored independently, so duplicate rows and null ids are preserved, empty input gives empty output, and
    other columns are ignored. No shuffle is needed unless the model has ``further_terms``.
    """
    if model.further_terms is None:
        scored = docs.select(
            F.col(quoted(id_col)).alias("doc_id"),
            _score(docs, model, text_col).alias("score"),
        )
    else:
        scored = _score_by_join(select_texts(docs, id_col, text_col), model)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return rows scoring strictly below ``threshold``, with all columns. Duplicates are kept or dropped together."""
    if model.further_terms is None:
        return docs.filter(_score(docs, model, text_col) < threshold)
    rows = docs.select(
        F.struct("*").alias("row"), text_or_empty(text_col).alias("text")
    )
    rows = rows.withColumn("digest", F.sha2("text", 256))
    toxic_digests = (
        _score_by_join(rows.drop("row"), model)
        .filter(F.col("score") >= threshold)
        .select("digest")
        .distinct()
    )
    return lookup_with_minimal_shuffle(
        rows.drop("text"), scratch_table(toxic_digests), "digest", "left_anti"
    ).select("row.*")
