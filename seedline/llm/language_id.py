"""Language identification with a byte-level convolutional neural network.

The network is trained on a bounded sample of labeled windows. Inference covers every byte of each text,
window by window, and averages the window probabilities per text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seedline.functions.text import quoted
from seedline.llm.arrays import map_texts
from seedline.llm.byte_cnn import (
    CnnConfig,
    Weights,
    split_into_windows,
    predict_proba,
    train,
)
from seedline.llm.corpus import select_texts, text_or_empty
from seedline.llm.skew import broadcast_if_small
from seedline.operators.joins import lookup
from seedline.session import scratch_table

UNDETERMINED = "und"

# Maximum number of training windows in total (about 4 MB) and per text.
SAMPLE_WINDOWS = 32_000
WINDOWS_PER_TEXT = 8

_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True, eq=False)
class LanguageIdModel:
    """A trained network and the language of each class; ``languages`` is empty if there was no training data."""

    languages: Sequence[str]
    weights: Weights | None
    shape: CnnConfig

    def predict_chunk(self, texts: pa.StringArray) -> list[pa.Array]:
        """Return each text's most likely language and its probability, breaking ties by language name."""
        if not self.languages:
            return [pa.repeat(UNDETERMINED, len(texts)), pa.repeat(0.0, len(texts))]
        windows, text_indices, new_byte_counts = split_into_windows(texts, self.shape)
        weighted_probs = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            weighted_probs,
            text_indices,
            predict_proba(self.weights, windows) * new_byte_counts[:, None],
        )
        scores = weighted_probs.max(axis=1) / np.maximum(
            weighted_probs.sum(axis=1), 1e-9
        )
        languages = pa.array(self.languages)
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
        return [
            pc.if_else(
                has_letter, languages.take(weighted_probs.argmax(axis=1)), UNDETERMINED
            ),
            pc.if_else(has_letter, scores, 0.0),
        ]


def _sample_texts_by_language(eligible: DataFrame, max_texts: int) -> DataFrame:
    """Sample the distinct texts with the smallest ``draw`` in each language.

    ``max_texts`` is split evenly across the languages, with a quota of at least one text each.
    """
    draws = scratch_table(eligible.select("lang", "draw").distinct())
    lang_counts = scratch_table(draws.groupBy("lang").agg(F.count("*").alias("texts")))
    quota = max(max_texts // max(lang_counts.count(), 1), 1)
    # Prefilter so that only the lowest draws are sorted. The probability that this leaves a language short
    # of its quota is below 1 in 10^20.
    in_range = F.col("draw") / 2.0**63 * F.col("texts") <= 2 * quota + 64
    candidates = lookup(
        draws, broadcast_if_small(lang_counts), ["lang"], "inner"
    ).filter(in_range)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw")).alias("rank")
    return scratch_table(
        candidates.select("lang", "draw", rank).filter(F.col("rank") <= quota)
    )


def _sample_training_windows(
    labeled: DataFrame, shape: CnnConfig, sample_windows: int, windows_per_text: int
) -> pa.Table:
    """Extract evenly spaced windows from a hash-based sample of texts, stratified by language with equal quotas."""
    sample_hash = F.shiftrightunsigned(F.xxhash64("text", F.lit(shape.seed)), 1)
    eligible = labeled.filter(F.col("text").rlike(_LETTER_PATTERN)).withColumn(
        "draw", sample_hash
    )
    sampled = broadcast_if_small(
        _sample_texts_by_language(eligible, sample_windows // windows_per_text)
    )
    stride = f"greatest({shape.window}, int(ceil(length(bytes) / {windows_per_text})))"
    windows = (
        lookup(eligible, sampled, ["lang", "draw"], "inner")
        .selectExpr("lang", "rank", "binary(text) AS bytes")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(length(bytes) - {shape.window // 2}, 1), {stride})) AS start",
        )
        .groupBy("lang", F.expr(f"substring(bytes, start, {shape.window}) AS bytes"))
        .agg(F.expr("bool_or(rank = 1 AND start = 1) AS leads"))
    )
    return (
        windows.orderBy(F.desc("leads"), F.xxhash64("bytes"), "lang", "bytes")
        .limit(sample_windows)
        .toArrow()
    )


def fit_language_id_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    shape: CnnConfig = CnnConfig(),
    sample_windows: int = SAMPLE_WINDOWS,
    windows_per_text: int = WINDOWS_PER_TEXT,
) -> LanguageIdModel:
    """Train on up to ``sample_windows`` distinct windows from rows with a language label and at least one letter.

    Each text contributes at most ``windows_per_text`` windows, spread over its full length. The sample depends
    only on the distinct (text, language) pairs, so it is unaffected by ids, row order, partitioning, duplicate
    rows and texts that are null or contain no letters. Every language is represented unless there are more
    languages than windows.
    """
    labeled = docs.select(
        text_or_empty(text_col).alias("text"),
        F.col(quoted(lang_col)).cast("string").alias("lang"),
    )
    sample = _sample_training_windows(
        labeled.dropna(subset="lang"), shape, sample_windows, windows_per_text
    )
    if not sample.num_rows:
        return LanguageIdModel([], None, shape)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, _, _ = split_into_windows(
        sample["bytes"].cast(pa.binary()).combine_chunks(), shape
    )
    return LanguageIdModel(
        languages.tolist(), train(windows, labels, len(languages), shape), shape
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageIdModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, predicted ``lang_pred`` and probability ``score``, based only on its full text.

    Texts that are null, empty or contain no letters get 'und' with score 0, as does every text if the model
    had no training data. Rows are processed independently, without a shuffle, so duplicate rows and null ids
    are preserved. Empty input returns no rows; other columns are ignored.
    """
    return map_texts(
        select_texts(docs, id_col, text_col),
        model.predict_chunk,
        "lang_pred string, score double",
    )
