"""Match learned terms against texts, for any vocabulary size.

A small vocabulary is embedded in the ensemble and sent to every task. A larger one stays in a table that is joined
to each text's terms, so a task loads only the terms its texts contain. Both strategies produce the same features.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seedline.llm.arrays import to_list_array, map_texts, counts_to_offsets
from seedline.llm.corpus import materialize_with_row_ids
from seedline.llm.skew import salted_lookup
from seedline.llm.toxicity_voters import (
    SHARED_HASH_SLOTS,
    TERM_BITS,
    VoterEnsemble,
    TextFeatures,
    get_seed_terms,
    terms,
)
from seedline.llm.words import Words
from seedline.operators.joins import lookup
from seedline.session import scratch_table

# Maximum vocabulary size (about 10 MB) that is sent in full to every task.
CARRIED_TERMS = 250_000


def build_voter_ensemble(
    learned_terms: DataFrame, dedicated_slots: int
) -> tuple[VoterEnsemble, DataFrame | None]:
    """Build an ensemble from ``term``, ``evidence`` and ``listed`` columns; also return a term table if one is needed.

    Above ``CARRIED_TERMS`` terms, the ensemble holds only the top ``dedicated_slots`` terms plus one representative
    per occupied shared slot, which gives it the same feature space as an ensemble of all terms.
    """
    learned_terms = scratch_table(learned_terms)
    ranked = learned_terms.orderBy(F.desc("evidence"), "term")
    if learned_terms.count() <= CARRIED_TERMS:
        collected_terms = ranked.limit(CARRIED_TERMS).toArrow()
        terms_df = None
        slot_representatives = np.empty(0, np.int64)
    else:
        top_terms = scratch_table(ranked.limit(dedicated_slots))
        collected_terms = top_terms.toArrow()
        terms_df = learned_terms.drop("evidence")
        dedicated_slots = collected_terms.num_rows
        remaining_terms = lookup(
            learned_terms, top_terms.select("term"), ["term"], "left_anti"
        )
        by_slot = remaining_terms.filter(
            ~F.col("term").isin(get_seed_terms()[1].tolist())
        ).groupBy(F.col("term") % SHARED_HASH_SLOTS)
        slot_representatives = (
            by_slot.agg(F.min("term").alias("term")).toArrow()["term"].to_numpy()
        )
    lexicon_terms = collected_terms["term"].filter(collected_terms["listed"]).to_numpy()
    return (
        VoterEnsemble(
            np.concatenate([collected_terms["term"].to_numpy(), slot_representatives]),
            lexicon_terms,
            dedicated_slots,
        ),
        terms_df,
    )


def _distinct_terms(texts: pa.StringArray) -> list[pa.Array]:
    pair_keys = np.unique(
        np.concatenate(
            [
                (text_idx << TERM_BITS) | term
                for text_idx, term in terms(Words.of_any_script(texts))
            ]
        )
    )
    text_idx, term = np.divmod(pair_keys, 1 << TERM_BITS)
    return [
        to_list_array(
            counts_to_offsets(np.bincount(text_idx, minlength=len(texts))), term
        )
    ]


def map_text_features(
    df: DataFrame,
    ensemble: VoterEnsemble,
    terms_df: DataFrame | None,
    kernel: Callable[[TextFeatures], Sequence[pa.Array]],
    added_schema: str | StructType,
) -> DataFrame:
    """Like ``map_texts``, but pass ``kernel`` the features extracted by ``ensemble``, extended with ``terms_df``."""
    if terms_df is None:
        return map_texts(df, lambda chunk: kernel(ensemble.read(chunk)), added_schema)

    def apply_kernel(
        chunk: pa.StringArray, matched_terms: pa.ListArray
    ) -> Sequence[pa.Array]:
        term, in_lexicon = matched_terms.flatten().flatten()
        return kernel(
            ensemble.extended(term.to_numpy(), term.filter(in_lexicon).to_numpy()).read(
                chunk
            )
        )

    df = materialize_with_row_ids(df)
    row_terms = scratch_table(
        map_texts(df.select("row_id", "text"), _distinct_terms, "terms array<bigint>")
    )
    matches = salted_lookup(
        row_terms.selectExpr("row_id", "explode(terms) AS term"),
        terms_df,
        ["term"],
        "inner",
    )
    matches_by_row = matches.groupBy("row_id").agg(
        F.expr("collect_list(struct(term, listed)) AS known")
    )
    return map_texts(
        lookup(df, matches_by_row, ["row_id"]).drop("row_id"),
        apply_kernel,
        added_schema,
        beside=["known"],
    )
