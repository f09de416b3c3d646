"""Jobs that run each corpus operator on a full input table.

The input tables are ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text), ``labels``
(doc_id, quality, toxic) and ``conversations`` (conv_id, turn, role, text). Large results are reported as
SHA-256 digests so that runs can be compared without storing their full output.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seedline.llm import (
    bpe,
    chat_template,
    conversation_repair,
    decontamination,
    exact_dedup,
    filter_audit,
    language_id,
    licenses,
    mixing,
    near_dedup,
    pseudonyms,
    reply_trees,
    secret_scan,
    toxicity,
)
from seedline.llm.corpus import is_held_out, read_table

logger = logging.getLogger(__name__)

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Default mixture weights, assigned round-robin to the sources in name order.
MIX_WEIGHTS = (5, 2, 1)

# Session config that holds the pseudonymization key. Spark redacts configs with 'secret' in their name.
PSEUDONYM_KEY_SETTING = "spark.seedline.pseudonyms.secret"
TRIAL_KEY = "public key for trial runs"


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir``, or the ``TOKENIZER_DIR`` environment variable's path."""
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise ValueError(
            f"Pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}."
        )
    return bpe.Vocabulary.read(os.path.join(vocab_dir, VOCABULARY_FILE))


def audit_formatting(
    conversations: DataFrame, turns_per_part: int = chat_template.TURNS_PER_PART
) -> DataFrame:
    """Format linear conversations as single-branch reply trees and return a round-trip audit of the output."""
    formatted = reply_trees.format_threads(
        conversations, turns_per_part
    ).withColumnRenamed("tree_id", "conv_id")
    return chat_template.audit_round_trip(
        formatted, ["conv_id"], F.col("n_turns") > turns_per_part
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation with the chat template and return it with its loss spans."""
    formatted = reply_trees.format_threads(read_table(spark, data_dir, "conversations"))
    return formatted.selectExpr("tree_id AS conv_id", "part", "formatted", "loss_spans")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by identical text and flag the largest id in each group as kept."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram and summarize the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.benchmark_overlap(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a similarity threshold of 0.8."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document using the key from the session config."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, TRIAL_KEY)
    if key == TRIAL_KEY:
        logger.warning(
            "%s is not set, so anyone can undo these pseudonyms.", PSEUDONYM_KEY_SETTING
        )
    return pseudonyms.pseudonymize(read_table(spark, data_dir, "documents"), key)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses named or quoted in each document, their locations and the most restrictive terms."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(size(findings)) AS n_findings",
        "array_join(licenses, ',') AS licenses",
        "terms",
        "to_json(findings) AS findings",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% held-out split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_id_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def _listed(findings: Column) -> Column:
    spans = F.transform(
        findings,
        lambda finding: F.concat_ws(
            ":", finding["kind"], finding["start"], finding["end"]
        ),
    )
    return F.array_join(spans, ",")


def _filter_findings(field: str, *values: str) -> Column:
    return F.filter("findings", lambda finding: finding[field].isin(*values))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, treating the document as a repository and its source as the owner.

    ``spans`` lists every match of the three base patterns, plus any other candidates classified as live.
    """
    scanned = secret_scan.scan_secrets(
        read_table(spark, data_dir, "documents"), "doc_id", "source"
    )
    base_kinds = [detector.kind for detector in secret_scan.BASE_DETECTORS]
    reported = F.filter(
        "findings",
        lambda x: x["kind"].isin(base_kinds) | (x["verdict"] == secret_scan.LIVE),
    )
    return scanned.select(
        "doc_id",
        *[
            F.size(_filter_findings("kind", kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(_listed(_filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        _listed(reported).alias("spans"),
        _listed(_filter_findings("verdict", secret_scan.LIVE)).alias("live_spans"),
        _listed(_filter_findings("verdict", secret_scan.COPIED)).alias("copied_spans"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of the token ids and of the decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(
        docs, load_default_vocabulary(tokenizer_dir), decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the texts or labels of the 25% held-out split."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs.filter(~is_held_out()), labels)
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and labeled documents that each of the five filters removes, per source and ordering."""
    return filter_audit.audit_filters(
        *(read_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the minimum-cost edits that make each conversation's roles alternate, and return the turns and edits."""
    repairs = conversation_repair.repair_conversations(
        read_table(spark, data_dir, "conversations")
    )
    return repairs.select("conv_id", "piece", "edits", "cost", "repaired")


def conversation_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's structural errors and repair cost."""
    repairs = conversation_repair.repair_conversations(
        read_table(spark, data_dir, "conversations")
    )
    return conversation_repair.build_repair_report(repairs)


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: mixing.SourceWeights = MIX_WEIGHTS,
    volume: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return the number of words each document contributes to the mix, including repeats, and its source's target."""
    plan = mixing.plan_mix(
        read_table(spark, data_dir, "documents"),
        mixing.MixConfig(weights, volume, seed=seed),
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def mixed_documents(
    spark: SparkSession,
    data_dir: str,
    weights: mixing.SourceWeights = MIX_WEIGHTS,
    volume: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return the documents in the mix that ``source_mix`` plans, with one row per sampled copy."""
    return mixing.mix_documents(
        read_table(spark, data_dir, "documents"),
        mixing.MixConfig(weights, volume, seed=seed),
    )
