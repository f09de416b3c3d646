"""Mix sources to target weights by upsampling and downsampling whole documents, using only Spark expressions.

All documents in a source have the same expected number of copies. Dependent rounding turns these into integers,
so each source meets its target to within half a document, however small the source is. Only ids and sizes are
shuffled to compute the counts, and the sources table is never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedline.functions.text import quoted
from seedline.llm.corpus import split_on_whitespace, text_or_empty
from seedline.llm.pivotal import FAN_IN, apply_dependent_rounding
from seedline.llm.skew import lookup_with_minimal_shuffle
from seedline.operators.joins import lookup
from seedline.operators.ranking import with_running_totals
from seedline.session import scratch_table

# Duplicate rows (same id, source and text) are rounded together in batches of up to this size.
_REPEATS_PER_ITEM = 1024

_DOCUMENT_KEY_COLUMNS = ["group", "fingerprint"]

SourceWeights = Mapping[str | None, float] | Sequence[float]


class MixConfig(NamedTuple):
    """Target composition and size of a data mix.

    ``weights`` maps sources to weights; unlisted sources get 0. If it is a list, the weights are assigned
    round-robin to the sources in code point order, nulls last. The mix has ``volume`` times the word count of
    the corpus, but no source is repeated more than ``max_repeats`` times. Any excess is redistributed by
    weight among the other sources, up to their own caps.
    """

    weights: SourceWeights
    volume: float = 1.0
    max_repeats: int = 3
    seed: int = 0


def _add_document_keys(
    docs: DataFrame, id_col: str, text_col: str, source_col: str, *extra_cols: Column
) -> DataFrame:
    """Key each row by ``group``, a non-null hash of its source, and a ``fingerprint`` of its id and text."""
    doc_id = F.col(quoted(id_col))
    source = F.col(quoted(source_col)).cast("string")
    return docs.select(
        F.unhex(F.coalesce(F.md5(source), F.lit(""))).alias("group"),
        F.struct(
            doc_id.alias("doc_id"), F.xxhash64(text_or_empty(text_col)).alias("hash")
        ).alias("fingerprint"),
        source.alias("source"),
        *extra_cols,
    )


def _with_weights(sources: DataFrame, weights: SourceWeights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("A mix needs at least one weight, and none may be negative.")
    if not isinstance(weights, Mapping):
        numbered = with_running_totals(
            sources, [], [F.asc_nulls_last("source")], {"place": F.lit(1)}
        )
        return numbered.withColumn(
            "weight", F.lit(values)[(F.col("place") - 1) % len(values)]
        ).drop("place")
    weight_by_source = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(weight_by_source)).cast("array<string>"),
        F.lit(list(weight_by_source.values())),
    )
    weight = F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
        weight_map[F.col("source")]
    )
    return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``weight`` and ``target`` word count, given its ``source`` and ``source_size``.

    Uses water-filling: each target is a common level times the weight, capped at the source's ceiling. Sources
    reach their ceilings in order of ceiling-to-weight ratio. Capping any prefix of that order other than the
    correct one underestimates the level, so the true level is the maximum over all prefixes.
    """
    if config.volume < 0 or config.max_repeats < 0:
        raise ValueError(
            "The volume of a mix and its number of repeats may not be negative."
        )
    ceiling = F.col("source_size") * float(config.max_repeats)
    sources = scratch_table(
        _with_weights(sources, config.weights).withColumn("ceiling", ceiling)
    )
    active_sources = sources.filter("weight > 0")
    order_by = [(F.col("ceiling") / F.col("weight")).desc(), "source"]
    running_totals = with_running_totals(
        active_sources,
        [],
        order_by,
        {"open_weight": "weight", "open_ceiling": "ceiling"},
    )
    budget = sources.agg(F.sum("source_size") * float(config.volume)).scalar()
    capped_total = active_sources.agg(F.sum("ceiling")).scalar() - F.col("open_ceiling")
    level = running_totals.agg(
        F.max((budget - capped_total) / F.col("open_weight"))
    ).first()[0]
    return sources.withColumn(
        "target", F.least("ceiling", F.col("weight") * (level or 0.0))
    ).drop("ceiling")


def _allocate_copies(
    docs: DataFrame,
    config: MixConfig,
    id_col: str,
    text_col: str,
    source_col: str,
    fan_in: int,
) -> DataFrame:
    """Compute the ``rounded`` total number of copies for each batch of a document's duplicate ``rows``."""
    size = (
        F.size(split_on_whitespace(text_or_empty(text_col)))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = _add_document_keys(docs, id_col, text_col, source_col, size)
    distinct_docs = scratch_table(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("repeats"))
    )
    sources = distinct_docs.groupBy("group", "source").agg(
        F.expr("sum(size * repeats) AS source_size"),
        F.expr(f"sum(ceil(repeats / {_REPEATS_PER_ITEM})) AS members"),
    )
    targets = compute_source_targets(scratch_table(sources), config).select(
        "group", "source_size", "members", "target"
    )
    sampling_rate = F.least(
        F.expr("if(size > 0, target / source_size, 0)"), F.lit(config.max_repeats)
    )
    items = (
        lookup_with_minimal_shuffle(distinct_docs, targets, "group", "inner")
        .selectExpr(
            "*", f"explode(sequence(0, repeats - 1, {_REPEATS_PER_ITEM})) AS first_row"
        )
        .selectExpr("*", f"least(repeats - first_row, {_REPEATS_PER_ITEM}) AS rows")
        .withColumn("expected", F.col("rows") * sampling_rate)
        .withColumn(
            "draw", F.xxhash64(F.lit(config.seed), *_DOCUMENT_KEY_COLUMNS, "first_row")
        )
        .drop("repeats", "first_row")
    )
    return apply_dependent_rounding(
        items, targets.agg(F.max("members")).first()[0] or 0, fan_in
    )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, source ``target`` and number of ``copies``.

    Sizes count whitespace-delimited words in the full text. A null or empty text has size 0 and is never sampled.
    Null is treated as its own source, distinct from the empty string. Null ids and duplicate rows count like any
    others. Documents of equal size are ordered by a seeded hash of source, id and text, so results are
    deterministic regardless of partitioning. Empty input gives empty output, and other columns are ignored.
    """
    allocations = _allocate_copies(docs, config, id_col, text_col, source_col, fan_in)
    return allocations.selectExpr(
        "*", "explode(sequence(0, rows - 1)) AS repeat"
    ).selectExpr(
        "fingerprint.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "(rounded + repeat) div rows AS copies",
    )


def mix_documents(
    docs: DataFrame,
    config: MixConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Build the mix described by ``plan_mix``, returning one row per sampled copy with all original columns.

    Rows with the same id, source and text are represented by the one that sorts first when cast to a string.
    """
    allocations = _allocate_copies(
        docs, config, id_col, text_col, source_col, fan_in
    ).filter("rounded > 0")
    keyed_rows = _add_document_keys(
        docs, id_col, text_col, source_col, F.struct("*").alias("row")
    )
    deduplicated = keyed_rows.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        F.min_by("row", F.col("row").cast("string")).alias("row")
    )
    sampled = lookup(
        allocations.select(*_DOCUMENT_KEY_COLUMNS, "draw", "rounded"),
        deduplicated,
        _DOCUMENT_KEY_COLUMNS,
        "inner",
    ).repartition("draw")
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "rounded"))).select(
        "row.*"
    )
