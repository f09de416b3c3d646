"""Audit overlap between document filters: removals per ordering, unique removals and labeled documents lost.

Each document gets a bitmask with one bit per failed filter. The mask is independent of filter order, so
the row counts per mask are enough to derive the metrics for every ordering.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedline.functions.text import quoted
from seedline.llm.corpus import select_texts, split_on_whitespace, text_or_empty
from seedline.llm.skew import lookup_with_minimal_shuffle, salted_lookup
from seedline.operators.joins import HotKeys, stack
from seedline.session import scratch_table, task_count

# Maps each filter's letter to a predicate on (text, words) that is true when the document fails the filter.
Filters = Mapping[str, Callable[[Column, Column], Column]]

TEXT_FILTERS: Filters = {
    "A": lambda text, words: F.size(words) < 50,
    "B": lambda text, words: F.size(F.array_distinct(words)) * 100.0
    < F.size(words) * 65.0,
    "C": lambda text, words: F.regexp_count(text, F.lit("[A-Z]")) * 100.0
    > F.length(text) * 5.0,
    "D": lambda text, words: text.rlike("[#$%&*|]"),
}

# Letter of the duplicate filter, which a document fails if another with a smaller id has the same text.
COPY_FILTER = "E"

# The report has one row per ordering and step: 35,280 per part for seven filters, and nine times that for eight.
MOST_FILTERS = 7


def _text_hash() -> Column:
    return F.xxhash64("text")


def find_duplicate_rows(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """Return the rows of ``texts`` that share their ``hash`` and ``text`` with a row that has a smaller ``doc_id``.

    ``hashes`` is a materialized table with the ``hash`` of every row; only texts with a repeated hash are
    shuffled. Comparing against the minimum id is sufficient, so the right side of the join has one row per
    text, replicated across all salts for hot keys.
    """
    repeated_hashes = scratch_table(
        hashes.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidates = lookup_with_minimal_shuffle(
        texts, repeated_hashes, "hash", "left_semi"
    )
    is_hot = F.xxhash64("hash").isin(HotKeys(hashes, ["hash"]).hashes)
    num_salts = F.when(is_hot, task_count(texts.sparkSession)).otherwise(1)
    min_ids = candidates.groupBy("hash", "text").agg(F.min("doc_id"))
    min_ids = min_ids.withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    join_condition = "hash = first_hash AND text = first_text AND salt = first_salt AND first_id < doc_id"
    return (
        candidates.withColumn("salt", F.spark_partition_id() % num_salts)
        .join(
            min_ids.toDF("first_hash", "first_text", "first_id", "first_salt"),
            F.expr(join_condition),
            "left_semi",
        )
        .drop("salt")
    )


def compute_filter_failures(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "source",
    filters: Filters = TEXT_FILTERS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``part``, bitmask of ``failed`` filters and row count (``rows``).

    Bit 0 is the first entry of ``filters``. The duplicate filter uses the bit after the last entry and
    compares across all parts. A null text or part is treated as an empty string, texts are not truncated,
    and a predicate that evaluates to null counts as a pass. Rows with the same id, text and part form one
    document and do not trigger the duplicate filter. A null id is neither smaller nor larger than any other
    id. Empty input returns no rows; other columns are ignored.
    """
    texts = select_texts(
        docs, id_col, text_col, text_or_empty(part_col).alias("part")
    ).withColumn("hash", _text_hash())
    doc_keys = ["doc_id", "part", F.xxhash64("text", "doc_id").alias("version")]
    bits = [
        F.when(predicate(F.col("text"), F.col("words")), 1 << index).otherwise(0)
        for index, predicate in enumerate(filters.values())
    ]
    tokenized = texts.withColumn("words", split_on_whitespace("text"))
    masks = scratch_table(
        tokenized.select(
            *doc_keys,
            "hash",
            sum(bits, F.lit(0)).alias("failed"),
            F.lit(1).alias("rows"),
        )
    )
    duplicates = find_duplicate_rows(texts, masks).select(
        *doc_keys, F.lit(1 << len(filters)).alias("failed")
    )
    grouped = stack([masks, duplicates]).groupBy("doc_id", "part", "version")
    return scratch_table(
        grouped.agg(
            F.bit_or("failed").alias("failed"), F.sum("rows").alias("rows")
        ).drop("version")
    )


def _count_failure_combinations(
    failures: DataFrame, labels: DataFrame, id_col: str
) -> DataFrame:
    """Return, per part, an array of the ``rows``, ``good`` and ``toxic`` counts for each ``failed`` bitmask."""
    doc_labels = labels.groupBy(
        F.col(quoted(id_col)).cast(failures.schema["doc_id"].dataType).alias("doc_id")
    )
    doc_labels = doc_labels.agg(
        F.expr("bool_or(quality = 1) AS good"), F.expr("bool_or(toxic = 1) AS toxic")
    )
    label_counts = [
        F.expr(f"sum(if({name}, rows, 0)) AS {name}") for name in ("good", "toxic")
    ]
    return (
        salted_lookup(failures, doc_labels, ["doc_id"])
        .groupBy("part", "failed")
        .agg(F.expr("sum(rows) AS rows"), *label_counts)
        .groupBy("part")
        .agg(F.expr("collect_list(struct(failed, rows, good, toxic)) AS combinations"))
    )


def _total(value_expr: str, condition: str) -> str:
    return f"aggregate(combinations, 0L, (total, it) -> total + if({condition}, {value_expr}, 0))"


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "source",
    filters: Filters = TEXT_FILTERS,
) -> DataFrame:
    """Count rows per ``part``, ``filter_order`` and ``step`` for ``filters`` and the duplicate filter.

    The metrics, which include zero counts, are:

    - ``kept``: rows remaining after the step.
    - ``removed``: rows removed by the step.
    - ``redundant``: rows that fail the step's filter but were removed by an earlier step.
    - ``unique_fails``: rows that fail only the step's filter.
    - ``good_lost``, ``toxic_lost``: removed rows whose ``quality`` or ``toxic``, respectively, is 1 in any
      row of ``labels``. Null and missing labels count toward neither.
    - ``shapley``: the filter's removals summed over all orderings, which equals its Shapley value times
      the number of orderings.

    Duplicate rows are each counted; other edge cases are handled as in ``compute_filter_failures``.
    """
    letters = "".join([*filters, COPY_FILTER])
    if not len(set(letters)) == len(letters) == len(filters) + 1 <= MOST_FILTERS:
        raise ValueError(
            f"Name up to {MOST_FILTERS - 1} filters, each by one letter other than {COPY_FILTER}."
        )
    orderings = F.split(F.lit("\n".join(map("".join, permutations(letters)))), "\n")
    bit_by_letter = F.create_map(
        *[F.lit(item) for i, letter in enumerate(letters) for item in (letter, 1 << i)]
    )
    steps = (
        _count_failure_combinations(
            compute_filter_failures(docs, id_col, text_col, part_col, filters),
            labels,
            id_col,
        )
        .withColumn("filter_order", F.explode(orderings))
        .withColumn(
            "bits",
            F.transform(
                F.split("filter_order", ""), lambda letter: bit_by_letter[letter]
            ),
        )
        .selectExpr("*", "posexplode(bits) AS (done, own)")
        .selectExpr(
            "*",
            "aggregate(slice(bits, 1, done), 0, (mask, bit) -> mask | bit) AS earlier",
        )
    )
    removed_at_step = "it.failed & (earlier | own) = own"
    # Among the filters that a document fails, each one runs first in an equal share of the orderings.
    shapley_contribution = (
        f"it.rows * ({math.factorial(len(letters))} div bit_count(it.failed))"
    )
    return steps.selectExpr(
        "part",
        "filter_order",
        "done + 1 AS step",
        f"{_total('it.rows', 'it.failed & (earlier | own) = 0')} AS kept",
        f"{_total('it.rows', removed_at_step)} AS removed",
        f"{_total('it.rows', 'it.failed & own != 0 AND it.failed & earlier != 0')} AS redundant",
        f"{_total('it.rows', 'it.failed = own')} AS unique_fails",
        f"{_total('it.good', removed_at_step)} AS good_lost",
        f"{_total('it.toxic', removed_at_step)} AS toxic_lost",
        f"{_total(shapley_contribution, 'it.failed & own != 0')} AS shapley",
    )
