"""Tests for source mixing against an iterative reference allocation, and for pivotal rounding guarantees."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from seedline.llm import jobs, pivotal
from seedline.llm.mixing import (
    MixConfig,
    mix_documents,
    plan_mix,
    compute_source_targets,
)
from seedline.sources.tables import create_local_df
from tests.helpers import get_final_plan, get_shared_data_dir, to_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    make_random_text,
    load_shared_table,
)

RECIPE = MixConfig((5, 2, 1))


def corpus(spark, rows):
    conflicting_columns = dict.fromkeys(
        ["size", "group", "target", "copies", "draw", "rounded"], F.lit("extra")
    )
    return documents(spark, rows, ", source string").withColumns(conflicting_columns)


def make_imbalanced_rows():
    rng = random.Random(3)
    sources = rng.choices(
        ["Zoo", "abc", "é", "￿", "😀", "", None], [1, 40, 3, 9, 20, 2, 6], k=400
    )
    rows = [
        (doc_id, make_random_text(doc_id, int(rng.paretovariate(1.2) * 20)), source)
        for doc_id, source in enumerate(sources)
    ]
    return [*rows, (800, " \n", "blank"), *[(*row, "abc") for row in EDGE_CASE_ROWS]]


def compute_capped_allocation(sizes, weights, config):
    """Allocate by weight, repeatedly clamping sources that exceed their cap and redistributing the remainder."""
    allocations = {source: 0.0 for source in sizes if not weights[source]}
    caps = {source: config.max_repeats * size for source, size in sizes.items()}
    while unallocated := [source for source in sizes if source not in allocations]:
        share_per_weight = (
            config.volume * sum(sizes.values()) - sum(allocations.values())
        ) / sum(map(weights.get, unallocated))
        capped = {
            source: caps[source]
            for source in unallocated
            if share_per_weight * weights[source] > caps[source]
        }
        allocations |= capped or {
            source: share_per_weight * weights[source] for source in unallocated
        }
    return allocations


def assert_valid_plan(plan, rows):
    word_counts = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in rows
    ]
    assert Counter((row.doc_id, row.source, row.size) for row in plan) == Counter(
        word_counts
    )
    source_names = sorted(
        {source for _, source, _ in word_counts},
        key=lambda source: (source is None, source),
    )
    sizes = {
        name: sum(size for _, source, size in word_counts if source == name)
        for name in source_names
    }
    targets = compute_capped_allocation(
        sizes,
        {name: RECIPE.weights[i % 3] for i, name in enumerate(source_names)},
        RECIPE,
    )
    for name in source_names:
        source_rows, rate = [row for row in plan if row.source == name], round(
            targets[name] / (sizes[name] or 1), 9
        )
        assert all(
            row.source_size == sizes[name]
            and row.target == pytest.approx(targets[name])
            for row in source_rows
        )
        assert all(
            row.copies in ((math.floor(rate), math.ceil(rate)) if row.size else (0,))
            for row in source_rows
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - targets[name])
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


@pytest.mark.parametrize("volume", [0.5, 2.2, 9])
def test_targets_match_iterative_capped_allocation(spark, volume):
    rng = random.Random(4)
    sizes = {
        f"s{i}": int(rng.paretovariate(1) * 100) * (i % 9 > 0) for i in range(50)
    } | {None: 70}
    weights = {source: rng.choice([0, 1, 2.5, 7]) for source in sizes} | {None: 3}
    config = MixConfig(
        {source: weight for source, weight in weights.items() if weight}, volume
    )
    targets_df = compute_source_targets(
        create_local_df(spark, sizes.items(), "source string, source_size bigint"),
        config,
    )
    assert dict(
        to_sorted_tuples(targets_df.select("source", "target"))
    ) == pytest.approx(compute_capped_allocation(sizes, weights, config))


def test_each_source_is_within_half_a_document_of_target_for_any_partitioning(spark):
    docs_df = corpus(spark, rows := make_imbalanced_rows())
    assert_valid_plan(plan := plan_mix(docs_df, RECIPE, fan_in=4).collect(), rows)
    assert Counter(
        plan_mix(corpus(spark, rows[::-1]).repartition(7), RECIPE, fan_in=4).collect()
    ) == Counter(plan)
    assert Counter(
        plan_mix(docs_df, RECIPE._replace(seed=1), fan_in=4).collect()
    ) != Counter(plan)


def test_mixed_document_counts_match_plan(spark):
    docs_df = corpus(spark, make_imbalanced_rows())
    planned_df = (
        plan_mix(docs_df, RECIPE)
        .filter("copies > 0")
        .groupBy("doc_id", "source")
        .sum("copies")
    )
    mixed_df = mix_documents(docs_df, RECIPE)
    assert mixed_df.columns == docs_df.columns and to_sorted_tuples(
        mixed_df.groupBy("doc_id", "source").count()
    ) == to_sorted_tuples(planned_df)


def test_pivotal_rounding_matches_reference_loop_with_same_random_values(spark):
    items_df = spark.range(90).selectExpr(
        "id % 3 AS group", "xxhash64(id) AS draw", "1 + id * 7 % 40 AS size"
    )
    items_df = items_df.selectExpr(
        "*", "0.05D + pmod(draw, 9) / 10 AS expected", "30 AS members"
    )
    items_df = items_df.selectExpr(
        "*", "shiftrightunsigned(xxhash64(draw, 0), 11) / pow(2, 53) AS luck"
    )
    rounded_rows = pivotal.apply_dependent_rounding(items_df, 30).collect()
    for group in range(3):
        group_rows = sorted(
            (row for row in rounded_rows if row.group == group),
            key=lambda row: (row.size, row.draw),
            reverse=True,
        )
        mass, pivot = {row: row.expected * row.size for row in group_rows}, group_rows[
            0
        ]
        for candidate in group_rows[1:]:
            max_increase = min(pivot.size - mass[pivot], mass[candidate])
            max_decrease = min(mass[pivot], candidate.size - mass[candidate])
            delta = (
                max_increase
                if candidate.luck < max_decrease / (max_increase + max_decrease or 1)
                else -max_decrease
            )
            mass[pivot], mass[candidate] = mass[pivot] + delta, mass[candidate] - delta
            pivot = max(
                pivot, candidate, key=lambda row: min(mass[row], row.size - mass[row])
            )
        assert [row.rounded for row in group_rows] == [
            round(mass[row] / row.size) for row in group_rows
        ]


def test_rounding_is_unbiased_for_all_item_sizes(spark):
    items_df = spark.range(60_000).selectExpr(
        "0 AS group", "xxhash64(id) AS draw", "array(1, 9, 80)[id % 3] AS size"
    )
    items_df = items_df.selectExpr(
        "*", "if(draw % 2 = 0, 0.2D, 1.7D) AS expected", "60000 AS members"
    )
    strata = pivotal.apply_dependent_rounding(items_df, 60_000).groupBy(
        "size", "expected"
    )
    strata = to_sorted_tuples(strata.agg(F.avg("rounded"), F.count("*")))
    assert len(strata) == 6 and all(
        abs(mean - expected) < 0.015 for _, expected, mean, _ in strata
    )
    assert (
        abs(
            sum(
                (mean - expected) * size * count
                for size, expected, mean, count in strata
            )
        )
        <= 40
    )


def test_heavily_duplicated_row_is_rounded_in_batches(spark):
    docs_df = spark.range(9000).selectExpr(
        "if(id < 6000, NULL, id) AS doc_id", "'a b' AS text", "id < 6000 AS source"
    )
    totals_df = (
        plan_mix(docs_df, MixConfig((3, 4)))
        .groupBy("source")
        .agg(F.count("*"), F.sum("copies"), F.max("copies"))
    )
    assert to_sorted_tuples(totals_df) == [
        ("false", 3000, 3857, 2),
        ("true", 6000, 5143, 1),
    ]


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert plan_mix(corpus(spark, []), RECIPE).collect() == []
    assert to_sorted_tuples(plan_mix(corpus(spark, [(1, None, None)]), RECIPE)) == [
        (1, None, 0, 0, 0.0, 0)
    ]
    with pytest.raises(ValueError, match="negative"):
        plan_mix(corpus(spark, []), MixConfig((1, -1)))


def test_job_meets_targets_without_python_workers(spark, monkeypatch):
    query_plans = []
    original_scratch_table = pivotal.scratch_table
    monkeypatch.setattr(
        pivotal,
        "scratch_table",
        lambda df: query_plans.append(get_final_plan(df)) or original_scratch_table(df),
    )
    mix_df = jobs.source_mix(spark, get_shared_data_dir("sf0.01"))
    assert_valid_plan(
        mix_rows := mix_df.collect(),
        to_sorted_tuples(
            load_shared_table("documents").select(["doc_id", "text", "source"])
        ),
    )
    assert all(row.taken == row.size * row.copies <= 3 * row.size for row in mix_rows)
    assert query_plans and not any(
        keyword in plan
        for plan in [*query_plans, get_final_plan(mix_df)]
        for keyword in ("Python", "Arrow")
    )
