"""Test decision trees and bootstrap samples against pure-Python reference results on synthetic categorical data."""

import json
import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from seedline.models.cells import Cells, levels
from seedline.models.forest import Forest, permute_each_feature
from seedline.models.forest_errors import out_of_bag_votes, out_of_bag_predictions
from seedline.session import materialize
from seedline.sources.tables import create_local_df
from tests.helpers import get_final_plan, to_sorted_tuples

SCHEMA = "id bigint, color string, size int, label int"
FEATURES = ["color", "size"]
COLORS = ["red", "Red", "", None, 'a"b']


def make_noisy_rows(classes):
    rng = random.Random(len(classes))
    feature_pairs = [(rng.randrange(5), rng.randrange(4)) for _ in range(150)]
    labels = [
        classes[(color + size // 2 + (rng.random() < 0.3)) % len(classes)]
        for color, size in feature_pairs
    ]
    return [
        (row_id, COLORS[color], size, labels[row_id])
        for row_id, (color, size) in enumerate(feature_pairs)
    ]


def impurity(labels):
    """Return the Gini impurity weighted by the number of samples."""
    return len(labels) - sum(count**2 for count in Counter(labels).values()) / len(
        labels
    )


def gain(samples, feature, left_values):
    child_labels = [
        [row["label"] for row in samples if (row[feature] in left_values) == is_left]
        for is_left in (True, False)
    ]
    return impurity(child_labels[0] + child_labels[1]) - sum(
        map(impurity, child_labels)
    )


def compute_best_gain(samples):
    categories = {feature: {row[feature] for row in samples} for feature in FEATURES}
    splits = (
        (name, left)
        for name, values in categories.items()
        for n in range(1, len(values))
        for left in combinations(values, n)
    )
    return max((gain(samples, *split) for split in splits), default=0)


def find_leaf(tree, row):
    node = tree[""]
    while node.feature:
        node = tree[
            node.path
            + ("L" if row[node.feature] in json.loads(node.left_values) else "R")
        ]
    return node


def commonest(labels):
    return min(
        Counter(labels).items(), key=lambda item: (-item[1], item[0]), default=(None, 0)
    )


@pytest.fixture(
    scope="module",
    params=["two classes in one block", "three classes in shuffled blocks"],
)
def grown(request, spark):
    """Yield a small fitted forest, its cells, exported nodes by tree and path, and votes joined to feature values."""
    with pytest.MonkeyPatch.context() as patch:
        if force_shuffle := "shuffled" in request.param:
            patch.setattr("seedline.models.cells.BLOCK_CELLS", 8)
            patch.setattr("seedline.models.cells.BROADCAST_CELLS", 0)
        cells = Cells.count(
            create_local_df(
                spark, make_noisy_rows([-1, 4, 9][: 2 + force_shuffle]), SCHEMA
            ),
            "label",
            FEATURES,
        )
        forest = Forest.fit(cells, trees=12)
        nodes = forest.export(cells).collect()
        trees = {
            tree_id: {node.path: node for node in nodes if node.tree == tree_id}
            for tree_id in range(1, 13)
        }
        assert len(nodes) == sum(map(len, trees.values()))
        features_df = cells.table.selectExpr(
            "levels", "label", "values[0] AS color", "values[1] AS size"
        )
        yield forest, cells, trees, out_of_bag_votes(forest, cells).join(
            features_df, ["levels", "label"]
        ).collect()


def test_node_stats_match_reference_and_leaves_have_no_remaining_gain(grown):
    forest, _, trees, cell_votes = grown
    gains = Counter()
    for tree_id, tree in trees.items():
        for path, node in tree.items():
            node_cells = [
                cell
                for cell in cell_votes
                if cell.tree == tree_id and find_leaf(tree, cell).path.startswith(path)
            ]
            samples = [cell for cell in node_cells for _ in range(cell.draws)]
            labels = [cell.label for cell in samples]
            assert (node.draws, node.train_rows) == (
                len(samples),
                sum(cell.rows for cell in node_cells),
            )
            assert (node.gini, node.predicted) == (
                pytest.approx(impurity(labels) / len(labels)),
                commonest(labels)[0],
            )
            split_gain = (
                gain(samples, node.feature, json.loads(node.left_values))
                if node.feature
                else 0
            )
            assert (
                (split_gain > 1e-9)
                == (compute_best_gain(samples) > 1e-9)
                == bool(node.feature)
                == (f"{path}L" in tree)
            )
            assert len(forest.classes) > 2 or split_gain == pytest.approx(
                compute_best_gain(samples), abs=1e-9
            )
            gains[node.feature] += split_gain
    expected_importance = {name: gains[name] / gains.total() for name in FEATURES}
    assert dict(
        to_sorted_tuples(forest.impurity_importance().drop("train_rows"))
    ) == pytest.approx(expected_importance)


def test_predictions_match_majority_vote_of_exported_trees(spark, grown):
    forest, cells, trees, _ = grown
    rows = [
        (0, color, size, 0)
        for color in [*COLORS, "unseen"]
        for size in (0, 1, 2, 3, 77, None)
    ]
    restored = Forest.from_export(forest.export(cells), "label", FEATURES)
    predictions, restored_predictions = (
        to_sorted_tuples(model.predict(create_local_df(spark, rows, SCHEMA)))
        for model in (forest, restored)
    )
    assert predictions == restored_predictions and len(predictions) == len(rows)
    for _, color, size, _, predicted, support in predictions:
        sample = {"color": color, "size": None if size is None else str(size)}
        assert (predicted, round(support * 12)) == commonest(
            find_leaf(tree, sample).predicted for tree in trees.values()
        )


def test_out_of_bag_predictions_use_only_trees_that_did_not_sample_the_row(grown):
    forest, cells, trees, cell_votes = grown
    votes_by_row = {}
    for cell in cell_votes:
        assert cell.vote == find_leaf(trees[cell.tree], cell).predicted
        assert 0 <= cell.rows - cell.left_out <= cell.draws and (cell.draws == 0) == (
            cell.left_out == cell.rows
        )
        for row_index in range(cell.rows):
            is_out_of_bag = (row_index - cell.start) % cell.rows < cell.left_out
            votes_by_row.setdefault((*cell.levels, cell.label, row_index), []).extend(
                [cell.vote] * is_out_of_bag
            )
    actual = [
        ((*run.levels, run.label, run.first_row + offset), run.predicted)
        for run in out_of_bag_predictions(forest, cells).collect()
        for offset in range(run.games)
    ]
    assert len(actual) == 150 and dict(actual) == {
        row_key: commonest(votes)[0] for row_key, votes in votes_by_row.items()
    }


def test_impurity_importance_matches_manual_calculation(spark, monkeypatch):
    # With each row sampled once, the root has class counts (4, 4) and weighted impurity 4. Splitting on color gives
    # (3, 0) and (1, 4), with impurities 0 and 1.6, for a gain of 2.4. Splitting on size then gives pure leaves and
    # gains the remaining 1.6.
    identity_sample = F.expr(
        "transform(cells, cell -> struct(cell.rows AS draws, 0L AS left_out))"
    )
    monkeypatch.setattr("seedline.models.cells._samples", lambda seed: identity_sample)
    rows = [(0, "red", 1, 0)] * 3 + [(0, "blue", 2, 0)] + [(0, "blue", 1, 1)] * 4
    forest = Forest.fit(
        Cells.count(create_local_df(spark, rows, SCHEMA), "label", FEATURES), trees=2
    )
    assert to_sorted_tuples(forest.impurity_importance()) == [
        ("color", 8, pytest.approx(0.6)),
        ("size", 8, pytest.approx(0.4)),
    ]


def test_small_trees_fit_without_shuffles_and_match_shuffled_fit(spark, monkeypatch):
    shuffle_counts = []

    def materialize_spy(df):
        if "children" in df.columns:
            shuffle_counts.append(
                df._jdf.queryExecution().executedPlan().toString().count("Exchange")
            )
        return materialize(df)

    monkeypatch.setattr("seedline.models.tree_growth.materialize", materialize_spy)
    monkeypatch.setattr("seedline.models.cells.BLOCK_CELLS", 1000)
    monkeypatch.setattr("seedline.models.tree_growth._PAIRS_PER_TASK", 100)
    cells = Cells.count(
        create_local_df(spark, make_noisy_rows([1, 2, 3]), SCHEMA), "label", FEATURES
    )
    unshuffled_trees = Forest.fit(cells, trees=6, depth=3).trees.collect()
    assert (
        shuffle_counts == [0] * 4
        and spark.conf.get("spark.sql.adaptive.enabled") == "true"
    )
    monkeypatch.setattr("seedline.models.tree_growth.block_count", lambda size: 2)
    assert sorted(Forest.fit(cells, trees=6, depth=3).trees.collect()) == sorted(
        unshuffled_trees
    ) and all(shuffle_counts[4:])


def test_multi_block_trees_are_not_broadcast_and_match_with_and_without_shuffles(
    spark, monkeypatch
):
    def fit_and_capture_plans(blocks_in_place):
        plans = []

        def materialize_spy(df):
            materialized_df = materialize(df)
            if "children" in df.columns:
                plans.append(df._jdf.queryExecution().executedPlan().toString())
            return materialized_df

        monkeypatch.setattr("seedline.models.tree_growth.materialize", materialize_spy)
        monkeypatch.setattr(
            "seedline.models.tree_growth._BLOCKS_IN_PLACE", blocks_in_place
        )
        return sorted(Forest.fit(cells, trees=4).trees.collect()), "".join(plans)

    monkeypatch.setattr("seedline.models.cells.BLOCK_CELLS", 8)
    cells = Cells.count(
        create_local_df(spark, make_noisy_rows([1, 2, 3]), SCHEMA), "label", FEATURES
    )
    (shuffled_trees, shuffled_plans), (unshuffled_trees, unshuffled_plans) = (
        fit_and_capture_plans(1),
        fit_and_capture_plans(16),
    )
    assert "Exchange" in shuffled_plans and "Broadcast" not in shuffled_plans
    assert unshuffled_trees == shuffled_trees and "Exchange" not in unshuffled_plans


def test_export_broadcasts_cell_blocks_but_not_nodes(spark, monkeypatch):
    monkeypatch.setattr("seedline.models.cells.BROADCAST_CELLS", 1000)
    cells = Cells.count(
        create_local_df(spark, make_noisy_rows([1, 2]), SCHEMA), "label", FEATURES
    )
    plan = get_final_plan(Forest.fit(cells, trees=3, depth=2).export(cells))
    assert (
        plan.count("BroadcastHashJoin") == plan.count("BroadcastHashJoin [block") == 1
    )


def test_predictions_are_not_broadcast_above_cell_threshold_regardless_of_file_size(
    spark, monkeypatch
):
    monkeypatch.setattr("seedline.models.cells.BROADCAST_CELLS", 1000)
    df = create_local_df(spark, make_noisy_rows([1, 2]), SCHEMA)
    forest = Forest.fit(Cells.count(df, "label", FEATURES), trees=3, depth=1)
    below_threshold_df = forest.predict(df)
    monkeypatch.setattr("seedline.models.cells.BROADCAST_CELLS", 2)
    above_threshold_df = forest.predict(df)
    assert "Broadcast" in get_final_plan(
        below_threshold_df
    ) and "Broadcast" not in get_final_plan(above_threshold_df)
    assert Counter(above_threshold_df.collect()) == Counter(
        below_threshold_df.collect()
    )


def test_permutation_importance_does_not_broadcast_predictions(spark):
    df = create_local_df(spark, make_noisy_rows([1, 2]), SCHEMA)
    forest = Forest.fit(Cells.count(df, "label", FEATURES), trees=3, depth=1)
    importance_df = forest.permutation_importance(df, "id")
    assert "Broadcast" not in get_final_plan(importance_df)
    predictions = forest.predict(permute_each_feature(df, FEATURES, "id")).collect()
    correct_counts = Counter(
        row.feature for row in predictions if row.predicted == row.label
    )
    actual = to_sorted_tuples(importance_df.drop("importance"))
    assert actual == [
        (name, 150, correct_counts[None] / 150, correct_counts[name] / 150)
        for name in FEATURES
    ]


def make_exponential_cells(spark, num_classes):
    """Build cells representing up to a trillion rows each, with one color per class and doubling row counts."""
    rows = [([str(label)], label, 100 << label) for label in range(num_classes)]
    df = create_local_df(spark, rows, "values array<string>, label int, rows bigint")
    df = df.select("values", levels(["label"]).alias("levels"), "label", "rows")
    return Cells(
        ["color"],
        "label",
        df,
        list(range(num_classes)),
        num_classes,
        sum(row[2] for row in rows),
        f"stairs-{num_classes}",
    )


def test_bootstrap_moments_match_row_level_sampling_at_any_scale(spark):
    tree_ids_df = spark.range(1, 2001).selectExpr("int(id) AS tree")
    samples_df = (
        make_exponential_cells(spark, 34)
        .resamples(tree_ids_df, 2000, seed=3)
        .selectExpr("inline(arrays_zip(cells, samples))")
    )
    by_cell = samples_df.select("cells.rows", "samples.*").groupBy("rows")
    moments_df = by_cell.agg(F.avg("draws"), F.avg("left_out"), F.std("draws"))
    for row_count, mean_draws, mean_out_of_bag, stddev_draws in to_sorted_tuples(
        moments_df
    ):
        assert (mean_draws, mean_out_of_bag) == pytest.approx(
            (row_count, row_count / math.e), rel=0.01
        )
        assert stddev_draws == pytest.approx(math.sqrt(row_count), rel=0.07)


def test_depth_is_unlimited_unless_specified(spark):
    assert to_sorted_tuples(
        Forest.fit(make_exponential_cells(spark, 34), trees=1).nodes.agg(F.max("depth"))
    ) == [(33,)]
    assert to_sorted_tuples(
        Forest.fit(make_exponential_cells(spark, 34), trees=1, depth=2).nodes.agg(
            F.max("depth")
        )
    ) == [(2,)]


@pytest.mark.parametrize("circle_size", [1000, 7])
def test_permutes_each_feature_and_preserves_other_columns(spark, circle_size):
    rows = [
        (row_id, None if row_id % 9 == 0 else f"c{row_id}", row_id, 0)
        for row_id in range(300)
    ]
    permuted_rows = permute_each_feature(
        create_local_df(spark, rows, SCHEMA), FEATURES, "id", circle_size=circle_size
    ).collect()
    for feature in [None, *FEATURES]:
        columns = zip(
            *sorted(
                (row[:4] for row in permuted_rows if row.feature == feature),
                key=lambda row: row[0],
            )
        )
        for name, after, before in zip(
            ["id", *FEATURES, "label"], columns, zip(*rows), strict=True
        ):
            changed_count = sum(new != old for new, old in zip(after, before))
            assert Counter(after) == Counter(before) and (
                changed_count > 280 if name == feature else changed_count == 0
            )
