"""Jobs that share a folder share their models, and stopped ones go on where they were."""

import inspect
from concurrent.futures import wait
from unittest.mock import patch

import pytest

from seedline.models import forest, seed_models
from seedline.models.batches import lay_out
from seedline.models.forest import Forest
from seedline.models.forest_errors import out_of_fold_predictions
from seedline.models.model_store import ModelStore, fingerprint
from seedline.models.network import Network
from seedline.plans import favorites, winning_seeds
from seedline.sources.store import StoredTable
from seedline.sources.tables import create_local_df
from tests.helpers import (
    assert_same_rows,
    parametrize_jobs,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture
def own_fits(job_runs, monkeypatch):
    """Wait for the shared runs, whose fits must not be counted or stopped, and stop sharing fits in memory."""
    wait(job_runs.values())
    monkeypatch.setattr(
        winning_seeds, "_fit_forest", inspect.unwrap(winning_seeds._fit_forest)
    )
    monkeypatch.setattr(favorites, "fit_network", inspect.unwrap(favorites.fit_network))


def spy_on_calls(owner, name, stop_when=lambda *arguments: False):
    """Count the calls of a function, and fail those for which ``stop_when`` holds."""
    function = getattr(owner, name)

    def call(*arguments):
        if stop_when(*arguments):
            raise RuntimeError("stopped on purpose")
        return function(*arguments)

    return patch.object(owner, name, autospec=True, side_effect=call)


def list_manifests(output_dir):
    return sorted((output_dir / "models").glob("*/_manifest-*"))


def test_a_fingerprint_follows_values_and_repeats_but_not_order(spark):
    def of(*rows):
        return fingerprint(
            create_local_df(spark, rows, "a string, b string"), ["a", "b"]
        )

    one, other = ("x", None), ("y", "z")
    assert of(one, other) == of(other, one)
    assert len({of(), of(one), of((None, "x")), of(one, one), of(other, other)}) == 5


def test_only_changed_training_rows_or_settings_lead_to_a_new_fit(spark, tmp_path):
    def fit(*winners, trees=2):
        rows = [(seed, "a", "b", 1, 2, "final", None) for seed in winners]
        schema = "winning_seed int, favorite string, underdog string, high_seed int, low_seed int, round string"
        games = create_local_df(spark, rows, f"{schema}, region string")
        seed_models.SeedModels.fit(games, trees, models=ModelStore(spark, tmp_path))
        return [
            sum(kind in path.parent.name for path in list_manifests(tmp_path))
            for kind in ("forest", "naive_bayes")
        ]

    assert [fit(1, 1, 2), fit(2, 1, 1), fit(1, 2, 2), fit(1, 2, 2, trees=3)] == [
        [1, 1],
        [1, 1],
        [2, 2],
        [3, 2],
    ]


def test_a_stopped_cross_validation_loses_one_fold_at_most(spark, tmp_path, own_fits):
    rows = spark.range(90).selectExpr("id", "id % 2 AS signal", "int(id % 2) AS label")

    def validate():
        return out_of_fold_predictions(
            rows, "label", ["signal"], "id", trees=3, models=ModelStore(spark, tmp_path)
        )

    with spy_on_calls(
        forest, "grow_trees", lambda *_: grown.call_count == 3
    ) as grown, pytest.raises(RuntimeError):
        validate()
    with spy_on_calls(forest, "grow_trees") as grown, spy_on_calls(
        Forest, "predict"
    ) as asked:
        picks = validate()
    assert (grown.call_count, asked.call_count) == (1, 1)
    assert to_sorted_tuples(picks.select("id", "predicted")) == [
        (number, number % 2) for number in range(90)
    ]


@parametrize_jobs("predict_winning_seed", "awkward")
def test_later_jobs_answer_alike_from_the_stored_models(spark, outcome, own_fits):
    def run(job):
        return job(spark, outcome.data_dir, outcome.output_dir)

    def report(name):
        return StoredTable(spark, outcome.output_dir / "winning_seed" / name).read()

    stored = list_manifests(outcome.output_dir)
    assert_same_rows(run(winning_seeds.compare_models), report("ranking"))
    assert_same_rows(run(winning_seeds.forest_error_estimate), report("forest_errors"))
    for job in (
        winning_seeds.forest_impurity_importance,
        winning_seeds.forest_permutation_importance,
    ):
        assert_same_rows(run(job).drop("place"), report(job.__name__))
    picks = run(winning_seeds.forest_predict).selectExpr(
        "history_id", "predicted_seed AS forest"
    )
    assert_same_rows(picks, outcome.rows.select(picks.columns))
    assert_same_rows(run(winning_seeds.predict_winning_seed), outcome.rows)
    assert list_manifests(outcome.output_dir) == stored and len(stored) == 2


def test_a_job_refits_when_its_input_changes(spark, tmp_path, own_fits):
    for winner, forests in [(3, 1), (5, 2)]:
        games = [
            {"history_id": number, "winning_seed": winner, "losing_seed": 9}
            for number in range(20)
        ]
        picks = winning_seeds.forest_predict(
            spark, write_tables(tmp_path / "in", game_history=games), tmp_path, 2
        )
        assert (
            to_sorted_tuples(picks.select("predicted_seed").distinct()) == [(winner,)]
            and len(list_manifests(tmp_path)) == forests
        )


@parametrize_jobs("predict_favorite_basic", "planted")
def test_a_job_stopped_at_pass_100_resumes_to_the_same_probabilities(
    spark, outcome, own_fits, tmp_path
):
    def run():
        return to_sorted_tuples(
            favorites.predict_favorite_basic(spark, outcome.data_dir, tmp_path)
        )

    with spy_on_calls(
        Network, "_one_pass", lambda network, _: network.passes == 100
    ), pytest.raises(RuntimeError):
        run()
    for passes_left in (256 - 64, 0):
        with spy_on_calls(Network, "_one_pass") as trained:
            assert run() == to_sorted_tuples(outcome.rows)
        assert trained.call_count == passes_left


def test_all_budgets_of_a_sweep_share_one_training_run_per_network(
    spark, data_dirs, own_fits
):
    def sweep(*budgets):
        return favorites.network_pass_sweep(
            spark, data_dirs["planted"], budgets=budgets, settings={"hidden": [4]}
        )

    with patch("seedline.models.network.lay_out", wraps=lay_out) as packed:
        together = sweep(3, 0, 1, 2)
    assert packed.call_count == 2
    found = {row[:2]: row[2:] for row in to_sorted_tuples(together)}
    assert list(found) == [
        (variant, passes) for variant in ("basic", "detailed") for passes in (1, 2, 3)
    ]
    assert [found["basic", 2], found["detailed", 2]] == [
        pytest.approx(row[2:]) for row in to_sorted_tuples(sweep(2))
    ]
