"""Winning-seed model jobs: upcoming-game predictions, holdout evaluation and comparison with the neural network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedline.functions.seeds import SEEDS
from seedline.models.forest import TREES, MaxDepth
from seedline.models.model_store import ModelStore
from seedline.models.network import DEFAULT_EPOCHS
from seedline.models.seed_models import LABEL_COLUMN, MODELS, SeedModels
from seedline.operators import evaluation
from seedline.operators.history import GAME_CONTENT_COLUMNS, filter_valid_seeds
from seedline.operators.joins import lookup
from seedline.operators.splits import (
    SPLIT_SEED,
    TEST,
    TRAIN,
    TRAIN_FRACTION,
    distinct_holdout,
    split_by_exact_fraction,
    is_train,
)
from seedline.operators.tournaments import opening_games
from seedline.plans.favorites import fit_network
from seedline.plans.history import history_features
from seedline.plans.matchups import BASIC
from seedline.plans.quality import reconcile_history_and_results
from seedline.session import run_in_parallel, resolve_output_dir, scratch_table
from seedline.sources import deliveries
from seedline.sources.store import store, store_all
from seedline.sources.tables import load_tables


def predict_upcoming_games(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = TREES,
    depth: MaxDepth = None,
    refit: bool = True,
) -> DataFrame:
    """Predict the winning seed of each first-round game derived from the delivered seedings, using saved models.

    The models are fitted on the full history and saved to ``seed_models``. If ``refit`` is false, the existing
    models are loaded and the history is not read. Predictions are written to ``upcoming_games``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    if refit:
        history = filter_valid_seeds(history_features(spark, data_dir))
        SeedModels.fit(history, trees, depth, ModelStore(spark, output_path)).save(
            f"{output_path}/seed_models"
        )
    files, teams, seasons = load_tables(
        spark, data_dir, "delivered_files", "teams", "seasons"
    )
    seedings, _ = deliveries.separate_lines(
        deliveries.read_lines(files, deliveries.SEEDINGS)
    )
    games = scratch_table(opening_games(seedings, teams, seasons))
    predictions = SeedModels.load(spark, f"{output_path}/seed_models").predict(games)
    report = predictions.selectExpr(
        *(
            "season",
            "league_id",
            "region_letter",
            "region",
            "high_team_id",
            "high_seed",
            "low_team_id",
            "low_seed",
        ),
        *("bayes_all AS bayes_seed", "posterior", "forest AS forest_seed", "support"),
    )
    return store(report, output_path, "upcoming_games")


def evaluate_on_distinct_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = TRAIN_FRACTION,
    seed: int = SPLIT_SEED,
    trees: int = TREES,
    depth: MaxDepth = None,
) -> DataFrame:
    """Train the four models on an exact fraction of the history and evaluate them on a deduplicated holdout set.

    Duplicates of a training game or an earlier test game get the split 'repeat' and null predictions.
    Writes the predictions, each model's confusion matrix and the model ranking to ``distinct_holdout``.
    """
    output_path = f"{resolve_output_dir(spark, output_dir)}/distinct_holdout"
    split_df = split_by_exact_fraction(
        history_features(spark, data_dir), "history_id", fraction, seed
    )
    holdout_ids = distinct_holdout(split_df, "history_id", GAME_CONTENT_COLUMNS).select(
        "history_id", F.lit(True).alias("unseen")
    )
    split_col = (
        F.when(is_train(), TRAIN).when(F.col("unseen"), TEST).otherwise("repeat")
    )
    split_df = scratch_table(
        lookup(split_df, holdout_ids, ["history_id"]).withColumn("split", split_col)
    )

    games = filter_valid_seeds(split_df)
    models = SeedModels.fit(
        games.filter(is_train()), trees, depth, ModelStore(spark, output_dir)
    )
    predictions = models.predict(games.filter(F.col("split") == TEST))
    all_rows = lookup(
        split_df.select("history_id", "split", LABEL_COLUMN),
        predictions.select("history_id", *MODELS),
        ["history_id"],
    )
    stored = store(all_rows, output_path, "predictions")
    scored = evaluation.unpivot_predictions(
        stored.dropna(subset="forest"), LABEL_COLUMN, MODELS
    )
    confusion = evaluation.build_confusion_matrix(scored, SEEDS, ["model"])
    store_all(
        spark,
        output_path,
        {"ranking": evaluation.ranking(scored), "confusion": confusion},
    )
    return stored


def compare_network_and_seed_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    passes: int = DEFAULT_EPOCHS,
    trees: int = TREES,
    depth: MaxDepth = None,
) -> DataFrame:
    """Train the network, naive Bayes and the forest on pre-2010 games and compare them on later games in both sources.

    Writes the predictions and a ranking that includes a smaller-seed baseline to ``network_and_seed_models``.
    The ID mapping and probabilities have one row per game, so they use sort-merge joins to avoid being
    collected on the driver for a broadcast.
    """
    output_path = f"{resolve_output_dir(spark, output_dir)}/network_and_seed_models"
    games = filter_valid_seeds(history_features(spark, data_dir))

    def build_matched_games() -> DataFrame:
        id_mapping = (
            reconcile_history_and_results(spark, data_dir)
            .select("history_id", "game_id")
            .dropna()
        )
        joined = lookup(
            games.filter("high_seed != low_seed"),
            id_mapping.hint("merge"),
            ["history_id"],
            "inner",
        )
        deduplicated = joined.groupBy("game_id").agg(
            F.min_by(F.struct(*games.columns), "history_id").alias("game")
        )
        return scratch_table(deduplicated.select("game_id", "game.*"))

    (network, matchups), models, matched_games = run_in_parallel(
        spark,
        lambda: fit_network(spark, data_dir, BASIC, passes, output_dir=output_dir),
        lambda: SeedModels.fit(
            games.filter(F.col("year") < BASIC.cutoff),
            trees,
            depth,
            ModelStore(spark, output_dir),
        ),
        build_matched_games,
    )
    probabilities = scratch_table(
        network.score(matchups.filter(~is_train())).select("game_id", "probability")
    )
    predictions = models.predict(
        matched_games.join(probabilities.hint("merge"), "game_id")
    ).selectExpr(
        *(
            "game_id",
            "history_id",
            "high_seed",
            "low_seed",
            LABEL_COLUMN,
            "probability",
        ),
        "if(probability > 0.5, high_seed, low_seed) AS network_seed",
        "bayes_all AS bayes_seed",
        "forest AS forest_seed",
    )
    stored = store(predictions, output_path, "predictions")
    scored = evaluation.unpivot_predictions(
        stored, LABEL_COLUMN, ["network_seed", "bayes_seed", "forest_seed", "high_seed"]
    )
    store(evaluation.ranking(scored), output_path, "ranking")
    return stored
