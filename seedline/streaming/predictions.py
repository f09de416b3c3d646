"""Streaming inference on incoming tournament games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedline.functions.rates import threshold_prediction
from seedline.models.network import DEFAULT_EPOCHS
from seedline.operators.matchups import LABEL, build_matchups
from seedline.plans.favorites import load_or_train_network
from seedline.plans.matchups import BASIC, load_entrants
from seedline.session import run_in_parallel, scratch_table
from seedline.sources.tables import load_table
from seedline.streaming.runner import MicroBatchConfig, StreamJob


def stream_favorite_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
    passes: int = DEFAULT_EPOCHS,
) -> DataFrame:
    """Score each incoming game from 2010 onward exactly once with the basic network, trained on the first run."""
    job = StreamJob(spark, data_dir, output_dir, "live_favorite_predictions", pace)
    predictions_table = job.table("predictions")
    is_holdout = F.col("season") >= BASIC.cutoff
    # Materialize the team records once per run, not once per micro-batch.
    network, teams = run_in_parallel(
        spark,
        lambda: load_or_train_network(
            spark, data_dir, BASIC, f"{job.folder}/model", passes, output_dir
        ),
        lambda: scratch_table(
            load_entrants(spark, data_dir, require_both=True).filter(is_holdout)
        ),
    )
    team_columns = [
        prefix + name
        for name in ("team_id", "seed", "win_pct")
        for prefix in ("high_", "low_")
    ]

    def score_games(games: DataFrame) -> DataFrame:
        scored = network.score(build_matchups(games, teams)).select(
            "game_id", *team_columns, LABEL, "probability"
        )
        return scored.withColumn("prediction", threshold_prediction("probability"))

    if not network.passes:
        # Without a trained network, return an empty result and leave the stream unconsumed for a later run.
        return score_games(load_table(spark, data_dir, "tourney_games"))
    games = job.follow("tourney_games").filter(is_holdout)
    return job.run(
        games,
        lambda batch_df, batch_tag: predictions_table.append(
            score_games(batch_df), batch_tag
        ),
        predictions_table,
    )
