"""Table maintenance jobs: full rebuilds and incremental merges of late-arriving game corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedline.operators.corrections import (
    GAME_KEY,
    apply_corrections,
    corrected_records,
    deciding_corrections,
    touched_teams,
    uncorrected,
    unusable_corrections,
    usable_corrections,
)
from seedline.operators.history import history_features, seed_frequencies
from seedline.operators.joins import skew_aware_anti_join, lookup
from seedline.operators.matchups import build_matchups, entrants
from seedline.operators.profiles import compute_table_shapes
from seedline.operators.seasons import (
    BOX_FEATURES,
    TEAM_SEASON_KEY,
    season_box_stats,
    season_records,
    to_team_games,
)
from seedline.plans.history import BY_YEAR, HISTORY_TABLE
from seedline.session import (
    run_in_parallel,
    materialize,
    resolve_output_dir,
    scratch_table,
)
from seedline.sources.growing import IncrementalInput
from seedline.sources.schemas import GAME_COLUMNS
from seedline.sources.store import (
    SEASON_PARTITION_COLUMNS,
    DELETED_COLUMN,
    StoredTable,
    store,
)
from seedline.sources.tables import (
    compute_input_fingerprint,
    load_table,
    load_tables,
    require_columns,
)

_RESULT_COLUMNS = ("season", "w_team_id", "w_score", "l_team_id", "l_score")

REBUILD_INPUTS = {
    "regular_games": _RESULT_COLUMNS,
    "regular_box_scores": (
        *_RESULT_COLUMNS,
        *[f"{side}_{name}" for side in "wl" for name in BOX_FEATURES],
    ),
    "tourney_games": ("game_id", "season", "day_num", "w_team_id", "l_team_id"),
    "tourney_seedings": ("season", "team_id", "seed_code"),
    "game_history": (
        "history_id",
        "date_text",
        "round",
        "region",
        "winning_seed",
        "winner",
        "losing_seed",
        "loser",
    ),
}

# Maps the job that defines each derived table to its output table name.
DERIVED_TABLES = {
    "season_records": "season_records",
    "season_box_stats": "season_box_stats",
    "basic_matchups": "basic_matchups",
    "detailed_matchups": "detailed_matchups",
    "store_history_table": HISTORY_TABLE,
    "seed_frequency_by_round": "seed_frequencies",
}


def rebuild_derived_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and write the six derived tables, and return their row and column counts.

    ``rebuild_summary`` is written last and marks the run as complete. If an incomplete run is restarted
    with unchanged inputs, the job reuses the finished tables and builds only the remaining ones.
    """
    require_columns(spark, data_dir, REBUILD_INPUTS)
    folder = resolve_output_dir(spark, output_dir)
    summary_table = StoredTable(spark, f"{folder}/rebuild_summary")
    run_id = f"after-{summary_table.version()}-{compute_input_fingerprint(spark, data_dir, REBUILD_INPUTS)}"
    partition_overrides = {HISTORY_TABLE: BY_YEAR, "seed_frequencies": ()}
    tables = {
        job: StoredTable(
            spark,
            f"{folder}/{name}",
            partition_by=partition_overrides.get(name, SEASON_PARTITION_COLUMNS),
        )
        for job, name in DERIVED_TABLES.items()
    }
    games, box_scores, tourney_games, seedings, history = load_tables(
        spark, data_dir, *REBUILD_INPUTS
    )
    features = history_features(history)

    def write_table(job: str, df: DataFrame) -> DataFrame:
        return tables[job].replace(df, run_id).read()

    def to_matchups(stats: DataFrame) -> DataFrame:
        return build_matchups(tourney_games, entrants(seedings, stats))

    # Three independent chains; in each, the downstream table is built from the persisted upstream table.
    run_in_parallel(
        spark,
        lambda: write_table(
            "basic_matchups",
            to_matchups(write_table("season_records", season_records(games))),
        ),
        lambda: write_table(
            "detailed_matchups",
            to_matchups(write_table("season_box_stats", season_box_stats(box_scores))),
        ),
        lambda: write_table(
            "seed_frequency_by_round",
            seed_frequencies(write_table("store_history_table", features)),
        ),
    )
    shapes = compute_table_shapes({job: table.read() for job, table in tables.items()})
    return summary_table.replace(shapes.withColumnRenamed("table_name", "job")).read()


def corrected_games(spark: SparkSession, folder: str) -> StoredTable:
    """Return the regular-season games table that corrections are merged into."""
    return StoredTable(
        spark,
        f"{folder}/corrected_games",
        GAME_KEY,
        partition_by=SEASON_PARTITION_COLUMNS,
    )


def _get_corrections_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/deciding_corrections", GAME_KEY)


def merge_corrections(corrections: DataFrame, folder: str) -> None:
    """Upsert a batch of corrections into the games table, writing only the affected games.

    The latest correction for each game is also persisted, even if it voids the game, so that an older
    correction arriving in a later batch cannot overwrite it.
    """
    spark = corrections.sparkSession
    corrections_table = _get_corrections_table(spark, folder)
    candidates = usable_corrections(corrections)
    if corrections_table.exists():
        candidates = candidates.unionByName(
            corrections_table.read_matching(candidates, GAME_KEY)
        )
    latest_corrections = materialize(deciding_corrections(candidates).drop("versions"))
    corrections_table.upsert(latest_corrections)
    corrected_games(spark, folder).upsert(
        latest_corrections.drop("issued_at").withColumnRenamed("voided", DELETED_COLUMN)
    )


def _load_games(game_log: IncrementalInput, folder: str) -> None:
    """Sync the games table with the game log, preserving corrections from earlier runs."""
    games_table = corrected_games(game_log.rows.sparkSession, folder)
    corrections_table = _get_corrections_table(game_log.rows.sparkSession, folder)
    if games_table.source() == game_log.fingerprint:
        return
    if (new_games := game_log.added_since(games_table.source())) is None:
        snapshot = (
            apply_corrections(game_log.rows, corrections_table.read())
            if corrections_table.exists()
            else uncorrected(game_log.rows)
        )
        games_table.replace(snapshot, source=game_log.fingerprint)
    else:
        # A correction can arrive before its game. Skip those games, as the table already reflects the correction.
        inserts = (
            skew_aware_anti_join(
                uncorrected(new_games), corrections_table.read(), GAME_KEY
            )
            if corrections_table.exists()
            else uncorrected(new_games)
        )
        games_table.insert(inserts, source=game_log.fingerprint)


def _merge_corrections_feed(
    spark: SparkSession, data_dir: str, folder: str
) -> IncrementalInput:
    """Incrementally load the game log, merge the corrections feed, and return the log as it was loaded."""
    game_log = IncrementalInput(spark, data_dir, "regular_games", folder)
    corrections = load_table(spark, data_dir, "game_corrections")
    run_in_parallel(
        spark,
        lambda: _load_games(game_log, folder),
        lambda: store(
            unusable_corrections(corrections), folder, "rejected_corrections"
        ),
    )
    merge_corrections(corrections, folder)
    return game_log


def merge_game_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the corrections feed into ``corrected_games`` and return the full table.

    Only game log files added since the last run are read. A full reload happens only if a previously
    loaded file was changed or removed, and it reapplies the corrections from earlier runs.
    Corrections with an incomplete game key are written to ``rejected_corrections``.
    """
    folder = resolve_output_dir(spark, output_dir)
    _merge_corrections_feed(spark, data_dir, folder)
    return corrected_games(spark, folder).read().select(*GAME_COLUMNS, "correction_id")


def refresh_season_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the corrections feed, then incrementally refresh and return ``corrected_records``.

    A team-season is recomputed only if it appears in a new game log file, or if the latest correction to one of its
    games has not been applied to the records, regardless of which job merged it. A full refresh happens only on the
    first run, or if a loaded file was changed or removed. ``touched`` flags team-seasons referenced by any correction.
    """
    folder = resolve_output_dir(spark, output_dir)
    records_table = StoredTable(
        spark,
        f"{folder}/corrected_records",
        TEAM_SEASON_KEY,
        partition_by=SEASON_PARTITION_COLUMNS,
    )
    applied_table = StoredTable(spark, f"{folder}/reflected_corrections", GAME_KEY)
    game_log = _merge_corrections_feed(spark, data_dir, folder)
    version_key = [*GAME_KEY, "correction_id"]
    latest_corrections = _get_corrections_table(spark, folder).read()
    if (new_games := game_log.added_since(records_table.source())) is None:
        applied_table.replace(latest_corrections.select(*version_key).limit(0))
        records_table.replace(
            season_records(game_log.rows).withColumn("touched", F.lit(False)),
            source=game_log.fingerprint,
        )
        new_games = game_log.rows.limit(0)

    pending = scratch_table(
        lookup(
            latest_corrections.select(*version_key),
            applied_table.read(),
            version_key,
            "left_anti",
        )
    )
    stale_keys = scratch_table(
        touched_teams(pending)
        .union(to_team_games(new_games).select(*TEAM_SEASON_KEY))
        .distinct()
    )
    changes = stale_keys.join(
        corrected_records(game_log.rows, latest_corrections, stale_keys),
        list(TEAM_SEASON_KEY),
        "left",
    )
    changes = lookup(
        changes,
        touched_teams(latest_corrections).withColumn("touched", F.lit(True)),
        TEAM_SEASON_KEY,
    )
    changes = changes.fillna(False, ["touched"]).withColumn(
        DELETED_COLUMN, F.col("wins").isNull()
    )
    records_table.upsert(changes, source=game_log.fingerprint)
    applied_table.upsert(pending)
    return records_table.read()
