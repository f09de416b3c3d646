"""Tests that streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seedline.catalog import JOBS
from seedline.models.network import Network
from seedline.plans.ingestion_sql import INGEST_RESULT_FILES
from seedline.plans.matchups import basic_matchups
from seedline.sources.store import StoredTable
from seedline.streaming.aggregates import stream_seed_frequencies
from seedline.streaming.feeds_sql import STREAM_RESULT_FILES
from seedline.streaming.predictions import stream_favorite_predictions
from seedline.streaming.runner import MicroBatchConfig
from tests.awkward_tables import make_edge_case_tables
from tests.helpers import (
    assert_same_rows,
    append_input_file,
    run_sql,
    statement_for,
    stopped_before_writing,
)

TABLES = make_edge_case_tables()
ONE_FILE_PER_BATCH = MicroBatchConfig(max_batch_bytes=1)

# Job name -> (streaming source tables, last table written in each micro-batch).
STREAMING_JOBS = {
    "stream_season_records": (["regular_games"], "live_season_records/records"),
    "stream_seed_frequencies": (["game_history"], "live_seed_frequencies/frequencies"),
    "stream_weekly_scoring": (["regular_games"], "live_weekly_scoring/weeks"),
    "stream_naive_bayes_model": (["game_history"], "live_naive_bayes/counts"),
    "stream_game_corrections": (["game_corrections"], "live_game_corrections/games"),
    "stream_pick_accuracy": (
        ["game_picks", "game_history"],
        "live_pick_accuracy/scores",
    ),
}

INVALID_CORRECTIONS_SQL = """
    SELECT *, 'names_no_game' AS reason FROM game_corrections
    WHERE day_num IS NULL OR w_team_id IS NULL OR l_team_id IS NULL
"""


def run_with_mid_batch_restart(run_job, base_dir, source_tables, last_table):
    """Run the job on a third of the source rows, then append the rest, interrupt it mid-batch and restart it.

    Assert that a micro-batch reaches its final write without reading earlier output, other than a saved model.
    """
    data_dir = base_dir / "in"
    output_dir = base_dir / "out"
    for name, rows in TABLES.items():
        append_input_file(data_dir, name, rows[2::3] if name in source_tables else rows)
    run_job(data_dir, output_dir, ONE_FILE_PER_BATCH)
    for name in source_tables:
        append_input_file(data_dir, name, TABLES[name][1::3])
        append_input_file(data_dir, name, TABLES[name][0::3])
    read_patch = patch.object(
        StoredTable, "read", autospec=True, side_effect=StoredTable.read
    )
    with read_patch as read_spy, stopped_before_writing(output_dir / last_table):
        run_job(data_dir, output_dir, ONE_FILE_PER_BATCH)
    output_reads = [
        call.args[0].path
        for call in read_spy.call_args_list
        if call.args[0].path.startswith(str(output_dir))
    ]
    assert all(path.endswith("/model") for path in output_reads)
    return run_job(data_dir, output_dir, ONE_FILE_PER_BATCH)


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_batches_and_restarts_do_not_change_the_result(spark, tmp_path, job):
    result_df = run_with_mid_batch_restart(
        lambda *args: JOBS[job](spark, *args), tmp_path, *STREAMING_JOBS[job]
    )
    assert_same_rows(result_df, run_sql(statement_for(job), tmp_path / "in"))
    if job == "stream_game_corrections":
        invalid_rows = run_sql(INVALID_CORRECTIONS_SQL, tmp_path / "in")
        assert invalid_rows.num_rows
        assert_same_rows(
            StoredTable(spark, tmp_path / "out/live_game_corrections/rejected").read(),
            invalid_rows,
        )


def test_each_result_file_is_loaded_once_and_its_lines_join_to_the_log(spark, tmp_path):
    def run_job(*args):
        return JOBS["stream_result_files"](spark, *args)

    log_df = run_with_mid_batch_restart(
        run_job, tmp_path, ["delivered_files"], "live_result_files/log"
    )
    assert_same_rows(log_df, run_sql(STREAM_RESULT_FILES, tmp_path / "in"))
    lines_sql = f"FROM ({INGEST_RESULT_FILES}) SEMI JOIN ({STREAM_RESULT_FILES}) USING (file_id)"
    files_df = StoredTable(spark, tmp_path / "out/live_result_files/log").read()
    for name, query in {
        "loaded": f"SELECT * EXCLUDE (status) {lines_sql} WHERE status = 'ok'",
        "rejected": f"SELECT file_id, line_no, status AS reason {lines_sql} WHERE status <> 'ok'",
    }.items():
        expected = run_sql(query, tmp_path / "in")
        stored_df = (
            StoredTable(spark, tmp_path / "out/live_result_files" / name)
            .read()
            .join(files_df, "file_key", "left")
        )
        assert_same_rows(stored_df.select(*expected.column_names), expected)


def test_each_game_is_scored_once_by_initial_model(spark, tmp_path):
    def run_job(*args):
        return stream_favorite_predictions(spark, *args, passes=3)

    scored_df = run_with_mid_batch_restart(
        run_job, tmp_path, ["tourney_games"], "live_favorite_predictions/predictions"
    )
    model = StoredTable(spark, tmp_path / "out/live_favorite_predictions/model")
    assert model.version() == 1
    expected_df = Network.load(spark, model.path).score(
        basic_matchups(spark, tmp_path / "in").filter("season >= 2010")
    )
    assert_same_rows(
        scored_df.drop("prediction"), expected_df.select(*scored_df.columns[:-1])
    )


def test_empty_source_directory_returns_no_rows(spark, tmp_path):
    (tmp_path / "game_history.parquet").mkdir()
    assert stream_seed_frequencies(spark, tmp_path).collect() == []


def test_pending_picks_are_evicted_from_state_when_game_arrives(spark, tmp_path):
    def write_input_file(table_name, part, **columns):
        (tmp_path / f"{table_name}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            pa.table(columns), tmp_path / f"{table_name}.parquet/{part}.parquet"
        )

    def run_and_measure_state():
        scores = JOBS["stream_pick_accuracy"](
            spark, tmp_path, tmp_path / "out"
        ).collect()
        state = (
            spark.read.format("statestore")
            .load(f"{tmp_path}/out/live_pick_accuracy/events_progress")
            .collect()
        )
        return {row[0]: row[1:4] for row in scores}, sum(
            len(row.value.groupState.waiting) for row in state
        )

    large_id = 2**62 + 1
    picks = [(-5, large_id, 3)] * 30_000 + [
        (-5, None, 4),
        (7, large_id, 1),
        (None, large_id, 1),
    ]
    games, forecasters, seeds = zip(*picks, strict=True)
    write_input_file(
        "game_picks",
        1,
        history_id=games,
        forecaster_id=forecasters,
        picked_seed=pa.array(seeds, pa.int32()),
    )
    write_input_file(
        "game_history", 1, history_id=[8], winning_seed=pa.array([1], pa.int32())
    )
    scores, pending_bytes = run_and_measure_state()
    assert (
        scores == {large_id: (0, 30_002, 0), None: (0, 1, 0)}
        and 0 < pending_bytes < 200
    )

    write_input_file(
        "game_history",
        2,
        history_id=[-5, 7],
        winning_seed=pa.array([3, None], pa.int32()),
    )
    assert run_and_measure_state() == (
        {large_id: (30_000, 2, 30_000), None: (1, 0, 0)},
        0,
    )
