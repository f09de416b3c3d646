"""Tests for rebuilds and corrections: failure recovery, idempotency and out-of-order delivery."""

import os

import pyarrow.parquet as pq
import pytest
from seedline.operators.seasons import season_records
from seedline.plans import maintenance, maintenance_sql
from seedline.sources.growing import IncrementalInput
from seedline.sources.store import StoredTable
from seedline.sources.tables import MissingInputError
from tests.awkward_tables import make_edge_case_tables
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    append_input_file,
    run_job,
    run_sql,
    parametrize_jobs,
    statement_for,
    stopped_before_writing,
    write_tables,
)


@parametrize_jobs("rebuild_derived_tables", "awkward")
def test_rebuilt_tables_match_reference_sql(spark, outcome):
    for job, table_name in maintenance.DERIVED_TABLES.items():
        stored_df = StoredTable(spark, outcome.output_dir / table_name).read()
        assert_same_rows(stored_df, run_sql(statement_for(job), outcome.data_dir))


def test_resumed_rebuild_writes_only_missing_tables_and_next_run_rebuilds_all(
    spark, data_dirs, tmp_path
):
    def rebuild():
        return maintenance.rebuild_derived_tables(spark, data_dirs["awkward"], tmp_path)

    def get_versions():
        return {
            name: StoredTable(spark, tmp_path / name).version()
            for name in maintenance.DERIVED_TABLES.values()
        }

    with stopped_before_writing(tmp_path / "detailed_matchups"):
        rebuild()
    assert [name for name, version in get_versions().items() if version != 1] == [
        "detailed_matchups"
    ]
    for version in (1, 2):
        assert_same_rows(
            rebuild(),
            run_sql(maintenance_sql.REBUILD_DERIVED_TABLES, data_dirs["awkward"]),
        )
        assert set(get_versions().values()) == {version}


def test_rebuild_writes_nothing_if_input_or_column_is_missing(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    output_dir = tmp_path / "out"
    games_path = f"{data_dir}/regular_games.parquet"
    pq.write_table(pq.read_table(games_path).drop_columns("l_score"), games_path)
    with pytest.raises(MissingInputError, match="regular_games has no column l_score"):
        maintenance.rebuild_derived_tables(spark, data_dir, output_dir)
    with pytest.raises(MissingInputError, match="game_history cannot be read"):
        maintenance.rebuild_derived_tables(spark, tmp_path / "nowhere", output_dir)
    assert not output_dir.exists()


@parametrize_jobs(
    ["merge_game_corrections", "refresh_season_records", "store_history_table"],
    "awkward",
)
def test_job_is_idempotent(spark, outcome):
    assert_same_rows(
        run_job(spark, outcome.job, outcome.data_dir, outcome.output_dir).rows,
        outcome.rows,
    )


@parametrize_jobs("merge_game_corrections", "awkward")
def test_corrections_with_null_keys_are_rejected(spark, outcome):
    invalid = outcome.sql(
        "FROM game_corrections WHERE day_num IS NULL OR w_team_id IS NULL OR l_team_id IS NULL"
    )
    assert (
        sorted(outcome.stored(spark, "rejected_corrections").correction_id)
        == sorted(invalid.correction_id)
        != []
    )


def test_reloading_changed_game_log_preserves_earlier_corrections(spark, tmp_path):
    tables = make_edge_case_tables()
    partial_tables = tables | {"regular_games": tables["regular_games"][::2]}
    maintenance.merge_game_corrections(
        spark, write_tables(tmp_path / "before", **partial_tables), tmp_path / "out"
    )
    no_corrections_dir = write_tables(
        tmp_path / "after", regular_games=tables["regular_games"]
    )
    expected = run_sql(
        maintenance_sql.MERGE_GAME_CORRECTIONS, write_tables(tmp_path / "all", **tables)
    )
    assert_same_rows(
        maintenance.merge_game_corrections(spark, no_corrections_dir, tmp_path / "out"),
        expected,
    )


def test_season_records_stay_consistent_with_games_across_correction_batches(
    spark, data_dirs, tmp_path
):
    tables = make_edge_case_tables()
    jobs = (
        maintenance.refresh_season_records,
        maintenance.merge_game_corrections,
        maintenance.refresh_season_records,
    )
    data_dir = write_tables(tmp_path / "in", **tables)
    for batch_index, job in enumerate(jobs):
        corrections = make_arrow_table(
            "game_corrections", tables["game_corrections"][batch_index::3]
        )
        pq.write_table(corrections, f"{data_dir}/game_corrections.parquet")
        records_df = job(spark, data_dir, tmp_path / "out")
    assert_same_rows(
        records_df,
        run_sql(maintenance_sql.REFRESH_SEASON_RECORDS, data_dirs["awkward"]),
    )
    stored_games_df = maintenance.corrected_games(spark, tmp_path / "out").read()
    assert_same_rows(records_df.drop("touched"), season_records(stored_games_df))


def test_new_files_load_incrementally_and_modified_file_requires_full_load(
    spark, tmp_path
):
    data_dir = tmp_path / "in put 100%"

    def snapshot_input():
        return IncrementalInput(spark, data_dir, "regular_games", tmp_path / "out")

    append_input_file(data_dir, "regular_games", [{"season": 2001}])
    initial = snapshot_input()
    assert initial.added_since(None) is None and initial.added_since("unknown") is None
    assert initial.added_since(initial.fingerprint).isEmpty()

    # Corrupt the already loaded file, preserving its size and mtime, so that any attempt to reread it fails.
    original_stat = (
        loaded_path := data_dir / "regular_games.parquet/part-0.parquet"
    ).stat()
    loaded_path.write_bytes(bytes(original_stat.st_size))
    os.utime(loaded_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    append_input_file(data_dir, "regular_games", [{"season": 2002}] * 2)
    assert [
        row.season
        for row in snapshot_input().added_since(initial.fingerprint).collect()
    ] == [2002, 2002]
    pq.write_table(make_arrow_table("regular_games", []), loaded_path)
    assert snapshot_input().added_since(initial.fingerprint) is None


def test_appended_files_are_ingested_exactly_once_despite_interruption(spark, tmp_path):
    tables = make_edge_case_tables()
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    append_input_file(data_dir, "game_corrections", tables["game_corrections"][::2])
    append_input_file(data_dir, "regular_games", tables["regular_games"][::3])
    maintenance.refresh_season_records(spark, data_dir, output_dir)
    append_input_file(data_dir, "regular_games", tables["regular_games"][1::3])
    with stopped_before_writing(output_dir / "corrected_records"):
        maintenance.refresh_season_records(spark, data_dir, output_dir)
    append_input_file(data_dir, "game_corrections", tables["game_corrections"][1::2])
    append_input_file(data_dir, "regular_games", tables["regular_games"][2::3])

    records_df = maintenance.refresh_season_records(spark, data_dir, output_dir)
    assert_same_rows(
        records_df, run_sql(maintenance_sql.REFRESH_SEASON_RECORDS, data_dir)
    )
    expected = run_sql(maintenance_sql.MERGE_GAME_CORRECTIONS, data_dir)
    assert_same_rows(
        maintenance.corrected_games(spark, output_dir)
        .read()
        .select(*expected.column_names),
        expected,
    )
    for table_name in ("corrected_games", "corrected_records"):
        assert [
            path.name for path in (output_dir / table_name).glob("*-snapshot*")
        ] == ["00000001-snapshot"]
