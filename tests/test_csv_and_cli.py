"""Tests for CSV reading and writing and for the CLI. All input files, including malformed ones, are synthetic."""

import pytest
from pyspark.errors import PySparkException

from seedline.catalog import JOBS
from seedline.cli import main
from seedline.sources.csv_files import read_csv, snake_case, write_csv
from seedline.sources.schemas import SCHEMAS
from seedline.sources.store import StoredTable
from seedline.sources.tables import load_table
from tests.helpers import assert_same_rows, to_sorted_tuples


def test_headers_become_snake_case():
    headers = ["WTeamID", "NumOT", "Winning Seed", "Losing.Score", "FirstD1Season"]
    assert list(map(snake_case, headers)) == [
        "w_team_id",
        "num_ot",
        "winning_seed",
        "losing_score",
        "first_d1_season",
    ]


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "seeds.csv").write_text(
        "Season,Seed,Win Share\n2001,W01,0.5\nNA,Y16a,\n"
    )
    seeds_df = read_csv(spark, str(tmp_path))
    assert seeds_df.dtypes == [
        ("season", "int"),
        ("seed", "string"),
        ("win_share", "double"),
    ]
    assert to_sorted_tuples(seeds_df) == [(2001, "W01", 0.5), (None, "Y16a", None)]


def test_schema_columns_are_matched_by_header(spark, tmp_path):
    (tmp_path / "box.csv").write_text(
        "\ufeffWOR,Note,Season,LFGM3,WTO\r\n11,x,2003,NA,\r\n"
    )
    box_score = (
        read_csv(spark, str(tmp_path), SCHEMAS["regular_box_scores"]).first().asDict()
    )
    assert {name: value for name, value in box_score.items() if value} == {
        "season": 2003,
        "w_oreb": 11,
    }


def test_read_fails_on_malformed_number(spark, tmp_path):
    (tmp_path / "games.csv").write_text("Season,WScore\n2003,71?\n")
    with pytest.raises(PySparkException, match=r"w_score cannot hold 71\?"):
        read_csv(spark, str(tmp_path), SCHEMAS["regular_games"]).collect()


def test_round_trip_preserves_quotes_commas_and_accents(spark, data_dirs, tmp_path):
    teams_df = load_table(spark, data_dirs["usual"], "teams")
    write_csv(teams_df, str(tmp_path / "teams"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "teams"), SCHEMAS["teams"]), teams_df
    )


def test_cli_imports_history_csv_and_runs_report(spark, tmp_path, capsys):
    history_path = tmp_path / "history.csv"
    data_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    history_path.write_text(
        "Date,Round,Winning Seed,Losing Seed\n3/14/1985,Play-In,12,5\n3/14/1985,Play-In,5,12\n"
    )
    main(["import-csv", "game_history", str(history_path), "--data", data_dir])
    path_args = [
        "--data",
        data_dir,
        "--output",
        output_dir,
        "--save",
        f"{output_dir}/report",
    ]
    main(["run", "seed_frequency_by_round", *path_args, "--set", 'rounds=["Play-In"]'])
    result_df = StoredTable(spark, f"{output_dir}/report").read()
    assert to_sorted_tuples(result_df) == [
        ("Play-In", 1, 5, 1, 1),
        ("Play-In", 1, 12, 1, 1),
    ]
    assert (
        load_table(spark, data_dir, "game_history")
        .select("history_id")
        .dropna()
        .distinct()
        .count()
        == 2
    )
    assert "Play-In" in capsys.readouterr().out


def test_every_job_is_listed_with_a_description(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_cli_rejects_unknown_job_option(capsys):
    with pytest.raises(SystemExit):
        main(["run", "season_records", "--data", "unused", "--set", "trees=5"])
    assert "season_records has no option trees" in capsys.readouterr().err
