"""Tests for stored tables and their atomic writes."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from seedline.sources.files import Folder
from seedline.sources.loop_state import IterationCheckpoint
from seedline.sources.store import DELETED_COLUMN, StoredTable
from seedline.sources.tables import create_local_df
from tests.helpers import get_final_plan, parametrize_jobs, to_sorted_tuples


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, "id int, name string")


def test_replace_supersedes_old_snapshot_and_can_read_from_it(spark, rows, tmp_path):
    table = StoredTable(spark, tmp_path / "odd [name] {here}").replace(
        rows((1, "a"), (2, "b"))
    )
    table.replace(table.read().filter("id = 2"))
    assert to_sorted_tuples(StoredTable(spark, table.path).read()) == [(2, "b")]
    assert [Path(path).name for path in table.superseded()] == ["00000001-snapshot"]


def test_failed_write_preserves_existing_data_and_unrelated_files(
    spark, rows, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep")
    table = StoredTable(spark, tmp_path).replace(rows((1, "a")))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            spark.range(4).selectExpr(
                "int(id)", "if(id = 3, raise_error('stopped'), 'b') AS name"
            )
        )
    assert to_sorted_tuples(table.read()) == [(1, "a")]
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_write_without_manifest_is_not_committed(spark, rows, tmp_path):
    table = StoredTable(spark, tmp_path)
    rows((9, "half")).write.parquet(str(tmp_path / "00000001-snapshot"))
    assert not table.exists() and not table.has("run")
    with pytest.raises(FileNotFoundError):
        table.read()
    assert to_sorted_tuples(table.replace(rows((1, "a")), "run").read()) == [(1, "a")]


def test_tagged_write_is_idempotent(spark, rows, tmp_path):
    table = StoredTable(spark, tmp_path)
    for tag in ("first", "second", "second"):
        table.append(rows((1, tag)), tag)
    assert to_sorted_tuples(table.read()) == [(1, "first"), (1, "second")]


@pytest.mark.parametrize("writes_per_fold", [32, 2])
def test_upserts_update_insert_and_delete(spark, rows, tmp_path, writes_per_fold):
    table = StoredTable(spark, tmp_path, ["id"], writes_per_fold)
    table.replace(rows((1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")), "source")
    table.upsert(rows((1, "old"), (4, "new")))
    table.upsert(
        rows((1, "newer"), (2, None)).selectExpr("*", f"id = 2 AS {DELETED_COLUMN}"),
        "last",
    )
    assert to_sorted_tuples(StoredTable(spark, tmp_path).read()) == [
        (1, "newer"),
        (3, "c"),
        (4, "new"),
        (None, "d"),
    ]
    assert table.has("source") and table.has("last")
    assert len(table.superseded()) == (3 if writes_per_fold == 2 else 0)


def test_invalid_writes_raise_value_error(spark, rows, tmp_path):
    with pytest.raises(ValueError, match="key"):
        StoredTable(spark, tmp_path).upsert(rows())
    with pytest.raises(ValueError, match="key"):
        StoredTable(spark, tmp_path, ["id"]).append(rows())
    with pytest.raises(ValueError, match="tag"):
        StoredTable(spark, tmp_path).replace(rows(), "../elsewhere")
    with pytest.raises(ValueError, match="integer"):
        StoredTable(spark, tmp_path, partition_by=["name"]).replace(rows())


def test_second_writer_cannot_overwrite_published_version(spark, tmp_path):
    (folder := Folder(spark, str(tmp_path))).publish("note", "first")
    with pytest.raises(FileExistsError):
        folder.publish("note", "second")
    assert folder.read("note") == "first"


def test_opening_table_reads_one_manifest_without_directory_listing(
    spark, rows, tmp_path
):
    StoredTable(spark, tmp_path).replace(rows((1, "a")))
    for version in range(2, 700):
        (tmp_path / f"_manifest-{version:08d}.json").write_text(
            (tmp_path / "_manifest-00000001.json").read_text()
        )
    StoredTable(spark, tmp_path).replace(rows((2, "b")))

    def spy_on(method_name):
        return patch.object(
            Folder, method_name, autospec=True, side_effect=getattr(Folder, method_name)
        )

    with spy_on("has") as exists_spy, spy_on("read") as read_spy, spy_on(
        "names"
    ) as list_spy:
        assert to_sorted_tuples((table := StoredTable(spark, tmp_path)).read()) == [
            (2, "b")
        ]
    assert exists_spy.call_count <= 20 and (
        read_spy.call_count,
        list_spy.call_count,
    ) == (1, 0)
    assert table.version() == 700 and to_sorted_tuples(table.read(version=699)) == [
        (1, "a")
    ]


def test_appends_are_compacted_to_limit_directories_per_version(spark, rows, tmp_path):
    table = StoredTable(spark, tmp_path, writes_per_fold=2).replace(
        rows((0, "base")), "base"
    )
    for batch_id in range(1, 6):
        table.append(rows((batch_id, "more")), f"batch-{batch_id}").append(
            rows((batch_id, "again")), f"batch-{batch_id}"
        )
    assert to_sorted_tuples(table.read()) == [
        (0, "base"),
        *[(batch_id, "more") for batch_id in range(1, 6)],
    ]
    assert len(
        {Path(file).parent for file in table.read().inputFiles()}
    ) == 3 and table.has("base")


def test_partition_pruning_applies_after_upserts(spark, rows, tmp_path):
    table = StoredTable(spark, tmp_path / "odd [name]", ["id"], partition_by=["id"])
    assert (
        table.replace(rows()).read().columns == ["id", "name"]
        and table.read().isEmpty()
    )
    table.replace(rows((1, "a"), (2, "b"), (3, "c"), (None, "d"))).upsert(
        rows((2, "new"))
    )
    stored_df = StoredTable(spark, table.path).read()
    assert to_sorted_tuples(stored_df) == [(1, "a"), (2, "new"), (3, "c"), (None, "d")]
    # Corrupt a partition that should be pruned, so the query fails if it is scanned.
    [pruned_file] = (Path(table.path) / "00000002-snapshot/id=3").glob("*.parquet")
    pruned_file.write_bytes(b"spoiled")
    assert to_sorted_tuples(stored_df.filter("id < 3")) == [(1, "a"), (2, "new")]


@parametrize_jobs("store_season_records", "awkward")
def test_stored_records_are_partitioned_by_season(spark, outcome):
    season = int(outcome.frame.season.max())
    season_df = (
        StoredTable(spark, outcome.output_dir / "season_records")
        .read()
        .filter(f"season = {season}")
    )
    assert "PartitionFilters: [isnotnull(season" in get_final_plan(season_df)
    assert (
        season_df.count()
        == (outcome.frame.season == season).sum()
        < outcome.rows.num_rows
    )


def test_compaction_preserves_source_and_upserts_apply_to_inserted_rows(
    spark, rows, tmp_path
):
    table = StoredTable(spark, tmp_path, ["id"], writes_per_fold=2).replace(
        rows((1, "a")), source="first"
    )
    table.insert(rows((1, "a"), (2, "b"), (2, "b")), source="second").insert(
        rows((None, "c"))
    )
    assert to_sorted_tuples(table.upsert(rows((2, "new"))).read()) == [
        (1, "a"),
        (1, "a"),
        (2, "new"),
        (None, "c"),
    ]
    assert (
        StoredTable(spark, tmp_path).source() == "second"
        and len(table.superseded()) == 5
    )
    assert table.replace(rows()).source() is None


def test_iteration_checkpoint_retains_only_latest_step(spark, rows):
    checkpoint = IterationCheckpoint(spark)
    df = rows((0, "a"))
    for _ in range(3):
        df = checkpoint.advance(df.selectExpr("id + 1 AS id", "name"))
    assert to_sorted_tuples(df) == [(3, "a")] and checkpoint.names() == ["step-3"]
