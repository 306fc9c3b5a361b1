"""Tests that warehouse commits are atomic, recover from interruption at any point, and never lose data."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from orderloom.schema import REPORT_TABLES, STORED_TABLES, Table
from orderloom.sources.folders import Folder
from orderloom.sources.scratch import (
    materialize,
    new_scratch_path,
    scratch_scope,
    materialize_job,
    get_shared_folder,
)
from orderloom.sources.warehouse import Warehouse, Write, append, replace
from tests.support import assert_same_rows, make_dataframe

PARENTS_TABLE = Table.of("parents", id="bigint", name="string")
CHILDREN_TABLE = Table.of("children", id="bigint", name="string")


@pytest.fixture
def rows(spark):
    return lambda *values: make_dataframe(spark, PARENTS_TABLE, values).coalesce(1)


def local(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def test_create_tables_uses_declared_schema(spark, warehouse):
    warehouse.create_tables()
    for table in STORED_TABLES + REPORT_TABLES:
        table_df = spark.read.parquet(warehouse.folder / table.name).drop("load")
        assert dict(table_df.dtypes) == table.types
        assert table_df.isEmpty()


def test_create_tables_preserves_existing_tables(warehouse, rows):
    warehouse.commit(append(PARENTS_TABLE, rows((1, "a"))))
    assert (
        warehouse.create_tables([PARENTS_TABLE, CHILDREN_TABLE])
        .read(PARENTS_TABLE)
        .count()
        == 1
    )


def test_failed_write_leaves_tables_unchanged(warehouse, rows):
    def fail_write(_: str) -> None:
        raise OSError("disk full")

    warehouse.commit(append(PARENTS_TABLE, rows((1, "a"))))
    with pytest.raises(OSError, match="disk full"):
        warehouse.commit(
            replace(PARENTS_TABLE, rows((2, "b"))),
            Write(CHILDREN_TABLE.name, fail_write),
        )
    assert_same_rows(warehouse.recover().read(PARENTS_TABLE), [(1, "a")])


@pytest.mark.parametrize("moves_made", range(4))
def test_recover_completes_publish_interrupted_between_renames(
    spark, warehouse, rows, monkeypatch, moves_made
):
    warehouse.commit(
        append(PARENTS_TABLE, rows((1, "old"))),
        append(CHILDREN_TABLE, rows((1, "old"))),
    )
    load_id = warehouse.prepare(
        replace(PARENTS_TABLE, rows((2, "new"))),
        append(CHILDREN_TABLE, rows((2, "new"))),
    )
    allowed_moves = iter(range(moves_made))

    def move_or_interrupt(source: str, target: str) -> None:
        if next(allowed_moves, None) is None:
            raise InterruptedError
        Folder.move(warehouse.folder, source, target)

    monkeypatch.setattr(warehouse.folder, "move", move_or_interrupt)
    with pytest.raises(InterruptedError):
        warehouse.publish(load_id)

    recovered_warehouse = Warehouse(spark, warehouse.folder.location).recover()
    assert_same_rows(recovered_warehouse.read(PARENTS_TABLE), [(2, "new")])
    assert_same_rows(recovered_warehouse.read(CHILDREN_TABLE), [(1, "old"), (2, "new")])


def test_commit_raises_on_pending_load_or_duplicate_load_id(warehouse, rows):
    warehouse.prepare(append(PARENTS_TABLE, rows((1, "a"))), load_id="first")
    with pytest.raises(RuntimeError, match="unfinished"):
        warehouse.commit(append(PARENTS_TABLE, rows((2, "b"))))
    with pytest.raises(ValueError, match="committed before"):
        warehouse.recover().commit(
            append(PARENTS_TABLE, rows((2, "b"))), load_id="first"
        )


def test_replace_archives_previous_table_version(spark, warehouse, rows):
    warehouse.commit(append(PARENTS_TABLE, rows((1, "a"), (2, "b"))))
    load_id = warehouse.commit(
        replace(PARENTS_TABLE, warehouse.read(PARENTS_TABLE).filter("id = 2"))
    )
    assert_same_rows(warehouse.read(PARENTS_TABLE), [(2, "b")])
    assert (
        spark.read.parquet(warehouse.folder / f"_replaced/{load_id}/parents").count()
        == 2
    )


def test_upsert_rewrites_only_affected_load_partitions(warehouse, rows):
    warehouse.commit(append(PARENTS_TABLE, rows((1, "a"), (2, "b"))), load_id="one")
    warehouse.commit(append(PARENTS_TABLE, rows((3, "c"))), load_id="two")
    warehouse.commit(
        warehouse.upsert(PARENTS_TABLE, rows((2, None), (4, "d"))), load_id="three"
    )
    expected = [
        (1, "a", "three"),
        (2, None, "three"),
        (3, "c", "two"),
        (4, "d", "three"),
    ]
    assert_same_rows(warehouse.read_with_load(PARENTS_TABLE), expected)


def test_upsert_uses_two_renames_regardless_of_file_count(warehouse, rows):
    original_df = rows(*((row_id, "old") for row_id in range(40)))
    warehouse.commit(append(PARENTS_TABLE, original_df.repartition(20)), load_id="one")
    warehouse.commit(
        warehouse.upsert(PARENTS_TABLE, original_df.selectExpr("id", "'new' AS name")),
        load_id="two",
    )
    assert (
        len(json.loads(warehouse.folder.read_text("_done/two"))[PARENTS_TABLE.name])
        == 2
    )
    assert_same_rows(
        warehouse.read(PARENTS_TABLE), [(row_id, "new") for row_id in range(40)]
    )
    assert_same_rows(warehouse.written_by(PARENTS_TABLE, "one"), original_df)


def test_scratch_path_is_under_shared_folder(spark):
    assert local(new_scratch_path(spark, "step")).is_relative_to(
        local(get_shared_folder(spark))
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3), "outside")
    with scratch_scope(spark):
        scoped_files = [
            local(file) for file in materialize(spark.range(3), "inside").inputFiles()
        ]
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert unscoped_df.count() == 3


def test_materialize_job_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_files = []

    def run_job():
        intermediate_df = materialize(spark.range(3), "step")
        intermediate_files.extend(map(local, intermediate_df.inputFiles()))
        return intermediate_df.filter("id > 0")

    assert materialize_job(spark, "result", run_job).count() == 2
    assert intermediate_files and not any(file.exists() for file in intermediate_files)


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
