"""Tests for atomic writes across output tables."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ludolens.sources.tables import Workspace, read_games
from ludolens.sources.warehouse import Warehouse, Write, append
from tests.support import failing, game, collect_sorted_rows


@pytest.fixture
def warehouse(spark, output_dir):
    seeded_warehouse = Warehouse(spark, output_dir)
    seeded_warehouse.save(Write("numbers", spark.range(2)))
    return seeded_warehouse


def test_overwrite_can_read_from_target_table(warehouse, stored):
    original_df = warehouse.read("numbers")
    warehouse.save(Write("numbers", original_df.withColumn("id", F.col("id") + 10)))
    assert stored("numbers") == [(10,), (11,)]
    assert collect_sorted_rows(original_df) == [(0,), (1,)]


def test_save_commits_nothing_if_any_write_fails(spark, warehouse, output_dir, stored):
    with pytest.raises(PySparkException, match="made to fail"):
        warehouse.save(
            append("numbers", spark.range(5, 6)),
            Write("other", failing(spark.range(3))),
        )
    assert stored("numbers") == [(0,), (1,)]
    assert Warehouse(spark, output_dir).tables() == warehouse.tables() == ["numbers"]


def test_overwrites_only_specified_partitions(spark, warehouse, stored):
    parity = F.col("id") % 2
    warehouse.save(Write("numbers", spark.range(4), partition_by=parity))
    warehouse.save(
        Write("numbers", spark.range(7, 8), replaces=["1"], partition_by=parity)
    )
    assert stored("numbers") == [(0,), (2,), (7,)]
    assert collect_sorted_rows(warehouse.read("numbers", ["0"])) == [(0,), (2,)]


def test_append_rejects_column_type_change(spark, warehouse):
    with pytest.raises(TypeError, match="change the type of id"):
        warehouse.save(
            append("numbers", spark.range(1).withColumn("id", F.lit("text")))
        )


def test_concurrent_write_fails_and_preserves_first_commit(
    spark, warehouse, output_dir, stored
):
    concurrent_writer = Warehouse(spark, output_dir)
    warehouse.save(append("numbers", spark.range(2, 3)))
    with pytest.raises(FileExistsError):
        concurrent_writer.save(append("numbers", spark.range(9, 10)))
    assert stored("numbers") == [(0,), (1,), (2,)]


def test_superseded_folders_are_listed_but_not_deleted(spark, warehouse):
    original_folders = warehouse.folders("numbers")
    warehouse.save(Write("numbers", spark.range(4), partition_by=F.col("id") % 2))
    assert warehouse.unused_folders() == original_folders
    assert Path(original_folders[0]).is_dir()


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(LookupError, match="nothing"):
        warehouse.read("nothing")


def test_workspace_extends_table_in_output_without_modifying_input(
    spark, tables, output_dir
):
    data_dir = tables(games=[game(1)])
    for app_id in (2, 3):
        workspace = Workspace(spark, data_dir, output_dir)
        workspace.save(
            workspace.extend("games", spark.range(app_id, app_id + 1).toDF("app_id"))
        )
    assert collect_sorted_rows(read_games(spark, output_dir), "app_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(read_games(spark, data_dir), "app_id") == [(1,)]
