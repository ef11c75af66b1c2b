"""Tests for the Spark session helpers, shared directory and CLI."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from ludolens import cli, session
from ludolens.jobs import discover_jobs
from ludolens.session import (
    SHARED_FOLDER_SETTING,
    materialize,
    new_shared_path,
    get_shared_dir,
    spread,
    repartition_by_input_files,
)
from ludolens.sources.tables import read_games
from tests.support import details, failing, game, get_physical_plan, write_tables


def make_session_without_shared_folder(master: str):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_intermediate_results_are_written_to_configured_shared_dir(spark):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3
    assert Path(new_shared_path(spark)).parent == shared_dir


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077"])
def test_cluster_requires_shared_dir_setting(master):
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_dir(make_session_without_shared_folder(master))


def test_spread_repartitions_only_inputs_with_few_files(spark, tables):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        spread(read_games(spark, tables(games=[game(1)]))).rdd.getNumPartitions()
        == parallelism
    )
    many_files_df = read_games(
        spark,
        tables(files=parallelism, games=[game(app_id) for app_id in range(2, 50)]),
    )
    assert spread(many_files_df) is many_files_df


def test_repartition_by_input_files_is_lazy_and_skips_large_files(
    spark, tmp_path, monkeypatch
):
    games_df = read_games(spark, write_tables(tmp_path / "with space", games=[game(1)]))
    assert "RoundRobin" in get_physical_plan(
        repartition_by_input_files(failing(games_df).distinct())
    )
    monkeypatch.setattr(session, "ROW_GROUP_BYTES", 100)
    assert repartition_by_input_files(games_df) is games_df


def test_cli_accepts_job_parameters_and_writes_and_prints_result(
    tables, output_dir, stored, capsys
):
    data_dir = tables(detail_payloads=[details(1, 1, publishers=["Team North"])])
    path_args = ["--data", data_dir, "--output", output_dir]
    cli.main(
        ["classify_indie_payloads", *path_args, "--set", 'rules={"whole_words": true}']
    )
    assert stored("classify_indie_payloads_result") == [(1, True, "indie_genre")]
    assert "indie_genre" in capsys.readouterr().out


def test_sql_file_can_query_tables_and_views_after_migration(
    tables, output_dir, stored, tmp_path
):
    data_dir = tables(games=[game(1, genres=["RPG", "Indie"])])
    sql_path = tmp_path / "statement.sql"
    sql_path.write_text(
        "SELECT primary_genre, genres FROM game_analysis_view JOIN games USING (app_id)"
    )
    cli.main(["migrate_to_normalized", "--data", data_dir, "--output", data_dir])
    cli.main(
        [
            "run_sql",
            "--data",
            data_dir,
            "--output",
            output_dir,
            "--set",
            f"statement=@{sql_path}",
        ]
    )
    assert stored("run_sql_result") == [("RPG", ["RPG", "Indie"])]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["market_size", "--set", "k=3"], "has no parameter 'k'"),
        (["land_json_files", "--set", "table=app_lists"], "folder"),
        (["no_such_job"], "invalid choice"),
    ],
)
def test_invalid_arguments_are_reported_before_spark_starts(
    arguments, complaint, capsys
):
    with pytest.raises(SystemExit):
        cli.main([*arguments, "--data", "anywhere"])
    assert complaint in capsys.readouterr().err


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    assert re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE) == list(discover_jobs())
