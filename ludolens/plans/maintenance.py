"""End-to-end maintenance job that runs every ingestion stage against a shared catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolens.functions.indie import COLLECTOR_RULES, CollectorRules
from ludolens.functions.logic import fill_null
from ludolens.operators.collection.collector import REVIEW_COLUMN_MAPPING
from ludolens.operators.core.reshape import union_all
from ludolens.operators.normalization.views import with_primary_names
from ludolens.plans.batches import resume_batch_collection
from ludolens.plans.exchange import import_export_replace_indie
from ludolens.plans.normalization import migrate
from ludolens.sources.tables import Workspace
from ludolens.sources.warehouse import Warehouse
from ludolens.streaming.catalogue import stream_collect_games
from ludolens.streaming.runner import TriggerConfig


def maintain_shared_catalogue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    rules: CollectorRules = COLLECTOR_RULES,
) -> DataFrame:
    """Import the export files, then run batch collection, streaming collection and migration on one catalogue.

    Each stage checkpoints its own progress, so an interrupted run can be restarted safely. The import runs once per
    warehouse, because rerunning it would delete the indie games added by the collectors.

    Returns every app with its origin stage, review counts, snapshot count and primary dimension names.
    """
    warehouse = Warehouse(spark, output_dir)
    if "games_origins" not in warehouse:
        import_export_replace_indie(spark, data_dir, warehouse.root)
    outcomes = resume_batch_collection(spark, data_dir, warehouse.root, rules=rules)
    stream_collect_games(
        spark, data_dir, warehouse.root, TriggerConfig(files_per_batch), rules
    )
    workspace = Workspace(spark, data_dir, warehouse.root)
    games = workspace.current("games")
    model = migrate(workspace, games, workspace.current("major_companies"))

    batch_origins = outcomes.filter(F.col("outcome") == "collected").select(
        "app_id", F.lit("batch").alias("origin")
    )
    apps = games.join(
        union_all([workspace.read("games_origins"), batch_origins]), "app_id", "left"
    )
    apps = apps.join(
        workspace.current("game_reviews").groupBy("app_id").count(), "app_id", "left"
    )
    return with_primary_names(apps, model).select(
        "app_id",
        fill_null("origin", "stream").alias("origin"),
        "name",
        *REVIEW_COLUMN_MAPPING,
        fill_null("count", 0).alias("snapshots"),
        *(
            "primary_genre",
            "primary_developer",
            "primary_publisher",
            "developer_is_indie",
            "publisher_is_major",
        ),
    )
