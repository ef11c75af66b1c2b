"""Resumable collector that processes the app list in numbered batches.

Batches are units of progress, not of execution: Spark processes all pending batches together, and completed batches
are committed in chunks. Each commit writes its games, their review snapshots, its app IDs and the running totals.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolens.functions.indie import COLLECTOR_RULES, CollectorRules
from ludolens.functions.logic import alias_columns, fill_null
from ludolens.functions.numbers import percent
from ludolens.operators.collection import collector, screening
from ludolens.operators.core.joins import prefilter_by_keys, anti_join_keys
from ludolens.operators.core.numbering import with_row_numbers, with_running_sums
from ludolens.plans.inputs import read_valid_summaries, read_details, read_pages
from ludolens.session import (
    materialize,
    materialize_all,
    materialize_as_table,
    run_concurrently,
)
from ludolens.sources.app_lists import explode_app_entries
from ludolens.sources.rejects import build_reject_writes, filter_valid
from ludolens.sources.tables import Workspace
from ludolens.sources.warehouse import Write, append

BATCH_SIZE = 50
BATCHES_PER_COMMIT = 10_000


def resume_batch_collection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = BATCH_SIZE,
    max_batches: int | None = None,
    batches_per_commit: int = BATCHES_PER_COMMIT,
    rules: CollectorRules = COLLECTOR_RULES,
) -> DataFrame:
    """Process all candidates not yet in a completed batch, optionally limited to the next ``max_batches`` batches.

    Returns the outcome and batch number of every app processed in this warehouse, including by earlier runs.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    run = _BatchRun(workspace, batch_size, rules)
    pending_batches = math.ceil(run.assignments.count() / batch_size)
    run.commit(
        pending_batches if max_batches is None else min(pending_batches, max_batches),
        batches_per_commit,
    )
    return workspace.read("batch_outcomes")


def collect_until_target(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: int = 1000,
    batch_size: int = BATCH_SIZE,
    max_batches: int | None = None,
    batches_per_commit: int = BATCHES_PER_COMMIT,
    rules: CollectorRules = COLLECTOR_RULES,
) -> DataFrame:
    """Process batches until ``target`` new indie games are stored, and return the progress per batch.

    A resumed run continues from the previous run's batch numbers and totals.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    run = _BatchRun(workspace, batch_size, rules)
    cumulative_columns = ("batch_no", "total_processed", "total_collected")
    offsets = dict.fromkeys(cumulative_columns, 0)
    if "target_progress" in workspace:
        max_exprs = (
            fill_null(F.max(name), 0).alias(name) for name in cumulative_columns
        )
        offsets = workspace.read("target_progress").agg(*max_exprs).first().asDict()

    batch_counts = run.assignments.groupBy("batch").agg(*_outcome_counts())
    progress = with_running_sums(
        batch_counts,
        ["batch"],
        total_processed="processed",
        total_collected="collected",
    )
    progress = progress.withColumn("batch_no", F.col("batch")).withColumns(
        {name: F.col(name) + offsets[name] for name in cumulative_columns}
    )
    required_batches = progress.filter(
        F.col("total_collected") - F.col("collected") < target
    ).count()
    completion_rate = percent("total_collected", F.lit(target)).alias("completion_rate")
    progress = progress.select(
        "batch",
        "batch_no",
        "processed",
        "collected",
        *cumulative_columns[1:],
        completion_rate,
    )
    batches_to_run = (
        required_batches if max_batches is None else min(required_batches, max_batches)
    )
    run.commit(batches_to_run, batches_per_commit, target_progress=progress)
    return workspace.read("target_progress")


def _outcome_counts() -> list[Column]:
    return alias_columns(
        processed=F.count("*"), collected=F.count_if(F.col("outcome") == "collected")
    )


class _BatchRun:
    """A collection run that assigns each pending candidate an outcome and a 1-based ``batch`` in ``app_id`` order."""

    def __init__(self, workspace: Workspace, batch_size: int, rules: CollectorRules):
        if batch_size < 1:
            raise ValueError("A batch holds at least one app.")
        spark = workspace.spark
        data_dir = workspace.data_dir
        completed_batches = workspace.current("collection_batches")
        pages, details = materialize_all(
            read_pages(spark, data_dir), read_details(spark, data_dir)
        )
        self._workspace = workspace
        self._details = filter_valid(details)
        self._reviews = read_valid_summaries(spark, data_dir)
        self._rejects = build_reject_writes(pages=pages, details=details)
        self._batches_before, self._last_batch_id = completed_batches.agg(
            F.count("*"), fill_null(F.max("batch_id"), 0)
        ).first()

        processed_ids = completed_batches.select(
            F.explode("app_ids").alias("app_id")
        ).distinct()
        pending_ids = anti_join_keys(
            screening.get_candidate_ids(explode_app_entries(pages)),
            processed_ids,
            "app_id",
        )
        outcomes = collector.get_candidate_outcomes(
            pending_ids,
            workspace.current("games"),
            collector.classify_apps(self._details, rules),
        )
        numbered_outcomes = with_row_numbers(outcomes, ["app_id"], "number")
        self.assignments = numbered_outcomes.withColumn(
            "batch", F.expr(f"(number - 1) div {batch_size:d} + 1")
        )

    def commit(
        self, num_batches: int, batches_per_commit: int, **log_tables: DataFrame
    ) -> None:
        """Commit the first ``num_batches`` batches. ``log_tables`` maps table names to rows to append, by ``batch``.

        The data is first materialised and partitioned by chunk (``instalment``), so each commit reads only its own
        partition.
        """
        if batches_per_commit < 1:
            raise ValueError("A commit holds at least one batch.")
        workspace = self._workspace
        chunk_expr = F.expr(f"(batch - 1) div {batches_per_commit:d}")

        def stage_by_chunk(df: DataFrame) -> DataFrame:
            rows_to_commit = df.filter(F.col("batch") <= num_batches)
            return materialize_as_table(
                rows_to_commit.withColumn("instalment", chunk_expr),
                partition_by="instalment",
            )

        pending_tables = {
            "apps": self.assignments,
            **self._finds(num_batches),
            **log_tables,
        }
        pending_tables = dict(
            zip(
                pending_tables,
                run_concurrently(
                    workspace.spark, stage_by_chunk, pending_tables.values()
                ),
                strict=True,
            )
        )
        for chunk_index in range(max(math.ceil(num_batches / batches_per_commit), 1)):
            chunk_tables = {
                name: df.filter(F.col("instalment") == chunk_index).drop("instalment")
                for name, df in pending_tables.items()
            }
            workspace.save(
                *(
                    workspace.extend(table, chunk_tables[table])
                    for table in ("games", "game_reviews")
                ),
                *self._progress(chunk_tables["apps"]),
                *(
                    append(table, chunk_tables[table].drop("batch"))
                    for table in log_tables
                ),
                *([] if chunk_index else self._rejects),
            )

    def _finds(self, num_batches: int) -> dict[str, DataFrame]:
        """Return new ``games`` and ``game_reviews`` rows for the first ``num_batches`` batches, with their ``batch``."""
        collected_apps = self.assignments.filter(
            (F.col("outcome") == "collected") & (F.col("batch") <= num_batches)
        )
        collected_apps = collected_apps.select("app_id", "batch")
        summaries = materialize(
            collector.get_latest_responses(self._reviews).join(collected_apps, "app_id")
        )
        games = collector.get_latest_responses(
            prefilter_by_keys(self._details, collected_apps, "app_id")
        ).join(collected_apps, "app_id")
        return {
            "games": collector.with_audit_timestamps(
                collector.with_review_totals(games, summaries)
            ),
            "game_reviews": collector.build_review_snapshots(
                summaries, self._workspace.current("game_reviews"), ["app_id"]
            ),
        }

    def _progress(self, apps: DataFrame) -> list[Write]:
        """Build the writes that record a chunk's batches, its app outcomes and the running totals."""
        workspace = self._workspace
        batches = apps.groupBy(
            (F.col("batch") + self._last_batch_id).alias("batch_id")
        ).agg(
            *alias_columns(
                finished_at=F.current_timestamp(),
                app_ids=F.sort_array(F.collect_list("app_id")),
            )
        )
        totals = apps.agg(*_outcome_counts())
        if "collection_totals" in workspace:
            combined_totals = totals.unionByName(workspace.read("collection_totals"))
            totals = combined_totals.agg(
                *(F.sum(name).alias(name) for name in combined_totals.columns)
            )
        batch_no = (F.col("batch") + self._batches_before).alias("batch_no")
        return [
            workspace.extend("collection_batches", batches),
            append("batch_outcomes", apps.select("app_id", "outcome", batch_no)),
            Write("collection_totals", totals),
        ]
