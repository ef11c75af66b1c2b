"""Streaming jobs that update the game catalogue and its freshness metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolens.functions.dates import subtract_days, to_utc_date
from ludolens.functions.indie import COLLECTOR_RULES, CollectorRules, is_game
from ludolens.functions.logic import alias_columns, fill_null
from ludolens.operators.collection import collector
from ludolens.operators.collection.collector import REVIEW_COLUMN_MAPPING
from ludolens.operators.core.joins import prefilter_by_keys, anti_join_keys
from ludolens.operators.core.merge import (
    get_earliest_per_key,
    insert_missing,
    get_latest_per_key,
)
from ludolens.operators.core.reshape import conform_to_schema
from ludolens.operators.quality.profile import few_recent, recency_cutoffs
from ludolens.plans.inputs import read_valid_summaries
from ludolens.session import materialize, spread
from ludolens.sources.rejects import filter_valid
from ludolens.sources.responses import FETCH_ORDER, parse_app_details, parse_reviews
from ludolens.sources.schemas import stored_schema
from ludolens.sources.tables import Workspace
from ludolens.sources.warehouse import UNPARTITIONED, Commit, Write, append
from ludolens.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    collect_partitions,
    run_stream,
    read_state_table,
)

# Upper bound on the length of a one-calendar-month lookback.
LONGEST_MONTH_DAYS = 31


def stream_collect_games(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    rules: CollectorRules = COLLECTOR_RULES,
) -> DataFrame:
    """Incrementally insert each new indie game into ``games`` once, using its earliest indie response.

    Review counts come from the game's latest review response, which is also saved in ``game_reviews``.
    ``collected_games`` records the discovered games. Both it and ``games`` partition them by day, and a partition is
    only rewritten if a late response predates one of its rows. A discovery is final once another job has rewritten
    the catalogue.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    table = "collected_games"

    def apply_batch(payloads: DataFrame, commit: Commit) -> None:
        discoveries = materialize(
            _get_earliest_discoveries(payloads, workspace, table, rules)
        )
        summaries = collector.get_latest_responses(
            read_valid_summaries(spark, data_dir, discoveries)
        )
        summaries = materialize(
            summaries.join(discoveries.select("app_id", "known"), "app_id")
        )
        games = collector.with_audit_timestamps(
            collector.with_review_totals(discoveries, summaries)
        )
        snapshots = collector.build_review_snapshots(
            summaries.filter("known IS NULL"), workspace.current("game_reviews")
        )
        stale_partitions = collect_partitions(
            discoveries, to_utc_date("known.fetched_at")
        )

        def build_partitioned_write(table_name: str, df: DataFrame) -> Write:
            if stale_partitions:
                df = insert_missing(
                    df, workspace.read(table_name, stale_partitions), "app_id"
                )
            return Write(
                table_name,
                df,
                replaces=stale_partitions,
                partition_by=to_utc_date("created_at"),
            )

        commit.write(
            *workspace.take_over("games"), workspace.extend("game_reviews", snapshots)
        )
        commit.write(
            build_partitioned_write(
                "games", conform_to_schema(games, stored_schema("games"))
            ),
            build_partitioned_write(
                table,
                games.select("app_id", "fetch_id", "created_at", "name", "price_final"),
            ),
        )

    run_stream("collect_games", "detail_payloads", workspace, pace, apply_batch)
    return workspace.read(table)


def stream_refresh_review_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    fold_after: int = 100,
) -> DataFrame:
    """Merge arriving review totals into ``games``, never letting an older response replace a newer one.

    A batch only appends its own apps' totals to ``review_total_updates``, which every reader of ``games`` applies.
    Once that table holds ``fold_after`` batches, the next one leaves just the latest row of each app.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    table = "review_total_updates"
    column_mapping = {**REVIEW_COLUMN_MAPPING, "updated_at": "fetched_at"}
    order_columns = ["updated_at", "fetch_id"]

    def apply_batch(payloads: DataFrame, commit: Commit) -> None:
        valid_reviews = filter_valid(parse_reviews(spread(payloads), with_texts=False))
        updates = valid_reviews.select(
            "app_id",
            "fetch_id",
            *(F.col(source).alias(target) for target, source in column_mapping.items())
        )
        if table in workspace and len(workspace.folders(table)) >= fold_after:
            write = Write(
                table,
                get_latest_per_key(
                    updates.unionByName(workspace.read(table)),
                    ["app_id"],
                    order_columns,
                ),
            )
        else:
            write = append(
                table, get_latest_per_key(updates, ["app_id"], order_columns)
            )
        commit.write(write, *workspace.take_over("games"))
        commit.overlay("games", table, "app_id", order_columns)

    run_stream("refresh_review_totals", "review_payloads", workspace, pace, apply_batch)
    refreshed_apps = (
        workspace.read(table)
        .select("app_id", F.lit(True).alias("refreshed"))
        .distinct()
    )
    games = workspace.current("games").join(refreshed_apps, "app_id", "left")
    return games.select(
        "app_id", fill_null("refreshed", False).alias("refreshed"), *column_mapping
    )


def stream_catalogue_freshness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Publish ``catalogue_freshness`` after each batch of games, measured against the newest record seen.

    The cutoffs advance with the newest record, so ``game_arrivals`` stores the creation times that may still fall
    within a lookback window.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    table = "catalogue_freshness"
    created_date = to_utc_date("created_at")

    def apply_batch(batch_df: DataFrame, commit: Commit) -> None:
        arrivals = materialize(
            batch_df.filter(is_game())
            .groupBy("created_at")
            .agg(F.count("*").alias("games"))
        )
        totals = materialize(_compute_running_totals(arrivals, workspace, table))
        cutoff_expr = to_utc_date(
            subtract_days("newest_record", LONGEST_MONTH_DAYS)
        ).cast("string")
        newest_micros, cutoff_date = totals.select(
            F.unix_micros("newest_record"), cutoff_expr
        ).first()

        recent_arrivals = arrivals.filter(
            created_date >= F.lit(cutoff_date).cast("date")
        )
        lookback_partitions = [
            day for day in workspace.partitions("game_arrivals") if day >= cutoff_date
        ]
        lookback_arrivals = recent_arrivals.unionByName(
            read_state_table(
                workspace, "game_arrivals", recent_arrivals, lookback_partitions
            )
        )
        counts = _count_recent_arrivals(
            lookback_arrivals, F.timestamp_micros(F.lit(newest_micros).cast("bigint"))
        )
        metrics = totals.withColumn("counts", counts).select(
            *totals.columns, "counts.*"
        )
        commit.write(
            Write(table, metrics.withColumn("few_recent", few_recent())),
            append("game_arrivals", recent_arrivals, partition_by=created_date),
        )

    run_stream("catalogue_freshness", "games", workspace, pace, apply_batch)
    return workspace.read(table)


def _get_earliest_discoveries(
    payloads: DataFrame, workspace: Workspace, state_table: str, rules: CollectorRules
) -> DataFrame:
    """Return each app's earliest indie response in the batch, if the game is new or the response predates ``known``.

    ``known`` holds the fetch order of the previously recorded discovery and is null for new games.
    """
    indie_responses = (
        filter_valid(parse_app_details(spread(payloads)))
        .filter(rules.is_indie())
        .drop("store_appid", "price_overview")
    )
    existing_games = prefilter_by_keys(
        workspace.current("games", [UNPARTITIONED]), payloads, "app_id"
    )
    candidates = anti_join_keys(
        get_earliest_per_key(indie_responses, ["app_id"], FETCH_ORDER),
        existing_games,
        "app_id",
    )
    sort_key = F.struct(*FETCH_ORDER)
    if state_table not in workspace:
        return candidates.withColumn("known", F.when(F.lit(False), sort_key))
    previous_discoveries = prefilter_by_keys(
        workspace.read(state_table), payloads, "app_id"
    ).withColumnRenamed("created_at", "fetched_at")
    previous_sort_keys = previous_discoveries.select("app_id", sort_key.alias("known"))
    return candidates.join(previous_sort_keys, "app_id", "left").filter(
        fill_null(sort_key < F.col("known"), True)
    )


def _compute_running_totals(
    arrivals: DataFrame, workspace: Workspace, table: str
) -> DataFrame:
    """Merge the batch with the published totals into one row: the game count and oldest and newest creation times."""
    created_at = F.col("created_at")
    batch_totals = arrivals.select(
        *alias_columns(
            total_games=F.col("games"),
            oldest_record=created_at,
            newest_record=created_at,
        )
    )
    return batch_totals.unionByName(
        read_state_table(workspace, table, batch_totals)
    ).agg(
        *alias_columns(
            total_games=fill_null(F.sum("total_games"), 0),
            oldest_record=F.min("oldest_record"),
            newest_record=F.max("newest_record"),
        )
    )


def _count_recent_arrivals(arrivals: DataFrame, as_of: Column) -> Column:
    """Return a struct with the number of games created in the day, week and month up to ``as_of``."""
    counts = {
        name: fill_null(F.sum(F.when(F.col("created_at") >= cutoff, F.col("games"))), 0)
        for name, cutoff in recency_cutoffs(as_of).items()
    }
    return arrivals.agg(F.struct(*alias_columns(**counts))).scalar()
