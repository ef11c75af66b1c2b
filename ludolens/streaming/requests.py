"""Streaming jobs that monitor the collectors' requests to the store.

Their tables are partitioned by time period and collector bucket, and a batch rewrites only the affected partitions.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolens.functions.dates import MICROS_PER_MINUTE, floor_micros
from ludolens.functions.logic import is_true
from ludolens.operators import requests
from ludolens.operators.core.joins import anti_join_keys
from ludolens.operators.core.merge import insert_missing
from ludolens.operators.requests import RateLimitPolicy
from ludolens.session import materialize
from ludolens.sources.tables import Workspace
from ludolens.sources.warehouse import Commit, Write
from ludolens.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    collect_partitions,
    run_stream,
    get_stored_layout,
    read_state_table,
)


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning scheme for a stream's tables. It cannot change once the stream has started."""

    period_minutes: int
    collector_buckets: int

    def bucket(self) -> Column:
        """Return the hash bucket of ``collector_id``."""
        return F.pmod(F.xxhash64("collector_id"), F.lit(self.collector_buckets))

    def partition(self, timestamp_column: str) -> Column:
        """Return the partition key: the bucket and the period's start in minutes since the epoch."""
        period_start = (
            floor_micros(timestamp_column, self.period_minutes * MICROS_PER_MINUTE)
            / MICROS_PER_MINUTE
        ).cast("bigint")
        return F.concat_ws("_", self.bucket(), period_start)


# A long-running stream rewrites its newest partitions in every batch, so they are kept small. A catch-up run
# processes a few large batches, so it uses coarser partitions to avoid writing many small files.
RUNNING_LAYOUT = PartitionLayout(period_minutes=15, collector_buckets=16)
CATCH_UP_LAYOUT = PartitionLayout(period_minutes=24 * 60, collector_buckets=4)
DEFAULT_POLICY = RateLimitPolicy()


def stream_request_window_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    layout: PartitionLayout | None = None,
) -> DataFrame:
    """Maintain ``request_windows``: volume, success and remaining quota per collector and five-minute sliding window."""
    workspace = Workspace(spark, data_dir, output_dir)
    table = "request_windows"
    layout = layout or _get_default_layout(workspace, table, pace)
    partition = layout.partition("window_start")

    def apply_batch(request_log: DataFrame, commit: Commit) -> None:
        minute_counts, dedup_write = _aggregate_new_requests(
            request_log, workspace, "request_windows_seen", layout
        )
        new_counts = requests.explode_sliding_windows(minute_counts)
        affected_partitions = (
            collect_partitions(new_counts, partition) if table in workspace else []
        )
        combined_counts = new_counts.unionByName(
            read_state_table(workspace, table, new_counts, affected_partitions)
        )
        window_stats = requests.with_window_metrics(
            requests.sum_counters(combined_counts, "window_start")
        )
        commit.write(
            Write(
                table,
                window_stats,
                replaces=affected_partitions,
                partition_by=partition,
            ),
            dedup_write,
        )

    run_stream(table, "request_log", workspace, pace, apply_batch, **asdict(layout))
    return workspace.read(table).drop(*requests.COUNTER_COLUMNS)


def stream_adaptive_rate_limit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    layout: PartitionLayout | None = None,
    policy: RateLimitPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Adjust each collector's rate limit per minute: ``limit_history`` has every step, ``current_limits`` the latest.

    A late-arriving request changes its own minute and therefore every later limit of its collector. Each collector
    in a batch is replayed from its own earliest new request, starting from the limit in effect at that time.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    stream_name = "adaptive_rate_limit"
    table = "limit_history"
    layout = layout or _get_default_layout(workspace, stream_name, pace)

    def apply_batch(request_log: DataFrame, commit: Commit) -> None:
        new_counts, dedup_write = _aggregate_new_requests(
            request_log, workspace, "limit_history_seen", layout
        )
        if table in workspace:
            steps, history_write = _replay_rate_limit_steps(
                new_counts, workspace, layout, policy
            )
        else:
            replay_input = new_counts.withColumn("opening_limit", F.lit(policy.initial))
            steps = materialize(requests.replay_rate_limits(replay_input, policy))
            history_write = Write(
                table, steps, partition_by=layout.partition("minute_start")
            )
        buckets = collect_partitions(new_counts, layout.bucket())
        latest_limits = steps.groupBy("collector_id").agg(
            F.max_by("new_limit", "minute_start").alias("request_limit")
        )
        limits = insert_missing(
            latest_limits,
            read_state_table(workspace, "current_limits", latest_limits, buckets),
            "collector_id",
        )
        commit.write(
            history_write,
            dedup_write,
            Write("current_limits", limits, buckets, partition_by=layout.bucket()),
        )

    run_stream(
        stream_name, "request_log", workspace, pace, apply_batch, **asdict(layout)
    )
    step_columns = (
        "requests",
        "error_rate",
        "avg_response_time",
        "old_limit",
        "new_limit",
    )
    return workspace.read(table).select("collector_id", "minute_start", *step_columns)


def _get_default_layout(
    workspace: Workspace, stream_name: str, pace: TriggerConfig
) -> PartitionLayout:
    if stored_layout := get_stored_layout(workspace, stream_name):
        return PartitionLayout(**stored_layout)
    return RUNNING_LAYOUT if pace.interval else CATCH_UP_LAYOUT


def _replay_rate_limit_steps(
    added: DataFrame,
    workspace: Workspace,
    layout: PartitionLayout,
    policy: RateLimitPolicy,
) -> tuple[DataFrame, Write]:
    """Return the steps created or changed by the ``added`` per-minute counts, and their upsert into the history."""
    table = "limit_history"
    partition = layout.partition("minute_start")
    min_period_by_bucket: dict[int, int] = {}
    for bucket, period in sorted(
        map(_parse_partition_key, collect_partitions(added, partition))
    ):
        min_period_by_bucket.setdefault(bucket, period)
    partition_keys = {
        name: _parse_partition_key(name) for name in workspace.partitions(table)
    }
    candidate_partitions = [
        name
        for name, (bucket, period) in partition_keys.items()
        if period >= min_period_by_bucket.get(bucket, float("inf"))
    ]

    replay_starts = added.groupBy("collector_id").agg(
        F.min("minute_start").alias("changed_from")
    )
    is_stale = is_true(F.col("minute_start") >= F.col("changed_from"))
    stale_steps = materialize(
        workspace.read(table, candidate_partitions)
        .join(replay_starts, "collector_id")
        .filter(is_stale)
    )
    # A collector without stale steps resumes from its current limit.
    prior_limits = stale_steps.groupBy("collector_id").agg(
        F.min_by("old_limit", "minute_start").alias("request_limit")
    )
    opening_limits = insert_missing(
        prior_limits,
        workspace.read("current_limits", list(map(str, min_period_by_bucket))),
        "collector_id",
    )
    minute_counts = requests.sum_counters(
        added.unionByName(stale_steps.select(*added.columns)), "minute_start"
    )
    replay_input = minute_counts.join(
        opening_limits.withColumnRenamed("request_limit", "opening_limit"),
        "collector_id",
        "left",
    )
    steps = materialize(
        requests.replay_rate_limits(
            replay_input.fillna({"opening_limit": policy.initial}), policy
        )
    )

    affected_partitions = collect_partitions(steps, partition)
    unchanged_steps = (
        workspace.read(table, affected_partitions)
        .join(replay_starts, "collector_id", "left")
        .filter(~is_stale)
    )
    return steps, Write(
        table,
        steps.unionByName(unchanged_steps.drop("changed_from")),
        affected_partitions,
        partition_by=partition,
    )


def _parse_partition_key(partition: str) -> tuple[int, int]:
    bucket, period = partition.split("_")
    return int(bucket), int(period)


def _aggregate_new_requests(
    request_log: DataFrame,
    workspace: Workspace,
    dedup_table: str,
    layout: PartitionLayout,
) -> tuple[DataFrame, Write]:
    """Return per-minute counts of the requests not yet in ``dedup_table``, and the write that records their IDs.

    A duplicate has the same collector and timestamp as its original, so only the batch's own partitions of
    ``dedup_table`` are read.
    """
    partition = layout.partition("requested_at")
    new_requests = requests.deduplicate_requests(
        request_log, "collector_id", "requested_at", "success", "response_time"
    )
    affected_partitions = (
        collect_partitions(request_log, partition) if dedup_table in workspace else []
    )
    if affected_partitions:
        new_requests = anti_join_keys(
            new_requests, workspace.read(dedup_table, affected_partitions), "request_id"
        )
    new_requests = materialize(new_requests)
    seen_ids = new_requests.select("request_id", partition.alias("place"))
    seen_ids = seen_ids.unionByName(
        read_state_table(workspace, dedup_table, seen_ids, affected_partitions)
    )
    return materialize(requests.aggregate_by_minute(new_requests)), Write(
        dedup_table, seen_ids, affected_partitions, partition_by=F.col("place")
    )
