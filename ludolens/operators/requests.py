"""Health metrics for collector requests to the store: load, failures, response times and adaptive rate limits."""

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ludolens.functions.dates import (
    MICROS_PER_SECOND,
    floor_micros,
    to_utc_date,
    truncate_to_minute,
)
from ludolens.functions.logic import first_match, alias_columns, fill_null
from ludolens.functions.numbers import approx_quantiles, finite_or_null
from ludolens.operators.core.ranking import top_k
from ludolens.operators.core.reshape import explode_records, optional_struct, union_all

# The store's rate limit: at most QUOTA_CALLS requests in any sliding window of QUOTA_SECONDS.
QUOTA_CALLS = 200
QUOTA_SECONDS = 300
SUCCESS_TARGET = 0.95

# Time slices per quota period in the audit. Must divide MICROS_PER_SECOND evenly.
SLICES_PER_PERIOD = 5
# Slices processed together in one task. The last is shuffled twice, so a higher value means less shuffle
# but larger groups.
SLICES_PER_BUCKET = 12

# Additive per-period metrics that can be summed across batches.
COUNTER_COLUMNS = ("requests", "failures", "timed_requests", "response_seconds")


def deduplicate_requests(request_log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per request with the given columns. Duplicates are exact copies, so ``distinct`` is enough."""
    return request_log.select("request_id", *columns).distinct()


def request_quota_audit(
    request_log: DataFrame, calls: int = QUOTA_CALLS, seconds: int = QUOTA_SECONDS
) -> DataFrame:
    """Return the peak rolling load, over-quota request count and success rate per collector and UTC day."""
    requests_with_load = _with_rolling_load(
        request_log.select("request_id", "collector_id", "requested_at", "success"),
        seconds * MICROS_PER_SECOND,
    )
    success_rate = F.count_if("success") / F.count("*")
    return requests_with_load.groupBy(
        "collector_id", to_utc_date("requested_at").alias("day")
    ).agg(
        *alias_columns(
            requests=F.count("*"),
            peak_load=F.max("load"),
            over_quota=F.count_if(F.col("load") > calls),
            success_rate=success_rate,
            meets_target=success_rate >= SUCCESS_TARGET,
        )
    )


def _with_rolling_load(calls: DataFrame, period_micros: int) -> DataFrame:
    """Deduplicate calls and add ``load``, the collector's call count over the trailing period.

    To limit skew, time is split into short slices that spread a busy collector across many tasks. A call enters the
    window when it is made and expires one period later, so slices one period apart share a bucket (``lane``). Each
    bucket also gets a replica of the slice one period before its first, and only the totals of the slices in between.
    The load is the bucket's running sum minus its running sum one period earlier, so no call is shuffled again.
    """
    slice_micros = period_micros // SLICES_PER_PERIOD
    request_micros = F.col("time")
    partition_keys = ["lane", "collector_id"]

    def get_bucket(micros: Column) -> Column:
        timestamp = F.timestamp_micros(micros)
        return floor_micros(timestamp, SLICES_PER_BUCKET * period_micros) + F.pmod(
            floor_micros(timestamp, slice_micros), F.lit(period_micros)
        )

    def deduplicate(df: DataFrame) -> DataFrame:
        # This uses the sort order the running sums need, whereas distinct would also build a hash table.
        return top_k(
            df, 1, ["is_own"], per=[*partition_keys, "time", "request_id", "success"]
        )

    primary_bucket = get_bucket(request_micros)
    expiry_bucket = get_bucket(request_micros + period_micros)
    bucket_assignments = [
        optional_struct(lane=primary_bucket, is_own=True),
        optional_struct(
            when=expiry_bucket != primary_bucket, lane=expiry_bucket, is_own=False
        ),
    ]
    calls = calls.withColumn("time", F.unix_micros("requested_at"))
    calls = explode_records(
        calls, bucket_assignments, ["request_id", "time", "success", "collector_id"]
    ).repartition(*partition_keys)

    slice_start = floor_micros(F.timestamp_micros(request_micros), slice_micros).alias(
        "time"
    )
    next_buckets = F.explode(
        F.array(
            *(
                get_bucket(request_micros + offset * slice_micros)
                for offset in range(1, SLICES_PER_PERIOD)
            )
        )
    )
    slice_totals = (
        deduplicate(calls)
        .where("is_own")
        .groupBy(*partition_keys, slice_start)
        .count()
        .withColumn("lane", next_buckets)
    )
    # Both sides are co-partitioned, so their union needs no shuffle.
    counts = deduplicate(
        union_all(
            [
                calls.withColumn("count", F.lit(1)),
                slice_totals.repartition(*partition_keys),
            ]
        )
    )

    running_window = Window.partitionBy(*partition_keys).orderBy("time")
    expired_window = running_window.rangeBetween(
        Window.unboundedPreceding, -period_micros
    )
    load = F.sum("count").over(running_window) - fill_null(
        F.sum("count").over(expired_window), 0
    )
    return (
        counts.withColumn("load", load)
        .where("is_own")
        .withColumn("requested_at", F.timestamp_micros("time"))
    )


def approx_response_time_quantiles(request_log: DataFrame) -> DataFrame:
    """Return exact request counts and approximate p50, p90 and p95 response times per endpoint and UTC day."""
    requests = deduplicate_requests(
        request_log, "endpoint", "requested_at", "success", "response_time"
    )
    response_time = finite_or_null("response_time")
    return requests.groupBy("endpoint", to_utc_date("requested_at").alias("day")).agg(
        *alias_columns(
            requests=F.count("*"),
            failed_requests=F.count_if(~F.col("success")),
            n=F.count(response_time),
        ),
        *approx_quantiles(response_time, p50=0.5, p90=0.9, p95=0.95),
    )


def aggregate_by_minute(requests: DataFrame) -> DataFrame:
    """Aggregate already deduplicated requests into counters per ``collector_id`` and ``minute_start``."""
    response_time = finite_or_null("response_time")
    return requests.groupBy(
        "collector_id", truncate_to_minute("requested_at").alias("minute_start")
    ).agg(
        *alias_columns(
            requests=F.count("*"),
            failures=F.count_if(~F.col("success")),
            timed_requests=F.count(response_time),
            response_seconds=fill_null(F.sum(response_time), 0.0),
        )
    )


def sum_counters(df: DataFrame, period_column: str) -> DataFrame:
    """Sum the counters by collector and ``period_column``."""
    return df.groupBy("collector_id", period_column).agg(
        *(F.sum(counter).alias(counter) for counter in COUNTER_COLUMNS)
    )


def explode_sliding_windows(minute_counters: DataFrame) -> DataFrame:
    """Emit each minute's counters once per quota window containing it. Windows slide by one minute."""
    window = F.window("minute_start", f"{QUOTA_SECONDS} seconds", "1 minute")
    return minute_counters.select(
        "collector_id", window["start"].alias("window_start"), *COUNTER_COLUMNS
    )


def _mean_response_time() -> Column:
    return fill_null(F.try_divide("response_seconds", "timed_requests"), 0.0)


def with_window_metrics(window_counters: DataFrame) -> DataFrame:
    """Add request volume, success rate, mean response time and remaining quota to sliding window counters."""
    successes = F.col("requests") - F.col("failures")
    return window_counters.withColumns(
        {
            "total_requests": F.col("requests"),
            "successful_requests": successes,
            "failed_requests": F.col("failures"),
            "success_rate": successes / F.col("requests"),
            "avg_response_time": _mean_response_time(),
            "remaining_capacity": QUOTA_CALLS - successes,
        }
    )


@dataclass(frozen=True)
class RateLimitPolicy:
    """Adaptive rate limit policy based on a collector's error rate and response time.

    The limit drops by 20% when either metric exceeds its threshold, and rises by 10% when both are below half of
    their thresholds.
    """

    initial: int = 100
    lowest: int = 10
    highest: int = 200
    max_error_rate: float = 0.1
    max_response_time: float = 5.0

    def factor_in_tenths(self) -> Column:
        """Return the limit multiplier, in tenths, for a minute's ``error_rate`` and ``avg_response_time``."""
        error_rate = F.col("error_rate")
        response_time = F.col("avg_response_time")
        is_degraded = (error_rate > self.max_error_rate) | (
            response_time > self.max_response_time
        )
        is_healthy = (error_rate < self.max_error_rate / 2) & (
            response_time < self.max_response_time / 2
        )
        return first_match([(8, is_degraded), (11, is_healthy)], 10)


def replay_rate_limits(
    minute_counters: DataFrame, policy: RateLimitPolicy
) -> DataFrame:
    """Replay each collector's minute counters in time order from its ``opening_limit``, adding old and new limits.

    Each limit depends on the previous one through truncation and clamping, which window functions cannot express.
    The replay streams over sorted Arrow batches and keeps only the current limit as state. A collector has at most
    one row per minute, regardless of request volume.
    """
    min_limit = policy.lowest
    max_limit = policy.highest

    def replay_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_collector_id = limit = None
        for batch in batches:
            old_limits, new_limits = [], []
            for collector_id, opening_limit, factor_tenths in (
                batch[["collector_id", "opening_limit", "tenths"]].to_numpy().tolist()
            ):
                if collector_id != current_collector_id:
                    current_collector_id = collector_id
                    limit = opening_limit
                old_limits.append(limit)
                limit = min(max_limit, max(min_limit, limit * factor_tenths // 10))
                new_limits.append(limit)
            yield batch.assign(old_limit=old_limits, new_limit=new_limits)

    health_metrics = {
        "error_rate": F.col("failures") / F.col("requests"),
        "avg_response_time": _mean_response_time(),
    }
    # Pass timestamps to pandas as epoch microseconds to avoid conversion through the session time zone.
    minute_metrics = minute_counters.withColumns(health_metrics).withColumns(
        {
            "tenths": policy.factor_in_tenths(),
            "minute_start": F.unix_micros("minute_start"),
        }
    )
    limit_fields = [
        StructField(name, IntegerType()) for name in ("old_limit", "new_limit")
    ]
    sorted_metrics = minute_metrics.repartition("collector_id").sortWithinPartitions(
        "collector_id", "minute_start"
    )
    limit_history = sorted_metrics.mapInPandas(
        replay_partition, StructType([*minute_metrics.schema, *limit_fields])
    )
    return limit_history.withColumn(
        "minute_start", F.timestamp_micros("minute_start")
    ).drop("opening_limit", "tenths")
