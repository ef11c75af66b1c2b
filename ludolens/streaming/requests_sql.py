"""DuckDB SQL equivalents of the request streams' final results."""

_CALLS = """calls AS (
    SELECT *, to_timestamp(epoch_us(requested_at) // 60000000 * 60) AS minute_start,
        CASE WHEN isfinite(response_time) THEN response_time END AS seconds
    FROM (SELECT DISTINCT * FROM request_log))"""

STREAM_REQUEST_WINDOW_STATS = f"""
WITH {_CALLS}
SELECT collector_id, window_start, count(*) AS total_requests, count(*) FILTER (WHERE success) AS successful_requests,
    count(*) FILTER (WHERE NOT success) AS failed_requests, avg(success::INT) AS success_rate,
    coalesce(avg(seconds), 0) AS avg_response_time, 200 - successful_requests AS remaining_capacity
FROM (SELECT *, minute_start - to_minutes(unnest(range(5))) AS window_start FROM calls)
GROUP BY collector_id, window_start"""

STREAM_ADAPTIVE_RATE_LIMIT = f"""
WITH RECURSIVE {_CALLS},
minutes AS MATERIALIZED (
    SELECT collector_id, minute_start, count(*) AS requests,
        count(*) FILTER (WHERE NOT success) / count(*) AS error_rate,
        coalesce(avg(seconds), 0) AS avg_response_time,
        row_number() OVER (PARTITION BY collector_id ORDER BY minute_start) AS step
    FROM calls GROUP BY collector_id, minute_start),
limits (collector_id, step, old_limit, new_limit) AS (
    SELECT DISTINCT collector_id, 0::BIGINT, 100, 100 FROM minutes
    UNION ALL
    SELECT minutes.collector_id, minutes.step, new_limit, CASE
        WHEN error_rate > 0.1 OR avg_response_time > 5 THEN greatest(new_limit * 8 // 10, 10)
        WHEN error_rate < 0.05 AND avg_response_time < 2.5 THEN least(new_limit * 11 // 10, 200)
        ELSE new_limit END
    FROM limits JOIN minutes ON minutes.collector_id = limits.collector_id AND minutes.step = limits.step + 1)
SELECT collector_id, minute_start, requests, error_rate, avg_response_time, old_limit, new_limit
FROM minutes JOIN limits USING (collector_id, step)"""
