"""DuckDB reference query for the request quota audit."""

REQUEST_QUOTA_AUDIT = """
WITH loads AS (
    SELECT *, count(*) OVER (
        PARTITION BY collector_id ORDER BY epoch_us(requested_at) RANGE 299999999 PRECEDING) AS load
    FROM (SELECT DISTINCT * FROM request_log))
SELECT collector_id, timezone('UTC', requested_at)::DATE AS day, count(*) AS requests, max(load) AS peak_load,
    count(*) FILTER (WHERE load > 200) AS over_quota, avg(success::INT) AS success_rate,
    20 * sum(success::INT) >= 19 * count(*) AS meets_target
FROM loads GROUP BY collector_id, day"""
