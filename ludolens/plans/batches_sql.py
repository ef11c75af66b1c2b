"""DuckDB SQL reference queries for the batch collection jobs."""

from ludolens.plans.collection_sql import OUTCOMES

_PENDING = f"""{OUTCOMES},
pending AS (
    SELECT *, (row_number() OVER (ORDER BY app_id) - 1) // 50 + 1 AS batch
    FROM outcomes ANTI JOIN (SELECT unnest(app_ids) AS app_id FROM collection_batches) USING (app_id))"""

RESUME_BATCH_COLLECTION = f"""
WITH {_PENDING}
SELECT app_id, outcome, batch + (SELECT count(*) FROM collection_batches) AS batch_no FROM pending"""

COLLECT_UNTIL_TARGET = f"""
WITH {_PENDING},
batches AS (
    SELECT batch AS batch_no, count(*) AS processed, count(*) FILTER (WHERE outcome = 'collected') AS collected
    FROM pending GROUP BY batch),
progress AS (
    SELECT *, (sum(processed) OVER so_far)::BIGINT AS total_processed,
        (sum(collected) OVER so_far)::BIGINT AS total_collected
    FROM batches WINDOW so_far AS (ORDER BY batch_no))
SELECT *, total_collected / 1000 * 100 AS completion_rate FROM progress
WHERE batch_no <= coalesce((SELECT min(batch_no) FROM progress WHERE total_collected >= 1000), batch_no)"""
