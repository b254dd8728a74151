"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs."""

LATEST_IMAGES = """
WITH d AS (
  SELECT * FROM change_feed
  QUALIFY ROW_NUMBER() OVER (PARTITION BY change_id ORDER BY received_at) = 1),
v AS (
  SELECT * REPLACE (lower(trim(op)) AS op) FROM d
  WHERE lower(trim(op)) IN ('insert', 'update', 'delete')
    AND workspace_id IS NOT NULL AND doc_ref IS NOT NULL AND recipient IS NOT NULL),
w AS (
  SELECT * FROM v
  QUALIFY ROW_NUMBER() OVER (PARTITION BY workspace_id, doc_ref, recipient
                             ORDER BY seq DESC, event_at DESC, change_id DESC) = 1)
SELECT workspace_id, doc_ref, recipient, status, amount, page_count, title, event_at, seq
FROM w WHERE op <> 'delete'
"""

FIRST_DELIVERIES = """
SELECT * FROM change_feed
QUALIFY ROW_NUMBER() OVER (PARTITION BY change_id ORDER BY received_at) = 1
"""

HOURLY_COUNTS = """
WITH d AS (
  SELECT * FROM change_feed
  QUALIFY ROW_NUMBER() OVER (PARTITION BY change_id ORDER BY received_at) = 1)
SELECT date_trunc('hour', event_at) AS window_start, lower(trim(op)) AS op, COUNT(*) AS events
FROM d GROUP BY ALL
"""

LATE_DELIVERIES = """
SELECT DISTINCT change_id, received_at, workspace_id, event_at,
       CAST(floor((epoch_us(received_at) - epoch_us(event_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM change_feed
WHERE epoch_us(received_at) - epoch_us(event_at) > 3600000000
"""
