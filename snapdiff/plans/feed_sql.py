"""Reference SQL (DuckDB dialect) for the change-feed jobs, used by the tests."""

VALID_EVENTS = """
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
                             ORDER BY seq DESC, event_at DESC, change_id DESC) = 1),
state AS (
  SELECT o.workspace_id, o.doc_ref, o.recipient, o.status, o.amount, CAST(o.page_count AS BIGINT) AS page_count,
         o.title, o.updated_at, 'old' AS source
  FROM docs_old o
  WHERE NOT EXISTS (SELECT 1 FROM w
    WHERE w.workspace_id = o.workspace_id AND w.doc_ref = o.doc_ref AND w.recipient = o.recipient)
  UNION ALL
  SELECT workspace_id, doc_ref, recipient, status, amount, page_count, title, event_at, 'feed'
  FROM w WHERE op <> 'delete')
"""

CURRENT_STATE = VALID_EVENTS + "SELECT * FROM state"

FEED_VS_EXPORT = (
    VALID_EVENTS
    + """,
a AS (
  SELECT COALESCE(o.workspace_id, n.workspace_id) AS workspace_id,
         COALESCE(o.doc_ref, n.doc_ref) AS doc_ref,
         COALESCE(o.recipient, n.recipient) AS recipient,
         o.status AS o_status, n.status AS n_status, o.amount AS o_amount, n.amount AS n_amount,
         o.page_count AS o_page_count, n.page_count AS n_page_count, o.title AS o_title, n.title AS n_title
  FROM state o FULL OUTER JOIN docs_new n
    ON o.workspace_id = n.workspace_id AND o.doc_ref = n.doc_ref AND o.recipient = n.recipient),
cells AS (
  SELECT *, 'status' AS column_name, o_status AS ov, n_status AS nv FROM a
  UNION ALL SELECT *, 'amount', CAST(o_amount AS VARCHAR), CAST(n_amount AS VARCHAR) FROM a
  UNION ALL SELECT *, 'page_count', CAST(o_page_count AS VARCHAR), CAST(n_page_count AS VARCHAR) FROM a
  UNION ALL SELECT *, 'title', o_title, n_title FROM a),
c AS (
  SELECT CASE WHEN ov IS NULL AND nv IS NOT NULL THEN 'New'
              WHEN nv IS NULL AND ov IS NOT NULL THEN 'Missed'
              WHEN ov <> nv THEN 'Changed' END AS type,
         concat_ws(', ', CAST(workspace_id AS VARCHAR), doc_ref, recipient) AS key, column_name,
         ov AS old_value, nv AS new_value
  FROM cells)
SELECT * FROM c WHERE type IS NOT NULL
"""
)

SEQUENCE_AUDIT = """
WITH d AS (
  SELECT * FROM change_feed
  QUALIFY ROW_NUMBER() OVER (PARTITION BY change_id ORDER BY received_at) = 1),
s AS (SELECT workspace_id, doc_ref, recipient, seq, COUNT(*) AS n FROM d GROUP BY ALL),
k AS (
  SELECT workspace_id, doc_ref, recipient, SUM(n) AS events, MAX(seq) AS max_seq,
         COUNT(*) FILTER (WHERE n > 1) AS ties,
         GREATEST(MAX(seq), 0) - COUNT(*) FILTER (WHERE seq >= 1) AS gaps
  FROM s GROUP BY ALL)
SELECT * FROM k WHERE ties > 0 OR gaps > 0
"""

SUPERSEDE_CHAINS = """
WITH RECURSIVE links AS (
  SELECT doc_ref, MIN(superseded_by) AS nxt FROM docs_new WHERE superseded_by IS NOT NULL GROUP BY doc_ref),
walk AS (
  SELECT doc_ref AS start, nxt AS cur, 1 AS hops, [doc_ref] AS seen FROM links
  UNION ALL
  SELECT w.start, l.nxt, w.hops + 1, list_append(w.seen, w.cur)
  FROM walk w JOIN links l ON l.doc_ref = w.cur
  WHERE NOT list_contains(w.seen, w.cur)),
last AS (
  SELECT * FROM walk QUALIFY ROW_NUMBER() OVER (PARTITION BY start ORDER BY hops DESC) = 1)
SELECT start AS doc_ref,
       CASE WHEN list_contains(seen, cur) THEN NULL ELSE cur END AS final_ref,
       CASE WHEN list_contains(seen, cur) THEN NULL ELSE CAST(hops AS INTEGER) END AS hops,
       list_contains(seen, cur) AS cyclic
FROM last
"""
