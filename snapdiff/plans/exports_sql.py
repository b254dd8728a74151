"""Reference SQL (DuckDB dialect) for the export comparisons, used by the tests.

Each statement reads the tables registered as views under their own names
(docs_old, docs_new, workspaces) and states the result of one job in plain SQL,
independently of the Spark plan: one full outer join, four UNION ALL branches for
the compared columns, and CASE expressions for the labels.
"""

ALIGNED_EXPORTS = """
WITH o AS (
  SELECT workspace_id, doc_ref, recipient, status, amount,
         CAST(page_count AS BIGINT) AS page_count, title
  FROM docs_old),
n AS (
  SELECT workspace_id, doc_ref, recipient, status, amount, page_count, title
  FROM docs_new),
a AS (
  SELECT COALESCE(o.workspace_id, n.workspace_id) AS workspace_id,
         COALESCE(o.doc_ref, n.doc_ref) AS doc_ref,
         COALESCE(o.recipient, n.recipient) AS recipient,
         o.doc_ref IS NOT NULL AS has_old,
         n.doc_ref IS NOT NULL AS has_new,
         o.status AS o_status, n.status AS n_status,
         o.amount AS o_amount, n.amount AS n_amount,
         o.page_count AS o_page_count, n.page_count AS n_page_count,
         o.title AS o_title, n.title AS n_title
  FROM o FULL OUTER JOIN n
    ON o.workspace_id = n.workspace_id AND o.doc_ref = n.doc_ref AND o.recipient = n.recipient),
f AS (
  SELECT *,
    (o_status IS NULL AND o_amount IS NULL AND o_page_count IS NULL AND o_title IS NULL) AS old_empty,
    (n_status IS NULL AND n_amount IS NULL AND n_page_count IS NULL AND n_title IS NULL) AS new_empty,
    (o_status IS NOT NULL AND o_amount IS NOT NULL AND o_page_count IS NOT NULL AND o_title IS NOT NULL
     AND n_status IS NOT NULL AND n_amount IS NOT NULL AND n_page_count IS NOT NULL AND n_title IS NOT NULL)
      AS complete,
    (COALESCE(o_status <> n_status, FALSE) OR COALESCE(o_amount <> n_amount, FALSE)
     OR COALESCE(o_page_count <> n_page_count, FALSE) OR COALESCE(o_title <> n_title, FALSE)) AS any_d,
    (COALESCE(o_status <> n_status, FALSE) AND COALESCE(o_amount <> n_amount, FALSE)
     AND COALESCE(o_page_count <> n_page_count, FALSE) AND COALESCE(o_title <> n_title, FALSE)) AS all_d,
    (o_status IS DISTINCT FROM n_status OR o_amount IS DISTINCT FROM n_amount
     OR o_page_count IS DISTINCT FROM n_page_count OR o_title IS DISTINCT FROM n_title) AS any_nd
  FROM a),
cells AS (
  SELECT *, 'status' AS column_name, 0 AS pos, o_status AS ov, n_status AS nv FROM f
  UNION ALL
  SELECT *, 'amount', 1, CAST(o_amount AS VARCHAR), CAST(n_amount AS VARCHAR) FROM f
  UNION ALL
  SELECT *, 'page_count', 2, CAST(o_page_count AS VARCHAR), CAST(n_page_count AS VARCHAR) FROM f
  UNION ALL
  SELECT *, 'title', 3, o_title, n_title FROM f),
c AS (
  SELECT *, concat_ws(', ', CAST(workspace_id AS VARCHAR), doc_ref, recipient) AS key,
    CASE WHEN ov IS NULL AND nv IS NOT NULL THEN 'New'
         WHEN nv IS NULL AND ov IS NOT NULL THEN 'Missed'
         WHEN ov <> nv THEN 'Changed' END AS cell_type,
    CASE WHEN old_empty AND NOT new_empty THEN 'New'
         WHEN new_empty AND NOT old_empty THEN 'Missed'
         WHEN complete AND ov <> nv THEN 'Changed' END AS row_value_type,
    CASE WHEN NOT has_old THEN 'New'
         WHEN NOT has_new THEN 'Missed'
         WHEN ov <> nv THEN 'Changed' END AS row_key_type,
    CASE WHEN NOT has_old THEN 'New'
         WHEN NOT has_new THEN 'Missed'
         WHEN any_d THEN 'Changed' END AS row_context_type,
    CASE WHEN NOT has_old THEN 'New'
         WHEN NOT has_new OR (new_empty AND NOT old_empty) THEN 'Missed'
         WHEN any_nd THEN 'Changed'
         ELSE 'Unchanged' END AS full_listing_type,
    CASE WHEN NOT has_old OR (old_empty AND NOT new_empty) THEN 'New'
         WHEN NOT has_new OR (new_empty AND NOT old_empty) THEN 'Missed'
         WHEN all_d THEN 'Changed' END AS whole_row_type
  FROM cells)
"""


def _policy_report(label_column: str) -> str:
    return (
        ALIGNED_EXPORTS
        + f"""
SELECT {label_column} AS type, key, column_name, ov AS old_value, nv AS new_value
FROM c WHERE {label_column} IS NOT NULL
"""
    )


CELL_DIFF = _policy_report("cell_type")
ROW_VALUE_DIFF = _policy_report("row_value_type")
ROW_KEY_DIFF = _policy_report("row_key_type")
ROW_CONTEXT_DIFF = _policy_report("row_context_type")
FULL_LISTING = _policy_report("full_listing_type")
WHOLE_ROW_DIFF = _policy_report("whole_row_type")

ALL_POLICIES = (
    ALIGNED_EXPORTS
    + """,
p AS (
  SELECT 'cell' AS policy, cell_type AS type, * FROM c
  UNION ALL SELECT 'row_value', row_value_type, * FROM c
  UNION ALL SELECT 'row_key', row_key_type, * FROM c
  UNION ALL SELECT 'row_context', row_context_type, * FROM c
  UNION ALL SELECT 'full_listing', full_listing_type, * FROM c
  UNION ALL SELECT 'whole_row', whole_row_type, * FROM c)
SELECT policy, type, key, column_name, ov AS old_value, nv AS new_value FROM p WHERE type IS NOT NULL
"""
)

CELLS_NEW = ALIGNED_EXPORTS + "SELECT key, column_name, nv AS new_value FROM c WHERE cell_type = 'New'"
CELLS_MISSED = ALIGNED_EXPORTS + "SELECT key, column_name, ov AS old_value FROM c WHERE cell_type = 'Missed'"
CELLS_CHANGED = (
    ALIGNED_EXPORTS + "SELECT key, column_name, ov AS old_value, nv AS new_value FROM c WHERE cell_type = 'Changed'"
)

PAGE_COUNT_CELL_DIFF = (
    ALIGNED_EXPORTS
    + """
SELECT workspace_id, doc_ref, recipient, 'page_count' AS column_name,
       o_page_count AS old_value, n_page_count AS new_value, cell_type AS type
FROM c WHERE column_name = 'page_count' AND cell_type IS NOT NULL
"""
)

UNPIVOTED_PAIRS = (
    ALIGNED_EXPORTS
    + "SELECT workspace_id, doc_ref, recipient, column_name, ov AS old_value, nv AS new_value FROM c"
)

UNPIVOTED_OLD_EXPORT = """
SELECT workspace_id, doc_ref, recipient, 'status' AS column_name, status AS value FROM docs_old
UNION ALL SELECT workspace_id, doc_ref, recipient, 'amount', CAST(amount AS VARCHAR) FROM docs_old
UNION ALL SELECT workspace_id, doc_ref, recipient, 'page_count', CAST(page_count AS VARCHAR) FROM docs_old
UNION ALL SELECT workspace_id, doc_ref, recipient, 'title', title FROM docs_old
"""

COLUMN_STATUS = (
    ALIGNED_EXPORTS
    + """,
s AS (
  SELECT workspace_id, doc_ref, recipient,
    CASE WHEN o_status IS NULL AND n_status IS NOT NULL THEN 'New'
         WHEN n_status IS NULL AND o_status IS NOT NULL THEN 'Missed'
         WHEN o_status <> n_status THEN 'Changed' END AS status_type,
    CASE WHEN o_amount IS NULL AND n_amount IS NOT NULL THEN 'New'
         WHEN n_amount IS NULL AND o_amount IS NOT NULL THEN 'Missed'
         WHEN o_amount <> n_amount THEN 'Changed' END AS amount_type,
    CASE WHEN o_page_count IS NULL AND n_page_count IS NOT NULL THEN 'New'
         WHEN n_page_count IS NULL AND o_page_count IS NOT NULL THEN 'Missed'
         WHEN o_page_count <> n_page_count THEN 'Changed' END AS page_count_type,
    CASE WHEN o_title IS NULL AND n_title IS NOT NULL THEN 'New'
         WHEN n_title IS NULL AND o_title IS NOT NULL THEN 'Missed'
         WHEN o_title <> n_title THEN 'Changed' END AS title_type
  FROM f)
"""
)
COLUMN_STATUS_ALL = COLUMN_STATUS + "SELECT * FROM s"
ROWS_WITH_DIFFERENCES = (
    COLUMN_STATUS + "SELECT * FROM s WHERE COALESCE(status_type, amount_type, page_count_type, title_type) IS NOT NULL"
)

ROW_STATUS = (
    ALIGNED_EXPORTS
    + """
SELECT workspace_id, doc_ref, recipient,
  CASE WHEN NOT has_old THEN 'New'
       WHEN NOT has_new OR (new_empty AND NOT old_empty) THEN 'Missed'
       WHEN any_nd THEN 'Changed' ELSE 'Unchanged' END AS type
FROM f
"""
)

ROWS_CHANGED = """
SELECT o.workspace_id, o.doc_ref, o.recipient,
       o.status AS status_old, n.status AS status_new,
       o.amount AS amount_old, n.amount AS amount_new,
       CAST(o.page_count AS BIGINT) AS page_count_old, n.page_count AS page_count_new,
       o.title AS title_old, n.title AS title_new
FROM docs_old o JOIN docs_new n
  ON o.workspace_id = n.workspace_id AND o.doc_ref = n.doc_ref AND o.recipient = n.recipient
WHERE COALESCE(o.status <> n.status, FALSE) OR COALESCE(o.amount <> n.amount, FALSE)
   OR COALESCE(o.page_count <> n.page_count, FALSE) OR COALESCE(o.title <> n.title, FALSE)
"""

ROWS_ADDED = """
SELECT * FROM docs_new n
WHERE NOT EXISTS (SELECT 1 FROM docs_old o
  WHERE o.workspace_id = n.workspace_id AND o.doc_ref = n.doc_ref AND o.recipient = n.recipient)
"""

ROWS_REMOVED = """
SELECT * FROM docs_old o
WHERE NOT EXISTS (SELECT 1 FROM docs_new n
  WHERE o.workspace_id = n.workspace_id AND o.doc_ref = n.doc_ref AND o.recipient = n.recipient)
"""

ROWS_WITHOUT_COUNTERPART = """
SELECT 'old' AS side, workspace_id, doc_ref, recipient, status, amount,
       CAST(page_count AS BIGINT) AS page_count, title
FROM docs_old o
WHERE NOT EXISTS (SELECT 1 FROM docs_new n
  WHERE o.workspace_id = n.workspace_id AND o.doc_ref = n.doc_ref AND o.recipient = n.recipient
    AND (n.status IS NOT NULL OR n.amount IS NOT NULL OR n.page_count IS NOT NULL OR n.title IS NOT NULL))
UNION ALL
SELECT 'new', workspace_id, doc_ref, recipient, status, amount, page_count, title
FROM docs_new n
WHERE NOT EXISTS (SELECT 1 FROM docs_old o
  WHERE o.workspace_id = n.workspace_id AND o.doc_ref = n.doc_ref AND o.recipient = n.recipient
    AND (o.status IS NOT NULL OR o.amount IS NOT NULL OR o.page_count IS NOT NULL OR o.title IS NOT NULL))
"""

NULL_SAFE_CELL_DIFF = CELL_DIFF.replace(
    "ON o.workspace_id = n.workspace_id AND o.doc_ref = n.doc_ref AND o.recipient = n.recipient",
    "ON o.workspace_id IS NOT DISTINCT FROM n.workspace_id AND o.doc_ref IS NOT DISTINCT FROM n.doc_ref"
    " AND o.recipient IS NOT DISTINCT FROM n.recipient",
)

CELL_AND_ROW_KEY = (
    ALIGNED_EXPORTS
    + """
SELECT 'cell' AS policy, cell_type AS type, key, column_name, ov AS old_value, nv AS new_value
FROM c WHERE cell_type IS NOT NULL
UNION ALL
SELECT 'row_key', row_key_type, key, column_name, ov, nv FROM c WHERE row_key_type IS NOT NULL
"""
)

ORDERED_ROW_VALUE_REPORT = (
    ALIGNED_EXPORTS
    + """
SELECT ROW_NUMBER() OVER (
         ORDER BY CASE row_value_type WHEN 'New' THEN 0 WHEN 'Missed' THEN 1 ELSE 2 END,
                  workspace_id NULLS FIRST, doc_ref NULLS FIRST, recipient NULLS FIRST, pos,
                  ov NULLS FIRST, nv NULLS FIRST) AS ordinal,
       row_value_type AS type, key, column_name, ov AS old_value, nv AS new_value
FROM c WHERE row_value_type IS NOT NULL
"""
)

ALIGNED_PAIRS = (
    ALIGNED_EXPORTS
    + """
SELECT workspace_id, doc_ref, recipient,
  CASE WHEN has_old THEN {'status': o_status, 'amount': o_amount, 'page_count': o_page_count, 'title': o_title}
  END AS old,
  CASE WHEN has_new THEN {'status': n_status, 'amount': n_amount, 'page_count': n_page_count, 'title': n_title}
  END AS new
FROM f
"""
)

OLD_ROWS_WITH_MATCHES = """
SELECT o.workspace_id, o.doc_ref, o.recipient,
  {'status': o.status, 'amount': o.amount, 'page_count': CAST(o.page_count AS BIGINT), 'title': o.title} AS old,
  CASE WHEN n.doc_ref IS NOT NULL
       THEN {'status': n.status, 'amount': n.amount, 'page_count': n.page_count, 'title': n.title} END AS new
FROM docs_old o LEFT JOIN docs_new n
  ON o.workspace_id = n.workspace_id AND o.doc_ref = n.doc_ref AND o.recipient = n.recipient
"""
