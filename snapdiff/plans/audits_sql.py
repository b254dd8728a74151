"""Reference SQL (DuckDB dialect) for the audits and summaries, used by the tests."""

from itertools import combinations

from snapdiff.plans.exports_sql import ALIGNED_EXPORTS

DUPLICATE_KEYS = """
WITH t AS (
  SELECT 'old' AS side, workspace_id, doc_ref, recipient, COUNT(*) AS rows,
         COUNT(DISTINCT (status, amount, currency, tax_rate, page_count, title, updated_at, tags, signer,
                         legacy_code)) AS d
  FROM docs_old GROUP BY ALL),
u AS (
  SELECT 'new' AS side, workspace_id, doc_ref, recipient, COUNT(*) AS rows,
         COUNT(DISTINCT (folder, amount, currency, status, tax_rate, page_count, title, updated_at, tags, signer,
                         superseded_by)) AS d
  FROM docs_new GROUP BY ALL)
SELECT side, workspace_id, doc_ref, recipient, rows, d AS distinct_rows FROM t WHERE rows > 1
UNION ALL
SELECT side, workspace_id, doc_ref, recipient, rows, d FROM u WHERE rows > 1
"""

NULL_KEYS = """
SELECT 'old' AS side, 'workspace_id' AS key_column, COUNT(*) FILTER (WHERE workspace_id IS NULL) AS null_rows
FROM docs_old
UNION ALL SELECT 'old', 'doc_ref', COUNT(*) FILTER (WHERE doc_ref IS NULL) FROM docs_old
UNION ALL SELECT 'old', 'recipient', COUNT(*) FILTER (WHERE recipient IS NULL) FROM docs_old
UNION ALL SELECT 'new', 'workspace_id', COUNT(*) FILTER (WHERE workspace_id IS NULL) FROM docs_new
UNION ALL SELECT 'new', 'doc_ref', COUNT(*) FILTER (WHERE doc_ref IS NULL) FROM docs_new
UNION ALL SELECT 'new', 'recipient', COUNT(*) FILTER (WHERE recipient IS NULL) FROM docs_new
"""

RECONCILIATION_SUMMARY = """
WITH ok AS (SELECT DISTINCT workspace_id, doc_ref, recipient FROM docs_old
            WHERE workspace_id IS NOT NULL AND doc_ref IS NOT NULL AND recipient IS NOT NULL),
nk AS (SELECT DISTINCT workspace_id, doc_ref, recipient FROM docs_new
       WHERE workspace_id IS NOT NULL AND doc_ref IS NOT NULL AND recipient IS NOT NULL),
shared AS (SELECT * FROM ok INTERSECT SELECT * FROM nk),
changed AS (
  SELECT DISTINCT o.workspace_id, o.doc_ref, o.recipient
  FROM docs_old o JOIN docs_new n
    ON o.workspace_id = n.workspace_id AND o.doc_ref = n.doc_ref AND o.recipient = n.recipient
  WHERE o.status IS DISTINCT FROM n.status OR o.amount IS DISTINCT FROM n.amount
     OR CAST(o.page_count AS BIGINT) IS DISTINCT FROM n.page_count OR o.title IS DISTINCT FROM n.title)
SELECT
  (SELECT COUNT(*) FROM docs_old) AS old_rows,
  (SELECT COUNT(*) FROM docs_new) AS new_rows,
  (SELECT COUNT(*) FROM docs_old WHERE workspace_id IS NULL OR doc_ref IS NULL OR recipient IS NULL)
    AS null_key_rows_old,
  (SELECT COUNT(*) FROM docs_new WHERE workspace_id IS NULL OR doc_ref IS NULL OR recipient IS NULL)
    AS null_key_rows_new,
  (SELECT COUNT(*) FROM ok) AS old_keys,
  (SELECT COUNT(*) FROM nk) AS new_keys,
  (SELECT COUNT(*) FROM shared) AS shared_keys,
  (SELECT COUNT(*) FROM (SELECT * FROM nk EXCEPT SELECT * FROM ok)) AS added_keys,
  (SELECT COUNT(*) FROM (SELECT * FROM ok EXCEPT SELECT * FROM nk)) AS removed_keys,
  (SELECT COUNT(*) FROM changed) AS changed_keys,
  (SELECT COUNT(*) FROM shared) - (SELECT COUNT(*) FROM changed) AS unchanged_keys
"""

SUMMARY_BY_COLUMN = (
    ALIGNED_EXPORTS
    + "SELECT column_name, cell_type AS type, COUNT(*) AS records FROM c WHERE cell_type IS NOT NULL GROUP BY ALL"
)

SUMMARY_BY_WORKSPACE = (
    ALIGNED_EXPORTS
    + """,
w AS (
  SELECT workspace_id,
         COUNT(*) FILTER (WHERE cell_type = 'New') AS new_cells,
         COUNT(*) FILTER (WHERE cell_type = 'Missed') AS missed_cells,
         COUNT(*) FILTER (WHERE cell_type = 'Changed') AS changed_cells
  FROM c WHERE cell_type IS NOT NULL GROUP BY workspace_id)
SELECT w.workspace_id, ws.name, ws.region, new_cells, missed_cells, changed_cells
FROM w LEFT JOIN workspaces ws ON ws.workspace_id = w.workspace_id
"""
)

CONTROL_TOTALS = """
WITH o AS (SELECT workspace_id, currency, COUNT(*) AS n, SUM(amount) AS s FROM docs_old GROUP BY ALL),
n AS (SELECT workspace_id, currency, COUNT(*) AS n, SUM(amount) AS s FROM docs_new GROUP BY ALL)
SELECT COALESCE(o.workspace_id, n.workspace_id) AS workspace_id,
       COALESCE(o.currency, n.currency) AS currency,
       COALESCE(o.n, 0) AS old_rows, COALESCE(n.n, 0) AS new_rows,
       o.s AS old_amount, n.s AS new_amount,
       COALESCE(n.s, 0) - COALESCE(o.s, 0) AS delta
FROM o FULL OUTER JOIN n
  ON o.workspace_id = n.workspace_id AND o.currency IS NOT DISTINCT FROM n.currency
"""

TOP_AMOUNT_CHANGES = """
WITH p AS (
  SELECT o.workspace_id, o.doc_ref, o.recipient, o.amount AS old_amount, n.amount AS new_amount,
         n.amount - o.amount AS delta
  FROM docs_old o JOIN docs_new n
    ON o.workspace_id = n.workspace_id AND o.doc_ref = n.doc_ref AND o.recipient = n.recipient
  WHERE o.amount IS NOT NULL AND n.amount IS NOT NULL AND o.amount <> n.amount)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ABS(delta) DESC, workspace_id, doc_ref, recipient) AS INTEGER) AS rank,
       workspace_id, doc_ref, recipient, old_amount, new_amount, delta
FROM p
QUALIFY rank <= 100
"""

STATUS_TRANSITIONS = """
SELECT o.status AS old_status, n.status AS new_status, COUNT(*) AS pairs
FROM docs_old o JOIN docs_new n
  ON o.workspace_id = n.workspace_id AND o.doc_ref = n.doc_ref AND o.recipient = n.recipient
GROUP BY ALL
"""

SILENT_CHANGES = """
SELECT o.workspace_id, o.doc_ref, o.recipient,
  list_filter([CASE WHEN o.status IS DISTINCT FROM n.status THEN 'status' END,
               CASE WHEN o.amount IS DISTINCT FROM n.amount THEN 'amount' END,
               CASE WHEN CAST(o.page_count AS BIGINT) IS DISTINCT FROM n.page_count THEN 'page_count' END,
               CASE WHEN o.title IS DISTINCT FROM n.title THEN 'title' END], lambda x: x IS NOT NULL)
    AS changed_columns,
  o.updated_at
FROM docs_old o JOIN docs_new n
  ON o.workspace_id = n.workspace_id AND o.doc_ref = n.doc_ref AND o.recipient = n.recipient
WHERE o.updated_at IS NOT DISTINCT FROM n.updated_at
  AND (o.status IS DISTINCT FROM n.status OR o.amount IS DISTINCT FROM n.amount
       OR CAST(o.page_count AS BIGINT) IS DISTINCT FROM n.page_count OR o.title IS DISTINCT FROM n.title)
"""

CUTOFF_VIOLATIONS = """
SELECT 'old' AS side, workspace_id, doc_ref, recipient, updated_at FROM docs_old
WHERE updated_at > TIMESTAMP '2026-03-01 00:00:00'
UNION ALL
SELECT 'new', workspace_id, doc_ref, recipient, updated_at FROM docs_new
WHERE updated_at > TIMESTAMP '2026-04-01 00:00:00'
"""

NEAR_MISS_KEYS = """
WITH gone AS (
  SELECT * FROM docs_old o WHERE recipient IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM docs_new n
    WHERE o.workspace_id = n.workspace_id AND o.doc_ref = n.doc_ref AND o.recipient = n.recipient)),
came AS (
  SELECT * FROM docs_new n WHERE recipient IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM docs_old o
    WHERE o.workspace_id = n.workspace_id AND o.doc_ref = n.doc_ref AND o.recipient = n.recipient))
SELECT DISTINCT g.workspace_id, g.doc_ref, g.recipient AS old_recipient, c.recipient AS new_recipient
FROM gone g JOIN came c ON g.workspace_id = c.workspace_id AND g.doc_ref = c.doc_ref
WHERE g.recipient <> c.recipient
  AND lower(regexp_replace(g.recipient, '^\\s+|\\s+$', '', 'g'))
    = lower(regexp_replace(c.recipient, '^\\s+|\\s+$', '', 'g'))
"""


def _key_candidate(columns: tuple[str, ...]) -> str:
    """One set of key columns counted on its own."""
    key, complete = ", ".join(columns), " AND ".join(f"{c} IS NOT NULL" for c in columns)

    def repeated(table: str) -> str:
        return f"(SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM {table} WHERE {complete} GROUP BY {key}) WHERE n > 1)"

    return f"""
SELECT [{', '.join(f"'{c}'" for c in columns)}] AS key_columns,
       (SELECT count(*) FROM docs_old WHERE NOT ({complete})) AS old_null_rows,
       (SELECT count(*) FROM docs_new WHERE NOT ({complete})) AS new_null_rows,
       {repeated('docs_old')} AS old_repeated_rows, {repeated('docs_new')} AS new_repeated_rows,
       (SELECT count(*) FROM (SELECT {key} FROM docs_old WHERE {complete} INTERSECT SELECT {key} FROM docs_new)) AS shared_keys"""


KEY_CANDIDATES = " UNION ALL ".join(
    _key_candidate(columns) for size in (1, 2, 3)
    for columns in combinations(("workspace_id", "doc_ref", "recipient", "title", "updated_at"), size))
