"""Reference SQL (DuckDB dialect) for the jobs over successive exports, used by the tests."""

from snapdiff.plans.feed_sql import CURRENT_STATE


def settled(name: str, source: str) -> str:
    """CTEs ``name`` (distinct rows of a source) and ``name_bad`` (its keys to set aside)."""
    return f"""
{name} AS (
  SELECT DISTINCT workspace_id, doc_ref, recipient, status, amount, CAST(page_count AS BIGINT) AS page_count, title,
         TRUE AS here
  FROM {source}),
{name}_bad AS (
  SELECT workspace_id, doc_ref, recipient FROM {name}
  GROUP BY ALL HAVING count(*) > 1 OR recipient IS NULL OR doc_ref IS NULL OR workspace_id IS NULL)"""


def good(name: str, *others: str) -> str:
    """The rows of a settled source without the keys that any source sets aside."""
    tests = " AND ".join(f"(workspace_id, doc_ref, recipient) NOT IN (SELECT (workspace_id, doc_ref, recipient) FROM {o}_bad"
                         f" WHERE recipient IS NOT NULL)" for o in (name, *others))
    return f"(SELECT * FROM {name} WHERE recipient IS NOT NULL AND {tests})"


SAME = "{a}.status IS NOT DISTINCT FROM {b}.status AND {a}.amount IS NOT DISTINCT FROM {b}.amount AND " \
       "{a}.page_count IS NOT DISTINCT FROM {b}.page_count AND {a}.title IS NOT DISTINCT FROM {b}.title"

SYNC_CHANGES = f"""
WITH {settled('t', 'docs_old')}, {settled('s', 'docs_new')}
SELECT CASE WHEN t.here IS NULL THEN 'insert' WHEN s.here IS NULL THEN 'delete' ELSE 'update' END AS op,
       workspace_id, doc_ref, recipient, s.status, s.amount, s.page_count, s.title
FROM {good('t', 's')} t FULL JOIN {good('s', 't')} s USING (workspace_id, doc_ref, recipient)
WHERE t.here IS NULL OR s.here IS NULL OR NOT ({SAME.format(a='t', b='s')})
"""

HISTORY = f"""
WITH {settled('a', 'docs_old')}, {settled('b', 'docs_new')}, {settled('c', 'docs_next')},
rows AS (
  SELECT *, 1 AS n FROM {good('a', 'b', 'c')} UNION ALL
  SELECT *, 2 FROM {good('b', 'a', 'c')} UNION ALL
  SELECT *, 3 FROM {good('c', 'a', 'b')}),
marked AS (
  SELECT *, n - row_number() OVER (PARTITION BY workspace_id, doc_ref, recipient, status, amount, page_count, title
                                   ORDER BY n) AS run
  FROM rows)
SELECT workspace_id, doc_ref, recipient, status, amount, page_count, title,
       CASE min(n) WHEN 1 THEN DATE '2026-03-01' WHEN 2 THEN DATE '2026-04-01' ELSE DATE '2026-05-01' END AS valid_from,
       CASE max(n) WHEN 1 THEN DATE '2026-04-01' WHEN 2 THEN DATE '2026-05-01' END AS valid_to
FROM marked GROUP BY workspace_id, doc_ref, recipient, status, amount, page_count, title, run
"""


def _merged(v: str) -> str:
    return (f"CASE WHEN l.here IS NULL THEN r.{v} WHEN r.here IS NULL THEN l.{v} "
            f"WHEN l.{v} IS DISTINCT FROM b.{v} THEN l.{v} ELSE r.{v} END AS {v}")


def _conflict(v: str) -> str:
    return (f"CASE WHEN l.here AND r.here AND l.{v} IS DISTINCT FROM b.{v} AND r.{v} IS DISTINCT FROM b.{v} "
            f"AND l.{v} IS DISTINCT FROM r.{v} THEN '{v}' END")


MERGE = f"""
WITH state AS ({CURRENT_STATE}), {settled('b', 'docs_old')}, {settled('l', 'docs_new')}, {settled('r', 'state')}
SELECT workspace_id, doc_ref, recipient, {', '.join(map(_merged, ('status', 'amount', 'page_count', 'title')))},
       list_filter([CASE WHEN b.here AND (l.here IS NULL OR r.here IS NULL) THEN 'row' END,
                    {', '.join(map(_conflict, ('status', 'amount', 'page_count', 'title')))}], lambda x: x IS NOT NULL) AS conflicts
FROM {good('b', 'l', 'r')} b FULL JOIN {good('l', 'b', 'r')} l USING (workspace_id, doc_ref, recipient)
FULL JOIN {good('r', 'b', 'l')} r USING (workspace_id, doc_ref, recipient)
WHERE (l.here AND r.here)
   OR (l.here AND (b.here IS NULL OR NOT ({SAME.format(a='l', b='b')})))
   OR (r.here AND l.here IS NULL AND (b.here IS NULL OR NOT ({SAME.format(a='r', b='b')})))
"""

KEY_DRIFT = """
WITH o AS (SELECT DISTINCT workspace_id, doc_ref, recipient FROM docs_new WHERE recipient IS NOT NULL),
n AS (SELECT DISTINCT workspace_id, doc_ref, recipient FROM docs_next WHERE recipient IS NOT NULL),
gone AS (SELECT * FROM o EXCEPT SELECT * FROM n),
came AS (SELECT * FROM n EXCEPT SELECT * FROM o)
SELECT doc_ref, recipient, gone.workspace_id AS old_workspace_id, came.workspace_id AS new_workspace_id
FROM gone JOIN came USING (doc_ref, recipient)
"""
