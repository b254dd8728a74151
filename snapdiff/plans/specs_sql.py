"""Reference SQL (DuckDB dialect) for request validation, used by the tests.

Allowed names come from the catalog: for docs, the columns both export tables
have; for csv_exports, the eight columns of a delivered file.
"""

SPEC_PROBLEMS = """
WITH docs_cols AS (
  SELECT list(o.column_name) AS cols
  FROM information_schema.columns o
  WHERE o.table_name = 'docs_old'
    AND o.column_name IN (SELECT column_name FROM information_schema.columns WHERE table_name = 'docs_new')),
s AS (
  SELECT spec_id, pair_name, key_columns, value_columns, policy, key_format, result_name,
         COALESCE(key_columns, []) || COALESCE(value_columns, []) AS names,
         CASE WHEN pair_name = 'docs' THEN d.cols
              ELSE ['workspace_id', 'doc_ref', 'recipient', 'status', 'amount', 'page_count', 'updated_at', 'title']
         END AS allowed
  FROM compare_specs, docs_cols d),
p AS (
  SELECT spec_id, list_sort(list_distinct(list_filter([
    CASE WHEN pair_name NOT IN ('docs', 'csv_exports') THEN 'unknown_pair' END,
    CASE WHEN key_columns IS NULL OR len(key_columns) = 0 THEN 'no_keys' END,
    CASE WHEN value_columns IS NULL OR len(value_columns) = 0 THEN 'no_values' END,
    CASE WHEN len(list_distinct(names)) <> len(names) THEN 'repeated_column' END,
    CASE WHEN pair_name IN ('docs', 'csv_exports')
              AND len(list_filter(names, lambda n: NOT COALESCE(list_contains(allowed, n), FALSE))) > 0
         THEN 'missing_column' END,
    CASE WHEN policy NOT IN ('cell', 'row_value', 'row_key', 'row_context', 'full_listing', 'whole_row')
         THEN 'unknown_policy' END,
    CASE WHEN key_format NOT IN ('string', 'columns') THEN 'unknown_format' END,
    CASE WHEN result_name IS NULL THEN 'no_result_name' END
  ], lambda x: x IS NOT NULL))) AS problems
  FROM s)
SELECT spec_id, len(problems) = 0 AS valid, problems FROM p
"""
