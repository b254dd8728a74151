"""Delivered files compared as Spark's CSV reader reads them, as text and with types inferred."""

from snapdiff.plans import delivered_files

HEADER = "workspace_id,doc_ref,recipient,status,amount,page_count,updated_at,title"
SWAPPED = "workspace_id,doc_ref,recipient,amount,status,page_count,updated_at,title"


def test_inferred_types_decide_what_differs(spark, scratch_dir):
    # Made-up deliveries: the new file writes the same numbers differently and swaps two columns.
    old = f'{HEADER}\n1,A,x,sent,10.50,3,2026-02-01 00:00:00,"one, two"\n1,B,x,sent,7.00,2,2026-02-01 00:00:00,same\n1,C,x,sent,1.00,1,2026-02-01 00:00:00,gone\n'
    new = f'{SWAPPED}\n1,A,x,10.5,viewed,03,2026-02-01 00:00:00,"one, two"\n1,B,x,7.25,sent,2,2026-02-01 00:00:00,\n'
    rows = [(1, 5, "old", old), (2, 5, "new", new), (2, 5, "new", new)]
    spark.createDataFrame(rows, "export_id long, batch_id long, side string, body string").write.parquet(f"{scratch_dir}/csv_exports.parquet")

    def differences(job):
        return sorted((r["key"], r["column_name"], r["type"], r["old_value"], r["new_value"]) for r in job(spark, scratch_dir).collect())

    gone = [("1, C, x", "amount", "Missed", "1.0", None), ("1, C, x", "page_count", "Missed", "1", None),
            ("1, C, x", "status", "Missed", "sent", None), ("1, C, x", "title", "Missed", "gone", None)]
    inferred = [("1, A, x", "status", "Changed", "sent", "viewed"), ("1, B, x", "amount", "Changed", "7.0", "7.25"),
                ("1, B, x", "title", "Missed", "same", None)]
    assert differences(delivered_files.csv_diff_inferred) == inferred + gone
    as_text = {(key, column) for key, column, *_ in differences(delivered_files.csv_diff_text)}
    assert as_text == {d[:2] for d in inferred + gone} | {("1, A, x", "amount"), ("1, A, x", "page_count")}
