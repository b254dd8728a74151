"""CSV exports: the splitter on hand-made texts, the jobs against a direct Python
reading of the same bodies, per-batch report files, and resumable reconciliation."""

import glob
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import numpy as np
import pytest
from pyspark.sql import functions as F
from snapdiff.sources.csv_bodies import csv_rows, unquoted
from tests import model
from tests.conftest import data_dir

COLUMNS = ["workspace_id", "doc_ref", "recipient", "status", "amount", "page_count", "updated_at", "title"]


def reference_split(text):
    """Character-by-character reading: (record_no, raw, fields, problem), header first."""
    if text.startswith("﻿"):
        text = text[1:]
    records, fields, field, raw, in_quotes = [], [], [], [], False
    for ch in text:
        if ch == '"':
            in_quotes = not in_quotes
        if ch == "\n" and not in_quotes:
            fields.append("".join(field))
            line = "".join(raw)
            if line.endswith("\r"):
                line = line[:-1]
                fields[-1] = fields[-1][:-1]
            records.append((line, fields, False))
            fields, field, raw = [], [], []
            continue
        raw.append(ch)
        if ch == "," and not in_quotes:
            fields.append("".join(field))
            field = []
        else:
            field.append(ch)
    if raw:
        fields.append("".join(field))
        records.append(("".join(raw), fields, in_quotes))
    out = []
    for i, (line, fs, open_quote) in enumerate(records):
        vals = []
        for f in fs:
            if f == "":
                vals.append(None)
            elif f.startswith('"'):
                inner = f[1:-1] if len(f) > 1 and f.endswith('"') else f[1:]
                vals.append(inner.replace('""', '"'))
            else:
                vals.append(f)
        problem = "unterminated_quote" if open_quote else (
            "field_count" if i > 0 and len(vals) != len(out[0][2]) else None)
        out.append((i, line, vals, problem))
    return out


# Made-up CSV texts for the splitter, covering the dialect's corners.
EDGE_TEXTS = [
    "a,b\n1,2\n",
    "﻿a,b\r\n1,2\r\n3,4",
    'a,b\n"x, y","he said ""hi"""\n',
    'a,b\n"line one\nline two",2\n',
    'a,b\n"line one\r\nline two",2\r\n',
    "a,b\n1,2,3\n4\n5,6\n",
    'a,b\n1,2\n3,"unfinished\nstill open',
    "a,b\n, \n  lead,trail  \n",
    "a,b\n",
    "",
    'a,b\n"",""\n',
]


def split(spark, texts):
    """The records of every text as the library reads them."""
    files = spark.createDataFrame(list(enumerate(texts)), "id int, body string")
    found = [[] for _ in texts]
    rows = csv_rows(files, "body", ["id"]).withColumn("fields", F.transform("fields", unquoted))
    for r in rows.orderBy("id", "record_no").collect():
        found[r["id"]].append((r["record_no"], r["raw"], r["fields"], r["problem"]))
    return found


def test_splitter_matches_reference(spark):
    rng = np.random.default_rng(1)
    texts = [*EDGE_TEXTS, *["".join(rng.choice(list('a,,""\n\r é'), rng.integers(1, 40))) for _ in range(500)]]
    for text, got in zip(texts, split(spark, texts)):
        assert got == reference_split(text), text


def test_splitter_flags(spark):
    rows = split(spark, ['a,b\n1,2,3\n4,"open'])[0]
    assert [r[3] for r in rows] == [None, "field_count", "unterminated_quote"]


def _bodies(folder):
    t = pq.read_table(f"{folder}/csv_exports.parquet").to_pylist()
    seen = {}
    for r in t:
        seen.setdefault(r["export_id"], r)
    return list(seen.values())


def _expected_records(folder):
    good, bad = [], []
    for f in _bodies(folder):
        recs = reference_split(f["body"])
        header = recs[0][2]
        pos = {}
        for j, name in enumerate(header):
            pos.setdefault(name, j)
        for n, raw, vals, problem in recs[1:]:
            if problem:
                bad.append((f["export_id"], n, raw, problem))
            else:
                good.append((f["export_id"], f["batch_id"], f["side"], n, *[vals[pos[c]] for c in COLUMNS]))
    return good, bad


def _sides(folder):
    good, _ = _expected_records(folder)
    sides = defaultdict(lambda: ([], []))
    for r in good:
        rec = dict(zip(COLUMNS, r[4:]))
        sides[r[1]][0 if r[2] == "old" else 1].append(rec)
    return sides


def _brute_cell_report(folder):
    keys, values = ["workspace_id", "doc_ref", "recipient"], ["status", "amount", "page_count", "title"]
    out = []
    for batch, (old, new) in _sides(folder).items():
        def index(rows):
            d = defaultdict(list)
            for r in rows:
                k = tuple(r[c] for c in keys)
                if None not in k:
                    d[k].append(r)
            return d
        oi, ni = index(old), index(new)
        pairs = []
        for k, os_ in oi.items():
            for o in os_:
                for n in ni.get(k, [None]):
                    pairs.append((o, n))
        pairs += [(None, n) for k, ns in ni.items() if k not in oi for n in ns]
        pairs += [(o, None) for o in old if None in tuple(o[c] for c in keys)]
        pairs += [(None, n) for n in new if None in tuple(n[c] for c in keys)]
        for o, n in pairs:
            row = o or n
            key = ", ".join(str(row[c]) for c in keys if row[c] is not None)
            for c in values:
                a = o[c] if o else None
                b = n[c] if n else None
                t = ("New" if a is None and b is not None else "Missed" if b is None and a is not None
                     else "Changed" if a is not None and a != b else None)
                if t:
                    out.append((batch, t, key, c, a, b))
    return out


def _reader_records(folder):
    """The delivered files as Spark's CSV reader takes them: columns by header name,
    a short record padded with nulls, extra fields dropped, empty fields null."""
    rows = []
    for f in _bodies(folder):
        recs = reference_split(f["body"])
        header = recs[0][2]
        for _, _, vals, _ in recs[1:]:
            vals = (vals + [None] * len(header))[: len(header)]
            rec = dict(zip(header, vals))
            rows.append((f["batch_id"], f["side"], rec))
    return rows


def test_file_reader_diff_against_python(spark):
    from snapdiff.plans import delivered_files

    folder = data_dir("sf0.1")
    sides = defaultdict(lambda: ([], []))
    for batch, side, rec in _reader_records(folder):
        sides[batch][0 if side == "old" else 1].append(rec)
    keys, values = ["workspace_id", "doc_ref", "recipient"], ["status", "amount", "page_count", "title"]
    expected = []
    for batch, (old, new) in sides.items():
        ni = defaultdict(list)
        for r in new:
            ni[tuple(r[c] for c in keys)].append(r)
        oi = defaultdict(list)
        for r in old:
            oi[tuple(r[c] for c in keys)].append(r)
        pairs = []
        for o in old:
            k = tuple(o[c] for c in keys)
            for n in (ni.get(k, [None]) if None not in k else [None]):
                pairs.append((o, n))
        pairs += [(None, n) for n in new if None in tuple(n[c] for c in keys) or tuple(n[c] for c in keys) not in oi]
        for o, n in pairs:
            row = o or n
            key = ", ".join(str(row[c]) for c in keys if row[c] is not None)
            for c in values:
                a, b = (o[c] if o else None), (n[c] if n else None)
                t = ("New" if a is None and b is not None else "Missed" if b is None and a is not None
                     else "Changed" if a is not None and a != b else None)
                if t:
                    expected.append((batch, t, key, c, a, b))
    got = [tuple(r) for r in delivered_files.csv_diff_text(spark, folder).collect()]
    assert Counter(got) == Counter(expected)



def _policy_expectation(folder, policy):
    keys, values = ["workspace_id", "doc_ref", "recipient"], ["status", "amount", "page_count", "title"]
    out = []
    for batch, (old, new) in _sides(folder).items():
        for o, n in model.pairs(old, new, keys):
            row = o or n
            for label, c, a, b in model.labels(policy, o, n, values):
                out.append((batch, label, row["workspace_id"], row["doc_ref"], row["recipient"], c, a, b))
    return Counter(out)


def _number(text, kind):
    if text is None or text == "NA":
        return None
    try:
        return int(text) if kind == "int" else float(text)
    except ValueError:
        return None


def _typed_expected(folder):
    import datetime
    import re

    good, _ = _expected_records(folder)
    out = []
    for rec in good:
        head, vals = rec[:4], dict(zip(COLUMNS, rec[4:]))
        vals = {c: (None if v == "NA" else v) for c, v in vals.items()}
        parsed = dict(vals)
        ok = True
        for c, kind in (("workspace_id", "int"), ("amount", "float"), ("page_count", "int")):
            if vals[c] is not None:
                parsed[c] = _number(vals[c], kind)
                ok &= parsed[c] is not None
        if vals["updated_at"] is not None:
            text = vals["updated_at"]
            try:
                if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text):
                    raise ValueError(text)
                parsed["updated_at"] = datetime.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                ok = False
        if ok:
            out.append((*head, *[parsed[c] for c in COLUMNS]))
    return out
