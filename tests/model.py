"""A direct Python statement of the pairing and labelling rules, for brute-force checks."""

import math
from collections import defaultdict

LABEL = {"N": "New", "M": "Missed", "C": "Changed", "U": "Unchanged"}


def same(a, b):
    """Equality with NaN equal to NaN; lists by element, dicts by field, null equal to null inside."""
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same(a[k], b[k]) for k in a)
    return a == b


def pairs(old, new, keys):
    """Full outer pairing on equal complete keys, m x n per key; unpaired rows meet None."""
    index = defaultdict(list)
    for n in new:
        k = tuple(n[c] for c in keys)
        if None not in k:
            index[k].append(n)
    seen = set()
    out = []
    for o in old:
        k = tuple(o[c] for c in keys)
        matches = index.get(k, []) if None not in k else []
        if matches:
            seen.add(k)
            out += [(o, n) for n in matches]
        else:
            out.append((o, None))
    for n in new:
        k = tuple(n[c] for c in keys)
        if None in k or k not in seen:
            out.append((None, n))
    return out


def labels(policy, o, n, values):
    """(label, column) records of one aligned pair under a policy."""
    ov = {c: (o[c] if o else None) for c in values}
    nv = {c: (n[c] if n else None) for c in values}
    differs = {c: ov[c] is not None and nv[c] is not None and not same(ov[c], nv[c]) for c in values}
    old_empty = all(ov[c] is None for c in values)
    new_empty = all(nv[c] is None for c in values)
    complete = all(ov[c] is not None and nv[c] is not None for c in values)
    out = []
    for c in values:
        lbl = None
        if policy == "cell":
            lbl = "N" if ov[c] is None and nv[c] is not None else "M" if nv[c] is None and ov[c] is not None \
                else "C" if differs[c] else None
        elif policy == "row_value":
            lbl = "N" if old_empty and not new_empty else "M" if new_empty and not old_empty \
                else "C" if complete and differs[c] else None
        elif policy == "row_key":
            lbl = "N" if o is None else "M" if n is None else "C" if differs[c] else None
        elif policy == "row_context":
            lbl = "N" if o is None else "M" if n is None else "C" if any(differs.values()) else None
        elif policy == "full_listing":
            lbl = "N" if o is None else "M" if n is None or (new_empty and not old_empty) \
                else "C" if any(not same(ov[x], nv[x]) for x in values) else "U"
        elif policy == "whole_row":
            lbl = "N" if o is None or (old_empty and not new_empty) else \
                "M" if n is None or (new_empty and not old_empty) else "C" if all(differs.values()) else None
        if lbl:
            out.append((LABEL[lbl], c, ov[c], nv[c]))
    return out


def key_text(row, keys):
    return ", ".join(str(row[c]) for c in keys if row[c] is not None)
