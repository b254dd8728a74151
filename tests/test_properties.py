"""Properties of the cell policy on random snapshots with nulls, repeats and
unmatched keys: applying the diff to the old side gives the new side's values,
and the partitioning of the inputs does not change the result."""

import random
from collections import Counter

import pytest

from snapdiff import POLICIES, diff

SCHEMA = "k1 INT, k2 STRING, a STRING, b INT"


def _snapshots(seed):
    rnd = random.Random(seed)
    keys = [(rnd.randint(0, 30), rnd.choice(["x", "y", "z"])) for _ in range(60)]
    keys = list(dict.fromkeys(keys))
    old, new = {}, {}
    for k in keys:
        if rnd.random() < 0.8:
            old[k] = (rnd.choice([None, "p", "q", "r"]), rnd.choice([None, 1, 2, 3]))
        if rnd.random() < 0.8:
            new[k] = (rnd.choice([None, "p", "q", "r"]), rnd.choice([None, 1, 2, 3]))
    return old, new


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_applying_the_cell_diff_rebuilds_the_new_side(spark, seed):
    old, new = _snapshots(seed)
    odf = spark.createDataFrame([(*k, *v) for k, v in old.items()], SCHEMA)
    ndf = spark.createDataFrame([(*k, *v) for k, v in new.items()], SCHEMA)
    report = diff(odf, ndf, ["k1", "k2"], ["a", "b"], key_format="columns").collect()
    rebuilt = {k: {"a": v[0], "b": v[1]} for k, v in old.items()}
    for r in report:
        k = (r["k1"], r["k2"])
        cells = rebuilt.setdefault(k, {"a": None, "b": None})
        cells[r["column_name"]] = r["new_value"]
    for k in set(rebuilt) | set(new):
        want = new.get(k, (None, None))
        got = rebuilt.get(k, {"a": None, "b": None})
        assert (str(got["a"]) if got["a"] is not None else None, got["b"] if got["b"] is None else str(got["b"])) == \
            (want[0], None if want[1] is None else str(want[1])), k


@pytest.mark.parametrize("policy", POLICIES)
def test_partitioning_does_not_change_the_result(spark, policy):
    old, new = _snapshots(7)
    rows_o = [(*k, *v) for k, v in old.items()] * 2
    rows_n = [(*k, *v) for k, v in new.items()]
    odf = spark.createDataFrame(rows_o, SCHEMA)
    ndf = spark.createDataFrame(rows_n, SCHEMA)
    one = Counter(map(tuple, diff(odf.coalesce(1), ndf.coalesce(1), ["k1", "k2"], ["a", "b"], policy=policy).collect()))
    many = Counter(map(tuple, diff(odf.repartition(7), ndf.repartition(5, "a"), ["k1", "k2"], ["a", "b"],
                                   policy=policy).collect()))
    assert one == many
