"""The embedding operators on small tables made up for the test, against brute force."""

import numpy as np

from snapdiff.llm import embedding_dedup


def vectors():
    rng = np.random.default_rng(2)
    rows = [rng.normal(size=8) for _ in range(300)]
    rows += [rows[0] + rng.normal(size=8) * 0.04 for _ in range(80)] + [rows[1]] * 30
    rows = [(k, r.tolist(), k % 2) for k, r in enumerate(rows)]
    return rows + [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, [None] * 8, 1), (904, rows[0][1], None)]


SCHEMA = "vec_id long, embedding array<double>, label int"


def test_links_equal_brute_force(spark):
    rows = vectors()
    got = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    good = np.array([r[1] for r in rows[:-5]])
    unit = good / np.linalg.norm(good, axis=1, keepdims=True)
    labels = np.arange(len(good)) % 2
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    component = np.arange(len(good))
    for _ in good:
        component = np.array([component[n].min() for n in near])
    assert [got[k]["n_links"] for k in range(len(good))] == (near.sum(1) - 1).tolist()
    assert [got[k]["component_id"] for k in range(len(good))] == component.tolist()
    assert all((got[k]["n_links"], got[k]["component_id"], got[k]["kept"]) == (0, k, True) for k in range(900, 905))
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
