"""Vector links and neighbours against brute force over all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from voltframe.llm.itq_dedup import link_vectors
from voltframe.llm.rotated_codes import nearest

SCHEMA = "vec_id long, embedding array<float>, size string"


def made_up_vectors():
    draw = np.random.default_rng(1)
    base = draw.normal(size=(40, 24))
    near = np.repeat(base[:20], 12, axis=0) + 0.22 * draw.normal(size=(240, 24))
    data = np.vstack([base, near, draw.normal(size=(300, 24)), base[:3]]).astype(np.float32)
    rows = [(i, [float(x) for x in v], "s") for i, v in enumerate(data)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [0.0] * 24, [nan] * 24, [inf] + [1.0] * 23, [None] + [1.0] * 23, []]
    return data.astype(float), rows + [(5000 + i, v, None) for i, v in enumerate(odd)] + [(None, rows[0][1], None), rows[7]]


def test_links_match_all_pairs(spark):
    data, rows = made_up_vectors()
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    got = {r["vec_id"]: r for r in link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(data) + 6
    found = np.array([got[i]["n_links"] for i in range(len(data))])
    assert (found <= linked.sum(axis=1)).all() and found.sum() >= 0.95 * linked.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(5000, 5006))
    assert [got[580 + i]["component_id"] for i in range(3)] == [0, 1, 2]
    assert all(r["kept"] == (r["component_id"] == i) for i, r in got.items())
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_links_with_a_large_common_mean(spark):
    """Pairs just above the least cosine, in vectors whose mean has a squared length of about 0.7."""
    draw = np.random.default_rng(2)
    base = draw.normal(size=(3000, 32)) + 1.55 * np.ones(32)
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    side = draw.normal(size=base.shape)
    side -= (side * base).sum(axis=1, keepdims=True) * base
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    data = np.vstack([base, 0.905 * base + np.sqrt(1 - 0.905**2) * side])
    linked = data @ data.T >= 0.9
    np.fill_diagonal(linked, False)
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).agg(F.sum("n_links")).first()[0]
    assert 0.95 * linked.sum() <= found <= linked.sum()


def test_vectors_of_many_lengths(spark):
    rows = [(100 * n + i, [1.0] * n + [0.1 * i]) for n in range(1, 90) for i in range(2)]
    got = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(got) == len(rows) and all(r["n_links"] == 1 and r["component_id"] == r["vec_id"] // 100 * 100 for r in got)


def test_neighbours_match_brute_force(spark):
    data, rows = made_up_vectors()
    vectors = spark.createDataFrame(rows, SCHEMA)
    got: dict[int, list] = {}
    for r in nearest(vectors, vectors.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(got) == set(range(0, len(data), 20))
    right = 0
    for q, found in got.items():
        score = data @ data[q]
        best = [i for i in np.lexsort((np.arange(len(data)), -score)) if i != q][:20]
        right += len(set(best) & {i for i, _ in found})
        assert len(found) == 20 and all(abs(s - score[i]) < 1e-9 for i, s in found)
        assert found == sorted(found, key=lambda x: (-x[1], x[0]))
    assert right >= 0.98 * 20 * len(got)
    assert nearest(vectors.limit(3), vectors.limit(1)).count() == 2
    assert nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_very_small_components_keep_their_direction(spark):
    draw = np.random.default_rng(3)
    data = draw.normal(size=(400, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(400, (data[0] * 1e-170).tolist())]
    found = {r["vec_id"]: r["component_id"] for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert found[400] == found[0] == 0
