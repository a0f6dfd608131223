"""Vector operators and connected components against brute force."""

import numpy as np
import pytest

from adloom.llm.common import connected_components
from adloom.llm.vector_dedup import grow_forest, near_duplicate_vectors
from adloom.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, node long, leaf long, id string"


def rows():
    random = np.random.default_rng(3)
    points = random.standard_normal((1500, 16))
    points[300:420] = points[300] + 0.25 * random.standard_normal((120, 16))  # a dense group
    points[500:530] = points[500]  # equal vectors
    points[600] = 3 * points[601]
    listed = [p.astype(np.float32).tolist() for p in points]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, []]
    return [(i, v, i, 1, "x") for i, v in enumerate([*listed, *odd])]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(4).cache()


def test_links_match_all_cosines(spark, vectors):
    x = np.array([r[1] for r in rows()[:1500]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.9
    component = np.arange(1500)
    while (step := np.where(linked, component, 1500).min(axis=1)).tolist() != component.tolist():
        component = step
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(vectors).collect()}
    want = {i: (int(linked[i].sum()) - 1, int(component[i]), bool(component[i] == i)) for i in range(1500)} | {i: (0, i, True) for i in range(1500, 1506)}
    assert got == want
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_close_pairs_of_a_dense_group_share_a_leaf():
    random = np.random.default_rng(5)
    center = random.standard_normal(64)
    points = random.standard_normal((9000, 64))
    points[:3000] = center + 0.32 * points[:3000]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    forest = grow_forest(points[600:], 200_000, 64)
    row, leaf = forest.leaves(points[:600])
    together = np.zeros((600, 600), dtype=bool)
    order = np.argsort(leaf, kind="stable")
    for members in np.split(row[order], np.flatnonzero(np.diff(leaf[order])) + 1):
        together[np.ix_(members, members)] = True
    linked = points[:600] @ points[:600].T >= 0.9
    assert linked.sum() > 100_000
    assert (linked & ~together).sum() <= 1e-4 * linked.sum()


def test_search_in_parts_gives_the_same(vectors):
    queries = vectors.where("vec_id % 20 = 0")
    whole, parts = nearest_vectors(vectors, queries), nearest_vectors(vectors, queries, part_vectors=200, part_queries=30)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, parts.collect()))


def test_search_recall_scores_and_ties(spark, vectors):
    x = np.array([r[1] for r in rows()[:1500]])
    found = nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).collect()
    lists: dict = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        lists.setdefault(r.query_id, []).append(r)
    assert sorted(lists) == list(range(0, 1500, 20))
    hits = 0
    for query, best in lists.items():
        scores = (x * x[query]).sum(axis=1)
        order = [int(i) for i in np.lexsort((np.arange(1500), -scores)) if i != query][:20]
        hits += len({r.vec_id for r in best} & set(order))
        assert [r.rank for r in best] == list(range(1, 21))
        assert [r.score for r in best] == [scores[r.vec_id] for r in best]
        assert best == sorted(best, key=lambda r: (-r.score, r.vec_id))
    assert hits >= 0.9 * 20 * len(lists)
    few = vectors.where("vec_id < 5")
    assert nearest_vectors(few, few.where("vec_id = 0")).count() == 4
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest_vectors(empty, empty).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(101, 200)] + [(7, 7), (300, 301), (301, 300)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 200)} | {300: 300, 301: 300}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
