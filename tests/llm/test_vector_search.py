import numpy as np

from stagedoor.llm.vector_search import nearest_by_product

SCHEMA = "vec_id long, embedding array<float>, score string"


def exact(rows, every, k):
    held = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows
            if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    for q in sorted(i for i in held if i % every == 0):
        best = sorted((-float(np.dot(held[q], v)), i) for i, v in held.items() if i != q)[:k]
        yield from ((q, rank, i, -s) for rank, (s, i) in enumerate(best, 1))


def test_exact_with_ties_and_odd_vectors(spark):
    random = np.random.default_rng(3)
    rows = [(i, [float(x) for x in random.integers(-2, 3, 6)], "own") for i in range(1500)]
    rows += [(1500, None, ""), (1520, [0.0] * 6, ""), (1540, [1.0, None, 0.0, 0.0, 0.0, 0.0], ""), (1560, [float("nan")] * 6, ""),
             (1580, [float("inf")] * 6, ""), (None, [1.0] * 6, ""), (1600, [], "")] + rows[:3]
    df = spark.createDataFrame(rows, SCHEMA)
    found = nearest_by_product(df, every=20, k=7, shard_rows=600).orderBy("query_id", "rank").collect()
    want = list(exact(rows, 20, 7))
    assert [tuple(r)[:3] for r in found] == [w[:3] for w in want]
    assert np.allclose([r.score for r in found], [w[3] for w in want], atol=1e-12)


def test_equal_vectors_come_in_order_of_their_ids(spark):
    random = np.random.default_rng(9)
    kinds = [[float(x) for x in row] for row in random.normal(size=(40, 64)).astype(np.float32)]
    rows = [(int(i), kinds[i % 40 if i % 3 else 0], "") for i in random.permutation(4000)]
    found = nearest_by_product(spark.createDataFrame(rows, SCHEMA), every=40, k=30, shard_rows=900).orderBy("query_id", "rank").collect()
    vectors = {i: np.array(v) for i, v, _ in rows}
    score = lambda q, i: sum((vectors[q][j] * vectors[i][j] for j in range(64)), 0.0)
    for q in range(0, 4000, 400):
        own = {tuple(v): score(q, i) for i, v in vectors.items()}
        want = sorted((i for i in vectors if i != q), key=lambda i: (-own[tuple(vectors[i])], i))[:30]
        assert [r.vec_id for r in found if r.query_id == q] == want


def test_relaxed_pruning_keeps_most(spark):
    random = np.random.default_rng(4)
    rows = [(i, random.normal(size=16).tolist(), "") for i in range(3000)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = {tuple(r)[::2][:2] for r in nearest_by_product(df, every=50, k=10, relax=0.7).collect()}
    want = {w[::2][:2] for w in exact(rows, 50, 10)}
    assert len(found & want) >= 0.9 * len(want)


def test_few_and_no_vectors(spark):
    assert nearest_by_product(spark.createDataFrame([], SCHEMA)).count() == 0
    few = spark.createDataFrame([(0, [1.0], ""), (3, [2.0], "")], SCHEMA)
    assert [tuple(r) for r in nearest_by_product(few).collect()] == [(0, 1, 3, 2.0)]
