import numpy as np

from clickscope.llm import cover_tree


def plain_top(ids, points, queries, k):
    out = {}
    for q in queries:
        scores = [(-int(points[ids.index(q)].astype(int) @ p.astype(int)), i) for i, p in zip(ids, points) if i != q]
        out[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


def as_table(spark, ids, points):
    return spark.createDataFrame([(i, p.tolist()) for i, p in zip(ids, points)], "vec_id long, vector array<double>")


def test_equals_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.integers(-900, 900, (12, 16))
    points = (centres[rng.integers(0, 12, 1500)] + rng.integers(-20, 20, (1500, 16))).astype(float)
    points[100:160] = points[100]  # ties
    ids = [int(i) for i in rng.permutation(1500)]
    table = as_table(spark, ids, points)
    got = {}
    for r in sorted(cover_tree.top_k(table.filter("vec_id % 30 = 0"), table.repartition(5), 10).collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == plain_top(ids, points, [i for i in ids if i % 30 == 0], 10)


def test_repeated_rows_take_one_place(spark):
    rows = [(0, [1.0, 0.0])] + [(1, [9.0, float(i % 2)]) for i in range(10)] + [(i, [float(10 - i), 0.0]) for i in range(2, 8)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>").coalesce(1)
    got = cover_tree.top_k(table.filter("vec_id = 0"), table, 5).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in got) == [(1, 1, 9), (2, 2, 8), (3, 3, 7), (4, 4, 6), (5, 5, 5)]


def test_clustered_points_are_pruned(monkeypatch):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(20, 32)) * 1000
    points = np.round(centres[rng.integers(0, 20, 8000)] + rng.normal(size=(8000, 32)))
    compared, plain = [], cover_tree.inner_products
    monkeypatch.setattr(cover_tree, "inner_products", lambda a, b: compared.append(len(a) * len(b)) or plain(a, b))
    ids = np.arange(8000)
    tree, asked = cover_tree.build(points), cover_tree.build(points[:400])
    cover_tree.search(asked, points[:400], ids[:400], tree, points, ids, cover_tree.Best(400, 5))
    assert sum(compared) < 0.25 * 400 * 8000


def test_scattered_points_make_a_tree_too():
    points = np.random.default_rng(8).integers(-900, 900, (5000, 64)).astype(float)
    open_, places, nodes = [cover_tree.build(points)], [], 0
    while open_:
        node = open_.pop()
        nodes += 1
        assert np.sqrt(((points[node.rows] - node.centre) ** 2).sum(1)).max() <= node.radius * (1 + 1e-9)
        assert node.children or len(node.rows) <= cover_tree.LEAF
        open_ += node.children
        places += [] if node.children else list(node.rows)
    assert nodes > 50 and sorted(places) == list(range(5000))


def test_unsound_vectors_take_no_part(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (None, [1.0, 1.0]), (5, [0.5, -0.0001]), (6, [1.0]), (7, [])]
    vectors = cover_tree.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert {r.vec_id: r.vector for r in vectors.collect()} == {0: [1024, 2048], 5: [512, -1], 6: [1024]}
    got = cover_tree.top_k(vectors, vectors, 10).collect()
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in got} == {(0, 1, 5, 522240), (5, 1, 0, 522240)}
    assert cover_tree.top_k(vectors.limit(0), vectors).count() == 0
