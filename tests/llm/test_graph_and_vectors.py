"""Components and vector links against brute force."""

import random

import numpy as np

from ratehouse.llm.components import connected_components
from ratehouse.llm.vector_links import link_vectors


def roots(nodes, links):
    up = {n: n for n in nodes}

    def find(x):
        while up[x] != x:
            x = up[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        up[b] = a
    return {n: find(n) for n in nodes}


def test_components(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(rng.randrange(90), rng.randrange(90)) for _ in range(60)]
    want = roots({x for link in links for x in link}, links)
    df = spark.createDataFrame(links + [(None, 3), (5, None)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(df, "a", "b").collect()}
    alone = {n for a, b in links for n in (a, b)} - {n for a, b in links if a != b for n in (a, b)}
    assert got == {n: r for n, r in want.items() if n not in alone}
    assert connected_components(df.where("a < 0"), "a", "b").count() == 0


def test_vector_links(spark):
    rng = np.random.default_rng(2)
    seeds = rng.normal(size=(40, 8))
    vectors = [(seeds[rng.integers(40)] + rng.normal(size=8) * rng.choice([0, .1, .4])) * rng.choice([1, 1e-3, 50]) for _ in range(400)]
    rows = [(int(i) - 20, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(900, rows[7][1]), (901, rows[7][1]), (902, None), (903, []), (904, [0.0] * 8), (905, [1.0, None] + [0.0] * 6),
             (906, [float("nan")] + [1.0] * 7), (907, [1.0, 0.0]), (908, [2.0, 0.0]), (None, rows[7][1])]
    usable = [(i, np.array(v, dtype=float)) for i, v in rows
              if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links = {(a, b) for a, x in usable for b, y in usable
             if a != b and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.9}
    want = roots([i for i, _ in rows if i is not None], links)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for settings in ({"pivots": 5, "block_rows": 30}, {}):
        got = {r["vec_id"]: r for r in link_vectors(df, **settings).collect()}
        assert len(got) == len(rows)
        for i, r in got.items():
            assert r["n_links"] == sum(a == i for a, _ in links)
            assert r["component_id"] == want.get(i) and r["kept"] == (i is not None and want[i] == i)
    assert link_vectors(df.where("vec_id > 5000")).count() == 0
