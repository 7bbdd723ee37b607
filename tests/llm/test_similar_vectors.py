"""Linked vectors against the cosines of all pairs."""

from __future__ import annotations

import numpy as np

from airmart.llm import similar_vectors
from airmart.llm.similar_vectors import NEIGHBOURS, THRESHOLD, nearest_point


def test_links_and_groups(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 32))
    near = np.concatenate([b + rng.normal(size=(n % 9, 32)) * 0.2 for n, b in enumerate(base)])
    x = np.concatenate([base, near, base[:3], base[:3] * 2]).astype(np.float32)
    odd = [None, [], [0.0] * 32, [1.0, None] * 16, [float("nan")] * 32, [float("inf")] + [0.0] * 31, [1.0, 2.0], [2.0, 4.0]]
    rows = [(5 * i, v.tolist(), i) for i, v in enumerate(x)] + [(10_000 + i, v, 0) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, copies int")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= THRESHOLD
    group = np.arange(len(x))
    for _ in range(len(x)):
        group = np.where(linked, group, len(x)).min(axis=1)
    for most in (1000, 3):
        found = {r["vec_id"]: r for r in similar_vectors.link_vectors(df, tables=12, probes=24, most=most).collect()}
        assert len(found) == len(rows)
        assert [found[5 * i]["n_links"] for i in range(len(x))] == (linked.sum(axis=1) - 1).tolist()
        assert [found[5 * i]["component_id"] for i in range(len(x))] == (5 * group).tolist()
        assert [found[10_000 + i]["n_links"] for i in range(8)] == [0] * 6 + [1, 1]
        assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found.values())


def test_nearest_point_of_the_lattice():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(500, 8)) * 3
    point = nearest_point(x)
    distance = np.square(x - point).sum(axis=1)
    assert (distance <= 1 + 1e-9).all()
    assert (distance[:, None] <= np.square(x[:, None] - point[:, None] - NEIGHBOURS).sum(axis=2) + 1e-9).all()


def test_no_rows(spark):
    assert similar_vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_no_group_holds_a_whole_cell(spark):
    rows = [(1, 0, i < 100, i, 1, [1.0]) for i in range(600)]
    visits = spark.createDataFrame(rows, "cell long, table int, home boolean, node long, copies long, vector array<float>")
    dealt = similar_vectors._blocks(visits, 10).toPandas()
    assert dealt.groupby(["i", "j"]).size().max() < 200
    met = dealt[dealt.visits].merge(dealt[dealt.home], on=["i", "j"])
    assert len(met) == 600 * 100 and len(met[["node_x", "node_y"]].drop_duplicates()) == len(met)
