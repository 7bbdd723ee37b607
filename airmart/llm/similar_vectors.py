"""Near-duplicate vectors by hashing to the E8 lattice.

In each of several tables a vector is projected to eight dimensions and
decoded to the nearest point of the E8 lattice, the densest packing there.
Vectors with a cosine of ``THRESHOLD`` or more land on the same or on
neighbouring points, so each vector also visits the neighbours nearest to it.
Every pair that meets is then compared in double precision.

A pair can meet several times.  It counts only at its first meeting, which
both vectors determine, so neither pairs nor links have to be collected and
made distinct: what leaves a task is one number per vector and the few links
that hold a group together.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airmart.llm.components import components
from airmart.llm.scratch import stored
from airmart.llm.shingles import mix

THRESHOLD = 0.9
_VISITORS = 8  # a cell has about as many visitors for each vector at home


def _shortest() -> np.ndarray:
    """The 240 shortest vectors of E8: neighbours of each of its points."""
    pairs = [(i, s, j, t) for i, j in itertools.combinations(range(8), 2) for s in (1, -1) for t in (1, -1)]
    whole = np.zeros((len(pairs), 8))
    for row, (i, s, j, t) in zip(whole, pairs):
        row[[i, j]] = s, t
    halves = np.array(list(itertools.product((0.5, -0.5), repeat=8)))
    return np.concatenate([whole, halves[(halves < 0).sum(axis=1) % 2 == 0]])


NEIGHBOURS = _shortest()


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row: whole numbers, or all moved by a half, with an even sum."""

    def even(y: np.ndarray) -> np.ndarray:
        point = np.rint(y)
        odd = np.flatnonzero(point.sum(axis=1) % 2)
        worst = np.abs(y - point)[odd].argmax(axis=1)
        point[odd, worst] += np.where((y - point)[odd, worst] >= 0, 1, -1)
        return point

    a, b = even(x), even(x - 0.5) + 0.5
    closer = np.square(x - a).sum(axis=1) <= np.square(x - b).sum(axis=1)
    return np.where(closer[:, None], a, b)


def cells(vectors: np.ndarray, tables: int, probes: int, scale: float) -> np.ndarray:
    """Keys of the cells of unit vectors: by row and table, first its own, then ``probes`` neighbours."""
    n, size = vectors.shape
    keys = np.zeros((n, tables, 1 + probes), np.int64)
    for table in range(tables):
        rng = np.random.default_rng([table, size])
        axes = np.linalg.qr(rng.normal(size=(max(size, 8), 8)))[0][:size] / scale
        place = vectors @ axes + rng.random(8)
        point = nearest_point(place)
        # Squared distance to a neighbour is that to the point, plus 2, less twice this product.
        order = np.argsort(-((place - point) @ NEIGHBOURS.T), axis=1, kind="stable")[:, :probes]
        visited = np.concatenate([point[:, None], point[:, None] + NEIGHBOURS[order]], axis=1)
        key = np.full(visited.shape[:2], table * 1000003 + size, np.uint64)
        for k in range(8):
            key = mix(key + (2 * visited[:, :, k]).astype(np.int64).view(np.uint64), 8)
        keys[:, table] = key.view(np.int64)
    return keys


def _unit(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length, at least one of them, as rows of length 1."""
    flat = pa.concat_arrays([c.flatten() for c in getattr(vectors, "chunks", [vectors])])
    x = flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt(np.square(x).sum(axis=1, keepdims=True))


def _meetings(nodes: DataFrame, tables: int, probes: int, scale: float) -> DataFrame:
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch["vector"]])
            for size in np.unique(sizes):
                rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
                keys = cells(_unit(rows["vector"]), tables, probes, scale)
                each = tables * (1 + probes)
                for part in range(0, len(rows), 500):
                    some = rows.slice(part, 500).take(pa.array(np.repeat(np.arange(min(500, len(rows) - part)), each)))
                    home = np.tile(np.arange(each) % (1 + probes) == 0, len(some) // each)
                    table = np.tile(np.arange(each) // (1 + probes), len(some) // each).astype(np.int32)
                    columns = [pa.array(keys[part : part + 500].ravel()), pa.array(table), pa.array(home)]
                    yield pa.RecordBatch.from_arrays([*columns, *some.columns], ["cell", "table", "home", "node", "copies", "vector"])

    return nodes.mapInArrow(visit, "cell bigint, table int, home boolean, node bigint, copies bigint, vector array<float>")


def _blocks(visits: DataFrame, most: int) -> DataFrame:
    """Visits dealt to pairs of blocks: of the vectors at home in a cell, and of all that visit it.

    ``i`` and ``j`` number the blocks of a pair, which has about ``most`` vectors
    at home and ``_VISITORS`` times as many visitors at most.  ``home`` and
    ``visits`` say on which side of the pair a row is; it can be on both.
    """
    at_home = F.count(F.when(F.col("home"), 1))
    parts = {"home_parts": F.ceil(at_home / most), "visit_parts": F.ceil(F.count("*") / (_VISITORS * most))}
    sizes = visits.groupBy("cell").agg(*(n.cast("int").alias(name) for name, n in parts.items())).where("home_parts > 0")
    own = {"own_i": F.pmod(F.xxhash64("node"), "home_parts"), "own_j": F.pmod(F.xxhash64("node", F.lit(1)), "visit_parts")}
    rows = visits.join(sizes, "cell").withColumns({name: n.cast("int") for name, n in own.items()})

    def pair(i: Column, j: Column) -> Column:
        return F.struct(i.alias("i"), j.alias("j"))

    visited = F.transform(F.sequence(F.lit(0), F.col("home_parts") - 1), lambda i: pair(i, F.col("own_j")))
    others = F.filter(F.sequence(F.lit(0), F.col("visit_parts") - 1), lambda j: j != F.col("own_j"))
    met = F.when(F.col("home"), F.concat(visited, F.transform(others, lambda j: pair(F.col("own_i"), j)))).otherwise(visited)
    dealt = rows.withColumn("pair", F.explode(met)).select("*", "pair.i", "pair.j")
    sides = {"home": F.col("home") & (F.col("i") == F.col("own_i")), "visits": F.col("j") == F.col("own_j")}
    return dealt.withColumns(sides).select("cell", "i", "j", "table", "home", "visits", "node", "copies", "vector")


def link_vectors(vectors: DataFrame, tables: int = 6, probes: int = 6, scale: float = 0.25, most: int = 1000) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every vector.

    ``vectors`` needs ``vec_id`` (unique) and ``embedding``.  ``n_links`` counts
    the other vectors found with a cosine of 0.9 or more, ``component_id`` is
    the smallest ``vec_id`` that links reach, and ``kept`` marks the vector with
    that id.  Vectors that are null, empty or zero, or hold null or non-finite
    components, have no links; nor have vectors of different lengths.

    Equal vectors are one node.  More ``tables`` or ``probes`` find more of the
    pairs near the threshold.  ``scale`` is the size of a cell, which can be
    smaller the more vectors there are.  Cells with more than ``most`` nodes are
    compared in pairs of blocks, so no task holds a whole cell.
    """
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", "embedding").where(good & F.exists("embedding", lambda x: x != 0))
    nodes = usable.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    nodes = stored(nodes.select("node", "copies", F.col("embedding").cast("array<float>").alias("vector"), "embedding"), "vectors")
    visits = _meetings(nodes.drop("embedding"), tables, probes, scale)

    def compare(group: pa.Table) -> pa.Table:
        node, copies, home, visits = (group[c].to_numpy() for c in ("node", "copies", "home", "visits"))
        x, table = _unit(group["vector"]), group["table"][0].as_py()
        homes, visitors = np.flatnonzero(home), np.flatnonzero(visits)
        links, group_of, joined = np.zeros(len(node), np.int64), np.arange(len(node)), []
        keys = None
        for first in range(0, len(visitors), 100):
            some = visitors[first : first + 100]
            a, b = np.nonzero(x[some] @ x[homes].T >= THRESHOLD)
            a, b = some[a], homes[b]
            a, b = a[node[a] != node[b]], b[node[a] != node[b]]
            if not len(a):
                continue
            keys = cells(x, tables, probes, scale) if keys is None else keys
            there = (keys[a] == keys[b][:, :, :1]).any(axis=2)  # a visits the cell of b
            back = (keys[b] == keys[a][:, :, :1]).any(axis=2)
            new = ~(there | back)[:, :table].any(axis=1) & (~back[:, table] | (node[a] < node[b]))
            np.add.at(links, a[new], copies[b[new]])
            np.add.at(links, b[new], copies[a[new]])
            for i in np.unique(a).tolist():
                for j in b[a == i][np.unique(group_of[b[a == i]], return_index=True)[1]].tolist():
                    if group_of[i] != group_of[j]:
                        group_of[group_of == group_of[j]] = group_of[i]
                        joined.append((i, j))
        counted = np.flatnonzero(links)
        ends = np.array(joined, np.int64).reshape(-1, 2)
        return pa.table(
            {
                "a": np.concatenate([node[counted], node[ends[:, 0]]]),
                "b": np.concatenate([node[counted], node[ends[:, 1]]]),
                "n": np.concatenate([links[counted], np.zeros(len(ends), np.int64)]),
            }
        )

    pairs = _blocks(visits, most).groupBy("cell", "i", "j")
    found = stored(pairs.applyInArrow(compare, "a bigint, b bigint, n bigint"), "vector-links")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    groups = components(found.select("a", "b"))
    about = nodes.join(counts, "node", "left").join(groups, "node", "left").select(
        "embedding",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    members = usable.join(about, "embedding").select("vec_id", "n_links", "component_id")
    every = vectors.select("vec_id").join(members, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return every.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )
