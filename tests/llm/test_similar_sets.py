"""The set join against a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import os
import random
import re

import numpy as np

from airmart.llm import scratch, similar_sets
from airmart.llm.components import components


def _brute_force(rows):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^ \t\n\v\f\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    ids = sorted(sets)
    for i in ids:
        for j in ids:
            common = len(sets[i] & sets[j])
            if i < j and sets[i] and 100 * common >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in ids}


def _rows():
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 6)))
    shared = [word() for _ in range(60)]
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "ONE"), (6, "a b c d"), (7, "a b c"), (8, "É b"), (9, "é b")]
    for size in (5, 6, 8, 9, 11, 12, 15, 19, 30, 70, 140, 300, 1200):
        for _ in range(3):
            base = [word() for _ in range(size)]
            if size > 20:
                base[5:5] = shared
            for changes in (0, 0, 1, 1, 2, size // 60, size // 40, size // 25, size // 12):
                text = list(base)
                for _ in range(changes):
                    text[rng.randrange(len(text))] = word()
                rows.append((len(rows) * 3 + 100, " ".join(text + [word()] * rng.randint(0, 1))))
    rng.shuffle(rows)
    return rows


def test_same_groups_as_comparing_all_pairs(spark):
    rows = _rows()
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, node int").repartition(3)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_sets.similar_documents(docs).collect()}
    assert found == _brute_force(rows)


def test_large_families_are_compared_in_blocks(spark):
    sets = [(i, 1, 40, b"".join(x.to_bytes(8, "little") for x in range(i, i + 40))) for i in range(60)]
    members = spark.createDataFrame(sets, "node long, family long, n_shingles long, elements binary")
    links = similar_sets._family_links(members, most=500)
    assert {r["component"] for r in components(links).collect()} == {0}
    assert links.count() < 60 * 59 / 2


def test_no_rows(spark):
    assert similar_sets.similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 800), (5, 5)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {i: 0 for i in range(301)} | {800: 800, 900: 800}


def test_large_tables_go_once_links_are_stored(spark):
    before = set(os.listdir(_shared_folder(spark)))
    docs = spark.createDataFrame([(1, "a b c d e f g"), (2, "a b c d e f g"), (3, "x")], "doc_id long, text string")
    assert sorted(r.component_id for r in similar_sets.similar_documents(docs).collect()) == [1, 1, 3]
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(_shared_folder(spark))) - before}
    assert "shared-keys" in left and not left & {"set-index", "near-sets"}


def _shared_folder(spark) -> str:
    return scratch.folder(spark).removeprefix("file:")


def test_sets_move_once_to_be_compared_in_their_family(spark):
    rows = [(n, n % 2, 9, bytearray(np.arange(9, dtype=np.uint64).tobytes())) for n in range(4)]
    members = spark.createDataFrame(rows, "node bigint, family bigint, n_shingles bigint, elements binary")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Large tables: Spark sends none of them to all tasks by itself.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        links = similar_sets._family_links(members)
        assert "SortMergeJoin" not in links._jdf.queryExecution().executedPlan().toString()
        assert {tuple(sorted(r)) for r in links.collect()} == {(0, 2), (1, 3)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
