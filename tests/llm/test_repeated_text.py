"""Removed passages against a search for every string, on texts made up for the test."""

from __future__ import annotations

import random
from collections import Counter

from airmart.llm import repeated_text
from airmart.llm.repeated_text import COVER, LENGTH, PERIOD


def _brute_force(text, found):
    data = (text or "").encode()
    gone = bytearray(len(data))
    for i in range(len(data) - LENGTH + 1):
        if found[data[i : i + LENGTH]] > 1:
            gone[i : i + LENGTH] = b"\1" * LENGTH
    return bytes(b for b, g in zip(data, gone) if not g), sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))


def _texts():
    rng = random.Random(3)
    text = lambda n: "".join(rng.choices("abcdefg éß\n", k=n))
    passages = [text(n) for n in (150, 185, 190, 200, 230, 420, 3000)]
    rows = [None, "", "short", text(199), "x" * 199, "y" * 200, "z" * 201, "ab" * 400, "A" * 300, "a" * 100]
    rows += [p for p in passages for _ in range(2)]
    for _ in range(60):
        rows.append("".join(rng.choice([text(rng.randint(0, 300)), rng.choice(passages), rng.choice(passages)[7:-3]]) for _ in range(5)))
    return rows + rows[-4:]


def test_removes_what_a_search_finds(spark):
    rows = _texts()
    found = Counter()
    for data in ((t or "").encode() for t in rows):
        found.update(data[i : i + LENGTH] for i in range(len(data) - LENGTH + 1))
    docs = spark.createDataFrame([(i * 3, t, 0) for i, t in enumerate(rows)], "doc_id long, text string, near int").repartition(3)
    out = {r["doc_id"]: r for r in repeated_text.remove_repeats(docs).collect()}
    assert len(out) == len(rows) and out[0]["near"] == 0
    for i, text in enumerate(rows):
        repeats = out[i * 3]["repeats"]
        assert (bytes(repeats["kept"]), len(repeats["spans"])) == _brute_force(text, found), i
        assert sum(s["length"] for s in repeats["spans"]) + len(repeats["kept"]) == len((text or "").encode())


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER.tolist() for b in COVER.tolist()} == set(range(PERIOD))


def test_no_rows(spark):
    assert repeated_text.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
