"""Packing: every id in exactly one piece, gapless sequences, even mixture."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from airmart.llm import bpe, packing

DOCS = "doc_id long, text string, source string, length int"


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return bpe.vocabulary()


def _packed(spark, rows, ranks, **options):
    return packing.pack(spark.createDataFrame(rows, DOCS), ranks, **options).collect()


def _check(rows, pieces, ranks, window):
    encoder = bpe.encoding(ranks)
    wanted = {i: [*encoder.encode(t or "", allowed_special="all"), 0] for i, t, *_ in rows}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p["length"] * 4 == len(p["ids"]) and p["doc_tokens"] == len(wanted[p["doc_id"]])
        by_doc[p["doc_id"]].append((p["start"], np.frombuffer(p["ids"], "<u4").tolist()))
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    assert {i: [x for _, ids in sorted(ps) for x in ids] for i, ps in by_doc.items()} == wanted
    for k, spans in by_sequence.items():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end == window or k == max(by_sequence) and end < window


def test_every_id_is_in_one_piece(spark, ranks):
    rows = [(i, f"word{i} " * (i * 7 % 90), ["a", "b", None, "hot"][min(i % 7, 3)], i) for i in range(300)]
    rows += [(1000, None, "a", 0), (1001, "", "empty", 0), (1002, "long text\n" * 9000, "a", 0), (1003, "x <|endoftext|> y", "b", 0)]
    _check(rows, _packed(spark, rows, ranks, window=64, block=16), ranks, 64)
    _check(rows, _packed(spark, rows, ranks), ranks, 1024)
    _check(rows, _packed(spark, rows, ranks, window=64, block=16, max_queues=2), ranks, 64)


def test_each_window_shows_the_target_mixture(spark, ranks):
    rows = [(i, "some words of text " * 40, "big" if i % 4 else "small", 0) for i in range(80)]
    share = defaultdict(int)
    source = {i: s for i, _, s, _ in rows}
    pieces = _packed(spark, rows, ranks, window=64, block=8)
    for p in pieces:
        share[p["sequence_id"]] += p["length"] * (source[p["doc_id"]] == "small")
    full = [n for k, n in share.items() if k < max(share)]
    assert min(full) >= 8 and max(full) <= 24  # a quarter of 64, give or take a block
    _check(rows, _packed(spark, rows, ranks, window=64, block=8, weights={"small": 3, "big": 1}), ranks, 64)


def test_many_sources_keep_their_own_queues(spark, ranks):
    rows = [(i, f"word{i} " * (i * 7 % 90), f"s{i % 5}" if i % 11 else None, i) for i in range(200)]
    for weights in (None, {"s0": 5, "s1": 1, "s2": 2, "s3": 1, "s4": 1}):
        few, many = (sorted(_packed(spark, rows, ranks, window=64, block=16, weights=weights, max_queues=n)) for n in (256, 2))
        assert few == many
    _check(rows, many, ranks, 64)


def test_no_rows(spark, ranks):
    assert _packed(spark, [], ranks) == []


def test_long_white_space_is_encoded(ranks):
    encoder = bpe.encoding(ranks)
    text = "a" + " " * 1_500_000 + "b" + "\n" * 1_200_000
    assert encoder.decode(bpe.encode(encoder, text).tolist()) == text
    short = "a" + " " * 20_000 + "b\n"
    parts = ["a", " " * 19_999, " b\n"]
    assert bpe.encode(encoder, short).tolist() == [i for p in parts for i in encoder.encode(p)]
