"""Packing whole documents: every id once, few sequences, and what the local search adds."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from airmart.llm import best_fit, bpe


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return bpe.vocabulary()


def _check(rows, pieces, ranks, window):
    encoder = bpe.encoding(ranks)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append((p["piece"], p["start"], p["length"], np.frombuffer(p["ids"], "<u4").tolist()))
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    for doc, text, *_ in rows:
        wanted, at = [*encoder.encode(text or "", allowed_special="all"), 0], 0
        own = sorted(by_doc.pop(doc))
        assert [k for k, *_ in own] == list(range(-(-len(wanted) // window)))
        for k, start, length, ids in own:
            assert start == at and length == len(ids) and ids == wanted[at : at + length] and (k == 0 or length == window)
            at += length
        assert at == len(wanted)
    assert not by_doc
    for spans in by_sequence.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= window
    return len(by_sequence), -(-sum(n for spans in by_sequence.values() for _, n in spans) // window)


@pytest.mark.parametrize("block", [4_000_000, 300])
def test_documents_stay_whole(spark, ranks, block):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(["a", "word", "text", "of", "more"], k=rng.randint(0, 90))), i) for i in range(400)]
    rows += [(1000, None, 0), (1001, "", 0), (1002, "long text\n" * 900, 0), (1003, "x <|endoftext|> y", 0), (1004, "a" + " a" * 126, 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, length int").repartition(3)
    used, least = _check(rows, best_fit.pack(docs, ranks, window=128, block=block).collect(), ranks, 128)
    assert used <= least * 1.02 + 1


def test_no_rows(spark, ranks):
    assert best_fit.pack(spark.createDataFrame([], "doc_id long, text string"), ranks).collect() == []


def _squares(bins, sizes):
    return sum(sum(sizes[i] for i in own) ** 2 for own in bins)


@pytest.mark.parametrize(
    "bins",
    [
        [[6, 3], [5, 4], [1, 1]],  # moves
        [[7, 2], [5, 3], [3]],  # one for one
        [[5, 2, 1], [3, 3], [4, 2]],  # one for two, or two for one
    ],
)
def test_search_empties_bins(bins):
    sizes = [size for own in bins for size in own]
    numbers = iter(range(len(sizes)))
    better = best_fit.fill_up([[next(numbers) for _ in own] for own in bins], sizes, 10)
    assert [sum(sizes[i] for i in own) for own in better] == [10, 10] and sorted(i for own in better for i in own) == list(range(len(sizes)))


def test_search_never_loses_ground():
    rng, saved = random.Random(3), 0
    for _ in range(300):
        window = rng.choice([20, 100])
        least, most = rng.choice([(1, window), (window * 3 // 20, window * 9 // 20)])
        sizes = [rng.randint(least, most) for _ in range(rng.randint(1, 60))]
        start = [[i] for i in range(len(sizes))]  # one piece each: the search alone packs them
        alone = best_fit.fill_up([own[:] for own in start], sizes, window)
        bins = best_fit.best_fit(sizes, window)
        before, squares = len(bins), _squares(bins, sizes)
        better = best_fit.fill_up(bins, sizes, window)
        for found in (alone, better):
            assert sorted(i for own in found for i in own) == list(range(len(sizes)))
            assert max(sum(sizes[i] for i in own) for own in found) <= window
        assert len(better) <= before and _squares(better, sizes) >= squares
        assert len(alone) <= -(-sum(sizes) // window) * 1.7 + 1
        saved += before - len(better)
    assert saved > 0
