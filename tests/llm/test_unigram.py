"""Unigram encoding against a plain search for the best cut, and round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from airmart.llm import unigram
from airmart.llm.unigram import MARKER


@pytest.fixture(scope="module")
def vocabulary():
    return unigram.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


TEXTS = [
    "The quick  brown fox, jumps\nover 12 dogs.", "   indented\t text ", "Größe çñ", "漢字 and 🙂 bytes \x07", " ", "\n", "x",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "thonoroneareor ciónmentellue", "word " * 700, "no" * 3000,
]


def _best_score(vocabulary, scores, text):
    text = MARKER + text.replace(" ", MARKER)
    best = [0.0] + [-np.inf] * len(text)
    for i in range(len(text)):
        for j in range(i + 1, min(len(text), i + 20) + 1):
            score = scores.get(text[i:j].encode(), vocabulary.scores.min() - 10 if j == i + 1 else -np.inf)
            best[j] = max(best[j], best[i] + score)
    return best[-1]


def test_best_cut_and_round_trip(vocabulary):
    single = set(vocabulary.byte_ids.tolist())
    scores = {p: s for i, (p, s) in enumerate(zip(vocabulary.pieces, vocabulary.scores)) if p and i not in single}
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choices("abehnorst  .é", k=rng.randint(1, 60))) for _ in range(40)]
    for text, (ids, score) in zip(texts, vocabulary.encode(texts)):
        assert vocabulary.decode(ids) == text
        if len(text) < 100:
            assert score == pytest.approx(_best_score(vocabulary, scores, text)), text


def test_documents(spark, vocabulary):
    rows = [(1, None, 5), (2, "", 5), (3, "a b", 5), (3, "a b", 5)]
    found = unigram.encode_documents(spark.createDataFrame(rows, "doc_id long, text string, ids int"), vocabulary).collect()
    assert sorted((r["doc_id"], len(r["ids"]), r["decoded"]) for r in found) == [(1, 0, ""), (2, 0, ""), (3, 2, "a b"), (3, 2, "a b")]
    many = spark.createDataFrame([(i, f"{t} {i}") for i, t in enumerate(TEXTS * 3)], "doc_id long, text string").coalesce(1)
    kept, forgotten = (sorted(unigram.encode_documents(many, vocabulary, most_words=n).collect()) for n in (200_000, 0))
    assert kept == forgotten and [r["decoded"] for r in kept] == [f"{t} {i}" for i, t in enumerate(TEXTS * 3)]
    assert unigram.encode_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary).collect() == []
