"""Language identification, on texts of made-up languages."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from airmart.llm import language_id

# Made-up languages: each has its own syllables, a few of them shared.
_SYLLABLES = {
    "aa": ["the", "ing", "and", "tion", "er", "on"],
    "bb": ["ich", "ung", "sch", "ver", "er", "ein"],
    "cc": ["ção", "que", "os", "ado", "on", "ñar"],
}


def _text(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    rows = [(i, _text(rng, lang, rng.randint(8, 60)), lang) for i, lang in enumerate(list(_SYLLABLES) * 120)]
    rows += [(1000, None, "aa"), (1001, "12 34", "bb"), (1002, "ohne Angabe", None), (1003, "", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_unseen_texts_are_recognised(docs):
    model = language_id.fit(docs.where("doc_id % 4 != 2"))
    assert model.languages == ["aa", "bb", "cc"]
    unseen = docs.where("doc_id % 4 = 2 and doc_id < 1000").select("lang", model.predict(F.col("text")).alias("found")).collect()
    assert sum(r.lang == r.found.lang for r in unseen) >= 0.97 * len(unseen)
    assert all(0 < r.found.score <= 1 for r in unseen)
    assert (model.weights == 0).mean() > 0.5  # the penalty leaves most n-grams without a weight


def test_texts_without_letters_are_undetermined(docs):
    model = language_id.fit(docs)
    for text in (None, "", "  \n", "12 + 30 = 42 !", "☃"):
        assert model.predict_text(text) == ("und", 0.0)
    lang, score = model.predict_text("schverung " * 100_000)
    assert lang == "bb" and 0 < score <= 1


def test_training_needs_texts_with_a_language(docs):
    with pytest.raises(ValueError):
        language_id.fit(docs.where("lang is null"))
    with pytest.raises(ValueError):
        language_id.fit(docs.where("doc_id in (1000, 1001)"))
