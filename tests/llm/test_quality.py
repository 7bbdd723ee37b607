"""Quality classifier and adaptive quality rules, on texts made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from airmart.llm import quality_classifier, quality_rules
from airmart.llm.text_stats import COUNTS, counts, with_counts

_ODD = [None, "", " \n\t ", "a", "a b a b a b", "x\nx\n\nx", "É ü #1!", "long " * 50_000]


def _words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n)]


def _good(rng: random.Random) -> str:
    return "\n".join(" ".join(_words(rng, 12)).capitalize() + "." for _ in range(rng.randint(4, 12)))


def _bad(rng: random.Random) -> str:
    line = " ".join(_words(rng, 6)).upper() + "!!! $$$"
    return "\n".join([line] * rng.randint(3, 9) + _words(rng, rng.randint(1, 30)))


def test_counts_match_their_definitions():
    rng = random.Random(1)
    for text in [*_ODD, *(_bad(rng) for _ in range(20)), *(_good(rng) for _ in range(5))]:
        found = dict(zip(COUNTS, counts(text)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert found["n_words"] == len(words)
        assert found["word_chars"] == sum(map(len, words))
        assert found["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert found["n_dup_lines"] == len(lines) - len(set(lines))
        assert found["n_repeat_words"] == len(covered)


def test_classifier_tells_unseen_texts_apart(spark):
    rng = random.Random(2)
    rows = [(i, (_good if i % 2 else _bad)(rng), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    known = with_counts(docs.where("doc_id < 200"), ("doc_id", "quality"))
    model = quality_classifier.fit(known)
    scored = docs.where("doc_id >= 200").select("quality", model.score(F.col("text")).alias("score")).collect()
    assert sum((r.score >= 0.5) == r.quality for r in scored) >= 0.97 * len(scored)


def test_classifier_scores_odd_texts_and_needs_both_classes(spark):
    rng = random.Random(3)
    docs = spark.createDataFrame([(i, (_good if i % 2 else _bad)(rng), i % 2) for i in range(60)], "doc_id long, text string, quality int")
    known = with_counts(docs, ("doc_id", "quality"))
    model = quality_classifier.fit(known.union(known.limit(1).withColumn("quality", F.lit(None).cast("int"))))
    odd = with_counts(spark.createDataFrame([(t,) for t in _ODD], "text string"), ("text",))
    for row in odd.select("text", model.score(F.col("text")).alias("a"), model.score_counts().alias("b")).collect():
        assert 0 <= row.a <= 1 and row.a == pytest.approx(row.b)
    with pytest.raises(ValueError):
        quality_classifier.fit(known.where("quality = 1"))
    with pytest.raises(ValueError):
        quality_classifier.fit(known.where("false"))


def _marked(rng: random.Random, share: float) -> str:
    """60 words, of which a share ends in two symbols."""
    return " ".join(w + "##" * (rng.random() < share) for w in _words(rng, 60))


def test_thresholds_follow_language_and_source(spark):
    rng = random.Random(4)
    rows = [(i, _marked(rng, rng.uniform(0.3, 0.9)), "en", "forum") for i in range(150)]
    rows += [(i, _marked(rng, 0), "en", "novel") for i in range(150, 300)]
    same = _marked(rng, 0.6)
    rows += [(300, same, "en", "forum"), (301, same, "en", "novel")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    judged = {r.doc_id: r for r in quality_rules.apply_rules(docs, least_rows=50).collect()}
    assert judged[300].kept and judged[300].failed_rules == []
    assert not judged[301].kept and judged[301].failed_rules == ["symbol_rate"]
    assert sum(r.kept for r in judged.values()) >= 290


def test_rules_keep_every_row(spark):
    # Null groups, repeated rows, and a column named like one of the counts.
    rows = [(i % 7, t, lang, None, -1) for i, t in enumerate(_ODD) for lang in ("en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words long")
    judged = quality_rules.apply_rules(docs).collect()
    assert len(judged) == len(rows)
    assert all(r.n_words >= 0 and r.base_failed and r.kept is False for r in judged)
    assert quality_rules.apply_rules(docs.where("false")).count() == 0


def test_many_bad_documents_do_not_set_the_limit(spark):
    rng = random.Random(5)
    rows = [(i, _marked(rng, 0 if i % 10 < 7 else 1), "en", "mixed") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    judged = quality_rules.apply_rules(docs, least_rows=50).collect()
    assert all(r.kept == (r.doc_id % 10 < 7) for r in judged)


def test_limits_follow_exact_quartiles(spark):
    rng = random.Random(6)
    # Two sources that differ in how often they use symbols, both below any usual cutoff.
    texts = [(i, _marked(rng, rng.uniform(0, 0.02 if i % 2 else 0.1)) + " w" * (i % 9), "en", f"source {i % 2}") for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")
    judged = quality_rules.apply_rules(docs, spread=2.0).toPandas()
    assert judged.groupby("source").max_symbol_rate.nunique().eq(1).all() and judged.max_symbol_rate.nunique() == 2
    for _, group in judged.groupby("source"):
        base = group[~group.base_failed]
        q1, q2, q3 = ((base.n_symbols + 3) / (base.word_chars + 3)).quantile([0.25, 0.5, 0.75])
        exact = min(q3 + 2 * (q3 - q1), q2 + 5 * (q2 - q1))
        assert group.max_symbol_rate.iloc[0] == pytest.approx(exact, rel=0.1)
        over = group.n_symbols / group.word_chars > group.max_symbol_rate
        assert (over == group.failed_rules.map(lambda rules: "symbol_rate" in rules)).all()


def test_equal_texts_set_no_limit(spark):
    text = " ".join(_words(random.Random(7), 80))
    rows = [(i, text + "##" * (i == 0), "en", "same") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert all(r.kept for r in quality_rules.apply_rules(docs).collect())
