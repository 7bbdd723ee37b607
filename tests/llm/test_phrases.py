"""Phrase mining against counting every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from airmart.llm import phrases


def _brute(rows, least, longest, most):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in candidates.items():
            inside = [q for q in candidates if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * candidates[q] >= 80 * a for q in inside):
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


def _rows(seed, n):
    rng = random.Random(seed)
    words = ["New", "york", "CITY", "of", "the", "a", "é", "漢字", "end.", "x,y", "new\tyork", "\n", "to", "be", "or", "not", "\x1c", "\x00", "Ünder"]
    fixed = ["new york city of", "to be or not", "be or not to be", "the a"]
    return [(" ".join(rng.choices(words + fixed, k=rng.randint(0, 60))), rng.choice(["en", "de", None, "und"])) for _ in range(n)]


@pytest.mark.parametrize("sample", [1, 4, 1_000_000])
def test_against_counting_everything(spark, sample):
    rows = _rows(sample, 150) + [(None, "en"), ("", "xx"), ("word", "yy"), ("new york " * 500, "en")]
    docs = spark.createDataFrame([(t, lang, 1) for t, lang in rows], "text string, lang string, n int").repartition(3)
    # Without a useful sample, the border alone has to lead to all phrases.
    for least, most, options in ((5, 2000, {}), (12, 7, {"block": 2000, "table_bits": 1 << 15})):
        got = phrases.collocations(docs, least=least, most=most, sample=sample, **options).collect()
        assert sorted(map(tuple, got)) == _brute(rows, least, 4, most)


def test_part_that_shares_its_bit_with_a_known_phrase():
    everything = np.full(1 << 12, 255, np.uint8)
    hashes = {p: h for phrase, _, own in phrases.count_phrases("en", b"a b c", [everything], 3) for p, h in zip(phrase.to_pylist(), own)}

    def table(*known):
        bits = np.zeros(1 << 12, np.uint8)
        for at in (phrases._bit(hashes[p], len(bits) * 8) for p in known):
            bits[at >> 3] |= 1 << (at & 7)
        return bits

    # The first pass doesn't know "c", so it never reaches "b c", though its bit is set.
    first, second = table(b"a", b"b", b"a b", b"b c"), table(b"a", b"b", b"c", b"a b", b"b c")
    passes = [[p for phrase, _, _ in phrases.count_phrases("en", b"a b c", known, 3) for p in phrase.to_pylist()] for known in ([first], [first, second])]
    assert passes == [[b"", b"a", b"b", b"c", b"a b"], [b"b c", b"a b c"]]


def test_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
