"""Language identification from the characters of a text.

A document becomes a TF-IDF vector of hashed character pairs and triples.  A
multinomial logistic regression over these vectors is trained with
follow-the-regularised-leader, whose elastic-net penalty sets the weights of
uninformative n-grams to exactly 0.  Confidence is then calibrated with one
temperature, fitted on documents that the weights have not seen.

Training reads a bounded sample, ``per_language`` documents of each language
picked by a hash of their id; prediction reads every text in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"

_BUCKETS = 1 << 15
_ALPHA, _BETA, _L1, _L2 = 0.5, 1.0, 0.02, 0.001
_EPOCHS = 2


def _letter_codes(limit: int = 0x3000) -> np.ndarray:
    """Code points below ``limit`` in lower case; 32 for all that are no letters."""
    return np.array([ord(chr(i).lower()[0]) if chr(i).isalpha() else 32 for i in range(limit)], np.uint32)


_CODES = _letter_codes()


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's character pairs and triples, and how often each occurs.

    Everything but letters counts as a space, and runs of spaces as one.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(codes < len(_CODES), _CODES[np.minimum(codes, len(_CODES) - 1)], codes)
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint32)
    space = codes == 32
    codes = codes[~(space & np.concatenate([[False], space[:-1]]))]
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA6B)
    triples = pairs[:-1] * np.uint32(0xC2B2AE35) + codes[2:]
    found = np.bincount(np.concatenate([pairs, triples]) * np.uint32(0x27D4EB2F) >> np.uint32(17), minlength=_BUCKETS)
    buckets = np.flatnonzero(found)
    return buckets, found[buckets]


@dataclass(frozen=True)
class LanguageModel:
    """``languages``, a weight per bucket and language, IDF weights and the temperature."""

    languages: list[str]
    weights: np.ndarray
    idf: np.ndarray
    temperature: float

    def predict_text(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without a letter."""
        if not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        buckets, values = _vector(*ngrams(text), self.idf)
        p = _softmax(values @ self.weights[buckets] / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])

    def predict(self, text: Column) -> Column:
        """A struct of ``lang`` and ``score`` for each text."""

        @F.pandas_udf("lang string, score double")
        def predicted(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([self.predict_text(t) for t in texts], columns=["lang", "score"])

        return predicted(text)


def _vector(buckets: np.ndarray, found: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = np.log1p(found) * idf[buckets]
    return buckets, values / max(np.sqrt(np.square(values).sum()), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max())
    return e / e.sum()


def _train(texts: list[str], labels: np.ndarray, languages: list[str]) -> LanguageModel:
    # Small types: the sample's vectors stay in memory through all epochs.
    vectors = [(b.astype(np.uint16), n.astype(np.float32)) for b, n in map(ngrams, texts)]
    seen = np.zeros(_BUCKETS)
    for buckets, _ in vectors:
        seen[buckets] += 1
    idf = np.log((1 + len(texts)) / (1 + seen)) + 1
    for i, (buckets, found) in enumerate(vectors):
        vectors[i] = buckets, _vector(buckets, found, idf)[1].astype(np.float32)
    held = np.arange(len(texts)) % 5 == 4
    z, n = np.zeros((2, _BUCKETS, len(languages)))

    def weights(rows: np.ndarray | slice) -> np.ndarray:
        step = (_BETA + np.sqrt(n[rows])) / _ALPHA + _L2
        return -np.sign(z[rows]) * np.maximum(np.abs(z[rows]) - _L1, 0) / step

    for _ in range(_EPOCHS):
        for i in np.flatnonzero(~held):
            buckets, values = vectors[i]
            w = weights(buckets)
            error = _softmax(values @ w)
            error[labels[i]] -= 1
            gradient = values[:, None] * error
            squares = n[buckets] + np.square(gradient)
            z[buckets] += gradient - (np.sqrt(squares) - np.sqrt(n[buckets])) / _ALPHA * w
            n[buckets] = squares
    final = weights(slice(None))
    temperature = 1.0
    if held.any():
        scores = np.array([vectors[i][1] @ final[vectors[i][0]] for i in np.flatnonzero(held)])
        temperature = min(np.geomspace(0.05, 5, 60), key=lambda t: _loss(scores / t, labels[held]))
    return LanguageModel(languages, final, idf, float(temperature))


def _loss(scores: np.ndarray, labels: np.ndarray) -> float:
    top = scores.max(axis=1)
    return float((np.log(np.exp(scores - top[:, None]).sum(axis=1)) + top - scores[np.arange(len(labels)), labels]).mean())


def fit(docs: DataFrame, per_language: int = 1500) -> LanguageModel:
    """Train on at most about ``per_language`` documents of each value of ``lang``.

    Rows without a language, or whose text has no letter, teach nothing.  A
    ValueError says that no row is left.
    """
    known = docs.where(F.col("lang").isNotNull())
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        raise ValueError("training needs documents with a language")
    languages = sorted(sizes)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000.0
    share = F.lit(0.0)
    for lang in languages:
        share = F.when(F.col("lang") == lang, per_language / sizes[lang]).otherwise(share)
    sample = known.where(draw < share).select("doc_id", "text", "lang").where(F.col("text").rlike(r"\p{L}"))

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "lang": []}), *batches])
        if len(rows):
            rows = rows.iloc[np.argsort(rows["doc_id"].to_numpy().astype(np.int64) * 2654435761 % 2**32, kind="stable")]
            labels = np.searchsorted(languages, rows["lang"].to_numpy().astype(str))
            model = _train(rows["text"].tolist(), labels, languages)
            yield pd.DataFrame(
                {
                    "weights": [model.weights.astype(np.float32).tobytes()],
                    "idf": [model.idf.tobytes()],
                    "temperature": [model.temperature],
                }
            )

    # One task holds the sample, which is bounded whatever the corpus.
    trained = sample.repartition(1).mapInPandas(train, "weights binary, idf binary, temperature double").collect()
    if not trained:
        raise ValueError("training needs documents with letters")
    weights = np.frombuffer(trained[0]["weights"], np.float32).reshape(_BUCKETS, -1)
    return LanguageModel(languages, weights, np.frombuffer(trained[0]["idf"]), trained[0]["temperature"])
