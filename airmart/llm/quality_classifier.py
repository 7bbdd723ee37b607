"""Quality classifier: regularised quadratic discriminant over text statistics.

Each class of documents (good, bad) is one Gaussian over transformed counts
of the text.  Training needs only the sums and the sums of products of these
numbers per class, which Spark adds up over all labelled rows; the model is
two means and two Cholesky factors, so scoring a text costs a few small
matrix products.  The covariances are shrunk towards a multiple of the
identity, since some counts are 0 in every good document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airmart.llm.text_stats import COUNTS, counts


def features(rows: np.ndarray) -> np.ndarray:
    """Transformed statistics of texts, from rows of ``COUNTS``.

    Rates get a square root, which evens out the spread of small counts, and
    a constant below the line, which keeps very short texts near the middle.
    """
    c = dict(zip(COUNTS, rows.reshape(-1, len(COUNTS)).T.astype(np.float64)))
    words, chars = c["n_words"], c["word_chars"]
    return np.column_stack(
        [
            np.log1p(words),
            np.log((chars + 50) / (words + 10)),
            np.sqrt(c["n_symbols"] / (chars + 50)),
            np.sqrt(c["n_exclaims"] / (words + 10)),
            np.sqrt(c["n_upper"] / (chars + 50)),
            np.sqrt(c["n_digits"] / (chars + 50)),
            np.sqrt(c["n_dup_lines"] / (c["n_lines"] + 3)),
            np.sqrt(c["n_repeat_words"] / (words + 10)),
            np.log((c["n_distinct_words"] + 10) / (words + 10)),
        ]
    )


N_FEATURES = features(np.zeros((1, len(COUNTS)))).shape[1]


@dataclass(frozen=True)
class Discriminant:
    """Per class (0 bad, 1 good): mean, inverse Cholesky factor, log-density constant."""

    means: np.ndarray
    whiteners: np.ndarray
    constants: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for rows of ``COUNTS``."""
        x = features(rows)
        density = [
            k - 0.5 * np.square((x - mean) @ whiten.T).sum(axis=1)
            for mean, whiten, k in zip(self.means, self.whiteners, self.constants)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))

    def score(self, text: Column) -> Column:
        """The probability that a text is of good quality; null counts as empty."""

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series(self.probabilities(np.array([counts(t) for t in texts])))

        return scored(text)

    def score_counts(self) -> Column:
        """As ``score``, from the columns of ``text_stats.with_counts``."""

        @F.pandas_udf("double")
        def scored(*columns: pd.Series) -> pd.Series:
            return pd.Series(self.probabilities(np.column_stack(columns)))

        return scored(*map(F.col, COUNTS))


def fit(labelled: DataFrame, shrinkage: float = 0.05) -> Discriminant:
    """Train on rows of ``quality`` (0 or 1) beside the columns of ``COUNTS``.

    Rows with another or no label are left out.  A class without rows raises
    a ValueError, since nothing can be told apart then.
    """

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, 1 + N_FEATURES, 1 + N_FEATURES))
        for batch in batches:
            x = np.column_stack([np.ones(len(batch)), features(batch[list(COUNTS)].to_numpy())])
            for label in (0, 1):
                own = x[batch["quality"].to_numpy() == label]
                total[label] += own.T @ own
        flat = total.ravel()
        yield pd.DataFrame({"cell": np.arange(len(flat)), "value": flat})

    sums = (
        labelled.where(F.col("quality").isin(0, 1))
        .select("quality", *COUNTS)
        .mapInPandas(moments, "cell int, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toPandas()  # one row per pair of features and class
    )
    size = 1 + N_FEATURES
    flat = np.zeros(2 * size * size)
    flat[sums["cell"]] = sums["value"]
    total = flat.reshape(2, size, size)
    n = total[:, 0, 0]
    if not n.all():
        raise ValueError("training needs labelled documents of both classes")
    means = total[:, 0, 1:] / n[:, None]
    covariances = total[:, 1:, 1:] / n[:, None, None] - means[:, :, None] * means[:, None, :]
    whiteners, constants = [], []
    for k, covariance in enumerate(covariances):
        even = np.trace(covariance) / N_FEATURES * np.eye(N_FEATURES)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * even + 1e-6 * np.eye(N_FEATURES))
        whiteners.append(np.linalg.inv(factor))
        constants.append(np.log(n[k] / n.sum()) - np.log(np.diag(factor)).sum())
    return Discriminant(means, np.array(whiteners), np.array(constants))
