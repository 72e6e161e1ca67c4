"""Judge text quality with a regularised quadratic discriminant.

Each class of labelled texts is described by the mean and covariance of a few
transformed statistics of whole texts.  Covariances are shrunk towards their
diagonal and towards the covariance of both classes together.  A text's score
compares its log densities, each from a squared Mahalanobis distance computed
with the Cholesky factor that is kept with the fitted class.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.joins import broadcast_if_small
from ratehouse.llm.frames import append_columns, column

_DIGIT, _UPPER, _LOWER = range(48, 58), range(65, 91), range(97, 123)
_MARKS = [c for c in range(33, 127) if chr(c) not in ".,;:'\"-()?" and not chr(c).isalnum()]
# Chosen by cross-validation among the labels that the model may learn from.
PRIOR = 100
NAMES = ("words", "word_length", "digits", "upper", "marks", "stops", "lines", "variety", "top_word", "repeats", "longest_run")


def _share(part: float, whole: float, usual: float) -> float:
    """Log odds of a share; ``PRIOR`` more counts with the usual share keep short texts near it."""
    return float(np.log((part + PRIOR * usual) / (max(whole - part, 0) + PRIOR * (1 - usual))))


def statistics(text: str | None) -> list[float]:
    """The transformed statistics of one whole text, in the order of ``NAMES``."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    bytes_ = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    words = raw.split()
    n, letters = len(words), int(len(raw) - bytes_[[9, 10, 13, 32]].sum())
    counts: dict[bytes, int] = {}
    for w in words:
        counts[w] = counts.get(w, 0) + 1
    same = [a == b for a, b in zip(words, words[1:])]
    run = longest = 0
    for s in same if any(same) else ():
        run = run + 1 if s else 0
        longest = max(longest, run)
    return [
        float(np.log1p(n)), float(np.log((letters + 1) / (n + 1))), _share(bytes_[_DIGIT].sum(), letters, 0.01),
        _share(bytes_[_UPPER].sum(), letters, 0.04), _share(bytes_[_MARKS].sum(), letters, 0.01),
        _share(bytes_[[44, 46]].sum(), letters, 0.03), _share(bytes_[10], n, 0.02), float(np.log((len(counts) + 1) / (n + 1))),
        _share(max(counts.values(), default=0), n, 0.05), _share(sum(same), n, 0.01), float(np.log1p(longest)),
    ]


def add_statistics(docs: DataFrame, text: str = "text", name: str = "statistics") -> DataFrame:
    return append_columns(docs, text, {name: "array<double>"}, lambda texts: {name: [statistics(t) for t in texts]})


@dataclass(frozen=True)
class ClassDensity:
    """One class: mean, inverse Cholesky factor of its covariance, and log weight (prior and volume)."""

    mean: np.ndarray
    whiten: np.ndarray
    log_weight: float

    def log_density(self, x: np.ndarray) -> np.ndarray:
        z = (x - self.mean) @ self.whiten.T
        return self.log_weight - 0.5 * np.einsum("ij,ij->i", z, z)


def fit_discriminant(labelled: DataFrame, statistics_: str = "statistics", label: str = "quality",
                     to_diagonal: float = 0.1, to_common: float = 0.1) -> dict[int, ClassDensity]:
    """Fit both classes from all labelled rows; only sums and products reach the driver.

    Rows with a label other than 0 or 1 are ignored.  A class without rows is
    missing from the result.
    """
    d = len(NAMES)
    x = [F.get(column(statistics_), F.lit(i)) for i in range(d)]
    sums = (labelled.where(column(label).isin(0, 1)).groupBy(column(label).alias("label")).agg(
        F.count("*"), *[F.sum(a) for a in x], *[F.sum(x[i] * x[j]) for i in range(d) for j in range(i, d)]).collect())
    means, spreads, sizes = {}, {}, {}
    for row in sums:
        n, values = row[1], np.array(row[2:], dtype=float)
        products = np.zeros((d, d))
        products[np.triu_indices(d)] = values[d:] / n
        products += np.triu(products, 1).T
        mean = values[:d] / n
        means[row[0]], spreads[row[0]], sizes[row[0]] = mean, products - np.outer(mean, mean), n
    total = sum(sizes.values())
    common = sum((spreads[k] * sizes[k] for k in sizes), np.zeros((d, d))) / max(total, 1)
    out = {}
    for k, spread in spreads.items():
        shrunk = (1 - to_diagonal - to_common) * spread + to_diagonal * np.diag(np.diag(spread)) + to_common * common
        factor = np.linalg.cholesky(shrunk + 1e-3 * np.eye(d))
        out[k] = ClassDensity(means[k], np.linalg.inv(factor),
                              float(np.log(sizes[k] / total) - np.log(np.diag(factor)).sum()))
    return out


def score_texts(docs: DataFrame, model: dict[int, ClassDensity], text: str = "text") -> DataFrame:
    """Add ``score``, the chance from 0 to 1 that a text is of class 1.

    With one class fitted its score is certain, with none every score is 0.5.
    """

    def score(texts: list) -> dict[str, list]:
        if len(model) < 2:
            return {"score": [float(next(iter(model), 0.5))] * len(texts)}
        x = np.array([statistics(t) for t in texts]).reshape(len(texts), len(NAMES))
        gap = np.clip(model[0].log_density(x) - model[1].log_density(x), -700, 700)
        return {"score": 1 / (1 + np.exp(gap))}

    return append_columns(docs, text, {"score": "double"}, score)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(column(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def classify_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5) to every document.

    The model learns from the labelled documents that are not held out; neither
    labels nor ids enter a score.  Null texts are scored as empty ones.  Labels
    that are null are ignored.
    """
    known = labels.where(~held_out(doc_id)).where("quality is not null").select(column(doc_id).alias("__id"), "quality")
    labelled = docs.select(column(doc_id).alias("__id"), column(text).alias("text")).join(broadcast_if_small(known), "__id")
    model = fit_discriminant(add_statistics(labelled))
    return (score_texts(docs, model, text).withColumn("held_out", held_out(doc_id))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
