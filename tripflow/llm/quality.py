"""Quality classifier learned from trusted positives and unlabelled web text.

Nobody labels bad pages reliably, so the classifier minimises the non-negative
unbiased risk of positive-unlabelled learning: the unlabelled texts' negative
risk, less the share of it that positives explain.  That difference cannot
truly be below zero; where a batch makes it so, the step undoes the overfit
instead of following it.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.labelled import labelled_texts

# Character classes by UTF-8 byte: signs keep their own class, letters share a few.
CLASS_NAMES = ("control", "newline", "space", "digit", "lower", "upper", "other letter byte")
SIGNS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
BYTE_CLASS = np.array(
    [
        1 if b == 10 else 2 if b in (9, 13, 32) else 3 if 48 <= b <= 57 else 4 if 97 <= b <= 122 else 5 if 65 <= b <= 90
        else 6 if b >= 128 else 7 + SIGNS.index(b) if b in SIGNS else 0
        for b in range(256)
    ],
    np.uint16,
)
CLASSES = len(CLASS_NAMES) + len(SIGNS)
EXTRA = 8
FEATURES = CLASSES * CLASSES + EXTRA
SPLIT = re.compile(r"\s+")


def features(text: str | None) -> np.ndarray:
    """Shares of neighbouring character classes, and how repetitive, long and loud the text is."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    out = np.zeros(FEATURES, np.float32)
    if not len(data):
        out[-1] = 1
        return out
    kinds = BYTE_CLASS[data]
    pairs = np.bincount(kinds[:-1] * CLASSES + kinds[1:], minlength=CLASSES * CLASSES)
    out[:-EXTRA] = np.sqrt(pairs / max(1, len(data) - 1))
    words, lines = text.split(), text.split("\n")
    lengths = np.fromiter(map(len, words), np.float32, len(words)) if words else np.zeros(1, np.float32)
    single = np.bincount(kinds, minlength=CLASSES) / len(data)
    out[-EXTRA:-1] = (
        len(set(words)) / max(1, len(words)) ** 0.8,
        len(set(lines)) / len(lines),
        np.log10(1 + len(words)) / 4,
        lengths.mean() / 10,
        lengths.std() / 10,
        single[5] / (single[4] + single[5] + 1e-3),
        single[7:].sum(),
    )
    return out


class QualityModel:
    """A logistic model over :func:`features`."""

    def __init__(self, weights: np.ndarray, bias: float, mean: np.ndarray, scale: np.ndarray):
        self.weights, self.bias, self.mean, self.scale = weights, bias, mean, scale

    def scores(self, rows: np.ndarray) -> np.ndarray:
        values = np.clip((rows - self.mean) / self.scale, -8, 8) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def fit_nonnegative(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1_500, batch: int = 512, seed: int = 7
) -> QualityModel:
    """Minimise the non-negative PU risk with the logistic loss, by Adam."""
    both = np.concatenate([positive, unlabelled])
    model = QualityModel(np.zeros(both.shape[1]), float(np.log(prior / (1 - prior))), both.mean(0), both.std(0) + 0.02)
    random = np.random.default_rng(seed)
    standard = [np.clip((rows - model.mean) / model.scale, -8, 8) for rows in (positive, unlabelled)]
    theta = np.append(model.weights, model.bias)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        p, u = (np.column_stack([x := rows[random.integers(0, len(rows), batch)], np.ones(len(x))]) for rows in standard)
        fp, fu = p @ theta, u @ theta
        sp, su = (1 / (1 + np.exp(-np.clip(f, -30, 30))) for f in (fp, fu))
        negative = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        negative_gradient = u.T @ su / batch - prior * (p.T @ sp) / batch
        if negative >= 0:
            gradient = prior * (p.T @ (sp - 1)) / batch + negative_gradient
        else:
            gradient = -negative_gradient
        gradient = gradient + 1e-3 * np.append(theta[:-1], 0)
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        theta = theta - 0.01 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    model.weights, model.bias = theta[:-1], float(theta[-1])
    return model


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, ridge: float = 10.0, doubt: float = 0.1) -> float:
    """The share of positives among the unlabelled texts.

    A logistic model learns from every other row to tell both sets apart.  Among
    the remaining rows, a set of likely positives holds at least as large a share
    of the unlabelled texts as it holds of the positives, times the prior.  The
    prior is thus the smallest ratio of both shares, over all sets large enough
    for their shares to be sure.
    """
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 0.02
    known, other = (
        np.column_stack([np.clip((rows - mean) / scale, -8, 8), np.ones(len(rows))]) for rows in (positive, unlabelled)
    )
    learn = np.concatenate([known[::2], other[::2]])
    truth = np.append(np.ones(len(known[::2])), np.zeros(len(other[::2])))
    importance = np.where(truth == 1, 0.5 / max(1, truth.sum()), 0.5 / max(1, (1 - truth).sum())) * len(truth)
    theta = np.zeros(learn.shape[1])
    for _ in range(8):
        p = 1 / (1 + np.exp(-np.clip(learn @ theta, -30, 30)))
        gradient = learn.T @ (importance * (p - truth)) + ridge * theta
        curvature = (learn * (importance * np.maximum(p * (1 - p), 1e-3))[:, None]).T @ learn + ridge * np.eye(len(theta))
        theta -= np.linalg.solve(curvature, gradient)
    held, mixed = np.sort(known[1::2] @ theta), np.sort(other[1::2] @ theta)
    if not len(held) or not len(mixed):
        return 0.5
    shares = 1 - np.arange(len(held)) / len(held)
    ratios = (1 - np.searchsorted(mixed, held) / len(mixed)) / shares
    unsure = sum(np.sqrt(np.log(4 / doubt) / (2 * len(rows))) for rows in (held, mixed)) / shares
    return float(np.clip(ratios[np.argmin(ratios + unsure)], 0.01, 0.99))


def _feature_rows(texts: DataFrame) -> np.ndarray:
    def compute(batches):
        for batch in batches:
            rows = [features(text).tobytes() for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["row"])

    rows = texts.select("text").mapInArrow(compute, "row binary").collect()
    return np.frombuffer(b"".join(bytes(r.row) for r in rows), np.float32).reshape(-1, FEATURES)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 5_000) -> QualityModel:
    """Learn from about ``per_class`` positives and as many texts taken as unlabelled.

    ``labels`` has ``doc_id`` and the 0/1 column ``label``, of which only the
    positives are used.  Without positives every text scores 0.5.
    """
    positive = _feature_rows(labelled_texts(docs, labels.where(F.col(label) == 1), label, per_class))
    everything = docs.select("doc_id").withColumn("any", F.lit(0))
    unlabelled = _feature_rows(labelled_texts(docs, everything, "any", per_class))
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(FEATURES), 0.0, np.zeros(FEATURES), np.ones(FEATURES))
    return fit_nonnegative(positive, unlabelled, estimate_prior(positive, unlabelled))


def quality(model: QualityModel, text: Column) -> Column:
    """Probability that each whole text is of good quality; null counts as empty."""

    def score(texts: pa.Array) -> pa.Array:
        rows = [features(text.as_py()) for text in texts]
        return pa.array(model.scores(np.stack(rows)) if rows else [], pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()(text)
