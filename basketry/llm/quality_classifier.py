"""Quality of texts, learned from trusted examples and unlabelled web text.

Only good examples are labelled; the unlabelled texts are a mixture of good and bad ones. With
the share of good texts in the mixture (the class prior), the risk of calling a bad text good
can be estimated without any bad example: it is the risk on the unlabelled texts minus the
prior's share of the risk on the good ones. That difference cannot be negative in truth, so the
training steps back whenever it becomes negative in the sample, which is where such a model
begins to overfit. The prior itself is estimated from the same two samples.

A text is described by its form, not by its words, so one model serves all languages: how often
one kind of character follows another, and how its words repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds of bytes: each group is one kind; letters, digits and bytes beyond ASCII follow.
MARKS = (b" \t", b"\n\r", b".,", b";:", b"!", b"?", b"'\"`", b"()[]{}", b"<>", b"|", b"#", b"$", b"%",
         b"&", b"*", b"@", b"-_", b"/\\", b"+=~^")
KINDS = len(MARKS) + 5
REPEATS = 4

STEPS = 600
LEARNING_RATE = 0.05
WEIGHT_DECAY = 1e-4


def _kinds() -> np.ndarray:
    kinds = np.full(256, len(MARKS), np.uint8)  # control characters
    for kind, marks in enumerate(MARKS):
        kinds[list(marks)] = kind
    for extra, (first, last) in enumerate(((97, 122), (65, 90), (48, 57), (128, 255)), 1):
        kinds[first:last + 1] = len(MARKS) + extra
    return kinds


BYTE_KINDS = _kinds()


def form(text: str | None) -> np.ndarray:
    """The features of one whole text; those of null and empty texts are all 0."""
    features = np.zeros(KINDS * KINDS + REPEATS, np.float32)
    data = (text or "").encode()
    if not data:
        return features
    kinds = BYTE_KINDS[np.frombuffer(data, np.uint8)].astype(np.int16)
    follows = np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS)
    features[:KINDS * KINDS] = np.sqrt(follows / len(kinds))
    words, lines = data.split(), data.split(b"\n")
    count = max(1, len(words))
    features[KINDS * KINDS:] = (
        np.sqrt(sum(map(bytes.__eq__, words, words[1:])) / count), 1 - len(set(lines)) / len(lines),
        len(set(words)) / count, np.log1p(len(data)) / 20)
    return features


@dataclass
class QualityModel:
    """A linear model over standardised features."""

    weights: np.ndarray
    bias: float
    prior: float


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """The share of good texts among the mixed ones, from scores that put good texts high.

    Above any threshold lie at least the good texts' share of the mixture. The ratio of the
    two shares is therefore never below the prior, and nearest to it where bad texts are rarest.
    An allowance for chance keeps thresholds with few texts from deciding.
    """
    thresholds = np.quantile(good, np.linspace(0, 0.9, 91))
    of_good = np.array([(good >= t).mean() for t in thresholds])
    of_mixed = np.array([(mixed >= t).mean() for t in thresholds])
    chance = np.sqrt(1 / len(good)) + np.sqrt(1 / len(mixed))
    best = np.argmin((of_mixed + chance) / of_good)
    return float(np.clip(of_mixed[best] / of_good[best], 0.01, 0.99))


def _descend(good: np.ndarray, mixed: np.ndarray, prior: float | None) -> np.ndarray:
    """Weights with a last one for the constant; without a prior, good against mixed texts."""
    weights = np.zeros(good.shape[1])
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        # With the sigmoid loss, calling a text bad costs the probability that it is good.
        p_good, p_mixed = (1 / (1 + np.exp(-np.clip(part @ weights, -30, 30))) for part in (good, mixed))
        of_good = (p_good * (1 - p_good)) @ good / len(good)
        of_mixed = (p_mixed * (1 - p_mixed)) @ mixed / len(mixed)
        if prior is None:
            slope = of_mixed - of_good
        elif p_mixed.mean() - prior * p_good.mean() < 0:
            slope = prior * of_good - of_mixed
        else:
            slope = of_mixed - 2 * prior * of_good
        slope = slope + WEIGHT_DECAY * weights
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope * slope
        weights -= LEARNING_RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return weights


def train(good: np.ndarray, mixed: np.ndarray, prior: float | None = None) -> QualityModel:
    """A model from the features of good and of unlabelled texts; an unknown prior is estimated.

    Without texts of either sort every score is 0.5.
    """
    if not len(good) or not len(mixed):
        return QualityModel(np.zeros(KINDS * KINDS + REPEATS), 0.0, 0.5)
    centre, scale = mixed.mean(axis=0), mixed.std(axis=0) + 0.01
    good, mixed = (np.column_stack([(part - centre) / scale, np.ones(len(part))])
                   for part in (good, mixed))
    if prior is None:
        # One half of the texts separates the two sorts, the other half measures the share.
        apart = _descend(good[::2], mixed[::2], None)
        prior = estimate_prior(good[1::2] @ apart, mixed[1::2] @ apart) if len(good) > 1 < len(mixed) else 0.5
    weights = _descend(good, mixed, prior)
    scaled = weights[:-1] / scale
    return QualityModel(scaled, float(weights[-1] - scaled @ centre), prior)


def _features(texts: DataFrame, text_column: str) -> np.ndarray:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([form(text.as_py()).tobytes() for text in batch.column(0)], pa.binary())], ["form"])

    rows = texts.select(text_column).mapInArrow(describe, "form binary").orderBy("form").collect()
    return np.array([np.frombuffer(row["form"], np.float32) for row in rows],
                    np.float64).reshape(-1, KINDS * KINDS + REPEATS)


def sample(rows: DataFrame, id_column: str, texts: int) -> DataFrame:
    """The ids of at most ``texts`` rows, those with the smallest hashes."""
    return rows.select(id_column).dropna().distinct().orderBy(F.xxhash64(id_column)).limit(texts)


def fit(documents: DataFrame, good: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        sample_texts: int = 5_000, prior: float | None = None) -> QualityModel:
    """A model from ``documents`` and the ids of those known to be ``good``.

    At most ``sample_texts`` good and as many documents of any kind are read, chosen by the
    hashes of their ids. Only ids are compared to choose them; texts are not moved.
    """
    def chosen(rows: DataFrame) -> np.ndarray:
        ids = sample(rows, id_column, sample_texts)
        return _features(documents.join(F.broadcast(ids), id_column, "left_semi"), text_column)

    return train(chosen(good), chosen(documents), prior)


def score(text: Column, model: QualityModel) -> Column:
    """How likely a whole text is good, from 0 to 1. Null and empty texts have a score, too."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in batches:
            values = np.array([form(text.as_py()) @ model.weights for text in batch]) + model.bias
            yield pa.array(1 / (1 + np.exp(-np.clip(values, -30, 30))), pa.float64())
            pa.default_memory_pool().release_unused()

    return scored(text)
