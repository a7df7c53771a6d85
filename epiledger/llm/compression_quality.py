"""Score text quality by comparing compressed sizes under class-specific dictionaries.

Text compresses best with a dictionary trained on similar text, so one Zstandard dictionary is
trained on good texts and one on bad. Logistic regression maps the bytes saved by the good
dictionary over the bad one, per byte of text, to a probability. It is fitted on out-of-fold
measurements of labelled texts. Scoring takes a single pass with no shuffle.
"""

import random
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiledger.llm.documents import limit_text_batches, sanitised_text
from epiledger.llm.sampling import (
    binary_labels,
    collect_texts,
    corpus_weights,
    sample_labelled,
)

# Assumes that dropping a good document costs just over twice as much as keeping a bad one.
MIN_QUALITY_SCORE = 0.3

_COMPRESSION_LEVEL = 3
# Compress in short frames, or matches within a long text would outweigh the dictionary.
_FRAME_BYTES = 512
# Short texts give noisy estimates, so smooth every score with this many bytes of typical good text.
_SMOOTHING_BYTES = 32
_FOLDS = 4
_RIDGE = 0.01
_NEWTON_STEPS = 50


class Dictionaries(NamedTuple):
    """A pair of Zstandard dictionaries, one trained on bad text and one on good text."""

    bad: bytes
    good: bytes

    def measure(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return a (2, n) array: text sizes, and bytes saved by the good dictionary vs. the bad."""
        bad, good = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dictionary),
                write_dict_id=False,
            ).compress
            for dictionary in self
        )
        measurements = [
            (
                len(text),
                sum(
                    len(bad(frame)) - len(good(frame)) for frame in _split_frames(text)
                ),
            )
            for text in texts
        ]
        return np.array(measurements, float).reshape(-1, 2).T


@dataclass(frozen=True)
class CompressionClassifier:
    """Trained dictionaries and their calibration. `prior` is the fraction of good labels."""

    dictionaries: Dictionaries
    usual_saving: float
    intercept: float
    slope: float
    prior: float

    def score(self) -> Column:
        """Return the probability that each row's `text` is good quality.

        The score depends only on the row's full text, so ids, duplicates and other columns have
        no effect. Null or empty text gets the prior.
        """

        @F.arrow_udf("double")
        def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                sizes, savings = self.dictionaries.measure(
                    text.as_py() for text in texts
                )
                saving_rates = _saving_per_byte(sizes, savings, self.usual_saving)
                probabilities = _logistic(self.intercept + self.slope * saving_rates)
                yield pa.array(np.where(sizes, probabilities, self.prior))

        limit_text_batches(SparkSession.active())
        return quality_score(sanitised_text().cast("binary"))


def fit_compression_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 16 * 1024**2,
    dictionary_bytes: int = 512 * 1024,
) -> CompressionClassifier:
    """Fit a classifier on up to `max_rows` labelled documents and `max_bytes` of text in total.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad); other values are ignored. If either
    class has fewer than two non-empty texts, the classifier always returns the prior, which is 0.5
    when there are no labels or documents.
    """
    sample = sample_labelled(docs, binary_labels(labels, "quality"), max_rows)
    rows = [row for row in collect_texts(sample, max_bytes) if row.text]
    rows.sort(key=lambda row: row.label)
    label_counts = {0: 0, 1: 0} | {row.label: row.label_rows for row in rows}
    prior = (label_counts[1] + 1) / (label_counts[0] + label_counts[1] + 2)
    texts = np.array([row.text.encode() for row in rows], object)
    is_good = np.array([row.label == 1 for row in rows], bool)
    if min(is_good.sum(), (~is_good).sum()) < 2:
        log_odds = np.log(prior / (1 - prior))
        return CompressionClassifier(Dictionaries(b"", b""), 0.0, log_odds, 0.0, prior)

    def train_dicts(train_mask: np.ndarray) -> Dictionaries:
        by_label = texts[train_mask & ~is_good], texts[train_mask & is_good]
        return Dictionaries(
            *(_build_dictionary(group, dictionary_bytes) for group in by_label)
        )

    folds = np.arange(len(rows)) % _FOLDS
    measurements = np.zeros((2, len(rows)))
    for fold in range(_FOLDS):
        measurements[:, folds == fold] = train_dicts(folds != fold).measure(
            texts[folds == fold]
        )
    sizes, savings = measurements
    baseline = float(np.median((savings / sizes)[is_good]))
    coefs = _fit_logistic(
        _saving_per_byte(sizes, savings, baseline), is_good, corpus_weights(rows)
    )
    return CompressionClassifier(
        train_dicts(np.ones(len(rows), bool)), baseline, *coefs, prior
    )


def _split_frames(text: bytes) -> Iterator[bytes]:
    return (
        text[start : start + _FRAME_BYTES]
        for start in range(0, len(text), _FRAME_BYTES)
    )


def _build_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    frames = list(
        dict.fromkeys(frame for text in texts for frame in _split_frames(text))
    )
    # Shuffle because the trainer stops at a run of redundant frames, such as one repetitive text.
    random.Random(0).shuffle(frames)
    size = min(size, sum(map(len, frames)))
    try:
        options = {"k": 200, "d": 8, "split_point": 1.0, "level": _COMPRESSION_LEVEL}
        return zstandard.train_dictionary(size, frames, **options).as_bytes()
    except zstandard.ZstdError:
        # Training fails on very small inputs, so fall back to a raw content dictionary.
        return b"".join(frames)[:size]


def _saving_per_byte(
    sizes: np.ndarray, savings: np.ndarray, baseline: float
) -> np.ndarray:
    return (savings + baseline * _SMOOTHING_BYTES) / (sizes + _SMOOTHING_BYTES)


def _fit_logistic(
    values: np.ndarray, is_good: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit intercept and slope with damped Newton steps; a small ridge penalty keeps them finite."""
    scales = np.array([1, max(np.median(np.abs(values)), 1e-3)])
    features = np.column_stack([np.ones(len(values)), values]) / scales

    def loss(coefficients: np.ndarray) -> float:
        log_odds = features @ coefficients
        log_loss = weights @ (np.logaddexp(0, log_odds) - is_good * log_odds)
        return log_loss + _RIDGE / 2 * coefficients @ coefficients

    estimate = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = _logistic(features @ estimate)
        gradient = features.T @ (weights * (probs - is_good)) + _RIDGE * estimate
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + _RIDGE * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        estimate = min(
            (estimate - step / 4**exponent for exponent in range(6)), key=loss
        )
    return estimate / scales


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
