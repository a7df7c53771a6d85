"""Two-stage language identification: predict the family, then the language within it.

Related languages share most of their n-grams, so a single model over all languages mostly learns
to separate families. Instead, one-vs-rest linear SVMs select the family, and one-vs-one SVMs,
each trained to separate a single pair of languages, vote on the language within that family.
Prediction runs in a single pass with no shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiledger.llm.arrays import bounded_slices, flatten_strings, normalise_text
from epiledger.llm.documents import sanitised_text
from epiledger.llm.sampling import collect_texts, sample_labelled

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayo-polynesian": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_FEATURE_BITS = 14
_CONSTANT_FEATURE = 2**_FEATURE_BITS
_CONSTANT_VALUE = 0.1
_MAX_NGRAM_BYTES = 4
# 2^32 divided by the golden ratio, for multiplicative hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)
_MISCLASSIFICATION_COST = 10.0
_EPOCHS = 8
_TEXT_BATCH_BYTES = 1024**2


class _Features(NamedTuple):
    """A sparse feature vector, stored as indices (`places`) and their `values`."""

    places: np.ndarray
    values: np.ndarray


class _Family(NamedTuple):
    """A family's sorted languages, with one weight column per language pair.

    A positive margin favours the first language of the pair.
    """

    name: str
    languages: Sequence[str]
    pair_weights: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A two-stage language classifier with one 64 KiB weight column per family."""

    families: Sequence[_Family]
    family_weights: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Predict each row's language, returning `doc_id`, `lang_pred`, `score` and `family`.

        The score ranges from 0 to 1 and increases with the winning family and language margins.
        It ranks predictions but is not a probability. Ties are broken by the larger sum of margins.

        Each row is classified independently on its full text, so null or duplicate ids and other
        columns have no effect. Text that is null or has no letters gets `und` with score 0, as does
        all text if the model has no languages. Empty input returns no rows.
        """

        @F.arrow_udf("lang_pred string, score double, family string")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                columns = zip(*map(self._predict_one, _extract_features(texts)))
                yield pa.StructArray.from_arrays(
                    list(map(pa.array, columns)), ["lang_pred", "score", "family"]
                )

        text = F.when(has_letter(), sanitised_text()).otherwise("")
        return docs.select("doc_id", predict_language(text).alias("found")).select(
            "doc_id", "found.*"
        )

    def _predict_one(self, features: _Features) -> tuple[str, float, str]:
        if len(features.places) == 1 or not self.families:
            return UNDETERMINED, 0.0, UNDETERMINED
        family_margins = features.values @ self.family_weights.take(
            features.places, axis=0
        )
        family = self.families[family_margins.argmax()]

        margins = np.zeros((len(family.languages),) * 2)
        pair_margins = features.values @ family.pair_weights.take(
            features.places, axis=0
        )
        for (i, j), margin in zip(combinations(range(len(margins)), 2), pair_margins):
            margins[i, j], margins[j, i] = margin, -margin
        winner = np.lexsort((-margins.sum(axis=1), -(margins > 0).sum(axis=1)))[0]

        # The gap between two one-vs-rest margins is twice the equivalent one-vs-one margin.
        score = _softmax_confidence(
            family_margins.max() - family_margins
        ) * _softmax_confidence(2 * margins[winner])
        return family.languages[winner], score, family.name


def has_letter() -> Column:
    """Return whether `text` contains a letter in any script."""
    return F.col("text").rlike(r"\p{L}")


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_rows: int = 4000,
    max_bytes: int = 16 * 1024**2,
) -> LanguageModel:
    """Fit a model on a sample balanced by `lang`, capped at `max_rows` and `max_bytes` of text.

    Rows with no `doc_id`, no `lang` or no letters are ignored. Increase the limits when training
    on many languages.
    """
    labels = docs.filter(has_letter()).select("doc_id", F.col("lang").alias("label"))
    rows = collect_texts(sample_labelled(docs, labels, max_rows), max_bytes)
    examples = list(
        _extract_features(pa.array([row.text for row in rows], pa.string()))
    )
    family_by_language = {
        code: name for name, codes in families.items() for code in codes
    }
    languages = np.array([row.label for row in rows], object)
    family_labels = np.array(
        [family_by_language.get(code, code) for code in languages], object
    )

    def fit_family(name: str) -> _Family:
        members = sorted(set(languages[family_labels == name]))
        targets = [
            (languages == a) * 1 - (languages == b) for a, b in combinations(members, 2)
        ]
        return _Family(name, members, _fit_svms(examples, targets))

    names = sorted(set(family_labels))
    one_vs_rest_targets = [np.where(family_labels == name, 1, -1) for name in names]
    return LanguageModel(
        list(map(fit_family, names)), _fit_svms(examples, one_vs_rest_targets)
    )


def _extract_features(texts: pa.Array) -> Iterator[_Features]:
    """Yield a sparse feature vector for each text.

    Features are the square roots of the relative frequencies of hashed 1- to 4-byte n-grams, plus
    a constant bias term.
    """
    for batch_slice in bounded_slices(
        np.diff(flatten_strings(texts)[1]), _TEXT_BATCH_BYTES
    ):
        data, offsets = flatten_strings(normalise_text(texts[batch_slice]))
        for start, end in pairwise(offsets.tolist()):
            counts = _ngram_counts(data[start:end].tobytes())
            indices = np.flatnonzero(counts > 0)
            frequencies = counts[indices] / counts[indices].sum()
            yield _Features(
                np.append(indices, _CONSTANT_FEATURE).astype(np.uint16),
                np.append(np.sqrt(frequencies), _CONSTANT_VALUE).astype(np.float32),
            )


def _ngram_counts(text: bytes) -> np.ndarray:
    words = text.translate(None, b"0123456789").split()
    padded = np.frombuffer(b" %b " % b" ".join(words) if words else b"", np.uint8)
    counts = np.zeros(2**_FEATURE_BITS, np.int64)
    for start in range(0, len(padded), _TEXT_BATCH_BYTES):
        chunk = padded[start : start + _TEXT_BATCH_BYTES + _MAX_NGRAM_BYTES].astype(
            np.uint32
        )
        ngrams = [chunk]
        for length in range(1, _MAX_NGRAM_BYTES):
            ngrams.append(ngrams[-1][:-1] << 8 | chunk[length:])
        hashes = (
            np.concatenate([codes[:_TEXT_BATCH_BYTES] for codes in ngrams])
            * _MULTIPLIER
        )
        counts += np.bincount(hashes >> (32 - _FEATURE_BITS), minlength=len(counts))
    return counts


def _fit_svms(
    examples: Sequence[_Features], targets: Sequence[np.ndarray]
) -> np.ndarray:
    weights = np.zeros((_CONSTANT_FEATURE + 1, len(targets)), np.float32)
    for column, labels in enumerate(targets):
        weights[:, column] = _fit_svm(examples, labels)
    return weights


def _fit_svm(examples: Sequence[_Features], labels: np.ndarray) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss on labels 1 and -1, skipping examples labelled 0.

    Follows Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008).
    """
    weights = np.zeros(_CONSTANT_FEATURE + 1, np.float32)
    duals = [0.0] * len(examples)
    diagonal = 1 / (2 * _MISCLASSIFICATION_COST)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(np.flatnonzero(labels)):
            (indices, values), sign = examples[i], int(labels[i])
            gradient = (
                sign * float(values @ weights.take(indices)) - 1 + diagonal * duals[i]
            )
            step = max(-duals[i], -gradient / (float(values @ values) + diagonal))
            if step:
                duals[i] += step
                weights[indices] += step * sign * values
    return weights


def _softmax_confidence(margins: np.ndarray) -> float:
    """Return the top class's softmax score from its margin over each class, including itself."""
    return float(1 / np.exp(-2 * margins.astype(float)).sum())
