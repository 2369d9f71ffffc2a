"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link.

A single weight vector over hashed text features scores each text, and ordered thresholds map the
score to grades: P(grade >= g) = sigmoid(weights . features - threshold g). The features are words,
word shapes and transitions between adjacent words, so they are language-agnostic.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.llm.examples import sample_labelled_texts
from assaylake.llm.texts import (
    Words,
    hash_strings,
    map_texts,
    sum_segments,
    mix64,
    to_bytes,
)
from assaylake.sources.scratch import materialize, scratch_scope

_FEATURE_BITS = 18
_MAX_SHAPE_LENGTH = 15
_FEATURES_TYPE = "struct<slots array<int>, values array<float>>"
_MAX_ITERATIONS = 100
_LBFGS_HISTORY_SIZE = 8


def _byte_class(byte: int) -> int:
    """Map a byte to "a" (lowercase or non-ASCII), "A" (uppercase), "0" (digit) or itself."""
    char = chr(byte)
    if not char.isascii() or char.islower():
        return ord("a")
    return ord("A" if char.isupper() else "0" if char.isdigit() else char)


_BYTE_CLASSES = np.array([_byte_class(byte) for byte in range(256)], np.uint64)


class Features(NamedTuple):
    """A CSR feature matrix with column indices ``slots``, ``values`` and row offsets ``bounds``."""

    slots: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Features":
        """Featurize each text as square roots of relative frequencies, to normalize for length."""
        words = Words.of(texts)
        data, offsets = to_bytes(words.vocabulary)
        first = _BYTE_CLASSES[data[offsets[:-1]]]
        last = _BYTE_CLASSES[data[offsets[1:] - 1]]
        lengths = np.minimum(np.diff(offsets), _MAX_SHAPE_LENGTH).astype(np.uint64)
        shapes = lengths << 24 | first << 8 | last
        is_repeat = words.codes == words.preceding(words.codes, -1)
        prev_last = words.preceding(last.astype(np.int32)[words.codes], 0)
        transitions = (
            is_repeat << 16 | prev_last << 8 | first.astype(np.int32)[words.codes]
        )
        feature_groups = [
            _hash_to_feature_indices(hash_strings(words.vocabulary))[words.codes],
            _hash_to_feature_indices(shapes)[words.codes],
            _hash_to_feature_indices(np.arange(1 << 17, dtype=np.uint64))[transitions],
        ]
        flat_indices = np.stack(feature_groups) | words.owners() << _FEATURE_BITS
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        row_indices = flat_indices >> _FEATURE_BITS
        values = np.sqrt(counts / np.diff(words.bounds)[row_indices]).astype(np.float32)
        col_indices = (flat_indices - (row_indices << _FEATURE_BITS)).astype(np.int32)
        return cls(
            col_indices, values, row_indices.searchsorted(np.arange(len(texts) + 1))
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return sum_segments(weights[self.slots] * self.values, self.bounds)


class GradeModel(NamedTuple):
    """Feature ``weights`` shared by all grades, and ascending ``thresholds`` for grades >= 1."""

    weights: np.ndarray
    thresholds: np.ndarray


def fit_grade_model(
    docs: DataFrame,
    ratings: DataFrame,
    top_grade: int,
    examples_per_grade: int = 4000,
    most_feature_values: int = 1 << 23,
    l2_penalty: float = 0.01,
) -> GradeModel:
    """Fit a model on the documents whose ``grade`` in ``ratings`` is between 0 and ``top_grade``.

    Uses L2-regularized maximum likelihood on a sample of whole texts, reweighted to the true grade
    distribution. The sample is capped at ``examples_per_grade`` documents per grade and
    ``most_feature_values`` non-zero features in total, at 8 bytes each. Null and out-of-range
    grades are skipped. With no training examples, all grades are equally likely for every text.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        indices, values, indptr = Features.of(texts)
        offsets = indptr.astype(np.int32)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, field) for field in (indices, values)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["slots", "values"])

    with scratch_scope(docs.sparkSession):
        examples = sample_labelled_texts(
            docs, ratings, "grade", range(top_grade + 1), examples_per_grade
        )
        # A rare grade's draws span a wider range, so this ordering downsamples all grades evenly.
        sort_key = (F.col("draw") + 2.0**63) * F.col("weight")
        encoded = examples.withColumns(
            {"turn": sort_key, "row": map_texts(featurize, _FEATURES_TYPE)}
        )
        encoded = materialize(encoded.select("turn", "label", "weight", "row.*"))
        sizes = (
            encoded.select("turn", F.size("slots").alias("size"))
            .toArrow()
            .sort_by("turn")
        )
        excess_keys = sizes["turn"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) > most_feature_values
        ]
        train_df = encoded.where(F.col("turn") < float(excess_keys.min(initial=np.inf)))
        sample = train_df.toArrow().sort_by("turn")
    indices, values = (sample[name].combine_chunks() for name in ("slots", "values"))
    indptr = np.append(0, np.cumsum(indices.value_lengths().to_numpy()))
    features = Features(
        indices.flatten().to_numpy(), values.flatten().to_numpy(), indptr
    )
    grades = sample["label"].to_numpy()
    sample_weights = sample["weight"].to_numpy()
    sample_weights = sample_weights * len(sample_weights) / max(sample_weights.sum(), 1)
    return _fit(features, grades, sample_weights, top_grade, l2_penalty)


def grade_documents(docs: DataFrame, model: GradeModel, min_grade: int) -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, P(grade >= ``min_grade``), to ``docs``.

    Both depend only on the full text. A null or blank text has no features and is scored from the
    thresholds alone. All rows, including duplicates, and all other columns are preserved; existing
    columns with those two names are overwritten.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    score = map_texts(
        lambda texts: pa.array(Features.of(texts).times(weights.value)), "double"
    )

    def tail_probability(threshold: float) -> Column:
        return 1 / (1 + F.exp(threshold - F.col("expected_grade")))

    tail_probs = [F.lit(1.0), *map(tail_probability, model.thresholds.tolist())]
    return docs.withColumn("expected_grade", score).withColumns(
        {
            "expected_grade": sum(tail_probs[1:]),
            "tail_probability": tail_probs[min_grade],
        }
    )


def _hash_to_feature_indices(keys: np.ndarray) -> np.ndarray:
    return (mix64(keys) >> (64 - _FEATURE_BITS)).astype(np.int32)


def _fit(
    features: Features,
    grades: np.ndarray,
    sample_weights: np.ndarray,
    top_grade: int,
    l2_penalty: float,
) -> GradeModel:
    """Maximize the likelihood over the weights, the first threshold and the log threshold gaps."""
    # One featureless example of each grade keeps the thresholds finite if a grade is absent.
    grades = np.append(grades, np.arange(top_grade + 1)).astype(int)
    sample_weights = np.append(sample_weights, np.ones(top_grade + 1))
    active_features, indices = np.unique(features.slots, return_inverse=True)
    features = Features(
        indices, features.values, np.pad(features.bounds, (0, top_grade + 1), "edge")
    )

    def unpack_thresholds(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gaps = np.exp(params[1:top_grade])
        return params[0] + np.append(0, np.cumsum(gaps)), np.append(1, gaps)

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        (thresholds, gap_derivatives), coefs = (
            unpack_thresholds(params),
            params[top_grade:],
        )
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = features.times(coefs)
        low = edges[grades] - scores
        high = edges[grades + 1] - scores
        # Split log(sigmoid(high) - sigmoid(low)) into three terms for numerical stability.
        low_term = np.logaddexp(0, low)
        high_term = np.logaddexp(0, -high)
        gap_term = -np.expm1(low - high)
        loss = (
            sample_weights @ (low_term + high_term - np.log(gap_term))
            + l2_penalty * coefs @ coefs / 2
        )
        grad_low = sample_weights * (1 / gap_term - np.exp(-low_term))
        grad_high = sample_weights * (np.exp(-high_term) - 1 / gap_term)

        grad_edges = np.bincount(
            np.append(grades, grades + 1), np.append(grad_low, grad_high)
        )
        grad_thresholds = np.cumsum(grad_edges[-2:0:-1])[::-1] * gap_derivatives
        grad_entries = (
            np.repeat(grad_low + grad_high, np.diff(features.bounds)) * features.values
        )
        grad_coefs = l2_penalty * coefs - np.bincount(
            indices, grad_entries, len(active_features)
        )
        return loss, np.append(grad_thresholds, grad_coefs)

    best_params = _minimize_lbfgs(
        compute_loss_and_gradient, np.zeros(top_grade + len(active_features))
    )
    feature_weights = np.zeros(1 << _FEATURE_BITS)
    feature_weights[active_features] = best_params[top_grade:]
    return GradeModel(feature_weights, unpack_thresholds(best_params)[0])


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple], params: np.ndarray
) -> np.ndarray:
    """Minimize ``objective`` using limited-memory BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(_MAX_ITERATIONS):
        step = -_lbfgs_direction(gradient, history)
        next_loss, next_gradient = objective(params + step)
        while not next_loss <= loss + 1e-4 * gradient @ step:
            step /= 2
            next_loss, next_gradient = objective(params + step)
        if loss - next_loss <= 1e-9 * loss:
            break
        if step @ (next_gradient - gradient) > 0:
            history = [*history, (step, next_gradient - gradient)][
                -_LBFGS_HISTORY_SIZE:
            ]
        params = params + step
        loss = next_loss
        gradient = next_gradient
    return params


def _lbfgs_direction(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
