"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

An n-gram of a text counts once, however often it occurs. Its value is the log of how much more often
labelled toxic texts hold it than others do; a logistic regression on those values gives the probability.
N-grams that say little (a ratio near 1) are left out, so almost every position of a text costs one lookup.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from codesift.llm.common import GROUP_CHARS, code_points, distinct, labelled_sample, map_texts, text_groups

ORDERS = (3, 4, 5)
SLOT_BITS = 21


@dataclass(frozen=True)
class NgramClassifier:
    """Weights by n-gram hash; ``slots`` marks the hashes' leading bits, a quick test before the exact lookup."""

    keys: np.ndarray
    weights: np.ndarray
    slots: np.ndarray
    bias: float


def _hashes(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each order, the 32-bit hash of the n-gram that starts at each position."""
    rolled = codes + np.uint32(1)
    for order in range(2, max(ORDERS) + 1):
        if len(codes) < order:
            return
        rolled = rolled[: len(codes) - order + 1] * np.uint32(0x01000193) + codes[order - 1 :]
        if order in ORDERS:
            yield order, (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x9E3779B1)


def _distinct_ngrams(
    texts: Sequence[str], slots: np.ndarray, chars: int = GROUP_CHARS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and hashes of the distinct n-grams of each text whose slot is marked, a group of texts at a time."""
    for rows, parts in text_groups(texts, overlap=max(ORDERS) - 1, chars=chars):
        codes, ends = code_points(parts)
        found = []
        for order, hashes in _hashes(codes):
            at = np.flatnonzero(slots[hashes >> np.uint32(32 - SLOT_BITS)])
            part = np.searchsorted(ends, at, side="right")
            inside = at + order <= ends[part]
            found.append((rows[part[inside]].astype(np.uint64) << np.uint64(32)) | hashes[at[inside]])
        pairs = distinct(np.concatenate(found)) if found else np.empty(0, np.uint64)
        yield (pairs >> np.uint64(32)).astype(np.int64), pairs.astype(np.uint32)


def fit(
    texts: Sequence[str], labels: Sequence[int], min_texts: int = 4, min_log_ratio: float = 1.5, steps: int = 150
) -> NgramClassifier:
    """Train on texts labelled 1 (toxic) or 0. With one class only, every score is near that class."""
    toxic = np.array(labels, dtype=np.float64) > 0.5
    n_toxic, n_clean = int(toxic.sum()), int((~toxic).sum())
    everything = np.ones(1 << SLOT_BITS, dtype=bool)
    counts = np.zeros((2, 1 << SLOT_BITS), dtype=np.int32)
    for rows, hashes in _distinct_ngrams(texts, everything, 4 * GROUP_CHARS):
        for label in (0, 1):
            held = hashes[toxic[rows] == bool(label)] >> np.uint32(32 - SLOT_BITS)
            counts[label] += np.bincount(held, minlength=1 << SLOT_BITS).astype(np.int32)

    def log_ratio(of_toxic: np.ndarray, of_clean: np.ndarray) -> np.ndarray:
        return np.log((of_toxic + 1) / (n_toxic + 2)) - np.log((of_clean + 1) / (n_clean + 2))

    telling = (counts.sum(axis=0) >= min_texts) & (np.abs(log_ratio(counts[1], counts[0])) >= min_log_ratio)
    pairs = [(rows, hashes) for rows, hashes in _distinct_ngrams(texts, telling)]
    rows = np.concatenate([rows for rows, _ in pairs]) if pairs else np.empty(0, np.int64)
    hashes = np.concatenate([hashes for _, hashes in pairs]) if pairs else np.empty(0, np.uint32)
    paired = distinct((rows.astype(np.uint64) << np.uint64(32)) | hashes)  # a cut text may give a pair twice
    rows, hashes = (paired >> np.uint64(32)).astype(np.int64), paired.astype(np.uint32)
    keys, feature = np.unique(hashes, return_inverse=True)
    of_toxic = np.bincount(feature[toxic[rows]], minlength=len(keys))
    of_clean = np.bincount(feature[~toxic[rows]], minlength=len(keys))
    ratio = log_ratio(of_toxic, of_clean)
    ratio[of_toxic + of_clean < min_texts] = 0.0
    weights, bias = _regress(rows, feature, ratio, toxic.astype(np.float64), steps)
    kept = weights != 0
    slots = np.zeros(1 << SLOT_BITS, dtype=bool)
    slots[keys[kept] >> np.uint32(32 - SLOT_BITS)] = True
    return NgramClassifier(keys[kept], weights[kept], slots, bias)


def _regress(
    rows: np.ndarray, feature: np.ndarray, ratio: np.ndarray, target: np.ndarray, steps: int
) -> tuple[np.ndarray, float]:
    """Logistic regression on the scaled features, by gradient descent with momentum."""
    n = max(len(target), 1)
    value = ratio[feature]
    weight, speed = np.zeros(len(ratio)), np.zeros(len(ratio))
    bias, bias_speed = 0.0, 0.0
    # The step follows the longest row, which bounds the curvature.
    longest = np.bincount(rows, weights=value**2, minlength=n).max(initial=1.0)
    mean_length = np.bincount(rows, weights=value**2, minlength=n).mean() if len(rows) else 1.0
    rate = 4.0 / (1.0 + min(longest, 4 * mean_length))
    for _ in range(steps):
        margin = bias + np.bincount(rows, weights=value * weight[feature], minlength=len(target))
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - target
        gradient = np.bincount(feature, weights=value * error[rows], minlength=len(ratio)) / n + 1e-5 * weight
        speed = 0.9 * speed - rate * gradient
        bias_speed = 0.9 * bias_speed - 0.5 * error.sum() / n
        weight, bias = weight + speed, bias + bias_speed
    return weight * ratio, float(bias)


def score(model: NgramClassifier, texts: Sequence[str]) -> np.ndarray:
    """The probability that each text is toxic. A text without any known n-gram gets the base rate."""
    pairs = [
        (rows.astype(np.uint64) << np.uint64(32)) | hashes for rows, hashes in _distinct_ngrams(texts, model.slots)
    ]
    paired = distinct(np.concatenate(pairs)) if pairs else np.empty(0, np.uint64)
    hashes = paired.astype(np.uint32)
    margin = np.full(len(texts), model.bias)
    if len(model.keys):
        at = np.minimum(np.searchsorted(model.keys, hashes), len(model.keys) - 1)
        known = model.keys[at] == hashes
        rows = (paired[known] >> np.uint64(32)).astype(np.int64)
        margin += np.bincount(rows, weights=model.weights[at[known]], minlength=len(texts))
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    rows_per_label: int = 1000,
    chars: int = 20_000,
) -> NgramClassifier:
    """Train on at most ``rows_per_label`` labelled documents of each label.

    ``labels`` holds the id and the label of some documents. Longer texts than ``chars`` give an excerpt.
    """
    return fit(*labelled_sample(docs, labels, id_col, text_col, label_col, rows_per_label, chars))


def score_toxicity(
    docs: DataFrame, model: NgramClassifier, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col`` and ``score``, from 0 to 1, of every whole text.

    Null and empty texts get the base rate of the training sample; repeated rows are scored alike.
    """
    return map_texts(docs, id_col, text_col, "score double", lambda texts: [pa.array(score(model, texts), pa.float64())])
