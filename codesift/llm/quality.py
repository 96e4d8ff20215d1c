"""Text quality: a convolutional network over bytes.

Learned filters slide over the bytes of a text. Their strongest answers are taken over chunks that overlap by
half and together cover the whole text; the mean over the chunks gives one probability for the document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from codesift.llm.common import labelled_sample, map_texts, text_groups

WIDTH = 6  # bytes under a filter
STRIDE = 2  # bytes from one filter position to the next
HALF = 192  # bytes in half a chunk
EMBEDDED = 8  # numbers that stand for a byte


@dataclass
class ByteNetwork:
    """``embed``: bytes to numbers; ``filters`` and ``offset``: the convolution; ``weight`` and ``bias``: the answer."""

    embed: np.ndarray
    filters: np.ndarray
    offset: np.ndarray
    weight: np.ndarray
    bias: np.ndarray


def _halves(parts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all parts, each padded with zeros to whole half chunks, and the number of halves of each."""
    raw = [part.encode() for part in parts]
    counts = np.array([-(-(len(data) + WIDTH) // HALF) for data in raw])
    padded = b"".join(data.ljust(n * HALF, b"\0") for data, n in zip(raw, counts, strict=True))
    return np.frombuffer(padded + bytes(WIDTH), np.uint8), counts


def _windows(embedded: np.ndarray, phase: int) -> np.ndarray:
    """The filter windows that start at ``phase`` and then every ``WIDTH`` bytes, without copying."""
    length = (len(embedded) - WIDTH) // WIDTH * WIDTH
    return embedded[phase : phase + length].reshape(-1, WIDTH * embedded.shape[1])


def _answers(net: ByteNetwork, data: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """The strongest answer of each filter in each half chunk and, if asked for, the byte where it arose."""
    embedded = net.embed[data]
    best, where = None, None
    for phase in range(0, WIDTH, STRIDE):
        answers = (_windows(embedded, phase) @ net.filters).reshape(-1, HALF // WIDTH, net.filters.shape[1])
        if places:
            at = answers.argmax(axis=1)
            top = np.take_along_axis(answers, at[:, None], axis=1)[:, 0]
            at = at * WIDTH + phase + np.arange(len(at))[:, None] * HALF
            where = at if best is None else np.where(top > best, at, where)
        else:
            top = answers.max(axis=1)
        best = top if best is None else np.maximum(best, top)
    return best, where


def _chunks(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and second half of each chunk, and its part. The chunk of a text with one half holds it twice."""
    ends = np.cumsum(counts)
    first = np.arange(ends[-1])
    part = np.repeat(np.arange(len(counts)), counts)
    second = np.minimum(first + 1, ends[part] - 1)
    kept = (second > first) | (counts[part] == 1)
    return first[kept], second[kept], part[kept]


def score(net: ByteNetwork, texts: Sequence[str]) -> np.ndarray:
    """The probability that each text is of good quality."""
    sums, n_chunks = np.zeros(len(texts)), np.zeros(len(texts))
    for rows, parts in text_groups(texts, overlap=HALF):
        data, counts = _halves(parts)
        best, _ = _answers(net, data)
        first, second, part = _chunks(counts)
        pooled = np.maximum(np.maximum(best[first], best[second]) + net.offset, 0)
        np.add.at(sums, rows, np.bincount(part, weights=pooled @ net.weight, minlength=len(parts)))
        np.add.at(n_chunks, rows, np.bincount(part, minlength=len(parts)))
    return 1 / (1 + np.exp(-np.clip(sums / n_chunks + net.bias[0], -30, 30)))


def _gradients(net: ByteNetwork, parts: Sequence[str], target: np.ndarray) -> list[np.ndarray]:
    data, counts = _halves(parts)
    best, where = _answers(net, data, places=True)
    first, second, part = _chunks(counts)
    later = best[second] > best[first]
    pooled = np.where(later, best[second], best[first]) + net.offset
    place = np.where(later, where[second], where[first])
    share = 1 / np.bincount(part, minlength=len(parts))
    margin = np.bincount(part, weights=np.maximum(pooled, 0) @ net.weight, minlength=len(parts)) * share
    error = (1 / (1 + np.exp(-np.clip(margin + net.bias[0], -30, 30))) - target) / len(parts)
    by_chunk = (error * share)[part].astype(np.float32)
    back = by_chunk[:, None] * net.weight * (pooled > 0)
    filters, embed = np.empty_like(net.filters), np.zeros_like(net.embed)
    for f in range(len(net.offset)):
        under = data[place[:, f, None] + np.arange(WIDTH)]
        filters[:, f] = back[:, f] @ net.embed[under].reshape(len(under), -1)
        per_byte = [np.bincount(under[:, w], weights=back[:, f], minlength=256) for w in range(WIDTH)]
        embed += np.stack(per_byte, axis=1).astype(np.float32) @ net.filters[:, f].reshape(WIDTH, -1)
    weight = by_chunk @ np.maximum(pooled, 0)
    return [embed, filters, back.sum(axis=0), weight, np.array([error.sum()], np.float32)]


def fit(
    texts: Sequence[str], labels: Sequence[int], n_filters: int = 24, epochs: int = 10, batch: int = 32, rate: float = 0.01
) -> ByteNetwork:
    """Train on texts labelled 1 (good) or 0, by Adam with a falling step. No texts give an even score.

    Fewer than 2,000 texts are gone through more often than ``epochs`` times.
    """
    epochs = max(epochs, 2000 * epochs // max(len(texts), 100))
    rng = np.random.default_rng(7)
    net = ByteNetwork(
        rng.normal(0, 0.5, (256, EMBEDDED)).astype(np.float32),
        rng.normal(0, (WIDTH * EMBEDDED) ** -0.5, (WIDTH * EMBEDDED, n_filters)).astype(np.float32),
        np.zeros(n_filters, np.float32),
        rng.normal(0, 0.1, n_filters).astype(np.float32),
        np.zeros(1, np.float32),
    )
    values = [net.embed, net.filters, net.offset, net.weight, net.bias]
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    if not len(texts):
        net.weight[:] = 0
    target = np.array(labels, dtype=np.float32)
    steps = epochs * -(-len(texts) // batch)
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(texts), batch):
            chosen = order[at : at + batch]
            step += 1
            # Every third text is cut short, so that the network also learns what a few words can show.
            lengths = np.where(rng.random(len(chosen)) < 1 / 3, rng.integers(20, 400, len(chosen)), 1 << 30)
            parts = [texts[i][:length] for i, length in zip(chosen, lengths, strict=True)]
            for v, g, m, s in zip(values, _gradients(net, parts, target[chosen]), mean, square, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                size = rate * (1 - step / (steps + 1)) / (1 - 0.9**step)
                v -= size * m / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return net


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    rows_per_label: int = 1000,
    chars: int = 2_000,
) -> ByteNetwork:
    """Train on at most ``rows_per_label`` labelled documents of each label, ``chars`` characters of each.

    ``labels`` holds the id and the label of some documents.
    """
    return fit(*labelled_sample(docs, labels, id_col, text_col, label_col, rows_per_label, chars))


def score_quality(docs: DataFrame, net: ByteNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score``, from 0 to 1, of every whole text.

    Null and empty texts are scored as one chunk of padding; repeated rows are scored alike.
    """
    return map_texts(docs, id_col, text_col, "score double", lambda texts: [pa.array(score(net, texts), pa.float64())])
