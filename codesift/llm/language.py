"""Language of every word, and so of a text: a linear-chain conditional random field.

Words are runs of letters. Their first and last letters, their letter triples and membership in a lexicon of
frequent words speak for each language; learned transitions say how seldom a text changes its language. The
forward-backward pass then gives each word's share of every language, so a text in two languages shows both.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from codesift.llm.common import code_points, labelled_sample, map_texts, text_groups

UNDETERMINED = "und"
CHAIN = 64  # words in a chain; longer texts are cut into consecutive chains
SLOT_BITS = 16
AFFIXES = 6  # the first and the last one, two and three letters

_LETTERS = np.fromiter((chr(code).isalpha() for code in range(0x110000)), dtype=bool, count=0x110000)
_BY_PLACE = np.random.default_rng(5).integers(0, 1 << 32, 64, dtype=np.uint32) | np.uint32(1)


@dataclass
class LanguageModel:
    """Weights by language: of hashed letter features, of the words of the lexicon, and of transitions."""

    languages: list[str]
    features: np.ndarray
    lexicon: np.ndarray
    words: np.ndarray
    transitions: np.ndarray


@dataclass
class Words:
    """The words of some texts: their part, hash and affix features; letter triples with each word's first one."""

    part: np.ndarray
    key: np.ndarray
    affixes: np.ndarray
    triples: np.ndarray
    first: np.ndarray


def _slot(value: np.ndarray, family: int) -> np.ndarray:
    """A feature's row in the weights; row 0 is kept for no feature."""
    mixed = (value + np.uint32(family * 0x51ED270B & 0xFFFFFFFF)) * np.uint32(0x9E3779B1)
    return (mixed >> np.uint32(32 - SLOT_BITS)) | np.uint32(1)


def split_words(parts: Sequence[str]) -> Words:
    codes, ends = code_points(parts)
    letter = np.zeros(len(codes) + 2, dtype=bool)
    letter[1:-1] = _LETTERS[codes]
    cut = np.zeros(len(codes) + 1, dtype=bool)
    cut[ends] = True
    begins = np.flatnonzero(letter[1:-1] & ~(letter[:-2] & ~cut[:-1]))
    stops = np.flatnonzero(letter[1:-1] & ~(letter[2:] & ~cut[1:])) + 1
    lengths = stops - begins
    # Only letters stay, each word followed by one zero.
    first = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]]) if len(begins) else begins
    total = int(lengths.sum()) + len(lengths)
    packed = np.zeros(total + 2, dtype=np.uint32)
    packed[np.arange(int(lengths.sum())) + np.repeat(np.arange(len(begins)), lengths)] = codes[letter[1:-1]]
    last = first + lengths - 1
    a, b, c = packed[:-2], packed[1:-1], packed[2:]
    pair = a * np.uint32(0x01000193) + b
    triple = pair * np.uint32(0x01000193) + c
    triples = _slot(triple, 0)
    triples[last] = 0
    triples[last + 1] = 0
    second_last, third_last = np.maximum(last - 1, first), np.maximum(last - 2, first)
    affixes = np.stack(
        [
            _slot(a[first], 1),
            _slot(pair[first], 2),
            _slot(triple[first], 3),
            _slot(packed[last], 4),
            _slot(pair[second_last], 5),
            _slot(triple[third_last], 6),
        ]
    ) if len(begins) else np.zeros((AFFIXES, 0), np.uint32)
    place = np.arange(total) - np.repeat(first, lengths + 1)
    spread = packed[:total] * _BY_PLACE[place & 63]
    key = np.add.reduceat(spread, first) if len(begins) else np.zeros(0, np.uint32)
    return Words(np.searchsorted(ends, begins, side="right"), key, affixes, triples[:total], first)


def _potentials(model: LanguageModel, words: Words) -> np.ndarray:
    """How strongly each word speaks for each language."""
    if not len(words.key):
        return np.zeros((0, len(model.languages)), np.float32)
    out = np.add.reduceat(model.features[words.triples], words.first, axis=0)
    for slots in words.affixes:
        out += model.features[slots]
    return out + model.words[_lexicon_rows(model.lexicon, words.key)]


def _lexicon_rows(lexicon: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The row of each word in the lexicon's weights; the last row stands for words that it lacks."""
    if not len(lexicon):
        return np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(lexicon, keys), len(lexicon) - 1)
    return np.where(lexicon[at] == keys, at, len(lexicon))


def _shares(potentials: np.ndarray, transitions: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains side by side (chain, word, language); ``real`` tells words from padding.

    Returns each word's share of every language and the expected number of each transition.
    """
    local = np.exp(potentials - potentials.max(axis=2, keepdims=True))
    step = np.exp(transitions)
    forward, backward = np.empty_like(local), np.ones_like(local)
    state = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    forward[:, 0] = state
    for i in range(1, local.shape[1]):
        state = (state @ step) * local[:, i]
        state /= state.sum(axis=1, keepdims=True)
        forward[:, i] = state
    expected = np.zeros_like(step)
    for i in range(local.shape[1] - 2, -1, -1):
        onward = backward[:, i + 1] * local[:, i + 1]
        onward /= onward.sum(axis=1, keepdims=True)
        onward[~real[:, i + 1]] = 0
        joint = (forward[:, i] * (onward @ step.T)).sum(axis=1, keepdims=True)
        expected += (forward[:, i] / np.maximum(joint, 1e-30)).T @ onward * step
        backward[:, i] = np.where(real[:, i + 1, None], onward @ step.T, 1.0)
    shares = forward * backward
    return shares / shares.sum(axis=2, keepdims=True), expected


def _chains(part: np.ndarray, n_parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Each word's place when every part begins a new chain, and which places hold words."""
    counts = np.bincount(part, minlength=n_parts)
    chains = -(-counts // CHAIN)
    skipped = np.cumsum(chains * CHAIN - counts) - (chains * CHAIN - counts)
    place = np.arange(len(part)) + skipped[part]
    real = np.zeros(int(chains.sum()) * CHAIN, dtype=bool)
    real[place] = True
    return place, real.reshape(-1, CHAIN)


def word_shares(model: LanguageModel, words: Words, n_parts: int) -> np.ndarray:
    """Each word's share of every language."""
    place, real = _chains(words.part, n_parts)
    laid = np.zeros((real.size, len(model.languages)), np.float32)
    laid[place] = _potentials(model, words)
    shares, _ = _shares(laid.reshape(*real.shape, -1), model.transitions, real)
    return shares.reshape(real.size, -1)[place]


def text_shares(model: LanguageModel, texts: Sequence[str]) -> np.ndarray:
    """The mean share of every language over the words of each text; zeros where there are no words."""
    sums, n_words = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
    for rows, parts in text_groups(texts) if model.languages else ():
        words = split_words(parts)
        if len(words.key):
            shares = word_shares(model, words, len(parts))
            row = rows[words.part]
            n_words += np.bincount(row, minlength=len(texts))
            for k in range(shares.shape[1]):
                sums[:, k] += np.bincount(row, weights=shares[:, k], minlength=len(texts))
    return sums / np.maximum(n_words, 1)[:, None]


def known_shares(model: LanguageModel, texts: Sequence[str]) -> np.ndarray:
    """How many of the first and last letters of each text's words the model has learned from, as a share.

    Unlike the shares of the languages it is low for a text in none of them. It is 0 where there are no words, and 1
    if the model has learned no letters, as with a single language.
    """
    learned = (model.features != 0).any(axis=1)
    if not learned.any():
        return np.ones(len(texts))
    sums, n_words = np.zeros(len(texts)), np.zeros(len(texts))
    for rows, parts in text_groups(texts):
        words = split_words(parts)
        row = rows[words.part]
        n_words += np.bincount(row, minlength=len(texts))
        sums += np.bincount(row, weights=learned[words.affixes].mean(axis=0), minlength=len(texts))
    return sums / np.maximum(n_words, 1)


def _switching_text(texts: Sequence[str], labels: Sequence[str], n_words: int) -> tuple[list[str], list[str]]:
    """Stretches of 5 to 60 words from the texts in random order, so that chains change their language."""
    rng = np.random.default_rng(11)
    tokens = [text.split() for text in texts]
    usable = [i for i, words in enumerate(tokens) if words]
    stretches, spoken, held = [], [], 0
    by_label = {label: [i for i in usable if labels[i] == label] for label in set(labels)}
    by_label = {label: rows for label, rows in sorted(by_label.items()) if rows}
    while by_label and held < n_words:
        label = list(by_label)[rng.integers(len(by_label))]
        words = tokens[by_label[label][rng.integers(len(by_label[label]))]]
        length = int(rng.integers(5, 60))
        start = int(rng.integers(max(len(words) - length, 0) + 1))
        stretches.append(" ".join(words[start : start + length]) + " ")
        spoken.append(label)
        held += min(length, len(words))
    return stretches, spoken


def fit(
    texts: Sequence[str], labels: Sequence[str], n_words: int = 60_000, lexicon_size: int = 4000, steps: int = 40
) -> LanguageModel:
    """Train by gradient ascent on the likelihood of the words' languages in ``n_words`` words of the texts."""
    languages = sorted(set(labels))
    stretches, spoken = _switching_text(texts, labels, n_words)
    words = split_words(stretches)
    keys, counts = np.unique(words.key, return_counts=True)
    lexicon = np.sort(keys[np.argsort(-counts, kind="stable")[:lexicon_size]])
    n = len(languages)
    model = LanguageModel(
        languages,
        np.zeros((1 << SLOT_BITS, n), np.float32),
        lexicon,
        np.zeros((len(lexicon) + 1, n), np.float32),
        np.zeros((n, n), np.float32),
    )
    if not len(words.key) or n < 2:
        return model
    truth = np.array([languages.index(label) for label in spoken])[words.part]
    usable = len(truth) // CHAIN * CHAIN or len(truth)
    chain = min(CHAIN, usable)
    real = np.ones((usable // chain, chain), dtype=bool)
    seen = truth[:usable].reshape(real.shape)
    observed = np.zeros((n, n))
    np.add.at(observed, (seen[:, :-1].ravel(), seen[:, 1:].ravel()), 1)
    row_of_triple = np.repeat(np.arange(len(words.first)), np.diff(np.append(words.first, len(words.triples))))
    slots = np.concatenate([words.triples, *words.affixes])
    rows = np.concatenate([row_of_triple, *[np.arange(len(truth))] * AFFIXES])
    known = _lexicon_rows(lexicon, words.key)
    values = [model.features, model.words, model.transitions]
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        shares, expected = _shares(_potentials(model, words)[:usable].reshape(*real.shape, n), model.transitions, real)
        missing = np.zeros((len(truth), n))
        missing[:usable] = -shares.reshape(usable, n)
        missing[np.arange(usable), truth[:usable]] += 1
        features = np.stack([np.bincount(slots, missing[rows, k], 1 << SLOT_BITS) for k in range(n)], axis=1)
        lexical = np.stack([np.bincount(known, missing[:, k], len(lexicon) + 1) for k in range(n)], axis=1)
        features[0] = lexical[-1] = 0
        for v, g, m, s in zip(values, (features, lexical, observed - expected), mean, square, strict=True):
            g = g / usable - 1e-6 * v
            m += 0.1 * (g - m)
            s += 0.02 * (g * g - s)
            v += 0.1 * m / (1 - 0.9**step) / (np.sqrt(s / (1 - 0.98**step)) + 1e-7)
    return model


def train_language(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
    rows_per_label: int = 300,
    chars: int = 2_000,
) -> LanguageModel:
    """Train on ``chars`` characters of at most ``rows_per_label`` documents of each non-null language."""
    return fit(*labelled_sample(docs, docs, id_col, text_col, label_col, rows_per_label, chars))


def identify_language(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", with_known: bool = False
) -> DataFrame:
    """The main language of every whole text and the share of each language in its words.

    Returns ``id_col``, ``lang_pred``, ``score`` (the main language's share, 0 to 1) and ``lang_shares``. Texts
    that are null or hold no letter get ``und``, 0 and zeros, as does everything if there was nothing to learn.
    Ties go to the language that comes first in the alphabet. ``with_known`` adds ``known``, see ``known_shares``.
    """
    names = np.array([*model.languages, UNDETERMINED], dtype=object)

    def predict(texts: list[str]) -> list[pa.Array]:
        shares = text_shares(model, texts)
        score = shares.max(axis=1, initial=0.0)
        best = np.where(score > 0, shares.argmax(axis=1) if shares.shape[1] else 0, len(names) - 1)
        keys = pa.array(model.languages * len(texts), pa.string())
        offsets = pa.array(np.arange(len(texts) + 1) * len(model.languages), pa.int32())
        by_language = pa.MapArray.from_arrays(offsets, keys, pa.array(shares.ravel(), pa.float64()))
        known = [pa.array(known_shares(model, texts))] if with_known else []
        return [pa.array(names[best], pa.string()), pa.array(np.minimum(score, 1.0)), by_language, *known]

    columns = "lang_pred string, score double, lang_shares map<string,double>" + ", known double" * with_known
    return map_texts(docs, id_col, text_col, columns, predict)
