"""A text classifier that runs the recurrent network over overlapping windows of words.

Each word is represented by its embedding concatenated with the sum of its character n-gram embeddings, which cover
unseen inflections and compounds. The embeddings and network are randomly initialized and trained jointly by
backpropagation. Labels apply to whole texts, so the loss pools each text's windows and distributes the gradient by
softmax weight. A text's score is that of its top-scoring window, adjusted by supporting evidence from its other
windows, because some words are harmless once but abusive when repeated.
"""

from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa

from artloom.llm.arrays import (
    GOLDEN,
    count_unique,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    spans,
)
from artloom.llm.recurrent import (
    Adam,
    Weights,
    backward,
    forward,
    init_weights,
    sigmoid,
)
from artloom.llm.texts import ALPHANUMERIC, BYTE_MASKS, Words, sliding_uint64_view

WINDOW, STRIDE = 32, 24
GRAM_BYTES = 5
EMBEDDING, HIDDEN = 4, 12
WINDOW_BATCH_SIZE = 1024
EMBEDDING_BATCH_SIZE = 8 * WINDOW_BATCH_SIZE
ROUNDING_TOLERANCE = 1e-5

MIN_DOC_FREQUENCY = 2
STEPS = 160
TEXTS_PER_CLASS = 16
WINDOWS_PER_TEXT = 24
NETWORK_RATE = 0.02
EMBEDDING_RATE = 0.12
LONGEST_RISE = 1.5
LONGEST_FALL = 3.0
# Each embedding component is the sigmoid of a trained logit. These are the logit's initial mean, minimum and maximum.
SILENT, QUIETEST, LOUDEST = -6.0, -9.0, 3.0
# Embedding regularization: a penalty for each use in a negative example, and a constant penalty per key.
USE_PENALTY, KEY_PENALTY = 2.0, 1.2
# Keep the embeddings learning from correctly classified texts, and from windows other than the top-scoring one.
LEAST_ERROR, BLAME_POWER = 0.4, 0.1
LABEL_NOISE, UNEXPLAINED_TEXTS = 0.2, 0.01
POOLING_STEPS = 300
POOLING_RATE = 0.1
POOLING_PENALTY = 0.1


@dataclass(frozen=True)
class Windows:
    """Sliding windows that cover all the words of each text. Every text has at least one window."""

    words: Words
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Windows":
        words = Words.of(texts, ALPHANUMERIC)
        counts = 1 + -(-np.maximum(words.counts - WINDOW, 0) // STRIDE)
        starts = np.repeat(words.offsets[:-1], counts) + spans(0, counts) * STRIDE
        return cls(
            words,
            starts,
            np.repeat(words.offsets[1:], counts),
            lengths_to_offsets(counts),
        )

    def highest(self, values: np.ndarray) -> np.ndarray:
        """Return the index of each text's top-scoring window. Ties within rounding tolerance go to the first."""
        max_values = np.repeat(
            np.maximum.reduceat(values, self.offsets[:-1]), np.diff(self.offsets)
        )
        tied = np.flatnonzero(values >= max_values - ROUNDING_TOLERANCE)
        return tied[np.searchsorted(tied, self.offsets[:-1])]

    def support(self, logits: np.ndarray, top_windows: np.ndarray) -> np.ndarray:
        """Return each text's pooling features: an intercept, and the log-scaled count and share of positive windows.

        Windows are weighted by confidence, and those that overlap the top-scoring window are excluded.
        """
        counts = np.diff(self.offsets)
        is_disjoint = (
            abs(self.starts - np.repeat(self.starts[top_windows], counts)) >= WINDOW
        )
        positive_counts = np.bincount(
            lengths_to_row_indices(counts),
            is_disjoint * np.maximum(2 * sigmoid(logits) - 1, 0),
            len(counts),
        )
        return np.column_stack(
            [
                np.ones(len(counts)),
                np.log1p(positive_counts),
                np.log1p(20 * positive_counts / counts),
            ]
        )

    def drawn(
        self, text_indices: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample windows for one training step and return their indices and the count per text.

        A long text contributes a random run of consecutive windows, wrapping around at the end.
        """
        total_counts = np.diff(self.offsets)[text_indices]
        counts = np.minimum(total_counts, WINDOWS_PER_TEXT)
        positions = spans(rng.integers(total_counts), counts) % np.repeat(
            total_counts, counts
        )
        return np.repeat(self.offsets[text_indices], counts) + positions, counts

    def portions(self) -> list[np.ndarray]:
        return np.array_split(
            np.arange(len(self.starts)), 1 + len(self.starts) // EMBEDDING_BATCH_SIZE
        )


@dataclass(frozen=True)
class Embeddings:
    """An embedding table with one column of ``vectors`` per key. Out-of-vocabulary keys contribute nothing."""

    keys: pd.Index
    vectors: np.ndarray


@dataclass(frozen=True)
class _Inputs:
    """A batch of windows as a (step, window) matrix of word ids, plus each word's columns in both embedding tables."""

    present: np.ndarray
    numbers: np.ndarray
    distinct: int
    features: list[tuple[np.ndarray, np.ndarray]]

    def rotated(self, rng: np.random.Generator) -> "_Inputs":
        """Rotate each window by a random offset so that the model cannot overfit to word positions."""
        lengths = np.maximum(self.present.sum(axis=0), 1)
        steps = np.arange(WINDOW)[:, None]
        order = np.where(self.present, (steps + rng.integers(lengths)) % lengths, steps)
        return replace(self, numbers=np.take_along_axis(self.numbers, order, axis=0))


@dataclass(frozen=True)
class WindowClassifier:
    tables: tuple[Embeddings, Embeddings]
    weights: Weights
    pooling: np.ndarray = field(default_factory=lambda: np.zeros(3))

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, seed: int = 0
    ) -> "WindowClassifier":
        """Train on boolean ``labels``. Unless both classes are present, the model predicts negative for every text."""
        rng = np.random.default_rng(seed)
        windows = Windows.of(texts)
        vocabularies = _build_vocabularies(windows.words)
        embedding_logits = [
            rng.normal(SILENT, 0.1, (EMBEDDING, len(vocab))).astype(np.float32)
            for vocab in vocabularies
        ]
        tables = tuple(map(Embeddings, vocabularies, map(sigmoid, embedding_logits)))
        model = cls(tables, init_weights(2 * EMBEDDING, HIDDEN, rng))
        if labels.all() or not labels.any():
            model.weights["output"][:], model.weights["offset"][:] = 0, -10
            return model

        optimizer = Adam(model.weights, NETWORK_RATE)
        dedup_mask = _minhash_dedup_mask(windows.words, labels)
        class_indices = np.flatnonzero(labels & dedup_mask), np.flatnonzero(
            ~labels & dedup_mask
        )
        key_penalty = KEY_PENALTY * (
            1 + USE_PENALTY * min(len(class_indices[0]) / len(class_indices[1]), 1)
        )
        for progress in np.arange(STEPS) / STEPS:
            # Warm up the learning rate so that the network does not amplify noise while the embeddings are near zero.
            optimizer.rate = (
                NETWORK_RATE * min(2 * progress, 1) ** 2 * min(5 * (1 - progress), 1)
            )
            texts = np.concatenate(
                [rng.choice(indices, TEXTS_PER_CLASS) for indices in class_indices]
            )
            window_indices, counts = windows.drawn(texts, rng)
            gradients = model._learn(
                model._inputs(windows, window_indices).rotated(rng), counts, optimizer
            )
            # Updating the log-odds (exponentiated gradient; Kivinen and Warmuth, 1997) finds the few relevant keys
            # from few labels, whereas additive updates would spread a text's label over all of its words.
            for table, logits, gradient in zip(tables, embedding_logits, gradients):
                step = (
                    EMBEDDING_RATE
                    * (1 - progress) ** 2
                    * (
                        gradient * (len(class_indices[0]) / TEXTS_PER_CLASS)
                        + key_penalty
                    )
                )
                logits -= (1 - table.vectors) * step.clip(-LONGEST_RISE, LONGEST_FALL)
                table.vectors[:] = sigmoid(logits.clip(QUIETEST, LOUDEST, out=logits))
        model._learn_pooling(windows, labels)
        return model

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's positive-class probability and the word offset of its top-scoring window."""
        windows = Windows.of(texts)
        logits = self._logits(windows)
        top_windows = windows.highest(logits)
        pooled = (
            logits[top_windows] + windows.support(logits, top_windows) @ self.pooling
        )
        return sigmoid(pooled), windows.starts[top_windows] - windows.words.offsets[:-1]

    def _logits(self, windows: Windows) -> np.ndarray:
        logits = []
        for window_indices in windows.portions():
            inputs = self._inputs(windows, window_indices)
            vectors = self._word_vectors(inputs)
            for start in range(0, len(window_indices), WINDOW_BATCH_SIZE):
                batch_slice = np.s_[:, start : start + WINDOW_BATCH_SIZE]
                embedded = vectors.take(inputs.numbers[batch_slice], axis=1).swapaxes(
                    0, 1
                )
                logits.append(
                    forward(self.weights, embedded, inputs.present[batch_slice]).logits
                )
        return np.concatenate(logits)

    def _learn(
        self, inputs: _Inputs, counts: np.ndarray, optimizer: Adam
    ) -> list[np.ndarray]:
        """Run one network training step on texts with ``counts`` windows each. The first half of them are positive.

        Return the gradients of both embedding tables, scaled so that a word in a fully misclassified text has a weight
        of at most 1, regardless of the text's length or how often the word occurs in it.
        """
        embedded = (
            self._word_vectors(inputs).take(inputs.numbers, axis=1).swapaxes(0, 1)
        )
        outputs = forward(self.weights, embedded, inputs.present, remember=True)
        text_ids = lengths_to_row_indices(counts)
        max_logits = np.maximum.reduceat(
            outputs.logits, lengths_to_offsets(counts)[:-1]
        )
        labels = np.arange(len(counts)) < len(counts) // 2
        exp_logits = np.exp(outputs.logits - max_logits[text_ids])
        pooled = max_logits + np.log(np.bincount(text_ids, exp_logits) / counts)
        d_pooled = _loss_gradients(pooled, labels, LABEL_NOISE) / (
            np.bincount(text_ids, exp_logits) * len(counts)
        )
        gradients, d_embedded = backward(
            self.weights, outputs, np.float32(d_pooled[text_ids] * exp_logits)
        )
        optimizer.step(gradients)

        errors = (
            np.maximum(abs(labels - sigmoid(pooled)), LEAST_ERROR)[text_ids]
            * exp_logits**BLAME_POWER
        )
        d_embedded *= np.float32(errors) / (abs(d_embedded).max(axis=0) + 1e-30)
        d_embedded += np.float32(USE_PENALTY * ~labels[text_ids])
        word_ids, (text_word_ids, _) = inputs.numbers.ravel(), pd.factorize(
            (text_ids << 32 | inputs.numbers).ravel()
        )
        d_embedded /= np.bincount(text_word_ids)[text_word_ids].reshape(WINDOW, 1, -1)
        d_words = np.array(
            [
                np.bincount(word_ids, row.ravel(), inputs.distinct + 1)
                for row in d_embedded.swapaxes(0, 1)
            ]
        )
        return [
            np.float32(
                [
                    np.bincount(columns, d_row[words], len(table.keys))
                    for d_row in d_table
                ]
            )
            for table, (words, columns), d_table in zip(
                self.tables, inputs.features, np.split(d_words, 2)
            )
        ]

    def _learn_pooling(self, windows: Windows, labels: np.ndarray) -> None:
        """Fit the pooling weights by logistic regression, constrained so extra positive windows never lower a score.

        Regularization keeps the weights near zero unless the labels indicate otherwise, so by default the top-scoring
        window alone determines the score.
        """
        logits = self._logits(windows)
        top_windows = windows.highest(logits)
        features = windows.support(logits, top_windows)
        optimizer = Adam({"pooling": self.pooling}, POOLING_RATE)
        for _ in range(POOLING_STEPS):
            errors = _loss_gradients(
                logits[top_windows] + features @ self.pooling, labels, UNEXPLAINED_TEXTS
            )
            optimizer.step(
                {"pooling": errors @ features + POOLING_PENALTY * self.pooling}
            )
            self.pooling[1:] = self.pooling[1:].clip(min=0)

    def _inputs(self, windows: Windows, window_indices: np.ndarray) -> _Inputs:
        positions = windows.starts[window_indices] + np.arange(WINDOW)[:, None]
        mask = positions < windows.ends[window_indices]
        word_ids, features = _extract_features(windows.words, positions[mask])
        num_distinct = len(features[0][0])
        padded_ids = np.full(positions.shape, num_distinct)
        padded_ids[mask] = word_ids
        in_vocab_features = []
        for table, (words, keys) in zip(self.tables, features):
            columns = table.keys.get_indexer(keys)
            in_vocab_features.append((words[columns >= 0], columns[columns >= 0]))
        return _Inputs(mask, padded_ids, num_distinct, in_vocab_features)

    def _word_vectors(self, inputs: _Inputs) -> np.ndarray:
        """Return an embedding matrix with one column per distinct word, plus a zero column for padding."""
        return np.float32(
            [
                np.bincount(words, row[columns], inputs.distinct + 1)
                for table, (words, columns) in zip(self.tables, inputs.features)
                for row in table.vectors
            ]
        )


def _loss_gradients(
    logits: np.ndarray, labels: np.ndarray, noise_rate: float
) -> np.ndarray:
    """Return the gradient of the loss with respect to the logits, allowing for label noise.

    A positive label may be wrong or have an unobserved cause, so it is weighted by how well the model explains it.
    """
    probs = sigmoid(logits)
    return probs - labels * probs / (probs + noise_rate * (1 - probs))


def _extract_features(
    words: Words, positions: np.ndarray
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Factorize the words at ``positions``. Return their ids and (id, key) pairs for the words, then their n-grams."""
    word_ids, hashes = pd.factorize(words.hashes(positions))
    representatives = np.empty(len(hashes), np.int64)
    representatives[word_ids] = positions
    counts = np.maximum(words.lengths[representatives] + 3 - GRAM_BYTES, 0)
    grams = (
        sliding_uint64_view(words.data)[
            spans(words.starts[representatives] - 1, counts)
        ]
        & BYTE_MASKS[GRAM_BYTES]
    )
    return word_ids, [
        (np.arange(len(hashes)), hashes),
        (lengths_to_row_indices(counts), grams),
    ]


def _build_vocabularies(words: Words) -> list[pd.Index]:
    """Return the words and the n-grams that are frequent enough to get an embedding. A word counts once per text."""
    word_ids, features = _extract_features(words, np.arange(len(words)))
    doc_frequencies = np.bincount(
        count_unique(lengths_to_row_indices(words.counts) << 32 | word_ids)[0]
        & 0xFFFFFFFF
    )
    vocabularies = []
    for key_word_ids, keys in features:
        codes, unique_keys = pd.factorize(keys)
        vocabularies.append(
            pd.Index(
                unique_keys[
                    np.bincount(codes, doc_frequencies[key_word_ids])
                    >= MIN_DOC_FREQUENCY
                ]
            )
        )
    return vocabularies


def _minhash_dedup_mask(words: Words, labels: np.ndarray) -> np.ndarray:
    """Return a mask that keeps one text per label from each group of near-duplicates.

    Near-duplicates add no new training signal. They are detected by the MinHash of their word bigrams.
    """
    hashes = words.hashes()
    has_words = words.counts > 0
    signatures = np.zeros(len(labels), np.uint64)
    signatures[has_words] = np.minimum.reduceat(
        mix64(hashes * GOLDEN + np.roll(hashes, 1)), words.offsets[:-1][has_words]
    )
    return ~pd.Index(signatures + labels).duplicated()
