"""A text classifier that runs a bidirectional GRU over overlapping windows of words.

Each word is represented by two vectors: its word embedding and the sum of its character n-gram embeddings, which also
covers out-of-vocabulary words. Attention pools each window into a logit. The odds of a text are the sum of the odds of
its top-k windows, so a passage contributes equally regardless of its position or the length of the text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartmill.llm.batches import flat_map, ragged_indices
from cartmill.llm.recurrent import (
    Adam,
    Backward,
    Weights,
    initial_weights,
    sigmoid,
    window_logits,
)

# Character n-gram lengths in UTF-8 bytes, with the word padded by a space on each side. Eight bytes fit in a uint64.
_NGRAM_LENGTHS = np.array([4, 6, 8], np.int32)
_WINDOW_BATCH_SIZE = 512
_PADDING = -1

# Embedding lookup keys: the number of keys per word, and the flattened keys in word order.
type Keys = tuple[np.ndarray, pa.Array]


@dataclass(frozen=True)
class Settings:
    """Model and training hyperparameters.

    ``window`` and ``stride`` are measured in words. The vocabulary is limited to words and n-grams that occur in at
    least ``min_texts`` training texts.
    """

    window: int = 32
    stride: int = 24
    strongest_windows: int = 4
    embedding_size: int = 8
    hidden_size: int = 8
    min_texts: int = 3
    max_vocabulary: int = 100_000
    steps: int = 200
    texts_per_step: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.3
    word_dropout: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts as dictionary-encoded words, which are lowercased and contain only letters, marks and digits."""

    distinct: pa.Array
    numbers: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        def tokenize(chunks: pa.Array) -> pa.ListArray:
            parts = pc.split_pattern_regex(pc.utf8_lower(chunks), r"[^\pL\pM\pN]+")
            is_word = np.asarray(pc.not_equal(parts.values, ""))
            offsets = np.cumsum(np.r_[0, is_word], dtype=np.int32)[parts.offsets]
            return pa.ListArray.from_arrays(
                offsets, parts.values.filter(is_word).dictionary_encode()
            )

        words = flat_map(pc.ascii_split_whitespace(texts), tokenize)
        return cls(
            words.values.dictionary,
            words.values.indices.to_numpy(),
            words.value_lengths().to_numpy(),
        )

    def windows(
        self, settings: Settings, text_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows over the texts, shaped (time, window), and each window's index into ``text_ids``."""
        lengths = self.lengths[text_ids]
        offsets = (np.cumsum(self.lengths) - self.lengths)[text_ids]
        last_start = np.maximum(lengths - settings.window, 0)
        text_idx, window_idx = ragged_indices(
            np.where(lengths > 0, -(-last_start // settings.stride) + 1, 0)
        )
        positions = (
            np.minimum(window_idx * settings.stride, last_start[text_idx])
            + np.arange(settings.window)[:, None]
        )
        word_ids = self.numbers.take(offsets[text_idx] + positions, mode="clip")
        return np.where(positions < lengths[text_idx], word_ids, _PADDING), text_idx


def extract_char_ngrams(words: pa.Array) -> Keys:
    """Return the number of character n-grams per word and the n-grams packed into integers."""
    padded = pc.binary_join_element_wise("", words, "", " ")
    lengths = pc.binary_length(padded).to_numpy()
    ends = np.cumsum(lengths, dtype=np.int32)
    n_bytes = lengths.sum()
    data = np.concatenate(
        [
            np.frombuffer(padded.buffers()[2] or b"", np.uint8, n_bytes),
            np.zeros(8, np.uint8),
        ]
    )
    in_bounds = (np.repeat(ends, lengths) - np.arange(n_bytes, dtype=np.int32))[
        :, None
    ] >= _NGRAM_LENGTHS
    ngrams = np.ndarray(in_bounds.shape, "<u8", data, strides=(1, 0))[in_bounds]
    ngrams <<= np.broadcast_to(
        (64 - 8 * _NGRAM_LENGTHS).astype(np.uint8), in_bounds.shape
    )[in_bounds]
    return np.maximum(lengths[:, None] - _NGRAM_LENGTHS + 1, 0).sum(axis=1), pa.array(
        ngrams
    )


@dataclass(frozen=True)
class EmbeddingBags:
    """Indices of the embedding table rows that are summed to produce each word's vector."""

    counts: np.ndarray
    rows: np.ndarray

    def of(self, word_ids: np.ndarray) -> EmbeddingBags:
        counts = self.counts[word_ids]
        word_idx, positions = ragged_indices(counts)
        return EmbeddingBags(
            counts,
            self.rows[
                (np.cumsum(self.counts) - self.counts)[word_ids][word_idx] + positions
            ],
        )

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


@dataclass(frozen=True)
class Embedding:
    """An embedding table, shaped (feature, row), for the ``known`` words or n-grams. Unknown keys contribute zero."""

    known: pa.Array
    table: np.ndarray

    @classmethod
    def start(
        cls,
        keys: Keys,
        tokenized: TokenizedTexts,
        labels: np.ndarray,
        settings: Settings,
    ) -> Embedding:
        """Initialise embeddings for the keys that occur in at least ``settings.min_texts`` texts.

        The first feature starts at the key's log odds ratio for the label minus two standard errors, clipped at 0.
        This focuses attention on the few predictive words from the first step, whereas random initialisation would
        tend to overfit a small sample.
        """
        counts, (unique_keys, key_ids) = keys[0], _factorize(keys[1])
        doc_freq = np.zeros((2, len(unique_keys)), np.int32)
        offsets = np.cumsum(counts) - counts
        for label, word_ids in zip(
            labels,
            np.split(tokenized.numbers, np.cumsum(tokenized.lengths)[:-1]),
            strict=True,
        ):
            word_idx, positions = ragged_indices(counts[word_ids])
            doc_freq[label, key_ids[offsets[word_ids][word_idx] + positions]] += 1
        frequent_ids = np.flatnonzero(doc_freq.sum(axis=0) >= settings.min_texts)
        doc_freq = doc_freq[:, frequent_ids]
        n_present = doc_freq + 0.5
        n_absent = np.bincount(labels)[:, None] - doc_freq + 0.5
        log_odds = np.log(n_present / n_absent)
        scores = np.maximum(
            log_odds[1]
            - log_odds[0]
            - 2 * np.sqrt((1 / n_present + 1 / n_absent).sum(axis=0)),
            0,
        )
        top_idx = np.lexsort((-doc_freq.sum(axis=0), -scores))[
            : settings.max_vocabulary
        ]
        table = np.zeros((settings.embedding_size, len(top_idx)), np.float32)
        table[0] = scores[top_idx]
        return cls(unique_keys.take(frequent_ids[top_idx]), table)

    def bags(self, keys: Keys) -> EmbeddingBags:
        counts = keys[0]
        rows = pc.index_in(keys[1], self.known)
        cumulative_known = np.cumsum(np.append(False, rows.is_valid()), dtype=np.int32)
        return EmbeddingBags(
            np.diff(cumulative_known[np.cumsum(np.append(0, counts))]),
            rows.drop_null().to_numpy(),
        )

    def vectors(self, bags: EmbeddingBags) -> np.ndarray:
        """Return the summed embeddings with one column per word, plus a final zero column for padding."""
        word_idx = bags.owners()
        sums = [
            np.bincount(word_idx, feature.take(bags.rows), len(bags.counts) + 1)
            for feature in self.table
        ]
        return np.array(sums, np.float32)

    def descend(
        self, bags: EmbeddingBags, gradient: np.ndarray, learning_rate: float
    ) -> None:
        word_idx = bags.owners()
        for feature, word_gradients in zip(self.table, gradient, strict=True):
            np.subtract.at(feature, bags.rows, learning_rate * word_gradients[word_idx])


@dataclass(frozen=True)
class WindowClassifier:
    settings: Settings
    embeddings: tuple[Embedding, Embedding]
    weights: Weights

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, prior: float, settings: Settings
    ) -> WindowClassifier:
        """Train on class-balanced batches, then adjust the output bias for the positive-class ``prior``."""
        rng = np.random.default_rng(settings.seed)
        tokenized = TokenizedTexts.of(texts)
        pa.default_memory_pool().release_unused()
        keys = _keys(tokenized.distinct)
        embeddings = tuple(
            Embedding.start(embedding_keys, tokenized, labels, settings)
            for embedding_keys in keys
        )
        model = cls(
            settings,
            embeddings,
            initial_weights(2 * settings.embedding_size, settings.hidden_size, rng),
        )
        bags = model._bags(keys)
        optimizer = Adam(model.weights)
        ids_by_class = [np.flatnonzero(labels == label) for label in (0, 1)]
        for step in range(settings.steps):
            batch = np.concatenate(
                [
                    rng.choice(text_ids, settings.texts_per_step // 2)
                    for text_ids in ids_by_class
                ]
            )
            windows, text_idx = tokenized.windows(settings, batch)
            if len(text_idx):
                model._learn(
                    bags,
                    windows,
                    text_idx,
                    labels[batch],
                    optimizer,
                    min(1, 3 * (1 - step / settings.steps)),
                    rng,
                )
        model.weights["offset"] += math.log(prior / (1 - prior))
        return model

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text. A text with no words has no windows and scores 0."""
        tokenized = TokenizedTexts.of(texts)
        vectors = self._vectors(self._bags(_keys(tokenized.distinct)))
        windows, text_idx = tokenized.windows(self.settings, np.arange(len(texts)))
        logits = self._scan(vectors, windows)
        top_idx = self._strongest(logits, text_idx)
        odds = np.bincount(
            text_idx[top_idx], np.exp(logits[top_idx], dtype=float), len(texts)
        )
        return odds / (1 + odds)

    def _bags(self, keys: list[Keys]) -> list[EmbeddingBags]:
        return [
            embedding.bags(embedding_keys)
            for embedding, embedding_keys in zip(self.embeddings, keys, strict=True)
        ]

    def _vectors(self, bags: list[EmbeddingBags]) -> np.ndarray:
        embedding_vectors = [
            embedding.vectors(embedding_bags)
            for embedding, embedding_bags in zip(self.embeddings, bags, strict=True)
        ]
        return np.ascontiguousarray(np.concatenate(embedding_vectors).T)

    def _read(
        self, inputs: np.ndarray, windows: np.ndarray, training: bool = False
    ) -> tuple[np.ndarray, Backward]:
        return window_logits(self.weights, inputs.mT, windows != _PADDING, training)

    def _scan(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        logits = np.empty(windows.shape[1], np.float32)
        for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
            batch = windows[:, start : start + _WINDOW_BATCH_SIZE]
            logits[start : start + _WINDOW_BATCH_SIZE], _ = self._read(
                vectors.take(batch, axis=0), batch
            )
        return logits

    def _strongest(self, logits: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
        _, rank = ragged_indices(np.bincount(text_idx))
        return np.lexsort((-logits, text_idx))[rank < self.settings.strongest_windows]

    def _learn(
        self,
        bags: list[EmbeddingBags],
        windows: np.ndarray,
        text_idx: np.ndarray,
        labels: np.ndarray,
        optimizer: Adam,
        lr_scale: float,
        rng: np.random.Generator,
    ) -> None:
        """Run one gradient step on a batch's cross-entropy loss, backpropagating only through the top-k windows."""
        is_word = windows != _PADDING
        word_ids, windows[is_word] = np.unique(windows[is_word], return_inverse=True)
        bags = [embedding_bags.of(word_ids) for embedding_bags in bags]
        dropout_mask = (
            rng.random((len(word_ids) + 1, 1)) >= self.settings.word_dropout
        ).astype(np.float32)
        vectors = self._vectors(bags) * dropout_mask
        top_idx = self._strongest(self._scan(vectors, windows), text_idx)
        windows = windows[:, top_idx]
        text_idx = text_idx[top_idx]

        logits, backward = self._read(vectors[windows], windows, training=True)
        window_odds = np.exp(logits, dtype=float)
        odds = np.bincount(text_idx, window_odds)[text_idx]
        d_logits = (
            (sigmoid(np.log(odds)) - labels[text_idx])
            * window_odds
            / odds
            / len(labels)
        )
        gradients, d_inputs = backward(d_logits.astype(np.float32))
        optimizer.step(gradients, lr_scale * self.settings.learning_rate)

        vector_idx = windows.ravel() % len(vectors)
        sums = [
            np.bincount(vector_idx, feature.ravel(), len(vectors))
            for feature in d_inputs.swapaxes(0, 1)
        ]
        embedding_gradients = np.split(np.array(sums, np.float32) * dropout_mask.T, 2)
        for embedding, embedding_bags, gradient in zip(
            self.embeddings, bags, embedding_gradients, strict=True
        ):
            embedding.descend(
                embedding_bags, gradient, lr_scale * self.settings.embedding_rate
            )


def _keys(words: pa.Array) -> list[Keys]:
    """Return the lookup keys for the word embedding and the character n-gram embedding."""
    return [(np.ones(len(words), np.int32), words), extract_char_ngrams(words)]


def _factorize(keys: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the unique keys and each key's index into them. Sorting the many n-grams uses less memory than hashing."""
    if pa.types.is_string(keys.type):
        return keys, np.arange(len(keys))
    sorted_keys = np.sort(keys.to_numpy())
    unique_keys = np.append(
        sorted_keys[:1], sorted_keys[1:][sorted_keys[1:] != sorted_keys[:-1]]
    )
    return pa.array(unique_keys), np.searchsorted(unique_keys, keys.to_numpy())
