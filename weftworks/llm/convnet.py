"""A small convolutional text classifier (Kim, EMNLP 2014) over hashed word embeddings.

Each word vector is the sum of the hashed embeddings of the word and its stems, so inflected forms
share parameters. Filters of several widths are convolved over the vectors. K-max pooling keeps
each filter's top activations, which distinguishes a single match from repeated ones. A logistic
output layer combines the pooled activations with the text length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from weftworks.llm import arrays
from weftworks.llm.words import normalize_texts

_WINDOWS_PER_BATCH = 8192
_TYPICAL_WORD_COUNT = 300
# A non-zero slope for negative activations lets inactive filters keep learning.
_LEAKY_RELU_SLOPE = 0.1


@dataclass(frozen=True)
class ConvSettings:
    """Network architecture and training hyperparameters."""

    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    maxima: int = 3
    stem_bytes: tuple[int, ...] = (5, 6)
    steps: int = 300
    batch_size: int = 16
    learning_rate: float = 0.1
    embedding_rate: float = 0.01
    seed: int = 42


class HashedTexts:
    """Texts encoded as vocabulary indices, with a row of 32-bit hash buckets per distinct word."""

    def __init__(self, texts: pa.Array, settings: ConvSettings):
        normalized = pa.array(normalize_texts(texts), pa.binary()).cast(pa.string())
        vocabulary, indices = arrays.dictionary_encode_lists(
            pc.ascii_split_whitespace(normalized)
        )
        words = vocabulary.cast(pa.binary())
        forms = [
            words,
            *(pc.binary_slice(words, 0, size) for size in settings.stem_bytes),
        ]
        self.buckets = np.stack(
            [_buckets(form, seed) for seed, form in enumerate(forms)], axis=1
        )
        self.lengths = arrays.list_lengths(indices)
        self._words = indices.flatten().to_numpy()

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self._words[a:b]
            for a, b in pairwise(arrays.lengths_to_offsets(self.lengths))
        )


class ConvNet:
    """A binary text classifier, trained deterministically on texts labelled 0 or 1.

    Only buckets that occur in two or more examples have an embedding; all others map to zero.
    """

    def __init__(self, texts: pa.Array, labels: np.ndarray, settings: ConvSettings):
        self.settings = settings
        examples = HashedTexts(texts, settings)
        rng = np.random.default_rng(settings.seed)
        # Tokenizing allocates several times the sample's size, which Arrow would otherwise retain.
        pa.default_memory_pool().release_unused()
        self._span = max(settings.widths)
        self._buckets, bucket_scores = _compute_bucket_scores(examples, labels)
        self._embeddings = rng.normal(
            0, 0.02, (len(bucket_scores) + 1, settings.dimensions)
        )
        self._embeddings[:-1, 0], self._embeddings[-1] = bucket_scores, 0
        self._embeddings = self._embeddings.astype(np.float32)

        # Zero-pad every filter to the maximum width.
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self._reach = np.repeat(
            np.arange(self._span) < widths[:, None], settings.dimensions, 1
        )
        filters = rng.normal(0, 0.1, self._reach.shape)
        filters[:, :: settings.dimensions] += 0.5
        self._filters = (filters * self._reach).astype(np.float32)
        self._biases = rng.uniform(-0.3, 0.1, len(widths))
        self._weights = np.zeros(settings.maxima * len(widths) + 2)
        self._weights[-1] = np.log((labels.sum() + 0.1) / ((1 - labels).sum() + 1))
        self._train(examples, labels, rng)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each full text. Nulls are treated as empty."""
        hashed = HashedTexts(texts, self.settings)
        vectors = self._embeddings[self._rows(hashed.buckets)].sum(axis=1)
        return np.array(
            [self._forward(vectors.take(word_ids, axis=0))[0] for word_ids in hashed]
        )

    def _rows(self, buckets: np.ndarray) -> np.ndarray:
        indices = pc.index_in(buckets.ravel(), pa.array(self._buckets))
        return indices.fill_null(len(self._buckets)).to_numpy().reshape(buckets.shape)

    def _forward(
        self, vectors: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        """Return the score, pooled features, windows and each filter's top-k window positions."""
        k = self.settings.maxima
        embedding_dim = self.settings.dimensions
        padded = np.append(
            vectors, np.zeros((self._span + k - 1) * embedding_dim, np.float32)
        )
        windows = np.lib.stride_tricks.sliding_window_view(
            padded, self._span * embedding_dim
        )[::embedding_dim]
        filter_indices = np.arange(len(self._filters))
        max_values = []
        max_positions = []
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            activations = (
                self._filters @ windows[start : start + _WINDOWS_PER_BATCH].copy().T
            )
            for _ in range(k):
                max_indices = activations.argmax(axis=1)
                max_values.append(activations[filter_indices, max_indices])
                max_positions.append(start + max_indices)
                activations[filter_indices, max_indices] = -np.inf
        top_k = (
            np.argsort(np.negative(max_values), axis=0, kind="stable")[:k],
            filter_indices,
        )
        pooled = np.array(max_values)[top_k] + self._biases
        pooled[pooled < 0] *= _LEAKY_RELU_SLOPE
        features = np.append(pooled, [np.log1p(len(vectors) / _TYPICAL_WORD_COUNT), 1])
        score = (1 + np.tanh(features @ self._weights / 2)) / 2
        return score, features, windows, np.array(max_positions)[top_k]

    def _train(
        self, examples: HashedTexts, labels: np.ndarray, rng: np.random.Generator
    ):
        """Train the filters and output layer with Adam, and sparse embeddings with slower SGD."""
        embedding_ids = self._rows(examples.buckets)
        texts = list(examples)
        settings = self.settings
        dense_params = [self._filters, self._biases, self._weights]
        moments = [np.zeros((2, *param.shape)) for param in dense_params]
        batches = np.resize(
            rng.permutation(len(texts)), (settings.steps, settings.batch_size)
        )
        for step, batch in enumerate(batches if texts else [], 1):
            grads = [
                self._learn_from(embedding_ids[texts[index]], labels[index])
                for index in batch
            ]
            learning_rate = settings.learning_rate * (1 - (step - 1) / settings.steps)
            for param, (exp_avg, exp_avg_sq), param_grads in zip(
                dense_params, moments, zip(*grads)
            ):
                grad = np.mean(param_grads, axis=0)
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.001 * (grad**2 - exp_avg_sq)
                denominator = np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-8
                param -= learning_rate * exp_avg / (1 - 0.9**step) / denominator

    def _learn_from(self, embedding_ids: np.ndarray, label: int) -> list[np.ndarray]:
        """Update the embeddings in the top-k windows and return the dense parameter gradients."""
        vectors = self._embeddings.take(embedding_ids.T, axis=0).sum(axis=0)
        score, features, windows, max_positions = self._forward(vectors)
        error = score - label
        feature_grads = (
            error * self._weights * np.where(features < 0, _LEAKY_RELU_SLOPE, 1)
        )
        pooled_grads = feature_grads[:-2].reshape(max_positions.shape)

        positions = (max_positions[..., None] + np.arange(self._span)).ravel()
        word_grads = (pooled_grads[..., None] * self._filters).reshape(
            len(positions), 1, -1
        )
        is_word = positions < len(embedding_ids)
        updates = (self.settings.embedding_rate * word_grads[is_word]).astype(
            np.float32
        )
        np.subtract.at(self._embeddings, embedding_ids[positions[is_word]], updates)
        self._embeddings[-1] = 0

        filter_grads = (pooled_grads[..., None] * windows[max_positions]).sum(
            axis=0
        ) * self._reach
        return [filter_grads, pooled_grads.sum(axis=0), error * features]


def _buckets(forms: pa.Array, seed: int) -> np.ndarray:
    encoded = forms.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.array(
        [xxhash.xxh32_intdigest(form, seed) for form in distinct], np.uint32
    )
    return hashes[encoded.indices.to_numpy()]


def _compute_bucket_scores(
    examples: HashedTexts, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return buckets found in at least two examples and their association with label 1 (0 to 1).

    The scores initialize the first embedding dimension. With purely random initialization, the
    network would overfit to rare words before learning the discriminative ones.
    """
    buckets, bucket_indices = np.unique(examples.buckets, return_inverse=True)
    doc_counts = np.zeros((2, len(buckets)))
    for word_ids, label in zip(examples, labels):
        doc_counts[label, bucket_indices[word_ids]] += 1
    base_rate = (doc_counts[1].sum() + 1) / (doc_counts.sum() + 2)
    has_min_support = doc_counts.sum(axis=0) >= 2
    negatives, positives = doc_counts[:, has_min_support]
    # Lower bound of the Wilson score interval with z = 3.
    margin = 3 * np.sqrt(positives * negatives / (positives + negatives) + 9 / 4)
    lower_bound = (positives + 9 / 2 - margin) / (positives + negatives + 9)
    return buckets[has_min_support], np.maximum(lower_bound - base_rate, 0) / (
        1 - base_rate
    )
