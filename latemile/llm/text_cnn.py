"""A convolutional text classifier in NumPy (Kim, Convolutional Neural Networks for Sentence Classification, 2014).

A word's vector is the sum of the hashed embeddings of the word and its stems, so inflected forms share parameters.
Convolution filters of several widths are applied to the text, followed by max-over-time pooling and a logistic output
layer.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from latemile.llm.batches import Ragged, hash_strings, split_terms

_WINDOWS_PER_BATCH = 2**15


@dataclass(frozen=True)
class NetworkSettings:
    """CNN hyperparameters. Only hash buckets in at least `min_texts` training texts get a non-zero embedding."""

    buckets: int = 2**24
    stem_lengths: tuple[int, ...] = (3, 4, 5)
    min_texts: int = 2
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 400
    batch_texts: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.5
    word_dropout: float = 0.1
    seed: int = 0


@dataclass
class TextCnn:
    """CNN model. `embeddings` has one row per entry of the sorted `known_buckets`, then a zero row for unknown buckets.

    `kernel[offset]` applies to the word at that offset in a window, and is zero for filters too narrow to reach it.
    """

    settings: NetworkSettings
    known_buckets: np.ndarray
    embeddings: np.ndarray
    kernel: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def predict(self, texts: pa.StringArray) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        vocabulary, word_ids = split_terms(texts)
        vectors = self.embeddings[
            self.embedding_rows(_hash_vocabulary(vocabulary, self.settings))
        ].sum(axis=1)
        responses = np.pad(vectors, ((0, 1), (0, 0))) @ self.kernel
        windows = _window_indices(word_ids, len(self.kernel))
        text_ids = word_ids.owners
        pooled = np.zeros((len(texts), len(self.output)), np.float32)
        for start in range(0, len(text_ids), _WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
            _max_pool_into(
                pooled,
                self.convolve(responses, windows[:, batch_slice]),
                text_ids[batch_slice],
            )
        return self.probability(pooled)

    def embedding_rows(self, buckets: np.ndarray) -> np.ndarray:
        rows = np.searchsorted(self.known_buckets, buckets)
        return np.where(
            np.append(self.known_buckets, -1)[rows] == buckets,
            rows,
            len(self.known_buckets),
        )

    def convolve(self, responses: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Compute each filter's activation on each window from its precomputed `responses` per offset and word."""
        return sum(
            (
                table.take(word_ids, axis=0)
                for table, word_ids in zip(responses, windows)
            ),
            self.filter_bias,
        )

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        return (
            1
            + np.tanh((pooled.astype(np.float64) @ self.output + self.output_bias) / 2)
        ) / 2


def train(
    texts: pa.StringArray,
    labels: np.ndarray,
    settings: NetworkSettings = NetworkSettings(),
) -> TextCnn:
    """Train the model by backpropagation on class-balanced mini-batches.

    The filters and output layer use Adam. Embeddings use plain SGD, so that updates to rare words are not amplified.
    If either class is missing, the model predicts the smoothed positive rate for every text.
    """
    rng = np.random.default_rng(settings.seed)
    vocabulary, word_ids = split_terms(texts)
    buckets = _hash_vocabulary(vocabulary, settings)
    model = _init_model(
        *_score_buckets(buckets, word_ids, labels, settings.min_texts), settings, rng
    )
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        model.output[:], model.output_bias[:] = 0, np.log(
            (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
        )
        return model

    embedding_rows = model.embedding_rows(buckets)
    dense_params = [model.kernel, model.filter_bias, model.output, model.output_bias]
    moments = [np.zeros((2, *weights.shape)) for weights in dense_params]
    for step in range(1, settings.steps + 1):
        batch_indices = np.concatenate(
            [
                rng.permutation(indices)[: settings.batch_texts // 2]
                for indices in class_indices
            ]
        )
        batch = Ragged(batch_indices, np.arange(len(batch_indices) + 1)).expand(
            word_ids
        )
        batch = batch.where(rng.random(len(batch.values)) >= settings.word_dropout)
        (active_rows, embedding_grads), dense_grads = compute_gradients(
            model, embedding_rows, batch, labels[batch_indices]
        )
        lr_decay = 1 - step / (settings.steps + 1)
        np.subtract.at(
            model.embeddings,
            active_rows,
            lr_decay * settings.embedding_rate * embedding_grads,
        )
        model.embeddings[-1] = 0
        for weights, grad, (first_moment, second_moment) in zip(
            dense_params, dense_grads, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
            weights -= lr_decay * settings.learning_rate * direction
    return model


def compute_gradients(
    model: TextCnn, embedding_rows: np.ndarray, batch: Ragged, labels: np.ndarray
) -> tuple[tuple[np.ndarray, np.ndarray], list[np.ndarray]]:
    """Compute gradients of the mean logistic loss. `batch` holds each text's word ids, which index `embedding_rows`.

    Returns sparse embedding gradients as (rows, values), and the kernel, filter bias, output and output bias gradients.
    """
    unique_ids, local_ids = np.unique(batch.values, return_inverse=True)
    word_rows = np.pad(embedding_rows[unique_ids], ((0, 1), (0, 0)), constant_values=-1)
    vectors = model.embeddings[word_rows].sum(axis=1)
    windows = _window_indices(Ragged(local_ids, batch.offsets), len(model.kernel))
    text_ids = batch.owners
    activations = model.convolve(vectors @ model.kernel, windows)
    pooled = np.zeros((len(batch), len(model.output)), activations.dtype)
    _max_pool_into(pooled, activations, text_ids)
    logit_grads = (model.probability(pooled) - labels) / len(labels)

    # Max pooling routes each filter's gradient only to the first window with its maximum activation in a text.
    max_windows, filters = np.nonzero(
        (activations == pooled[text_ids]) & (activations > 0)
    )
    _, first = np.unique(
        text_ids[max_windows] * len(model.output) + filters, return_index=True
    )
    max_windows = max_windows[first]
    filters = filters[first]
    activation_grads = np.zeros((len(max_windows), len(model.output)))
    activation_grads[np.arange(len(max_windows)), filters] = (
        logit_grads[text_ids[max_windows]] * model.output[filters]
    )
    kernel_grad = (
        vectors[windows[:, max_windows]].transpose(0, 2, 1)
        @ activation_grads
        * _kernel_mask(model.settings)
    )
    word_grads = (activation_grads @ model.kernel.transpose(0, 2, 1)).reshape(
        -1, model.settings.dimensions
    )
    embedding_grads = word_rows[windows[:, max_windows]].ravel(), np.repeat(
        word_grads, embedding_rows.shape[1], axis=0
    )
    return embedding_grads, [
        kernel_grad,
        activation_grads.sum(axis=0),
        logit_grads @ pooled,
        logit_grads.sum(keepdims=True),
    ]


def _hash_vocabulary(
    vocabulary: pa.StringArray, settings: NetworkSettings
) -> np.ndarray:
    """Return the hash buckets of each word and its stems."""
    hashes = [hash_strings(vocabulary)]
    for length in settings.stem_lengths:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, length).dictionary_encode()
        hashes.append(
            (hash_strings(stems.dictionary) + np.uint64(length))[
                stems.indices.to_numpy()
            ]
        )
    return (np.column_stack(hashes) % np.uint64(settings.buckets)).astype(np.int64)


def _score_buckets(
    buckets: np.ndarray, word_ids: Ragged, labels: np.ndarray, min_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that occur in at least `min_texts` texts, and their association with label 1, from 0 to 1.

    The score measures how far the Wilson lower bound on a bucket's positive rate exceeds the overall positive rate.
    """
    unique_buckets, bucket_indices = np.unique(buckets, return_inverse=True)
    bucket_indices = bucket_indices.reshape(buckets.shape)
    doc_freq = np.zeros((2, len(unique_buckets)))
    for row, label in enumerate(labels):
        doc_freq[label, bucket_indices[word_ids[row]].ravel()] += 1
    is_frequent = doc_freq.sum(axis=0) >= min_texts
    n_neg, n_pos = doc_freq[:, is_frequent]
    lower_bound = (n_pos + 2 - 2 * np.sqrt(n_pos * n_neg / (n_pos + n_neg) + 1)) / (
        n_pos + n_neg + 4
    )
    base_rate = labels.sum() / (len(labels) + 1)
    return unique_buckets[is_frequent], np.maximum(lower_bound - base_rate, 0) / (
        1 - base_rate
    )


def _init_model(
    buckets: np.ndarray,
    bucket_scores: np.ndarray,
    settings: NetworkSettings,
    rng: np.random.Generator,
) -> TextCnn:
    """Initialize each embedding with its bucket's score in one dimension, and each filter to read one dimension.

    Max pooling backpropagates through one window, rarely the right one in a long text under random initialization.
    Different words activate different filters, so weak signals add up and no single word makes a long text positive.
    """
    mask = _kernel_mask(settings)
    width, _, num_filters = mask.shape
    embeddings = rng.normal(0, 0.01, (len(buckets), settings.dimensions))
    embeddings[np.arange(len(buckets)), buckets % settings.dimensions] = bucket_scores
    kernel = rng.normal(0, 0.1, (width, settings.dimensions, num_filters))
    kernel[:, np.arange(num_filters) % settings.dimensions, np.arange(num_filters)] = (
        1 / np.sqrt(mask.sum(axis=0))
    )
    params = (
        np.pad(embeddings, ((0, 1), (0, 0))),
        kernel * mask,
        np.zeros(num_filters),
        np.full(num_filters, 0.2),
        [-1],
    )
    return TextCnn(
        settings, buckets, *(np.array(param, np.float32) for param in params)
    )


def _kernel_mask(settings: NetworkSettings) -> np.ndarray:
    """Return a mask of the offsets within each filter's width, broadcastable to the kernel's shape."""
    widths = np.repeat(settings.widths, settings.filters_per_width)
    return np.arange(widths.max())[:, None, None] < widths


def _window_indices(word_ids: Ragged, width: int) -> np.ndarray:
    """Return the word id at each offset of each sliding window, padded with -1 past the end of the text."""
    remaining = np.repeat(word_ids.offsets[1:], word_ids.lengths) - np.arange(
        len(word_ids.values)
    )
    return np.stack(
        [
            np.where(offset < remaining, np.roll(word_ids.values, -offset), -1)
            for offset in range(width)
        ]
    )


def _max_pool_into(
    pooled: np.ndarray, activations: np.ndarray, text_ids: np.ndarray
) -> None:
    """Max-pool each text's activations into `pooled` in place. Since `pooled` starts at zero, this also applies ReLU."""
    starts = np.flatnonzero(np.diff(text_ids, prepend=-1))
    pooled[text_ids[starts]] = np.maximum(
        pooled[text_ids[starts]], np.maximum.reduceat(activations, starts)
    )
