"""Score document quality with a byte-level convolutional network.

Each text is split into overlapping chunks. A chunk's byte embeddings pass through a convolution,
max pooling and a hidden layer to produce a logit, and the mean logit over all chunks gives the
text's probability. The filters are too narrow to detect repeated words, so each byte's embedding
also encodes whether it starts a repeat of a recent byte n-gram.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflift.llm.corpus import labelled_sample
from shelflift.llm.optimizing import minimize
from shelflift.llm.texts import (
    to_flat_bytes,
    expand_runs,
    whole_text,
    with_kernel_columns,
)

_CHUNK, _STRIDE = 128, 120
_PADDING, _SYMBOLS = 256, 257
_ECHO_BYTES, _ECHO_REACH = 8, 24
_EMBEDDING = 8
_WIDTH = 5
_FILTERS = 48
_HIDDEN = 32

# Small enough for the convolution output to fit in the CPU cache.
_CHUNKS_PER_BATCH = 32

_BATCH_TEXTS, _CHUNKS_PER_TEXT = 32, 4
_RATE, _DECAY = 0.01, 1e-4
_EXCERPT_SPAN_BYTES = 4 * _CHUNK


class ByteNetwork(NamedTuple):
    """The weights of the network, layer by layer."""

    embedding: np.ndarray
    echo: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize random weights with a zero output layer, so every text scores 0.5."""

        def init_weights(fan_in: int, fan_out: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, (fan_in, fan_out)).astype(np.float32)

        hidden = init_weights(_FILTERS, _HIDDEN, _FILTERS**-0.5)
        return cls(
            init_weights(_SYMBOLS, _EMBEDDING, 0.5),
            init_weights(1, _EMBEDDING, 1.0),
            init_weights(_WIDTH * _EMBEDDING, _FILTERS, (_WIDTH * _EMBEDDING) ** -0.5),
            # Pooled values are all positive, so a negative weight sum would leave a dead ReLU.
            hidden - hidden.mean(0),
            *(np.zeros(size, np.float32) for size in (_HIDDEN, _HIDDEN, 1)),
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality.

        The last chunk of a text is aligned to the end of that text.
        """
        data, offsets = to_flat_bytes(texts)
        last_start = np.maximum(np.diff(offsets) - _CHUNK, 0)
        chunk_counts = -(-last_start // _STRIDE) + 1
        text_idx, chunk_idx = expand_runs(chunk_counts)
        starts = offsets[text_idx] + np.minimum(
            chunk_idx * _STRIDE, last_start[text_idx]
        )
        ends = offsets[text_idx + 1]
        pooled = np.empty((len(starts), _FILTERS), np.float32)
        for batch_start in range(0, len(starts), _CHUNKS_PER_BATCH):
            batch = slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
            pooled[batch] = self._responses(
                _chunks(data, starts[batch], ends[batch])
            ).max(0)
        chunk_logits = self._activations(pooled) @ self.output
        return _sigmoid(
            np.bincount(text_idx, chunk_logits) / chunk_counts + self.output_bias
        )

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean log loss.

        ``chunks`` must contain the same number of consecutive rows for each text.
        """
        chunks_per_text = len(chunks) // len(labels)
        feature_maps = self._responses(chunks)
        max_indices = feature_maps.argmax(0)
        pooled = np.take_along_axis(feature_maps, max_indices[None], 0)[0]
        activations = self._activations(pooled)
        logits = (activations @ self.output).reshape(-1, chunks_per_text).mean(
            1
        ) + self.output_bias

        grad_output = np.repeat(_sigmoid(logits) - labels, chunks_per_text) / len(
            chunks
        )
        grad_hidden = np.outer(grad_output, self.output) * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        # Max pooling propagates the gradient only to each filter's argmax window.
        windows = sliding_window_view(chunks, _WIDTH, 1)[
            np.arange(len(chunks))[:, None], max_indices
        ]
        flat_idx = (windows * _WIDTH + np.arange(_WIDTH)) * _FILTERS + np.arange(
            _FILTERS
        )[:, None]
        grad_by_byte = np.zeros((2 * _SYMBOLS, _WIDTH, _FILTERS))
        np.add.at(grad_by_byte.ravel(), flat_idx.ravel(), grad_pooled.repeat(_WIDTH))
        filters = self.filters.reshape(_WIDTH, _EMBEDDING, _FILTERS)
        grad_plain, grad_repeat = np.split(
            np.tensordot(grad_by_byte, filters, ([1, 2], [0, 2])), 2
        )
        return ByteNetwork(
            grad_plain + grad_repeat,
            grad_repeat.sum(0, keepdims=True),
            np.tensordot(self._inputs(), grad_by_byte, (0, 0))
            .swapaxes(0, 1)
            .reshape(-1, _FILTERS),
            pooled.T @ grad_hidden,
            grad_hidden.sum(0),
            activations.T @ grad_output,
            grad_output.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output, with shape (positions, chunks, filters)."""
        embedded = self._inputs().take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, _WIDTH * _EMBEDDING, 1)[:, ::_EMBEDDING]
        by_position = windows.swapaxes(0, 1).reshape(-1, _WIDTH * _EMBEDDING)
        return (by_position @ self.filters).reshape(-1, len(chunks), _FILTERS)

    def _inputs(self) -> np.ndarray:
        return np.concatenate([self.embedding, self.embedding + self.echo])

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 4096,
    sample_row_bytes: int = 4096,
    steps: int = 500,
    seed: int = 0,
) -> ByteNetwork:
    """Train on documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Uses at most ``sample_rows`` documents. Texts longer than ``sample_row_bytes`` are reduced to
    that size by taking evenly spaced spans. If no documents are labelled, the returned network
    scores every text 0.5.
    """
    sample_df = labelled_sample(documents, labels, sample_rows)
    examples = sample_df.select(
        _excerpt(sample_row_bytes).alias("text"), "quality"
    ).toArrow()
    examples = examples.sort_by([("text", "ascending"), ("quality", "ascending")])
    return train(
        examples["text"].combine_chunks(), examples["quality"].to_numpy(), steps, seed
    )


def train(texts: pa.Array, labels: np.ndarray, steps: int, seed: int) -> ByteNetwork:
    """Fit a network on mini-batches of random chunks from randomly sampled texts."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    if not len(texts):
        return network
    data, offsets = to_flat_bytes(texts)
    last_start = np.maximum(np.diff(offsets) - _CHUNK, 0)

    def compute_gradients() -> list[np.ndarray]:
        batch = rng.integers(len(texts), size=_BATCH_TEXTS)
        text_idx = batch.repeat(_CHUNKS_PER_TEXT)
        starts = offsets[text_idx] + rng.integers(last_start[text_idx] + 1)
        loss_grads = network.gradients(
            _chunks(data, starts, offsets[text_idx + 1]), labels[batch]
        )
        return [
            grad + _DECAY * weight
            for grad, weight in zip(loss_grads, network, strict=True)
        ]

    minimize(network, compute_gradients, steps, _RATE)
    return network


def score_quality(
    documents: DataFrame, network: ByteNetwork, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 if the score is at least ``threshold``.

    The score depends only on the full ``text``. A null text is scored as an empty one, which is a
    single chunk of padding.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        scores = network.probabilities(texts).round(6)
        return [scores, (scores >= threshold).astype(np.int32)]

    return with_kernel_columns(
        documents, whole_text(), score_batch, "score double, predicted int"
    )


def filter_by_quality(
    documents: DataFrame, network: ByteNetwork, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    nested_df = documents.select(F.struct("*").alias("document"), "text")
    return (
        score_quality(nested_df, network, threshold)
        .filter("predicted = 1")
        .select("document.*")
    )


def _excerpt(max_bytes: int) -> Column:
    data = whole_text().cast("binary")
    num_spans = max(max_bytes // _EXCERPT_SPAN_BYTES, 2)
    stride = (F.octet_length(data) - _EXCERPT_SPAN_BYTES) / (num_spans - 1)
    spans = [
        F.substring(data, (stride * i).cast("int") + 1, _EXCERPT_SPAN_BYTES)
        for i in range(num_spans)
    ]
    return F.when(
        F.octet_length(data) > num_spans * _EXCERPT_SPAN_BYTES, F.concat(*spans)
    ).otherwise(data)


def _chunks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Extract one chunk per start offset, padding past its end and flagging repeated n-grams."""
    positions = starts[:, None] + np.arange(_CHUNK)
    in_bounds = positions < ends[:, None]
    chunks = (
        data.take(positions, mode="clip")
        if len(data)
        else np.zeros_like(in_bounds, np.uint8)
    )
    ngrams = (
        sliding_window_view(chunks, _ECHO_BYTES, 1).view(np.uint64)[..., 0].T.copy()
    )
    is_repeat = np.zeros((_CHUNK, len(chunks)), bool)
    for lag in range(1, _ECHO_REACH + 1):
        is_repeat[lag : len(ngrams)] |= ngrams[lag:] == ngrams[:-lag]
    return np.where(in_bounds, chunks + np.int32(_SYMBOLS) * is_repeat.T, _PADDING)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
