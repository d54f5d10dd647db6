"""A byte-level convolutional neural network for document quality classification.

Each text is split into overlapping chunks that cover every byte. Each chunk passes through a byte
embedding, a 1D convolution, max pooling and a hidden layer. The hidden activations are mean-pooled
across chunks, and a sigmoid output produces one probability per document.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from txrisk.llm.arrays import compute_offsets
from txrisk.llm.columns import text_bytes
from txrisk.llm.labels import sample_labelled_documents
from txrisk.llm.tasks import make_row_udf

MAX_TRAINING_DOCUMENTS = 8_000
MAX_TRAINING_CHUNKS = 24

EMBEDDING_SIZE = 8
KERNEL_BYTES = 5
NUM_FILTERS = 32
HIDDEN_UNITS = 24
# Adjacent chunks overlap so that no convolution window is lost at a chunk boundary.
CHUNK_STRIDE = 64
CHUNK_BYTES = CHUNK_STRIDE + KERNEL_BYTES - 1

_PADDING_ID = 256
_CHUNKS_PER_PASS = 32
_BATCH_DOCUMENTS = 32
_BATCH_CHUNKS = 5


class QualityNetwork(NamedTuple):
    """The network weights, which take a few kilobytes regardless of the training set size."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "QualityNetwork":
        """Initialize random weights with a zero output layer, so every text scores 0.5."""
        fan_in = KERNEL_BYTES * EMBEDDING_SIZE
        weights = (
            rng.normal(0, 1, (_PADDING_ID + 1, EMBEDDING_SIZE)),
            rng.normal(0, fan_in**-0.5, (fan_in, NUM_FILTERS)),
            rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1. Empty text is scored as one padding chunk."""
        probability_udf = make_row_udf(lambda: self.probability, "double")
        return docs.withColumn("score", probability_udf(text_bytes()))

    def probability(self, text: bytes) -> float:
        """Score one text, processing its chunks in batches to limit memory use."""
        starts = compute_chunk_starts(len(text))
        activation_sum = np.zeros(HIDDEN_UNITS)
        for offset in range(0, len(starts), _CHUNKS_PER_PASS):
            _, feature_maps = self._convolve(
                extract_chunks(text, starts[offset : offset + _CHUNKS_PER_PASS])
            )
            activation_sum += self._read(feature_maps.max(axis=0)).sum(axis=0)
        return _sigmoid(
            activation_sum / len(starts) @ self.output + self.output_bias
        ).item()

    def gradient(
        self, chunks: np.ndarray, chunk_counts: np.ndarray, labels: np.ndarray
    ) -> tuple:
        """Compute the gradient of the mean log loss, given ``chunk_counts`` chunks per document."""
        windows, feature_maps = self._convolve(chunks)
        max_pooled = feature_maps.max(axis=0)
        activations = self._read(max_pooled)
        mean_pooled = (
            np.add.reduceat(activations, compute_offsets(chunk_counts))
            / chunk_counts[:, None]
        )
        d_logit = (
            _sigmoid(mean_pooled @ self.output + self.output_bias) - labels
        ) / len(labels)

        d_activations = np.repeat(
            np.outer(d_logit / chunk_counts, self.output), chunk_counts, axis=0
        )
        d_activations = (d_activations * (activations > 0)).astype(max_pooled.dtype)
        d_max_pooled = d_activations @ self.hidden.T
        # Max pooling propagates the gradient only to each filter's argmax window.
        max_idx = (feature_maps == max_pooled).argmax(axis=0)
        chunk_idx = np.arange(len(chunks))[:, None]
        d_filters = np.einsum("cfi,cf->if", windows[max_idx, chunk_idx], d_max_pooled)
        byte_ids = sliding_window_view(chunks, KERNEL_BYTES, axis=1)[chunk_idx, max_idx]
        num_taps = NUM_FILTERS * KERNEL_BYTES
        byte_tap_idx = byte_ids.reshape(-1, num_taps).astype(
            np.intp
        ) * num_taps + np.arange(num_taps)
        d_byte_taps = np.bincount(
            byte_tap_idx.ravel(),
            d_max_pooled.repeat(KERNEL_BYTES),
            (_PADDING_ID + 1) * num_taps,
        )
        d_embedding = d_byte_taps.reshape(-1, num_taps) @ self.filters.T.reshape(
            num_taps, EMBEDDING_SIZE
        )
        d_hidden = max_pooled.T @ d_activations, d_activations.sum(axis=0)
        return (
            d_embedding,
            d_filters,
            *d_hidden,
            mean_pooled.T @ d_logit,
            d_logit.sum(keepdims=True),
        )

    def _convolve(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded windows and feature maps, indexed by position and then by chunk."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        windows = np.ascontiguousarray(windows.transpose(1, 0, 2))
        feature_maps = windows.reshape(-1, len(self.filters)) @ self.filters
        return windows, feature_maps.reshape(CHUNK_STRIDE, len(chunks), NUM_FILTERS)

    def _read(self, max_pooled: np.ndarray) -> np.ndarray:
        return np.maximum(max_pooled @ self.hidden + self.hidden_bias, 0)


def compute_chunk_starts(size: int) -> np.ndarray:
    """Return chunk offsets for a text of ``size`` bytes, aligning the last chunk to its end."""
    last_start = max(size - CHUNK_BYTES, 0)
    return np.minimum(np.arange(0, last_start + CHUNK_STRIDE, CHUNK_STRIDE), last_start)


def extract_chunks(text: bytes, starts: np.ndarray) -> np.ndarray:
    """Return one row of byte ids per chunk. Only texts shorter than a chunk are padded."""
    if len(text) < CHUNK_BYTES:
        return np.array(
            [[*text, *[_PADDING_ID] * (CHUNK_BYTES - len(text))]], np.uint16
        )
    return np.frombuffer(text, np.uint8)[
        starts[:, None] + np.arange(CHUNK_BYTES)
    ].astype(np.uint16)


def train_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_chunks: int = MAX_TRAINING_CHUNKS,
    steps: int = 800,
    seed: int = 0,
) -> QualityNetwork:
    """Fit the network to the 0/1 ``column`` of ``labels``.

    Training uses at most ``max_documents`` documents, with up to ``max_chunks`` evenly spaced
    chunks from each. Returns an untrained network if there are no labelled documents.
    """

    def sample_chunks(text: bytes) -> bytes:
        starts = compute_chunk_starts(len(text))
        num_chunks = min(len(starts), max_chunks)
        midpoints = (2 * np.arange(num_chunks) + 1) * len(starts) // (2 * num_chunks)
        return extract_chunks(text, starts[midpoints]).tobytes()

    sample_df = sample_labelled_documents(docs, labels, column, max_documents, seed)
    chunks_col = make_row_udf(lambda: sample_chunks, "binary")(text_bytes())
    rows = sorted(
        sample_df.select("doc_id", "label", chunks_col.alias("chunks")).collect()
    )
    examples = [
        np.frombuffer(row.chunks, np.uint16).reshape(-1, CHUNK_BYTES) for row in rows
    ]
    return fit(examples, np.array([row.label for row in rows]), steps, seed)


def fit(
    examples: list[np.ndarray],
    labels: np.ndarray,
    steps: int,
    seed: int,
    learning_rate: float = 0.01,
) -> QualityNetwork:
    """Minimize the log loss of chunked documents with Adam, decaying the learning rate to zero."""
    rng = np.random.default_rng(seed)
    network = QualityNetwork.untrained(rng)
    if not examples:
        return network
    chunks = np.concatenate(examples)
    chunk_counts = np.array([len(example) for example in examples])
    offsets = compute_offsets(chunk_counts)
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in network]
    for step in range(1, steps + 1):
        batch_idx = rng.choice(
            len(labels), min(_BATCH_DOCUMENTS, len(labels)), replace=False
        )
        # Resample a few chunks per step to estimate each document's mean and reduce overfitting.
        sample_counts = np.minimum(chunk_counts[batch_idx], _BATCH_CHUNKS)
        doc_idx = np.repeat(batch_idx, sample_counts)
        batch_chunks = chunks[offsets[doc_idx] + rng.integers(chunk_counts[doc_idx])]
        grads = network.gradient(batch_chunks, sample_counts, labels[batch_idx])
        step_size = (
            learning_rate
            * min(1, 2 - 2 * step / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, grad, (first_moment, second_moment) in zip(network, grads, moments):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logit))
