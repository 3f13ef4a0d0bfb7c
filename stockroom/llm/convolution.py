"""A small convolutional text classifier in NumPy: embeddings, filters of several widths, max pooling.

See Kim, "Convolutional Neural Networks for Sentence Classification" (2014), and for k-max pooling,
Kalchbrenner et al., "A Convolutional Neural Network for Modelling Sentences" (2014).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from stockroom.llm.learning import Adam, sigmoid
from stockroom.llm.words import (
    TokenizedTexts,
    chain_hashes,
    distinct,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

# Longer token sequences are convolved in chunks.
_WINDOWS_AT_ONCE = 1 << 13
# Activations within this tolerance are pooled as one, so a repeated phrase counts once despite rounding error.
_ACTIVATION_TOLERANCE = 1e-4


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters.

    A word's embedding is the sum of its hash embeddings: one for the whole word and one for each prefix
    length in ``stems``, so that unseen forms of a known stem still contribute. With max pooling, a single
    word can determine the prediction, which makes collisions costly. Hashes are therefore not bucketed into
    a small table: the ``max_embeddings`` most discriminative hashes get a row, and all others map to zero.

    Pooling keeps each filter's top ``maxima`` activations, so that several suspicious words outweigh one.
    """

    stems: tuple[int, ...] = (4, 5, 6)
    max_embeddings: int = 50_000
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    maxima: int = 2
    steps: int = 500
    batch_texts: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.05
    weight_decay: float = 0.001


@dataclass(frozen=True)
class Network:
    """Trained weights.

    ``embeddings`` has a row for each of the sorted ``hashes``, followed by a zero row. ``weights`` has a row
    for each filter and a column for each of its top-k activations.
    """

    stems: tuple[int, ...]
    hashes: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @property
    def reach(self) -> int:
        """The maximum filter width, in words. Narrower filters are zero-padded to this width."""
        return self.filters.shape[1] // self.embeddings.shape[1]

    def rows_of(self, hashes: np.ndarray) -> np.ndarray:
        """Look up each hash's row index in ``embeddings``. Unknown hashes map to the zero row."""
        indices = pc.index_in(
            pa.array(hashes.ravel()), pa.array(self.hashes)
        ).fill_null(len(self.hashes))
        return indices.to_numpy().reshape(hashes.shape)

    def logits(self, tokens: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
        """Compute the log-odds of class 1 for each text, given the ``word_hashes`` of the vocabulary."""
        vectors = np.vstack(
            [
                self.embeddings.take(self.rows_of(hashes), axis=0).sum(axis=0),
                self.embeddings[-1],
            ]
        )
        padded_ids, offsets = _concat_with_padding(
            tokens.ids, tokens.counts, self.reach
        )
        k = self.weights.shape[1]
        chunk_text_indices = []
        chunk_maxima = []
        for start in range(0, offsets[-1], _WINDOWS_AT_ONCE):
            end = min(start + _WINDOWS_AT_ONCE, offsets[-1])
            windows = _sliding_windows(
                vectors.take(padded_ids[start : end + self.reach - 1], axis=0),
                self.reach,
            )
            text_indices = np.arange(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, end),
            )
            chunk_maxima.append(
                _k_max_pool(
                    self.filters @ windows.T,
                    np.maximum(offsets[text_indices] - start, 0),
                    k,
                )
            )
            chunk_text_indices.append(text_indices)
        candidates = np.concatenate(chunk_maxima, axis=1).reshape(len(self.filters), -1)
        pooled = _k_max_pool(
            candidates,
            k * np.flatnonzero(run_start_mask(np.concatenate(chunk_text_indices))),
            k,
        )
        hidden = np.maximum(pooled + self.filter_biases[:, None, None], 0)
        return (
            np.einsum("ftm,fm->t", hidden, self.weights, dtype=np.float64) + self.bias
        )


def word_hashes(vocabulary: pa.Array, stem_lengths: tuple[int, ...]) -> np.ndarray:
    """Hash the vocabulary, returning one row for whole words followed by one row per stem length."""
    rows = [hash_strings(vocabulary)]
    for length in stem_lengths:
        prefixes = pc.utf8_slice_codeunits(vocabulary, 0, length).dictionary_encode()
        rows.append(
            chain_hashes(hash_strings(prefixes.dictionary), length)[
                prefixes.indices.to_numpy()
            ]
        )
    return np.stack(rows)


def train_network(
    tokens: TokenizedTexts,
    hashes: np.ndarray,
    labels: np.ndarray,
    train_indices: np.ndarray,
    settings: NetworkSettings,
    seed: int,
) -> Network:
    """Train a network on the texts at ``train_indices``, using class-balanced mini-batches.

    If either class has no examples, the network returns a logit of 0 for every input.
    """
    rng = np.random.default_rng(seed)
    class_indices = [train_indices[labels[train_indices] == label] for label in (0, 1)]
    network = _initialize_network(
        *_select_informative_hashes(
            tokens, hashes, class_indices, settings.max_embeddings
        ),
        settings,
        rng,
    )
    if not all(map(len, class_indices)):
        network.weights[:] = 0
        return network
    embedding_rows = np.column_stack(
        [network.rows_of(hashes), np.full(len(hashes), len(network.hashes))]
    )
    filter_mask = network.filters != 0
    optimizer = Adam(
        [network.filters, network.filter_biases, network.weights, network.bias]
    )
    for step in range(settings.steps):
        batch = np.concatenate(
            [
                rng.choice(indices, settings.batch_texts // 2)
                for indices in class_indices
            ]
        )
        lengths = tokens.offsets[batch + 1] - tokens.offsets[batch]
        padded_ids, offsets = _concat_with_padding(
            tokens.ids[concat_ranges(tokens.offsets[batch], lengths)],
            lengths,
            network.reach,
        )
        input_rows = embedding_rows.take(padded_ids, axis=1)

        # Gradients only flow through the top-k windows per text and filter, so only those are kept.
        top_positions, valid_mask = _select_top_windows(network, input_rows, offsets)
        top_rows = input_rows[:, top_positions[..., None] + np.arange(network.reach)]
        windows = (
            network.embeddings[top_rows].sum(axis=0).reshape(*top_positions.shape, -1)
        )
        activations = np.einsum("tfmw,fw->tfm", windows, network.filters)
        hidden = (
            np.maximum(activations + network.filter_biases[:, None], 0) * valid_mask
        )
        grad_logits = (
            sigmoid(np.tensordot(hidden, network.weights) + network.bias)
            - labels[batch]
        ) / len(batch)
        grad_hidden = (
            grad_logits[:, None, None] * network.weights * (hidden > 0)
        ).astype(np.float32)
        grad_embeddings = (grad_hidden[..., None] * network.filters[:, None]).reshape(
            *top_rows.shape[1:], -1
        )
        grad_filters = np.einsum("tfm,tfmw->fw", grad_hidden, windows) * filter_mask

        lr_scale = 1 - step / settings.steps
        weight_decay = settings.weight_decay
        np.subtract.at(
            network.embeddings,
            top_rows,
            settings.embedding_rate * lr_scale * grad_embeddings[None],
        )
        network.embeddings[-1] = 0
        grad_weights = (
            np.tensordot(grad_logits, hidden, 1) + weight_decay * network.weights
        )
        gradients = [
            grad_filters + weight_decay * network.filters,
            grad_hidden.sum(axis=(0, 2)),
            grad_weights,
            grad_logits.sum(),
        ]
        optimizer.step(gradients, settings.learning_rate * lr_scale)
    return network


def _select_informative_hashes(
    tokens: TokenizedTexts, hashes: np.ndarray, class_indices: list, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes to embed and the smoothed log ratios of their per-class document frequencies."""
    unique_hashes, hash_indices = np.unique(hashes, return_inverse=True)
    doc_counts = np.zeros((2, len(unique_hashes)))
    for label, indices in enumerate(class_indices):
        for text_index in indices:
            doc_counts[
                label,
                hash_indices[
                    :,
                    tokens.ids[
                        tokens.offsets[text_index] : tokens.offsets[text_index + 1]
                    ],
                ],
            ] += 1
    class_sizes = np.array([[len(indices) + 1] for indices in class_indices])
    rates = doc_counts / class_sizes + 10 / class_sizes.sum()
    log_ratios = np.log(rates[1] / rates[0])
    total_counts = doc_counts.sum(axis=0)
    top_indices = np.argsort(
        -np.abs(log_ratios) * np.sqrt(total_counts) * (total_counts > 1), kind="stable"
    )[:limit]
    selected = distinct(top_indices[total_counts[top_indices] > 1])
    return unique_hashes[selected], log_ratios[selected]


def _initialize_network(
    hashes: np.ndarray, log_ratios: np.ndarray, settings: NetworkSettings, rng
) -> Network:
    """Initialize small random weights, with log ratios in the first embedding dimension and filters weighted toward it.

    With fully random initialization, pooling rarely selects the few informative words in a long text.
    """
    embeddings = np.zeros((len(hashes) + 1, settings.dimensions), np.float32)
    embeddings[:-1] = rng.normal(0, 0.02, embeddings[:-1].shape)
    embeddings[:-1, 0] = log_ratios / (1 + len(settings.stems))
    widths = np.repeat(settings.widths, settings.filters_per_width)
    filters = rng.normal(
        0, 0.1, (len(widths), widths.max(), settings.dimensions)
    ).astype(np.float32)
    filters[:, :, 0] += 1 / widths[:, None]
    filters[np.arange(widths.max()) >= widths[:, None]] = 0
    weights = np.full((len(widths), settings.maxima), 0.1 / settings.maxima, np.float32)
    biases = -rng.uniform(0, 1, len(widths)).astype(np.float32)
    biases *= np.abs(log_ratios).max(initial=0) / 2
    return Network(
        settings.stems,
        hashes,
        embeddings,
        filters.reshape(len(widths), -1),
        biases,
        weights,
        np.zeros(()),
    )


def _concat_with_padding(
    token_ids: np.ndarray, lengths: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts with -1 padding so that no window spans two. Returns the padded ids and per-text window offsets."""
    offsets = lengths_to_offsets(lengths + window_size)
    padded_ids = np.full(offsets[-1] + window_size - 1, -1)
    padded_ids[concat_ranges(offsets[:-1] + window_size - 1, lengths)] = token_ids
    return padded_ids, offsets


def _sliding_windows(vectors: np.ndarray, window_size: int) -> np.ndarray:
    """Return one flattened row per window of ``window_size`` consecutive vectors."""
    dimensions = vectors.shape[1]
    return np.ascontiguousarray(
        sliding_window_view(vectors.ravel(), window_size * dimensions)[::dimensions]
    )


def _k_max_pool(activations: np.ndarray, offsets: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` distinct values per row and column segment, in descending order and padded with -inf."""
    lengths = np.diff(offsets, append=activations.shape[1])
    maxima = [np.maximum.reduceat(activations, offsets, axis=1)]
    while len(maxima) < k:
        is_lower = activations < np.repeat(
            maxima[-1] - _ACTIVATION_TOLERANCE, lengths, axis=1
        )
        maxima.append(
            np.maximum.reduceat(
                np.where(is_lower, activations, -np.inf), offsets, axis=1
            )
        )
    return np.stack(maxima, axis=2)


def _select_top_windows(
    network: Network, input_rows: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top-k window positions per text and filter, and a validity mask. ``input_rows`` indexes the embeddings."""
    vectors = network.embeddings.take(input_rows, axis=0).sum(axis=0)
    activations = network.filters @ _sliding_windows(vectors, network.reach).T
    pooled = _k_max_pool(activations, offsets[:-1], network.weights.shape[1]).transpose(
        1, 0, 2
    )
    positions = [
        start + (activations[:, None, start:end] == values[..., None]).argmax(axis=2)
        for start, end, values in zip(offsets, offsets[1:], pooled)
    ]
    return np.stack(positions), pooled > -np.inf
