"""Shingling, MinHash signatures and near-duplicate clustering within a bounded block of documents."""

import math
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockroom.llm.words import (
    chain_hashes,
    distinct,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

_SHINGLE_BATCH_SIZE = 1 << 15
# Allowed shortfall in signature agreement, in standard deviations. Rejects under 1 in 100,000 pairs at the threshold.
_SIGNATURE_TOLERANCE = 4.75


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH that links texts whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    A pair with similarity s collides in at least one band with probability ``1 - (1 - s ** band_rows) ** bands``.
    With the defaults, the false negative rate is 2 in 100,000 at similarity 0.75 and 1 in ten million at 0.8.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    band_rows: int = 5
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text.

        A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
        """
        words = split_words(pc.ascii_lower(texts))
        width = self.shingle_words
        starts = lengths_to_offsets(words.counts + width)
        padded_hashes = np.zeros(starts[-1] + width, np.uint64)
        padded_hashes[concat_ranges(starts[:-1], words.counts)] = hash_strings(
            words.vocabulary
        )[words.ids]
        shingles = reduce(
            chain_hashes,
            (padded_hashes[offset : starts[-1] + offset] for offset in range(width)),
        )
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        return [
            distinct(shingles[start : start + count])
            for start, count in zip(starts, counts)
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature using ``bands * band_rows`` multiply-add-shift hash functions."""
        keys = np.concatenate(shingle_sets) >> np.uint64(32)
        offsets = lengths_to_offsets([len(s) for s in shingle_sets])
        min_hashes = np.full(
            (len(self._functions), len(shingle_sets)),
            np.iinfo(np.uint64).max,
            np.uint64,
        )
        for batch_start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            batch = keys[batch_start : batch_start + _SHINGLE_BATCH_SIZE]
            batch_offsets = np.clip(offsets - batch_start, 0, len(batch))
            set_indices = np.flatnonzero(np.diff(batch_offsets))
            starts = batch_offsets[set_indices]
            hashes = np.empty_like(batch)
            batch_mins = []
            for factor, addend in self._functions:
                np.add(np.multiply(batch, factor, out=hashes), addend, out=hashes)
                batch_mins.append(np.minimum.reduceat(hashes, starts))
            min_hashes[:, set_indices] = np.minimum(
                min_hashes[:, set_indices], batch_mins
            )
        return np.ascontiguousarray(min_hashes.T >> np.uint64(32), np.uint32)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Compute each signature's LSH bucket keys by hashing every band with its band id."""
        rows = signatures.reshape(len(signatures), self.band_rows, self.bands).astype(
            np.uint64
        )
        band_ids = np.arange(1, self.bands + 1, dtype=np.uint64)
        return reduce(chain_hashes, rows.transpose(1, 0, 2), band_ids).view(np.int64)

    def merge_linked(
        self,
        components: np.ndarray,
        signatures: np.ndarray,
        shingle_sets: list[np.ndarray],
    ) -> np.ndarray:
        """Merge components linked within this block and return the smallest reachable component id for each set.

        Exact similarity is computed only for pairs that share a band, have enough matching signature values
        and aren't already connected. A thousand near duplicates therefore take about a thousand comparisons.
        """
        _, inverse, sizes = np.unique(
            components, return_inverse=True, return_counts=True
        )
        components, pending = components.copy(), np.lexsort(
            [components, sizes[inverse]]
        )
        while len(pending) > 1:
            current, pending = pending[0], pending[1:]
            others = pending[components[pending] != components[current]]
            if not len(others):
                break
            hash_matches = signatures[others] == signatures[current]
            shares_band = (
                hash_matches.reshape(len(others), self.band_rows, self.bands)
                .all(axis=1)
                .any(axis=1)
            )
            candidates = others[shares_band][
                hash_matches[shares_band].sum(axis=1) >= self._least_agreement
            ]
            if len(candidates):
                linked = candidates[
                    self._confirmed(
                        shingle_sets[current],
                        [shingle_sets[other] for other in candidates],
                    )
                ]
                ids_to_merge = np.append(components[linked], components[current])
                components[np.isin(components, ids_to_merge)] = ids_to_merge.min()
        return components

    def _confirmed(
        self, shingles: np.ndarray, candidate_sets: list[np.ndarray]
    ) -> np.ndarray:
        candidate_shingles = np.concatenate(candidate_sets)
        sizes = np.array([len(s) for s in candidate_sets])
        is_shared = pc.is_in(pa.array(candidate_shingles), pa.array(shingles)).to_numpy(
            zero_copy_only=False
        )
        intersection_sizes = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return 100 * intersection_sizes >= self.percent * (
            len(shingles) + sizes - intersection_sizes
        )

    @cached_property
    def _functions(self) -> np.ndarray:
        num_hashes = self.bands * self.band_rows
        return np.random.default_rng(self.seed).integers(
            1 << 64, size=(num_hashes, 2), dtype=np.uint64
        )

    @property
    def _least_agreement(self) -> float:
        num_hashes = self.bands * self.band_rows
        threshold = self.percent / 100
        return num_hashes * threshold - _SIGNATURE_TOLERANCE * math.sqrt(
            num_hashes * threshold * (1 - threshold)
        )
