"""Block-max WAND over the posting lists of one shard.

See Broder et al., "Efficient Query Evaluation using a Two-Level Retrieval Process" (2003), and
Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). WAND advances one
cursor at a time, which is too slow in Python, so each pruning check is vectorized over all of a shard's
pivots. The checks use quantized scores (impacts), rounded up to whole *steps* or to finer *parts* of a step,
because small integers are fast to sum. Impacts are used only for pruning. The remaining documents are
fully scored, so the result is exact.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from stockroom.llm.words import lengths_to_offsets, concat_ranges, run_start_mask

BLOCK_DOCS = 8
# Lists covering more than this fraction of a shard's documents are stored densely for skipping. Shorter ones are cheaper to scan.
LONG_LIST_FRACTION = 1 / 32

# Lists are non-essential (lagging) while their max scores sum to less than this fraction of the threshold.
# A higher value would make most documents pivots.
_LAGGING_FRACTION = 0.25
# Higher limit that applies when it makes all long lists non-essential, so none has to be summed.
_ALL_LAGGING_FRACTION = 0.8
# Long lists are summed in groups whose total steps fit in one byte. Tighter bounds are measured in parts of a step.
_GROUP_SIZE = 8
_PARTS = 8
_LONG_STEPS = 255 // _GROUP_SIZE
_SHORT_STEPS = 1 << 10
# The step size is based on this quantile of long-list scores, so a few outliers don't loosen every bound.
_UNCLIPPED_FRACTION = 0.995
# Postings per short-list chunk. Fixed-size chunks are much faster to fetch than whole lists.
_CHUNK_SIZE = 8
# Up to this many documents, scoring in a loop is faster than vectorized scoring.
_DOCS_ONE_BY_ONE = 32
# Sized to keep the working arrays in the CPU cache.
_TILE_DOCS = 1024
_QUERY_BATCH_SIZE = 32
_POSTINGS_BATCH_SIZE = 1 << 16
# Memory limits. Long lists that don't fit in the dense table are treated as short lists.
_TABLE_CELLS = 1 << 24
_PAIRS_AT_ONCE = 1 << 23


class ScoredPostingLists:
    """Posting lists with each posting's contribution to its document's score.

    List ``i`` has ``lengths[i]`` postings. Scores must be positive and sum without rounding error, so
    that an upper bound is never below the exact score.
    """

    def __init__(
        self, doc_count: int, lengths: np.ndarray, docs: np.ndarray, scores: np.ndarray
    ):
        self._places = _round_up(
            doc_count, -(-doc_count // _TILE_DOCS) * 8 * BLOCK_DOCS
        )
        self._index_documents(lengths, docs, scores)
        long_list_ids = np.flatnonzero(lengths > max(doc_count * LONG_LIST_FRACTION, 1))
        is_long = np.zeros(len(lengths), bool)
        is_long[
            long_list_ids[
                np.argsort(-lengths[long_list_ids])[: _TABLE_CELLS // self._places]
            ]
        ] = True
        in_long_list = np.repeat(is_long, lengths)
        score_quantile = (
            np.quantile(scores[in_long_list], _UNCLIPPED_FRACTION, overwrite_input=True)
            if is_long.any()
            else 0
        )
        # The sum of a document's impacts, in parts, must fit in 32 bits.
        max_steps = min(
            _SHORT_STEPS, 2**31 / _PARTS / np.diff(self._doc_offsets).max(initial=1)
        )
        self._step = (
            max(
                score_quantile / (_LONG_STEPS - 1 / _PARTS),
                scores.max(initial=0) / max_steps,
            )
            or 1
        )

        # Clip long-list impacts to the dense table's range and store the excess as a short list.
        impacts = (
            np.divide(
                scores,
                self._step / _PARTS,
                np.empty(len(scores), np.uint16),
                casting="unsafe",
            )
            + 1
        )
        clipped = np.minimum(impacts[in_long_list], _LONG_STEPS * _PARTS).astype(
            np.uint8
        )
        impacts[in_long_list] -= clipped
        self._lay_out_long(
            lengths, np.flatnonzero(is_long), docs[in_long_list], clipped
        )
        self._lay_out_short(
            lengths_to_offsets(impacts > 0)[lengths_to_offsets(lengths)],
            docs[impacts > 0],
            impacts[impacts > 0],
        )
        self.evaluated = 0

    def top(
        self, list_ids: np.ndarray, k: int, min_score: float = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` documents, including ties, and their scores summed over the distinct ``list_ids``.

        ``min_score`` is a score that ``k`` documents elsewhere are known to reach. Documents below it are excluded.
        """
        results = self.top_of_each(
            np.array([0, len(list_ids)]), list_ids, k, np.array([min_score], float)
        )
        return next(results, (0, np.zeros(0, int), np.zeros(0)))[1:]

    def top_of_each(
        self, offsets: np.ndarray, list_ids: np.ndarray, k: int, min_scores: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the index and ``top`` result of each query with matches. ``offsets`` delimit the queries in ``list_ids``."""
        batch_size = max(1, _PAIRS_AT_ONCE // max(self._places, 4 * _TILE_DOCS))
        for start in range(0, len(min_scores), batch_size):
            batch_offsets = offsets[start : start + batch_size + 1]
            results = self._top_of_some(
                batch_offsets - batch_offsets[0],
                list_ids[batch_offsets[0] : batch_offsets[-1]],
                k,
                min_scores[start : start + batch_size],
            )
            yield from (
                (start + query, docs, scores)
                for query, docs, scores in results
                if len(docs)
            )

    def _index_documents(
        self, lengths: np.ndarray, docs: np.ndarray, scores: np.ndarray
    ) -> None:
        """Build the forward index (postings sorted by document) used for exact scoring."""
        self._doc_offsets = lengths_to_offsets(
            np.bincount(docs, minlength=self._places)
        )
        order = np.argsort(docs.astype(np.min_scalar_type(self._places)), kind="stable")
        self._doc_lists = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)[
            order
        ]
        self._doc_scores, self._is_asked = scores[order], np.zeros(len(lengths), bool)

    def _lay_out_long(
        self,
        lengths: np.ndarray,
        list_ids: np.ndarray,
        docs: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        """Build a dense byte table with one row per list, sorted by ascending max impact, and a final zero row to pad groups."""
        self._rows = np.full(len(lengths), -1, np.int32)
        max_impacts = np.maximum.reduceat(
            impacts, lengths_to_offsets(lengths[list_ids])[:-1]
        )
        self._rows[list_ids[np.argsort(max_impacts)]] = np.arange(len(list_ids))
        self._parts = np.zeros((len(list_ids) + 1, self._places), np.uint8)
        self._parts.ravel()[
            np.repeat(self._rows[list_ids] * self._places, lengths[list_ids]) + docs
        ] = impacts
        table = (self._parts + (_PARTS - 1)) // _PARTS
        self._tiles = (
            table.reshape(len(table), -(-self._places // _TILE_DOCS), -1)
            .swapaxes(0, 1)
            .copy()
        )
        self._block_max = np.maximum.reduce(
            [table[:, offset::BLOCK_DOCS] for offset in range(BLOCK_DOCS)]
        )
        self._list_max, self._doc_max = self._block_max.max(axis=1), int(
            table.sum(axis=0, dtype=np.uint32).max()
        )

    def _lay_out_short(
        self, offsets: np.ndarray, docs: np.ndarray, impacts: np.ndarray
    ) -> None:
        """Store short lists as chunks of (document, impact) pairs, zero-padding the last chunk of each list."""
        lengths = np.diff(offsets)
        self._short_max = np.zeros(len(lengths), impacts.dtype)
        self._short_max[lengths > 0] = np.maximum.reduceat(
            impacts, offsets[:-1][lengths > 0]
        )
        self._chunk_offsets = lengths_to_offsets(-(-lengths // _CHUNK_SIZE)).astype(
            np.int32
        )
        pairs = np.zeros(
            (self._chunk_offsets[-1] * _CHUNK_SIZE, 2),
            np.uint16 if self._places <= 1 << 16 else np.uint32,
        )
        positions = concat_ranges(self._chunk_offsets[:-1] * _CHUNK_SIZE, lengths)
        pairs[:, 0][positions], pairs[:, 1][positions] = docs, impacts
        self._chunks = pairs.reshape(-1, 2 * _CHUNK_SIZE)

    def _top_of_some(
        self, offsets: np.ndarray, list_ids: np.ndarray, k: int, min_scores: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        rows = self._rows.take(list_ids)
        min_steps = np.maximum(min_scores / self._step, 1 / _PARTS)
        short_max = self._short_max.take(list_ids)
        long_idx = np.flatnonzero(rows >= 0)
        short_idx = np.flatnonzero(short_max > 0)
        short_list_ids = list_ids.take(short_idx)
        short_offsets = short_idx.searchsorted(offsets)
        long_offsets = long_idx.searchsorted(offsets)
        starts = long_offsets[:-1]
        stops = long_offsets[1:]
        counts = np.diff(long_offsets)
        rows = (
            np.sort(
                np.repeat(np.arange(len(counts)) << 32, counts) | rows.take(long_idx)
            )
            & 0xFFFFFFFF
        )

        # Lists can be non-essential only while their max scores sum to less than the threshold. The rest are
        # essential: a document that appears in none of them can't reach the top k and is never a pivot.
        # Bounds are also capped at the shard's highest per-document total, which lets long queries skip short texts.
        max_prefix_sums = lengths_to_offsets(self._list_max.take(rows))
        long_bounds = np.minimum(
            max_prefix_sums[stops] - max_prefix_sums[starts], self._doc_max
        )
        splits = (
            np.searchsorted(
                max_prefix_sums, max_prefix_sums[starts] + _LAGGING_FRACTION * min_steps
            )
            - 1
        )
        splits = stops - np.clip(_round_up(stops - splits, _GROUP_SIZE), 0, counts) * (
            long_bounds >= _ALL_LAGGING_FRACTION * min_steps
        )
        nonessential_bounds = np.minimum(
            max_prefix_sums[splits] - max_prefix_sums[starts], long_bounds
        )
        queries_to_sum = np.flatnonzero(splits < stops)
        essential_sums = self._add_rows(
            rows, splits[queries_to_sum], stops[queries_to_sum]
        )
        query_to_sum_row = np.full(len(counts), -1)
        long_bounds[queries_to_sum], query_to_sum_row[queries_to_sum] = essential_sums[
            :-1
        ].max(axis=1) + nonessential_bounds[queries_to_sum], np.arange(
            len(queries_to_sum)
        )

        # Skip reading the short lists of queries that can't reach their minimum score even with those lists' max impacts.
        required_impacts = (min_steps - long_bounds) * _PARTS
        short_bounds = np.diff(
            lengths_to_offsets(short_max.take(short_idx))[short_offsets]
        )
        active_queries = np.flatnonzero(short_bounds >= required_impacts)
        short_counts = np.diff(short_offsets)[active_queries]
        postings = self._read(
            lengths_to_offsets(short_counts),
            short_list_ids.take(
                concat_ranges(short_offsets[active_queries], short_counts)
            ),
        )
        for query, (docs, impacts) in zip(active_queries.tolist(), postings):
            short_impacts = np.zeros(self._places, np.uint32)
            np.add.at(short_impacts, docs, impacts)
            if int(short_impacts[short_impacts.argmax()]) < required_impacts[query]:
                continue
            essential_impacts = np.multiply(
                essential_sums[query_to_sum_row[query]], _PARTS, dtype=np.uint32
            )
            essential_impacts += short_impacts
            (pivots,) = (
                essential_impacts
                >= max(int((min_steps[query] - nonessential_bounds[query]) * _PARTS), 1)
            ).nonzero()
            if len(pivots):
                query_list_ids = list_ids[offsets[query] : offsets[query + 1]]
                query_rows = rows[starts[query] : stops[query]]
                num_nonessential = splits[query] - starts[query]
                yield query, *self._best(
                    pivots,
                    essential_impacts,
                    short_impacts,
                    query_list_ids,
                    query_rows,
                    num_nonessential,
                    k,
                    min_scores[query],
                )

    def _best(
        self,
        pivots: np.ndarray,
        essential_impacts: np.ndarray,
        short_impacts: np.ndarray,
        list_ids: np.ndarray,
        rows: np.ndarray,
        num_nonessential: int,
        k: int,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one query's top ``k`` documents among ``pivots``, and their scores.

        ``rows`` are the table rows of the query's long lists, of which the first ``num_nonessential`` are
        non-essential. ``essential_impacts`` holds each document's total from all other lists, and
        ``short_impacts`` the portion of it from short lists, both in parts of a step.
        """
        # Prune with each pivot's block-max bound first, then with the tighter bound from its own postings.
        upper_bounds = essential_impacts.take(pivots) / _PARTS + _column_sums(
            self._block_max, rows[:num_nonessential], pivots // BLOCK_DOCS
        )
        pivots, threshold = self._promising(
            pivots, upper_bounds, list_ids, k, threshold, 32 * k
        )
        if len(pivots):
            upper_bounds = (
                short_impacts.take(pivots) + _column_sums(self._parts, rows, pivots)
            ) / _PARTS
            pivots, threshold = self._promising(
                pivots, upper_bounds, list_ids, k, threshold, 3 * k
            )
        if not len(pivots):
            return pivots, np.zeros(0)
        scores = self._evaluate(pivots, list_ids)
        is_top_k = scores >= max(threshold, self._kth(scores, k))
        return pivots[is_top_k], scores[is_top_k]

    def _add_rows(
        self, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return per-document sums, in steps, for each range of ``rows``, followed by a row of zeros."""
        num_tiles, _, width = self._tiles.shape
        sums = np.empty(
            (len(starts) + 1, num_tiles, width), np.min_scalar_type(self._doc_max)
        )
        sums[-1], batches = 0, list(_batches(rows, starts, stops))
        for tile_idx, tile in enumerate(self._tiles):
            for query_batch, groups in batches:
                totals = np.zeros((len(query_batch), width), sums.dtype)
                for group in groups:
                    totals[: group.shape[1]] += np.add.reduce(
                        tile.take(group, 0), 0, np.uint8
                    )
                sums[query_batch, tile_idx] = totals
        return sums.reshape(len(sums), -1)

    def _read(
        self, offsets: np.ndarray, list_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the documents and impacts of all postings in each query's short lists."""
        starts = self._chunk_offsets.take(list_ids)
        counts = self._chunk_offsets[1:].take(list_ids) - starts
        query_chunk_offsets = lengths_to_offsets(counts)[offsets]
        for batch_start, batch_stop in _iter_chunk_ranges(
            query_chunk_offsets, _POSTINGS_BATCH_SIZE // 4
        ):
            list_slice = slice(offsets[batch_start], offsets[batch_stop])
            chunk_idx = concat_ranges(starts[list_slice], counts[list_slice])
            for start, stop in pairwise(
                (
                    query_chunk_offsets[batch_start : batch_stop + 1]
                    - query_chunk_offsets[batch_start]
                ).tolist()
            ):
                pairs = self._chunks.take(chunk_idx[start:stop], 0).ravel()
                yield pairs[::2].astype(np.intp), pairs[1::2].astype(np.uint32)

    def _promising(
        self,
        pivots: np.ndarray,
        upper_bounds: np.ndarray,
        list_ids: np.ndarray,
        k: int,
        threshold: float,
        soft_limit: int,
    ) -> tuple[np.ndarray, float]:
        """Return the pivots whose upper bounds reach the threshold, and the updated threshold.

        If more than ``soft_limit`` qualify, first score the ``k`` with the highest bounds to raise the threshold.
        """
        candidates = pivots[upper_bounds >= threshold / self._step]
        if len(candidates) <= soft_limit:
            return candidates, threshold
        threshold = max(
            threshold,
            self._evaluate(
                pivots[np.argpartition(upper_bounds, -k)[-k:]], list_ids
            ).min(),
        )
        return pivots[upper_bounds >= threshold / self._step], threshold

    def _evaluate(self, docs: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        """Compute exact scores for ``docs``, reading only their postings from the forward index."""
        self.evaluated += len(docs)
        starts = self._doc_offsets.take(docs)
        stops = self._doc_offsets[1:].take(docs)
        self._is_asked.put(list_ids, True)
        if len(docs) <= _DOCS_ONE_BY_ONE:
            scores = [
                self._shared(span).sum()
                for span in map(slice, starts.tolist(), stops.tolist())
            ]
        else:
            lengths = stops - starts
            scores = np.empty(len(docs))
            for batch_start, batch_stop in _iter_chunk_ranges(
                lengths_to_offsets(lengths), _POSTINGS_BATCH_SIZE
            ):
                matched_scores = self._shared(
                    concat_ranges(
                        starts[batch_start:batch_stop], lengths[batch_start:batch_stop]
                    )
                )
                scores[batch_start:batch_stop] = np.add.reduceat(
                    matched_scores,
                    lengths_to_offsets(lengths[batch_start:batch_stop])[:-1],
                )
        self._is_asked.put(list_ids, False)
        return np.asarray(scores)

    def _shared(self, postings: np.ndarray | slice) -> np.ndarray:
        """Return the scores of ``postings`` in the forward index, with 0 for those whose list is not in the query."""
        return self._doc_scores[postings] * self._is_asked.take(
            self._doc_lists[postings]
        )

    @staticmethod
    def _kth(scores: np.ndarray, k: int) -> float:
        return np.partition(scores, -k)[-k] if len(scores) >= k else 0


def _batches(
    rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Yield query batches with their ``rows`` split into groups. Each group has one column per query with rows remaining."""
    queries = np.argsort(starts - stops)
    for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries[batch_start : batch_start + _QUERY_BATCH_SIZE]
        positions = starts[batch] + np.arange(
            _round_up(stops[batch[0]] - starts[batch[0]], _GROUP_SIZE)
        ).reshape(-1, _GROUP_SIZE, 1)
        in_range = positions < stops[batch]
        groups = np.where(in_range, rows.take(positions, mode="clip"), -1)
        yield batch, [
            group[:, :num_active].copy()
            for group, num_active in zip(groups, in_range[:, 0].sum(axis=1))
        ]


def _column_sums(
    table: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Sum the given ``columns`` over ``rows``. Reading whole rows is faster than single cells unless there are few columns."""
    if 16 * len(columns) > table.shape[1]:
        return np.add.reduce(table.take(rows, 0), 0, np.uint32).take(columns)
    return np.add.reduce(
        table.take(columns[:, None] + rows * table.shape[1]), 1, np.uint32
    )


def _iter_chunk_ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Split the items delimited by ``offsets`` into (start, stop) ranges spanning at most ``size`` plus one item."""
    return pairwise(
        [*run_start_mask(offsets[:-1] // size).nonzero()[0], len(offsets) - 1]
    )


def _round_up(values: np.ndarray | int, multiple: int) -> np.ndarray | int:
    return -(-values // multiple) * multiple
