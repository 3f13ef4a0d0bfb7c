"""Exact top-k BM25 search over a sharded inverted index.

Documents are sharded by language and length, so each shard's score bounds are tight enough to prune
most queries early. Shards are searched with block-max WAND using corpus-wide statistics,
which makes their scores comparable and the merged result exact. They are searched in waves of increasing
size: results from earlier waves set the score threshold for later shards.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    floor,
    lit,
    log,
    log2,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)

from stockroom.llm.columns import (
    SLICE_BYTES,
    add_text_metrics,
    to_binary_array,
    hash_to_uniform,
    text_or_empty,
)
from stockroom.llm.wand import ScoredPostingLists
from stockroom.llm.words import (
    hash_strings,
    lengths_to_offsets,
    run_start_mask,
    slices_by_bytes,
    split_terms,
)
from stockroom.operators.frames import top_n_per_group, lookup_join, summarize
from stockroom.operators.ordering import group_ordered, sum_before
from stockroom.session import checkpoint, checkpoint_and_measure, new_scratch_path

# One row per shard. Documents are numbered by ascending length, which keeps block maxima tight. Term hash i has
# list_lengths[i] postings: a document index in ``docs`` and a term frequency in ``frequencies``, as 32-bit integers.
_SHARD_SCHEMA = """
    doc_ids array<long>, doc_lengths array<long>, terms array<long>, list_lengths array<long>,
    docs binary, frequencies binary
"""
_WAVE_GROWTH = 6
# Group keys are hashed into this many buckets to bound the table of group sizes.
_GROUPS = 1021
# Loading and preparing a shard costs as much as thousands of queries, so amortize it over several query blocks.
_BLOCKS_PER_PASS = 5
_POSTINGS_BATCH_SIZE = 1 << 16
# Term scores are rounded up to multiples of this, so sums are order-independent and identical texts tie exactly.
_SCORE_UNIT = 2.0**-32


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters. A score is the sum of ``idf * tf * (k1 + 1) / (tf + k1 * norm)`` over distinct query terms.

    ``idf`` is ``ln(1 + (N - df + 0.5) / (df + 0.5))``, and ``norm`` is ``1 - b + b * length / mean length``.
    """

    k1: float = 1.2
    b: float = 0.75


def build_index(
    docs: DataFrame,
    index_path: str,
    shard_postings: int = 3_000_000,
    by: Sequence[str] = (),
) -> None:
    """Index the ``text`` of ``docs`` in a new directory, with about ``shard_postings`` postings per shard.

    Terms are lowercased words without punctuation, identified by a 64-bit hash. Every row is a
    document, including duplicates. Rows without text count toward the statistics but never match. Rows
    with a null ``doc_id`` can't be identified in results and are dropped. Other columns are ignored.

    Documents with equal values in the ``by`` columns, such as language, are co-located. This speeds
    up searches when those columns separate vocabularies, and never affects the results.
    """
    first_wave_size = docs.sparkSession.sparkContext.defaultParallelism
    wave = floor(
        log(
            float(_WAVE_GROWTH),
            1 + (_WAVE_GROWTH - 1) * spark_partition_id() / first_wave_size,
        )
    )
    partitioned = _partition_by_group_and_length(docs.where("doc_id IS NOT NULL"), by)
    shards = partitioned.mapInArrow(
        partial(_build_shards, shard_postings), _SHARD_SCHEMA
    ).withColumn("wave", wave)
    # Rows are tens of megabytes, so the writer must check its buffer size after every row. Zstandard uses
    # streaming compression, whereas Snappy would buffer whole pages off-heap.
    writer = shards.write.options(
        **{"parquet.page.size.row.check.min": 1, "parquet.enable.dictionary": False}
    )
    writer.parquet(index_path, compression="zstd")


def search(
    index_path: str,
    queries: DataFrame,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    block_terms: int = 2_000_000,
) -> DataFrame:
    """Return the top ``k`` hits (1-based ``rank``, ``doc_id``, ``score``) for each query (``query_id``, ``text``).

    Ties are broken by ascending id. Only documents that share a term with the query match, so a null or
    empty query has no results. Rows with the same ``query_id``, including null, form one query.
    Other columns are ignored, and an empty index or query set returns no rows. Queries of any length are
    broadcast in blocks of at most ``block_terms`` terms plus one query; the index is read once per five blocks.
    """
    spark = queries.sparkSession
    shards = spark.read.parquet(index_path)
    doc_count, total_length, waves = shards.selectExpr(
        "coalesce(sum(size(doc_ids)), 0)",
        "sum(aggregate(doc_lengths, 0L, (total, length) -> total + length))",
        "sort_array(collect_set(wave))",
    ).first()
    numbered = group_ordered(
        _compute_query_term_weights(queries, shards, doc_count), [], ["query_id"]
    )
    numbered = numbered.add(query=sum_before("size(terms)")).rows
    numbered = numbered.withColumn("block", expr(f"query DIV {block_terms}"))
    numbered, metrics = checkpoint_and_measure(numbered, blocks="collect_set(block)")

    results_path = new_scratch_path(spark, "search-results")
    result_template = numbered.selectExpr(
        "query_id", "0 AS rank", "0L AS doc_id", "0D AS score"
    )
    for blocks in batched(sorted(metrics["blocks"]), _BLOCKS_PER_PASS):
        batch_queries = numbered.where(col("block").isin(*blocks))
        block_dfs = [batch_queries.where(f"block = {block}") for block in blocks]
        hits = _search_blocks(
            shards,
            waves,
            block_dfs,
            partial(_search_shards, k, bm25, total_length / doc_count),
            k,
        )
        hits = hits.join(
            batch_queries.select("query", "query_id"), "query"
        ).withColumnRenamed("place", "rank")
        hits.select(*result_template.columns).write.mode("append").parquet(results_path)
    return spark.read.parquet(results_path) if metrics["blocks"] else result_template


def _partition_by_group_and_length(docs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Range-partition ``doc_id`` and ``text`` by group, then length, into the same number of balanced partitions."""
    length = octet_length(text_or_empty()) + 1
    bucket = pmod(xxhash64(lit(0), *by), _GROUPS) * 128 - floor(4 * log2(length))
    # The number of distinct terms grows slightly sublinearly with text length.
    columns = {
        "doc_id": col("doc_id").cast("long"),
        "text": col("text"),
        "kind": bucket,
        "size": length**0.85,
    }
    df = docs.select(*(column.alias(name) for name, column in columns.items()))
    buckets = summarize(
        df.withColumn("split", spark_partition_id()),
        ["kind"],
        total="sum(size)",
        last="max(split)",
    )
    buckets = buckets.toArrow().sort_by("kind")
    if not len(buckets):
        return df.select("doc_id", "text")

    num_partitions = int(buckets["last"].to_numpy().max()) + 1
    bucket_sizes = buckets["total"].to_numpy()
    widths = num_partitions * bucket_sizes / bucket_sizes.sum()
    bucket_ranges = pa.table(
        {"kind": buckets["kind"], "start": np.cumsum(widths) - widths, "width": widths}
    )
    df = df.join(
        broadcast(docs.sparkSession.createDataFrame(bucket_ranges)), "kind", "left"
    )
    range_id = floor(col("start") + col("width") * hash_to_uniform("doc_id", "size"))
    # Space consecutive partitions by a golden-ratio stride so that every wave is representative of the corpus.
    stride = next(
        step
        for step in count(round(0.382 * num_partitions))
        if math.gcd(step, num_partitions) == 1
    )
    partition_id = (range_id * pow(stride, -1, num_partitions) % num_partitions).cast(
        "int"
    )
    df = df.select("doc_id", "text", partition_id.alias("partition"))
    return df.repartitionById(num_partitions, "partition").drop("partition")


def _compute_query_term_weights(
    queries: DataFrame, shards: DataFrame, doc_count: int
) -> DataFrame:
    """Return one row per query with its ``terms`` that occur in the corpus, each paired with its global IDF."""

    def extract_terms(texts: pa.Array) -> dict:
        text_ids, terms, _, _ = _build_postings(texts)
        return {
            "terms": pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(text_ids, minlength=len(texts))), terms
            )
        }

    tokenized = add_text_metrics(
        queries.select("query_id", "text"), "terms array<long>", extract_terms
    )
    doc_freqs = shards.selectExpr(
        "inline(arrays_zip(terms, list_lengths)) AS (term, docs)"
    )
    weights = summarize(
        doc_freqs,
        ["term"],
        idf=f"ln(1 + ({doc_count} - sum(docs) + 0.5D) / (sum(docs) + 0.5D))",
    )
    weighted = lookup_join(
        tokenized.selectExpr("query_id", "explode_outer(terms) AS term"),
        weights,
        ["term"],
        "inner",
    )
    return summarize(weighted, ["query_id"], terms="collect_set(struct(term, idf))")


def _broadcast_block(asked: DataFrame) -> tuple[np.ndarray, Broadcast]:
    """Broadcast a query block with deduplicated terms and IDFs. Return its query numbers and the broadcast."""
    table = asked.select("query", "terms").toArrow().sort_by("query")
    queries = table["query"].to_numpy()
    term_lists = table["terms"].combine_chunks()
    hashes, idf = (column.to_numpy() for column in term_lists.flatten().flatten())
    terms, first_indices, term_ids = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    offsets = term_lists.offsets.to_numpy()
    term_ids = term_ids.astype(np.int32)
    return queries, asked.sparkSession.sparkContext.broadcast(
        (queries, offsets, term_ids, terms, idf[first_indices])
    )


def _search_blocks(
    shards: DataFrame, waves: list[int], asked: list[DataFrame], search_shards, k: int
) -> DataFrame:
    queries_by_block, blocks = zip(*map(_broadcast_block, asked))
    queries = np.concatenate(queries_by_block)

    top_hits = _empty_hits(shards.sparkSession)
    floors = np.zeros(len(queries))
    for wave in waves:
        hits = shards.where(f"wave = {wave}").mapInArrow(
            partial(search_shards, blocks, floors), top_hits.schema
        )
        ranked = checkpoint(
            top_n_per_group(
                top_hits.union(hits), ["query"], [desc("score"), "doc_id"], k
            )
        )
        top_hits = ranked.drop("place")
        kth_hits = ranked.where(f"place = {k}").toArrow()
        floors[np.searchsorted(queries, kth_hits["query"].to_numpy())] = kth_hits[
            "score"
        ].to_numpy()
    for block in blocks:
        block.destroy()
    return ranked


def _empty_hits(spark: SparkSession) -> DataFrame:
    return spark.sql("SELECT 0L AS query, 0L AS doc_id, 0D AS score WHERE false")


def _search_shards(
    k: int,
    bm25: Bm25,
    mean: float,
    blocks: Sequence[Broadcast],
    floors: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def search_shard(shard: pa.StructScalar) -> Iterator[tuple[np.ndarray, ...]]:
        doc_ids, shard_terms = (
            shard[name].values.to_numpy() for name in ("doc_ids", "terms")
        )
        shard_idf = np.zeros(len(shard_terms) + 1)
        term_positions = []
        for *_, terms, idf in (block.value for block in blocks):
            term_positions.append(_find_term_positions(shard_terms, terms))
            shard_idf[term_positions[-1]] = idf
        postings = _score_posting_lists(shard, shard_idf[:-1], bm25, mean)
        start = 0
        for (queries, offsets, term_ids, *_), positions in zip(
            (block.value for block in blocks), term_positions
        ):
            for query, docs, scores in postings.top_of_each(
                offsets, positions[term_ids], k, floors[start:][: len(queries)]
            ):
                top_k = np.lexsort([doc_ids[docs], -scores])[:k]
                yield np.full(len(top_k), queries[query]), doc_ids[docs[top_k]], scores[
                    top_k
                ]
            start += len(queries)

    for shard in (row for batch in batches for row in batch.to_struct_array()):
        if hits := list(search_shard(shard)):
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*hits)],
                ["query", "doc_id", "score"],
            )


def _find_term_positions(shard_terms: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return each term's position in the sorted ``shard_terms``, or ``len(shard_terms)`` if it is missing."""
    positions = np.searchsorted(shard_terms, terms)
    return np.where(
        np.append(shard_terms, 0)[positions] == terms, positions, len(shard_terms)
    ).astype(np.int32)


def _score_posting_lists(
    shard: pa.StructScalar, idf: np.ndarray, bm25: Bm25, mean: float
) -> ScoredPostingLists:
    """Score each term's posting list (empty where ``idf`` is 0) and append an empty list for missing terms."""
    doc_lengths, list_lengths = (
        shard[name].values.to_numpy() for name in ("doc_lengths", "list_lengths")
    )
    is_queried = np.repeat(idf > 0, list_lengths)
    list_lengths = list_lengths * (idf > 0)
    docs, freqs = (
        np.frombuffer(shard[name].as_buffer(), "<i4")[is_queried]
        for name in ("docs", "frequencies")
    )
    norms = bm25.k1 * (1 - bm25.b + bm25.b * doc_lengths / mean)
    scores = np.repeat(idf * (bm25.k1 + 1) / _SCORE_UNIT, list_lengths)
    for start in range(0, len(scores), _POSTINGS_BATCH_SIZE):
        batch = slice(start, start + _POSTINGS_BATCH_SIZE)
        scores[batch] = (
            np.ceil(scores[batch] * freqs[batch] / (freqs[batch] + norms[docs[batch]]))
            * _SCORE_UNIT
        )
    return ScoredPostingLists(
        len(doc_lengths), np.append(list_lengths, 0), docs, scores
    )


def _build_postings(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each posting's text index, term hash and frequency in text order, plus the length of each text."""
    words = split_terms(texts)
    pairs, freqs = np.unique(words.owners << 32 | words.ids, return_counts=True)
    hashes = hash_strings(words.vocabulary).view(np.int64)
    return (
        (pairs >> 32).astype(np.int32),
        hashes[pairs & 0xFFFFFFFF],
        freqs.astype(np.int32),
        words.counts,
    )


def _build_shards(
    shard_postings: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks, sizes = [], []
    for batch in batches:
        for row_slice in slices_by_bytes(
            batch["text"], min(SLICE_BYTES, shard_postings)
        ):
            text_ids, terms, freqs, lengths = _build_postings(batch["text"][row_slice])
            chunks.append(
                (
                    batch["doc_id"][row_slice].to_numpy().copy(),
                    lengths,
                    text_ids,
                    terms,
                    freqs,
                )
            )
            sizes.append(len(lengths) + len(terms))
            # Every shard adds per-query overhead, so flush only when enough postings remain to start another.
            if sum(sizes) >= 1.25 * shard_postings:
                split_index = np.searchsorted(np.cumsum(sizes), shard_postings) + 1
                shard = chunks[:split_index]
                chunks = chunks[split_index:]
                sizes = sizes[split_index:]
                yield _invert_postings(shard)
    if chunks:
        yield _invert_postings(chunks)
    pa.default_memory_pool().release_unused()


def _invert_postings(chunks: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Build one shard from postings in document order. Clears ``chunks`` to free memory for the sort."""
    for (_, _, text_ids, *_), offset in zip(
        chunks, lengths_to_offsets([len(chunk[0]) for chunk in chunks]).tolist()
    ):
        text_ids += offset
    doc_ids, lengths, text_ids, terms, freqs = map(np.concatenate, zip(*chunks))
    chunks.clear()
    length_order = np.argsort(lengths)
    term_order = np.argsort(terms)
    terms.sort()
    starts = np.flatnonzero(run_start_mask(terms))
    shard = {
        "doc_ids": doc_ids[length_order],
        "doc_lengths": lengths[length_order],
        "terms": terms[starts],
        "list_lengths": np.diff(starts, append=len(terms)),
    }
    postings = {
        "docs": np.argsort(length_order).astype("<i4")[text_ids][term_order],
        "frequencies": freqs[term_order],
    }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in shard.items()
        }
        | {
            name: to_binary_array(values, np.array([0, len(values)]))
            for name, values in postings.items()
        }
    )
