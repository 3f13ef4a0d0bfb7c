"""Cluster near-duplicate documents with MinHash LSH, without materializing all pairs in a bucket.

1. Deduplicate documents with identical shingle sets to one *member*, the one with the smallest id.
2. Group members that share a band into a bucket, whose smallest member is its *hub*. Buckets with the
   same hub form a neighbourhood, so every candidate pair lies within a neighbourhood.
3. Split each neighbourhood into bounded blocks, replicating the hub to each. A task compares a block's
   signatures, verifies edges on the full shingle sets and returns a spanning forest.
4. Merge the forests into connected components with the large-star/small-star algorithm.
5. Neighbourhoods with multiple blocks may still be missing cross-block edges. Compare members outside
   the largest component with all other members, one block pair at a time, and recompute the
   components. Skip members that share too few shingles with other components.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.columns import add_text_metrics
from stockroom.llm.minhash import MinHash
from stockroom.llm.sieve import deduplicate_rows, split_by_bloom_filter
from stockroom.operators.components import connected_components
from stockroom.operators.frames import (
    broadcast_if_small,
    derive,
    lookup_join,
    summarize,
)
from stockroom.session import checkpoint, checkpoint_and_measure

# Fixed per-member overhead, measured in shingles, added when sizing blocks.
_MEMBER_OVERHEAD = 400


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = 500_000
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for each row.

    Shingles are word n-grams, built after splitting on ASCII whitespace and lowercasing A to Z. A
    document is ``kept`` if its id is the component id. Documents with no words or a null id are never
    linked; those with a null id get a null component and are kept. Rows that share an id are treated as
    one document with the edges of all their texts. Text is never truncated. Other columns are
    ignored. Empty input yields empty output.

    ``block_shingles`` limits how much data a task holds at once and doesn't affect the result.
    """

    def compute_sketches(texts: pa.Array) -> dict:
        shingle_sets = minhash.shingle_sets(texts)
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in shingle_sets
            ],
            "buckets": list(minhash.buckets(minhash.signatures(shingle_sets))),
        }

    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    sketches = add_text_metrics(
        docs,
        "n_shingles long, fingerprint binary, buckets array<long>",
        compute_sketches,
    )
    sketches = checkpoint(
        derive(sketches, fingerprint="if(doc_id IS NULL, NULL, fingerprint)").drop(
            "text"
        )
    )
    members = summarize(
        sketches.where("fingerprint IS NOT NULL"),
        ["fingerprint", "n_shingles", "buckets"],
        member="min(doc_id)",
    )
    exact_edges = _link_exact_duplicates(sketches)

    neighbours, metrics = checkpoint_and_measure(
        _build_neighbourhoods(members, block_shingles),
        rows="count(*)",
        crowded="count_if(blocks > 1)",
    )
    # Shingle sets are as large as the texts, so filter out documents without neighbours first.
    candidates = split_by_bloom_filter(
        docs, neighbours.selectExpr("member AS doc_id"), metrics["rows"]
    ).candidates
    shingle_df = checkpoint(
        _build_shingle_sets(
            deduplicate_rows(candidates, sketches.select("doc_id")), minhash
        )
    )
    block_sql = "explode(if(member = hub, sequence(0, blocks - 1), array(pmod(xxhash64(hub, member), blocks)))) AS block"
    # The row count at most doubles: each block adds one hub row, and no neighbourhood has more blocks than members.
    blocks = broadcast_if_small(
        neighbours.selectExpr("hub", block_sql, "member", "member AS component"),
        2 * metrics["rows"],
    )
    components = connected_components(
        _link_within_blocks(blocks, shingle_df, minhash).union(exact_edges).distinct()
    )
    if metrics["crowded"]:
        oversized = neighbours.where("blocks > 1")
        shingle_df = checkpoint(
            shingle_df.join(
                broadcast_if_small(oversized.select("member"), metrics["crowded"]),
                "member",
                "semi",
            )
        )
        blocks = _build_block_pairs(
            oversized, components, shingle_df, minhash, block_shingles
        )
        new_edges, metrics = checkpoint_and_measure(
            _link_within_blocks(blocks, shingle_df, minhash), rows="count(*)"
        )
        components = (
            connected_components(components.union(new_edges).distinct())
            if metrics["rows"]
            else components
        )

    clustered = _with_component(
        sketches.select("doc_id", "n_shingles"), "doc_id", components
    )
    return clustered.selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` marks as kept, preserving the input columns.

    For duplicate ids, keep the row whose text sorts first. All rows with a null id are kept.
    """
    id_status = summarize(
        find_near_duplicates(docs, minhash),
        ["doc_id"],
        kept="every(kept)",
        rows="count(*)",
    )
    id_status, metrics = checkpoint_and_measure(
        id_status.where("doc_id IS NOT NULL AND (rows > 1 OR NOT kept)"),
        rows="count(*)",
        repeated="count_if(kept)",
    )
    flagged_ids = id_status.select("doc_id")
    ids_to_dedupe = id_status.where("kept").select("doc_id")
    candidates, unmatched = split_by_bloom_filter(docs, flagged_ids, metrics["rows"])
    unique_docs = unmatched.union(
        lookup_join(
            candidates,
            broadcast_if_small(flagged_ids, metrics["rows"]),
            ["doc_id"],
            "left_anti",
        )
    )
    if not metrics["repeated"]:
        return unique_docs
    duplicates = lookup_join(
        candidates,
        broadcast_if_small(ids_to_dedupe, metrics["repeated"]),
        ["doc_id"],
        "left_semi",
    )
    return unique_docs.union(
        summarize(duplicates, ["doc_id"], row="min_by(struct(*), struct(text))").select(
            "row.*"
        )
    )


def _link_exact_duplicates(sketches: DataFrame) -> DataFrame:
    fingerprints = sketches.where("fingerprint IS NOT NULL").selectExpr(
        "fingerprint", "doc_id AS high"
    )
    duplicates = summarize(
        fingerprints, ["fingerprint"], low="min(high)", highest="max(high)"
    ).where("highest > low")
    return (
        lookup_join(fingerprints, duplicates, ["fingerprint"], "inner")
        .where("high > low")
        .select("high", "low")
    )


def _build_neighbourhoods(members: DataFrame, block_shingles: int) -> DataFrame:
    """Pair each ``hub`` with every ``member`` of its buckets, including itself, and add the number of ``blocks`` needed."""
    entries = members.selectExpr("explode(buckets) AS bucket", "member", "n_shingles")
    hubs = (
        summarize(entries, ["bucket"], hub="min(member)", last="max(member)")
        .where("last > hub")
        .drop("last")
    )
    neighbours = summarize(
        lookup_join(entries, hubs, ["bucket"], "inner"),
        ["hub", "member"],
        size="min(n_shingles)",
    )
    block_counts = summarize(
        neighbours, ["hub"], blocks=_required_block_count("true", block_shingles)
    )
    return lookup_join(neighbours, block_counts, ["hub"], "inner")


def _required_block_count(predicate: str, block_shingles: int) -> str:
    total_size_sql = f"sum(if({predicate}, size + {_MEMBER_OVERHEAD}, 0))"
    return f"least(ceil({total_size_sql} / {block_shingles}), count_if({predicate}))"


def _build_shingle_sets(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each document's ``shingles`` and ``signature``, keyed by ``member``."""

    def compute_features(texts: pa.Array) -> dict:
        shingle_sets = minhash.shingle_sets(texts)
        signatures = [
            signature.tobytes() for signature in minhash.signatures(shingle_sets)
        ]
        return {
            "shingles": [shingles.view(np.int64) for shingles in shingle_sets],
            "signature": signatures,
        }

    members = docs.withColumnRenamed("doc_id", "member")
    return add_text_metrics(
        members, "shingles array<long>, signature binary", compute_features
    ).drop("text")


def _link_within_blocks(
    blocks: DataFrame, shingle_df: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges between the ``component`` ids of near-duplicate members within each ``hub`` and ``block``."""

    def find_edges(table: pa.Table) -> pa.Table:
        shingles = table["shingles"].combine_chunks()
        component_ids = table["component"].to_numpy()
        signatures = np.frombuffer(
            b"".join(table["signature"].to_pylist()), np.uint32
        ).reshape(len(table), -1)
        shingle_sets = np.split(
            shingles.flatten().to_numpy(), shingles.offsets.to_numpy()[1:-1]
        )
        merged_ids = minhash.merge_linked(component_ids, signatures, shingle_sets)
        return pa.table(
            {
                "high": component_ids[merged_ids < component_ids],
                "low": merged_ids[merged_ids < component_ids],
            }
        )

    block_features = lookup_join(
        blocks, shingle_df.where("size(shingles) > 0"), ["member"], "inner"
    ).drop("member")
    return block_features.groupBy("hub", "block").applyInArrow(
        find_edges, "high long, low long"
    )


def _build_block_pairs(
    oversized: DataFrame,
    components: DataFrame,
    shingle_df: DataFrame,
    minhash: MinHash,
    block_shingles: int,
) -> DataFrame:
    """Build block pairs covering every pair of members in a neighbourhood that could still merge two components.

    Members outside the largest component (flagged ``stray``) are hashed into the first blocks, and all
    other members into the rest. Each ``stray`` block is paired with itself and with every later block.
    """
    candidates = checkpoint(
        _filter_link_candidates(
            checkpoint(_with_component(oversized, "member", components)),
            shingle_df,
            minhash,
        )
    )
    sizes = summarize(candidates, ["hub", "component"], members="count(*)")
    largest = summarize(
        sizes,
        ["hub"],
        largest="max(struct(members, component)).component",
        components="count(*)",
    )
    flagged = derive(
        lookup_join(candidates, largest.where("components > 1"), ["hub"], "inner"),
        stray="component != largest",
    )
    block_counts = summarize(
        flagged,
        ["hub"],
        stray_blocks=_required_block_count("stray", block_shingles),
        other_blocks=_required_block_count("NOT stray", block_shingles),
    )
    assignments = derive(
        lookup_join(flagged, block_counts, ["hub"], "inner"),
        own="if(stray, pmod(xxhash64(member), stray_blocks), stray_blocks + pmod(xxhash64(member), other_blocks))",
        partner="explode(sequence(0, stray_blocks + if(stray, other_blocks, 0) - 1))",
    )
    pair_key_sql = "shiftleft(least(own, partner), 32) + greatest(own, partner)"
    return assignments.selectExpr(
        "hub", f"{pair_key_sql} AS block", "member", "component"
    )


def _filter_link_candidates(
    oversized: DataFrame, shingle_df: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep members that share enough shingles with other components to possibly meet the similarity threshold.

    Sets of sizes a and b need an intersection of ``(a + b) * percent / (100 + percent)``, where b is at least
    ``percent`` of a and at least the neighbourhood's smallest size. This prunes texts that share only boilerplate.
    """
    member_sets = shingle_df.join(
        oversized.select("member", "component").distinct(), "member"
    )
    exploded = member_sets.selectExpr(
        "member", "component", "explode(shingles) AS shingle"
    )
    shared = summarize(
        exploded, ["shingle"], is_shared="min(component) < max(component)"
    ).where("is_shared")
    overlaps = summarize(
        lookup_join(exploded, shared.select("shingle"), ["shingle"], "left_semi"),
        ["member"],
        common="count(*)",
    )
    stats = lookup_join(
        oversized.join(overlaps, "member"),
        summarize(oversized, ["hub"], smallest="min(size)"),
        ["hub"],
    )
    percent = minhash.percent
    min_overlap_sql = (
        f"{percent} * (100 * size + greatest(100 * smallest, {percent} * size))"
    )
    return stats.where(f"{100 * (100 + percent)} * common >= {min_overlap_sql}").select(
        "hub", "member", "size", "component"
    )


def _with_component(df: DataFrame, id_col: str, components: DataFrame) -> DataFrame:
    joined = lookup_join(df, components.withColumnRenamed("high", id_col), [id_col])
    return derive(joined, component=f"coalesce(low, {id_col})").drop("low")
