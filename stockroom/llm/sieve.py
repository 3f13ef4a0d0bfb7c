"""Map-side Bloom filtering of rows that can't match a set of keys, so their texts are never shuffled.

The key set may be too large to broadcast, so a size-limited blocked Bloom filter is used, in which each key sets a
few bits of one 64-bit word. See Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters" (2007).
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from stockroom.llm.columns import temp_column_name
from stockroom.session import checkpoint_and_measure

# The Bloom filter is broadcast as a table with one (index, bits) row per word.
MAX_WORDS = 1_000_000

_BITS_PER_KEY = 4
# The false positive rate is about 1 in 200 at the target keys per word, and over 50% at the maximum.
_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 32


class BloomFilterSplit(NamedTuple):
    """Rows split by a Bloom filter. ``candidates`` holds all matches plus false positives; ``others`` the rest."""

    candidates: DataFrame
    others: DataFrame


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key_count: int, max_words: int = MAX_WORDS
) -> BloomFilterSplit:
    """Split ``df`` by ``keys``, a materialized table of at most ``key_count`` values of one of its columns.

    Null keys never match, and all columns are preserved. If there are too many keys for a filter of
    ``max_words`` words to be selective, every row with a non-null key is a candidate.
    """
    ((key, key_type),) = keys.dtypes
    has_key = col(key).isNotNull()
    if key_count > max_words * _MAX_KEYS_PER_WORD:
        return BloomFilterSplit(df.where(has_key), df.where(~has_key))
    key_hash = f"xxhash64(CAST({key} AS {key_type}))"
    word_col = temp_column_name("word")
    bits_col = temp_column_name("bits")
    num_words = min(key_count // _KEYS_PER_WORD + 1, max_words)
    word_index = expr(
        f"shiftrightunsigned({key_hash}, {6 * _BITS_PER_KEY}) % {num_words}"
    )
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    bloom_filter = keys.groupBy(word_index.alias(word_col)).agg(
        expr(f"bit_or({bit_mask}) AS {bits_col}")
    )
    joined = df.join(broadcast(bloom_filter), word_index == col(word_col), "left")
    may_match = has_key & expr(f"(({bit_mask}) & ~coalesce({bits_col}, 0)) = 0")
    return BloomFilterSplit(
        joined.where(may_match).drop(word_col, bits_col),
        joined.where(~may_match).drop(word_col, bits_col),
    )


def deduplicate_rows(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate ``df``, given a narrow materialized table of every row's key. Rows with null keys are all kept.

    Only rows whose key may be duplicated are shuffled. They are compared on all columns, first within each task.
    """
    counts = keys.dropna().groupBy(*keys.columns).count()
    duplicate_keys, metrics = checkpoint_and_measure(
        counts.where("count > 1").drop("count"), rows="count(*)"
    )
    if not metrics["rows"]:
        return df
    candidates, others = split_by_bloom_filter(df, duplicate_keys, metrics["rows"])
    return others.union(candidates.distinct())
