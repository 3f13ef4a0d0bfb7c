"""Predefined jobs that run each operator on a full table, with DuckDB SQL for the parts expressible in SQL.

Each job takes a session and a directory containing ``documents.parquet``, ``labels.parquet`` and ``pages.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from stockroom.llm import (
    archive,
    licenses,
    mixing,
    near_duplicates,
    packing,
    repetition,
    search,
    sharding,
    text_quality,
    tokens,
    toxicity,
)
from stockroom.llm.columns import text_or_empty
from stockroom.operators.frames import summarize
from stockroom.session import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 16
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
RESULTS_PER_QUERY = 10

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = """
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% of document ids held out for classifier evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the corpus, excluding held-out labels."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    return toxicity.train_toxicity_model(read_corpus_table(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. ``predicted`` uses the default threshold, ``rejected`` the per-language one."""
    return toxicity.score_toxicity(
        read_corpus_table(spark, data_dir), toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then restore and parse their WARC records."""
    archive_path = new_scratch_path(spark, "page-archive")
    archive.archive_pages(read_corpus_table(spark, data_dir, "pages"), archive_path)
    return archive.parse_page_records(archive.restore_records(spark, archive_path))


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return repetition.judge_repetition(read_corpus_table(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("n_repeats", "longest_repeat", "covered_fraction"),
    )


BASE_QUALITY_MEASURES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, {_WORDS_SQL} AS words, len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place FROM (SELECT doc_id, words, unnest(range(1, len(words) - 1)) AS place FROM texts)
    QUALIFY count(*) OVER (PARTITION BY doc_id, words[place], words[place + 1], words[place + 2]) > 1
), repeated AS (
    SELECT doc_id, count(DISTINCT word) AS n FROM (SELECT doc_id, unnest(range(place, place + 3)) AS word FROM windows)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeated USING (doc_id)
"""


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top BM25 matches, including self-matches, using the full text of every 50th id as a query."""
    docs = read_corpus_table(spark, data_dir)
    index_path = new_scratch_path(spark, "search-index")
    search.build_index(docs, index_path, by=["lang"])
    queries = docs.where("doc_id % 50 = 0").selectExpr("doc_id AS query_id", "text")
    return search.search(index_path, queries, RESULTS_PER_QUERY)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    weights = mixing.round_robin_weights(*SOURCE_WEIGHTS)
    copies = mixing.mix_sources(
        read_corpus_table(spark, data_dir), weights, keep_unused=True
    )
    return summarize(
        copies, ["doc_id", "size", "source_size", "target"], taken="size * count(copy)"
    )


SOURCE_SIZES_SQL = f"""
SELECT doc_id, len({_WORDS_SQL}) AS size, CAST(sum(size) OVER (PARTITION BY source) AS BIGINT) AS source_size FROM documents
"""


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by size in bytes."""
    docs = read_corpus_table(spark, data_dir).withColumn(
        "text_crc32", crc32(text_or_empty())
    )
    return sharding.assign_shards(docs, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document mentions or quotes."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        "labels",
        "score",
    )


BASE_LICENSE_PHRASES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM ({_LOWERCASE_SQL})
), places AS (
    SELECT doc_id, place,
           CASE WHEN words[place + 1 : place + 2] = ['mit', 'license'] THEN 'mit'
                WHEN words[place + 1 : place + 2] = ['apache', 'license'] THEN 'apache'
                WHEN words[place + 1 : place + 3] = ['general', 'public', 'license'] THEN 'gpl' END AS label
    FROM (SELECT doc_id, words, unnest(range(len(words))) AS place FROM texts) WHERE label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and ``kept`` flag, using a model trained only on heuristics."""
    docs = read_corpus_table(spark, data_dir)
    return text_quality.score_quality(
        docs, text_quality.train_quality_model(docs)
    ).select("doc_id", "score", "kept")


def packed_layout(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the training sequences, replacing its token ids with a checksum."""
    chunks = tokens.tokenize_pieces(
        docs.select("doc_id", "text"), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    ).pieces


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``packed_layout`` of all documents."""
    return packed_layout(read_corpus_table(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return near_duplicates.find_near_duplicates(read_corpus_table(spark, data_dir))


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place + 1 : place + 5], ' ') AS shingle
    FROM (SELECT doc_id, words, unnest(range(greatest(len(words) - 4, least(len(words), 1)))) AS place
          FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM ({_LOWERCASE_SQL})))
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS far_id FROM documents
    UNION SELECT reached.doc_id, other_id FROM reached JOIN links ON far_id = links.doc_id
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(far_id) AS component_id, doc_id = component_id AS kept
FROM reached GROUP BY doc_id
"""
