"""Detect license names and notices by n-gram matching and diagonal voting, using only Spark SQL.

Each word n-gram in a document is hashed and joined to the template n-grams. A hit votes for its
*diagonal*: its position in the document minus its position in the template. An exact copy puts
all its votes on one diagonal, and each inserted or deleted word shifts the remaining votes to an
adjacent one. Nearby diagonals are therefore merged into bands, and the text span that a band
covers is verified against the template by word-level edit distance.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    lag,
    least,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    row_number,
    size,
    xxhash64,
)

from stockroom.llm.columns import temp_column_name, text_or_empty
from stockroom.llm.license_templates import TEMPLATES, LicenseTemplate
from stockroom.operators.frames import derive, lookup_join, summarize

# Templates are broadcast, so their total size is capped.
MAX_TEMPLATE_CHARS = 1_000_000
# Maximum number of consecutive words that may be inserted, deleted or substituted in a match.
MAX_GAP = 12

# Digits, letters and all non-ASCII characters. Java uses a lookup table for listed characters but tests ranges one by one.
_WORD_PATTERN = (
    "[^"
    + "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
# The key includes a text hash to distinguish rows with null or duplicate ids.
_DOCUMENT_KEYS = ("doc_id", "text_hash")
_CHUNK_WORDS = 1024


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES, gram: int = 4
) -> DataFrame:
    """Annotate each document with a summary of its ``find_licenses`` matches.

    Adds ``n_words``; ``n_base``, the number of base template matches; ``first_word`` and ``last_word``,
    their minimum and maximum start positions; ``base_labels``, their labels; ``labels``, which also
    includes the best matches of any template; and ``score``, the highest similarity. Labels are
    deduplicated, sorted and comma-separated. Documents without matches, including null or empty text,
    get null positions, empty labels and a score of 0. Null ids and duplicate rows are scanned normally,
    and text is never truncated. Existing output columns are overwritten. Empty input yields empty output.
    """
    text_hash_col = temp_column_name("text_hash")
    labels_sql = "array_join(sort_array(collect_set(label) FILTER (WHERE {})), ',')"
    match_summary = summarize(
        find_licenses(docs, templates, gram),
        ["doc_id", f"text_hash AS {text_hash_col}"],
        n_base="count_if(base)",
        first_word="min(start) FILTER (WHERE base)",
        last_word="max(start) FILTER (WHERE base)",
        base_labels=labels_sql.format("base"),
        labels=labels_sql.format("base OR is_best"),
        score="max(similarity)",
    )
    docs_with_counts = docs.drop(*match_summary.columns[1:]).withColumns(
        {
            text_hash_col: xxhash64("text"),
            "n_words": regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long"),
        }
    )
    return derive(
        lookup_join(docs_with_counts, match_summary, ["doc_id", text_hash_col]).drop(
            text_hash_col
        ),
        n_base="coalesce(n_base, 0)",
        base_labels="coalesce(base_labels, '')",
        labels="coalesce(labels, '')",
        score="coalesce(score, 0)",
    )


def find_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES, gram: int = 4
) -> DataFrame:
    """Return one row per verified template match for each distinct ``doc_id`` and ``text_hash``.

    Words are sequences of digits, letters and non-ASCII characters, compared in lowercase. Each match
    has its template's ``label`` and ``base``, the word positions ``start`` and ``stop`` (exclusive),
    ``votes``, ``edits`` and a ``similarity`` from 0 to 1. Among overlapping matches, ``is_best`` flags
    the one with the highest alignment score (template length minus twice the edits). Ties go to the
    earlier template.

    Hits are n-grams of ``gram`` words; templates shorter than that use the shortest template's length.
    A span extends from its first hit to its last. Only hits are shuffled, and hits from duplicate
    rows are deduplicated.
    """
    template_df = _build_template_table(docs.sparkSession, templates, gram)
    hits = _find_ngram_hits(docs, template_df).distinct().repartition(*_DOCUMENT_KEYS)
    spans = _verify_bands(
        _merge_diagonals(hits).join(broadcast(template_df.drop("gap")), "template")
    )

    position_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start", "template")
    prev_max_stop = F.max("stop").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn(
        "is_apart", coalesce(col("start") >= prev_max_stop, lit(True))
    )
    spans = spans.withColumn("overlap", count_if("is_apart").over(position_window))
    rank_window = Window.partitionBy(*_DOCUMENT_KEYS, "overlap").orderBy(
        expr("2 * edits - size(words)"), "template", "start"
    )
    is_best = (row_number().over(rank_window) == 1).alias("is_best")
    return spans.select(
        *_DOCUMENT_KEYS,
        "label",
        "base",
        "start",
        "stop",
        "votes",
        "edits",
        "similarity",
        is_best,
    )


def _extract_words(text_col: str) -> Column:
    return regexp_extract_all(lower(text_col), lit(_WORD_PATTERN), 0)


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], gram: int
) -> DataFrame:
    """Build one row per template with its ``words``, n-gram ``width`` and edit limits."""
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(f"Templates may have {MAX_TEMPLATE_CHARS:,} characters in all")
    rows_json = json.dumps(
        [
            {"template": index, **asdict(template)}
            for index, template in enumerate(templates)
        ]
    )
    schema = "array<struct<template: int, label: string, text: string, edit_share: double, base: boolean>>"
    template_df = spark.sql(
        "SELECT inline(from_json(:rows, :kind))", {"rows": rows_json, "kind": schema}
    )
    template_df = template_df.withColumn("words", _extract_words("text")).drop("text")
    min_words, max_words = template_df.selectExpr(
        "min(size(words))", "max(size(words))"
    ).first()
    if not min_words:
        raise ValueError("There must be a template, and each must have a word")
    template_df = derive(
        template_df,
        width=f"if(size(words) >= {gram}, {gram}, {min_words})",
        max_edits="int(edit_share * size(words))",
    )
    # Levenshtein distance operates on characters, so encode each template word as a single character.
    alphabet = "".join(chr(0x10000 + index) for index in range(max_words + 1))
    return template_df.withColumns(
        {
            "gap": least("max_edits", lit(MAX_GAP)),
            "alphabet": left(lit(alphabet), size("words") + 1),
        }
    )


def _find_ngram_hits(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each n-gram hit with its ``diagonal``, its position ``at`` and enough words to reach the next hit.

    Documents are first split into overlapping chunks to bound the row size.
    """
    widths = sorted(
        width for (width,) in templates.select("width").distinct().collect()
    )

    def ngram_hash_sql(words_col: str, width: int) -> str:
        return f"xxhash64({width}, {', '.join(f'get({words_col}, place + {offset})' for offset in range(width))})"

    template_ngrams = templates.selectExpr(
        "*", "explode(sequence(0, size(words) - width)) AS place"
    ).selectExpr(
        f"CASE width {' '.join(f'WHEN {width} THEN {ngram_hash_sql('words', width)}' for width in widths)} END AS run",
        "template",
        "place AS template_place",
        "width",
        "gap",
    )
    doc_ngrams = (
        docs.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            _extract_words("text").alias("words"),
        )
        .selectExpr(
            *_DOCUMENT_KEYS,
            f"""inline(transform(sequence(0, size(words), {_CHUNK_WORDS}), origin ->
                struct(origin, slice(words, origin + 1, {_CHUNK_WORDS + widths[-1] + MAX_GAP}) AS stretch)))""",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, least(size(stretch), {_CHUNK_WORDS - 1}))) AS place",
        )
        .selectExpr(
            "*",
            f"explode(array({', '.join(ngram_hash_sql('stretch', width) for width in widths)})) AS run",
        )
    )
    return doc_ngrams.join(broadcast(template_ngrams), "run").selectExpr(
        *_DOCUMENT_KEYS,
        "template",
        "gap",
        "origin + place - template_place AS diagonal",
        "struct(origin + place AS at, slice(stretch, place + 1, width + gap) AS onward) AS hit",
    )


def _merge_diagonals(hits: DataFrame) -> DataFrame:
    """Merge ``diagonals`` at most ``gap`` apart into one row per band; ``peak`` is the diagonal with the most votes."""
    keys = (*_DOCUMENT_KEYS, "template")
    diagonal_votes = summarize(
        hits, [*keys, "gap", "diagonal"], votes="count(*)", hits="collect_list(hit)"
    )
    window = Window.partitionBy(*keys).orderBy("diagonal")
    is_new_band = coalesce(
        col("diagonal") - lag("diagonal").over(window) > col("gap"), lit(True)
    )
    banded = diagonal_votes.withColumn("is_apart", is_new_band).withColumn(
        "band", count_if("is_apart").over(window)
    )
    return summarize(
        banded,
        [*keys, "band"],
        votes="sum(votes)",
        peak="min(struct(-votes, diagonal)).diagonal",
        diagonals="collect_list(struct(diagonal, hits))",
    )


def _verify_bands(bands: DataFrame) -> DataFrame:
    """Reconstruct each band's text span from its hits and keep those within ``max_edits`` of the template."""

    def encode_words_sql(words_col: str) -> str:
        char_sql = "substr(alphabet, coalesce(array_position(words, word), 0) + 1, 1)"
        return f"array_join(transform({words_col}, word -> {char_sql}), '')"

    # Each edit affects at most ``width`` n-grams, so bands with fewer votes than this cannot match.
    bands = bands.where("votes >= size(words) - width + 1 - max_edits * width")
    near_peak_sql = (
        "filter(diagonals, voted -> abs(voted.diagonal - peak) <= max_edits)"
    )
    bands = derive(
        bands,
        hits=f"sort_array(flatten(transform({near_peak_sql}, voted -> voted.hits)))",
    )
    word_slots_sql = (
        "array_repeat(0, coalesce(get(hits, number + 1).at - hit.at, width))"
    )
    spans = derive(
        bands,
        span=f"flatten(transform(hits, (hit, number) -> transform({word_slots_sql}, (_, step) -> get(hit.onward, step))))",
        start="bigint(hits[0].at)",
    )
    spans = derive(
        spans,
        stop="start + size(span)",
        edits=f"levenshtein({encode_words_sql('span')}, {encode_words_sql('words')})",
    )
    return derive(
        spans.where("edits <= max_edits"), similarity="1 - edits / size(words)"
    )
