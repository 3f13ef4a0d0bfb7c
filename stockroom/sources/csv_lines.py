"""Assemble and number CSV records across input splits using only Spark SQL.

A task that starts mid-file cannot know whether it is inside a quoted field. However, each line can
only preserve the quote state, toggle it, or set it to a fixed value, so its transition fits in two
bits. These are packed into bitmaps, 64 lines per word, and a pass over just the bitmap words finds
the lines that start a record.
See Ge et al., "Speculative Distributed CSV Data Parsing for Big Data Analytics" (2019).
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from stockroom.functions import csv_text
from stockroom.functions.id_words import bitmap_bit_mask, bitmap_word_index
from stockroom.operators.frames import broadcast_if_small, derive, summarize
from stockroom.operators.ordering import (
    first_after,
    group_ordered,
    last_before,
    sum_before,
)
from stockroom.session import checkpoint_and_measure

_SPLIT_COLUMNS = ["_file", "_split"]
_SPLIT_KEY = "xxhash64(_file, _split)"
# Prefix scan over a bitmap word. For each line, `inside` is set if it ends inside quotes when the word
# starts outside them, and `depends` is set if its end state depends on the word's initial state.
_CUMULATIVE_QUOTE_STATE_SQL = """aggregate(
    array(1, 2, 4, 8, 16, 32),
    struct(opens AS inside, ~(opens ^ closes) AS depends),
    (so_far, back) -> struct(
        so_far.inside ^ (so_far.depends & shiftleft(so_far.inside, back)) AS inside,
        so_far.depends & ~shiftleft(~so_far.depends, back) AS depends
    )
)"""


class CsvRecords(NamedTuple):
    """Assembled and numbered CSV records.

    ``rows`` holds each record's ``_file``, raw text (``value``) and ``number``: 1 to ``count``, or null for a header.
    ``numbers`` holds only ``number``, excludes headers, and can be evaluated without assembling record text.
    """

    rows: DataFrame
    count: int
    numbers: DataFrame


def annotate_lines(text_df: DataFrame) -> DataFrame:
    """Annotate each line of a text scan with its position and quote state transition.

    Lines are ordered by ``_file``, ``_split`` (the split's offset) and ``line_no``, which is consecutive
    within a split. ``opens`` means the line ends inside quotes if it starts outside them; ``closes``
    means the reverse. Line numbers depend on the scan's partitioning, so checkpoint the result before reusing it.
    """
    stays_quoted = csv_text.has_unclosed_quote("""concat('"', value)""")
    return text_df.selectExpr(
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _split",
        "monotonically_increasing_id() AS line_no",
        "value",
        f"{csv_text.has_unclosed_quote('value')} AS opens",
        f"""contains(value, '"') AND NOT {stays_quoted} AS closes""",
        r"NOT value RLIKE r'\S' AS is_blank",
    )


def build_records(lines_df: DataFrame, one_per_line: bool = False) -> CsvRecords:
    """Build records from checkpointed ``annotate_lines`` output.

    The first record of each file is its header, and blank lines are skipped. Raises ``ValueError`` if a
    file ends inside quotes. Pass ``one_per_line`` if no line is blank or leaves a quote open: this fast
    path gives the same result from per-split counts, without shuffling the text.
    """
    records_df, count, numbers_df = (
        _number_lines(lines_df)
        if one_per_line
        else _assemble_multiline_records(lines_df)
    )
    return CsvRecords(
        records_df.select("_file", "number", "value"),
        count,
        numbers_df.select("number"),
    )


def _number_lines(lines_df: DataFrame) -> CsvRecords:
    split_sizes_df = summarize(
        lines_df, _SPLIT_COLUMNS, first_line="min(line_no)", lines="count(*)"
    )
    header_count = "int(NOT previous_file <=> _file)"
    offsets = group_ordered(split_sizes_df, [], _SPLIT_COLUMNS).add(
        previous_file=last_before("_file")
    )
    offsets = offsets.add(before=sum_before(f"lines - {header_count}")).rows
    splits_df, metrics = checkpoint_and_measure(
        offsets.selectExpr(
            f"{_SPLIT_KEY} AS split_key",
            "first_line",
            "lines",
            "before",
            f"{header_count} AS headers",
        ),
        splits="count(*)",
        records="coalesce(sum(lines - headers), 0)",
    )
    position_in_split = "line_no - first_line + 1 - headers"
    joined_df = derive(lines_df, split_key=_SPLIT_KEY).join(
        broadcast_if_small(splits_df, metrics["splits"]), "split_key"
    )
    records_df = derive(joined_df, number=f"before + nullif({position_in_split}, 0)")
    return CsvRecords(
        records_df, metrics["records"], records_df.where("number IS NOT NULL")
    )


def _assemble_multiline_records(lines_df: DataFrame) -> CsvRecords:
    """Assemble and number records, aggregating only the lines that belong to multiline records."""
    words_df, metrics = checkpoint_and_measure(
        _resolve_quote_state(lines_df),
        words="count(*)",
        records="coalesce(sum(bit_count(records)), 0)",
        cut_off="min(cut_off_file)",
    )
    if metrics["cut_off"]:
        raise ValueError(
            f"Malformed CSV record in {metrics['cut_off']}: a quote is never closed"
        )
    keyed_df = derive(lines_df, split_key=_SPLIT_KEY, word=bitmap_word_index("line_no"))
    records_started = "bit_count(shiftleft(records, 63 - CAST(line_no & 63 AS INT)))"
    numbered_df = derive(
        keyed_df.join(
            broadcast_if_small(words_df.drop("cut_off_file"), metrics["words"]),
            ["split_key", "word"],
        ),
        is_partial=f"opens OR (continued & {bitmap_bit_mask('line_no')}) != 0",
        number=f"nullif(before + {records_started}, before_file)",
    )
    multiline_df = summarize(
        numbered_df.where("is_partial"),
        ["_file", "number"],
        value=r"array_join(sort_array(collect_list(struct(_split, line_no, value))).value, '\n')",
    )
    single_line_df = numbered_df.where("NOT (is_partial OR is_blank)").select(
        *multiline_df.columns
    )
    record_starts_df = numbered_df.where(
        f"(records & {bitmap_bit_mask('line_no')}) != 0"
    )
    return CsvRecords(
        single_line_df.union(multiline_df), metrics["records"], record_starts_df
    )


def _resolve_quote_state(lines_df: DataFrame) -> DataFrame:
    """Resolve the quote state and record boundaries for each bitmap word.

    ``continued`` marks continuation lines and ``records`` marks lines that start a record. ``before``
    counts the records in preceding words, and ``before_file`` those in preceding files.

    A word starts inside quotes if the state left by the last word that set a fixed value, plus the
    number of toggles since, is odd.
    """
    line_mask = bitmap_bit_mask("line_no")
    words_df = summarize(
        lines_df,
        [*_SPLIT_COLUMNS, f"{bitmap_word_index('line_no')} AS word"],
        opens=f"bit_or(if(opens, {line_mask}, 0))",
        closes=f"bit_or(if(closes, {line_mask}, 0))",
        filled=f"bit_or(if(is_blank, 0, {line_mask}))",
    )
    starts_in_quotes = "((flips + coalesce(settled, 0)) % 2)"
    ends_in_quotes = f"(effect.inside ^ (effect.depends & -{starts_in_quotes}))"
    continuation_mask = f"(shiftleft({ends_in_quotes}, 1) | {starts_in_quotes})"
    header_mask = (
        "if(headed_file <=> _file, 0, filled & ~coalesce(try_subtract(filled, 1), 0))"
    )
    record_start_mask = f"(filled & ~{continuation_mask} & ~{header_mask})"
    resolved = (
        group_ordered(
            derive(words_df, effect=_CUMULATIVE_QUOTE_STATE_SQL),
            [],
            [*_SPLIT_COLUMNS, "word"],
        )
        .add(
            flips=sum_before("int(effect.depends < 0 AND effect.inside < 0)"),
            headed_file=last_before("if(filled != 0, _file, NULL)"),
            next_file=first_after("_file"),
        )
        .add(
            settled=last_before(
                "if(effect.depends >= 0, int(effect.inside < 0) + flips, NULL)"
            )
        )
        .add(before=sum_before(f"bit_count({record_start_mask})"))
        .add(before_header=last_before("if(headed_file <=> _file, NULL, before)"))
    )
    return resolved.rows.selectExpr(
        f"{_SPLIT_KEY} AS split_key",
        "word",
        f"{continuation_mask} AS continued",
        f"{record_start_mask} AS records",
        "before",
        "if(headed_file <=> _file, before_header, before) AS before_file",
        f"if({ends_in_quotes} < 0 AND NOT next_file <=> _file, _file, NULL) AS cut_off_file",
    )
