"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from stockroom.llm.columns import SLICE_BYTES, to_binary_array
from stockroom.llm.words import (
    from_utf8_bytes,
    lengths_to_offsets,
    concat_ranges,
    slices_by_bytes,
    utf8_bytes,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_PIECE_SCHEMA = "piece int, start long, length long, ids binary"
# Words are deduplicated before encoding, within groups of this many bytes of text.
_GROUP_BYTES = 20 << 20
_WORDS_PER_CALL = 64
_ASCII_SPACES = b" \t\n\v\f\r"
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def tokenize_pieces(
    docs: DataFrame,
    max_length: int,
    eos_id: int,
    tokenizer_file: str | None = None,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenize each document into one row per piece and drop ``text``. Does not shuffle.

    ``eos_id`` is appended to each document's token ids, so null or empty text produces only that id.
    Only documents longer than ``max_length`` are split: the first piece holds the remainder and the rest
    are full. Adds ``piece`` (zero-based index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian 32-bit). Duplicate rows produce duplicate pieces, and empty input returns an empty
    DataFrame. Other columns pass through, including nulls, unless an added column overwrites them.

    ``tokenizer_file`` is a ``tokenizers`` JSON file and defaults to ``DEFAULT_TOKENIZER`` in
    ``$TOKENIZER_DIR``. It is read on the driver and shipped with the tasks. If ``special_as_text`` is set,
    special token strings in the input are encoded as ordinary text.
    """
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    piece_schema = StructType.fromDDL(_PIECE_SCHEMA)
    # Pack the passthrough columns into a struct, because mapInArrow doesn't support every valid column name.
    docs = docs.drop(*piece_schema.names).select(
        "text", struct("*").withField("text", lit(False)).alias("row")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json, special_as_text)
        for batch in batches:
            rows = batch["row"]
            for ids, offsets in encoder.encode(batch["text"]):
                yield _split_into_pieces(rows, ids, offsets, max_length, eos_id)
                rows = rows[len(offsets) - 1 :]

    return (
        docs.mapInArrow(
            tokenize_partition, StructType([docs.schema["row"], *piece_schema])
        )
        .select("row.*", *piece_schema.names)
        .drop("text")
    )


class Encoder:
    """Tokenizer wrapper that produces identical token ids, several times faster for plain byte-level BPE.

    Such a tokenizer never merges across the boundary just before the last whitespace character preceding
    a word, so texts can be split there and each distinct word encoded only once.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = special_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_word = _is_plain_byte_level(config)
        if self._by_word:
            added_tokens = {
                token["id"]: token["content"].encode()
                for token in config["added_tokens"]
            }
            id_to_token = {
                **{
                    token_id: token
                    for token, token_id in config["model"]["vocab"].items()
                },
                **added_tokens,
            }
            self._token_bytes = np.zeros(max(id_to_token) + 1, np.int32)
            self._token_bytes[list(id_to_token)] = [
                len(token) for token in id_to_token.values()
            ]
            unsafe_start_bytes = [
                *range(33),
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token[0] for token in added_tokens.values()),
            ]
            self._opens_word = ~np.isin(np.arange(256), unsafe_start_bytes)
            self._is_space = np.isin(np.arange(256), list(_ASCII_SPACES))

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and per-text offsets for each consecutive slice of ``texts``."""
        for group in slices_by_bytes(
            texts, _GROUP_BYTES if self._by_word else SLICE_BYTES
        ):
            if self._by_word:
                yield from self._by_words(
                    [
                        texts[group][batch_slice]
                        for batch_slice in slices_by_bytes(texts[group], SLICE_BYTES)
                    ]
                )
            else:
                encoded = [self._ids(text or "") for text in texts[group].to_pylist()]
                yield np.concatenate(encoded), lengths_to_offsets(
                    [len(ids) for ids in encoded]
                )
            pa.default_memory_pool().release_unused()

    def _by_words(
        self, text_batches: list[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words, text_starts_by_batch = zip(*map(self._cut, text_batches))
        words = pa.chunked_array(words).dictionary_encode().chunks
        ids, offsets = self._encode_distinct(words[0].dictionary)
        for batch_words, text_starts in zip(words, text_starts_by_batch, strict=True):
            word_ids = batch_words.indices.to_numpy()
            token_counts = offsets[word_ids + 1] - offsets[word_ids]
            yield ids[
                concat_ranges(offsets[word_ids], token_counts)
            ], lengths_to_offsets(token_counts)[text_starts]

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words, keeping each word's leading space.

        Returns the words followed by an empty sentinel, and the index of each text's first word.
        """
        data, text_offsets = utf8_bytes(texts)
        can_start_word = np.append(self._opens_word[data], False)
        can_start_word[text_offsets] = False
        is_boundary = np.append(self._is_space[data] & can_start_word[1:], False)
        is_boundary[text_offsets] = True
        word_offsets = np.append(np.flatnonzero(is_boundary), len(data))
        return from_utf8_bytes(data, word_offsets).cast(pa.string()), np.searchsorted(
            word_offsets, text_offsets
        )

    def _encode_distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and the per-word offsets.

        Words are batched into tokenizer calls, but a word that starts a text must also start a call.
        """
        data, offsets = utf8_bytes(words)
        padded = np.append(data, np.zeros(2, np.uint8))
        is_batch_start = ~(
            self._is_space[padded[offsets]] & self._opens_word[padded[offsets + 1]]
        )
        is_batch_start[:-1] |= np.diff(offsets) < 2
        is_batch_start[::_WORDS_PER_CALL] = True
        ids = np.concatenate(
            [
                self._ids(text)
                for text in from_utf8_bytes(data, offsets[is_batch_start]).to_pylist()
            ]
        )
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            "<u4",
        )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    special_tokens_are_words = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["content"].split() != [token["content"]]
        for token in config["added_tokens"]
    )
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and model.get("type") == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and special_tokens_are_words
    )


def _split_into_pieces(
    rows: pa.Array, ids: np.ndarray, offsets: np.ndarray, max_length: int, eos_id: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // max_length)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    stops = doc_lengths[doc_idx] - max_length * (piece_counts[doc_idx] - 1 - piece_idx)
    starts = np.maximum(stops - max_length, 0)
    packed_ids = to_binary_array(
        np.insert(ids, offsets[1:], eos_id), lengths_to_offsets(stops - starts)
    )
    columns = [
        rows.take(doc_idx),
        piece_idx.astype(np.int32),
        starts,
        stops - starts,
        packed_ids,
    ]
    return pa.record_batch(columns, ["row", "piece", "start", "length", "ids"])
