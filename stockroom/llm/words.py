"""Vectorized tokenization of text batches into flat arrays, so that tasks never loop over words in Python."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Spark SQL regex that matches the same words as ``split_words``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_TERM_TRANSLATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
_TYPOGRAPHIC_PUNCTUATION = "¡¿«»‹›‘’‚“”„–—…、。，！？"


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. The tokens of text ``i`` are ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def total(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token integer or boolean values for each text."""
        return np.diff(lengths_to_offsets(token_values)[self.offsets])


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. Two tokens share an id if and only if they are equal."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    is_word = pc.binary_length(tokens).to_numpy() > 0
    if not is_word.all():
        tokens = tokens.filter(is_word)
        offsets = lengths_to_offsets(is_word)[offsets]
    encoded = tokens.dictionary_encode()
    return TokenizedTexts(
        encoded.indices.to_numpy().astype(np.int64), offsets, encoded.dictionary
    )


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize like ``split_words``, but lowercase, split on ASCII punctuation and trim typographic punctuation."""
    data, offsets = utf8_bytes(texts)
    words = split_words(
        from_utf8_bytes(data.tobytes().translate(_TERM_TRANSLATION_TABLE), offsets)
    )
    terms = pc.utf8_lower(pc.utf8_trim(words.vocabulary, _TYPOGRAPHIC_PUNCTUATION))
    is_term = pc.binary_length(terms).to_numpy() > 0
    if not is_term.all():
        keep_mask = is_term[words.ids]
        words = replace(
            words,
            ids=words.ids[keep_mask],
            offsets=lengths_to_offsets(keep_mask)[words.offsets],
        )
    encoded = terms.dictionary_encode()
    return TokenizedTexts(
        encoded.indices.to_numpy().astype(np.int64)[words.ids],
        words.offsets,
        encoded.dictionary,
    )


def concat_tokenized_texts(parts: Iterable[TokenizedTexts]) -> TokenizedTexts:
    """Concatenate ``parts`` and merge their vocabularies. Uses far less memory than tokenizing all texts at once."""
    parts = [replace(part, ids=part.ids.astype(np.int32)) for part in parts] or [
        split_words(pa.array([], pa.string()))
    ]
    encoded = pa.concat_arrays([part.vocabulary for part in parts]).dictionary_encode()
    id_map = encoded.indices.to_numpy()
    vocab_offsets = lengths_to_offsets([len(part.vocabulary) for part in parts])
    ids = np.concatenate(
        [id_map[start:][part.ids] for start, part in zip(vocab_offsets, parts)]
    )
    return TokenizedTexts(
        ids,
        lengths_to_offsets(np.concatenate([part.counts for part in parts])),
        encoded.dictionary,
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the offsets that delimit each text."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from UTF-8 ``data`` and ``offsets``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def slices_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes`` bytes. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def chain_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine each pair of hashes into an order-sensitive 64-bit hash."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed + right


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(len(indices))
    return indices


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct ``values`` in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]
