"""Vectorised word tokenisation and hashing, without allocating a Python object per word."""

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from floorgauge.llm.arrays import combine_hashes, mix64, slice_by_size

# Approximate amount of text a task processes at once, to bound memory. Texts are never split.
CHUNK_BYTES = 1 << 21
SPACE = ord(" ")

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_SPAN = 64


def build_translation_table(
    word_chars: str, fold_case: bool = True, beyond_ascii: bool = True
) -> bytes:
    """Build a byte translation table that keeps word characters and maps the rest to spaces."""
    word_bytes = {*word_chars.encode(), *(range(128, 256) if beyond_ascii else ())}
    table = bytes(byte if byte in word_bytes else SPACE for byte in range(256))
    return table.lower() if fold_case else table


LETTERS = build_translation_table(string.ascii_letters)
LETTERS_AND_DIGITS = build_translation_table(string.ascii_letters + string.digits)


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of about ``CHUNK_BYTES``, keeping each text whole."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)


def map_chunks(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``func``, which returns one result per text, to a batch one chunk at a time."""
    return pa.concat_arrays(
        [func(texts[chunk]) for chunk in chunk_slices(texts)] or [func(texts)]
    )


def joined_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes, and each text's start offset plus the end offset."""
    offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)]
    )
    text_list = pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.binary()))
    return pc.binary_join(text_list, b"")[0].as_py(), offsets


def padded(content: bytes) -> np.ndarray:
    """Pad with trailing spaces so that ``hash_spans`` can read eight bytes at a time."""
    return np.frombuffer(content + b" " * 8, np.uint8)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span in a ``padded`` byte array."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN, 8):
        remaining = lengths[pending] - offset
        next_block = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ next_block)
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]])
    return hashes


class Words:
    """The words in a batch of non-null texts, stored as spans of a single byte array.

    A space precedes and follows every word in ``data``. Text ``i`` has ``counts[i]`` words
    starting at word index ``first[i]``, and ``owners`` maps each word to its text index.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes = LETTERS_AND_DIGITS):
        space_prefixed = pc.binary_join_element_wise(b"", texts.cast(pa.binary()), b" ")
        content, offsets = joined_bytes(space_prefixed)
        self.data = padded(content.translate(translation_table))
        in_word = self.data != SPACE
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = self._edges[::2].copy(), self._edges[1::2].copy()
        self.text_starts = offsets[:-1] + 1
        word_offsets = np.searchsorted(self.starts, offsets)
        self.first = word_offsets[:-1]
        self.counts = np.diff(word_offsets)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at ``indices``."""
        offsets = np.append(self._edges, len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return words_and_separators.take(2 * indices)

    def remaining(self) -> np.ndarray:
        """Count the words from each word to the end of its text, inclusive."""
        return (self.first + self.counts)[self.owners] - np.arange(len(self.owners))

    def shingles(self, size: int) -> np.ndarray:
        """Hash the ``size``-word shingle starting at each word, truncated where its text ends."""
        hashes = self.hashes()
        remaining = self.remaining()
        padded_hashes = np.concatenate([hashes, np.zeros(size, np.uint64)])
        for offset in range(1, size):
            hashes = combine_hashes(
                hashes, padded_hashes[offset:][: len(hashes)] * (remaining > offset)
            )
        return mix64(hashes)


def unicode_words(texts: pa.Array, digits: bool = True) -> Words:
    """Tokenise texts into lowercase runs of Unicode letters, marks and, optionally, digits."""
    separator_pattern = r"[^\x00-\x7F\pL\pM\pN]+" if digits else r"[^\x00-\x7F\pL\pM]+"
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), separator_pattern, " "
    )
    return Words(normalised, LETTERS_AND_DIGITS if digits else LETTERS)
