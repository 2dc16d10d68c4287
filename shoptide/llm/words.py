"""Vectorized word tokenization that avoids creating a Python object per word."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptide.llm.arrays import (
    expand_run_indices,
    lengths_to_offsets,
    splitmix64_finalize,
    unpack_strings,
)

FNV_PRIME = np.uint64(0x100000001B3)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _build_translation_table(separators: bytes) -> bytes:
    uppercase = string.ascii_uppercase.encode()
    lowercase = string.ascii_lowercase.encode()
    return bytes.maketrans(uppercase + separators, lowercase + b" " * len(separators))


# Translation tables for the two tokenization modes. Both lowercase A-Z and treat non-ASCII bytes as word characters.
WHITESPACE_TABLE = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TABLE = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


class Words:
    """A batch of texts split into words, indexed consecutively across the batch. Null texts have no words.

    ``data`` holds all words, each followed by one space. Word ``i`` is ``data[bounds[i] : bounds[i + 1] - 1]``,
    and text ``t`` has ``counts[t]`` words starting at index ``first[t]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        raw, text_offsets = unpack_strings(
            pc.binary_join_element_wise(texts.fill_null(""), "", " ")
        )
        normalized = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
        in_word = normalized != _SPACE
        prev_in_word = np.roll(in_word, 1)
        boundaries = np.flatnonzero(in_word != prev_in_word)
        starts, ends = boundaries[::2], boundaries[1::2]

        # Pad the buffer so that an 8-byte read is safe at any offset.
        self.data = normalized[in_word | prev_in_word].tobytes() + bytes(8)
        self.lengths = ends - starts
        self.bounds = lengths_to_offsets(self.lengths + 1)
        self.first = np.searchsorted(starts, text_offsets)
        self.counts = np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def phrase(self, start: int, stop: int) -> str:
        """Return the words in the index range ``[start, stop)``, joined by spaces."""
        return self.data[self.bounds[start] : self.bounds[stop]][:-1].decode()

    def beginnings(
        self, min_length: int, max_length: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each prefix length in bytes, yield the indices of words at least that long and their prefix hashes."""
        data = np.frombuffer(self.data, np.uint8)
        word_idx = np.flatnonzero(self.lengths >= min_length)
        hashes = self._eight_bytes(self.bounds[word_idx]) & _LOW_BYTE_MASKS[min_length]
        offsets = self.bounds[word_idx] + min_length
        for _ in range(min_length, max_length + 1):
            yield word_idx, hashes
            next_bytes = data[offsets]
            longer_idx = np.flatnonzero(next_bytes != _SPACE)
            word_idx = word_idx[longer_idx]
            offsets = offsets[longer_idx] + 1
            hashes = hashes[longer_idx] * FNV_PRIME + next_bytes[longer_idx]

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each whole word."""
        hashes = (
            self._eight_bytes(self.bounds[:-1])
            & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        long_word_idx = np.flatnonzero(self.lengths > 8)
        run_idx, block_idx = expand_run_indices((self.lengths[long_word_idx] - 1) // 8)
        word_idx = long_word_idx[run_idx]
        offsets = 8 * (block_idx + 1)
        blocks = (
            self._eight_bytes(self.bounds[word_idx] + offsets)
            & _LOW_BYTE_MASKS[np.minimum(self.lengths[word_idx] - offsets, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            splitmix64_finalize(
                splitmix64_finalize(blocks) + offsets.astype(np.uint64)
            ),
        )
        return splitmix64_finalize(hashes + (self.lengths.astype(np.uint64) << 56))

    def _eight_bytes(self, offsets: np.ndarray) -> np.ndarray:
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)[offsets]
