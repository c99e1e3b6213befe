"""Vectorized tokenization of text batches into flat arrays, and 64-bit fingerprints of word n-grams."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from linkwake.llm.batches import to_binary_array, to_byte_buffer, lengths_to_offsets

# Tokenizer lookup tables that map each byte to a class. A word is a maximal run of one class; class 0 is a delimiter.
NON_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC = bytes(value > 0x7F or bytes([value]).isalnum() for value in range(256))
ALPHANUMERIC_OR_PUNCTUATION = bytes(
    non_space + alnum for non_space, alnum in zip(NON_SPACE, ALPHANUMERIC)
)

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Word indices are batch-wide: text `t` spans `bounds[t]:bounds[t + 1]`."""

    data: bytes
    byte_bounds: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the text index of every n-gram of `size` words within a single text."""
        text_indices, word_offsets = _expand_counts(
            np.maximum(self.counts - size + 1, 0)
        )
        return self.bounds[text_indices] + word_offsets, text_indices

    def fingerprints(
        self, start_indices: np.ndarray, size: int | np.ndarray
    ) -> np.ndarray:
        """Hash the `size` words starting at each of `start_indices`. Each hash depends only on those words."""
        prefix_sums, inverse_powers = self._polynomial
        return _mix(
            (prefix_sums[start_indices + size] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words as integers. Codes are only comparable within this batch."""
        words = to_binary_array(
            self._word_bytes(), lengths_to_offsets(self.ends - self.starts)
        )
        return words.dictionary_encode().indices.to_numpy()

    def spaced(self, indent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rebuild each text with `indent` leading spaces and a single space after every word.

        Returns the byte buffer, the text boundary offsets, and the offset of the space after each word.
        """
        word_offsets = lengths_to_offsets(self.ends - self.starts + 1)
        indent_offsets = indent * np.arange(len(self.bounds))
        text_bounds = word_offsets[self.bounds] + indent_offsets
        word_ends = word_offsets[1:] - 1 + np.repeat(indent_offsets[1:], self.counts)
        in_word = np.ones(text_bounds[-1], bool)
        in_word[word_ends] = False
        in_word[text_bounds[:-1, None] + np.arange(indent)] = False
        buffer = np.full(len(in_word), ord(" "), np.uint8)
        buffer[in_word] = self._word_bytes()
        return buffer, text_bounds, word_ends

    def _word_bytes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)[self.in_word]

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Rolling hash tables modulo 2 ** 64: prefix sums of word hash * base ** position, and the inverse powers."""
        num_words = len(self.starts)
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            self._word_hashes() * np.cumprod(np.full(num_words, _HASH_BASE, np.uint64)),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.cumprod(
            np.full(num_words + 1, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def _word_hashes(self) -> np.ndarray:
        """Hash each word in 8-byte chunks, so most words need only one step."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return _mix(_mix(chunks) + remaining.view(np.uint64))

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        long_word_idx, chunk_idx = _expand_counts((lengths[long_words] - 1) // 8)
        word_idx = long_words[long_word_idx]
        byte_offsets = 8 * (chunk_idx + 1)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(
                self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
            ),
        )
        return hashes


def split_words(
    texts: pa.Array | pa.ChunkedArray,
    class_table: bytes = NON_SPACE,
    lower: bool = False,
) -> Words:
    """Tokenize texts into words. Null texts yield no words. `lower` first lowercases ASCII letters only."""
    data, byte_bounds = to_byte_buffer(texts)
    if lower:
        data = data.lower()
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    in_word = byte_classes != 0
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[byte_bounds] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return Words(
        data, byte_bounds, in_word, starts, ends, np.searchsorted(starts, byte_bounds)
    )


def is_code_point_start(data: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that start a UTF-8 code point."""
    return np.frombuffer(data, np.uint8) & 0xC0 != 0x80


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with j < counts[i], in order, as two arrays."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - lengths_to_offsets(counts)[group_indices],
    )


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to 64-bit values in place."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
