"""An Aho-Corasick index that matches every word window of a set of passages without storing each as a pattern.

Storing full windows would add each word to the automaton once per window position. The automaton stores seeds instead:
shorter n-grams, sampled at a stride that leaves a complete seed in every window. When a seed matches, the few windows
around it are looked up and verified byte by byte. A passage shorter than a window is its own seed and only window.
"""

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import numpy as np

from linkwake.llm.words import Words


class Occurrences(NamedTuple):
    """Window matches in a batch of texts: half-open word ranges, text indices and the passages containing each."""

    firsts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    passages: list[frozenset[int]]


class WindowIndex(NamedTuple):
    """The seed automaton, plus each window's passage index and byte range in `text`, sorted by fingerprint."""

    window_words: int
    automaton: ahocorasick.Automaton
    text: bytes
    fingerprints: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, passages: Words, window_words: int) -> "WindowIndex":
        """Build an index of the passages. Each must contain at least one word."""
        normalized = _Spelling.of(passages)
        seed_words = _seed_word_count(window_words)
        short_passages = np.flatnonzero(passages.counts < window_words)

        def get_ngram_and_short_passage_spans(
            size: int, stride: int
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            starts, passage_indices = passages.windows(size)
            selected = ((starts - passages.bounds[passage_indices]) % stride == 0) & (
                passages.counts[passage_indices] >= window_words
            )
            return (
                np.append(starts[selected], passages.bounds[short_passages]),
                np.append(starts[selected] + size, passages.bounds[short_passages + 1]),
                np.append(passage_indices[selected], short_passages),
            )

        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        starts, ends, _ = get_ngram_and_short_passage_spans(
            seed_words, stride=window_words - seed_words + 1
        )
        for seed, length in zip(
            normalized.runs(starts, ends), (ends - starts).tolist()
        ):
            automaton.add_word(_decode_latin1(seed), length)
        automaton.make_automaton()

        starts, ends, passage_indices = get_ngram_and_short_passage_spans(
            window_words, stride=1
        )
        fingerprints = passages.fingerprints(starts, ends - starts)
        order = np.argsort(fingerprints)
        locations = np.column_stack(
            [passage_indices, normalized.starts[starts], normalized.ends[ends - 1]]
        )
        return cls(
            window_words,
            automaton,
            normalized.text,
            fingerprints[order],
            locations[order].astype(np.int32),
        )

    def find(self, words: Words) -> Occurrences:
        """Find every occurrence of an indexed window in a single scan of the texts."""
        normalized = _Spelling.of(words)
        starts, ends = self._windows_around_seeds(words, normalized)
        fingerprints = words.fingerprints(starts, ends - starts)
        lows, highs = (
            np.searchsorted(self.fingerprints, fingerprints, side)
            for side in ("left", "right")
        )
        in_index = lows < highs
        starts, ends = starts[in_index], ends[in_index]

        @cache
        def find_passages(ngram: bytes, low: int, high: int) -> frozenset[int]:
            locations = self.places[low:high].tolist()
            return frozenset(
                passage
                for passage, start, end in locations
                if self.text[start:end] == ngram
            )

        passages = list(
            map(
                find_passages,
                normalized.runs(starts, ends),
                lows[in_index].tolist(),
                highs[in_index].tolist(),
            )
        )
        is_match = np.array([bool(matches) for matches in passages], bool)
        text_indices = np.searchsorted(words.bounds, starts[is_match], "right") - 1
        return Occurrences(
            starts[is_match], ends[is_match], text_indices, list(filter(None, passages))
        )

    def _windows_around_seeds(
        self, words: Words, normalized: "_Spelling"
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ranges of seed matches, which may be short passages, and of the windows containing them."""
        matches = (
            self.automaton.iter(_decode_latin1(normalized.text))
            if len(self.automaton)
            else ()
        )
        last_bytes, lengths = np.fromiter(matches, np.dtype((np.int64, 2))).T
        ends = np.searchsorted(normalized.ends, last_bytes + 1) + 1

        window_words = self.window_words
        seed_words = _seed_word_count(self.window_words)
        starts = np.unique(
            ends[lengths == seed_words, None] - np.arange(seed_words, window_words + 1)
        )
        starts = starts[starts >= 0]
        starts = starts[
            starts + window_words
            <= words.bounds[np.searchsorted(words.bounds, starts, "right")]
        ]
        return np.append(ends - lengths, starts), np.append(ends, starts + window_words)


class _Spelling(NamedTuple):
    """Texts normalized to a single space around each word, with each word's byte range including both spaces.

    The spaces restrict matches to whole words. Texts are separated by two spaces, so no n-gram matches across texts.
    """

    text: bytes
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "_Spelling":
        spaced, _, trailing_space_offsets = words.spaced(indent=1)
        return cls(
            spaced.tobytes(),
            trailing_space_offsets - (words.ends - words.starts) - 1,
            trailing_space_offsets + 1,
        )

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        return (
            self.text[start:end]
            for start, end in zip(
                self.starts[starts].tolist(), self.ends[ends - 1].tolist()
            )
        )


def _seed_word_count(window_words: int) -> int:
    """Return the seed length in words. Shorter seeds give a smaller automaton but more false positives."""
    return max(window_words * 2 // 5, 1)


def _decode_latin1(data: bytes) -> str:
    return data.decode("latin-1")
