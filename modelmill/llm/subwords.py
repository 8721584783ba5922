"""Bags of hashed character n-grams, used as features by both text classifiers."""

import unicodedata
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from modelmill.llm.ragged import (
    to_byte_strings,
    distinct_pairs,
    splitmix64_mix,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
    sums,
)
from modelmill.llm.segments import Segments

# 2**64 divided by the golden ratio, the usual multiplier of multiplicative hashing.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Bags:
    """The word ids of a batch of texts, and the subword ids of each distinct word."""

    words: np.ndarray
    text_offsets: np.ndarray
    subwords: np.ndarray
    word_offsets: np.ndarray
    word_letters: np.ndarray

    def sum_words(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, indexed by word id, over the words of each text."""
        return sums(values.astype(np.float64)[self.words], self.text_offsets)

    def sum_subwords(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, indexed by subword id, over the subwords of each text."""
        return self.sum_words(sums(values.take(self.subwords), self.word_offsets))

    def spread_over_subwords(self, values: np.ndarray, count: int) -> np.ndarray:
        """Sum `values`, indexed by text, over the occurrences of each of `count` subwords."""
        weights = np.repeat(values, np.diff(self.text_offsets))
        word_totals = np.bincount(self.words, weights, len(self.word_offsets) - 1)
        return np.bincount(
            self.subwords, np.repeat(word_totals, np.diff(self.word_offsets)), count
        )

    def without_repeats(self) -> "Bags":
        """Return bags with the words of each text deduplicated."""
        texts, words = distinct_pairs(owners(self.text_offsets), self.words)
        offsets = texts.searchsorted(np.arange(len(self.text_offsets)))
        return replace(self, words=words, text_offsets=offsets)

    def compacted(self) -> tuple[np.ndarray, "Bags"]:
        """Dictionary-encode the subwords, returning the distinct ids and the reindexed bags."""
        encoded = pa.array(self.subwords).dictionary_encode()
        return encoded.dictionary.to_numpy(), replace(
            self, subwords=encoded.indices.to_numpy()
        )

    def tallied(self) -> "Bags":
        """Return bags with each word's subwords aggregated into (subword, count) pairs."""
        pairs = np.sort(owners(self.word_offsets) << 32 | self.subwords)
        runs = run_offsets(pairs)
        pairs = pairs[runs[:-1]]
        offsets = pairs.searchsorted(np.arange(len(self.word_offsets)) << 32)
        subword_counts = np.stack([pairs, np.diff(runs)], axis=1, dtype=np.int32)
        return replace(self, subwords=subword_counts, word_offsets=offsets)

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a (text, subword) pair for every subword occurrence."""
        return self._expand(owners(self.text_offsets), self.words)

    def members(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text, subword) pairs in sorted order."""
        return distinct_pairs(
            *self._expand(*distinct_pairs(owners(self.text_offsets), self.words))
        )

    def passages(self, starts: np.ndarray, lengths: np.ndarray) -> "Bags":
        """Return bags whose texts are the given slices of `words`."""
        words = self.words[concat_ranges(starts, lengths)]
        return replace(self, words=words, text_offsets=lengths_to_offsets(lengths))

    def _expand(
        self, texts: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = self.word_offsets[words]
        lengths = self.word_offsets[words + 1] - starts
        return np.repeat(texts, lengths), self.subwords[concat_ranges(starts, lengths)]


@dataclass(frozen=True)
class SubwordHasher:
    """Hashes each run of letters, and its n-grams with boundary markers, to `bits` bits.

    Hashing is case-insensitive, and combining marks count as part of their word.
    """

    shortest: int
    longest: int
    bits: int

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def bags(self, texts: pa.Array) -> Bags:
        """Build bags from full texts. Nulls give empty bags; invalid UTF-8 counts as non-letter."""
        segments = Segments.of(texts)
        words = [
            word.decode(errors="replace") for word in to_byte_strings(segments.distinct)
        ]
        starts = lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words)) + 1
        )
        utf32_bytes = " ".join(["", *words, " " * self.longest]).encode("utf-32-le")
        characters, is_letter = _normalize_code_points(
            np.frombuffer(utf32_bytes, np.uint32)
        )
        hashes, valid = self._hash_from_each_place(characters, starts[-1])
        valid_indices = np.flatnonzero(valid)
        return Bags(
            segments.codes,
            segments.offsets,
            hashes.take(valid_indices),
            valid_indices.searchsorted(starts * valid.shape[1]),
            sums(is_letter[: starts[-1]], starts),
        )

    def _hash_from_each_place(self, characters: np.ndarray, num_positions: int):
        """Return buckets for the n-grams and word starting at each position, and a valid mask."""
        hashes = np.zeros((num_positions, self.longest - self.shortest + 2), np.int32)
        valid = np.zeros(hashes.shape, bool)
        in_word = characters != 0
        rolling_hash = np.ones(num_positions, np.uint64)
        interior_in_word = np.ones(num_positions, bool)
        for size in range(1, self.longest + 1):
            last_char = slice(size - 1, size - 1 + num_positions)
            rolling_hash += characters[last_char]
            rolling_hash *= HASH_MULTIPLIER
            if size >= self.shortest:
                hashes[:, size - self.shortest] = rolling_hash >> (64 - self.bits)
                is_ngram = (
                    interior_in_word
                    if size > 2
                    else in_word[:num_positions] | in_word[last_char]
                )
                valid[:, size - self.shortest] = is_ngram
            if size > 1:
                interior_in_word &= in_word[last_char]

        starts, ends = (np.flatnonzero(np.diff(in_word)) + 1).reshape(-1, 2).T
        index_in_word = concat_ranges(np.zeros_like(starts), ends - starts).astype(
            np.uint64
        )
        word_hashes = sums(
            splitmix64_mix(index_in_word << 32 | characters[in_word]),
            lengths_to_offsets(ends - starts),
        )
        hashes[starts, -1], valid[starts, -1] = word_hashes >> (64 - self.bits), True
        return hashes, valid


def _normalize_code_points(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase letters and marks, zero all other code points, and return a 0/1 letter mask too."""
    counts = np.bincount(code_points)
    lowercased = np.zeros(len(counts), np.uint32)
    is_letter = np.zeros(len(counts), np.int32)
    for code_point in np.flatnonzero(counts).tolist():
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            lowercased[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    return lowercased.take(code_points), is_letter.take(code_points)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to class probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
