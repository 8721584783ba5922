"""Byte-level BPE as a tree reduction over a monoid.

Encodings form a monoid: joining two gives the encoding of their concatenated bytes. Each match of
the split pattern is recursively halved into short leaves, which are encoded and joined bottom-up.
Separate matches are simply concatenated. Decoding only concatenates, one tree level at a time.

Joining is cheap because a token sequence is the encoding of its bytes if and only if every adjacent
pair is the encoding of its own bytes. (The first merge to cross a boundary in the full sequence
would also cross it in that pair alone.) So only a window around the split point is re-encoded,
growing until its outer tokens are unchanged: every pair then lies within one known encoding.
"""

import base64
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from modelmill.llm.corpus import add_computed_columns, bounded_slices, cache_per_worker
from modelmill.llm.ragged import (
    to_byte_strings,
    flatten_to_bytes,
    lengths_to_offsets,
    owners,
    concat_ranges,
    mark_run_starts,
    run_offsets,
)
from modelmill.llm.segments import SegmentEncoder

# Match contractions, then letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LEAF_BYTES = 8
LEAF_TOKENS = 256
ENCODE_BATCH_BYTES = 4 << 20
TREE_BATCH_BYTES = 256 << 10
MAX_RANK = 1 << 22


class Encodings(NamedTuple):
    """Flattened token ids for a batch of byte strings, with the start offset of each string's ids."""

    ids: np.ndarray
    offsets: np.ndarray


class TreeEncoder:
    """Rank-based BPE encoder that processes all trees in a batch together, one level at a time."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str, leaf_bytes: int = LEAF_BYTES
    ):
        self.matches = regex.compile(pattern).findall
        self.leaf_bytes = leaf_bytes
        self.tokens = _tokens_by_id(ranks)
        self.sizes = pc.binary_length(self.tokens).fill_null(0).to_numpy()
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self.pairs = pd.Index(left * MAX_RANK + right)
        self.merged = np.append(merged, MAX_RANK)
        # Creating a token that is part of a lower-ranked token may change which merge comes next.
        self.disruptive = np.zeros(len(self.tokens), bool)
        self.disruptive[left[merged < left]] = self.disruptive[
            right[merged < right]
        ] = True

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return each text's token ids. A match found in the vocabulary maps directly to its id."""
        encoded = [
            self._encode(texts[batch_slice])
            for batch_slice in bounded_slices(texts, TREE_BATCH_BYTES)
        ]
        return pa.chunked_array(encoded, pa.large_list(pa.int32())).combine_chunks()

    def reduce(self, data: np.ndarray, offsets: np.ndarray) -> Encodings:
        """Encode leaf-sized byte strings directly, and longer ones by joining their encoded halves."""
        lengths = np.diff(offsets)
        is_split = lengths > self.leaf_bytes
        if not is_split.any():
            return self.merge(data, offsets)
        midpoints = (offsets[:-1] + lengths // 2)[is_split]
        return self.join(
            data, self.reduce(data, np.sort(np.append(offsets, midpoints))), is_split
        )

    def join(
        self, data: np.ndarray, children: Encodings, is_split: np.ndarray
    ) -> Encodings:
        """Join child encodings of `data` into parents, with two children if `is_split`, else one."""
        ids = children.ids
        child_offsets = lengths_to_offsets(1 + is_split)
        start, split, end = children.offsets[
            np.stack([child_offsets[:-1], child_offsets[:-1] + 1, child_offsets[1:]])
        ]
        byte_offsets = lengths_to_offsets(self.sizes[ids])
        id_buffers = [ids]
        low = split.copy()
        high = split.copy()
        window_offset = 0 * split
        window_size = 0 * split
        pending, radius = np.flatnonzero(is_split), 1
        while len(pending):
            left = low[pending] = np.maximum(split - radius, start)[pending]
            right = high[pending] = np.minimum(split + radius, end)[pending]
            lengths = byte_offsets[right] - byte_offsets[left]
            window_ids, bounds = self.merge(
                data[concat_ranges(byte_offsets[left], lengths)],
                lengths_to_offsets(lengths),
            )
            window_offset[pending] = sum(map(len, id_buffers)) + bounds[:-1]
            window_size[pending] = np.diff(bounds)
            id_buffers.append(window_ids)
            left_stable = (left == start[pending]) | (
                window_ids[bounds[:-1]] == ids[left]
            )
            right_stable = (right == end[pending]) | (
                window_ids[bounds[1:] - 1] == ids[right - 1]
            )
            pending = pending[~(left_stable & right_stable)]
            radius = 2 * radius
        range_starts = np.stack([start, window_offset, high], axis=1)
        lengths = np.stack([low - start, window_size, end - high], axis=1)
        spliced = np.concatenate(id_buffers)[
            concat_ranges(range_starts.ravel(), lengths.ravel())
        ]
        return Encodings(spliced, lengths_to_offsets(lengths.sum(axis=1)))

    def merge(self, data: np.ndarray, offsets: np.ndarray) -> Encodings:
        """Encode leaves or windows by repeatedly merging the leftmost lowest-ranked pair in each."""
        ids = self.byte_ids[data]
        string_index = owners(offsets)
        keep_mask = np.ones(len(ids), bool)
        active = np.arange(len(ids))
        while len(active):
            active_ids = ids[active]
            runs = run_offsets(string_index[active])
            ranks = self.merged[
                self.pairs.get_indexer(active_ids * MAX_RANK + np.roll(active_ids, -1))
            ]
            ranks[runs[1:] - 1] = MAX_RANK
            min_ranks = np.repeat(np.minimum.reduceat(ranks, runs[:-1]), np.diff(runs))
            candidates = np.flatnonzero((ranks == min_ranks) & (min_ranks < MAX_RANK))
            # Merge all occurrences at once, unless they overlap or could change the merge order.
            overlap_lengths = np.diff(
                run_offsets(candidates - np.arange(len(candidates)))
            )
            is_disjoint = concat_ranges(0 * overlap_lengths, overlap_lengths) % 2 == 0
            is_safe = (
                mark_run_starts(string_index[active[candidates]])
                | ~self.disruptive[ranks[candidates]]
            )
            candidates = candidates[is_disjoint & is_safe]
            ids[active[candidates]], keep_mask[active[candidates + 1]] = (
                ranks[candidates],
                False,
            )
            active = active[keep_mask[active] & (min_ranks < MAX_RANK)]
        return Encodings(
            ids[keep_mask], np.flatnonzero(keep_mask).searchsorted(offsets)
        )

    def _encode(self, texts: pa.Array) -> pa.LargeListArray:
        matches_by_text = [
            self.matches(text.decode(errors="replace"))
            for text in to_byte_strings(texts)
        ]
        matches = pa.array(
            [*chain.from_iterable(matches_by_text)], pa.large_binary()
        ).dictionary_encode()
        lookup_indices = (
            pc.index_in(matches.dictionary, self.tokens).fill_null(-1).to_numpy().copy()
        )
        out_of_vocab = np.flatnonzero(lookup_indices < 0)
        lookup_indices[out_of_vocab] = len(self.tokens) + np.arange(len(out_of_vocab))
        ids, offsets = self.reduce(
            *flatten_to_bytes(matches.dictionary.take(out_of_vocab))
        )
        vocab_ids = np.arange(len(self.tokens))
        lookup_table = pa.LargeListArray.from_arrays(
            np.append(vocab_ids, len(vocab_ids) + offsets),
            np.append(vocab_ids, ids).astype(np.int32),
        )
        encoded = lookup_table.take(lookup_indices[matches.indices.to_numpy()])
        match_offsets = lengths_to_offsets(
            np.fromiter(map(len, matches_by_text), np.int64)
        )
        return pa.LargeListArray.from_arrays(
            encoded.offsets.take(match_offsets), encoded.values
        )


@dataclass(frozen=True)
class BytePairCodec:
    """Byte-level BPE codec in which a token's id is its merge rank. It has no special tokens."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if not all(0 <= rank < MAX_RANK for rank in self.ranks.values()):
            raise ValueError(f"ranks must lie between 0 and {MAX_RANK:,}")

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairCodec":
        """Read a file of `<base64 token> <rank>` lines on the driver. Executors do not need a copy."""
        entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Tokenize each text into an `ids` column, overwriting any existing column of that name.

        Null and empty texts yield no ids, and invalid UTF-8 is read as U+FFFD. Rows are encoded
        independently, without truncation or deduplication, so empty input yields empty output.
        """
        get_encoder = cache_per_worker(
            docs.sparkSession, _build_batch_encoder, self.ranks, self.pattern
        )
        return add_computed_columns(
            docs,
            text,
            lambda texts: [get_encoder()(texts)],
            "ids array<int>",
            ENCODE_BATCH_BYTES,
        )

    def decode(self, df: DataFrame, *, ids: str = "ids") -> DataFrame:
        """Decode each id list into a binary `decoded` column, overwriting any column of that name.

        A null list is treated as empty. A list containing a null or unknown id decodes to null.
        """
        get_tokens = cache_per_worker(df.sparkSession, _tokens_by_id, self.ranks)
        return add_computed_columns(
            df,
            ids,
            lambda id_lists: [_concatenate_tokens(get_tokens(), id_lists)],
            "decoded binary",
        )

    def round_trip(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Apply `encode` and then `decode`, using one Python process per task instead of two."""
        get_encoder = cache_per_worker(
            docs.sparkSession, _build_batch_encoder, self.ranks, self.pattern
        )
        get_tokens = cache_per_worker(docs.sparkSession, _tokens_by_id, self.ranks)

        def encode_and_decode(texts):
            id_lists = get_encoder()(texts)
            return id_lists, _concatenate_tokens(get_tokens(), id_lists)

        schema = "ids array<int>, decoded binary"
        return add_computed_columns(
            docs, text, encode_and_decode, schema, ENCODE_BATCH_BYTES
        )


def _build_batch_encoder(ranks: dict[bytes, int], pattern: str):
    encode = TreeEncoder(ranks, pattern).encode
    # Only the default pattern is known to never match across a segment boundary.
    return SegmentEncoder(encode) if pattern == SPLIT_PATTERN else encode


def _tokens_by_id(ranks: Mapping[bytes, int]) -> pa.Array:
    """Return token bytes indexed by id, with a trailing null as the sentinel for unknown ids."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)],
        pa.large_binary(),
    )


def _concatenate_tokens(tokens: pa.Array, id_lists: pa.Array) -> pa.Array:
    """Concatenate each list's tokens into leaves, then join adjacent nodes until one remains."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    nodes = tokens.take(
        np.where((ids < 0) | (ids >= len(tokens)), len(tokens) - 1, ids)
    )
    node_counts = (
        pc.list_value_length(id_lists).fill_null(0).to_numpy().astype(np.int64)
    )
    separator = pa.scalar(b"", pa.large_binary())
    fan_in = LEAF_TOKENS
    while (node_counts != 1).any():
        parent_counts = np.maximum(-(-node_counts // fan_in), 1)
        group_starts = np.repeat(lengths_to_offsets(node_counts)[:-1], parent_counts)
        group_starts += (
            concat_ranges(np.zeros_like(parent_counts), parent_counts) * fan_in
        )
        child_groups = pa.LargeListArray.from_arrays(
            np.append(group_starts, len(nodes)), nodes
        )
        nodes = pc.binary_join(child_groups, separator)
        node_counts = parent_counts
        fan_in = 2
    return nodes
