"""Dictionary-encode texts as segments so that each distinct word is processed only once.

A segment is a word with its leading whitespace. Byte-level tokenizers that attach a space to
the following word never produce a token that crosses a segment boundary.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelmill.llm.ragged import to_binary_array, flatten_to_bytes

CACHE_BYTES = 32 << 20


@dataclass(frozen=True)
class Segments:
    """Text `i` is the concatenation of `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, spaces_only: bool = False) -> "Segments":
        """Split before ASCII whitespace, unless the previous character may also be whitespace."""
        data, text_offsets = flatten_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_space = (
            data[1:] == 32 if spaces_only else (data[1:] == 32) | (data[1:] - 9 < 5)
        )
        is_boundary[1:-1] = is_space & (data[:-1] > 32)
        # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three with E1, E2 or E3.
        is_boundary[2:-1] &= data[:-2] != 0xC2
        is_boundary[3:-1] &= data[:-3] - 0xE1 >= 3
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        encoded = to_binary_array(data, bounds).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            bounds.searchsorted(text_offsets),
        )


class SegmentEncoder:
    """Encodes texts segment by segment, caching the results up to `CACHE_BYTES`.

    `encode` must return a large list of 32-bit ids for each input segment. Set `spaces_only`
    for tokenizers whose tokens can span a word and a following tab or newline.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.LargeListArray], spaces_only: bool = False
    ):
        self._encode = encode
        self._spaces_only = spaces_only
        self._known = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.LargeListArray:
        segments = Segments.of(texts, self._spaces_only)
        # This argument order builds the hash table from the batch rather than from the cache.
        positions = pc.index_in(self._known, segments.distinct).fill_null(-1).to_numpy()
        hits = np.flatnonzero(positions >= 0)
        lookup = np.full(len(segments.distinct), -1, np.int32)
        lookup[positions[hits]] = np.arange(len(hits))
        misses = np.flatnonzero(lookup < 0)
        lookup[misses] = len(hits) + np.arange(len(misses))
        new_segments = segments.distinct.take(misses)
        new_ids = self._encode(new_segments)
        ids = pa.concat_arrays([self._ids.take(hits), new_ids])
        if (
            sum(
                array.nbytes
                for array in (self._known, self._ids, new_segments, new_ids)
            )
            <= CACHE_BYTES
        ):
            self._known = pa.concat_arrays([self._known, new_segments])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        encoded = ids.take(lookup[segments.codes])
        return pa.LargeListArray.from_arrays(
            encoded.offsets.take(segments.offsets), encoded.values
        )
