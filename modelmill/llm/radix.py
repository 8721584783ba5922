"""Build a suffix array by MSD radix sort on a fixed-length prefix of each suffix."""

from itertools import pairwise

import numpy as np

from modelmill.llm.ragged import mark_run_starts

# After the first pass, whole groups are sorted in batches that fit in the CPU cache.
SUFFIXES_PER_BATCH = 1 << 14


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Sort the suffixes of `data` at `starts` by their first `depth` bytes, which must exist.

    Returns indices into `starts`, and a mask of the first suffix in each group of equal prefixes.
    Each pass splits the groups by the next digit, most significant first. The first digit is two
    bytes wide.
    """
    padded = np.concatenate([data, np.zeros(depth + 8, np.uint8)])
    sorted_bytes = min(2, depth)
    first_digits = (
        padded[starts].astype(np.uint16) << 8 | padded[sorted_bytes - 1 :][starts]
    )
    order = np.argsort(first_digits, kind="stable")
    is_group_start = mark_run_starts(first_digits[order])

    suffixes = np.ndarray(len(data), f"V{depth + 7}", padded, strides=(1,))
    group_starts = np.flatnonzero(is_group_start)
    for begin, end in pairwise(
        [
            *group_starts[mark_run_starts(group_starts // SUFFIXES_PER_BATCH)],
            len(starts),
        ]
    ):
        batch = order[begin:end]
        batch[:] = batch[
            _refine_suffix_order(
                suffixes[starts[batch]], is_group_start[begin:end], sorted_bytes, depth
            )
        ]
    return order, is_group_start


def _refine_suffix_order(
    suffixes: np.ndarray, is_group_start: np.ndarray, sorted_bytes: int, depth: int
) -> np.ndarray:
    """Return the sort order of suffixes already grouped by their first `sorted_bytes` bytes.

    Updates `is_group_start` in place. Each digit is as many bytes as fit in a 64-bit sort key next
    to the group id. Singleton groups drop out of later passes, and a group whose members all have
    the same digit is not reordered.
    """
    order = np.arange(len(suffixes))
    active = np.arange(len(suffixes))
    while sorted_bytes < depth:
        is_first = is_group_start[active]
        is_tied = ~(is_first & np.roll(is_first, -1))
        if not is_tied.any():
            break
        active = active[is_tied]
        is_first = is_first[is_tied]
        group_ids = np.cumsum(is_first) - 1
        digit_bytes = min(
            (64 - int(group_ids[-1]).bit_length()) // 8, depth - sorted_bytes
        )
        words = np.ndarray(
            len(suffixes), ">u8", suffixes, sorted_bytes, suffixes.strides
        )
        digits = words.astype(np.uint64).take(order.take(active)) >> (
            64 - 8 * digit_bytes
        )
        sorted_bytes += digit_bytes

        needs_split = np.zeros(group_ids[-1] + 1, bool)
        needs_split[group_ids[mark_run_starts(digits) & ~is_first]] = True
        to_sort = np.flatnonzero(needs_split.take(group_ids))
        sort_keys = (
            group_ids[to_sort].astype(np.uint64) << (8 * digit_bytes) | digits[to_sort]
        )
        key_order = np.argsort(sort_keys)
        positions = active[to_sort]
        order[positions], is_group_start[positions] = order[
            positions[key_order]
        ], mark_run_starts(sort_keys[key_order])
    return order
