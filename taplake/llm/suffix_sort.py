"""Depth-limited suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from taplake.llm.batches import run_start_mask

WORD_BYTES = 8


def suffix_prefix_keys(data: np.ndarray, prefix_length: int) -> np.ndarray:
    """Pack the first ``prefix_length`` bytes (at most eight) of each suffix into an order-preserving integer key."""
    padded = np.concatenate([data, np.zeros(WORD_BYTES, np.uint8)])
    words = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    return words >> np.uint64(8 * (WORD_BYTES - prefix_length))


def build_suffix_array(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``data``, sorted by the first ``depth`` bytes, and each position's bucket pointer.

    A bucket is a range of the array whose suffixes share the prefix sorted so far, and a pointer is its start index.
    Two suffixes of at least ``depth`` bytes get the same final pointer if and only if those bytes match.

    Suffixes are first bucketed by their leading q-grams. A bucket with a common prefix of d bytes is then sorted by
    the pointers of the suffixes at offset d, and split where they differ. The text is never compared again: the
    updated pointers are the sort keys of the next pass, which doubles the sorted depth. All unresolved buckets
    are refined in lockstep, so that none is split on bytes beyond ``depth``; singleton buckets are resolved.
    """
    sorted_depth = min(depth, WORD_BYTES)
    prefix_keys = suffix_prefix_keys(data, sorted_depth)
    suffixes = np.argsort(prefix_keys)
    pointers = np.full(len(data) + depth, -1, np.int64)
    unresolved_slots = _split_buckets(
        pointers, np.arange(len(data)), suffixes, prefix_keys[suffixes]
    )
    while sorted_depth < depth and len(unresolved_slots):
        offset = min(sorted_depth, depth - sorted_depth)
        positions = suffixes[unresolved_slots]
        keys = pointers[positions] * (len(data) + 1) + pointers[offset:][positions]
        order = np.argsort(keys, kind="stable")
        suffixes[unresolved_slots] = positions = positions[order]
        unresolved_slots = _split_buckets(
            pointers, unresolved_slots, positions, keys[order]
        )
        sorted_depth += offset
    return suffixes, pointers[: len(data)]


def _split_buckets(
    pointers: np.ndarray, slots: np.ndarray, positions: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Point each suffix in ``slots`` at the start of its run of equal keys; return slots in non-singleton buckets."""
    is_run_start = run_start_mask(keys)
    pointers[positions] = np.maximum.accumulate(slots * is_run_start)
    return slots[~(is_run_start & np.roll(is_run_start, -1))]
