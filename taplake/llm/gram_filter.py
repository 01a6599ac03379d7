"""Approximate passage matching using a q-gram filter over diagonal bands, followed by banded alignment.

By the q-gram lemma, a match of an n-character passage with k edits leaves at least n - q + 1 - kq of the
passage's q-grams intact, and their hits lie on k + 1 adjacent diagonals (text position minus passage position).
Bands overlap by at least k diagonals, so one band contains all those hits and the whole alignment, and
the filter has no false negatives (Rasmussen, Stoye and Myers, 2006).
"""

from collections.abc import Iterator, Sequence

import numpy as np

from taplake.llm.batches import (
    chunk_by_size,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
)
from taplake.llm.folding import ngram_hashes

HITS_AT_ONCE = 1 << 20
ALIGNMENTS_AT_ONCE = 1 << 13

_DIAGONAL_BITS = 36
_MAX_SLOT_BITS = 23


class PassageIndex:
    """A q-gram hash index over passages of at least q characters. Hash collisions only add candidate hits."""

    def __init__(self, passages: Sequence[str], error_rate: float, q: int):
        self.q = q
        self.lengths = np.array([len(passage) for passage in passages])
        self.points = np.array(passages).view(np.uint32).reshape(len(passages), -1)
        self.budgets = edit_budget(self.lengths, error_rate, q)
        self.min_hits = self.lengths - q + 1 - q * self.budgets
        # Each band spans two strips of diagonals, and a new band starts at every strip.
        self.strip = max(1, int(self.budgets.max()))
        self.reach = self.points.shape[1] + 2 * self.strip

        gram_counts = self.lengths - q + 1
        passage_ids = np.repeat(np.arange(len(passages)), gram_counts)
        offsets = concat_ranges(0, gram_counts)
        self.slot_bits = min(_MAX_SLOT_BITS, (8 * len(offsets)).bit_length())
        slots = next(ngram_hashes(self.points, [q], self.slot_bits))[
            passage_ids, offsets
        ]
        order = np.argsort(slots)
        self.slot_starts = counts_to_offsets(
            np.bincount(slots, minlength=1 << self.slot_bits)
        ).astype(np.int32)
        self.is_used = np.diff(self.slot_starts) > 0
        self.gram_passage = passage_ids[order].astype(np.int32)
        self.gram_offset = offsets[order].astype(np.int32)

    def occurrences(self, code_points: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield passage id, edits, start and end arrays: the best alignment per end position within the edit budget."""
        for passage_ids, diagonals in self.candidate_bands(code_points):
            for start in range(0, len(passage_ids), ALIGNMENTS_AT_ONCE):
                chunk = slice(start, start + ALIGNMENTS_AT_ONCE)
                yield self._align(code_points, passage_ids[chunk], diagonals[chunk])

    def candidate_bands(
        self, code_points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield passage id and lowest diagonal arrays for bands that meet the q-gram lemma's hit threshold."""
        slots = next(ngram_hashes(code_points, [self.q], self.slot_bits))
        positions = np.flatnonzero(self.is_used.take(slots))
        slots = slots[positions]
        starts = self.slot_starts.take(slots)
        counts = self.slot_starts[1:].take(slots) - starts
        for chunk in chunk_by_size(counts, HITS_AT_ONCE):
            # Overlap the chunks so that the chunk where a band starts contains all of its hits.
            chunk = slice(
                chunk.start,
                np.searchsorted(positions, positions[chunk.stop - 1] + self.reach),
            )
            gram_ids = concat_ranges(starts[chunk], counts[chunk])
            diagonals = (
                np.repeat(positions[chunk] + self.reach, counts[chunk])
                - self.gram_offset[gram_ids]
            )
            strips = (
                self.gram_passage[gram_ids].astype(np.int64) << _DIAGONAL_BITS
            ) + diagonals // self.strip
            passage_ids, bands = np.divmod(
                self._full_bands(np.sort(strips)), 1 << _DIAGONAL_BITS
            )
            yield passage_ids, bands * self.strip - self.reach

    def _full_bands(self, strips: np.ndarray) -> np.ndarray:
        """Return the bands that reach ``min_hits``, given the sorted strips of all hits.

        One of a qualifying band's two strips must hold at least half of its hits.
        """
        run_starts = np.flatnonzero(run_start_mask(strips))
        unique_strips = strips[run_starts]
        hit_counts = np.diff(run_starts, append=len(strips))
        candidate_strips = unique_strips[
            2 * hit_counts >= self.min_hits[unique_strips >> _DIAGONAL_BITS]
        ]
        bands = np.union1d(candidate_strips - 1, candidate_strips)
        hit_counts = np.searchsorted(strips, bands + 2) - np.searchsorted(strips, bands)
        return bands[hit_counts >= self.min_hits[bands >> _DIAGONAL_BITS]]

    def _align(
        self, code_points: np.ndarray, passage_ids: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute banded edit distances, one passage character at a time.

        Each dynamic programming cell encodes edits * width + starting diagonal.
        """
        width = 2 * self.strip
        lengths = self.lengths[passage_ids]
        patterns = self.points[passage_ids]
        regions = code_points.take(
            diagonals[:, None] + np.arange(self.reach), mode="clip"
        )
        insertion_costs = width * np.arange(width, dtype=np.int32)
        cells = np.tile(np.arange(width, dtype=np.int32), (len(passage_ids), 1))
        for row in range(lengths.max()):
            next_cells = cells + np.int32(width) * (
                regions[:, row : row + width] != patterns[:, row, None]
            )
            np.minimum(next_cells[:, :-1], cells[:, 1:] + width, out=next_cells[:, :-1])
            next_cells = (
                np.minimum.accumulate(next_cells - insertion_costs, axis=1)
                + insertion_costs
            )
            cells = np.where((row < lengths)[:, None], next_cells, cells)
        edits, start_diag = np.divmod(cells, width)
        band, end_diag = matches = np.nonzero(edits <= self.budgets[passage_ids, None])
        return (
            passage_ids[band],
            edits[matches],
            diagonals[band] + start_diag[matches],
            diagonals[band] + end_diag + lengths[band],
        )


def edit_budget(length: np.ndarray | int, error_rate: float, q: int) -> np.ndarray:
    """Return the maximum edits for a passage: ``error_rate * length``, capped so at least one q-gram stays intact."""
    return np.minimum(
        np.floor(error_rate * length + 1e-9).astype(np.int64), length // q - 1
    )
