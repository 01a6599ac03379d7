"""Normalize case, punctuation and whitespace, and pack texts into a single array of code points."""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from taplake.llm.batches import counts_to_offsets, concat_ranges

GAP, SPACE = 0, ord(" ")

_ODD_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER_CODE_POINT_LIMIT = 0x40000


@dataclass(frozen=True)
class Folded:
    """A batch of normalized texts, each stored as lowercase words separated and surrounded by single spaces.

    Words are runs of letters, marks and digits. Texts are separated and surrounded by ``gap`` copies of the ``GAP``
    sentinel, which never occurs in normalized text. Text n lies between ``starts[n]`` and ``starts[n + 1]``.
    """

    points: np.ndarray
    starts: np.ndarray
    sources: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], gap: int = 1) -> "Folded":
        """Normalize and concatenate texts. Time and memory are linear in their total length."""
        padding = " " * gap
        joined = "".join(f"{padding} {text} " for text in texts) + padding
        code_points = _build_normalization_table().take(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        )
        starts = gap + counts_to_offsets(
            np.array([len(text) + 2 + gap for text in texts], np.int64)
        )
        code_points[concat_ranges(starts - gap, np.full(len(starts), gap))] = GAP
        is_space = code_points == SPACE
        source_offsets = np.flatnonzero(~(is_space & np.roll(is_space, 1)))
        return cls(
            code_points[source_offsets],
            np.searchsorted(source_offsets, starts),
            source_offsets,
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def original_offsets(
        self, text_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Map normalized positions to offsets in the original texts. A text's leading space maps to -1."""
        return (
            self.sources.take(positions, mode="clip")
            - self.sources[self.starts[text_indices]]
            - 1
        )


def normalize_words(text: str) -> str:
    """Return the normalized words of a text, joined by spaces."""
    return Folded.of([text]).points[1:-1].tobytes().decode("utf-32-le").strip(" ")


def ngram_hashes(
    code_points: np.ndarray, sizes: Sequence[int], hash_bits: int
) -> Iterator[np.ndarray]:
    """Yield ``hash_bits``-bit hashes of all n-grams along the last axis, for each size in ascending order."""
    hashes = code_points * _ODD_MULTIPLIER
    for size in range(1, max(sizes) + 1):
        if size in sizes:
            yield hashes >> np.uint32(32 - hash_bits)
        hashes = hashes[..., :-1] ^ (hashes[..., :-1] >> np.uint32(15))
        hashes += code_points[..., size:]
        hashes *= _ODD_MULTIPLIER


@cache
def _build_normalization_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    for character in map(chr, range(_LETTER_CODE_POINT_LIMIT)):
        if unicodedata.category(character)[0] in "LMN":
            normalized = unicodedata.normalize("NFKC", character).casefold()
            table[ord(character)] = ord(
                normalized if len(normalized) == 1 else character.lower()[0]
            )
    return table
