"""Relative Lempel-Ziv parsing (Kuruppu et al., 2010) of short word sequences against a reference block."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from sparkmart.llm.words import offsets, concat_ranges


class ReferenceBlock:
    """Distinct text segments, indexed by a suffix array over the first ``windows`` word positions of each.

    Each segment is parsed against the rest of the block, which includes the segment itself if ``copies`` exceeds 1.
    """

    def __init__(self, segments: pa.Array, windows: np.ndarray, copies: np.ndarray):
        words = pc.split_pattern(segments, " ")
        self._lengths = words.value_lengths().to_numpy()
        self._windows, self._copies = windows, copies
        self._first_suffix = offsets(windows)[:-1]

        # One row of word ids per segment, padded with a unique sentinel so that no match extends past a segment's end.
        width = int(self._lengths.max()) + 1
        word_ids = np.repeat(
            -1 - np.arange(len(segments), dtype=np.int32)[:, None],
            width + windows.max(),
            axis=1,
        )
        word_ids[np.arange(word_ids.shape[1]) < self._lengths[:, None]] = (
            words.flatten().dictionary_encode().indices
        )
        segment_indices = np.repeat(np.arange(len(segments)), windows)
        starts = concat_ranges(np.zeros_like(windows), windows)
        self._suffixes = sliding_window_view(word_ids, width, axis=1)[
            segment_indices, starts
        ]
        self._suffix_array = np.argsort(self._suffixes.view(f"V{4 * width}").ravel())
        self._ranks = np.argsort(self._suffix_array)

    def longest_factors(
        self, segment_indices: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """For each segment and start offset, return the length in words of the longest match elsewhere in the block."""
        suffix_indices = self._first_suffix[segment_indices] + starts
        remaining_words = self._lengths[segment_indices] - starts
        match_lengths = np.where(self._copies[segment_indices] > 1, remaining_words, 0)
        # The longest match is adjacent in the suffix array. At either end, a suffix is compared to itself, yielding 0.
        for step in (-1, 1):
            neighbours = self._suffix_array.take(
                self._ranks[suffix_indices] + step, mode="clip"
            )
            match_lengths = np.maximum(
                match_lengths,
                (self._suffixes[suffix_indices] != self._suffixes[neighbours]).argmax(
                    axis=1
                ),
            )
        return np.minimum(match_lengths, remaining_words)

    def literals(self, min_factor_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Greedily factorize all segments and return the segment index and start offset of each literal window.

        A window is a literal if no factor of at least ``min_factor_length`` words contains it. A greedy parse can split
        a repeated window across two factors, so after a long factor the search resumes at the first window that crosses
        the factor boundary rather than at the boundary itself.
        """
        cursors = np.zeros(len(self._windows), np.int64)
        is_literal = np.zeros((len(cursors), self._windows.max()), bool)
        while len(active_indices := np.flatnonzero(cursors < self._windows)):
            factor_lengths = self.longest_factors(
                active_indices, cursors[active_indices]
            )
            is_literal[active_indices, cursors[active_indices]] = (
                factor_lengths < min_factor_length
            )
            cursors[active_indices] += np.maximum(
                factor_lengths - min_factor_length + 1, 1
            )
        return np.nonzero(is_literal)
