"""Tokenize a batch of texts into words, represented as arrays of offsets and hashes.

Word delimiters are always ASCII, so everything here operates on UTF-8 bytes without decoding them.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# Byte class lookup tables. A word is a run of bytes with the same nonzero class.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
WORDS_AND_PUNCTUATION = bytes(map(sum, zip(NON_WHITESPACE, ALPHANUMERIC, strict=True)))

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class TokenizedTexts:
    """The words of a batch of texts, indexed across the whole batch. Text ``i`` starts at word ``bounds[i]``."""

    def __init__(self, texts: Sequence[bytes], byte_classes: bytes = NON_WHITESPACE):
        # Pad the buffer so an eight-byte read from the start of any word stays in bounds.
        self.data = b" ".join([b"", *texts, b" " * 8])
        self.classes = np.frombuffer(self.data.translate(byte_classes), np.uint8)
        edges = np.flatnonzero(self.classes[1:] != self.classes[:-1]) + 1
        start_indices = np.flatnonzero(self.classes[edges] != 0)
        self.starts = edges[start_indices]
        self.ends = edges[start_indices + 1]
        self.text_starts = offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that lies within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            pending = np.flatnonzero(lengths > offset)
            chunks = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            )
            hashes[pending] = mix64(hashes[pending]) ^ chunks
        for word_idx in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return mix64(hashes)

    def phrases(
        self, start_indices: np.ndarray, length: np.ndarray | int
    ) -> Iterator[bytes]:
        """Return ``length`` words from each start index, joined by single spaces.

        Adjacent words must be separated by at least one delimiter byte in the source text.
        """
        if not len(start_indices):
            return iter(())
        keep_mask = self.classes != 0
        keep_mask[self.ends] = True
        compacted = np.frombuffer(self.data, np.uint8)[keep_mask]
        starts = offsets(self.ends - self.starts + 1)
        compacted[starts[1:] - 1] = ord(" ")
        joined = compacted.tobytes()
        return (
            joined[start:end]
            for start, end in zip(
                starts[start_indices].data, (starts[start_indices + length] - 1).data
            )
        )

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words that fall in any of the half-open ranges."""
        if not len(starts):
            return np.zeros(len(self), bool)
        size = len(self) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
            )[:-1]
            > 0
        )

    def count_per_text(self, mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's runs of words selected by ``mask``, as half-open ranges of text-relative word indices."""
        starts, ends = self._runs(mask)
        text_offsets = self.bounds[self.text_of(starts)]
        runs = pa.StructArray.from_arrays(
            [starts - text_offsets, ends - text_offsets], ["start", "end"]
        )
        return pa.ListArray.from_arrays(np.searchsorted(starts, self.bounds), runs)

    def span_ranges(self, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Convert per-text spans to batch-wide start and end indices. A null list is treated as empty."""
        text_offsets = np.repeat(
            self.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
        )
        flat = spans.flatten()
        return (
            text_offsets + flat.field("start").to_numpy(),
            text_offsets + flat.field("end").to_numpy(),
        )

    def texts_without(self, mask: np.ndarray) -> pa.Array:
        """Remove the words selected by ``mask`` and their trailing delimiters. Return null for unchanged texts."""
        starts, ends = self._runs(mask)
        text_indices = self.text_of(starts)
        text_ends = self.text_starts[1:] - 1
        cut_starts = self.starts[starts]
        cut_ends = np.minimum(
            np.append(self.starts, len(self.data))[ends], text_ends[text_indices]
        )
        cut_bounds = np.searchsorted(starts, self.bounds)
        cleaned_texts = [None] * len(self.counts)
        for i in np.unique(text_indices):
            text_cuts = slice(cut_bounds[i], cut_bounds[i + 1])
            keep_ranges = zip(
                [self.text_starts[i], *cut_ends[text_cuts]],
                [*cut_starts[text_cuts], text_ends[i]],
                strict=True,
            )
            cleaned_texts[i] = b"".join(
                self.data[start:end] for start, end in keep_ranges
            )
        return pa.array(cleaned_texts, pa.binary()).view(pa.string())

    def _runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        continues_run = np.append(False, mask) & np.append(mask, False)
        continues_run[self.bounds] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sliding_reduce(values: np.ndarray, length: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``length`` values by repeatedly combining two smaller, possibly overlapping ones."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        values = combine(values[:-step], values[step:])
        window_size += step
    return values


def window_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` words, including windows that cross a text boundary."""
    return sliding_reduce(word_hashes, length, lambda left, right: mix64(left) + right)


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with these lengths, followed by the total length."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    range_offsets = offsets(lengths)
    return np.repeat(starts - range_offsets[:-1], lengths) + np.arange(
        range_offsets[-1]
    )
