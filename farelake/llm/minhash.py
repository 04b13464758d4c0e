"""MinHash LSH banding and exact Jaccard similarity over the character shingles of lines.

Signatures use one-permutation hashing with optimal densification (Shrivastava, 2017): each shingle is hashed once
into a signature bin, and each empty bin copies the first non-empty bin in its own random probe sequence. The
probability that two lines match in a bin equals their similarity, and the cost is linear in line length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from farelake.llm.batches import mix64, run_starts, window_hashes
from farelake.llm.tiles import Comparison

_PADDING = "\n"
_SKETCH_WORDS = 16
_CHARACTERS_PER_STEP = 2**16


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and LSH parameters for near-duplicate line detection.

    Two lines are duplicates if the Jaccard similarity of their `shingle_length`-character shingle sets is at least
    `threshold`. A shorter line is treated as a single shingle. A pair becomes a candidate if all `band_rows` values
    match in any of the `bands` bands. With the defaults, recall is 99.8% at the threshold and 99.99% at 0.85.
    """

    threshold: float = 0.8
    shingle_length: int = 5
    bands: int = 20
    band_rows: int = 6

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_length, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "The threshold must lie above 0 and at most at 1, and all sizes must be positive"
            )

    def recall(self, similarity: float) -> float:
        """Return the probability that two lines with the given similarity become a candidate pair."""
        return 1 - (1 - similarity**self.band_rows) ** self.bands

    def band_keys(self, lines: Sequence[str]) -> np.ndarray:
        """Return signed 64-bit keys with one row per line and one column per band. Keys differ across bands."""
        keys = np.empty((len(lines), self.bands), np.uint64)
        probe_offsets = _densification_offsets(self.bands * self.band_rows)
        for chunk in _chunk_slices(lines):
            signatures = self._signatures(lines[chunk], probe_offsets).reshape(
                -1, self.band_rows, self.bands
            )
            key = np.arange(self.bands, dtype=np.uint64)
            for row in range(self.band_rows):
                key = key * np.uint64(0x9E3779B97F4A7C15) + signatures[:, row]
            keys[chunk] = mix64(key)
        return keys.view(np.int64)

    def comparison(self, lines: Sequence[str]) -> Comparison:
        """Build a predicate that tests line pairs against the threshold exactly, using shingles rather than hashes.

        Most non-matching pairs are pruned using only set sizes and bit sketches. Each shingle flips one bit of its
        line's sketch, so the Hamming distance between two sketches is a lower bound on the number of unshared shingles.
        """
        shingles, sizes = _shingle_sets(*self._end_to_end(lines), self.shingle_length)
        ends = np.cumsum(sizes)
        shingle_sets = [
            shingles[start:end]
            for start, end in zip((ends - sizes).tolist(), ends.tolist())
        ]
        bit_indices = mix64(shingles.astype(np.uint64)) % np.uint64(64 * _SKETCH_WORDS)
        word_indices = np.repeat(np.arange(len(lines)) * _SKETCH_WORDS, sizes) + (
            bit_indices >> np.uint64(6)
        ).view(np.int64)
        sketches = np.zeros((len(lines), _SKETCH_WORDS), np.uint64)
        np.bitwise_xor.at(
            sketches.ravel(),
            word_indices,
            np.uint64(1) << (bit_indices & np.uint64(63)),
        )

        def meets_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            total_size = sizes[left] + sizes[right]
            sketch_distance = np.bitwise_count(sketches[left] ^ sketches[right]).sum(
                axis=1, dtype=np.int64
            )
            overlap = (
                total_size
                - np.maximum(sketch_distance, abs(sizes[left] - sizes[right]))
            ) // 2
            if len(
                candidates := np.flatnonzero(
                    overlap / (total_size - overlap) >= self.threshold
                )
            ):
                overlap[candidates] = [
                    _intersection_size(shingle_sets[i], shingle_sets[j])
                    for i, j in zip(left[candidates], right[candidates])
                ]
            return overlap / (total_size - overlap) >= self.threshold

        return meets_threshold

    def _end_to_end(self, lines: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pad each line to at least one shingle and return the concatenated code points and the padded lengths."""
        padded = [line.ljust(self.shingle_length, _PADDING) for line in lines]
        return np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"), np.fromiter(
            map(len, padded), np.int64
        )

    def _signatures(
        self, lines: Sequence[str], probe_offsets: np.ndarray
    ) -> np.ndarray:
        num_bins = self.bands * self.band_rows
        empty_sentinel = np.iinfo(np.uint32).max
        code_points, lengths = self._end_to_end(lines)
        hashes = window_hashes(code_points.astype(np.uint64), self.shingle_length)
        # Windows that cross a line boundary go to an extra trailing row of bins, which is discarded.
        row_offsets = np.repeat(np.arange(len(lines)) * num_bins, lengths)
        row_offsets[np.cumsum(lengths)[:, None] - np.arange(1, self.shingle_length)] = (
            len(lines) * num_bins
        )
        flat_indices = row_offsets[: len(hashes)] + (
            (hashes >> np.uint64(32)) * np.uint64(num_bins) >> np.uint64(32)
        ).view(np.int64)
        min_hashes = np.full((len(lines) + 1) * num_bins, empty_sentinel, np.uint32)
        np.minimum.at(
            min_hashes, flat_indices, hashes.astype(np.uint32) >> np.uint32(1)
        )

        signatures = min_hashes[:-num_bins].copy()
        empty_indices = np.flatnonzero(signatures == empty_sentinel)
        bin_indices = empty_indices % num_bins
        for offsets in probe_offsets:
            if not len(empty_indices):
                break
            signatures[empty_indices] = probed_hashes = min_hashes[
                empty_indices + offsets[bin_indices]
            ]
            still_empty = np.flatnonzero(probed_hashes == empty_sentinel)
            empty_indices = empty_indices[still_empty]
            bin_indices = bin_indices[still_empty]
        return signatures


def _densification_offsets(num_bins: int) -> np.ndarray:
    """Return a matrix whose row k holds each bin's offset to its k-th probe. Each bin probes every bin once."""
    probe_orders = np.argsort(
        mix64(np.arange(1, num_bins * num_bins + 1, dtype=np.uint64)).reshape(
            num_bins, num_bins
        ),
        axis=0,
    )
    return probe_orders - np.arange(num_bins)


def _shingle_sets(
    code_points: np.ndarray, lengths: np.ndarray, shingle_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's distinct shingles as concatenated collision-free integer codes, and the count per line."""
    in_alphabet = np.zeros(code_points.max() + 1, np.int64)
    in_alphabet[code_points] = 1
    char_ids = (np.cumsum(in_alphabet) - 1)[code_points]
    char_bits = int(in_alphabet.sum()).bit_length()
    codes = np.zeros(len(code_points) - shingle_length + 1, np.int64)
    code_bits = 0
    for offset in range(shingle_length):
        if len(lengths).bit_length() + code_bits + char_bits > 63:
            codes, code_bits = (
                np.unique(codes, return_inverse=True)[1],
                len(codes).bit_length(),
            )
        codes <<= char_bits
        codes |= char_ids[offset : offset + len(codes)]
        code_bits += char_bits

    line_indices = np.repeat(np.arange(len(lengths)), lengths)
    line_indices[np.cumsum(lengths)[:, None] - np.arange(1, shingle_length)] = len(
        lengths
    )
    codes |= line_indices[: len(codes)] << code_bits
    codes.sort()
    codes = codes[run_starts(codes)]
    bounds = np.searchsorted(codes, np.arange(len(lengths) + 1) << code_bits)
    return codes[: bounds[-1]] & (2**code_bits - 1), np.diff(bounds)


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    merged = np.concatenate([left, right])
    merged.sort()
    return np.count_nonzero(merged[1:] == merged[:-1])


def _chunk_slices(lines: Sequence[str]) -> list[slice]:
    """Return slices that split `lines` into chunks small enough for their arrays to fit in the CPU cache."""
    ends = np.cumsum(np.fromiter(map(len, lines), np.int64, len(lines)) + 32)
    starts = (
        [0, *(np.flatnonzero(np.diff(ends // _CHARACTERS_PER_STEP)) + 1).tolist()]
        if lines
        else []
    )
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(lines)])]
