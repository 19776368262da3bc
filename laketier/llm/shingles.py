"""Word shingle sets, partition-based signatures and exact Jaccard similarity."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from laketier.llm.arrays import (
    combine,
    lengths_to_offsets,
    reduce_sliding_windows,
    lengths_to_sequence_ids,
    concat_ranges,
    sum_by_sequence,
)
from laketier.llm.words import TokenizedTexts

# Maximum set size of each band. The limits grow by a factor of 1.5.
_BAND_LIMITS = np.unique(np.ceil(1.5 ** np.arange(64)).astype(np.int64))
# Number of shingles per chunk when computing intersection sizes.
_SLAB_COLUMNS = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in words and the minimum Jaccard similarity for two texts to match."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be in (0, 1]"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so rounding never drops a pair on the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


class ShingleSets:
    """Distinct shingle hashes for each text in a batch, stored as a flat array with offsets."""

    def __init__(self, texts: pa.Array, width: int):
        words = TokenizedTexts(texts)
        padded, starts, counts = _build_shingle_layout(words.hashes, words, width)
        hashes = reduce_sliding_windows(padded, width)[starts]
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets[:-1], offsets[1:], strict=True):
            hashes[start:end].sort()
        is_first = hashes != np.roll(hashes, 1)
        is_first[offsets[:-1][counts > 0]] = True
        self.hashes = hashes[is_first]
        self.sizes = sum_by_sequence(is_first.astype(np.int64), offsets)
        self.offsets = lengths_to_offsets(self.sizes)


class Segments:
    """Shingle sets hash-partitioned into segments for each size band that could contain a match.

    A pair is compared in the band of its larger set, so each set has a *placement* in every band
    from its own to that of its largest possible match. All sets in a band use the same number of
    segments, slightly more than the maximum symmetric difference between two matching sets.

    Per placement: ``text``, ``band``, ``width`` (segment count) and ``needed`` (the number of
    differences that rules out a match). Per segment: ``placement``, ``number`` and ``signature``.
    """

    def __init__(self, sets: ShingleSets, config: SimilarityConfig):
        self.text, self.band, self.width, self.needed = compute_placements(
            sets.sizes, config
        )
        self.placement, self.number = lengths_to_sequence_ids(
            self.width
        ), concat_ranges(0, self.width)
        sizes = sets.sizes[self.text]
        self._hashes = sets.hashes[concat_ranges(sets.offsets[self.text], sizes)]
        segment_numbers = (self._hashes >> 33).astype(np.int64) * np.repeat(
            self.width, sizes
        ) >> 31
        self._segments = (
            np.repeat(lengths_to_offsets(self.width)[:-1], sizes) + segment_numbers
        )
        self.signature = combine(self.band[self.placement], self.number)
        np.add.at(self.signature, self._segments, self._hashes)

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's segment and that segment's signature with the shingle removed."""
        return self._segments, self.signature[self._segments] - self._hashes


def compute_placements(
    sizes: np.ndarray, config: SimilarityConfig
) -> tuple[np.ndarray, ...]:
    """Compute ``text``, ``band``, ``width`` and ``needed`` for ``Segments``, skipping empty sets."""
    numerator, denominator = config.ratio

    def max_differences(size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )

    max_match_sizes = sizes * denominator // numerator
    first_bands = np.searchsorted(_BAND_LIMITS, sizes)
    counts = np.where(
        sizes > 0, np.searchsorted(_BAND_LIMITS, max_match_sizes) - first_bands + 1, 0
    )
    text_ids = lengths_to_sequence_ids(counts)
    bands = concat_ranges(first_bands, counts)
    limits = _BAND_LIMITS[bands]
    num_segments = max_differences(limits, limits) * 9 // 8 + 2
    prune_thresholds = (
        max_differences(sizes[text_ids], np.minimum(limits, max_match_sizes[text_ids]))
        + 1
    )
    return text_ids, bands, num_segments, prune_thresholds


def compute_pairwise_jaccard(
    texts: pa.Array, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the match and Jaccard distance matrices for a bounded block of texts.

    Shingles are compared by their words rather than their hashes, so results are exact.
    """
    words = TokenizedTexts(texts)
    width = config.shingle_words
    padded, starts, counts = _build_shingle_layout(
        words.vocabulary()[1] + 1, words, width
    )
    shingles = padded[starts[:, None] + np.arange(width)]
    buffer_args = (
        pa.binary(shingles.itemsize * width),
        len(shingles),
        [None, pa.py_buffer(shingles)],
    )
    codes = pa.Array.from_buffers(*buffer_args).dictionary_encode().indices.to_numpy()
    packed_keys = np.sort(
        codes.astype(np.int64) * len(texts) + lengths_to_sequence_ids(counts)
    )
    shingle_ids, text_ids = np.divmod(
        packed_keys[np.diff(packed_keys, prepend=-1) > 0], len(texts)
    )

    sizes = np.bincount(text_ids, minlength=len(texts))
    is_shared = np.bincount(shingle_ids) > 1
    text_ids = text_ids[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    intersections = np.zeros((len(texts), len(texts)), np.int64)
    for start in range(0, is_shared.sum(), _SLAB_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _SLAB_COLUMNS]))
        incidence = np.zeros((len(texts), _SLAB_COLUMNS), np.float32)
        incidence[text_ids[chunk], columns[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    numerator, denominator = config.ratio
    unions = sizes[:, None] + sizes - intersections
    return denominator * intersections >= numerator * unions, 1 - intersections / unions


def _build_shingle_layout(
    values: np.ndarray, words: TokenizedTexts, width: int
) -> tuple[np.ndarray, ...]:
    """Pad short texts to one shingle and return per-word values, shingle starts and counts."""
    lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    offsets = lengths_to_offsets(lengths)
    padded = np.zeros(offsets[-1], values.dtype)
    padded[concat_ranges(offsets[:-1], words.counts)] = values
    counts = np.maximum(lengths - width + 1, 0)
    return padded, concat_ranges(offsets[:-1], counts), counts
