"""Order MinHash: fingerprints whose similarity decreases with the edit distance between texts.

Based on Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Each k-mer is
tagged with its occurrence number, so repeats count. Each permutation selects the few smallest
k-mers, which are then hashed in text order. Two texts match on that hash only if they share both
the selected k-mers and their order, so unlike plain MinHash it detects reordered text.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, sequence, substring

from laketier.llm.arrays import (
    combine,
    mix64,
    reduce_sliding_windows,
    concat_ranges,
    find_runs,
)
from laketier.llm.frames import Columns, clean_text, make_text_udf

# Hexadecimal digits per permutation in a fingerprint.
_DIGITS = 8
# Approximate number of values permuted at a time, sized to fit in the CPU cache.
_BLOCK_VALUES = 2**17
# Pads the end of each text so that every character starts a k-mer. Not a valid code point.
_END_SENTINEL = 0x110000


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash fingerprinting. Only fingerprints with identical settings are comparable."""

    kmer_chars: int = 10
    picks: int = 2
    permutations: int = 64
    seed: int = 0

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Return the hexadecimal fingerprint of the whole text. Null is treated as empty text."""
        return self.fingerprints(text)[0]

    def fingerprints(self, text: Column | str, *other_texts: Column | str) -> Column:
        """Return an array of fingerprints, one per column. Results are cached within each slice."""

        def compute_signatures(*columns: pa.Array) -> Columns:
            cached_sign = cache(self.sign)
            rows = zip(*(col.to_pylist() for col in columns), strict=True)
            return [[list(map(cached_sign, row)) for row in rows]]

        signature_udf = make_text_udf(compute_signatures, "digits array<string>")
        return signature_udf(text, *map(clean_text, other_texts))["digits"]

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the fraction of k-mers (0 to 1) that both texts share in the same order.

        A permutation matches when all its selected k-mers do, so this is the ``picks``-th root of
        the match rate. Returns 1 for identical texts, and null if either fingerprint is null.
        """

        def matches_at(pos: Column) -> Column:
            left_hash, right_hash = (
                substring(col.cast("binary"), pos, _DIGITS) for col in (left, right)
            )
            return left_hash == right_hash

        starts = sequence(lit(1), lit(self.permutations * _DIGITS), lit(_DIGITS))
        n_matches = aggregate(
            starts, lit(0), lambda acc, pos: acc + matches_at(pos).cast("int")
        )
        return F.pow(n_matches / self.permutations, 1 / self.picks)

    def sign(self, text: str) -> str:
        kmers = self.numbered_kmers(text)
        factors = self.factors()
        min_positions = np.zeros(
            (self.permutations, min(self.picks, len(kmers))), np.int64
        )
        block_size = max(1, _BLOCK_VALUES // max(len(kmers), 1))
        for start in range(0, self.permutations, block_size):
            permuted = factors[start : start + block_size, None] * kmers
            for positions in min_positions[start : start + block_size].T:
                positions[:] = permuted.argmin(axis=1)
                permuted[np.arange(len(positions)), positions] = np.iinfo(np.uint32).max
        signature = np.zeros(self.permutations, np.uint64)
        for selected_kmers in kmers[np.sort(min_positions, axis=1)].T:
            signature = combine(signature, selected_kmers)
        return signature.astype(">u4").tobytes().hex()

    def factors(self) -> np.ndarray:
        """Return one odd factor per permutation; multiplying by it permutes the 32-bit hashes."""
        seeds = combine(
            np.full(self.permutations, self.seed), np.arange(self.permutations)
        )
        return seeds.astype(np.uint32) | 1

    def numbered_kmers(self, text: str) -> np.ndarray:
        """Hash the k-mer starting at each character together with its occurrence number."""
        code_points = np.full(len(text) + self.kmer_chars - 1, _END_SENTINEL, np.uint64)
        code_points[: len(text)] = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kmers = reduce_sliding_windows(mix64(code_points), self.kmer_chars)
        # Sorting hashes with positions in their low bits is much faster than a stable argsort.
        position_mask = np.uint64(2 ** len(text).bit_length() - 1)
        sort_keys = kmers & ~position_mask | np.arange(len(text), dtype=np.uint64)
        order = (np.sort(sort_keys) & position_mask).view(np.int64)
        occurrences = np.empty(len(text), np.int64)
        occurrences[order] = concat_ranges(0, find_runs(kmers[order])[1])
        return combine(kmers, occurrences).astype(np.uint32)
