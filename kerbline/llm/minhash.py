"""b-bit MinHash (Li and König, 2010) over word shingles: vectorized operations that tasks run on a batch of texts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbline.llm.batches import (
    ODD_MULTIPLIER,
    TokenizedTexts,
    sizes_to_bounds,
    run_start_mask,
    to_list_array,
    ngram_hashes,
    bounds_to_group_ids,
    splitmix64,
    to_struct_array,
)

SKETCH_TYPE = "struct<n_shingles: bigint, bands: array<bigint>, signature: binary>"

# Enough to distinguish same-template pages of up to about 2,000 words. Longer pages rely on the MinHash estimate.
PARITY_BITS = 1024


@dataclass(frozen=True)
class MinHash:
    """MinHash for finding near-duplicates: texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    A signature stores the low ``bits`` of each of ``hashes`` MinHash values; ``hashes`` must be a multiple of 64. LSH
    bands are as selective as possible while the false negative rate at the threshold stays at or below ``miss_rate``.
    """

    percent: int = 80
    shingle_words: int = 5
    hashes: int = 256
    bits: int = 2
    miss_rate: float = 1e-5

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.hashes % 64:
            raise ValueError(
                "percent must be from 1 to 100, and hashes a multiple of 64"
            )

    @property
    def band_rows(self) -> int:
        def false_negative_rate(rows: int) -> float:
            return (1 - (self.percent / 100) ** rows) ** (self.hashes // rows)

        return max(
            (
                rows
                for rows in range(1, self.hashes + 1)
                if false_negative_rate(rows) <= self.miss_rate
            ),
            default=1,
        )

    @property
    def min_estimate(self) -> float:
        """The minimum estimated similarity for a candidate pair: six standard errors below the threshold."""
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.percent / 100
        return self.percent / 100 - 6 * (
            match_prob * (1 - match_prob) / self.hashes
        ) ** 0.5 / (1 - collision_prob)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes. A text shorter than ``shingle_words`` is one shingle."""
        words = TokenizedTexts.between_spaces(pc.ascii_lower(texts))
        word_hashes, shingle_sets = words.hashes(), []
        for start, stop in pairwise(words.bounds.tolist()):
            shingles = np.sort(
                ngram_hashes(
                    word_hashes[start:stop], min(self.shingle_words, stop - start)
                )
            )
            shingle_sets.append(shingles[run_start_mask(shingles)])
        return shingle_sets

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, LSH band keys and signature (bit planes followed by the parity bitmap)."""
        shingle_sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        shingles, min_hashes = splitmix64(np.concatenate(shingle_sets)), np.zeros(
            (len(shingle_sets), self.hashes), np.uint64
        )
        min_hashes[sizes > 0] = self._minima(
            shingles, sizes_to_bounds(sizes[sizes > 0])[:-1]
        )
        min_hashes = splitmix64(
            min_hashes + np.arange(1, self.hashes + 1, dtype=np.uint64) * ODD_MULTIPLIER
        )

        rows_per_band = self.band_rows
        n_bands = self.hashes // rows_per_band
        band_keys = (
            min_hashes[sizes > 0, : n_bands * rows_per_band]
            .reshape(-1, rows_per_band)
            .sum(axis=1)
            .view(np.int64)
        )
        planes = [
            np.packbits(min_hashes.astype(np.uint8) & (1 << bit), axis=1)
            for bit in range(self.bits)
        ]
        planes.append(_compute_parity_bitmaps(shingles, sizes))
        return to_struct_array(
            n_shingles=sizes,
            bands=to_list_array(band_keys, sizes_to_bounds((sizes > 0) * n_bands)),
            signature=pa.array(
                [row.tobytes() for row in np.hstack(planes)], pa.binary()
            ),
        )

    def unpacked(self, signatures: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Unpack signatures into 64-bit words: MinHash bits indexed by text and plane, and parity bitmaps by text."""
        words = np.frombuffer(b"".join(signatures.to_pylist()), np.uint64).reshape(
            len(signatures), -1
        )
        planes, parities = np.hsplit(words, [self.bits * self.hashes // 64])
        return planes.reshape(len(words), self.bits, -1), parities

    def screen(
        self, signatures: pa.Array, sizes: np.ndarray
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build a filter that takes a text index and candidate indices and returns the possible near-duplicates.

        The similarity estimate is noisy, so an exact bound is applied after it: the symmetric difference of two sets is
        at least as large as the Hamming distance between their parity bitmaps. Shared boilerplate cancels out of that
        bound, regardless of its size.
        """
        planes, parities = self.unpacked(signatures)

        def filter_candidates(text_index: int, candidates: np.ndarray) -> np.ndarray:
            candidates = candidates[
                self.estimates(planes[text_index], planes[candidates])
                >= self.min_estimate
            ]
            hamming_distances = np.bitwise_count(
                parities[candidates] ^ parities[text_index]
            ).sum(axis=1, dtype=np.int64)
            return candidates[
                (100 + self.percent) * hamming_distances
                <= (100 - self.percent) * (sizes[text_index] + sizes[candidates])
            ]

        return filter_candidates

    def estimates(
        self, signature: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Estimate Jaccard similarities from the fraction of matching b-bit values, corrected for random collisions."""
        n_mismatches = np.bitwise_count(
            np.bitwise_or.reduce(other_signatures ^ signature, axis=1)
        ).sum(axis=1)
        collision_prob = 0.5**self.bits
        return (1 - n_mismatches / self.hashes - collision_prob) / (1 - collision_prob)

    def _minima(self, shingles: np.ndarray, start_offsets: np.ndarray) -> np.ndarray:
        """Compute MinHash values. Shingles are already hashed, so an odd multiplier is an adequate permutation."""
        shingles = shingles.astype(np.uint32)
        multipliers = splitmix64(np.arange(1, self.hashes + 1, dtype=np.uint64)).astype(
            np.uint32
        ) | np.uint32(1)
        permuted = np.empty_like(shingles)
        min_hashes = [
            np.minimum.reduceat(
                np.multiply(shingles, multiplier, permuted), start_offsets
            )
            for multiplier in multipliers
        ]
        return np.stack(min_hashes, axis=1)


def _compute_parity_bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a parity bitmap for each shingle set (Sandes, Teodoro and Melo, 2020).

    A bit is set if an odd number of the set's elements hash to it.
    """
    counts = np.zeros(len(sizes) * PARITY_BITS, np.uint8)
    bit_indices = (shingles >> np.uint64(32)).view(np.int64) % PARITY_BITS
    np.add.at(
        counts,
        bounds_to_group_ids(sizes_to_bounds(sizes)) * PARITY_BITS + bit_indices,
        np.uint8(1),
    )
    return np.packbits(counts.reshape(len(sizes), -1) & 1, axis=1)
