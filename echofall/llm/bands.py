"""Locality-sensitive hashing (LSH) bands: near-duplicate fingerprints share at least one band.

The bits are split into equal-width blocks. Fingerprints within Hamming distance ``d`` differ in at
most ``d`` blocks, so every combination of all but ``d`` blocks forms a band. More blocks give more
and wider bands: each fingerprint is sorted more times, but has far fewer candidate matches. Based
on Manku et al. (WWW 2007).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import array, shiftleft, shiftrightunsigned

BITS = 64

_MAX_BANDS = 64
_VALUES_PER_PAGE = 16


@dataclass(frozen=True)
class LshBands:
    """A banding scheme with one band per combination of ``blocks - max_distance`` blocks."""

    blocks: int
    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < self.blocks <= BITS:
            raise ValueError(
                f"{self.blocks} blocks cannot serve a distance of {self.max_distance}"
            )

    @classmethod
    def fitting(
        cls, num_fingerprints: int, max_distance: int, page_size: int
    ) -> LshBands:
        """Choose the fewest bands that fit several band values per page.

        This keeps the number of cross-page comparisons low.
        """
        bands = cls(max_distance + 1, max_distance)
        while (
            num_fingerprints * _VALUES_PER_PAGE > page_size * 2**bands.bits
            and math.comb(bands.blocks + 1, max_distance) <= _MAX_BANDS
        ):
            bands = cls(bands.blocks + 1, max_distance)
        return bands

    @property
    def bits(self) -> int:
        """The width of a band in bits."""
        return (self.blocks - self.max_distance) * (BITS // self.blocks)

    @property
    def mask(self) -> int:
        """The bitmask that selects the band bits of a code."""
        return 2**BITS - 2 ** (BITS - self.bits)

    def codes(self, fingerprint: Column) -> Column:
        """Return one code per band: the fingerprint permuted so that band's blocks come first."""
        width, remainder_bits = divmod(BITS, self.blocks)
        blocks = range(self.blocks)

        def permute_blocks(band: tuple[int, ...]) -> Column:
            permuted = fingerprint.bitwiseAND(2**remainder_bits - 1)
            for pos, block in enumerate(
                sorted(blocks, key=lambda block: block not in band), 1
            ):
                value = shiftrightunsigned(
                    shiftleft(fingerprint, block * width), BITS - width
                )
                permuted = permuted.bitwiseOR(shiftleft(value, BITS - pos * width))
            return permuted

        return array(
            *map(permute_blocks, combinations(blocks, self.blocks - self.max_distance))
        )
