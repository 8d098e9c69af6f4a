"""Weighted MinHash signatures, based on Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020).

Each possible element has a weight-rank plane, on which hashing generates points ("darts" in the paper) at an
average of one per unit area. A dart hits a set if it lies below the set's weight for that element. Each dart is
assigned to one signature coordinate, which keeps the minimum-rank hit. The probability that two sets agree in a
coordinate then equals their weighted Jaccard similarity.
"""

import math
from collections.abc import Iterator
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np

from footfall.llm.words import GOLDEN_GAMMA, chunk_by_size, positions_within_runs, mix64

# Poisson(1) CDF scaled to 64 bits: an area has more than n darts if its hash is at least entry n.
_POISSON_THRESHOLDS = [
    np.uint64(cdf * 2**64)
    for cdf in accumulate(1 / math.e / math.factorial(n) for n in range(16))
]
# Limits intermediate array sizes, both for one huge set and for many tiny sets, which each need many areas.
_AREA_BATCH_SIZE = 2**16

Darts = tuple[np.ndarray, np.ndarray, np.ndarray]


class WeightedSets(NamedTuple):
    """Sparse sets as parallel arrays: set `owners[i]` contains 64-bit `elements[i]` with positive `weights[i]`."""

    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def where(self, selector: np.ndarray | slice) -> "WeightedSets":
        return WeightedSets(*(column[selector] for column in self))


def compute_signatures(
    sets: WeightedSets, num_sets: int, num_hashes: int
) -> np.ndarray:
    """Return the minimum dart rank for each set and coordinate. The rank also identifies the dart. Empty sets get inf.

    Each plane is split into regions that double along both axes. Ranks are scanned level by level until all of a
    set's coordinates are hit, so a set costs its total weight or about `num_hashes * log(num_hashes)` darts.
    """
    min_ranks = np.full((num_sets, num_hashes), np.inf)
    for rank_level in count():
        if not len(sets.owners):
            break
        eligible = sets
        for weight_level in range(math.ceil(math.log2(1 + sets.weights.max()))):
            eligible = eligible.where(eligible.weights > 2**weight_level - 1)
            for set_ids, bucket_hashes, ranks in _hits(
                eligible, weight_level, rank_level
            ):
                np.minimum.at(
                    min_ranks.reshape(-1),
                    set_ids * num_hashes + (bucket_hashes * num_hashes >> 16),
                    ranks,
                )
        sets = sets.where(np.isinf(min_ranks).any(axis=1)[sets.owners])
    return min_ranks


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one 64-bit LSH key for each set and band of consecutive coordinates."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for coordinate in np.moveaxis(
        signatures.view(np.uint64).reshape(len(signatures), num_bands, -1), 2, 0
    ):
        keys = mix64(keys * GOLDEN_GAMMA + coordinate)
    return keys.view(np.int64)


def _hits(sets: WeightedSets, weight_level: int, rank_level: int) -> Iterator[Darts]:
    """Yield the set IDs, 16-bit bucket hashes and ranks of the darts that hit within one region.

    The region starts at weight `2**weight_level - 1` and rank `2**rank_level - 1`. It is a grid of unit areas with
    `2**rank_level` columns and `2**weight_level` rows. Only columns that an element's weight overlaps are scanned.
    """
    width = 2.0 ** (weight_level - rank_level)
    height = 2.0 ** (rank_level - weight_level)
    column_spans = np.minimum(
        (sets.weights - (2**weight_level - 1)) / width, 2**rank_level
    )
    area_counts = np.ceil(column_spans).astype(np.int64) << weight_level
    for batch in chunk_by_size(area_counts, _AREA_BATCH_SIZE):
        for set_ids, bucket_hashes, row_offsets in _generate_darts(
            sets.where(batch),
            column_spans[batch],
            area_counts[batch],
            weight_level,
            rank_level,
        ):
            yield set_ids, bucket_hashes, 2**rank_level - 1 + row_offsets * height


def _generate_darts(
    sets: WeightedSets,
    column_spans: np.ndarray,
    area_counts: np.ndarray,
    weight_level: int,
    rank_level: int,
) -> Iterator[Darts]:
    """Yield the darts within each element's column span, with ranks expressed as grid row offsets."""
    area_indices = positions_within_runs(area_counts)
    set_ids = np.repeat(sets.owners, area_counts)
    hit_thresholds = (
        np.repeat(column_spans, area_counts) - (area_indices >> weight_level)
    ) * 2**16
    region_hashes = mix64(
        sets.elements + mix64(np.array([weight_level << 8 | rank_level], np.uint64))
    )
    seeds = mix64(
        np.repeat(region_hashes, area_counts)
        + area_indices.view(np.uint64) * GOLDEN_GAMMA
    )

    # Each dart uses 64 bits: 16 for its offset in the column, 16 for its bucket hash and 32 for its offset in the row.
    active_areas = np.arange(len(seeds))
    for threshold in _POISSON_THRESHOLDS:
        active_areas = active_areas[np.flatnonzero(seeds[active_areas] >= threshold)]
        if not len(active_areas):
            return
        bits = mix64(seeds[active_areas] + threshold).view(np.int64)
        hit_indices = np.flatnonzero((bits & 0xFFFF) < hit_thresholds[active_areas])
        hit_areas = active_areas[hit_indices]
        bits = bits[hit_indices]
        row_offsets = (area_indices[hit_areas] & (2**weight_level - 1)) + (
            bits >> 32 & 0xFFFFFFFF
        ) / 2**32
        yield set_ids[hit_areas], bits >> 16 & 0xFFFF, row_offsets
