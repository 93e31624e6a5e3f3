"""Batched BagMinHash signatures (Ertl, KDD 2018) and exact similarity for bags of word shingles.

A shingle's weight is its count, so weights are discretised into the unit levels 1, 2, 3 and so on. Each level
of each shingle has a rate-1 Poisson process whose points are assigned to random signature components, and
each component stores the earliest point among the levels present in the bag. Two bags then match on a component
with a probability equal to their weighted Jaccard similarity.

The processes form a binary tree: one child inherits a node's first point, and the other restarts from that
time. A subtree is pruned if its levels exceed the weight or it starts after the signature's maximum value.
All random values are derived by hashing the shingle and the node, so they are consistent across bags.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from forecourt.llm.words import GOLDEN_RATIO_64, mix64, segment_ids, places, split_words

WEIGHT_BITS = 31
PRODUCT_CELLS = 1 << 22


@dataclass(frozen=True)
class ShingleBags:
    """A batch of bags stored as flat arrays, with one entry per distinct shingle in each bag."""

    count: int
    owner: np.ndarray
    shingle: np.ndarray
    weight: np.ndarray


def hash_shingles(texts: Sequence[str], ngram_size: int) -> list[np.ndarray]:
    """Return each text's sorted word n-gram hashes. Texts under `ngram_size` words, even empty ones, yield one shingle."""
    words = split_words(texts)
    padded_lengths = words.counts + ngram_size
    padded = np.zeros(padded_lengths.sum(), np.uint64)
    padded[np.arange(len(words.codes)) + ngram_size * segment_ids(words.counts)] = (
        words.codes
    )
    bag_sizes = np.maximum(words.counts - ngram_size + 1, 1)
    starts = np.repeat(np.cumsum(padded_lengths) - padded_lengths, bag_sizes) + places(
        bag_sizes
    )
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(ngram_size):
        shingles = shingles * GOLDEN_RATIO_64 + padded[starts + offset]
    return [
        np.sort(bag) for bag in np.split(mix64(shingles), np.cumsum(bag_sizes))[:-1]
    ]


def bag_digest(shingles: np.ndarray) -> bytes:
    """Return a 128-bit fingerprint of a bag of sorted shingles."""
    return hashlib.blake2b(shingles, digest_size=16).digest()


def count_shingles(shingles: Sequence[np.ndarray]) -> ShingleBags:
    """Count the occurrences of each distinct shingle in each sorted array."""
    flat = np.concatenate(shingles)
    bag_ids = segment_ids(np.array([len(bag) for bag in shingles]))
    run_starts = np.flatnonzero(
        np.r_[True, (flat[1:] != flat[:-1]) | (bag_ids[1:] != bag_ids[:-1])]
    )
    return ShingleBags(
        len(shingles),
        bag_ids[run_starts],
        flat[run_starts],
        np.diff(run_starts, append=len(flat)),
    )


def _sample_exponential(random_bits: np.ndarray) -> np.ndarray:
    """Sample rate-1 exponential waiting times from the upper 40 bits, leaving the lower 24 for other draws."""
    return -np.log(((random_bits >> 24).view(np.int64) + 0.5) * 2.0**-40)


def _run(
    minima: np.ndarray, bag_ids: np.ndarray, state: np.ndarray, time: np.ndarray
) -> None:
    """Update `minima` in place from unit-rate processes starting at `time`, until no component can decrease."""
    signature_size, num_points = minima.shape[1], 1
    while len(state):
        states = (
            state
            + np.arange(1, num_points + 1, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
        )
        random_bits = mix64(states)
        arrival_times = np.cumsum(
            np.vstack([time, _sample_exponential(random_bits)]), axis=0
        )
        component = (random_bits & 0xFFFFFF).view(np.int64) * signature_size >> 24
        np.minimum.at(
            minima.reshape(-1),
            (bag_ids * signature_size + component).ravel(),
            arrival_times[:-1].ravel(),
        )
        active = np.flatnonzero(arrival_times[-1] < minima.max(axis=1)[bag_ids])
        bag_ids = bag_ids[active]
        state = states[-1, active]
        time = arrival_times[-1, active]
        num_points += 1


def _split_upper_levels(
    bags: ShingleBags, state: np.ndarray, max_time: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split the levels above 1 into unit processes and return the bag ID, state and start time of those not pruned."""
    entry_ids = np.flatnonzero(bags.weight > 1)
    state = mix64(~state[entry_ids])
    lower_bound = np.ones(len(entry_ids), np.int64)
    time = _sample_exponential(state) / 2**WEIGHT_BITS
    for half_width in 1 << np.arange(WEIGHT_BITS)[::-1]:
        upper_first = (state & 1).view(np.int64)
        child_state = mix64(state ^ 1)
        sibling_state = mix64(state ^ 2)
        entry_ids = np.tile(entry_ids, 2)
        state = np.concatenate([child_state, sibling_state])
        lower_bound = np.concatenate(
            [
                lower_bound + half_width * upper_first,
                lower_bound + half_width * (1 - upper_first),
            ]
        )
        time = np.concatenate(
            [time, time + _sample_exponential(sibling_state) / half_width]
        )
        active = (lower_bound < bags.weight[entry_ids]) & (
            time < max_time[bags.owner[entry_ids]]
        )
        entry_ids = entry_ids[active]
        state = state[active]
        lower_bound = lower_bound[active]
        time = time[active]
    return bags.owner[entry_ids], state, time


def compute_signatures(
    bags: ShingleBags, signature_size: int, seed: int = 0
) -> np.ndarray:
    """Compute the BagMinHash signatures, one row of `signature_size` components per bag."""
    minima = np.full((bags.count, signature_size), np.inf)
    state = mix64(bags.shingle + GOLDEN_RATIO_64 + np.uint64(seed))
    _run(minima, bags.owner, state, _sample_exponential(state))
    _run(minima, *_split_upper_levels(bags, state, minima.max(axis=1)))
    return minima


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into `num_bands` equal LSH bands and hash each band to a 64-bit key."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for components in (
        signatures.view(np.uint64)
        .reshape(len(signatures), num_bands, -1)
        .transpose(2, 0, 1)
    ):
        keys = mix64(keys * GOLDEN_RATIO_64 + components)
    return keys.view(np.int64)


def find_similar_pairs(
    shingles: Sequence[np.ndarray], threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of bags in one tile whose exact weighted Jaccard similarity is at least `threshold`.

    Numbering each shingle's occurrences turns bags into sets, so a matrix product gives the intersection sizes. Bags
    with too few shared elements are pruned first, and elements found in exactly the same bags share one column.
    """
    bags = count_shingles(shingles)
    bag_ids = np.repeat(bags.owner, bags.weight)
    occurrence_hashes = (
        np.repeat(bags.shingle, bags.weight)
        + places(bags.weight).view(np.uint64) * GOLDEN_RATIO_64
    )
    _, element_ids, doc_freq = np.unique(
        occurrence_hashes, return_inverse=True, return_counts=True
    )
    sizes = np.bincount(bag_ids)
    is_shared = doc_freq[element_ids] > 1
    is_candidate = np.bincount(bag_ids, is_shared) / sizes >= threshold
    is_shared &= is_candidate[bag_ids]
    candidates = np.flatnonzero(is_candidate)
    row = np.cumsum(is_candidate)[bag_ids[is_shared]] - 1
    element_ids = element_ids[is_shared]

    membership_hashes = np.zeros(len(doc_freq), np.uint64)
    np.add.at(
        membership_hashes, element_ids, mix64(row.view(np.uint64) + GOLDEN_RATIO_64)
    )
    _, column, column_weights = np.unique(
        membership_hashes, return_inverse=True, return_counts=True
    )
    column = column[element_ids]
    chunk_size = PRODUCT_CELLS // max(len(candidates), 1)
    overlap = np.zeros((len(candidates), len(candidates)))
    for start in range(0, len(column_weights), chunk_size):
        in_chunk = (column >= start) & (column < start + chunk_size)
        weights = column_weights[start : start + chunk_size]
        incidence = np.zeros((len(candidates), len(weights)))
        incidence[row[in_chunk], column[in_chunk] - start] = 1
        overlap += (incidence * weights) @ incidence.T
    left, right = np.nonzero(
        np.triu(
            overlap / (sizes[candidates, None] + sizes[candidates] - overlap)
            >= threshold,
            1,
        )
    )
    return candidates[left], candidates[right]
