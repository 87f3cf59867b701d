"""Sparse suffix sorting of a byte string, using mergesort with hash-based comparisons.

Precomputed polynomial prefix hashes test two substrings for equality in constant time, so a binary
search finds the longest common prefix (LCP) of two suffixes in logarithmic time. The next byte
determines their order. Hash collisions can corrupt the order, so it is verified on the raw bytes.
"""

from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kithgraph.llm.tasks import sizes_to_offsets, run_starts

PRIME = 2**31 - 1


class PrefixHashes:
    """Polynomial hashes of all prefixes of ``data``, using ``num_hashes`` independent bases."""

    def __init__(self, data: np.ndarray, num_hashes: int, prime: int = PRIME) -> None:
        self._data, self._prime = data, prime
        self._tables = []
        for base in (
            np.random.default_rng(num_hashes).integers(2, prime, num_hashes).tolist()
        ):
            powers = np.ones(1, np.int64)
            while len(powers) < len(data):
                next_powers = powers[: len(data) - len(powers)] * pow(
                    base, len(powers), prime
                )
                powers = np.append(powers, self._reduced(next_powers))
            sums = self._reduced(sizes_to_offsets(self._reduced(powers * data)))
            self._tables.append((powers, sums))

    def common_extensions(
        self, a: np.ndarray, b: np.ndarray, max_len: np.ndarray
    ) -> np.ndarray:
        """Estimate the LCP of the suffixes at ``a`` and ``b`` by hashing, up to ``max_len``."""
        tables = [
            (sums, sums[a], sums[b], powers[a], powers[b])
            for powers, sums in self._tables
        ]
        lcp = np.zeros_like(max_len)
        for bit in reversed(range(int(max_len.max(initial=0)).bit_length())):
            probe_len = np.minimum(lcp + (1 << bit), max_len)
            matches = True
            for sums, prefix_a, prefix_b, power_a, power_b in tables:
                # Each hash is scaled by base**start, so cross-multiply to make them comparable.
                hash_a = sums[a + probe_len] - prefix_a
                hash_b = sums[b + probe_len] - prefix_b
                diff = hash_a * power_b - hash_b * power_a
                matches &= self._reduced(diff) == 0
            lcp = np.where(matches, probe_len, lcp)
        return lcp

    def compare(
        self, a: np.ndarray, a_sizes: np.ndarray, b: np.ndarray, b_sizes: np.ndarray
    ) -> np.ndarray:
        """Compare substrings at ``a`` and ``b``: negative if less, zero if equal, else positive."""
        min_sizes = np.minimum(a_sizes, b_sizes)
        lcp = self.common_extensions(a, b, min_sizes)
        next_a, next_b = (
            self._data.take(start + lcp, mode="clip").astype(int) for start in (a, b)
        )
        return np.where(lcp < min_sizes, next_a - next_b, a_sizes - b_sizes)

    def _reduced(self, values: np.ndarray) -> np.ndarray:
        # In NumPy, floor division by a constant is several times faster than modulo.
        return values - values // self._prime * self._prime


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    groups: np.ndarray,
    prime: int = PRIME,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix and LCP arrays for the suffixes at ``starts``, truncated to ``sizes``.

    ``groups`` must be ascending, and suffixes are sorted within their group. The LCP array holds
    the number of leading bytes each suffix shares with its predecessor, or 0 for the first in a
    group. If verification fails, the sort is retried with one more hash.
    """
    for num_hashes in count(1):
        order = _mergesort(PrefixHashes(data, num_hashes, prime), starts, sizes, groups)
        lcp, is_ordered = _compare_neighbours(data, starts[order], sizes[order])
        same_group = ~run_starts(groups)[1:]
        if is_ordered[same_group].all() and np.bincount(order).max() == 1:
            return order, np.append(0, lcp * same_group)


def find_first_occurrences(
    data: np.ndarray,
    offsets: np.ndarray,
    leads: np.ndarray,
    groups: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the boundaries of first-occurrence window ranges as snippet indices and offsets.

    Snippets must be sorted by group, then earliest first. A window is a first occurrence unless an
    earlier snippet in its group contains it. Only suffixes at the anchors are sorted, in both the
    forward and reversed text: two windows starting ``d`` bytes before their anchors are equal if
    and only if the reversed suffixes share ``d`` bytes and the forward ones share ``window - d``.
    """
    anchors = offsets[:-1] + leads
    num_snippets = len(leads)
    forward = sort_suffixes(data, anchors, offsets[1:] - anchors, groups)
    backward = sort_suffixes(
        data[::-1].copy(), len(data) - anchors - (leads == 0), leads, groups
    )
    window_counts = np.diff(offsets) - window + 1

    # Pad with one column on each side so that every range has both a start and an end boundary.
    is_first = np.zeros((num_snippets, window_counts.max() + 2), bool)
    for distance in range(leads.max() + 1):
        rows = np.flatnonzero((distance <= leads) & (leads - distance < window_counts))
        class_ids = _prefix_class_ids(*forward, window - distance) * (
            num_snippets + 1
        ) + _prefix_class_ids(*backward, distance)
        earliest = rows[np.unique(class_ids[rows], return_index=True)[1]]
        is_first[earliest, leads[earliest] - distance + 1] = True
    return np.nonzero(is_first[:, 1:] != is_first[:, :-1])


def _prefix_class_ids(order: np.ndarray, lcp: np.ndarray, length: int) -> np.ndarray:
    """Assign each suffix a class id, shared by suffixes with the same first ``length`` bytes."""
    class_ids = np.empty_like(order)
    class_ids[order] = np.cumsum(lcp < length)
    return class_ids


def _mergesort(
    hashes: PrefixHashes, starts: np.ndarray, sizes: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Sort bottom-up, vectorized per level: binary search each suffix's rank in its sibling run."""
    order = np.arange(len(starts))
    indices = np.arange(len(starts))
    group_start = np.searchsorted(groups, groups)
    group_end = np.searchsorted(groups, groups, "right")
    width = 1
    while len(indices := indices[group_end[indices] - group_start[indices] > width]):
        run, rank = np.divmod(indices - group_start[indices], width)
        sibling_start = np.minimum(
            group_start[indices] + (run ^ 1) * width, group_end[indices]
        )
        low = sibling_start.copy()
        high = np.minimum(sibling_start + width, group_end[indices])
        suffixes = order[indices]
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            current, other = suffixes[active], order[mid]
            sign = hashes.compare(
                starts[other], sizes[other], starts[current], sizes[current]
            )
            # Break ties in favor of the left run to keep the sort stable.
            is_after = sign < run[active] % 2
            low[active[is_after]], high[active[~is_after]] = (
                mid[is_after] + 1,
                mid[~is_after],
            )
        order[
            group_start[indices] + (run & ~1) * width + rank + low - sibling_start
        ] = suffixes
        width *= 2
    return order


def _compare_neighbours(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compare adjacent suffixes bytewise, returning each pair's LCP and whether it is in order."""
    width = int(sizes.max()) + 1
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts].astype(np.int16)
    rows[np.arange(width) >= sizes[:, None]] = -1
    lcp = ((rows[:-1] != rows[1:]) | (rows[1:] < 0)).argmax(axis=1)
    pairs = np.arange(len(lcp))
    return lcp, rows[pairs, lcp] <= rows[pairs + 1, lcp]
