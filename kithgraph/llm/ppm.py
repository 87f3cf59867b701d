"""Byte-level prediction by partial matching (PPM; Cleary and Witten, 1984) with static counts.

A gram packs up to seven bytes into one integer: the context, oldest byte most significant, followed
by the predicted byte. Escapes follow method C (Moffat, 1990), with exclusion.
"""

from dataclasses import dataclass

import numpy as np

from kithgraph.llm.tasks import run_starts

MAX_ORDER = 6
ALPHABET_SIZE = 256
# Pads the context before a text's first byte. This value never occurs in valid UTF-8.
START_PADDING_BYTE = 0xFF


def extract_grams(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Pack each byte of the texts and its ``order`` preceding bytes into a gram."""
    grams = data.astype(np.int64)
    shifted = data
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    for lag in range(1, order + 1):
        shifted = np.roll(shifted, 1)
        shifted[text_starts] = START_PADDING_BYTE
        grams |= shifted.astype(np.int64) << (8 * lag)
    return grams


def gram_mask(order: int) -> int:
    """Return the bitmask that truncates a gram's context to ``order`` bytes."""
    return (1 << 8 * (order + 1)) - 1


def context_paths(grams: np.ndarray, order: int) -> np.ndarray:
    """Return each gram's context, newest byte most significant, so subtrees sort contiguously."""
    paths = np.zeros_like(grams)
    for lag in range(1, order + 1):
        paths = paths << 8 | grams >> 8 * lag & 0xFF
    return paths


def prefix_paths(path: int, order: int) -> list[int]:
    """Return the context path truncated to each length from 0 to ``order`` bytes."""
    return [
        path >> 8 * n_dropped << 8 * n_dropped for n_dropped in range(order, -1, -1)
    ]


@dataclass
class _Level:
    """The sorted contexts of a single order, with their grams and counts."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    symbols: np.ndarray
    # Total count of each context's symbols at the next lower order, excluded after an escape.
    excluded: np.ndarray


class ContextTree:
    """PPM context statistics for one language."""

    def __init__(
        self, orders: np.ndarray, grams: np.ndarray, counts: np.ndarray
    ) -> None:
        """Build the tree from gram counts. Grams must be ascending and include all suffixes."""
        self._levels: list[_Level] = []
        for order in range(orders.max() + 1):
            level_grams = grams[orders == order]
            level_counts = counts[orders == order]
            context_starts = np.flatnonzero(run_starts(level_grams >> 8))
            parent_counts = np.zeros_like(level_counts)
            if order:
                parent = self._levels[-1]
                parent_counts = parent.counts[
                    np.searchsorted(parent.grams, level_grams & gram_mask(order - 1))
                ]
            self._levels.append(
                _Level(
                    grams=level_grams,
                    counts=level_counts,
                    contexts=level_grams[context_starts] >> 8,
                    totals=np.add.reduceat(level_counts, context_starts),
                    symbols=np.diff(context_starts, append=len(level_grams)),
                    excluded=np.add.reduceat(parent_counts, context_starts),
                )
            )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the ideal code length in bits of each gram's last byte, including escapes."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        excluded_counts, excluded_symbols = np.zeros((2, len(grams)), np.int64)
        for order, level in reversed(list(enumerate(self._levels))):
            truncated = grams[pending] & gram_mask(order)
            context_idx, context_found = _search_sorted(level.contexts, truncated >> 8)
            gram_idx, gram_found = _search_sorted(level.grams, truncated)
            rows = pending[context_found]
            context_idx = context_idx[context_found]
            escapes = level.symbols[context_idx]
            frequency = np.where(
                gram_found[context_found],
                level.counts[gram_idx[context_found]],
                escapes,
            )
            bits[rows] += np.log2(
                (level.totals[context_idx] - excluded_counts[rows] + escapes)
                / frequency
            )
            excluded_counts[rows], excluded_symbols[rows] = (
                level.excluded[context_idx],
                escapes,
            )
            pending = pending[~gram_found]
        bits[pending] += np.log2(ALPHABET_SIZE - excluded_symbols[pending])
        return bits


def _search_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == values
