"""Detect benchmark contamination in documents using word-level fuzzy matching.

An item may differ from a passage by ``k`` word insertions, deletions or substitutions. If it is
split into ``k + 1`` pieces, at least one must appear in the passage unchanged. Documents are
searched for these pieces, and only the region around each hit is compared with the item. There are
no false negatives.

Items generated from the same template share pieces, so each occurrence of a common phrase may hit
thousands of items. Hits are therefore processed in bounded blocks, and regions with too few of the
item's words are pruned before computing edit distances.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.corpus import pack_rows, settle, unpack_rows, valid_text
from kithgraph.llm.tasks import (
    bounded_slices,
    map_values,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    share,
)
from kithgraph.llm.words import (
    count_words_and_chars,
    hash_normalized_words,
    hash_ngrams,
)

MATCHES = "array<struct<item_id: bigint, distance: bigint, end_word: bigint>>"
MATCH_FIELDS = [
    ("item_id", pa.int64()),
    ("distance", pa.int64()),
    ("end_word", pa.int64()),
]
ERROR_RATE = 0.2
MIN_WORDS = 8
MIN_CHARS = 20
SHARD_BYTES = 16 << 20
SLICE_BYTES = 4 << 20
FILTER_BITS = 22
HITS_PER_BLOCK, WORDS_PER_BLOCK = 1 << 16, 1 << 18


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    shard_bytes: int = SHARD_BYTES,
    min_chars: int = MIN_CHARS,
) -> DataFrame:
    """Add ``matches`` (the ``benchmark(item_id, text)`` items in each text) and ``contaminated``.

    Case and punctuation are ignored. An item of ``n`` words matches within ``n * error_rate`` word
    edits, rounded down. Each match has the ``item_id``, the minimum edit ``distance``, and
    ``end_word``: the 1-based position of the last word of the first passage at that distance.

    In scripts without spaces, each character counts as a word. Items with fewer than ``min_words``
    words must match exactly. Items with fewer than ``min_words`` alphanumeric runs and fewer than
    ``min_chars`` characters in those runs are skipped, since they occur in clean text by chance.
    Null and empty items are also skipped.

    Benchmark items are deduplicated. Null and empty documents are never flagged, and an empty
    benchmark flags nothing. Each row is searched independently and in full, so null ids and
    duplicate rows are preserved.

    Documents are never shuffled. The benchmark size is computed up front, and it is broadcast in
    shards of about ``shard_bytes``, with one pass over the documents per shard.
    """
    docs_with_matches = _match_benchmark(
        docs, benchmark, error_rate, min_words, shard_bytes, min_chars
    )
    return unpack_rows(
        docs_with_matches,
        matches=F.sort_array("matches"),
        contaminated=F.size("matches") > 0,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    shard_bytes: int = SHARD_BYTES,
    min_chars: int = MIN_CHARS,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag and return the rest unchanged."""
    docs_with_matches = _match_benchmark(
        docs, benchmark, error_rate, min_words, shard_bytes, min_chars
    )
    return unpack_rows(docs_with_matches.filter(F.size("matches") == 0))


def _match_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float,
    min_words: int,
    shard_bytes: int,
    min_chars: int,
) -> DataFrame:
    if not 0 <= error_rate < 1 or min_words < 1 or min_chars < 1:
        raise ValueError(
            "error_rate must be from 0 to below 1, min_words and min_chars positive"
        )
    items = benchmark.select(
        F.col("item_id").cast("long"), valid_text().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    num_shards = math.ceil(total_bytes / shard_bytes)

    def match_shard(shard: int) -> Column:
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        )
        piece_index = PieceIndex(
            shard_items.toArrow(), error_rate, min_words, min_chars
        )
        broadcast_index = share(docs.sparkSession, piece_index)
        text = valid_text("row.text")
        return map_values(
            text,
            lambda texts: broadcast_index.value.search(texts),
            MATCHES,
            SLICE_BYTES,
        )

    docs_with_matches = pack_rows(docs, F.array().cast(MATCHES).alias("matches"))
    for shard in range(num_shards):
        # Materialize between passes so that executors hold only one shard in memory at a time.
        docs_with_matches = settle(docs_with_matches) if shard else docs_with_matches
        docs_with_matches = docs_with_matches.withColumn(
            "matches", F.concat("matches", match_shard(shard))
        )
    return docs_with_matches


class PieceIndex:
    """An index of the pieces (word n-grams) of a bounded set of benchmark items, sorted by hash."""

    def __init__(
        self,
        items: pa.Table,
        error_rate: float,
        min_words: int,
        min_chars: int = MIN_CHARS,
    ) -> None:
        self._ids = items["item_id"].to_pylist()
        self._words, self._offsets = hash_normalized_words(
            items["text"].combine_chunks()
        )
        self._sizes = np.diff(self._offsets)
        rate = Fraction(error_rate).limit_denominator(10_000)
        self._budgets = self._sizes * rate.numerator // rate.denominator
        self._budgets[self._sizes < min_words] = 0

        word_counts, char_counts = count_words_and_chars(items["text"].combine_chunks())
        piece_counts = np.where(
            (word_counts >= min_words) | (char_counts >= min_chars),
            self._budgets + 1,
            0,
        )
        item_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        starts = piece_idx * self._sizes[item_idx] // piece_counts[item_idx]
        lengths = (piece_idx + 1) * self._sizes[item_idx] // piece_counts[
            item_idx
        ] - starts
        self._lengths = np.unique(lengths).tolist()
        hashes = np.zeros(len(item_idx), np.uint64)
        for length in self._lengths:
            length_mask = lengths == length
            hashes[length_mask] = hash_ngrams(self._words, length)[
                (self._offsets[item_idx] + starts)[length_mask]
            ]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._items = item_idx[order]
        self._starts = starts[order]
        self._filter = np.zeros(1 << FILTER_BITS, bool)
        self._filter[hashes >> (64 - FILTER_BITS)] = True
        self._vocabulary = np.unique(
            _tag_hashes_by_item(self._words, np.arange(len(piece_counts)), self._sizes)
        )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of benchmark matches for each text."""
        words, offsets = hash_normalized_words(texts)
        best_matches: dict[tuple[int, int], tuple[int, int]] = {}
        for positions, pieces in self._hits(words):
            regions = self._regions(positions, pieces, offsets)
            for text_idx, item_idx, start, stop in regions[
                self._could_match(regions, words)
            ].tolist():
                pattern = self._words[
                    self._offsets[item_idx] : self._offsets[item_idx + 1]
                ].tolist()
                end_positions = count(start + 1 - int(offsets[text_idx]))
                closest = min(
                    zip(distances(pattern, words[start:stop].tolist()), end_positions)
                )
                if closest[0] <= self._budgets[item_idx]:
                    best_matches[text_idx, item_idx] = min(
                        closest, best_matches.get((text_idx, item_idx), closest)
                    )
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), closest in sorted(best_matches.items()):
            matches[text_idx].append((self._ids[item_idx], *closest))
        return pa.array(matches, pa.list_(pa.struct(MATCH_FIELDS)))

    def _hits(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of word positions and the indices of the pieces that start there."""
        for length in self._lengths:
            hashes = hash_ngrams(words, length)
            positions = np.flatnonzero(self._filter[hashes >> (64 - FILTER_BITS)])
            first_hit_idx = np.searchsorted(self._hashes, hashes[positions])
            hit_counts = (
                np.searchsorted(self._hashes, hashes[positions], "right")
                - first_hit_idx
            )
            for block in bounded_slices(hit_counts, HITS_PER_BLOCK):
                yield np.repeat(positions[block], hit_counts[block]), concat_ranges(
                    first_hit_idx[block], hit_counts[block]
                )

    def _regions(
        self, positions: np.ndarray, pieces: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return candidate regions around the hits as rows of (text index, item index, start, stop)."""
        text_idx = np.searchsorted(offsets, positions, "right") - 1
        item_idx = self._items[pieces]
        aligned_starts = positions - self._starts[pieces]
        order = np.lexsort((aligned_starts, item_idx, text_idx))
        text_idx = text_idx[order]
        item_idx = item_idx[order]
        aligned_starts = aligned_starts[order]
        starts = np.maximum(aligned_starts - self._budgets[item_idx], offsets[text_idx])
        stops = np.minimum(
            aligned_starts + self._sizes[item_idx] + self._budgets[item_idx],
            offsets[text_idx + 1],
        )
        is_region_start = (
            run_starts(text_idx) | run_starts(item_idx) | (starts > np.roll(stops, 1))
        )
        return np.column_stack(
            [
                text_idx[is_region_start],
                item_idx[is_region_start],
                starts[is_region_start],
                stops[np.roll(is_region_start, -1)],
            ]
        )

    def _could_match(self, regions: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return whether each region shares enough words with its item to be within the edit limit."""
        _, item_idx, starts, stops = regions.T
        sizes = stops - starts
        overlap_counts = np.zeros(len(regions), np.int64)
        for block in bounded_slices(sizes, WORDS_PER_BLOCK):
            lookup_keys = _tag_hashes_by_item(
                words[concat_ranges(starts[block], sizes[block])],
                item_idx[block],
                sizes[block],
            )
            nearest_keys = self._vocabulary.take(
                np.searchsorted(self._vocabulary, lookup_keys), mode="clip"
            )
            overlap_counts[block] = np.diff(
                sizes_to_offsets(nearest_keys == lookup_keys)[
                    sizes_to_offsets(sizes[block])
                ]
            )
        return overlap_counts >= self._sizes[item_idx] - self._budgets[item_idx]


def _tag_hashes_by_item(
    words: np.ndarray, items: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Combine each word hash with its item index. A collision only costs an extra comparison."""
    return words + np.repeat(items.astype(np.uint64), sizes)


def distances(pattern: Sequence[int], text: Sequence[int]) -> Iterator[int]:
    """Yield the minimum edit distance from ``pattern`` to a substring ending at each ``text`` position.

    Uses the bit-parallel algorithm of Myers (1999): each column of the edit distance matrix is
    stored as two bit vectors, marking its positive and negative vertical deltas.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vertical_pos = full_mask
    vertical_neg = 0
    distance = len(pattern)
    for symbol in text:
        match_or_neg = symbol_masks.get(symbol, 0) | vertical_neg
        diagonal_zero = (
            ((match_or_neg & vertical_pos) + vertical_pos) ^ vertical_pos
        ) | match_or_neg
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & high_bit) - bool(horizontal_neg & high_bit)
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & full_mask
        vertical_neg = diagonal_zero & horizontal_pos << 1 & full_mask
        yield distance
