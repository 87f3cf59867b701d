"""Find candidate duplicate windows in a corpus without shuffling every window.

A window is a fixed number of symbols (bytes or words). Its *anchor* is its n-gram of ``gram``
symbols with the minimum hash, taking the leftmost on ties (winnowing: Schleimer, Wilkerson and
Aiken, 2003). The anchor depends only on the window, so identical windows have identical anchors at
the same offset. Consecutive windows usually share an anchor and form a *run*.

Anchors are short, so chance matches become more common as the corpus grows. Windows are therefore
compared by *fingerprint*: a hash of the anchor and a neighbouring n-gram, taken from the side where
the window extends further.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.corpus import settle
from kithgraph.llm.tasks import (
    Batches,
    bounded_slices,
    bytes_of,
    sizes_to_offsets,
    run_starts,
    splitmix64,
    get_lengths,
    to_binary_array,
)
from kithgraph.operators.skew import split_by_bloom_filter
from kithgraph.settings import num_partitions

HASH_BASE = 0x9E3779B97F4A7C15
SYMBOLS_PER_PASS, SLICE_BYTES = 1 << 16, 2 << 20
# A run is packed into one integer: its start, then its window count and lead in FIELD_BITS each.
FIELD_BITS = 12
MAX_WINDOW = (1 << FIELD_BITS) - 1
# A mark holds a fingerprint, a hash of its text's keys and the low bits of its run's start.
# Collisions in any of these fields can cause false positives, but never false negatives.
MARK_DTYPE = np.dtype([("hash", "u4"), ("owner", "i4"), ("place", "u2")])
MAX_POSITIONS = 1 << 16
# Sentinel hash for a fingerprint already found to be duplicated within its own task.
KNOWN_REPEAT = 0
MARKS_PER_PASS = 1 << 19
MIN_BUCKETS, BUCKETS_PER_TASK = 2048, 8

SymbolExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class Runs(NamedTuple):
    """Runs of windows, each with the index of its ``text`` and offsets within that text."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    # Offset of the anchor from the start of the run.
    lead: np.ndarray

    def packed(self) -> np.ndarray:
        """Pack each run into a single integer."""
        return (self.start << FIELD_BITS | self.windows) << FIELD_BITS | self.lead

    @classmethod
    def unpacked(cls, packed_runs: pa.Array) -> "Runs":
        """Decode runs from one list of packed integers per text."""
        high_bits, leads = np.divmod(packed_runs.flatten().to_numpy(), 1 << FIELD_BITS)
        text_idx = np.repeat(np.arange(len(packed_runs)), get_lengths(packed_runs))
        return cls(text_idx, *np.divmod(high_bits, 1 << FIELD_BITS), leads)


class Fingerprints(NamedTuple):
    """Window fingerprints, one or two per ``run``."""

    run: np.ndarray
    hash: np.ndarray


def run_bounds(run: Column) -> tuple[Column, Column]:
    """Return the start (inclusive) and end (exclusive) window positions of a packed run."""
    start = F.shiftright(run, 2 * FIELD_BITS)
    return start, start + F.shiftright(run, FIELD_BITS) % (1 << FIELD_BITS)


def find_candidate_runs(
    texts: DataFrame,
    keys: Sequence[str],
    symbols: SymbolExtractor,
    window: int,
    gram: int,
) -> DataFrame:
    """Return rows whose ``text`` may contain a duplicate window, with the packed candidate ``runs``.

    Windows outside these runs are guaranteed to be unique. ``keys`` identify a text. The result is
    materialized as a table, and very few non-candidate texts are shuffled.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"a window must be from 1 to {MAX_WINDOW} long")
    find_runs = partial(runs_in, symbols=symbols, window=window, gram=gram)
    num_buckets = max(MIN_BUCKETS, BUCKETS_PER_TASK * num_partitions(texts))
    keyed_texts = texts.withColumn("owner", F.hash(*keys))
    candidate_positions = settle(
        keyed_texts.select("owner", "text")
        .mapInArrow(
            partial(_emit_marks, find=find_runs, buckets=num_buckets),
            "bucket long, marks binary",
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_find_duplicate_marks, "owner int, place int")
        .repartition("owner")
        .groupBy("owner")
        .agg(F.collect_set("place").alias("places"))
    )
    prefiltered_texts, _ = split_by_bloom_filter(
        keyed_texts, candidate_positions.select("owner")
    )
    candidates = prefiltered_texts.join(
        candidate_positions.hint("merge"), "owner"
    ).drop("owner")
    schema = f"{texts.schema.toDDL()}, runs array<long>"
    return settle(
        candidates.mapInArrow(partial(_resolve_marked_runs, find=find_runs), schema)
    )


def runs_in(
    batch: pa.RecordBatch, symbols: SymbolExtractor, window: int, gram: int
) -> Iterator[tuple[pa.RecordBatch, Runs, Fingerprints]]:
    """Yield bounded slices of ``batch`` with the runs and fingerprints of their ``text``."""
    for row_slice in bounded_slices(get_lengths(batch["text"]), SLICE_BYTES):
        data, offsets = symbols(batch["text"][row_slice])
        for sub_slice in bounded_slices(np.diff(offsets), SYMBOLS_PER_PASS):
            sub_offsets = offsets[sub_slice.start : sub_slice.stop + 1]
            if sub_offsets[-1] - sub_offsets[0] >= window:
                yield batch[row_slice][sub_slice], *_fingerprint_runs(
                    data[sub_offsets[0] : sub_offsets[-1]],
                    sub_offsets - sub_offsets[0],
                    window,
                    gram,
                )


def _emit_marks(batches: Batches, find: Callable, buckets: int) -> Batches:
    hashes, locations, num_buffered = [], [], 0
    for batch in batches:
        for rows, runs, fingerprints in find(batch):
            key_hashes = rows["owner"].to_numpy().astype(np.int64)
            locations.append(
                (key_hashes[runs.text] * MAX_POSITIONS + runs.start % MAX_POSITIONS)[
                    fingerprints.run
                ]
            )
            hashes.append(fingerprints.hash)
            if (num_buffered := num_buffered + len(fingerprints.run)) >= MARKS_PER_PASS:
                yield _bucket_marks(
                    np.concatenate(hashes), np.concatenate(locations), buckets
                )
                hashes, locations, num_buffered = [], [], 0
    if num_buffered:
        yield _bucket_marks(np.concatenate(hashes), np.concatenate(locations), buckets)


def _bucket_marks(
    hashes: np.ndarray, locations: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Hash-partition marks into one row per bucket.

    A locally duplicated fingerprint is sent to its bucket only once. Its runs need no further
    comparison and are spread across buckets, so a frequent passage does not cause skew.
    """
    order, is_first, is_duplicate = _sort_and_flag_duplicates(hashes)
    hashes = hashes[order[is_first]]
    duplicate_locations = np.sort(locations[order[is_duplicate]])
    duplicate_locations = duplicate_locations[run_starts(duplicate_locations)]
    marks = np.empty(len(hashes) + len(duplicate_locations), MARK_DTYPE)
    marks["hash"][: len(hashes)], marks["hash"][len(hashes) :] = hashes, KNOWN_REPEAT
    marks["owner"], marks["place"] = np.divmod(
        np.append(locations[order[is_first]], duplicate_locations), MAX_POSITIONS
    )
    partition_hashes = (
        np.append(hashes, splitmix64(duplicate_locations.view(np.uint64))) >> 32
    )
    bucket_ids = (partition_hashes * np.uint64(buckets) >> 32).astype(np.int64)
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(run_starts(bucket_ids[order]))
    packed = to_binary_array(
        marks[order].view(np.uint8), np.append(starts, len(marks)) * MARK_DTYPE.itemsize
    )
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]], "marks": packed.cast(pa.binary())}
    )


def _find_duplicate_marks(batches: Batches) -> Batches:
    for batch in _rebatch_by_bucket(batches):
        data, offsets = bytes_of(batch["marks"])
        marks = data.view(MARK_DTYPE)
        bucket_ids = np.repeat(
            batch["bucket"].to_numpy(), np.diff(offsets) // MARK_DTYPE.itemsize
        )
        order, _, is_duplicate = _sort_and_flag_duplicates(
            bucket_ids << 32 | marks["hash"]
        )
        is_candidate = marks["hash"] == KNOWN_REPEAT
        is_candidate[order[is_duplicate]] = True
        yield pa.record_batch(
            {
                name: marks[name][is_candidate].astype(np.int32)
                for name in ("owner", "place")
            }
        )


def _rebatch_by_bucket(batches: Batches) -> Batches:
    """Rebatch input sorted by ``bucket`` so that no bucket spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        bucket_ids = batch["bucket"].to_numpy()
        if split_idx := int(np.searchsorted(bucket_ids, bucket_ids[-1])):
            yield pa.concat_batches([*pending, batch[:split_idx]])
            pending = []
        pending.append(batch[split_idx:])
    if pending:
        yield pa.concat_batches(pending)


def _sort_and_flag_duplicates(
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the argsort of ``values``, plus first-occurrence and duplicate masks in sorted order."""
    order = np.argsort(values)
    is_first = run_starts(values[order])
    return order, is_first, ~(is_first & np.roll(is_first, -1))


def _resolve_marked_runs(batches: Batches, find: Callable) -> Batches:
    """Replace each text's ``places`` with the ``runs`` that start at those positions."""
    for batch in batches:
        output_batches = []
        for rows, runs, _ in find(batch):
            text_idx = np.repeat(np.arange(len(rows)), get_lengths(rows["places"]))
            marked_locations = (
                text_idx * MAX_POSITIONS + rows["places"].flatten().to_numpy()
            )
            is_candidate = np.isin(
                runs.text * MAX_POSITIONS + runs.start % MAX_POSITIONS, marked_locations
            )
            run_counts = np.bincount(runs.text[is_candidate], minlength=len(rows))
            packed_runs = pa.ListArray.from_arrays(
                sizes_to_offsets(run_counts), runs.packed()[is_candidate]
            )
            rows_with_runs = rows.drop_columns("places").append_column(
                "runs", packed_runs
            )
            output_batches.append(rows_with_runs.filter(run_counts > 0))
        if output_batches:
            yield pa.concat_batches(output_batches)


def _fingerprint_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> tuple[Runs, Fingerprints]:
    hashes = _gram_hashes(data, gram)
    position_mask = np.uint64((1 << 32) - 1)
    rolling_min = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    span, grams_per_window = 1, window - gram + 1
    while span < grams_per_window:
        step = min(span, grams_per_window - span)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span = span + step

    ends = offsets[1:] - window + 1
    is_boundary = np.append(run_starts(rolling_min), True)
    is_boundary.put([offsets[:-1], ends], True, mode="clip")
    boundaries = np.flatnonzero(is_boundary)
    text_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    # Discard windows that cross a text boundary.
    is_valid = boundaries[:-1] < ends[text_idx]
    starts = boundaries[:-1][is_valid]
    text_idx = text_idx[is_valid]
    anchor_positions = (rolling_min[starts] & position_mask).astype(np.int64)
    runs = Runs(
        text_idx,
        starts - offsets[text_idx],
        np.diff(boundaries)[is_valid],
        anchor_positions - starts,
    )

    # A window with fewer symbols than this before its anchor has at least this many after it.
    context_offset = grams_per_window // 2
    left_runs = np.flatnonzero(runs.lead >= context_offset)
    right_runs = np.flatnonzero(runs.lead - runs.windows + 1 < context_offset)
    run_idx = np.append(left_runs, right_runs)
    context_positions = np.append(
        anchor_positions[left_runs] - context_offset,
        anchor_positions[right_runs] + context_offset,
    )
    return runs, Fingerprints(
        run_idx,
        hashes[anchor_positions[run_idx]] * np.uint64(HASH_BASE)
        + hashes[context_positions],
    )


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """Hash the n-gram of ``gram`` symbols at each position by repeatedly doubling the length."""
    symbols = data.astype(np.uint64)
    hashes, length = symbols, 1
    for bit in f"{gram:b}"[1:]:
        hashes = (
            hashes[:-length] * np.uint64(pow(HASH_BASE, length, 2**64))
            + hashes[length:]
        )
        length *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(HASH_BASE) + symbols[length:]
            length = length + 1
    return splitmix64(hashes)
