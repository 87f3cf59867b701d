"""Exact substring deduplication: remove fixed-length substrings that occur earlier in the corpus.

Building a suffix array over the whole corpus would shuffle many times its size. This module uses a
sparse suffix array, partitioned by anchor (see ``anchors``), that excludes text known to be unique:

1. Shuffle only the fingerprints. A run of windows with unique fingerprints has no duplicates.
2. For the remaining *candidate* runs, extract *snippets*: the bytes their windows cover.
   Deduplicate identical snippets, keeping the earliest.
3. Group snippets by anchor and sort their suffixes to find each window's first occurrence. Anchors
   with too many distinct snippets are replaced by longer ones until each group fits in a task.
4. Subtract the first occurrences from the candidate windows and remove the resulting duplicates.

Hashes are used only for routing. Duplicates are confirmed on the bytes, so the result is exact.
"""

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.values import coalesce_zero
from kithgraph.llm import spans
from kithgraph.llm.anchors import Runs, run_bounds, runs_in, find_candidate_runs
from kithgraph.llm.corpus import (
    KEY_COLUMNS,
    join_findings,
    row_key,
    settle,
    text_bytes,
    unpack_rows,
)
from kithgraph.llm.suffix_sort import find_first_occurrences
from kithgraph.llm.tasks import (
    Batches,
    bounded_slices,
    bytes_of,
    sizes_to_offsets,
    concat_ranges,
    get_lengths,
    to_binary_array,
)
from kithgraph.operators.lineage import union_all
from kithgraph.operators.skew import (
    SPLITS_PER_TASK,
    split_by_bloom_filter,
    split_hot_keys,
)
from kithgraph.settings import GROUP_ROWS, num_partitions

WINDOW = 100
# Long texts are processed in segments of this many windows.
SEGMENT = 1 << 15
SNIPPET_BYTES_PER_PASS = 1 << 19
PLACE = [*KEY_COLUMNS, "start"]
SNIPPETS = "id long, version long, start long, lead long, text binary"
EDGES = "id long, version long, edge long"


def remove_repeated_strings(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs earlier.

    An earlier occurrence is in an earlier document or at a lower offset in the same one, and may
    overlap. Substrings never cross documents and are matched against the original input. Adds
    ``kept``, the remaining bytes (removal may split a multi-byte character); ``removed_spans``, the
    maximal removed spans as ``start`` and ``end`` offsets in the original bytes; and ``n_removed``.

    Null text is treated as empty, and text shorter than a window is unchanged. Null ids sort last,
    duplicate rows count as one document and get the same result, and empty input returns no rows.
    """
    segments = _split_into_segments(docs, window)
    gram = math.ceil(window / 3)
    candidates = find_candidate_runs(segments, PLACE, bytes_of, window, gram)
    snippets = candidates.mapInArrow(
        partial(_extract_candidate_snippets, window=window), SNIPPETS
    )
    edges = union_all(
        [
            _candidate_boundaries(candidates),
            *_first_occurrence_boundaries(snippets, window, gram),
        ]
    )
    deduped_text = spans.remove_spans(text_bytes("row.text"), F.col("spans"))
    docs_with_spans = join_findings(docs, settle(_repeats(edges, window)))
    return unpack_rows(
        docs_with_spans,
        kept=deduped_text,
        **spans.removal_report_columns(F.col("spans"))
    )


def _split_into_segments(docs: DataFrame, window: int) -> DataFrame:
    texts = docs.select(*row_key(), text_bytes().alias("text")).filter(
        F.length("text") >= window
    )
    starts = F.explode(F.sequence(F.lit(0), F.length("text") - window, F.lit(SEGMENT)))
    segment = F.substring("text", F.col("start") + 1, F.lit(SEGMENT + window - 1))
    return texts.withColumn("start", starts).select(*PLACE, segment.alias("text"))


def _candidate_boundaries(candidates: DataFrame) -> DataFrame:
    starts = F.transform("runs", lambda run: F.col("start") + run_bounds(run)[0])
    ends = F.transform("runs", lambda run: F.col("start") + run_bounds(run)[1])
    outer_bounds = F.concat(F.array_except(starts, ends), F.array_except(ends, starts))
    # Every copy of a duplicate row is a candidate, but its boundaries must be emitted only once.
    deduped = candidates.select(*PLACE, outer_bounds.alias("edges")).distinct()
    return deduped.select(*KEY_COLUMNS, F.explode("edges").alias("edge"))


def _first_occurrence_boundaries(
    snippets: DataFrame, window: int, gram: int
) -> Iterator[DataFrame]:
    """Yield the boundaries of first-occurrence window ranges for each anchor length used."""
    max_rows = GROUP_ROWS.of(snippets)
    while True:
        # Spark uses a sort-based aggregate here, which is fastest with a numeric leading key.
        grouped = snippets.groupBy(F.hash("text"), "text", "lead")
        earliest = grouped.agg(F.min(F.struct(*PLACE)).alias("place"))
        anchor = F.xxhash64(F.substring("text", F.col("lead") + 1, F.lit(gram)))
        deduped = settle(
            earliest.select("place.*", "lead", "text", anchor.alias("anchor"))
        )
        shared_anchors = settle(deduped.groupBy("anchor").count().filter("count > 1"))
        maybe_shared, singletons = split_by_bloom_filter(
            deduped, shared_anchors.select("anchor")
        )
        # Most snippets have a unique anchor, so all their windows are first occurrences.
        bounds = F.array("start", F.col("start") + F.length("text") - (window - 1))
        yield singletons.select(*KEY_COLUMNS, F.explode(bounds).alias("edge"))
        total_rows, max_count = shared_anchors.agg(
            coalesce_zero(F.sum("count")), coalesce_zero(F.max("count"))
        ).first()
        # A window-length anchor has only one snippet, which guarantees that the loop terminates.
        is_skewed = gram < window and max_count > max_rows
        cold, hot = (
            split_hot_keys(maybe_shared, ["anchor"], max_rows)
            if is_skewed
            else (maybe_shared, None)
        )
        num_buckets = max(
            SPLITS_PER_TASK * num_partitions(deduped), math.ceil(total_rows / max_rows)
        )
        bucketed = cold.withColumn(
            "bucket", F.pmod("anchor", F.lit(num_buckets))
        ).groupBy("bucket")
        yield bucketed.applyInArrow(lambda bucket: _sort_bucket(bucket, window), EDGES)
        if hot is None:
            return
        gram = window - (window - gram) // 3
        snippets = hot.mapInArrow(
            partial(_refine_snippets, window=window, gram=gram), SNIPPETS
        )


def _repeats(edges: DataFrame, window: int) -> DataFrame:
    """Return the byte ``spans`` covered by duplicate windows in each document."""
    # First occurrences are a subset of the candidates, so duplicate boundaries have odd counts.
    odd_edges = (
        edges.groupBy(*KEY_COLUMNS, "edge").count().filter(F.col("count") % 2 == 1)
    )
    doc_edges = odd_edges.groupBy(*KEY_COLUMNS).agg(
        F.sort_array(F.collect_list("edge")).alias("edges")
    )
    byte_ranges = F.transform(
        F.sequence(F.lit(0), F.size("edges") - 2, F.lit(2)),
        lambda i: F.struct(F.get("edges", i), F.get("edges", i + 1) + window - 1),
    )
    return doc_edges.select(*KEY_COLUMNS, spans.merge_spans(byte_ranges).alias("spans"))


def _extract_candidate_snippets(batches: Batches, window: int) -> Batches:
    for batch in batches:
        for row_slice in bounded_slices(
            get_lengths(batch["runs"]) * window, SNIPPET_BYTES_PER_PASS
        ):
            yield _build_snippets(
                batch[row_slice], Runs.unpacked(batch["runs"][row_slice]), window
            )


def _refine_snippets(batches: Batches, window: int, gram: int) -> Batches:
    for batch in batches:
        for rows, runs, _ in runs_in(batch, bytes_of, window, gram):
            yield _build_snippets(rows, runs, window)


def _build_snippets(rows: pa.RecordBatch, runs: Runs, window: int) -> pa.RecordBatch:
    (data, offsets), sizes = bytes_of(rows["text"]), runs.windows + window - 1
    snippets = to_binary_array(
        data[concat_ranges(offsets[runs.text] + runs.start, sizes)],
        sizes_to_offsets(sizes),
    )
    return (
        rows.select(KEY_COLUMNS)
        .take(runs.text)
        .append_column("start", rows["start"].to_numpy()[runs.text] + runs.start)
        .append_column("lead", runs.lead)
        .append_column("text", snippets.cast(pa.binary()))
    )


def _sort_bucket(bucket: pa.Table, window: int) -> pa.Table:
    bucket = bucket.sort_by([(name, "ascending") for name in ("anchor", *PLACE)])
    leads, groups, starts = (
        bucket[name].to_numpy() for name in ("lead", "anchor", "start")
    )
    rows, edges = find_first_occurrences(
        *bytes_of(bucket["text"].combine_chunks()), leads, groups, window
    )
    return (
        bucket.select(KEY_COLUMNS)
        .take(rows)
        .append_column("edge", pa.array(starts[rows] + edges))
    )
