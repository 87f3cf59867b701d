"""Utilities for merging byte spans and removing them from texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from kithgraph.llm.tasks import (
    bytes_of,
    map_values,
    sizes_to_offsets,
    get_lengths,
    to_binary_array,
)

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans in each list and return them sorted by start."""
    return map_values(spans, _merge_spans_batch, SPANS_SCHEMA)


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove ``spans`` from a binary ``text``. The span list must be already merged, or null."""
    return F.arrow_udf(_remove_spans_batch, "binary").asNondeterministic()(text, spans)


def removal_report_columns(spans: Column) -> dict[str, Column]:
    """Build the ``removed_spans`` (empty if null) and ``n_removed`` (total bytes) columns."""
    removed_spans = F.coalesce(spans, F.array().cast(SPANS_SCHEMA))
    n_removed = F.aggregate(
        removed_spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return {"removed_spans": removed_spans, "n_removed": n_removed}


def _flatten_spans(lists: pa.Array) -> tuple[np.ndarray, ...]:
    starts, ends = (field.to_numpy() for field in lists.flatten().flatten())
    return np.repeat(np.arange(len(lists)), get_lengths(lists)), starts, ends


def _merge_spans_batch(lists: pa.Array) -> pa.Array:
    rows, starts, ends = _flatten_spans(lists)
    # A merged span ends where the number of ends equals the number of starts, so starts and ends
    # can be sorted independently.
    starts = np.sort(rows << 32 | starts)
    ends = np.sort(rows << 32 | ends)
    is_new_span = starts > np.append(-1, ends)[:-1]
    merged = [
        starts[is_new_span] % (1 << 32),
        ends[np.roll(is_new_span, -1)] % (1 << 32),
    ]
    row_offsets = np.searchsorted(rows[is_new_span], np.arange(len(lists) + 1))
    return pa.ListArray.from_arrays(
        row_offsets, pa.StructArray.from_arrays(merged, ["start", "end"])
    )


def _remove_spans_batch(texts: pa.Array, lists: pa.Array) -> pa.Array:
    data, offsets = bytes_of(texts)
    rows, starts, ends = _flatten_spans(lists)
    bounds = np.column_stack([starts, ends]) + offsets[rows, None]
    segment_lengths = np.diff(bounds.ravel(), prepend=0, append=len(data))
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    removed_before = sizes_to_offsets(ends - starts)[
        sizes_to_offsets(get_lengths(lists))
    ]
    return to_binary_array(retained_bytes, offsets - removed_before).cast(pa.binary())
