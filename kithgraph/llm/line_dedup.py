"""Corpus-wide deduplication of lines, paragraphs and passages.

Units are normalised, hashed and grouped by digest across the corpus. The earliest occurrence of
each is kept, and the others are removed by their offsets in the original text.

Line matching misses a passage pasted into the middle of a line, so every sliding window of
``passage_words`` words is also a unit. There are about as many windows as words, so few get their
own digest: ``anchors`` filters out most, and the rest are first compared in consecutive runs.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.llm import spans
from kithgraph.llm.anchors import SLICE_BYTES, Runs, find_candidate_runs
from kithgraph.llm.corpus import (
    KEY_COLUMNS,
    join_findings,
    row_key,
    settle,
    unpack_rows,
    valid_text,
)
from kithgraph.llm.tasks import (
    Batches,
    bounded_slices,
    sizes_to_offsets,
    concat_ranges,
    splitmix64,
    get_lengths,
)
from kithgraph.llm.words import hash_ngrams, hash_whitespace_words, word_bounds
from kithgraph.operators.lineage import union_all
from kithgraph.operators.skew import salted_join
from kithgraph.settings import num_partitions

# A unit includes its line terminator. A paragraph also includes any trailing empty lines.
UNIT_PATTERNS = {"line": rb"[^\n]+\n?", "paragraph": rb"(?:[^\r\n]+\r?\n?)+[\r\n]*"}
# The two halves of a 128-bit digest.
DIGEST_COLUMNS = ["high", "low"]


@dataclass(frozen=True)
class DedupUnits:
    """Configuration for which units of text to deduplicate.

    A unit is a line or paragraph, per ``kind``, with at least ``min_chars`` normalised characters.
    Unless ``passage_words`` is None, every window of that many words is also a unit. The default
    covers all non-blank lines, since the most repeated ones (footers, licence notes) are short.
    """

    kind: str = "line"
    min_chars: int = 1
    passage_words: int | None = 50

    def __post_init__(self) -> None:
        if self.kind not in UNIT_PATTERNS or self.min_chars < 1:
            raise ValueError(
                f"kind must be one of {sorted(UNIT_PATTERNS)}, and min_chars positive"
            )


def remove_repeated_units(
    docs: DataFrame, units: DedupUnits = DedupUnits(), rank: Column | None = None
) -> DataFrame:
    """Keep only the earliest occurrence of each of the ``units`` in the whole corpus.

    Units are taken from the input text and compared after lowercasing and trimming and collapsing
    whitespace. Occurrences are ordered by their document's optional ``rank`` (ascending, nulls
    last), then by document, then by position.

    ``text`` keeps the remaining bytes unchanged. ``removed_spans`` holds the ``start`` and ``end``
    byte offsets of each merged span in the original text, and ``n_removed`` counts removed bytes.

    Null and empty texts are unchanged, and long texts are not truncated. Null ids sort last.
    Duplicate rows count as one document and get the same result. Empty input returns no rows.
    """
    return unpack_rows(
        _remove_duplicate_spans(docs, units, rank),
        text=F.col("text"),
        **spans.removal_report_columns(F.col("spans")),
    )


def deduplicate_units(
    docs: DataFrame, units: DedupUnits = DedupUnits(), rank: Column | None = None
) -> DataFrame:
    """Remove repeated units without adding report columns, and drop documents that become blank."""
    deduplicated = _remove_duplicate_spans(docs, units, rank).filter(
        F.isnull("spans") | F.col("text").rlike(r"\S")
    )
    return unpack_rows(deduplicated, text=F.col("text"))


def _remove_duplicate_spans(
    docs: DataFrame, units: DedupUnits, rank: Column | None
) -> DataFrame:
    rank = F.lit(0) if rank is None else rank
    texts = docs.select(*row_key(), rank.alias("rank"), valid_text().alias("text"))
    duplicates = union_all(
        flagged.filter("lost") for flagged in _flag_duplicate_units(texts, units)
    )
    # collect_set keeps the result bounded by the text's size, however often its row is duplicated.
    doc_spans = duplicates.groupBy(*KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    joined = join_findings(
        docs, settle(doc_spans.withColumn("spans", spans.merge_spans(F.col("spans"))))
    )
    remaining_text = spans.remove_spans(
        valid_text("row.text").cast("binary"), F.col("spans")
    ).cast("string")
    return joined.withColumn(
        "text", F.when(F.isnull("spans"), F.col("row.text")).otherwise(remaining_text)
    )


def _flag_duplicate_units(texts: DataFrame, units: DedupUnits) -> Iterator[DataFrame]:
    """Yield DataFrames with a narrow row per unit: document key, span and duplicate flag ``lost``."""
    schema = f"{texts.drop('text').schema.toDDL()}, start long, end long, high long, low long"
    unit_digests = texts.mapInArrow(partial(_line_digests, units=units), schema)
    if (words := units.passage_words) is not None:
        gram = math.ceil(words / 2)
        hash_passages = partial(_passage_digests, words=words, gram=gram)
        candidates = find_candidate_runs(
            texts, KEY_COLUMNS, _hash_lowercase_words, words, gram
        )
        run_digests = candidates.mapInArrow(
            partial(hash_passages, by_run=True), f"{schema}, run long"
        )
        yield (runs := settle(_judge(run_digests)))
        unresolved = candidates.drop("runs").join(
            _find_shared_anchor_runs(runs).hint("merge"), KEY_COLUMNS
        )
        unit_digests = unit_digests.union(
            unresolved.mapInArrow(partial(hash_passages, by_run=False), schema)
        )
    yield _judge(unit_digests)


def _find_shared_anchor_runs(runs: DataFrame) -> DataFrame:
    """Collect each document's non-duplicate ``runs`` that share an anchor with another such run."""
    distinct_runs = runs.filter("NOT lost").select(*KEY_COLUMNS, "run", "high")
    shared_anchors = distinct_runs.groupBy("high").count().filter("count > 1")
    matching_runs = salted_join(distinct_runs, shared_anchors, ["high"], "left_semi")
    return matching_runs.groupBy(*KEY_COLUMNS).agg(F.collect_set("run").alias("runs"))


def _judge(units: DataFrame) -> DataFrame:
    """Flag all but each digest's first occurrence as ``lost``, using salting to split hot keys.

    The first stage ranks occurrences within each salt bucket. The second compares only the earliest
    occurrence from each bucket.
    """
    occurrence_key = F.struct(*KEY_COLUMNS, "start")
    salted_window = Window.partitionBy(*DIGEST_COLUMNS, "heat").orderBy(
        F.asc_nulls_last("rank"), *KEY_COLUMNS, "start"
    )
    is_duplicate = occurrence_key != F.first(occurrence_key).over(
        salted_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        units.withColumn(
            "heat", F.pmod(F.xxhash64(*KEY_COLUMNS), F.lit(num_partitions(units)))
        )
        .withColumn("lost", is_duplicate)
        .withColumn("heat", F.when(F.col("lost"), F.col("heat")).otherwise(-1))
        .withColumn("lost", F.col("lost") | is_duplicate)
    )


def _line_digests(batches: Batches, units: DedupUnits) -> Batches:
    pattern = re.compile(UNIT_PATTERNS[units.kind])
    for batch in batches:
        positions, digests = [], bytearray()
        for row, text in enumerate(batch["text"].cast(pa.large_binary())):
            for unit in pattern.finditer(text.as_py()):
                if (
                    len(normalized := b" ".join(unit[0].split()).decode().lower())
                    >= units.min_chars
                ):
                    positions.append((row, *unit.span()))
                    digests += xxhash.xxh3_128_digest(normalized.encode())
        rows, starts, ends = np.array(positions, np.int64).reshape(-1, 3).T
        yield _rows(
            batch, rows, starts, ends, *np.frombuffer(digests, "<i8").reshape(-1, 2).T
        )


def _passage_digests(batches: Batches, words: int, gram: int, by_run: bool) -> Batches:
    """Emit a row per passage, or per run if ``by_run``. The digest is (anchor hash, content hash)."""
    for batch in batches:
        for chunk in bounded_slices(get_lengths(batch["text"]), SLICE_BYTES):
            texts = batch["text"][chunk]
            runs = Runs.unpacked(batch["runs"][chunk])
            (hashes, offsets), (starts, ends) = _hash_lowercase_words(
                texts
            ), word_bounds(texts)
            run_starts = offsets[runs.text] + runs.start
            high = hash_ngrams(hashes, gram)[run_starts + runs.lead]
            positions = concat_ranges(run_starts, runs.windows)
            low = splitmix64(hash_ngrams(hashes, words)[positions])
            if by_run:
                span = starts[run_starts], ends[run_starts + runs.windows + words - 2]
                low = np.add.reduceat(low, sizes_to_offsets(runs.windows)[:-1])
                rows = _rows(batch[chunk], runs.text, *span, high, low)
                yield rows.append_column("run", runs.packed())
            else:
                rows = np.repeat(runs.text, runs.windows)
                high = np.repeat(high, runs.windows)
                yield _rows(
                    batch[chunk],
                    rows,
                    starts[positions],
                    ends[positions + words - 1],
                    high,
                    low,
                )


def _hash_lowercase_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return hash_whitespace_words(pc.utf8_lower(texts))


def _rows(
    texts: pa.RecordBatch, row_indices: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    result = texts.select([*KEY_COLUMNS, "rank"]).take(row_indices)
    for name, column in zip(["start", "end", *DIGEST_COLUMNS], columns, strict=True):
        result = result.append_column(name, column.astype(np.int64))
    return result
