"""Language identification: a text is in the language whose PPM model compresses it best."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.llm import ppm
from kithgraph.llm.corpus import (
    KEY_COLUMNS,
    join_findings,
    pack_rows,
    row_key,
    settle,
    text_bytes,
    unpack_rows,
)
from kithgraph.llm.tasks import (
    bounded_slices,
    bytes_of,
    lists_of,
    map_values,
    share,
    get_lengths,
)
from kithgraph.operators.lineage import UnionAccumulator
from kithgraph.operators.ordering import with_position

UNDETERMINED = "und"
SLICE_BYTES = 2 << 20
PREDICTION_SCHEMA = "struct<lang: string, score: double, bits: double>"
# Code lengths tie if they differ by no more than this share, as a sum does when it is regrouped.
ROUNDING_TOLERANCE = 1e-13

# A language and a path in its tree, as in ``ppm.path_of``.
ShardBound = tuple[str, int]


@dataclass
class ModelShard:
    """The parts of the context trees that code all grams from ``start`` to before ``stop``."""

    order: int
    trees: dict[str, ppm.ContextTree]
    start: ShardBound
    stop: ShardBound

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """The exact bits of this shard's grams in each text (rows) and language (columns)."""
        data, offsets = bytes_of(texts)
        grams = pc.dictionary_encode(ppm.extract_grams(data, offsets, self.order))
        distinct = grams.dictionary.to_numpy()
        places = grams.indices.to_numpy().astype(np.intp)
        paths = ppm.context_paths(distinct, self.order)
        filled = np.flatnonzero(np.diff(offsets))
        bits = np.zeros((len(texts), len(self.trees)))
        for column, (lang, tree) in enumerate(self.trees.items()):
            own = (lang > self.start[0]) | (paths >= self.start[1])
            own &= (lang < self.stop[0]) | (paths < self.stop[1])
            per_gram = np.zeros(len(distinct))
            per_gram[own] = tree.code_lengths(distinct[own])
            bits[filled, column] = np.add.reduceat(
                per_gram.take(places), offsets[filled]
            )
        return bits


@dataclass
class LanguageModels:
    """All ``counts`` of the languages ``names``, and the ``bounds`` that cut them into shards."""

    order: int
    names: list[str]
    counts: DataFrame
    bounds: list[ShardBound]

    def shards(self) -> Iterator[ModelShard]:
        """Load one shard after the other, with its trees in the order of their names."""
        place = F.struct("lang", "path")
        for start, stop in pairwise(self.bounds):
            inside = (place >= _bound_literal(start)) & (place < _bound_literal(stop))
            # An escape leaves a range of paths only for a context on the way to its first.
            way = F.array(*map(F.lit, ppm.prefix_paths(start[1], self.order)))
            above = (F.col("lang") == start[0]) & (F.col("path") == way[F.col("order")])
            rows = self.counts.filter(inside | above).toArrow().sort_by("gram")
            trees = {}
            for lang in sorted(rows["lang"].unique().to_pylist()):
                own = rows.filter(pc.equal(rows["lang"], lang)).select(
                    ["order", "gram", "count"]
                )
                trees[lang] = ppm.ContextTree(
                    *(column.to_numpy() for column in own.columns)
                )
            yield ModelShard(self.order, trees, start, stop)


def fit_language_models(
    docs: DataFrame, order: int = 3, max_grams: int = 2_000_000
) -> LanguageModels:
    """Count byte contexts of up to ``order`` bytes over all texts, per non-null ``lang``.

    Tasks count before they shuffle, and the shuffle key is language and gram, so a dominant
    language is spread like any other. Repeated rows count again; null and empty texts add nothing.

    Every count is kept, in a written table. It is broadcast in shards of ``max_grams`` grams, each
    with at most 256 more per context length for its escapes. A large language spans several.
    """
    if max_grams < 1:
        raise ValueError("max_grams must be positive")
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"order must be from 0 to {ppm.MAX_ORDER}")
    labelled = docs.select(
        F.col("lang").cast("string").alias("lang"), text_bytes().alias("text")
    )
    suffixes = F.array(
        *(F.col("gram").bitwiseAND(ppm.gram_mask(n)) for n in range(order + 1))
    )
    counts = settle(
        labelled.filter(F.isnotnull("lang"))
        .mapInArrow(
            lambda rows: _count_grams(rows, order), "lang string, gram long, count long"
        )
        .select("lang", "count", F.posexplode(suffixes).alias("order", "gram"))
        .groupBy("lang", "order", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("path", _context_path_column(order))
    )
    sizes = dict(counts.groupBy("lang").count().collect())
    names = sorted(sizes)
    bounds = {(names[0], 0), (names[-1], ppm.ALPHABET_SIZE**order)} if names else set()
    if sum(sizes.values()) > max_grams:
        places = with_position(counts.select("lang", "path"), ["lang", "path"])
        firsts = places.filter((F.col("position") - 1) % max_grams == 0).select(
            "lang", "path"
        )
        bounds.update(map(tuple, firsts.collect()))
    return LanguageModels(order, names, counts, sorted(bounds))


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, its posterior ``score`` under equal priors, and the text's ``code_bits``.

    Only the text is read, and all of it. Ties go to the first language by name. A text that is
    null or has no letter is ``und`` with score 0 and null bits, as is every text if no language was
    learned. Each row is scored by itself, so null ids and repeated rows stay as they are, and an
    empty table gives no rows.

    Models of one shard need no shuffle. Larger ones take a pass over the texts for each shard, and
    the code lengths are then added up and joined to the rows.
    """
    if not models.names:
        scored = pack_rows(docs, F.lit(None).cast(PREDICTION_SCHEMA).alias("best"))
    elif len(models.bounds) == 2:
        scored = _score_single_pass(docs, models)
    else:
        scored = _score_by_shard(docs, models)
    found = F.when(F.col("row.text").cast("string").rlike(r"\p{L}"), F.col("best"))
    return unpack_rows(
        scored,
        lang_pred=F.coalesce(found["lang"], F.lit(UNDETERMINED)),
        score=F.coalesce(found["score"], F.lit(0.0)),
        code_bits=found["bits"],
    )


def _score_single_pass(docs: DataFrame, models: LanguageModels) -> DataFrame:
    names = models.names
    shared = share(docs.sparkSession, next(models.shards()))

    def identify(texts: pa.Array) -> pa.Array:
        return _select_best_language(names, shared.value.code_lengths(texts))

    return pack_rows(
        docs,
        map_values(text_bytes(), identify, PREDICTION_SCHEMA, SLICE_BYTES).alias(
            "best"
        ),
    )


def _score_by_shard(docs: DataFrame, models: LanguageModels) -> DataFrame:
    names, parts = models.names, UnionAccumulator()
    for shard in models.shards():
        parts.add(_partial_code_lengths(docs, shard, names.index(shard.start[0])))

    def identify(lists: pa.Array) -> pa.Array:
        columns, lengths = (field.to_numpy() for field in lists.flatten().flatten())
        bits = np.zeros((len(lists), len(names)))
        np.add.at(
            bits,
            (np.repeat(np.arange(len(lists)), get_lengths(lists)), columns),
            lengths,
        )
        return _select_best_language(names, bits)

    # Sorted, the parts add up to the same float in whatever order they arrive.
    listed = F.sort_array(F.collect_list(F.struct("column", "bits")))
    summed = parts.rows().groupBy(*KEY_COLUMNS).agg(listed.alias("best"))
    return join_findings(
        docs,
        settle(
            summed.withColumn(
                "best", map_values(summed.best, identify, PREDICTION_SCHEMA)
            )
        ),
    )


def _partial_code_lengths(
    docs: DataFrame, shard: ModelShard, first_column: int
) -> DataFrame:
    """The ``bits`` that one shard gives each different document, by its languages' ``column``."""
    shared = share(docs.sparkSession, shard)

    def code(texts: pa.Array) -> pa.Array:
        return lists_of(shared.value.code_lengths(texts))

    lengths = map_values(text_bytes(), code, "array<double>", SLICE_BYTES)
    written = settle(
        docs.select(*row_key(), lengths.alias("lengths")).dropDuplicates(KEY_COLUMNS)
    )
    # With its lengths written, the shard can make room for the next.
    shared.destroy()
    parts = written.select(
        *KEY_COLUMNS, F.posexplode("lengths").alias("column", "bits")
    )
    return parts.withColumn("column", F.col("column") + first_column)


def _select_best_language(names: list[str], bits: np.ndarray) -> pa.Array:
    """Each text's best language, that language's posterior, and the bits it needs."""
    least = bits.min(axis=1)
    posterior = 1 / np.exp2(least[:, None] - bits).sum(axis=1)
    best = pa.array(names).take(
        (bits <= least[:, None] * (1 + ROUNDING_TOLERANCE)).argmax(axis=1)
    )
    return pa.StructArray.from_arrays(
        [best, posterior, least], ["lang", "score", "bits"]
    )


def _count_grams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for part in bounded_slices(get_lengths(texts), SLICE_BYTES):
                grams = ppm.extract_grams(*bytes_of(texts[part]), order)
                grams, counts = np.unique(grams, return_counts=True)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(grams)),
                        "gram": grams,
                        "count": counts,
                    }
                )


def _context_path_column(order: int) -> Column:
    """``ppm.path_of`` for the column ``gram``."""
    path = F.lit(0).cast("long")
    for back in range(1, order + 1):
        path = F.shiftleft(path, 8) + F.shiftright("gram", 8 * back).bitwiseAND(0xFF)
    return path


def _bound_literal(place: ShardBound) -> Column:
    return F.struct(
        F.lit(place[0]).alias("lang"), F.lit(place[1]).cast("long").alias("path")
    )
