"""Exact token counts for a byte-level BPE tokenizer, without materializing the tokens."""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from kithgraph.llm.corpus import pack_rows, text_bytes, unpack_rows, valid_text
from kithgraph.llm.tasks import (
    bytes_of,
    map_values,
    sizes_to_offsets,
    share,
    get_lengths,
    to_binary_array,
)
from kithgraph.llm.transducers import PreTokenizer, TokenCounter

SLICE_BYTES = 2 << 20


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Add the columns ``n_bytes``, ``n_tokens`` and ``over_limit`` (``n_tokens > limit``).

    ``tokenizer_path`` is a byte-level BPE file from the ``tokenizers`` library, read only on the
    driver. Counts match the library's with ``add_special_tokens=False``. A special token's string
    in the text counts as a single token.

    Texts are not truncated, and null text is treated as empty (zero tokens). Rows are counted
    independently, so null ids and duplicate rows are preserved, and empty input returns no rows.
    No shuffle is required.
    """
    tokenizer_bc = share(docs.sparkSession, CompiledTokenizer(tokenizer_path))
    token_count = map_values(
        valid_text(),
        lambda texts: pa.array(tokenizer_bc.value.count(texts)),
        "long",
        SLICE_BYTES,
    )
    return unpack_rows(
        pack_rows(
            docs, F.length(text_bytes()).alias("bytes"), token_count.alias("tokens")
        ),
        n_bytes=F.col("bytes").cast("long"),
        n_tokens=F.col("tokens"),
        over_limit=F.col("tokens") > limit,
    )


class CompiledTokenizer:
    """Transducers compiled from a tokenizer file. Their size depends only on the vocabulary."""

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._specials = "|".join(map(re.escape, reversed(special_tokens)))
        pre_tokenizer = ByteLevel(add_prefix_space=False)
        self._cutter = PreTokenizer(
            lambda text: len(pre_tokenizer.pre_tokenize_str(text)) == 1
        )
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        alphabet = _byte_alphabet()
        self._counter = TokenCounter(
            [
                tuple(part.translate(alphabet).encode("latin-1") for part in pair)
                for pair in pairs
            ]
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        if not self._specials:
            return self._count_plain(texts)
        segments = pc.split_pattern_regex(texts, self._specials)
        num_segments = get_lengths(segments)
        cumulative_counts = sizes_to_offsets(self._count_plain(segments.flatten()))
        return (
            np.diff(cumulative_counts[sizes_to_offsets(num_segments)])
            + num_segments
            - 1
        )

    def _count_plain(self, texts: pa.Array) -> np.ndarray:
        data, offsets = bytes_of(texts)
        starts = self._cutter.piece_starts(data, offsets)
        # The counter resets for each pre-token, so each distinct one only needs counting once.
        pre_tokens = pc.dictionary_encode(
            to_binary_array(data, np.append(starts, len(data)))
        )
        distinct = pre_tokens.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(self._counter.count, distinct), np.int64, len(distinct)
        )
        cumulative_counts = sizes_to_offsets(counts[pre_tokens.indices.to_numpy()])
        return np.diff(cumulative_counts[np.searchsorted(starts, offsets)])


def _byte_alphabet() -> dict[int, int]:
    """Map code points from U+0100 back to invisible bytes. Visible bytes are stored as Latin-1."""
    invisible_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {0x100 + i: byte for i, byte in enumerate(invisible_bytes)}


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only byte-level BPE with the standard split pattern can be compiled"
        )
