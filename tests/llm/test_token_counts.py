"""Tests for transducer-based token counting against the tokenizers library."""

from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kithgraph.llm import queries, transducers
from kithgraph.llm.corpus import read_corpus_table, resolve_tokenizer_path
from kithgraph.llm.token_counts import CompiledTokenizer, count_tokens
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_check_rows,
    make_documents,
    random_text,
)

FRAGMENTS = [
    *"' \n\tsrelx1!é\xa0\u2003\x1c\x85",
    "'ll",
    "'ve",
    " the",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.BYTE_BPE_FILE)


@pytest.fixture(scope="module")
def compiled(path):
    return CompiledTokenizer(path)


@pytest.fixture(scope="module")
def library(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda texts: [
        len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts
    ]


@pytest.mark.parametrize("chunks", [1, 2, 7, 64, 101])
def test_prefix_scan_matches_sequential_run(chunks):
    state_maps = np.random.default_rng(chunks).permuted(
        np.tile(np.arange(5), (chunks, 1)), axis=1
    )
    expected = list(
        accumulate(
            state_maps[:-1], lambda state, exit_states: exit_states[state], initial=3
        )
    )
    assert transducers.entry_states(state_maps, 3).tolist() == expected


def test_all_short_character_combinations_match_library(compiled, library):
    texts = ["".join(chars) for chars in product("' \nsrelx1!", repeat=4)]
    assert compiled.count(pa.array(texts)).tolist() == library(texts)


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text()).map("".join), min_size=1)
)
def test_random_texts_match_library(compiled, library, texts):
    assert compiled.count(pa.array(texts)).tolist() == library(texts)


def test_long_pretokens_with_transition_table_overflow(compiled, library, monkeypatch):
    monkeypatch.setattr(transducers, "MAX_TRANSITIONS", 50)
    texts = [
        random_text(1, 900).replace(" ", ""),
        *(c * n for c in "a0-= \n" for n in (63, 64, 65, 999)),
    ]
    assert compiled.count(pa.array(texts)).tolist() == library(texts)


def test_query_matches_library(spark, small_dir, library):
    ids, texts, *_ = zip(*read_corpus_table(spark, small_dir, "documents").collect())
    expected = [
        (n, len(t.encode()), c, c > 1024) for n, t, c in zip(ids, texts, library(texts))
    ]
    assert sorted(queries.token_counts(spark, small_dir).collect()) == sorted(expected)


def test_edge_case_rows_and_token_limit(spark, path, library):
    rows = [*EDGE_CASE_ROWS, (10, " a" * 1024), (11, " a" * 1025)]
    result_df = count_tokens(make_documents(spark, rows), path)
    actual = collect_and_check_rows(
        result_df, rows, "n_bytes", "n_tokens", "over_limit"
    )
    assert [row.n_tokens for row in actual] == library(row.text for row in actual)
    assert {row.doc_id for row in actual if row.over_limit} == {11, 2**63 - 1}
    assert count_tokens(make_documents(spark, []), path).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        CompiledTokenizer(resolve_tokenizer_path("word_bpe_49k.json"))
