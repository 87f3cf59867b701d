"""Convert texts to sequences of 64-bit word hashes and word n-gram hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kithgraph.llm.tasks import bytes_of, sizes_to_offsets, concat_ranges, get_lengths

# An odd number with well-distributed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
# Matches one character and its combining marks in scripts written without spaces between words.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\p{M}*"
)


def hash_whitespace_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return word hashes and per-text offsets."""
    return _hashes(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def word_bounds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word within its text.

    Words are split as in ``hash_whitespace_words``.
    """
    data, offsets = bytes_of(texts)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    # Insert a separator before each text and after the last so that words never span texts.
    padded_offsets = offsets + np.arange(len(offsets))
    bounds = np.flatnonzero(np.diff(np.insert(in_word, offsets, False))).reshape(-1, 2)
    word_counts = np.diff(np.searchsorted(bounds[:, 0], padded_offsets))
    return tuple(bounds.T - np.repeat(padded_offsets[:-1], word_counts))


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of NFKC-normalized, lowercased alphanumeric runs, and per-text offsets.

    In scripts without spaces a run can be a whole clause, so each character is treated as a word.
    """
    tokens = pc.ascii_split_whitespace(texts)
    # Unicode normalization is slow, so run it only once per distinct token.
    encoded = pc.dictionary_encode(tokens.flatten())
    normalized = pc.utf8_lower(
        pc.utf8_upper(pc.utf8_normalize(encoded.dictionary, "NFKC"))
    )
    normalized = pc.replace_substring(normalized, "ß", "ss")
    normalized = pc.replace_substring_regex(
        normalized, UNSPACED_SCRIPT_PATTERN, r" \0 "
    )
    hashes, offsets = _hashes(pc.split_pattern_regex(normalized, NON_WORD_PATTERN))
    codes = encoded.indices.to_numpy()
    sizes = np.diff(offsets)[codes]
    return (
        hashes[concat_ranges(offsets[codes], sizes)],
        sizes_to_offsets(sizes)[sizes_to_offsets(get_lengths(tokens))],
    )


def count_words_and_chars(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's alphanumeric runs and their total characters after NFKC normalization."""
    cleaned = pc.replace_substring_regex(
        pc.utf8_normalize(texts, "NFKC"), NON_WORD_PATTERN, " "
    )
    cleaned = pc.ascii_trim_whitespace(cleaned)
    num_spaces = pc.count_substring(cleaned, " ").to_numpy()
    length = pc.utf8_length(cleaned).to_numpy()
    return num_spaces + (length > 0), length - num_spaces


def hash_ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Return a hash for each sliding window of ``n`` consecutive words."""
    num_ngrams = max(len(words) - n + 1, 0)
    hashes = np.zeros(num_ngrams, np.uint64)
    for i in range(n):
        hashes *= HASH_MULTIPLIER
        hashes += words[i : i + num_ngrams]
    return hashes


def _hashes(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the non-empty strings in ``lists`` and each list's offsets into them."""
    encoded = pc.dictionary_encode(lists.flatten())
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    codes = encoded.indices.to_numpy()
    non_empty = (get_lengths(encoded.dictionary) > 0)[codes]
    return (
        hashes[codes[non_empty]],
        sizes_to_offsets(non_empty)[sizes_to_offsets(get_lengths(lists))],
    )
