"""A byte-level BPE tokenizer compiled into two deterministic transducers for counting tokens.

``PreTokenizer`` reads characters and marks where the split pattern starts each pre-token (piece).
``TokenCounter`` reads a pre-token's bytes, and each transition emits the change in the token count.
"""

import math
from array import array
from collections.abc import Callable, Sequence

import numpy as np

# Character classes. Letters in the contractions 's 't 'm 'd, 're 've and 'll get their own classes.
KINDS = SPACE, BLANK, QUOTE, SIGN, DIGIT, LETTER, STMD, RV, E, L, END_OF_TEXT = range(
    11
)
UNSEEN = len(KINDS)
OWN_KINDS = {" ": SPACE, "'": QUOTE, "stmd": STMD, "rv": RV, "e": E, "l": L}
LETTER_KINDS = (LETTER, STMD, RV, E, L)

STATES = range(9)
(
    BETWEEN,
    WORD,
    NUMBER,
    SIGNS,
    AFTER_SPACE,
    AFTER_BLANK,
    AFTER_QUOTE,
    QUOTE_RV,
    QUOTE_L,
) = STATES
# Transition output flags: a pre-token starts at the current character or at the previous one.
CUT_HERE, CUT_BEFORE = 1, 2

CHUNK = 64
MAX_TRANSITIONS = 600_000


def _start_state_for(kind: int) -> int:
    non_letter_states = {
        SPACE: AFTER_SPACE,
        BLANK: AFTER_BLANK,
        QUOTE: AFTER_QUOTE,
        SIGN: SIGNS,
        DIGIT: NUMBER,
    }
    return WORD if kind in LETTER_KINDS else non_letter_states.get(kind, BETWEEN)


def _split_transition(state: int, kind: int) -> tuple[int, int]:
    """Return the next state and split flags for one transition of the split pattern.

    A pre-token is an English contraction suffix, a run of letters, digits or symbols with an
    optional leading space, or whitespace. A whitespace run excludes its last character when more
    text follows.
    """
    start_state = _start_state_for(kind)
    run_state = SIGNS if kind == QUOTE else start_state
    if state == AFTER_QUOTE:
        contractions = {STMD: BETWEEN, RV: QUOTE_RV, L: QUOTE_L}
        return (
            (contractions[kind], 0)
            if kind in contractions
            else _split_transition(SIGNS, kind)
        )
    if state in (QUOTE_RV, QUOTE_L):
        if kind == (E if state == QUOTE_RV else L):
            return BETWEEN, 0
        next_state, flags = _split_transition(WORD, kind)
        return next_state, flags | CUT_BEFORE
    if state in (AFTER_SPACE, AFTER_BLANK) and kind != END_OF_TEXT:
        if kind in (SPACE, BLANK):
            return start_state, 0
        return (
            (run_state, CUT_BEFORE)
            if state == AFTER_SPACE
            else (start_state, CUT_BEFORE | CUT_HERE)
        )
    return (state, 0) if state == run_state != BETWEEN else (start_state, CUT_HERE)


def entry_states(maps: np.ndarray, start: int) -> np.ndarray:
    """Return each chunk's entry state, where ``maps[c, s]`` is chunk c's exit state from state s.

    Uses a work-efficient parallel prefix scan: compose adjacent maps, recursively scan the
    half-size result, then propagate its entry states back down.
    """
    states = np.full(len(maps), start, maps.dtype)
    if len(maps) > 1:
        left, right = maps[0::2], maps[1::2]
        pairs = np.arange(len(right))
        composed = np.vstack([right[pairs[:, None], left[pairs]], left[len(right) :]])
        states[0::2] = entry_states(composed, start)
        states[1::2] = left[pairs, states[0::2][pairs]]
    return states


class PreTokenizer:
    """Applies the split pattern as a transition table, vectorized across input chunks."""

    def __init__(self, is_single_pre_token: Callable[[str], bool]) -> None:
        """Build the transition table.

        ``is_single_pre_token`` queries the tokenizer so character classes match its Unicode version.
        """
        self._is_one_piece = is_single_pre_token
        table = np.array(
            [[_split_transition(s, kind) for s in STATES] for kind in KINDS], np.uint8
        )
        self._next = table[:, :, 0].ravel()
        self._cuts = table[:, :, 1].ravel()
        self._kinds = np.full(0x110000, UNSEEN, np.uint8)
        for characters, kind in OWN_KINDS.items():
            self._kinds[[ord(character) for character in characters]] = kind

    def piece_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each pre-token in the given UTF-8 texts."""
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        text_ends = np.searchsorted(char_offsets, offsets[1:])
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        kinds = np.insert(self._kinds_of(code_points), text_ends, END_OF_TEXT)
        flags = self._run(kinds)
        starts = (flags & CUT_HERE) | (np.roll(flags, -1) & CUT_BEFORE)
        return char_offsets[starts[kinds != END_OF_TEXT] > 0]

    def _run(self, kinds: np.ndarray) -> np.ndarray:
        padded = np.pad(kinds, (0, -len(kinds) % CHUNK), constant_values=END_OF_TEXT)
        steps = np.ascontiguousarray(padded.reshape(-1, CHUNK).T) * np.uint8(
            len(STATES)
        )
        maps = np.array(STATES, np.uint8)[:, None]
        for step in steps:
            maps = self._next.take(maps + step)
        states = entry_states(maps.T, BETWEEN)
        flags = np.empty_like(steps)
        for i, step in enumerate(steps):
            flags[i], states = self._cuts.take(states + step), self._next.take(
                states + step
            )
        return flags.T.ravel()[: len(kinds)]

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        samples = {LETTER: "a", DIGIT: "1", SIGN: "!"}
        for code_point in np.unique(
            code_points[self._kinds.take(code_points) == UNSEEN]
        ).tolist():
            matches = (
                kind
                for kind, s in samples.items()
                if self._is_one_piece(s + chr(code_point))
            )
            self._kinds[code_point] = next(matches, BLANK)
        return self._kinds.take(code_points)


class TokenCounter:
    """BPE transducer whose outputs over a pre-token sum to its token count.

    BPE produces the unique token sequence in which every adjacent pair would remain unmerged if
    encoded on its own (Berglund and van der Merwe, 2023). A state therefore lists candidate partial
    tokens, each as the previous token, the vocabulary trie node for the bytes read so far, and the
    count at its start relative to the current count. Outputs are negative when a byte merges tokens.

    The state space is finite but large, so transitions are compiled lazily and cached, and the
    cache is reset when it is full.
    """

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]) -> None:
        # Token ids are assigned in creation order: the 256 bytes, then one per merge.
        self._parts: list[tuple[int, int] | None] = [None] * 256
        self._merged: dict[tuple[int, int], int] = {}
        vocab = {bytes([byte]): byte for byte in range(256)}
        for left, right in merges:
            pair = vocab.get(left), vocab.get(right)
            if None in pair or left + right in vocab:
                raise ValueError(
                    "each merge must make a new token out of two earlier ones"
                )
            if not self._stay_apart(*pair):
                raise ValueError(
                    f"the merge that makes {left + right!r} can never apply"
                )
            vocab[left + right] = self._merged[pair] = len(self._parts)
            self._parts.append(pair)

        self._trie: dict[int, int] = {}
        self._token_at: dict[int, int] = {}
        for text, token in vocab.items():
            node = 0
            for byte in text:
                node = self._trie.setdefault(node << 8 | byte, len(self._trie) + 1)
            self._token_at[node] = token
        self._start_afresh()

    def count(self, pre_token: bytes) -> int:
        """Return the number of BPE tokens in a pre-token."""
        state = total = 0
        transitions = self._transitions
        for byte in pre_token:
            transition = transitions.get(state | byte) or self._compile(state, byte)
            state = transition >> 16
            total += transition & 0xFFFF
        return total - 0x8000 * len(pre_token)

    def _start_afresh(self) -> None:
        start = array("i", [-1, 0, 0]).tobytes()
        self._states, self._numbers = [start], {start: 0}
        self._transitions: dict[int, int] = getattr(self, "_transitions", {})
        self._transitions.clear()

    def _compile(self, state: int, byte: int) -> int:
        """Compile a packed transition: the next state times 256, then 16 bits of biased output."""
        candidates = []
        flat = array("i", self._states[state >> 8])
        for prev_token, node, count in zip(flat[0::3], flat[1::3], flat[2::3]):
            if node := self._trie.get(node << 8 | byte):
                candidates.append((prev_token, node, count))
        last_token, count_delta = next(
            (token, count + 1)
            for prev_token, node, count in candidates
            if (token := self._token_at.get(node)) is not None
            and (prev_token < 0 or self._stay_apart(prev_token, token))
        )
        next_state = array("i")
        for prev_token, node, count in candidates:
            next_state.extend((prev_token, node, count - count_delta))
        next_state.extend((last_token, 0, 0))

        is_full = len(self._transitions) >= MAX_TRANSITIONS
        if is_full:
            self._start_afresh()
        key = next_state.tobytes()
        state_id = self._numbers.setdefault(key, len(self._states))
        if state_id == len(self._states):
            self._states.append(key)
        transition = state_id << 24 | 0x8000 + count_delta
        if not is_full:
            self._transitions[state | byte] = transition
        return transition

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE preserves the boundary between two adjacent tokens.

        Undoes their merges, latest first, checking for an earlier merge across the boundary.
        """
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if max(left, right) < 256:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                # Equal-rank merges apply left to right, so one across the boundary takes priority.
                rank_limit = right + 1
                right = self._parts[right][0]
        return False
