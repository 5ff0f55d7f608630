"""A byte-level BPE tokenizer compiled into a deterministic transducer that emits token counts.

The transducer is the product of two state machines. The pre-tokenizer splits the input on the tokenizer's regex
and special tokens, buffering the few bytes that need more lookahead. The merger tracks the tokens of the current
pre-token. A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is, so the merger
only needs to store the partially matched tokens and the token preceding each one (Berglund, Martens and
van der Merwe, "Constructing a BPE tokenization DFA", 2024).

The product is finite but huge, so transitions are compiled lazily on first use.
"""

from __future__ import annotations

import codecs
import json
import math
from array import array
from enum import IntEnum
from functools import lru_cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from caskline.llm.encoding import uses_byte_level_pretokenizer

START_STATE = 0
# This byte never occurs in valid UTF-8. It flushes pending tokens and resets to the start state.
END_OF_TEXT = 0xFF

# Suffixes that the byte-level regex splits into separate pre-tokens.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# Sentinels in the pre-tokenizer's output that mark a pre-token boundary and a special token.
_BORDER, _SPECIAL = -1, -2
_NO_TOKEN = -1
_COUNT_BITS = 16


class _PreTokenKind(IntEnum):
    """The kind of the current pre-token, which is also the class of characters that can extend it."""

    NONE = 0
    LEADING_SPACE = 1
    LETTERS = 2
    DIGITS = 3
    SYMBOLS = 4
    SPACES = 5


class _PreTokenizer:
    """Emits bytes, boundaries and special tokens. The state is the current pre-token kind and a byte buffer."""

    def __init__(self, specials: list[bytes]):
        self._specials = specials
        self._openings = {
            special[:size] for special in specials for size in range(1, len(special))
        }
        self.step = lru_cache(maxsize=2**16)(self._step)

    def _step(
        self, kind: int, buffer: bytes, byte: int
    ) -> tuple[int, bytes, tuple[int, ...]]:
        if byte == END_OF_TEXT:
            return (
                _PreTokenKind.NONE,
                b"",
                (*self._split(kind, buffer, True)[2], _BORDER),
            )
        buffer += bytes([byte])
        for special in self._specials:
            if buffer.endswith(special):
                return (
                    _PreTokenKind.NONE,
                    b"",
                    (
                        *self._split(kind, buffer[: -len(special)], True)[2],
                        _BORDER,
                        _SPECIAL,
                    ),
                )
        special_start = next(
            (i for i in range(len(buffer)) if buffer[i:] in self._openings), len(buffer)
        )
        kind, remainder, output = self._split(kind, buffer[:special_start], False)
        return kind, remainder + buffer[special_start:], tuple(output)

    @staticmethod
    def _split(
        current_kind: int, data: bytes, is_final: bool
    ) -> tuple[int, bytes, list[int]]:
        # A speculative run may start mid-character, so ignore any orphaned continuation bytes.
        text, num_decoded = codecs.utf_8_decode(data, "ignore", is_final)
        output: list[int] = []
        while text:
            consumed = text[0]
            kind = _classify_character(text[0])
            is_continuation = current_kind in (kind, _PreTokenKind.LEADING_SPACE)
            if not is_continuation:
                current_kind = _PreTokenKind.NONE
                output.append(_BORDER)
            if kind == _PreTokenKind.SPACES:
                if len(text) == 1 and not is_final:
                    break
                if (
                    len(text) > 1
                    and _classify_character(text[1]) != _PreTokenKind.SPACES
                ):
                    kind = (
                        _PreTokenKind.LEADING_SPACE
                        if consumed == " "
                        else _PreTokenKind.NONE
                    )
                    output.append(_BORDER)
            elif not is_continuation:
                if contraction := next(filter(text.startswith, _CONTRACTIONS), None):
                    consumed, kind = contraction, _PreTokenKind.NONE
                elif not is_final and any(
                    contraction.startswith(text) for contraction in _CONTRACTIONS
                ):
                    break
            output += consumed.encode()
            current_kind, text = kind, text[len(consumed) :]
        return current_kind, text.encode() + data[num_decoded:], output


@lru_cache(maxsize=2**16)
def _classify_character(character: str) -> _PreTokenKind:
    """Classify a character with the ``tokenizers`` library's own regex, so both use the same Unicode version."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for kind, example in (
        (_PreTokenKind.LETTERS, "a"),
        (_PreTokenKind.DIGITS, "1"),
        (_PreTokenKind.SYMBOLS, "!"),
    ):
        if len(split(example + character)) == 1:
            return kind
    return _PreTokenKind.SPACES


class _BpeMerger:
    """Tracks candidate tokenizations as a flat list of (vocabulary trie node, previous token, pending token count).

    The last candidate is always at the trie root and represents the pre-token ending at the current byte. Token
    IDs are assigned in merge order, after the 256 single-byte tokens.
    """

    FRESH = (0, _NO_TOKEN, 0)

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        vocab = {bytes([byte]): byte for byte in range(256)}
        self._parts: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        for token, (left, right) in enumerate(merges, start=256):
            if (
                left not in vocab
                or right not in vocab
                or not self._are_neighbours(vocab[left], vocab[right])
            ):
                raise ValueError(
                    "The tokenizer's merges are not in the order in which they were learnt"
                )
            self._parts[token] = (vocab[left], vocab[right])
            self._merged[self._parts[token]] = vocab[left + right] = token

        prefixes = sorted(
            {content[:size] for content in vocab for size in range(len(content))}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._trie = {
            nodes[content[:-1]] << 8
            | content[-1]: (nodes.get(content), vocab.get(content))
            for content in (*prefixes[1:], *vocab)
        }

    def step(self, candidates: list[int], byte: int) -> list[int]:
        next_candidates = []
        completed = None
        values = iter(candidates)
        for node, previous, pending in zip(values, values, values):
            child, token = self._trie.get(node << 8 | byte, (None, None))
            if child is not None:
                next_candidates += child, previous, pending
            if (
                completed is None
                and token is not None
                and (previous == _NO_TOKEN or self._are_neighbours(previous, token))
            ):
                completed = [0, token, pending + 1]
        return next_candidates + completed

    def _are_neighbours(self, left: int, right: int) -> bool:
        """Return whether two tokens can be adjacent in a BPE encoding.

        Undoes their merges in reverse order, checking that no merge across the boundary would take priority.
        """
        rank_limit = math.inf
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left < 256 and right < 256:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False


class CountingTransducer:
    """Counts tokens for a batch of texts. States are integer IDs, and transitions are looked up by nibble."""

    def __init__(self, definition: str):
        specials, merges = parse_bpe_definition(definition)
        self._splitter = _PreTokenizer(specials)
        self._merger = _BpeMerger(merges)
        self.forget()

    def __len__(self) -> int:
        return len(self._states)

    def forget(self) -> None:
        """Clear all compiled states and transitions. This invalidates every state ID except ``START_STATE``."""
        self._states: list[bytes] = []
        self._numbers: dict[bytes, int] = {}
        # Row 0 of the transition table stays empty, so transitions that are not yet compiled resolve to 0.
        self._rows, self._transitions, self._rows_used = (
            np.zeros(16, np.int32),
            np.zeros(16, np.int64),
            1,
        )
        self._number(_PreTokenKind.NONE, b"", _BpeMerger.FRESH)

    def run(
        self, states: np.ndarray, byte_matrix: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run column ``i`` of ``byte_matrix`` from ``states[i]``. Return the final states and the token counts."""
        counts = np.zeros(len(states), np.int64)
        for symbols in byte_matrix:
            transitions = self._look_up(states, symbols)
            if not transitions.all():
                missing = np.flatnonzero(transitions == 0)
                for key in set((states[missing] << 8 | symbols[missing]).tolist()):
                    self._compile(key >> 8, key & 255)
                transitions[missing] = self._look_up(states[missing], symbols[missing])
            counts += (transitions & 2**_COUNT_BITS - 1) - 1
            states = transitions >> _COUNT_BITS
        return states, counts

    def _look_up(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return self._transitions.take(
            self._rows.take(states << 4 | symbols >> 4) << 4 | symbols & 15
        )

    def _compile(self, state: int, byte: int) -> None:
        serialized = self._states[state]
        buffer_end = serialized.index(END_OF_TEXT)
        kind, buffer, output = self._splitter.step(
            serialized[0], serialized[1:buffer_end], byte
        )
        candidates, emitted = array("i", serialized[buffer_end + 1 :]).tolist(), 0
        for symbol in output:
            if symbol == _BORDER:
                candidates, emitted = list(_BpeMerger.FRESH), emitted + candidates[-1]
            elif symbol == _SPECIAL:
                emitted += 1
            else:
                candidates = self._merger.step(candidates, symbol)
        # The minimum pending count applies whichever candidate is chosen, so it can be emitted now.
        if min_pending := min(candidates[2::3]):
            candidates[2::3] = [pending - min_pending for pending in candidates[2::3]]
        self._enter(
            state,
            byte,
            self._number(kind, buffer, candidates) << _COUNT_BITS
            | emitted + min_pending + 1,
        )

    def _number(self, kind: int, buffer: bytes, candidates: list[int]) -> int:
        serialized = b"%c%b%c%b" % (kind, buffer, END_OF_TEXT, array("i", candidates))
        state_id = self._numbers.setdefault(serialized, len(self._states))
        if state_id == len(self._states):
            self._states.append(serialized)
            self._rows = _ensure_capacity(self._rows, 16 * len(self._states))
        return state_id

    def _enter(self, state: int, byte: int, transition: int) -> None:
        row = self._rows.item(state << 4 | byte >> 4)
        if not row:
            row = self._rows[state << 4 | byte >> 4] = self._rows_used
            self._rows_used += 1
            self._transitions = _ensure_capacity(
                self._transitions, 16 * self._rows_used
            )
        self._transitions[row << 4 | byte & 15] = transition


def parse_bpe_definition(
    definition: str,
) -> tuple[list[bytes], list[tuple[bytes, bytes]]]:
    """Return a tokenizer's special tokens and merges. Raises ``ValueError`` unless it is plain byte-level BPE."""
    config = json.loads(definition)
    model = config["model"]
    alphabet = _byte_alphabet()
    specials = [token["content"].encode() for token in config["added_tokens"]]
    if (
        not uses_byte_level_pretokenizer(config)
        or model["type"] != "BPE"
        or any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        or not all(chr(code) in model["vocab"] for code in alphabet)
        or any(
            special != other and special in other
            for special in specials
            for other in specials
        )
    ):
        raise ValueError("Only a plain byte-level BPE tokenizer can be compiled")
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return specials, [
        tuple(part.translate(alphabet).encode("latin-1") for part in pair)
        for pair in pairs
    ]


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points to bytes. Visible Latin-1 bytes map to themselves; the rest start at U+0100."""
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {byte: byte for byte in range(256) if byte not in remapped} | dict(
        enumerate(remapped, start=256)
    )


def _ensure_capacity(table: np.ndarray, size: int) -> np.ndarray:
    if size <= len(table):
        return table
    resized = np.zeros(2 * size, table.dtype)
    resized[: len(table)] = table
    return resized
