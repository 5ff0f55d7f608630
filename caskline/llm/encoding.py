"""Token ID encoding with the ``tokenizers`` library, cached so that each distinct word is tokenized only once."""

from __future__ import annotations

import json
import os
import string
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from caskline.llm.batches import build_binary_array, flatten_binary

# Token ID columns are binary: little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Fits about a million words and their token IDs. The cache is cleared when it exceeds this size.
_MAX_CACHE_BYTES = 32 * 2**20
_WORD_BATCH_SIZE = 512
_CUT_BEFORE, _CUT_BETWEEN = 1, 2
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON file. Jobs ship the contents to executors, so they need no local copy of the file."""
    return Path(path).read_text(encoding="utf-8")


def uses_byte_level_pretokenizer(config: dict) -> bool:
    """Check whether a tokenizer leaves the text unmodified and splits it with the standard byte-level regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )


class Encoder:
    """Caching encoder that returns the same IDs as ``tokenizers``, without added special tokens, truncation or padding.

    Texts are split into words only at boundaries where the tokenizer is guaranteed to split too. If those
    boundaries cannot be determined for a tokenizer, each text is treated as a single word.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts = _build_split_table(json.loads(definition))
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, appending ``eos_id`` to each. Return the concatenated token IDs and per-text offsets."""
        data, offsets = flatten_binary(texts)
        boundaries = self._word_borders(data, offsets)
        words = build_binary_array(data, boundaries).dictionary_encode()
        id_bytes, id_offsets = flatten_binary(
            self._look_up(words.dictionary).take(words.indices)
        )
        offsets = (
            id_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_ID_DTYPE.itemsize
        )
        return np.insert(
            id_bytes.view(TOKEN_ID_DTYPE), offsets[1:], eos_id
        ), offsets + np.arange(len(offsets))

    def _word_borders(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        split_flags = np.zeros(len(data) + 1, np.uint8)
        split_flags[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        split_flags[offsets] = _CUT_BETWEEN
        is_boundary = split_flags == _CUT_BETWEEN
        is_boundary[:-1] |= split_flags[1:] == _CUT_BEFORE
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._words = self._ids = pa.array([], pa.binary())
        hits = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[hits.drop_null().to_numpy()] = np.flatnonzero(hits.is_valid())
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses[start : start + _WORD_BATCH_SIZE]
            for start in range(0, len(misses), _WORD_BATCH_SIZE)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._ask_library, batches)])
        self._words = pa.concat_arrays([self._words, misses])
        return self._ids.take(cache_indices)

    def _ask_library(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.string()).to_numpy(False).tolist()
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        boundaries = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return build_binary_array(np.array(encoding.ids, TOKEN_ID_DTYPE), boundaries)


@lru_cache(maxsize=1)
def get_encoder(definition: str) -> Encoder:
    """Return the per-worker encoder, whose word cache is reused across tasks."""
    return Encoder(definition)


def _build_split_table(config: dict) -> np.ndarray:
    """Build a lookup table from each pair of adjacent bytes to its safe split: before the pair, between, or none."""
    table = np.zeros((256, 256), np.uint8)
    if uses_byte_level_pretokenizer(config):
        space = ord(" ")
        visible_ascii = range(ord("!"), ord("~") + 1)
        table[space, space + 1 :] = _CUT_BEFORE
        table[space, list(_UNICODE_SPACE_LEAD_BYTES)] = 0
        table[visible_ascii, ord("\n")] = _CUT_BETWEEN
        table[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = _CUT_BETWEEN
        for token in config["added_tokens"]:
            content = b" " + token["content"].encode()
            table[list(content[:-1]), list(content[1:])] = 0
            if content.endswith(b" "):
                table[space] = 0
    return table.ravel()
