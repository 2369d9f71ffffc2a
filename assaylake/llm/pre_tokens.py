"""Task-local tokenization that calls the tokenizer only for uncached pre-tokens.

A byte-level BPE tokenizer splits text into pre-tokens (roughly words) and encodes each one
independently. This module splits only at guaranteed pre-token boundaries, so concatenating the ids
of the parts gives exactly the ids of the full text. Where the bytes leave a boundary ambiguous,
adjacent pre-tokens are kept together as one entry.
"""

import json
import os
import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from assaylake.llm.texts import (
    Words,
    lengths_to_offsets,
    from_bytes,
    concat_ranges,
    mix64,
    to_bytes,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A key holds a pre-token's bytes, with the length in its last byte. Longer ones are not cached.
_KEY_BYTES = 24
_MAX_PROBES = 4
_CACHE_SLOTS = 1 << 20
_MAX_IDS_PER_ENTRY = 15

_PLAIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+\z"
# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = [
    256 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b for b in range(256)
]

# Classes of three-byte characters, indexed by code point: whitespace in any Unicode version,
# Chinese and Japanese letters, and their clause-ending punctuation.
_OTHER, _SPACE, _LETTER, _STOP = range(4)
_MULTIBYTE_CHAR_CLASSES = np.full(1 << 16, _OTHER, np.uint8)
_MULTIBYTE_CHAR_CLASSES[
    np.r_[0x1680, 0x180E, 0x2000:0x200C, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
] = _SPACE
_MULTIBYTE_CHAR_CLASSES[np.r_[0x3041:0x3095, 0x30A1:0x30FB, 0x4E00:0x9FA6]] = _LETTER
_MULTIBYTE_CHAR_CLASSES[list(map(ord, "、。，！？"))] = _STOP


def read_tokenizer(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file, defaulting to byte-level BPE from ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    with open(path, encoding="utf-8") as file:
        return file.read()


def build_cache_keys(pre_tokens: pa.Array) -> np.ndarray:
    """Build a key of three uint64 values per pre-token, collision-free for cacheable pre-tokens."""
    data, offsets = to_bytes(pre_tokens)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES).astype(np.uint8)
    padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
    keys = np.lib.stride_tricks.sliding_window_view(padded, _KEY_BYTES)[offsets[:-1]]
    keys *= np.arange(_KEY_BYTES, dtype=np.uint8) < lengths[:, None]
    keys[:, -1] = lengths
    return keys.view(np.uint64)


class PreTokenTable:
    """A fixed-size, linear-probing hash table that evicts an entry when all probed slots are full."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values

    @classmethod
    def empty(cls, num_slots: int, value_type: np.dtype) -> "PreTokenTable":
        return cls(
            np.zeros((num_slots, _KEY_BYTES // 8), np.uint64),
            np.zeros(num_slots, value_type),
        )

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a value per key and the indices of missing keys, whose values are undefined."""
        slots = self._home(keys)
        missing = np.arange(len(keys))
        for _ in range(_MAX_PROBES):
            stored_keys = self.keys.take(slots[missing], axis=0)
            missing = missing[(stored_keys != keys.take(missing, axis=0)).any(axis=1)]
            slots[missing] = (slots[missing] + 1) % len(self.keys)
        return self.values.take(slots, axis=0), missing

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert new, distinct keys into free slots, evicting existing entries on the last probe."""
        home_slots = self._home(keys)
        pending = np.flatnonzero(keys.view(np.uint8)[:, -1] < _KEY_BYTES)
        for probe in range(_MAX_PROBES):
            slots = (home_slots[pending] + probe) % len(self.keys)
            writable = np.flatnonzero(
                (self.keys[slots, -1] == 0) | (probe == _MAX_PROBES - 1)
            )
            target_slots, first_indices = np.unique(slots[writable], return_index=True)
            to_insert = pending[writable[first_indices]]
            self.keys[target_slots], self.values[target_slots] = (
                keys[to_insert],
                values[to_insert],
            )
            pending = np.delete(pending, writable[first_indices])

    def _home(self, keys: np.ndarray) -> np.ndarray:
        hashes = mix64(mix64(mix64(keys[:, 0]) + keys[:, 1]) + keys[:, 2])
        return (hashes % len(self.keys)).astype(np.int64)


class CachingTokenizer:
    """A tokenizer with a cache of up to about 60 MB. It never adds special tokens, truncates or pads."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_between = _build_boundary_table(json.loads(definition))
        id_type = np.promote_types(
            np.min_scalar_type(self._tokenizer.get_vocab_size()), np.uint16
        )
        # Each cached value is the token count followed by the token ids.
        self._cache = PreTokenTable.empty(
            _CACHE_SLOTS, np.dtype((id_type, 1 + _MAX_IDS_PER_ENTRY))
        )

    @classmethod
    def of_worker(cls, broadcast_state: dict) -> "CachingTokenizer":
        """Get or create the worker's instance for a broadcast ``definition``, reused across tasks."""
        if "tokenizer" not in broadcast_state:
            broadcast_state["tokenizer"] = cls(broadcast_state["definition"])
        return broadcast_state["tokenizer"]

    def split(self, texts: pa.Array) -> Words:
        """Split each text into pre-tokens."""
        data, offsets = to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts_between.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        if self._cuts_between.any():
            _adjust_non_ascii_boundaries(data, is_boundary)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = from_bytes(data, boundaries).dictionary_encode()
        return Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            boundaries.searchsorted(offsets),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        pre_tokens = self.split(texts)
        ids, starts, lengths = self.look_up(pre_tokens.vocabulary)
        starts = starts[pre_tokens.codes]
        lengths = lengths[pre_tokens.codes]
        return (
            ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[pre_tokens.bounds],
        )

    def look_up(
        self, pre_tokens: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a token id buffer and each distinct pre-token's start and length within it."""
        keys = build_cache_keys(pre_tokens)
        cached, missing = self._cache.get(keys)
        new_ids, new_lengths = self._tokenize(pre_tokens.take(missing))
        new_starts = lengths_to_offsets(new_lengths)[:-1]

        cacheable = (new_lengths > 0) & (new_lengths <= _MAX_IDS_PER_ENTRY)
        rows = new_ids.take(
            new_starts[cacheable, None] + np.arange(_MAX_IDS_PER_ENTRY), mode="clip"
        )
        self._cache.put(
            keys[missing[cacheable]], np.column_stack([new_lengths[cacheable], rows])
        )

        starts = np.arange(len(keys)) * cached.shape[1] + 1
        lengths = cached[:, 0].astype(np.int64)
        starts[missing], lengths[missing] = cached.size + new_starts, new_lengths
        return np.concatenate([cached.ravel(), new_ids]), starts, lengths

    def _tokenize(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each pre-token."""
        encode = self._tokenizer.encode
        apply_bpe = self._tokenizer.model.tokenize
        # Fast path: plain words need no pre-tokenization, so apply the BPE merges directly.
        is_word = pc.match_substring_regex(
            pre_tokens.cast(pa.large_string()), _PLAIN_WORD_PATTERN
        )
        is_word = is_word.to_numpy(zero_copy_only=False) & self._cuts_between.any()
        ids, offsets = [], [0]
        for raw, is_plain in zip(
            pre_tokens.to_numpy(zero_copy_only=False), is_word.tolist()
        ):
            if is_plain:
                ids += [
                    token.id
                    for token in apply_bpe(
                        raw.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                    )
                ]
            else:
                ids += encode(raw.decode(), add_special_tokens=False).ids
            offsets.append(len(ids))
        return np.array(ids, np.uint32), np.diff(offsets)


def _build_boundary_table(definition: dict) -> np.ndarray:
    """Build a lookup table marking adjacent byte pairs that always span a pre-token boundary.

    Unsupported tokenizer types have no guaranteed boundaries, so they receive each text unsplit.
    """
    is_boundary = np.zeros((256, 256), bool)
    pre_tokenizer = definition["pre_tokenizer"] or {}
    special_tokens = definition["added_tokens"]
    if (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and definition["normalizer"] is None
        and all(map(_is_simple_special_token, special_tokens))
    ):
        letters = list(string.ascii_letters.encode())
        digits = list(string.digits.encode())
        is_boundary[ord("!") :, list(b" \t\n\r")] = True
        is_boundary[np.ix_(letters + digits, list(string.punctuation.encode()))] = True
        is_boundary[np.ix_(letters, digits)] = is_boundary[np.ix_(digits, letters)] = (
            True
        )
        for token in special_tokens:
            for byte_pair in pairwise(token["content"].encode()):
                is_boundary[byte_pair] = False
    return is_boundary.ravel()


def _adjust_non_ascii_boundaries(data: np.ndarray, is_boundary: np.ndarray) -> None:
    """Keep whitespace runs intact, and split scripts written without spaces at clause endings.

    Otherwise a book in such a script would be tokenized in one call, using gigabytes of memory.
    """
    # All two-byte UTF-8 whitespace characters have the lead byte 0xC2.
    is_boundary[2:] &= data[:-1] != 0xC2
    starts = np.flatnonzero(data >> 4 == 0xE)
    lead, middle, last = (data[starts + offset].astype(np.int32) for offset in range(3))
    classes = _MULTIBYTE_CHAR_CLASSES[
        (lead & 0xF) << 12 | (middle & 0x3F) << 6 | last & 0x3F
    ]
    is_boundary[starts[classes == _SPACE] + 3] = False
    ends_clause = (
        (classes[:-1] == _LETTER) & (classes[1:] == _STOP) & (np.diff(starts) == 3)
    )
    is_boundary[starts[1:][ends_clause]] = True


def _is_simple_special_token(token: dict) -> bool:
    """Check for a context-independent ASCII token starting with punctuation, like ``<|endoftext|>``."""
    is_contextual = token["lstrip"] or token["rstrip"] or token["single_word"]
    content = token["content"]
    return (
        not is_contextual
        and content.isascii()
        and content.startswith(tuple(string.punctuation))
    )
