"""Encoding and decoding Arrow batches with a byte-level BPE file in the ``tokenizers`` format."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from adtally.llm.arrays import to_list_array, group_offsets, value_lengths
from adtally.llm.merges import MergeRules

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# In token strings, printable bytes map to themselves and all other bytes map to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SYMBOL_OF_BYTE = {byte: chr(byte) for byte in _PRINTABLE} | {
    byte: chr(256 + i)
    for i, byte in enumerate(sorted(set(range(256)).difference(_PRINTABLE)))
}

# Prefix that marks a piece as an added token. No byte maps to this symbol.
_ADDED_TOKEN_MARKER = "\0"

# Size limit for each of a worker's encoding caches. It only affects performance.
_MEMO_BYTES = 24 << 20


class Tokenizer:
    """A tokenizer that matches the output of the ``tokenizers`` package, without special tokens, truncation or padding.

    ``path`` defaults to :data:`DEFAULT_VOCABULARY` under the ``TOKENIZER_DIR`` environment variable and is read only
    on the driver. ``version`` identifies the file by name and content hash.
    """

    def __init__(self, path: str | None = None) -> None:
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        content = file.read_bytes()
        spec = json.loads(content)
        _require_supported(spec)
        model = spec["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.version = f"{file.stem}@{hashlib.sha256(content).hexdigest()[:8]}"
        self._splitter = _PreTokenizer(spec)
        self._merges = MergeRules(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._decodes_bytes = spec["decoder"] is not None
        self._spellings = _offset_table(
            model["vocab"] | self._added, self._decodes_bytes
        )
        self._known_words = _EncodingCache()
        self._known_pieces = _EncodingCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Nulls are treated as empty, and added tokens map to their own ids."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if self._splitter.drops_spaces:
            return self._known_words.encode(
                pc.ascii_split_whitespace(texts), self._encode_texts
            )
        return self._encode_texts(texts)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Null lists are treated as empty, and null or unknown ids are skipped.

        If the file specifies no decoder, the raw token strings are joined with spaces.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._spellings))
        tokens = to_list_array(
            self._spellings.take(flat_ids[in_vocab]),
            np.diff(group_offsets(in_vocab)[group_offsets(value_lengths(ids))]),
        )
        if not self._decodes_bytes:
            return pc.binary_join(tokens, b" ").view(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        return self._known_pieces.encode(
            _map_to_lists(texts, self._splitter.split, pa.large_string()),
            self._encode_pieces,
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        added_ids = self._added
        bpe_encode = self._merges.encode
        return _map_to_lists(
            pieces,
            lambda piece: (
                [added_ids[piece[1:]]]
                if piece[0] == _ADDED_TOKEN_MARKER
                else bpe_encode(piece)
            ),
            pa.int32(),
        )


class _PreTokenizer:
    """Splits text into independently encoded pieces, using the file's normalizer and pre-tokenizer.

    Both depend on the Unicode tables of the ``tokenizers`` package, so they are delegated to it. Latin text behaves
    the same in all tables, so it takes a regex fast path when the file only lowercases and matches a pattern.
    """

    def __init__(self, spec: dict) -> None:
        added_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        added_pattern = "|".join(map(re.escape, added_tokens)) or "(?!)"
        self._around_added = re.compile(f"({added_pattern})")
        self._beyond_latin = re.compile(rf"[^!-~\xa1-ɏ]|{added_pattern}")
        self._pattern = _lower_case_pattern(spec)
        empty_vocab_spec = spec | {
            "model": spec["model"] | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        hf_tokenizer = tokenizers.Tokenizer.from_str(json.dumps(empty_vocab_spec))
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer
        self.drops_spaces = self._by_rules("a \t\nb") == self._by_rules(
            "a"
        ) + self._by_rules("b")

    def split(self, text: str) -> list[str]:
        if self._pattern and not self._beyond_latin.search(text):
            pieces = self._pattern.findall(text.lower())
            if text.isascii():
                return pieces
            return [
                piece.encode().decode("latin-1").translate(_SYMBOL_OF_BYTE)
                for piece in pieces
            ]
        pieces = []
        for i, part in enumerate(self._around_added.split(text)):
            pieces += [_ADDED_TOKEN_MARKER + part] if i % 2 else self._by_rules(part)
        return pieces

    def _by_rules(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [piece for piece, _ in self._pre_tokenizer.pre_tokenize_str(text)]


class _EncodingCache:
    """A per-worker cache of token ids by string, stored in Arrow arrays for vectorized batch lookups."""

    def __init__(self) -> None:
        self._strings = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, lists: pa.ListArray, encode_misses: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the concatenated token ids for each list of strings."""
        strings = lists.flatten().dictionary_encode()
        ids = self._of_distinct(strings.dictionary, encode_misses).take(strings.indices)
        return to_list_array(
            ids.flatten(),
            np.diff(
                group_offsets(value_lengths(ids))[group_offsets(value_lengths(lists))]
            ),
        )

    def _of_distinct(
        self, strings: pa.Array, encode_misses: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        while self._strings.nbytes + self._ids.nbytes > _MEMO_BYTES:
            # Frequent strings tend to be cached first, so evict the newer half.
            half = len(self._strings) // 2
            self._strings, self._ids = self._strings[:half], self._ids[:half]
        matches = pc.index_in(self._strings, strings).fill_null(-1).to_numpy()
        cache_indices = np.full(len(strings), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = strings.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._strings) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, encode_misses(misses)])
        self._strings, self._ids = pa.concat_arrays([self._strings, misses]), ids
        return ids.take(cache_indices)


def _map_to_lists(
    strings: pa.Array, func: Callable[[str], list], element_type: pa.DataType
) -> pa.ListArray:
    values, offsets = [], [0]
    for string in strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False):
        values += func(string.decode(errors="replace"))
        offsets.append(len(values))
    return to_list_array(pa.array(values, element_type), np.diff(offsets))


def _require_supported(spec: dict) -> None:
    model = spec["model"]
    options = [
        model.get(name)
        for name in (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
    ]
    for token in spec["added_tokens"]:
        options += [
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            token["normalized"] and spec["normalizer"],
        ]
    is_byte_level = '"ByteLevel"' in json.dumps(spec["pre_tokenizer"])
    has_unsupported_decoder = spec["decoder"] and spec["decoder"]["type"] != "ByteLevel"
    if (
        model["type"] != "BPE"
        or not is_byte_level
        or has_unsupported_decoder
        or any(options)
    ):
        raise ValueError("only plain byte-level BPE files are supported")


def _lower_case_pattern(spec: dict) -> regex.Pattern | None:
    """Return the split pattern if the file's pieces are just its matches in the lowercased text, otherwise None."""
    match (spec["normalizer"] or {}).get("normalizers"), spec["pre_tokenizer"].get(
        "pretokenizers"
    ):
        case (
            [
                {"type": "NFC"},
                {"type": "Replace", "pattern": {"Regex": r"\s+"}},
                {"type": "Lowercase"},
            ],
            [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ],
        ):
            return regex.compile(pattern)
    return None


def _offset_table(vocabulary: dict[str, int], as_bytes: bool) -> pa.Array:
    """Build a binary array of tokens indexed by id, from one data buffer and one offsets buffer."""
    symbol_to_byte = {symbol: byte for byte, symbol in _SYMBOL_OF_BYTE.items()}
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = (
            bytes(map(symbol_to_byte.get, token))
            if as_bytes and set(token) <= symbol_to_byte.keys()
            else token.encode()
        )
    offsets = group_offsets(np.array([len(value) for value in token_bytes])).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(token_bytes))]
    return pa.Array.from_buffers(pa.binary(), len(token_bytes), buffers)
