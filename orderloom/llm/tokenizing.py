"""Fast, exact batch encoding of text with the ``tokenizers`` library."""

import json
import os
import re
import string
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CACHED_BYTES = 4 << 20
_CUT_BEFORE, _CUT_BETWEEN = 1, 2
# Lead bytes of UTF-8 characters that are, or may be, whitespace.
_WHITESPACE_LEAD_BYTES = {*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3}
# Latin and Cyrillic ranges that every Unicode version classifies as letters.
_SINGLE_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+")
# Byte-level vocabularies map non-printable bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, defaulting to the byte-level BPE in ``TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return file.read_text(encoding="utf-8")


class BatchEncoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    A plain byte-level tokenizer always splits at the space or newline directly before a word, and
    at punctuation after a letter. Texts are split at these boundaries and each distinct segment is
    encoded once and cached, which is many times faster. Other tokenizers receive unsplit texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        settings = json.loads(tokenizer_json)
        self._is_plain = _is_plain_byte_level(settings)
        self._cut_rules = _cut_rules(settings["added_tokens"]) * self._is_plain
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return the concatenated token ids and per-text token counts."""
        text_list = texts.to_pylist()
        data = np.frombuffer(b"".join(text_list), np.uint8)
        text_offsets = np.cumsum([0, *map(len, text_list)])
        split_offsets = self._cuts(data, text_offsets)
        buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(split_offsets) - 1, buffers
        )
        segments = segments.dictionary_encode()

        if self._known_bytes > _CACHED_BYTES:
            self._known, self._known_bytes = {}, 0
        unique_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        encoded = [
            self._known.get(segment) or self._encode_new(segment)
            for segment in unique_segments
        ]
        _, offsets, ids = (
            pa.array(encoded, pa.large_binary()).take(segments.indices).buffers()
        )
        token_offsets = (
            np.frombuffer(offsets, np.int64)[
                np.searchsorted(split_offsets, text_offsets)
            ]
            // 4
        )
        return np.frombuffer(ids, np.uint32, token_offsets[-1]), np.diff(token_offsets)

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        rules = self._cut_rules.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary[:-2] = rules & _CUT_BEFORE > 0
        # Ignore byte pairs that span two texts.
        is_boundary[text_offsets - 1] = False
        is_boundary[1:-1] |= rules & _CUT_BETWEEN > 0
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_new(self, segment: bytes) -> bytes:
        text = segment.decode(errors="replace")
        if self._is_plain and _SINGLE_WORD.fullmatch(text):
            # A single word can skip pre-tokenization, which is slower than the BPE merges.
            byte_level_text = segment.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            ids = [token.id for token in self._model.tokenize(byte_level_text)]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        self._known[segment] = encoded = array("I", ids).tobytes()
        self._known_bytes += len(segment)
        return encoded


def _is_plain_byte_level(settings: dict) -> bool:
    """Return whether words are split only by the standard byte-level regex, not by added tokens."""
    pre_tokenizer = settings["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and settings["normalizer"] is None
        and not any(
            token["rstrip"]
            or token["single_word"]
            or token["content"][0] not in string.punctuation
            for token in settings["added_tokens"]
        )
    )


def _cut_rules(added_tokens: list[dict]) -> np.ndarray:
    """Build a byte-pair lookup table flagging safe splits before and/or between the two bytes."""
    token_bytes = [token["content"].encode() for token in added_tokens]
    reserved_bytes = set(b"".join(token_bytes))
    word_start_bytes = list(
        set(range(256))
        - _WHITESPACE_LEAD_BYTES
        - {content[0] for content in token_bytes}
    )
    punctuation_bytes = list(set(string.punctuation.encode()) - reserved_bytes)
    rules = np.zeros((256, 256), np.uint8)
    rules[ord(" "), word_start_bytes] = _CUT_BEFORE
    rules[ord("\n"), word_start_bytes] = _CUT_BEFORE | _CUT_BETWEEN
    rules[list(reserved_bytes)] = 0
    rules[np.ix_(list(string.ascii_letters.encode()), punctuation_bytes)] = _CUT_BETWEEN
    return rules
