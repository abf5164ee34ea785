"""Pre-tokenization for byte-level BPE tokenizers, so each distinct pre-token only needs to be encoded once."""

import json
import os
import re
import unicodedata
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from weekbook.llm.batches import (
    sizes_to_offsets,
    to_code_points,
    offsets_to_parent_indices,
    strings,
    iter_text_chunks,
    to_utf8_bytes,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
BYTES_PER_ID = 4

_OTHER, _LETTER, _NUMBER, _SPACE, _UNSURE = range(5)
# Code points with the Unicode White_Space property.
_WHITE_SPACE = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_BYTES_PER_CALL = 1 << 16


def _build_character_class_table() -> np.ndarray:
    """Build a lookup table of character classes for code points up to U+FFFF.

    Code points whose class differs between Unicode versions are marked ``_UNSURE``, as is U+FFFF itself.
    """
    char_classes = np.full(0x10000, _UNSURE, np.uint8)
    for code_point in range(0x10000):
        old_category = unicodedata.ucd_3_2_0.category(chr(code_point))
        new_category = unicodedata.category(chr(code_point))
        if old_category != "Cn" and old_category[0] == new_category[0]:
            char_classes[code_point] = {"L": _LETTER, "N": _NUMBER}.get(
                new_category[0], _OTHER
            )
    char_classes[_WHITE_SPACE] = _SPACE
    return char_classes


class PreTokenizer:
    """Split and encode text using a byte-level ``tokenizers`` file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    The file is read only on the driver. Special-token strings in the text are encoded as special tokens, matching
    the library's default. No extra tokens are added, and truncation and padding are disabled.
    """

    def __init__(self, path: str | None = None):
        path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        pre_tokenizer_config = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer_config.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer_config.get("use_regex", True)
        has_unsupported_flags = any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        )
        if (
            not is_byte_level
            or pre_tokenizer_config["add_prefix_space"]
            or config["normalizer"]
            or has_unsupported_flags
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        self._definition = json.dumps(config | {"truncation": None, "padding": None})
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        byte_lengths = {
            token_id: len(token) for token, token_id in config["model"]["vocab"].items()
        }
        byte_lengths |= {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        self._token_bytes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(np.int32)
        self._kinds = _build_character_class_table()
        self._library = None

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens in order, along with the index of the source text for each.

        Text is split only where ``tokenizers`` is guaranteed to split it. Pre-tokens stay joined after an
        apostrophe and around ``_UNSURE`` characters; the library splits those during encoding.
        """
        utf8_bytes, _ = to_utf8_bytes(texts)
        code_points, text_offsets = to_code_points(texts)
        joined_text = utf8_bytes.tobytes().decode()
        special_spans = [
            match.span()
            for text_span in pairwise(text_offsets.tolist())
            for match in self._special.finditer(joined_text, *text_span)
        ]
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[text_offsets] = is_boundary[
            np.array(special_spans, int).ravel()
        ] = True

        char_classes = self._kinds.take(code_points, mode="clip")
        is_space = char_classes == _SPACE
        has_known_class = char_classes != _UNSURE
        # Split before the last character of a whitespace run if more text follows it.
        is_boundary[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
        joins_next = (code_points[:-1] == ord(" ")) | (
            (code_points[:-1] == ord("'")) & (char_classes[1:] == _LETTER)
        )
        is_boundary[1:-1] |= (
            (char_classes[:-1] != char_classes[1:])
            & ~joins_next
            & (
                (has_known_class[:-1] & has_known_class[1:])
                | is_space[:-1]
                | is_space[1:]
            )
        )
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False

        boundaries = np.flatnonzero(is_boundary)
        char_byte_offsets = np.flatnonzero(np.append((utf8_bytes & 0xC0) != 0x80, True))
        return strings(
            utf8_bytes, char_byte_offsets[boundaries]
        ), offsets_to_parent_indices(np.searchsorted(boundaries, text_offsets))

    def encode(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode each pre-token as a binary value of little-endian uint32 token IDs."""
        self._library = self._library or Tokenizer.from_str(self._definition)
        id_chunks = [np.empty(0, "<u4")]
        for chunk_slice in iter_text_chunks(pre_tokens, _BYTES_PER_CALL):
            words = pre_tokens[chunk_slice].to_numpy(zero_copy_only=False).tolist()
            (encoding,) = self._library.encode_batch_fast(
                [words], is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, "<u4"))
        # Tokens cover the pre-tokens byte for byte, so cumulative byte lengths give each pre-token's end offset.
        token_ids = np.concatenate(id_chunks)
        byte_offsets = (
            np.searchsorted(
                sizes_to_offsets(self._token_bytes[token_ids]),
                to_utf8_bytes(pre_tokens)[1],
            )
            * BYTES_PER_ID
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
        return pa.Array.from_buffers(pa.large_binary(), len(pre_tokens), buffers)
