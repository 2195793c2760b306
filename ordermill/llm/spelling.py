"""Tokenizers that map every token to a byte sequence, so that their outputs can be compared on the same text.

Input texts must be empty or start with a space. No special tokens are added, and special token strings in the input are
encoded as plain text.
"""

import base64
import json
from functools import cached_property
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from sentencepiece import SentencePieceProcessor

from ordermill.llm.arrays import (
    binary_array,
    mask_nulls,
    lengths_to_offsets,
    sorted_distinct,
    text_bytes,
)
from ordermill.llm.byte_pairs import WHITESPACE_LEAD_BYTES, BytePairEncoder
from ordermill.llm.sentence_pieces import load_piece_model

SPACE_BYTE = ord(" ")
# Rank-based merging is several times faster on typical words, but takes quadratic time or fails on very long ones.
MAX_RANKED_WORD_LENGTH = 4096
# Byte-level vocabularies store these bytes as is and map the rest, in order, to code points starting at 256.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Tokenizer(Protocol):
    """Tokenizer interface. `surfaces` maps each token id to its bytes."""

    surfaces: pa.Array

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""


class ByteLevelTokenizer(BytePairEncoder):
    """A byte-level BPE tokenizer loaded from a `tokenizers` JSON file. Token ids must follow merge order."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        definition = json.loads(self._definition)
        vocab = definition["model"]["vocab"]
        pre_tokenizer = definition["pre_tokenizer"] or {}
        if (
            definition["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError(f"{path} is not a plain byte-level model")
        merge_ids = [
            vocab["".join(merge).replace(" ", "")]
            for merge in definition["model"]["merges"]
        ]
        if merge_ids != sorted(merge_ids):
            raise ValueError(f"the ids of {path} do not follow its merges")

        unicode_to_byte = dict(
            enumerate(
                (byte for byte in range(256) if byte not in PRINTABLE_BYTES), start=256
            )
        )
        id_to_bytes = {
            token_id: token.translate(unicode_to_byte).encode("latin-1")
            for token, token_id in vocab.items()
        }
        self.end_of_text = 1 + max(id_to_bytes)
        self.surfaces = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self.end_of_text)],
            pa.large_binary(),
        )
        regular_ids = [
            *(
                token_id
                for token_id, surface in id_to_bytes.items()
                if len(surface) == 1
            ),
            *merge_ids,
        ]
        self._rank_lines = b"".join(
            b"%s %d\n" % (base64.b64encode(id_to_bytes[token_id]), token_id)
            for token_id in regular_ids
        )

    def __getstate__(self) -> dict:
        return super().__getstate__() | {
            "_definition": self._definition,
            "surfaces": self.surfaces,
        }

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(texts)
        spaces = np.flatnonzero(data[:-1] == SPACE_BYTE)
        word_starts = sorted_distinct(
            np.append(
                spaces[~np.isin(data[spaces + 1], WHITESPACE_LEAD_BYTES)], offsets
            )
        )
        long_word_starts = word_starts[:-1][
            np.diff(word_starts) > MAX_RANKED_WORD_LENGTH
        ]
        if not len(long_word_starts):
            return super().encode(texts)
        needs_fallback = np.isin(
            np.arange(len(texts)),
            np.searchsorted(offsets, long_word_starts, "right") - 1,
        )
        ids, id_offsets = super().encode(mask_nulls(texts, needs_fallback))
        encoded = np.split(ids, id_offsets[1:-1])
        for row in np.flatnonzero(needs_fallback).tolist():
            text = data[offsets[row] : offsets[row + 1]].tobytes().decode()
            encoded[row] = np.array(
                self._model.encode(text, add_special_tokens=False).ids, ids.dtype
            )
        return np.concatenate(encoded), lengths_to_offsets(
            [len(row_ids) for row_ids in encoded]
        )

    @cached_property
    def _model(self) -> tokenizers.Tokenizer:
        model = tokenizers.Tokenizer.from_str(self._definition)
        model.encode_special_tokens = True
        return model


class PieceTokenizer:
    """A SentencePiece tokenizer with byte fallback. The underlying model adds the leading space itself."""

    def __init__(self, path: str):
        self._content = Path(path).read_bytes()
        self.surfaces = load_piece_model(path).surfaces.cast(pa.large_binary())
        if any(b" " in surface.lstrip(b" ") for surface in self.surfaces.to_pylist()):
            raise ValueError(f"{path} has pieces that reach across words")

    def __getstate__(self) -> dict:
        return {"_content": self._content, "surfaces": self.surfaces}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each distinct word once, which is safe because no piece spans a word and the spaces after it."""
        data, offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_space = data == SPACE_BYTE
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        # Keep a trailing space with its word. Alone, it would be stripped to an empty string, which gets no prefix.
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()

        stripped_words = (
            pc.binary_replace_slice(words.dictionary, 0, 1, b"")
            .cast(pa.large_string())
            .to_pylist()
        )
        encoded = pa.array(
            self._processor.encode(stripped_words, num_threads=1),
            pa.large_list(pa.int32()),
        ).take(words.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)
