"""Batched byte-level BPE tokenization using a vocabulary of merge ranks."""

import base64
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from ordermill.llm.arrays import binary_array, text_bytes

# The pre-tokenization pattern that the 50k byte-level vocabularies apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
IS_LETTER = bytes(chr(code) in string.ascii_letters for code in range(256))
# The UTF-8 lead bytes of all whitespace characters.
WHITESPACE_LEAD_BYTES = list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3")
# This sequence cannot occur inside a chunk, because its space would start a new chunk.
CHUNK_SEPARATOR = "\x00 \x01"


class BytePairEncoder:
    """A BPE encoder loaded from a `.tiktoken` file. The `end_of_text` token is the first ID after the highest rank."""

    def __init__(self, path: str):
        self._rank_lines = Path(path).read_bytes()
        self.end_of_text = 1 + max(map(int, self._rank_lines.split()[1::2]))

    def __getstate__(self) -> dict:
        return {"_rank_lines": self._rank_lines, "end_of_text": self.end_of_text}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit them. Nulls are treated as empty.

        Texts are split into chunks where the split pattern always starts a new match: after a run of letters, and at a
        space before a word. The chunks are deduplicated and then encoded in a single call.
        """
        data, offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_letter = np.frombuffer(data.tobytes().translate(IS_LETTER), bool)
        is_ascii = data < 128
        is_boundary[1:-1] = is_letter[:-1] & is_ascii[1:] & ~is_letter[1:]
        spaces = np.flatnonzero((data[:-1] == ord(" ")) & ~is_boundary[:-2])
        is_boundary[spaces] = ~np.isin(data[spaces + 1], WHITESPACE_LEAD_BYTES)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = binary_array(data, boundaries).dictionary_encode()

        distinct_bytes, _ = text_bytes(
            pc.binary_replace_slice(chunks.dictionary, 0, 0, CHUNK_SEPARATOR.encode())
        )
        ids = self._encoding.encode_to_numpy(
            distinct_bytes.tobytes().decode(), allowed_special="all"
        )
        separator_indices = np.flatnonzero(ids == self.end_of_text)
        chunk_offsets = np.append(separator_indices, len(ids)) - np.arange(
            len(separator_indices) + 1
        )
        # Viewing the IDs as bytes lets each chunk be copied as one block, avoiding a per-token index.
        encoded = binary_array(
            np.delete(ids, separator_indices).view(np.uint8),
            ids.itemsize * chunk_offsets,
        )
        id_bytes, byte_offsets = text_bytes(encoded.take(chunks.indices))
        return (
            id_bytes.view(ids.dtype),
            byte_offsets[np.searchsorted(boundaries, offsets)] // ids.itemsize,
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        fields = self._rank_lines.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        special_tokens = {CHUNK_SEPARATOR: self.end_of_text}
        return tiktoken.Encoding(
            "byte_pairs",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
