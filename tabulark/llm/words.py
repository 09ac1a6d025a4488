"""Vectorized word splitting and hashing for batches of text, without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tabulark.functions.randomness import splitmix64_finalize
from tabulark.llm.arrays import sliding_uint64, flatten_binary

WHITE_SPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 48


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` contains the words ``offsets[t]:offsets[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> WordSpans:
        """Split texts into maximal runs of non-separator bytes. A null text has no words."""
        data, text_offsets = flatten_binary(texts)
        translation_table = bytes(byte not in separators for byte in range(256))
        is_word_byte = np.frombuffer(data.tobytes().translate(translation_table), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def fingerprints(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes."""
        lengths = self.ends - self.starts
        if max_bytes is not None:
            lengths = np.minimum(lengths, max_bytes)
        windows = sliding_uint64(self.data)
        hashes = splitmix64_finalize(lengths.astype(np.uint64))
        pending = np.arange(len(lengths))
        for offset in range(0, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = splitmix64_finalize(
                hashes[pending]
                ^ (
                    windows[self.starts[pending] + offset]
                    & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
                )
            )
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.starts[i] + lengths[i]]
            )
        return hashes

    def strings(self, indices: np.ndarray) -> list[str]:
        raw = self.data.tobytes()
        return [
            raw[start:end].decode()
            for start, end in zip(
                self.starts[indices].tolist(), self.ends[indices].tolist()
            )
        ]
