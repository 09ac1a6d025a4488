"""Tokenize text into token IDs using a ``tokenizers`` definition file."""

from __future__ import annotations

import functools
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tabulark.llm.arrays import (
    to_binary_array,
    iter_chunks,
    lengths_to_offsets,
    concat_ranges,
)
from tabulark.llm.frames import repartition_if_small
from tabulark.llm.words import WordSpans
from tabulark.session import ship_package
from tabulark.sources.files import read_bytes

_WORDS_PER_CALL = 256


class Encoder:
    """Batch text encoder with a word-level cache.

    If the vocabulary uses an end-of-word suffix, tokens never span whitespace. Each distinct word is then encoded once
    and cached in a fixed-size hash table keyed by its 64-bit fingerprint, which is several times faster on any corpus.
    With other vocabularies, each text is encoded in full without caching.
    """

    def __init__(
        self, definition: str, slots: int = 1 << 22, pool: int = 1 << 23
    ) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = bool(getattr(self.tokenizer.model, "end_of_word_suffix", None))
        self._table = np.zeros(
            slots, [("word", np.uint64), ("start", np.int32), ("count", np.int32)]
        )
        self._pool = np.zeros(pool, np.uint32)
        self._used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token IDs (no special tokens) and per-text offsets. Nulls are treated as empty texts."""
        if self.by_word:
            return self._encode_by_word(WordSpans.split(texts))
        ids = [
            self.tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.concatenate(
            [np.array(seq, np.uint32) for seq in ids]
        ), lengths_to_offsets([len(seq) for seq in ids])

    def _encode_by_word(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        hashes = words.fingerprints()
        slots = (hashes % np.uint64(len(self._table))).view(np.int64)
        if self._used > 0.9 * len(self._pool):
            self._table[:], self._used = 0, 0
        entries = self._table.take(slots)
        misses = np.flatnonzero(entries["word"] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        new_entries = self._learn(words.strings(unique_misses), hashes[unique_misses])
        self._table[slots[unique_misses]], entries[misses] = (
            new_entries,
            new_entries[inverse],
        )
        return (
            self._pool[concat_ranges(entries["start"], entries["count"])],
            lengths_to_offsets(entries["count"])[words.offsets],
        )

    def _learn(self, words: list[str], hashes: np.ndarray) -> np.ndarray:
        """Encode the words, append their token IDs to the pool, and return their cache entries."""
        ids, counts = [], []
        for batch in batched(words, _WORDS_PER_CALL):
            encoded = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            counts += np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(batch)
            ).tolist()
        entries = np.zeros(len(words), self._table.dtype)
        entries["word"], entries["start"], entries["count"] = (
            hashes,
            self._used + lengths_to_offsets(counts)[:-1],
            counts,
        )
        end = self._used + len(ids)
        if end > len(self._pool):
            self._pool = np.resize(self._pool, end)
        self._pool[self._used : end], self._used = ids, end
        return entries


def tokenize(
    docs: DataFrame, tokenizer_path: str, eos_id: int
) -> tuple[DataFrame, np.dtype]:
    """Replace ``text`` with ``ids`` (binary-packed token IDs ending in ``eos_id``) and ``size`` (the token count).

    Also returns the token ID dtype, the narrowest that fits the vocabulary. The tokenizer definition is broadcast, so
    the file does not need to exist on executors.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = read_bytes(spark, tokenizer_path).decode()
    max_id = max(eos_id, *Tokenizer.from_str(definition).get_vocab().values())
    id_dtype = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
    broadcast_definition = spark.sparkContext.broadcast(definition)

    def encode_batches(batches):
        encoder = _get_encoder(broadcast_definition.value)
        for chunk in iter_chunks(batches, "text"):
            ids, offsets = encoder.encode(chunk["text"])
            ids = np.insert(ids.astype(id_dtype), offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            passthrough = chunk.drop_columns("text")
            yield passthrough.append_column(
                "ids", to_binary_array(ids, offsets)
            ).append_column("size", np.diff(offsets))

    new_columns = {"ids": lit(None).cast("binary"), "size": lit(None).cast("long")}
    docs = docs.drop(*new_columns)
    return (
        repartition_if_small(docs).mapInArrow(
            encode_batches, docs.drop("text").withColumns(new_columns).schema
        ),
        id_dtype,
    )


@functools.lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return one encoder per Python process, so that its word cache is reused across tasks."""
    return Encoder(definition)
