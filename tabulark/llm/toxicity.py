"""Classify toxic text by comparing how well two Zstandard dictionaries compress each window of it.

On raw characters, a single insult in a long text is indistinguishable from short chance matches, so words are first
hashed to fixed-width codes. A dictionary then saves bytes only on whole words and stems, regardless of their length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    least,
    lit,
    log,
)

from tabulark.functions.randomness import (
    DEFAULT_SEED,
    splitmix64_finalize,
    seeded_uniform,
)
from tabulark.llm.arrays import iter_chunks, lengths_to_parent_indices
from tabulark.llm.frames import repartition_if_small
from tabulark.llm.words import WordSpans
from tabulark.operators.joins import broadcast_if_small
from tabulark.operators.reshape import stack
from tabulark.session import ship_package
from tabulark.workspace import checkpoint

WINDOW_WORDS = 32
STEM_BYTES = 5
TOXICITY_THRESHOLD = 0.3

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"
# Zstandard stores a block uncompressed unless it saves enough bytes. Zero padding on both sides ensures it does.
_MARGIN = bytes(32)
# Pads even an empty dictionary to the minimum size Zstandard accepts, without producing any matches.
_FILLER = bytes(range(1, 9))


@dataclass(frozen=True)
class Dictionaries:
    """Raw content of the toxic and non-toxic (``ordinary``) Zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def gain(self, text: Column | str) -> Column:
        """Return the maximum bytes the toxic dictionary saves over the non-toxic one on any window, floored at 0."""
        return arrow_udf(lambda texts: self._gains(texts), "int")(text)

    def _gains(self, texts: pa.Array) -> pa.Array:
        compress_toxic = _make_compressor(self.toxic).compress
        compress_non_toxic = _make_compressor(self.ordinary).compress
        gains = []
        for chunk in iter_chunks([pa.record_batch({"text": texts})], "text"):
            codes, offsets = _encode_words(chunk["text"])
            step = WINDOW_WORDS * 2 * codes.itemsize
            for text_codes in np.split(codes, offsets[1:-1]):
                encoded = text_codes.tobytes()
                windows = (
                    _MARGIN + encoded[start : start + step] + _MARGIN
                    for start in range(0, len(encoded), step)
                )
                gains.append(
                    max(
                        [
                            0,
                            *(
                                len(compress_non_toxic(window))
                                - len(compress_toxic(window))
                                for window in windows
                            ),
                        ]
                    )
                )
        return pa.array(gains, pa.int32())


@dataclass(frozen=True)
class ToxicityModel:
    """Calibrated toxicity classifier.

    ``probabilities[g]`` is the probability that a text with gain ``g`` is toxic. Higher gains use the last entry.
    """

    dictionaries: Dictionaries
    probabilities: tuple[float, ...]

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability of the full, untruncated text. Null or empty text scores as zero gain."""
        clipped_gain = least(
            self.dictionaries.gain(text), lit(len(self.probabilities) - 1)
        )
        return lit(list(self.probabilities))[clipped_gain]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    max_entries: int = 4096,
    min_lift: float = 100.0,
    seed: int = DEFAULT_SEED,
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    The dictionaries are trained on a sample of at most ``max_examples`` documents per class; see
    ``train_dictionaries`` for the other parameters. Probabilities are calibrated on all labelled documents.

    Null IDs and labels are ignored, and an ID with conflicting labels is treated as toxic. Documents that share an ID
    are not deduplicated. If either class has no examples, all texts get the same score: the toxic rate, or 0.
    """
    ship_package(docs.sparkSession)
    docs = repartition_if_small(docs.select("doc_id", "text"))
    labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    labels = broadcast_if_small(
        labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    )
    sample = broadcast(_stratified_sample(labels, max_examples, seed))
    dictionaries = train_dictionaries(
        docs.join(sample, "doc_id"), max_entries, min_lift
    )

    by_gain = (
        docs.join(labels, "doc_id")
        .select(dictionaries.gain("text").alias("gain"), "toxic")
        .groupBy("gain")
    )
    gain_counts = by_gain.agg(F.count("*"), count_if("toxic")).collect()
    return ToxicityModel(dictionaries, calibrate(sorted(gain_counts)))


def train_dictionaries(
    examples: DataFrame, max_entries: int, min_lift: float
) -> Dictionaries:
    """Build a dictionary per class from up to ``max_entries`` codes with a lift of at least ``min_lift``.

    Lift is a code's rate in one class relative to the other. A code is counted once per distinct context (previous
    and next word), so duplicate texts have no effect. Toxic codes must pass a likelihood-ratio test corrected for
    multiple comparisons. The non-toxic dictionary is filled to at least the same size to avoid a size bias.
    """
    contexts = (
        examples.select("text", "toxic")
        .mapInArrow(_extract_code_contexts, "code long, context long, toxic boolean")
        .distinct()
    )
    counts = contexts.groupBy("code").agg(
        count_if("toxic").alias("toxic"), count_if(~contexts.toxic).alias("ordinary")
    )
    counts = checkpoint(counts)
    totals = counts.agg(
        F.count("*").alias("codes"),
        *[F.sum(name).alias(name) for name in ("toxic", "ordinary")],
    )
    totals = totals.first()
    if not (totals.toxic and totals.ordinary):
        return Dictionaries(b"", b"")

    rates = {name: col(name) / totals[name] for name in ("toxic", "ordinary")}
    pooled_rate = (col("toxic") + col("ordinary")) / (totals.toxic + totals.ordinary)
    log_likelihood_ratio = sum(
        coalesce(col(name) * log(rate / pooled_rate), lit(0.0))
        for name, rate in rates.items()
    )

    def select_codes(target: str, other: str, min_entries: int) -> np.ndarray:
        candidates = counts.filter(rates[target] >= min_lift * rates[other]).select(
            "code", log_likelihood_ratio.alias("evidence")
        )
        ranked = candidates.orderBy(desc("evidence"), "code").head(max_entries)
        num_significant = sum(row.evidence >= math.log(totals.codes) for row in ranked)
        return np.array(
            [row.code for row in ranked[: max(num_significant, min_entries)]], "<i8"
        )

    toxic_codes = select_codes("toxic", "ordinary", 0)
    return Dictionaries(
        toxic_codes.tobytes(),
        select_codes("ordinary", "toxic", len(toxic_codes)).tobytes(),
    )


def calibrate(gain_counts: list[tuple[int, int, int]]) -> tuple[float, ...]:
    """Fit an isotonic regression of toxic rate on gain from sorted (gain, example count, toxic count) tuples.

    Each gain is smoothed with one pseudo-observation at the overall toxic rate. Unobserved gains are interpolated.
    """
    if not gain_counts:
        return (0.0,)
    gains, example_counts, toxic_counts = np.array(gain_counts).T
    pools: list[tuple[int, float, float]] = []
    for count, positives in zip(
        example_counts + 1, toxic_counts + toxic_counts.sum() / example_counts.sum()
    ):
        width = 1
        while pools and pools[-1][2] / pools[-1][1] >= positives / count:
            prev_width, prev_count, prev_positives = pools.pop()
            width, count, positives = (
                width + prev_width,
                count + prev_count,
                positives + prev_positives,
            )
        pools.append((width, count, positives))
    rates = [
        positives / count for width, count, positives in pools for _ in range(width)
    ]
    return tuple(np.interp(np.arange(gains[-1] + 1), gains, rates).tolist())


def _stratified_sample(labels: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` rows per class by lowest random key, pre-filtering so only about twice that are sorted."""
    counts = dict(labels.groupBy("toxic").count().collect())
    random_key = seeded_uniform("dictionaries", seed, "doc_id")
    candidates = [
        labels.filter(
            (labels.toxic == toxic) & (random_key < 2 * size / counts.get(toxic, 1))
        )
        for toxic in (False, True)
    ]
    return stack(
        class_df.orderBy(random_key, "doc_id").limit(size) for class_df in candidates
    )


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a (stem code, word code) row for each lowercased word, and the per-text offsets."""
    words = WordSpans.split(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " "),
        _SEPARATORS,
    )
    return (
        np.column_stack(
            [splitmix64_finalize(words.fingerprints(STEM_BYTES)), words.fingerprints()]
        ),
        words.offsets,
    )


def _extract_code_contexts(batches):
    for chunk in iter_chunks(batches, "text"):
        codes, offsets = _encode_words(chunk["text"])
        text_indices = lengths_to_parent_indices(np.diff(offsets))
        word_codes = codes[:, 1]
        positions = np.arange(len(word_codes))
        prev_codes = np.where(
            positions > offsets[text_indices], np.roll(word_codes, 1), 0
        )
        next_codes = np.where(
            positions + 1 < offsets[text_indices + 1], np.roll(word_codes, -1), 0
        )
        yield pa.record_batch(
            {
                "code": codes.ravel().view(np.int64),
                "context": np.repeat(
                    splitmix64_finalize(prev_codes) + next_codes, 2
                ).view(np.int64),
                "toxic": chunk["toxic"].take(np.repeat(text_indices, 2)),
            }
        )


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        min_match=5,
        window_log=20,
        hash_log=18,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content + _FILLER, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
