"""Block-level sampling that mixes sources according to target weights.

Each source's documents are concatenated and split into fixed-size blocks. For every output shard, a multinomial draw
determines how many slots each source fills. A per-epoch pseudorandom permutation maps a source's slots to its blocks,
and a join on the block index retrieves the block contents.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from tabulark.functions.randomness import DEFAULT_SEED, splitmix64_finalize
from tabulark.llm.arrays import lengths_to_parent_indices, concat_ranges
from tabulark.llm.frames import (
    bind_once,
    deduplicate_by_id,
    repartition_if_small,
    with_cumulative_offset,
)
from tabulark.operators.joins import broadcast_if_small, join_null_safe
from tabulark.session import ship_package
from tabulark.sources.tables import create_literal_table
from tabulark.workspace import checkpoint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHARDS_PER_TASK = 64

_WORD_WITH_SPACE_PATTERN = WORD_PATTERN + r"[\x20\x09-\x0D]*"
_SLOTS_SCHEMA = (
    "shard long, slot long, number long, epoch long, block long, filled long"
)
_FEISTEL_ROUNDS = 4

Source = str | None


def count_words(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``source`` and word count (``size``), checkpointed to avoid recomputation.

    A null text has zero words, and a null source is treated as a source of its own. Rows with a null id are dropped,
    and duplicate ids are resolved by keeping the row with the greatest text.
    """
    docs = repartition_if_small(
        deduplicate_by_id(docs.select("doc_id", "source", "text"))
    )
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    return checkpoint(docs.select("doc_id", "source", word_count.alias("size")))


def compute_source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    """Return the total ``size`` per source, sorted by source in code point order with null last."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size")).collect()
    return dict(sorted(map(tuple, totals), key=lambda row: (row[0] is None, row[0])))


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: float,
) -> dict[Source, float]:
    """Allocate ``budget`` by weight, capping each source at ``max_epochs`` times its size and redistributing excess."""
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = sorted(
        (source for source in sizes if weights.get(source)),
        key=lambda s: sizes[s] / weights[s],
    )
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in weighted_sources:
        targets[source] = float(
            min(max_epochs * sizes[source], budget * weights[source] / remaining_weight)
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def mix(
    doc_sizes: DataFrame,
    targets: Mapping[Source, float],
    block_size: int = 1024,
    shard_slots: int = 4096,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample document pieces to meet ``targets``, given ``count_words`` output or any sizes with the same schema.

    A piece is ``length`` tokens of ``doc_id`` beginning at ``start``, sampled in the given ``epoch`` of its ``source``
    and placed at ``offset`` in ``slot`` of ``shard``. Each source contributes its target, rounded to a whole token,
    and is sampled without replacement within each epoch. Only the last block of an epoch can be partial.

    Empty documents and sources without a target produce no pieces. The result depends on ``seed``, not on partitioning.
    """
    spark = doc_sizes.sparkSession
    ship_package(spark)
    sizes = {
        source: size for source, size in compute_source_sizes(doc_sizes).items() if size
    }
    target_tokens = [round(targets.get(source, 0)) for source in sizes]
    plan = SlotPlan(
        np.array([*sizes.values()], np.int64),
        np.array(target_tokens, np.int64),
        block_size,
        shard_slots,
        seed,
    )
    start_shards = spark.range(
        0, plan.shards, SHARDS_PER_TASK, max(1, -(-plan.shards // SHARDS_PER_TASK))
    )
    slots = start_shards.mapInArrow(plan.slot_batches, _SLOTS_SCHEMA)

    source_lookup = create_literal_table(
        spark, enumerate(sizes), "number long, source string"
    )
    doc_offsets = with_cumulative_offset(
        doc_sizes.select("doc_id", "source", "size").filter("size > 0"),
        ["source"],
        ["doc_id"],
        "size",
    )
    pieces = join_null_safe(
        doc_offsets, broadcast_if_small(source_lookup), ["source"]
    ).withColumn(
        "block",
        explode(
            expr(
                f"sequence(offset div {block_size}, (offset + size - 1) div {block_size})"
            )
        ),
    )
    block_start = col("block") * block_size
    start = greatest("offset", block_start)
    end = least(col("offset") + col("size"), block_start + col("filled"))
    # Force a sort-merge join: Spark would estimate the size of the slots from their few input rows and broadcast them.
    sampled_pieces = pieces.join(slots.hint("merge"), ["number", "block"]).filter(
        end > start
    )
    return sampled_pieces.select(
        "shard",
        "slot",
        (start - block_start).alias("offset"),
        "source",
        "epoch",
        "doc_id",
        (start - col("offset")).alias("start"),
        (end - start).alias("length"),
    )


def build_mixed_documents(
    docs: DataFrame, doc_sizes: DataFrame, pieces: DataFrame
) -> DataFrame:
    """Return the mix as rows of ``docs``, one per sampled document and epoch, containing only the sampled words."""
    sampled_df = pieces.groupBy("doc_id", "epoch").agg(
        F.sum("length").alias("taken"),
        sort_array(collect_list(struct("start", "length"))).alias("parts"),
    )
    parts = when(col("taken") < col("size"), col("parts")).alias("parts")
    sampled_df = broadcast_if_small(
        sampled_df.join(doc_sizes, "doc_id").select("doc_id", parts)
    )

    def extract_sampled_words(words: Column) -> Column:
        return flatten(
            transform("parts", lambda part: F.slice(words, part.start + 1, part.length))
        )

    words = regexp_extract_all("row.text", lit(_WORD_WITH_SPACE_PATTERN), 0)
    text = when(col("parts").isNull(), col("row.text")).otherwise(
        array_join(bind_once(words, extract_sampled_words), "")
    )
    joined_df = (
        deduplicate_by_id(docs)
        .select("doc_id", struct("*").alias("row"))
        .join(sampled_df, "doc_id")
    )
    return joined_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def permute(indices: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(count)``, without materialising the permutation.

    Uses a Feistel network over the next power of four, with cycle walking for results that fall outside the range.
    """
    half_bits = ((np.frexp(counts - 1)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = splitmix64_finalize(key + np.uint64(1))
            left, right = right, left ^ (splitmix64_finalize(key ^ right) & mask)
        values[pending] = (left << bits) | right
        pending = pending[values[pending] >= counts[pending]]
    return values.astype(np.int64)


@dataclass(frozen=True)
class SlotPlan:
    """Assignment of blocks to slots, given each source's available (``sizes``) and target (``wanted``) token counts."""

    sizes: np.ndarray
    wanted: np.ndarray
    block_size: int
    shard_slots: int
    seed: int

    @property
    def blocks(self) -> np.ndarray:
        return -(-self.sizes // self.block_size)

    @property
    def quotas(self) -> np.ndarray:
        """The number of slots allocated to each source."""
        epochs, remainder = np.divmod(self.wanted, self.sizes)
        return epochs * self.blocks - (-remainder // self.block_size)

    @property
    def shards(self) -> int:
        return -(-int(self.quotas.sum()) // self.shard_slots)

    def slot_batches(self, batches):
        """Yield one batch of slot assignments per shard.

        Each shard range gets a proportional share of every quota, so tasks sample independently and still meet the
        targets.
        """
        for start_shard in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            end_shard = min(start_shard + SHARDS_PER_TASK, self.shards)
            quota_offsets = self.quotas * start_shard // self.shards
            quota_ends = self.quotas * end_shard // self.shards
            for shard in range(start_shard, end_shard):
                rng = np.random.default_rng([self.seed, shard])
                counts = _sample_capped_multinomial(
                    rng,
                    quota_ends - quota_offsets,
                    (quota_ends - quota_offsets).sum() // (end_shard - shard),
                )
                yield self._slots(
                    shard,
                    rng.permutation(counts.sum()),
                    lengths_to_parent_indices(counts),
                    concat_ranges(quota_offsets, counts),
                )
                quota_offsets = quota_offsets + counts

    def _slots(
        self,
        shard: int,
        slots: np.ndarray,
        sources: np.ndarray,
        sample_indices: np.ndarray,
    ) -> pa.RecordBatch:
        sizes = self.sizes[sources]
        epochs, positions = np.divmod(sample_indices, self.blocks[sources])
        keys = splitmix64_finalize(
            splitmix64_finalize((sources + (self.seed << 32)).astype(np.uint64))
            + epochs.astype(np.uint64)
        )
        blocks = positions.copy()
        is_full = positions < sizes // self.block_size
        blocks[is_full] = permute(
            positions[is_full], sizes[is_full] // self.block_size, keys[is_full]
        )
        remaining_tokens = (
            np.minimum(sizes, self.wanted[sources] - epochs * sizes)
            - positions * self.block_size
        )
        return pa.record_batch(
            {
                "shard": np.full(len(slots), shard),
                "slot": slots,
                "number": sources,
                "epoch": epochs,
                "block": blocks,
                "filled": np.minimum(remaining_tokens, self.block_size),
            }
        )


def _sample_capped_multinomial(
    rng: np.random.Generator, remaining_quotas: np.ndarray, num_slots: int
) -> np.ndarray:
    """Sample multinomial counts in proportion to the remaining quotas, resampling any draws that exceed a quota."""
    counts = np.zeros_like(remaining_quotas)
    while num_unfilled := num_slots - counts.sum():
        capacity = remaining_quotas - counts
        counts += np.minimum(
            rng.multinomial(num_unfilled, capacity / capacity.sum()), capacity
        )
    return counts
