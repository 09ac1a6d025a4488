"""Multi-string Burrows-Wheeler transform (BWT) construction and merging by interleave refinement.

The merge follows Holt and McMillan (2014), with the block optimization of Egidi and Manzini (2017). After ``h`` passes,
the rows of all shards are interleaved by their first ``h`` symbols, and rows that share this prefix form a block.
Single-shard blocks are already sorted and are skipped in later passes. Suffixes are never compared directly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tabulark.llm.arrays import (
    run_start_mask,
    duplicate_run_mask,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)


@dataclass(frozen=True)
class BwtShard:
    """The BWT of one shard, with one row per suffix in sorted order.

    Attributes:
        suffixes: Suffix array, holding the start position of each row's suffix.
        heads: First symbol of each suffix (the F column).
        longer: LF mapping, holding the row of the suffix that starts one symbol earlier, or -1 for a whole string.
            ``heads[longer]`` is the BWT itself.
        repeated: Whether the row shares a prefix of ``depth`` symbols with another row in the shard.
        skipped: Offset of the suffix within its string.
    """

    suffixes: np.ndarray
    heads: np.ndarray
    longer: np.ndarray
    repeated: np.ndarray
    skipped: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray, lengths: np.ndarray, depth: int) -> BwtShard:
        """Sort the suffixes of concatenated strings by prefix doubling. Each string ends with its own sentinel."""
        size = len(symbols)
        positions = concat_ranges(0, lengths)
        suffix_lengths = np.repeat(lengths, lengths) - positions
        suffixes = np.argsort(symbols)
        heads = symbols[suffixes]
        ranks = np.empty(size, np.int64)
        repeated = np.zeros(size, bool)
        rows = np.arange(size)
        is_run_start = run_start_mask(heads)
        prefix_len = 1
        while len(rows):
            ranks[suffixes[rows]] = np.maximum.accumulate(rows * is_run_start)
            rows = rows[duplicate_run_mask(is_run_start)]
            repeated[rows] |= prefix_len == depth
            step = (
                min(prefix_len, depth - prefix_len)
                if prefix_len < depth
                else prefix_len
            )
            tied = suffixes[rows]
            next_ranks = np.where(
                suffix_lengths[tied] > step,
                size + ranks.take(tied + step, mode="clip"),
                tied,
            )
            keys = ranks[tied] * (2 * size) + next_ranks
            order = np.argsort(keys)
            suffixes[rows], is_run_start, prefix_len = (
                tied[order],
                run_start_mask(keys[order]),
                prefix_len + step,
            )
        return cls(
            suffixes,
            heads,
            np.where(positions, np.roll(ranks, 1), -1)[suffixes],
            repeated,
            positions[suffixes],
        )


def merge(
    shards: Sequence[BwtShard], depth: int, full_only: bool = False
) -> list[np.ndarray]:
    """Return, per shard, each row's longest common prefix (LCP) length with any other shard, capped at ``depth``.

    With ``full_only``, lengths below ``depth`` may be underestimated. Each pass extends a match backwards by one
    symbol, so in that mode the first pass only needs rows preceded by at least ``depth - 1`` symbols.
    """
    sizes = [len(shard.heads) for shard in shards]
    offsets = lengths_to_offsets(sizes)
    shard_ids = lengths_to_parent_indices(sizes).astype(np.min_scalar_type(len(shards)))
    heads = np.concatenate([shard.heads for shard in shards])
    lf_map = np.concatenate(
        [
            shard.longer + offset * (shard.longer >= 0)
            for shard, offset in zip(shards, offsets)
        ]
    )

    # Each shard's F column is already sorted. Merging them yields the initial interleave and a shared alphabet.
    interleave = np.argsort(heads, kind="stable")
    is_block_start = run_start_mask(heads[interleave])
    symbol_ranks = np.empty(len(heads), np.int64)
    symbol_ranks[interleave] = np.cumsum(is_block_start)
    bwt = symbol_ranks[lf_map]
    if full_only:
        interleave = interleave[
            np.concatenate([shard.skipped >= depth - 1 for shard in shards])[interleave]
        ]
        is_block_start = run_start_mask(symbol_ranks[interleave])

    lcp = np.zeros(len(heads), np.int32)
    for prefix_len in range(1, depth + 1):
        starts = np.flatnonzero(is_block_start)
        block_sizes = np.diff(starts, append=len(is_block_start))
        is_multi_shard = (
            shard_ids[interleave[starts]]
            != shard_ids[interleave[starts + block_sizes - 1]]
        )
        rows = interleave[np.repeat(is_multi_shard, block_sizes)]
        block_ids = lengths_to_parent_indices(block_sizes[is_multi_shard])
        lcp[rows] = prefix_len

        # Stable-sort each block's rows by their preceding symbol, then follow the LF mapping.
        # Block order does not matter, and leaving the blocks in place keeps the keys nearly sorted.
        has_predecessor = lf_map[rows] >= 0
        rows = rows[has_predecessor]
        block_ids = block_ids[has_predecessor]
        keys = block_ids << 32 | bwt[rows]
        order = np.argsort(keys, kind="stable")
        interleave = lf_map[rows[order]]
        is_block_start = run_start_mask(keys[order])
    return np.split(lcp, offsets[1:-1])
