"""Pack documents into training sequences that each contain the sources in their target proportions.

Each source is a token queue scheduled by deficit round-robin: in every round a queue is credited with its share of a
sequence, emits as many whole packets as its credit covers, and carries the remainder over as its deficit. The emitted
tokens form a single stream, which is split into sequences. A queue's deficit depends only on the round number, so each
partition can compute its part of the schedule without waiting for the preceding partition.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from tabulark.llm.arrays import (
    to_binary_array,
    run_start_mask,
    iter_chunks,
    flatten_binary,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from tabulark.llm.frames import with_cumulative_offset
from tabulark.llm.mixing import Source, compute_source_sizes
from tabulark.llm.tokens import tokenize
from tabulark.operators.joins import broadcast_if_small
from tabulark.workspace import checkpoint

SEQUENCE_LENGTH = 4096

_PIECES_SCHEMA = (
    "doc_id long, source string, queued_at long, doc_tokens long, "
    "start long, length long, ids binary, sequence_id long, offset long"
)


@dataclass(frozen=True)
class DeficitRoundRobin:
    """Schedule where queue ``q`` has ``totals[q]`` tokens and gets ``quanta[q]`` packets of size ``packet`` per round."""

    totals: np.ndarray
    quanta: np.ndarray
    packet: int

    def sent(self, queue: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Count tokens emitted in ``rounds`` rounds: whole packets, capped at the total. The fraction is the deficit."""
        return np.minimum(
            np.floor(rounds * self.quanta[queue]) * self.packet, self.totals[queue]
        ).astype(np.int64)

    def round_of(self, queues: np.ndarray, token_offsets: np.ndarray) -> np.ndarray:
        """Return the round in which each token is dequeued."""
        rounds = (
            np.ceil((token_offsets // self.packet + 1) / self.quanta[queues]).astype(
                np.int64
            )
            - 1
        )
        return (
            rounds
            + (self.sent(queues, rounds + 1) <= token_offsets)
            - (self.sent(queues, rounds) > token_offsets)
        )

    def position(
        self, queues: np.ndarray, rounds: np.ndarray, token_offsets: np.ndarray
    ) -> np.ndarray:
        """Return each token's stream position: its queue offset plus the tokens already emitted by other queues."""
        positions = token_offsets.copy()
        for other_queue in range(len(self.totals)):
            positions += self.sent(other_queue, rounds + (other_queue < queues)) * (
                other_queue != queues
            )
        return positions

    def pieces(
        self,
        queues: np.ndarray,
        doc_offsets: np.ndarray,
        sizes: np.ndarray,
        window: int,
    ) -> tuple[np.ndarray, ...]:
        """Split documents, each ``sizes`` tokens at ``doc_offsets`` in its queue, at round and window boundaries.

        Returns each piece's document index, stream position and length, in document token order.
        """
        doc_indices, token_offsets, lengths = _split_at_boundaries(
            doc_offsets, sizes, self.packet
        )
        rounds = self.round_of(queues[doc_indices], token_offsets)
        round_starts = np.flatnonzero(run_start_mask(doc_indices, rounds))
        doc_indices = doc_indices[round_starts]
        token_offsets = token_offsets[round_starts]
        lengths = np.add.reduceat(lengths, round_starts)
        positions = self.position(
            queues[doc_indices], rounds[round_starts], token_offsets
        )
        # Merge consecutive rounds into one piece when no other queue emits tokens between them.
        run_starts = np.flatnonzero(
            run_start_mask(doc_indices, positions - token_offsets)
        )
        run_indices, positions, lengths = _split_at_boundaries(
            positions[run_starts], np.add.reduceat(lengths, run_starts), window
        )
        return doc_indices[run_starts][run_indices], positions, lengths


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    weights: Mapping[Source, float] | None = None,
    length: int = SEQUENCE_LENGTH,
    packet: int = 16,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the tokens into pieces that fill sequences of ``length``.

    Each output row is a piece with ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``. They are
    stored as little-endian 32-bit ``ids`` and placed at ``offset`` in ``sequence_id``. Every token belongs to exactly
    one piece, and all sequences except the last are full.

    ``weights`` sets the source proportions, which every sequence meets to within a few ``packet``s. Once a source is
    exhausted, the others fill its share. The default is each source's share of all tokens, so none is exhausted early.

    Every input row is treated as a document, even with a null or duplicate id; ``queued_at``, the offset in the
    ``source`` queue, distinguishes such rows. Queues are ordered by id. A null source is treated as its own source, and
    a null or empty text yields only ``end_id``.
    """
    docs = docs.select(col("doc_id").cast("long"), "source", "text")
    tokens_df, id_dtype = tokenize(docs, tokenizer_path, end_id)
    tokens_df = checkpoint(
        tokens_df.withColumns(
            {"content": xxhash64("ids"), "row": monotonically_increasing_id()}
        )
    )
    totals = compute_source_sizes(tokens_df)
    shares = np.array(
        [(totals if weights is None else weights).get(source, 0) for source in totals],
        float,
    )
    if not (shares > 0).all():
        raise ValueError("Every source needs a positive weight")
    schedule = DeficitRoundRobin(
        np.array([*totals.values()]), shares / shares.sum() * length / packet, packet
    )
    sources = pa.array(totals, pa.string())

    def split_into_pieces(batches):
        for chunk in iter_chunks(batches, "ids"):
            queues = pc.index_in(chunk["source"], sources).to_numpy()
            sizes = chunk["size"].to_numpy()
            row_indices, positions, lengths = schedule.pieces(
                queues, chunk["offset"].to_numpy(), sizes, length
            )
            ids = flatten_binary(chunk["ids"])[0].view(id_dtype).astype("<u4")
            piece_offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "source": chunk["source"].take(row_indices),
                    "queued_at": chunk["offset"].take(row_indices),
                    "doc_tokens": sizes[row_indices],
                    "start": piece_offsets[:-1]
                    - lengths_to_offsets(sizes)[row_indices],
                    "length": lengths,
                    "ids": to_binary_array(ids, piece_offsets),
                    "sequence_id": positions // length,
                    "offset": positions % length,
                }
            )

    offsets_df = with_cumulative_offset(
        tokens_df.drop("ids"), ["source"], ["doc_id", "content", "row"], "size"
    )
    return tokens_df.join(
        broadcast_if_small(offsets_df.select("row", "offset")), "row"
    ).mapInArrow(split_into_pieces, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with padded ``ids``, ``n_tokens`` and ``piece_offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    ids = aggregate(sorted_pieces["ids"], lit(b""), lambda acc, x: concat(acc, x))
    return pieces.groupBy("sequence_id").agg(
        rpad(ids, 4 * length, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        F.sum("length").alias("n_tokens"),
        sorted_pieces["offset"].alias("piece_offsets"),
    )


def _split_at_boundaries(
    starts: np.ndarray, lengths: np.ndarray, block_size: int
) -> tuple[np.ndarray, ...]:
    """Split ranges at every multiple of ``block_size`` and return each part's range index, start and length."""
    ends = starts + lengths
    part_counts = (ends - 1) // block_size - starts // block_size + 1
    range_indices = lengths_to_parent_indices(part_counts)
    block_starts = concat_ranges(starts // block_size, part_counts) * block_size
    part_starts = np.maximum(block_starts, starts[range_indices])
    return (
        range_indices,
        part_starts,
        np.minimum(block_starts + block_size, ends[range_indices]) - part_starts,
    )
