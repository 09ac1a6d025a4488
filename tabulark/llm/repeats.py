"""Find entries with duplicate fingerprints in a corpus that has hundreds of entries per document.

Most entries are unique, and the overhead of one Spark row per entry would far exceed the payload. Entries are therefore
shuffled as packed arrays: first bucketed by fingerprint and then, for duplicates only, by document.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tabulark.functions.randomness import splitmix64_finalize
from tabulark.llm.arrays import (
    to_binary_array,
    run_start_mask,
    iter_chunks,
    flatten_binary,
    duplicate_run_mask,
)
from tabulark.llm.frames import repartition_if_small, choose_partition_count
from tabulark.session import ship_package

BUCKET_BYTES = 12 << 20

_KEY_DTYPE = np.dtype(np.uint32)
_KNOWN_DUPLICATE_KEY = 0


def find_duplicate_entries(
    docs: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    entry_dtype: np.dtype,
    expected_entries: int,
    build_output: Callable[[np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Find the duplicates among roughly ``expected_entries`` entries and apply ``build_output`` to them.

    ``extract_entries`` returns the 64-bit fingerprints and the entries (records with a ``doc_id``) for a chunk of
    ``docs``. Each call to ``build_output`` receives all duplicate entries for a subset of the documents.

    There are no false negatives. Only 32 bits of each fingerprint are shuffled, so about 1 in 4,000 unique entries is a
    false positive. To avoid skew from frequent fingerprints, each chunk sends only two entries per fingerprint to that
    fingerprint's bucket; the rest are flagged as known duplicates and salted across buckets.
    """
    ship_package(docs.sparkSession)
    estimated_bytes = expected_entries * (entry_dtype.itemsize + _KEY_DTYPE.itemsize)
    num_buckets = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        estimated_bytes // BUCKET_BYTES,
    )

    def bucket_by_fingerprint(batches):
        for chunk in iter_chunks(batches, "text"):
            fingerprints, entries = extract_entries(chunk)
            keys = fingerprints.astype(_KEY_DTYPE)
            bucket_keys = (fingerprints >> np.uint64(32)).view(np.int64)
            order = np.argsort(fingerprints)
            sorted_fingerprints = fingerprints[order]
            excess_indices = order[2:][
                sorted_fingerprints[2:] == sorted_fingerprints[:-2]
            ]
            keys[excess_indices], bucket_keys[excess_indices] = (
                _KNOWN_DUPLICATE_KEY,
                bucket_keys[excess_indices] + excess_indices,
            )
            yield _serialize_buckets(
                bucket_keys, num_buckets, keys=keys, entries=entries
            )

    def bucket_duplicates_by_document(bucket):
        keys = flatten_binary(bucket["keys"])[0].view(_KEY_DTYPE)
        entries = deserialize_entries(bucket)
        order = np.argsort(keys)
        is_duplicate = keys == _KNOWN_DUPLICATE_KEY
        is_duplicate[order[duplicate_run_mask(run_start_mask(keys[order]))]] = True
        entries = entries[is_duplicate]
        return pa.table(
            _serialize_buckets(
                splitmix64_finalize(entries["doc_id"].astype(np.uint64)),
                num_buckets,
                entries=entries,
            )
        )

    def deserialize_entries(bucket):
        return flatten_binary(bucket["entries"])[0].view(entry_dtype)

    def group_by_bucket(df: DataFrame) -> GroupedData:
        return df.repartition(
            choose_partition_count(docs, num_buckets, groups_per_task=1), "bucket"
        ).groupBy("bucket")

    # An entry's bucket depends on its chunk, so sort to ensure that a retried task produces the same chunks.
    sorted_docs = repartition_if_small(docs).sortWithinPartitions("doc_id")
    fingerprint_buckets = group_by_bucket(
        sorted_docs.mapInArrow(
            bucket_by_fingerprint, "bucket long, keys binary, entries binary"
        )
    )
    document_buckets = group_by_bucket(
        fingerprint_buckets.applyInArrow(
            bucket_duplicates_by_document, "bucket long, entries binary"
        )
    )
    return document_buckets.applyInArrow(
        lambda bucket: build_output(deserialize_entries(bucket)), schema
    )


def _serialize_buckets(
    bucket_keys: np.ndarray, num_buckets: int, **arrays: np.ndarray
) -> pa.RecordBatch:
    """Return one row per non-empty bucket, with that bucket's slice of each array serialized as bytes."""
    bucket_keys = (bucket_keys % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_keys, kind="stable")
    bucket_starts = np.flatnonzero(run_start_mask(bucket_keys[order]))
    columns = {
        name: to_binary_array(values.take(order), np.append(bucket_starts, len(order)))
        for name, values in arrays.items()
    }
    return pa.record_batch(
        {"bucket": bucket_keys[order[bucket_starts]].astype(np.int64), **columns}
    )
