"""Deterministic pseudo-random values derived from row key hashes, stable across retries and repartitioning."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def seeded_uniform(namespace: str, seed: int, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1) for each key. Different namespaces are independent under the same seed."""
    return shiftrightunsigned(xxhash64(lit(f"{namespace}/{seed}"), *keys), 11) / float(
        2**53
    )


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a deterministic bucket id from 0 to ``num_buckets - 1``."""
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("int")


def derive_uniform(base_draws: np.ndarray, draw_index: int) -> np.ndarray:
    """Derive a new uniform value in [0, 1) from each row's base draw and ``draw_index``, using SplitMix64."""
    state = base_draws.view(np.uint64) + np.uint64(
        (draw_index + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    return (splitmix64_finalize(state) >> np.uint64(11)) / 2.0**53


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
