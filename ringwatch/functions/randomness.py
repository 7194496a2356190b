"""Deterministic pseudorandom values derived from a seed and a row's keys.

Unlike ``rand()``, they do not depend on partitioning, row order or task retries.
"""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
_MANTISSA_BITS = 52


def lot(seed: int, *keys: Column | str) -> Column:
    """Return a seeded 64-bit hash of the keys. Sorting by it gives a reproducible random order."""
    return F.xxhash64(F.lit(seed), *keys)


def uniform(seed: int, *keys: Column | str) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    bits = F.shiftrightunsigned(lot(seed, *keys), 64 - _MANTISSA_BITS)
    return (bits + 0.5) / float(2**_MANTISSA_BITS)


def standard_normal(seed: int, *keys: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2.0 * F.log(uniform(seed, F.lit("radius"), *keys)))
    return radius * F.cos(2.0 * math.pi * uniform(seed, F.lit("angle"), *keys))


def hash_keys(keys: np.ndarray) -> np.ndarray:
    """Hash 64-bit keys to unsigned integers without collisions, for use on executors."""
    # Constants from the SplitMix64 generator.
    hashes = keys.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(31))
