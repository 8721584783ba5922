"""Deterministic random values derived from a salt, a seed and a row key.

Unlike `rand()`, they do not depend on partitioning or row order, so a task that is retried after
an executor failure produces exactly the same values.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

# Increment and mixing steps (shift, multiplier) of the SplitMix64 generator.
SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
SPLITMIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def random_bits(salt: str, seed: int, *key: Column | str) -> Column:
    """Hash the key to 64 pseudorandom bits. Different salts give independent values."""
    return xxhash64(lit(f"{salt}/{seed}"), *key)


def uniform(salt: str, seed: int, *key: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(random_bits(salt, seed, *key), 11) * 2.0**-53


def uniform_int(
    count: Column | int, salt: str, seed: int, *key: Column | str
) -> Column:
    """Return a uniformly distributed integer in [0, count)."""
    return pmod(random_bits(salt, seed, *key), lit(count))


def generate_uniforms(row_seeds: np.ndarray, width: int, start: int = 0) -> np.ndarray:
    """Generate `width` uniforms per row from offset `start` of a stream seeded by its `random_bits`."""
    counters = np.arange(start + 1, start + width + 1, dtype=np.uint64)
    bits = row_seeds.astype(np.uint64)[:, None] + counters * np.uint64(
        SPLITMIX_INCREMENT
    )
    for shift, multiplier in SPLITMIX_STEPS:
        bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(multiplier)
    return (bits >> np.uint64(11)) * 2.0**-53


def normals(row_seeds: np.ndarray, width: int) -> np.ndarray:
    """Generate `width` independent standard normal values per row, seeded by its `random_bits`."""
    uniforms = generate_uniforms(row_seeds, 2 * width)
    return np.sqrt(-2 * np.log1p(-uniforms[:, 0::2])) * np.cos(
        2 * np.pi * uniforms[:, 1::2]
    )
