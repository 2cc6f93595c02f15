"""Seeded random values generated by hashing row keys, deterministic across task retries and row order."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

DEFAULT_SEED = 42

_RESOLUTION = 1 << 53


def random_key(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a pseudorandom 64-bit integer. Different salts produce independent values."""
    return xxhash64(lit(f"{seed}:{salt}"), *keys)


def random_below(bound: Column, seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed integer in [0, ``bound``)."""
    return pmod(random_key(seed, salt, *keys), bound)


def random_fraction(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return random_below(lit(_RESOLUTION), seed, salt, *keys) / _RESOLUTION
