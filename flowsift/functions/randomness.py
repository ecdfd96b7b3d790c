"""Deterministic pseudorandom values generated by hashing a row's key.

Unlike ``rand()``, the values are stable across row order, partitioning and task retries. ``purpose`` salts the
hash to keep different uses independent, so that sampling and the test split do not select the same rows.
"""

from flowsift.functions.sql import text

_DOUBLE_BITS = 53


def random_long(seed: int, purpose: str, *keys: str) -> str:
    """Return a uniform 64-bit integer. Distinct values of a single bigint key never collide."""
    return f"xxhash64({int(seed)}L, {text(purpose)}, {', '.join(keys)})"


def random_below(bound: str, seed: int, purpose: str, *keys: str) -> str:
    """Return a uniform integer in ``[0, bound)``."""
    return f"pmod({random_long(seed, purpose, *keys)}, {bound})"


def random_fraction(seed: int, purpose: str, *keys: str) -> str:
    """Return a uniform double in ``[0, 1)``."""
    bits = (
        f"shiftrightunsigned({random_long(seed, purpose, *keys)}, {64 - _DOUBLE_BITS})"
    )
    return f"({bits} / {2**_DOUBLE_BITS}D)"
