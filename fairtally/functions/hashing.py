"""Seeded, portable pseudo-random draws.

``h32(seed, key)`` is the first 8 hex digits of ``md5("seed:key")`` read as an
unsigned 32-bit integer. It depends only on the values, never on partitioning
or row order, so a replayed micro-batch or a re-run task draws the same
numbers, and any SQL engine with ``md5`` can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _col(c) -> Column:
    return c if isinstance(c, Column) else F.lit(c)


def h32(seed, key) -> Column:
    """Unsigned 32-bit hash of ``seed:key`` as a bigint in [0, 2^32)."""
    text = F.concat(_col(seed).cast("string"), F.lit(":"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def uniform(seed, key) -> Column:
    """A draw in [0, 1) fixed by ``seed`` and ``key``."""
    return h32(seed, key) / F.lit(TWO_POW_32)


def h32_py(seed, key) -> int:
    """The same hash in plain Python, for tests and driver-side checks."""
    import hashlib

    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
