"""Seeded pseudo-random draws that depend only on a row's key, never on partitioning.

``rand(seed)`` changes with the partition layout; these draws hash the seed
together with the row's key columns instead, so any executor recomputing a
row gets the same value.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform(seed: int, stream: int, *keys: Column) -> Column:
    """A uniform draw in the open interval (0, 1) for the row identified by ``keys``.

    ``stream`` separates independent draws for the same row.
    """
    h = F.xxhash64(F.lit(seed), F.lit(stream), *keys)
    top53 = F.shiftrightunsigned(h, 11).cast("double")
    return (top53 + F.lit(0.5)) / F.lit(_TWO_53)


def normal(seed: int, *keys: Column, mean: float = 0.0, std: float = 1.0) -> Column:
    """A normal draw by the Box-Muller transform of two keyed uniforms."""
    u1 = uniform(seed, 1, *keys)
    u2 = uniform(seed, 2, *keys)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.lit(mean) + F.lit(std) * z
