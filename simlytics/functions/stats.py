"""Statistical column expressions: repeatable random draws and normal density.

Draws come from a hash of (key columns, seed) rather than ``randn``, whose
values depend on how rows are partitioned; a hashed draw is the same on every
run, partitioning and executor count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO53 = float(2 ** 53)


def hashed_uniform(*keys: Column) -> Column:
    """A uniform draw in (0, 1) determined by the key columns."""
    h = F.pmod(F.xxhash64(*keys), F.lit(2 ** 53).cast("bigint"))
    return (h.cast("double") + F.lit(0.5)) / F.lit(_TWO53)


def hashed_normal(*keys: Column) -> Column:
    """A standard normal draw determined by the key columns (Box-Muller)."""
    u1 = hashed_uniform(*keys, F.lit("u1"))
    u2 = hashed_uniform(*keys, F.lit("u2"))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def normal_density(x: Column, mean: Column, sd: Column) -> Column:
    """Normal density at x; 1 when the deviation is 0 (a constant predictor)."""
    z = (x - mean) / sd
    pdf = F.exp(F.lit(-0.5) * z * z) / (sd * F.lit(math.sqrt(2 * math.pi)))
    return F.when(sd == 0, F.lit(1.0)).otherwise(pdf)
