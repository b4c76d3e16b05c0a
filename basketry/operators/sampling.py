"""Reproducible row sampling.

Spark's ``sample``/``sampleBy`` draw from a per-task random generator, so
the rows they keep change when the input is split into tasks differently
(another cluster size, another file split setting). Here each row's fate is
a hash of the seed and of columns identifying the row, which keeps the same
rows for the same input on any layout, with no shuffle and no state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNIT_BITS = 53


def uniform_hash(seed: int, columns: Sequence[str]) -> Column:
    """A value in [0, 1) that is a deterministic hash of ``seed`` and the columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    scale = float(1 << _UNIT_BITS)
    return F.pmod(h, F.lit(1 << _UNIT_BITS)).cast("double") / F.lit(scale)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int,
                     identity: Sequence[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.filter(uniform_hash(seed, identity) < F.lit(fraction))
