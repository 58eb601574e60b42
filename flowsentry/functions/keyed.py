"""Keyed pseudo-random draws: repeatable on any cluster layout.

Spark's seeded ``sample`` and ``randomSplit`` depend on the partitioning, so
they change with cluster size. Here a row's draw is a pure function of its
key: ``u = first 8 hex digits of md5(purpose:seed:key) / 2^32``. The purpose
keeps draws for sampling and splitting independent of each other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_uniform(key: Column | str, purpose: str, seed: int = 0) -> Column:
    """Uniform draw in [0, 1) determined by (purpose, seed, key)."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{purpose}:{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def keyed_sample_condition(key: Column | str, fraction: float, seed: int = 0) -> Column:
    """Bernoulli keep-condition; a larger fraction keeps a superset."""
    return keyed_uniform(key, "sample", seed) < F.lit(float(fraction))


def keyed_part(key: Column | str, train_fraction: float = 0.7, seed: int = 0) -> Column:
    """'train' or 'test' for a disjoint, covering split."""
    return F.when(keyed_uniform(key, "split", seed) < F.lit(float(train_fraction)), F.lit("train")).otherwise(F.lit("test"))
