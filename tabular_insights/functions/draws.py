"""Repeatable pseudo-random draws keyed by a salt and a row key.

Splits, folds, batches and bootstrap choices derive from a hash of the
salt and the key, never from ``rand()`` or row order, so a retried task
or a re-run over a differently partitioned table draws the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296.0


def uniform(salt: str, key: Column | str) -> Column:
    """A value in [0, 1): the first 8 hex digits of md5(salt + ':' + key) over 2^32."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(TWO_32)


def train_flag(key: Column | str, train_size: float = 0.5, seed: int = 0) -> Column:
    """True for training rows: the id's draw under the seed falls below train_size."""
    if not 0.0 < train_size <= 1.0:
        raise ValueError("train_size must lie in (0, 1]")
    if train_size >= 1.0:
        return F.lit(True)
    return uniform(f"split{seed}", key) < F.lit(float(train_size))


def fold_of(key: Column | str, n_splits: int, seed: int = 0) -> Column:
    """Fold number 0..n_splits-1 fixed per id."""
    if n_splits < 2:
        raise ValueError("n_splits must be at least 2")
    return F.floor(uniform(f"fold{seed}", key) * F.lit(n_splits)).cast("int")
