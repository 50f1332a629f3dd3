"""Deterministic sampling based on the hash of a seed and a row key.

Unlike ``rand`` and ``randomSplit``, the results do not depend on partitioning or row order, so they
are reproducible across clusters and task retries.
"""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    expr,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

TRAIN, TEST = "train", "test"

# P(X <= k) for X ~ Poisson(1). The remaining tail is below the precision of a uniform draw.
POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(17)))


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1), independent for each seed and key."""
    return shiftrightunsigned(xxhash64(lit(seed).cast("bigint"), *keys), 11) / 2.0**53


def random_group(num_groups: int, seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed group index from 0 to ``num_groups - 1``."""
    return (uniform(seed, *keys) * num_groups).cast("int")


def random_split_side(train_fraction: float, seed: int, *keys: Column | str) -> Column:
    """Return ``train`` with probability ``train_fraction``, otherwise ``test``."""
    return when(uniform(seed, *keys) < train_fraction, TRAIN).otherwise(TEST)


def deterministic_split_side(
    review_id: Column | str, train_fraction: float, seed: int
) -> Column:
    """Assign a split from the MD5 of ``<seed>:<review_id>``, so any tool can reproduce it."""
    digest = md5(concat(lit(f"{seed}:"), coalesce(review_id, lit(""))))
    hash_bucket = conv(substring(digest, 1, 8), 16, 10).cast("bigint") % 1000
    return when(hash_bucket < round(train_fraction * 1000), TRAIN).otherwise(TEST)


def times_drawn(uniform_col: str) -> Column:
    """Return a row's Poisson(1) bootstrap count from the uniform draw in ``uniform_col``."""
    when_clauses = " ".join(
        f"WHEN `{uniform_col}` < {p!r}D THEN {k}" for k, p in enumerate(POISSON_CDF)
    )
    return expr(f"CASE {when_clauses} ELSE {len(POISSON_CDF)} END")
