"""Deterministic pseudorandom numbers derived from a seed and a row's key.

Unlike ``rand``, they stay the same when rows are reordered, repartitioned or recomputed after a failure.
"""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from incident_atlas.functions.sql import literal

# Random seed used when the caller does not provide one.
DEFAULT_SEED = 1000
# P(X <= 0), P(X <= 1), ... of a Poisson variable with mean 1.
_POISSON_CDF = tuple(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(9))
)


def random_sort_key(seed: int, *keys: str) -> Column:
    """Return a pseudorandom 64-bit key for sorting rows into random order."""
    return F.expr(_seeded_hash_sql(seed, keys))


def uniform_sql(seed: int, *keys: str) -> str:
    """Return SQL for a uniform random number strictly between 0 and 1."""
    return f"(shiftrightunsigned({_seeded_hash_sql(seed, keys)}, 12) + 0.5D) / {literal(2.0**52)}"


def poisson_count(uniform: str) -> Column:
    """Convert a uniform value to a Poisson(1) count: the number of times a row appears in a bootstrap resample."""
    when_clauses = " ".join(
        f"WHEN {uniform} <= {literal(cdf)} THEN {n}"
        for n, cdf in enumerate(_POISSON_CDF)
    )
    return F.expr(f"CASE {when_clauses} ELSE {len(_POISSON_CDF)} END")


def _seeded_hash_sql(seed: int, keys: tuple[str, ...]) -> str:
    return f"xxhash64({literal(seed)}, {', '.join(keys)})"
