"""Reproducible random sampling. Results depend only on the data and the seed, not on partitioning or row order."""

import random
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from incident_atlas.functions.draws import DEFAULT_SEED, random_sort_key, uniform_sql
from incident_atlas.functions.sql import quoted
from incident_atlas.operators.frames import checkpoint_dataframe
from incident_atlas.operators.joins import with_join_hint
from incident_atlas.operators.labels import get_cluster_members

HOLDOUT_FRACTION = 0.2
_HOLDOUT_BINS = 5000
_SAMPLED_ROW_BYTES = 56


def sample_rows(
    df: DataFrame, key: str, count: int, seed: int = DEFAULT_SEED
) -> list[Row]:
    """Sample up to ``count`` rows without replacement by their unique ``key`` and return them in sampling order.

    Each task keeps only its ``count`` smallest random keys, which avoids a full sort or shuffle.
    """
    return df.orderBy(random_sort_key(seed, quoted(key)), quoted(key)).take(count)


def sample_weighted_rows(
    df: DataFrame, keys: Sequence[str], count: int, seed: int = DEFAULT_SEED
) -> list[Row]:
    """Sample like ``sample_rows``, but treat each row as ``n`` identical items, so it may be returned more than once.

    Rows must be unique by ``keys``. Each item gets an exponentially distributed arrival time, and the earliest items
    are selected. For ``n`` items, the inter-arrival times have rates ``n``, ``n - 1``, and so on. Only the rows with
    the earliest first arrivals can be selected, so later arrivals are generated for those rows only.
    """
    arrivals_df = df.withColumn(
        "_arrival", F.expr(f"-ln({uniform_sql(seed, *keys)}) / n")
    )
    arrivals, rng = [], random.Random(seed)
    for row in arrivals_df.orderBy("_arrival", *keys).take(count):
        intervals = (
            rng.expovariate(row.n - n_arrived)
            for n_arrived in range(1, min(row.n, count))
        )
        arrivals += [
            (arrival_time, row)
            for arrival_time in accumulate(intervals, initial=row["_arrival"])
        ]
    return [row for _, row in sorted(arrivals, key=lambda arrival: arrival[0])[:count]]


def require_sample_size(rows: list[Row], count: int) -> list[Row]:
    """Return the sampled rows, or raise ``ValueError`` if there are fewer than ``count``."""
    if len(rows) < count:
        raise ValueError(
            f"cannot draw {count} starting points from {len(rows)} usable rows"
        )
    return rows


def sample_per_group(
    df: DataFrame, by: str, key: str, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``count`` rows per group, numbered from 1 in ``draw_no``.

    Spark also applies the rank filter map-side, so each task shuffles at most ``count`` rows per group.
    """
    window = Window.partitionBy(by).orderBy(
        random_sort_key(seed, quoted(key)), quoted(key)
    )
    return df.withColumn("draw_no", F.row_number().over(window)).filter(
        f"draw_no <= {count}"
    )


def sample_members(
    incidents: DataFrame, labels: DataFrame, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``count`` incidents per stored cluster, adding ``draw_no`` and the cluster size ``n_cluster``.

    Only ids are shuffled, once for both the sample and the sizes. The remaining columns are joined back afterwards.
    """
    ids = get_cluster_members(incidents.select("incident_id"), labels)
    sizes = ids.groupBy("cluster_id").count().toDF("cluster_id", "n_cluster")
    sample = checkpoint_dataframe(
        sample_per_group(ids, "cluster_id", "incident_id", count, seed).join(
            sizes, "cluster_id"
        )
    )
    return incidents.join(
        with_join_hint(sample, sample.count() * _SAMPLED_ROW_BYTES), "incident_id"
    )


def held_out(
    key: str, seed: int = DEFAULT_SEED, among: DataFrame | None = None
) -> Column:
    """Build a predicate on ``key`` alone that selects about 20% of rows as a holdout set for model validation.

    Keys are hashed into bins, and the lowest 20% of bins are held out. If the DataFrame to be split is passed as
    ``among``, a single histogram of its keys is used to choose the cutoff that selects closest to 20% of its rows.
    """
    key_bin = F.expr(f"int({uniform_sql(seed, quoted(key))} * {_HOLDOUT_BINS})")
    bin_counts = (
        Counter()
        if among is None
        else Counter(dict(among.groupBy(key_bin).count().collect()))
    )
    cumsum = list(
        accumulate(
            (bin_counts[bin_index] for bin_index in range(_HOLDOUT_BINS)), initial=0
        )
    )

    def compute_split_error(cutoff: int) -> tuple[float, float]:
        return abs(cumsum[cutoff] - HOLDOUT_FRACTION * cumsum[-1]), abs(
            cutoff - HOLDOUT_FRACTION * _HOLDOUT_BINS
        )

    return key_bin < min(range(_HOLDOUT_BINS + 1), key=compute_split_error)
