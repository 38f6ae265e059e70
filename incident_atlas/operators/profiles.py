"""Profile groups of incidents by time, category and community.

Every profile is built on ``value_counts``. Members are pre-aggregated before the shuffle and the counts are
partitioned by value, so even a cluster with a third of all incidents does not cause task skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incident_atlas.functions.clock import hour_of_day
from incident_atlas.functions.sql import exprs
from incident_atlas.operators.features import ATTRIBUTES, FEATURES, featurize
from incident_atlas.operators.frames import checkpoint_dataframe

HOURS_PER_WEEK = 7 * 24


def value_counts(
    members: DataFrame,
    by: str = "cluster_id",
    attributes: Sequence[str] = ATTRIBUTES,
    *,
    weight: str = "1",
    extra: Sequence[str] = (),
) -> DataFrame:
    """Count the values of several attributes per group in a single aggregation.

    Each output row contains ``by``, ``attribute_name``, the value in that attribute's column (the other attributes
    are null), its count ``n``, and the ``extra`` SQL aggregates. Each member is weighted by ``weight``.
    """
    when_clauses = " ".join(
        f"WHEN grouping({name}) = 0 THEN '{name}'" for name in attributes
    )
    return members.groupingSets(
        [[by, name] for name in attributes], by, *attributes
    ).agg(
        *exprs(
            f"CASE {when_clauses} END AS attribute_name", f"sum({weight}) AS n", *extra
        )
    )


def compute_modes(
    counts: DataFrame,
    by: str = "cluster_id",
    attributes: Sequence[str] = ATTRIBUTES,
    *,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Compute each group's size ``n`` and the non-null mode of each attribute from the output of ``value_counts``.

    Ties are broken by the lowest value. ``n_<attribute>`` is the frequency of the mode.
    """
    mode_counts = (
        f"coalesce(max(n) FILTER (WHERE {name} IS NOT NULL), 0) AS n_{name}"
        for name in attributes
    )
    mode_aggs = _build_top_value_aggregates(attributes, ", ".join(["-n", *attributes]))
    return counts.groupBy(by).agg(*mode_aggs, *exprs(*mode_counts, *extra))


def profile_mode(members: DataFrame, *, weight: str = "1") -> DataFrame:
    """Return each cluster's most frequent time, category and community, each computed independently."""
    return compute_modes(value_counts(members, weight=weight))


def profile_lowest(members: DataFrame, order: str, *, weight: str = "1") -> DataFrame:
    """Return each cluster's time, category and community with the lowest encoded value.

    Ties are broken by the lowest ``order``. Members must have all three attributes.
    """
    encoded_df = _count_encoded_values(members, order, weight)
    return encoded_df.groupBy("cluster_id").agg(
        *_build_top_value_aggregates(ATTRIBUTES, "code, first_id")
    )


def profile_nearest(members: DataFrame, order: str, *, weight: str = "1") -> DataFrame:
    """Return each cluster's attribute values whose encodings are closest to the cluster mean.

    Ties are broken by the lowest ``order``. Members must have all three attributes.
    """
    group_keys = ["cluster_id", "attribute_name"]
    encoded_df = checkpoint_dataframe(_count_encoded_values(members, order, weight))
    means = encoded_df.groupBy(group_keys).agg(F.expr("sum(n * code) / sum(n) AS mean"))
    nearest_aggs = _build_top_value_aggregates(ATTRIBUTES, "abs(code - mean), first_id")
    return encoded_df.join(means, group_keys).groupBy("cluster_id").agg(*nearest_aggs)


def get_top_values(members: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` most frequent values per cluster and attribute, with their share and lift.

    Lift is the value's share in the cluster divided by its share across all clusters. Nulls are ignored.
    """
    value = F.expr("coalesce(time_of_day, category, string(area))")
    counts = checkpoint_dataframe(
        value_counts(members)
        .withColumn("attribute_value", value)
        .filter(value.isNotNull())
    )
    cluster_keys = ["cluster_id", "attribute_name"]
    value_keys = ["attribute_name", "attribute_value"]

    def sum_counts(keys: list[str], alias: str) -> DataFrame:
        return counts.groupBy(keys).agg(F.expr(f"sum(n) AS {alias}"))

    # Spark also applies the rank filter map-side, so only a few rows per task reach the window.
    rank = F.row_number().over(
        Window.partitionBy(cluster_keys).orderBy(F.desc("n"), *ATTRIBUTES)
    )
    return (
        counts.withColumn("value_rank", rank)
        .filter(f"value_rank <= {top_n}")
        .join(sum_counts(cluster_keys, "n_cluster"), cluster_keys)
        .join(sum_counts(value_keys, "n_value"), value_keys)
        .join(
            F.broadcast(sum_counts(["attribute_name"], "n_all")), "attribute_name"
        )  # One row per attribute.
        .selectExpr(
            *cluster_keys,
            "value_rank",
            "attribute_value",
            "n",
            "n / n_cluster AS share_in_cluster",
            "(n / n_cluster) / (n_value / n_all) AS lift",
        )
    )


def count_by_hour_of_week(members: DataFrame) -> DataFrame:
    """Count each cluster's incidents per hour of the week, starting on Monday, and flag the earliest peak hour.

    Members without a date or a valid time are ignored. Each cluster's counts fit in a map of at most 168 entries.
    """
    hour_of_week = F.weekday("occurred_on") * 24 + hour_of_day("time_of_day")
    return (
        members.groupBy("cluster_id", hour_of_week.alias("slot"))
        .count()
        .filter("slot IS NOT NULL")
        .groupBy("cluster_id")
        .agg(
            *exprs(
                "map_from_entries(collect_list(struct(slot, count))) AS week",
                "sum(count) AS total",
                "min_by(slot, struct(-count, slot)) AS peak",
            )
        )
        .selectExpr("*", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS slot")
        .selectExpr(
            "cluster_id",
            "int(slot DIV 24) + 1 AS weekday_no",
            "slot % 24 AS hour_of_day",
            "coalesce(week[slot], 0) AS n",
            "n / total AS share_in_cluster",
            "slot = peak AS is_peak",
        )
    )


def rank_communities(labelled_df: DataFrame) -> DataFrame:
    """Rank communities by incident count and include their most frequent values. Ties share a rank."""
    attributes = ("category", "time_of_day", "cluster_id")
    area_modes = checkpoint_dataframe(
        compute_modes(value_counts(labelled_df, "area", attributes), "area", attributes)
    )
    # Rank the distinct community sizes to keep the window small: N incidents yield at most sqrt(2 N) of them.
    ranks = (
        area_modes.groupBy("n")
        .count()
        .selectExpr(
            "n",
            "n / sum(n * count) OVER () AS share_of_all",
            "int(sum(count) OVER (ORDER BY n DESC) - count + 1) AS area_rank",
        )
    )
    return area_modes.join(ranks, "n").selectExpr(
        "area",
        "n",
        "share_of_all",
        "area_rank",
        "category AS top_category",
        "time_of_day AS top_time",
        "cluster_id AS top_cluster_id",
    )


def _count_encoded_values(members: DataFrame, order: str, weight: str) -> DataFrame:
    """Return ``value_counts`` with each value's ``code`` and ``first_id``. Only distinct values are encoded."""
    counts = value_counts(members, weight=weight, extra=[f"min({order}) AS first_id"])
    return featurize(counts).withColumn("code", F.coalesce(*FEATURES)).drop(*FEATURES)


def _build_top_value_aggregates(attributes: Sequence[str], order: str) -> list[Column]:
    """Build aggregates for the group size and each attribute's first non-null value when sorted by ``order``."""
    return exprs(
        f"sum(n) FILTER (WHERE attribute_name = '{attributes[0]}') AS n",
        *(
            f"min_by({name}, struct({order})) FILTER (WHERE {name} IS NOT NULL) AS {name}"
            for name in attributes
        ),
    )
