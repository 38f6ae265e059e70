"""Predict a cluster label for every incident, using naive Bayes trained on analysts' labels.

Training counts each feature value and label pair. The counts stay in a DataFrame and are aggregated once per distinct
feature combination, so there is no limit on label or category cardinality.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_atlas.functions.clock import hour_of_day
from incident_atlas.functions.draws import DEFAULT_SEED
from incident_atlas.functions.sql import exprs, literal
from incident_atlas.operators.joins import lookup
from incident_atlas.operators.labels import label_records
from incident_atlas.operators.sampling import held_out
from incident_atlas.sources.scratch import ScratchTables, materialize_to_parquet

# Pseudo-count added to each feature value, distributed across labels according to the class priors.
SMOOTHING = 10.0
# SQL expression and weight per feature. Area and grid square both encode location, so their weights sum to 1.
PREDICTORS = {
    "by_category": ("category", 1.0),
    "by_hour": ("hour DIV 2", 1.0),
    "by_area": ("area", 0.6),
    "by_square": (
        "floor(nanvl(east_km, NULL) / 4), floor(nanvl(north_km, NULL) / 4)",
        0.4,
    ),
}
# Log odds are summed in fixed point at this resolution, so summation order cannot affect near ties.
_RESOLUTION = 1e-9
_ROW_BYTES = 56


def predict_labels(
    incidents: DataFrame, labels: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each incident's existing label (``stored_id``), holdout flag (``is_test``) and ``predicted_id``."""
    features = incidents.withColumn("hour", hour_of_day("time_of_day")).selectExpr(
        "incident_id",
        *(
            f"xxhash64('{name}', {expression}) AS {name}"
            for name, (expression, _) in PREDICTORS.items()
        ),
    )
    rows = materialize_to_parquet(label_records(features, labels))
    has_label = F.isnotnull("cluster_id")
    rows = rows.withColumn(
        "is_test",
        has_label & held_out("incident_id", seed, among=rows.filter(has_label)),
    )
    training = rows.filter("cluster_id IS NOT NULL AND NOT is_test")
    with ScratchTables(incidents.sparkSession) as scratch:
        predictions = materialize_to_parquet(
            _predict_most_likely_label(
                rows.select(*PREDICTORS).distinct(), training, scratch
            )
        )
    joined = lookup(
        rows,
        predictions,
        list(PREDICTORS),
        table_bytes=predictions.count() * _ROW_BYTES,
        spread_by="incident_id",
    )
    return joined.selectExpr(
        "incident_id", "cluster_id AS stored_id", "is_test", "predicted_id"
    )


def _predict_most_likely_label(
    combinations: DataFrame, training: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Add ``predicted_id`` to each feature combination, breaking ties by lowest id.

    A feature value only raises the scores of labels it co-occurred with. Of the rest, only the majority class can win.
    """
    stack_args = ", ".join(
        f"{name}, {weight}D" for name, (_, weight) in PREDICTORS.items()
    )
    counts = scratch.store(
        training.selectExpr(
            "cluster_id", f"stack({len(PREDICTORS)}, {stack_args}) AS (value, weight)"
        )
        .groupBy("value", "weight", "cluster_id")
        .count()
    )
    class_sizes = counts.groupBy("cluster_id").agg(
        *exprs(f"sum(count) DIV {len(PREDICTORS)} AS size", "count(*) AS n_values")
    )
    total, n_counts, majority_size, majority_label = class_sizes.selectExpr(
        "sum(size)",
        "sum(n_values)",
        "max(size)",
        "min_by(cluster_id, (-size, cluster_id))",
    ).first()
    if not total:
        raise ValueError("there are no labelled incidents to learn from")

    def to_fixed_point(log_odds: str) -> str:
        return f"bigint({log_odds} / {literal(_RESOLUTION)})"

    score_terms = lookup(
        counts,
        class_sizes,
        ["cluster_id"],
        table_bytes=n_counts * _ROW_BYTES,
        spread_by="value",
    ).selectExpr(
        "value",
        "cluster_id",
        f"{to_fixed_point(f'ln(size / {total})')} AS prior",
        f"{to_fixed_point(f'weight * log1p(count / ({SMOOTHING}D * size / {total}))')} AS odds",
    )
    values = combinations.selectExpr(
        "*",
        f"explode(array({', '.join(PREDICTORS)})) AS value",
        "hash(*) AS combination",
    )
    scores = (
        lookup(
            values,
            score_terms,
            ["value"],
            table_bytes=n_counts * _ROW_BYTES,
            spread_by="combination",
        )
        .groupBy(*PREDICTORS, "cluster_id")
        .agg(F.expr("-max(prior) - sum(odds) AS penalty"))
    )
    default = f"struct(-{to_fixed_point(f'ln({majority_size} / {total})')} AS penalty, {literal(majority_label)} AS cluster_id)"
    best = "min(struct(penalty, bigint(cluster_id) AS cluster_id)) FILTER (WHERE cluster_id IS NOT NULL)"
    return scores.groupBy(*PREDICTORS).agg(
        F.expr(f"least({best}, {default}).cluster_id AS predicted_id")
    )
