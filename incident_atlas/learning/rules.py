"""Learn a small set of interpretable rules for each cluster by sequential covering.

A rule constrains any combination of hour range, category and community area. Spark counts every rule that occurs in
the data. Each iteration then adds the rule that most improves each cluster's rule set, excluding incidents that
its earlier rules already cover. Rules and their counts stay in Spark, regardless of the number of clusters.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_atlas.functions.clock import hour_of_day
from incident_atlas.functions.draws import DEFAULT_SEED
from incident_atlas.functions.sql import exprs
from incident_atlas.operators.frames import checkpoint_dataframe, pinned, release
from incident_atlas.operators.sampling import held_out

# Allowed lengths of a rule's hour range; each is a multiple of the first.
HOUR_SPANS = (3, 6, 12)
# Rule sets are ranked by F-beta score; beta below 1 weights precision more than recall.
BETA = 0.5

# Incidents covered by a rule, and how many of them belong to the cluster, for the training and test sets.
_COUNT_COLUMNS = ("covered", "correct", "test_covered", "test_correct")
_SUM_AGGS = tuple(f"sum({name}) AS {name}" for name in _COUNT_COLUMNS)
_ANY_CONDITION = (
    "rule.from_hour IS NOT NULL OR rule.category IS NOT NULL OR rule.area IS NOT NULL"
)
_RULE_DESCRIPTION_SQL = """concat_ws(' and ',
    'category is "' || rule.category || '"',
    'community is ' || rule.area,
    'time is ' || lpad(rule.from_hour, 2, '0') || ':00 to ' || lpad(rule.to_hour, 2, '0') || ':59')"""


def explain_clusters(
    members: DataFrame, rules_per_cluster: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return one row per cluster and rule, with its conditions (null matches any value) and a description.

    Coverage, precision, recall and lift are cumulative: they describe the cluster's rules up to this one,
    combined with OR. A cluster gets fewer rules if no further rule improves its score.
    """
    cell_counts = (
        members.withColumns(
            {
                "hour": hour_of_day("time_of_day"),
                "is_test": held_out("incident_id", seed),
            }
        )
        .groupBy(
            "cluster_id",
            F.expr(
                f"struct(hour - hour % {HOUR_SPANS[0]} AS hour, category, area) AS cell"
            ),
        )
        .agg(
            *exprs(
                "count_if(NOT is_test) AS correct", "count_if(is_test) AS test_correct"
            )
        )
    )
    with pinned(_with_coverage(cell_counts, "cell")) as cells, pinned(
        _count_candidate_rules(cells)
    ) as candidates:
        selected = candidates.filter(f"NOT ({_ANY_CONDITION})").selectExpr(
            "cluster_id",
            f"struct({', '.join(_COUNT_COLUMNS)}) AS whole",
            "0 AS rule_no",
            "rule",
            "0D AS score",
            *(f"0L AS {name}" for name in _COUNT_COLUMNS),
        )
        for step in range(rules_per_cluster):
            remaining = (
                _subtract_covered_counts(
                    candidates, cells, selected.filter("rule_no > 0")
                )
                if step
                else candidates
            )
            new_rules = _extend_rule_sets(
                selected.filter(f"rule_no = {step}"), remaining
            )
            previous, selected = selected, checkpoint_dataframe(
                selected.union(new_rules)
            )
            if step:
                release(previous)
    return selected.filter("rule_no > 0").selectExpr(
        "bigint(cluster_id)",
        "rule_no",
        f"{_RULE_DESCRIPTION_SQL} AS rule_text",
        "rule.*",
        "covered + test_covered AS n_covered",
        "correct / covered AS train_precision",
        "correct / whole.correct AS train_recall",
        "try_divide(test_correct, test_covered) AS test_precision",
        "try_divide(test_correct, whole.test_correct) AS test_recall",
        "try_divide(test_precision * whole.test_covered, whole.test_correct) AS test_lift",
    )


def _explode_rules(cells: DataFrame) -> DataFrame:
    """Explode each row into one row per ``rule`` that covers its ``cell``."""
    spans = ", ".join(
        f"struct(cell.hour - cell.hour % {n}, cell.hour - cell.hour % {n} + {n - 1})"
        for n in HOUR_SPANS
    )
    return cells.selectExpr(
        "*",
        f"inline(array_distinct(array(struct(int(NULL), int(NULL)), {spans}))) AS (from_hour, to_hour)",
        "explode(array_distinct(array(NULL, cell.category))) AS category",
        "explode(array_distinct(array(NULL, cell.area))) AS area",
    ).selectExpr(*cells.columns, "struct(from_hour, to_hour, category, area) AS rule")


def _with_coverage(counts: DataFrame, key: str) -> DataFrame:
    """Add the total counts across all clusters for each ``key``. A window partition has one row per cluster."""
    window = f"OVER (PARTITION BY {key})"
    return counts.selectExpr(
        "*",
        f"sum(correct) {window} AS covered",
        f"sum(test_correct) {window} AS test_covered",
    )


def _count_candidate_rules(cells: DataFrame) -> DataFrame:
    """Aggregate counts for each cluster and rule with at least one matching training incident."""
    cluster_aggs = exprs("sum(correct) AS correct", "sum(test_correct) AS test_correct")
    return _with_coverage(
        _explode_rules(cells).groupBy("cluster_id", "rule").agg(*cluster_aggs), "rule"
    ).filter("correct > 0")


def _subtract_covered_counts(
    candidates: DataFrame, cells: DataFrame, selected: DataFrame
) -> DataFrame:
    """Subtract incidents already covered by each cluster's selected rules from its candidates' counts."""
    covered = (
        _explode_rules(cells.select("cell", "covered", "test_covered").distinct())
        .join(selected.select("cluster_id", "rule"), "rule")
        .drop("rule")
        .distinct()
        .join(cells.drop("covered", "test_covered"), ["cluster_id", "cell"], "left")
    )
    deltas = _explode_rules(covered).selectExpr(
        "cluster_id", "rule", *(f"-{name} AS {name}" for name in _COUNT_COLUMNS)
    )
    return (
        candidates.unionByName(deltas)
        .groupBy("cluster_id", "rule")
        .agg(*exprs(*_SUM_AGGS))
        .filter("correct > 0")
    )


def _extend_rule_sets(rule_sets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidate that most improves each rule set, if any, with the extended set's cumulative counts."""
    extended = (
        candidates.filter(_ANY_CONDITION)
        .join(rule_sets.selectExpr("cluster_id", "struct(*) AS so_far"), "cluster_id")
        .withColumns(
            {name: F.expr(f"{name} + so_far.{name}") for name in _COUNT_COLUMNS}
        )
        .withColumn(
            "score",
            F.expr(
                f"{1 + BETA**2}D * correct / ({BETA**2}D * so_far.whole.correct + covered)"
            ),
        )
        .filter("score > so_far.score")
    )
    row_expr = f"struct(so_far.whole, so_far.rule_no + 1 AS rule_no, rule, score, {', '.join(_COUNT_COLUMNS)})"
    best = extended.groupBy("cluster_id").agg(
        F.expr(f"min_by({row_expr}, (-score, rule)) AS best")
    )
    return best.select("cluster_id", "best.*")
