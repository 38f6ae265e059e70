"""Backtest how well past hot spots predict future ones, using only data available at the start of each month.

Incidents are scanned once and aggregated by community, hour and month. All later steps, including the monthly slot
ranking, use those counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_atlas.functions.clock import hour_of_day
from incident_atlas.functions.sql import array_literal, exprs
from incident_atlas.sources.scratch import materialize_to_parquet

TOP_PERCENTS = (1, 5, 10, 20)


def backtest(
    incidents_df: DataFrame, top_percents: Sequence[int] = TOP_PERCENTS
) -> DataFrame:
    """Count the incidents in predicted hot spots for each month with incidents and each ``top_percent``.

    A slot is a (community, hour of day) pair. A month's history is the incidents that both occurred and were received
    before its first day. Its ``n_slots`` hot spots are the busiest ``top_percent`` of slots with history, rounded up;
    ties go to the lower community, then the earlier hour. ``n_month`` includes late-arriving incidents, and
    ``hit_rate`` is ``n_hits / n_month``. Incidents without a community, a date or a valid time are excluded.
    """
    if not top_percents or not all(
        percent in range(1, 101) for percent in top_percents
    ):
        raise ValueError("top_percents must be whole numbers from 1 to 100")
    counts = materialize_to_parquet(
        incidents_df.withColumn("hour", hour_of_day("time_of_day"))
        .dropna(subset=["area", "hour", "occurred_on"])
        .withColumn("month", F.expr(_month_start_sql("occurred_on")))
        .withColumn(
            "known_in",
            F.expr(_month_start_sql("greatest(occurred_on, date(received_at))")),
        )
        .groupBy("area", "hour", "month", "known_in")
        .agg(F.expr("count(*) AS n"))
    )
    actual_df = counts.groupBy("month", "area", "hour").agg(F.expr("sum(n) AS n"))
    ranked_slots_df = (
        _compute_running_totals(counts)
        .join(actual_df, ["month", "area", "hour"], "full")
        .fillna(0, ["history", "n"])
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY month ORDER BY history DESC, area, hour) AS rank",
            "count_if(history > 0) OVER (PARTITION BY month) AS n_ranked",
        )
    )
    return (
        ranked_slots_df.withColumn(
            "top_percent", F.explode(F.lit(sorted(set(map(int, top_percents)))))
        )
        .withColumn("hot", F.expr("rank <= (n_ranked * top_percent + 99) DIV 100"))
        .groupBy(F.expr("date_from_unix_date(month) AS month_start"), "top_percent")
        .agg(
            *exprs(
                "sum(history) n_history",
                "count_if(hot) n_slots",
                "sum(n) n_month",
                "sum(if(hot, n, 0)) n_hits",
            )
        )
        .withColumn("hit_rate", F.expr("n_hits / n_month"))
    )


def _compute_running_totals(counts: DataFrame) -> DataFrame:
    """Return ``area, hour, history, month``: each slot's running total, forward-filled until it next changes.

    Only the distinct months are collected to the driver. The list stays small, as a mistyped year adds just one entry.
    """
    months_sql = array_literal(
        sorted(month for (month,) in counts.select("month").distinct().collect())
    )
    window_sql = "OVER (PARTITION BY area, hour ORDER BY known_in)"
    fill_months_sql = f"filter(CAST({months_sql} AS ARRAY<INT>), m -> m > known_in AND m <= coalesce(changes_in, m))"
    return (
        counts.groupBy("area", "hour", "known_in")
        .agg(F.expr("sum(n) AS n"))
        .selectExpr(
            "*",
            f"sum(n) {window_sql} AS history",
            f"lead(known_in) {window_sql} AS changes_in",
        )
        .selectExpr("area", "hour", "history", f"explode({fill_months_sql}) AS month")
    )


def _month_start_sql(date_sql: str) -> str:
    """Return SQL for the first day of a date's month, in days since the Unix epoch."""
    return f"unix_date(trunc({date_sql}, 'MONTH'))"
