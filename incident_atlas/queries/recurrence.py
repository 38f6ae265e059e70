"""Incident recurrence queries: monthly hot spot backtests and spatiotemporal series linking."""

from pyspark.sql import DataFrame, SparkSession

from incident_atlas.clustering.series import link_series
from incident_atlas.diagnostics.backtest import backtest
from incident_atlas.queries import inputs


def backtest_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly hit rates for the top 1, 5, 10 and 20% of (community, hour) slots by prior incident count."""
    return backtest(inputs.incidents(spark, data_dir))


def link_incident_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign incidents to series by transitively linking same-category incidents within 200 metres and seven days."""
    return link_series(inputs.incidents(spark, data_dir))
