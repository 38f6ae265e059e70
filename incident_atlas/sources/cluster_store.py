"""Parquet store of labelled incidents, partitioned by cluster so that each cluster can be read independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_atlas.operators.features import ATTRIBUTES
from incident_atlas.sources.folders import Folder

_COLUMNS = ("incident_id", "cluster_id", *ATTRIBUTES)
_SCHEMA = "incident_id BIGINT, time_of_day STRING, category STRING, area INT, cluster_id BIGINT"


def write_partitioned_by_cluster(members: DataFrame, path: str) -> None:
    """Write a new store. Rows are not shuffled by cluster, so tasks write a large cluster in parallel."""
    with Folder(members.sparkSession, path).publishing() as staging_dir:
        members.select(*_COLUMNS).write.partitionBy("cluster_id").parquet(
            staging_dir.path
        )


def read_cluster(spark: SparkSession, path: str, cluster_id: int | None) -> DataFrame:
    """Read the members of one cluster. Partition pruning skips the other clusters' files."""
    return _read_store(spark, path).filter(F.col("cluster_id") == cluster_id)


def find_largest_cluster(spark: SparkSession, path: str) -> int | None:
    """Return the largest cluster's ID, breaking ties by lowest ID. Counting reads only the Parquet footers."""
    largest = (
        _read_store(spark, path)
        .groupBy("cluster_id")
        .count()
        .orderBy(F.desc("count"), "cluster_id")
        .first()
    )
    return largest.cluster_id if largest else None


def _read_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(path).select(*_COLUMNS)
