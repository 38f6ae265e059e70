"""Queries for each step of converting raw lines into typed, encoded incidents."""

from pyspark.sql import DataFrame, SparkSession

from incident_atlas.functions.encoders import byte_sum, hash_code
from incident_atlas.operators import features, parsing
from incident_atlas.queries import inputs


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each line into its comma-separated fields, indexed from 0, for debugging a malformed export."""
    fields_df = parsing.split_fields(inputs.lines(spark, data_dir))
    return fields_df.selectExpr("row_id", "posexplode(fields) AS (field_no, field)")


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep lines with exactly four fields and return those fields as string columns."""
    column_names = ("timestamp_text", "category", "place", "area_text")
    complete_df = parsing.drop_incomplete(inputs.lines(spark, data_dir))
    return complete_df.selectExpr(
        "row_id",
        *(f"fields[{index}] AS {name}" for index, name in enumerate(column_names)),
    )


def classify_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each line as kept, filtered or malformed, with the reason for any rejection."""
    return parsing.classify_lines(inputs.lines(spark, data_dir)).select(
        "row_id", "n_fields", "line_status", "reason"
    )


def normalize_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each kept line's 12-hour timestamp and its normalized 24-hour time string."""
    valid_df = parsing.kept(parsing.classify_lines(inputs.lines(spark, data_dir)))
    return valid_df.selectExpr(
        "row_id", "substring_index(line, ',', 1) AS timestamp_text", "time_of_day"
    )


def parse_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each kept line into a typed incident record."""
    return parsing.parse_incidents(inputs.lines(spark, data_dir)).select(
        "row_id", *features.ATTRIBUTES
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the counts of read, filtered, malformed and kept lines."""
    return parsing.classify_lines(inputs.lines(spark, data_dir)).agg(
        *parsing.line_counts()
    )


def validate_incident_files(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return each file's line counts and first malformed line; with ``strict``, raise on a malformed line."""
    return parsing.validate_files(inputs.lines(spark, data_dir), strict=strict)


def hash_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct non-null time string with its hash code and incident count."""
    time_counts_df = (
        inputs.incidents(spark, data_dir)
        .groupBy("time_of_day")
        .count()
        .dropna()
        .toDF("time_of_day", "n")
    )
    return time_counts_df.withColumn("code", hash_code("time_of_day").cast("long"))


def byte_sum_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct non-null category with its byte sum and incident count."""
    category_counts_df = (
        inputs.incidents(spark, data_dir)
        .groupBy("category")
        .count()
        .dropna()
        .toDF("category", "n")
    )
    return category_counts_df.withColumn("code", byte_sum("category"))


def featurize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three features for each incident."""
    return features.featurize(inputs.incidents(spark, data_dir)).select(
        "incident_id", *features.FEATURES
    )
