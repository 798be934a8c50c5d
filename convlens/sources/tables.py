"""Readers of the typed tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from convlens.schema import IMPRESSION_SCHEMA, LOG_LINE_SCHEMA, PREDICTION_SCHEMA, REQUEST_SCHEMA

SCHEMAS = {
    "ad_impressions": IMPRESSION_SCHEMA,
    "ad_requests": REQUEST_SCHEMA,
    "log_lines": LOG_LINE_SCHEMA,
    "prediction_scores": PREDICTION_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from the Parquet folder `data_dir` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_impressions")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_requests")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def prediction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_scores")
