"""Writers and readers of the job outputs: feature tables, predictions, reports, logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convlens.schema import IMPRESSION_COLUMNS, schema_of
from convlens.sources.versioned import VersionedTable, run_stamp


# Holds the text of a delimited line with a value that doesn't fit its declared type, else null.
BAD_RECORD = "bad_record"


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Delimited text with a header, typed by `schema`. A value that doesn't fit its type reads as
    missing, and the line is then in the column `bad_record`."""
    typed = T.StructType([*schema.fields, T.StructField(BAD_RECORD, T.StringType())])
    reader = spark.read.schema(typed).option("header", True).option("sep", sep)
    return reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", BAD_RECORD).csv(path)


def read_delimited_log(spark: SparkSession, path: str, labelled: bool, sep: str = " ") -> DataFrame:
    """A delimited impression log with a header and the declared types; see `read_delimited`.

    `-1` stays -1 here; cleaning reads it as missing.
    """
    cols = IMPRESSION_COLUMNS if labelled else [c for c in IMPRESSION_COLUMNS if c != "is_trade"]
    return read_delimited(spark, path, schema_of(cols), sep)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new Parquet table and return that table."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_features(df: DataFrame, path: str, split_col: str = "split", fmt: str = "parquet") -> None:
    """Write the feature table partitioned by split (train, val, test)."""
    df.write.mode("errorifexists").partitionBy(split_col).format(fmt).option("header", True).save(path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """A feature table written as Parquet, which keeps its types."""
    return spark.read.parquet(path)


def write_feature_files(table: DataFrame, path: str, label: str = "is_trade", unlabelled: str = "test") -> None:
    """Write comma-separated text with a header, one folder per split; `unlabelled` has no label column."""
    for split in ("train", "val", "test"):
        rows = table.where(F.col("split") == split).drop("split", *([label] if split == unlabelled else []))
        rows.write.mode("errorifexists").option("header", True).csv(f"{path.rstrip('/')}/{split}")


def read_feature_files(spark: SparkSession, path: str, schema: T.StructType, label: str = "is_trade", unlabelled: str = "test") -> DataFrame:
    """The files of `write_feature_files` as one table again, typed by its `schema`, with `bad_record`."""
    tables = []
    for split in ("train", "val", "test"):
        fields = [f for f in schema.fields if f.name != "split" and not (split == unlabelled and f.name == label)]
        tables.append(read_delimited(spark, f"{path.rstrip('/')}/{split}", T.StructType(fields)).withColumn("split", F.lit(split)))
    return tables[0].unionByName(tables[1]).unionByName(tables[2], allowMissingColumns=True).select(*schema.names, BAD_RECORD)


PREDICTIONS = schema_of(["instance_id"]).add("predicted_score", T.DoubleType())


def publish_predictions(df: DataFrame, root: str, run_ts: str | None = None, sep: str | None = None) -> str:
    """Write (instance_id, predicted_score) as the next run-stamped version under `root`.

    With `sep` the version is delimited text with a header, else Parquet. The newest committed
    version is the latest output (`latest_predictions`); earlier runs stay as backups.
    """
    table = VersionedTable(df.sparkSession, root)
    return table.commit(df.select("instance_id", "predicted_score"), label=run_ts or run_stamp(), sep=sep)


def latest_predictions(spark: SparkSession, root: str, sep: str | None = None) -> DataFrame | None:
    """The newest predictions under `root`; name the `sep` that they were published with."""
    head = VersionedTable(spark, root).head()
    if head is None:
        return None
    return read_delimited(spark, head[1], PREDICTIONS, sep) if sep else spark.read.parquet(head[1])


def write_report(df: DataFrame, path: str, order_by: list[str | Column], header: bool = True, sep: str = ",") -> None:
    """Write a CSV report sorted by `order_by`: the sort range-partitions the rows, so the
    part files are in order and no single task holds the whole report."""
    df.orderBy(*order_by).write.mode("errorifexists").option("header", header).option("sep", sep).csv(path)


def mean_score(df: DataFrame, score: str = "predicted_score") -> float | None:
    return df.agg(F.avg(score)).first()[0]
