"""Jobs that turn delivered log text into typed tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from convlens.session import work_dir
from convlens.sources import raw_lines, tables
from convlens.sources.outputs import written


def ingest_raw_log_lines(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Typed impression rows parsed from the raw log lines, written to `root`/typed. Lines that
    fail validation go to `root`/rejects with file, line number and reason."""
    root = root or work_dir(spark, "ingest_raw_log_lines")
    checked = raw_lines.checked_lines(tables.log_lines(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    typed = written(raw_lines.typed_rows(checked), f"{root}/typed")
    written(raw_lines.rejected_lines(checked), f"{root}/rejects")
    checked.unpersist()
    return typed


def log_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines that fail validation, with the first reason, for operators to inspect."""
    return raw_lines.rejected_lines(raw_lines.checked_lines(tables.log_lines(spark, data_dir)))
