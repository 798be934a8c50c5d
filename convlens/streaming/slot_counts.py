"""Half-day conversion counts per shop over the impression log read as a stream.

Rows arrive in delivery order, late ones included, and an impression may be delivered more
than once. The stream reduces each delivery to the few fields the counts need and appends
them to a Parquet sink; the sink's log and the checkpoint commit together, so a restart
neither loses nor repeats a file. A first delivery may arrive at any time, so remembering
every impression in streaming state would need memory without bound. The counts are taken
from the sink instead: first delivery per impression, then sums per shop and half-day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from convlens.functions.time import slot_of
from convlens.operators.cleaning import null_sentinels
from convlens.schema import IMPRESSION_SCHEMA

DELIVERY_SCHEMA = "instance_id long, log_file string, line_no long, shop_id long, slot long, is_trade int"


def delivery_stream(events: DataFrame) -> DataFrame:
    """The fields the counts need, from a streaming or plain frame of typed impression rows."""
    rows = null_sentinels(events, cols=["shop_id", "is_trade", "line_no"])
    return rows.select("instance_id", "log_file", "line_no", "shop_id", slot_of("context_timestamp").alias("slot"), "is_trade")


def start_counts(spark: SparkSession, source: str, sink_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Start the stream over the Parquet files that `source` names; returns the running query.

    `source` is a folder, or a glob pattern that may match files and folders.
    """
    reader = spark.readStream.schema(IMPRESSION_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = delivery_stream(reader.parquet(source))
    return rows.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append").start(sink_dir)


def slot_counts(deliveries: DataFrame) -> DataFrame:
    """(shop_id, slot, views, trades, unlabelled) with each impression counted once, by its
    first delivery; impressions whose first delivery names no shop are left out."""
    first = deliveries.groupBy("instance_id").agg(F.min(F.struct("log_file", "line_no", "shop_id", "slot", "is_trade")).alias("_first"))
    rows = first.select("_first.*").where(F.col("shop_id").isNotNull())
    return rows.groupBy("shop_id", "slot").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_if(F.col("is_trade") == 1).alias("trades"),
        F.count_if(F.col("is_trade").isNull()).alias("unlabelled"),
    )


def read_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Counts over every delivery the stream has committed to `sink_dir`."""
    return slot_counts(spark.read.schema(DELIVERY_SCHEMA).parquet(sink_dir))
