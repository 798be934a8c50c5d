"""What jobs share: intermediate results in the checkpoint folder, and fitted models."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame

from convlens.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet to the shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, and the frame is computed once.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like `stored`, but the files go when the block ends; everything read from them must be written by then."""
    spark, path = df.sparkSession, work_dir(df.sparkSession, name)
    df.write.parquet(path)
    yield spark.read.schema(df.schema).parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def broadcast_model(df: DataFrame, model: object) -> Broadcast:
    """Broadcast a model with its classes, for `pickle.loads` on executors that may lack this package."""
    return df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))
