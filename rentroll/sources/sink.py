"""Publishing derived tables as Parquet datasets."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that must cut lineage or publish intermediate tables write below this folder,
    never to a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; pass an explicit output path")
    return root


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """A new, not yet existing folder below the shared checkpoint folder."""
    return os.path.join(shared_root(spark), f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Within this block, a setting of the session has another value."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def short_lived_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block, Spark removes the shuffle files of a step when the step has ended.

    For jobs of many checkpointed steps: none reads the shuffles of an earlier one, which would otherwise stay on disk
    until the driver collects its garbage.
    """
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block, Spark hands rows to Python in batches of about 4 MB.

    For steps that read whole texts: 10,000 of them, Spark's usual batch, are held several times over by the executor
    and by Python.
    """
    return _setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def publish(
    spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to ``path`` as a full refresh and return the published table.

    With ``partition_by`` the table is laid out in one folder per value of those columns, so
    readers that filter on them (a month, a day) read only the matching folders. The
    returned DataFrame reads the written files with the writer's schema and column order, so
    later jobs start from the published rows instead of recomputing the lineage.
    """
    if partition_by:
        # Rebalancing gathers a period in few files and splits one that holds most of the rows.
        df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
