"""Session settings and shared-storage locations used by the jobs."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Settings every job relies on.  Timestamps are compared and bucketed in UTC,
# and the strict JSON decoder lets a repeated key take its last value.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that suit the workload at scale; applied only when the caller has
# not chosen a value of their own.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Stream joins keep their state without a time bound; on disk it can outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators need to ``spark`` and return it."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    It is read from ``spark.checkpoint.dir`` or the SparkContext's checkpoint
    directory.  A local session that names neither uses its warehouse folder;
    on a cluster that folder may be each machine's own, so one must be named.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.conf.get("spark.master", "local")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
    return root.rstrip("/")


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint root and read it back.

    Cuts the lineage like ``checkpoint()``: a lost executor recomputes from the
    written copy, not from the start of the plan.
    """
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, a query's shuffle files are deleted when the query ends.

    Otherwise they stay until the driver happens to collect garbage, so the disk
    fills with those of all steps of a long job.  Meant for steps that are stored:
    a DataFrame that is run again has to shuffle again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def growing(df: DataFrame) -> DataFrame:
    """``df`` marked as a join side that grows with the input, so it is shuffled and never sent through the driver.

    Without the mark Spark broadcasts a side that is still small.  In a job of
    many rounds those broadcasts add up on the driver.
    """
    return df.hint("merge")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one staged table.

    All folders of an application lie in ``blockpulse/<application id>`` under
    the checkpoint root.  They can be deleted once the application has ended and
    the results it returned from them have been saved.
    """
    return f"{checkpoint_root(spark)}/blockpulse/{spark.sparkContext.applicationId}/{name}/{uuid.uuid4().hex}"


def read_existing(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if the path does not exist; any other failure is raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing was written there yet."""
    table = read_existing(spark, path, schema)
    return spark.createDataFrame([], schema) if table is None else table


def table_path(tables_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
