"""Spark runtime utilities: session setup, shared scratch space, caching and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import RDD, StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode_outer
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartmill.sources.paths import qualify_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def build_session(
    app_name: str = "cartmill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, resources and checkpoint directory come from ``settings`` or spark-submit."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """Ensure that a checkpoint directory shared by all executors is set, and return its path.

    On a cluster, ``spark.checkpoint.dir`` must be configured. Only local mode can fall back to a
    temporary directory.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can read and write."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cartmill-")
    checkpoint_dir = qualify_path(spark, checkpoint_dir)
    if not (current_dir and current_dir.startswith(checkpoint_dir)):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{ensure_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared folder, so that its rows stay fixed even if executors are lost."""
    ensure_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def pin_partitions(df: DataFrame) -> DataFrame:
    """Pin the partitioning without persisting. Otherwise each action re-splits the files by the available cores."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.javaRDD(), df._jdf.schema()), spark
    )


@contextmanager
def cached[T: (DataFrame, RDD)](df: T) -> Iterator[T]:
    """Cache a deterministic ``df`` for the duration of the ``with`` block."""
    df.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield df
    finally:
        df.unpersist()


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row. Spark would otherwise inline it into each pushed-down filter."""
    return explode_outer(array(expr))


def get_schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which gives Spark size statistics and needs no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, waiting for all to finish before raising the first failure."""
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(targets), 1)) as pool:
        futures = [pool.submit(target) for target in targets]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
