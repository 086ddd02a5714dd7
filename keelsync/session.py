"""SparkSession helpers: configuration, shared temporary storage and small local DataFrames."""

import tempfile
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keelsync.sources.folders import Folder, ScratchFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_Item = TypeVar("_Item")
_Result = TypeVar("_Result")

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A run generates more classes than the default cache size of 100, and later runs reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of each expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for sync jobs. Any other session gives the same results."""
    builder = SparkSession.builder.appName("keelsync").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def session_with(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return an isolated session with the SQL config of `spark`, overridden by `settings`."""
    new_session = spark.newSession()
    inherited = dict(spark.conf.getAll.items() - new_session.conf.getAll.items())
    for name, value in {**inherited, **settings}.items():
        if spark.conf.isModifiable(name):
            new_session.conf.set(name, value)
    return new_session


def scratch_folder(spark: SparkSession, label: str) -> ScratchFolder:
    """Create a temporary folder that all executors can access and that survives executor loss."""
    return ScratchFolder(Folder(spark, _shared_root(spark)), f"keelsync-{label}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in shared storage and read them back.

    The copy survives executor loss, supports column pruning and has accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "rows").path
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a scan that uses at most half the cores, ahead of expensive per-row work.

    A large table already has enough partitions and is returned unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    splits = rows.rdd.getNumPartitions()
    return rows.repartition(min(cores, 8 * splits)) if 0 < 2 * splits <= cores else rows


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, without scanning the data."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within the broadcast join threshold."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession,
    func: Callable[[_Item], _Result],
    items: Iterable[_Item],
    max_workers: int = 8,
) -> list[_Result]:
    """Apply `func` to independent items in a thread pool, so their Spark jobs share the cluster."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def _shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    if root := spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir():
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _local_root()


@cache
def _local_root() -> str:
    """Return the temporary root for local sessions that have no checkpoint directory."""
    return "file:" + tempfile.mkdtemp(prefix="keelsync-")
