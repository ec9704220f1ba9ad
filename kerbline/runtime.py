"""Cluster runtime helpers: shared scratch space, checkpointing and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import kerbline

BROADCAST_BYTES_SETTING = "spark.kerbline.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
BATCH_BYTES = 16 * 1024 * 1024

# Pickle the functions that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(kerbline)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's part of the folder that ``spark.checkpoint.dir`` names, as a full URI.

    Only a single-machine session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or urlparse(configured_dir).path not in current_dir:
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="kerbline-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/kerbline-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back so that Spark has accurate size statistics.

    A checkpoint retains its plan's size estimate. Use this instead of :func:`materialize` when that estimate is far
    too low, and in loops, where each self-join squares the estimate until big-integer arithmetic stalls planning.
    """
    folder = new_scratch_folder(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` fits within the broadcast size limit.

    This runs a Spark job to measure the size, so pass a stored or materialized DataFrame. Only flat columns and
    numeric arrays are supported.
    """
    string_sizes = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    array_sizes = [
        f"8L * coalesce(array_size({name}), 0) + 16"
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    ]
    row_bytes_expr = " + ".join(
        [f"{8 * (len(df.columns) + 1)}L", *string_sizes, *array_sizes]
    )
    total_bytes = df.selectExpr(f"coalesce(sum({row_bytes_expr}), 0)").first()[0]
    return total_bytes <= int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if :func:`is_broadcastable`; otherwise rely on a shuffle join and Spark's skew handling."""
    return F.broadcast(df) if is_broadcastable(df) else df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count.

    Passing it explicitly when repartitioning prevents AQE from coalescing partitions that will grow downstream.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs use task slots left idle by large ones."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_files(
    files: DataFrame,
    process_file: Callable[[dict], Iterable[dict]],
    schema: str | StructType,
) -> DataFrame:
    """Flat-map ``process_file`` over ``files`` on the executors, where each row represents a whole file.

    Use this for operations with no Spark built-in, such as unzipping and writing files with specific names. Results
    are emitted in size-bounded Arrow batches, regardless of how much output a single file produces.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            for file in batch.to_pylist():
                for result in process_file(file):
                    buffer.append(result)
                    buffer_bytes += sum(
                        len(value) if isinstance(value, (str, bytes)) else 8
                        for value in result.values()
                    )
                    if buffer_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return files.mapInArrow(process_partition, schema)
