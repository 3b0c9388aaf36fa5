"""Shared scratch space, and file system helpers for operations that Spark's readers do not provide."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from markroute.session import SETTINGS_LOCK, session_settings

_scratch_roots: dict[tuple[str, str | None], str] = {}


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. Raise ``OSError`` if ``new_path`` already exists or the rename fails."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, new_path)[1]
    ):
        raise OSError(f"Cannot rename {path} to {new_path}.")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex[:12]}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path)) as file:
        file.write(text.encode())
    rename(spark, temp_path, path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if the folder does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path that every executor can reach, under the folder named by ``spark.checkpoint.dir``.

    All such paths lie in one folder that is made for this application and removed when it ends. Only a
    session on a single machine may leave the setting out, and then uses that machine's temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    cache_key = (context.applicationId, checkpoint_dir)
    if cache_key not in _scratch_roots:
        if not checkpoint_dir and not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        parent = (checkpoint_dir or f"file:{tempfile.gettempdir()}").rstrip("/")
        fs, root = _get_fs_and_path(spark, f"{parent}/markroute-{uuid.uuid4().hex}")
        fs.mkdirs(root)
        fs.deleteOnExit(root)
        _scratch_roots[cache_key] = fs.makeQualified(root).toString()
    return f"{_scratch_roots[cache_key]}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_scratch_path(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a :func:`new_scratch_path` and delete it after the block, so long-running jobs do not accumulate files."""
    path = new_scratch_path(spark, purpose)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to scratch space and read them back, giving a stable snapshot that survives executor loss."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, purpose: str, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Like :func:`materialize`, also computing the named integer aggregates during the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        ),
        purpose,
    )
    metric_values = observation.get
    return materialized_df, {name: metric_values.get(name) or 0 for name in metrics}


def materialize_bucketed(
    rows: DataFrame, purpose: str, key: str, n_buckets: int
) -> DataFrame:
    """Like :func:`materialize`, but bucketed so that joining or grouping the result by ``key`` does not shuffle it."""
    spark = rows.sparkSession
    table_name = f"markroute_{uuid.uuid4().hex}"
    writer = rows.repartition(n_buckets, key).write.bucketBy(n_buckets, key)
    writer.saveAsTable(
        table_name, format="parquet", path=new_scratch_path(spark, purpose)
    )
    bucketed_df = spark.table(table_name)
    # Bucketing requires a catalog table. The resolved plan retains the bucket spec, so the table can be dropped.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    # By default, a cached plan keeps every shuffle partition, however small. Allow AQE to coalesce them.
    coalesce_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with SETTINGS_LOCK, session_settings(rows.sparkSession, coalesce_conf):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
