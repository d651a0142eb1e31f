"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from ganttry.common.storage import Location

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The directories created by `stage` in this run, keyed by the staged DataFrame.
_STAGED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver's JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_app_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared checkpoint directory.

    The directory must be configured except in local mode, where it defaults to one in the warehouse.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (current_dir or "").startswith(
        Location(spark, configured_dir).qualified()
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(_default_checkpoint_dir(spark))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the application's checkpoint directory."""
    return f"{get_app_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame`. Use this for results that several later steps read in full."""
    get_app_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Materialize `frame` as a Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and has an accurate size, which Spark
    uses to choose join strategies. Iterative joins need this: a checkpoint inherits its plan's size
    estimate, which multiplies with every join.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "stage")
    frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    staged_df = spark.read.schema(frame.schema).parquet(path)
    _STAGED_PATHS[staged_df] = path
    return staged_df


def discard(*staged_dfs: DataFrame) -> None:
    """Delete `stage` results that are no longer needed. Raises KeyError for any other DataFrame."""
    for frame in staged_dfs:
        Location(frame.sparkSession, _STAGED_PATHS.pop(frame)).discard()


def stage_and_count(frame: DataFrame, count_expr: str = "*") -> tuple[DataFrame, int]:
    """Stage `frame` and, in the same pass, count its rows or the non-null values of `count_expr`."""
    observation = Observation()
    staged_df = stage(
        frame.observe(observation, expr(f"count({count_expr}) AS counted"))
    )
    return staged_df, observation.get["counted"]


@contextmanager
def cached(frame: DataFrame) -> Iterator[None]:
    """Persist `frame` on the executors for the duration of the context. Lost blocks are recomputed."""
    frame.persist()
    try:
        yield
    finally:
        frame.unpersist()


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value, restoring the previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete each query's shuffle files on completion instead of on garbage collection.

    A series of staged steps then needs only as much disk space as its largest step.
    """
    return temporary_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true")


def _default_checkpoint_dir(spark: SparkSession) -> str:
    """Return a scratch directory in the warehouse, or `hadoop.tmp.dir` if the warehouse is read-only."""
    scratch_dir = Location(
        spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/ganttry-scratch"
    )
    if scratch_dir.make_folder():
        return scratch_dir.path
    return spark.sparkContext._jsc.hadoopConfiguration().get("hadoop.tmp.dir")
