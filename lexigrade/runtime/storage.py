"""Durable storage for intermediate results, so they survive executor loss.

Everything is written under the directory configured in ``spark.checkpoint.dir``. Paths are
resolved through the Hadoop FileSystem API, so local disks, HDFS and object stores all work.
"""

import atexit
import re
import shutil
import tempfile
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigrade.runtime.session import temporary_settings


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory on shared storage. Only local sessions may fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        file_system, path = _resolve_hadoop_path(spark, configured_dir)
        if not (current_dir or "").startswith(f"{file_system.makeQualified(path)}/"):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="lexigrade-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path on shared storage for a run with no configured output location."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint, truncating its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_shuffle_cleanup(df: DataFrame, keep_layout: bool = False) -> DataFrame:
    """Return ``df`` with a plan that deletes its shuffle files as soon as it has run.

    With ``keep_layout``, the plan preserves its partitioning and ordering. Adaptive execution would hide or change
    them, so it is disabled for that plan.
    """
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    if keep_layout:
        settings["spark.sql.adaptive.enabled"] = "false"
    with temporary_settings(df.sparkSession, settings):
        planned_df = df.select("*")
        planned_df._jdf.queryExecution().executedPlan()
    return planned_df


class Checkpoint:
    """A deletable checkpoint for loops and streams, which would exhaust storage if they kept every step.

    With ``keep_layout``, downstream plans know the partitioning and sort order and avoid another shuffle.
    """

    def __init__(self, df: DataFrame, keep_layout: bool = False) -> None:
        self.rows = _with_bounded_size_estimate(
            materialize(with_shuffle_cleanup(df, keep_layout))
        )
        self._location = (
            self.rows._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
        )

    @cached_property
    def n_bytes(self) -> int:
        """Total size of the binary columns. File sizes would be misleading, since Spark compresses them."""
        sizes = [
            F.sum(F.octet_length(name))
            for name, dtype in self.rows.dtypes
            if dtype == "binary"
        ]
        return sum(filter(None, self.rows.agg(*sizes).first()))

    def delete(self) -> None:
        """Delete the checkpoint files."""
        _delete_path(self.rows.sparkSession, self._location)


class NewTable:
    """A Parquet table written to a ``location`` that must not already exist."""

    def __init__(self, df: DataFrame, location: str) -> None:
        df.write.mode("errorifexists").parquet(location)
        self._spark = df.sparkSession
        self.location = location

    def delete(self) -> None:
        """Delete the table directory."""
        _delete_path(self._spark, self.location)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the existing paths that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that ``location`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def is_directory(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getFileStatus(path).isDirectory()


def rename(spark: SparkSession, source: str, target: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, which appears atomically on every storage backend."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.create(path, True).close()


def _with_bounded_size_estimate(checkpoint_df: DataFrame) -> DataFrame:
    """Drop a checkpoint's size estimate if it exceeds Spark's default for a table of unknown size.

    A checkpoint inherits its plan's estimate, and a join multiplies the estimates of its inputs. In a loop the number
    of digits would double every iteration, until the estimate consumed all of the driver's CPU time and memory.
    """
    spark = checkpoint_df.sparkSession
    plan = checkpoint_df._jdf.queryExecution().analyzed()
    if int(str(plan.stats().sizeInBytes())) < 2**63:
        return checkpoint_df
    jvm_session = spark._jsparkSession
    scala_none = getattr(spark._jvm, "scala.Option").empty()
    layout = plan.output(), plan.rdd(), plan.outputPartitioning(), plan.outputOrdering()
    plan_without_stats = plan.copy(
        *layout, plan.isStreaming(), plan.stream(), jvm_session, scala_none, scala_none
    )
    return DataFrame(
        getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset").ofRows(
            jvm_session, plan_without_stats
        ),
        spark,
    )


def _delete_path(spark: SparkSession, location: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
