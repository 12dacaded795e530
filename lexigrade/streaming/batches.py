"""Shared streaming helpers for file sources, triggers and idempotent appends."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lexigrade.runtime.storage import is_directory, glob_paths
from lexigrade.sources.tables import SCHEMAS, write_tables


def read_stream(
    spark: SparkSession, location: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not is_directory(spark, location):
        # The file source accepts only directories and globs, so express a single file as a glob.
        folder, separator, name = location.rpartition("/")
        location = f"{folder}{separator}{{{name}}}"
    return reader.parquet(location)


def start(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], object],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Process a micro-batch every ``interval``, such as ``1 minute``. If unset, process available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.option("checkpointLocation", f"{output}/checkpoint")
    return writer.foreachBatch(handle).trigger(**trigger).start()


def append(tables: Mapping[str, DataFrame], output: str, batch_id: int) -> None:
    """Append rows to the named tables. Each batch writes its own partition, which is overwritten on replay."""
    write_tables(
        {f"{name}/batch={batch_id}": df for name, df in tables.items()}, output
    )


def read_appended(
    spark: SparkSession, output: str, name: str, schema: str
) -> DataFrame:
    if not glob_paths(spark, f"{output}/{name}"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{output}/{name}").drop("batch")
