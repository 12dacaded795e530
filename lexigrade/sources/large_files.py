"""Direct file access from tasks, since Spark's readers load a whole file into a single value limited to 2 GB.

Spark lists the files. Tasks read them through Arrow's file systems: shared mounts, HDFS, S3, GCS and Azure.
"""

import re
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigrade.operators.joins import lookup_join


def list_files(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted file URIs for a file path, directory or glob pattern."""
    return sorted(spark.read.format("binaryFile").load(location).inputFiles())


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe=punctuation)
    )
    return file_system.open_input_file(path)


def exclude_failed_files(df: DataFrame, failed_files: DataFrame) -> DataFrame:
    """Drop rows whose ``file_name`` appears in ``failed_files``, which must have one row per file."""
    flagged = lookup_join(
        df, failed_files.select("file_name", F.lit(True).alias("_faulty")), "file_name"
    )
    return flagged.filter("_faulty IS NULL").drop("_faulty")
