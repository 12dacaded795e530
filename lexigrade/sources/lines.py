"""Read text files into DataFrames of numbered lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigrade.operators.joins import lookup_join
from lexigrade.operators.ordering import with_offset
from lexigrade.runtime.storage import materialize


def read_text_files(spark: SparkSession, location: str) -> DataFrame:
    """Read UTF-8 files and assign each line a zero-based ``line_id``, ordered by file name and position in the file.

    Lines are numbered within their input partitions, without a shuffle. Only a summary with one row per file
    split is sorted, to compute each split's line offset.
    """
    lines = materialize(
        spark.read.text(location).select(
            F.col("value").alias("raw_line"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("slot"),
        )
    )
    splits = lines.groupBy("file", "split").agg(
        F.min("slot").alias("first_slot"), F.count("*").alias("n")
    )
    split_offsets = materialize(
        with_offset(splits, [decode_uri(F.col("file")), "split"], "n")
    )
    line_id = F.col("offset") + F.col("slot") - F.col("first_slot")
    return lookup_join(
        lines, split_offsets, ["file", "split"], "inner", demand="n"
    ).select(line_id.alias("line_id"), "raw_line")


def decode_uri(uri: Column) -> Column:
    """Percent-decode a file URI so that paths sort by their actual names."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
