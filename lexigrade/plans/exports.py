"""Idempotent exports of predictions and word vectors that handle reruns and redelivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigrade.operators.guesses import aligned_guesses, iter_attempts
from lexigrade.operators.ordering import with_position
from lexigrade.plans import inputs
from lexigrade.plans.ingest import VECTOR_WIDTH
from lexigrade.runtime.partitioning import ensure_parallelism
from lexigrade.runtime.storage import scratch_folder
from lexigrade.sources.predictions import store_runs, write_lines
from lexigrade.sources.tables import read_table
from lexigrade.sources.word_vectors import dictionary_table, parse_vector_files


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export predictions as text lines of article id, flag and bias, in article order and partitioned by run."""
    output_cols = ["article_id", "flag_guess", "bias_guess"]
    predictions = aligned_guesses(
        *inputs.tables(spark, data_dir, "run_guesses", "articles")
    ).dropna(subset=output_cols)
    lines = predictions.select(
        "run_id", "row_id", F.concat_ws(" ", *output_cols).alias("out_line")
    )
    indexed_lines = with_position(lines, ["row_id"], within=["run_id"])
    write_lines(
        indexed_lines,
        "out_line",
        ["pos"],
        scratch_folder(spark, "prediction-lines"),
        by="run_id",
    )
    return indexed_lines.select("run_id", "pos", "row_id", "out_line")


def write_run_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write predicted class indices by run, in attempt order. Each attempt overwrites all rows for its run."""
    path = scratch_folder(spark, "run-predictions")
    for batch in iter_attempts(read_table(spark, data_dir, "run_scores")):
        stored = store_runs(batch, ["line_id"], path)
    return stored


def merge_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the embedding table, upsert the incoming vectors by word, and reload it."""
    embedding_table = dictionary_table(spark, scratch_folder(spark, "dictionary"))
    embedding_table.merge(
        read_table(spark, data_dir, "word_vectors").withColumn(
            "file_id", F.lit(None).cast("long")
        )
    )
    vector_files = ensure_parallelism(
        read_table(spark, data_dir, "vector_files"), "file_id"
    )
    embedding_table.merge(parse_vector_files(vector_files, VECTOR_WIDTH).rows)
    return embedding_table.read()
