"""Input table schemas and helpers for reading and writing Parquet tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lexigrade.runtime.partitioning import run_concurrently
from lexigrade.runtime.storage import glob_paths

SCHEMAS = {
    "review_lines": "line_id bigint, corpus string, raw_line string",
    "entity_lines": "line_id bigint, raw_line string",
    "compound_lines": "line_id bigint, corpus string, raw_line string",
    "sentence_lines": "line_id bigint, raw_line string",
    "tagged_sentences": "sentence_id bigint, tokens array<string>, tags array<string>",
    "articles": (
        "row_id bigint, corpus string, article_id string, hyperp boolean, bias string, publisher string,"
        " title string, text string"
    ),
    "article_files": "file_id bigint, corpus string, file_name string, payload binary",
    "word_vectors": "word string, vector array<double>",
    "vector_files": "file_id bigint, file_name string, payload string",
    "run_guesses": (
        "guess_id bigint, run_id bigint, fold_no int, row_id bigint, task string, gold string, guess string,"
        " scored_at timestamp_ntz"
    ),
    "run_scores": "score_id bigint, run_id bigint, attempt int, line_id bigint, scores array<double>",
    "stop_words": "word string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


class ParseResult(NamedTuple):
    """Parser output: the valid ``rows`` and the ``rejected`` rows, which have a ``reason`` column."""

    rows: DataFrame
    rejected: DataFrame


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation for settings or summaries. It is embedded in the plan, so reads need no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def in_train() -> Column:
    return F.col("corpus") == "train"


def in_test() -> Column:
    return F.col("corpus") == "test"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting any existing data, and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write the tables concurrently to ``<folder>/<name>`` and read them back."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *writes)))


def clear_stale_tables(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Truncate optional tables left by an earlier run that this run does not write."""
    for name, df in tables.items():
        if glob_paths(df.sparkSession, f"{folder}/{name}"):
            write_table(df.limit(0), f"{folder}/{name}")


def write_with_quarantine(parsed: ParseResult, folder: str, name: str) -> DataFrame:
    """Write valid rows to table ``name`` and rejected rows to ``quarantine``, then return the valid rows."""
    return write_tables({name: parsed.rows, "quarantine": parsed.rejected}, folder)[
        name
    ]
