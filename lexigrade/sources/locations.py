"""Readers for job inputs at caller-supplied locations.

A location matching ``*.parquet`` is read as a table. Any other is a plain file, a directory or a glob pattern.
Readers that take a ``corpus`` add it as a column. If the source table already has that column, they
filter on it.

Articles and word vectors can also be read from an ingestion output directory. This is how jobs consume files larger
than 2 GB, and it lets multiple jobs reuse the decompressed data.
"""

from collections.abc import Callable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigrade.operators.joins import lookup_join
from lexigrade.operators.ordering import with_position
from lexigrade.runtime.partitioning import ensure_parallelism
from lexigrade.runtime.storage import is_directory, escape_glob, glob_paths, materialize
from lexigrade.sources.articles import extract_article_records, decode_article_files
from lexigrade.sources.lines import decode_uri, read_text_files
from lexigrade.sources.tables import create_local_table
from lexigrade.sources.word_vectors import newest_vectors, parse_vector_files


def read_lines(
    spark: SparkSession, location: str, corpus: str | None = None
) -> DataFrame:
    """Read ``line_id`` and ``raw_line`` from a Parquet table or text files."""
    lines = (
        spark.read.parquet(location)
        if _is_parquet_path(location)
        else read_text_files(spark, location)
    )
    return _select_corpus(lines, corpus, "line_id", "raw_line")


def read_article_files(spark: SparkSession, location: str, corpus: str) -> DataFrame:
    """Read each article file as ``file_id``, ``file_name`` and its compressed ``payload``."""
    files = (
        spark.read.parquet(location)
        if _is_parquet_path(location)
        else _read_whole_files(spark, location)
    )
    return _select_corpus(files, corpus, "file_id", "file_name", "payload")


def read_decoded_articles(spark: SparkSession, location: str, corpus: str) -> DataFrame:
    """Return the decoded input for :func:`extract_article_records`, materialized for reuse."""
    if _is_ingested(spark, location, "articles"):
        records, failed_files = (
            spark.read.parquet(f"{location}/{name}")
            for name in ("articles", "quarantine")
        )
        combined = records.drop("publisher", "title").unionByName(
            failed_files, allowMissingColumns=True
        )
        return _with_file_ids(combined).withColumn("corpus", F.lit(corpus))
    return materialize(
        decode_article_files(
            ensure_parallelism(read_article_files(spark, location, corpus), "file_id")
        )
    )


def read_articles(spark: SparkSession, location: str, corpus: str) -> DataFrame:
    """Read complete articles with a ``row_id`` from an article table, compressed files or ingestion output."""
    columns = ("row_id", "article_id", "hyperp", "bias", "text")
    if (
        _is_parquet_path(location)
        and "payload" not in (table := spark.read.parquet(location)).columns
    ):
        return _select_corpus(table.dropna(), corpus, *columns)
    records, _ = extract_article_records(read_decoded_articles(spark, location, corpus))
    return with_position(
        records.filter("complete"), ["file_id", "record_no"], "row_id"
    ).select(*columns, "corpus")


def read_word_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Read ``word`` and ``vector``. The last file by name takes precedence; raw JSON files must be fully valid."""
    if _is_ingested(spark, location, "vectors"):
        ingested = _with_file_ids(spark.read.parquet(f"{location}/vectors"))
        return materialize(newest_vectors(ingested).select("word", "vector"))
    if _is_parquet_path(location):
        return spark.read.parquet(location).select("word", "vector")
    files = _read_whole_files(spark, location).withColumn(
        "payload", F.col("payload").cast("string")
    )
    vectors, rejected = parse_vector_files(files)
    if first_rejected := rejected.first():
        raise ValueError(
            f"unusable word vectors in {first_rejected.file_name}: {first_rejected.reason}"
        )
    return materialize(newest_vectors(vectors).select("word", "vector"))


def read_stop_words(spark: SparkSession, location: str | None) -> DataFrame:
    """Read stop words into a ``word`` column, defaulting to Spark's built-in English list."""
    if location is None:
        return create_local_table(
            spark, zip(StopWordsRemover.loadDefaultStopWords("english")), "word string"
        )
    return (
        spark.read.parquet(location)
        if _is_parquet_path(location)
        else spark.read.text(location).toDF("word")
    )


def read_train_and_test(
    spark: SparkSession,
    reader: Callable[..., DataFrame],
    train_location: str,
    test_location: str,
    key: str,
) -> DataFrame:
    """Union the training and test inputs into one DataFrame with a ``corpus`` column.

    If their ids overlap, as they do when both are numbered from 0, the test ids are offset to follow the
    training ids. Their order is preserved.
    """
    train_df = reader(spark, train_location, "train")
    test_df = reader(spark, test_location, "test")
    if (
        not test_df.select(key)
        .distinct()
        .join(train_df.select(key).distinct(), key, "left_semi")
        .isEmpty()
    ):
        id_offset = (
            train_df.agg(F.max(key)).first()[0] + 1 - test_df.agg(F.min(key)).first()[0]
        )
        test_df = test_df.withColumn(key, F.col(key) + id_offset)
    return train_df.unionByName(test_df)


def _is_parquet_path(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def _is_ingested(spark: SparkSession, location: str, table: str) -> bool:
    """Return whether ``table`` was ingested into ``location``. Raise if an interrupted run left it incomplete."""

    def exists(path: str) -> bool:
        return bool(glob_paths(spark, escape_glob(path)))

    table_paths = [f"{location}/{name}" for name in (table, "quarantine")]
    if not all(
        exists(path) and is_directory(spark, path)
        for path in (location, table_paths[0])
    ):
        return False
    if not all(exists(f"{path}/_SUCCESS") for path in table_paths):
        raise FileNotFoundError(
            f"the {table} under {location} were not landed completely"
        )
    return True


def _with_file_ids(df: DataFrame) -> DataFrame:
    """Assign ``file_id`` in name order, like :func:`_read_whole_files`. Rows may be skewed to a single file."""
    files = df.groupBy("file_name").agg(F.count("*").alias("_rows"))
    file_ids = with_position(
        files.withColumn("_path", decode_uri(F.col("file_name"))), ["_path"], "file_id"
    )
    joined = lookup_join(df, file_ids, "file_name", "inner", demand="_rows")
    return joined.withColumn("file_name", F.col("_path")).drop("_rows", "_path")


def _read_whole_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each file as one row. ``file_id`` is assigned in name order using only the file listing."""
    files = (
        spark.read.format("binaryFile")
        .load(location)
        .select(
            decode_uri(F.col("_metadata.file_path")).alias("file_name"),
            F.col("content").alias("payload"),
        )
    )
    return lookup_join(
        files,
        with_position(files.select("file_name"), ["file_name"], "file_id"),
        "file_name",
        "inner",
    )


def _select_corpus(df: DataFrame, corpus: str | None, *columns: str) -> DataFrame:
    if corpus is None:
        return df.select(*columns)
    filtered = df.filter(F.col("corpus") == corpus) if "corpus" in df.columns else df
    return filtered.select(*columns, F.lit(corpus).alias("corpus"))
