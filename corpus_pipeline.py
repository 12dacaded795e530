"""Convert raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the previous stage's output and a data folder containing the ``labels`` and ``benchmark`` tables.
All stages except the last preserve their input columns. The first stage drops null and empty texts and the second
drops duplicate rows; empty input produces empty output. No stage truncates long texts. Among near duplicates with the
same id, the text with the smallest hash is kept.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigrade.llm.byte_pairs import Vocabulary, encode
from lexigrade.llm.decontamination import decontaminate
from lexigrade.llm.quality_rules import apply_quality_rules, fit_quality_rules
from lexigrade.llm.simhash import drop_near_duplicates
from lexigrade.llm.suffix_trees import remove_repeated_passages
from lexigrade.runtime.partitioning import ensure_parallelism
from lexigrade.runtime.session import build_session
from lexigrade.runtime.storage import escape_glob, glob_paths, scratch_folder
from lexigrade.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned quality rules."""
    trees = fit_quality_rules(
        _wrap_documents(docs), spark.read.parquet(table_path(sf_dir, "labels"))
    )
    return (
        apply_quality_rules(_wrap_documents(docs), trees)
        .filter("kept")
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the document with the smallest id in each near-duplicate group."""
    return drop_near_duplicates(_wrap_documents(docs), shingle=3, radius=3).select(
        "document.*"
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 35 or more words, and drop documents that become empty as a result."""
    deduplicated = remove_repeated_passages(_wrap_documents(docs), window=35)
    is_modified = F.col("n_removed") > 0
    return _unwrap_with_updated_text(
        deduplicated.filter(~is_modified | (F.col("n_removed") < F.col("n_words"))),
        is_modified,
        "kept_text",
    )


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents, and remove benchmark passages from those with only minor overlap."""
    flagged = decontaminate(
        _wrap_documents(docs),
        spark.read.parquet(table_path(sf_dir, "benchmark")),
        window=13,
        max_percent=5,
    )
    return _unwrap_with_updated_text(
        flagged.filter(~F.col("contaminated")), F.col("n_hit") > 0, "clean_text"
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode with the default byte-level BPE vocabulary and return ``doc_id``, ``n_tokens`` and ``token_ids``."""
    encoded = encode(_wrap_documents(docs), Vocabulary.read())
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_text),
    ("byte_bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on the ``documents`` table, writing a new table named after each stage under ``output``.

    Rerunning with the same ``output`` resumes after the last completed stage. Partial output from an interrupted stage
    is neither read nor deleted: the retry writes to a new table suffixed with the attempt number.
    """
    output = output or scratch_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        attempt_paths = (
            table_path(output, f"{name}.{attempt}" if attempt > 1 else name)
            for attempt in count(1)
        )
        path = next(
            path
            for path in attempt_paths
            if _path_exists(spark, f"{path}/_SUCCESS") or not _path_exists(spark, path)
        )
        if not _path_exists(spark, path):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _path_exists(spark: SparkSession, location: str) -> bool:
    return bool(glob_paths(spark, escape_glob(location)))


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest the original row in a struct so operators cannot overwrite its columns."""
    return ensure_parallelism(docs, "doc_id").select(
        "doc_id", "text", F.struct("*").alias("document")
    )


def _unwrap_with_updated_text(
    df: DataFrame, is_modified: Column, text: str
) -> DataFrame:
    document = F.col("document").withField("text", F.col(text))
    schema = df.schema["document"].dataType
    if "n_chars" in schema.names:
        document = document.withField(
            "n_chars", F.length(text).cast(schema["n_chars"].dataType)
        )
    return df.select(
        F.when(is_modified, document).otherwise(F.col("document")).alias("document")
    ).select("document.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="a folder with the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output",
        help="a folder for the table of each stage; a stopped run resumes there",
    )
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data, arguments.output)
