"""Streaming ingestion of compressed article files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lexigrade.runtime.partitioning import repartition_by_document
from lexigrade.runtime.storage import Checkpoint
from lexigrade.sources.articles import (
    extract_article_records,
    decode_article_files,
    build_file_ledger,
)
from lexigrade.streaming import batches

_LEDGER_SCHEMA = "file_id bigint, corpus string, readable boolean, n_records bigint, n_complete bigint"


def land_articles(
    files: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append complete records to ``articles``, unreadable files to ``quarantine``, and every file to ``ledger``."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = Checkpoint(
            decode_article_files(repartition_by_document(batch, "file_id"))
        )
        records, failed_files = extract_article_records(decoded.rows)
        complete_records = records.filter("complete").drop("complete")
        tables = {
            "articles": complete_records,
            "quarantine": failed_files,
            "ledger": build_file_ledger(decoded.rows),
        }
        batches.append(tables, output, batch_id)
        decoded.delete()

    return batches.start(files, process_batch, output, interval)


def read_ledger(spark: SparkSession, output: str) -> DataFrame:
    return batches.read_appended(spark, output, "ledger", _LEDGER_SCHEMA)
