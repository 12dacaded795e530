"""A Spark data source for compressed article files of any size.

An xz stream is not splittable, so each file is one partition. Files are decompressed incrementally and emitted in
small batches, which keeps task memory independent of file size.
"""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from lexigrade.runtime.storage import scratch_folder
from lexigrade.sources.articles import UnreadableFileError, read_records
from lexigrade.sources.large_files import list_files, exclude_failed_files, open_file
from lexigrade.sources.tables import ParseResult, write_table

_ROW_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "reason": pa.string(),
        "record_no": pa.int64(),
        "article_id": pa.string(),
        "hyperp": pa.bool_(),
        "bias": pa.string(),
        "publisher": pa.string(),
        "title": pa.string(),
        "text": pa.string(),
        "complete": pa.bool_(),
    }
)
_BATCH_CHARACTERS, _RECORD_OVERHEAD = 2**21, 512


class ArticleDataSource(DataSource):
    """Read records from ``files``, a JSON list of URIs. A file stops at its first error and emits a ``reason`` row."""

    @classmethod
    def name(cls) -> str:
        return "article_files"

    def schema(self) -> StructType:
        return from_arrow_schema(_ROW_SCHEMA)

    def reader(self, schema: StructType) -> DataSourceReader:
        return _ArticleReader(json.loads(self.options["files"]))


class _ArticleReader(DataSourceReader):
    def __init__(self, uris: list[str]) -> None:
        self.uris = uris

    def partitions(self) -> list[InputPartition]:
        return list(map(InputPartition, self.uris))

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        return stream_articles(partition.value) if partition else iter(())


def read_large_articles(spark: SparkSession, location: str) -> ParseResult:
    """Read article records keyed by ``file_name`` and ``record_no``, rejecting unreadable files.

    An error invalidates the whole file, even if it occurs at the very end. Records are therefore staged as Parquet
    first, which also lets downstream stages run in parallel.
    """
    spark.dataSource.register(ArticleDataSource)
    records = spark.read.format(ArticleDataSource.name()).load(
        files=json.dumps(list_files(spark, location))
    )
    staged = write_table(records, scratch_folder(spark, "staged-articles"))
    failed_files = staged.where(F.isnotnull("reason")).select("file_name", "reason")
    return ParseResult(
        exclude_failed_files(staged.drop("reason"), failed_files), failed_files
    )


def stream_articles(uri: str) -> Iterator[pa.RecordBatch]:
    rows, batch_chars = [], 0
    with open_file(uri) as file:
        try:
            for record_no, record in enumerate(read_records(file)):
                rows.append({"file_name": uri, "record_no": record_no, **record})
                batch_chars += _RECORD_OVERHEAD + sum(
                    len(value) for value in record.values() if isinstance(value, str)
                )
                if batch_chars >= _BATCH_CHARACTERS:
                    yield pa.RecordBatch.from_pylist(rows, _ROW_SCHEMA)
                    rows, batch_chars = [], 0
        except UnreadableFileError as error:
            rows = [{"file_name": uri, "reason": str(error)}]
    yield pa.RecordBatch.from_pylist(rows, _ROW_SCHEMA)
