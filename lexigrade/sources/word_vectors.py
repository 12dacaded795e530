"""Parse word-vector JSON files and upsert them into the dictionary table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigrade.operators.ordering import latest_per_key
from lexigrade.runtime.storage import materialize
from lexigrade.sources.merge_table import MergeTable
from lexigrade.sources.tables import ParseResult

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_vector_files(files: DataFrame, vector_size: int | None = None) -> ParseResult:
    """Parse payloads, each a JSON object mapping words to numeric arrays, into one row per file and word.

    Duplicate words within a file resolve to the last entry, even if it is invalid. A file with any malformed
    JSON is rejected entirely, with a null ``word``.
    """
    file_keys = ["file_id", "file_name"]
    deduplicated = deduplicate_entries(
        explode_json_entries(files, file_keys),
        file_keys,
        F.col("entry_no"),
        vector_size,
    )
    return ParseResult(
        deduplicated.filter(
            F.col("reason").isNull() & F.col("word").isNotNull()
        ).select("file_id", "word", "vector"),
        deduplicated.filter(F.col("reason").isNotNull()).select(
            *file_keys, "word", "reason"
        ),
    )


def explode_json_entries(files: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode each ``payload`` into ``entry_no``, ``word`` and ``vector``. Non-numeric vectors become null.

    A payload with no entries yields one row of nulls, marked ``readable`` if the payload is an empty object.
    """
    # Spark stops parsing after the first complete value. Wrap the payload in an array, with its digest as a
    # sentinel second element, to also detect trailing text and truncation.
    digest = F.md5("payload")
    wrapped = F.concat(F.lit("["), "payload", F.lit(',{"'), digest, F.lit('":0}]'))
    objects = F.from_json(wrapped, "array<map<string,variant>>", _STRICT_JSON)
    parsed = files.select(
        *keep_columns, digest.alias("digest"), objects.alias("objects")
    )
    is_single_object = (F.size("objects") == 2) & F.array_contains(
        F.map_keys(F.get("objects", 1)), F.col("digest")
    )
    dictionaries = parsed.select(
        *keep_columns, F.when(is_single_object, F.get("objects", 0)).alias("entries")
    )
    readable = F.col("entries").isNotNull().alias("readable")
    entries = dictionaries.select(
        *keep_columns,
        readable,
        F.posexplode_outer("entries").alias("entry_no", "word", "value")
    )
    is_numeric_array = F.to_json("value").rlike(r"^\[[-+.,0-9eE]*+\]$")
    vector = F.when(is_numeric_array, F.try_variant_get("value", "$", "array<double>"))
    return entries.withColumn("vector", vector).drop("value")


def deduplicate_entries(
    entries: DataFrame,
    file_keys: Sequence[str],
    order_by: Column,
    vector_size: int | None,
) -> DataFrame:
    """Keep the last ``vector`` by ``order_by`` per file and word, adding ``n_entries`` and a ``reason`` if invalid."""
    last_vector = F.max_by(F.struct("vector"), order_by)["vector"].alias("vector")
    deduplicated = materialize(
        entries.groupBy(*file_keys, "readable", "word").agg(
            last_vector, F.count("*").alias("n_entries")
        )
    )
    has_wrong_size = (
        F.size("vector") != vector_size if vector_size else F.size("vector") == 0
    )
    reason = (
        F.when(~F.col("readable"), "not one JSON object")
        .when(F.col("word").isNull(), None)
        .when(F.col("vector").isNull(), "not a list of finite numbers")
        .when(has_wrong_size, "wrong number of values")
    )
    return deduplicated.withColumn("reason", reason)


def dictionary_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the dictionary table, which keeps the vector with the highest ``file_id`` for each word.

    Initial entries have a null ``file_id``. Precedence depends on the id rather than the merge time,
    so merges are idempotent and order-independent.
    """
    return MergeTable(
        spark, path, "word string, vector array<double>, file_id bigint", newest_vectors
    )


def newest_vectors(entries: DataFrame) -> DataFrame:
    """Return the entry with the highest ``file_id`` for each word."""
    # Wrap the id in a struct so that nulls sort lowest instead of being skipped.
    return latest_per_key(entries, ["word"], F.struct("file_id"), ["vector", "file_id"])
