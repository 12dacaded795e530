"""Adding columns that a function computes from Arrow batches. All other columns stay in the JVM."""

from collections.abc import Callable, Mapping
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lexigrade.llm.ragged import CHUNK_SIZE, chunks

SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"


def utf8_bytes(text: Column | str) -> Column:
    """The bytes of a text; none for null."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b"")
    )


def total_span_length(spans: Column | str) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )


def unique_column_name(rows: DataFrame, stem: str) -> str:
    """A name for a working column that clashes with no column of ``rows``."""
    taken = {name.lower() for name in rows.columns}
    return next(name for number in count() if (name := f"_{stem}{number}") not in taken)


def flatten_struct(rows: DataFrame, struct: str) -> DataFrame:
    """Replace a struct column by its fields."""
    return rows.withColumns(
        {name: F.col(struct)[name] for name in rows.schema[struct].dataType.names}
    ).drop(struct)


def with_computed_columns(
    rows: DataFrame,
    compute: Callable[..., Mapping],
    schema: str,
    *inputs: Column,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add the columns of ``schema``, which ``compute`` returns by name for chunks of the ``inputs``.

    The first input is a binary or a list without nulls, and a chunk holds about ``chunk_size`` of its elements.
    """
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct))

    def as_struct(columns: Mapping) -> pa.Array:
        # Like Spark itself, the cast lets through a text that is not valid UTF-8.
        arrays = [
            pa.array(columns[field.name]).cast(field.type, safe=False)
            for field in fields
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def compute_chunks(*arrays: pa.Array) -> pa.Array:
        parts = (
            [array[part] for array in arrays] for part in chunks(arrays[0], chunk_size)
        )
        return pa.chunked_array(
            [as_struct(compute(*part)) for part in parts], pa.struct(fields)
        ).combine_chunks()

    compute_chunks.__name__ = compute.__name__
    # Declared nondeterministic so that Catalyst does not evaluate it again for a filter on one of its fields.
    function = F.arrow_udf(compute_chunks, struct).asNondeterministic()
    result = unique_column_name(rows, "computed")
    return flatten_struct(rows.withColumn(result, function(*inputs)), result)
