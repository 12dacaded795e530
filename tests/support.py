"""Helpers for building, reading and comparing tables."""

import io
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from lexigrade.operators.joins import BROADCAST_BYTES, ROWS_PER_KEY
from lexigrade.sources.tables import SCHEMAS, create_local_table

# Force large-table execution on small inputs: shuffle joins, salted keys and no partition coalescing.
LARGE_TABLE_CONF = {
    BROADCAST_BYTES: -1,
    ROWS_PER_KEY: 20,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def make_documents_df(spark, texts):
    return create_local_table(
        spark, enumerate(map(str.split, texts)), "id bigint, tokens array<string>"
    )


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def run_sql(query, data_dir):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(conn.sql(query))


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_table(actual, expected):
    """Assert that schemas and rows match, ignoring row order and comparing floats with a relative tolerance."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    key_columns = [
        field.name
        for field in actual.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_list(field.type)
    ]
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in key_columns + float_columns])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        assert str(actual[name].type).replace("element", "l").replace(
            " not null", ""
        ) == str(expected[name].type), name
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol=1e-7,
                err_msg=name,
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def accuracy_over_baseline(rows):
    """Return the accuracy of ``predicted`` against ``gold``, minus the majority-class baseline accuracy."""
    labels = [row["gold"] for row in rows]
    return (
        sum(row["gold"] == row["predicted"] for row in rows)
        - max(map(labels.count, set(labels)))
    ) / len(rows)


@contextmanager
def session_settings(spark, settings, cores=None):
    """Temporarily override the Spark session config and, if ``cores`` is given, ``defaultParallelism``."""
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        sc = spark.sparkContext
        with patch.object(
            type(sc), "defaultParallelism", cores or sc.defaultParallelism
        ):
            yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
