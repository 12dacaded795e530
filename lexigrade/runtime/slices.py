"""Bounded-size arrays shared by all blocks, sharded across the executors instead of held on the driver.

A *slice* is a dictionary of arrays. Concatenating the slices by array name gives the full arrays.
A table has one row per slice, each in its own partition, so checkpointed tables join without a shuffle.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigrade.runtime.blocks import (
    PICKLED_BLOCK_SCHEMA,
    Block,
    Blocks,
    concat_pickled_arrays,
    serialize_block,
    checkpoint_by_block,
    deserialize_contents,
)
from lexigrade.runtime.storage import Checkpoint, with_shuffle_cleanup


@dataclass(frozen=True)
class Slicing:
    """Creates and combines tables of ``count`` slices."""

    count: int

    def cut(self, arrays: dict, slice_id: int) -> dict:
        """Return the given slice of every array. The last slice always contains each array's last row."""
        return {
            name: array[
                len(array)
                * slice_id
                // self.count : len(array)
                * (slice_id + 1)
                // self.count
            ]
            for name, array in arrays.items()
        }

    def create(
        self, spark: SparkSession, build_fn: Callable[[int], dict]
    ) -> Checkpoint:
        """Build each slice with ``build_fn(slice_id)`` and checkpoint the result."""

        def build_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                serialize_block(slice_id, build_fn(slice_id))
                for batch in batches
                for slice_id in batch["id"].to_pylist()
            )

        return checkpoint_by_block(
            spark.range(0, self.count, 1, self.count).mapInArrow(
                build_slices, PICKLED_BLOCK_SCHEMA
            ),
            self.count,
        )

    def total(
        self,
        blocks: Blocks,
        map_fn: Callable[[Block], dict],
        slice_fn: Callable[[dict, int], dict],
    ) -> DataFrame:
        """Sum ``map_fn(block)`` over all blocks in double precision, sliced with ``slice_fn(sums, slice_id)``."""

        def compute_partial_sums(
            task_blocks: Iterator[Block],
        ) -> Iterator[pa.RecordBatch]:
            sums = _sum_parts(map(map_fn, task_blocks))
            return (
                serialize_block(slice_id, slice_fn(sums, slice_id))
                for slice_id in range(self.count)
            )

        return _sum_by_block(
            blocks.per_core(compute_partial_sums, PICKLED_BLOCK_SCHEMA), self.count
        ).repartitionById(self.count, "block")

    def combine(
        self, combine_fn: Callable[..., tuple[dict, dict]], *dfs: DataFrame
    ) -> DataFrame:
        """Join tables on slice ID and apply ``combine_fn``, which returns a new slice and a small partial summary."""

        def compute_slices(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for slice_id, *contents in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                result, summary = (
                    serialize_block(slice_id.as_py(), part)
                    for part in combine_fn(*deserialize_contents(contents))
                )
                yield result.append_column("summary", summary["content"])

        joined_df = dfs[0].select("block", "content")
        for i, df in enumerate(dfs[1:]):
            joined_df = joined_df.join(
                df.selectExpr("block", f"content AS content{i}").hint("merge"), "block"
            )
        return joined_df.mapInArrow(
            compute_slices, f"{PICKLED_BLOCK_SCHEMA}, summary binary"
        )

    def store(self, combined_df: DataFrame) -> tuple[Checkpoint, dict]:
        """Checkpoint the output of :meth:`combine` and collect only its aggregated summary to the driver."""
        checkpoint = checkpoint_by_block(combined_df, self.count)
        summaries_df = checkpoint.rows.selectExpr("0 AS block", "summary AS content")
        [summary] = deserialize_contents(
            with_shuffle_cleanup(
                _sum_by_block(summaries_df, 1), keep_layout=True
            ).toArrow()["content"]
        )
        return checkpoint, summary


def merge_to_single_row(slices_df: DataFrame) -> Checkpoint:
    """Checkpoint all slices, in order, as a single row for :meth:`Blocks.with_common`."""
    sorted_slices = F.sort_array(F.collect_list(F.struct("block", "content")))
    return Checkpoint(
        slices_df.agg(sorted_slices["content"].alias("common")), keep_layout=True
    )


def collect_slices(slices_df: DataFrame) -> dict:
    """Collect the slices to the driver and concatenate them into the full arrays."""
    return concat_pickled_arrays(
        with_shuffle_cleanup(slices_df, keep_layout=True)
        .toArrow()
        .sort_by("block")["content"]
    )


def _sum_by_block(partials_df: DataFrame, count: int) -> DataFrame:
    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if first_batch := next(batches, None):
            contents = (
                content
                for batch in chain([first_batch], batches)
                for content in batch["content"]
            )
            yield serialize_block(
                first_batch["block"][0].as_py(),
                _sum_parts(deserialize_contents(contents)),
            )

    return partials_df.repartitionById(count, "block").mapInArrow(
        merge_partial_sums, PICKLED_BLOCK_SCHEMA
    )


def _sum_parts(parts: Iterable[dict]) -> dict:
    sums = {}
    for part in parts:
        for name, values in part.items():
            if name not in sums:
                sums[name] = np.zeros(np.shape(values))
            sums[name] += values
    return sums
