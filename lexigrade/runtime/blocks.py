"""Training data stored as a table of bounded-size blocks of NumPy arrays.

Iterative learners read the same rows many times. The rows are hash-partitioned by key once, packed into blocks that
fit in a task, and checkpointed. A pass over the data is then a plain Spark job that any executor can retry after a
failure. State that changes between passes is kept in separate tables, co-partitioned with the blocks, so the packed
data is never reshuffled or rewritten.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexigrade.runtime.storage import Checkpoint, with_shuffle_cleanup

Block = dict[str, Any]

# Limits for aggregating on the driver: the number of partial results, and the total size of all but the first.
FAN_IN = 16
MAX_COLLECT_BYTES = 2**22

# Approximate limit on the bytes of blocks and states joined per task, since a task holds all join buffers until it ends.
JOINED_BYTES = 3 * 2**25

# Values per slice for totals that are aggregated on the executors.
_SLICE_VALUES = 2**16

# Larger block counts are multiples of this, so they divide evenly across the cores of most machines.
_BLOCK_COUNT_MULTIPLE = 8

# Above this many sum expressions, the generated code is several times slower than a loop over the array.
_MAX_AGGREGATES = 48

# A block's vectors are first concatenated in chunks of this size, since each collected entry costs hundreds of bytes.
_RUN_VECTORS = 256

# monotonically_increasing_id() starts each partition at a multiple of this.
_IDS_PER_PARTITION = 2**33

PICKLED_BLOCK_SCHEMA = "block int, content binary"


def block_count(size: int, min_block_size: int, max_block_size: int) -> int:
    """Choose the number of blocks from the data size alone, so results do not depend on the cluster size.

    Blocks grow in both number and size from ``min_block_size`` up to ``max_block_size``, and then only in number.
    """
    max_blocks = size // min_block_size
    multiplier = max(
        round(math.sqrt(max_blocks) / _BLOCK_COUNT_MULTIPLE),
        math.ceil(size / max_block_size / _BLOCK_COUNT_MULTIPLE),
    )
    return max(1, min(max_blocks, multiplier * _BLOCK_COUNT_MULTIPLE))


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists to the rows of a matrix."""
    return (
        flatten_lists(lists).to_numpy(zero_copy_only=False).reshape(len(lists), width)
    )


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to Arrow lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Concatenate the elements of all lists into one array."""
    return (
        lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    ).flatten()


def parent_indices(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the source row index of each element of :func:`flatten_lists`."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.value_parent_indices().to_numpy().astype(np.int32)


@dataclass(frozen=True)
class Blocks:
    """A checkpointed table with one row per block, plus the tables joined to it.

    Callbacks receive a block as a dictionary with its ``number``, its ``state`` if it has one, the ``vectors`` from
    :meth:`with_vectors` or :meth:`with_sums`, and the arrays from :meth:`with_common`. Their ``shared`` arguments are
    broadcast, and must be plain Python and NumPy data whose size does not depend on the number of rows.

    Each block has its own partition, since a task collects the vectors of all its blocks in memory at once.
    """

    packed: Checkpoint
    count: int
    states: Checkpoint | None = None
    vectors: DataFrame | None = None
    common: DataFrame | None = None

    @classmethod
    def pack(
        cls,
        df: DataFrame,
        key_columns: Sequence[str],
        count: int,
        build_fn: Callable[[pa.Table], Block],
        by: str | None = None,
    ) -> "Blocks":
        """Partition ``df`` into ``count`` blocks on the numeric column ``by``, or else on the hash of the key.

        ``build_fn`` receives the rows of each block sorted by key.
        """
        sort_keys = [(column, "ascending") for column in key_columns]

        def build_block(group: pa.Table) -> pa.Table:
            block = build_fn(group.drop_columns("_block").sort_by(sort_keys))
            return pa.Table.from_batches(
                [serialize_block(group["_block"][0].as_py(), block)]
            )

        assigned_df = df.withColumn(
            "_block", F.pmod(by or F.xxhash64(*key_columns), F.lit(count)).cast("int")
        )
        blocks_df = (
            assigned_df.repartitionById(count, "_block")
            .groupBy("_block")
            .applyInArrow(build_block, PICKLED_BLOCK_SCHEMA)
        )
        return cls(checkpoint_by_block(blocks_df, count), count)

    @property
    def spark(self) -> SparkSession:
        return self.packed.rows.sparkSession

    @property
    def table(self) -> DataFrame:
        joined_df = self.packed.rows
        if self.states:
            joined_df = joined_df.join(
                self.states.rows.withColumnRenamed("content", "state").hint("merge"),
                "block",
            )
        return (
            joined_df
            if self.vectors is None
            else joined_df.join(self.vectors.hint("merge"), "block", "left")
        )

    def rows(
        self, map_fn: Callable[[Block], pa.Table], schema: StructType | str
    ) -> DataFrame:
        """Convert each block to DataFrame rows with ``map_fn``."""

        def emit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _unpack_blocks(batches):
                yield from map_fn(block).to_batches(max_chunksize=10_000)

        return self._beside_common(self.table).mapInArrow(emit_rows, schema)

    def per_core(
        self, map_fn: Callable[[Iterator[Block]], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Map blocks to rows in as few tasks per core as memory allows, so each task can pre-aggregate its blocks."""
        coalesced_df = self._beside_common(self.table.coalesce(self._tasks))
        return coalesced_df.mapInArrow(
            lambda batches: map_fn(_unpack_blocks(batches)), schema
        )

    def crossed(
        self,
        other: "Blocks",
        n_partitions: int,
        map_fn: Callable[[Iterator[tuple[Block, Block]]], Iterator[pa.Table]],
        schema: StructType | str,
    ) -> DataFrame:
        """Cross join these blocks with ``other`` and map the pairs to rows, without a shuffle.

        These blocks are coalesced into ``n_partitions``. Each task streams one of them against one buffered partition
        of ``other``.
        """

        def unpack_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[Block, Block]]:
            for batch in batches:
                other_batch = batch.select([2, 3]).rename_columns(["block", "content"])
                yield from zip(
                    _unpack_blocks([batch.select([0, 1])]),
                    _unpack_blocks([other_batch]),
                )

        def emit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in map_fn(unpack_pairs(batches)):
                yield from table.to_batches(max_chunksize=10_000)

        other_df = other.packed.rows.toDF("other_block", "other_content").hint(
            "shuffle_replicate_nl"
        )
        return (
            self.packed.rows.coalesce(n_partitions)
            .crossJoin(other_df)
            .mapInArrow(emit_rows, schema)
        )

    def update(self, transform_fn: Callable[[Block], Block]) -> "Blocks":
        """Rewrite the packed data as a preprocessing step and delete the old checkpoint, invalidating this table."""
        updated = self.copy(transform_fn)
        self.packed.delete()
        return updated

    def copy(self, transform_fn: Callable[[Block], Block]) -> "Blocks":
        """Checkpoint a transformed copy of the blocks, keeping the originals."""
        return Blocks(self._store(transform_fn), self.count)

    def with_state(self, state_fn: Callable[..., Any], *shared: Any) -> "Blocks":
        """Checkpoint ``state_fn(block, *shared)`` as each block's ``state``. The result supersedes this table."""
        with self._broadcast(shared) as broadcast:
            states = self._store(lambda block: state_fn(block, *broadcast.value))
        if self.states:
            self.states.delete()
        return replace(self, states=states, vectors=None, common=None)

    def total(
        self, map_fn: Callable[..., dict], *shared: Any, large: bool = False
    ) -> dict:
        """Sum ``map_fn(block, *shared)`` over all blocks.

        The result must have a fixed size, which is assumed to be about that of ``shared`` unless ``large`` is set.
        Each task first sums its own blocks. Unless these partial sums are few and small, they are reduced slice by
        slice on the executors, so the driver receives one copy of the result regardless of the block and task counts.
        """

        def compute_partial_sums(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
            sums = _sum_slices(
                part
                for block in blocks
                for part in _slice_measures(map_fn(block, *broadcast.value))
            )
            for part in sums:
                yield serialize_block(part["number"], part)

        def merge_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for part in _sum_slices(_deserialize_batches(batches)):
                yield serialize_block(
                    part["number"],
                    part | {"values": part["values"].astype(part["type"])},
                )

        with self._broadcast(shared) as broadcast:
            slices_df = self.per_core(compute_partial_sums, PICKLED_BLOCK_SCHEMA)
            if large or self.copies_collected(*shared) < self._tasks:
                slices_df = slices_df.repartitionById(self._cores, "block").mapInArrow(
                    merge_partial_sums, PICKLED_BLOCK_SCHEMA
                )
            return _assemble_slices(
                _sum_slices(
                    _deserialize_batches(
                        with_shuffle_cleanup(slices_df, keep_layout=True)
                        .toArrow()
                        .to_batches()
                    )
                )
            )

    def copies_collected(self, *shared: Any) -> int:
        """Return how many sums the driver collects for a :meth:`total` that is not ``large``: one, or one per task."""
        n_tasks = self._tasks
        return (
            1
            if n_tasks > FAN_IN
            or (n_tasks - 1) * _array_bytes(shared) > MAX_COLLECT_BYTES
            else n_tasks
        )

    def sum_by_key(
        self,
        map_fn: Callable[..., tuple[np.ndarray, np.ndarray]],
        width: int,
        *shared: Any,
        element: str = "float",
    ) -> Checkpoint:
        """Sum the keyed vectors from ``map_fn(block, *shared)`` into a table of ``key`` and ``vector``.

        This stores parameters that grow with the data as rows. A hot key costs only one vector per block.
        """

        def emit_keyed_vectors(block: Block) -> pa.Table:
            keys, vectors = map_fn(block, *broadcast.value)
            salt = np.full(len(keys), block["number"] % n_salts, np.int32)
            return pa.table(
                {
                    "key": keys.astype(np.int64),
                    "lane": salt,
                    "vector": as_lists(vectors),
                }
            )

        # Wide vectors are collected before summing, so with very many blocks, salt the key and aggregate in two stages.
        n_salts = (
            math.isqrt(self.count)
            if width > _MAX_AGGREGATES and self.count > FAN_IN**2
            else 1
        )
        with self._broadcast(shared) as broadcast:
            vectors_df = self.rows(
                emit_keyed_vectors, f"key bigint, lane int, vector array<{element}>"
            )
            partials_df = (
                _sum_vectors(vectors_df.groupBy("key", "lane"), width, element)
                if n_salts > 1
                else vectors_df
            )
            return Checkpoint(
                _sum_vectors(partials_df.groupBy("key"), width, element),
                keep_layout=True,
            )

    def holders(self, keys_fn: Callable[[Block], np.ndarray]) -> DataFrame:
        """Checkpoint an index from ``key`` to ``block`` and position (``place``) for reuse by :meth:`with_vectors`."""

        def index_keys(block: Block) -> pa.Table:
            keys = keys_fn(block).astype(np.int64)
            positions = np.arange(len(keys), dtype=np.int32)
            return pa.table(
                {
                    "key": keys,
                    "block": np.full_like(positions, block["number"]),
                    "place": positions,
                }
            )

        key_index_df = self.rows(index_keys, "key bigint, block int, place int")
        return Checkpoint(
            key_index_df.repartition("key").sortWithinPartitions("key"),
            keep_layout=True,
        ).rows

    def with_vectors(self, vectors_df: DataFrame, key_index_df: DataFrame) -> "Blocks":
        """Look up each block's keys in a :meth:`sum_by_key` table and attach their ``vectors`` as one flat array."""
        joined_df = key_index_df.join(vectors_df.hint("merge"), "key").repartitionById(
            self.count, "block"
        )
        entries = F.collect_list(F.struct("place", "vector"))
        chunk_id = F.expr(f"place DIV {_RUN_VECTORS}").alias("run")
        chunks_df = joined_df.groupBy("block", chunk_id).agg(
            F.flatten(F.sort_array(entries)["vector"])
        )
        block_vectors_df = (
            chunks_df.toDF("block", "place", "vector")
            .groupBy("block")
            .agg(entries.alias("vectors"))
        )
        return replace(self, vectors=block_vectors_df)

    @contextmanager
    def with_sums(
        self, map_fn: Callable[..., tuple[np.ndarray, np.ndarray]], *shared: Any
    ) -> Iterator["Blocks"]:
        """Yield blocks whose ``vectors`` are the global sums for their distinct keys from ``map_fn(block, *shared)``.

        Keys are partitioned across as many reduce tasks as there are blocks. A block and a task exchange one row in
        each direction, so the sums are neither stored nor joined by key. The result is valid for a single pass.
        """
        count = self.count

        def partition_by_key(block: Block) -> pa.Table:
            keys, vectors = map_fn(block, *broadcast.value)
            order = np.argsort(keys % count, kind="stable")
            buckets = np.split(order, np.flatnonzero(np.diff(keys[order] % count)) + 1)
            partition_ids = [
                keys[positions[0]] % count if len(positions) else block["number"]
                for positions in buckets
            ]
            return _build_message_table(
                partition_ids,
                (
                    (block["number"], positions, keys[positions], vectors[positions])
                    for positions in buckets
                ),
            )

        with self._broadcast(shared) as broadcast:
            replies_df = (
                self.rows(partition_by_key, PICKLED_BLOCK_SCHEMA)
                .repartitionById(count, "block")
                .mapInArrow(_sum_and_reply, PICKLED_BLOCK_SCHEMA)
            )
            by_block = replies_df.repartitionById(count, "block").groupBy("block")
            yield replace(
                self, vectors=by_block.agg(F.collect_list("content").alias("sums"))
            )

    def with_common(self, common_df: DataFrame) -> "Blocks":
        """Attach one stored row's arrays to all blocks as ``common``. Unlike a broadcast, this bypasses the driver."""
        return replace(self, common=common_df)

    @property
    def _cores(self) -> int:
        return min(self.count, self.spark.sparkContext.defaultParallelism)

    @property
    def _tasks(self) -> int:
        joined_bytes = self.packed.n_bytes + self.states.n_bytes if self.states else 0
        return min(
            self.count, self._cores * (1 + joined_bytes // (self._cores * JOINED_BYTES))
        )

    def _beside_common(self, df: DataFrame) -> DataFrame:
        """Attach the common arrays to only the first block of each task, so they are sent to Python once per task."""
        if self.common is None:
            return df
        joined_df = df.crossJoin(self.common.hint("shuffle_replicate_nl"))
        is_first = F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0
        return joined_df.withColumn("common", F.when(is_first, F.col("common")))

    def _store(self, map_fn: Callable[[Block], Any]) -> Checkpoint:
        def compute_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _unpack_blocks(batches):
                yield serialize_block(block["number"], map_fn(block))

        return checkpoint_by_block(
            self._beside_common(self.table).mapInArrow(
                compute_blocks, PICKLED_BLOCK_SCHEMA
            ),
            self.count,
        )

    @contextmanager
    def _broadcast(self, value: Any) -> Iterator[Broadcast]:
        broadcast = self.spark.sparkContext.broadcast(value)
        try:
            yield broadcast
        finally:
            broadcast.destroy()


def _sum_vectors(groups: GroupedData, width: int, element: str) -> DataFrame:
    """Sum each group's ``vector`` column element-wise in double precision."""
    if width <= _MAX_AGGREGATES:
        sums = F.expr(f"array({', '.join(f'sum(vector[{i}])' for i in range(width))})")
        return groups.agg(sums.cast(f"array<{element}>").alias("vector"))
    # SQL lambdas are interpreted. Starting from the first vector skips them for the many keys found in only one block.
    merge_sql = "(so_far, next) -> zip_with(so_far, next, (a, b) -> a + b)"
    total = F.expr(
        f"aggregate(slice(vector, 2, size(vector)), cast(vector[0] AS array<double>), {merge_sql})"
    )
    return groups.agg(F.collect_list("vector").alias("vector")).withColumn(
        "vector", total.cast(f"array<{element}>")
    )


def _build_message_table(receivers: Sequence[int], contents: Iterable[Any]) -> pa.Table:
    payloads = (pickle.dumps(content, pickle.HIGHEST_PROTOCOL) for content in contents)
    return pa.table(
        {"block": np.int32(receivers), "content": pa.array(payloads, pa.binary())}
    )


def _sum_and_reply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum one task's vectors by key, in double precision and block order, and return the sums to the source blocks."""
    if messages := sorted(
        _deserialize_batches(batches), key=lambda message: message[0]
    ):
        senders, positions, keys, vectors = zip(*messages)
        unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        indices_by_sender = np.split(
            inverse,
            np.cumsum([len(sender_keys) for sender_keys in keys[:-1]], dtype=int),
        )
        sums = np.zeros((len(unique_keys), vectors[0].shape[1]))
        for indices, values in zip(indices_by_sender, vectors):
            sums[indices] += values
        sums = sums.astype(vectors[0].dtype)
        del messages, vectors
        yield from _build_message_table(
            senders,
            zip(
                positions, (sums.take(indices, axis=0) for indices in indices_by_sender)
            ),
        ).to_batches()


def checkpoint_by_block(df: DataFrame, n_partitions: int) -> Checkpoint:
    return Checkpoint(
        df.repartitionById(n_partitions, "block").sortWithinPartitions("block"),
        keep_layout=True,
    )


def serialize_block(block_id: int, content: Any) -> pa.RecordBatch:
    payload = pa.array([pickle.dumps(content, pickle.HIGHEST_PROTOCOL)], pa.binary())
    return pa.record_batch({"block": np.int32([block_id]), "content": payload})


def deserialize_contents(contents: Iterable[pa.BinaryScalar]) -> Iterator[Any]:
    return (pickle.loads(content.as_buffer()) for content in contents)


def concat_pickled_arrays(contents: Iterable[pa.BinaryScalar]) -> dict:
    """Unpickle dictionaries of arrays and concatenate the arrays by name."""
    parts = list(deserialize_contents(contents))
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    common_fields = {}
    for batch in batches:
        for values in zip(*batch.columns):
            row = dict(zip(batch.column_names, values))
            block = pickle.loads(row["content"].as_buffer()) | {
                "number": row["block"].as_py()
            }
            if "state" in row:
                block["state"] = pickle.loads(row["state"].as_buffer())
            if "vectors" in row:
                block["vectors"] = _flatten_by_position(row["vectors"])
            if "sums" in row:
                block["vectors"] = _flatten_in_request_order(row["sums"])
            if "common" in row and row["common"].is_valid:
                common_fields["common"] = concat_pickled_arrays(row["common"].values)
            yield block | common_fields


def _flatten_by_position(entries: pa.ListScalar) -> np.ndarray:
    positions, vectors = (
        entries.values if entries.is_valid else pa.array([], entries.type.value_type)
    ).flatten()
    return (
        vectors.take(np.argsort(positions))
        .flatten()
        .to_numpy(zero_copy_only=False, writable=True)
    )


def _flatten_in_request_order(replies: pa.ListScalar) -> np.ndarray:
    positions, sums = map(np.concatenate, zip(*deserialize_contents(replies.values)))
    return sums.take(np.argsort(positions), axis=0).ravel()


def _array_bytes(value: Any) -> int:
    if isinstance(value, dict | list | tuple):
        return sum(
            map(_array_bytes, value.values() if isinstance(value, dict) else value)
        )
    return getattr(value, "nbytes", 0)


def _deserialize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Any]:
    return deserialize_contents(
        content for batch in batches for content in batch["content"]
    )


def _slice_measures(measures: dict) -> Iterator[dict]:
    for name, value in measures.items():
        array = np.asarray(value)
        metadata = {
            "name": name,
            "shape": array.shape,
            "type": "float32" if array.dtype == np.float32 else "float64",
        }
        for slice_id, values in enumerate(
            np.split(array.ravel(), range(_SLICE_VALUES, array.size, _SLICE_VALUES))
        ):
            yield metadata | {"number": slice_id, "values": values}


def _sum_slices(slices: Iterable[dict]) -> list[dict]:
    """Sum slices by name and number in float64, so the order of float32 terms rarely affects the result."""
    sums = {}
    for part in slices:
        if (acc := sums.setdefault((part["name"], part["number"]), part)) is not part:
            acc["values"] = np.add(acc["values"], part["values"], dtype=float)
    return list(sums.values())


def _assemble_slices(slices: list[dict]) -> dict:
    """Reassemble slices into full values by name, restoring their original shape and precision."""
    parts = defaultdict(list)
    for part in sorted(slices, key=lambda part: part["number"]):
        parts[part["name"], part["shape"]].append(
            part["values"].astype(part["type"], copy=False)
        )
    return {
        name: np.concatenate(values).reshape(shape)[()]
        for (name, shape), values in parts.items()
    }
